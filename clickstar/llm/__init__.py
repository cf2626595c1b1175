"""Preparation of language-model training text: duplicates, contamination,
quality, language, licences, web addresses and tokens, each over whole tables."""
