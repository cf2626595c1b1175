from __future__ import annotations

import os
import random

import corpus_pipeline
import numpy as np
import pytest
import tiktoken
from clickstar.llm.jobs import tokenizer_file


def texts():
    rng = random.Random(11)
    parts = ["they're", "'s", " ", "  ", "\n", "\n\n", "\t", "\x1c", "\x85", "\xa0", "\u2003", "don't", "12345", "!!", "naïve",
             "日本語", "🙂", "👩‍👩‍👧", "<|endoftext|>", "a", "tokenization", "ÜBER", "\x00", "e\u0301", "'", "re"]
    made = ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(500)]
    return ["", None, "   ", "x" * 3_000, "word " * 20_000, *made]


def test_vocabulary_folder_may_be_given():
    assert tokenizer_file("x.json", "folder") == os.path.join("folder", "x.json")
