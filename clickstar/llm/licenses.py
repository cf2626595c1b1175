"""Licence notices in files, found from their rarest words by position."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickstar.llm.text import lower_ascii

#: Everything in ASCII but digits and lower-case letters.
_BREAK = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Words from the start of a licence's name to the last place where its notice may give a version.
NOTICE_WORDS = 30
#: Words before "of the <name>" that may give its version if no other notice is near: "version 2 or any later version of the".
LEAD_WORDS = 12
#: The same right behind another notice: "version 2 0 of the".
SHORT_LEAD_WORDS = 5


@dataclass(frozen=True)
class LicenseTemplate:
    """A licence label and the key phrases that one notice must all contain to give it.

    The first phrase is the licence's name; the others stand in its notice, see :func:`scan_licenses`.
    """

    label: str
    phrases: tuple[str, ...]


#: One phrase each; their places are reported.
NOTICES = (
    LicenseTemplate("gpl", ("gnu general public license",)),
    LicenseTemplate("apache", ("apache license",)),
    LicenseTemplate("cc-by", ("cc by",)),
    LicenseTemplate("mit", ("mit license",)),
)

#: Versions, variants and licence bodies.
VARIANTS = (
    LicenseTemplate("agpl", ("gnu affero general public license",)),
    LicenseTemplate("apache-2.0", ("apache license", "version 2 0")),
    LicenseTemplate("bsd", ("redistribution and use in source and binary forms",)),
    LicenseTemplate("cc-by-nc", ("cc by nc",)),
    LicenseTemplate("cc-by-sa", ("cc by sa",)),
    LicenseTemplate("gpl-2.0", ("gnu general public license", "version 2")),
    LicenseTemplate("gpl-3.0", ("gnu general public license", "version 3")),
    LicenseTemplate("lgpl", ("gnu lesser general public license",)),
    LicenseTemplate("mit", ("permission is hereby granted free of charge",)),
    LicenseTemplate("mpl", ("mozilla public license",)),
)


def scan_licenses(files: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  notices: Sequence[LicenseTemplate] = NOTICES,
                  variants: Sequence[LicenseTemplate] = VARIANTS) -> DataFrame:
    """Licence notices and labels of every file, read over its whole text.

    Words are runs of digits, letters and non-ASCII characters after lower-casing
    A to Z. Each key phrase is indexed by the one of its words that the fewest files
    contain. A file looks up the positions of those words only; from each, the
    phrase's other words are compared at their relative positions.

    A template's label is given when all its phrases are found in one notice. A notice
    reaches from a licence's name to the next name, ``NOTICE_WORDS`` at most, and back over
    a few words that lead to the name with "of" ("version 2 of the GNU General Public License").
    So no word counts for two names, and a version belongs to the licence it is given for.

    Returns ``id_col``, n_words, n_notices (all places of ``notices`` phrases), first_word
    and last_word (smallest and largest place, null without any), notice_labels and
    labels (sorted, comma-joined), score (largest share of a template's phrases
    found in one notice; a phrase outside of any counts alone).
    One row per input row; a null or empty text has no words, labels '' and score 0.
    """
    phrases = {p: p.split() for t in (*notices, *variants) for p in t.phrases}
    vocabulary = sorted({w for words in phrases.values() for w in words})
    texts = files.select(
        F.col(id_col).alias("id"),
        F.array_remove(F.split(lower_ascii(F.coalesce(F.col(text_col), F.lit(""))), _BREAK), "")
        .alias("words"))

    in_files = {r["word"]: r["n"] for r in texts
                .select(F.explode(F.array_intersect("words", F.lit(vocabulary))).alias("word"))
                .groupBy("word").agg(F.count(F.lit(1)).alias("n")).collect()}
    rarest = {p: min(range(len(ws)), key=lambda i: (in_files.get(ws[i], 0), i))
              for p, ws in phrases.items()}
    anchors = sorted({ws[rarest[p]] for p, ws in phrases.items()})

    found = texts.select("id", "words", F.filter(
        F.transform("words", lambda w, i: F.when(w.isin(anchors), i)),
        lambda i: i.isNotNull()).alias("anchors"))

    def places(phrase: str) -> Column:
        words, offset = phrases[phrase], rarest[phrase]
        starts = F.transform("anchors", lambda i: i - offset)
        return F.filter(starts, lambda start: (start >= 0) & (
            F.slice("words", start + 1, len(words)) == F.lit(words)))

    def stands(phrase: str) -> Callable[[Column], Column]:
        words = phrases[phrase]
        return lambda start: F.slice("words", start + 1, len(words)) == F.lit(words)

    names = {p: f"p{i}" for i, p in enumerate(phrases)}
    found = found.select("id", "words", *(places(p).alias(name) for p, name in names.items()))

    templates = (*notices, *variants)
    firsts = sorted({names[t.phrases[0]] for t in templates})
    found = found.withColumn("starts", F.array_sort(F.array_distinct(F.concat(*firsts))))

    def first_word(start: Column, i: Column) -> Column:
        """Where the notice of the i-th name begins."""
        led = F.array_contains(F.slice("words", F.greatest(start - 1, F.lit(1)), F.least(start, F.lit(2))), "of")
        free = F.coalesce(F.get("starts", i - 1) + NOTICE_WORDS + 1, F.lit(0))
        return F.when(led, F.greatest(start - LEAD_WORDS, F.least(start - SHORT_LEAD_WORDS, free), F.lit(0))).otherwise(start)

    found = found.withColumn("begins", F.transform("starts", first_word))
    found = found.withColumn("notices", F.transform("starts", lambda start, i: F.struct(
        start.alias("name"), F.col("begins")[i].alias("first"),
        F.least(start + NOTICE_WORDS, F.greatest(start, F.coalesce(F.get("begins", i + 1) - 1, start + NOTICE_WORDS)))
        .alias("last"))))

    def together(template: LicenseTemplate) -> Column:
        """Most phrases of a template that one notice has."""
        name, *others = template.phrases
        anywhere = reduce(Column.__or__, [F.size(names[p]) > 0 for p in template.phrases]).cast("int")
        if not others:
            return anywhere
        own = F.filter("notices", lambda notice: stands(name)(notice["name"]))
        return F.greatest(anywhere, F.array_max(F.transform(own, lambda notice: sum(
            (F.exists(F.sequence(notice["first"], notice["last"]), stands(p)).cast("int") for p in others),
            F.lit(1)))))

    found = found.select(
        "id", F.size("words").cast("long").alias("n_words"),
        F.concat(*(F.col(names[p]) for t in notices for p in t.phrases)).alias("places"),
        *(together(t).alias(f"t{i}") for i, t in enumerate(templates)))

    def labels(n: int) -> Column:
        """Labels given by the first n templates."""
        given = [F.when(F.col(f"t{i}") == len(t.phrases), t.label) for i, t in enumerate(templates[:n])]
        return F.concat_ws(",", F.array_sort(F.array_distinct(F.array_compact(F.array(*given)))))

    return found.select(
        F.col("id").alias(id_col), "n_words", F.size("places").cast("long").alias("n_notices"),
        F.array_min("places").cast("long").alias("first_word"),
        F.array_max("places").cast("long").alias("last_word"),
        labels(len(notices)).alias("notice_labels"), labels(len(templates)).alias("labels"),
        F.greatest(*(F.col(f"t{i}") / len(t.phrases) for i, t in enumerate(templates))).alias("score"))
