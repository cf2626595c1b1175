"""Web address filter: rules found by their rarest word, then checked by pattern."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstar.llm.text import lower_ascii

_BREAK = "[^0-9A-Za-z]+"


@dataclass(frozen=True)
class UrlRule:
    """A pattern over host and path, and the words every address it fits contains.

    ``rank`` decides between rules that fit the same address: the highest wins,
    then the longest ``name``. ``named`` rules report their name.
    """

    name: str
    verdict: str
    pattern: str
    words: tuple[str, ...]
    rank: int = 0
    named: bool = False


def site_rule(site: str, verdict: str) -> UrlRule:
    """A rule such as ``example.net/en/``: the host, its subdomains, and paths that start so."""
    host, slash, path = site.partition("/")
    # The last word of a path without an end mark may go on in the address.
    whole = re.split(_BREAK, host) + re.split(_BREAK, path)[:-1]
    words = tuple(w for w in whole if w)
    if not slash or not words:
        raise ValueError(f"a site rule needs a host and a path: {site!r}")
    return UrlRule(site, verdict, rf"^([^/]*\.)?{re.escape(host.lower())}{re.escape(slash + path)}",
                   words, rank=1, named=True)


def word_rule(*words: str, verdict: str = "block") -> UrlRule:
    """A rule for hosts that carry these words side by side, such as ``free-bets``."""
    body = "[^0-9A-Za-z/]+".join(map(re.escape, words))
    return UrlRule("-".join(words), verdict, rf"^([^/]*[^0-9A-Za-z/])?{body}([^0-9A-Za-z]|$)", words)


SITE_RULES = (site_rule("net/", "block"), site_rule("example.net/en/", "allow"),
              site_rule("example.com/de/", "block"), site_rule("org/fr/", "allow"))

#: Host words of advertising, gambling, adult and spam sites.
UNWANTED_HOSTS = tuple(word_rule(*words.split()) for words in (
    "ads", "ads track", "adult", "adult x", "casino", "casino win", "cheap pills", "free bets",
    "porn", "spam", "spam farm", "viagra", "xxx"))


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule] = SITE_RULES + UNWANTED_HOSTS,
               id_col: str = "page_id", url_col: str = "url", default: str = "allow") -> DataFrame:
    """Host, path, deciding rule and verdict of every page's address.

    Each rule is filed under that of its words which the fewest addresses contain.
    An address looks up its words, and only the rules found there run their pattern.
    ``rules`` is a list held in the program; its index is what gets broadcast.
    Addresses are judged once however many pages share them.

    Returns ``id_col``, host, path, rule, verdict: one row per input row. ``rule`` is null
    unless a named rule decided. A null address, or one without ``://``, has an empty
    host and path and gets ``default``, as does an address that no rule fits.
    """
    spark = pages.sparkSession
    url = F.coalesce(F.col(url_col), F.lit(""))
    split_url = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    parts = pages.select(F.col(id_col).alias("id"),
                         lower_ascii(F.regexp_extract(url, split_url, 1)).alias("host"),
                         F.regexp_extract(url, split_url, 2).alias("path"))
    words = (parts.select("host", "path").distinct()
             .select("host", "path", F.explode(F.array_distinct(
                 F.split(F.concat("host", "path"), _BREAK))).alias("word")))

    known = sorted({w for rule in rules for w in rule.words})
    seen = {r["word"]: r["n"] for r in words.where(F.col("word").isin(known))
            .groupBy("word").agg(F.count(F.lit(1)).alias("n")).collect()}
    index = spark.createDataFrame(
        [(min(r.words, key=lambda w: (seen.get(w, 0), w)), r.rank, len(r.name), r.name, r.verdict,
          r.pattern, r.named) for r in rules],
        "word string, rank int, length int, name string, verdict string, pattern string, named boolean")

    decided = (words.join(F.broadcast(index), "word")
               .where(F.regexp_like(F.concat("host", "path"), F.col("pattern")))
               .groupBy("host", "path")
               .agg(F.max(F.struct("rank", "length", "name", "verdict", "named")).alias("best")))
    return (parts.join(decided, ["host", "path"], "left")
            .select(F.col("id").alias(id_col), "host", "path",
                    F.when(F.col("best.named"), F.col("best.name")).alias("rule"),
                    F.coalesce("best.verdict", F.lit(default)).alias("verdict")))
