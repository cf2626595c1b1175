from __future__ import annotations

import pytest
from clickstar.llm.url_rules import judge_urls, site_rule, word_rule


@pytest.mark.parametrize("url, host, path, rule, verdict", [
    ("http://a.net/x", "a.net", "/x", "net/", "block"),
    ("http://WWW.Example.NET/en/1?q=/de/", "www.example.net", "/en/1", "example.net/en/", "allow"),
    ("http://example.net/EN/1", "example.net", "/EN/1", "net/", "block"),
    ("http://notexample.net/en/1", "notexample.net", "/en/1", "net/", "block"),
    ("https://a.net", "a.net", "", None, "allow"),
    ("https://a.net?x=/", "a.net", "", None, "allow"),
    ("https://example.com/de/", "example.com", "/de/", "example.com/de/", "block"),
    ("https://example.com/de", "example.com", "/de", None, "allow"),
    ("https://x.org/fr/a#b", "x.org", "/fr/a", "org/fr/", "allow"),
    ("https://m.free-bets.example.org/fr/a", "m.free-bets.example.org", "/fr/a", "org/fr/", "allow"),
    ("https://m.free-bets.example.org/en", "m.free-bets.example.org", "/en", None, "block"),
    ("https://adsorb.example.org/en", "adsorb.example.org", "/en", None, "allow"),
    ("no address", "", "", None, "allow"),
    ("http://a.com/p://b.net/", "a.com", "/p://b.net/", None, "allow"),
    (None, "", "", None, "allow"),
])
def test_one_address(spark, url, host, path, rule, verdict):
    pages = spark.createDataFrame([(1, url, "x", "x")], "page_id long, url string, host string, word string")
    assert [tuple(r) for r in judge_urls(pages).collect()] == [(1, host, path, rule, verdict)]


def test_repeated_pages_own_rules_and_no_rows(spark):
    pages = spark.createDataFrame([(1, "http://a.b/c-d"), (1, "http://a.b/c-d"), (2, "http://c-d.b/")],
                                  "page_id long, url string")
    rules = [site_rule("a.b/c", "block"), word_rule("c", "d", verdict="review")]
    got = [(r.page_id, r.rule, r.verdict) for r in judge_urls(pages, rules).collect()]
    assert sorted(got, key=str) == [(1, "a.b/c", "block"), (1, "a.b/c", "block"), (2, None, "review")]
    assert judge_urls(pages.limit(0)).count() == 0
