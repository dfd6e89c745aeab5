"""Tests for URL parsing and classification. All URLs are synthetic."""

from pyspark.sql.functions import lit

from balcao.llm.queries import SITE_RULES
from balcao.llm.urls import DEFAULT_TERM_BLOCKLIST, Rule, TermBlocklist, classify_urls
from balcao.session import literal_table
from tests.llm.corpus import collect_ordered

CASES = {
    None: ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    "example.com/en/casino": ("", "", None, "block"),
    "http://Example.COM/en/1?a=/b#c": (
        "example.com",
        "/en/1",
        "example.com/en/",
        "block",
    ),
    "http://m.example.com/en/": ("m.example.com", "/en/", "example.com/en/", "block"),
    "http://a.www.example.com/en/": (
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
    "http://casino.example.com/": ("casino.example.com", "/", "com/", "allow"),
    "http://example.com?u=x://b.net/es/": ("example.com", "", None, "allow"),
    "http://É.example.net/es/\nb": ("É.example.net", "/es/\nb", "net/es/", "block"),
    "http://example.net:80/fr/": ("example.net:80", "/fr/", None, "allow"),
    "http://free-bets.example/": ("free-bets.example", "/", None, "block"),
    "http://bets.example/bets/bets": ("bets.example", "/bets/bets", None, "allow"),
    "http://farm.example/free-range": ("farm.example", "/free-range", None, "allow"),
    "http://essex.example/alphabets": ("essex.example", "/alphabets", None, "allow"),
    "http://a.example/?"
    + "q=1&" * 50_000
    + "%43asino7": ("a.example", "/", None, "block"),
}


def pages(spark, urls):
    return literal_table(spark, enumerate(urls), "page_id long, url string").coalesce(1)


def test_classify_urls_uses_longest_rule_and_falls_back_to_term_blocklist(spark):
    urls = [*CASES, *CASES]
    conflicting_columns_df = pages(spark, urls).withColumns(
        {"host": lit(1), "verdict": lit(2)}
    )
    results = sorted(classify_urls(conflicting_columns_df, SITE_RULES).collect())
    assert [(row.host, row.path, row.rule, row.verdict) for row in results] == [
        CASES[url] for url in urls
    ]
    assert classify_urls(conflicting_columns_df.limit(0)).collect() == []


def test_first_rule_takes_precedence_on_equal_length(spark):
    rules = [Rule("block", "b.example", "/a"), Rule("allow", "example", "/abc")]
    pages_df = pages(spark, ["http://b.example/abc"])
    assert [
        collect_ordered(classify_urls(pages_df, ruleset), "verdict")
        for ruleset in (rules, rules[::-1])
    ] == [
        ["block"],
        ["allow"],
    ]


def test_blocklist_counts_distinct_whole_word_matches():
    assert DEFAULT_TERM_BLOCKLIST.hits("XXX.a/bet-bets_bets/better/free2") == (
        ["xxx"],
        ["bet", "bets", "free"],
        5,
    )
    assert TermBlocklist((), {}).hits("casino") == ([], [], 0)
