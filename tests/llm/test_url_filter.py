"""Tests for URL filtering. All URLs and sites are synthetic."""

import random
import re
from urllib.parse import unquote_plus

import pyarrow.parquet as pq
import pytest

from termgrid.llm.queries import URL_RULES, url_verdicts
from termgrid.llm.url_filter import Rule, classify_urls, filter_allowed_urls
from termgrid.llm.url_vocabulary import DEFAULT_VOCABULARY, Term, UrlVocabulary
from tests.llm.support import ascii_lower, documents
from tests.support import assert_same_rows, collect_tuples

SCHEMA = "page_id bigint, url string"
COLUMNS = ["page_id", "host", "path", "rule", "verdict"]


def reference_term_hits(url, terms):
    """Return each term occurrence whose in-word prefix and suffix consist of whole terms; `anywhere` terms always match."""
    is_term_sequence = re.compile(
        f"({'|'.join(term.text for term in terms)})*"
    ).fullmatch
    return [
        term
        for word in re.findall(r"[^\W\d_]+", url.lower())
        for term in terms
        for start in range(len(word))
        if word.startswith(term.text, start)
        if term.anywhere
        or is_term_sequence(word[:start])
        and is_term_sequence(word[start + len(term.text) :])
    ]


def reference_verdict(page_id, url):
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host = host_and_path.split("/")[0]
    host, path = ascii_lower(host), host_and_path[len(host) :]
    matching_rules = [
        rule
        for rule in URL_RULES
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    if matching_rules:
        rule = max(matching_rules, key=lambda r: len(r.host + r.path))
        return page_id, host, path, rule.host + rule.path, rule.verdict
    terms = set(reference_term_hits(unquote_plus(url or ""), DEFAULT_VOCABULARY.terms))
    is_rejected = (
        any(term.strict for term in terms)
        or len(terms) >= 2
        and sum(term.weight for term in terms) >= 4
    )
    return page_id, host, path, None, "block" if is_rejected else "allow"


@pytest.mark.parametrize(
    ("url", "terms", "is_rejected"),
    [
        ("http://essex.example/alphabet/specialist", [], False),
        ("http://example.org/WAREZ/", ["warez"], True),
        ("http://myviagrashop.example", ["viagra"], True),
        ("http://example.org/wiki/Casino_Royale", ["casino"], False),
        ("http://casino.example/casino/casino", ["casino"], False),
        ("http://example.org/buy-cheap-boots", ["buy", "cheap"], False),
        ("http://freebets24.example", ["bets", "free"], True),
        ("http://carefreebets.example/freebetsy", [], False),
        ("http://example.org/ébets-win", ["win"], False),
    ],
)
def test_rejects_on_one_strict_term_or_multiple_distinct_soft_terms(
    url, terms, is_rejected
):
    result = DEFAULT_VOCABULARY.searcher()(url)
    assert (result.terms, result.is_rejected) == (terms, is_rejected)


def test_overlapping_term_counts_match_naive_search():
    terms = [
        Term("ab", 1),
        Term("aba", 2),
        Term("b", 3),
        Term("cc", strict=True),
        Term("ca", 5, anywhere=True),
    ]
    search = UrlVocabulary(terms).searcher()
    rng = random.Random(0)
    for _ in range(3000):
        url = "".join(rng.choices("aabbBc-1", k=rng.randint(0, 14)))
        hits = reference_term_hits(url, terms)
        strict_hits = sum(term.strict for term in hits)
        weight = sum(term.weight for term in set(hits))
        matched_terms = sorted({term.text for term in hits})
        assert search(url)[:4] == (
            strict_hits,
            len(hits) - strict_hits,
            weight,
            matched_terms,
        ), url


def test_sample_pages_match_reference_filter(spark, data_root, capsys):
    pages = collect_tuples(
        pq.read_table(data_root / "sf0.01/pages.parquet", columns=["page_id", "url"])
    )
    verdicts_df = url_verdicts(spark, str(data_root / "sf0.01"))
    actual = collect_tuples(verdicts_df.select(*COLUMNS))
    assert verdicts_df.columns[:5] == COLUMNS
    assert_same_rows(actual, [reference_verdict(*page) for page in pages])
    assert {verdict for *_, rule, verdict in actual if rule is None} == {
        "allow",
        "block",
    }
    verdicts_df.explain()
    plan = capsys.readouterr().out
    assert (
        plan.count("ArrowEvalPython") == 1
        and "Exchange" not in plan
        and "html" not in plan
    )


def test_handles_edge_case_urls(spark):
    urls = [
        *[
            None,
            "",
            "://",
            "example.net/en/",
            "casino-win.example",
            "http://net/",
            "http://a.net",
            "http://a.net?/",
        ],
        *[
            "http://planet/",
            "HTTP://WWW.Example.NET/en/x",
            "http://example.net/EN/",
            "http://badexample.net/en/",
        ],
        *[
            "http://a.net:80/",
            "http://İ.É.org/fr/é",
            "x?u=http://a.net/b#://c",
            "http://a.org/fr\n/",
            "a://b://c.net/",
        ],
        *[
            "http://a.org/100%/%77arez",
            "http://a.org/%ff%-1",
            "http://a.org/fr/warez",
            "http://a.org/?q=free+bets",
        ],
    ]
    rows = [*enumerate(urls), (None, urls[-1]), (None, urls[-1])]
    pages_df = documents(spark, rows, SCHEMA).selectExpr(
        "*", "1 AS host", "2 AS VERDICT", "3 AS found"
    )
    expected = [reference_verdict(*row) for row in rows]
    assert_same_rows(
        collect_tuples(
            classify_urls(pages_df, URL_RULES, DEFAULT_VOCABULARY).select(*COLUMNS)
        ),
        expected,
    )
    allowed_df = filter_allowed_urls(pages_df, URL_RULES, DEFAULT_VOCABULARY)
    assert allowed_df.columns == pages_df.columns
    assert_same_rows(
        collect_tuples(allowed_df.select("page_id", "host")),
        [(row[0], 1) for row in expected if row[4] == "allow"],
    )


def test_scans_very_long_url_without_truncation(spark):
    pages_df = documents(
        spark, [(1, f"http://a.org/{'bet' * 200_000}/{'x' * 1_000_000}#warez")], SCHEMA
    )
    result_df = classify_urls(pages_df, [], DEFAULT_VOCABULARY).select(
        "verdict", "strict_hits", "soft_hits", "soft_weight"
    )
    assert collect_tuples(result_df) == [("block", 1, 200_000, 2)]


def test_rule_length_ties_prefer_longer_host_then_block_verdict(spark):
    rules = [
        Rule("org", "/ab", "block"),
        Rule("a.org", "/", "allow"),
        Rule("b", "", "allow"),
        Rule("b", "", "block"),
    ]
    pages_df = documents(spark, [(1, "http://a.org/ab"), (2, "http://b")], SCHEMA)
    result_df = classify_urls(pages_df, rules, UrlVocabulary([])).select(
        "rule", "verdict"
    )
    assert sorted(collect_tuples(result_df)) == [("a.org/", "allow"), ("b", "block")]


def test_handles_empty_table_and_rejects_invalid_config(spark):
    pages_df = documents(spark, [], SCHEMA)
    assert collect_tuples(classify_urls(pages_df, URL_RULES, DEFAULT_VOCABULARY)) == []
    with pytest.raises(ValueError, match="verdict"):
        classify_urls(pages_df, [Rule("org", "/", "deny")], DEFAULT_VOCABULARY)
    with pytest.raises(ValueError, match="distinct"):
        UrlVocabulary([Term("bet", 1), Term("BET", 2)])
