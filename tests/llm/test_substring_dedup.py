import random

import numpy as np
import pytest

from termgrid.llm import passage_routing, substring_dedup
from termgrid.llm.passage_routing import route_to_first_holders, find_seed_runs
from termgrid.llm.queries import repeated_passages
from termgrid.llm.substring_dedup import remove_repeated_passages
from termgrid.llm.suffix_automaton import SuffixAutomaton
from tests.llm.support import EDGE_CASE_DOCS, documents, words
from tests.support import (
    assert_matches_plain_sql,
    assert_same_rows,
    make_df,
    collect_tuples,
)


def make_repetitive_docs(seed, count):
    """Generate documents from a vocabulary small enough that windows repeat within and across documents."""
    rng = random.Random(seed)
    return [
        (
            rng.randrange(2 * count),
            " ".join(rng.choices("abcdef", k=rng.randint(0, 60))),
        )
        for _ in range(count)
    ]


def reference_removed_positions(docs, window):
    """Yield the word positions to remove from each document, using a brute-force comparison of all windows."""
    tokenized_docs = [
        words(text) if doc_id is not None else [] for doc_id, text in docs
    ]
    windows = [
        list(zip(*(tokens[offset:] for offset in range(window))))
        for tokens in tokenized_docs
    ]
    min_doc_id = {}
    for (doc_id, _), doc_windows in zip(docs, windows):
        for passage in doc_windows:
            min_doc_id[passage] = min(min_doc_id.get(passage, doc_id), doc_id)
    for (doc_id, _), doc_windows in zip(docs, windows):
        yield {
            start + offset
            for start, passage in enumerate(doc_windows)
            if min_doc_id[passage] < doc_id
            for offset in range(window)
        }


@pytest.mark.parametrize("seed", range(5))
def test_matching_statistics_match_naive_search(seed):
    docs = [
        (doc_id, text.replace("e", "a").replace("f", "b").encode())
        for doc_id, text in make_repetitive_docs(seed, 12)
    ]
    automaton = SuffixAutomaton.from_bytes(SuffixAutomaton.build(docs).to_bytes())
    for doc_id, text in docs:
        tokens, earlier_text = text.split(), b"|".join(
            other_text for other_id, other_text in docs if other_id < doc_id
        )
        expected = [
            max(
                end - start
                for start in range(end + 1)
                if b" ".join(tokens[start:end]) in earlier_text
            )
            for end in range(1, len(tokens) + 1)
        ]
        assert list(automaton.matching_statistics(tokens, doc_id)) == expected


def test_sample_documents_match_reference_sql(spark, corpus_dir):
    result = repeated_passages(spark, corpus_dir).toArrow()
    assert_matches_plain_sql(result, corpus_dir, "repeated_passages")
    assert max(result["n_removed"].to_pylist()) > 50


@pytest.mark.parametrize("small_shards", [False, True])
def test_edge_case_rows_and_skewed_passages_match_brute_force(
    spark, monkeypatch, small_shards
):
    if small_shards:
        monkeypatch.setattr(passage_routing, "BATCH_BYTES", 4000)
        monkeypatch.setattr(passage_routing, "SECTION_WINDOWS", 16)
        monkeypatch.setattr(substring_dedup, "SHARD_BYTES", 3000)
        monkeypatch.setattr(substring_dedup, "PROBE_BYTES", 1500)
    unique_words = [str(i) for i in range(70_000)]
    skewed_docs = [
        (1000 + i, f"own{i} a passage that so many texts share {i % 7}")
        for i in range(150)
    ]
    docs = [
        *EDGE_CASE_DOCS,
        *make_repetitive_docs(1, 150),
        *skewed_docs,
        (7, " ".join(unique_words[66_000:])),
        (8, " ".join(unique_words)),
    ]
    docs.append((2**42, EDGE_CASE_DOCS[-2][1][5000:9000]))
    expected = [
        (
            doc_id,
            len(words(text)),
            len(removed),
            [
                word
                for position, word in enumerate(words(text))
                if position not in removed
            ],
        )
        for (doc_id, text), removed in zip(docs, reference_removed_positions(docs, 5))
    ]
    actual = collect_tuples(
        remove_repeated_passages(documents(spark, docs), window=5).drop("spans")
    )
    assert_same_rows([(*row[:3], words(row[3])) for row in actual], expected)


def test_removes_spans_with_trailing_whitespace_and_preserves_other_text(spark):
    docs = [
        (1, "a b c d"),
        (2, " x\na  b\tc d y\n\nb c z a b c"),
        (3, "A b c\n"),
        (4, "d y b"),
    ]
    actual = collect_tuples(
        remove_repeated_passages(documents(spark, docs), window=3).select(
            "doc_id", "spans.start", "text"
        )
    )
    assert sorted(actual) == [
        (1, [], "a b c d"),
        (2, [1, 9], " x\ny\n\nb c z "),
        (3, [], "A b c\n"),
        (4, [0], ""),
    ]


@pytest.mark.parametrize(("window", "seed_words"), [(1, 1), (5, 3), (5, 5), (13, 7)])
def test_each_window_belongs_to_one_run_and_equal_windows_share_a_seed(
    window, seed_words
):
    tokenized_docs = [
        text.translate(str.maketrans("cdef", "aaab")).encode().split()
        for _, text in make_repetitive_docs(2, 60)
    ]
    positions, seed_by_window = [], {}
    for row, run_start, num_windows, seed in zip(
        *find_seed_runs(tokenized_docs, window, seed_words)
    ):
        for start in range(run_start, run_start + num_windows):
            positions.append((row, start))
            assert (
                seed_by_window.setdefault(
                    tuple(tokenized_docs[row][start : start + window]), seed
                )
                == seed
            )
    assert positions == [
        (row, start)
        for row, tokens in enumerate(tokenized_docs)
        for start in range(len(tokens) - window + 1)
    ]


def test_routing_false_positives_are_not_removed(spark):
    original = [f"w{i}" for i in range(600)]
    edited = ["other" if i % 13 == 0 else word for i, word in enumerate(original)]
    docs = [(1, " ".join(original)), (2, " ".join(edited))]
    texts_df = make_df(spark, docs, "doc_id bigint, text string").selectExpr(
        "doc_id", "0L text_key", "binary(text) text"
    )
    assert route_to_first_holders(texts_df, 13).filter("NOT is_reference").count() > 20
    assert collect_tuples(
        remove_repeated_passages(documents(spark, docs)).select("n_removed")
    ) == [(0,), (0,)]


def test_hash_collisions_cause_no_false_positives_or_negatives(spark, monkeypatch):
    monkeypatch.setattr(
        passage_routing, "_word_hashes", lambda tokens: np.zeros(len(tokens), np.uint64)
    )
    docs = [
        (doc_id, " ".join(f"w{doc_id % 20}-{i}" for i in range(30)))
        for doc_id in range(25)
    ]
    actual = collect_tuples(
        remove_repeated_passages(documents(spark, docs)).select("doc_id", "n_removed")
    )
    assert sorted(actual) == [(doc_id, 30 * (doc_id >= 20)) for doc_id in range(25)]


def test_empty_table_returns_no_rows(spark):
    assert collect_tuples(remove_repeated_passages(documents(spark, []))) == []
