import math
import random
from collections import Counter, defaultdict

from pyspark.sql.functions import col, lit

from termgrid.llm import splitting_tree
from termgrid.llm.mixing import DataMixture, assign_cyclic_weights
from termgrid.llm.queries import source_mix
from termgrid.llm.splitting_tree import (
    assign_blocks_to_shards,
    multivariate_hypergeometric,
)
from tests.llm.support import EDGE_CASE_DOCS, documents, words
from tests.support import assert_same_rows, make_df, collect_tuples

SCHEMA = "doc_id bigint, text string, source string"


def reference_targets(source_sizes, weights):
    """Compute per-source targets by capping sources and redistributing the excess until none exceeds its cap."""
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        words_per_weight = (sum(source_sizes.values()) - sum(capped.values())) / sum(
            uncapped.values()
        )
        over_cap = {
            source: 3.0 * source_sizes[source]
            for source in uncapped
            if words_per_weight * uncapped[source] > 3 * source_sizes[source]
        }
        if not over_cap:
            return defaultdict(
                float,
                capped
                | {
                    source: words_per_weight * weight
                    for source, weight in uncapped.items()
                },
            )
        capped |= over_cap


def assert_usage_matches_targets(usage, docs, weights):
    source_sizes = Counter()
    max_doc_sizes = Counter()
    sampled_totals = Counter()
    for _, text, source in docs:
        source_sizes[source] += len(words(text))
        max_doc_sizes[source] = max(max_doc_sizes[source], len(words(text)))
    targets = reference_targets(source_sizes, weights)
    expected = [
        (doc_id, len(words(text)), source_sizes[source], targets[source])
        for doc_id, text, source in docs
    ]
    assert_same_rows([row[:4] for row in usage], expected)
    source_by_doc_id = {doc_id: source for doc_id, _, source in docs}
    for doc_id, doc_size, source_size, target, sampled_words, _ in usage:
        epochs = target / (source_size or 1)
        assert sampled_words in (
            doc_size * math.floor(epochs),
            doc_size * math.ceil(epochs),
        )
        sampled_totals[source_by_doc_id[doc_id]] += sampled_words
    assert all(
        abs(sampled_totals[source] - targets[source]) <= max_doc_sizes[source] / 2
        for source in source_sizes
    )


def test_samples_follow_multivariate_hypergeometric_distribution(spark):
    counts, num_trials = [5, 0, 3, 8], 20_000
    sample_col = multivariate_hypergeometric(
        lit(counts).cast("array<bigint>"), lit(6).cast("bigint"), col("id")
    )
    outcome_counts = Counter(
        tuple(row[0])
        for row in collect_tuples(spark.range(num_trials).select(sample_col))
    )
    assert {sum(outcome) for outcome in outcome_counts} == {6}
    for outcome, observed in outcome_counts.items():
        expected = (
            num_trials
            * math.prod(map(math.comb, counts, outcome))
            / math.comb(sum(counts), 6)
        )
        assert expected > 0 and abs(observed - expected) < 4 * math.sqrt(expected) + 2


def test_assigns_each_block_once_and_balances_shards(spark, monkeypatch):
    monkeypatch.setattr(splitting_tree, "SOURCES_PER_TREE", 3)
    monkeypatch.setattr(splitting_tree, "LEVELS_PER_PASS", 2)
    quotas = {"a": 4000, "b": 1001, "c": 0, "d": 1, "e": 77, "f": 3}
    assignments = collect_tuples(
        assign_blocks_to_shards(
            make_df(spark, quotas.items(), "source_key string, quota bigint"),
            depth=3,
            seed=1,
        )
    )
    assert sorted(row[:2] for row in assignments) == [
        (key, block) for key, quota in quotas.items() for block in range(quota)
    ]
    assert (
        sorted(Counter(shard for _, _, shard in assignments).values())
        == [635] * 6 + [636] * 2
    )
    assert all(
        85 < num_blocks < 165
        for num_blocks in Counter(
            shard for key, _, shard in assignments if key == "b"
        ).values()
    )


def test_sample_sources_reach_targets(spark, corpus_dir, corpus):
    docs = [(doc["doc_id"], doc["text"], doc["source"]) for doc in corpus]
    weights = {
        source: 1 + i % 3 for i, source in enumerate(sorted({doc[2] for doc in docs}))
    }
    assert_usage_matches_targets(
        collect_tuples(source_mix(spark, corpus_dir)), docs, weights
    )


def test_cyclic_weights_sort_null_source_last(spark):
    sources_df = make_df(
        spark, [(None,), ("é",), ("b",), ("",), ("B",), ("b",)], "source string"
    )
    assert dict(collect_tuples(assign_cyclic_weights(sources_df, [1, 2, 3]))) == {
        "": 1,
        "B": 2,
        "b": 3,
        "é": 1,
        None: 2,
    }


def test_mixing_is_deterministic_with_edge_cases_skew_and_capped_sources(
    spark, tiny_tasks
):
    rng = random.Random(1)
    sources = ["hot"] * 300 + [None] * 60 + ["small"] * 20 + ["tiny", "unweighted"]
    docs = [
        (doc_id, "word " * rng.randint(1, 400), source)
        for doc_id, source in enumerate(sources)
    ]
    docs += [(*doc, "odd") for doc in EDGE_CASE_DOCS] + [(1000, None, "wordless")]
    weights = {"hot": 1, None: 1, "small": 3, "tiny": 2, "odd": 2, "wordless": 3}
    weights_df = make_df(spark, weights.items(), "source string, weight bigint")
    docs_df = documents(spark, docs, SCHEMA)
    usage = collect_tuples(DataMixture(docs_df, weights_df, block_size=500).usage())
    assert_usage_matches_targets(usage, docs, weights)

    mixed_df = DataMixture(
        docs_df.repartition(5, "text"), weights_df, block_size=500
    ).documents(shard_column="part")
    assert mixed_df.columns == [*docs_df.columns, "part"]
    sampled_rows = collect_tuples(mixed_df.select("doc_id", "part"))
    assert Counter(row[0] for row in sampled_rows) == Counter(
        row[0] for row in usage for _ in range(row[4] // (row[1] or 1))
    )
    assert len({row[1] for row in sampled_rows}) > 40
    assert Counter(sampled_rows) == Counter(
        (row[0], int(shard)) for row in usage for shard in row[5].split()
    )


def test_empty_input_returns_no_rows(spark):
    empty_df = documents(spark, [], SCHEMA)
    assert (
        collect_tuples(
            DataMixture(empty_df, assign_cyclic_weights(empty_df, [1, 2])).usage()
        )
        == []
    )
