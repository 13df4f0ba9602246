import random
import re
import statistics
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql.functions import col, desc, spark_partition_id

from termgrid.operators.copies import DeduplicatedRecords
from termgrid.operators.ordering import (
    compute_exact_medians,
    build_ordered_pairs,
    top_k_per_group,
    with_position,
    with_running_totals,
)
from termgrid.operators.skew import balanced_join, skewed_lookup_join, salted_lookup
from tests.support import assert_same_rows, make_df, collect_tuples

_rng = random.Random(3)
ROWS = [
    (i, _rng.choice(["hot", f"k{_rng.randint(0, 40)}"]), _rng.randint(-50, 50))
    for i in range(1200)
]


@pytest.fixture
def rows(spark, tiny_tasks):
    return make_df(spark, ROWS, "line_id bigint, key string, value bigint")


@pytest.fixture
def no_automatic_broadcast(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def max_partition_share(joined_df):
    key_partitions = collect_tuples(joined_df.select("key", spark_partition_id()))
    hot_key_counts = Counter(
        partition_id for key, partition_id in key_partitions if key == "hot"
    )
    return max(hot_key_counts.values()) / hot_key_counts.total()


def test_positions_are_consecutive_across_partitions(rows):
    numbered_df = with_position(rows, [desc("value"), "line_id"], "position", start=0)
    assert len(numbered_df.inputFiles()) > 1
    expected = [
        (*row, position)
        for position, row in enumerate(sorted(ROWS, key=lambda row: (-row[2], row[0])))
    ]
    assert_same_rows(collect_tuples(numbered_df), expected)


def test_running_totals_carry_over_when_group_spans_partitions(rows):
    totals_df = with_running_totals(
        rows, ["key"], ["line_id"], {"total": col("value")}, {"high": col("value")}
    )
    assert len(totals_df.inputFiles()) > 2
    preceding = [
        [value for line_id, key, value in ROWS[: row[0]] if key == row[1]]
        for row in ROWS
    ]
    assert_same_rows(
        collect_tuples(totals_df),
        [
            (*row, sum(values), max(values, default=None))
            for row, values in zip(ROWS, preceding)
        ],
    )


def test_exact_medians(rows):
    medians_df = compute_exact_medians(
        rows.groupBy("key", "value").count(), ["key"], "value", "count"
    )
    keys = {key for _, key, _ in ROWS}
    assert dict(collect_tuples(medians_df)) == {
        key: statistics.median(row[2] for row in ROWS if row[1] == key) for key in keys
    }


def test_ordered_pairs(rows):
    expected = combinations(sorted({key for _, key, _ in ROWS}), 2)
    assert_same_rows(
        collect_tuples(build_ordered_pairs(rows.select("key").distinct(), "key")),
        expected,
    )


def test_balanced_join_distributes_hot_key_and_emits_each_pair_once(rows):
    right_df = rows.filter("line_id < 60").selectExpr("key", "line_id AS other")
    joined_df = balanced_join(rows, right_df, ["key"])
    expected = [(a[0], b[0]) for a in ROWS for b in ROWS[:60] if a[1] == b[1]]
    assert sorted(collect_tuples(joined_df.select("line_id", "other"))) == expected
    assert max_partition_share(joined_df) < 0.2


def test_lookup_joins_distribute_hot_key_across_partitions(
    rows, no_automatic_broadcast
):
    key_counts = Counter(key for _, key, _ in ROWS)
    for joined_df in (
        salted_lookup(rows, rows.groupBy("key").count(), ["key"], "count"),
        skewed_lookup_join(
            rows.repartition(4, "line_id"), rows.groupBy("key").count(), "key", "count"
        ),
    ):
        assert_same_rows(
            collect_tuples(joined_df.select("line_id", "count")),
            [(line_id, key_counts[key]) for line_id, key, _ in ROWS],
        )
        assert max_partition_share(joined_df) < 0.6


def test_salts_all_hot_keys_when_too_many_to_broadcast(
    spark, tiny_tasks, no_automatic_broadcast
):
    df = spark.range(8000).selectExpr("id", "id % 20 AS key")
    joined_df = salted_lookup(df, df.groupBy("key").count(), ["key"], "count")
    key_partition_counts = Counter(
        collect_tuples(joined_df.select("key", spark_partition_id()))
    )
    assert (
        key_partition_counts.total() == 8000
        and max(key_partition_counts.values()) < 300
    )


def test_large_top_k_is_limited_per_partition_first(spark, capsys):
    top_k_df = top_k_per_group(
        spark.range(0, 9000, 1, 4).selectExpr("id", "id % 2 AS key"),
        ["key"],
        ["id"],
        1001,
    )
    assert sorted(collect_tuples(top_k_df)) == [
        (i, i % 2, i // 2 + 1) for i in range(2002)
    ]
    top_k_df.explain()
    assert re.search(r"hashpartitioning\(key#\w+, _task", capsys.readouterr().out)


def test_duplicates_inherit_result_of_their_representative(rows):
    deduplicated = DeduplicatedRecords(rows, ["key"])
    key_counts = Counter(key for _, key, _ in ROWS)
    expanded_df = deduplicated.unfold(
        deduplicated.distinct.select("line_id", "copies")
    ).select("line_id", "value", "copies")
    assert_same_rows(
        collect_tuples(expanded_df),
        [(line_id, value, key_counts[key]) for line_id, key, value in ROWS],
    )
