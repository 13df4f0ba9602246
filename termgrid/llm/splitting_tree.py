"""Distribute exact block quotas across shards as a uniform shuffle would, without shuffling all blocks.

The root of a binary tree over the shards holds every source's quota. Each node assigns its left child a
multivariate hypergeometric sample whose size is the capacity of that child's shards, and its right child
the remainder. Each node is one row, and all sampling uses hash-based SQL expressions, so results are
deterministic.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    ceil,
    col,
    expr,
    greatest,
    least,
    lit,
    ln,
    sequence,
    shiftrightunsigned,
    size,
    sqrt,
    struct,
    when,
    xxhash64,
)

from termgrid.llm.frames import let
from termgrid.operators.ordering import with_running_totals
from termgrid.session import get_shuffle_partitions
from termgrid.storage.scratch import materialize

# Maximum number of sources per node. Additional sources form additional trees over the same shards.
SOURCES_PER_TREE = 256

# Number of tree levels that a task expands before the nodes are materialized and repartitioned.
LEVELS_PER_PASS = 6

# A prime larger than any quota, so multiplying by it modulo the quota permutes the block indices.
PERMUTATION_PRIME = 2**61 - 1


def assign_blocks_to_shards(quotas: DataFrame, depth: int, seed: int) -> DataFrame:
    """Assign blocks 0 to ``quota`` - 1 of each source to shards, returning ``source_key``, ``block`` and ``shard``.

    There are ``2 ** depth`` shards, and their block counts differ by at most one.
    """
    nodes = _build_root_nodes(quotas.filter("quota > 0").select("source_key", "quota"))
    for level in range(depth):
        nodes = _split_nodes(nodes, 2**depth, 2 ** (depth - level - 1), seed)
        if (level + 1) % LEVELS_PER_PASS == 0 or level + 1 == depth:
            nodes = materialize(nodes).repartition(
                get_shuffle_partitions(quotas.sparkSession), "tree", "shard"
            )

    allocations = nodes.selectExpr("shard", "inline(shares)").filter("blocks > 0")
    positions = allocations.selectExpr(
        "*", "explode(sequence(first, first + blocks - 1)) AS position"
    )
    permutation_sql = f"pmod(cast(position AS decimal(19)) * {PERMUTATION_PRIME} + xxhash64(source_key, {seed}), quota)"
    return positions.selectExpr(
        "source_key", f"cast({permutation_sql} AS bigint) AS block", "shard"
    )


def hypergeometric(
    population: Column, successes: Column, draws: Column, seed: Column
) -> Column:
    """Sample how many of the ``successes`` in ``population`` appear in ``draws`` draws without replacement.

    Uses the Gumbel-max trick: the result is the outcome that maximizes log probability plus Gumbel noise.
    Outcomes more than ``max_deviation`` from the mean are skipped; by Hoeffding's bound, their total
    probability is below 1e-21.
    """
    mean = (draws.cast("double") * successes / greatest(population, lit(1))).cast(
        "bigint"
    )
    max_deviation = ceil(5 * sqrt(least(successes, draws))) + 1
    lower_bound = greatest(lit(0), draws + successes - population, mean - max_deviation)
    upper_bound = least(successes, draws, mean + max_deviation)

    def make_state(log_odds: Column, score: Column, outcome: Column) -> Column:
        return struct(
            log_odds.alias("log_odds"), score.alias("score"), outcome.alias("outcome")
        )

    def update_argmax(acc: Column, k: Column) -> Column:
        uniform = (shiftrightunsigned(xxhash64(seed, k), 12) + 0.5) / 2.0**52
        pmf_ratio = (
            (successes - k)
            / (k + 1)
            * (draws - k)
            / (population - successes - draws + k + 1)
        )
        return let(
            acc["log_odds"] - ln(-ln(uniform)),
            lambda score: make_state(
                acc["log_odds"] + ln(pmf_ratio),
                greatest(score, acc["score"]),
                when(score > acc["score"], k).otherwise(acc["outcome"]),
            ),
        )

    return aggregate(
        sequence(lower_bound, upper_bound),
        make_state(lit(0.0), lit(-1e300), lower_bound),
        update_argmax,
    )["outcome"]


def multivariate_hypergeometric(counts: Column, draws: Column, seed: Column) -> Column:
    """Sample per-category counts for ``draws`` draws without replacement, given category sizes in the ``counts`` array."""

    def make_state(
        remaining_population: Column, remaining_draws: Column, sampled_counts: Column
    ) -> Column:
        return struct(
            remaining_population.alias("unseen"),
            remaining_draws.alias("wanted"),
            sampled_counts.alias("drawn"),
        )

    def sample_category(acc: Column, count: Column) -> Column:
        return let(
            hypergeometric(
                acc["unseen"], count, acc["wanted"], xxhash64(seed, size(acc["drawn"]))
            ),
            lambda k: make_state(
                acc["unseen"] - count, acc["wanted"] - k, array_append(acc["drawn"], k)
            ),
        )

    total = aggregate(counts, lit(0).cast("bigint"), lambda acc, count: acc + count)
    return aggregate(
        counts, make_state(total, draws, array().cast("array<bigint>")), sample_category
    )["drawn"]


def _build_root_nodes(quotas: DataFrame) -> DataFrame:
    """Build one root node per tree. Blocks occupy consecutive slots, and a tree covers [``tree_start``, ``tree_end``)."""
    with_offsets = with_running_totals(
        quotas, [], ["source_key"], {"sources": lit(1), "slots": col("quota")}
    )
    return with_offsets.groupBy(expr(f"sources div {SOURCES_PER_TREE} AS tree")).agg(
        expr("min(slots) AS tree_start"),
        expr("max(slots + quota) AS tree_end"),
        expr("0 AS shard"),
        expr(
            "sort_array(collect_list(struct(source_key, quota, 0L AS first, quota AS blocks))) AS shares"
        ),
    )


def _split_nodes(
    nodes: DataFrame, num_shards: int, child_shards: int, seed: int
) -> DataFrame:
    """Split each node into two children that cover ``child_shards`` shards each.

    A node's shard range starts at ``shard``. Slot n belongs to shard n mod ``num_shards``.
    """

    def count_left_slots_before(slot_col: str) -> Column:
        return expr(
            f"{slot_col} div {num_shards} * {child_shards} + least(greatest({slot_col} % {num_shards} - shard, 0), {child_shards})"
        )

    left_capacity = count_left_slots_before("tree_end") - count_left_slots_before(
        "tree_start"
    )
    node_seed = xxhash64("tree", "shard", lit([child_shards, seed]))
    left_counts = multivariate_hypergeometric(
        col("shares.blocks"), left_capacity, node_seed
    )
    shares_template = "zip_with(shares, drawn, (s, n) -> struct(s.source_key, s.quota, {} AS first, {} AS blocks))"
    left_sql = shares_template.format("s.first", "n")
    right_sql = shares_template.format("s.first + n", "s.blocks - n")
    return nodes.withColumn("drawn", left_counts).selectExpr(
        "tree",
        "tree_start",
        "tree_end",
        f"stack(2, shard, {left_sql}, shard + {child_shards}, {right_sql}) AS (shard, shares)",
    )
