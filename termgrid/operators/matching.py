"""Distributed greedy one-to-one matching, best pairs first, without collecting all pairs in one task.

A pair that is the best remaining one for both its records is always part of the greedy matching
(Preis 1999; Blelloch et al. 2012), which resolves most records at once. The remaining pairs are sorted
by connected component and then by priority, and split into equal-sized chunks. In each iteration, every
chunk resolves the pairs that do not depend on an earlier chunk. A chain of increasingly better pairs
therefore takes one iteration per chunk, not per pair.

Records with many duplicates stay collapsed into a *group*: they have the same pairs, and differ only in that
the lowest unmatched ``line_id``, the group's *head*, is matched first. Groups are matched in bulk, by rank.
"""

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    desc,
    explode,
    expr,
    lit,
    when,
    xxhash64,
)

from termgrid import limits
from termgrid.operators.components import connected_components
from termgrid.operators.ordering import with_position, with_running_totals
from termgrid.operators.pairs import as_left, as_right, symmetrize_pairs, split_sides
from termgrid.operators.skew import find_hot_keys, salted_join, salted_lookup
from termgrid.storage.scratch import Workspace, materialize, materialize_observed

MATCH_SCHEMA = (
    "left_line_id bigint, right_line_id bigint, distance double, similarity double"
)
GROUP_KEY = ["side", "group_id"]
EDGE_COLUMNS = ["left_group_id", "right_group_id", "distance", "similarity"]

# Groups with up to this many duplicates are always expanded into individual records.
BULK_COPIES = 3

# Larger groups are expanded up to the highest of these thresholds at which all pairs still fit in one chunk.
GROUP_SIZE_THRESHOLDS = (1, BULK_COPIES, 10, 30, 100, 1000, math.inf)


def greedy_matching(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Keep each pair whose records are both unmatched, in order of similarity descending, distance, left and right id.

    ``pairs`` links groups, each identified by its lowest ``line_id``. ``members`` lists the ``side``,
    ``line_id`` and group (``first_id``) of all records.
    """
    with Workspace() as workspace:
        edges = materialize(
            pairs.select(
                "left_line_id", "right_line_id", "distance", "similarity"
            ).toDF(*EDGE_COLUMNS)
        )
        matches = [materialize(_match_mutual_best(edges))]
        unmatched = _drop_matched(
            members.selectExpr("side", "first_id AS group_id", "line_id"), matches[0]
        )
        edges, edge_counts = _get_active_edges(
            edges.withColumn("component", lit(0)), unmatched
        )
        edges, max_edges = _with_components(edges), max(
            edge_counts[BULK_COPIES], limits.ROWS_PER_TASK
        )
        while edge_counts[1]:
            max_group_size = max(
                group_size
                for group_size, num_edges in edge_counts.items()
                if num_edges <= max_edges
            )
            if edge_counts[max_group_size] > edge_counts[1]:
                edges, unmatched = _expand_groups(edges, unmatched, max_group_size)
            else:
                new_matches = [_decide_in_pieces(edges)]
                if edge_counts[math.inf] > edge_counts[1]:
                    new_matches += [
                        _match_in_bulk(edges, unmatched),
                        *_match_tied_groups(edges, unmatched),
                    ]
                matches.append(
                    materialize(reduce(DataFrame.union, new_matches).distinct())
                )
                unmatched = _drop_matched(unmatched, matches[-1])
            edges, edge_counts = _get_active_edges(edges, unmatched)
            workspace.keep_only(edges, unmatched, *matches)
        workspace.keep_only(*matches)
    return reduce(DataFrame.union, matches)


def _drop_matched(records: DataFrame, matches: DataFrame) -> DataFrame:
    return materialize(
        records.join(
            symmetrize_pairs(matches, ["line_id"]), ["side", "line_id"], "left_anti"
        )
    )


def _get_active_groups(edges: DataFrame, unmatched: DataFrame) -> DataFrame:
    """Return the groups with an edge and an unmatched record, with their ``degree``, ``head`` and unmatched ``copies``."""
    degrees = (
        symmetrize_pairs(edges, ["group_id"])
        .groupBy(*GROUP_KEY)
        .agg(expr("count(*) AS degree"))
    )
    return (
        unmatched.groupBy(*GROUP_KEY)
        .agg(expr("min(line_id) AS head"), expr("count(*) AS copies"))
        .join(degrees, GROUP_KEY)
    )


def _join_groups_to_edges(edges: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the edges between ``groups`` with both endpoints' columns. High-degree groups are salted to avoid skew."""
    groups, metrics = materialize_observed(groups, most=F.max("degree"))
    edges = edges.select(*EDGE_COLUMNS, "component")
    for prefix, side_groups in zip(("left", "right"), split_sides(groups)):
        side_groups = (as_left if prefix == "left" else as_right)(side_groups)
        join_key = [f"{prefix}_group_id"]
        edges = salted_join(
            edges,
            side_groups,
            join_key,
            find_hot_keys(side_groups, join_key, f"{prefix}_degree", metrics["most"]),
        )
    return edges


def _get_active_edges(
    edges: DataFrame, unmatched: DataFrame
) -> tuple[DataFrame, dict[float, float]]:
    """Return the edges between groups with unmatched records, and the expanded edge count for each group size threshold."""

    def count_expanded_edges(size: float) -> Column:
        left, right = (
            when(col(name) <= size, col(name)).otherwise(1.0)
            for name in ("left_copies", "right_copies")
        )
        return F.sum(left * right)

    metric_exprs = {
        str(size): count_expanded_edges(size) for size in GROUP_SIZE_THRESHOLDS
    }
    edges, metrics = materialize_observed(
        _join_groups_to_edges(edges, _get_active_groups(edges, unmatched)),
        **metric_exprs,
    )
    return edges, {size: metrics[str(size)] or 0 for size in GROUP_SIZE_THRESHOLDS}


def _with_components(edges: DataFrame) -> DataFrame:
    """Label each edge with its ``component``. A node hash collision only merges two components, which is harmless."""
    node_ids = [
        xxhash64(lit(prefix), f"{prefix}_group_id") for prefix in ("left", "right")
    ]
    edges = edges.drop("component").withColumn("node", node_ids[0])
    components = connected_components(edges.select(*node_ids)).join(
        edges.groupBy("node").count(), "node"
    )
    return materialize(
        salted_lookup(edges, components, ["node"], "count").drop("node", "count")
    )


def _expand_groups(
    edges: DataFrame, unmatched: DataFrame, size: float
) -> tuple[DataFrame, DataFrame]:
    """Split groups of up to ``size`` records into singletons, and return the active edges and unmatched records."""
    members = salted_lookup(
        unmatched, _get_active_groups(edges, unmatched), GROUP_KEY, "copies"
    )
    new_group_id = when(col("copies") > size, col("group_id")).otherwise(col("line_id"))
    members = materialize(members.withColumn("part", new_group_id))
    edges = _join_groups_to_edges(
        edges,
        members.groupBy(*GROUP_KEY, "degree").agg(collect_set("part").alias("parts")),
    )
    for prefix in ("left", "right"):
        edges = edges.withColumn(f"{prefix}_group_id", explode(f"{prefix}_parts"))
    return edges, members.selectExpr("side", "part AS group_id", "line_id")


def _match_mutual_best(edges: DataFrame) -> DataFrame:
    """Match the heads of groups that are each other's first choice. Assumes no record has been matched yet."""
    directed_edges = symmetrize_pairs(edges, ["group_id"], *EDGE_COLUMNS)
    best_edge = expr(
        "min(struct(-similarity AS rank, distance, left_group_id, right_group_id, similarity)) AS choice"
    )
    choices = (
        directed_edges.groupBy(*GROUP_KEY)
        .agg(best_edge)
        .select(*(f"choice.{name}" for name in EDGE_COLUMNS))
    )
    mutual_best = (
        choices.groupBy(*EDGE_COLUMNS).count().filter("count = 2").drop("count")
    )
    return mutual_best.toDF("left_line_id", "right_line_id", "distance", "similarity")


def _decide_in_pieces(edges: DataFrame) -> DataFrame:
    """Return the matches between group heads that each chunk of the sorted edges can confirm independently."""
    sort_order = [
        "component",
        desc("similarity"),
        "distance",
        "left_head",
        "right_head",
    ]
    ranked_edges = with_position(edges, sort_order, "turn", start=0)
    ranked_edges = ranked_edges.withColumn(
        "piece", expr(f"turn div {limits.ROWS_PER_TASK}")
    )
    group_chunks = (
        symmetrize_pairs(ranked_edges, ["group_id"], "piece AS visited")
        .select(*GROUP_KEY, "visited")
        .distinct()
    )
    seen_in_earlier_chunk = group_chunks.withColumn(
        "first", F.min("visited").over(Window.partitionBy(*GROUP_KEY))
    ).filter("visited > first")

    # Nested functions are serialized with the job, so executors do not need this package installed.
    def match_chunk(chunk: pa.Table, unresolved_groups: pa.Table) -> pa.Table:
        chunk = chunk.sort_by("turn")
        states = []
        endpoints = []
        states_after_match = []
        for side, prefix in (("A", "left"), ("B", "right")):
            group_ids, group_indices = np.unique(
                chunk[f"{prefix}_group_id"].to_numpy(), return_inverse=True
            )
            endpoints.append((group_indices + len(states)).tolist())
            is_unresolved = np.isin(
                group_ids,
                unresolved_groups["group_id"].to_numpy()[
                    unresolved_groups["side"].to_numpy() == side
                ],
            )
            states += np.where(is_unresolved, "unknown", "free").tolist()
            states_after_match.append(
                np.where(
                    chunk[f"{prefix}_copies"].to_numpy() > 1, "unknown", "taken"
                ).tolist()
            )
        is_match = np.zeros(chunk.num_rows, bool)
        for row, (left, right) in enumerate(zip(*endpoints)):
            if states[left] == states[right] == "free":
                is_match[row], states[left], states[right] = (
                    True,
                    states_after_match[0][row],
                    states_after_match[1][row],
                )
            elif "taken" not in (states[left], states[right]):
                states[left] = states[right] = "unknown"
        matches = chunk.select(
            ["left_head", "right_head", "distance", "similarity"]
        ).filter(is_match)
        return matches.rename_columns(
            {"left_head": "left_line_id", "right_head": "right_line_id"}
        )

    return (
        ranked_edges.groupBy("piece")
        .cogroup(seen_in_earlier_chunk.groupBy("visited"))
        .applyInArrow(match_chunk, MATCH_SCHEMA)
    )


def _match_tied_groups(edges: DataFrame, unmatched: DataFrame) -> list[DataFrame]:
    """Match records by rank between two sets of groups that are each other's tied first choices.

    A set of groups is identified by the XOR of their hashes, so the set is never collected. Returns an
    empty list if no group has a tie for its first choice.
    """
    directed_edges = symmetrize_pairs(
        edges, ["group_id", "copies"], "struct(-similarity AS rank, distance) AS merit"
    )
    priority_levels = directed_edges.groupBy(*GROUP_KEY, "copies", "merit").agg(
        expr("bit_xor(xxhash64(other_group_id)) AS wanted"),
        expr("count(*) > 1 AS is_torn"),
    )
    choices = priority_levels.groupBy(*GROUP_KEY, "copies").agg(
        expr("min(struct(merit, wanted, is_torn)) AS choice")
    )
    choices, metrics = materialize_observed(
        choices.selectExpr(
            *GROUP_KEY, "copies", "choice.merit.*", "choice.wanted", "choice.is_torn"
        ),
        torn=F.max("is_torn"),
    )
    if not metrics["torn"]:
        return []
    choice_key = ["side", "rank", "distance", "wanted"]
    pools = choices.groupBy(*choice_key).agg(
        expr("bit_xor(xxhash64(group_id)) AS own"), expr("count(*) AS groups")
    )
    pooled_groups = salted_lookup(choices, pools, choice_key, "groups").selectExpr(
        "*",
        "if(side = 'A', own, wanted) AS left_pool",
        "if(side = 'A', wanted, own) AS right_pool",
    )
    pool_key = ["rank", "distance", "left_pool", "right_pool"]
    records = salted_lookup(unmatched, pooled_groups, GROUP_KEY, "copies").select(
        "side", *pool_key, "line_id"
    )
    left, right = split_sides(
        with_running_totals(records, ["side", *pool_key], ["line_id"], {"turn": lit(1)})
    )
    join_key = [*pool_key, "turn"]
    pairs = as_left(left, join_key).join(as_right(right, join_key), join_key)
    return [
        pairs.selectExpr(
            "left_line_id", "right_line_id", "distance", "-rank AS similarity"
        )
    ]


def _match_in_bulk(edges: DataFrame, unmatched: DataFrame) -> DataFrame:
    """Match the members of a large group, in order, to the records whose only first choice is that group.

    The queue of proposals is cut off at the group's first edge to a record that could still match elsewhere.
    """
    directed_edges = symmetrize_pairs(
        edges, ["group_id", "head", "copies"], "distance", "-similarity AS rank"
    )
    # Inverting the bits of the head reverses the order of tied edges, so the two aggregates agree only without a tie.
    choices = directed_edges.groupBy(*GROUP_KEY, "copies").agg(
        expr(
            "min(struct(rank, distance, other_head, other_group_id, other_copies)) AS choice"
        ),
        expr("min_by(other_head, struct(rank, distance, ~other_head)) AS last_tied"),
    )
    proposers = materialize(
        choices.filter(
            f"choice.other_head = last_tied AND choice.other_copies > {BULK_COPIES}"
        ).select(
            *GROUP_KEY,
            "copies",
            "choice.other_group_id",
            "choice.rank",
            "choice.distance",
        )
    )
    target_key = ["side", "other_group_id"]
    cutoffs = (
        directed_edges.filter(f"other_copies > {BULK_COPIES}")
        .join(
            proposers.selectExpr(*GROUP_KEY, "other_group_id", "true AS sure"),
            [*GROUP_KEY, "other_group_id"],
            "left",
        )
        .groupBy(*target_key)
        .agg(
            expr(
                "min(struct(rank, distance, head AS line_id)) FILTER (WHERE sure IS NULL) AS queue_end"
            ),
            expr("count(*) AS uses"),
        )
    )
    proposals = salted_lookup(
        unmatched,
        salted_lookup(proposers, cutoffs, target_key, "uses"),
        GROUP_KEY,
        "copies",
    )
    proposals = proposals.filter(
        "queue_end IS NULL OR struct(rank, distance, line_id) < queue_end"
    ).selectExpr(
        "if(side = 'A', 'B', 'A') AS side",
        "other_group_id AS group_id",
        "rank",
        "distance",
        "line_id AS suitor",
    )
    row_counter = {"turn": lit(1)}
    ranked_proposals = with_running_totals(
        proposals, GROUP_KEY, ["rank", "distance", "suitor"], row_counter
    )
    large_groups = (
        directed_edges.filter(f"copies > {BULK_COPIES}").select(*GROUP_KEY).distinct()
    )
    ranked_members = with_running_totals(
        unmatched.join(large_groups, GROUP_KEY, "left_semi"),
        GROUP_KEY,
        ["line_id"],
        row_counter,
    )
    return ranked_proposals.join(ranked_members, [*GROUP_KEY, "turn"]).selectExpr(
        "if(side = 'A', line_id, suitor) AS left_line_id",
        "if(side = 'A', suitor, line_id) AS right_line_id",
        "distance",
        "-rank AS similarity",
    )
