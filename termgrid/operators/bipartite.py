"""Operators on the distinct edges of a bipartite graph, such as one of bidders and auctions.

Node degree is unbounded, so edges are kept as rows and never collected into arrays.
"""

from itertools import count as count_up

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    expr,
    lit,
    monotonically_increasing_id,
)

from termgrid import limits
from termgrid.functions.sets import prefix_length
from termgrid.operators.components import connected_components
from termgrid.operators.ordering import with_running_totals
from termgrid.operators.pairs import as_left, as_right
from termgrid.operators.set_join import validate_similarity_threshold
from termgrid.operators.skew import (
    HotKeys,
    balanced_join,
    find_hot_keys,
    bloom_semi_join,
    salted_join,
    salted_lookup,
)
from termgrid.storage.scratch import (
    Workspace,
    frees_intermediates,
    materialize,
    materialize_counted,
    materialize_observed,
)

# If peeling has not converged after this many iterations, removals are cascading along long chains.
PLAIN_PEELING_PASSES = 16


def find_similar_owners(
    links: DataFrame, min_shared: int, min_similarity: float
) -> DataFrame:
    """Find all pairs of owners with similar item sets, using an exact join over distinct (owner, item) rows.

    Returns ``left_owner`` < ``right_owner``, the number of ``shared`` items and their Jaccard
    ``similarity``. Prefix filtering joins owners only on their rarer items, so a near-universal
    item generates no candidates, though it still counts towards the similarity of the pairs found.
    """
    validate_similarity_threshold(min_similarity)
    links = materialize(links.toDF("owner", "item"))
    set_sizes = (
        links.groupBy("owner")
        .agg(expr("count(*) AS size"))
        .filter(col("size") >= min_shared)
    )
    links = salted_lookup(links, set_sizes, ["owner"], "size")
    links = salted_lookup(
        links, links.groupBy("item").agg(expr("count(*) AS owners")), ["item"], "owners"
    )
    ranked = with_running_totals(
        links, ["owner"], ["owners", "item"], {"position": lit(1)}
    )
    links = materialize(
        ranked.filter("owners > 1").select("owner", "item", "size", "position")
    )

    def similarity_condition(overlap: str) -> str:
        return f"{overlap} >= {min_shared} AND {overlap} / (left_size + right_size - {overlap}) >= {min_similarity}d"

    pair_cols = ["left_owner", "right_owner", "left_size", "right_size"]
    prefixes = links.filter(
        col("position") < prefix_length(col("size"), min_similarity, max(min_shared, 1))
    )
    candidates = (
        balanced_join(
            as_left(prefixes, ["item"]), as_right(prefixes, ["item"]), ["item"]
        )
        .filter(
            f"left_owner < right_owner AND {similarity_condition('least(left_size - left_position, right_size - right_position)')}"
        )
        .select(*pair_cols)
        .distinct()
    )
    left_items = balanced_join(
        materialize(candidates),
        links.selectExpr("owner AS left_owner", "item"),
        ["left_owner"],
    )
    return (
        left_items.join(
            links.selectExpr("owner AS right_owner", "item"),
            ["right_owner", "item"],
            "left_semi",
        )
        .groupBy(*pair_cols)
        .agg(expr("count(*) AS shared"))
        .filter(similarity_condition("shared"))
        .selectExpr(
            "left_owner",
            "right_owner",
            "shared",
            "shared / (left_size + right_size - shared) AS similarity",
        )
    )


@frees_intermediates
def bipartite_core(links: DataFrame, min_degree: int) -> DataFrame:
    """Compute the k-core: the largest subgraph in which every node has at least ``min_degree`` edges.

    Returns each ``member`` with its ``degree`` within the core; ``kind`` is the name of its column
    in ``links``. Each iteration removes the nodes below ``min_degree`` and traverses only their edges.
    """
    first_col, second_col = links.columns
    directed_edges = materialize(links).selectExpr(
        f"stack(2, true, {first_col}, {second_col}, false, {second_col}, {first_col}) AS (is_first, member, other)"
    )
    node_key = ["is_first", "member"]
    metrics = {"weak": count_if(col("degree") < min_degree), "most": F.max("degree")}
    with Workspace() as workspace:
        degrees, stats = materialize_observed(
            directed_edges.groupBy(*node_key).agg(expr("count(*) AS degree")), **metrics
        )
        hot = find_hot_keys(degrees, node_key, "degree", stats["most"])
        for iteration in count_up():
            if not stats["weak"]:
                return degrees.selectExpr(
                    f"if(is_first, '{first_col}', '{second_col}') AS kind",
                    "member",
                    "degree",
                )
            if iteration < PLAIN_PEELING_PASSES:
                removed, count = (
                    degrees.filter(col("degree") < min_degree).select(*node_key),
                    stats["weak"],
                )
                remaining = degrees.filter(col("degree") >= min_degree)
            else:
                removed, count = _find_cascading_removals(
                    directed_edges, degrees, min_degree, hot
                )
                remaining = degrees.join(removed, node_key, "left_anti")
            decrements = _join_member_edges(
                directed_edges, removed, count, hot
            ).selectExpr("NOT is_first", "other", "-1L")
            # Only remaining nodes have a positive row, so decrements for nodes already removed are ignored.
            updated_degrees = (
                remaining.union(decrements)
                .groupBy(*node_key)
                .agg(expr("max(degree) AS before"), expr("sum(degree) AS degree"))
            )
            degrees, stats = materialize_observed(
                updated_degrees.filter("before > 0").drop("before"), **metrics
            )
            workspace.keep_only(degrees, *(hot or ()))


def _join_member_edges(
    directed_edges: DataFrame, members: DataFrame, count: int, hot: HotKeys | None
) -> DataFrame:
    """Join ``count`` members to their outgoing edges. A broadcast or Bloom filter avoids shuffling most other edges."""
    node_key = ["is_first", "member"]
    if count <= limits.BROADCAST_ROWS:
        return directed_edges.join(broadcast(members), node_key)
    return salted_join(
        bloom_semi_join(directed_edges, members, node_key), members, node_key, hot
    )


def _find_cascading_removals(
    directed_edges: DataFrame, degrees: DataFrame, min_degree: int, hot: HotKeys | None
) -> tuple[DataFrame, int]:
    """Return the nodes whose removal cascades, and their count.

    These are the nodes below ``min_degree`` and all nodes reachable from them via nodes of exactly that degree.
    """
    node_key = ["is_first", "member"]
    low_degree = degrees.filter(col("degree") <= min_degree)
    low_degree, count = materialize_counted(
        low_degree.withColumn("node", monotonically_increasing_id())
    )
    neighbours = (
        _join_member_edges(directed_edges, low_degree, count, hot)
        .selectExpr("NOT is_first", "other", "node")
        .toDF(*node_key, "origin")
    )
    links = (
        _join_member_edges(neighbours, low_degree, count, hot)
        .select("origin", "node")
        .union(low_degree.select("node", "node"))
    )
    members = low_degree.join(connected_components(links), "node")
    component_stats = members.groupBy("component").agg(
        expr("min(degree) AS weakest"), expr("count(*) AS size")
    )
    to_remove = salted_lookup(
        members,
        component_stats.filter(col("weakest") < min_degree),
        ["component"],
        "size",
    )
    return materialize_counted(to_remove.select(*node_key))
