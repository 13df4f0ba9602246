"""Connected components in a number of iterations that is logarithmic in the graph size.

Each task first merges the edges of its partition into stars. Edges produced by a spatial join are
co-located, so this resolves most components locally and leaves only the edges between stars of
different partitions. Those are contracted: every node merges into its neighbour with the lowest
random priority, which shrinks any graph by a constant factor, including long chains and hubs
(Boegeholz et al., In-database connected component analysis, 2020).
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from termgrid import limits
from termgrid.operators.skew import HotKeys, find_hot_keys, salted_join, salted_lookup
from termgrid.storage.scratch import (
    Workspace,
    frees_intermediates,
    materialize,
    materialize_counted,
    materialize_observed,
)


@frees_intermediates
def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the lowest node ID in its ``component``, given undirected edges in two bigint columns."""
    stars = materialize(_build_local_stars(edges.toDF("node", "other")))
    nodes = stars.groupBy("node").agg(
        expr("min(other) AS centre"), expr("count(*) AS stars")
    )
    nodes, stats = materialize_observed(nodes, most=expr("coalesce(max(stars), 0)"))
    if stats["most"] <= 1:
        return nodes.selectExpr("node", "centre AS component")
    boundary_edges = salted_join(
        stars,
        nodes.filter("stars > 1"),
        ["node"],
        find_hot_keys(nodes, ["node"], "stars", stats["most"]),
    )
    centres = _contract_graph(
        boundary_edges.filter("other != centre").select("other", "centre").distinct()
    ).toDF("centre", "lowest")
    centres = centres.join(nodes.groupBy("centre").count(), "centre")
    labelled = salted_lookup(nodes, centres, ["centre"], "count", "left")
    return labelled.selectExpr("node", "coalesce(lowest, centre) AS component")


def _contract_graph(edges: DataFrame) -> DataFrame:
    """Compute the components of an arbitrary graph by repeated contraction and materialize the result."""
    contractions = []
    with Workspace() as workspace:
        edges, edge_count = materialize_counted(edges.toDF("node", "other"))
        while edge_count > limits.ROWS_PER_TASK:
            stars = materialize(_build_local_stars(edges))
            parents, hot_keys = _choose_parents(stars, seed=len(contractions))
            contractions.append((parents, hot_keys))
            for _ in ("node", "other"):
                stars = salted_join(stars, parents, ["node"], hot_keys).selectExpr(
                    "other AS node", "parent AS other"
                )
            edges, edge_count = materialize_counted(
                stars.filter("node != other").distinct()
            )
            workspace.keep_only(
                edges,
                *(
                    table
                    for parent_df, keys in contractions
                    for table in (parent_df, *(keys or ()))
                ),
            )

    # The remaining edges fit in one partition, so its local stars are the connected components.
    labels = materialize(
        _build_local_stars(edges.coalesce(1)).toDF("node", "component")
    )
    if not contractions:
        return labels
    for parents, hot_keys in reversed(contractions):
        children = salted_join(
            parents.toDF("child", "node"), labels, ["node"], hot_keys, "left"
        )
        labels = materialize(
            children.selectExpr(
                "child AS node", "coalesce(component, node) AS component"
            )
        )
    min_node_ids = labels.groupBy("component").agg(
        expr("min(node) AS lowest"), expr("count(*) AS size")
    )
    return materialize(
        salted_lookup(labels, min_node_ids, ["component"], "size").select(
            "node", "lowest"
        )
    )


def _choose_parents(edges: DataFrame, seed: int) -> tuple[DataFrame, HotKeys | None]:
    """Return each node's ``parent``, chosen from itself and its neighbours, and the high-degree nodes as hot keys."""
    directed_edges = edges.selectExpr(
        "stack(2, node, other, other, node) AS (node, other)"
    )
    candidates = directed_edges.selectExpr(
        "node",
        f"if(xxhash64(other, {seed}) < xxhash64(node, {seed}), other, node) AS choice",
    )
    parents = candidates.groupBy("node").agg(
        expr(f"min_by(choice, xxhash64(choice, {seed})) AS parent"),
        expr("count(*) AS degree"),
    )
    parents, stats = materialize_observed(parents, most=F.max("degree"))
    return parents.drop("degree"), find_hot_keys(
        parents, ["node"], "degree", stats["most"]
    )


def _build_local_stars(edges: DataFrame) -> DataFrame:
    """Link each node directly to the lowest node reachable within a bounded chunk of its partition's edges."""
    chunk_size = limits.ROWS_PER_TASK

    # Nested functions are serialized with the job, so executors do not need this package installed.
    def merge_chunk(batches):
        table = pa.Table.from_batches(batches)
        nodes, endpoints = np.unique(
            [table["node"].to_numpy(), table["other"].to_numpy()], return_inverse=True
        )
        endpoints = endpoints.reshape(2, -1)
        root = np.arange(len(nodes))
        while endpoints.size:
            np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
            while (root[root] != root).any():
                root = root[root]
            endpoints = root[endpoints]
            endpoints = endpoints[:, endpoints[0] != endpoints[1]]
        return pa.record_batch({"node": nodes, "other": nodes[root]})

    def merge_partition(batches):
        chunk, row_count = [], 0
        for batch in batches:
            chunk.append(batch)
            row_count += batch.num_rows
            if row_count >= chunk_size:
                yield merge_chunk(chunk)
                chunk, row_count = [], 0
        if row_count:
            yield merge_chunk(chunk)

    return edges.mapInArrow(merge_partition, "node bigint, other bigint")
