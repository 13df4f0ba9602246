"""Build bounded-size posting lists from any number of vectors.

Centroids fitted on a sample partition the space into *regions*. A small region becomes a single list. Larger regions
are split on the executors: first into *blocks* that fit in one task, using centroids fitted on a sample of each block
being split, and then into balanced lists within that task. The list count grows with the table; list size does not.
"""

import math
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, count, lit, pmod, xxhash64

from termgrid.llm.arrays import (
    sizes_to_offsets,
    run_bounds,
    run_starts,
    to_lists,
    to_matrix,
)
from termgrid.llm.centroid_graph import (
    fit_balanced_centroids,
    split_into_balanced_clusters,
    paired_distances,
    exact_search,
    find_nearest_rows,
)
from termgrid.llm.frames import apply_in_cogroups
from termgrid.operators.skew import broadcast_if_small
from termgrid.session import get_shuffle_partitions
from termgrid.storage.scratch import Workspace, materialize, materialize_observed

# Budget, in scalar values, for the vectors in one block of postings and for the queries that probe it in one task.
TASK_VALUES = 2**20

# A vector is on the border of its two nearest centroids if the second is at most this many times as far as the first.
BORDER_DISTANCE_RATIO = 1.005


class PostingListConfig(NamedTuple):
    """Posting list settings. ``size`` is the target number of vectors per list. Each vector is assigned to at most
    ``replicas`` lists, whose centroids are at most ``boundary`` times as far as the nearest.
    """

    size: int
    replicas: int
    boundary: float

    @property
    def most(self) -> int:
        """Maximum number of postings per list."""
        return self.size * self.replicas


def max_vectors_per_task(width: int) -> int:
    return max(TASK_VALUES // width, 1)


def build_postings(
    vectors: DataFrame, centroids: np.ndarray, config: PostingListConfig
) -> tuple[DataFrame, np.ndarray]:
    """Return the materialized postings for distinct ``vectors``, and the ``centroids`` of the non-empty regions.

    Each posting has a ``region``, a ``block`` and a ``list`` id within that block. The first posting of each list
    also stores the list's ``size`` and ``centroid``; in all other postings these are 0 and empty.
    """
    spark = vectors.sparkSession
    width = centroids.shape[1]

    def assign_regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, labels = assign_to_lists(
                to_matrix(batch["embedding"], width), centroids, config
            )
            # Divide each vector's replica budget among its postings, for the boundaries that later splits introduce.
            n_postings = np.bincount(rows)[rows]
            rank = np.arange(len(rows)) - run_starts(rows)
            copies = (config.replicas - rank + n_postings - 1) // n_postings
            yield batch.take(rows).append_column(
                "chosen", pa.array(labels)
            ).append_column("copies", pa.array(copies))

    def split_into_lists(block: pa.Table) -> pa.Table:
        return _split_block(block, width, config)

    with Workspace() as workspace:
        assigned = materialize(
            vectors.mapInArrow(
                assign_regions,
                vectors.selectExpr("*", "0L AS chosen", "0L AS copies").schema,
            )
        )
        regions = assigned.groupBy("chosen").count().toArrow().sort_by("chosen")
        used = regions["chosen"].to_numpy()
        sizes = regions["count"].to_numpy()
        block_size = min(
            max_vectors_per_task(width),
            math.ceil(sizes.sum() / get_shuffle_partitions(spark)),
        )
        layout = {
            "chosen": used,
            "region": np.arange(len(used)),
            "block": sizes_to_offsets(sizes)[:-1] // block_size,
        }
        with_blocks = assigned.join(
            broadcast(spark.createDataFrame(pa.table(layout))), "chosen"
        ).drop("chosen")
        blocks = _split_oversized_blocks(
            with_blocks, width, 2 * max(max_vectors_per_task(width), config.most)
        )
        list_columns = "0L AS list", "0L AS size", "array(double(NULL)) AS centroid"
        schema = blocks.drop("copies").selectExpr("*", *list_columns).schema
        postings = materialize(
            blocks.groupBy("block").applyInArrow(split_into_lists, schema)
        )
        workspace.keep_only(postings)
    return postings, centroids[used]


def assign_to_lists(
    vectors: np.ndarray, centroids: np.ndarray, config: PostingListConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of ``vectors`` and their assigned centroid indices, ordered by row and then distance.

    A replica is pruned if its centroid is closer to an already assigned centroid than to the vector, since a query
    that probes one of the two lists usually probes both (the relative neighbourhood graph rule).
    """
    rows, labels = exact_search(vectors, centroids, config.boundary, 1, config.replicas)
    distances = paired_distances(vectors, rows, centroids, labels)
    nearest_idx = run_starts(rows)
    ranks = np.arange(len(rows)) - nearest_idx
    keep_mask = np.ones(len(rows), bool)
    for rank in range(1, config.replicas):
        current = np.flatnonzero(
            (ranks == rank)
            & (
                (rank > 1)
                | (distances > BORDER_DISTANCE_RATIO * distances[nearest_idx])
            )
        )
        for previous in (current - offset for offset in range(1, rank + 1)):
            centroid_distances = paired_distances(
                centroids, labels[previous], centroids, labels[current]
            )
            keep_mask[current] &= ~keep_mask[previous] | (
                centroid_distances >= distances[current]
            )
    return rows[keep_mask], labels[keep_mask]


def split_region(
    vectors: np.ndarray, copies: np.ndarray, config: PostingListConfig
) -> list[np.ndarray]:
    """Split a region into lists of row indices. Each vector appears in at least one and at most ``copies`` lists."""
    if len(vectors) <= config.most:
        return [np.arange(len(vectors))]
    rng = np.random.default_rng(0)
    centroids = fit_balanced_centroids(
        vectors, math.ceil(len(vectors) / config.size), rng
    )
    rows, labels = assign_to_lists(vectors, centroids, config)
    within_budget = np.flatnonzero(
        np.arange(len(rows)) - run_starts(rows) < copies[rows]
    )
    within_budget = within_budget[np.argsort(labels[within_budget], kind="stable")]
    return [
        members[cluster]
        for members in np.split(
            rows[within_budget], run_bounds(labels[within_budget])[1:-1]
        )
        for cluster in split_into_balanced_clusters(
            vectors[members], math.ceil(len(members) / config.most), rng
        )
    ]


def _split_block(block: pa.Table, width: int, config: PostingListConfig) -> pa.Table:
    block = block.sort_by([("region", "ascending"), ("vector_key", "ascending")])
    vectors = to_matrix(block["embedding"], width)
    copies = block["copies"].to_numpy()
    lists = [
        start + members
        for start, end in pairwise(run_bounds(block["region"].to_numpy()))
        for members in split_region(vectors[start:end], copies[start:end], config)
    ]
    list_ids = np.repeat(np.arange(len(lists)), [len(members) for members in lists])
    is_first = np.diff(list_ids, prepend=-1)
    centroids = np.concatenate([vectors[members].mean(axis=0) for members in lists])
    postings = (
        block.drop_columns("copies")
        .take(np.concatenate(lists))
        .append_column("list", [list_ids])
    )
    postings = postings.append_column(
        "size", [is_first * np.bincount(list_ids)[list_ids]]
    )
    return postings.append_column(
        "centroid", to_lists(centroids, sizes_to_offsets(is_first * width))
    )


def _split_oversized_blocks(postings: DataFrame, width: int, most: int) -> DataFrame:
    """Repeatedly split blocks with more than ``most`` postings until none remain.

    Falls back to hash partitioning if clustering barely shrinks the largest block, for example when each pass only
    separates an outlier.
    """
    prev_max_size = math.inf
    with Workspace() as workspace:
        while True:
            oversized = postings.groupBy("block").count().filter(col("count") > most)
            oversized, metrics = materialize_observed(
                oversized, blocks=count("*"), largest=F.max("count")
            )
            if not metrics["blocks"]:
                return postings
            oversized = broadcast_if_small(oversized, metrics["blocks"])
            to_split = postings.join(oversized, "block").withColumn(
                "parts", ceil(2 * col("count") / most)
            )
            is_stalled, prev_max_size = (
                metrics["largest"] > 0.99 * prev_max_size,
                metrics["largest"],
            )
            if is_stalled:
                to_split = to_split.withColumn(
                    "part", pmod(xxhash64("vector_key", "region"), "parts")
                )
            else:
                to_split = _with_nearest_centroid(to_split, width, most // 2)
            reassigned = to_split.withColumn("block", xxhash64("block", "part")).select(
                *postings.columns
            )
            postings = materialize(
                postings.join(oversized, "block", "left_anti").unionByName(reassigned)
            )
            workspace.keep_only(postings)
            if is_stalled:
                return postings


def _with_nearest_centroid(
    postings: DataFrame, width: int, sample_size: int
) -> DataFrame:
    """Add ``part``, the index of the nearest of up to ``parts`` centroids fitted on a sample of the posting's block."""

    def fit(sample: pa.Table) -> pa.Table:
        vectors = to_matrix(sample.sort_by("vector_key")["embedding"], width)
        n_parts = min(
            sample["parts"][0].as_py(), max(len(vectors) // 16, 2), len(vectors)
        )
        centroids = fit_balanced_centroids(vectors, n_parts, np.random.default_rng(0))
        return pa.table(
            {
                "block": sample["block"][:n_parts],
                "part": np.arange(n_parts),
                "centroid": list(centroids),
            }
        )

    def assign_nearest(centroids: pa.Table, batch: pa.Table) -> pa.Table:
        if not (centroids.num_rows and batch.num_rows):
            return batch.append_column(
                "part", [np.zeros(batch.num_rows, np.int64)]
            ).drop_columns("call")
        candidates = to_matrix(centroids.sort_by("part")["centroid"], width)
        nearest = find_nearest_rows(
            to_matrix(batch["embedding"], width), candidates, 1
        )[:, 0]
        return batch.append_column("part", [nearest]).drop_columns("call")

    sample = postings.filter(
        pmod(xxhash64("vector_key", "block"), "count") < sample_size
    )
    fitted = materialize(
        sample.groupBy("block").applyInArrow(
            fit, "block bigint, part bigint, centroid array<double>"
        )
    )
    schema = postings.selectExpr("*", "0L AS part").schema
    return apply_in_cogroups(
        fitted, postings, "block", lit(1 / sample_size), assign_nearest, schema
    )
