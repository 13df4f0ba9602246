"""Select the posting lists to probe for each query, for vectors of a single dimension.

Lists are pruned by distance ratio in two stages. A query first searches the graph of region centroids, which is
available to every task, and selects the regions within a given ratio of the nearest one. The number of list centroids
grows with the table, so they stay in a DataFrame, split into bounded-size shards (the ``shelf`` column). The query is
then compared with the list centroids of its regions and probes the lists within a second ratio of the nearest one.

Both ratios are calibrated on sample queries whose exact neighbours are found by brute force over the whole table.
They are therefore small for clustered vectors and large for unclustered ones.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, row_number, xxhash64

from termgrid.llm.arrays import (
    sizes_to_offsets,
    concat_ranges,
    run_bounds,
    run_starts,
    to_lists,
    to_matrix,
)
from termgrid.llm.centroid_graph import (
    BLOCK_VALUES,
    CentroidGraph,
    fit_balanced_centroids,
    paired_distances,
    find_candidate_pairs,
)
from termgrid.llm.frames import apply_in_cogroups
from termgrid.llm.posting_lists import (
    PostingListConfig,
    build_postings,
    max_vectors_per_task,
)
from termgrid.operators.ordering import top_k_per_group
from termgrid.storage.scratch import materialize

# Minimum number of regions, and of posting lists, that a query probes.
MIN_PROBED_LISTS = 4

# Number of sampled queries used to calibrate the ratios, and number of neighbours per query.
CALIBRATION_QUERIES = 256
CALIBRATION_NEIGHBOURS = 10

CANDIDATE_LIST_SCHEMA = (
    "vector_key string, block bigint, list bigint, size bigint, far double"
)


class RoutedLists:
    """The ``postings`` and ``lists`` of ``count`` distinct vectors of dimension ``width``, with query routing."""

    def __init__(
        self,
        vectors: DataFrame,
        width: int,
        count: int,
        config: PostingListConfig,
        recall: float,
        sample_values: int,
    ):
        self._width = width
        self._replicas = config.replicas
        sample = _sample_vectors(vectors, count, max(sample_values // width, 1), width)
        num_regions = max(min(count // config.size, len(sample) // 8), 1)
        centroids = fit_balanced_centroids(
            sample, num_regions, np.random.default_rng(0)
        )
        postings, centroids = build_postings(vectors, centroids, config)
        self.lists = materialize(
            postings.filter("size > 0").select(
                "region", "block", "list", "size", "centroid"
            )
        )
        self.postings = postings.drop("region", "size", "centroid")

        region_stats = (
            self.lists.groupBy("region")
            .agg(F.count("*"), F.sum("size"))
            .toArrow()
            .sort_by("region")
        )
        self._region_lists, self._region_sizes = (
            region_stats[i].to_numpy() for i in (1, 2)
        )
        self._graph = CentroidGraph(centroids)
        self.region_ratio, self.list_ratio = self._ratios_for(
            recall, sample[:CALIBRATION_QUERIES], vectors
        )
        _fit_entry_points(self._graph, sample[:CALIBRATION_QUERIES], self.region_ratio)

    def opened(
        self, queries: DataFrame, min_vectors: int, ratio: float | None
    ) -> DataFrame:
        """Return each distinct query's ``vector_key`` with the ``block``, ``list`` and ``size`` of each list it probes.

        Regardless of the ratios, enough lists are probed to cover ``min_vectors`` distinct vectors, if that many exist.
        """
        width = self._width
        min_postings = min_vectors * self._replicas
        list_ratio = ratio or self.list_ratio
        min_regions = max(
            int(np.searchsorted(np.sort(self._region_sizes).cumsum(), min_postings))
            + 1,
            MIN_PROBED_LISTS,
        )
        shards = _CentroidShards(self._region_lists, max_vectors_per_task(width))
        routed = materialize(
            shards.visits(queries, self._graph, ratio or self.region_ratio, min_regions)
        )

        def select_lists(lists: pa.Table, shard_queries: pa.Table) -> pa.Table:
            batch_size = max(BLOCK_VALUES // 4 // max(lists.num_rows, 1), 1)
            lists, starts = lists.sort_by("region"), range(
                0, max(shard_queries.num_rows, 1), batch_size
            )
            return pa.concat_tables(
                _find_candidate_lists(
                    lists,
                    shard_queries.slice(start, batch_size),
                    width,
                    list_ratio,
                    min_postings,
                )
                for start in starts
            )

        candidates = apply_in_cogroups(
            shards.shelved(self.lists),
            routed,
            "shelf",
            lit(1 / shards.size),
            select_lists,
            CANDIDATE_LIST_SCHEMA,
        )
        # Each shard pruned against its local nearest list. Reapply the same rule against the global nearest.
        by_distance = Window.partitionBy("vector_key").orderBy("far", "block", "list")
        is_probed = (
            (row_number().over(by_distance) <= MIN_PROBED_LISTS)
            | (F.sum("size").over(by_distance) - col("size") < min_postings)
            | (col("far") / list_ratio <= F.min("far").over(by_distance))
        )
        return (
            candidates.withColumn("is_opened", is_probed)
            .filter("is_opened")
            .drop("far", "is_opened")
        )

    def _ratios_for(
        self, recall: float, queries: np.ndarray, vectors: DataFrame
    ) -> tuple[float, float]:
        """Return the smallest region and list ratios that achieve ``recall``. Each gets half the allowed misses."""
        neighbours = _brute_force_knn(
            queries, vectors, CALIBRATION_NEIGHBOURS + 1
        ).filter("rank > 1")
        neighbour_postings = self.postings.select("vector_key", "block", "list").join(
            broadcast(neighbours), "vector_key"
        )
        matches = self.lists.join(
            broadcast(neighbour_postings), ["block", "list"]
        ).select("trial", "rank", "region", "centroid")
        matches = matches.toArrow().sort_by(
            [("trial", "ascending"), ("rank", "ascending")]
        )
        centroids = self.lists.selectExpr(
            "concat_ws(':', block, list) AS vector_key", "centroid AS embedding"
        )
        nearest = (
            _brute_force_knn(queries, centroids, MIN_PROBED_LISTS)
            .groupBy("trial")
            .agg(F.min("far"), F.max("far"))
        )
        _, min_list_dist, max_list_dist = (
            column.to_numpy() for column in nearest.toArrow().sort_by("trial").columns
        )

        def required_ratios(
            distances: np.ndarray, min_dist: np.ndarray, max_dist: np.ndarray
        ) -> np.ndarray:
            return np.where(
                distances <= max_dist[query_idx],
                1,
                distances / np.maximum(min_dist[query_idx], 1e-100),
            )

        def ratio_at_recall(ratios: np.ndarray, target_recall: float) -> float:
            return float(
                np.quantile(
                    np.minimum.reduceat(ratios, pair_starts),
                    target_recall,
                    method="higher",
                )
            )

        query_idx = matches["trial"].to_numpy()
        region_centroids = self._graph.centroids
        pair_starts = run_bounds(
            query_idx * (CALIBRATION_NEIGHBOURS + 2) + matches["rank"].to_numpy()
        )[:-1]
        rows, top_regions = self._graph.exact_search(
            queries, 1, MIN_PROBED_LISTS, MIN_PROBED_LISTS
        )
        top_dist = paired_distances(
            queries, rows, region_centroids, top_regions
        ).reshape(len(queries), -1)
        region_ratios = required_ratios(
            paired_distances(
                queries, query_idx, region_centroids, matches["region"].to_numpy()
            ),
            top_dist[:, 0],
            top_dist[:, -1],
        )
        list_dist = paired_distances(
            queries,
            query_idx,
            to_matrix(matches["centroid"], self._width),
            np.arange(len(query_idx)),
        )
        region_ratio = ratio_at_recall(region_ratios, (1 + recall) / 2)
        list_ratios = np.where(
            region_ratios <= region_ratio,
            required_ratios(list_dist, min_list_dist, max_list_dist),
            math.inf,
        )
        return region_ratio, ratio_at_recall(list_ratios, recall)


class _CentroidShards:
    """Posting list centroids, ordered by region and split into equal-sized shards."""

    def __init__(self, lists_per_region: np.ndarray, size: int):
        self._counts = lists_per_region
        self._offsets = sizes_to_offsets(lists_per_region)
        self.size = size

    def shelved(self, lists: DataFrame) -> DataFrame:
        layout = pa.table(
            {
                "region": np.arange(len(self._counts)),
                "first": self._offsets[:-1],
                "count": self._counts,
            }
        )
        joined = lists.join(
            broadcast(lists.sparkSession.createDataFrame(layout)), "region"
        )
        return joined.selectExpr(
            *lists.columns,
            f"(first + pmod(xxhash64(block, list), count)) div {self.size} shelf",
        )

    def visits(
        self, queries: DataFrame, graph: CentroidGraph, ratio: float, min_regions: int
    ) -> DataFrame:
        """Return one row per query and target shard (``shelf``), with the ``regions`` to search in that shard."""
        first_shard = self._offsets[:-1] // self.size
        last_shard = (self._offsets[1:] - 1) // self.size
        num_shards = int(last_shard[-1]) + 1
        width = graph.centroids.shape[1]
        batch_size = max(min(graph.rows_per_search, 4 * self.size // num_shards), 1)

        def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in (
                full_batch.slice(start, batch_size)
                for full_batch in batches
                for start in range(0, full_batch.num_rows, batch_size)
            ):
                rows, regions = graph.search(
                    to_matrix(batch["embedding"], width), ratio, min_regions
                )
                shard_counts = last_shard[regions] - first_shard[regions] + 1
                route_keys = np.repeat(rows, shard_counts) * num_shards + concat_ranges(
                    first_shard[regions], shard_counts
                )
                order = np.argsort(route_keys, kind="stable")
                bounds = run_bounds(route_keys[order])
                query_idx, shard_ids = np.divmod(
                    route_keys[order][bounds[:-1]], num_shards
                )
                routed = batch.take(query_idx).append_column(
                    "shelf", pa.array(shard_ids)
                )
                yield routed.append_column(
                    "regions", to_lists(np.repeat(regions, shard_counts)[order], bounds)
                )

        return queries.mapInArrow(
            route,
            queries.selectExpr(
                "*", "0L AS shelf", "array(bigint(NULL)) regions"
            ).schema,
        )


def flatten_probes(probes: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a list column, returning its values and the source row index of each value."""
    rows = np.repeat(np.arange(len(probes)), pc.list_value_length(probes).to_numpy())
    return pc.list_flatten(probes).to_numpy(), rows


def _find_candidate_lists(
    lists: pa.Table, queries: pa.Table, width: int, ratio: float, min_postings: int
) -> pa.Table:
    """Return each query's candidate lists (:data:`CANDIDATE_LIST_SCHEMA`) within one region-sorted shard."""
    regions, query_idx = flatten_probes(queries["regions"])
    starts, ends = (
        np.searchsorted(lists["region"].to_numpy(), regions, side)
        for side in ("left", "right")
    )
    query_idx = np.repeat(query_idx, ends - starts)
    list_idx = concat_ranges(starts, ends - starts)
    distances = paired_distances(
        to_matrix(queries["embedding"], width),
        query_idx,
        to_matrix(lists["centroid"], width),
        list_idx,
    )
    order = np.lexsort((distances, query_idx))
    query_idx = query_idx[order]
    list_idx = list_idx[order]
    distances = distances[order]
    nearest_idx = run_starts(query_idx)
    offsets = sizes_to_offsets(lists["size"].to_numpy()[list_idx])[:-1]
    is_candidate = (np.arange(len(list_idx)) - nearest_idx < MIN_PROBED_LISTS) | (
        offsets - offsets[nearest_idx] < min_postings
    )
    is_candidate |= distances / ratio <= distances[nearest_idx]
    candidates = (
        lists.select(["block", "list", "size"])
        .take(list_idx[is_candidate])
        .append_column("far", [distances[is_candidate]])
    )
    return candidates.add_column(
        0, "vector_key", queries["vector_key"].take(query_idx[is_candidate])
    )


def _sample_vectors(
    distinct_vectors: DataFrame, count: int, max_samples: int, width: int
) -> np.ndarray:
    """Return a deterministic sample of at most ``max_samples`` vectors, in pseudo-random order."""
    oversampled = distinct_vectors.filter(
        pmod(xxhash64("vector_key"), lit(count)) < 2 * max_samples + 64
    )
    return to_matrix(
        oversampled.orderBy("vector_key").limit(max_samples).toArrow()["embedding"],
        width,
    )


def _brute_force_knn(queries: np.ndarray, vectors: DataFrame, k: int) -> DataFrame:
    """Find each query's exact top ``k``: ``trial`` (query index), ``rank``, ``vector_key`` and ``far`` (distance)."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            embeddings = to_matrix(batch["embedding"], queries.shape[1])
            query_idx, vector_idx = find_candidate_pairs(queries, embeddings, k)
            distances = paired_distances(queries, query_idx, embeddings, vector_idx)
            yield pa.record_batch(
                {
                    "trial": query_idx,
                    "vector_key": batch["vector_key"].take(vector_idx),
                    "far": distances,
                }
            )

    candidates = vectors.select("vector_key", "embedding").mapInArrow(
        score_batches, "trial bigint, vector_key string, far double"
    )
    return top_k_per_group(candidates, ["trial"], ["far", "vector_key"], k)


def _fit_entry_points(graph: CentroidGraph, queries: np.ndarray, ratio: float) -> None:
    """Add graph entry points until no calibration query misses a region.

    In the worst case every centroid becomes an entry point, which is equivalent to brute force. The centroids are also
    used as queries, so that a cluster is reachable even if it contains no calibration query.
    """
    entries_added = True
    while entries_added:
        entries_added = graph.add_entries(
            graph.centroids, 1, MIN_PROBED_LISTS, MIN_PROBED_LISTS
        )
        entries_added |= graph.add_entries(queries, ratio, MIN_PROBED_LISTS)
