"""Approximate nearest neighbour search over balanced posting lists (Chen et al., SPANN, 2021).

Each vector is assigned to the list of its nearest centroid and, if it lies near a boundary, replicated to a few more.
List size is bounded regardless of table size (:mod:`.posting_lists`). A query finds its nearest centroids by graph
search and probes the lists within a given ratio of the nearest centroid's distance (:mod:`.list_routing`). Duplicate
vectors are indexed once, and duplicate queries are routed once.
"""

import math
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, lit, size, xxhash64

from termgrid.llm.arrays import run_bounds, run_starts, to_matrix
from termgrid.llm.centroid_graph import (
    BLOCK_VALUES,
    paired_distances,
    find_candidate_pairs,
)
from termgrid.llm.frames import apply_in_cogroups
from termgrid.llm.list_routing import RoutedLists, flatten_probes
from termgrid.llm.posting_lists import PostingListConfig, max_vectors_per_task
from termgrid.operators.ordering import top_k_per_group
from termgrid.operators.skew import salted_lookup
from termgrid.storage.scratch import materialize


class PostingIndex:
    """A Euclidean distance index over ``embedding``, keyed by ``vec_id``.

    ``list_size`` is the target number of vectors per list. A vector is assigned to at most ``replicas`` lists, whose
    centroids are at most ``boundary`` times as far as the nearest, and no list exceeds ``list_size * replicas``
    postings. The graph's centroids are fitted on a sample of at most ``sample_values`` scalar values. ``recall``
    is the target recall that calibration queries must reach.

    Rows are dropped if the id is null, or if the vector is null, all zeros, or contains a null or non-finite
    value. Only vectors of the same dimension are compared. Rows with the same id are treated as one item, scored
    by their minimum distance. Other columns are ignored, and an empty index returns no results.
    """

    def __init__(
        self,
        vectors: DataFrame,
        list_size: int = 64,
        replicas: int = 4,
        boundary: float = 1.1,
        recall: float = 0.98,
        sample_values: int = 2**22,
    ):
        vectors = _filter_valid_vectors(vectors)
        config = PostingListConfig(list_size, replicas, boundary)
        self._members = materialize(vectors.select("vec_id", _vector_key()))
        distinct = vectors.groupBy("embedding").agg(F.min("vec_id").alias("vec_id"))
        distinct = materialize(
            distinct.select("*", _vector_key(), size("embedding").alias("width"))
        )
        self.by_width = {
            width: RoutedLists(
                distinct.filter(col("width") == width),
                width,
                count,
                config,
                recall,
                sample_values,
            )
            for width, count in distinct.groupBy("width")
            .count()
            .filter(col("count") > list_size)
            .collect()
        }
        # Each remaining dimension has few enough vectors to fit in a single list.
        self._rare = distinct.filter(~col("width").isin(*self.by_width)).selectExpr(
            "*", "0L AS block", "0L AS list"
        )
        self._postings = reduce(
            DataFrame.unionByName,
            (lists.postings for lists in self.by_width.values()),
            self._rare,
        )

    def list_sizes(self) -> DataFrame:
        """Return the ``size`` of each posting list, keyed by ``width``, ``block`` and ``list``."""
        return _list_sizes(self._postings)

    def opened_lists(
        self, queries: DataFrame, k: int = 10, ratio: float | None = None
    ) -> DataFrame:
        """Return the :meth:`list_sizes` rows that :meth:`search` probes for each distinct query (``vector_key``)."""
        distinct_queries = _with_vector_key(queries).drop("query_id").distinct()
        probed_lists = [
            distinct_queries.drop("embedding").join(_list_sizes(self._rare), "width")
        ]
        for width, lists in self.by_width.items():
            matching_queries = distinct_queries.filter(col("width") == width)
            probed_lists.append(
                lists.opened(matching_queries, k + 1, ratio).withColumn(
                    "width", lit(width)
                )
            )
        return reduce(DataFrame.unionByName, probed_lists)

    def search(
        self, queries: DataFrame, k: int = 10, ratio: float | None = None
    ) -> DataFrame:
        """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for the ``k`` nearest items found per query.

        ``queries`` has the same columns and validation rules as the indexed vectors, and a query never matches its
        own id. ``score`` is the exact distance in double precision; ties are broken by the smaller id. An infinite
        ``ratio`` probes every list, which is equivalent to a brute-force search.
        """
        keyed_queries = materialize(_with_vector_key(queries))
        distinct = keyed_queries.groupBy("vector_key", "embedding").agg(
            F.count("*").alias("askers")
        )
        block_key = xxhash64("width", "block").alias("place")
        probes_by_block = self.opened_lists(queries, k, ratio).groupBy(
            "vector_key", block_key
        )
        probes = materialize(
            probes_by_block.agg(collect_list("list").alias("lists")).join(
                distinct, "vector_key"
            )
        )

        # Keep k + 1 candidates, because the query's own id is filtered out later.
        def scan(postings: pa.Table, block_probes: pa.Table) -> pa.Table:
            return _scan_block(postings, block_probes, k + 1)

        schema = "query_key string, vec_id bigint, vector_key string, score double"
        row_load = size("embedding") / max_vectors_per_task(1)
        candidates = apply_in_cogroups(
            self._postings.select("*", block_key),
            probes,
            "place",
            row_load,
            scan,
            schema,
        )
        candidates = candidates.repartition("query_key").distinct()
        candidates = top_k_per_group(
            candidates, ["query_key"], ["score", "vec_id"], k + 1
        ).drop("rank", "vec_id")
        results = self._unfold(materialize(candidates), k + 1).groupBy(
            col("query_key").alias("vector_key")
        )
        results = results.agg(
            expr("collect_list(struct(vec_id, score)) AS items")
        ).join(distinct, "vector_key")
        items = salted_lookup(
            keyed_queries.drop("embedding"),
            results.drop("embedding"),
            ["vector_key"],
            "askers",
        )
        items = (
            items.selectExpr("query_id", "inline(items)")
            .filter("vec_id != query_id")
            .repartition("query_id")
        )
        items = items.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
        nearest = top_k_per_group(items, ["query_id"], ["score", "vec_id"], k)
        return nearest.selectExpr("query_id", "int(rank) AS rank", "vec_id", "score")

    def measure_recall(self, queries: DataFrame, k: int = 10) -> float:
        """Return the recall@k of :meth:`search` against brute force, or 1 if there are no true neighbours."""
        retrieved = self.search(queries, k).selectExpr(
            "query_id", "vec_id", "true AS is_found"
        )
        joined = self.search(queries, k, math.inf).join(
            retrieved, ["query_id", "vec_id"], "left"
        )
        return joined.selectExpr("coalesce(avg(if(is_found, 1, 0)), 1)").first()[0]

    def _unfold(self, candidates: DataFrame, max_ids: int) -> DataFrame:
        """Expand each deduplicated vector into its ``max_ids`` smallest ids; larger ids cannot reach the top k."""
        key_counts = candidates.groupBy("vector_key").count()
        top_ids = top_k_per_group(
            self._members.distinct(), ["vector_key"], ["vec_id"], max_ids
        )
        ids = (
            top_ids.groupBy("vector_key")
            .agg(collect_list("vec_id").alias("ids"))
            .join(key_counts, "vector_key")
        )
        with_ids = salted_lookup(candidates, ids, ["vector_key"], "count")
        return with_ids.selectExpr("query_key", "explode(ids) AS vec_id", "score")


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = expr(
        "forall(embedding, x -> x IS NOT NULL AND abs(double(x)) < double('inf'))"
    )
    valid = vectors.filter(
        expr("vec_id IS NOT NULL AND exists(embedding, x -> x != 0)") & is_finite
    )
    # Adding zero normalizes -0.0 to 0.0, so that equal vectors have the same hash.
    return valid.selectExpr(
        "bigint(vec_id) AS vec_id",
        "transform(embedding, x -> x + (x - x)) AS embedding",
    )


def _vector_key() -> Column:
    """Return a 128-bit hash of the embedding, used as its key in joins and deduplication."""
    return expr(
        "concat_ws(':', hex(xxhash64(0, embedding)), hex(xxhash64(1, embedding))) AS vector_key"
    )


def _with_vector_key(queries: DataFrame) -> DataFrame:
    valid = _filter_valid_vectors(queries).withColumnRenamed("vec_id", "query_id")
    return valid.select("*", _vector_key(), size("embedding").alias("width"))


def _list_sizes(postings: DataFrame) -> DataFrame:
    return postings.groupBy("width", "block", "list").agg(F.count("*").alias("size"))


def _scan_block(postings: pa.Table, probes: pa.Table, k: int) -> pa.Table:
    """Return each query's ``k`` nearest vectors from the lists it probes in this block."""
    postings, width = postings.sort_by("list"), postings["width"][0].as_py()
    vectors = to_matrix(postings["embedding"], width)
    list_ids = postings["list"].to_numpy()
    queries = to_matrix(probes["embedding"], width)
    probe_lists, probe_queries = flatten_probes(probes["lists"])

    pairs = [np.zeros((2, 0), np.int64)]
    for start, end in pairwise(run_bounds(list_ids)):
        query_rows = probe_queries[probe_lists == list_ids[start]]
        batch_size = max(BLOCK_VALUES // (end - start), 1)
        for batch in np.split(
            query_rows, range(batch_size, len(query_rows), batch_size)
        ):
            row, column = find_candidate_pairs(queries[batch], vectors[start:end], k)
            pairs.append(np.stack([batch[row], start + column]))
    query_idx, posting_idx = np.concatenate(pairs, axis=1)

    scores = paired_distances(queries, query_idx, vectors, posting_idx)
    key_codes = (
        postings["vector_key"]
        .combine_chunks()
        .dictionary_encode()
        .indices.to_numpy()[posting_idx]
    )
    _, unique = np.unique(query_idx * len(vectors) + key_codes, return_index=True)
    order = unique[
        np.lexsort(
            (
                postings["vec_id"].to_numpy()[posting_idx[unique]],
                scores[unique],
                query_idx[unique],
            )
        )
    ]
    top_k = order[np.arange(len(order)) - run_starts(query_idx[order]) < k]
    nearest = (
        postings.select(["vec_id", "vector_key"])
        .take(posting_idx[top_k])
        .append_column("score", [scores[top_k]])
    )
    return nearest.add_column(
        0, "query_key", probes["vector_key"].take(query_idx[top_k])
    )
