import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from termgrid.llm import centroid_graph, posting_lists
from termgrid.llm.centroid_graph import (
    CentroidGraph,
    fit_balanced_centroids,
    find_nearest_rows,
)
from termgrid.llm.posting_index import PostingIndex
from termgrid.llm.posting_lists import PostingListConfig, assign_to_lists, split_region
from termgrid.llm.queries import embedding_neighbours
from tests.llm.support import documents
from tests.support import assert_same_rows, collect_tuples

SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_knn(rows, k=10):
    for query_id, query in rows:
        if query_id % 100 == 0:
            candidates = [
                (vec_id, vector)
                for vec_id, vector in rows
                if vec_id != query_id and len(vector) == len(query)
            ]
            nearest = sorted(
                (math.dist(query, vector), vec_id) for vec_id, vector in candidates
            )
            yield from (
                (query_id, rank, vec_id, score)
                for rank, (score, vec_id) in enumerate(nearest[:k], 1)
            )


def compute_recall(results, rows):
    expected = {(row[0], row[2]) for row in brute_force_knn(rows)}
    return len(expected & {(row[0], row[2]) for row in results}) / len(expected)


def make_clustered_vectors(count):
    rng = np.random.default_rng(1)
    return rng.normal(size=(40, 16))[rng.zipf(1.5, count) % 40] * 3 + rng.normal(
        size=(count, 16)
    )


def get_list_sizes(index):
    return index.list_sizes().toArrow()["size"].to_pylist()


def test_long_range_links_reach_clusters_without_entry_point(monkeypatch):
    rng = np.random.default_rng(3)
    centroids = np.repeat(
        rng.uniform(0, 100, (120, 3)), 20, axis=0
    ) + 0.05 * rng.normal(size=(2400, 3))

    def compute_hit_rate():
        return (
            CentroidGraph(centroids).search(centroids[::7], 1, 1, 1)[1]
            == np.arange(2400)[::7]
        ).mean()

    assert compute_hit_rate() > 0.95
    monkeypatch.setattr(centroid_graph, "LONG_LINKS", 0)
    assert compute_hit_rate() < 0.6


def test_prunes_replica_when_centroid_is_near_selected_centroid():
    centroids = np.array([[1.0, 0.0], [1.03, 0.1], [-1.05, 0.0], [0.0, 1.5]])
    assert assign_to_lists(np.zeros((1, 2)), centroids, PostingListConfig(8, 4, 1.1))[
        1
    ].tolist() == [0, 2]


@pytest.mark.parametrize(
    "points",
    [make_clustered_vectors(3000), 1.2 ** np.arange(300.0)[:, None]],
    ids=["clusters", "all scales"],
)
def test_split_region_bounds_list_size_and_assigns_every_vector(points):
    max_replicas = 1 + np.arange(len(points)) % 2
    lists = split_region(points, max_replicas, PostingListConfig(10, 2, 1.2))
    replica_counts = np.bincount(np.concatenate(lists))
    assert (
        max(map(len, lists)) <= 20
        and (replica_counts >= 1).all()
        and (replica_counts <= max_replicas).all()
    )


def test_list_and_scan_sizes_stay_bounded_when_table_grows_tenfold_beyond_sample(
    spark, monkeypatch
):
    monkeypatch.setattr(posting_lists, "TASK_VALUES", 16 * 2000)
    rng = np.random.default_rng(4)
    scanned_per_query = []
    for num_clusters in (40, 400):
        points = np.repeat(
            rng.normal(size=(num_clusters, 16)), 100, axis=0
        ) + 0.1 * rng.normal(size=(100 * num_clusters, 16))
        vectors_df = spark.createDataFrame(
            pa.table({"vec_id": np.arange(len(points)), "embedding": list(points)})
        )
        index, queries_df = PostingIndex(
            vectors_df, list_size=32, sample_values=16 * 64
        ), vectors_df.filter("vec_id % 100 = 0")
        assert max(get_list_sizes(index)) <= 4 * 32
        scanned_per_query.append(
            index.opened_lists(queries_df).groupBy().sum("size").first()[0]
            / num_clusters
        )
        actual = {(row[0], row[2]) for row in collect_tuples(index.search(queries_df))}
        nearest = zip(
            range(0, len(points), 100), find_nearest_rows(points[::100], points, 11)
        )
        assert (
            len(
                actual
                & {
                    (query_id, vec_id)
                    for query_id, neighbour_ids in nearest
                    for vec_id in neighbour_ids
                }
            )
            >= 9 * num_clusters
        )
    assert scanned_per_query[1] < 1.5 * scanned_per_query[0]


def test_lists_are_balanced_and_graph_search_finds_nearest_centroid():
    vectors = make_clustered_vectors(10_000)
    centroids = fit_balanced_centroids(vectors, 300, np.random.default_rng(0))
    nearest = find_nearest_rows(vectors, centroids, 1)[:, 0]
    assert np.bincount(nearest).max() < 3 * len(vectors) / 300
    row_indices, centroid_ids = CentroidGraph(centroids).search(
        vectors, ratio=1, least=1, most=1
    )
    assert (
        row_indices.tolist() == list(range(len(vectors)))
        and (centroid_ids == nearest).mean() > 0.98
    )


def test_exact_search_matches_brute_force_far_from_origin():
    points = make_clustered_vectors(500) + 1e8
    centroids, vectors = points[:300], points[300:]
    expected = []
    for row_index, vector in enumerate(vectors):
        nearest = sorted(
            (math.dist(vector, centroid), centroid_id)
            for centroid_id, centroid in enumerate(centroids)
        )
        expected += [
            (row_index, centroid_id)
            for distance, centroid_id in nearest[:4]
            if distance <= 1.1 * nearest[0][0]
        ]
    assert (
        list(
            zip(
                *CentroidGraph(centroids).exact_search(
                    vectors, ratio=1.1, least=1, most=4
                )
            )
        )
        == expected
    )


def test_meets_recall_target_on_many_large_dense_clusters(spark, tmp_path):
    rng = np.random.default_rng(2)
    vectors = rng.permutation(np.repeat(rng.normal(size=(150, 64)), 1300, axis=0))
    vectors += 0.05 * rng.normal(size=vectors.shape)
    ids = np.arange(len(vectors))
    table = pa.table({"vec_id": ids, "embedding": list(vectors)})
    pq.write_table(table, tmp_path / "embeddings.parquet", row_group_size=25_000)
    actual = {
        (row[0], row[2])
        for row in collect_tuples(embedding_neighbours(spark, str(tmp_path)))
    }
    nearest = zip(ids[::100], find_nearest_rows(vectors[::100], vectors, 11))
    expected = {
        (query_id, vec_id)
        for query_id, neighbour_ids in nearest
        for vec_id in neighbour_ids
        if vec_id != query_id
    }
    assert len(expected & actual) / len(expected) >= 0.9


def test_sample_embeddings_meet_recall_target_with_exact_scores(spark, data_root):
    table = pq.read_table(data_root / "sf0.1/embeddings.parquet")
    vectors = dict(zip(table["vec_id"].to_pylist(), table["embedding"].to_pylist()))
    result_df = embedding_neighbours(spark, str(data_root / "sf0.1"))
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    actual = sorted(collect_tuples(result_df))
    assert compute_recall(actual, list(vectors.items())) >= 0.9
    assert [row[:2] for row in actual] == [
        (query_id, rank) for query_id in sorted(vectors)[::100] for rank in range(1, 11)
    ]
    assert actual == sorted(actual, key=lambda row: (row[0], row[3], row[2]))
    assert all(
        math.isclose(score, math.dist(vectors[a], vectors[b]), rel_tol=1e-12)
        for a, _, b, score in actual
    )


def test_replicates_boundary_vectors_and_measures_recall(spark):
    rows = list(enumerate(make_clustered_vectors(3000).tolist()))
    vectors_df = documents(spark, rows, SCHEMA)
    index = PostingIndex(vectors_df, list_size=20, recall=0.95)
    queries_df = vectors_df.filter("vec_id % 100 = 0")
    assert (
        len(rows) < sum(get_list_sizes(index)) <= 4 * len(rows)
        and index.by_width[16].list_ratio < 1.5
    )
    assert (
        0.9
        <= index.measure_recall(queries_df)
        == compute_recall(collect_tuples(index.search(queries_df)), rows)
    )


def test_handles_edge_case_vectors_ties_and_skew(spark, monkeypatch):
    monkeypatch.setattr(posting_lists, "TASK_VALUES", 12)
    lattice = [
        (25 * (5 * x + y), [x + 1.0, float(y)]) for x in range(5) for y in range(5)
    ]
    duplicates = [(1000 + i, [2.0, -0.0 if i % 2 else 0.0]) for i in range(300)]
    other_dimensions = [(5000, [1.0, 2.0, 3.0]), (5001, [1.0, 2.0, 5.0]), (5100, [7.0])]
    valid_rows = [*lattice, *duplicates, *other_dimensions, (-100, [1e30, 1.0])]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [
        *valid_rows,
        valid_rows[0],
        (None, [1.0, 1.0]),
        *((2000 + 100 * i, vector) for i, vector in enumerate(invalid_vectors)),
    ]
    vectors_df = documents(spark, rows, SCHEMA)
    result_df = PostingIndex(vectors_df, list_size=8).search(
        vectors_df.filter("vec_id % 100 = 0")
    )
    assert_same_rows(collect_tuples(result_df), brute_force_knn(valid_rows))


def test_handles_fewer_than_k_candidates_and_empty_index(spark):
    vectors_df = documents(spark, [(0, [1.0]), (1, [3.0])], SCHEMA)
    assert sorted(collect_tuples(PostingIndex(vectors_df).search(vectors_df))) == [
        (0, 1, 1, 2.0),
        (1, 1, 0, 2.0),
    ]
    assert (
        collect_tuples(PostingIndex(documents(spark, [], SCHEMA)).search(vectors_df))
        == []
    )
