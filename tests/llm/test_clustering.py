import math
import random
import re
from hashlib import sha256

import pytest

from termgrid.llm.clustering import MAX_LONG, Clustering
from termgrid.llm.queries import embedding_clusters
from tests.llm.support import documents
from tests.support import assert_matches_plain_sql, assert_same_rows, collect_tuples

SCHEMA = "vec_id bigint, embedding array<double>"


def reference_k_means(rows, num_clusters, num_iterations):
    def sha256_hex(text):
        return sha256(text.encode()).hexdigest()

    def clamp_to_long(value):
        return max(min(value, MAX_LONG), -MAX_LONG - 1)

    def find_nearest_centroid(point):
        squared_distances = (
            clamp_to_long(sum((a - b) ** 2 for a, b in zip(point, centroid)))
            for centroid in centroids
        )
        return min(
            (distance, cluster) for cluster, distance in enumerate(squared_distances)
        )

    points = [
        (vec_id, [clamp_to_long(math.floor(1024 * x)) for x in vector])
        for vec_id, vector in rows
    ]
    sorted_by_hash = sorted(
        points, key=lambda row: (row[0] is None, sha256_hex(f"0:{row[0]}"), row[1])
    )
    centroids = [point for _, point in sorted_by_hash[:num_clusters]]
    for _ in range(num_iterations):
        clusters = [
            [point for _, point in points if find_nearest_centroid(point)[1] == i]
            for i in range(len(centroids))
        ]
        centroids = [
            [sum(column) // len(members) for column in zip(*members)] or old
            for members, old in zip(clusters, centroids)
        ]
    assignments = [(vec_id, *find_nearest_centroid(point)) for vec_id, point in points]
    inertias = [
        sum(distance for _, distance, cluster in assignments if cluster == i)
        for i in range(len(centroids))
    ]
    digests = [sha256_hex(",".join(map(str, centroid))) for centroid in centroids]
    return [
        (
            vec_id,
            cluster,
            distance,
            clamp_to_long(inertias[cluster]),
            clamp_to_long(sum(inertias)),
            digests[cluster],
        )
        for vec_id, distance, cluster in assignments
    ]


def test_sample_embeddings_match_reference_sql(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    assert_matches_plain_sql(
        embedding_clusters(spark, data_dir).toArrow(), data_dir, "embedding_clusters"
    )


@pytest.mark.parametrize("rounds", [0, 4])
def test_matches_reference_k_means_with_invalid_vectors_ties_and_skew(spark, rounds):
    rng = random.Random(1)
    valid_rows = [(i, [rng.randint(-6, 6) / 2048 for _ in range(3)]) for i in range(80)]
    valid_rows += [(100 + i, [0.0, -0.0, 0.0]) for i in range(80)]
    valid_rows += [
        valid_rows[0],
        (1, [0.001, 0.002, -0.003]),
        (None, [-1e-9, 1e-9, 0.002]),
    ]
    invalid_vectors = [
        None,
        [],
        [1.0, 2.0],
        [1.0] * 4,
        [1.0, None, 1.0],
        [math.nan, 1.0, 1.0],
        [1.0, 1.0, -math.inf],
    ]
    vectors_df = documents(
        spark, valid_rows + list(enumerate(invalid_vectors, 500)), SCHEMA
    ).selectExpr("*", "1 AS point", "2 AS luck")
    result_df = Clustering(vectors_df, width=3, clusters=6, rounds=rounds).assignments()
    assert_same_rows(
        collect_tuples(result_df), reference_k_means(valid_rows, 6, rounds)
    )


def test_large_components_sum_exactly_without_overflow(spark):
    rows = [(i, [2.0**52 + i, -(2.0**52)]) for i in range(6)] + [
        (6, [1e30, -1e30]),
        (7, [0.5, 1.0]),
    ]
    result_df = Clustering(
        documents(spark, rows, SCHEMA), width=2, clusters=3, rounds=2
    ).assignments()
    assert_same_rows(collect_tuples(result_df), reference_k_means(rows, 3, 2))


def test_handles_fewer_vectors_than_clusters_unseen_vectors_and_empty_input(spark):
    vectors_df = documents(spark, [(1, [1.0]), (2, [3.0])], SCHEMA)
    model = Clustering(vectors_df, width=1, clusters=8, scale=1)
    assert sorted(model.centroids) == [[1], [3]]
    assert collect_tuples(model.assign(documents(spark, [(9, [2.5])], SCHEMA))) == [
        (9, 0, 1)
    ]
    empty_model = Clustering(documents(spark, [], SCHEMA), width=1, clusters=8)
    assert (
        collect_tuples(empty_model.assignments())
        == collect_tuples(empty_model.assign(vectors_df))
        == []
    )


def test_iteration_uses_single_scan_literal_centroids_and_codegen_aggregation(
    spark, capsys
):
    vectors_df = documents(spark, [(i, [float(i)] * 64) for i in range(9)], SCHEMA)
    sums_df = Clustering(vectors_df, width=64, clusters=2, rounds=0).column_sums()
    sums_df.collect()
    sums_df.explain()
    plan = capsys.readouterr().out.partition("== Initial Plan ==")[0]
    assert not re.search("Python|Join|from_json|JsonToStructs", plan)
    assert plan.count("zip_with") == plan.count("FileScan") == 1
    assert re.search(r"\*\(\d\) HashAggregate.*partial_sum", plan)
