"""Lloyd's k-means on integer vectors, implemented entirely with Spark expressions.

Vectors are quantized to integers once. Integer sums are order-independent, so results are identical across
partitionings and retries. Each iteration is one scan: the centroids are inlined in the plan as a literal, each row
takes the minimum of its (distance, cluster) structs, and one generated sum per component updates the centroids.
Partial aggregation emits one row per cluster from each task, so skewed cluster sizes need no special handling.
"""

import hashlib
import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    count,
    expr,
    from_json,
    lit,
    sha2,
    struct,
    transform,
    try_add,
    try_multiply,
    try_subtract,
    zip_with,
)

from termgrid.storage.scratch import materialize, materialize_observed

MAX_LONG = 2**63 - 1


class Clustering:
    """K-means clustering of each ``vec_id``'s ``embedding`` into ``clusters`` groups, in up to ``rounds`` iterations.

    Each component x is quantized to ``floor(scale * x)``. The initial ``centroids`` are the vectors with the smallest
    SHA-256 of ``<seed>:<vec_id>``; with too few vectors there are fewer centroids. Each vector is assigned to its
    nearest centroid, with ties going to the lower index. A centroid is updated to the floor of its cluster's mean,
    or left unchanged if the cluster is empty.

    A vector is skipped if it is null, does not have ``width`` components, or has a null or non-finite component. All
    other rows are used, including duplicates; null ids sort last when picking initial centroids. Components are
    clamped to the 64-bit range, and distances and inertia saturate at ``MAX_LONG``. Other columns are ignored, and
    an empty table produces no clusters.
    """

    def __init__(
        self,
        vectors: DataFrame,
        width: int,
        clusters: int,
        rounds: int = 10,
        scale: int = 1024,
        seed: int = 0,
    ):
        if width < 1 or clusters < 1 or rounds < 0:
            raise ValueError(
                "width and clusters must be positive, and rounds not negative"
            )
        self._width, self._scale = width, scale
        self._points, metrics = materialize_observed(
            self._as_points(vectors),
            rows=count("*"),
            largest=expr(
                "coalesce(max(greatest(double(array_max(point)), -double(array_min(point)))), 0)"
            ),
        )
        # Both types sum exactly; decimals are slower, so use them only when longs might overflow.
        self._sum_type = (
            "bigint" if metrics["rows"] * metrics["largest"] < 2**62 else "decimal(28)"
        )

        sample_key = sha2(concat(lit(f"{seed}:"), col("vec_id").cast("string")), 256)
        initial_rows = (
            self._points.withColumn("luck", sample_key)
            .orderBy(asc_nulls_last("luck"), "point")
            .take(clusters)
        )
        self.centroids: list[list[int]] = [row.point for row in initial_rows]
        for _ in range(rounds):
            previous_centroids = self.centroids
            self.centroids = self._moved_centroids()
            if self.centroids == previous_centroids:
                break

    def assignments(self) -> DataFrame:
        """Return each vector's ``vec_id``, ``cluster`` and squared ``distance``, the per-cluster (``cluster_inertia``)
        and total (``inertia``) sums of those distances, and the ``centroid_sha256`` of the comma-joined centroid.
        """
        assigned_df = materialize(self._assigned(self._points).drop("point"))
        distance_sums = dict(
            assigned_df.groupBy("cluster")
            .agg(F.sum(col("distance").cast("decimal(28)")))
            .collect()
        )
        inertias = [
            min(int(distance_sums.get(cluster, 0)), MAX_LONG)
            for cluster in range(len(self.centroids))
        ]
        digests = [
            hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest()
            for centroid in self.centroids
        ]
        return assigned_df.select(
            "*",
            _literal(inertias, "array<bigint>")[col("cluster")].alias(
                "cluster_inertia"
            ),
            lit(min(sum(inertias), MAX_LONG)).cast("bigint").alias("inertia"),
            _literal(digests, "array<string>")[col("cluster")].alias("centroid_sha256"),
        )

    def assign(self, vectors: DataFrame) -> DataFrame:
        """Return ``vec_id``, ``cluster`` and squared ``distance`` for new vectors, without updating the centroids."""
        assigned_df = self._assigned(self._as_points(vectors)).drop("point")
        return assigned_df if self.centroids else assigned_df.limit(0)

    def column_sums(self) -> DataFrame:
        """Return the vector count (``size``) and component-wise ``sums`` of each non-empty ``cluster``."""
        sum_exprs = (
            f"sum(CAST(point[{i}] AS {self._sum_type}))" for i in range(self._width)
        )
        aggregates = expr("count(*) AS size"), expr(
            f"array({', '.join(sum_exprs)}) AS sums"
        )
        return self._assigned(self._points).groupBy("cluster").agg(*aggregates)

    def _moved_centroids(self) -> list[list[int]]:
        new_centroids = list(self.centroids)
        for cluster, size, sums in self.column_sums().collect():
            new_centroids[cluster] = [int(total) // size for total in sums]
        return new_centroids

    def _as_points(self, vectors: DataFrame) -> DataFrame:
        is_finite = (
            "forall(embedding, x -> x IS NOT NULL AND abs(double(x)) < double('inf'))"
        )
        valid_df = vectors.filter(f"size(embedding) = {self._width} AND {is_finite}")
        return valid_df.selectExpr(
            "vec_id",
            f"transform(embedding, x -> floor({self._scale}D * double(x))) AS point",
        )

    def _assigned(self, points: DataFrame) -> DataFrame:
        def score_centroid(centroid: Column, cluster: Column) -> Column:
            return struct(
                squared_distance(col("point"), centroid).alias("distance"),
                cluster.alias("cluster"),
            )

        nearest = array_min(
            transform(_literal(self.centroids, "array<array<bigint>>"), score_centroid)
        )
        return points.withColumn("nearest", nearest).select(
            "vec_id", "point", "nearest.cluster", "nearest.distance"
        )


def squared_distance(left: Column, right: Column) -> Column:
    """Return the squared Euclidean distance between two arrays of longs, or ``MAX_LONG`` on overflow."""
    diffs = zip_with(left, right, lambda x, y: try_subtract(x, y))
    total = aggregate(
        diffs,
        lit(0).cast("bigint"),
        lambda acc, diff: try_add(acc, try_multiply(diff, diff)),
    )
    return coalesce(total, lit(MAX_LONG))


def _literal(values: list, data_type: str) -> Column:
    """Build an array that the optimiser constant-folds into one literal; ``lit`` would add an expression per element."""
    return from_json(lit(json.dumps(values)), data_type)
