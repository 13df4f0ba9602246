"""Spatially partitioned storage for places, so that proximity lookups read only the relevant files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from termgrid.operators.grid import (
    BLOCK_WIDTH,
    CELL_COLUMNS,
    with_grid_cell,
    prefilter_by_proximity,
    replicate_to_cells_in_radius,
)
from termgrid.storage.key_ranges import z_order
from termgrid.storage.keyed_table import Delivery, KeyedTable
from termgrid.storage.scratch import materialize

SCHEMA = "region bigint, side string, line_id bigint, rec_id string, x double, y double, terms array<string>"


class StoredPlaces:
    """Places clustered by ``side`` and Z-order. A file covers a large sparse area or a small dense one."""

    def __init__(self, spark: SparkSession, path: str, radius: float):
        self._radius = radius
        self._size = BLOCK_WIDTH * float(radius)
        self.table = KeyedTable(spark, path, SCHEMA, ["region", "line_id"])

    def add(self, places: DataFrame, delivery: Delivery) -> None:
        self.table.append(
            with_grid_cell(places, self._size).withColumn(
                "region", _spatial_sort_key(col("side"))
            ),
            delivery,
        )

    def around(self, points: DataFrame, side: str) -> DataFrame:
        """Return a superset of the ``side`` places within the radius of any point, with the columns of ``points``."""
        regions = replicate_to_cells_in_radius(points, self._size, self._radius).select(
            _spatial_sort_key(lit(side)).alias("region")
        )
        candidates = (
            self.table.read_around(regions)
            .filter(col("side") == side)
            .select(*points.columns)
        )
        return materialize(prefilter_by_proximity(candidates, points, self._radius))


def _spatial_sort_key(side: Column) -> Column:
    return z_order(*CELL_COLUMNS) + when(side == "A", 0).otherwise(2**60)
