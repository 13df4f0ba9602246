"""Partition both directories into regions of similar record count that can be read and joined independently."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    expr,
    lit,
    pmod,
    struct,
    xxhash64,
)

from termgrid.operators.grid import CELL_COLUMNS, with_grid_cell
from termgrid.operators.pairs import union_sides
from termgrid.operators.quadtree import (
    REGION_KEY,
    build_density_regions,
    join_neighbouring_regions,
)
from termgrid.operators.skew import salted_lookup
from termgrid.sources.places import MAX_COORDINATE, read_directories
from termgrid.storage.files import require_new_path
from termgrid.storage.key_ranges import target_rows_per_file
from termgrid.storage.scratch import (
    frees_intermediates,
    new_scratch_path,
    materialize,
    materialize_counted,
)
from termgrid.storage.sinks import write_table

RECORD_SCHEMA = (
    "side string, line_id bigint, level bigint, region_x bigint, region_y bigint, role string,"
    " rec_id string, x double, y double, terms array<string>"
)


@frees_intermediates
def geo_region_store(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cell_size: float = 100.0,
    capacity: int = 200,
) -> DataFrame:
    """Write both directories partitioned into density-based quadtree regions, and return the region assignments.

    A region is the largest square with at most ``capacity`` records, or a single cell with more. Each record is
    stored in its region with the ``role`` 'home'. A B record is also replicated as 'margin' to every other region
    adjacent to its cell, so an A and a B record within ``cell_size`` of each other share exactly one region.

    ``output/records`` is partitioned by shard, a hash bucket of regions. ``output/regions`` is the index used by
    :func:`read_region`: it lists every region with its bounds, counts and shard.
    """
    output = output or new_scratch_path(spark, "regions")
    require_new_path(spark, output)
    places, place_count = materialize_counted(
        with_grid_cell(
            union_sides(*read_directories(spark, data_dir, "rec_id")), cell_size
        )
    )
    cells = materialize(places.groupBy(*CELL_COLUMNS).agg(expr("count(*) AS records")))
    regions = build_density_regions(
        cells, capacity, top_level=math.ceil(math.log2(MAX_COORDINATE / cell_size))
    )
    rows_per_file = target_rows_per_file(place_count)
    shard = pmod(xxhash64(*REGION_KEY), lit(place_count // rows_per_file + 1))
    files_per_cell = ceil(col("records") / rows_per_file)
    regions = materialize(regions.select(*REGION_KEY, shard.alias("shard")))

    cell_regions = join_neighbouring_regions(cells, regions).groupBy(
        *CELL_COLUMNS, "records"
    )
    cell_regions = cell_regions.agg(
        collect_list(struct(*REGION_KEY, "shard", "is_home")).alias("stops")
    )
    replicated = salted_lookup(
        places, cell_regions, CELL_COLUMNS, "records"
    ).selectExpr("*", "inline(stops)")
    (
        replicated.filter("is_home OR side = 'B'")
        .withColumns(
            {
                "level": col("level").cast("bigint"),
                "role": expr("if(is_home, 'home', 'margin')"),
            }
        )
        # Salt cells that span several files so that several tasks write them.
        .repartition("shard", pmod(xxhash64("line_id"), files_per_cell))
        .select(
            "side", "line_id", *REGION_KEY, "role", "rec_id", "x", "y", "terms", "shard"
        )
        .sortWithinPartitions("shard", *REGION_KEY)
        .write.partitionBy("shard")
        .parquet(f"{output}/records")
    )
    records = spark.read.schema(f"{RECORD_SCHEMA}, shard bigint").parquet(
        f"{output}/records"
    )
    write_table(_summarize_regions(records, cell_size), f"{output}/regions")
    return records.select("side", "line_id", *REGION_KEY, "role")


def read_region(
    spark: SparkSession, store_path: str, level: int, region_x: int, region_y: int
) -> DataFrame:
    """Read a region's home and margin records, scanning only its shard. An unknown region yields no rows."""
    region_filter = (
        (col("level") == level)
        & (col("region_x") == region_x)
        & (col("region_y") == region_y)
    )
    index_row = (
        spark.read.parquet(f"{store_path}/regions").filter(region_filter).first()
    )
    if index_row is None:
        return spark.createDataFrame([], RECORD_SCHEMA)
    return (
        spark.read.schema(RECORD_SCHEMA)
        .parquet(f"{store_path}/records/shard={index_row.shard}")
        .filter(region_filter)
    )


def _summarize_regions(records: DataFrame, cell_size: float) -> DataFrame:
    width = F.pow(lit(2), "level") * cell_size
    bounds = {
        f"{axis}{offset}": (col(f"region_{axis}") + offset) * width
        for axis in "xy"
        for offset in (0, 1)
    }
    counts = records.groupBy(*REGION_KEY, "shard").agg(
        expr("count_if(side = 'A') AS a_records"),
        expr("count_if(side = 'B' AND role = 'home') AS b_records"),
        expr("count_if(role = 'margin') AS margin_records"),
    )
    return counts.withColumns(bounds).sortWithinPartitions(*REGION_KEY)
