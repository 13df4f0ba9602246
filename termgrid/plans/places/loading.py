"""Load and validate the raw lines of the two directories."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from termgrid.functions.text import join_sorted_terms
from termgrid.operators.pairs import union_sides
from termgrid.operators.skew import salted_lookup
from termgrid.sources.places import (
    PLACE_SCHEMA,
    read_directory_lines,
    is_valid_place,
    parse_places,
    place_validation_error,
    parse_place_id,
)
from termgrid.storage.scratch import new_scratch_path
from termgrid.storage.sinks import write_table


def load_places(
    left_lines: DataFrame, right_lines: DataFrame, output: str
) -> DataFrame:
    """Write the places of both sides to ``output/places`` and invalid lines, unchanged, to ``output/rejected``."""
    lines = union_sides(left_lines, right_lines)
    places = write_table(
        parse_places(lines), f"{output}/places", f"side string, {PLACE_SCHEMA}"
    )
    write_table(lines.filter(~is_valid_place()), f"{output}/rejected")
    return places


def quarantine_faults(
    left_lines: DataFrame, right_lines: DataFrame, output: str
) -> DataFrame:
    """Write each line that is invalid or duplicates an earlier line's id to ``output``, with a ``reason``."""
    lines = union_sides(left_lines, right_lines)
    valid_lines = lines.filter(is_valid_place()).withColumn("rec_id", parse_place_id())
    id_counts = valid_lines.groupBy("side", "rec_id").agg(
        expr("min(line_id) AS first_line_id"), expr("count(*) AS uses")
    )
    duplicates = salted_lookup(
        valid_lines, id_counts.filter("uses > 1"), ["side", "rec_id"], "uses"
    ).filter("line_id > first_line_id")
    quarantined = duplicates.selectExpr(
        "side", "line_id", "'repeated_id' AS reason", "first_line_id", "line"
    ).unionByName(
        lines.filter(~is_valid_place()).select(
            "side", "line_id", place_validation_error().alias("reason"), "line"
        ),
        allowMissingColumns=True,
    )
    return write_table(quarantined, output)


def geo_records_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load both directories into one typed table with a ``side`` column."""
    places = load_places(
        *read_directory_lines(spark, data_dir),
        output or new_scratch_path(spark, "places"),
    )
    return places.withColumn("terms", join_sorted_terms("terms"))


def geo_lines_validate(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine and report every line that would fail a join or that has a duplicate id."""
    quarantined = quarantine_faults(
        *read_directory_lines(spark, data_dir),
        output or new_scratch_path(spark, "quarantine"),
    )
    return quarantined.drop("line")
