"""Parse bid lines: nine comma-separated fields, with no header, quoting or trimming."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, split

from termgrid.sources.tables import BID_FIELDS, SCHEMAS, read_lines

BID_SCHEMA = f"line_id bigint, {SCHEMAS['bids']}"


def is_valid_bid() -> Column:
    """Return whether ``line`` has exactly nine fields. Never null."""
    return expr(f"line IS NOT NULL AND size(split(line, ',')) = {len(BID_FIELDS)}")


def parse_bids(lines: DataFrame) -> DataFrame:
    """Add the nine fields of ``line`` as raw string columns, dropping invalid lines."""
    fields = (
        f"get(_fields, {position}) AS {name}"
        for position, name in enumerate(BID_FIELDS)
    )
    return (
        lines.filter(is_valid_bid())
        .withColumn("_fields", split("line", ","))
        .selectExpr(*lines.columns, *fields)
    )


def read_bids(spark: SparkSession, path: str) -> DataFrame:
    """Read and parse bids from text files."""
    return parse_bids(read_lines(spark, path)).drop("line")
