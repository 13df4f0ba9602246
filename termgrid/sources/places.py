"""Parse place lines: ``id#(x,y)#term term ...``, where an id is one tag character and a number."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    format_string,
    greatest,
    lit,
    raise_error,
    regexp_extract,
    size,
    split,
    substring_index,
    when,
)

from termgrid.functions.text import WHITE_SPACE, term_set
from termgrid.sources.tables import read_for_parsing, read_lines, read_table

PLACE_SCHEMA = "line_id bigint, rec_id string, tag string, id_number bigint, x double, y double, terms array<string>"
DIRECTORY_TABLES = {"A": "geo_a_lines", "B": "geo_b_lines"}
MAX_COORDINATE = 1e12

_ID_PATTERN = rf"\A[{WHITE_SPACE}]*+([^#][0-9]{{1,18}})#"
_NUMBER_PATTERN = r" *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+"
# Fast path for the common number format, which has too few digits to exceed MAX_COORDINATE.
_SHORT_NUMBER_PATTERN = r"-?+[0-9]{1,12}+(?:\.[0-9]++)?+"


def _build_line_pattern(number_pattern: str) -> str:
    return rf"{_ID_PATTERN}[()]*+{number_pattern},{number_pattern}[()]*+#[^#]*+\z"


def parse_place_coordinates() -> tuple[Column, Column]:
    """Parse x and y from ``line``. Unparseable values become NaN, which fails the bounds check."""
    location = "substring_index(substring_index(line, '#', 2), '#', -1)"
    x, y = (
        expr(
            f"coalesce(try_cast(btrim(substring_index({location}, ',', {index}), '()') AS double), double('NaN'))"
        )
        for index in (1, -1)
    )
    return x, y


def is_valid_place() -> Column:
    """Return whether ``line`` is a valid place. Never null."""
    x, y = parse_place_coordinates()
    line = col("line")
    passes_full_check = line.rlike(_build_line_pattern(_NUMBER_PATTERN)) & (
        greatest(F.abs(x), F.abs(y)) <= MAX_COORDINATE
    )
    return line.isNotNull() & (
        line.rlike(_build_line_pattern(_SHORT_NUMBER_PATTERN)) | passes_full_check
    )


def place_validation_error() -> Column:
    """Return the first validation error for ``line``, or null if it is a valid place."""
    line = col("line")
    return (
        when(is_valid_place(), lit(None))
        .when(line.isNull() | line.rlike(rf"\A[{WHITE_SPACE}]*+\z"), "blank")
        .when(size(split(line, "#")) != 3, "field_count")
        .when(~line.rlike(_ID_PATTERN), "bad_id")
        .otherwise("bad_location")
    )


def parse_place_id() -> Column:
    """Extract the raw id from ``line``, including its tag and any leading zeros."""
    return regexp_extract("line", _ID_PATTERN, 1)


def parse_places(lines: DataFrame, skip_invalid: bool = True) -> DataFrame:
    """Replace ``line`` with ``rec_id``, ``tag``, ``id_number``, ``x``, ``y`` and ``terms``.

    Terms keep their case. Unless ``skip_invalid`` is set, an invalid line fails the job with an
    error that quotes it.
    """
    is_valid = is_valid_place()
    if not skip_invalid:
        is_valid = when(is_valid, True).otherwise(
            raise_error(format_string("invalid place line: '%s'", "line"))
        )
    x, y = parse_place_coordinates()
    return (
        lines.filter(is_valid)
        .withColumn("rec_id", parse_place_id())
        .withColumns(
            {
                "tag": expr("substring(rec_id, 1, 1)"),
                "id_number": expr("try_cast(substring(rec_id, 2) AS bigint)"),
                "x": x,
                "y": y,
                "terms": term_set(substring_index("line", "#", -1)),
            }
        )
        .drop("line")
    )


def read_places(
    spark: SparkSession, path: str, skip_invalid: bool = False
) -> DataFrame:
    """Read and parse places from text files."""
    return parse_places(read_lines(spark, path), skip_invalid)


def read_directory_lines(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the raw lines of directories A and B from ``data_dir``."""
    return read_table(spark, data_dir, DIRECTORY_TABLES["A"]), read_table(
        spark, data_dir, DIRECTORY_TABLES["B"]
    )


def directory(
    spark: SparkSession, data_dir: str, side: str, *extra_columns: str
) -> DataFrame:
    """Read the valid places of side A or B, selecting ``line_id``, ``extra_columns``, ``x``, ``y`` and ``terms``."""
    places = parse_places(read_for_parsing(spark, data_dir, DIRECTORY_TABLES[side]))
    return places.select("line_id", *extra_columns, "x", "y", "terms")


def read_directories(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> tuple[DataFrame, DataFrame]:
    """Read directories A and B with :func:`directory`."""
    return directory(spark, data_dir, "A", *extra_columns), directory(
        spark, data_dir, "B", *extra_columns
    )
