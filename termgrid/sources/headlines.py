"""Parse headline lines: ``yyyyMMdd,free text``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from termgrid.functions.text import term_set
from termgrid.sources.tables import read_for_parsing, read_lines

HEADLINE_SCHEMA = "line_id bigint, year string, day date, terms array<string>"


def is_valid_headline() -> Column:
    """Return whether ``line`` contains the required comma delimiter. Never null."""
    return expr("line IS NOT NULL AND contains(line, ',')")


def parse_headline_year() -> Column:
    """Extract the unvalidated year label: up to the first four characters of ``line`` before its first comma."""
    return expr("substring_index(substring(line, 1, 4), ',', 1)")


def parse_headline_day() -> Column:
    """Parse the ``yyyyMMdd`` date before the first comma of ``line``. Null if it is invalid or before 1900."""
    return expr(
        """CASE WHEN substring(line, 1, 9) RLIKE '^(19|[2-9][0-9])[0-9]{6},' THEN try_cast(
               concat_ws('-', substring(line, 1, 4), substring(line, 5, 2), substring(line, 7, 2)) AS date)
           END"""
    )


def parse_headlines(lines: DataFrame) -> DataFrame:
    """Replace ``line`` with ``year``, ``day`` and ``terms``, dropping lines without a comma.

    ``day`` is null if the date is invalid. ``terms`` are the distinct lower-cased words after the
    first comma.
    """
    fields = {
        "year": parse_headline_year(),
        "day": parse_headline_day(),
        "terms": term_set(
            expr("substring(line, instr(line, ',') + 1)"), lowercase=True
        ),
    }
    return lines.filter(is_valid_headline()).withColumns(fields).drop("line")


def read_headlines(spark: SparkSession, path: str) -> DataFrame:
    """Read and parse headlines from text files."""
    return parse_headlines(read_lines(spark, path))


def all_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all headlines from ``data_dir``."""
    return parse_headlines(
        read_for_parsing(spark, data_dir, "headline_lines").select("line_id", "line")
    )


def load_dated_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the headlines from ``data_dir`` that have a valid date."""
    return all_headlines(spark, data_dir).filter("day IS NOT NULL")
