"""Strict number parsing and exact formatting."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, col, lit, rint, when

# A plain decimal has at most 15 digits, so casting to double preserves ordering and distinctness.
PLAIN_DECIMAL = r"\A-?[0-9]{1,9}(?:\.[0-9]{1,6})?\z"
MILLION = 1_000_000


def parse_double(col_name: str) -> Column:
    """Parse a string column as a double, or null if it is not a plain decimal. ``-0`` is normalised to 0."""
    text = col(col_name)
    return when(text.rlike(PLAIN_DECIMAL), text.try_cast("double") + 0.0)


def parse_millionths(col_name: str) -> Column:
    """Like :func:`parse_double`, but return integer millionths for exact fixed-point arithmetic."""
    return rint(parse_double(col_name) * MILLION).cast("bigint")


def format_six_decimals(col_name: str) -> Column:
    """Format a double to six decimals, rounding its exact binary value half to even: 1/128 gives ``0.007812``.

    ``format_string('%.6f')`` rounds half up and would give ``0.007813``.
    """
    return call_function("format_number", col(col_name), lit("0.000000"))
