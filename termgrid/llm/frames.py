"""Column expressions and partitioning helpers shared by several operators."""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    pmod,
    regexp_count,
    sequence,
    struct,
    transform,
    translate,
    xxhash64,
)

from termgrid.operators.skew import broadcast_if_small
from termgrid.session import get_shuffle_partitions
from termgrid.storage.scratch import materialize_counted

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(column: str = "text") -> Column:
    return coalesce(col(column), lit(""))


def to_valid_utf8(column: str = "text") -> Column:
    """Like :func:`text_or_empty`, but replace invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(text_or_empty(column))


def ascii_lower(text: Column) -> Column:
    """Lowercase the ASCII letters in ``text``, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def word_count(column: str = "text") -> Column:
    return regexp_count(text_or_empty(column), lit(WORD_PATTERN)).cast("bigint")


def doc_id() -> Column:
    return col("doc_id").cast("bigint").alias("doc_id")


def pack_row() -> Column:
    """Pack all input columns into a ``row`` struct to avoid name collisions with an operator's own columns."""
    return struct("*").alias("row")


def unpack_row(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Undo :func:`pack_row` and append ``extra_cols``, which replace any input columns of the same name."""
    input_cols = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in extra_cols
    ]
    return df.select(
        *(col("row")[name].alias(name) for name in input_cols), *extra_cols
    )


def serial() -> Column:
    """Return a unique row id that distinguishes duplicate rows. It is stable only after materialization."""
    return monotonically_increasing_id().alias("serial")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once however often ``body`` references it."""
    return transform(array(value), body)[0]


def apply_in_buckets(
    df: DataFrame, num_buckets: int, func: Callable, schema: str
) -> DataFrame:
    """Apply ``func`` to each ``bucket`` (an int below ``num_buckets``), spreading buckets evenly across partitions."""
    num_partitions = min(num_buckets, get_shuffle_partitions(df.sparkSession))
    return (
        df.repartitionById(num_partitions, col("bucket"))
        .groupBy("bucket")
        .applyInArrow(func, schema)
    )


def apply_in_cogroups(
    build_df: DataFrame,
    probe_df: DataFrame,
    key: str,
    row_weight: Column,
    func: Callable,
    schema: str,
) -> DataFrame:
    """Cogroup by ``key`` and call ``func(build, probe)``, where only the build side is known to be small per key.

    ``row_weight`` is the fraction of one call's capacity that a probe row uses. Probe rows of a hot key are
    salted across several calls, and the key's build rows are replicated to each. ``probe_df`` is scanned twice.
    """
    salt_counts = (
        probe_df.groupBy(key)
        .agg(ceil(F.sum(row_weight)).alias("calls"))
        .filter("calls > 1")
    )
    salt_counts = broadcast_if_small(*materialize_counted(salt_counts))

    def add_salt(df: DataFrame, salt: Column):
        return (
            df.join(salt_counts, key, "left")
            .fillna(1, "calls")
            .select(*df.columns, salt.alias("call"))
        )

    build_df = add_salt(build_df, explode(sequence(lit(0), col("calls") - 1)))
    probe_df = add_salt(probe_df, pmod(xxhash64(*probe_df.columns), "calls"))
    # Re-alias the columns to avoid ambiguous references when both sides derive from the same DataFrame.
    probe_df = probe_df.select(*(col(name).alias(name) for name in probe_df.columns))
    return (
        build_df.groupBy(key, "call")
        .cogroup(probe_df.groupBy(key, "call"))
        .applyInArrow(func, schema)
    )
