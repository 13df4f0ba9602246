"""Parquet files that are range-partitioned by a sort key, so that lookups can skip irrelevant files.

A sort key is a long or a short string derived from a row's key. Rows that change together should have nearby sort keys.
"""

import json
import math
from collections import Counter
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    concat_ws,
    conv,
    from_json,
    get,
    left,
    lit,
    lpad,
    make_valid_utf8,
    substring_index,
    when,
    xxhash64,
)

from termgrid import limits


class RangeFile(NamedTuple):
    """A file with sort keys from ``low`` to ``high``. Two files of a table overlap in at most a boundary value."""

    low: int | str
    high: int | str
    rows: int
    name: str


def text_sort_key(*columns: Column | str) -> Column:
    """Build a sort key from the leading characters of the concatenated columns."""
    return left(make_valid_utf8(concat_ws(" ", *columns)), lit(48))


def numeric_sort_key(column: str) -> Column:
    """Build a natural sort key for ids with a variable-length numeric suffix, so that B9 sorts before B10."""
    return text_sort_key(lpad(column, 24, " "))


def z_order(x: str, y: str) -> Column:
    """Interleave the low bits of two cell coordinates into a Z-order key below 2^60 that mostly preserves locality."""
    # Parsing binary digits as base 4 inserts a zero bit before each one.
    x, y = (
        conv(F.bin(col(axis).bitwiseAND(2**30 - 1)), 4, 10).cast("bigint")
        for axis in (x, y)
    )
    return 2 * x + y


def target_rows_per_file(table_rows: int) -> int:
    """Return the target rows per file. File size and file count both scale with the square root of the table size."""
    return max(limits.FILE_ROWS_PER_ROOT * math.isqrt(table_rows), 1)


def locate(
    files: Sequence[RangeFile], df: DataFrame, sort_key: Column
) -> list[tuple[range, int]]:
    """Return the index ranges of the sorted ``files`` that may contain rows of ``df``, each with its row count.

    For rows that fall between two files, the range is empty and its ``stop`` is the index of the later file.
    """
    value = col("value")
    first = _bisect_bounds([file.high for file in files], lambda high: high < value)
    end = _bisect_bounds([file.low for file in files], lambda low: low <= value)
    counts = (
        df.select(sort_key.alias("value"))
        .groupBy(first.alias("first"), end.alias("end"))
        .count()
    )
    return [(range(first, end), count) for first, end, count in counts.collect()]


def write_range_files(
    retained_files: Sequence[RangeFile],
    df: DataFrame,
    sort_key: Column,
    rows_per_gap: Counter[int],
    folder: str,
) -> list[RangeFile]:
    """Write ``df`` to a new ``folder`` as files in the key gaps between ``retained_files``, and return their metadata.

    ``rows_per_gap`` is an upper bound on each gap's row count, keyed by the number of retained files before the gap.
    A gap that exceeds one file is split into half-full files, and so is a single sort key value with too many rows.
    """
    rows_per_file = target_rows_per_file(
        sum(file.rows for file in retained_files) + rows_per_gap.total()
    )
    num_partitions = (
        math.ceil(2 * rows_per_gap.total() / rows_per_file)
        if rows_per_gap.total() > rows_per_file
        else 1
    )
    value = col("_order")
    needs_split = col("gap").isin(
        [gap for gap, count in rows_per_gap.items() if count > rows_per_file]
    )
    (
        df.withColumn("_order", sort_key)
        .withColumn(
            "gap",
            _bisect_bounds(
                [file.high for file in retained_files], lambda high: high <= value
            ),
        )
        .repartitionByRange(
            num_partitions,
            "gap",
            when(needs_split, value),
            when(needs_split, xxhash64(*df.columns)),
        )
        .sortWithinPartitions("gap", "_order")
        .drop("_order")
        .write.partitionBy("gap")
        .parquet(folder)
    )
    written_df = df.sparkSession.read.schema(df.schema).parquet(
        folder, recursiveFileLookup=True
    )
    file_name = substring_index("_metadata.file_path", "/", -3)
    file_stats = written_df.groupBy(file_name).agg(
        F.min(sort_key), F.max(sort_key), F.count("*")
    )
    return [
        RangeFile(low, high, count, file_name)
        for file_name, low, high, count in file_stats.collect()
    ]


def _bisect_bounds(
    bounds: list[int] | list[str], is_before: Callable[[Column], Column]
) -> Column:
    """Count the sorted ``bounds`` that satisfy ``is_before``, using binary search over a single literal array."""
    if not bounds:
        return lit(0)
    bounds_array = from_json(
        lit(json.dumps(bounds)),
        "array<string>" if isinstance(bounds[0], str) else "array<bigint>",
    )
    steps = lit([2**power for power in reversed(range(len(bounds).bit_length()))])

    def advance(count: Column, step: Column) -> Column:
        return when(
            is_before(get(bounds_array, count + step - 1)), count + step
        ).otherwise(count)

    return aggregate(steps, lit(0), advance)
