"""Skew-resistant joins for data in which a few hot keys account for many of the rows.

Hot keys are salted: each side splits its rows into salt buckets, and each combination of a left and a right
bucket (a tile) gets its own join key. Every pair of rows is still joined exactly once. The salt is a hash of
the row, so it is deterministic across task retries; fully identical rows land in the same bucket.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    desc,
    expr,
    least,
    lit,
    pmod,
    xxhash64,
)

from termgrid import limits
from termgrid.session import get_shuffle_partitions
from termgrid.storage.scratch import (
    materialize,
    materialize_counted,
    materialize_observed,
)

TILE_COUNT_EXPR = "_left_parts * _right_parts"
IS_SPLIT_EXPR = f"{TILE_COUNT_EXPR} > 1"


class HotKeys(NamedTuple):
    """Materialized tables of the keys to salt, with the number of salt buckets for each side.

    ``hottest`` is small enough to broadcast. ``all_keys`` is set only if there are more hot keys than that; each
    additional key is no hotter than any key in ``hottest``, so it accounts for a tiny share of the rows.
    """

    hottest: DataFrame
    all_keys: DataFrame | None

    @classmethod
    def of(cls, salt_counts: DataFrame, num_keys: int) -> "HotKeys":
        if num_keys <= limits.BROADCAST_ROWS:
            return cls(salt_counts, None)
        return cls(
            materialize(
                salt_counts.orderBy(expr(TILE_COUNT_EXPR).desc()).limit(
                    limits.BROADCAST_ROWS
                )
            ),
            salt_counts,
        )


def broadcast_if_small(df: DataFrame, max_rows: int | None) -> DataFrame:
    """Add a broadcast hint if ``max_rows``, an upper bound on the row count, is known and within the limit."""
    return (
        broadcast(df)
        if max_rows is not None and max_rows <= limits.BROADCAST_ROWS
        else df
    )


def find_hot_keys(
    key_counts: DataFrame, key: Sequence[str], uses: str, max_count: int | None
) -> HotKeys | None:
    """Return the keys that :func:`salted_join` should salt, or None. Column ``uses`` holds each key's row count."""
    if (max_count or 0) <= limits.ROWS_PER_TASK:
        return None
    num_salts = least(
        ceil(col(uses) / limits.ROWS_PER_TASK),
        lit(4 * get_shuffle_partitions(key_counts.sparkSession)),
    )
    salt_counts = key_counts.select(
        *key, num_salts.alias("_left_parts"), lit(1).alias("_right_parts")
    ).filter(IS_SPLIT_EXPR)
    return HotKeys.of(*materialize_counted(salt_counts))


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    key: Sequence[str],
    hot: HotKeys | None,
    how: str = "inner",
) -> DataFrame:
    """Inner or left join ``rows`` to a lookup ``table`` with one row per key, salting the ``hot`` keys."""
    if hot is None:
        return rows.join(table, list(key), how)
    return (
        _tiles(rows, hot, key, "left")
        .join(_tiles(table, hot, key, "right"), [*key, "_tile"], how)
        .drop("_tile")
    )


def salted_lookup(
    rows: DataFrame, table: DataFrame, key: Sequence[str], uses: str, how: str = "inner"
) -> DataFrame:
    """Run :func:`salted_join`, detecting hot keys from the row counts in column ``uses`` of ``table``."""
    table, metrics = materialize_observed(table, most=F.max(uses))
    return salted_join(
        rows, table, key, find_hot_keys(table, key, uses, metrics["most"]), how
    )


def bloom_semi_join(
    rows: DataFrame, filter_keys: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Keep all ``rows`` whose key is in ``filter_keys``, plus some false positives, without shuffling them.

    The keys are broadcast as a fixed-size Bloom filter regardless of their number, with each key setting two
    bits of one word. A saturated filter only raises the false positive rate.
    """
    key_hash = f"xxhash64({', '.join(key)})"
    word_index = f"pmod(shiftright({key_hash}, 12), {limits.BROADCAST_ROWS})"
    bit_mask = f"(shiftleft(1L, int({key_hash} & 63)) | shiftleft(1L, int(shiftright({key_hash}, 6) & 63)))"
    bloom_filter = materialize(
        filter_keys.groupBy(expr(f"{word_index} AS _word")).agg(
            expr(f"bit_or({bit_mask}) AS _bits")
        )
    )
    return rows.join(
        broadcast(bloom_filter),
        expr(f"{word_index} = _word AND ({bit_mask} & ~_bits) = 0"),
        "left_semi",
    )


def skewed_lookup_join(
    rows: DataFrame, table: DataFrame, key: str, uses: str, row_weight: int = 1
) -> DataFrame:
    """Inner join ``rows`` to a lookup ``table`` with one row per key, for long-tailed keys such as words.

    The most frequent keys are broadcast, so most rows, including those of hot keys, are never shuffled.
    ``rows`` is scanned a second time only if there is a long tail of keys beyond the broadcast limit. To
    account for wide rows, each row of ``table`` counts as ``row_weight`` rows towards that limit.
    """
    table, num_keys = materialize_counted(table)
    broadcast_limit = limits.BROADCAST_ROWS // row_weight
    if num_keys <= broadcast_limit:
        return rows.join(broadcast(table), key)
    hot_lookup = materialize(table.orderBy(desc(uses), key).limit(broadcast_limit))
    tail_rows = rows.join(broadcast(hot_lookup.select(key)), key, "left_anti")
    return rows.join(broadcast(hot_lookup), key).union(tail_rows.join(table, key))


def balanced_join(left: DataFrame, right: DataFrame, key: Sequence[str]) -> DataFrame:
    """Run a many-to-many inner join, salting the keys that produce the most pairs to spread them across tasks.

    Spark's built-in skew handling is based on input bytes, so it misses a key whose few rows multiply into
    billions of pairs. Both inputs are scanned twice: once to count their keys and once to join.
    """
    shuffle_partitions = get_shuffle_partitions(left.sparkSession)
    tagged_keys = left.select(*key, lit(True).alias("_left")).union(
        right.select(*key, lit(False))
    )
    key_counts = tagged_keys.groupBy(*key).agg(
        expr("greatest(count_if(_left), 1d) AS _lefts"),
        expr("greatest(count_if(NOT _left), 1d) AS _rights"),
    )
    tasks_needed = f"greatest(_lefts * _rights / {limits.PAIRS_PER_TASK}, (_lefts + _rights) / {limits.ROWS_PER_TASK})"
    # Square tiles minimize row replication. Cap the tiles per key at enough to keep every task busy.
    salt_counts = (
        key_counts.withColumn(
            "_tiles", expr(f"least(ceil({tasks_needed}), {8 * shuffle_partitions})")
        )
        .withColumn(
            "_left_parts", expr("least(ceil(sqrt(_tiles * _lefts / _rights)), _tiles)")
        )
        .selectExpr(*key, "_left_parts", "ceil(_tiles / _left_parts) AS _right_parts")
    )
    hot_salt_counts, metrics = materialize_observed(
        salt_counts.filter(IS_SPLIT_EXPR),
        keys=count("*"),
        tiles=expr(f"sum({TILE_COUNT_EXPR})"),
    )
    if not metrics["tiles"]:
        return left.join(right.hint("merge"), list(key))
    hot = HotKeys.of(hot_salt_counts, metrics["keys"])
    # An explicit partition count prevents AQE from coalescing the small tiles back together.
    num_partitions = max(
        shuffle_partitions, min(metrics["tiles"], 4 * shuffle_partitions)
    )
    left = _tiles(left, hot, key, "left").repartition(num_partitions, *key, "_tile")
    right = _tiles(right, hot, key, "right").repartition(num_partitions, *key, "_tile")
    return left.join(right.hint("merge"), [*key, "_tile"]).drop("_tile")


def _with_salt_counts(rows: DataFrame, hot: HotKeys, key: list[str]) -> DataFrame:
    """Left join the salt bucket counts of any number of hot keys, broadcasting the hottest to avoid skew."""
    hottest = broadcast(hot.hottest)
    if hot.all_keys is None:
        return rows.join(hottest, key, "left")
    return rows.join(hottest, key).union(
        rows.join(hottest, key, "left_anti").join(hot.all_keys, key, "left")
    )


def _tiles(rows: DataFrame, hot: HotKeys, key: Sequence[str], side: str) -> DataFrame:
    """Add ``_tile`` by hashing each row to a salt bucket and replicating it for each bucket of the other side."""
    other_side = "right" if side == "left" else "left"
    return (
        _with_salt_counts(rows, hot, list(key))
        .fillna(1, ["_left_parts", "_right_parts"])
        .withColumn(f"_{side}_part", pmod(xxhash64(*rows.columns), f"_{side}_parts"))
        .withColumn(
            f"_{other_side}_part",
            expr(f"explode(sequence(0, _{other_side}_parts - 1))"),
        )
        .selectExpr(*rows.columns, "_left_part * _right_parts + _right_part AS _tile")
    )
