"""Track which lines an aggregate table has already counted, to deduplicate overlapping deliveries.

A line is identified by its ``line_id`` and arrival date, so a source may restart its IDs each day.
The ledger is a bitmap with one bit per line, packed into words of 64 consecutive IDs and sorted by ID. Detecting new
lines therefore reads no text, shuffles only bitmap words, and scans only the ledger files that cover the incoming IDs.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from termgrid.operators.skew import broadcast_if_small
from termgrid.storage.keyed_table import Content, Delivery, KeyedTable
from termgrid.storage.scratch import materialize, materialize_observed

LEDGER_SCHEMA = "word bigint, arrival_day date, bits bigint, fingerprint string"
BITMAP_WORD_KEY = ["word", "arrival_day"]


def merge_new_lines(
    table: KeyedTable,
    lines: DataFrame,
    arrival_col: str,
    merge_fn: Callable[[DataFrame, Delivery], None],
    delivery_name: str | None = None,
) -> None:
    """Call ``merge_fn`` with the ``lines`` that were not part of any delivery already committed to ``table``.

    ``arrival_col`` is the arrival timestamp column. The ledger is written first, and an entry takes effect only
    once the table has committed its delivery, so the job can safely fail at any point.
    """
    indexed_lines = lines.selectExpr(
        "*",
        "line_id >> 6 AS word",
        f"date({arrival_col}) AS arrival_day",
        "shiftleft(1L, int(line_id & 63)) AS bit",
    )
    incoming_bitmap = materialize(
        indexed_lines.groupBy(*BITMAP_WORD_KEY).agg(expr("bit_or(bit) AS delivered"))
    )
    delivery = Content.of(incoming_bitmap, delivery_name)
    committed_fingerprints = table.fingerprints()
    if table.has(delivery) or delivery.fingerprint in committed_fingerprints:
        return

    ledger = KeyedTable(
        table.spark, f"{table.path}/lines", LEDGER_SCHEMA, BITMAP_WORD_KEY
    )
    committed_entries = ledger.read_around(incoming_bitmap).filter(
        col("fingerprint").isin(committed_fingerprints)
    )
    words = incoming_bitmap.join(
        committed_entries.groupBy(*BITMAP_WORD_KEY).agg(
            expr("bit_or(bits) AS counted")
        ),
        BITMAP_WORD_KEY,
        "left",
    )
    words, new_stats = materialize_observed(
        words.withColumn("bits", expr("delivered & ~coalesce(counted, 0)")),
        words=expr("count_if(bits != 0)"),
        first=expr("coalesce(min(if(bits != 0, word, NULL)), 0)"),
        last=expr("coalesce(max(if(bits != 0, word, NULL)), -1)"),
    )
    ledger.append(
        words.filter("bits != 0").withColumn("fingerprint", lit(delivery.fingerprint)),
        delivery.fingerprint,
    )

    # The range filter on the new IDs is pushed down to the scan. Within that range, either the words with duplicates
    # or the words with new lines are enough to classify every line, so join against the smaller set.
    lines_in_range = indexed_lines.filter(
        col("line_id").between(64 * new_stats["first"], 64 * new_stats["last"] + 63)
    )
    words_with_duplicates = words.filter(
        col("word").between(new_stats["first"], new_stats["last"])
    ).filter("bits != delivered")
    duplicate_word_count = words_with_duplicates.count()
    is_mostly_new = duplicate_word_count < new_stats["words"]
    lookup_words = (
        words_with_duplicates if is_mostly_new else words.filter("bits != 0")
    ).select(*BITMAP_WORD_KEY, "bits")
    joined = lines_in_range.join(
        broadcast_if_small(lookup_words, min(duplicate_word_count, new_stats["words"])),
        BITMAP_WORD_KEY,
        "left",
    )
    merge_fn(
        joined.filter(f"coalesce(bits & bit != 0, {is_mostly_new})").select(
            *lines.columns
        ),
        delivery,
    )
