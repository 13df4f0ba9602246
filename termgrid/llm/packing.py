"""Pack documents into training sequences with little padding and no unnecessary splits.

A document is split into chunks only if it is longer than the context window. A packing plan (:mod:`.packing_plan`),
computed from the histogram of chunk lengths, specifies how many chunks of each length go where. Chunks are then
numbered by a distributed sort and each chunk's sequence is computed arithmetically from its position, so a very
common length does not cause skew.

The plan groups sequences by strategy, and a data mixture can repeat documents. Chunks of equal length are therefore
assigned in random order, with a separate sort key for each copy, and sequence ids come from a seeded permutation.
Reading the sequences in id order gives a global shuffle of the corpus.
"""

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    crc32,
    desc,
    expr,
    greatest,
    lit,
    pmod,
    rpad,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from termgrid.llm.arrays import (
    byte_lengths,
    from_binary,
    sizes_to_offsets,
    concat_ranges,
    split_batches_by_bytes,
    to_binary,
)
from termgrid.llm.frames import to_valid_utf8, doc_id, serial
from termgrid.llm.packing_plan import PackingStrategy, plan_packing
from termgrid.llm.tokens import BATCH_BYTES, TextEncoder, Vocabulary
from termgrid.operators.ordering import with_position, with_running_totals
from termgrid.operators.skew import broadcast_if_small
from termgrid.storage.scratch import materialize

PIECE_COLUMNS = ("doc_id", "start", "length", "ids_crc32", "doc_tokens")
SLOT_COLUMNS = (
    "length",
    "first_position",
    "pieces",
    "first_sequence",
    "per_sequence",
    "first_offset",
)

SHUFFLE_ROUNDS = 48


class SequencePacking:
    """Tokenize the ``text`` of all documents and pack it into sequences of at most ``window`` token ids.

    ``depth`` is the maximum number of chunks per combination given to the solver; packing leftover chunks may exceed
    it. ``seed`` controls the ordering. A null text is treated as empty and yields only the end-of-text id, and a very
    long text is split into full windows. Every row is packed; rows that share a ``doc_id``, including null, are
    distinguished by ``copy``, starting at 0 for the longest. Other columns are ignored, and an empty input produces
    no sequences.
    """

    def __init__(
        self,
        docs: DataFrame,
        vocabulary: Vocabulary,
        window: int = 2048,
        depth: int = 3,
        seed: int = 0,
    ):
        if window < 1 or depth < 1:
            raise ValueError("window and depth must be positive")
        self._window = window
        self._pieces = materialize(_chunk_documents(docs, vocabulary, window))
        histogram = dict(self._pieces.groupBy("length").count().collect())
        self._piece_count = sum(histogram.values())
        strategies = plan_packing(histogram, window, depth)
        slots = docs.sparkSession.createDataFrame(
            _build_slot_table(strategies, histogram)
        )
        planned_id = expr("first_sequence + nth div per_sequence")

        sort_keys = ["length", xxhash64("doc_id", "copy", "start", lit(seed)), "serial"]
        numbered = with_position(
            _with_copy_numbers(self._pieces.drop("ids")), sort_keys, "position", start=0
        )
        # Safe to broadcast: the plan has a few rows per length up to the window, regardless of the number of chunks.
        joined = numbered.join(broadcast(slots), "length").withColumn(
            "nth", expr("position - first_position")
        )
        self._placed = joined.filter("nth >= 0 AND nth < pieces").select(
            "serial",
            *PIECE_COLUMNS,
            permute_index(
                planned_id, sum(strategy.sequences for strategy in strategies), seed
            ).alias("sequence_id"),
            expr("first_offset + nth % per_sequence * length AS offset"),
            "copy",
        )

    def layout(self) -> DataFrame:
        """Return one row per chunk: ``doc_id``, ``start`` in the document, ``length``, ``ids_crc32``, the document's
        ``doc_tokens``, ``sequence_id`` (contiguous from 0), ``offset`` in that sequence, and ``copy``.
        """
        return self._placed.drop("serial")

    def pieces(self) -> DataFrame:
        """Return :meth:`layout` with each chunk's token ``ids``, encoded as little-endian 32-bit integers."""
        placement_cols = "sequence_id", "offset", "copy"
        placements = broadcast_if_small(
            self._placed.select("serial", *placement_cols), self._piece_count
        )
        return self._pieces.join(placements, "serial").select(
            *PIECE_COLUMNS, *placement_cols, "ids"
        )

    def sequences(self, pad_id: int = 0) -> DataFrame:
        """Return each ``sequence_id`` with its chunks' ``doc_ids`` and ``lengths``, and ``ids`` padded to the window."""
        chunks = sort_array(
            collect_list(struct("offset", "doc_id", "length", "ids"))
        ).alias("pieces")
        ids = aggregate(
            "pieces.ids", lit(b""), lambda acc, chunk_ids: concat(acc, chunk_ids)
        )
        return (
            self.pieces()
            .groupBy("sequence_id")
            .agg(chunks)
            .select(
                "sequence_id",
                col("pieces.doc_id").alias("doc_ids"),
                col("pieces.length").alias("lengths"),
                rpad(ids, 4 * self._window, lit(pad_id.to_bytes(4, "little"))).alias(
                    "ids"
                ),
            )
        )


def permute_index(index: Column, count: int, seed: int) -> Column:
    """Apply a pseudo-random permutation of ``[0, count)`` (swap-or-not; Hoang, Morris and Rogaway, 2012).

    Each round pairs up the indices, and a hash bit shared by each pair determines whether the two are swapped.
    """

    def swap_or_not(current: Column, round_number: Column) -> Column:
        round_key = xxhash64(round_number, lit(seed))
        partner = pmod(pmod(round_key, domain_size) - current, domain_size)
        return when(
            xxhash64(round_key, greatest(current, partner)) < 0, partner
        ).otherwise(current)

    domain_size = lit(max(count, 1))
    return aggregate(sequence(lit(1), lit(SHUFFLE_ROUNDS)), index, swap_or_not)


def _with_copy_numbers(chunks: DataFrame) -> DataFrame:
    """Number chunks sharing a ``doc_id`` and ``start``, longest document first, so a row's chunks share a ``copy``."""
    keyed = chunks.withColumn("name", expr("coalesce(string(doc_id), '')"))
    sort_keys = [desc("doc_tokens"), "text_key", "serial"]
    return with_running_totals(
        keyed, ["name", "start"], sort_keys, {"copy": lit(1)}
    ).drop("name", "text_key")


def _chunk_documents(docs: DataFrame, vocabulary: Vocabulary, window: int) -> DataFrame:
    """Tokenize each document and split it into full-window chunks plus any shorter remainder."""

    def tokenize_and_chunk(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(vocabulary, "I")
        for batch in split_batches_by_bytes(batches, "text", BATCH_BYTES):
            encoded = encoder.encode(batch["text"])
            token_counts = byte_lengths(encoded) // 4
            chunk_counts = -(-token_counts // window)
            doc_idx = np.repeat(np.arange(len(token_counts)), chunk_counts)
            starts = concat_ranges(np.zeros_like(chunk_counts), chunk_counts) * window
            lengths = np.minimum(token_counts[doc_idx] - starts, window)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "text_key": batch["text_key"].take(doc_idx),
                    "start": starts,
                    "length": lengths,
                    "doc_tokens": token_counts[doc_idx],
                    "ids": to_binary(
                        from_binary(encoded, "I").astype("<u4", copy=False),
                        sizes_to_offsets(lengths),
                    ),
                }
            )

    texts = docs.select(doc_id(), to_valid_utf8().alias("text")).withColumn(
        "text_key", xxhash64("text")
    )
    schema = "doc_id bigint, text_key bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
    chunks = texts.mapInArrow(tokenize_and_chunk, schema)
    return chunks.select("*", crc32("ids").alias("ids_crc32"), serial())


def _build_slot_table(
    strategies: list[PackingStrategy], histogram: dict[int, int]
) -> pa.Table:
    """Map each slot of each strategy to the range of chunk positions that fills it, with chunks sorted by length."""
    lengths = sorted(histogram)
    next_position = dict(
        zip(lengths, accumulate((histogram[length] for length in lengths), initial=0))
    )
    rows, first_sequence = [], 0
    for strategy in strategies:
        offset = 0
        for length, count in strategy.pieces:
            rows.append(
                (
                    length,
                    next_position[length],
                    count * strategy.sequences,
                    first_sequence,
                    count,
                    offset,
                )
            )
            next_position[length] += count * strategy.sequences
            offset += count * length
        first_sequence += strategy.sequences
    return pa.table(
        dict(
            zip(SLOT_COLUMNS, np.array(rows, np.int64).reshape(-1, len(SLOT_COLUMNS)).T)
        )
    )
