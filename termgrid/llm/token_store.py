"""Store a corpus as entropy-coded token ids that any number of tasks can decode in parallel.

A store is a directory of two Parquet tables, so Spark's commit protocol handles executor failures:

``frequencies``
    The token frequency table shared by all blocks, computed over the whole corpus.
``blocks``
    One row per block of whole documents, with the columns of :data:`BLOCK_SCHEMA`. Sorted by name, the
    ``part=...`` partitions hold the documents in ascending ``doc_id`` order. See :mod:`.rans` for
    ``stream`` and ``checkpoints``.
"""

import zlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, array_min, col, xxhash64

from termgrid.llm.arrays import (
    byte_lengths,
    from_binary,
    sizes_to_offsets,
    slice_by_size,
    split_batches_by_bytes,
    to_binary,
    to_lists,
)
from termgrid.llm.frames import to_valid_utf8, doc_id
from termgrid.llm.rans import (
    Checkpoint,
    RansCoder,
    CorruptBlockError,
    quantize_frequencies,
)
from termgrid.llm.tokens import BATCH_BYTES, TextEncoder, Vocabulary
from termgrid.session import get_shuffle_partitions
from termgrid.storage.files import require_new_path
from termgrid.storage.scratch import materialize, scratch_scope

FREQUENCY_SCHEMA = "token bigint, frequency bigint"
BLOCK_SCHEMA = """
    start bigint, doc_ids array<bigint>, lengths array<bigint>, stream binary, stream_crc32 bigint,
    checkpoints array<struct<position bigint, word bigint, length bigint, states binary, ids_crc32 bigint>>
"""
CHECKPOINTS_TYPE = pa.list_(
    pa.struct(
        {
            name: pa.binary() if field_type is bytes else pa.int64()
            for name, field_type in Checkpoint.__annotations__.items()
        }
    )
)


def write_tokens(
    docs: DataFrame, path: str, vocabulary: Vocabulary, block_tokens: int = 2**19
) -> None:
    """Tokenize each ``text``, append the end-of-document token, and write the token ids to a new directory.

    A null text is treated as empty and yields only the end-of-document token. Null document ids sort first.
    Rows with duplicate ids are all stored, in an order that depends only on their text. A document longer than
    ``block_tokens`` produces an oversized block. Other columns are ignored, and empty input gives an empty store.
    """
    spark = docs.sparkSession
    require_new_path(spark, path)
    with scratch_scope(spark):
        raw_blocks = materialize(_build_raw_blocks(docs, vocabulary, block_tokens))
        frequencies = quantize_frequencies(_count_ids(raw_blocks, vocabulary))
        used_ids = np.flatnonzero(frequencies)
        frequency_df = spark.createDataFrame(
            pa.table({"token": used_ids, "frequency": frequencies[used_ids]})
        )
        frequency_df.coalesce(1).write.parquet(f"{path}/frequencies")

        blocks = _encode_blocks(raw_blocks, frequencies, vocabulary.narrowest_type)
        blocks = blocks.withColumns(
            {"first_id": array_min("doc_ids"), "last_id": array_max("doc_ids")}
        )
        writer = blocks.sortWithinPartitions("part", "start").write.partitionBy("part")
        writer.parquet(f"{path}/blocks", compression="none")


def read_tokens(
    spark: SparkSession, path: str, between: tuple[int, int] | None = None
) -> DataFrame:
    """Return ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids`` (32-bit little-endian) per document.

    If ``between`` is set, only documents with an id in that inclusive range are returned, and only the
    segments that contain them are decoded. A checksum mismatch in a block fails the job.
    """
    frequency_table = (
        spark.read.schema(FREQUENCY_SCHEMA).parquet(f"{path}/frequencies").toArrow()
    )
    frequencies = np.bincount(
        frequency_table["token"].to_numpy(), frequency_table["frequency"].to_numpy()
    ).astype(np.int64)
    blocks = spark.read.schema(
        f"{BLOCK_SCHEMA}, first_id bigint, last_id bigint"
    ).parquet(f"{path}/blocks")
    if between:
        blocks = blocks.filter(
            (col("last_id") >= between[0]) & (col("first_id") <= between[1])
        )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = RansCoder(frequencies)
        for batch in batches:
            for row_index in range(batch.num_rows):
                yield from _decode_block(
                    coder, batch.slice(row_index, 1).to_pylist()[0], between
                )

    return blocks.mapInArrow(
        decode_batches, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def _build_raw_blocks(
    docs: DataFrame, vocabulary: Vocabulary, block_tokens: int
) -> DataFrame:
    """Tokenize the sorted corpus into uncompressed blocks, each with its partition (``part``) and ``offset`` in it."""
    id_type = vocabulary.narrowest_type

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(vocabulary, id_type)
        partition_id = TaskContext.get().partitionId()
        offset = 0
        for batch in split_batches_by_bytes(batches, "text", BATCH_BYTES):
            encoded = encoder.encode(batch["text"])
            lengths = byte_lengths(encoded) // np.dtype(id_type).itemsize
            for block in slice_by_size(lengths, block_tokens):
                ids = from_binary(encoded[block], id_type)
                list_offsets = np.array([0, block.stop - block.start])
                yield pa.record_batch(
                    {
                        "part": [partition_id],
                        "offset": [offset],
                        "n_tokens": [len(ids)],
                        "doc_ids": to_lists(batch["doc_id"][block], list_offsets),
                        "lengths": to_lists(lengths[block], list_offsets),
                        "ids": to_binary(ids, np.array([0, len(ids)])),
                    }
                )
                offset += len(ids)

    sort_keys = [col("doc_id"), xxhash64("text")]
    texts = docs.select(doc_id(), "text").repartitionByRange(
        get_shuffle_partitions(docs.sparkSession), *sort_keys
    )
    return (
        texts.sortWithinPartitions(*sort_keys)
        .select("doc_id", to_valid_utf8().alias("text"))
        .mapInArrow(
            tokenize_batches,
            "part bigint, offset bigint, n_tokens bigint, doc_ids array<bigint>, lengths array<bigint>, ids binary",
        )
    )


def _count_ids(raw_blocks: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """Count the occurrences in the corpus of each token id in the vocabulary."""
    vocab_size = vocabulary.size
    id_type = vocabulary.narrowest_type

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for batch in split_batches_by_bytes(batches, "ids", 2**20):
            counts += np.bincount(
                from_binary(batch["ids"], id_type), minlength=vocab_size
            )
        yield pa.record_batch(
            {"token": np.flatnonzero(counts), "uses": counts[counts > 0]}
        )

    partial_counts = raw_blocks.select("ids").mapInArrow(
        count_partition, "token bigint, uses bigint"
    )
    totals = partial_counts.groupBy("token").agg(F.sum("uses").alias("uses")).toArrow()
    counts = np.zeros(vocab_size, np.int64)
    counts[totals["token"].to_numpy()] = totals["uses"].to_numpy()
    return counts


def _encode_blocks(
    raw_blocks: DataFrame, frequencies: np.ndarray, id_type: str
) -> DataFrame:
    partition_sizes = dict(sorted(raw_blocks.groupBy("part").sum("n_tokens").collect()))
    partition_offsets = dict(
        zip(partition_sizes, accumulate(partition_sizes.values(), initial=0))
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = RansCoder(frequencies)
        for batch in batches:
            for row_index in range(batch.num_rows):
                block = batch.slice(row_index, 1)
                partition_id = block["part"][0].as_py()
                stream, checkpoints = coder.encode(from_binary(block["ids"], id_type))
                yield pa.record_batch(
                    {
                        "part": [f"{partition_id:08d}"],
                        "start": [
                            partition_offsets[partition_id] + block["offset"][0].as_py()
                        ],
                        "doc_ids": block["doc_ids"],
                        "lengths": block["lengths"],
                        "stream": [stream],
                        "stream_crc32": [zlib.crc32(stream)],
                        "checkpoints": pa.array([checkpoints], CHECKPOINTS_TYPE),
                    }
                )

    return raw_blocks.mapInArrow(encode_batches, f"part string, {BLOCK_SCHEMA}")


def _decode_block(
    coder: RansCoder, block: dict, between: tuple[int, int] | None
) -> Iterator[pa.RecordBatch]:
    if zlib.crc32(block["stream"]) != block["stream_crc32"]:
        raise CorruptBlockError(
            f"the block at id number {block['start']} does not match its checksum"
        )
    doc_indices = [
        index
        for index, document_id in enumerate(block["doc_ids"])
        if not between
        or (document_id is not None and between[0] <= document_id <= between[1])
    ]
    if not doc_indices:
        return
    offsets = sizes_to_offsets(block["lengths"])[doc_indices[0] : doc_indices[-1] + 2]
    checkpoints = [
        cp
        for cp in block["checkpoints"]
        if offsets[0] - cp["length"] < cp["position"] < offsets[-1]
    ]
    ids = np.concatenate(
        [coder.decode(block["stream"], checkpoint) for checkpoint in checkpoints]
    )
    yield pa.record_batch(
        {
            "doc_id": pa.array(
                block["doc_ids"][doc_indices[0] : doc_indices[-1] + 1], pa.int64()
            ),
            "start": block["start"] + offsets[:-1],
            "n_tokens": np.diff(offsets),
            "ids": to_binary(
                ids[offsets[0] - checkpoints[0]["position"] :], offsets - offsets[0]
            ),
        }
    )
