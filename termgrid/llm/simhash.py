"""SimHash near-duplicate detection: link documents whose 64-bit fingerprints have a small Hamming distance.

Identical fingerprints are deduplicated first. Two fingerprints that differ in at most d bits must agree on
one of d + 1 disjoint bit sets, so each fingerprint is replicated into d + 1 groups. Oversized groups are
split recursively in the same way on their remaining bits, which loses no matches. Tasks search the groups
with a :class:`.GrayIndex` and return spanning edges rather than all matching pairs.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, count, expr, lit, pmod

from termgrid.llm.arrays import (
    byte_lengths,
    from_binary,
    sizes_to_offsets,
    slice_by_size,
    concat_ranges,
    split_words,
)
from termgrid.llm.frames import (
    apply_in_buckets,
    doc_id,
    serial,
    text_or_empty,
    pack_row,
)
from termgrid.llm.gray_index import GrayIndex
from termgrid.operators.components import connected_components
from termgrid.operators.skew import broadcast_if_small, salted_lookup
from termgrid.session import get_shuffle_partitions
from termgrid.storage.scratch import (
    frees_intermediates,
    materialize,
    materialize_counted,
)

HASH_SEED = 42

# Maximum fingerprints per searched group, and target fingerprints per index (an index holds many groups).
GROUP_SIZE = 4096
INDEX_SIZE = 100_000


def simhash(text: Column, shingle: int = 4) -> Column:
    """Compute the 64-bit SimHash fingerprint of a text as a bigint.

    ASCII letters are lowercased, and every sequence of ``shingle`` consecutive words is joined with spaces
    and hashed with XXH64. A fingerprint bit is set if it is set in more than half of the hashes. A text
    with fewer words forms a single shingle. A text that is null or has no words has fingerprint 0.
    """

    @arrow_udf("bigint")
    def fingerprints(texts: pa.Array) -> pa.Array:
        results = [
            _compute_fingerprints(texts[chunk], shingle)
            for chunk in slice_by_size(byte_lengths(texts) + 256, 2**20)
        ]
        return pa.array(np.concatenate([np.zeros(0, np.int64), *results]))

    return fingerprints(text)


@frees_intermediates
def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """Cluster near duplicates, returning ``doc_id``, ``fingerprint`` and ``component_id`` for each input row.

    ``component_id`` is the smallest ``doc_id`` in the connected component, and is null only if every id in
    the component is null. Null and empty texts are matched like any other, and long texts are not truncated.
    Duplicate rows are preserved, extra columns are ignored, and empty input yields an empty result.
    """
    rows = materialize(
        docs.select(
            doc_id(), simhash(text_or_empty(), shingle).alias("fingerprint"), serial()
        )
    )
    members = _members(rows, distance)
    representatives = members.groupBy("component").agg(
        F.min("first").alias("leader"), count("*").alias("size")
    )
    labels = salted_lookup(members, representatives, ["component"], "size").selectExpr(
        "fingerprint", "copies", "leader.doc_id AS component_id"
    )
    return salted_lookup(rows, labels, ["fingerprint"], "copies").select(
        "doc_id", "fingerprint", "component_id"
    )


@frees_intermediates
def drop_near_duplicates(
    docs: DataFrame, shingle: int = 4, distance: int = 4
) -> DataFrame:
    """Keep exactly one row per :func:`near_duplicates` cluster: the one with the smallest id, with all its columns."""
    fingerprint = simhash(text_or_empty(), shingle).alias("fingerprint")
    rows = materialize(docs.select(pack_row(), doc_id(), fingerprint, serial()))
    representatives = (
        _members(rows, distance)
        .groupBy("component")
        .agg(F.min("first").alias("leader"))
        .select("leader.serial")
    )
    return rows.join(
        broadcast_if_small(*materialize_counted(representatives)), "serial", "left_semi"
    ).select("row.*")


def build_fingerprint_edges(fingerprints: DataFrame, distance: int) -> DataFrame:
    """Build spanning edges (``one``, ``other``) between the distinct values of ``fingerprint``.

    The edges yield the same connected components as the set of all pairs within ``distance`` bits.
    """
    if not 0 <= distance < 16:
        raise ValueError("distance must be between 0 and 15 bits")

    def find_edges(table: pa.Table) -> pa.Table:
        index = GrayIndex(
            table["group"].to_numpy(), table["fingerprint"].to_numpy().view(np.uint64)
        )
        src, dst = index.spanning_links(distance)
        return pa.table({"one": src.view(np.int64), "other": dst.view(np.int64)})

    grouped, max_rows = _partition_fingerprints(fingerprints, distance)
    num_buckets = max(
        max_rows // INDEX_SIZE, get_shuffle_partitions(fingerprints.sparkSession)
    )
    rows = grouped.selectExpr("xxhash64(mask, bits) AS group", "fingerprint")
    rows = rows.withColumn("bucket", pmod("group", lit(num_buckets)).cast("int"))
    return apply_in_buckets(rows, num_buckets, find_edges, "one bigint, other bigint")


def _members(rows: DataFrame, distance: int) -> DataFrame:
    """Return each distinct ``fingerprint`` with its row count (``copies``), ``first`` row and ``component``."""
    first_row = expr("min(struct(doc_id IS NULL AS unnamed, doc_id, serial)) AS first")
    fingerprints = materialize(
        rows.groupBy("fingerprint").agg(first_row, count("*").alias("copies"))
    )
    # Materialize the edges: searching and merging in one task would need two long-lived Python workers per core.
    edges = materialize(build_fingerprint_edges(fingerprints, distance))
    components = connected_components(edges).toDF("fingerprint", "component")
    members = fingerprints.join(components, "fingerprint", "left")
    return materialize(
        members.withColumn("component", coalesce("component", "fingerprint"))
    )


def _partition_fingerprints(
    fingerprints: DataFrame, distance: int
) -> tuple[DataFrame, int]:
    """Partition fingerprints into bounded groups so that any two within ``distance`` bits share a group.

    Returns a DataFrame of ``mask``, ``bits`` and ``fingerprint``, and an upper bound on its row count.
    """
    group_keys = ["mask", "bits"]
    # A group above this size has more than ``distance`` unmasked bits, so splitting it always makes progress.
    max_group_size = max(GROUP_SIZE, 2**distance)
    grouped = _split_groups(
        fingerprints.selectExpr("0L AS mask", "fingerprint"), distance
    )
    completed, total_rows = [], 0
    while True:
        grouped, num_rows = materialize_counted(grouped)
        total_rows += num_rows
        oversized, num_oversized = materialize_counted(
            grouped.groupBy(*group_keys).count().filter(col("count") > max_group_size)
        )
        if not num_oversized:
            return reduce(DataFrame.unionByName, completed, grouped), total_rows
        flagged = salted_lookup(grouped, oversized, group_keys, "count", "left")
        completed.append(flagged.filter("count IS NULL").drop("count"))
        grouped = _split_groups(
            flagged.filter("count IS NOT NULL"), distance
        ).distinct()


def _split_groups(rows: DataFrame, distance: int) -> DataFrame:
    """Replicate each row ``distance`` + 1 times, extending each copy's ``mask`` with a disjoint set of unmasked bits."""

    def extend_mask(mask: int) -> list[int]:
        unmasked_bits = [1 << bit for bit in range(64) if not mask >> bit & 1]
        return [
            mask | sum(unmasked_bits[i :: distance + 1]) for i in range(distance + 1)
        ]

    def replicate_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            masks, inverse = np.unique(
                batch["mask"].to_numpy().view(np.uint64), return_inverse=True
            )
            new_masks = (
                np.array([extend_mask(mask) for mask in masks.tolist()], np.uint64)[
                    inverse
                ]
                .ravel()
                .view(np.int64)
            )
            fingerprints = np.repeat(batch["fingerprint"].to_numpy(), distance + 1)
            yield pa.record_batch(
                {
                    "mask": new_masks,
                    "bits": new_masks & fingerprints,
                    "fingerprint": fingerprints,
                }
            )

    return rows.select("mask", "fingerprint").mapInArrow(
        replicate_rows, "mask bigint, bits bigint, fingerprint bigint"
    )


def _compute_fingerprints(texts: pa.Array, shingle: int) -> np.ndarray:
    word_counts, words = split_words(pc.ascii_lower(texts))
    padded_words = pc.binary_join_element_wise(words, "", " ")
    buffer = from_binary(padded_words, "B").tobytes()
    word_offsets = sizes_to_offsets(byte_lengths(padded_words))

    shingle_counts = np.where(
        word_counts > 0, np.maximum(word_counts - shingle + 1, 1), 0
    )
    first_word = concat_ranges(sizes_to_offsets(word_counts)[:-1], shingle_counts)
    ends = (
        word_offsets[
            first_word + np.repeat(np.minimum(word_counts, shingle), shingle_counts)
        ]
        - 1
    )
    hash_fn = xxhash.xxh64_intdigest
    hashes = [
        hash_fn(buffer[start:end], HASH_SEED)
        for start, end in zip(word_offsets[first_word].tolist(), ends.tolist())
    ]

    # Deriving bit counts from a histogram of each byte's values is much cheaper than counting bits directly.
    bin_offsets = np.repeat(np.arange(len(word_counts)) * 256, shingle_counts)
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    ).astype(np.float64)
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=len(word_counts) * 256).reshape(
            -1, 256
        )
        @ byte_to_bits
        for byte in np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8).T
    ]
    return (
        np.packbits(
            2 * np.hstack(bit_counts) > shingle_counts[:, None],
            axis=1,
            bitorder="little",
        )
        .view("<i8")
        .ravel()
    )
