"""Skew-resistant exact deduplication that never collects a whole duplicate group in one task.

Two texts are equal if they match after ASCII lowercasing; null text is treated as empty. A first
pass counts SHA-256 digests, so texts with a unique digest can skip the full comparison. The
remaining rows are aggregated in three steps, each grouping by the full content:

1. each task reduces its rows to one survivor per text (partial aggregation);
2. survivors from all tasks with the same salt are merged;
3. the per-salt survivors, at most one per salt and text, are merged.

The result is joined back on digest, salt and content, which keeps a large group as evenly
partitioned as the input was. Only DataFrame functions are used.
"""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    sha2,
    spark_partition_id,
    struct,
    translate,
)

from termgrid.llm.frames import doc_id, serial, text_or_empty, pack_row
from termgrid.operators.skew import broadcast_if_small, salted_lookup
from termgrid.session import get_shuffle_partitions
from termgrid.storage.scratch import (
    frees_intermediates,
    materialize,
    materialize_counted,
)


@frees_intermediates
def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row of ``docs``.

    Exactly one row per duplicate group is kept: the one with the largest ``doc_id``, with ties broken
    arbitrarily. Null ids rank lowest. Texts are compared in full, regardless of length. Columns other
    than ``doc_id`` and ``text`` are ignored, and empty input gives an empty result.
    """
    digests, candidate_ids = _find_duplicate_candidates(docs)
    unique_df = _join_candidates(digests, candidate_ids, "left_anti").selectExpr(
        "doc_id", "doc_id AS keep_id", "1L AS group_size", "true AS kept", "text_sha256"
    )
    marked_df = _mark_duplicates(
        _join_candidates(docs.select(doc_id(), "text"), candidate_ids, "left_semi")
    )
    return unique_df.unionByName(marked_df.select(*unique_df.columns))


@frees_intermediates
def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows kept by :func:`exact_duplicates`, with all their original columns."""
    _, candidate_ids = _find_duplicate_candidates(docs)
    packed_df = docs.select(pack_row(), doc_id(), "text")
    deduped_df = _mark_duplicates(
        _join_candidates(packed_df, candidate_ids, "left_semi")
    ).filter("kept")
    return (
        _join_candidates(packed_df, candidate_ids, "left_anti")
        .select("row.*")
        .union(deduped_df.select("row.*"))
    )


def _content() -> Column:
    return translate(text_or_empty(), string.ascii_uppercase, string.ascii_lowercase)


def _digest(content: Column) -> Column:
    return sha2(content, 256)


def _find_duplicate_candidates(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each row's digest, and the ids (as ``suspect_id``) of rows whose digest is not unique."""
    digests = materialize(
        docs.select(doc_id(), _digest(_content()).alias("text_sha256"))
    )
    duplicate_digests = digests.groupBy("text_sha256").count().filter("count > 1")
    candidate_ids = (
        salted_lookup(digests, duplicate_digests, ["text_sha256"], "count")
        .selectExpr("doc_id AS suspect_id")
        .distinct()
    )
    return digests, broadcast_if_small(*materialize_counted(candidate_ids))


def _join_candidates(df: DataFrame, candidate_ids: DataFrame, how: str) -> DataFrame:
    return df.join(candidate_ids, expr("doc_id <=> suspect_id"), how)


def _mark_duplicates(df: DataFrame) -> DataFrame:
    """Compare full texts and add ``keep_id``, ``group_size`` and ``kept`` to each row."""
    salt = spark_partition_id() % get_shuffle_partitions(df.sparkSession)
    df = df.select("*", _content().alias("content"), salt.alias("salt"), serial()).drop(
        "text"
    )
    df = materialize(df.withColumn("text_sha256", _digest(col("content"))))

    salted_keys = ["text_sha256", "salt", "content"]
    survivors_per_salt = df.groupBy(*salted_keys).agg(
        F.max(struct("doc_id", "serial")).alias("winner"), count("*").alias("copies")
    )
    text_window = Window.partitionBy("text_sha256", "content")
    survivors = survivors_per_salt.select(
        *salted_keys,
        F.max("winner").over(text_window).alias("winner"),
        F.sum("copies").over(text_window).alias("group_size"),
    )
    return df.join(survivors, salted_keys).selectExpr(
        "*", "winner.doc_id AS keep_id", "serial = winner.serial AS kept"
    )
