"""Heavy-hitter terms by lossy counting, without keeping a counter for every term (Manku and Motwani, 2002).

After every 1 / error records, a task decrements all its counters by one and evicts those that reach 0.
Counts are therefore underestimated by at most ``error`` times the number of records, and the number of
counters grows only logarithmically with the input.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from termgrid.storage.scratch import materialize_observed

# Minimum number of records a task reads between counter decrements.
MIN_RECORDS = 1000


def find_heavy_hitters(records: DataFrame, share: float) -> DataFrame:
    """Return every term that occurs in at least ``share`` of the records, and none below ``0.75 * share``.

    ``doc_freq`` is underestimated by at most ``share / 4`` of the records.
    """
    if not 0 < share <= 1:
        raise ValueError(f"share must be above 0 and at most 1, got {share}")
    counts = (
        lossy_counts(records, share / 4)
        .groupBy("term")
        .agg(expr("sum(doc_freq) AS doc_freq"))
    )
    counts, metrics = materialize_observed(
        counts, records=expr("coalesce(sum(if(term IS NULL, doc_freq, 0)), 0)")
    )
    return counts.filter(
        col("term").isNotNull()
        & (col("doc_freq") >= 0.75 * share * metrics["records"] - 1e-9)
    )


def lossy_counts(records: DataFrame, error: float) -> DataFrame:
    """Return each task's final counters as ``term`` and ``doc_freq``. A null term holds the task's record count.

    Counters are decremented at fixed record intervals, so results do not depend on the Arrow batch size. One
    decrement is deferred to the end, where it evicts the terms seen only once since the previous decrement.
    """
    bucket_width = max(math.ceil(1 / error), MIN_RECORDS)

    # Nested functions are serialized with the job, so executors do not need this package installed.
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, counts, num_read, applied_decrement = (
            pa.array([], pa.string()),
            np.zeros(0, np.int64),
            0,
            0,
        )

        def decrement_counters(total_decrement: int) -> None:
            nonlocal terms, counts, applied_decrement
            counts -= total_decrement - applied_decrement
            terms, counts, applied_decrement = (
                terms.filter(counts > 0),
                counts[counts > 0],
                total_decrement,
            )

        for batch in batches:
            pending = batch["terms"]
            while len(pending):
                remaining_capacity = bucket_width - num_read % bucket_width
                chunk, pending = (
                    pending[:remaining_capacity],
                    pending[remaining_capacity:],
                )
                encoded = pa.concat_arrays(
                    [terms, pc.list_flatten(chunk).cast(pa.string())]
                ).dictionary_encode()
                # Terms that already have counters are encoded first, so they keep their indices.
                totals = np.bincount(
                    encoded.indices.to_numpy()[len(terms) :],
                    minlength=len(encoded.dictionary),
                )
                totals[: len(terms)] += counts
                terms, counts, num_read = (
                    encoded.dictionary,
                    totals,
                    num_read + len(chunk),
                )
                if num_read % bucket_width == 0:
                    decrement_counters(max(int(error * num_read) - 1, 0))
        decrement_counters(int(error * num_read))
        yield pa.record_batch({"term": terms, "doc_freq": counts})
        yield pa.record_batch(
            {"term": pa.nulls(1, pa.string()), "doc_freq": [num_read]}
        )

    return records.select("terms").mapInArrow(
        count_partition, "term string, doc_freq bigint"
    )
