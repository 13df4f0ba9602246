"""Route passages to reference shards so that identical word windows are co-located, without comparing windows.

Streaming every document through every shard's automaton would be quadratic. Instead, each window is keyed by its
*seed*: the smallest hash among its n-grams of about half the window length (a minimizer; Roberts et al., 2004).
Identical windows have the same seed, and adjacent windows usually do too, so a text splits into a few *seed runs*.

Windows whose seed occurs in only one document are filtered out. A shared seed does not imply a match; it only selects
the automaton to probe. Hash collisions therefore add work but cause neither false negatives nor false positives.
"""

from collections.abc import Iterator, Sequence
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from termgrid.llm.arrays import sizes_to_offsets, concat_ranges, split_batches_by_bytes
from termgrid.operators.skew import broadcast_if_small, salted_lookup
from termgrid.storage.scratch import (
    frees_intermediates,
    materialize,
    materialize_counted,
)

BATCH_BYTES = 2**20

# Long documents get one routing key per section of this many windows, so no single document overloads a shard.
SECTION_WINDOWS = 4096

# Odd multiplier used in Fibonacci hashing.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# ``start`` is the passage's word offset in its document. ``home`` is the routing key: equal keys go to the same shard.
PASSAGE_SCHEMA = "doc_id bigint, text_key bigint, start bigint, text binary, home bigint, is_reference boolean"


class SeedRuns(NamedTuple):
    """Runs of ``windows`` consecutive windows with the same ``seed``, at word offset ``start`` of text ``row``."""

    row: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    seed: np.ndarray


def find_seed_runs(
    texts: Sequence[Sequence[bytes]], window: int, seed_words: int
) -> SeedRuns:
    """Group the windows of tokenized texts into seed runs. Each window belongs to exactly one run."""
    word_counts = np.fromiter(map(len, texts), np.int64, len(texts))
    hashes = _word_hashes(list(chain.from_iterable(texts)))
    ngram_hashes = np.zeros(max(len(hashes) - seed_words + 1, 0), np.uint64)
    for offset in range(seed_words):
        ngram_hashes += hashes[offset : offset + len(ngram_hashes)]
        ngram_hashes *= HASH_MULTIPLIER
    seeds = ngram_hashes[: max(len(hashes) - window + 1, 0)].copy()
    for offset in range(1, window - seed_words + 1):
        np.minimum(seeds, ngram_hashes[offset : offset + len(seeds)], out=seeds)

    n_windows = np.maximum(word_counts - window + 1, 0)
    row = np.repeat(np.arange(len(texts)), n_windows)
    start = concat_ranges(np.zeros_like(n_windows), n_windows)
    seeds = seeds[sizes_to_offsets(word_counts)[row] + start].view(np.int64)
    run_offsets = np.flatnonzero((start == 0) | (seeds != np.roll(seeds, 1)))
    return SeedRuns(
        row[run_offsets],
        start[run_offsets],
        np.diff(run_offsets, append=len(seeds)),
        seeds[run_offsets],
    )


@frees_intermediates
def route_to_first_holders(texts: DataFrame, window: int) -> DataFrame:
    """Return the passages whose seeds occur in multiple documents, with schema :data:`PASSAGE_SCHEMA`.

    ``texts`` has columns ``doc_id``, ``text_key`` and binary ``text``. Passages from the first document containing
    a seed are references; those from later documents are probes. The routing key is derived from the seed's first
    occurrence, so a duplicated passage stays contiguous and shard size does not grow with the number of duplicates.
    """
    candidates, doc_count = materialize_counted(
        _find_candidate_runs(texts.select("doc_id", "text"), window)
    )
    candidate_texts = texts.join(
        broadcast_if_small(candidates.select("doc_id"), doc_count),
        "doc_id",
        "left_semi",
    )

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text", BATCH_BYTES):
            if passages := [
                passage
                for row in batch.to_pylist()
                for passage in _extract_passages(row, window)
            ]:
                yield pa.RecordBatch.from_pylist(passages)

    return candidate_texts.join(candidates.hint("merge"), "doc_id").mapInArrow(
        extract_batches, PASSAGE_SCHEMA
    )


def route_for_self_join(
    passages: DataFrame, window: int, max_bytes_per_seed: int
) -> DataFrame:
    """Emit the seed runs of ``passages`` as both references and probes, using the seed as the routing key.

    If a seed's runs total more than ``max_bytes_per_seed``, their windows are routed individually to limit skew.
    References are deduplicated, keeping the smallest id, so a shard stays small even if most documents share a window.
    """
    seed_runs = materialize(
        _split_into_seed_runs(passages, window, _seed_length(window))
    )
    seed_stats = _holders(seed_runs, "home", "sum(length(text)) AS bytes")
    shared_runs = materialize(salted_lookup(seed_runs, seed_stats, ["home"], "uses"))
    is_hot_seed = col("bytes") > max_bytes_per_seed
    hot_windows = _split_into_seed_runs(
        shared_runs.filter(is_hot_seed).drop("home"), window, seed_words=window
    )
    routed = shared_runs.filter(~is_hot_seed).unionByName(hot_windows)
    references = (
        routed.filter("doc_id < last_id")
        .groupBy("home", "text")
        .agg(expr("min(doc_id) AS doc_id"))
    )
    probes = routed.filter("doc_id > first_id").select(
        "doc_id", "text_key", "start", "text", "home"
    )
    return probes.withColumn("is_reference", lit(False)).unionByName(
        references.withColumn("is_reference", lit(True)), allowMissingColumns=True
    )


def _seed_length(window: int) -> int:
    """Return the seed length in words. Shorter seeds produce fewer runs but more chance matches."""
    return (window + 1) // 2


def _word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def _holders(seed_runs: DataFrame, seed: str, extra_agg: str) -> DataFrame:
    """Aggregate ``first_id``, ``last_id``, ``uses`` and ``extra_agg`` for each seed found in multiple documents."""
    agg_exprs = (
        "min(doc_id) AS first_id",
        "max(doc_id) AS last_id",
        "count(*) AS uses",
        extra_agg,
    )
    return (
        seed_runs.groupBy(seed).agg(*map(expr, agg_exprs)).filter("first_id < last_id")
    )


def _find_candidate_runs(texts: DataFrame, window: int) -> DataFrame:
    """Return each ``doc_id`` that has a shared seed, with its candidate spans in ``marks``.

    A span is a maximal run of windows with the same ``home`` and ``is_reference``.
    """

    def find_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text", BATCH_BYTES):
            words = [text.split() for text in batch["text"].to_pylist()]
            row, *run_columns = find_seed_runs(words, window, _seed_length(window))
            yield pa.record_batch(
                [batch["doc_id"].take(row), *run_columns],
                ["doc_id", "start", "windows", "seed"],
            )

    seeds = materialize(
        texts.mapInArrow(
            find_seeds, "doc_id bigint, start bigint, windows bigint, seed bigint"
        )
    )
    routing_keys = _holders(
        seeds, "seed", "min_by(start, doc_id) AS first_start"
    ).selectExpr(
        "seed",
        "uses",
        "first_id",
        f"xxhash64(first_id, first_start div {SECTION_WINDOWS}) AS home",
    )
    shared_runs = salted_lookup(seeds, routing_keys, ["seed"], "uses").selectExpr(
        "doc_id", "home", "doc_id = first_id AS is_reference", "start", "windows"
    )
    # Gaps and islands: contiguous runs have the same number of skipped windows before them, so they group together.
    keys = ["doc_id", "home", "is_reference"]
    cumulative = (
        Window.partitionBy(*keys)
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        shared_runs.repartition("doc_id")
        .withColumn(
            "skipped", expr("start + windows") - F.sum("windows").over(cumulative)
        )
        .groupBy(*keys, "skipped")
        .agg(expr("min(start) AS start"), expr("max(start + windows) AS end"))
        .groupBy("doc_id")
        .agg(expr("collect_set(struct(home, is_reference, start, end)) AS marks"))
    )


def _extract_passages(row: dict, window: int) -> Iterator[dict]:
    """Yield one passage per span in the row's ``marks``.

    Rows with the same id share their spans. Extra spans add work but do not affect the result.
    """
    words = row["text"].split()
    for span in row["marks"]:
        yield {
            "doc_id": row["doc_id"],
            "text_key": row["text_key"],
            "start": span["start"],
            "text": b" ".join(words[span["start"] : span["end"] + window - 1]),
            "home": span["home"],
            "is_reference": span["is_reference"],
        }


def _split_into_seed_runs(
    passages: DataFrame, window: int, seed_words: int
) -> DataFrame:
    """Return one row per seed run, with the run's ``start`` and ``text`` and its seed as ``home``."""
    other_cols = [name for name in passages.columns if name not in ("start", "text")]

    def split_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text", BATCH_BYTES):
            words = [text.split() for text in batch["text"].to_pylist()]
            row, start, n_windows, seed = find_seed_runs(words, window, seed_words)
            bounds = zip(
                row.tolist(), start.tolist(), (start + n_windows + window - 1).tolist()
            )
            texts = pa.array(
                (b" ".join(words[i][begin:end]) for i, begin, end in bounds),
                pa.binary(),
            )
            columns = [
                *batch.select(other_cols).take(row).columns,
                batch["start"].to_numpy()[row] + start,
                texts,
                seed,
            ]
            yield pa.record_batch(columns, [*other_cols, "start", "text", "home"])

    return passages.mapInArrow(
        split_passages,
        passages.selectExpr(*other_cols, "start", "text", "start AS home").schema,
    )
