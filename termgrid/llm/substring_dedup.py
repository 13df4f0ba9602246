"""Exact substring deduplication: remove passages that also occur in documents with smaller ids.

Candidate passages are partitioned into reference shards of bounded size (:mod:`.passage_routing`), and tasks build
a suffix automaton for each shard. Later passages (probes) are streamed through their shard's automaton. Routing only
generates candidates; the matching statistics determine the duplicate spans and their boundaries.

Matching runs in two passes. The first matches each passage against the earliest document that contains its seeds,
which resolves copies of any length and number at once. Text missing from that document may still occur in another,
so the second pass self-joins the few unmatched windows.

Automata for the hottest shards are broadcast, so their probes do not need to be shuffled by shard.
To keep the broadcast size bounded, each remaining shard is replicated only to the tasks that need it.
"""

import re
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, expr, octet_length, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from termgrid.llm.arrays import split_batches_by_bytes
from termgrid.llm.frames import doc_id, text_or_empty, apply_in_cogroups
from termgrid.llm.passage_routing import route_for_self_join, route_to_first_holders
from termgrid.llm.suffix_automaton import SuffixAutomaton
from termgrid.operators.skew import broadcast_if_small
from termgrid.storage.scratch import (
    frees_intermediates,
    materialize,
    materialize_observed,
)

# Target text size of a reference shard. Its automaton is a few times larger when serialized, and 80x in memory.
SHARD_BYTES = 2**19
BROADCAST_SHARDS = 8

# Bytes of probe text that one task streams through its copy of an automaton.
PROBE_BYTES = 16 * 2**20

# A run of words [start, end). The text is null if the run is a duplicate.
RUN_SCHEMA = pa.schema(
    {
        **dict.fromkeys(["doc_id", "text_key", "start", "end"], pa.int64()),
        "text": pa.binary(),
    }
)
REMOVAL_SCHEMA = "doc_id bigint, n_words bigint, n_removed bigint, spans array<struct<start bigint, end bigint>>"


@frees_intermediates
def remove_repeated_passages(docs: DataFrame, window: int = 13) -> DataFrame:
    """Remove passages that also occur in a document with a smaller id.

    Returns one row per input row, with ``doc_id``, ``n_words``, ``n_removed``, ``spans`` and the remaining ``text``.
    A word is removed if it is part of ``window`` consecutive words that also occur in an input document with a
    smaller id. ``spans`` are the maximal zero-based ranges [start, end) of removed words. Each word is removed
    along with its trailing whitespace; everything else is preserved byte for byte.

    Null text is treated as empty, and very long texts are searched in full across several shards. Rows with the
    same id are not deduplicated against each other, and rows with a null id are excluded from matching. Extra
    columns are ignored, and empty input yields an empty result.
    """
    if window < 1:
        raise ValueError("window must be positive")
    texts = docs.select(doc_id(), text_or_empty().cast("binary").alias("text"))
    texts = texts.withColumn("text_key", xxhash64("text"))
    spans = _find_repeated_spans(texts.where("doc_id IS NOT NULL"), window)
    spans, metrics = materialize_observed(
        _merge_spans(spans), spans=expr("coalesce(sum(size(spans)), 0)")
    )
    with_spans = texts.join(
        broadcast_if_small(spans, metrics["spans"]), ["doc_id", "text_key"], "left"
    )
    deduplicated = with_spans.mapInArrow(
        _remove_spans_from_batches, f"{REMOVAL_SCHEMA}, text binary"
    )
    return deduplicated.withColumn("text", col("text").cast("string"))


@frees_intermediates
def _find_repeated_spans(texts: DataFrame, window: int) -> DataFrame:
    """Return the duplicate runs, which may overlap within a document.

    A window's earliest occurrence is either a reference in the first pass or left unmatched by it, so it is
    always a reference in one of the two passes.
    """
    first_pass = _match_with_automata(route_to_first_holders(texts, window), window)
    unmatched = first_pass.where("text IS NOT NULL").drop("end")
    second_pass = _match_with_automata(
        route_for_self_join(unmatched, window, SHARD_BYTES), window
    )
    return first_pass.union(second_pass).where("text IS NULL").drop("text")


@frees_intermediates
def _match_with_automata(passages: DataFrame, window: int) -> DataFrame:
    """Match the probes in ``passages`` against their shard's references and split them into runs (:data:`RUN_SCHEMA`)."""
    spark = passages.sparkSession
    schema = from_arrow_schema(RUN_SCHEMA)
    reference_bytes = expr("coalesce(sum(if(is_reference, bytes, 0)), 0)")
    passages, metrics = materialize_observed(
        passages.withColumn("bytes", octet_length("text")), size=reference_bytes
    )
    num_shards = max(-(-metrics["size"] // SHARD_BYTES), BROADCAST_SHARDS)
    passages = passages.withColumn("shard", col("home") % num_shards)

    shard_stats = passages.groupBy("shard").agg(
        reference_bytes.alias("size"), F.sum("bytes").alias("demand")
    )
    hot_shards = (
        shard_stats.where(col("size") <= 2 * SHARD_BYTES)
        .orderBy(desc("demand"), "shard")
        .take(BROADCAST_SHARDS)
    )
    is_broadcast = col("shard").isin([row.shard for row in hot_shards])
    references = passages.where("is_reference")
    probes = passages.where("NOT is_reference")

    hot_automata = (
        references.where(is_broadcast)
        .repartition(4 * BROADCAST_SHARDS, "shard")
        .groupBy("shard")
    )
    hot_automata = hot_automata.applyInArrow(
        _build_shard, "shard bigint, automaton binary"
    )
    broadcast_automata = spark.sparkContext.broadcast(
        {row.shard: bytes(row.automaton) for row in hot_automata.collect()}
    )

    def match_broadcast(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loaded_shard = automaton = None
        for batch in split_batches_by_bytes(batches, "text", 2**20):
            for shard, rows in groupby(batch.to_pylist(), itemgetter("shard")):
                if shard != loaded_shard:
                    loaded_shard = shard
                    automaton = SuffixAutomaton.from_bytes(
                        broadcast_automata.value[shard]
                    )
                yield from _match(automaton, rows, window).to_batches()

    def build_and_match(shard: pa.Table, shard_probes: pa.Table) -> pa.Table:
        return _match(_build_automaton(shard), shard_probes.to_pylist(), window)

    broadcast_runs = (
        probes.where(is_broadcast)
        .sortWithinPartitions("shard")
        .mapInArrow(match_broadcast, schema)
    )
    load = col("bytes") / PROBE_BYTES
    cogroup_runs = apply_in_cogroups(
        references.where(~is_broadcast),
        probes.where(~is_broadcast),
        "shard",
        load,
        build_and_match,
        schema,
    )
    runs = materialize(broadcast_runs.union(cogroup_runs))
    broadcast_automata.destroy()
    return runs


def _merge_spans(runs: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent runs into a sorted ``spans`` array for each text."""
    key_cols = ["doc_id", "text_key"]
    window_spec = Window.partitionBy(*key_cols).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        runs.withColumn("follows_gap", col("start") > prev_max_end)
        .withColumn("span", count_if("follows_gap").over(window_spec))
        .groupBy(*key_cols, "span")
        .agg(expr("struct(min(start) AS start, max(end) AS end) AS words"))
        .groupBy(*key_cols)
        .agg(expr("sort_array(collect_list(words)) AS spans"))
    )


def _build_automaton(shard: pa.Table) -> SuffixAutomaton:
    return SuffixAutomaton.build(
        set(zip(shard["doc_id"].to_pylist(), shard["text"].to_pylist()))
    )


def _build_shard(shard: pa.Table) -> pa.Table:
    return pa.table(
        {"shard": shard["shard"][:1], "automaton": [_build_automaton(shard).to_bytes()]}
    )


def _match(automaton: SuffixAutomaton, probes: Iterator[dict], window: int) -> pa.Table:
    runs = []
    for probe in probes:
        words = probe["text"].split()
        offset = probe["start"]
        for start, end, is_duplicate in automaton.runs(words, probe["doc_id"], window):
            text = None if is_duplicate else b" ".join(words[start:end])
            runs.append(
                (probe["doc_id"], probe["text_key"], offset + start, offset + end, text)
            )
    return pa.Table.from_struct_array(pa.array(runs, pa.struct(RUN_SCHEMA)))


def _remove_spans_from_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, "text", 2**22):
        texts = batch["text"].to_pylist()
        spans = [
            [(span["start"], span["end"]) for span in doc_spans or []]
            for doc_spans in batch["spans"].to_pylist()
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": [len(text.split()) for text in texts],
                "n_removed": [
                    sum(end - start for start, end in doc_spans) for doc_spans in spans
                ],
                "spans": pa.array(
                    spans, pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
                ),
                "text": [
                    _remove_spans(text, doc_spans)
                    for text, doc_spans in zip(texts, spans)
                ],
            }
        )


def _remove_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    if not spans:
        return text
    words = re.findall(rb"\S+\s*", text)
    bounds = [0, *(bound for span in spans for bound in span), len(words)]
    retained_chunks = (
        b"".join(words[start:end]) for start, end in zip(bounds[::2], bounds[1::2])
    )
    return text[: len(text) - len(text.lstrip())] + b"".join(retained_chunks)
