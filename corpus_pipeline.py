"""Pipeline from raw documents to packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)`` that processes the full output of the previous stage.
Results are materialized as Parquet, so losing an executor recomputes at most part of one stage. All stages
but the last return the columns of ``documents``, including any extra ones. See each operator for how it
handles nulls and duplicate rows; every stage accepts an empty table.

No stage truncates long texts or leaves the session configuration modified.
"""

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from termgrid.llm.exact_dedup import drop_exact_duplicates
from termgrid.llm.language_id import filter_by_language_score, train_language_model
from termgrid.llm.mixing import DataMixture, assign_cyclic_weights
from termgrid.llm.packing import SequencePacking
from termgrid.llm.queries import (
    EOS_TOKEN_ID,
    MAX_HAMMING_DISTANCE,
    SEQUENCE_TOKENS,
    SHINGLE_WORDS,
    SOURCE_WEIGHTS,
    VOCABULARY_FILE,
    is_held_out,
    read_corpus_table,
)
from termgrid.llm.simhash import drop_near_duplicates
from termgrid.llm.tokens import Vocabulary
from termgrid.session import ARROW_BATCH_BYTES, RECOMMENDED_SETTINGS, overridden
from termgrid.storage.scratch import Workspace, materialize

MIN_LANGUAGE_SCORE = 0.5


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager that uses small Arrow batches, unless the session already configures a size."""
    batch_bytes = (
        spark.conf.get(ARROW_BATCH_BYTES, None)
        or RECOMMENDED_SETTINGS[ARROW_BATCH_BYTES]
    )
    return overridden(spark, ARROW_BATCH_BYTES, batch_bytes)


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no letters or no dominant language, using a model trained on ``lang``.

    There is no length filter: a very long text is scored across all of its segments.
    """
    with limit_arrow_batch_size(spark):
        return filter_by_language_score(
            docs, train_language_model(docs.filter(~is_held_out())), MIN_LANGUAGE_SCORE
        )


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the document with the largest id."""
    return drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of SimHash near-duplicates."""
    with limit_arrow_batch_size(spark):
        return drop_near_duplicates(docs, SHINGLE_WORDS, MAX_HAMMING_DISTANCE)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents to match the source weights. Upsampled copies keep their id."""
    return DataMixture(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)).documents()


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack the documents, returning each piece's token ids, sequence and offset.

    ``copy`` distinguishes the copies of a document. A very long text spans as many sequences as needed.
    """
    with limit_arrow_batch_size(spark):
        return SequencePacking(
            docs, Vocabulary.load(VOCABULARY_FILE, EOS_TOKEN_ID), SEQUENCE_TOKENS
        ).pieces()


STAGES = [
    ("language_id", identify_languages),
    ("exact_dedup", remove_exact_duplicates),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_corpus_table(spark, sf_dir)
    with limit_arrow_batch_size(spark), Workspace() as workspace:
        for _, stage in STAGES:
            docs = materialize(stage(spark, docs, sf_dir))
            workspace.keep_only(docs)
    return docs
