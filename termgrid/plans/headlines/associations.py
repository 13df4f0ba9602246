"""Term co-occurrence in headlines, after removing corpus-specific stopwords."""

import math
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from termgrid.operators.cooccurrence import (
    top_cooccurring_terms,
    find_frequent_itemsets,
    term_pagerank,
)
from termgrid.operators.copies import DeduplicatedRecords
from termgrid.operators.skew import broadcast_if_small
from termgrid.operators.terms import (
    explode_terms,
    remove_terms,
    select_stopwords,
    select_topics,
)
from termgrid.sources.headlines import all_headlines
from termgrid.storage.scratch import materialize


class Corpus(NamedTuple):
    baskets: DataFrame
    frequencies: DataFrame
    headline_count: int


def _load_corpus(spark: SparkSession, data_dir: str, n_stop: int) -> Corpus:
    """Load the deduplicated term sets with stopwords removed, and the document frequencies of all terms."""
    deduplicated = DeduplicatedRecords(all_headlines(spark, data_dir), ["terms"])
    frequencies = materialize(
        explode_terms(deduplicated.distinct, "copies")
        .groupBy("term")
        .agg(expr("sum(copies) AS doc_freq"))
    )
    baskets = remove_terms(deduplicated.distinct, select_stopwords(frequencies, n_stop))
    return Corpus(baskets, frequencies, deduplicated.record_count)


def topic_companion_terms(
    spark: SparkSession,
    data_dir: str,
    n_stop: int = 20,
    n_topics: int = 500,
    k: int = 10,
) -> DataFrame:
    """Return the top ``k`` co-occurring terms for each topic term, with their Jaccard similarity."""
    baskets, frequencies, _ = _load_corpus(spark, data_dir, n_stop)
    topics = materialize(select_topics(frequencies, n_stop, n_topics))
    cooccurrences = top_cooccurring_terms(baskets, topics, n_topics, k).join(
        broadcast_if_small(
            topics.selectExpr("term AS topic", "doc_freq AS topic_freq"), n_topics
        ),
        "topic",
    )
    pairs_with_freq = frequencies.toDF("companion", "doc_freq").join(
        broadcast_if_small(cooccurrences, n_topics * k), "companion"
    )
    return pairs_with_freq.selectExpr(
        "topic",
        "rank",
        "companion",
        "together",
        "together / (topic_freq + doc_freq - together) AS similarity",
    )


def frequent_term_sets(
    spark: SparkSession,
    data_dir: str,
    n_stop: int = 20,
    max_size: int = 4,
    min_support: int = 5,
    support_divisor: int = 20_000,
) -> DataFrame:
    """Find multi-term itemsets in at least ``min_support`` headlines and ``1 / support_divisor`` of all headlines."""
    baskets, _, headline_count = _load_corpus(spark, data_dir, n_stop)
    itemsets = find_frequent_itemsets(
        baskets, max(min_support, math.ceil(headline_count / support_divisor)), max_size
    )
    return itemsets.filter("size(terms) > 1").selectExpr(
        "array_join(terms, ' ') AS terms", "bigint(size(terms)) AS set_size", "support"
    )


def term_centrality(
    spark: SparkSession, data_dir: str, n_stop: int = 20, iterations: int = 10
) -> DataFrame:
    """Compute each term's PageRank in the co-occurrence graph, as an alternative to ranking by frequency."""
    return term_pagerank(_load_corpus(spark, data_dir, n_stop).baskets, iterations)
