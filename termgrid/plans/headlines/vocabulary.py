"""Headline ingestion, and the term lists and indexes used by downstream jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, size, when

from termgrid.functions.text import join_sorted_terms
from termgrid.operators.terms import (
    compute_doc_frequency,
    explode_terms,
    count_terms_by_group,
    keep_terms,
    leading_terms,
    remove_terms,
    select_stopwords,
    select_topics,
)
from termgrid.sources.headlines import (
    HEADLINE_SCHEMA,
    all_headlines,
    is_valid_headline,
    parse_headlines,
)
from termgrid.sources.tables import read_for_parsing, read_table
from termgrid.storage.keyed_table import BASE_DELIVERY, Delivery, KeyedTable
from termgrid.storage.line_ledger import merge_new_lines
from termgrid.storage.scratch import frees_intermediates, new_scratch_path, materialize
from termgrid.storage.sinks import write_table


def load_headlines(lines: DataFrame, output: str) -> tuple[DataFrame, DataFrame]:
    """Write parsed headlines to ``output/headlines`` and invalid lines, unchanged, to ``output/rejected``."""
    headlines = write_table(
        parse_headlines(lines), f"{output}/headlines", HEADLINE_SCHEMA
    )
    return headlines, write_table(
        lines.filter(~is_valid_headline()), f"{output}/rejected"
    )


def headlines_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load raw lines into a table of years and term sets, and return the load status of each line."""
    lines = read_for_parsing(spark, data_dir, "headline_lines")
    headlines, rejected = load_headlines(
        lines, output or new_scratch_path(spark, "headlines")
    )
    accepted = headlines.select(
        "line_id",
        lit("ok").alias("status"),
        "year",
        "day",
        join_sorted_terms("terms").alias("terms"),
        size("terms").cast("bigint").alias("term_count"),
    )
    return accepted.unionByName(
        rejected.selectExpr("line_id", "'rejected' AS status"), allowMissingColumns=True
    )


def term_doc_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of headlines that hold each word."""
    return compute_doc_frequency(all_headlines(spark, data_dir))


def headline_term_index(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write an inverted index with one row per term and headline, for lookups by term and year.

    Each file is sorted by term and year, so lookups can skip most of it using Parquet statistics.
    Sorting within partitions needs no shuffle, so frequent terms cannot cause skew.
    """
    headlines = all_headlines(spark, data_dir).withColumn(
        "headline_terms", size("terms").cast("bigint")
    )
    postings = explode_terms(headlines, "line_id", "year", "headline_terms")
    index = postings.select(
        "term", "line_id", "year", "headline_terms"
    ).sortWithinPartitions("term", "year")
    return write_table(index, output or new_scratch_path(spark, "term-index"))


def stopword_and_topic_lists(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    n_stop: int = 20,
    n_topics: int = 500,
) -> DataFrame:
    """Derive stopwords and topics from the headlines and write them to ``output/stopwords`` and ``output/topics``."""
    output = output or new_scratch_path(spark, "word-lists")
    top_terms = leading_terms(term_doc_frequency(spark, data_dir), n_stop + n_topics)
    role = when(col("rank") <= n_stop, "stopword").otherwise("topic")
    labeled_terms = materialize(
        top_terms.select("term", role.alias("role"), "rank", "doc_freq")
    )
    stopwords = write_table(
        labeled_terms.filter("role = 'stopword'"), f"{output}/stopwords"
    )
    return stopwords.union(
        write_table(labeled_terms.filter("role = 'topic'"), f"{output}/topics")
    )


def remove_stopwords(headlines: DataFrame, n_stop: int) -> DataFrame:
    """Remove the ``n_stop`` most frequent terms in ``headlines`` from every headline."""
    return remove_terms(
        headlines, select_stopwords(compute_doc_frequency(headlines), n_stop)
    )


def headlines_without_stopwords(
    spark: SparkSession, data_dir: str, n_stop: int = 20
) -> DataFrame:
    """Return each headline without the most frequent terms in the corpus, with counts of kept and removed terms."""
    headlines = all_headlines(spark, data_dir).withColumn("term_count", size("terms"))
    return remove_stopwords(headlines, n_stop).select(
        "line_id",
        "year",
        join_sorted_terms("terms").alias("terms"),
        expr("bigint(size(terms)) AS kept_count"),
        expr("bigint(term_count - size(terms)) AS removed_count"),
    )


def headline_topic_tags(
    spark: SparkSession, data_dir: str, n_stop: int = 20, n_topics: int = 500
) -> DataFrame:
    """Tag each headline with the topic terms it contains, most frequent first."""
    headlines = all_headlines(spark, data_dir)
    tagged = keep_terms(
        headlines, select_topics(compute_doc_frequency(headlines), n_stop, n_topics)
    )
    return tagged.selectExpr(
        "line_id",
        "year",
        "array_join(terms, ' ') AS topics",
        "bigint(size(terms)) AS topic_count",
    )


def open_year_term_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the table of headline counts keyed by year and term."""
    return KeyedTable(
        spark, path, "year string, term string, term_count bigint", ["year", "term"]
    )


def merge_term_counts(
    table: KeyedTable, lines: DataFrame, delivery_name: str | None = None
) -> None:
    """Merge the term counts of ``lines`` into ``table``, skipping lines already seen in an earlier delivery."""

    def merge_batch(new_lines: DataFrame, delivery: Delivery) -> None:
        counts = count_terms_by_group(parse_headlines(new_lines), ["year"])
        table.merge(counts, delivery, [expr("sum(term_count) AS term_count")])

    merge_new_lines(table, lines, "received_at", merge_batch, delivery_name)


@frees_intermediates
def term_counts_merge(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: str = "2024-01-01 00:00:00",
    delivery: str | None = None,
) -> DataFrame:
    """Incrementally merge new lines into the stored yearly term counts and compare the result with the initial load.

    A new table is initialized with the lines received before ``cutoff``. After that the cutoff is ignored, and each
    run adds the lines that have not been counted yet. A ``delivery`` name cannot be reused for different lines.
    """
    lines = read_table(spark, data_dir, "headline_lines")
    table = open_year_term_table(
        spark, output or new_scratch_path(spark, "term-counts")
    )
    if table.is_new():
        merge_term_counts(
            table,
            lines.filter(col("received_at") < lit(cutoff).cast("timestamp_ntz")),
            BASE_DELIVERY,
        )
    merge_term_counts(table, lines, delivery)
    base_counts = table.read_base().withColumnRenamed("term_count", "earlier")
    return (
        table.read()
        .join(base_counts, ["year", "term"], "left")
        .selectExpr(
            "year",
            "term",
            "coalesce(earlier, 0) AS base_count",
            "term_count",
            "CASE WHEN earlier IS NULL THEN 'inserted' WHEN earlier = term_count THEN 'kept' ELSE 'updated' END"
            " AS state",
        )
    )
