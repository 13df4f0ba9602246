"""Operators for the topic report, which ranks the top topic terms of a corpus within each group of records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import count, desc, expr

from termgrid.operators.ordering import top_k_per_group
from termgrid.operators.terms import (
    count_terms_by_group,
    select_topics,
    semi_join_terms,
)


def compute_topic_terms(
    records: DataFrame, group_cols: Sequence[str], n_stop: int, n_topics: int, k: int
) -> DataFrame:
    """Return the top ``k`` topic terms of each group.

    The ``n_stop`` most frequent terms across all records are stopwords and the next ``n_topics`` are
    topic terms. Returns the group columns, ``topic_total`` (the group's distinct topic term count before
    limiting to ``k``), ``rank``, ``term`` and ``term_count``. The records are scanned once.
    """
    return compute_topics_from_counts(
        count_terms_by_group(records, group_cols), group_cols, n_stop, n_topics, k
    )


def compute_topics_from_counts(
    counts: DataFrame, group_cols: Sequence[str], n_stop: int, n_topics: int, k: int
) -> DataFrame:
    """Compute the result of :func:`compute_topic_terms` from a table of ``term_count`` per group and term."""
    for name, value in (("n_stop", n_stop), ("n_topics", n_topics), ("k", k)):
        if value < 0:
            raise ValueError(f"{name} must not be negative, got {value}")
    frequencies = counts.groupBy("term").agg(expr("sum(term_count) AS doc_freq"))
    topic_counts = semi_join_terms(
        counts, select_topics(frequencies, n_stop, n_topics), n_topics
    )
    top_terms = top_k_per_group(
        attach_group_totals(topic_counts, group_cols),
        group_cols,
        [desc("term_count"), "term"],
        k,
    )
    return top_terms.select(*group_cols, "topic_total", "rank", "term", "term_count")


def attach_group_totals(
    topic_counts: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Add each group's row count as ``topic_total``. Expects at most one row per group and topic term."""
    return topic_counts.withColumn(
        "topic_total", count("*").over(Window.partitionBy(*group_cols))
    )


def collect_ranked(report: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Collect each group's top terms into a ``topics`` array in rank order, returning one row per group."""
    topics_agg = expr(
        "sort_array(collect_list(struct(rank, term, term_count))) AS topics"
    )
    return report.groupBy(*group_cols, "topic_total").agg(topics_agg)


def format_topic_report(report: DataFrame, group_col: str) -> DataFrame:
    """Format the report as text in a ``line`` column. Sort by ``group_col`` and ``rank`` to read it in order.

    Each group has a ``group:topic_total`` header at rank 0 and one ``term<TAB>count`` line per term.
    """
    lines = expr(
        f"""inline(array(
                named_struct('place', 0L, 'line', concat_ws(':', {group_col}, topic_total)),
                named_struct('place', rank, 'line', concat_ws('\\t', term, term_count))))"""
    )
    return (
        report.select(group_col, "rank", lines)
        .filter("place > 0 OR rank = 1")
        .selectExpr(group_col, "place AS rank", "line")
    )
