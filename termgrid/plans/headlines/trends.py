"""Term usage trends over time. Only headlines with a valid date are included.

Four-digit years allow fewer than 10,000 years and 100,000 months, which bounds the size of every
per-term window partition and every broadcast table of periods in this module.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, trunc, try_divide

from termgrid.operators.ordering import build_ordered_pairs, top_k_per_group
from termgrid.operators.terms import (
    count_terms_by_group,
    select_topics,
    semi_join_terms,
    with_total_term,
)
from termgrid.sources.headlines import load_dated_headlines
from termgrid.storage.scratch import materialize, materialize_observed


def _count_terms_by_period(
    period_col: str, spark: SparkSession, data_dir: str
) -> DataFrame:
    """Compute ``term_count`` per ``year`` or ``month_start``. The empty term holds the period's headline count."""
    headlines = load_dated_headlines(spark, data_dir).withColumn(
        "month_start", trunc("day", "month")
    )
    return count_terms_by_group(with_total_term(headlines), [period_col])


def topic_trend_by_year(
    spark: SparkSession, data_dir: str, n_stop: int = 20, n_topics: int = 500
) -> DataFrame:
    """Compute each topic term's share of headlines per year and its growth over the previous calendar year."""
    counts = materialize(_count_terms_by_period("year", spark, data_dir))
    frequencies = (
        counts.filter("term != ''")
        .groupBy("term")
        .agg(expr("sum(term_count) AS doc_freq"))
    )
    topic_counts = semi_join_terms(
        counts, select_topics(frequencies, n_stop, n_topics), n_topics
    )
    year_totals = counts.filter("term = ''").agg(
        expr("collect_list(struct(year, term_count AS headlines))")
    )
    series = (
        topic_counts.groupBy("term")
        .agg(
            expr(
                "map_from_entries(collect_list(struct(int(year), term_count))) AS by_year"
            )
        )
        .withColumn("years", year_totals.scalar())
        .selectExpr("term", "by_year", "inline_outer(years)")
        .selectExpr(
            "term",
            "year",
            "coalesce(by_year[int(year)], 0) AS term_count",
            "term_count / headlines AS share",
        )
    )
    prev_year_window = (
        Window.partitionBy("term").orderBy(col("year").cast("int")).rangeBetween(-1, -1)
    )
    return series.withColumn(
        "growth", try_divide("share", F.max("share").over(prev_year_window))
    )


def distinctive_terms_per_year(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Return the top ``k`` terms per year by TF-IDF with years as documents, so no stopword list is needed."""
    counts, metrics = materialize_observed(
        _count_terms_by_period("year", spark, data_dir),
        years=expr("count_if(term = '')"),
    )
    scored = (
        counts.filter("term != ''")
        .withColumn("year_count", count("*").over(Window.partitionBy("term")))
        .withColumn("score", expr(f"term_count * ln({metrics['years']} / year_count)"))
    )
    top_terms = top_k_per_group(
        scored, ["year"], [F.round("score", 6).desc(), "term"], k
    )
    return top_terms.select("year", "rank", "term", "term_count", "year_count", "score")


def term_bursts(
    spark: SparkSession, data_dir: str, min_count: int = 5, min_lift: int = 10
) -> DataFrame:
    """Detect news events: months in which a term occurs at least ``min_lift`` times as often as it does overall."""
    counts, metrics = materialize_observed(
        _count_terms_by_period("month_start", spark, data_dir),
        headlines=expr("sum(if(term = '', term_count, 0))"),
    )
    total_headlines = metrics["headlines"] or 1
    month_totals = counts.filter("term = ''").selectExpr(
        "month_start", "term_count AS month_headlines"
    )
    term_totals = (
        counts.filter("term != ''")
        .groupBy("term")
        .agg(expr("sum(term_count) AS doc_freq"))
    )
    return (
        counts.filter(col("term_count") >= min_count)
        .join(term_totals, "term")
        .join(broadcast(month_totals), "month_start")
        .withColumn(
            "mass",
            expr(
                "CAST(doc_freq AS decimal(18)) * CAST(month_headlines AS decimal(18))"
            ),
        )
        .filter(
            f"CAST(term_count AS decimal(18)) * {total_headlines} >= {min_lift} * mass"
        )
        .withColumn("expected", expr(f"double(mass) / {total_headlines}"))
        .selectExpr(
            "month_start",
            "term",
            "term_count",
            "expected",
            "term_count / expected AS lift",
        )
    )


def vocabulary_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each year's distinct terms, new terms, and terms that never appear again."""
    term_window = Window.partitionBy("term")
    counts = _count_terms_by_period("year", spark, data_dir).withColumns(
        {
            "first_year": F.min("year").over(term_window),
            "last_year": F.max("year").over(term_window),
        }
    )
    year_stats = counts.groupBy("year").agg(
        expr("sum(term_count) FILTER (WHERE term = '') AS headline_count"),
        expr("count_if(term != '') AS vocabulary"),
        expr("count_if(term != '' AND year = first_year) AS new_terms"),
        expr("count_if(term != '' AND year = last_year) AS retired_terms"),
    )
    return year_stats.withColumn(
        "terms_so_far", F.sum("new_terms").over(Window.orderBy("year"))
    )


def year_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the unweighted and count-weighted Jaccard similarity of the vocabularies of each pair of years."""
    counts = materialize(
        count_terms_by_group(load_dated_headlines(spark, data_dir), ["year"])
    )
    year_totals = counts.groupBy("year").agg(
        expr("count(*) AS terms"), expr("sum(term_count) AS mass")
    )
    overlaps = (
        counts.groupBy("term")
        .agg(expr("sort_array(collect_list(struct(year, term_count))) AS history"))
        .selectExpr("history", "posexplode(history) AS (position, a)")
        .selectExpr("a", "explode(slice(history, position + 2, size(history))) AS b")
        .groupBy(expr("a.year AS year_a"), expr("b.year AS year_b"))
        .agg(
            expr("count(*) AS shared_terms"),
            expr("sum(least(a.term_count, b.term_count)) AS shared_mass"),
        )
    )
    return (
        build_ordered_pairs(year_totals, "year")
        .join(overlaps, ["year_a", "year_b"], "left")
        .fillna(0, ["shared_terms", "shared_mass"])
        .selectExpr(
            "year_a",
            "year_b",
            "shared_terms",
            "shared_terms / (terms_a + terms_b - shared_terms) AS similarity",
            "shared_mass / (mass_a + mass_b - shared_mass) AS weighted_similarity",
        )
    )
