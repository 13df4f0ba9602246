"""Near-duplicate headline detection, using the spatial-text similarity join with distance measured in days."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from termgrid.operators.components import connected_components
from termgrid.operators.copies import DeduplicatedRecords
from termgrid.operators.skew import bloom_semi_join
from termgrid.operators.spatial_join import spatial_text_self_join
from termgrid.sources.headlines import load_dated_headlines


def find_similar_headlines(
    headlines: DataFrame, max_days: int, min_similarity: float
) -> DataFrame:
    """Return pairs of dated headlines with similar terms at most ``max_days`` apart, lower ``line_id`` on the left."""
    timeline = headlines.selectExpr("line_id", "double(unix_date(day)) AS day", "terms")
    # Days are integers, so the extra half day adds no pairs but allows max_days to be 0.
    pairs = spatial_text_self_join(
        timeline, max_days + 0.5, min_similarity, axes=["day"]
    )
    return pairs.selectExpr(
        "left_line_id", "right_line_id", "bigint(distance) AS days_apart", "similarity"
    )


def similar_headlines_nearby(
    spark: SparkSession, data_dir: str, max_days: int = 3, min_similarity: float = 0.6
) -> DataFrame:
    """Return all pairs of near-duplicate headlines at most ``max_days`` apart."""
    return find_similar_headlines(
        load_dated_headlines(spark, data_dir), max_days, min_similarity
    )


def story_threads(
    spark: SparkSession, data_dir: str, max_days: int = 3, min_similarity: float = 0.6
) -> DataFrame:
    """Group near-duplicate headlines into threads (connected components), with each thread's size and date range."""
    headlines = DeduplicatedRecords(
        load_dated_headlines(spark, data_dir), ["day", "terms"]
    ).distinct
    edges = find_similar_headlines(headlines, max_days, min_similarity).select(
        "left_line_id", "right_line_id"
    )
    threads = connected_components(edges).withColumnRenamed("node", "line_id")
    # Most headlines are not in any thread, so prefilter them to avoid shuffling their terms in the join.
    candidates = headlines.filter("copies > 1").union(
        bloom_semi_join(headlines.filter("copies = 1"), threads, ["line_id"])
    )
    return (
        candidates.join(threads, "line_id", "left")
        .filter("component IS NOT NULL OR copies > 1")
        .selectExpr(
            "coalesce(component, line_id) AS thread_id",
            "day",
            "copies",
            "posexplode(terms) AS (position, term)",
        )
        .groupBy("thread_id")
        .agg(
            expr("sum(if(position = 0, copies, 0)) AS headline_count"),
            expr("min(day) AS first_day"),
            expr("max(day) AS last_day"),
            expr("count(DISTINCT term) AS term_count"),
        )
    )
