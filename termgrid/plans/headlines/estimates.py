"""Approximate vocabulary statistics from sketches whose size is independent of the corpus size."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, hll_sketch_agg, lit

from termgrid.operators.heavy_terms import find_heavy_hitters
from termgrid.sources.headlines import all_headlines, load_dated_headlines
from termgrid.storage.scratch import new_scratch_path
from termgrid.storage.sinks import write_table

# A HyperLogLog sketch of 2^14 registers takes 16 kB and has a standard error of 0.8%.
SKETCH_BITS = 14


def approx_vocabulary_per_period(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write an HLL sketch of each month's terms and estimate the vocabulary size per month, per year and overall."""
    postings = load_dated_headlines(spark, data_dir).selectExpr(
        "trunc(day, 'month') AS month_start",
        "posexplode_outer(terms) AS (position, term)",
    )
    monthly_sketches = postings.groupBy("month_start").agg(
        expr("count_if(coalesce(position, 0) = 0) AS headline_count"),
        hll_sketch_agg("term", SKETCH_BITS).alias("sketch"),
    )
    monthly_sketches = write_table(
        monthly_sketches, output or new_scratch_path(spark, "vocabulary-sketches")
    )
    rollup_aggs = [
        expr("coalesce(sum(headline_count), 0) AS headline_count"),
        expr("hll_sketch_estimate(hll_union_agg(sketch)) AS vocabulary"),
    ]
    periods = monthly_sketches.withColumn(
        "period", expr("explode(array(left(month_start, 7), left(month_start, 4)))")
    )
    return (
        periods.groupBy("period")
        .agg(*rollup_aggs)
        .union(monthly_sketches.select(lit("all"), *rollup_aggs))
    )


def approx_heavy_terms(
    spark: SparkSession, data_dir: str, min_share: float = 0.002
) -> DataFrame:
    """Find stopword and topic candidates: heavy-hitter terms occurring in at least ``min_share`` of the headlines."""
    return find_heavy_hitters(all_headlines(spark, data_dir), min_share)
