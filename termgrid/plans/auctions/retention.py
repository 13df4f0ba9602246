"""Cohort analysis of bidder retention."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, desc, explode, expr, lit, sequence

from termgrid.operators.ordering import with_position
from termgrid.sources.bids import parse_bids
from termgrid.sources.tables import read_table
from termgrid.storage.scratch import frees_intermediates, materialize


@frees_intermediates
def bidder_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group bidders into cohorts by first appearance and compute weekly retention.

    ``cohort`` is 'archive' for bidders present in the archive, and otherwise the Monday of their first logged
    week. Each cohort has a row for every week from then on with any bids: ``active_bidders`` bid in that week,
    ``remaining_bidders`` in that week or later, and ``retention`` is the active fraction of the cohort.

    Bids are deduplicated map-side by bidder and week before any shuffle, so high-volume bots do not cause skew.
    """
    logged_bids = parse_bids(read_table(spark, data_dir, "bid_lines"))
    bidder_weeks = logged_bids.selectExpr(
        "bidder", "trunc(date(logged_at), 'week') AS week_start"
    ).union(read_table(spark, data_dir, "bids").selectExpr("bidder", "NULL"))
    bidders = (
        bidder_weeks.filter("bidder != ''")
        .distinct()
        .groupBy("bidder")
        .agg(
            expr(
                "if(bool_or(week_start IS NULL), 'archive', string(min(week_start))) AS cohort"
            ),
            expr("collect_list(week_start) AS weeks"),
        )
    )
    # Bidders who appear only in the archive are counted under a null week.
    counts = bidders.selectExpr(
        "cohort", "array_max(weeks) AS last_week", "explode_outer(weeks) AS week_start"
    )
    counts = materialize(
        counts.groupBy("cohort", "week_start").agg(
            expr("count(*) AS active_bidders"),
            expr("count_if(week_start <=> last_week) AS leaving"),
        )
    )

    weeks = with_position(
        counts.select("week_start").dropna().distinct(), ["week_start"], "week"
    )
    week_count = weeks.count()
    cohorts = counts.groupBy("cohort").agg(expr("sum(leaving) AS cohort_size"))
    cohorts = cohorts.join(
        weeks.selectExpr("string(week_start) AS cohort", "week AS first"),
        "cohort",
        "left",
    )
    week_spine = cohorts.withColumn(
        "week", explode(sequence(coalesce("first", lit(1)), lit(week_count)))
    )
    filled_counts = (
        week_spine.join(weeks, "week")
        .join(counts, ["cohort", "week_start"], "left")
        .fillna(0)
    )
    return filled_counts.select(
        "cohort",
        "week_start",
        "cohort_size",
        "active_bidders",
        F.sum("leaving")
        .over(Window.partitionBy("cohort").orderBy(desc("week")))
        .alias("remaining_bidders"),
        expr("active_bidders / cohort_size AS retention"),
    )
