"""Auction dynamics: winners, bid timing and price progression."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from termgrid.functions.numbers import MILLION, parse_double, parse_millionths
from termgrid.operators.auctions import (
    bid_rank_key,
    filter_valid_bids,
    with_bid_history,
)
from termgrid.operators.ordering import compute_exact_medians, top_k_per_group
from termgrid.sources.tables import read_table
from termgrid.storage.scratch import materialize

MINUTES_PER_DAY = 1440


def auction_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each auction's highest bidder and the highest bid from any other bidder."""
    bids = filter_valid_bids(read_table(spark, data_dir, "bids"))
    best_bids = materialize(
        bids.groupBy("aucid", "bidder")
        .agg(F.min(bid_rank_key()).alias("offer"))
        .drop("bidder")
    )
    winners = (
        top_k_per_group(best_bids, ["aucid"], ["offer"], 2)
        .groupBy("aucid")
        .agg(
            expr("min(offer) AS best"),
            expr("max(-offer.negated_bid) FILTER (WHERE rank = 2) AS runner_up_bid"),
        )
    )
    return winners.join(
        best_bids.groupBy("aucid").agg(expr("count(*) AS bidder_count")), "aucid"
    ).selectExpr(
        "aucid",
        "best.bidder AS winner",
        "-best.negated_bid AS winning_bid",
        "best.bidtime AS winning_time",
        "runner_up_bid",
        "bidder_count",
    )


def bid_ladder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each auction's distinct bids in time order and add the highest bid preceding each one."""
    bids = (
        filter_valid_bids(read_table(spark, data_dir, "bids"))
        .select("aucid", "bidder", "bidtime", "bid")
        .distinct()
    )
    return with_bid_history(bids).selectExpr(
        "aucid",
        "bid_no",
        "bidder",
        "bidtime",
        "bid",
        "prior_high",
        "coalesce(bid > prior_high, true) AS new_high",
    )


def _read_timed_bids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read bids that have an item type and were placed during their auction. Times are in millionths of a day."""
    bids = read_table(spark, data_dir, "bids").withColumns(
        {name: parse_millionths(name) for name in ("bidtime", "dtl")}
    )
    return bids.filter("itemtype != '' AND dtl > 0 AND bidtime BETWEEN 0 AND dtl")


def late_bidding_by_item_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure bidding activity just before the close, by item type and auction duration in days."""
    group_cols = ["itemtype", "days"]
    histogram = materialize(
        _read_timed_bids(spark, data_dir)
        .filter(f"dtl % {MILLION} = 0")
        .groupBy(
            "itemtype",
            expr(f"dtl DIV {MILLION} AS days"),
            expr("dtl - bidtime AS time_left"),
        )
        .agg(expr("count(*) AS bids"))
    )
    totals = histogram.groupBy(*group_cols).agg(
        expr("sum(bids) AS bid_count"),
        expr(
            f"sum(if(time_left * {MINUTES_PER_DAY} <= 60 * {MILLION}, bids, 0)) AS last_hour_bids"
        ),
        expr(
            f"sum(if(time_left * {MINUTES_PER_DAY} <= {MILLION}, bids, 0)) AS last_minute_bids"
        ),
    )
    return totals.join(
        compute_exact_medians(histogram, group_cols, "time_left", "bids"), group_cols
    ).selectExpr(
        *totals.columns,
        "last_hour_bids / bid_count AS last_hour_share",
        f"median * {MINUTES_PER_DAY} / {MILLION} AS median_minutes_left",
    )


def auction_price_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute, per item type, the mean fraction of the final high bid reached by each tenth of auction duration."""
    tenths = range(1, 11)
    bids = (
        _read_timed_bids(spark, data_dir)
        .withColumn("bid", parse_double("bid"))
        .filter("aucid != '' AND bid > 0")
    )
    # The first tenth that includes a bid is ceil(10 * bidtime / dtl), computed with integer arithmetic.
    binned_bids = bids.withColumn("tenth", expr("(10 * bidtime + dtl - 1) DIV dtl"))
    running_max_sql = ", ".join(
        f"max(if(tenth <= {tenth}, bid, 0))" for tenth in tenths
    )
    return (
        binned_bids.groupBy("itemtype", "aucid")
        .agg(expr(f"array({running_max_sql}) AS highs"), expr("max(bid) AS final_high"))
        .selectExpr("itemtype", "final_high", "posexplode(highs) AS (position, high)")
        .groupBy("itemtype", expr("position + 1L AS tenth"))
        .agg(
            expr("count(*) AS auction_count"),
            expr("count_if(high > 0) AS started_count"),
            expr("avg(high / final_high) AS mean_level"),
        )
    )
