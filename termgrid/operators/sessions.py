"""Sessionization that avoids sorting all of a bidder's bids in one task.

Bids are bucketed into tumbling windows (slots) as long as the session gap, so all bids in a slot share a session.
Only one row per slot is sorted for each bidder, and the number of slots is bounded by the time range.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lag, window

from termgrid.operators.skew import salted_lookup

ACTIVITY_SCHEMA = "bidder string, slot timestamp_ntz, aucid string, first_at timestamp_ntz, last_at timestamp_ntz, bids bigint"


def aggregate_slot_activity(bids: DataFrame, gap_minutes: int) -> DataFrame:
    """Aggregate logged bids to one row per bidder, slot and auction."""
    return (
        bids.groupBy("bidder", window("logged_at", f"{gap_minutes} minutes"), "aucid")
        .agg(
            expr("min(logged_at) AS first_at"),
            expr("max(logged_at) AS last_at"),
            expr("count(*) AS bids"),
        )
        .selectExpr(
            "bidder", "window.start AS slot", "aucid", "first_at", "last_at", "bids"
        )
    )


def sessionize(activity: DataFrame, gap_minutes: int) -> DataFrame:
    """Build sessions from :func:`aggregate_slot_activity` rows. A gap of exactly ``gap_minutes`` extends a session."""
    slots = activity.groupBy("bidder", "slot").agg(
        expr("min(first_at) AS opens"),
        expr("max(last_at) AS closes"),
        expr("count(*) AS uses"),
    )
    bidder_window = Window.partitionBy("bidder").orderBy("slot")
    new_session_start = expr(
        f"if(opens <= previous + INTERVAL {gap_minutes} MINUTES, NULL, opens)"
    )
    session_starts = slots.withColumn(
        "previous", lag("closes").over(bidder_window)
    ).select(
        "bidder",
        "slot",
        "uses",
        F.max(new_session_start).over(bidder_window).alias("session_start"),
    )
    return (
        salted_lookup(activity, session_starts, ["bidder", "slot"], "uses")
        .groupBy("bidder", "session_start")
        .agg(
            expr("max(last_at) AS session_end"),
            expr("sum(bids) AS bid_count"),
            expr("count(DISTINCT nullif(aucid, '')) AS auction_count"),
        )
    )
