"""Streaming leaderboards, bid rates and bidder sessions over the bid log."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    hour,
    sequence,
    sha2,
    struct,
    unhex,
    when,
)

from termgrid.operators.auctions import (
    VALID_BID_CONDITION,
    bid_rank_key,
    parse_numeric_fields,
)
from termgrid.operators.sessions import (
    ACTIVITY_SCHEMA,
    sessionize,
    aggregate_slot_activity,
)
from termgrid.operators.skew import salted_lookup
from termgrid.sources.bids import parse_bids
from termgrid.sources.tables import stream_table
from termgrid.storage.key_ranges import numeric_sort_key
from termgrid.storage.keyed_table import Delivery, KeyedTable
from termgrid.storage.scratch import new_scratch_path, materialize
from termgrid.streaming.retractions import aggregate_with_retractions
from termgrid.streaming.runner import run_stream

LEADERBOARD_SCHEMA = "aucid string, bid_count bigint, leader string, high_bid double"
RATES_SCHEMA = (
    "hour_start timestamp_ntz, itemtype string, bid_count bigint, repeat_count bigint"
)
SESSIONS_SCHEMA = (
    "day int, bidder string, session_start timestamp_ntz, session_end timestamp_ntz, bid_count bigint,"
    " auction_count bigint"
)


def _read_bid_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_bids(stream_table(spark, data_dir, "bid_lines"))


def _epoch_day(timestamp_col: str) -> Column:
    return expr(f"unix_date(date({timestamp_col}))")


def stream_auction_leaders(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    poll: str | None = None,
) -> DataFrame:
    """Maintain a leaderboard with each auction's bid count, high bid and leading bidder."""
    output = output or new_scratch_path(spark, "live-board")
    leaderboard_table = KeyedTable(
        spark,
        f"{output}/board",
        LEADERBOARD_SCHEMA,
        ["aucid"],
        numeric_sort_key("aucid"),
    )
    leaders = (
        parse_numeric_fields(_read_bid_stream(spark, data_dir).filter("aucid != ''"))
        .groupBy("aucid")
        .agg(
            expr("count(*) AS bid_count"),
            F.min(when(expr(VALID_BID_CONDITION), bid_rank_key())).alias("best"),
        )
        .selectExpr(
            "aucid",
            "bid_count",
            "best.bidder AS leader",
            "-best.negated_bid AS high_bid",
        )
    )
    run_stream(leaders, output, leaderboard_table.upsert, poll, mode="update")
    return leaderboard_table.read()


def stream_bid_rates(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    poll: str | None = None,
) -> DataFrame:
    """Count bids per hour and item type. Duplicate lines count as one bid, at their earliest logged time.

    The earliest duplicate may arrive last, so dropping later arrivals would be incorrect. The state store keeps each
    line's earliest hour and copy count, keyed by its SHA-256, and an earlier duplicate moves the bid to its own hour.
    """
    output = output or new_scratch_path(spark, "live-rates")
    rates_table = KeyedTable(
        spark, f"{output}/rates", RATES_SCHEMA, ["hour_start", "itemtype"]
    )

    def upsert_batch(updates: DataFrame, delivery: Delivery) -> None:
        rates_table.upsert(updates, delivery, remove_if=expr("bid_count = 0"))

    epoch_hour = 24 * _epoch_day("logged_at") + hour("logged_at")
    totals = aggregate_with_retractions(
        _read_bid_stream(spark, data_dir),
        key=struct(unhex(sha2("line", 256)).alias("digest"), "itemtype"),
        combine=[F.min(epoch_hour).alias("hour"), expr("count(*) AS copies")],
        contribution=expr(
            "array(struct(hour, key.itemtype, 1L AS bid_count, copies - 1 AS repeat_count))"
        ),
        group=["hour", "itemtype"],
    )
    hour_start = expr("TIMESTAMP_NTZ '1970-01-01' + make_dt_interval(0, hour)")
    run_stream(
        totals.withColumn("hour_start", hour_start),
        output,
        upsert_batch,
        poll,
        mode="update",
    )
    return rates_table.read()


def stream_bidder_sessions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    poll: str | None = None,
    pause_minutes: int = 30,
) -> DataFrame:
    """Sessionize each bidder's bids. A session ends after an inactivity gap of more than ``pause_minutes``.

    A late bid may extend or merge existing sessions. Each session is therefore stored under every day it spans, and a
    batch recomputes its bidders' sessions for the days within one gap of its bids. Only those days' files are read.
    """
    output = output or new_scratch_path(spark, "live-sessions")
    sessions_table = KeyedTable(
        spark,
        f"{output}/sessions",
        SESSIONS_SCHEMA,
        ["day", "bidder", "session_start"],
        col("day"),
    )
    activity_table = KeyedTable(
        spark,
        f"{output}/activity",
        f"day int, {ACTIVITY_SCHEMA}",
        ["day", "bidder"],
        col("day"),
    )
    session_gap = f"INTERVAL {pause_minutes} MINUTES"

    def explode_by_day(periods: DataFrame) -> DataFrame:
        return periods.withColumn(
            "day",
            explode(sequence(_epoch_day("session_start"), _epoch_day("session_end"))),
        )

    def update_sessions(bids: DataFrame, delivery: Delivery) -> None:
        new_activity = materialize(aggregate_slot_activity(bids, pause_minutes))
        activity_table.append(
            new_activity.withColumn("day", _epoch_day("first_at")), delivery
        )
        padded_periods = new_activity.selectExpr(
            "*",
            f"first_at - {session_gap} AS session_start",
            f"last_at + {session_gap} AS session_end",
        )
        affected_days = materialize(
            explode_by_day(padded_periods)
            .groupBy(*activity_table.key)
            .agg(expr("sum(bids) AS bids"))
        )
        stale_sessions = (
            sessions_table.read_around(affected_days)
            .join(affected_days, activity_table.key, "left_semi")
            .drop("day")
            .distinct()
        )
        stale_sessions = materialize(explode_by_day(stale_sessions))
        # Recompute affected days in full. On other days, recompute only the sessions that overlap an affected day.
        recompute_scope = stale_sessions.selectExpr(
            *activity_table.key,
            "struct(session_start, session_end) AS period",
            "bid_count",
        ).union(affected_days.selectExpr(*activity_table.key, "NULL", "bids"))
        recompute_scope = recompute_scope.groupBy(*activity_table.key).agg(
            expr("max(period IS NULL) AS is_touched"),
            expr("collect_list(period) AS periods"),
            expr("sum(bid_count) AS uses"),
        )
        affected_activity = salted_lookup(
            activity_table.read_around(recompute_scope),
            recompute_scope,
            activity_table.key,
            "uses",
        ).filter(
            "is_touched OR exists(periods, period -> first_at BETWEEN period.session_start AND period.session_end)"
        )
        sessions_table.replace(
            explode_by_day(
                sessionize(
                    affected_activity.select(*new_activity.columns), pause_minutes
                )
            ),
            delivery,
            keys=stale_sessions,
        )

    bids = (
        _read_bid_stream(spark, data_dir)
        .filter("bidder != ''")
        .select("bidder", "aucid", "logged_at")
    )
    run_stream(bids, output, update_sessions, poll)
    return (
        sessions_table.read()
        .filter(col("day") == _epoch_day("session_start"))
        .drop("day")
    )
