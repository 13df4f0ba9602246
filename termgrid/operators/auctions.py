"""Aggregations and rankings over bids, whose nine fields are raw strings."""

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, expr, lit

from termgrid.functions.numbers import parse_double
from termgrid.operators.ordering import top_k, with_running_totals
from termgrid.storage.scratch import materialize

# Matches the rows from :func:`parse_numeric_fields` that are eligible to win their auction.
VALID_BID_CONDITION = "aucid != '' AND bidder != '' AND bid > 0 AND bidtime IS NOT NULL"


def parse_numeric_fields(bids: DataFrame, *extra_fields: str) -> DataFrame:
    """Parse ``bid``, ``bidtime`` and ``extra_fields`` as doubles. Non-numeric values become null."""
    return bids.withColumns(
        {name: parse_double(name) for name in ("bid", "bidtime", *extra_fields)}
    )


def filter_valid_bids(bids: DataFrame, *extra_fields: str) -> DataFrame:
    """Parse numeric fields and keep bids with an auction ID, a bidder, a time and a positive amount."""
    return parse_numeric_fields(bids, *extra_fields).filter(VALID_BID_CONDITION)


def bid_rank_key() -> Column:
    """Return a sort key that puts the winning bid first: highest amount, then earliest time, then lowest bidder."""
    return expr("struct(-bid AS negated_bid, bidtime, bidder)")


def _count_bids(bids: DataFrame, *group_cols: str) -> DataFrame:
    """Compute ``bid_count`` per group from either individual bids or pre-aggregated counts."""
    count_expr = "sum(bid_count)" if "bid_count" in bids.columns else "count(*)"
    return bids.groupBy(*group_cols).agg(expr(f"{count_expr} AS bid_count"))


def bid_counts_by_item_type(bids: DataFrame) -> DataFrame:
    """Return the ``bid_count`` for each ``itemtype``."""
    return _count_bids(bids, "itemtype")


def bid_counts_by_auction(bids: DataFrame) -> DataFrame:
    """Return the ``bid_count`` for each ``aucid``."""
    return _count_bids(bids, "aucid")


def distinct_item_types(bids: DataFrame) -> DataFrame:
    """Return a single row with the distinct item type count as ``item_types``."""
    return bids.agg(expr("count(DISTINCT itemtype) AS item_types"))


def top_auctions(bids: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` auctions by bid count with their ``rank``, breaking ties by ``aucid`` as a string."""
    return top_k(bid_counts_by_auction(bids), [desc("bid_count"), "aucid"], k)


def max_auction(bids: DataFrame, by: Literal["id", "count"] = "id") -> DataFrame:
    """Return the auction with the lexicographically greatest ID ('9' > '100'), or the one with the most bids."""
    sort_orders = {"id": [desc("aucid")], "count": [desc("bid_count"), "aucid"]}
    if by not in sort_orders:
        raise ValueError(f"by must be 'id' or 'count', got {by!r}")
    return bid_counts_by_auction(bids).orderBy(*sort_orders[by]).limit(1)


def auction_summary(bids: DataFrame, k: int = 5) -> DataFrame:
    """Compute four metrics in one scan of the bids, as rows of ``metric``, ``label``, ``rank`` and ``total``."""
    counts = materialize(_count_bids(bids, "aucid", "itemtype"))
    return (
        top_auctions(counts, k)
        .selectExpr(
            "'top_auctions' AS metric", "aucid AS label", "rank", "bid_count AS total"
        )
        .union(
            distinct_item_types(counts).selectExpr(
                "'item_types'", "'all'", "NULL", "item_types"
            )
        )
        .union(
            bid_counts_by_item_type(counts).selectExpr(
                "'bids_per_item_type'", "itemtype", "NULL", "bid_count"
            )
        )
        .union(
            max_auction(counts).selectExpr(
                "'greatest_auction_id'", "aucid", "NULL", "bid_count"
            )
        )
    )


def with_bid_history(bids: DataFrame) -> DataFrame:
    """Add ``bid_no`` and ``prior_high`` per auction to distinct valid bids, ordered by time, amount and bidder."""
    history = with_running_totals(
        bids,
        ["aucid"],
        ["bidtime", "bid", "bidder"],
        sums={"bid_no": lit(1)},
        maxima={"prior_high": col("bid")},
    )
    return history.withColumn("bid_no", col("bid_no") + 1)
