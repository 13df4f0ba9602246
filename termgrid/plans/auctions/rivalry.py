"""Analysis of concurrent auctions that compete for the same bidders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from termgrid.operators.intervals import with_overlap_count
from termgrid.operators.skew import salted_lookup
from termgrid.sources.bids import parse_bids
from termgrid.sources.tables import read_table
from termgrid.storage.scratch import frees_intermediates, materialize

AUCTION_KEY = ["aucid", "itemtype"]
BID_PERIOD_COLUMNS = ["first_bid_at", "last_bid_at"]


@frees_intermediates
def competing_auctions(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each logged auction, count the overlapping auctions of the same item type and the bidders shared with them.

    An auction's interval runs from its first to its last logged bid, inclusive. ``cross_bidders`` is the
    number of its ``bidder_count`` bidders who also bid, at any time, in an overlapping auction.
    """
    bids = parse_bids(read_table(spark, data_dir, "bid_lines")).filter(
        "aucid != '' AND bidder != '' AND itemtype != ''"
    )
    auction_bidders = materialize(
        bids.groupBy(*AUCTION_KEY, "bidder").agg(
            expr("min(logged_at) AS first"), expr("max(logged_at) AS last")
        )
    )
    auctions = materialize(
        auction_bidders.groupBy(*AUCTION_KEY).agg(
            expr("min(first) AS first_bid_at"),
            expr("max(last) AS last_bid_at"),
            expr("count(*) AS bidder_count"),
        )
    )
    intervals = salted_lookup(
        auction_bidders, auctions, AUCTION_KEY, "bidder_count"
    ).select(*AUCTION_KEY, "bidder", *BID_PERIOD_COLUMNS)
    cross_bidders = with_overlap_count(
        materialize(intervals), ["itemtype", "bidder"], *BID_PERIOD_COLUMNS
    ).groupBy(*AUCTION_KEY)
    cross_bidders = cross_bidders.agg(expr("count_if(overlaps > 0) AS cross_bidders"))
    overlap_counts = with_overlap_count(
        auctions, ["itemtype"], *BID_PERIOD_COLUMNS
    ).join(cross_bidders, AUCTION_KEY)
    return overlap_counts.selectExpr(
        *AUCTION_KEY,
        *BID_PERIOD_COLUMNS,
        "overlaps AS rival_count",
        "bidder_count",
        "cross_bidders"
    )
