"""Bidder analytics: profiles, collusion detection and the core of frequent bidders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    monotonically_increasing_id,
)

from termgrid.operators.auctions import bid_rank_key, filter_valid_bids
from termgrid.operators.bipartite import bipartite_core, find_similar_owners
from termgrid.operators.components import connected_components
from termgrid.operators.ordering import build_ordered_pairs
from termgrid.operators.skew import salted_lookup
from termgrid.sources.tables import read_table
from termgrid.storage.scratch import materialize

# A HyperLogLog sketch of 2^16 registers takes 64 kB and has a standard error of 0.4%.
SKETCH_BITS = 16


def _read_bidder_auctions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the distinct (bidder, auction) pairs."""
    bids = read_table(spark, data_dir, "bids").filter("aucid != '' AND bidder != ''")
    return bids.select("bidder", "aucid").distinct()


def bidder_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each bidder's activity, wins, spending and favourite item type."""
    activity = materialize(
        filter_valid_bids(read_table(spark, data_dir, "bids"))
        .groupBy("bidder", "aucid", "itemtype")
        .agg(expr("count(*) AS bids"), F.min(bid_rank_key()).alias("offer"))
    )
    totals = activity.groupBy("bidder").agg(
        expr("sum(bids) AS bid_count"), expr("count(DISTINCT aucid) AS auction_count")
    )
    wins = (
        activity.groupBy("aucid")
        .agg(expr("min(offer) AS best"))
        .groupBy("best.bidder")
        .agg(
            expr("count(*) AS win_count"),
            # Decimal addition is exact, so the total does not depend on row order.
            expr("double(sum(CAST(-best.negated_bid AS decimal(15, 6)))) AS won_total"),
        )
    )
    favourites = (
        activity.filter("itemtype != ''")
        .groupBy("bidder", "itemtype")
        .agg(expr("sum(bids) AS bids"))
        .groupBy("bidder")
        .agg(expr("min(struct(-bids, itemtype)).itemtype AS favourite_type"))
    )
    return (
        totals.join(wins, "bidder", "left")
        .join(favourites, "bidder", "left")
        .fillna(0, ["win_count", "won_total"])
    )


def bidder_overlap_pairs(
    spark: SparkSession, data_dir: str, min_shared: int = 3, min_similarity: float = 0.5
) -> DataFrame:
    """Find pairs of accounts that repeatedly bid in the same auctions, a sign of collusion."""
    pairs = find_similar_owners(
        _read_bidder_auctions(spark, data_dir), min_shared, min_similarity
    )
    return pairs.toDF("bidder_a", "bidder_b", "shared_auctions", "similarity")


def bidder_rings(
    spark: SparkSession, data_dir: str, min_shared: int = 3, min_similarity: float = 0.5
) -> DataFrame:
    """Find bidding rings to investigate: the connected components of :func:`bidder_overlap_pairs`.

    Returns one row per member account, with the ``ring`` (identified by its minimum account name) and its size.
    """
    pairs = materialize(
        bidder_overlap_pairs(spark, data_dir, min_shared, min_similarity)
    )
    accounts = pairs.selectExpr(
        "explode(array(bidder_a, bidder_b)) AS bidder"
    ).distinct()
    accounts = materialize(accounts.withColumn("node", monotonically_increasing_id()))
    edges = pairs.join(accounts.toDF("bidder_a", "a"), "bidder_a").join(
        accounts.toDF("bidder_b", "b"), "bidder_b"
    )
    members = accounts.join(connected_components(edges.select("a", "b")), "node")
    rings = members.groupBy("component").agg(
        expr("min(bidder) AS ring"), expr("count(*) AS ring_size")
    )
    return salted_lookup(members, rings, ["component"], "ring_size").select(
        "bidder", "ring", "ring_size"
    )


def bidder_auction_core(
    spark: SparkSession, data_dir: str, min_degree: int = 3
) -> DataFrame:
    """Compute the k-core of the bidder-auction graph: frequent bidders and the auctions in which they compete."""
    return bipartite_core(
        _read_bidder_auctions(spark, data_dir).toDF("bidder", "auction"), min_degree
    )


def approx_shared_bidders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate bidder union and intersection sizes for each pair of item types, using one HLL sketch per type."""
    bids = read_table(spark, data_dir, "bids").filter("itemtype != '' AND bidder != ''")
    sketches = bids.groupBy(expr("itemtype AS type")).agg(
        hll_sketch_agg("bidder", SKETCH_BITS).alias("sketch")
    )
    pairs = build_ordered_pairs(
        sketches.withColumn("bidders", hll_sketch_estimate("sketch")), "type"
    )
    return pairs.selectExpr(
        "type_a",
        "type_b",
        "hll_sketch_estimate(hll_union(sketch_a, sketch_b)) AS either_bidders",
        "least(greatest(bidders_a + bidders_b - either_bidders, 0), either_bidders) AS shared_bidders",
    )
