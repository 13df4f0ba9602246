"""Auction and bidder models, each applied to data held out from training."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from termgrid.models.prices import BidWinModel, ClosingPriceModel
from termgrid.models.recommend import recommend
from termgrid.operators.auctions import (
    filter_valid_bids,
    with_bid_history,
    parse_numeric_fields,
)
from termgrid.operators.skew import salted_lookup
from termgrid.sources.tables import read_table
from termgrid.storage.scratch import materialize

# Selects the 20% of auctions held out from training.
HOLDOUT_CONDITION = "right(aucid, 1) IN ('0', '5')"


def closing_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each held-out auction's closing price from its listing and first-day bids."""
    bids = parse_numeric_fields(
        read_table(spark, data_dir, "bids").filter("aucid != ''"),
        "openbid",
        "price",
        "dtl",
    ).selectExpr(
        "aucid",
        "nullif(itemtype, '') AS itemtype",
        "price AS closing_price",
        "if(openbid > 0, openbid, NULL) AS openbid",
        "dtl",
        "if(bidtime BETWEEN 0 AND 1 AND bid > 0, bid, NULL) AS early_high",
        "int(early_high IS NOT NULL) AS early_bids",
    )
    auction_aggs = [
        *(F.max(name).alias(name) for name in ("closing_price", "dtl", "early_high")),
        F.min("openbid").alias("openbid"),
        F.sum("early_bids").alias("early_bids"),
    ]
    # An auction's rows may have conflicting item types; use the most frequent one.
    listings = bids.groupBy("aucid", "itemtype").agg(
        expr("count(itemtype) AS votes"), *auction_aggs
    )
    auctions = listings.groupBy("aucid").agg(
        expr("max(struct(votes, itemtype)).itemtype AS itemtype"), *auction_aggs
    )
    auctions = materialize(auctions.filter("closing_price > 0"))
    model = ClosingPriceModel.fit(auctions.filter(f"NOT {HOLDOUT_CONDITION}"))
    return model.predict(auctions.filter(HOLDOUT_CONDITION)).select(
        "aucid", "closing_price", "predicted_price"
    )


def bid_win_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability, as of bid time, that each bid in a held-out auction remains the highest."""
    key_cols = ["aucid", "bidder", "bidtime", "bid"]
    listing_aggs = (
        expr("max(itemtype) AS itemtype"),
        expr("max(openbid) AS openbid"),
        expr("max(dtl) AS dtl"),
    )
    distinct_bids = (
        filter_valid_bids(read_table(spark, data_dir, "bids"), "openbid", "dtl")
        .groupBy(*key_cols)
        .agg(*listing_aggs)
    )
    bids = materialize(with_bid_history(distinct_bids))
    high_bids = bids.groupBy("aucid").agg(
        expr("max(bid) AS final_high"), expr("count(*) AS bids")
    )
    bids = salted_lookup(bids, high_bids, ["aucid"], "bids").selectExpr(
        *bids.columns, "bid = final_high AS is_highest"
    )
    model = BidWinModel.fit(bids.filter(f"NOT {HOLDOUT_CONDITION}"))
    return model.predict(bids.filter(HOLDOUT_CONDITION)).select(
        *key_cols, "is_highest", "probability"
    )


def item_type_recommendations(
    spark: SparkSession, data_dir: str, k: int = 3
) -> DataFrame:
    """Recommend new item types to bidders with at least three types, holding one out for evaluation.

    The held-out type is that of the bidder's maximum auction id. All of the bidder's rows of that type
    are excluded from the model input.
    """
    bids = read_table(spark, data_dir, "bids").filter(
        "aucid != '' AND bidder != '' AND itemtype != ''"
    )
    interactions = bids.groupBy("bidder", "itemtype").agg(
        expr("count(DISTINCT aucid) AS auctions"), expr("max(aucid) AS last_auction")
    )
    # Each bidder's array has one entry per item type, regardless of how many bids they place.
    bidders = materialize(
        interactions.groupBy("bidder")
        .agg(
            expr(
                "sort_array(collect_list(struct(last_auction, itemtype, auctions)), false) AS types"
            )
        )
        .withColumn(
            "held_out_type", expr("if(size(types) >= 3, types[0].itemtype, NULL)")
        )
        .withColumn(
            "shown", expr("filter(types, type -> NOT type.itemtype <=> held_out_type)")
        )
        .selectExpr(
            "bidder",
            "held_out_type",
            "shown.itemtype AS terms",
            "shown.auctions AS amounts",
        )
    )
    recommendations = recommend(bidders, col("held_out_type").isNotNull(), k)
    return recommendations.selectExpr(
        "bidder", "rank", "item AS itemtype", "held_out_type"
    )
