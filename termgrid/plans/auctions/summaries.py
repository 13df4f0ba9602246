"""Counts and rankings of item types and auctions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr, lit, map_from_arrays, percentile_approx

from termgrid.operators.auctions import auction_summary, parse_numeric_fields
from termgrid.operators.ordering import top_k_per_group, with_position
from termgrid.sources.bids import is_valid_bid, parse_bids
from termgrid.sources.tables import read_lines, read_table
from termgrid.storage.files import require_new_path
from termgrid.storage.scratch import new_scratch_path
from termgrid.storage.sinks import write_table


def run_auction_summary(
    spark: SparkSession, input_path: str, output: str, k: int = 5
) -> DataFrame:
    """Read bids from text files and write the auction summary under ``output``."""
    return write_auction_summary(read_lines(spark, input_path), output, k)


def write_auction_summary(lines: DataFrame, output: str, k: int) -> DataFrame:
    """Write the four summary metrics to ``output/summary`` and lines without nine fields to ``output/rejected``."""
    require_new_path(lines.sparkSession, output)
    summary = write_table(auction_summary(parse_bids(lines), k), f"{output}/summary")
    write_table(lines.filter(~is_valid_bid()), f"{output}/rejected")
    return summary


def auction_summary_report(
    spark: SparkSession, data_dir: str, output: str | None = None, k: int = 5
) -> DataFrame:
    """Report the bid log's item type count, bids per type, maximum auction id and top ``k`` auctions by bid count."""
    output = output or new_scratch_path(spark, "auction-summary")
    return write_auction_summary(read_table(spark, data_dir, "bid_lines"), output, k)


def item_type_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bids, auctions and bidders per item type. Rows without a type are grouped under the empty string."""
    return (
        read_table(spark, data_dir, "bids")
        .fillna("", ["itemtype"])
        .groupBy("itemtype")
        .agg(
            expr("count(*) AS bid_count"),
            expr("count(DISTINCT nullif(aucid, '')) AS auction_count"),
            expr("count(DISTINCT nullif(bidder, '')) AS bidder_count"),
        )
    )


def bids_per_auction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bids and bidders per auction and rank the auctions by descending bid count."""
    auctions = (
        read_table(spark, data_dir, "bids")
        .filter("aucid != ''")
        .groupBy("aucid")
        .agg(
            expr("count(*) AS bid_count"),
            expr("count(DISTINCT nullif(bidder, '')) AS bidder_count"),
        )
    )
    return with_position(auctions, [desc("bid_count"), "aucid"], "rank")


def top_auctions_per_item_type(
    spark: SparkSession, data_dir: str, k: int = 5
) -> DataFrame:
    """Return each item type's top ``k`` auctions by bid count, with their share of that type's bids."""
    bids = read_table(spark, data_dir, "bids").filter("aucid != '' AND itemtype != ''")
    counts = bids.groupBy("itemtype", "aucid").agg(expr("count(*) AS bid_count"))
    totals = counts.groupBy("itemtype").agg(expr("sum(bid_count) AS type_bids"))
    return (
        top_k_per_group(counts, ["itemtype"], [desc("bid_count"), "aucid"], k)
        .join(totals, "itemtype")
        .selectExpr(
            "itemtype", "rank", "aucid", "bid_count", "bid_count / type_bids AS share"
        )
    )


def approx_bid_quantiles(
    spark: SparkSession,
    data_dir: str,
    percentiles: Sequence[int] = (10, 25, 50, 75, 90, 99),
    accuracy: int = 2000,
) -> DataFrame:
    """Estimate bid amount percentiles per item type, with a relative rank error of at most ``1 / accuracy``."""
    bids = parse_numeric_fields(read_table(spark, data_dir, "bids")).filter(
        "itemtype != '' AND bid > 0"
    )
    amounts = percentile_approx("bid", [pct / 100 for pct in percentiles], accuracy)
    amounts_by_pct = map_from_arrays(
        lit(list(percentiles)).cast("array<bigint>"), amounts
    )
    return (
        bids.groupBy("itemtype")
        .agg(expr("count(*) AS bid_count"), amounts_by_pct.alias("amounts"))
        .selectExpr("itemtype", "bid_count", "explode(amounts) AS (pct, amount)")
        .select("itemtype", "pct", "bid_count", "amount")
    )
