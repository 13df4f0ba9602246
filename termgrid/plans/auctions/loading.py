"""Jobs that ingest the raw bid log, validate the archive and maintain a summary table of both."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, shiftrightunsigned, xxhash64

from termgrid.functions.numbers import parse_double
from termgrid.operators.auctions import parse_numeric_fields
from termgrid.operators.skew import bloom_semi_join
from termgrid.sources.bids import BID_SCHEMA, is_valid_bid, parse_bids
from termgrid.sources.tables import BID_FIELDS, read_table
from termgrid.storage.key_ranges import numeric_sort_key
from termgrid.storage.keyed_table import BASE_DELIVERY, Delivery, KeyedTable
from termgrid.storage.line_ledger import merge_new_lines
from termgrid.storage.scratch import frees_intermediates, new_scratch_path
from termgrid.storage.sinks import write_table

# Maps each row-level rule to its violation condition. Numeric fields that fail to parse are null here.
VALIDATION_RULES = {
    "missing_aucid": "aucid = ''",
    "missing_bidder": "bidder = ''",
    "missing_itemtype": "itemtype = ''",
    "bad_bid": "bid IS NULL OR bid <= 0",
    "bad_time": "bidtime IS NULL OR dtl IS NULL OR bidtime NOT BETWEEN 0 AND dtl",
    "below_opening": "bid < openbid",
    "above_closing": "bid > price",
}


def load_bids(lines: DataFrame, output: str) -> DataFrame:
    """Write parsed bids to ``output/bids`` and malformed lines, unchanged, to ``output/rejected``."""
    bids = write_table(parse_bids(lines), f"{output}/bids", BID_SCHEMA)
    write_table(lines.filter(~is_valid_bid()), f"{output}/rejected")
    return bids


def bids_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the raw bid log into a table, preserving its nine fields verbatim."""
    return load_bids(
        read_table(spark, data_dir, "bid_lines"),
        output or new_scratch_path(spark, "bids"),
    )


def bids_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and auctions in the archive that violate each data quality rule.

    Rows are validated map-side. Only candidate duplicates are shuffled with all their fields.
    """
    bids = read_table(spark, data_dir, "bids").fillna("")
    violation_counts = (
        parse_numeric_fields(bids, "openbid", "price", "dtl")
        .groupBy("aucid", "itemtype")
        .agg(
            *(
                expr(f"count_if({condition}) AS {rule}")
                for rule, condition in VALIDATION_RULES.items()
            ),
            expr("count(*) AS bid_count"),
        )
    )
    duplicate_counts = _find_duplicate_rows(bids).selectExpr(
        "aucid", "copies - 1 AS repeated_row"
    )
    rule_names = (*VALIDATION_RULES, "repeated_row")
    has_mixed_types = "aucid != '' AND count_if(itemtype != '') > 1"
    auctions = (
        violation_counts.unionByName(duplicate_counts, allowMissingColumns=True)
        .groupBy("aucid")
        .agg(
            *(expr(f"sum({rule}) AS {rule}") for rule in rule_names),
            expr(f"if({has_mixed_types}, sum(bid_count), 0) AS mixed_itemtype"),
        )
    )
    finding_exprs = (
        f"""('{rule}' AS rule,
             coalesce(sum({rule}), 0) AS row_count,
             count_if({rule} > 0 AND aucid != '') AS auction_count)"""
        for rule in (*rule_names, "mixed_itemtype")
    )
    return auctions.selectExpr(
        f"array({', '.join(finding_exprs)}) AS findings"
    ).selectExpr("inline(findings)")


def _find_duplicate_rows(bids: DataFrame) -> DataFrame:
    """Return the rows that occur more than once, with their occurrence count as ``copies``.

    A row with a unique hash has no duplicate. The rest are compared on all fields, so hash collisions are harmless.
    """
    # A 48-bit hash shuffles less data than 64 bits and still keeps collisions rare across billions of rows.
    hashed = bids.withColumn("row_hash", shiftrightunsigned(xxhash64(*BID_FIELDS), 16))
    duplicate_hashes = hashed.groupBy("row_hash").count().filter("count > 1")
    candidates = bloom_semi_join(hashed, duplicate_hashes, ["row_hash"])
    return (
        candidates.groupBy(*BID_FIELDS)
        .agg(expr("count(*) AS copies"))
        .filter("copies > 1")
    )


def open_auction_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the table of bid counts and high bids per auction, sorted by id so that recent auctions share files."""
    schema = "aucid string, bid_count bigint, high_bid double"
    return KeyedTable(spark, path, schema, ["aucid"], numeric_sort_key("aucid"))


def merge_bids(table: KeyedTable, bids: DataFrame, delivery: Delivery) -> None:
    """Upsert a batch of bids into the summary table, skipping a ``delivery`` that was already merged."""
    merge_aggs = [
        expr("sum(bid_count) AS bid_count"),
        expr("max(high_bid) AS high_bid"),
    ]
    updates = bids.filter("aucid != ''").select(
        "aucid", lit(1).alias("bid_count"), parse_double("bid").alias("high_bid")
    )
    table.merge(updates.groupBy("aucid").agg(*merge_aggs), delivery, merge_aggs)


@frees_intermediates
def auction_counts_merge(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    delivery: str | None = None,
) -> DataFrame:
    """Write a summary of the archived auctions, merge the bid log into it and report the changes.

    The archive is read only to initialize a new table. Each run merges only unprocessed log lines,
    so a log may be delivered in parts or redelivered with lines appended. A ``delivery`` name cannot be
    reused for different lines.
    """
    table = open_auction_table(
        spark, output or new_scratch_path(spark, "auction-counts")
    )
    merge_bids(table, read_table(spark, data_dir, "bids"), BASE_DELIVERY)

    def merge_batch(lines: DataFrame, batch_delivery: Delivery) -> None:
        merge_bids(table, parse_bids(lines), batch_delivery)

    merge_new_lines(
        table,
        read_table(spark, data_dir, "bid_lines"),
        "logged_at",
        merge_batch,
        delivery,
    )
    archived_counts = table.read_base().selectExpr("aucid", "bid_count AS archived")
    return (
        table.read()
        .join(archived_counts, "aucid", "left")
        .selectExpr(
            "aucid",
            "bid_count",
            "bid_count - coalesce(archived, 0) AS added_bids",
            "high_bid",
            "CASE WHEN archived IS NULL THEN 'inserted' WHEN archived = bid_count THEN 'kept' ELSE 'updated' END AS state",
        )
    )
