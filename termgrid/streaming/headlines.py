"""Streaming term counts over incoming headlines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from termgrid.operators.terms import explode_terms, count_terms_by_group
from termgrid.operators.topics import compute_topics_from_counts
from termgrid.plans.headlines.vocabulary import open_year_term_table
from termgrid.sources.headlines import parse_headline_day, parse_headlines
from termgrid.sources.tables import SCHEMAS, stream_table
from termgrid.storage.keyed_table import Delivery, KeyedTable
from termgrid.storage.scratch import new_scratch_path
from termgrid.streaming.runner import run_stream

REPORT_SCHEMA = (
    "year string, topic_total bigint, rank bigint, term string, term_count bigint"
)
WEEKS_SCHEMA = "week_start date, term string, on_time_count bigint, late_count bigint"


def stream_topic_terms(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    poll: str | None = None,
    n_stop: int = 20,
    n_topics: int = 500,
    k: int = 10,
) -> DataFrame:
    """Maintain the yearly topic report. All terms are counted, since any may become a topic later."""
    output = output or new_scratch_path(spark, "live-topics")
    counts_table = open_year_term_table(spark, f"{output}/counts")
    report_table = KeyedTable(
        spark, f"{output}/report", REPORT_SCHEMA, ["year", "rank"]
    )

    def refresh_report(updated_counts: DataFrame, delivery: Delivery) -> None:
        counts_table.upsert(updated_counts, delivery)
        report_table.replace(
            compute_topics_from_counts(
                counts_table.read(), ["year"], n_stop, n_topics, k
            ),
            delivery,
        )

    headlines = parse_headlines(stream_table(spark, data_dir, "headline_lines"))
    run_stream(
        count_terms_by_group(headlines, ["year"]),
        output,
        refresh_report,
        poll,
        mode="update",
    )
    return report_table.read()


def stream_weekly_term_counts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    poll: str | None = None,
    grace_days: int = 7,
) -> DataFrame:
    """Count terms per publication week, split into on-time (received within ``grace_days``) and late headlines.

    Counts are kept in the state store, and each batch emits only those that changed. Lines without a valid date
    are routed through the same query to ``output/undated``.
    """
    output = output or new_scratch_path(spark, "weekly-terms")
    weekly_table = KeyedTable(
        spark, f"{output}/weeks", WEEKS_SCHEMA, ["week_start", "term"]
    )
    undated_table = KeyedTable(
        spark, f"{output}/undated", SCHEMAS["headline_lines"], ["line_id"]
    )

    def write_batch(updates: DataFrame, delivery: Delivery) -> None:
        weekly_table.upsert(
            updates.filter("term IS NOT NULL").select(*weekly_table.columns), delivery
        )
        undated_table.append(updates.filter("term IS NULL"), delivery)

    lines = stream_table(spark, data_dir, "headline_lines")
    headlines = (
        parse_headlines(lines)
        .filter("day IS NOT NULL")
        .selectExpr(
            "trunc(day, 'week') AS week_start",
            f"datediff(date(received_at), day) > {grace_days} AS is_late",
            "terms",
        )
    )
    counts = (
        explode_terms(headlines, "week_start", "is_late")
        .groupBy(*weekly_table.key)
        .agg(
            expr("count_if(NOT is_late) AS on_time_count"),
            expr("count_if(is_late) AS late_count"),
        )
    )
    counts_and_undated = counts.unionByName(
        lines.filter(parse_headline_day().isNull()), allowMissingColumns=True
    )
    run_stream(counts_and_undated, output, write_batch, poll, mode="update")
    return weekly_table.read()
