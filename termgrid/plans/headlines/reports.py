"""Topic reports: the top topic terms per year, month or source."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import trunc

from termgrid.functions.text import term_set
from termgrid.operators.ordering import with_position
from termgrid.operators.topics import (
    collect_ranked,
    format_topic_report,
    compute_topic_terms,
)
from termgrid.sources.headlines import (
    all_headlines,
    load_dated_headlines,
    read_headlines,
)
from termgrid.sources.tables import read_for_parsing
from termgrid.storage.files import require_new_path
from termgrid.storage.scratch import new_scratch_path, materialize
from termgrid.storage.sinks import write_table, write_text_single


def run_topic_report(
    spark: SparkSession,
    input_path: str,
    output: str,
    n_stop: int,
    n_topics: int,
    k: int,
) -> DataFrame:
    """Read dated headlines from text files and write the yearly topic report to ``output`` as a single text file."""
    return write_topic_report(
        read_headlines(spark, input_path), output, n_stop, n_topics, k
    )


def write_topic_report(
    headlines: DataFrame, output: str, n_stop: int, n_topics: int, k: int
) -> DataFrame:
    """Write the yearly topic report in ascending year order and return its rows."""
    require_new_path(headlines.sparkSession, output)
    report = materialize(compute_topic_terms(headlines, ["year"], n_stop, n_topics, k))
    write_text_single(format_topic_report(report, "year"), output, ["year", "rank"])
    return report


def topic_terms_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    n_stop: int = 1,
    n_topics: int = 5,
    k: int = 5,
) -> DataFrame:
    """Write the report of top topic terms per year and return it as a DataFrame."""
    output = output or new_scratch_path(spark, "topic-report")
    return write_topic_report(
        all_headlines(spark, data_dir), output, n_stop, n_topics, k
    )


def topic_report_lines(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    n_stop: int = 20,
    n_topics: int = 500,
    k: int = 10,
) -> DataFrame:
    """Write the yearly topic report for a large topic list and return its numbered text lines."""
    output = output or new_scratch_path(spark, "topic-report")
    require_new_path(spark, output)
    report = compute_topic_terms(
        all_headlines(spark, data_dir), ["year"], n_stop, n_topics, k
    )
    lines = with_position(
        format_topic_report(report, "year"), ["year", "rank"], "line_no"
    )
    write_text_single(lines, output, ["line_no"])
    return lines.select("line_no", "line")


def month_topics_nested(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    n_stop: int = 20,
    n_topics: int = 500,
    k: int = 10,
) -> DataFrame:
    """Write one row per month with its top topic terms as a nested array, and return them flattened to strings."""
    headlines = load_dated_headlines(spark, data_dir).withColumn(
        "month_start", trunc("day", "month")
    )
    report = compute_topic_terms(headlines, ["month_start"], n_stop, n_topics, k)
    months = write_table(
        collect_ranked(report, ["month_start"]),
        output or new_scratch_path(spark, "month-topics"),
    )
    return months.selectExpr(
        "month_start",
        "topic_total",
        "array_join(topics.term, ' ') AS terms",
        "array_join(CAST(topics.term_count AS array<string>), ' ') AS term_counts",
    )


def topic_terms_by_source(
    spark: SparkSession, data_dir: str, n_stop: int = 10, n_topics: int = 50, k: int = 5
) -> DataFrame:
    """Compute the topic report over full documents, grouped by source."""
    documents = read_for_parsing(spark, data_dir, "documents")
    return compute_topic_terms(
        documents.withColumn("terms", term_set("text", lowercase=True)),
        ["source"],
        n_stop,
        n_topics,
        k,
    )
