"""Schemas and readers for the standard input tables and raw text files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id, regexp_replace

from termgrid.storage.files import Location

# Bid fields, in the order they appear in a log line.
BID_FIELDS = (
    "aucid",
    "bid",
    "bidtime",
    "bidder",
    "bidderrate",
    "openbid",
    "price",
    "itemtype",
    "dtl",
)

SCHEMAS = {
    "headline_lines": "line_id bigint, received_at timestamp_ntz, line string",
    "geo_a_lines": "line_id bigint, line string",
    "geo_b_lines": "line_id bigint, line string",
    "geo_b_changes": "change_id bigint, changed_at timestamp_ntz, change_kind string, line string",
    "bids": ", ".join(f"{name} string" for name in BID_FIELDS),
    "bid_lines": "line_id bigint, logged_at timestamp_ntz, line string",
    "documents": "doc_id bigint, text string, lang string, source string",
}

TINY_TABLE_BYTES = 2 * 2**20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or a folder of files, with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_for_parsing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with :func:`read_table`, repartitioning across all cores if it is one file with few row groups.

    Tokenizing text costs several times as much as shuffling it. Tiny tables, and tables that are
    already read in parallel, are not repartitioned.
    """
    table = read_table(spark, data_dir, name)
    location = Location(spark, f"{data_dir}/{name}.parquet")
    num_cores = spark.sparkContext.defaultParallelism
    if (
        location.is_file()
        and location.size() > TINY_TABLE_BYTES
        and location.row_groups() < num_cores / 2
    ):
        return table.repartition(num_cores, table.columns[0])
    return table


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read a table as a stream that picks up files as they are added."""
    path = f"{data_dir}/{name}.parquet"
    if Location(spark, path).is_file():
        # The file stream source only accepts folders and globs, so match a single file with a glob.
        path = f"{data_dir}/{{{name}.parquet}}"
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files with LF or CRLF line endings into ``line_id`` and ``line`` columns.

    A CR elsewhere in a line is preserved. ``line_id`` is unique, and is stable across reads
    of the same files with the same split settings.
    """
    return spark.read.text(path, lineSep="\n").select(
        monotonically_increasing_id().alias("line_id"),
        regexp_replace("value", r"\r\z", "").alias("line"),
    )
