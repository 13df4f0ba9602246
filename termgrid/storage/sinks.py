"""Write-once sinks. Each writer fails if the output path already exists."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat_ws, monotonically_increasing_id, when
from pyspark.sql.types import StructType

from termgrid.storage.files import Location, TemporaryFolder, require_new_path
from termgrid.storage.scratch import get_checkpoint_root

# Spark pads part file numbers to five digits; beyond that, file names no longer sort in partition order.
MAX_ORDERED_FILES = 100_000


def write_table(df: DataFrame, path: str, schema: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet, conformed to ``schema`` if given, and return the written table."""
    if schema is not None:
        df = df.to(StructType.fromDDL(schema))
    df.write.parquet(path, mode="errorifexists")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sort_into_partitions(
    df: DataFrame, order_by: Sequence[Column | str], num_files: int
) -> DataFrame:
    """Sort ``df`` globally into a fixed number of range partitions, one per output file."""
    return df.repartitionByRange(
        min(num_files, MAX_ORDERED_FILES), *order_by
    ).sortWithinPartitions(*order_by)


def write_lines(df: DataFrame, path: str) -> None:
    """Write the ``line`` column as UTF-8 files whose names sort in partition order."""
    df.select("line").write.mode("errorifexists").text(path)


def write_text_sorted(
    df: DataFrame, path: str, order_by: Sequence[Column | str], num_files: int
) -> None:
    """Write the ``line`` column in parallel to ``num_files`` files, globally sorted when read in file name order."""
    write_lines(sort_into_partitions(df, order_by, num_files), path)


def write_text_single(
    df: DataFrame, path: str, order_by: Sequence[Column | str], num_tasks: int = 1
) -> None:
    """Write the ``line`` column as a single sorted UTF-8 file.

    ``num_tasks`` tasks sort, format and encode their ranges in parallel; one is enough for a report of bounded
    size. The only serial step is the final task, which concatenates the part files.
    """
    spark = df.sparkSession
    require_new_path(spark, path)
    parts_folder = TemporaryFolder(
        spark, get_checkpoint_root(spark), prefix="termgrid-parts-"
    )
    try:
        write_lines(
            _with_byte_order_marks(sort_into_partitions(df, order_by, num_tasks)),
            parts_folder.path,
        )
        Location(spark, f"{path}/part-00000.txt").publish_concatenation(parts_folder)
        Location(spark, f"{path}/_SUCCESS").publish_text("")
    finally:
        parts_folder.remove()


def _with_byte_order_marks(df: DataFrame) -> DataFrame:
    """Prepend a BOM to each partition. Text readers strip one, so this preserves a first line's own leading BOM."""
    # The low 33 bits of this ID are the row index within the partition.
    bom = when(monotonically_increasing_id() % 2**33 == 0, "\ufeff")
    return df.select(concat_ws("", bom, "line").alias("line"))
