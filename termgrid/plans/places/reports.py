"""Write the spatial-text similarity join of two directories as sorted text reports."""

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from termgrid.operators.ordering import with_sorted_row_number
from termgrid.operators.pairs import (
    dedupe_pairs,
    format_pairs,
    pair_sort_keys,
    split_sides,
    union_sides,
)
from termgrid.operators.set_join import validate_similarity_threshold
from termgrid.operators.spatial_join import (
    validate_distance_threshold,
    spatial_text_join,
)
from termgrid.session import estimate_partitions
from termgrid.sources.places import read_directories, read_places
from termgrid.storage.files import require_new_path
from termgrid.storage.scratch import (
    frees_intermediates,
    new_scratch_path,
    materialize,
    materialize_counted,
)
from termgrid.storage.sinks import sort_into_partitions, write_lines, write_text_single


def find_matches_by_id(
    left: DataFrame,
    right: DataFrame,
    id_column: str,
    max_distance: float,
    min_similarity: float,
) -> DataFrame:
    """Return ``left_id``, ``right_id``, ``distance`` and ``similarity`` for all matches, possibly with duplicates."""
    left, right = (
        side.selectExpr(f"{id_column} AS id", "x", "y", "terms")
        for side in (left, right)
    )
    pairs = spatial_text_join(
        left, right, max_distance, min_similarity, fold_repeats=True
    )
    return pairs.select("left_id", "right_id", "distance", "similarity")


def _find_closest_matches(
    left: DataFrame,
    right: DataFrame,
    id_column: str,
    max_distance: float,
    min_similarity: float,
) -> tuple[DataFrame, int]:
    """Return one materialized row per id pair and the partition count for sorting. Each input is parsed once."""
    validate_distance_threshold(max_distance)
    validate_similarity_threshold(min_similarity)
    places = materialize(
        union_sides(left, right).select("side", id_column, "x", "y", "terms")
    )
    matches = find_matches_by_id(
        *split_sides(places), id_column, max_distance, min_similarity
    )
    pairs, pair_count = materialize_counted(
        dedupe_pairs(matches, ["left_id", "right_id"])
    )
    return pairs, max(estimate_partitions(left.sparkSession, pair_count), 2)


@frees_intermediates
def write_join_report(
    left: DataFrame,
    right: DataFrame,
    output: str,
    max_distance: float,
    min_similarity: float,
) -> DataFrame:
    """Write one file of ``(A<number>,B<number>):distance,similarity`` lines and return the pairs.

    Ids are compared by their numeric part only, so ``A007``, ``a7`` and ``A7`` are the same id.
    """
    require_new_path(left.sparkSession, output)
    pairs, num_partitions = _find_closest_matches(
        left, right, "id_number", max_distance, min_similarity
    )
    sort_columns = ["left_number", "right_number"]
    pairs = pairs.toDF(*sort_columns, "distance", "similarity")
    labelled_pairs = pairs.selectExpr(
        "*",
        "concat('A', left_number) AS left_id",
        "concat('B', right_number) AS right_id",
    )
    write_text_single(
        format_pairs(labelled_pairs), output, sort_columns, num_partitions
    )
    return pairs


@frees_intermediates
def write_join_files(
    left: DataFrame,
    right: DataFrame,
    output: str,
    max_distance: float,
    min_similarity: float,
) -> DataFrame:
    """Write the report lines in parallel, keeping the original ids, and return them with their ``line_no``."""
    require_new_path(left.sparkSession, output)
    pairs, num_files = _find_closest_matches(
        left, right, "rec_id", max_distance, min_similarity
    )
    # Persist so the write and the row numbering share one sort. A lost partition is re-sorted from its shuffle output.
    lines = format_pairs(
        sort_into_partitions(pairs, pair_sort_keys(), num_files)
    ).persist(StorageLevel.DISK_ONLY)
    try:
        write_lines(lines, output)
        return with_sorted_row_number(lines, "line_no").select(
            "line_no", "left_id", "right_id", "line"
        )
    finally:
        lines.unpersist()


def run_join_report(
    spark: SparkSession,
    left_path: str,
    right_path: str,
    output: str,
    max_distance: float,
    min_similarity: float,
    skip_invalid: bool = False,
    many_files: bool = False,
) -> DataFrame:
    """Join two sets of text files and write the matches to one file, or to several if ``many_files`` is set.

    An invalid line fails the job with an error that quotes it, unless ``skip_invalid`` is set.
    """
    left, right = (
        read_places(spark, path, skip_invalid) for path in (left_path, right_path)
    )
    write_report = write_join_files if many_files else write_join_report
    return write_report(left, right, output, max_distance, min_similarity)


def spatial_text_join_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_distance: float = 100.0,
    min_similarity: float = 0.5,
) -> DataFrame:
    """Write a single sorted report of the pairs of nearby places with similar terms."""
    output = output or new_scratch_path(spark, "join-report")
    return write_join_report(
        *read_directories(spark, data_dir, "id_number"),
        output,
        max_distance,
        min_similarity,
    )


def spatial_text_join_sorted_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_distance: float = 100.0,
    min_similarity: float = 0.5,
) -> DataFrame:
    """Write the spatial-text join as globally sorted part files with the original ids, for large results."""
    output = output or new_scratch_path(spark, "join-files")
    return write_join_files(
        *read_directories(spark, data_dir, "rec_id"),
        output,
        max_distance,
        min_similarity,
    )
