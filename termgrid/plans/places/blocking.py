"""Intermediate stages of the spatial-text similarity join, exposed as tables for sizing, indexing and tuning."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from termgrid.functions.sets import intersection_size
from termgrid.operators.copies import CONTENT_COLUMNS, DeduplicatedRecords
from termgrid.operators.grid import (
    CELL_COLUMNS,
    with_grid_cell,
    replicate_to_neighbor_cells,
)
from termgrid.operators.join_size import estimate_join_size
from termgrid.operators.pairs import (
    symmetrize_pairs,
    split_sides,
    union_sides,
    with_distance,
    with_jaccard,
)
from termgrid.operators.set_join import (
    build_cell_term_postings,
    order_terms_by_rarity,
    with_prefix_terms,
    compute_prefix_stats,
)
from termgrid.operators.spatial_join import spatial_text_join
from termgrid.operators.terms import compute_joint_doc_frequency, rank_terms_by_rarity
from termgrid.sources.places import read_directories
from termgrid.storage.scratch import new_scratch_path, materialize
from termgrid.storage.sinks import write_table


def _load_prefixed_places(
    spark: SparkSession, data_dir: str, min_similarity: float, *extra_cols: str
) -> DataFrame:
    """Load both directories, sort each record's terms by ascending joint frequency, and add the prefix terms."""
    places = union_sides(*read_directories(spark, data_dir, "rec_id")).select(
        "side", "line_id", *extra_cols, "terms"
    )
    return with_prefix_terms(order_terms_by_rarity(places), min_similarity)


def geo_term_rarity_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the combined vocabulary of both directories by ascending document frequency."""
    return rank_terms_by_rarity(
        compute_joint_doc_frequency(*read_directories(spark, data_dir))
    )


def geo_record_prefixes(
    spark: SparkSession, data_dir: str, min_similarity: float = 0.5
) -> DataFrame:
    """Return each record's terms, rarest first, and the prefix that any similar record must overlap."""
    return _load_prefixed_places(spark, data_dir, min_similarity).selectExpr(
        "side",
        "line_id",
        "array_join(terms, ' ') AS ordered_terms",
        "array_join(prefix, ' ') AS prefix",
        "prefix_len",
    )


def grid_cell_density(
    spark: SparkSession, data_dir: str, cell_size: float = 100.0
) -> DataFrame:
    """Count the A and B records in each non-empty grid cell and in its 3x3 neighbourhood."""
    cells = (
        with_grid_cell(union_sides(*read_directories(spark, data_dir)), cell_size)
        .groupBy(*CELL_COLUMNS)
        .agg(expr("count_if(side = 'A') AS a"), expr("count_if(side = 'B') AS b"))
    )
    blocks = (
        replicate_to_neighbor_cells(cells)
        .groupBy(*CELL_COLUMNS)
        .agg(
            expr("sum(if(is_home, a, 0)) AS a_count"),
            expr("sum(if(is_home, b, 0)) AS b_count"),
            expr("sum(a) AS a_block"),
            expr("sum(b) AS b_block"),
        )
    )
    return blocks.filter("a_count + b_count > 0")


def cell_term_index(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cell_size: float = 100.0,
    min_similarity: float = 0.5,
) -> DataFrame:
    """Write an index of directory B by cell and prefix term, so a place's candidates can be found in its own cell."""
    places = _load_prefixed_places(
        spark, data_dir, min_similarity, "rec_id", "x", "y"
    ).filter("side = 'B'")
    # Sort before replicating each record to nine cells; the output still supports data skipping on cell_x.
    postings = build_cell_term_postings(
        places.sortWithinPartitions("x"), cell_size, expand=True
    )
    index = postings.select(*CELL_COLUMNS, "term", "line_id", "rec_id", "is_home")
    return write_table(index, output or new_scratch_path(spark, "cell-index"))


def join_side_volumes(
    spark: SparkSession, data_dir: str, min_similarity: float = 0.5
) -> DataFrame:
    """Report the size of each directory and which one is cheaper to replicate to neighbouring cells."""
    return compute_prefix_stats(*read_directories(spark, data_dir), min_similarity)


def candidate_pairs(
    spark: SparkSession,
    data_dir: str,
    max_distance: float = 100.0,
    min_similarity: float = 0.5,
) -> DataFrame:
    """Return pairs in the same or adjacent cells that share a prefix term, each labeled with its match outcome."""
    places = with_grid_cell(
        _load_prefixed_places(spark, data_dir, min_similarity, "x", "y"), max_distance
    )
    cell_exprs = (f"double({name}) AS {name}" for name in CELL_COLUMNS)
    places = materialize(
        places.selectExpr(
            "side",
            "line_id",
            "x",
            "y",
            *cell_exprs,
            "terms AS all_terms",
            "prefix AS terms",
        )
    )
    # Blocking is itself a spatial-text join: adjacent cells are less than 1.5 apart, and any prefix overlap qualifies.
    candidates = spatial_text_join(*split_sides(places), 1.5, 0.0, axes=CELL_COLUMNS)
    pairs = candidates.withColumns(
        {
            "shared": intersection_size(),
            "left_terms": col("left_all_terms"),
            "right_terms": col("right_all_terms"),
        }
    )
    outcome = (
        when(col("distance") > max_distance, "too_far")
        .when(col("similarity") < min_similarity, "too_different")
        .otherwise("match")
    )
    return with_jaccard(with_distance(pairs)).select(
        "left_line_id",
        "right_line_id",
        expr("bigint(shared) AS shared_prefix_terms"),
        "distance",
        "similarity",
        outcome.alias("outcome"),
    )


def threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    distances: Sequence[int] = (25, 50, 100, 200),
    percentages: Sequence[int] = (30, 50, 70, 90),
) -> DataFrame:
    """Count pairs and matched records for each threshold combination, using one join at the loosest thresholds."""
    places = DeduplicatedRecords(
        union_sides(*read_directories(spark, data_dir)), CONTENT_COLUMNS
    ).distinct
    pairs = spatial_text_join(
        *split_sides(places.drop("serial")), max(distances), min(percentages) / 100
    )
    thresholds = {
        f"partners_{max_dist}_{pct}": (max_dist, pct)
        for max_dist in distances
        for pct in percentages
    }
    match_count_exprs = (
        expr(
            f"sum(if(distance <= {max_dist} AND similarity >= {pct} / 100, other_copies, 0)) AS {name}"
        )
        for name, (max_dist, pct) in thresholds.items()
    )
    symmetric_pairs = symmetrize_pairs(
        pairs, ["line_id", "copies"], "distance", "similarity"
    )
    summary_exprs = (
        f"""({max_dist}L AS max_distance, {pct}L AS min_similarity_pct,
             coalesce(sum(if(side = 'A', copies * {name}, 0)), 0) AS pair_count,
             coalesce(sum(if(side = 'A' AND {name} > 0, copies, 0)), 0) AS a_matched,
             coalesce(sum(if(side = 'B' AND {name} > 0, copies, 0)), 0) AS b_matched)"""
        for name, (max_dist, pct) in thresholds.items()
    )
    match_counts = symmetric_pairs.groupBy("side", "line_id", "copies").agg(
        *match_count_exprs
    )
    return match_counts.selectExpr(
        f"array({', '.join(summary_exprs)}) AS sweep"
    ).selectExpr("inline(sweep)")


def approx_join_size(
    spark: SparkSession,
    data_dir: str,
    distances: Sequence[int] = (100, 200, 400),
    min_similarity: float = 0.5,
) -> DataFrame:
    """Estimate the join cardinality at several distances without running the full join."""
    return estimate_join_size(
        *read_directories(spark, data_dir), distances, min_similarity
    )
