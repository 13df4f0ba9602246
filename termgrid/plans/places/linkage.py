"""Resolve the many-to-many matches between two directories into per-record results.

The results have at most one row per record, so places are deduplicated before the join to keep
duplicates from multiplying its output.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, collect_list, count, expr

from termgrid.functions.text import join_sorted_terms
from termgrid.operators.components import connected_components
from termgrid.operators.copies import CONTENT_COLUMNS, DeduplicatedRecords
from termgrid.operators.matching import greedy_matching
from termgrid.operators.pairs import symmetrize_pairs, split_sides, union_sides
from termgrid.operators.proximity import terms_in_reach
from termgrid.operators.skew import find_hot_keys, salted_join, salted_lookup
from termgrid.operators.spatial_join import spatial_text_join
from termgrid.operators.terms import explode_terms
from termgrid.sources.places import read_directories
from termgrid.storage.scratch import materialize, materialize_observed


def _match_places(
    spark: SparkSession, data_dir: str, max_distance: float, min_similarity: float
) -> tuple[DeduplicatedRecords, DataFrame]:
    """Return the deduplicated places of both directories and the matches between them."""
    places = DeduplicatedRecords(
        union_sides(*read_directories(spark, data_dir, "rec_id")), CONTENT_COLUMNS
    )
    return places, spatial_text_join(
        *split_sides(places.distinct), max_distance, min_similarity
    )


def best_match_per_record(
    spark: SparkSession,
    data_dir: str,
    max_distance: float = 100.0,
    min_similarity: float = 0.5,
) -> DataFrame:
    """Return each A record's best match (most similar, then nearest, then lowest id) and whether it is mutual."""
    places, pairs = _match_places(spark, data_dir, max_distance, min_similarity)
    candidates = symmetrize_pairs(
        pairs, ["line_id", "copies"], "distance", "similarity"
    ).selectExpr(
        "side",
        "line_id",
        "other_copies",
        "struct(-similarity AS rank, distance, other_line_id, similarity) AS option",
    )
    all_a_records = places.distinct.filter("side = 'A'").selectExpr(
        "side", "line_id", "0L AS other_copies"
    )
    best_matches = (
        candidates.unionByName(all_a_records, allowMissingColumns=True)
        .groupBy("side", "line_id")
        .agg(expr("sum(other_copies) AS match_count"), expr("min(option) AS best"))
    )
    # A pair is mutual if each record is the other's best match, so no window partition has more than two rows.
    pair_window = Window.partitionBy(
        expr("if(side = 'A', line_id, best.other_line_id)"),
        expr("if(side = 'B', line_id, best.other_line_id)"),
    )
    a_matches = best_matches.withColumn("votes", count("*").over(pair_window)).filter(
        "side = 'A'"
    )
    return places.unfold(a_matches).selectExpr(
        "line_id AS left_line_id",
        "match_count",
        "best.other_line_id AS right_line_id",
        "best.distance",
        "best.similarity",
        "votes = 2 AND line_id = first_id AS mutual",
    )


def unmatched_records(
    spark: SparkSession,
    data_dir: str,
    max_distance: float = 100.0,
    min_similarity: float = 0.5,
) -> DataFrame:
    """Return the unmatched records of both directories, each with a ``reason``."""
    places, pairs = _match_places(spark, data_dir, max_distance, min_similarity)
    record_key = ["side", "line_id"]
    unmatched = places.distinct.join(
        symmetrize_pairs(pairs, ["line_id"]).select(*record_key).distinct(),
        record_key,
        "left_anti",
    )
    unmatched = materialize(
        unmatched.selectExpr(*record_key, "x", "y", "size(terms) > 0 AS has_terms")
    )
    opposite_side = places.distinct.selectExpr(
        "if(side = 'A', 'B', 'A') AS side", "x", "y", "array('anything') AS terms"
    )
    with_neighbours = terms_in_reach(
        unmatched.filter("has_terms"), opposite_side, max_distance, within=["side"]
    )
    reasons = unmatched.join(
        with_neighbours.select(*record_key, "term"), record_key, "left"
    ).selectExpr(
        *record_key,
        """CASE WHEN NOT has_terms THEN 'no_terms'
                WHEN term IS NULL THEN 'nothing_near'
                ELSE 'terms_differ' END AS reason""",
    )
    return places.unfold(reasons).select(*record_key, "rec_id", "reason")


def match_components(
    spark: SparkSession,
    data_dir: str,
    max_distance: float = 100.0,
    min_similarity: float = 0.5,
) -> DataFrame:
    """Group matched records into connected components, each identified by its lowest A ``line_id``."""
    places, pairs = _match_places(spark, data_dir, max_distance, min_similarity)
    components = connected_components(
        pairs.select("left_serial", "right_serial")
    ).withColumnRenamed("node", "serial")
    members = places.distinct.join(components, "serial").select(
        "side", "line_id", "copies", "component"
    )
    component_stats = members.groupBy("component").agg(
        expr("min(line_id) FILTER (WHERE side = 'A') AS group_id"),
        expr("sum(copies) FILTER (WHERE side = 'A') AS a_count"),
        expr("sum(copies) FILTER (WHERE side = 'B') AS b_count"),
        expr("count(*) AS places"),
    )
    members_with_stats = salted_lookup(
        members, component_stats, ["component"], "places"
    )
    return places.unfold(members_with_stats).select(
        "side", "line_id", "group_id", "a_count", "b_count"
    )


def merged_directory(
    spark: SparkSession,
    data_dir: str,
    max_distance: float = 100.0,
    min_similarity: float = 0.5,
) -> DataFrame:
    """Merge both directories into one, with a single entry for each group of :func:`match_components`.

    An entry is keyed by the ``side`` and ``line_id`` of its first record, A before B. It is located at
    the centroid of its records and has the terms that occur in at least half of them. An unmatched
    record forms its own entry, together with its exact duplicates.
    """
    places, pairs = _match_places(spark, data_dir, max_distance, min_similarity)
    components = connected_components(
        pairs.select("left_serial", "right_serial")
    ).withColumnRenamed("node", "serial")
    members = places.distinct.join(components, "serial", "left").withColumn(
        "entry", coalesce("component", "serial")
    )
    entries, metrics = materialize_observed(
        members.groupBy("entry").agg(
            expr("min(struct(side, line_id)) AS name"),
            expr("sum(copies) AS record_count"),
            expr("sum(copies * x) / sum(copies) AS x"),
            expr("sum(copies * y) / sum(copies) AS y"),
        ),
        most=F.max("record_count"),
    )
    term_counts = (
        explode_terms(members, "entry", "copies")
        .groupBy("entry", "term")
        .agg(expr("sum(copies) AS votes"))
    )
    hot_keys = find_hot_keys(entries, ["entry"], "record_count", metrics["most"])
    # collect_list is bounded for any group size: at most twice the mean number of terms per record pass the filter.
    majority_terms = (
        salted_join(
            term_counts, entries.select("entry", "record_count"), ["entry"], hot_keys
        )
        .filter("2 * votes >= record_count")
        .groupBy("entry")
        .agg(join_sorted_terms(collect_list("term")).alias("terms"))
    )
    return entries.join(majority_terms, "entry", "left").selectExpr(
        "name.*", "record_count", "x", "y", "coalesce(terms, '') AS terms"
    )


def one_to_one_matching(
    spark: SparkSession,
    data_dir: str,
    max_distance: float = 100.0,
    min_similarity: float = 0.5,
) -> DataFrame:
    """Greedily reduce the matches to a one-to-one matching between the directories, best pairs first."""
    places, pairs = _match_places(spark, data_dir, max_distance, min_similarity)
    return greedy_matching(pairs, places.members())
