"""Streaming spatial matches and area counts over place inserts, updates and deletes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, struct

from termgrid.operators.grid import with_grid_cell
from termgrid.operators.pairs import (
    closest_pair_aggregates,
    dedupe_pairs,
    split_sides,
    union_sides,
)
from termgrid.operators.spatial_join import spatial_text_join
from termgrid.plans.places.changes import is_valid_change
from termgrid.plans.places.reports import find_matches_by_id
from termgrid.sources.places import DIRECTORY_TABLES, directory, parse_places
from termgrid.sources.tables import stream_table
from termgrid.storage.key_ranges import numeric_sort_key, z_order
from termgrid.storage.keyed_table import Delivery, KeyedTable
from termgrid.storage.places import StoredPlaces
from termgrid.storage.scratch import new_scratch_path
from termgrid.streaming.retractions import aggregate_with_retractions
from termgrid.streaming.runner import run_stream

PAIRS_SCHEMA = "left_id string, right_id string, distance double, similarity double"
MATCHES_SCHEMA = f"left_line_id bigint, right_line_id bigint, {PAIRS_SCHEMA}"
AREAS_SCHEMA = "area_x bigint, area_y bigint, base_count bigint, record_count bigint"


def _read_place_stream(spark: SparkSession, data_dir: str, side: str) -> DataFrame:
    places = parse_places(stream_table(spark, data_dir, DIRECTORY_TABLES[side]))
    return places.select("line_id", "rec_id", "x", "y", "terms")


def stream_geo_matches(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    poll: str | None = None,
    max_distance: float = 100.0,
    min_similarity: float = 0.5,
) -> DataFrame:
    """Match the stream of directory A places against the static directory B, emitting each pair once.

    Directory B is partitioned by region on the first run, and each batch reads only the files near its places.
    """
    output = output or new_scratch_path(spark, "live-matches")
    matches_table = KeyedTable(
        spark, f"{output}/matches", MATCHES_SCHEMA, ["left_line_id", "right_line_id"]
    )
    static_places = StoredPlaces(spark, f"{output}/places", max_distance)
    static_places.add(
        directory(spark, data_dir, "B", "rec_id").withColumn("side", lit("B")),
        "directory",
    )

    def match_batch(batch_df: DataFrame, delivery: Delivery) -> None:
        pairs = spatial_text_join(
            batch_df, static_places.around(batch_df, "B"), max_distance, min_similarity
        )
        matches_table.append(
            pairs.withColumnsRenamed(
                {"left_rec_id": "left_id", "right_rec_id": "right_id"}
            ),
            delivery,
        )

    run_stream(_read_place_stream(spark, data_dir, "A"), output, match_batch, poll)
    return matches_table.read()


def stream_geo_two_sided(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    poll: str | None = None,
    max_distance: float = 100.0,
    min_similarity: float = 0.5,
) -> DataFrame:
    """Maintain the closest match per ID pair, with both directories read as streams.

    Places never expire, so those seen so far are kept in a table rather than in stream-stream join
    state. Each batch joins only its new places, against each other and against nearby stored places.
    """
    output = output or new_scratch_path(spark, "live-pairs")
    pairs_table = KeyedTable(
        spark,
        f"{output}/pairs",
        PAIRS_SCHEMA,
        ["left_id", "right_id"],
        numeric_sort_key("left_id"),
    )
    stored_places = StoredPlaces(spark, f"{output}/places", max_distance)

    def find_matches(left: DataFrame, right: DataFrame) -> DataFrame:
        return find_matches_by_id(left, right, "rec_id", max_distance, min_similarity)

    def match_batch(batch_df: DataFrame, delivery: Delivery) -> None:
        new_left, new_right = split_sides(batch_df)
        if stored_places.table.is_new():
            matches = find_matches(new_left, new_right)
        else:
            right_candidates = stored_places.around(new_left, "B").unionByName(
                new_right
            )
            matches = find_matches(new_left, right_candidates).union(
                find_matches(stored_places.around(new_right, "A"), new_right)
            )
        pairs_table.merge(
            dedupe_pairs(matches, pairs_table.key), delivery, closest_pair_aggregates()
        )
        stored_places.add(batch_df, delivery)

    run_stream(
        union_sides(
            _read_place_stream(spark, data_dir, "A"),
            _read_place_stream(spark, data_dir, "B"),
        ),
        output,
        match_batch,
        poll,
    )
    return pairs_table.read()


def stream_area_occupancy(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    poll: str | None = None,
    area_size: float = 5000.0,
) -> DataFrame:
    """Maintain the count of directory B places per map area as the change feed inserts, moves and deletes them.

    For each ID, the state store keeps the areas of its directory records and its latest change. A newer change
    retracts the ID from its previous areas and, if an upsert, adds it to the new one. Stale or duplicate changes
    have no effect.
    """
    output = output or new_scratch_path(spark, "live-areas")
    areas_table = KeyedTable(
        spark,
        f"{output}/areas",
        AREAS_SCHEMA,
        ["area_x", "area_y"],
        z_order("area_x", "area_y"),
    )

    def upsert_batch(updates: DataFrame, delivery: Delivery) -> None:
        areas_table.upsert(
            updates, delivery, remove_if=expr("base_count = 0 AND record_count = 0")
        )

    def with_area(places: DataFrame) -> DataFrame:
        return with_grid_cell(places, area_size).withColumn(
            "area", struct("cell_x", "cell_y")
        )

    listings = (
        with_area(_read_place_stream(spark, data_dir, "B"))
        .groupBy("rec_id", "area")
        .agg(expr("count(*) AS records"))
    )
    changes = with_area(
        parse_places(
            stream_table(spark, data_dir, "geo_b_changes").filter(is_valid_change())
        )
    )
    events = listings.selectExpr(
        "rec_id", "struct(area, records) AS listing"
    ).unionByName(
        changes.selectExpr(
            "rec_id",
            "struct(changed_at, change_id, area, change_kind = 'upsert' AS adds) AS change",
        ),
        allowMissingColumns=True,
    )
    # If the directory spans several batches, an area is re-emitted with a higher record count, so keep the largest.
    contribution = """concat(
        transform(
            filter(listings, (listing, nth) -> NOT listing.area <=> get(listings, nth + 1).area),
            listing -> struct(
                listing.area, listing.records AS base_count, if(change IS NULL, listing.records, 0L) AS record_count)),
        if(change.adds, array(struct(change.area, 0L AS base_count, 1L AS record_count)), array()))"""
    aggregates = [
        expr("sort_array(collect_list(listing)) AS listings"),
        expr("max(change) AS change"),
    ]
    totals = aggregate_with_retractions(
        events, col("rec_id"), aggregates, expr(contribution), ["area"]
    ).selectExpr(
        "area.cell_x AS area_x", "area.cell_y AS area_y", "base_count", "record_count"
    )
    run_stream(totals, output, upsert_batch, poll, mode="update")
    return areas_table.read()
