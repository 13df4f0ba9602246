"""Apply a change data capture (CDC) feed of upserts and deletes to a stored directory and its matches."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import desc, desc_nulls_last, expr, lit

from termgrid.functions.text import join_sorted_terms
from termgrid.operators.ordering import top_k_per_group, with_running_totals
from termgrid.plans.places.reports import find_matches_by_id
from termgrid.sources.places import (
    read_directories,
    directory,
    is_valid_place,
    parse_places,
)
from termgrid.sources.tables import SCHEMAS, read_table
from termgrid.storage.key_ranges import numeric_sort_key
from termgrid.storage.keyed_table import BASE_DELIVERY, Content, KeyedTable
from termgrid.storage.places import StoredPlaces
from termgrid.storage.scratch import frees_intermediates, new_scratch_path, materialize
from termgrid.storage.sinks import write_table


def is_valid_change() -> Column:
    """Return a non-null predicate that is true for rows with a known ``change_kind`` and a valid place line."""
    return (
        expr("coalesce(change_kind IN ('upsert', 'delete'), false)") & is_valid_place()
    )


class StoredDirectory:
    """A mutable directory with last-write-wins semantics: the latest change to an id replaces all its records.

    Changes are ordered by ``changed_at`` and then ``change_id``. A delete leaves a tombstone, so
    an older, late-arriving change cannot restore the id.
    """

    SCHEMA = (
        "rec_id string, origin string, source_id bigint, changed_at timestamp_ntz, deleted boolean,"
        " x double, y double, terms array<string>"
    )

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(
            spark,
            f"{path}/directory",
            self.SCHEMA,
            ["rec_id"],
            numeric_sort_key("rec_id"),
        )
        self.rejected = KeyedTable(
            spark, f"{path}/rejected", SCHEMAS["geo_b_changes"], ["change_id"]
        )

    def load(self, places: DataFrame) -> None:
        """Write the base snapshot that changes are applied to."""
        lineage_exprs = (
            "'base' AS origin",
            "line_id AS source_id",
            "CAST(NULL AS timestamp_ntz) AS changed_at",
        )
        self.table.append(
            places.selectExpr("*", *lineage_exprs, "false AS deleted"), "directory"
        )

    def records(self) -> DataFrame:
        return self.table.read().filter("NOT deleted")

    def pending(self, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the rows to upsert for a delivery and the existing rows they replace.

        The latest valid change per id is upserted only if it is newer than the stored version. The table is read once.
        """
        latest_first = [desc("changed_at"), desc("change_id")]
        latest = top_k_per_group(
            parse_places(changes.filter(is_valid_change())), ["rec_id"], latest_first, 1
        ).selectExpr(
            "*",
            "'change' AS origin",
            "change_id AS source_id",
            "change_kind = 'delete' AS deleted",
        )
        latest = materialize(latest.select(*self.table.columns))
        existing = materialize(self.table.lookup(latest))
        versions = existing.filter("origin = 'change'").selectExpr(
            "rec_id", "struct(changed_at, source_id) AS stored"
        )
        updates = latest.join(versions, "rec_id", "left").filter(
            "stored IS NULL OR stored < struct(changed_at, source_id)"
        )
        updates = materialize(updates.drop("stored"))
        return updates, existing.join(updates, "rec_id", "left_semi")

    def apply(self, changes: DataFrame, delivery_name: str | None = None) -> None:
        """Apply a delivery of changes. Invalid rows go to the rejected table, deduplicated by ``change_id``."""
        delivery = Content.of(changes, delivery_name)
        if not self.table.has(delivery):
            self.rejected.upsert(
                changes.filter(~is_valid_change()).dropDuplicates(["change_id"]),
                delivery.fingerprint,
            )
            self.table.upsert(self.pending(changes)[0], delivery)


class StoredMatches:
    """The maximum similarity per id pair between a static left directory and a mutable right directory."""

    SCHEMA = "left_id string, right_id string, similarity double"

    def __init__(
        self, spark: SparkSession, path: str, max_distance: float, min_similarity: float
    ):
        self.table = KeyedTable(
            spark,
            f"{path}/matches",
            self.SCHEMA,
            ["right_id"],
            numeric_sort_key("right_id"),
        )
        self._left = StoredPlaces(spark, f"{path}/places", max_distance)
        self._thresholds = max_distance, min_similarity
        self._applied = StoredDirectory(spark, path)

    def load(self, left: DataFrame, right: DataFrame) -> None:
        """Store the left directory by region and write the initial matches."""
        self._left.add(left.withColumn("side", lit("A")), "directory")
        if not self.table.has(BASE_DELIVERY):
            self.table.append(
                self._match(self._left.table.read().select(*left.columns), right),
                BASE_DELIVERY,
            )

    def apply(self, changes: DataFrame, delivery_name: str | None = None) -> None:
        """Recompute matches for the changed ids only, against just the nearby left records."""
        delivery = Content.of(changes, delivery_name)
        if self._applied.table.has(delivery):
            return
        pending, _ = self._applied.pending(changes)
        upserts = pending.filter("NOT deleted").selectExpr(
            "source_id AS line_id", "rec_id", "x", "y", "terms"
        )
        matches = self._match(self._left.around(upserts, "A"), upserts)
        # Commit the changes last, so they are still pending on retry if the job fails between the two writes.
        self.table.replace(
            matches, delivery, keys=pending.selectExpr("rec_id AS right_id")
        )
        self._applied.table.upsert(pending, delivery)

    def _match(self, left: DataFrame, right: DataFrame) -> DataFrame:
        matches = find_matches_by_id(left, right, "rec_id", *self._thresholds)
        return matches.groupBy("left_id", "right_id").agg(
            expr("max(similarity) AS similarity")
        )


@frees_intermediates
def geo_changes_upsert(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    delivery: str | None = None,
) -> DataFrame:
    """Store directory B, apply the change feed to it, and return the final directory.

    Feeds are identified by content fingerprint, so new feeds are applied and replays are idempotent. A ``delivery``
    name cannot be reused for a different feed. Invalid changes are written to ``output/rejected``.
    """
    store = StoredDirectory(spark, output or new_scratch_path(spark, "directory"))
    store.load(directory(spark, data_dir, "B", "rec_id"))
    store.apply(read_table(spark, data_dir, "geo_b_changes"), delivery)
    return store.records().select(
        "origin",
        "source_id",
        "rec_id",
        "x",
        "y",
        join_sorted_terms("terms").alias("terms"),
    )


@frees_intermediates
def matches_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    delivery: str | None = None,
    max_distance: float = 100.0,
    min_similarity: float = 0.5,
) -> DataFrame:
    """Store the matches, refresh them from the change feed, and label each as added, removed or kept.

    Feeds are identified as in :func:`geo_changes_upsert`.
    """
    matches = StoredMatches(
        spark,
        output or new_scratch_path(spark, "matches"),
        max_distance,
        min_similarity,
    )
    matches.load(*read_directories(spark, data_dir, "rec_id"))
    matches.apply(read_table(spark, data_dir, "geo_b_changes"), delivery)
    before = matches.table.read_base().withColumnRenamed("similarity", "old_similarity")
    after = matches.table.read().withColumnRenamed("similarity", "new_similarity")
    return before.join(after, ["left_id", "right_id"], "full").selectExpr(
        "left_id",
        "right_id",
        """CASE WHEN old_similarity IS NULL THEN 'added'
                WHEN new_similarity IS NULL THEN 'removed'
                ELSE 'kept' END AS state""",
        "old_similarity",
        "new_similarity",
    )


@frees_intermediates
def geo_version_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of directory B, with a validity interval per version for point-in-time queries.

    A version is either a base record (``valid_from`` is null) or an upsert. The next change to its id closes it,
    setting ``valid_to`` to that change's time and ``ended_by`` to its kind. The next change is computed as a running
    maximum in reverse chronological order, so a frequently updated id (a hot key) can be split across many tasks.
    """
    records = directory(spark, data_dir, "B", "rec_id").selectExpr(
        "*", "'base' AS origin", "line_id AS source_id"
    )
    changes = parse_places(
        read_table(spark, data_dir, "geo_b_changes")
        .filter(is_valid_change())
        .distinct()
    ).selectExpr(
        "*", "'change' AS origin", "change_id AS source_id", "changed_at AS valid_from"
    )
    version_cols = ["origin", "source_id", "rec_id", "x", "y", "terms", "valid_from"]
    events = records.unionByName(changes, allowMissingColumns=True).withColumn(
        "terms", join_sorted_terms("terms")
    )
    reverse_sort_key = (
        "TIMESTAMP_NTZ '1970-01-01' - valid_from AS time, ~source_id AS number"
    )
    with_next_change = with_running_totals(
        materialize(events.select(*version_cols, "change_kind")),
        ["rec_id"],
        [desc_nulls_last("valid_from"), desc("source_id")],
        maxima={
            "next": expr(
                f"if(origin = 'change', struct({reverse_sort_key}, valid_from, change_kind), NULL)"
            )
        },
    )
    history = with_next_change.filter("NOT change_kind <=> 'delete'").selectExpr(
        *version_cols, "next.valid_from AS valid_to", "next.change_kind AS ended_by"
    )
    return write_table(history, output or new_scratch_path(spark, "place-history"))
