"""Record deduplication, so that each distinct record is processed once however many duplicates it has."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, monotonically_increasing_id, sort_array

from termgrid import limits
from termgrid.operators.pairs import as_left, as_right, split_sides
from termgrid.operators.skew import (
    balanced_join,
    broadcast_if_small,
    find_hot_keys,
    salted_join,
)
from termgrid.storage.scratch import materialize_observed

# Deduplication key: records that match on these columns describe the same place.
CONTENT_COLUMNS = ("x", "y", "terms")


class DeduplicatedRecords:
    """Records deduplicated on ``content_cols``, with methods to expand results back to all duplicates.

    ``line_id`` identifies a record, together with ``side`` if that column exists. ``distinct`` is a
    materialized table of ``side``, the content columns, the lowest ``line_id``, the number of ``copies``,
    and a ``serial`` number that is unique across both sides.
    """

    def __init__(self, records: DataFrame, content_cols: Sequence[str]):
        self._scope = ["side"] if "side" in records.columns else []
        self._content = [*self._scope, *content_cols]
        self._records = (
            records.withColumn("terms", sort_array("terms"))
            if "terms" in content_cols
            else records
        )
        deduplicated = self._records.groupBy(*self._content).agg(
            expr("min(line_id) AS line_id"), expr("count(*) AS copies")
        )
        # For the broadcast size estimate, each term of a record counts as one extra row.
        weight_expr = "1 + size(terms)" if "terms" in content_cols else "1"
        self.distinct, stats = materialize_observed(
            deduplicated.withColumn("serial", monotonically_increasing_id()),
            records=expr("coalesce(sum(copies), 0)"),
            repeated=expr(f"coalesce(sum(if(copies > 1, {weight_expr}, 0)), 0)"),
            most=expr("max(copies)"),
        )
        self.record_count = stats["records"]
        self._repeated_weight = stats["repeated"]
        self._most_copies = stats["most"]

    def members(self) -> DataFrame:
        """Return all records without their content columns, adding the canonical ``line_id`` as ``first_id``."""
        duplicated = self.distinct.filter("copies > 1")
        hot_keys = find_hot_keys(duplicated, self._content, "copies", self._most_copies)
        canonical_ids = broadcast_if_small(
            duplicated.selectExpr(*self._content, "line_id AS first_id"),
            self._repeated_weight,
        )
        other_cols = [
            name for name in self._records.columns if name not in self._content
        ]
        return salted_join(
            self._records, canonical_ids, self._content, hot_keys, "left"
        ).selectExpr(
            *self._scope, *other_cols, "coalesce(first_id, line_id) AS first_id"
        )

    def unfold(self, results: DataFrame) -> DataFrame:
        """Join ``results``, keyed by canonical ``line_id``, back to the original records."""
        join_key = [*self._scope, "first_id"]
        hot_keys = find_hot_keys(
            self.distinct.withColumnRenamed("line_id", "first_id"),
            join_key,
            "copies",
            self._most_copies,
        )
        return salted_join(
            self.members(),
            results.withColumnRenamed("line_id", "first_id"),
            join_key,
            hot_keys,
        )

    def unfold_pairs(self, pairs: DataFrame, *keep_cols: str) -> DataFrame:
        """Expand each (A, B) pair of ``distinct`` rows to all pairs of their duplicates, retaining ``keep_cols``."""
        canonical_id_exprs = [
            "left_line_id AS left_first_id",
            "right_line_id AS right_first_id",
        ]
        pairs = pairs.selectExpr(
            *canonical_id_exprs,
            "double(left_copies) * right_copies AS repeats",
            *keep_cols,
        )
        pairs, stats = materialize_observed(
            pairs, total=expr("coalesce(sum(repeats), 0)")
        )
        # If the entire output fits in one task, no key can be hot and a plain join is enough.
        join_fn = (
            DataFrame.join if stats["total"] <= limits.PAIRS_PER_TASK else balanced_join
        )
        left, right = split_sides(self.members())
        pairs = join_fn(
            join_fn(pairs, as_left(left), ["left_first_id"]),
            as_right(right),
            ["right_first_id"],
        )
        return pairs.drop("left_first_id", "right_first_id", "repeats")
