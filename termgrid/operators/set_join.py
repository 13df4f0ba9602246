"""Exact Jaccard similarity joins using prefix filtering.

When all records sort their terms in one global order, two similar records must share one of their
first few terms (their prefixes), so an equi-join on prefix terms finds every similar pair. Sorting the
rarest terms first keeps false candidates low (Chaudhuri et al. 2006; Xiao et al. 2008).
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, explode_outer, expr, lit, sequence, when

from termgrid.functions.sets import (
    may_be_similar,
    prefix_length,
    signature,
    meets_similarity_threshold,
)
from termgrid.operators.copies import DeduplicatedRecords
from termgrid.operators.grid import with_grid_cell, replicate_to_neighbor_cells
from termgrid.operators.pairs import (
    as_left,
    as_right,
    filter_by_similarity,
    split_sides,
    union_sides,
)
from termgrid.operators.skew import balanced_join, skewed_lookup_join, bloom_semi_join
from termgrid.operators.terms import explode_terms
from termgrid.storage.scratch import frees_intermediates, materialize

SKETCH_BUCKETS = 2**16


def validate_similarity_threshold(min_similarity: float) -> None:
    if not 0 <= min_similarity <= 1:
        raise ValueError(
            f"the similarity threshold must lie between 0 and 1, got {min_similarity}"
        )


def order_terms_by_rarity(records: DataFrame) -> DataFrame:
    """Sort each record's terms by ascending document frequency, then by code point.

    The columns other than ``terms`` must uniquely identify a record. Adds ``unshared``, the number of
    leading terms that occur in no other record.
    """
    record_key = [name for name in records.columns if name != "terms"]
    # Use the empty string as a placeholder for an empty term set so that the join does not drop its record.
    postings = records.select(*record_key, explode_outer("terms").alias("term")).fillna(
        "", ["term"]
    )
    doc_freqs = postings.groupBy("term").agg(expr("count(*) AS doc_freq"))
    return (
        skewed_lookup_join(postings, doc_freqs, "term", "doc_freq")
        .groupBy(*record_key)
        .agg(
            expr(
                "array_remove(sort_array(collect_list(struct(doc_freq, term))).term, '') AS terms"
            ),
            expr("count_if(doc_freq = 1 AND term != '') AS unshared"),
        )
    )


def order_terms_by_sketch(records: DataFrame) -> DataFrame:
    """Sort each record's terms by approximate document frequency, without shuffling the records.

    Terms are counted in a fixed number of hash buckets, and the log counts (one byte each) are embedded in the
    query plan. Joins are exact under any global order; an approximate one only adds a few candidates.
    """
    bucket_expr = f"hash(term) & {SKETCH_BUCKETS - 1}"
    counts = (
        explode_terms(records)
        .groupBy(expr(f"{bucket_expr} AS bucket"))
        .count()
        .toArrow()
    )
    log_counts = np.zeros(SKETCH_BUCKETS, np.uint8)
    log_counts[counts["bucket"].to_numpy()] = 4 * np.log2(counts["count"].to_numpy())
    log_count_expr = (
        f"substring(X'{log_counts.tobytes().hex()}', ({bucket_expr}) + 1, 1)"
    )
    keyed_terms_expr = (
        f"transform(terms, term -> ({log_count_expr} AS level, term AS term))"
    )
    return records.withColumn("terms", expr(f"sort_array({keyed_terms_expr}).term"))


def with_prefix_terms(ordered: DataFrame, min_similarity: Column | float) -> DataFrame:
    """Add ``prefix`` and ``prefix_len``. Any similar record contains at least one of the prefix terms."""
    with_prefix_len = ordered.withColumn(
        "prefix_len", prefix_length(F.size("terms"), min_similarity)
    )
    return with_prefix_len.withColumn(
        "prefix", expr("slice(terms, 1, int(prefix_len))")
    )


def build_cell_term_postings(
    prefixed: DataFrame, cell_size: float, expand: bool
) -> DataFrame:
    """Emit one row per record and prefix ``term`` in the record's cell, or in its 3x3 neighbourhood if ``expand``."""
    postings = with_grid_cell(prefixed, cell_size).withColumn("term", explode("prefix"))
    return replicate_to_neighbor_cells(postings) if expand else postings


def compute_prefix_stats(
    left: DataFrame, right: DataFrame, min_similarity: float
) -> DataFrame:
    """Count records, terms and prefix terms per side; ``copied`` flags the side with fewer prefix terms."""
    set_sizes = union_sides(left.select("terms"), right.select("terms")).select(
        "side", F.size("terms").alias("n")
    )
    measures = {"record_count": "1L", "term_total": "n", "prefix_total": "prefix_len"}
    totals = set_sizes.withColumn(
        "prefix_len", prefix_length(col("n"), min_similarity)
    ).selectExpr(
        *(
            f"coalesce(sum({value}) FILTER (WHERE side = '{side}'), 0) AS {name}_{side}"
            for side in "AB"
            for name, value in measures.items()
        )
    )
    return totals.selectExpr("""stack(2,
               'A', record_count_A, term_total_A, prefix_total_A, prefix_total_A < prefix_total_B,
               'B', record_count_B, term_total_B, prefix_total_B, prefix_total_B <= prefix_total_A
           ) AS (side, record_count, term_total, prefix_total, copied)""")


@frees_intermediates
def set_similarity_join(
    left: DataFrame, right: DataFrame, min_similarity: float
) -> DataFrame:
    """Return each pair that shares a term and meets ``min_similarity`` exactly once, with its ``similarity``.

    ``line_id`` must be unique on each side. Identical term sets are deduplicated before comparison, so duplicate
    records and chain store branches cost no more than the output pairs they produce.
    """
    validate_similarity_threshold(min_similarity)
    deduped = DeduplicatedRecords(materialize(union_sides(left, right)), ["terms"])
    term_sets = order_terms_by_rarity(deduped.distinct.drop("serial"))
    ordered = materialize(term_sets.withColumn("signature", signature()))
    similar_pairs = prefix_join(
        with_prefix_terms(ordered, min_similarity), min_similarity
    )
    pairs = deduped.unfold_pairs(
        similar_pairs, "left_terms", "right_terms", "similarity"
    )
    return pairs.select(*as_left(left).columns, *as_right(right).columns, "similarity")


def prefix_join(
    prefixed: DataFrame,
    min_similarity: Column | float,
    within: Sequence[str] = (),
    condition: Column | None = None,
) -> DataFrame:
    """Find the similar pairs between the two sides of a materialized table with ``prefix`` and ``signature`` columns.

    Records must match on the ``within`` columns and satisfy ``condition``, which should be cheap. Each posting
    includes its record's full term list, which suits tags and headlines but not whole documents.
    """
    postings = _postings(prefixed)
    if "unshared" in prefixed.columns:
        postings = postings.filter("position >= unshared").drop("unshared")
    left, right = split_sides(postings)
    key = ["term", *within]
    if not isinstance(min_similarity, Column):
        # A similar pair's first shared term lies in the smaller set's index prefix. So two postings outside their
        # index prefixes need not be joined; those are the most frequent terms and generate most of the candidates.
        in_index_prefix = _is_in_index_prefix(min_similarity)
        left = left.withColumn("lane", when(in_index_prefix, 0).otherwise(1))
        right = right.withColumn(
            "lane", explode(sequence(lit(0), in_index_prefix.cast("int")))
        )
        key.append("lane")
    return _join_similar_postings(left, right, key, min_similarity, condition)


def is_left_larger(size: str = "size({}_terms)") -> Column:
    """Return whether the left set is larger, breaking ties by lower ``line_id`` and excluding self-pairs."""
    left_size = size.format("left")
    right_size = size.format("right")
    return expr(
        f"left_line_id != right_line_id AND {left_size} - {right_size} >= int(left_line_id > right_line_id)"
    )


def prefix_self_join(
    prefixed: DataFrame,
    min_similarity: float,
    within: Sequence[str],
    condition: Column,
    condition_cols: Sequence[str],
) -> DataFrame:
    """Run :func:`prefix_join` as a self-join on a materialized table, orienting pairs by :func:`is_left_larger`.

    Only rows flagged ``is_home`` appear on the left, and ``condition`` may only reference ``condition_cols``. Most
    records have no match, so a first pass joins a narrow projection of a few numeric columns, and only records
    with a candidate match enter the exact join with their full term lists.
    """

    def build_join_sides(records: DataFrame) -> list[DataFrame]:
        postings = _postings(records).filter("term IS NOT NULL")
        return [
            postings.filter(predicate).drop("is_home")
            for predicate in ("is_home", _is_in_index_prefix(min_similarity))
        ]

    key = ["term", *within]
    projection = [
        f"hash({', '.join(key)}) AS key",
        "line_id",
        *condition_cols,
        "signature",
        "size(terms) AS size",
        "position",
    ]
    left, right = (side.selectExpr(*projection) for side in build_join_sides(prefixed))
    max_overlap = "least(left_size - left_position, right_size - right_position)"
    candidates = balanced_join(
        as_left(left, ["key"]), as_right(right, ["key"]), ["key"]
    ).filter(
        is_left_larger("{}_size")
        & condition
        & may_be_similar(max_overlap, min_similarity)
    )
    candidate_ids = candidates.selectExpr(
        "explode(array(left_line_id, right_line_id)) AS line_id"
    )
    left, right = build_join_sides(
        materialize(bloom_semi_join(prefixed, candidate_ids, ["line_id"]))
    )
    return _join_similar_postings(
        left, right, key, min_similarity, is_left_larger() & condition
    )


def _postings(prefixed: DataFrame) -> DataFrame:
    return prefixed.selectExpr(
        "*", "posexplode_outer(prefix) AS (position, term)"
    ).drop("prefix", "prefix_len")


def _is_in_index_prefix(min_similarity: float) -> Column:
    """Return whether a posting can be the first term shared with a similar set of equal or larger size."""
    return col("position") < prefix_length(
        F.size("terms"), 2 * min_similarity / (1 + min_similarity)
    )


def _join_similar_postings(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    min_similarity: Column | float,
    condition: Column | None,
) -> DataFrame:
    # Emit each pair only at its first shared term. This deduplicates without a shuffle and allows a
    # positional filter: the overlap cannot exceed the terms remaining in either record from that position.
    positional_filter = meets_similarity_threshold(
        "least(size(left_terms) - left_position, size(right_terms) - right_position)",
        min_similarity,
    )
    return filter_by_similarity(
        balanced_join(as_left(left, key), as_right(right, key), key),
        min_similarity,
        first=positional_filter if condition is None else condition & positional_filter,
        last=expr("get(array_intersect(left_terms, right_terms), 0) = term"),
    )
