"""Spelling correction: map typos and terms with attached punctuation to their frequent canonical forms."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, expr

from termgrid import limits
from termgrid.operators.edit_distance import within_edits
from termgrid.operators.skew import skewed_lookup_join, bloom_semi_join, salted_lookup
from termgrid.operators.terms import compute_doc_frequency, explode_terms
from termgrid.session import get_shuffle_partitions
from termgrid.sources.headlines import all_headlines
from termgrid.storage.scratch import (
    frees_intermediates,
    new_scratch_path,
    materialize,
    materialize_bucketed,
    materialize_observed,
)
from termgrid.storage.sinks import write_table


@frees_intermediates
def vocabulary_spelling_cleanup(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    times_commoner: int = 10,
) -> DataFrame:
    """Correct rare spellings to much more frequent terms, write the mapping, and recompute document frequencies.

    The maximum edit distance is 1 for terms of 4 to 7 characters and 2 for longer terms. A term's ``correction``
    is a term within that distance that is at least ``times_commoner`` times as frequent, chosen by fewest ``edits``,
    then highest frequency, then sort order. Resolving corrections transitively gives ``clean_term``, and
    ``clean_doc_freq`` counts the headlines that contain any of its spellings. The mapping from ``term`` to
    ``clean_term`` is written to ``output``.
    """
    if times_commoner <= 1:
        raise ValueError(
            f"a correction must be commoner than its term, got times_commoner={times_commoner}"
        )
    headlines = all_headlines(spark, data_dir)
    # Counts and corrections are both partitioned by term. Bucketing preserves that, so the join needs no shuffle.
    terms = materialize_bucketed(
        compute_doc_frequency(headlines), "term", get_shuffle_partitions(spark)
    )
    vocabulary = materialize(
        terms.join(_find_corrections(terms, times_commoner), "term", "left")
    )
    vocabulary = vocabulary.withColumn("clean_term", coalesce("correction", "term"))
    is_frequent = col("doc_freq") >= times_commoner
    corrections = _resolve_correction_chains(
        vocabulary.filter("correction IS NOT NULL"), is_frequent
    )
    mapping = vocabulary.filter("correction IS NULL").unionByName(corrections)
    mapping = write_table(mapping, output or new_scratch_path(spark, "spellings"))

    # A rare term is never a correction target, so its count is unchanged unless it is corrected itself.
    is_isolated = col("correction").isNull() & ~is_frequent
    isolated = mapping.filter(is_isolated).withColumn("clean_doc_freq", col("doc_freq"))
    related = mapping.filter(~is_isolated)
    # Headlines containing the clean term are already counted. Add only the few that contain just its misspellings.
    misspellings = _find_misspellings(
        explode_terms(headlines, "line_id", "terms"), corrections, related
    )
    uncounted = (
        misspellings.filter("NOT array_contains(terms, clean_term)")
        .select("line_id", "clean_term")
        .distinct()
    )
    totals = (
        related.selectExpr(
            "clean_term",
            "if(correction IS NULL, doc_freq, 0) AS headlines",
            "1 AS spellings",
        )
        .union(uncounted.selectExpr("clean_term", "1", "0"))
        .groupBy("clean_term")
        .agg(
            expr("sum(headlines) AS clean_doc_freq"),
            expr("sum(spellings) AS spellings"),
        )
    )
    result = (
        salted_lookup(related, totals, ["clean_term"], "spellings")
        .drop("spellings")
        .unionByName(isolated)
    )
    return result.select(
        "term", "doc_freq", "correction", "edits", "clean_term", "clean_doc_freq"
    )


def _find_corrections(terms: DataFrame, times_commoner: int) -> DataFrame:
    """Return ``term``, ``correction`` and ``edits`` for each term that has a correction."""
    # A term can expand to dozens of join keys, so even a small vocabulary benefits from many tasks. Alphabetically
    # adjacent terms share keys, so range partitioning improves map-side aggregation and shuffle compression.
    sorted_terms = terms.repartitionByRange(
        get_shuffle_partitions(terms.sparkSession), "term"
    ).sortWithinPartitions("term")
    meets_freq_ratio = col("right_doc_freq") >= times_commoner * col("left_doc_freq")
    # The search scans both sides several times. Only the small frequent-term side is cheap enough to re-sort each time.
    candidates = within_edits(
        materialize(sorted_terms),
        sorted_terms.filter(col("doc_freq") >= times_commoner),
        4,
        8,
        meets_freq_ratio,
    )
    best = candidates.groupBy("left_term").agg(
        expr("min(struct(edits, -right_doc_freq, right_term)) AS best")
    )
    return best.selectExpr(
        "left_term AS term",
        "best.right_term AS correction",
        "bigint(best.edits) AS edits",
    )


def _resolve_correction_chains(chains: DataFrame, is_frequent: Column) -> DataFrame:
    """Resolve ``clean_term`` to the end of its correction chain by pointer jumping.

    Frequency grows geometrically along a chain, so chains are short, and each iteration halves their length.
    Only the few terms matching ``is_frequent`` can be intermediate nodes. The rest are resolved in a single
    pass once those have converged.
    """
    links = chains.filter(is_frequent)
    has_changed = True
    while has_changed:
        links, has_changed = _advance_correction_chains(links, links)
    return _advance_correction_chains(chains, links)[0]


def _advance_correction_chains(
    chains: DataFrame, links: DataFrame
) -> tuple[DataFrame, bool]:
    """Replace each ``clean_term`` with its target in ``links``. Return the result and whether any row changed."""
    next_hops = links.selectExpr("term AS clean_term", "clean_term AS onward")
    next_hops = (
        chains.groupBy("clean_term").count().join(next_hops, "clean_term", "left")
    )
    joined = salted_lookup(chains, next_hops, ["clean_term"], "count")
    joined, metrics = materialize_observed(joined, moves=count("onward"))
    return (
        joined.withColumn("clean_term", coalesce("onward", "clean_term")).select(
            *chains.columns
        ),
        metrics["moves"] > 0,
    )


def _find_misspellings(
    words: DataFrame, corrections: DataFrame, corrected_or_frequent: DataFrame
) -> DataFrame:
    """Return the rows of ``words`` whose ``term`` has a correction, with its ``clean_term`` added.

    If ``corrections`` is too large to broadcast, every term outside the broadcast is shuffled with its full headline,
    so a Bloom filter first drops most correctly spelled terms. Frequent terms can pass as false positives, so they
    are also candidates for the broadcast.
    """
    lookup = corrections
    if corrections.count() > limits.BROADCAST_ROWS:
        words = bloom_semi_join(words, corrections, ["term"])
        lookup = corrected_or_frequent
    matched = skewed_lookup_join(
        words, lookup.select("term", "doc_freq", "clean_term"), "term", "doc_freq"
    )
    return matched.filter("term != clean_term")
