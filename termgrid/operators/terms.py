"""Operators for counting, ranking and filtering the terms in records.

A record is a row with a deduplicated ``terms`` array, so every count is a count of records. A
vocabulary is a table with one row per ``term``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, explode_outer, expr

from termgrid import limits
from termgrid.operators.ordering import top_k, with_position
from termgrid.operators.skew import broadcast_if_small


def explode_terms(records: DataFrame, *keep_cols: Column | str) -> DataFrame:
    """Explode ``terms`` into one row per record and ``term``, retaining ``keep_cols``."""
    # A plain explode makes Spark add a filter on the array, which would tokenize each text twice.
    return records.select(*keep_cols, explode_outer("terms").alias("term")).filter(
        "term IS NOT NULL"
    )


def anti_join_terms(
    df: DataFrame, vocabulary: DataFrame, max_terms: int | None = None
) -> DataFrame:
    """Return the rows whose ``term`` is not in ``vocabulary``, which has at most ``max_terms`` terms."""
    return df.join(
        broadcast_if_small(vocabulary.select("term"), max_terms), "term", "left_anti"
    )


def semi_join_terms(
    df: DataFrame, vocabulary: DataFrame, max_terms: int | None = None
) -> DataFrame:
    """Return the rows whose ``term`` is in ``vocabulary``, which has at most ``max_terms`` terms."""
    # Terms are unique, so an inner join is equivalent. Spark would push a semi join below an aggregation,
    # and could then not reuse that aggregation in the branch that selects the vocabulary.
    return df.join(broadcast_if_small(vocabulary.select("term"), max_terms), "term")


def compute_doc_frequency(
    records: DataFrame, exclude: DataFrame | None = None
) -> DataFrame:
    """Count the records containing each term as ``doc_freq``, omitting the terms in ``exclude``."""
    frequencies = (
        explode_terms(records).groupBy("term").agg(expr("count(*) AS doc_freq"))
    )
    return frequencies if exclude is None else anti_join_terms(frequencies, exclude)


def compute_joint_doc_frequency(left: DataFrame, right: DataFrame) -> DataFrame:
    """Apply :func:`compute_doc_frequency` to the union of two tables."""
    return compute_doc_frequency(left.select("terms").union(right.select("terms")))


def count_terms_by_group(records: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count the records containing each term per group, as ``term_count``."""
    return (
        explode_terms(records, *group_cols)
        .groupBy(*group_cols, "term")
        .agg(expr("count(*) AS term_count"))
    )


def with_total_term(records: DataFrame) -> DataFrame:
    """Append an empty-string sentinel term to every record, so that counting terms also counts the records."""
    return records.withColumn(
        "terms", expr("array_append(coalesce(terms, array()), '')")
    )


def leading_terms(frequencies: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` most frequent terms with their ``rank``, breaking ties by code point."""
    return top_k(frequencies, [desc("doc_freq"), "term"], k)


def select_stopwords(frequencies: DataFrame, n_stop: int) -> DataFrame:
    """Select the ``n_stop`` most frequent terms of a corpus as its stopwords."""
    return leading_terms(frequencies, n_stop)


def select_topics(frequencies: DataFrame, n_stop: int, n_topics: int) -> DataFrame:
    """Select the ``n_topics`` most frequent terms after the stopwords as topic terms.

    Removing stopwords does not affect other terms' counts, so both lists use the same frequencies.
    """
    return leading_terms(frequencies, n_stop + n_topics).filter(col("rank") > n_stop)


def rank_terms_by_rarity(frequencies: DataFrame) -> DataFrame:
    """Add ``term_rank``, starting at 0 for the rarest term and breaking ties by code point."""
    return with_position(frequencies, ["doc_freq", "term"], "term_rank", start=0)


def remove_terms(
    records: DataFrame, vocabulary: DataFrame, key: str = "line_id"
) -> DataFrame:
    """Remove the terms of a ranked vocabulary from every record. Records left empty are retained."""
    literals = _to_sql_literals(vocabulary)
    if literals is None:
        return _replace_terms(
            records,
            anti_join_terms(explode_terms(records, key), vocabulary),
            key,
            "term",
        )
    return records.withColumn(
        "terms", expr(f"filter(terms, term -> term NOT IN ({literals}))")
    )


def keep_terms(
    records: DataFrame, vocabulary: DataFrame, key: str = "line_id"
) -> DataFrame:
    """Filter every record to the terms of a ranked vocabulary, in rank order. Records left empty are retained."""
    literals = _to_sql_literals(vocabulary)
    if literals is None:
        return _replace_terms(
            records, explode_terms(records, key).join(vocabulary, "term"), key, "rank"
        )
    filtered = f"filter(terms, term -> term IN ({literals}))"
    ranked = f"transform({filtered}, term -> struct(array_position(array({literals}), term) AS rank, term AS term))"
    return records.withColumn("terms", expr(f"sort_array({ranked}).term"))


def _to_sql_literals(vocabulary: DataFrame) -> str | None:
    """Format a vocabulary as SQL literals in rank order, or return None if it is too large to inline.

    Spark evaluates an IN list of literals with a hash set, so records are filtered without a shuffle.
    """
    rows = vocabulary.select("rank", "term").limit(limits.INLINE_TERMS + 1).collect()
    if len(rows) > limits.INLINE_TERMS:
        return None
    # Hexadecimal literals need no escaping. The empty string, never a term, keeps the list non-empty.
    return ", ".join(
        [*(f"string(X'{term.encode().hex()}')" for _, term in sorted(rows)), "''"]
    )


def _replace_terms(
    records: DataFrame, postings: DataFrame, key: str, order_col: str
) -> DataFrame:
    """Replace each record's terms with those in ``postings``, joining on the record's unique ``key``."""
    term_lists = postings.groupBy(key).agg(
        expr(
            f"sort_array(collect_list(struct({order_col} AS place, term))).term AS _kept"
        )
    )
    updated = records.join(term_lists, key, "left").withColumn(
        "terms", expr("coalesce(_kept, array())")
    )
    return updated.select(*records.columns)
