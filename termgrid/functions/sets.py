"""Set similarity expressions and cheap bounds for pruning candidate pairs.

In a DataFrame of pairs, the two sets are the deduplicated arrays ``left_terms`` and ``right_terms``.
"""

from pyspark.sql import Column
from pyspark.sql.functions import arrays_overlap, ceil, expr, greatest, lit

_INTERSECTION_SIZE_SQL = "size(array_intersect(left_terms, right_terms))"
_SIZE_SUM_SQL = "size(left_terms) + size(right_terms)"

# Each signature bit set on only one side implies a term missing from the other side. This prunes
# nearly all dissimilar pairs in a few machine instructions (Sandes et al., Bitmap Filter, 2020).
_MAX_INTERSECTION_SIZE_SQL = """least(
    size(left_terms) - bit_count(left_signature & ~right_signature),
    size(right_terms) - bit_count(right_signature & ~left_signature))"""


def intersection_size() -> Column:
    """Return the number of terms shared by the two records of a pair."""
    return expr(_INTERSECTION_SIZE_SQL)


def jaccard() -> Column:
    """Return the Jaccard similarity of a pair, defined as 1 for two empty sets."""
    return expr(
        f"greatest({_INTERSECTION_SIZE_SQL}, int({_SIZE_SUM_SQL} = 0)) / greatest({_SIZE_SUM_SQL} - {_INTERSECTION_SIZE_SQL}, 1)"
    )


def signature() -> Column:
    """Return a 64-bit bitmap signature of ``terms``, in which each term hashes to one bit."""
    return expr(
        "aggregate(terms, 0L, (bits, term) -> bits | shiftleft(1L, hash(term) & 63))"
    )


def meets_similarity_threshold(
    overlap_sql: str, min_similarity: Column | float
) -> Column:
    """Check whether a pair reaches ``min_similarity``, given a SQL expression for its intersection size."""
    return (
        expr(f"{overlap_sql} / greatest({_SIZE_SUM_SQL} - {overlap_sql}, 1)")
        >= min_similarity
    )


def is_similar(min_similarity: Column | float) -> Column:
    """Check whether a pair shares a term and reaches ``min_similarity``. Signatures are compared before terms."""
    condition = expr("left_signature & right_signature != 0")
    is_column = isinstance(min_similarity, Column)
    if is_column or min_similarity > 0:
        condition &= meets_similarity_threshold(
            _MAX_INTERSECTION_SIZE_SQL, min_similarity
        ) & meets_similarity_threshold(_INTERSECTION_SIZE_SQL, min_similarity)
    if is_column or min_similarity <= 0:
        condition &= arrays_overlap("left_terms", "right_terms")
    return condition


def may_be_similar(max_overlap_sql: str, min_similarity: float) -> Column:
    """Prefilter pairs for ``min_similarity`` using only each side's ``size`` and ``signature``, with no false negatives.

    ``max_overlap_sql`` is a SQL expression giving an additional upper bound on the intersection size.
    """
    bound_sql = f"""least({max_overlap_sql},
        left_size - bit_count(left_signature & ~right_signature),
        right_size - bit_count(right_signature & ~left_signature))"""
    return (
        expr(f"{bound_sql} / greatest(left_size + right_size - {bound_sql}, 1)")
        >= min_similarity
    )


def prefix_length(
    size: Column, min_similarity: Column | float, min_overlap: int = 1
) -> Column:
    """Return the prefix-filter length: any similar set must contain one of this many leading terms of an ordered set.

    The small tolerance stops ``25 * 0.28 = 7.000000000000001`` from shortening the prefix, which
    would drop a true match. A prefix that is too long only adds candidates.
    """
    required_overlap = greatest(
        ceil(size * min_similarity * (1 - 1e-12)), lit(min_overlap)
    )
    return greatest(size - required_overlap + 1, lit(0))
