"""An exact similarity join of words within an edit distance of one or two.

Each word is split into segments. Two edits affect at most two of them, so the prefix before the first, the suffix
after the second and the middle between them all appear in the other word, the middle shifted by at most one character.
Each choice of edited segments gives a blocking key for an equi-join (compare Li et al., Pass-Join, 2011).

A word is shuffled once per key. Quarters produce only 6 keys, but each covers just half of the characters. A hot key,
shared by many words, is therefore replaced by more selective keys that split its edited quarters into eighths, so
few unrelated words collide. A word has at most 28 keys regardless of its length.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, desc, explode, expr, lit, when

from termgrid import limits
from termgrid.operators.pairs import as_left, as_right
from termgrid.operators.skew import balanced_join, bloom_semi_join
from termgrid.storage.scratch import materialize


def within_edits(
    left: DataFrame,
    right: DataFrame,
    one_edit_min_length: int,
    two_edits_min_length: int,
    condition: Column | None = None,
) -> DataFrame:
    """Return the distinct row pairs whose ``term`` edit distance (``edits``) is within the left term's limit.

    An edit inserts, deletes or replaces a code point. The limit is one edit from ``one_edit_min_length`` and two
    from ``two_edits_min_length``; shorter terms never match. Output columns are prefixed ``left_`` and ``right_``,
    and ``condition`` is an additional cheap predicate on them. The right side generates about seven times as many
    keys, so it should be the smaller input. It is scanned four times, and the left side three times.
    """
    if not 0 < one_edit_min_length < two_edits_min_length:
        raise ValueError(
            "the length for one edit must be positive, and that for two must be greater"
        )

    def max_edits_expr(length: str) -> str:
        return f"(int({length} >= {one_edit_min_length}) + int({length} >= {two_edits_min_length}))"

    def generate_keys(
        words: DataFrame, lengths_expr: str, shifts_expr: str
    ) -> DataFrame:
        alignments = (
            words.withColumn("length", explode(expr(lengths_expr)))
            .withColumn("allowed", expr(max_edits_expr("length")))
            .filter("allowed >= greatest(abs(length(term) - length), 1)")
            .withColumn("shift", explode(expr(shifts_expr)))
            .filter("abs(length(term) - length - shift) <= 1")
        )
        return _with_blocking_keys(alignments)

    # Segment each right term once per left term length it could match, and per shift of the middle.
    left_keys = generate_keys(left, "array(length(term))", "array(0)")
    right_keys = generate_keys(
        right,
        "sequence(length(term) - 2, length(term) + 2)",
        "sequence(1 - allowed, allowed - 1)",
    )
    # Keys present on only one side produce no pairs, so drop their rows before counting or shuffling.
    left_keys = bloom_semi_join(left_keys, right_keys, ["key"])
    right_keys = bloom_semi_join(right_keys, left_keys, ["key"])
    hot_keys = _find_hot_keys(right_keys)
    left_keys = _refine_hot_keys(left_keys, hot_keys).select("key", *left.columns)
    right_keys = _refine_hot_keys(right_keys, hot_keys).select("key", *right.columns)
    edit_distance = expr(
        f"levenshtein(left_term, right_term, {max_edits_expr('length(left_term)')})"
    )
    is_match = edit_distance >= 0
    candidates = balanced_join(
        as_left(left_keys, ["key"]), as_right(right_keys, ["key"]), ["key"]
    ).drop("key")
    return (
        candidates.filter(is_match if condition is None else condition & is_match)
        .distinct()
        .withColumn("edits", edit_distance)
    )


def _with_blocking_keys(alignments: DataFrame) -> DataFrame:
    """Return one row with a blocking ``key`` for each choice of edited quarters."""
    return _explode_edited_segments(
        alignments.withColumn("pieces", lit(4)), "array(0, 1, 2, 3)"
    ).withColumn("key", _blocking_key())


def _find_hot_keys(keys: DataFrame) -> DataFrame:
    """Return the keys shared by many words, up to the broadcast limit. Omitting one only costs extra comparisons."""
    key_counts = (
        _drop_redundant_shifts(keys)
        .groupBy("key")
        .count()
        .filter(col("count") > limits.WORDS_PER_KEY)
    )
    top_keys = key_counts.orderBy(desc("count")).limit(limits.BROADCAST_ROWS)
    return materialize(top_keys.selectExpr("key", "true AS is_crowded"))


def _refine_hot_keys(keys: DataFrame, hot_keys: DataFrame) -> DataFrame:
    """Replace each hot key with the keys for the eighths within its edited quarters."""
    flagged = (
        keys.join(broadcast(hot_keys), "key", "left")
        .withColumn("pieces", expr("if(is_crowded, 8, 4)"))
        .withColumn("in_one_half", expr("first div 2 = second div 2"))
    )
    quarters = "slice(array(first, second), 1, allowed)"
    eighths = "slice(array(2 * first, 2 * first + 1, 2 * second, 2 * second + 1), 1, 2 * allowed)"
    segment_pairs = _explode_edited_segments(
        flagged, f"if(is_crowded, {eighths}, {quarters})"
    )
    # The two eighths of one quarter occur in three pairs of quarters. Only the pair that forms their half is needed.
    segment_pairs = _drop_redundant_shifts(
        segment_pairs.filter("first div 2 < second div 2 OR in_one_half")
    )
    return segment_pairs.withColumn(
        "key", when(col("is_crowded"), _blocking_key()).otherwise(col("key"))
    )


def _explode_edited_segments(alignments: DataFrame, segments_expr: str) -> DataFrame:
    """Return one row per (``first``, ``second``) pair from ``segments_expr``. They are equal if one edit is ``allowed``."""
    return (
        alignments.withColumn("suspects", expr(segments_expr))
        .withColumn("first", explode("suspects"))
        .withColumn("second", explode("suspects"))
        .filter("if(allowed = 1, first = second, first < second)")
    )


def _drop_redundant_shifts(keys: DataFrame) -> DataFrame:
    """Keep one shift for adjacent segments: they have no middle between them, so all shifts give the same key."""
    return keys.filter("second > first + 1 OR shift = (length(term) - length) div 2")


def _blocking_key() -> Column:
    """Hash ``term``, split into ``pieces`` segments, excluding the segments at ``first`` and ``second``."""

    def segment_offset(index: str) -> str:
        return f"int(bigint({index}) * length div pieces)"

    first_end = segment_offset("first + 1")
    second_end = segment_offset("second + 1")
    prefix = f"left(term, {segment_offset('first')})"
    suffix = f"right(term, length - {second_end})"
    middle = f"substring(term, {first_end} + shift + 1, {segment_offset('second')} - {first_end})"
    return expr(f"hash(length, pieces, first, second, {prefix}, {middle}, {suffix})")
