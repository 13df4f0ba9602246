"""Text tokenization and term set expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_except,
    array_join,
    expr,
    lit,
    lower,
    regexp_extract_all,
    regexp_like,
    sort_array,
    split,
    when,
)

# Body of a regex character class: Unicode whitespace and the four ASCII separator control characters.
WHITE_SPACE = r"\p{IsWhite_Space}\x1c-\x1f"
# Matches text limited to two code point ranges whose only whitespace character is the ASCII space.
_SIMPLE_WHITESPACE_PATTERN = r"\A[\x20-\x7e\xa1-\x{167f}]*+\z"


def term_set(text: Column | str, lowercase: bool = False) -> Column:
    """Return the distinct whitespace-separated words of a text. Punctuation is kept; null input returns null."""
    normalised = lower(text) if lowercase else text
    # Fast path: splitting on spaces is three times as fast as regex extraction and covers most lines.
    words = when(
        regexp_like(text, lit(_SIMPLE_WHITESPACE_PATTERN)), split(normalised, " ")
    ).otherwise(regexp_extract_all(normalised, lit(f"[^{WHITE_SPACE}]+"), 0))
    return array_except(words, expr("array('')"))


def join_sorted_terms(terms: Column | str) -> Column:
    """Sort terms by code point and join them with single spaces."""
    return array_join(sort_array(terms), " ")
