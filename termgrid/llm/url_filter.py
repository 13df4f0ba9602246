"""Filter the pages of a corpus by URL alone.

A short list of allow/block rules covers manually reviewed sites. All other URLs are classified by a weighted
vocabulary (:mod:`.url_vocabulary`). Both are shipped with the job, so filtering is a single pass with no join
or shuffle and is unaffected by host skew. Only the URLs are sent to Python workers.
"""

from collections.abc import Iterator, Sequence
from typing import Literal, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    regexp_extract,
    regexp_replace,
    struct,
    url_decode,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from termgrid.llm.frames import ascii_lower, to_valid_utf8, unpack_row, pack_row
from termgrid.llm.url_vocabulary import UrlVocabulary

# The host follows the first "://", and the path follows the host up to any query or fragment.
HOST_AND_PATH_PATTERN = r"://([^/?#]*+)([^?#]*+)"

TERM_MATCHES_TYPE = pa.struct(
    {
        "strict_hits": pa.int64(),
        "soft_hits": pa.int64(),
        "soft_weight": pa.int64(),
        "terms": pa.list_(pa.string()),
        "is_rejected": pa.bool_(),
    }
)


class Rule(NamedTuple):
    """Allows or blocks URLs on a lowercase ``host`` and its subdomains whose path starts with ``path``."""

    host: str
    path: str
    verdict: Literal["allow", "block"]


def classify_urls(
    pages: DataFrame, rules: Sequence[Rule], vocabulary: UrlVocabulary
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``strict_hits``, ``soft_hits``, ``soft_weight`` and ``terms``.

    ``rule`` is the longest rule that matches ``url``, or null. Ties go to the longer host, then to a block
    rule. If no rule matches, the vocabulary determines the verdict. Its terms are matched against the whole
    percent-decoded URL, regardless of length.

    A URL that is null or has no ``://`` has an empty host and path and matches no rule; a null URL is allowed.
    Every row is classified, including duplicates. Existing columns are preserved unless they share a name with
    an added column, and empty input gives empty output.
    """
    added_columns = (
        "host",
        "path",
        "rule",
        "verdict",
        "strict_hits",
        "soft_hits",
        "soft_weight",
        "terms",
    )
    return unpack_row(_with_verdicts(pages, rules, vocabulary), *added_columns)


def filter_allowed_urls(
    pages: DataFrame, rules: Sequence[Rule], vocabulary: UrlVocabulary
) -> DataFrame:
    """Return the rows that :func:`classify_urls` allows, with only their original columns."""
    return (
        _with_verdicts(pages, rules, vocabulary)
        .where("verdict = 'allow'")
        .select("row.*")
    )


def _with_verdicts(
    pages: DataFrame, rules: Sequence[Rule], vocabulary: UrlVocabulary
) -> DataFrame:
    @arrow_udf(from_arrow_type(TERM_MATCHES_TYPE))
    def match_terms(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        search = vocabulary.searcher()
        for urls in batches:
            yield pa.array([search(url) for url in urls.to_pylist()], TERM_MATCHES_TYPE)

    url = to_valid_utf8("url")
    host, path = (regexp_extract(url, HOST_AND_PATH_PATTERN, group) for group in (1, 2))
    parsed_df = pages.select(
        pack_row(),
        ascii_lower(host).alias("host"),
        path.alias("path"),
        match_terms(_percent_decode(url)).alias("found"),
    )
    return parsed_df.withColumn(
        "best", _longest_matching_rule(rules, col("host"), col("path"))
    ).selectExpr(
        "row",
        "host",
        "path",
        "best.rule",
        "coalesce(best.verdict, if(found.is_rejected, 'block', 'allow')) AS verdict",
        "found.*",
    )


def _percent_decode(url: Column) -> Column:
    """Percent-decode a URL, treating a stray ``%`` as a literal so that valid escapes are still decoded."""
    return url_decode(regexp_replace(url, r"%(?!\p{XDigit}{2})", "%25"))


def _longest_matching_rule(rules: Sequence[Rule], host: Column, path: Column) -> Column:
    """Return a struct of ``rule`` and ``verdict`` for the longest matching rule, or null if none matches."""
    cases = []
    for rule in sorted(
        rules,
        key=lambda r: (len(r.host + r.path), len(r.host), r.verdict),
        reverse=True,
    ):
        if not rule.host or rule.verdict not in ("allow", "block"):
            raise ValueError(
                f"a rule needs a host and the verdict 'allow' or 'block', got {rule}"
            )
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        outcome = struct(
            lit(rule.host + rule.path).alias("rule"), lit(rule.verdict).alias("verdict")
        )
        cases.append(when(is_match, outcome))
    return coalesce(*cases, lit(None).cast("struct<rule string, verdict string>"))
