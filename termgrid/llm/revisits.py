"""Resolve "not modified" WARC revisit records to the content of their original responses.

A not-modified revisit records that a server answered a conditional request with a 304 and no body. Its
content is that of the latest earlier full response for the same URL. The as-of join is implemented as a
running maximum over balanced range partitions of (URL, time), so a heavily captured URL is spread across
many tasks. The join carries only keys and validators; payloads are joined in afterwards. Only built-in
DataFrame functions are used.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_join,
    btrim,
    coalesce,
    col,
    concat,
    expr,
    get,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    struct,
    substr,
    transform,
    upper,
    url_decode,
    when,
)

from termgrid.llm.frames import let, serial
from termgrid.operators.ordering import with_running_totals
from termgrid.operators.skew import find_hot_keys, salted_join
from termgrid.storage.scratch import (
    frees_intermediates,
    materialize,
    materialize_observed,
)

# Header fields that a 304 response carries to update the stored response (RFC 9110, section 15.4.5).
UPDATED_HEADERS = (
    "cache-control",
    "content-location",
    "date",
    "etag",
    "expires",
    "last-modified",
    "vary",
)

# Tracking query parameters, which do not affect the content.
TRACKING_PARAMETER_PATTERN = r"(?i)^(utm_[a-z]+|fbclid|gclid|msclkid)(=|$)"

# Captures the scheme, host with port, path and query of an absolute URL.
URL_PARTS_PATTERN = (
    r"^([A-Za-z][A-Za-z0-9+.-]*://)(?:[^/?#]*@)?([^/?#]*)([^?#]*)\??([^#]*)"
)

# Percent-encoded letters, digits and "-._~", which are equivalent to their decoded form (RFC 3986, section 2.3).
UNRESERVED_ESCAPE_PATTERN = r"^%(2[DE]|3[0-9]|[46][1-9A-F]|[57][0-9A]|5F|7E)$"

# Cache validators, in descending order of precedence.
VALIDATORS = ("etag", "last_modified", "payload_digest")


def canonical_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if the URL is not absolute.

    The scheme and host are lowercased. Angle brackets, user info, the default port, dot segments, the
    fragment and tracking parameters are removed, and the remaining parameters are sorted. Percent-encoded
    unreserved characters are decoded, and all other escapes are uppercased.
    """
    url = btrim(
        when(url.contains("%"), _normalize_percent_encoding(url)).otherwise(url),
        lit(" \t<>"),
    )
    scheme, host, path, query = (
        regexp_extract(url, URL_PARTS_PATTERN, group) for group in range(1, 5)
    )
    origin = regexp_replace(
        lower(concat(scheme, host)), r"^(http://.*):80$|^(https://.*):443$", "$1$2"
    )
    path = (
        when(path == "", "/")
        .when(path.contains("/."), _remove_dot_segments(path))
        .otherwise(path)
    )
    parameters = F.filter(
        split(query, "&"),
        lambda param: (param != "") & ~param.rlike(TRACKING_PARAMETER_PATTERN),
    )
    query = regexp_replace(array_join(sort_array(parameters), "&"), "^(?=.)", "?")
    return when(host != "", concat(origin, path, query))


@frees_intermediates
def resolve_revisits(
    records: DataFrame, updated_headers: Sequence[str] = UPDATED_HEADERS
) -> DataFrame:
    """Match each not-modified revisit in ``records`` to its original response, returning one row per revisit.

    ``records`` must have the schema produced by :func:`.warc.parse_warc`. The original is the latest
    non-truncated 200 response that has the same canonical URL and is strictly earlier; ties are broken by
    the greatest record id. The result has ``record_id``, ``url``, ``warc_date``, ``original_id``,
    ``original_date``, ``validator`` (the highest-precedence validator present in both records) and one of
    the following values of ``outcome``:

    ``confirmed``
        The validator matches. ETags use weak comparison.
    ``unverified``
        The records have no validator in common.
    ``contradicted``
        The validator differs, so the version that the server referred to is missing from the archive.
    ``no_original``
        No matching response exists, or the revisit has no valid URL or date.

    Confirmed and unverified rows get the original's ``payload`` and ``http_headers``, with the revisit's
    ``updated_headers`` overriding headers of the same name. Both columns are null for the other outcomes.
    Duplicate revisits are preserved, extra columns are ignored, and input without revisits yields an
    empty result.
    """
    captures = materialize(_select_captures(records))
    keys = captures.select(
        "url", "warc_date", "is_response", "record_id", "serial", *VALIDATORS
    )
    original = when(
        col("is_response"), struct("warc_date", "record_id", *VALIDATORS, "serial")
    )
    # Revisits sort first on equal timestamps, so they only match strictly earlier responses.
    with_original = with_running_totals(
        keys.dropna(subset=["url", "warc_date"]),
        ["url"],
        ["warc_date", "is_response", "serial"],
        maxima={"original": original},
    )
    validated = materialize(
        _validate_revisits(
            with_original.filter("NOT is_response AND original IS NOT NULL")
        )
    )
    revisits = captures.filter("NOT is_response").select(
        "serial", "record_id", "url", "warc_date", "http_headers"
    )
    # Unresolved revisits use their own serial as the join key to avoid skew on null keys.
    revisits = revisits.join(validated, "serial", "left").withColumn(
        "source", coalesce("source", "serial")
    )

    key_counts, metrics = materialize_observed(
        validated.dropna(subset="source").groupBy("source").count(), most=F.max("count")
    )
    responses = captures.filter("is_response").selectExpr(
        "serial AS source", "http_headers AS stored", "payload"
    )
    resolved = salted_join(
        revisits,
        responses,
        ["source"],
        find_hot_keys(key_counts, ["source"], "count", metrics["most"]),
        "left",
    )
    return resolved.select(
        "record_id",
        "url",
        "warc_date",
        coalesce("outcome", lit("no_original")).alias("outcome"),
        "validator",
        "original_id",
        "original_date",
        _merge_headers(col("stored"), col("http_headers"), updated_headers).alias(
            "http_headers"
        ),
        "payload",
    )


def _normalize_percent_encoding(url: Column) -> Column:
    def normalize_escape(part: Column) -> Column:
        escape = upper(part.substr(1, 3))
        normalized = when(
            escape.rlike(UNRESERVED_ESCAPE_PATTERN), url_decode(escape)
        ).otherwise(escape)
        return when(
            part.rlike(r"^%\p{XDigit}{2}"), concat(normalized, substr(part, lit(4)))
        ).otherwise(part)

    return array_join(transform(split(url, "(?=%)"), normalize_escape), "")


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = regexp_replace(acc, "/[^/]*$", "")
        return (
            when(segment == "..", parent)
            .when(segment == ".", acc)
            .otherwise(concat(acc, lit("/"), segment))
        )

    segments = split(substr(regexp_replace(path, r"(/\.\.?)$", "$1/"), lit(2)), "/")
    return aggregate(segments, lit(""), apply_segment)


def _get_header(name: str) -> Column:
    return get(
        F.filter("http_headers", lambda header: lower(header["name"]) == name), 0
    )["value"]


def _select_captures(records: DataFrame) -> DataFrame:
    """Select full responses and not-modified revisits, with their canonical URLs and validators."""
    is_response = expr(
        "warc_type = 'response' AND http_status = 200 AND truncated IS NULL"
    )
    is_not_modified = expr(
        "coalesce(contains(profile, '/server-not-modified'), http_status = 304)"
    )
    is_revisit = (col("warc_type") == "revisit") & is_not_modified
    return records.filter(is_response | is_revisit).select(
        serial(),
        "record_id",
        canonical_url(col("target_uri")).alias("url"),
        "warc_date",
        expr("warc_type = 'response' AS is_response"),
        regexp_replace(_get_header("etag"), "^W/", "").alias("etag"),
        _get_header("last-modified").alias("last_modified"),
        "payload_digest",
        coalesce("http_headers", array()).alias("http_headers"),
        "payload",
    )


def _validate_revisits(revisits: DataFrame) -> DataFrame:
    """Validate each revisit against its ``original``. ``source`` is the original's serial if its content is reusable."""
    checks = {name: col(name) == col(f"original.{name}") for name in VALIDATORS}
    is_match = coalesce(*checks.values())
    return revisits.select(
        "serial",
        when(is_match, "confirmed")
        .when(~is_match, "contradicted")
        .otherwise("unverified")
        .alias("outcome"),
        coalesce(
            *(when(check.isNotNull(), name) for name, check in checks.items())
        ).alias("validator"),
        col("original.record_id").alias("original_id"),
        col("original.warc_date").alias("original_date"),
        when(coalesce(is_match, lit(True)), col("original.serial")).alias("source"),
    )


def _merge_headers(
    stored_headers: Column, revisit_headers: Column, updated_headers: Sequence[str]
) -> Column:
    updates = F.filter(
        revisit_headers,
        lambda header: lower(header["name"]).isin(
            [name.lower() for name in updated_headers]
        ),
    )
    unchanged = let(
        transform(updates, lambda header: lower(header["name"])),
        lambda updated_names: F.filter(
            stored_headers,
            lambda header: ~array_contains(updated_names, lower(header["name"])),
        ),
    )
    return concat(unchanged, updates)
