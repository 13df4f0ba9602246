"""Streaming aggregation with retractions, kept entirely in Spark's state store.

A plain streaming aggregation only accumulates, and it emits a key's new value but not the previous one.
Three chained aggregations on the same key, which share a single shuffle, provide both. The first computes the key's
contribution, once per batch that updates the key. The second assigns each contribution a version number. The third
keeps the latest odd and the latest even version, which are the current and previous contributions. The totals then
retract the previous contribution and add the current one.

No row leaves the JVM, per-key state does not grow with the number of batches, and a batch accesses only the state of
its own keys and of the totals they affect.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr


def aggregate_with_retractions(
    events: DataFrame,
    key: Column,
    combine: Sequence[Column],
    contribution: Column,
    group: Sequence[str],
) -> DataFrame:
    """Sum the current contributions of all keys per ``group``, as a stream for the update output mode.

    ``combine`` lists named aggregates over all events of a ``key``. From these, ``contribution`` builds the key's
    array of structs, whose fields are the ``group`` columns and the measures to sum. A group whose contributions
    have all been retracted is emitted with zeros.

    Events are partially aggregated before the shuffle, so hot keys need no special handling.
    """
    key_state = events.groupBy(key.alias("key")).agg(
        *combine, expr("count(*) AS facts_seen")
    )
    changelog = _build_changelog(
        key_state.select("key", "facts_seen", contribution.alias("rows"))
    )
    measures = [
        name for name in changelog.schema["row"].dataType.names if name not in group
    ]
    row = col("row")
    totals = (F.sum(col("sign") * row[name]).alias(name) for name in measures)
    return changelog.groupBy(*(row[name].alias(name) for name in group)).agg(*totals)


def _build_changelog(contributions: DataFrame) -> DataFrame:
    """For each key whose ``rows`` changed in a batch, emit every old ``row`` with ``sign`` -1 and new one with 1."""
    versioned = contributions.groupBy("key").agg(
        expr("max_by(rows, facts_seen) AS rows"), expr("count(*) AS version")
    )
    last_two_versions = versioned.groupBy("key").agg(
        expr("max_by(rows, if(version % 2 = 1, version, NULL)) AS odd"),
        expr("max_by(rows, if(version % 2 = 0, version, NULL)) AS even"),
        expr("if(max(version) % 2 = 1, 1, -1) AS odd_sign"),
    )
    signed_rows = last_two_versions.filter("NOT odd <=> even").selectExpr(
        "stack(2, odd_sign, odd, -odd_sign, even) AS (sign, rows)"
    )
    return signed_rows.selectExpr("sign", "explode(rows) AS row")
