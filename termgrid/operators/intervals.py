"""Overlap counts for closed intervals, computed with a sweep line instead of a self-join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from termgrid.operators.ordering import with_running_totals


def with_overlap_count(
    intervals: DataFrame, group_cols: Sequence[str], start_col: str, end_col: str
) -> DataFrame:
    """Add ``overlaps``, the number of other intervals in the group that overlap each one. Rows must be distinct.

    This is the number of intervals that start by its end, minus those that end before its start, minus itself.
    Both counts are running totals, so a large group is distributed across many tasks.
    """
    other_cols = [
        name
        for name in intervals.columns
        if name not in (*group_cols, start_col, end_col)
    ]
    events = intervals.selectExpr(
        "*", f"stack(2, {start_col}, false, {end_col}, true) AS (instant, is_end)"
    )
    increments = {"begun": expr("int(NOT is_end)"), "ended": expr("int(is_end)")}
    running_totals = with_running_totals(
        events, group_cols, ["instant", "is_end", *other_cols], increments
    )
    return running_totals.groupBy(*intervals.columns).agg(
        expr("sum(if(is_end, begun, -ended)) - 1 AS overlaps")
    )
