"""Ranks, row numbers and running totals that avoid collecting a whole table or a large group in one partition."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, row_number, spark_partition_id

from termgrid.operators.skew import salted_lookup
from termgrid.storage.scratch import materialize, materialize_observed

SortOrder = Sequence[Column | str]


def rank_in_group(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Add a 1-based ``rank`` within each group. One task sorts each group, so group sizes must be bounded."""
    return df.withColumn(
        "rank", row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    )


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder, k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group with their ``rank``, dropping ties beyond the cutoff.

    Groups may be of any size: Spark keeps ``k`` rows per group in each partition before the shuffle. That
    optimization only applies up to a threshold, so for a larger ``k`` each partition is pre-filtered explicitly.
    """
    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        local_ranks = rank_in_group(
            df.withColumn("_task", spark_partition_id()),
            [*group_cols, "_task"],
            order_by,
        )
        df = local_ranks.filter(col("rank") <= k).drop("_task", "rank")
    ranked = rank_in_group(df, group_cols, order_by).filter(col("rank") <= k)
    return ranked.withColumn("rank", col("rank").cast("bigint"))


def top_k(df: DataFrame, order_by: SortOrder, k: int) -> DataFrame:
    """Return the first ``k`` rows in the given order with their ``rank``."""
    top_rows = df.orderBy(*order_by).limit(k)
    return top_rows.withColumn(
        "rank", row_number().over(Window.orderBy(*order_by)).cast("bigint")
    )


def with_position(
    df: DataFrame, order_by: SortOrder, output_col: str, start: int = 1
) -> DataFrame:
    """Add a consecutive global row number in the given order."""
    return with_sorted_row_number(df.orderBy(*order_by), output_col, start)


def with_sorted_row_number(df: DataFrame, output_col: str, start: int = 1) -> DataFrame:
    """Materialize an already sorted DataFrame and add a consecutive global row number.

    Rows are numbered within each partition, then offset by the row count of the preceding partitions.
    """
    # The lower 33 bits of monotonically_increasing_id() hold the row index within the partition.
    numbered = df.selectExpr(
        "*",
        "spark_partition_id() AS _range",
        f"monotonically_increasing_id() & {2**33 - 1} AS _offset",
    )
    numbered, metrics = materialize_observed(numbered, last=F.max("_range"))
    partition_sizes = (
        dict(numbered.groupBy("_range").count().collect()) if metrics["last"] else {}
    )
    partition_starts = accumulate(
        (partition_sizes.get(i, 0) for i in range(metrics["last"] or 0)), initial=start
    )
    start_expr = (
        f"array({', '.join(f'{position}L' for position in partition_starts)})[_range]"
    )
    return numbered.selectExpr(*df.columns, f"{start_expr} + _offset AS {output_col}")


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running sums (0 if empty) and maxima (null if empty) over the preceding rows of each group.

    The data is range-partitioned by (group, order), so a large group spans many partitions. Only the
    first group of a partition can have started in an earlier one, so the carry-over table has at most
    one row per partition. Group columns must not be null.
    """
    aggs = {name: (F.sum, value) for name, value in (sums or {}).items()}
    aggs |= {name: (F.max, value) for name, value in (maxima or {}).items()}
    range_key = [*group_cols, "_range"]
    ranged = materialize(
        df.repartitionByRange(*group_cols, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )

    prior_ranges = (
        Window.partitionBy(*group_cols)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_over = (
        ranged.groupBy(*range_key)
        .agg(*(agg_fn(value).alias(name) for name, (agg_fn, value) in aggs.items()))
        .select(
            *range_key,
            *(
                agg_fn(name).over(prior_ranges).alias(f"_{name}")
                for name, (agg_fn, _) in aggs.items()
            ),
        )
        .dropna(how="all", subset=[f"_{name}" for name in aggs])
    )

    prior_rows = (
        Window.partitionBy(*range_key)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    local_totals = ranged.withColumns(
        {name: agg_fn(value).over(prior_rows) for name, (agg_fn, value) in aggs.items()}
    )
    return local_totals.join(broadcast(carry_over), range_key, "left").selectExpr(
        *df.columns,
        *(
            f"coalesce({name}, 0) + coalesce(_{name}, 0) AS {name}"
            for name in sums or {}
        ),
        *(f"greatest({name}, _{name}) AS {name}" for name in maxima or {}),
    )


def compute_exact_medians(
    histogram: DataFrame, group_cols: Sequence[str], value_col: str, count_col: str
) -> DataFrame:
    """Compute each group's ``median`` from value counts, averaging the two middle values for even-sized groups."""
    sizes = histogram.groupBy(*group_cols).agg(F.sum(count_col).alias("_size"))
    cumulative = with_running_totals(
        histogram, group_cols, [value_col], {"_before": col(count_col)}
    )
    middle = salted_lookup(cumulative, sizes, group_cols, "_size").filter(
        f"_size - 2 * _before BETWEEN 0 AND 2 * {count_col}"
    )
    return middle.groupBy(*group_cols).agg(
        expr(f"(min({value_col}) + max({value_col})) / 2 AS median")
    )


def build_ordered_pairs(items: DataFrame, key_col: str) -> DataFrame:
    """Return every pair of distinct rows in ``items`` once, with columns suffixed ``_a`` and ``_b``.

    ``items`` must be unique on ``key_col``; the row with the smaller key is ``a``. Pairs are built
    with an equi-join on row number, so they are distributed across partitions like any other rows.
    """
    numbered = with_position(items, [key_col], "_position")
    left = numbered.selectExpr(
        "_position", *(f"{column} AS {column}_a" for column in items.columns)
    )
    right = numbered.selectExpr(
        "_position AS _later", *(f"{column} AS {column}_b" for column in items.columns)
    )
    position_pairs = numbered.filter("_position > 1").selectExpr(
        "_position AS _later", "explode(sequence(1, _position - 1)) AS _position"
    )
    repartitioned = position_pairs.repartition(
        items.sparkSession.sparkContext.defaultParallelism, "_position"
    )
    return (
        repartitioned.join(left, "_position")
        .join(right, "_later")
        .drop("_position", "_later")
    )
