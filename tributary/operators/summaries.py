"""Aggregations that need multiple stages to stay distributed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    lead,
    lit,
    try_divide,
    when,
)

from tributary.functions.columns import finite_or_null, floor_div
from tributary.functions.times import Grid
from tributary.operators.changes import DELETED_COLUMN, ChangeRules
from tributary.operators.ordering import with_exclusive_prefix_sum
from tributary.operators.relational import null_safe_join, latest


def describe_numeric_column(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Compute the row ``count``, ``minimum``, ``maximum``, ``mean`` and exact ``median`` per key.

    Spark's built-in median holds all distinct values of a group in one task. This instead counts
    each value, ranks the values with a distributed prefix sum, and selects the middle positions.
    """
    value = col(value_col)
    frequency = col("numbers")
    prefix_sum = col("before")
    value_counts = df.groupBy(*keys, value_col).agg(
        count("*").alias("count"), count(value_col).alias("numbers")
    )
    ranked = with_exclusive_prefix_sum(
        value_counts, [*keys, value_col], frequency, "before"
    )
    group_ranges = ranked.groupBy(*keys).agg(
        F.min(prefix_sum).alias("first"), F.sum(frequency).alias("size")
    )

    def value_at(offset: Column) -> Column:
        position = col("first") + offset
        return F.max(
            when((prefix_sum <= position) & (position < prefix_sum + frequency), value)
        )

    lower = value_at(floor_div(col("size") - 1, 2))
    upper = value_at(floor_div(col("size"), 2))
    return (
        null_safe_join(ranked, group_ranges, keys)
        .groupBy(*keys)
        .agg(
            F.sum("count").alias("count"),
            F.min(value).alias("minimum"),
            F.max(value).alias("maximum"),
            try_divide(F.sum(value * frequency), F.sum(frequency)).alias("mean"),
            (lower / 2 + upper / 2).alias("median"),
        )
    )


def balances_over_time(
    changes: DataFrame, rules: ChangeRules, grid: Grid, group_col: str, amount_col: str
) -> DataFrame:
    """Compute the ``count`` and ``total`` of active records per group at each ``as_of`` grid time.

    Each record is first reduced to its latest change as of each grid time. Records with the same
    group and validity range are then pre-aggregated before the range is exploded into grid times.
    """
    sequence = col(rules.sequence_by)
    bucketed_changes = (
        changes.filter(sequence < grid.end)
        .select(
            *rules.keys,
            rules.sequence_by,
            *rules.ties,
            DELETED_COLUMN,
            group_col,
            amount_col
        )
        .withColumn("first", greatest(grid.ceiling(sequence), lit(0)))
    )
    key_window = Window.partitionBy(*rules.keys).orderBy("first")
    range_totals = (
        latest(bucketed_changes, [*rules.keys, "first"], rules.order(bucketed_changes))
        .withColumn("last", lead("first").over(key_window) - 1)
        .filter(~col(DELETED_COLUMN))
        .groupBy(group_col, "first", "last")
        .agg(
            count("*").alias("count"), F.sum(finite_or_null(amount_col)).alias("total")
        )
    )
    return (
        range_totals.withColumn(
            "instant", explode(grid.steps(col("first"), col("last")))
        )
        .groupBy(grid.start_of(col("instant")).alias("as_of"), group_col)
        .agg(
            F.sum("count").alias("count"),
            coalesce(F.sum("total"), lit(0.0)).alias("total"),
        )
    )
