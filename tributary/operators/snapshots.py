"""Derive changes and version histories from sources that only provide full snapshots."""

from collections.abc import Callable, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, lead, lit, struct, when

from tributary.functions.columns import lookup, named
from tributary.operators.relational import (
    to_comparable,
    content_key,
    dedupe_rows,
    null_safe_join,
    union_all,
)


def collect_run_numbers(df: DataFrame, run_col: str) -> list[int]:
    """Collect the distinct run or snapshot numbers in ascending order.

    Only one value per run is sent to the driver, regardless of the row count.
    """
    return sorted(
        run_number for (run_number,) in df.select(run_col).dropna().distinct().collect()
    )


def get_latest_snapshot(
    raw_df: DataFrame,
    run_col: str,
    get_valid_rows: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return the latest snapshot that is non-empty after applying ``get_valid_rows``, if given.

    Runs are checked newest first, so snapshots older than the result are neither read nor parsed.
    """
    for run_number in reversed(collect_run_numbers(raw_df, run_col)):
        snapshot = raw_df.filter(col(run_col) == run_number)
        if get_valid_rows is None:
            return snapshot
        if not (snapshot := get_valid_rows(snapshot)).isEmpty():
            return snapshot
    return (get_valid_rows(raw_df) if get_valid_rows else raw_df).filter(lit(False))


def diff_snapshots(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compare two snapshots and return one row per key in either, with its ``change_kind``.

    ``change_kind`` is ``inserted``, ``updated``, ``unchanged`` or ``deleted``. Rows contain the new
    values, or the old values for deleted keys. Keys must be unique within each snapshot.
    """
    values = struct(*(named(name) for name in new.columns if name not in keys))
    key_columns = [named(key) for key in keys]
    joined = null_safe_join(
        old.select(*key_columns, values.alias("__old")),
        new.select(*key_columns, values.alias("__new")),
        keys,
        "full",
    )
    before = col("__old")
    after = col("__new")
    value_schema = joined.schema["__new"].dataType
    change_kind = (
        when(before.isNull(), "inserted")
        .when(after.isNull(), "deleted")
        .when(
            to_comparable(before, value_schema) == to_comparable(after, value_schema),
            "unchanged",
        )
        .otherwise("updated")
    )
    return joined.withColumns(
        {"change_kind": change_kind, "__row": coalesce(after, before)}
    ).select(*key_columns, "change_kind", "__row.*")


def build_snapshot_history(
    snapshots: DataFrame,
    keys: Sequence[str],
    snapshot_col: str,
    snapshot_numbers: Sequence[int],
    history: DataFrame | None = None,
) -> DataFrame:
    """Build an SCD Type 2 history from successive snapshots.

    A change in values opens a new version, and a missing key closes the current one.
    ``snapshot_numbers`` lists the values of ``snapshot_col`` in ascending order; a number with no
    rows is an empty snapshot. ``history`` is the result for all earlier snapshots, if any. A key
    has at most one row per snapshot, which bounds the size of its window partition.
    """
    value_cols = [
        name for name in snapshots.columns if name not in (*keys, snapshot_col)
    ]
    snapshot_type = snapshots.schema[snapshot_col].dataType.simpleString()
    intervals = (
        dedupe_rows(snapshots)
        .withColumnRenamed(snapshot_col, "valid_from")
        .withColumn(
            "valid_to",
            lookup(dict(pairwise(snapshot_numbers)), col("valid_from"), snapshot_type),
        )
    )
    closed_versions = []
    if history is not None:
        is_open = col("valid_to").isNull()
        next_snapshot = lit(min(snapshot_numbers, default=None)).cast(snapshot_type)
        intervals = union_all(
            [intervals, history.filter(is_open).withColumn("valid_to", next_snapshot)]
        )
        closed_versions = [history.filter(~is_open)]

    key_window = Window.partitionBy(*map(named, keys)).orderBy("valid_from")
    content = content_key(intervals, value_cols)
    start = struct(col("valid_from").alias("at"), content)
    end = struct(col("valid_to").alias("at"), content)
    versions = (
        intervals.withColumns(
            {
                "__opens": ~start.eqNullSafe(lag(end).over(key_window)),
                "__closes": ~end.eqNullSafe(lead(start).over(key_window)),
            }
        )
        .withColumn(
            "valid_from",
            F.max(when(col("__opens"), col("valid_from"))).over(key_window),
        )
        .filter("__closes")
        .select(*map(named, keys), "valid_from", "valid_to", *map(named, value_cols))
    )
    return union_all([versions, *closed_versions])
