"""Cursor-based incremental reads: range filters, watermarks and backlog batching."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, least, lit, unix_micros, when

from tributary.functions.columns import all_of, floor_div, lookup
from tributary.functions.times import Grid, micros
from tributary.operators.ordering import with_exclusive_prefix_sum
from tributary.operators.relational import union_all


def filter_cursor_range(
    df: DataFrame,
    cursor: str,
    since: Any = None,
    until: Any = None,
    *,
    include_since: bool = False,
    keep_missing: bool = False,
) -> DataFrame:
    """Filter to cursors in ``(since, until]``, so that adjacent ranges have no overlaps or gaps.

    A bound of ``None`` is unbounded. ``include_since`` makes the lower bound inclusive and
    ``keep_missing`` keeps rows with a null cursor. The predicate is pushed down to the scan.
    """
    cursor_col = col(cursor)
    conditions = [cursor_col.isNotNull()]
    if since is not None:
        conditions.append(cursor_col >= since if include_since else cursor_col > since)
    if until is not None:
        conditions.append(cursor_col <= until)
    return df.filter(
        all_of(conditions) | cursor_col.isNull() if keep_missing else all_of(conditions)
    )


def cap_cursor(cursor: str, cap: str) -> Column:
    """Clamp the cursor to at most ``cap``, so that clock skew cannot advance the watermark."""
    return when(col(cursor).isNotNull(), least(cursor, cap))


def advance_watermarks(
    df: DataFrame,
    scope: Sequence[str],
    cursor: Column,
    watermarks: DataFrame | None = None,
) -> DataFrame:
    """Advance each scope's watermark to its maximum cursor in ``df``, never moving it backward.

    ``watermarks`` is the previous run's result. Returns ``previous_mark``, ``new_mark``,
    ``rows_read`` and ``advanced`` per scope. A scope with no new rows keeps its watermark.
    """
    candidates = df.select(*scope, cursor.alias("mark"), lit(True).alias("is_new"))
    if watermarks is not None:
        stored_df = watermarks.select(
            *scope, col("new_mark").alias("mark"), lit(False).alias("is_new")
        )
        candidates = union_all([candidates, stored_df])
    updated_df = candidates.groupBy(*scope).agg(
        F.max(when(~col("is_new"), col("mark"))).alias("previous_mark"),
        F.max("mark").alias("new_mark"),
        count_if("is_new").alias("rows_read"),
    )
    return updated_df.withColumn(
        "advanced", ~col("new_mark").eqNullSafe(col("previous_mark"))
    )


@dataclass(frozen=True)
class RunPosition:
    """The last processed run and its resulting watermark, in microseconds since the epoch."""

    run: int | None = None
    mark: int | None = None


def classify_by_lookback(
    df: DataFrame,
    run: str,
    cursor: str,
    cap: str,
    lookback: timedelta,
    checkpoint: RunPosition,
) -> tuple[DataFrame, RunPosition]:
    """Classify the rows of each run after ``checkpoint`` by lateness against that run's watermark.

    Adds ``arrival``: ``new`` for a row past the watermark, ``recovered`` for a late row within the
    ``lookback`` window, and ``missed`` for one outside it. Also returns the position to store.
    All runs are classified in one pass, with one watermark per run collected to the driver.
    """
    pending_df = filter_cursor_range(df, run, since=checkpoint.run).filter(
        col(cursor).isNotNull()
    )
    max_cursors = pending_df.groupBy(run).agg(
        F.max(unix_micros(cap_cursor(cursor, cap)))
    )
    position, watermarks = checkpoint, {}
    for run_id, max_cursor in sorted(max_cursors.collect()):
        if position.mark is not None:
            watermarks[run_id] = position.mark
        position = RunPosition(
            run_id, max(max_cursor, watermarks.get(run_id, max_cursor))
        )
    lateness = lookup(watermarks, col(run)) - unix_micros(cursor)
    arrival = (
        when(lateness > micros(lookback), "missed")
        .when(lateness >= 0, "recovered")
        .otherwise("new")
    )
    return pending_df.withColumn("arrival", arrival), position


def assign_batches(df: DataFrame, cursor: str, max_rows: int) -> DataFrame:
    """Add ``batch_no``, ``batch_rows`` and ``batch_end``, dropping rows with a null cursor.

    Batches are in cursor order and hold about ``max_rows`` rows. Rows with the same cursor value
    always share a batch, because resuming after that value would skip any that remained.
    """
    backlog = df.filter(col(cursor).isNotNull())
    cursor_counts = with_exclusive_prefix_sum(
        backlog.groupBy(cursor).count(), [cursor], col("count"), "before"
    )
    batch_window = Window.partitionBy("batch_no")
    batches = cursor_counts.withColumn(
        "batch_no", floor_div(col("before"), max_rows)
    ).select(
        cursor,
        "batch_no",
        F.sum("count").over(batch_window).alias("batch_rows"),
        F.max(cursor).over(batch_window).alias("batch_end"),
    )
    return backlog.join(batches, cursor).select(*df.columns, *batches.columns[1:])


def time_windows(spark: SparkSession, windows: Grid) -> DataFrame:
    """Generate ``window_start`` and ``window_end`` rows, clipping the last to the grid's end."""
    index = col("id")
    return spark.range(windows.size).select(
        windows.start_of(index).alias("window_start"),
        windows.end_of(index).alias("window_end"),
    )


def window_start_of(cursor: str, windows: Grid) -> Column:
    """Return the start of the cursor's window. Like cursor ranges, windows are ``(start, end]``."""
    return windows.start_of(windows.ceiling(cursor) - 1)


def filter_changed_entities(
    entities: DataFrame,
    change_log: DataFrame,
    positions: DataFrame,
    scope: str,
    entity: str,
) -> DataFrame:
    """Filter to entities changed after their scope's stored position, and add ``read_mode``.

    ``change_log`` has ``scope``, ``entity`` and ``position``; ``positions`` has ``scope`` and
    ``stored_position``. A scope without a stored position is read in full.
    """
    changed_df = (
        change_log.join(positions, scope)
        .filter(col("position") > col("stored_position"))
        .select(scope, entity, lit(True).alias("__changed"))
        .distinct()
    )
    is_full_load = col("stored_position").isNull()
    return (
        entities.join(changed_df, [scope, entity], "left")
        .join(positions, scope, "left")
        .filter(is_full_load | col("__changed"))
        .withColumn("read_mode", when(is_full_load, "full").otherwise("incremental"))
        .drop("__changed", "stored_position")
    )
