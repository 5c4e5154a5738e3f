"""Incremental reads of the deal feed: cursor ranges, lookback, bounded batches and backfills."""

from dataclasses import asdict
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, when

from tributary.functions.times import HOUR, Grid, utc
from tributary.operators.incremental import (
    RunPosition,
    classify_by_lookback,
    filter_cursor_range,
    assign_batches,
    time_windows,
)
from tributary.operators.relational import latest
from tributary.sinks.backfill import backfill
from tributary.sinks.merge import merge
from tributary.sinks.table import Warehouse
from tributary.sources.landing import LandingReader

CURSOR = "updated_at"
RANGE_START = utc("2025-03-10")
RANGE_END = utc("2025-03-20")
BACKFILL_WINDOWS = Grid(utc("2025-02-27T00:30"), utc("2025-03-29"), HOUR)


def incremental_range(
    spark: SparkSession,
    data_dir: str,
    *,
    since: datetime = RANGE_START,
    until: datetime = RANGE_END,
    include_since: bool = False,
    keep_missing: bool = False,
) -> DataFrame:
    """Return the deal changes with a cursor value after ``since`` and up to ``until``."""
    changes = LandingReader(spark, data_dir).table("deal_changes")
    return filter_cursor_range(
        changes,
        CURSOR,
        since,
        until,
        include_since=include_since,
        keep_missing=keep_missing,
    ).select("change_id", "deal_id", CURSOR, "archived", "stage", "amount")


def incremental_lookback(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    *,
    lookback: timedelta = 6 * HOUR,
) -> DataFrame:
    """Upsert each run's rows from ``lookback`` before its watermark, and count late arrivals.

    Per deal, ``recovered_count`` counts late rows inside the lookback window and ``missed_count``
    counts those outside it, which shows whether the window is long enough. The watermark is
    stored with the table.
    """
    table = Warehouse(spark, target)["deals_with_lookback"]
    upserts = (
        LandingReader(spark, data_dir)
        .table("deal_changes")
        .filter("archived IS NOT TRUE")
    )
    stored_position = RunPosition(**table.marks.get("position", {}))
    classified_df, new_position = classify_by_lookback(
        upserts, "sync_no", CURSOR, "fetched_at", lookback, stored_position
    )

    value_columns = ("change_id", CURSOR, "stage", "amount")
    arrival = col("arrival")
    changes = (
        classified_df.select("deal_id", *value_columns, arrival)
        .distinct()
        .select(
            "deal_id",
            *(
                when(arrival != "missed", col(name)).alias(name)
                for name in value_columns
            ),
            (arrival == "recovered").cast("bigint").alias("recovered_count"),
            (arrival == "missed").cast("bigint").alias("missed_count"),
        )
    )
    counter_aggs = {"recovered_count": F.sum, "missed_count": F.sum}
    merge_fn = partial(
        latest, keys=["deal_id"], order=[CURSOR, "change_id"], combine=counter_aggs
    )
    merge(table, changes, ["deal_id"], merge_fn, {"position": asdict(new_position)})
    return table.read()


def bounded_batches(
    spark: SparkSession, data_dir: str, *, max_rows: int = 200
) -> DataFrame:
    """Split the backlog of deal changes into resumable batches for a size-limited reader."""
    backlog = (
        LandingReader(spark, data_dir)
        .table("deal_changes")
        .select("change_id", CURSOR)
        .distinct()
    )
    return assign_batches(backlog, CURSOR, max_rows)


def backfill_time_windows(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    *,
    windows: Grid = BACKFILL_WINDOWS,
) -> DataFrame:
    """Backfill the deal changes by time window and return load statistics for each window."""
    table = Warehouse(spark, target)["deal_backfill"]
    backfill(
        table, LandingReader(spark, data_dir).table("deal_changes"), CURSOR, windows
    )
    window_stats = (
        table.read()
        .groupBy("window_start")
        .agg(
            count("*").alias("row_count"),
            count_distinct("deal_id").alias("deal_count"),
            F.max(CURSOR).alias("last_cursor"),
        )
    )
    return (
        time_windows(spark, windows)
        .join(window_stats, "window_start", "left")
        .fillna(0)
    )
