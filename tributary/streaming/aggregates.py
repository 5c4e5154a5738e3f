"""Incremental streaming aggregates that accept arbitrarily late data.

Spark's stateful operators bound their state with a watermark and drop rows that fall behind it.
Here state is stored in partitioned tables instead, so each batch reads only the affected
partitions and shuffles only the affected rows.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tributary.functions.times import MINUTE, utc_date
from tributary.operators import series
from tributary.operators.changes import HIDDEN_COLUMN
from tributary.operators.pruning import KeySet
from tributary.operators.relational import union_all
from tributary.operators.sessions import (
    SESSION_GAP,
    VISITOR_KEY,
    dedupe_events_by_slot,
    sessionize,
    build_slot_fragments,
)
from tributary.sinks.merge import merge
from tributary.sinks.table import Watermarks, Table, collect_partition_names
from tributary.streaming.runner import Output, run_stream


def stream_calculated_series(
    samples: DataFrame, results: Table, readings: Table, interval: timedelta = MINUTE
) -> None:
    """Incrementally apply :func:`series.calculate` to streamed raw samples, updating ``results``.

    A correction must replace the exact sample it corrects, so every reading is logged in
    ``readings``. The log is partitioned by day, and only the intervals affected by a batch are
    recalculated. An interval left empty by corrections is kept as a hidden row.
    """
    key_cols = (series.TAG_COLUMN, "window_start")
    window_start = series.window_start(interval)
    day = utc_date(window_start)

    def append_readings(batch: DataFrame, marks: Watermarks) -> None:
        readings.append(batch, marks, day, series.SAMPLE_KEY)

    def recalculate_intervals(batch: DataFrame, marks: Watermarks) -> None:
        readings_df = batch
        if results.exists:
            affected_keys = KeySet.of(batch.select(series.TAG_COLUMN, window_start))
            history_df = readings.read(collect_partition_names(batch, day)).select(
                "*", window_start
            )
            readings_df = union_all([batch, affected_keys.select_from(history_df)])
        calculated_df = series.calculate(
            series.apply_corrections(readings_df), interval
        )
        updates_df = calculated_df.withColumn(HIDDEN_COLUMN, col("sample_count") == 0)
        results.patch(updates_df, key_cols, marks)

    # Readings are deduplicated, so it does not matter whether the log already contains the batch.
    run_stream(
        series.nullify_bad_readings(samples),
        [Output(results, recalculate_intervals), Output(readings, append_readings)],
    )


def stream_sessions(
    events: DataFrame, sessions: Table, seen_events: Table, gap: timedelta = SESSION_GAP
) -> None:
    """Incrementally sessionize a stream of web events into ``sessions``.

    New events are merged into their visitor's stored sessions; a late event may extend a session
    or merge two. ``seen_events`` stores processed event IDs, partitioned by day, to deduplicate
    across batches. It is written last so that a replayed batch does not drop its own events as
    duplicates.
    """
    day = utc_date("event_time")
    counters = {
        "event_count": lit(1).cast("bigint"),
        "purchases": col("event_name").eqNullSafe("purchase").cast("bigint"),
    }

    def drop_seen_events(df: DataFrame, batch: DataFrame) -> DataFrame:
        if not seen_events.exists:
            return df
        same_day_ids = seen_events.read(collect_partition_names(batch, day))
        duplicate_ids = KeySet.of(batch.select("event_id")).select_from(same_day_ids)
        return df.join(duplicate_ids, "event_id", "left_anti")

    def merge_fragments(fragments: DataFrame) -> DataFrame:
        # A slot has at most one stored and one new fragment, so even bot traffic causes little skew.
        return sessionize(fragments.repartition(*VISITOR_KEY), gap)

    def upsert_sessions(batch: DataFrame, marks: Watermarks) -> None:
        new_events = drop_seen_events(dedupe_events_by_slot(batch, gap), batch)
        merge(
            sessions,
            build_slot_fragments(new_events, counters, ["page_path"]),
            VISITOR_KEY,
            merge_fragments,
            marks,
        )

    def append_event_ids(batch: DataFrame, marks: Watermarks) -> None:
        event_ids = batch.select("event_id", "event_time")
        seen_events.append_distinct(
            drop_seen_events(event_ids, batch), marks, day, ["event_id"]
        )

    projected_events = events.select(
        *VISITOR_KEY, "event_id", "event_time", "event_name", "page_path"
    )
    run_stream(
        projected_events.dropna(subset=["visitor_id", "event_time"]),
        [Output(sessions, upsert_sessions)],
        [Output(seen_events, append_event_ids)],
    )
