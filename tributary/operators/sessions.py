"""Sessionize visitor events by inactivity gap.

The operators work on *fragments*: partial sessions with a ``session_start``, a ``session_end``, a
``first_event`` and any number of counters. Single events and complete sessions are both valid
fragments, so the same code merges stored sessions and late-arriving events.

A visitor's fragments that start in the same *slot*, a time bucket one gap wide, always belong to
the same session. They are pre-aggregated, so even a high-volume bot has at most one row per slot.
"""

from collections.abc import Iterator, Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count_if, lit, struct, unix_micros

from tributary.functions.columns import floor_div
from tributary.functions.times import micros, time_bucket
from tributary.operators.partitioning import hash_partition_by_size
from tributary.operators.pruning import KeySet
from tributary.operators.relational import sort_based_distinct, union_all

VISITOR_KEY = ("property_id", "visitor_id")
SESSION_GAP = timedelta(minutes=30)
# Width of the first search window around a period, in gaps, and the growth factor for later ones.
SEARCH_WINDOW_GROWTH = 8


def build_event_fragments(
    events: DataFrame,
    counters: Mapping[str, Column],
    first_event_cols: Sequence[str] = (),
) -> DataFrame:
    """Convert each event with a non-null visitor id and event time to a fragment.

    The columns in ``first_event_cols`` become fields of ``first_event``.
    """
    return events.dropna(subset=["visitor_id", "event_time"]).select(
        *VISITOR_KEY,
        col("event_time").alias("session_start"),
        col("event_time").alias("session_end"),
        struct("event_time", "event_id", *first_event_cols).alias("first_event"),
        *(value.alias(name) for name, value in counters.items()),
    )


def dedupe_events_by_slot(events: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Deduplicate events and add their ``slot``, partitioning and sorting by visitor and slot."""
    slotted = events.withColumn("slot", time_bucket("event_time", gap))
    return sort_based_distinct(
        hash_partition_by_size(slotted, *VISITOR_KEY, "slot"), [*VISITOR_KEY, "slot"]
    )


def build_slot_fragments(
    events: DataFrame,
    counters: Mapping[str, Column],
    first_event_cols: Sequence[str] = (),
) -> DataFrame:
    """Aggregate the output of :func:`dedupe_events_by_slot` to one fragment per visitor and slot.

    The existing partitioning is reused, so no additional shuffle is needed.
    """
    fragments = build_event_fragments(
        events, {**counters, "slot": col("slot")}, first_event_cols
    )
    return (
        fragments.groupBy(*VISITOR_KEY, "slot")
        .agg(*_fragment_aggregates(fragments.drop("slot")))
        .drop("slot")
    )


def _fragment_aggregates(fragments: DataFrame) -> list[Column]:
    """Return the aggregate expressions that merge several fragments into one."""
    agg_functions = {"session_start": F.min, "session_end": F.max, "first_event": F.min}
    return [
        agg_functions.get(name, F.sum)(name).alias(name)
        for name in fragments.columns
        if name not in VISITOR_KEY
    ]


def sessionize(fragments: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Merge fragments into complete sessions with the same columns."""
    return number_sessions(fragments, gap).drop("session_no", "slots")


def number_sessions(fragments: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Merge fragments into sessions, adding a 1-based ``session_no`` per visitor and ``slots``.

    An event belongs to the visitor's session whose ``slots`` contains the event's
    :func:`time_bucket` of width ``gap``.
    """
    aggregates = _fragment_aggregates(fragments)
    slot = time_bucket("session_start", gap).alias("slot")
    slot_fragments = fragments.groupBy(*VISITOR_KEY, slot).agg(*aggregates)
    visitor_window = Window.partitionBy(*VISITOR_KEY).orderBy("slot")
    previous_end = F.max("session_end").over(
        visitor_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_within_gap = unix_micros("session_start") - unix_micros(previous_end) <= micros(
        gap
    )
    return (
        slot_fragments.withColumn("opens", ~is_within_gap.eqNullSafe(True))
        .withColumn("session_no", count_if("opens").over(visitor_window))
        .groupBy(*VISITOR_KEY, "session_no")
        .agg(*aggregates, collect_list("slot").alias("slots"))
    )


def is_in_period(start: datetime | None, end: datetime | None) -> Column:
    """Check whether ``event_time`` is in ``[start, end)``. A bound of ``None`` is unbounded."""
    event_time = col("event_time")
    condition = lit(True)
    if start:
        condition &= event_time >= start
    if end:
        condition &= event_time < end
    return condition


def get_events_with_session_context(
    events: DataFrame,
    start: datetime | None,
    end: datetime | None,
    gap: timedelta = SESSION_GAP,
) -> DataFrame:
    """Return a period's events plus enough surrounding ones to complete every overlapping session.

    A session can span a time window only if its visitor has an event in each of the window's
    slots. A short window on each side of the period is read for all visitors. Exponentially larger
    windows are then read only for visitors who were active in every slot of the previous one. Days
    outside these windows are never scanned.
    """

    def expand_search(boundary: datetime, width: timedelta) -> Iterator[DataFrame]:
        window_events = events.filter(
            is_in_period(*sorted((boundary, boundary + width)))
        )
        while True:
            slot = floor_div(
                unix_micros("event_time") - unix_micros(lit(boundary)), micros(gap)
            )
            active_slots = (
                window_events.dropna(subset="visitor_id")
                .select(*VISITOR_KEY, slot)
                .distinct()
            )
            fully_active = (
                active_slots.groupBy(*VISITOR_KEY)
                .count()
                .filter(col("count") == abs(width) // gap)
            )
            visitors = KeySet.of(fully_active.select(*VISITOR_KEY))
            if visitors.is_empty:
                return
            boundary = boundary + width
            width = width * SEARCH_WINDOW_GROWTH
            window_events = visitors.select_from(
                events.filter(is_in_period(*sorted((boundary, boundary + width))))
            )
            yield window_events

    margin = SEARCH_WINDOW_GROWTH * gap
    base_events = events.filter(
        is_in_period(start and start - margin, end and end + margin)
    )
    searches = [
        expand_search(boundary, width)
        for boundary, width in ((start, -margin), (end, margin))
        if boundary
    ]
    return union_all(
        [
            base_events,
            *(window_events for search in searches for window_events in search),
        ]
    )


def build_first_visit_fragments(
    events: DataFrame, start: datetime, end: datetime | None
) -> DataFrame:
    """Build a placeholder fragment at the first-ever event of each returning visitor in a period.

    With these included, a session in the period has ``session_no`` 1 only if it is the visitor's
    first overall. Only the visitor key and event time are read from earlier events.
    """
    active_visitors = (
        events.filter(is_in_period(start, end))
        .select(*VISITOR_KEY)
        .dropna(subset="visitor_id")
    )
    prior_events = KeySet.of(active_visitors).select_from(
        events.filter(is_in_period(None, start))
    )
    first_seen = F.min("event_time")
    return prior_events.groupBy(*VISITOR_KEY).agg(
        first_seen.alias("session_start"), first_seen.alias("session_end")
    )


def is_engaged(event_count: Column, purchases: Column) -> Column:
    """Check whether a session has at least two events or a purchase."""
    return (event_count >= 2) | (purchases > 0)
