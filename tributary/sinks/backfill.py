"""Backfill a table in time windows, and refresh the trailing days of a daily table."""

import re
from collections.abc import Callable
from datetime import UTC, date, datetime, timedelta
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tributary.functions.times import Grid
from tributary.operators.incremental import filter_cursor_range, window_start_of
from tributary.session import cached
from tributary.sinks.table import Watermarks, Table


def backfill(
    table: Table,
    source: DataFrame,
    cursor: str,
    windows: Grid,
    windows_per_write: int = 240,
) -> None:
    """Append the rows of every window not yet loaded, adding a ``window_start`` column.

    Each write pushes its time range down to the source and commits a watermark, so an interrupted
    backfill resumes where it stopped. Empty windows also advance the watermark.
    """
    loaded_until = table.marks.get("landed_until")
    since = datetime.fromisoformat(loaded_until) if loaded_until else windows.start
    while since < windows.end or not table.exists:
        until = min(since + windows_per_write * windows.step, windows.end)
        df = filter_cursor_range(source, cursor, since, until)
        watermarks = {"landed_until": until.isoformat()}
        table.append(
            df.withColumn("window_start", window_start_of(cursor, windows)), watermarks
        )
        since = until


def restate_days(
    table: Table,
    compute_from: Callable[[date], DataFrame],
    date_column: str,
    last_date: date,
    lookback_days: int,
) -> date:
    """Overwrite all days from ``lookback_days`` before ``last_date``, and return that start date.

    The table is partitioned by ``date_column``. Earlier partitions are not read or rewritten, and
    a restated partition that no longer has rows is dropped.
    """
    start = last_date - timedelta(days=lookback_days)
    restated_partitions = [part for part in table.parts if part >= start.isoformat()]
    table.replace(
        compute_from(start), split_by=col(date_column), parts=restated_partitions
    )
    return start


def resolve_date(text: str, run_time: datetime) -> date:
    """Parse an ISO date, or ``today``, ``yesterday`` or ``<N>daysAgo`` at ``run_time`` in UTC."""
    normalized = {"today": "0daysAgo", "yesterday": "1daysAgo"}.get(text, text)
    if match := re.fullmatch(r"(\d+)daysAgo", normalized):
        return run_time.astimezone(UTC).date() - timedelta(days=int(match[1]))
    return date.fromisoformat(text)


class RollingConfig(NamedTuple):
    """A function that computes a source's rows for a date range, plus :func:`roll_forward` args."""

    compute: Callable[[Any, date | None, date], DataFrame]
    day: str
    start_date: str | None
    end_date: str
    lookback_days: int


def roll_forward(
    table: Table,
    compute: Callable[[date | None, date], DataFrame],
    date_column: str,
    run_time: datetime,
    start_date: str | None = "30daysAgo",
    end_date: str = "today",
    lookback_days: int = 3,
    watermarks: Watermarks | None = None,
    write: Callable[[DataFrame, Watermarks], None] | None = None,
) -> None:
    """Incrementally refresh a daily table by overwriting its partitions up to ``end_date``.

    The run starts ``lookback_days`` before the table's latest date, or at the optional
    ``start_date`` if the table is empty. The latest date is committed as a watermark with the rows.
    For a table that retains earlier values, such as an append-only log or a history table, pass
    ``write`` to handle the rows instead of overwriting partitions.
    """
    last_date = table.marks.get("last_date")
    start, end = (
        text and resolve_date(text, run_time) for text in (start_date, end_date)
    )
    if last_date:
        start = date.fromisoformat(last_date) - timedelta(days=lookback_days)
    restated_partitions = [
        part for part in table.parts if str(start or "") <= part <= str(end)
    ]
    retained_dates = {last_date} if write else {*table.parts} - {*restated_partitions}
    with cached(compute(start, end)) as df:
        [max_date] = df.agg(F.max(date_column).cast("string")).first()
        watermarks = {
            **(watermarks or {}),
            "last_date": max({*retained_dates, max_date} - {None}, default=None),
        }
        if write:
            write(df, watermarks)
        else:
            table.replace(df, watermarks, col(date_column), restated_partitions)
