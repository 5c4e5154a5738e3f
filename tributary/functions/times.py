"""Parsers for source date and timestamp formats, and arithmetic on fixed-interval time grids.

Every parser returns null for unrecognized input. Timestamps without a time zone are read as UTC.
"""

from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_from_unix_date,
    greatest,
    least,
    lit,
    regexp_extract,
    regexp_replace,
    timestamp_micros,
    translate,
    try_multiply,
    try_subtract,
    unix_micros,
    when,
)

from tributary.functions.columns import floor_div, inclusive_range
from tributary.functions.text import matches, matching, parse_integer

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_DATE = r"\d{4}-\d\d-\d\d"
_TIME = r"\d\d:\d\d:\d\d(?:\.\d+)?"
_ZONE = r"Z|[+-]\d\d(?::?\d\d)?"

# Supported date formats, as (regex, replacement) pairs that normalize to yyyy-MM-dd.
_DATE_FORMATS = (
    (r"(\d{4})-(\d\d)-(\d\d)", "$1-$2-$3"),
    (r"(\d\d)/(\d\d)/(\d{4})", "$3-$1-$2"),
    (r"(\d\d)-(\d\d)-(\d{4})", "$3-$2-$1"),
    (r"(\d{4})/(\d\d)/(\d\d)", "$1-$2-$3"),
    (r"(\d{4})(\d\d)(\d\d)", "$1-$2-$3"),
)


def utc(text: str) -> datetime:
    """Parse an ISO 8601 string without a time zone as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def time_bucket(timestamp: Column | str, width: timedelta) -> Column:
    """Return the index of the fixed-width bucket holding ``timestamp``, counted from the epoch."""
    return floor_div(unix_micros(timestamp), micros(width))


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(time_bucket(timestamp, DAY).cast("int"))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    return (unix_micros(end) - unix_micros(start)) / 1e6


def iso_timestamp(text: Column) -> Column:
    """Parse ISO 8601: a date, optionally followed by ``T`` or a space, a time and a time zone."""
    no_seconds_pattern = rf"({_DATE}[T ]\d\d:\d\d)({_ZONE})"
    normalized = (
        when(matches(text, rf"{_DATE}[T ]{_TIME}(?:{_ZONE})"), text)
        .when(matches(text, rf"{_DATE}[T ]{_TIME}"), concat(text, lit("Z")))
        .when(matches(text, _DATE), concat(text, lit("T00:00:00Z")))
        .when(
            matches(text, no_seconds_pattern + "?"),
            regexp_replace(
                concat(text, lit("Z")), no_seconds_pattern + "Z?", "$1:00$2"
            ),
        )
    )
    return normalized.try_cast("timestamp")


def utc_timestamp(text: Column, pattern: str) -> Column:
    """Parse a ``yyyy-MM-dd HH:mm:ss`` UTC timestamp, only in formats the regex ``pattern`` allows."""
    normalized = translate(matching(text, pattern), "/Z", "-")
    return concat(normalized, lit("Z")).try_cast("timestamp")


def from_epoch(count: Column, unit: timedelta) -> Column:
    """Return the timestamp ``count`` units after the epoch, or null outside the years 1 to 9999."""
    min_count = (datetime.min.replace(tzinfo=UTC) - EPOCH) // unit
    max_count = (datetime.max.replace(tzinfo=UTC) - EPOCH) // unit
    valid_count = when(count.between(min_count, max_count), count)
    return timestamp_micros((valid_count * micros(unit)).cast("bigint"))


def epoch_seconds(text: Column) -> Column:
    return from_epoch(parse_integer(text), timedelta(seconds=1))


def epoch_millis(text: Column) -> Column:
    return from_epoch(parse_integer(text), timedelta(milliseconds=1))


def odata_timestamp(text: Column) -> Column:
    """Parse ``/Date(ms)/``. A trailing offset only sets the display time zone and is ignored."""
    return epoch_millis(
        regexp_extract(text, r"\A/Date\(([+-]?\d+)(?:[+-]\d{4})?\)/\z", 1)
    )


def relative_timestamp(text: Column, now: Column) -> Column:
    """Parse ``*`` as ``now``, and ``*-Nm``, ``*-Nh``, ``*-Nd`` as N minutes, hours, days earlier."""
    count = regexp_extract(text, r"\A\*-(\d+)[mhd]\z", 1).try_cast("bigint")
    unit_micros = (
        when(text.endswith("m"), micros(MINUTE))
        .when(text.endswith("h"), micros(HOUR))
        .otherwise(micros(DAY))
    )
    epoch_micros = try_subtract(unix_micros(now), try_multiply(count, unit_micros))
    timestamp = from_epoch(epoch_micros, timedelta(microseconds=1))
    return when(text == "*", now).when(text.startswith("*"), timestamp)


def parse_any_timestamp(text: Column, now: Column | None = None) -> Column:
    """Parse a timestamp in any supported string format. Relative timestamps require ``now``."""
    candidates = [
        iso_timestamp(text),
        utc_timestamp(text, r"\d{4}/\d\d/\d\d \d\d:\d\d:\d\d"),
        odata_timestamp(text),
    ]
    if now is not None:
        candidates.append(relative_timestamp(text, now))
    return coalesce(*candidates)


def parse_any_date(text: Column) -> Column:
    """Parse a date in any supported format.

    For an ISO 8601 timestamp, returns the date part without time zone conversion.
    """
    candidates = [
        regexp_replace(matching(text, pattern), rf"\A{pattern}\z", replacement)
        for pattern, replacement in _DATE_FORMATS
    ]
    iso_date_part = when(
        iso_timestamp(text).isNotNull(), regexp_extract(text, _DATE, 0)
    )
    return coalesce(*candidates, iso_date_part).try_cast("date")


@dataclass(frozen=True)
class Grid:
    """The time range ``[start, end)``, divided into fixed-width steps indexed from 0.

    A timestamp's step is computed arithmetically, so assigning rows to steps needs no join.
    """

    start: datetime
    end: datetime
    step: timedelta

    def __post_init__(self) -> None:
        if self.start.tzinfo is None or self.end.tzinfo is None:
            raise ValueError("A grid's start and end need a time zone")
        if self.step <= timedelta(0) or self.end < self.start:
            raise ValueError(
                "A grid needs a positive step and cannot end before it starts"
            )

    @classmethod
    def of_size(cls, start: datetime, end: datetime, num_steps: int) -> "Grid":
        return cls(
            start, end, timedelta(microseconds=-(-micros(end - start) // num_steps))
        )

    @property
    def size(self) -> int:
        return -((self.start - self.end) // self.step)

    def contains(self, timestamp: Column) -> Column:
        return (timestamp >= self.start) & (timestamp < self.end)

    def floor(self, timestamp: Column | str) -> Column:
        """Return the index of the last step that starts at or before ``timestamp``."""
        return floor_div(
            unix_micros(timestamp) - micros(self.start - EPOCH), micros(self.step)
        )

    def ceiling(self, timestamp: Column | str) -> Column:
        """Return the index of the first step that starts at or after ``timestamp``."""
        return -floor_div(
            micros(self.start - EPOCH) - unix_micros(timestamp), micros(self.step)
        )

    def steps(self, first: Column, last: Column) -> Column:
        """Return the step indices from ``first`` to ``last`` inclusive, clamped to the grid.

        A null bound is treated as unbounded.
        """
        return inclusive_range(greatest(first, lit(0)), least(last, lit(self.size - 1)))

    def start_of(self, number: Column) -> Column:
        offset = number.cast("bigint") * micros(self.step)
        return timestamp_micros(offset + micros(self.start - EPOCH))

    def end_of(self, number: Column) -> Column:
        return least(self.start_of(number + 1), lit(self.end))
