"""Derive the historian's on-demand tables from the landed samples."""

import re
from collections.abc import Mapping
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tributary.functions.times import EPOCH, Grid
from tributary.operators import series
from tributary.plans.profile import Mode, Profile
from tributary.sources.landing import LandingReader

# Default values for quality flags that the historian omits.
QUALITY_FLAG_DEFAULTS = {
    "good": True,
    "questionable": False,
    "substituted": False,
    "annotated": False,
}
SUMMARY_TYPES = ("Total", "Average", "Minimum", "Maximum")
CALCULATION_BASES = ("TimeWeighted", "EventWeighted")

_DURATION_UNITS = {"s": "seconds", "m": "minutes", "h": "hours", "d": "days"}


def get_latest_values(samples_df: DataFrame) -> DataFrame:
    """Return each tag's latest sample, regardless of quality, with units and all quality flags."""
    latest_df = (
        series.latest_samples(samples_df)
        .drop("ingested_at")
        .fillna(QUALITY_FLAG_DEFAULTS)
    )
    return latest_df.withColumnsRenamed(
        {"sample_time": "value_time", "reading": "tag_value"}
    )


END_VALUES_PROFILE = Profile(
    "end",
    lambda landing: get_latest_values(landing.table("tag_samples")),
    Mode.SNAPSHOT,
    (series.TAG_COLUMN,),
)


def recorded_at_time(options: Mapping[str, str]) -> Profile:
    """Build a profile that returns each tag's latest sample at or before the ``time`` option.

    A ``time`` without a UTC offset is interpreted as UTC.
    """
    if "time" not in options:
        raise ValueError("recorded_at_time needs the option time")
    query_time = datetime.fromisoformat(options["time"])
    query_time = query_time if query_time.tzinfo else query_time.replace(tzinfo=UTC)

    def build_rows(landing: LandingReader) -> DataFrame:
        as_of_df = landing.table("tag_samples").filter(col("sample_time") <= query_time)
        return get_latest_values(as_of_df).withColumn("query_time", lit(query_time))

    return Profile("recorded_at_time", build_rows, Mode.SNAPSHOT, (series.TAG_COLUMN,))


def interval_summary_profile(options: Mapping[str, str]) -> Profile:
    """Build a profile that aggregates each tag's samples over fixed intervals.

    The ``summary_type``, ``calculation_basis`` and ``summary_duration`` options default to
    time-weighted hourly totals. Intervals are aligned to the Unix epoch.
    """
    summary_type = options.get("summary_type", SUMMARY_TYPES[0])
    basis = options.get("calculation_basis", CALCULATION_BASES[0])
    duration_match = re.fullmatch(
        r"([1-9]\d*)([smhd])", options.get("summary_duration", "1h")
    )
    if (
        summary_type not in SUMMARY_TYPES
        or basis not in CALCULATION_BASES
        or not duration_match
    ):
        raise ValueError(
            f"A summary is one of {SUMMARY_TYPES}, on a basis in {CALCULATION_BASES}, "
            "over a duration such as 30s, 15m, 1h or 1d"
        )
    interval = timedelta(**{_DURATION_UNITS[duration_match[2]]: int(duration_match[1])})
    min_time = datetime.min.replace(tzinfo=UTC)
    max_time = datetime.max.replace(tzinfo=UTC)
    unbounded_grid = Grid(min_time + (EPOCH - min_time) % interval, max_time, interval)

    def build_rows(landing: LandingReader) -> DataFrame:
        usable_df = series.get_usable_samples(landing.table("tag_samples"))
        if basis == "TimeWeighted":
            summary_df = series.summarize_time_weighted(usable_df, unbounded_grid)
            start_col = "bucket_start"
        else:
            summary_df = series.calculate(usable_df, interval)
            start_col = "window_start"
        return summary_df.select(
            series.TAG_COLUMN,
            col(start_col).alias("value_time"),
            lit(summary_type).alias("summary_type"),
            col(summary_type.lower()).alias("tag_value"),
        )

    return Profile(
        "summary",
        build_rows,
        Mode.SNAPSHOT,
        (series.TAG_COLUMN, "value_time"),
        ties=("tag_value",),
    )
