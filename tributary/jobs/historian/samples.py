"""Ingest sensor samples, then aggregate and resample them per tag."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from tributary.functions.coerce import (
    FALSE_WORDS,
    TRUE_WORDS,
    Converter,
    Field,
    as_text,
    project,
)
from tributary.functions.json import Json
from tributary.functions.text import parse_double, parse_boolean, strip
from tributary.functions.times import HOUR, MINUTE, Grid, utc
from tributary.operators import series
from tributary.operators.reshape import explode_children
from tributary.plans.profile import Mode, Profile
from tributary.sinks.repair import repair
from tributary.sinks.table import Warehouse
from tributary.sources.landing import LandingReader
from tributary.sources.payloads import explode_page_records
from tributary.streaming.aggregates import stream_calculated_series
from tributary.streaming.windows import WindowedStreamTables

REPORT_PERIOD = (utc("2025-03-01"), utc("2025-03-29"))
MINUTES = Grid(*REPORT_PERIOD, MINUTE)
HOURS = Grid(*REPORT_PERIOD, HOUR)
PLOT_INTERVALS = Grid.of_size(*REPORT_PERIOD, 300)


def _parse_reading(value: Json) -> Column:
    """Parse a number, numeric string or boolean (1 or 0) as a double. Named states become null."""
    as_boolean = when(
        ~value.is_string, parse_boolean(value.text, ("true",), ("false",))
    )
    return coalesce(parse_double(value.text), as_boolean.cast("double"))


def _flag_converter(default: bool) -> Converter:
    def convert(value: Json) -> Column:
        from_text = parse_boolean(strip(value.text), TRUE_WORDS, FALSE_WORDS)
        from_number = when(~value.is_string, parse_double(value.text) != 0)
        return coalesce(from_text, from_number, lit(default))

    return convert


def _parse_units(value: Json) -> Column:
    return coalesce(as_text(value), when(~value.is_present, ""))


SAMPLE_FIELDS = (
    Field("sample_time", "timestamp", "Timestamp"),
    Field("reading", _parse_reading, "Value"),
    Field("good", _flag_converter(True), "Good"),
    Field("questionable", _flag_converter(False), "Questionable"),
    Field("substituted", _flag_converter(False), "Substituted"),
    Field("annotated", _flag_converter(False), "Annotated"),
    Field("units", _parse_units, "UnitsAbbreviation"),
)


def decode_samples(pages_df: DataFrame) -> DataFrame:
    """Flatten API pages, which contain one sample stream per tag, into typed sample rows."""
    streams_df = explode_page_records(pages_df, "Items").withColumn(
        series.TAG_COLUMN, as_text(Json("record")["WebId"])
    )
    samples_df = explode_children(
        streams_df.filter(col(series.TAG_COLUMN) != ""),
        Json("record")["Items"],
        "sample",
    )
    return samples_df.select(
        series.TAG_COLUMN,
        *project(Json("sample"), SAMPLE_FIELDS),
        col("fetched_at").alias("ingested_at"),
    )


def stream_profile(table_name: str) -> Profile:
    """Build an append profile for recorded, interpolated or plot values, which share a schema."""
    return Profile(
        f"{table_name}_samples",
        lambda landing: decode_samples(landing.pages(f"plant.{table_name}")),
        Mode.APPEND,
        required=("sample_time",),
    )


TAG_SAMPLES_PROFILE = Profile(
    "tag_samples", lambda landing: landing.table("tag_samples"), Mode.APPEND
)


def read_usable_samples(landing: LandingReader) -> DataFrame:
    return series.get_usable_samples(landing.table("tag_samples"))


def ingest_historian_samples(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Append the samples from the historian's API pages as typed rows."""
    return stream_profile("recorded").land(
        LandingReader(spark, data_dir), Warehouse(spark, target)
    )


def ingest_append_only(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Append every landed sample exactly once, including duplicates and bad-quality readings."""
    return TAG_SAMPLES_PROFILE.land(
        LandingReader(spark, data_dir), Warehouse(spark, target)
    )


def repair_append_table(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Reconcile the append table with the distinct landed samples and backfill missing rows.

    The comparison ignores ``ingested_at``, so a sample re-read unchanged counts as another copy.
    Run this after :func:`ingest_append_only`, which would otherwise append the newest rows again.
    """
    warehouse = Warehouse(spark, target)
    source_df = LandingReader(spark, data_dir).table("tag_samples")
    table = warehouse[TAG_SAMPLES_PROFILE.name]
    diff_table = warehouse[f"{TAG_SAMPLES_PROFILE.name}_differences"]
    return repair(
        table, source_df.distinct(), source_df.drop("ingested_at").columns, diff_table
    )


def stream_closed_windows(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    *,
    length: timedelta = MINUTE,
    delay: timedelta = HOUR,
) -> DataFrame:
    """Append each tag's average once its window closes, routing late samples to a separate table.

    Use this when downstream consumers need results that never change. To update the averages
    with late-arriving samples instead, use :func:`stream_series_calculated`.
    """
    warehouse = Warehouse(spark, target)
    tables = (
        warehouse[name]
        for name in ("closed_windows", "late_samples", "window_closings")
    )
    window_tables = WindowedStreamTables(*tables, length, delay)
    window_tables.advance(
        LandingReader(spark, data_dir).as_stream().table("tag_samples")
    )
    return window_tables.report()


def stream_series_calculated(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Incrementally update each tag's one-minute averages, applying late and corrected samples."""
    warehouse = Warehouse(spark, target)
    averages_table = warehouse["minute_averages"]
    samples_df = LandingReader(spark, data_dir).as_stream().table("tag_samples")
    stream_calculated_series(
        samples_df, averages_table, warehouse["minute_averages_readings"]
    )
    return averages_table.read().select(
        series.TAG_COLUMN, "window_start", "average", "sample_count"
    )


def series_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest sample for each tag, with its quality flags."""
    return series.latest_samples(
        LandingReader(spark, data_dir).table("tag_samples")
    ).drop("ingested_at")


def series_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total, average, minimum, maximum and count of each tag's usable samples."""
    return series.summarize(read_usable_samples(LandingReader(spark, data_dir)))


def series_calculated(
    spark: SparkSession, data_dir: str, *, interval: timedelta = HOUR
) -> DataFrame:
    """Compute the unweighted average, count, total, minimum and maximum per tag and interval."""
    return series.calculate(
        read_usable_samples(LandingReader(spark, data_dir)), interval
    )


def series_time_weighted(
    spark: SparkSession, data_dir: str, *, buckets: Grid = HOURS
) -> DataFrame:
    """Compute hourly summaries per tag, weighting each reading by the time until the next one."""
    return series.summarize_time_weighted(
        read_usable_samples(LandingReader(spark, data_dir)), buckets
    )


def series_interpolate(
    spark: SparkSession, data_dir: str, *, grid: Grid = MINUTES
) -> DataFrame:
    """Interpolate each tag's value at every whole minute between its first and last sample."""
    return series.interpolate(read_usable_samples(LandingReader(spark, data_dir)), grid)


def series_plot(
    spark: SparkSession, data_dir: str, *, intervals: Grid = PLOT_INTERVALS
) -> DataFrame:
    """Downsample each tag's series for plotting, preserving its shape and spikes."""
    return series.downsample_for_plot(
        read_usable_samples(LandingReader(spark, data_dir)), intervals
    )
