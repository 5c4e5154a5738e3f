"""Ingest and deduplicate daily attribution exports.

Exports overlap because each has a lookback window to capture late-arriving events.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tributary.functions.text import parse_double
from tributary.functions.times import utc_timestamp
from tributary.operators.changes import change_feed
from tributary.operators.relational import union_sources
from tributary.plans.profile import Profile, land_all
from tributary.session import run_concurrently
from tributary.sinks.table import Warehouse
from tributary.sources.files import parse_csv_rows
from tributary.sources.folders import (
    Reader,
    corrupt_records,
    csv_records,
    large_csv_records,
    get_path_segment,
    open_csv,
    open_lines,
)
from tributary.sources.landing import LandingReader
from tributary.streaming.runner import append_output, run_stream

REPORTS = ("installs", "in_app_events", "uninstalls")

_TEXT_COLUMNS = ("event_value", "media_source", "campaign", "country_code")
_SOURCE_COLUMNS = (
    "device_id",
    "event_time",
    "event_name",
    "event_revenue",
    *_TEXT_COLUMNS,
)
_EVENT_TIME_PATTERN = r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d"


def _events(raw_df: DataFrame) -> DataFrame:
    return raw_df.select(
        "device_id",
        utc_timestamp(col("event_time"), _EVENT_TIME_PATTERN).alias("event_time"),
        "event_name",
        col("scope_key").alias("app_id"),
        parse_double(col("event_revenue")).alias("event_revenue"),
        *_TEXT_COLUMNS,
        "file_id",
        "row_no",
    )


def report_profile(report: str) -> Profile:
    """Build the ingestion profile for a report.

    Events are keyed by device and event time, plus event name for in-app events. For duplicate
    keys, the record from the latest export is kept.
    """
    feed = f"attribution.{report}"

    def read_events(landing: LandingReader) -> DataFrame:
        files_df = landing.files(feed).select("file_id", "scope_key", "content")
        return _events(parse_csv_rows(files_df, _SOURCE_COLUMNS))

    keys = ("device_id", "event_time")
    if report.endswith("in_app_events"):
        keys += ("event_name",)
    return Profile(
        feed, read_events, keys=keys, cursor="file_id", ties=("row_no",), required=keys
    )


def ingest_attribution_reports(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert events into one deduplicated table per report and return the union of the tables."""
    dfs_by_feed = land_all(
        map(report_profile, REPORTS),
        LandingReader(spark, data_dir),
        Warehouse(spark, target),
    )
    return union_sources(dfs_by_feed, "feed").drop("file_id", "row_no")


def ingest_attribution_folder(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Keep the same report tables from CSV files in ``exports/attribution.<report>/<app>/``.

    The export whose name sorts last wins. Rows with stray cells are listed in ``<feed>_corrupt``.
    """
    return _ingest_folder(
        LandingReader(spark, data_dir), Warehouse(spark, target), open_csv, csv_records
    )


def ingest_large_attribution_files(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Ingest the report tables from CSV files too large for one task, such as a full-year export.

    Uses the same directories, rules and tables as :func:`ingest_attribution_folder`.
    """
    landing = LandingReader(spark, data_dir)
    warehouse = Warehouse(spark, target)
    return _ingest_folder(landing, warehouse, open_lines, large_csv_records)


def _ingest_folder(
    landing: LandingReader,
    warehouse: Warehouse,
    open_files: Callable[[Reader, str], DataFrame],
    parse_records: Callable[[DataFrame, Sequence[str]], DataFrame],
) -> DataFrame:
    spark = landing.spark
    path_columns = {
        "scope_key": get_path_segment("file", 2),
        "file_id": get_path_segment("file"),
    }

    def ingest_report(report: str) -> DataFrame:
        profile = report_profile(report)
        table, corrupt_table = (
            warehouse[f"{profile.name}_{suffix}"] for suffix in ("exported", "corrupt")
        )
        events_output = profile.output(table).of(
            lambda df: change_feed(_events(df.withColumns(path_columns)))
        )
        corrupt_output = append_output(corrupt_table, corrupt_records)
        stream_df = open_files(spark.readStream, landing.export_paths(profile.name))
        run_stream(
            stream_df,
            [events_output, corrupt_output],
            prepare=lambda batch_df, _: parse_records(batch_df, _SOURCE_COLUMNS),
        )
        return table.read()

    report_dfs = run_concurrently(
        spark, [partial(ingest_report, report) for report in REPORTS]
    )
    dfs_by_feed = {
        f"attribution.{report}": df
        for report, df in zip(REPORTS, report_dfs, strict=True)
    }
    return union_sources(dfs_by_feed, "feed").drop("file_id", "row_no")
