"""Preset and custom report tables defined in a spec, computed from visitor events on each run."""

import json
from dataclasses import replace
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tributary.operators.report_requests import own_name, build_report
from tributary.operators.reports import (
    DATE_DIMENSION,
    PRESETS,
    validate_report,
    get_preset,
    run_report,
)
from tributary.plans.profile import Mode, Profile
from tributary.plans.spec import Options
from tributary.sinks.backfill import RollingConfig, resolve_date
from tributary.sources.landing import LandingReader

_REQUEST_OPTIONS = ("dimensions", "metrics", "dimension_filter", "metric_filter")


def computed_report_profile(
    landing: LandingReader, name: str, options: Options
) -> Profile:
    """Build the profile for the preset named by ``prebuilt_report`` or ``name``, or a custom report.

    ``dimensions``, ``metrics``, ``dimension_filter`` and ``metric_filter`` are passed to
    :func:`build_report`, and ``property_ids`` filters the properties. ``start_date`` (default: the
    earliest available date) and ``end_date`` may be relative to the run date.

    A report with a date dimension is incremental: it resumes ``lookback_days`` before its latest
    stored date and overwrites only the days from then on. Any other report is recomputed from
    ``start_date`` and fully overwritten.
    """
    request = {
        key: json.loads(options[key]) for key in _REQUEST_OPTIONS if key in options
    }
    preset = (
        get_preset(options["prebuilt_report"])
        if "prebuilt_report" in options
        else PRESETS.get(name)
    )
    report = build_report(preset, **request)
    property_ids = json.loads(options.get("property_ids", "null"))
    start_date = options.get("start_date")
    end_date = options.get("end_date", "today")

    def compute_report(
        reader: LandingReader, first_date: date | None, last_date: date
    ) -> DataFrame:
        events_df = reader.table("web_events")
        if reader.run_time:
            events_df = events_df.filter(col("received_at") < reader.run_time)
        if property_ids is not None:
            events_df = events_df.filter(col("property_id").isin(property_ids))
        report_df = run_report(
            events_df, replace(report, first_date=first_date, last_date=last_date)
        )
        run_metadata = {
            "run_date": resolve_date("today", reader.now),
            "__run_time": reader.now,
        }
        return report_df.withColumns(
            {column: lit(value) for column, value in run_metadata.items()}
        )

    def resolve_date_range(reader: LandingReader) -> tuple[date | None, date]:
        return tuple(
            bound and resolve_date(bound, reader.now)
            for bound in (start_date, end_date)
        )

    resolve_date_range(landing)
    try:
        validate_report(landing.table("web_events"), report)
    except AnalysisException as error:
        raise ValueError(f"{name}: {error.getMessage()}") from error
    snapshot_profile = Profile(
        name,
        lambda reader: compute_report(reader, *resolve_date_range(reader)),
        Mode.SNAPSHOT,
        keys=("property_id", *report.dimensions),
        ties=("run_date", "__run_time"),
        column_for=own_name,
    )
    lookback_days = int(options.get("lookback_days", 3))
    if DATE_DIMENSION not in report.dimensions:
        return snapshot_profile
    rolling_config = RollingConfig(
        compute_report, DATE_DIMENSION, start_date, end_date, lookback_days
    )
    return replace(
        snapshot_profile, mode=Mode.CDC, cursor="__run_time", rolling=rolling_config
    )
