"""Reports and sessions computed from raw visitor events."""

from collections.abc import Sequence
from datetime import date, datetime
from functools import partial
from itertools import batched
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tributary.functions.times import utc, utc_date
from tributary.operators.audience import estimate_rolling_users, sampled_users
from tributary.operators.reports import DATE_DIMENSION, Report, get_preset, run_report
from tributary.operators.sessions import VISITOR_KEY, is_engaged
from tributary.session import scratch
from tributary.sinks.backfill import resolve_date, restate_days, roll_forward
from tributary.sinks.table import Warehouse
from tributary.sources.landing import LandingReader
from tributary.streaming.aggregates import stream_sessions

EVENTS_BY_BROWSER = Report(
    dimensions=(DATE_DIMENSION, "event_name", "browser"),
    metrics=("event_count", "active_users", "page_count"),
    first_date=date(2025, 3, 1),
    last_date=date(2025, 3, 28),
    where="event_name IS DISTINCT FROM 'scroll'",
    having="event_count >= 2",
)
FIRST_STORED_AT = utc("2025-03-22")
WEEKLY_RUN_TIMES = tuple(utc(f"2025-03-{day:02d}T12:00") for day in (8, 15, 22, 29))


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return LandingReader(spark, data_dir).table("web_events")


def dimension_report(
    spark: SparkSession, data_dir: str, *, report: Report = EVENTS_BY_BROWSER
) -> DataFrame:
    """Run a custom report. The default aggregates non-scroll events by name and browser."""
    return run_report(_events(spark, data_dir), report)


def preset_report(
    spark: SparkSession, data_dir: str, name: str, **overrides: Any
) -> DataFrame:
    """Run the named preset report, applying ``overrides`` to its :class:`Report` settings."""
    return run_report(_events(spark, data_dir), get_preset(name, **overrides))


def traffic_by_country_report(
    spark: SparkSession, data_dir: str, **overrides: Any
) -> DataFrame:
    """Report daily active users, sessions and page views by country."""
    return preset_report(spark, data_dir, "traffic_by_country", **overrides)


def user_acquisition_report(
    spark: SparkSession, data_dir: str, **overrides: Any
) -> DataFrame:
    """Report daily sessions, users, new users and engagement by traffic source and medium."""
    return preset_report(spark, data_dir, "user_acquisition", **overrides)


def page_performance_report(
    spark: SparkSession, data_dir: str, **overrides: Any
) -> DataFrame:
    """Report daily views, average session duration and bounce rate by page."""
    return preset_report(spark, data_dir, "page_performance", **overrides)


def item_purchases_report(
    spark: SparkSession, data_dir: str, **overrides: Any
) -> DataFrame:
    """Report daily views, cart additions, purchases and revenue by product."""
    return preset_report(spark, data_dir, "ecommerce_purchases", **overrides)


def landing_page_report(
    spark: SparkSession, data_dir: str, **overrides: Any
) -> DataFrame:
    """Report daily sessions, users, purchases and revenue by landing page."""
    return preset_report(spark, data_dir, "landing_page_performance", **overrides)


def user_retention_report(
    spark: SparkSession, data_dir: str, **overrides: Any
) -> DataFrame:
    """Report daily users, sessions and engagement for new versus returning visitors."""
    return preset_report(spark, data_dir, "user_retention", **overrides)


def restate_daily_report(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    *,
    stored_at: datetime = FIRST_STORED_AT,
    lookback_days: int = 3,
) -> DataFrame:
    """Restate a daily report last written at ``stored_at`` to include late-arriving events.

    Only the trailing days are recomputed and overwritten. If the table does not exist, it is first
    initialized from the events received before ``stored_at``.
    """
    events = _events(spark, data_dir)
    table = Warehouse(spark, target)["events_summary"]
    if not table.exists:
        received = events.filter(col("received_at") < stored_at)
        table.replace(
            run_report(received, get_preset("events_summary")),
            split_by=col(DATE_DIMENSION),
        )
    restated_from = restate_days(
        table,
        lambda first_date: run_report(
            events, get_preset("events_summary", first_date=first_date)
        ),
        DATE_DIMENSION,
        last_date=(stored_at - datetime.resolution).date(),
        lookback_days=lookback_days,
    )
    return table.read().withColumn("restated", col(DATE_DIMENSION) >= restated_from)


def sync_rolling_report(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    *,
    run_times: Sequence[datetime] = WEEKLY_RUN_TIMES,
    start_date: str = "30daysAgo",
    lookback_days: int = 3,
) -> DataFrame:
    """Incrementally update a daily events report, resuming each run from the latest stored date.

    A scheduler normally passes a single run time. Earlier ``run_times`` catch up on missed runs and
    read only the events received before that time. ``run_date`` identifies the run that last wrote
    each row.
    """
    events = _events(spark, data_dir)
    table = Warehouse(spark, target)["rolling_events_summary"]

    def build_report(
        run_time: datetime, first_date: date, last_date: date
    ) -> DataFrame:
        is_latest_run = run_time == max(run_times)
        received = (
            events if is_latest_run else events.filter(col("received_at") < run_time)
        )
        report_df = run_report(
            received,
            get_preset("events_summary", first_date=first_date, last_date=last_date),
        )
        return report_df.withColumn("run_date", lit(resolve_date("today", run_time)))

    for run_time in sorted(run_times):
        compute = partial(build_report, run_time)
        roll_forward(
            table,
            compute,
            DATE_DIMENSION,
            run_time,
            start_date,
            lookback_days=lookback_days,
        )
    return table.read()


def backfill_daily_report(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    *,
    name: str = "user_acquisition",
    days_per_step: int = 10,
) -> DataFrame:
    """Backfill the full history of a preset report in resumable batches of ``days_per_step`` days.

    The result matches a single run over all events, even when a session spans a batch boundary,
    but each batch shuffles only its own days. Days that are already stored are skipped.
    """
    events = _events(spark, data_dir)
    table = Warehouse(spark, target)[f"backfilled_{name}"]
    days = [
        day
        for (day,) in events.select(utc_date("event_time")).distinct().collect()
        if day
    ]
    pending_days = sorted(
        day for day in days if day.isoformat() > table.marks.get("backfilled_to", "")
    )
    for batch in batched(pending_days, days_per_step):
        # Leave the outer bounds open: no session extends past them, and they may be date.min/max.
        first_date = batch[0] if batch[0] > min(days) else None
        last_date = batch[-1] if batch[-1] < max(days) else None
        with scratch():
            report_df = run_report(
                events, get_preset(name, first_date=first_date, last_date=last_date)
            )
            table.append(
                report_df,
                {"backfilled_to": batch[-1].isoformat()},
                split_by=col(DATE_DIMENSION),
            )
    return table.read() if table.exists else run_report(events, get_preset(name))


def stream_web_sessions(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Update the visitor sessions table from the event stream, accepting arbitrarily late events."""
    warehouse = Warehouse(spark, target)
    sessions = warehouse["web_sessions"]
    events = LandingReader(spark, data_dir).as_stream().table("web_events")
    stream_sessions(events, sessions, warehouse["web_sessions_seen"])
    return sessions.read().select(
        *VISITOR_KEY,
        "session_start",
        "session_end",
        "event_count",
        col("first_event.page_path").alias("landing_page"),
        is_engaged(col("event_count"), col("purchases")).alias("engaged"),
    )


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, 7-day and 28-day active users for each property."""
    dated_events = _events(spark, data_dir).withColumn(
        DATE_DIMENSION, utc_date("event_time")
    )
    return estimate_rolling_users(
        dated_events, ["property_id"], DATE_DIMENSION, "visitor_id", spans=(1, 7, 28)
    )


def sampled_users_report(
    spark: SparkSession, data_dir: str, *, one_in: int = 10
) -> DataFrame:
    """Estimate users by property and country from a deterministic sample of visitors."""
    return sampled_users(
        _events(spark, data_dir), ["property_id", "country"], "visitor_id", one_in
    )
