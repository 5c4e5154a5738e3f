import random
from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import col, expr, lit, timestamp_add

from tests.support import (
    assert_matches_sql,
    assert_rows,
    at,
    create_df,
    land,
    rows_of,
    collect_row_metrics,
)
from tributary.jobs.web.reports import backfill_daily_report
from tributary.jobs.web.sql import USER_ACQUISITION
from tributary.operators.reports import (
    METRICS,
    PRESETS,
    Report,
    Scope,
    get_preset,
    run_report,
)
from tributary.operators.sessions import get_events_with_session_context
from tributary.sinks.table import Table
from tributary.sources.landing import SCHEMAS

TODAY = date(2025, 3, 1)
MINUTES_PER_DAY = 24 * 60


def events(spark, *rows):
    defaults = {"property_id": "p", "visitor_id": "v", "event_name": "page_view"}
    records = [
        defaults | {"event_id": event_id, "event_time": at(minute)} | overrides
        for event_id, (minute, overrides) in enumerate(rows)
    ]
    return create_df(spark, SCHEMAS["web_events"], records * 2)


def test_session_continues_across_midnight_and_gap_equal_to_timeout(spark):
    events_df = events(
        spark, (-10, {}), (20, {}), (50.001, {}), (60, {"visitor_id": None})
    )
    report = Report(
        ("report_date",),
        ("sessions", "new_users", "page_views", "bounce_rate"),
        first_date=TODAY,
    )
    assert_rows(run_report(events_df, report), [("p", TODAY, 2, 1, 3, 0.5)])


def test_filtered_out_events_still_extend_session(spark):
    scroll = {"event_name": "scroll", "page_path": "/c"}
    events_df = events(
        spark, (0, {"page_path": "/a"}), (25, scroll), (50, {"page_path": "/b"})
    )
    metrics = (
        "sessions",
        "average_session_seconds",
        "event_count",
        "page_count",
        "active_users",
    )
    report = Report((), metrics, where="event_name <> 'scroll'")
    assert_rows(run_report(events_df, report), [("p", 1, 3000.0, 2, 2, 1)])


def create_cross_midnight_sessions(spark):
    """Build sessions of varying length around day four, with gaps at and just above the timeout."""
    rng = random.Random(0)
    start = 3 * MINUTES_PER_DAY
    end = 4 * MINUTES_PER_DAY
    visitor_minutes = {
        "robot": range(0, 8 * MINUTES_PER_DAY, 30),
        "robot that paused": [
            *range(0, start - 600, 30),
            *range(start - 599, start + 60, 30),
        ],
        "stays on": range(end - 1, end + 2500, 30),
        "new just before": range(start - 270, start + 30, 30),
        "returns": [-90 * MINUTES_PER_DAY, start + 5],
        "returns soon": [start - 100, start],
        None: range(start - 600, start + 600, 20),
    }
    visitor_minutes |= {
        str(n): rng.sample(range(start - 900, end + 900), 4 * n) for n in range(30)
    }
    rows = [
        (minute, {"visitor_id": visitor})
        for visitor, minutes in visitor_minutes.items()
        for minute in minutes
    ]
    return events(spark, *rows)


@pytest.mark.parametrize(
    "name", ["user_acquisition", "user_retention", "page_performance"]
)
def test_single_day_report_matches_same_day_of_full_report(spark, name):
    events_df = create_cross_midnight_sessions(spark)
    day = date(2025, 3, 4)
    metrics = tuple({*PRESETS[name].metrics, "average_session_seconds", "event_count"})
    expected_df = run_report(events_df, get_preset(name, metrics=metrics)).where(
        col("report_date") == day
    )
    single_day_df = run_report(
        events_df, get_preset(name, metrics=metrics, first_date=day, last_date=day)
    )
    assert_rows(single_day_df, expected := rows_of(expected_df))
    assert expected


def test_days_outside_session_context_are_not_scanned(spark, tmp_path):
    spark.range(100 * MINUTES_PER_DAY, numPartitions=100).select(
        lit("p").alias("property_id"),
        expr("string(id % 97)").alias("visitor_id"),
        timestamp_add("MINUTE", "id", lit(at(0))).alias("event_time"),
    ).write.parquet(path := str(tmp_path / "events"))
    result_df = get_events_with_session_context(
        spark.read.parquet(path), at(50 * MINUTES_PER_DAY), at(51 * MINUTES_PER_DAY)
    )
    assert (
        MINUTES_PER_DAY
        < collect_row_metrics(result_df)["scanned"]
        <= 3 * MINUTES_PER_DAY
    )


def test_backfill_resumes_after_last_committed_step(spark, tmp_path, monkeypatch):
    create_cross_midnight_sessions(spark).write.parquet(
        str(tmp_path / "web_events.parquet")
    )
    checkpoints, original_append = [], Table.append

    def fail_after_first_append(table, rows, marks, **options):
        original_append(table, rows, marks, **options)
        checkpoints.append(marks["backfilled_to"])
        if len(checkpoints) == 1:
            raise InterruptedError

    monkeypatch.setattr(Table, "append", fail_after_first_append)
    args = (spark, str(tmp_path), str(tmp_path / "tables"))
    with pytest.raises(InterruptedError):
        backfill_daily_report(*args, days_per_step=5)
    result_df = backfill_daily_report(*args, days_per_step=5)
    assert_matches_sql(result_df, USER_ACQUISITION, tmp_path)
    assert checkpoints == ["2025-03-04", "2025-03-08"]


def test_backfill_handles_min_and_max_dates(spark, tmp_path):
    timestamps = [
        datetime(1, 1, 1, 12, tzinfo=UTC),
        datetime(9999, 12, 31, 12, tzinfo=UTC),
    ]
    events_df = events(spark, *((0, {"event_time": ts}) for ts in timestamps))
    land(tmp_path, "web_events", events_df.toArrow())
    result_df = backfill_daily_report(spark, str(tmp_path), days_per_step=1)
    assert_rows(
        result_df.select("report_date", "new_users"), [(date.min, 1), (date.max, 0)]
    )


def test_options_override_preset(spark):
    events_df = events(
        spark, (0, {"browser": "a"}), (1, {"browser": "a"}), (2, {"browser": None})
    )
    report = get_preset(
        "traffic_by_country", dimensions=("browser",), having="page_views > 1"
    )
    assert_rows(run_report(events_df, report), [("p", "a", 1, 1, 2)])


@pytest.mark.parametrize("name", PRESETS)
def test_every_preset_runs_on_events_with_required_dimensions(spark, name):
    cart = [{"item_id": "i", "quantity": 2, "price": 1.5}, None]
    events_df = events(spark, (0, {}), (1, {"event_name": "purchase", "cart": cart}))
    extra_columns = """device_category language audience_name operating_system default_channel_group
        item_promotion_name"""
    enriched_df = events_df.withColumns(
        {c: lit("x") for c in extra_columns.split()} | {"ad_cost": lit(1.0)}
    )
    report_pdf = run_report(enriched_df, PRESETS[name]).toPandas()
    assert list(report_pdf) == [
        "property_id",
        *PRESETS[name].dimensions,
        *PRESETS[name].metrics,
    ]
    assert len(report_pdf) > 0
    assert all(report_pdf[c].sum() == 3.0 for c in report_pdf if c.endswith("revenue"))


@pytest.mark.parametrize(
    ("request_", "complaint"),
    [
        (lambda: Report(tuple("abcdefghij"), ("sessions",)), "at most 9"),
        (lambda: Report((), tuple(METRICS)[:11]), "1 to 10"),
        (lambda: Report((), ("clicks",)), "no metric"),
        (lambda: Report((), ("sessions",), Scope.ITEM), "no metric"),
        (lambda: get_preset("everything"), "Unknown report"),
    ],
)
def test_invalid_report_requests_raise_value_error(request_, complaint):
    with pytest.raises(ValueError, match=complaint):
        request_()
