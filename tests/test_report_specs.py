"""Tests for web reports configured as tables in a spec. The hand-written events are synthetic."""

from collections import defaultdict
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col

from tests.support import assert_rows, at, create_df, land, landed, rows_of
from tributary.jobs.connections.ingest import ingest
from tributary.jobs.connections.specified import (
    REPORT_RUNS,
    build_spec,
    sync_preset_reports,
)
from tributary.operators.report_requests import build_filter_condition, build_report
from tributary.operators.reports import PRESETS
from tributary.plans.spec import SpecError
from tributary.sinks.table import Warehouse
from tributary.sources.landing import LandingReader

MINUTES_PER_DAY = 24 * 60


def sessionize(events):
    open_sessions = {}
    for event in sorted(events, key=lambda e: e["event_time"]):
        visitor = (event["property_id"], event["visitor_id"])
        time = event["event_time"]
        start, last_seen = open_sessions.get(visitor, (time, time))
        open_sessions[visitor] = (
            time if time - last_seen > timedelta(minutes=30) else start
        ), time
        yield event | {"session": (event["visitor_id"], open_sessions[visitor][0])}


def test_each_report_syncs_according_to_its_options(spark, data_dir):
    events = {
        event["event_id"]: event
        for event in landed(data_dir, "web_events")
        if event["event_time"]
    }
    reports = {
        "traffic_by_country": ("country", lambda _: date(2025, 3, 10), 3),
        "events_summary": ("event_name", lambda today: today - timedelta(30), 1),
        "browsers": ("browser", lambda today: today - timedelta(7), None),
    }
    expected = []
    for name, (dimension, get_start_date, lookback) in reports.items():
        stored, is_filtered = {}, name == "events_summary"
        for run_time in REPORT_RUNS:
            today, groups, stored = (
                run_time.date(),
                defaultdict(list),
                stored if lookback else {},
            )
            first_date = max(
                (key[1] - timedelta(lookback) for key in stored),
                default=get_start_date(today),
            )
            stored = {key: row for key, row in stored.items() if key[1] < first_date}
            for event in sessionize(
                e for e in events.values() if e["received_at"] < run_time
            ):
                if first_date <= (day := event["event_time"].date()) <= today:
                    groups[
                        event["property_id"], lookback and day, event[dimension]
                    ].append(event["session"])
            for key, event_sessions in groups.items():
                sessions = {
                    session for session in event_sessions if session[0] is not None
                }
                counts = (
                    (len(sessions), None)
                    if dimension == "country"
                    else (None, len(event_sessions))
                )
                if not is_filtered or key[2] != "scroll" and len(event_sessions) >= 2:
                    stored[key] = (
                        len({visitor for visitor, _ in sessions}),
                        *counts,
                        today,
                    )
        expected += [(name, *key, *row) for key, row in stored.items()]
    assert_rows(sync_preset_reports(spark, data_dir), expected)


def test_run_overwrites_only_lookback_window_and_scd2_keeps_prior_values(
    spark, tmp_path
):
    on_time = [("p", day, 0) for day in range(4)]
    late = [("p", day, 4 * MINUTES_PER_DAY) for day in (1, 2)]
    events = [
        {
            "event_id": n,
            "property_id": site,
            "event_time": at(day * MINUTES_PER_DAY),
            "received_at": at(arrival),
        }
        for n, (site, day, arrival) in enumerate([*on_time, *late, ("q", 3, 0)])
    ]
    options = {"metrics": ["eventCount"], "start_date": "2daysAgo", "lookback_days": 1}
    options["property_ids"] = ["p"]
    scd2_options = options | {"dimensions": ["date"], "scd_type": "SCD_TYPE_2"}
    scd2_options |= {
        "prebuilt_report": "events_summary",
        "primary_keys": ["property_id", "date"],
    }
    spec = build_spec("web", {"traffic_by_country": options, "versions": scd2_options})
    spec["objects"][0]["table"] |= {
        "destination_catalog": "web",
        "destination_schema": "daily",
    }
    landing_dir = land(tmp_path, "web_events", events)
    warehouse = Warehouse(spark)
    files = []
    for day in (-9, 3.5, 4.5):
        summary_df = ingest(
            spec,
            LandingReader(spark, landing_dir, run_time=at(day * MINUTES_PER_DAY)),
            warehouse,
        )
        files.append(
            warehouse["web.daily.traffic_by_country"].read(["2025-03-02"]).inputFiles()
        )

    assert_rows(
        summary_df.select("ingestion_mode", "row_count"), [("cdc", 3), ("cdc", 4)]
    )
    columns = F.day("report_date"), "event_count", F.day("run_date")
    current_df = spark.table("web_daily.traffic_by_country").select(*columns)
    assert_rows(current_df, [(2, 1, 4), (3, 2, 5), (4, 1, 5)])
    assert files[0] == [] and files[1] == files[2] != []
    history_df = warehouse["versions"].read().select(*columns)
    assert_rows(history_df, [(2, 1, 4), (3, 1, 4), (3, 2, 5), (4, 1, 4)])


@pytest.mark.parametrize(
    ("options", "complaint"),
    [
        ({"scd_typ": "SCD_TYPE_2"}, "takes no option scd_typ"),
        ({"metrics": ["visits"]}, "no metric 'visits'"),
        (
            {"metrics": ["itemRevenue", "sessions"]},
            "no metric 'sessions' in item scope",
        ),
        ({"dimensions": ["planet"]}, "planet"),
        ({"dimensions": {"date": 1}}, "list of names"),
        ({"start_date": "last week"}, "last week"),
        ({"dimension_filter": {"filter": {"fieldName": "country"}}}, "Not a filter"),
        (
            {"metric_filter": {"filter": {"fieldName": "newUsers", "emptyFilter": {}}}},
            "new_users",
        ),
    ],
)
def test_invalid_options_raise_spec_error(spark, tables, tmp_path, options, complaint):
    reader = LandingReader(spark, tables / "sf0.001")
    spec = build_spec("web", {"events_summary": options})
    with pytest.raises(SpecError, match=complaint):
        ingest(spec, reader, Warehouse(spark, tmp_path))
    assert not list(tmp_path.iterdir())


def test_preset_without_options_is_unchanged():
    assert all(build_report(report) == report for report in PRESETS.values())


def test_filter_expressions_match_expected_values(spark):
    def path_filter(**criteria):
        return {"filter": {"fieldName": "pagePath", **criteria}}

    def string_filter(match_type, value, **options):
        return path_filter(
            stringFilter={"matchType": match_type, "value": value, **options}
        )

    values = [None, "", "/Shop", "/shop/cart", "7", "10.5"]
    low = {"int64Value": "7"}
    high = {"doubleValue": 10}
    filter_group = {
        "expressions": [
            string_filter("BEGINS_WITH", "/s"),
            string_filter("ENDS_WITH", "CART"),
        ]
    }
    cases = [
        (string_filter("EXACT", "/shop"), ["/Shop"]),
        (string_filter("CONTAINS", "shop", caseSensitive=True), ["/shop/cart"]),
        (string_filter("FULL_REGEXP", "/s.*p|7"), ["/Shop", "7"]),
        (string_filter("PARTIAL_REGEXP", r"\d\."), ["10.5"]),
        (path_filter(inListFilter={"values": ["/SHOP", 7]}), ["/Shop", "7"]),
        (
            path_filter(numericFilter={"operation": "GREATER_THAN", "value": low}),
            ["10.5"],
        ),
        (path_filter(betweenFilter={"fromValue": low, "toValue": high}), ["7"]),
        (path_filter(emptyFilter={}), [None, ""]),
        ({"andGroup": filter_group}, ["/shop/cart"]),
        ({"notExpression": {"orGroup": filter_group}}, [None, "", "7", "10.5"]),
    ]
    df = create_df(spark, "page_path string", [(value,) for value in values])
    conditions = [build_filter_condition(expression, col) for expression, _ in cases]
    matches_by_value = dict(rows_of(df.select("*", array(*conditions))))
    for i, (_, expected) in enumerate(cases):
        assert [value for value in values if matches_by_value[value][i]] == expected
