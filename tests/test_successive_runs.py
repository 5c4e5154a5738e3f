"""Tests for state that must persist across runs. All hosts and records are synthetic."""

import json
import re
from collections import defaultdict
from datetime import date, datetime, timedelta

import pytest

from tests.support import START, assert_rows, at, land, landed, rows_of
from tributary.cli import main
from tributary.jobs.chat.directory import ingest_snapshot_history
from tributary.jobs.code_hosting.repositories import ingest_code_reviews
from tributary.jobs.connections.ingest import ingest_spec
from tributary.jobs.connections.specified import (
    ingest_code_repositories,
    ingest_historian_derived,
)
from tributary.jobs.crm.deals import ingest_cdc_deletes_current
from tributary.jobs.web.reports import (
    WEEKLY_RUN_TIMES,
    preset_report,
    sync_rolling_report,
)
from tributary.operators.reports import PRESETS
from tributary.sinks.backfill import resolve_date
from tributary.sinks.table import Table, Warehouse
from tributary.storage import SparkFolder, open_file_system


def page(page_id, feed, scope, sync_no, body, status=200):
    return page_id, feed, scope, sync_no, START, None, None, status, json.dumps(body)


def make_spec(connection, *tables):
    return {
        "connection_name": connection,
        "objects": [{"table": table} for table in tables],
    }


def make_scd2_table_spec(source_table):
    return {
        "source_table": source_table,
        "table_configuration": {"scd_type": "SCD_TYPE_2"},
    }


def test_review_is_deferred_until_its_pull_request_arrives(spark, tmp_path):
    pages = [
        page(1, "code.reviews", "o/r#7", 1, [{"id": 70}]),
        page(2, "code.pulls", "o/r", 2, [{"number": 7}]),
        page(3, "code.pulls", "o/r", 3, [{"number": 7}]),
    ]
    counts = [
        ingest_code_reviews(
            spark, land(tmp_path, "api_pages", [row]), tmp_path / "tables"
        ).count()
        for row in pages
    ]
    assert counts == [0, 1, 1]


def test_failed_fetch_deletes_no_rows_even_after_old_pages_expire(spark, tmp_path):
    def make_page(page_id, scope, sync_no, names, status=200):
        return page(
            page_id,
            "code.branches",
            scope,
            sync_no,
            [{"name": name} for name in names],
            status,
        )

    runs = [
        [
            make_page(1, "a", 1, "xy"),
            make_page(2, "b", 1, "x"),
            make_page(3, "c", 1, "x"),
        ],
        [
            make_page(4, "a", 2, "", status=503),
            make_page(5, "b", 2, "z"),
            make_page(6, "c", 2, ""),
        ],
    ]
    spec = make_spec("code_hosting", {"source_table": "branches"})
    target_dir = tmp_path / "tables"
    for run_no, pages in enumerate(runs):
        ingest_spec(
            spark,
            land(tmp_path / str(run_no), "api_pages", pages),
            target_dir,
            spec=spec,
        )
    warehouse = Warehouse(spark, target_dir)
    branches_df = warehouse["branches"].read().select("scope_key", "name")
    assert_rows(branches_df, [("a", "x"), ("a", "y"), ("b", "z")])
    assert_rows(warehouse["branches_incomplete"].read(), [("a", 2, "failed")])


def get_complete_listing(exchanges):
    """Return a paginated listing's records in order, or ``None`` if pagination is incomplete."""
    pages = {}
    for exchange in exchanges:
        try:
            if exchange["http_status"] == 200 and isinstance(
                body := json.loads(exchange["body"]), list
            ):
                links = [
                    header
                    for header in exchange["headers"] or ()
                    if (header["name"] or "").lower() == "link"
                ]
                pages[exchange["url"]] = body, links and links[0]["value"] or ""
        except (TypeError, ValueError):
            continue
    url, records = exchanges[0]["url"], []
    while url in pages:
        body, links = pages.pop(url)
        records += body
        if not (next_link := re.search(r'<([^>]*)>; rel="next"', links)):
            return records
        url = next_link[1]
    return None


def test_repositories_match_latest_complete_snapshot_per_owner(spark, data_dir):
    exchanges_by_sync = defaultdict(list)
    expected = {}
    for exchange in landed(data_dir, "http_exchanges", "code.repositories"):
        exchanges_by_sync[exchange["scope_key"], exchange["sync_no"]].append(exchange)
    for (owner, sync_no), exchanges in sorted(exchanges_by_sync.items()):
        if (repos := get_complete_listing(exchanges)) is not None:
            expected[owner] = {
                int(repo["id"]): (
                    sync_no,
                    repo.get("name"),
                    repo.get("private"),
                    repo.get("topics"),
                )
                for repo in repos
                if repo and str(repo.get("id")).isdigit()
            }
    columns = (
        "scope_key",
        "repository_id",
        "sync_no",
        "repository_name",
        "is_private",
        "topics",
    )
    assert_rows(
        ingest_code_repositories(spark, data_dir).select(*columns),
        [
            (owner, key, *row)
            for owner, rows in expected.items()
            for key, row in rows.items()
        ],
    )


def test_scd2_spec_processes_every_snapshot(spark, tables, tmp_path):
    landing_dir = tables / "sf0.001"
    ingest_spec(
        spark,
        landing_dir,
        tmp_path,
        spec=make_spec("landing", make_scd2_table_spec("chat_snapshots")),
    )
    history_df = Warehouse(spark, tmp_path)["chat_snapshots"].read()
    assert_rows(history_df, rows_of(ingest_snapshot_history(spark, landing_dir)))


def test_published_tables_update_only_after_successful_runs(
    spark, tmp_path, monkeypatch
):
    def ingest_changes(*changes):
        rows = [{"change_id": n, "updated_at": at(n)} | change for n, change in changes]
        return ingest_spec(
            spark, land(tmp_path, "deal_changes", rows), tmp_path / "t", spec=spec
        )

    def read_published():
        session = spark.newSession()
        deals_df = session.sql("SELECT deal_id, contact_ids FROM lake_sales.deals")
        return (
            rows_of(deals_df.orderBy("deal_id")),
            session.table("lake_sales.versions").count(),
        )

    namespace = {"destination_catalog": "lake", "destination_schema": "sales"}
    current_spec = namespace | {
        "source_table": "deal_changes",
        "destination_table": "deals",
    }
    history_spec = (
        namespace
        | make_scd2_table_spec("deal_changes")
        | {"destination_table": "versions"}
    )
    spec = make_spec("landing", current_spec, history_spec)

    summary_df = ingest_changes(
        (1, {"deal_id": 1, "contact_ids": ["a"]}), (2, {"deal_id": 2})
    )
    assert_rows(summary_df.select("destination"), [("deals",), ("versions",)])
    assert read_published() == ([(1, ["a"]), (2, None)], 2)
    ingest_changes(
        (3, {"deal_id": 1, "contact_ids": ["b"]}), (4, {"deal_id": 2, "archived": True})
    )
    assert read_published() == ([(1, ["b"])], 3)

    def fail_on_history_table(table, *args):
        if table.path.endswith("versions"):
            raise OSError("the store is unreachable")
        original_patch(table, *args)

    original_patch = Table.patch
    with monkeypatch.context() as patcher, pytest.raises(
        Exception, match="unreachable"
    ):
        patcher.setattr(Table, "patch", fail_on_history_table)
        ingest_changes((5, {"deal_id": 1, "contact_ids": ["c"]}))
    assert read_published() == ([(1, ["b"])], 3)
    ingest_changes()
    assert read_published() == ([(1, ["c"])], 4)


def test_backlog_can_be_ingested_in_batches_then_compacted(spark, tmp_path):
    for change_id in range(3):
        change = {"change_id": change_id, "deal_id": 1, "updated_at": at(change_id)}
        land(tmp_path, "deal_changes", [change])
    batched_spark = spark.newSession()
    target_dir = tmp_path / "tables"
    batched_spark.conf.set("spark.tributary.filesPerBatch", "1")
    ingest_cdc_deletes_current(batched_spark, tmp_path, target_dir)
    assert len(Warehouse(spark, target_dir)["deals"].locations()[1]) == 2
    main(["compact", "--target", str(target_dir)])
    deals = Warehouse(spark, target_dir)["deals"]
    assert deals.locations()[1] == [] and rows_of(deals.read().select("change_id")) == [
        (2,)
    ]


@pytest.mark.parametrize(
    ("basis", "averages"), [("TimeWeighted", [3.0, 4.0]), ("EventWeighted", [2.0, 9.0])]
)
def test_historian_summary_respects_aggregation_options(
    spark, tmp_path, basis, averages
):
    samples = [
        {
            "tag_webid": "t",
            "sample_time": at(minute),
            "reading": reading,
            "ingested_at": START,
        }
        for minute, reading in ((0, 0.0), (5, 4.0), (30, 9.0))
    ]
    options = {
        "summary_type": "Average",
        "calculation_basis": basis,
        "summary_duration": "20m",
    }
    derived_df = ingest_historian_derived(
        spark, land(tmp_path, "tag_samples", samples), **options
    )
    summaries_df = derived_df.filter("table_name = 'streamset_summary'").select(
        "value_time", "tag_value"
    )
    assert_rows(summaries_df, zip([at(0), at(20)], averages))


def test_rolling_report_resumes_from_latest_stored_date(spark, data_dir):
    events = {
        row["event_id"]: row
        for row in landed(data_dir, "web_events")
        if row["event_time"]
    }
    expected = {}
    for run_time in WEEKLY_RUN_TIMES:
        today, visitors = run_time.date(), defaultdict(list)
        start_date = max(
            (key[1] - timedelta(3) for key in expected), default=today - timedelta(30)
        )
        for event in events.values():
            day = event["event_time"].date()
            is_received = event["received_at"] < run_time
            if start_date <= day <= today and (
                is_received or run_time == WEEKLY_RUN_TIMES[-1]
            ):
                visitors[event["property_id"], day, event["event_name"]].append(
                    event["visitor_id"]
                )
        expected = {
            key: row
            for key, row in expected.items()
            if not start_date <= key[1] <= today
        }
        expected |= {
            key: (len(ids), len({*ids} - {None}), today)
            for key, ids in visitors.items()
        }
    assert_rows(
        sync_rolling_report(spark, data_dir),
        [key + row for key, row in expected.items()],
    )


@pytest.mark.parametrize(
    ("text", "day"),
    [("today", 9), ("yesterday", 8), ("7daysAgo", 2), ("2025-03-04", 4)],
)
def test_relative_dates_resolve_against_utc_run_date(text, day):
    run_time = datetime.fromisoformat("2025-03-10T01:00+02:00")
    assert resolve_date(text, run_time) == date(2025, 3, day)


@pytest.mark.parametrize(
    ("name", "column"),
    [
        ("device_breakdown", "device_category"),
        ("promotions_performance", "item_promotion_name"),
        ("demographic_details", "language"),
        ("audience_performance", "audience_name"),
        ("tech_details", "operating_system"),
        ("advertising_channels", "default_channel_group"),
    ],
)
def test_preset_report_uses_optional_columns_when_present(
    spark, tmp_path, name, column
):
    event = {"event_id": 1, "property_id": "p", "visitor_id": "v", "event_time": START}
    event |= {
        "event_name": "purchase",
        "cart": [{"item_id": "i", "price": 2.0}],
        column: "x",
    }
    [row] = preset_report(spark, land(tmp_path, "web_events", [event]), name).collect()
    assert row[column] == "x" and any(row[metric] for metric in PRESETS[name].metrics)


def test_executor_paths_include_file_system_scheme(spark, tmp_path):
    path = tmp_path / "a b#c?d"
    assert open_file_system(SparkFolder(spark, str(path)).uri)[1] == str(path)
    with pytest.raises(ValueError, match="names no file system"):
        open_file_system(str(path))


def test_snapshots_are_appended_once_and_published_to_default_schema(spark, tmp_path):
    def ingest_row(connection, source_table, landing_table, row):
        table_spec = {
            "source_table": source_table,
            "table_configuration": {"scd_type": "APPEND_ONLY"},
        }
        landing_dir = land(tmp_path, landing_table, [row])
        spec = make_spec(connection, table_spec)
        ingest_spec(
            spark,
            landing_dir,
            tmp_path / "t",
            spec=spec,
            publish_in=("spark_catalog", "logs"),
        )

    for run_no in (1, 2):
        team = {"entity_id": "t", "kind": "team", "snapshot_no": run_no}
        ingest_row("chat", "teams", "chat_snapshots", team)
        branches_page = page(
            run_no, "code.branches", "a", run_no, [{"name": "main"}, {}]
        )
        ingest_row("code_hosting", "branches", "api_pages", branches_page)
    assert_rows(
        spark.sql("SELECT entity_id, listing_no FROM logs.teams"), [("t", 1), ("t", 2)]
    )
    assert_rows(
        spark.sql("SELECT name, sync_no FROM logs.branches"), [("main", 1), ("main", 2)]
    )
