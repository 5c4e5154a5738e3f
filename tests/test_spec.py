import json
from functools import partial

import pytest
from pyspark.sql.functions import variant_get

from tests.support import assert_rows, at, land
from tributary.cli import main
from tributary.jobs.connections.families import SOURCE_FAMILIES
from tributary.jobs.connections.ingest import ingest_spec
from tributary.plans.spec import ScdType, Spec, SpecError
from tributary.session import run_concurrently
from tributary.sinks.table import Warehouse
from tributary.sources.landing import LandingReader


def make_spec(connection, *tables):
    return {
        "connection_name": connection,
        "objects": [{"table": table} for table in tables],
    }


def make_table_spec(source_table, **configuration):
    return {"source_table": source_table, "table_configuration": configuration}


def page(page_id, feed, sync_no, body):
    return (page_id, feed, "scope", sync_no, at(0), None, None, 200, json.dumps(body))


def test_destination_is_qualified_only_when_catalog_and_schema_are_set():
    spec = make_spec(
        "c",
        {"source_table": "a", "destination_catalog": "main"},
        {"source_table": "a", "destination_schema": "raw", "destination_table": "b"},
        {
            "source_table": "a",
            "destination_catalog": "main",
            "destination_schema": "raw",
        },
    )
    assert [table.destination for table in Spec.parse(spec).tables] == [
        "a",
        "b",
        "main.raw.a",
    ]


@pytest.mark.parametrize("keys", [["id"], '["id"]', "id"])
def test_parse_separates_overrides_from_source_options(keys):
    table_spec = make_table_spec(
        "a", primary_keys=keys, scd_type="append_only", limit=5, states=["open"]
    )
    [table] = Spec.parse(make_spec("c", table_spec)).tables
    assert (table.primary_keys, table.scd_type) == (("id",), ScdType.APPEND_ONLY)
    assert table.options == {"limit": "5", "states": '["open"]'}


@pytest.mark.parametrize(
    ("spec", "complaint"),
    [
        (make_spec("landing"), "at least one"),
        (make_spec(" ", {"source_table": "a"}), "connection_name"),
        (make_spec("nowhere", {"source_table": "a"}), "Unknown connection"),
        (
            {**make_spec("landing", {"source_table": "a"}), "extra": 1},
            "Unknown in the spec: extra",
        ),
        (
            make_spec("landing", {"source_table": "a", "destination": "b"}),
            "Unknown in a table",
        ),
        (make_spec("landing", {"destination_table": "b"}), "Missing in a table"),
        (
            make_spec(
                "landing", make_table_spec("deal_changes", scd_type="SCD_TYPE_3")
            ),
            "Unknown scd_type",
        ),
        (
            make_spec("landing", {"source_table": "a"}, {"source_table": "a"}),
            "Several tables",
        ),
        (
            make_spec(
                "landing", {"source_table": "deal_changes"}, {"source_table": "a"}
            ),
            "Unknown table",
        ),
        (
            make_spec("landing", make_table_spec("deal_changes", primary_keys="deal")),
            "no column deal",
        ),
        (
            make_spec("landing", make_table_spec("tag_samples", scd_type="SCD_TYPE_2")),
            "history",
        ),
    ],
)
def test_invalid_spec_is_rejected_before_any_write(
    spark, tables, tmp_path, spec, complaint
):
    with pytest.raises(SpecError, match=complaint):
        ingest_spec(spark, tables / "sf0.001", tmp_path, spec=spec)
    assert not list(tmp_path.iterdir())


def test_existing_table_rejects_primary_key_or_scd_type_change(spark, tables, tmp_path):
    landing_dir = tables / "sf0.001"
    ingest_spec(
        spark,
        landing_dir,
        tmp_path,
        spec=make_spec("landing", make_table_spec("deal_changes")),
    )
    for override in ({"primary_keys": "company_id"}, {"scd_type": "SCD_TYPE_2"}):
        changed_spec = make_spec("landing", make_table_spec("deal_changes", **override))
        with pytest.raises(ValueError, match="was built with"):
            ingest_spec(spark, landing_dir, tmp_path, spec=changed_spec)


@pytest.mark.parametrize("connection", SOURCE_FAMILIES)
def test_every_source_table_contains_its_key_and_cursor_columns(
    spark, tables, connection
):
    landing = LandingReader(spark, tables / "sf0.001")

    def check_columns(table):
        profile = SOURCE_FAMILIES[connection].profile(landing, table, {})
        columns = profile.feed(landing).columns
        assert len(set(columns)) == len(columns)
        assert {*profile.keys, profile.cursor, *profile.ties, *profile.required} <= {
            *columns,
            None,
        }

    run_concurrently(
        spark,
        [partial(check_columns, table) for table in SOURCE_FAMILIES[connection].tables],
    )


def test_generic_table_uses_schema_from_spec(spark, tmp_path):
    users = [
        {
            "id": 1,
            "updated_at": "2025-03-02T00:00:00Z",
            "active": "no",
            "role": "agent",
        },
        {"id": 1, "updated_at": "2025-03-01T00:00:00Z", "active": "yes"},
        {"id": 2},
    ]
    land(tmp_path, "api_pages", [page(1, "helpdesk.users", 1, {"users": users})])
    ingest_spec(
        spark,
        tmp_path,
        tmp_path,
        spec=make_spec("helpdesk", make_table_spec("users", schema="active boolean")),
    )
    users_df = Warehouse(spark, tmp_path)["users"].read()
    assert_rows(
        users_df.select("id", "active", variant_get("record", "$.role", "string")),
        [(1, False, "agent")],
    )


def test_entity_set_uses_schema_from_field_catalog(spark, tmp_path):
    types = {
        "code": "Edm.String",
        "seats": "Edm.Int32",
        "changed": "Edm.DateTime",
        "head": None,
    }
    land(
        tmp_path,
        "field_catalog",
        [(i, "hr.Unit", *field, False) for i, field in enumerate(types.items())],
    )
    unit = {
        "code": "u",
        "seats": "4",
        "changed": "/Date(1740787200999)/",
        "head": {"__deferred": {}},
    }
    land(tmp_path, "api_pages", [page(1, "hr.Unit", 1, {"d": [unit]})])
    spec = make_spec("hr", make_table_spec("Unit", keys=["code"], cursor="changed"))
    ingest_spec(spark, tmp_path, tmp_path, spec=spec)
    assert_rows(
        Warehouse(spark, tmp_path)["Unit"].read().select(*types),
        [("u", 4, at(0), None)],
    )


def test_snapshots_build_scd2_history_incrementally(spark, tmp_path):
    spec = make_spec(
        "mailbox",
        make_table_spec("labels", scd_type="SCD_TYPE_2", schema="name string"),
    )
    snapshots = [
        [{"id": "a", "name": "Inbox"}, {"id": "b", "name": "Old"}],
        [{"name": "Inbox", "id": "a"}],
        [],
    ]
    for sync_no, labels in enumerate(snapshots, 1):
        ingest_spec(
            spark,
            land(
                tmp_path,
                "api_pages",
                [page(sync_no, "mail.labels", sync_no, {"labels": labels})],
            ),
            tmp_path,
            spec=spec,
        )
    history_df = Warehouse(spark, tmp_path)["labels"].read()
    assert_rows(
        history_df.select("name", "valid_from", "valid_to"),
        [("Inbox", 1, 3), ("Old", 1, 2)],
    )


@pytest.mark.parametrize(
    ("connection", "table"),
    [
        ("crm_modules", make_table_spec("Leads", scd_type="SCD_TYPE_2")),
        ("chat", make_table_spec("message_replies", scd_type="SCD_TYPE_2")),
        ("chat", make_table_spec("channels")),
        ("sport", make_table_spec("events", records="Event", fields=["EventId"])),
        ("imaging", make_table_spec("series")),
        ("historian", make_table_spec("value_at_time", time="2025-03-20T12:00:00Z")),
        ("web", make_table_spec("tech_details", dimensions=["report_date", "browser"])),
        ("product", make_table_spec("profiles", scd_type="SCD_TYPE_2")),
        ("mailbox", make_table_spec("messages", scd_type="APPEND_ONLY")),
    ],
    ids=lambda param: param if isinstance(param, str) else param["source_table"],
)
def test_ingests_discovered_and_overridden_tables(spark, tables, connection, table):
    [summary] = ingest_spec(
        spark, tables / "sf0.001", spec=make_spec(connection, table)
    ).collect()
    assert summary.destination == table["source_table"] and summary.row_count > 0


def test_cli_list_run_and_ingest_commands(spark, tables, tmp_path, capsys):
    main(["list"])
    assert "series_latest" in capsys.readouterr().out
    main(
        [
            "run",
            "chat_row_counts",
            "--data",
            str(tables / "sf0.001"),
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 5
    (tmp_path / "spec.json").write_text(
        json.dumps(make_spec("helpdesk", {"source_table": "tickets"}))
    )
    main(
        [
            "ingest",
            str(tmp_path / "spec.json"),
            "--data",
            str(tables / "sf0.001"),
            "--target",
            str(tmp_path),
        ]
    )
    assert Warehouse(spark, tmp_path)["tickets"].exists
