"""Test spec-driven jobs against hand-computed results. All people and records are synthetic."""

import json
from datetime import date

from pyspark.sql.functions import day

from tests.support import START, assert_rows, at, make_http_exchange, land
from tributary.jobs.connections import specified
from tributary.jobs.connections.archived import ingest_connector_spec
from tributary.jobs.connections.ingest import ingest_spec
from tributary.jobs.sport.events import ingest_sport_event_details
from tributary.jobs.web.reports import sync_rolling_report
from tributary.sinks.table import Warehouse

LABEL_HISTORY_SPEC = specified.build_spec(
    "mailbox", {"labels": {"scd_type": "SCD_TYPE_2"}}
)


def iso_timestamp(minutes):
    return at(minutes).isoformat()


def labels(number, scope, sync_no, name, **fields):
    body = {"labels": [{"id": "x", "name": name}] if name else []}
    return make_http_exchange(
        number, "mail.labels", body, scope_key=scope, sync_no=sync_no, **fields
    )


def get_label_versions(spark, landing_dir, target):
    ingest_spec(spark, landing_dir, target, spec=LABEL_HISTORY_SPEC)
    versions_df = Warehouse(spark, target)["labels"].read()
    return versions_df.select("scope_key", "name", "valid_from", "valid_to")


def test_incremental_scd2_applies_complete_snapshots_like_initial_load(spark, tmp_path):
    pages = [
        labels(1, "a", 1, "old"),
        labels(2, "b", 1, "kept"),
        labels(3, "a", 3, "new"),
        labels(4, "b", 3, "late", next="two"),
        labels(5, "a", 4, None),
    ]
    versions_df = get_label_versions(
        spark, land(tmp_path, "http_exchanges", pages), tmp_path / "t"
    )
    assert_rows(
        versions_df, [("a", "old", 1, 3), ("a", "new", 3, 4), ("b", "kept", 1, None)]
    )

    # In sync 3, snapshot "b" receives its last page, while "a" is refetched and is now incomplete.
    pages = [
        labels(6, "b", 3, None, url="two"),
        labels(7, "a", 3, "new", next="missing"),
    ]
    expected = [("a", "old", 1, 4), ("b", "kept", 1, 3), ("b", "late", 3, None)]
    landing_dir = land(tmp_path, "http_exchanges", pages)
    assert_rows(get_label_versions(spark, landing_dir, tmp_path / "t"), expected)
    assert_rows(get_label_versions(spark, landing_dir, tmp_path / "fresh"), expected)

    # All earlier pages have expired, and the request for one mailbox fails.
    pages = [labels(8, "a", 5, "back"), labels(9, "b", 5, None, http_status=500)]
    landing_dir = land(tmp_path / "later", "http_exchanges", pages)
    assert_rows(
        get_label_versions(spark, landing_dir, tmp_path / "t"),
        [*expected, ("a", "back", 5, None)],
    )


def test_revalidates_stored_snapshot_when_new_pages_arrive(spark, tmp_path):
    def make_page(number, scope, *repositories, **fields):
        return make_http_exchange(
            number, "code.repositories", repositories, scope_key=scope, **fields
        )

    def ingest(*pages):
        landing_dir = land(tmp_path, "http_exchanges", pages)
        return specified.ingest_code_repositories(spark, landing_dir, tmp_path / "t")

    full_record = {
        "id": "1",
        "name": " n ",
        "owner": {"login": "o"},
        "private": True,
        "pushed_at": "soon",
    }
    full_record |= {"stargazers_count": "12", "topics": ["b", "a"]}
    expected_row = ("a", 1, 1, "o", " n ", True, 12, ["b", "a"], None)
    initial_df = ingest(
        make_page(1, "a", {"id": 1, "name": "earlier page"}, {"id": 1.5}, next="two"),
        make_page(2, "a", full_record, url="two"),
        make_page(3, "a", {"id": 9}, sync_no=2, next="two"),
        make_page(4, "a", sync_no=2, url="two", next="two"),
        make_page(5, "b", {"id": 2}),
    )
    assert_rows(initial_df, [expected_row, ("b", 2, 1, *[None] * 6)])
    assert_rows(ingest(make_page(6, "b", {"id": 2}, next="missing")), [expected_row])
    incomplete_df = Warehouse(spark, tmp_path / "t")["repositories_incomplete"].read()
    assert_rows(incomplete_df, [("a", 2, "looped"), ("b", 1, "broken")])


def test_pull_requests_count_deduplicated_comments_from_same_repository(
    spark, tmp_path
):
    def make_comment(number, minute, issue):
        return {
            "id": number,
            "updated_at": iso_timestamp(minute),
            "issue_url": f"https://x.example/{issue}",
        }

    pull = {"id": 1, "number": 7, "updated_at": iso_timestamp(5)}
    latest = pull | {
        "title": "wins",
        "draft": "?",
        "user": {"login": "u"},
        "base": {"ref": "b"},
    }
    rejected = [
        pull | {"number": None, "updated_at": iso_timestamp(9)},
        {"id": 3, "number": 3},
    ]
    comments = [
        make_comment(1, 1, 7),
        make_comment(2, 4, 7),
        make_comment(3, 2, 7),
        make_comment(3, 8, 17),
    ]
    exchanges = [
        make_http_exchange(0, "code.pull_requests", [pull | {"id": 2, "number": 8}]),
        make_http_exchange(1, "code.pull_requests", [pull | {"state": "open"}]),
        make_http_exchange(
            2, "code.pull_requests", [pull | {"title": "first"}, latest, *rejected]
        ),
        make_http_exchange(
            3, "code.pull_requests", [pull | {"updated_at": iso_timestamp(4)}]
        ),
        make_http_exchange(
            4,
            "code.pull_requests",
            [pull | {"updated_at": iso_timestamp(9)}],
            http_status=500,
        ),
        make_http_exchange(5, "code.comments", comments),
        make_http_exchange(
            6, "code.comments", [make_comment(4, 9, 7)], scope_key="elsewhere"
        ),
    ]
    assert_rows(
        specified.ingest_code_pulls(spark, land(tmp_path, "http_exchanges", exchanges)),
        [
            (1, "s", 7, "wins", None, None, at(5), None, "u", "b", 2, at(4)),
            (2, "s", 8, None, None, None, at(5), None, None, None, 0, None),
        ],
    )


def test_users_preserve_raw_text_and_join_organizations_across_scopes(spark, tmp_path):
    earlier = {
        "id": 1,
        "updated_at": "2025-03-01T09:00:00+09:00",
        "email": "gone@x.example",
    }
    latest = f"""{{"id": "1", "updated_at": "{iso_timestamp(1)}", "name": " Ada ", "active": true,
        "role": 2.50, "last_login_at": "never", "organization_id": "5",
        "user_fields": {{"b": 1e3, "a": null, "Z": "z"}}}}"""
    other_users = [
        {"id": 2, "updated_at": iso_timestamp(0), "organization_id": 6},
        {"id": 3},
        None,
    ]
    organization = {
        "id": 5,
        "updated_at": iso_timestamp(0),
        "name": "Org",
        "domain_names": ["b", "a"],
    }
    exchanges = [
        make_http_exchange(1, "helpdesk.users", f'{{"users": [{latest}]}}'),
        make_http_exchange(2, "helpdesk.users", {"users": [earlier, *other_users]}),
        make_http_exchange(
            3,
            "helpdesk.organizations",
            {"organizations": [organization]},
            scope_key="other",
        ),
    ]
    user_fields = ["Z=z", "b=1e3"]
    assert_rows(
        specified.ingest_helpdesk_directory(
            spark, land(tmp_path, "http_exchanges", exchanges)
        ),
        [
            (
                1,
                at(1),
                " Ada ",
                None,
                "2.50",
                True,
                None,
                5,
                user_fields,
                "Org",
                ["b", "a"],
            ),
            (2, at(0), None, None, None, None, None, 6, None, None, None),
        ],
    )


def test_mailbox_settings_use_only_latest_sync(spark, tmp_path):
    responses = [
        ("settings.pop", {"accessWindow": "of an earlier run"}, {"sync_no": 0}),
        ("settings.imap", {"enabled": False}, {}),
        ("settings.imap", {"enabled": True, "maxFolderSize": "100"}, {}),
        ("settings.imap", [], {}),
        (
            "settings.vacation",
            {"enableAutoReply": "yes", "responseSubject": " Away "},
            {},
        ),
        ("settings.language", {"displayLanguage": "de"}, {"http_status": 403}),
        ("profile", {"emailAddress": "me@x.example"}, {}),
        (
            "profile",
            {"emailAddress": "unseen@x.example"},
            {"scope_key": "t", "http_status": None},
        ),
    ]
    exchanges = [
        make_http_exchange(n, f"mail.{r[0]}", r[1], **r[2])
        for n, r in enumerate(responses)
    ]
    assert_rows(
        specified.ingest_mailbox_settings(
            spark, land(tmp_path, "http_exchanges", exchanges)
        ),
        [
            ("s", "me@x.example", None, None, True, 100, None, None, None, " Away "),
            ("t", "t", *[None] * 8),
        ],
    )


def test_published_tables_count_all_rows_but_only_valid_versions(spark, tmp_path):
    changes = [
        (1, 1, 0, "open", None, 1),
        (2, 1, 2, "open", None, 1),
        (3, 1, 1, "won", None, 20),
        (4, 2, 0, "open", None, 1),
        (5, 2, 0, None, True, 20),
        (6, 3, None, "open", None, 1),
    ]
    rows = [
        {
            "change_id": change_id,
            "deal_id": deal_id,
            "stage": stage,
            "archived": archived,
            "sync_no": sync_no,
        }
        | {"updated_at": None if minute is None else at(minute)}
        for change_id, deal_id, minute, stage, archived, sync_no in [
            *changes,
            changes[0],
        ]
    ]
    assert_rows(
        specified.publish_catalog_tables(spark, land(tmp_path, "deal_changes", rows)),
        [
            (1, 4, 3, 2, "open", None),
            (2, 2, 0, None, None, None),
            (3, 1, 0, None, None, None),
        ],
    )


def test_bad_samples_are_included_in_derived_values_but_not_summaries(spark, tmp_path):
    samples = [
        (30, 9.0, None, 0),
        (30, 2.0, None, 1),
        (50, 5.0, False, 0),
        (70, 1.0, True, 0),
    ]
    rows = [
        {
            "tag_webid": "t",
            "sample_time": at(minute),
            "ingested_at": at(ingested_minute),
        }
        | {"reading": reading, "good": good}
        for minute, reading, good, ingested_minute in samples
    ]
    landing_dir = land(tmp_path, "tag_samples", rows)
    assert_rows(
        specified.ingest_historian_derived(
            spark, landing_dir, time=iso_timestamp(50)
        ).drop("tag_webid"),
        [
            ("end", at(70), 1.0, None, True, False),
            ("streamset_end", at(70), 1.0, None, True, False),
            ("recorded_at_time", at(50), 5.0, at(50), False, False),
            ("streamset_summary", at(0), 3600.0, None, None, None),
            ("streamset_summary", at(60), 1200.0, None, None, None),
        ],
    )


def test_excludes_late_events_outside_lookback_window(spark, tmp_path):
    days = [(0, 0), (1, 1), (3, 3), (1, 5), (2, 5)]
    rows = [
        {"event_id": n, "property_id": "p", "event_time": at(event_day * 1440)}
        | {"received_at": at(received_day * 1440)}
        for n, (event_day, received_day) in enumerate(days)
    ]
    options = {"run_times": [at(4 * 1440), at(6 * 1440)], "start_date": "3daysAgo"}
    landing_dir = land(tmp_path, "web_events", rows)
    report_df = sync_rolling_report(spark, landing_dir, lookback_days=1, **options)
    assert_rows(
        report_df.select(day("report_date"), "event_count", "run_date"),
        [(2, 1, date(2025, 3, 5)), (3, 1, date(2025, 3, 7)), (4, 1, date(2025, 3, 7))],
    )


def test_extracts_details_by_event_type(spark, tmp_path):
    xml = b"""<Match xmlns="urn:x"><Event/><Event><KickOff/></Event>
        <Event><Play Team=" A " FromOpenPlay="YES" Side="left"><Cross/></Play></Event>
        <event><CornerKick team="B"><Side>right</Side></CornerKick></event></Match>"""
    files = [(1, "events", "m", 1, START, xml), (2, "events", "m", 2, START, xml[:-9])]
    details_df = ingest_sport_event_details(spark, land(tmp_path, "sport_files", files))
    assert_rows(
        details_df.select(
            "event_no", "event_type", "subtype", "team", "from_open_play", "side"
        ),
        [
            (2, "Play", "Cross", "A", True, None),
            (3, "CornerKick", None, "B", None, "right"),
        ],
    )


def test_connector_deletes_use_separate_stream_and_sequence(spark, tmp_path):
    def make_contact(minute, email, **fields):
        record = {
            "id": "1",
            "updatedAt": iso_timestamp(minute),
            "properties": {"email": email},
        }
        return "crm.contacts", record | fields

    def make_lead(number, **fields):
        return "module.Leads", {"id": number} | fields

    def ingest(first_id, *records):
        numbered = enumerate(records, first_id)
        rows = [
            (n, feed, "s", 1, START, json.dumps(record))
            for n, (feed, record) in numbered
        ]
        landing_dir = land(tmp_path, "source_records", rows * 2)
        return ingest_connector_spec(spark, landing_dir, tmp_path / "t")

    ingest(
        0,
        make_contact(0, "a"),
        make_contact(0, "x", archived=True, archivedAt=iso_timestamp(5)),
        make_contact(9, "loses the tie"),
        make_lead(1, deleted_time=iso_timestamp(5)),
        make_lead(2, Modified_Time=iso_timestamp(0), Email="kept", deleted_time=None),
        ("helpdesk.tickets", {"id": 1.5, "updated_at": iso_timestamp(0)}),
    )
    result_df = ingest(
        10,
        make_contact(2, "a", archived=False),
        make_contact(5, "loses to the delete"),
        make_contact(9, ""),
        make_lead(1, Modified_Time=iso_timestamp(4)),
        make_lead(2, Modified_Time=iso_timestamp(9), deleted_time="never"),
        (
            "helpdesk.tickets",
            {"id": 7, "updated_at": iso_timestamp(1), "subject": " Help "},
        ),
    )
    assert_rows(
        result_df,
        [
            ("crm.contacts", 1, at(0), at(2), "a"),
            ("crm.contacts", 1, at(2), at(5), "a"),
            ("crm.contacts", 1, at(9), None, None),
            ("module.Leads", 2, at(0), None, "kept"),
            ("helpdesk.tickets", 7, at(1), None, " Help "),
        ],
    )
    checkpoints = sorted((tmp_path / "t/module.Leads/_checkpoint").glob("position-*"))
    assert [path.name.rpartition("-")[2] for path in checkpoints] == [
        "deletes",
        "records",
    ]
