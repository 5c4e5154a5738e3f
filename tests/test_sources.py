"""Tests for file parsers, connectors and the HTTP fetcher. All services here are fictional."""

import io
import json
import sys
import zipfile
from itertools import pairwise
from pathlib import Path
from urllib.error import HTTPError
from urllib.parse import parse_qsl, urlsplit

import pyarrow.parquet as pq
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    format_string,
    from_json,
    input_file_name,
    regexp_extract,
    sort_array,
    spark_partition_id,
    substring_index,
    to_json,
)

from tests.support import (
    START,
    create_arrow_table,
    assert_rows,
    create_df,
    land,
    landed,
    get_executed_plan,
    rows_of,
)
from tributary.jobs.connections.archived import LandingArchive, source_cursor_stream
from tributary.jobs.connections.ingest import ingest
from tributary.jobs.connections.live import land_responses, resume_from_delta_links
from tributary.sinks.table import Warehouse
from tributary.sources import http
from tributary.sources.connector import (
    Connector,
    Scan,
    TableInfo,
    connect,
    to_payload_batches,
)
from tributary.sources.files import parse_csv_rows, parse_json_lines, parse_zipped_json
from tributary.sources.http import (
    HttpTransport,
    RequestLimits,
    Response,
    fetch_pages,
    parse_retry_after,
)
from tributary.sources.landing import SCHEMAS, LandingReader
from tributary.sources.paging import (
    ContinuationTokenPaginator,
    NextLinkPaginator,
    PageNumberPaginator,
    OffsetPaginator,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

TEST_LIMITS = RequestLimits(
    requests_per_second=10_000, lanes=2, attempts=3, backoff_seconds=0.001
)


def files(spark, *contents):
    return create_df(spark, "file int, content binary", enumerate(contents))


def test_csv_parser_uses_per_file_headers(spark):
    first_csv = '﻿Event Name,ID\r\n"a, ""b""\nc",1\r\n back\\ ,\r\nshort\r\n'.encode()
    parsed_df = parse_csv_rows(
        files(spark, first_csv, b"id\n2", b"", None), ["id", "event_name"]
    )
    expected = [
        (0, 0, "1", 'a, "b"\nc'),
        (0, 1, None, " back\\ "),
        (0, 2, None, "short"),
        (1, 0, "2", None),
    ]
    assert_rows(parsed_df, expected)


def test_json_lines_parser_reads_files_from_disk(spark, tmp_path):
    (tmp_path / "events.jsonl").write_bytes(
        b'\xef\xbb\xbf{"a":1}\r\n\n[1]\n{"a":2}{"a":3}\n{"a":"\xc3'
    )
    lines_df = parse_json_lines(spark.read.format("binaryFile").load(str(tmp_path)))
    assert_rows(
        lines_df.select("line_no", to_json("record")),
        [(0, '{"a":1}'), (2, None), (3, None), (4, None)],
    )


def test_zip_parser_returns_first_json_member_or_error(spark):
    def build_zip(members):
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zip_file:
            for name, text in members.items():
                zip_file.writestr(name, text)
        return buffer.getvalue()

    rows_json = ' {"rows": [0], "x": {"rows": []}, "rows" : [ 1 , {"a": "],"} ] } '
    valid_zip = build_zip(
        {"read.txt": "", "z.json": rows_json, "a.json": '{"rows": [2]}'}
    )
    # These members are deliberately malformed.
    invalid = [
        "[",
        '{"rows": [1,]}',
        '{"rows": [1]} x',
        '{"rows": [NaN]}',
        '{"rows": [1], 2: 3}',
    ]
    members = ['{"rows": []}', "[1]", "{}", '{"rows": 1}', *invalid]
    edge_case_zips = [build_zip({"a.json": text}) for text in members]
    parsed_df = parse_zipped_json(
        files(
            spark,
            valid_zip,
            build_zip({"a.txt": ""}),
            valid_zip[:50],
            None,
            *edge_case_zips,
        ),
        "rows",
    )
    error_type = substring_index("error", ":", 1)
    assert_rows(
        parsed_df.select("file", "element_no", to_json("element"), error_type),
        [
            (0, 0, "1", None),
            (0, 1, '{"a":"],"}', None),
            (1, None, None, "no JSON member"),
        ]
        + [(file_id, None, None, "unreadable archive") for file_id in (2, 3)]
        + [(file_id, None, None, "no rows") for file_id in (5, 6, 7)]
        + [(file_id, None, None, "invalid JSON") for file_id in range(8, 13)],
    )


def test_batch_read_is_independent_of_partition_count(spark, tables):
    expected = [
        (row["record_id"],)
        for row in landed(tables / "sf0.001", "source_records", "helpdesk.")
    ]
    landing_uri = (tables / "sf0.001").as_uri()
    for num_partitions in (1, 5):
        source = connect(
            spark, LandingArchive, folder=landing_uri, pieces=num_partitions
        )
        tickets_df = source.table("helpdesk.tickets")
        assert tickets_df.rdd.getNumPartitions() == num_partitions
        assert_rows(tickets_df.select("record_id"), expected)


def test_landing_archive_handles_missing_parquet_statistics(spark, tmp_path):
    # A legacy INT96 timestamp has statistics only when all values in a row group are equal.
    legacy_spark = spark.newSession()
    table_path = tmp_path / "source_records.parquet"
    legacy_spark.conf.set("spark.sql.parquet.outputTimestampType", "INT96")
    same_timestamp_rows = [
        (record_id, "f", "s", 1, START, "{}") for record_id in (1, 2, 3)
    ]
    create_df(legacy_spark, SCHEMAS["source_records"], same_timestamp_rows).coalesce(
        1
    ).write.parquet(str(table_path))
    later_batch = create_arrow_table(
        SCHEMAS["source_records"], [(7, "f", "s", 2, START, "{}")]
    )
    pq.write_table(
        later_batch, table_path / "without_statistics.parquet", write_statistics=False
    )

    source = connect(spark, LandingArchive, folder=tmp_path.as_uri())
    end_offsets = [
        source.connector().next_position(Scan("records", after=offset), 1)
        for offset in (None, 3, 7)
    ]
    assert end_offsets == [3, 7, 7]
    assert_rows(source.table("records").select("record_id"), [(1,), (2,), (3,), (7,)])


def test_equality_filters_are_pushed_down_to_connector(spark, tables):
    source = connect(spark, LandingArchive, folder=(tables / "sf0.001").as_uri())
    tickets_df = source.table("helpdesk.tickets", filters={"status": "open"})
    assert "open" not in get_executed_plan(tickets_df)
    assert_rows(
        tickets_df, rows_of(source.table("helpdesk.tickets").filter("status = 'open'"))
    )


def test_rejects_unknown_tables_and_unsupported_filters(spark, tables):
    source = connect(spark, LandingArchive, folder=(tables / "sf0.001").as_uri())
    with pytest.raises(Exception, match="Unknown table 'nothing'"):
        source.table("nothing")
    with pytest.raises(Exception, match="cannot be filtered by priority"):
        source.table("helpdesk.tickets", filters={"priority": "low"})


def test_micro_batches_are_bounded_across_restarts_and_keep_equal_cursors_together(
    spark, tmp_path
):
    for ids in ([9, 1, 2, 3, 3, 3, 7], [20, 21, 22, 23]):
        land(
            tmp_path,
            "source_records",
            [{"record_id": record_id, "feed": "f"} for record_id in ids],
        )
        records_df = source_cursor_stream(
            spark, tmp_path, tmp_path / "target", max_rows=3
        )
    by_batch = records_df.groupBy(regexp_extract(input_file_name(), "data/([^/]*)/", 1))
    batches_df = by_batch.agg(
        sort_array(collect_list("record_id")).alias("ids")
    ).select("ids")
    assert_rows(
        batches_df, [([1, 2, 3, 3, 3],), ([7],), ([9],), ([20, 21, 22],), ([23],)]
    )


class JsonLinesOrderSource(Connector):
    """Connector that reads orders from a JSON Lines file, using line counts as offsets."""

    name = "journal"

    def tables(self):
        schema = (
            "id bigint NOT NULL, version bigint NOT NULL, total decimal(9, 2) NOT NULL"
        )
        return {
            "orders": TableInfo(
                payload_schema=schema,
                mode="cdc_with_deletes",
                keys=("id",),
                cursor="version",
            )
        }

    def lines(self):
        return Path(self.options["file"]).read_text().splitlines()

    def next_position(self, scan, max_rows):
        return len(self.lines())

    def split(self, scan):
        return range(scan.after or 0, scan.until or len(self.lines()))

    def read(self, scan, partition):
        record = json.loads(self.lines()[partition])
        return to_payload_batches(
            [record] if record.get("gone", False) == scan.deletes else []
        )


def test_spec_ingests_from_custom_connector(spark, tmp_path):
    orders = [
        {"id": 1, "version": 1, "total": "9.5"},
        {"id": "2", "version": 1, "total": 3},
        {"id": 1, "version": 2, "gone": True},
    ]
    (tmp_path / "journal").write_text("\n".join(map(json.dumps, orders)))
    table_spec = {
        "source_table": "orders",
        "table_configuration": {"scd_type": "scd_type_2"},
    }
    warehouse = Warehouse(spark, tmp_path / "target")
    source = connect(spark, JsonLinesOrderSource, file=tmp_path / "journal")
    summary_df = ingest(
        {"connection_name": "shop", "objects": [{"table": table_spec}]},
        source,
        warehouse,
    )

    assert_rows(summary_df, [("orders", "orders", "cdc_with_deletes", 2)])
    history_df = (
        warehouse["orders"].read().select("id", col("total").cast("double"), "valid_to")
    )
    assert_rows(history_df, [(1, 9.5, 2), (2, 3.0, None)])


def five_numbers(url):
    """Return the numbers 0 to 4 in pages of two, supporting every pagination style."""
    params = dict(parse_qsl(urlsplit(url).query))
    start = (
        2 * (int(params["page"]) - 1)
        if "page" in params
        else int(params.get("offset", 0))
    )
    has_more = start + 2 < 5
    next_link = f"/numbers?offset={start + 2}" if has_more else None
    body = {
        "data": list(range(5))[start : start + 2],
        "next": {"link": next_link, "at": start + 2 if has_more else None},
    }
    return Response(
        200,
        json.dumps(body),
        {
            "link": (
                f'</first>; rel="first", <{next_link}>; rel="next"' if has_more else ""
            )
        },
    )


@pytest.mark.parametrize(
    "paging",
    [
        PageNumberPaginator("data"),
        OffsetPaginator("data"),
        NextLinkPaginator("next.link"),
        NextLinkPaginator(),
        ContinuationTokenPaginator("offset", "next.at"),
    ],
    ids=repr,
)
def test_paginator_fetches_all_pages(spark, paging):
    requests_df = create_df(
        spark, "parent int, url string", [(7, "https://service.example/numbers?x=1")]
    )
    pages = fetch_pages(requests_df, five_numbers, paging, TEST_LIMITS).collect()
    assert [number for page in pages for number in json.loads(page.body)["data"]] == [
        0,
        1,
        2,
        3,
        4,
    ]
    assert {page.parent for page in pages} == {7}
    assert [page.outcome for page in pages] == [None] * (len(pages) - 1) + ["complete"]


def test_striping_distributes_pages_of_one_request_across_partitions(spark):
    requests_df = create_df(spark, "url string", [("https://service.example/numbers",)])
    pages_df = fetch_pages(
        requests_df, five_numbers, PageNumberPaginator("data").stripes(2), TEST_LIMITS
    )
    numbers = explode(from_json("body", "data array<int>")["data"])
    by_task_df = pages_df.withColumn("task", spark_partition_id()).select(
        "task", "stripe", numbers
    )
    assert_rows(by_task_df, [(0, 0, 0), (0, 0, 1), (1, 1, 2), (1, 1, 3), (0, 0, 4)])


class ScriptedTransport:
    """Fake transport that returns each path's scripted responses in order, then repeats the last."""

    def __init__(self):
        self.scripts = {
            "/flaky": [
                Response(429, headers={"retry-after": "0"}),
                Response(200, '{"cut'),
                Response(200, "{}"),
            ],
            "/down": [Response(None)],
            "/private": [Response(403, "{}")],
            "/gone": [Response(404)],
            "/circle": [Response(200, '{"next": "again"}')],
        }

    def __call__(self, url):
        responses = self.scripts[urlsplit(url).path]
        return responses.pop(0) if len(responses) > 1 else responses[0]


def create_requests_df(spark, feed, *paths):
    rows = [(feed, path[1:], 1, f"https://service.example{path}") for path in paths]
    return create_df(
        spark, "feed string, scope_key string, sync_no int, url string", rows
    )


def test_errors_are_retried_or_skipped_and_only_failed_requests_are_refetched(
    spark, tmp_path
):
    transport = ScriptedTransport()
    landing = LandingReader(spark, tmp_path)
    requests_df = create_requests_df(spark, "f", *transport.scripts)
    paginator = ContinuationTokenPaginator("t", "next")
    for _ in range(2):
        responses_df = land_responses(
            requests_df, landing, transport, paginator, TEST_LIMITS
        )
    assert responses_df.select("page_id").distinct().count() == responses_df.count()
    assert_rows(
        responses_df.groupBy("scope_key").agg(count("*"), F.max("outcome")),
        [
            ("flaky", 3, "complete"),
            ("down", 6, "failed"),
            ("private", 1, "forbidden"),
            ("gone", 1, "missing"),
            ("circle", 2, "looped"),
        ],
    )


def test_spec_ingests_fetched_pages(spark, tmp_path):
    def fake_transport(url):
        page = int(url.rpartition("=")[2])
        return Response(
            200, json.dumps([{"name": f"branch {page}"}] if page < 3 else [])
        )

    landing = LandingReader(spark, tmp_path)
    warehouse = Warehouse(spark, tmp_path)
    requests_df = create_requests_df(spark, "code.branches", "/team/one", "/team/two")
    land_responses(
        requests_df, landing, fake_transport, PageNumberPaginator(), TEST_LIMITS
    )
    spec = {
        "connection_name": "code_hosting",
        "objects": [{"table": {"source_table": "branches"}}],
    }
    assert_rows(
        ingest(spec, landing, warehouse), [("branches", "branches", "snapshot", 4)]
    )


def test_requests_resume_from_latest_delta_link_per_scope(spark, tmp_path):
    base_url = "https://service.example"
    other_url = "https://elsewhere.example"
    links = [
        ("a", f"{base_url}/old"),
        ("a", f"{base_url}/new"),
        ("a", None),
        ("b", f"{other_url}/b"),
    ]
    pages = [
        (
            page_id,
            "f",
            scope,
            1,
            None,
            None,
            None,
            200,
            json.dumps({"@odata.deltaLink": link}),
        )
        for page_id, (scope, link) in enumerate(links)
    ]
    pages_df = LandingReader(spark, land(tmp_path, "api_pages", pages)).pages("f")
    requests_df = create_requests_df(spark, "f", "/a", "/b", "/c")
    resumed_df = resume_from_delta_links(requests_df, pages_df, "@odata.deltaLink")
    assert_rows(
        resumed_df.select("url"),
        [(f"{base_url}/{path}",) for path in ("new", "b", "c")],
    )


def test_rate_limit_is_shared_across_partitions(spark):
    requests_df = spark.range(8).select(
        format_string("https://service.example/%d", "id").alias("url")
    )
    pages_df = fetch_pages(
        requests_df,
        lambda url: Response(200, "[]"),
        PageNumberPaginator(),
        RequestLimits(20, lanes=2),
    )
    partitions = rows_of(
        pages_df.groupBy(spark_partition_id()).agg(
            sort_array(collect_list("fetched_at"))
        )
    )
    assert len(partitions) == 2
    assert all(
        (b - a).total_seconds() > 0.08
        for _, times in partitions
        for a, b in pairwise(times)
    )


def test_links_to_other_hosts_are_not_followed(spark):
    requests_df = create_df(
        spark, "id int, url string", [(1, "https://service.example/a")]
    )
    cross_host_response = Response(200, '{"next": "https://elsewhere.example/b"}')
    pages_df = fetch_pages(
        requests_df,
        lambda url: cross_host_response,
        NextLinkPaginator("next"),
        TEST_LIMITS,
    )
    assert_rows(
        pages_df.select("page_no", "http_status", "outcome"), [(1, 200, "failed")]
    )


def test_transport_returns_http_errors_and_timeouts_as_responses(monkeypatch):
    def fake_urlopen(request, timeout):
        assert request.get_header("Authorization") == "made-up token"
        if "slow" in request.full_url:
            raise TimeoutError
        raise HTTPError(
            request.full_url, 429, "", {"Retry-After": "3"}, io.BytesIO(b"{}")
        )

    monkeypatch.setattr(http, "urlopen", fake_urlopen)
    # This is a dummy credential for the test.
    transport = HttpTransport(headers=lambda: {"Authorization": "made-up token"})
    assert transport("https://service.example/busy") == Response(
        429, "{}", {"retry-after": "3"}
    )
    assert transport("https://service.example/slow") == Response(None)
    with pytest.raises(ValueError, match="web address"):
        transport("file:///etc/hostname")


@pytest.mark.parametrize(
    ("header", "seconds"),
    [
        ("68", 68),
        ("Sat, 01 Mar 2025 00:02:00 GMT", 120),
        ("Fri, 28 Feb 2025 00:00:00 GMT", 0),
        ("", None),
    ],
)
def test_parse_retry_after_accepts_seconds_or_http_date(header, seconds):
    assert parse_retry_after(header, START) == seconds
