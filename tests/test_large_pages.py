"""Test that pages over the variant size limit decode like smaller ones. All pages are synthetic."""

import json

import pytest
from pyspark.sql.functions import col, concat, lit, repeat

from tests.support import assert_rows, create_df
from tributary.functions.json import Json
from tributary.jobs.connections.live import resume_from_delta_links
from tributary.sources.formats import (
    ReportLayout,
    parse_odata_records,
    parse_report_rows,
)
from tributary.sources.payloads import explode_page_records, parse_pages


@pytest.fixture(params=["fitting", "as if too large"])
def pages_of(request, spark, monkeypatch):
    if request.param != "fitting":
        monkeypatch.setattr("tributary.functions.json.SURELY_FITS_BYTES", 0)
        monkeypatch.setattr(
            "tributary.functions.json.parse_if_fitting",
            lambda _: lit(None).cast("variant"),
        )

    def create_parsed_pages(*bodies):
        rows = [(page_id, 200, json.dumps(body)) for page_id, body in enumerate(bodies)]
        return parse_pages(
            create_df(spark, "page_id int, http_status int, body string", rows)
        )

    return create_parsed_pages


def test_page_without_record_array_yields_no_records(pages_of):
    pages = pages_of(
        {"data": [1, "a"]}, {"data": {"id": 2}}, {"data": "[3]"}, {}, [4], 5
    )
    actual = explode_page_records(pages, "data").select(
        "page_id", "record_no", Json("record").text
    )
    assert_rows(actual, [(0, 0, "1"), (0, 1, "a")])


def test_both_odata_envelopes_are_unwrapped(pages_of):
    entry = {"id": 1, "__metadata": {"uri": "x"}, "manager": {"__deferred": {}}}
    bodies = [
        {"results": [None, entry], "__next": "x"},
        [{"id": 2}],
        {"results": 3},
        {"id": 4},
    ]
    records = parse_odata_records(pages_of(*({"d": body} for body in bodies)))
    actual = records.select("page_id", "record_no", Json("record").text)
    assert_rows(actual, [(0, 1, '{"id":1}'), (1, 0, '{"id":2}')])


def test_report_rows_are_parsed_when_headers_follow_rows(pages_of):
    complete_row = {
        "dimensionValues": [{"value": "DE"}, {"value": "20250301"}],
        "metricValues": [{"value": "7"}],
    }
    page = {
        "rows": [complete_row, {"dimensionValues": [{"value": "FR"}]}],
        "dimensionHeaders": [{"name": "country"}, {"name": "date"}],
        "metricHeaders": [{"name": "sessions"}],
    }
    layout = ReportLayout(["date", "country"], {"sessions": "TYPE_INTEGER"})
    assert_rows(
        parse_report_rows(
            pages_of(page, {"rows": [complete_row], "metricHeaders": 1}),
            layout,
            ["page_id"],
        ),
        [
            (0, 0, "2025-03-01", "DE", 7),
            (0, 1, None, "FR", None),
            (1, 0, None, None, None),
        ],
    )


def test_read_resumes_from_latest_delta_link(spark, pages_of):
    link = "https://mail.test/delta?since=7"
    pages = pages_of(
        {"value": [1], "@odata.deltaLink": link}, {"@odata.deltaLink": None}, []
    )
    scoped_pages = pages.withColumns({"feed": lit("mail"), "scope_key": lit("s")})
    schema = "feed string, scope_key string, url string"
    requests = create_df(spark, schema, [("mail", "s", "https://mail.test/all")])
    assert_rows(
        resume_from_delta_links(requests, scoped_pages, "@odata.deltaLink"),
        [("mail", "s", link)],
    )


def test_140_mb_odata_page_yields_all_entries(spark):
    entry = lit(json.dumps({"id": 1, "notes": "x" * 10_000}) + ",")
    entries = repeat(entry, (col("id") + 14_000).cast("int"))
    body = concat(lit('{"d": {"results": ['), entries, lit('{"id": 2}]}}')).alias(
        "body"
    )
    pages = parse_pages(spark.range(1).select(lit(200).alias("http_status"), body))
    counts = parse_odata_records(pages).groupBy(Json("record")["id"].text).count()
    assert_rows(counts, [("1", 14_000), ("2", 1)])
