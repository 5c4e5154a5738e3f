"""Test malformed and edge-case JSON through the jobs that read it. All records are synthetic."""

import io
import json
import zipfile

import pytest
from pyspark.sql.functions import col, concat, isnotnull, lit, repeat, rpad

from tests.support import START, assert_rows, at, create_df, land
from tributary.functions.coerce import (
    EXACT,
    LENIENT,
    Field,
    project,
    text_array_converter,
)
from tributary.functions.json import Json, is_json, parse_document
from tributary.functions.times import relative_timestamp
from tributary.jobs.crm.audits import audit_contract
from tributary.jobs.crm.modules import conform_from_catalog, ingest_crm_modules
from tributary.jobs.records.conform import conform_scalars
from tributary.jobs.surveys.exports import ingest_survey_exports
from tributary.jobs.surveys.forms import ingest_survey_forms
from tributary.operators.relational import union_all
from tributary.operators.reshape import custom_properties, format_key_value_pairs
from tributary.sinks.table import Warehouse
from tributary.sources.payloads import (
    explode_page_records,
    parse_pages,
    with_parsed_json,
)

CONCATENATED_JSON = [
    '{"id":1},"q":1',
    '{"label":"x"},"value":{"label":"y"}',
    '{"id":1},{"id":2}',
    '{"id":1}]',
    '{"id":1}}]]',
    '{"id":1} {"id":2}',
]


def land_records(landing_dir, feed, payloads):
    rows = [
        (n, feed, "tenant", 1, START, payload) for n, payload in enumerate(payloads)
    ]
    return land(landing_dir, "source_records", rows)


def test_json_with_trailing_content_is_malformed(spark, tmp_path):
    land_records(tmp_path, "module.Leads", CONCATENATED_JSON)
    land(tmp_path, "field_catalog", [(1, "module.Leads", "id", "bigint", False)])
    data_dir = land_records(tmp_path, "custom.rows", CONCATENATED_JSON)
    assert conform_scalars(spark, data_dir).count() == 0
    [audit_row] = [
        row
        for row in audit_contract(spark, data_dir).collect()
        if "unparseable" in tuple(row)
    ]
    assert len(CONCATENATED_JSON) in tuple(audit_row)


def test_oversized_document_raises_instead_of_returning_null(spark):
    elements = repeat(lit(f'"{"x" * 1000}",'), col("id").cast("int"))
    text = concat(lit("["), elements, lit("0]"))
    with pytest.raises(Exception, match="too large"):
        spark.range(140_000, 140_001).select(parse_document(text).isNull()).collect()


def test_malformed_pages_are_skipped_and_valid_pages_exploded_at_any_size(spark):
    def create_page(record_id, element_count, suffix):
        element = lit(f'{{"id": {record_id}, "body": "{"x" * 10_000}"}},')
        elements = repeat(element, (col("id") + element_count).cast("int"))
        body = concat(lit('{"data": ['), elements, lit(suffix)).alias("body")
        return spark.range(1).select(lit(200).alias("http_status"), body)

    # The second page is deliberately truncated. The last two are too large for Spark to parse whole.
    pages = [
        create_page(1, 2, "{}]}"),
        create_page(2, 1800, "{}"),
        create_page(3, 14_000, "{}]}"),
    ]
    pages.append(
        create_page(4, 1, '"').withColumn("body", rpad("body", 21_000_000, "x"))
    )
    pages[-1] = pages[-1].withColumn("body", concat("body", lit('"]}')))
    records = explode_page_records(parse_pages(union_all(pages)), "data")
    counts = records.groupBy(Json("record")["id"].text).count()
    assert_rows(counts, [("1", 2), ("3", 14_000), ("4", 1), (None, 3)])
    assert_rows(pages[1].select(parse_document(col("body")).isNull()), [(True,)])


def test_is_json_agrees_with_parser(spark):
    valid = ["1", " null ", '"a"', "[]", '{"a": [1, {"b": 1e5}], "a": 2}']
    invalid = [
        None,
        "",
        "1,2",
        '1,"a":2',
        "NaN",
        "{'a': 1}",
        '"\t"',
        "[1,]",
        "01",
        *CONCATENATED_JSON,
    ]
    df = create_df(spark, "text string", [(text,) for text in (*valid, *invalid)])
    parsed_df = with_parsed_json(df, "text", "parsed")
    assert_rows(
        parsed_df.select("text", is_json(col("text")), isnotnull("parsed")),
        [(text, text in valid, text in valid) for text in (*valid, *invalid)],
    )


def test_survey_answers_preserve_number_formatting(spark, tmp_path):
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w") as archive:
        values = '{"a": 2.50, "b": {"choiceId": 1e3, "textEntry": 2.0}, "c": true, "d": null}'
        archive.writestr("export.json", f'{{"responses": [{{"values": {values}}}]}}')
    data_dir = land(
        tmp_path,
        "export_files",
        [(1, "survey.responses", "s", 1, START, None, content.getvalue())],
    )
    assert_rows(
        ingest_survey_exports(spark, data_dir).select(
            "question_id", "choice_id", "text_entry"
        ),
        [
            ("a", None, "2.50"),
            ("b", "1e3", "2.0"),
            ("c", None, "True"),
            ("d", None, None),
        ],
    )


def test_export_over_document_size_limit_ingests_all_responses(spark, tmp_path):
    response = json.dumps(
        {"responseId": "r", "notes": "x" * 10_000, "values": {"Q1": 1}}
    )
    content = io.BytesIO()
    with zipfile.ZipFile(
        content, "w", zipfile.ZIP_DEFLATED, compresslevel=1
    ) as archive:
        archive.writestr(
            "export.json", f'{{"responses": [{",".join([response] * 14_000)}]}}'
        )
    data_dir = land(
        tmp_path,
        "export_files",
        [(1, "survey.responses", "s", 1, START, None, content.getvalue())],
    )
    assert (
        ingest_survey_exports(spark, data_dir).select("response_no").distinct().count()
        == 14_000
    )


def test_string_columns_preserve_key_order_and_number_formatting(spark, tmp_path):
    labels = {
        "2.0": "2.0",
        "-1E+3": "-1E+3",
        **{
            x: x
            for x in (
                "12",
                "-12",
                "0",
                "-0",
                "12e0",
                "1200.00",
                str(10**20),
                str(10**50),
            )
        },
        '{"b": 1, "a": [1.10, "2.0 \\" 3"]}': '{"b":1,"a":[1.10,"2.0 \\" 3"]}',
        '1, "label": 12345678.50': "12345678.50",
        '"2.0"': "2.0",
        "true": "True",
        "null": None,
    }
    data_dir = land_records(
        tmp_path, "custom.rows", [f'{{"k1": 0, "label": {raw}}}' for raw in labels]
    )
    assert_rows(
        conform_scalars(spark, data_dir).select("record_id", "label"),
        enumerate(labels.values()),
    )


@pytest.mark.parametrize("rules", [EXACT, LENIENT], ids=["exact", "lenient"])
def test_number_formatting_is_preserved_in_nested_types(spark, rules):
    cases = [
        (
            "array<string>",
            '[2.50, "a", null, 1e3, true]',
            ["2.50", "a", None, "1e3", "True"],
        ),
        ("array<string>", '[{"b": 1.0, "a": [2.0]}]', ['{"b":1.0,"a":[2.0]}']),
        ("array<string>", '["1.0", "b"]', ["1.0", "b"]),
        ("array<string>", "2.50", ["2.50"]),
        ("array<string>", "[]", []),
        ("array<string>", "null", None),
        (
            "array<array<string>>",
            '[[1.10], [], 2.0, "[3.0]"]',
            [["1.10"], [], ["2.0"], ["[3.0]"]],
        ),
        ("array<struct<sku: string>>", '[{"sku": 1.10}, null]', [("1.10",), None]),
        (
            "array<map<string, string>>",
            '[{"z": 1.0, "a": 2.00}]',
            [{"z": "1.0", "a": "2.00"}],
        ),
        (
            "map<int, array<string>>",
            '{"9": [1.0], "10": [2.00]}',
            {9: ["1.0"], 10: ["2.00"]},
        ),
        (
            text_array_converter("name"),
            '[{"name": 1.10}, {"name": "a"}, 7]',
            ["1.10", "a", None],
        ),
    ]
    members = ", ".join(f'"f{i}": {text}' for i, (_, text, _) in enumerate(cases))
    records = with_parsed_json(
        create_df(spark, "text string", [(f"{{{members}}}",)]), "text", "record"
    )
    fields = [Field(f"f{i}", data_type) for i, (data_type, *_) in enumerate(cases)]
    actual = records.select(
        project(Json("record", source="text"), fields, rules)
    ).first()
    assert list(actual) == [expected for *_, expected in cases]


def test_custom_properties_preserve_formatting_and_keep_last_duplicate_key(spark):
    text = '{"bag":{"a":1,"n":12345678.5,"o":{"z": 2.0, "y": null},"a":"2","b":1,"b":null}}'
    properties = format_key_value_pairs(
        custom_properties(lit(text), "bag", ["standard"])
    )
    [actual] = spark.range(1).select(properties).first()
    assert actual == ["a=2", "n=12345678.5", 'o={"z":2.0,"y":null}']


def test_catalog_field_names_may_collide_with_each_other_or_metadata_columns(
    spark, tmp_path
):
    names = [
        "id",
        "Failed",
        "Record_Id",
        "Entity_Id",
        "Email",
        "email",
        "__hidden",
        "a.b",
    ]
    entries = [
        (n, "module.Leads", name, "integer", False) for n, name in enumerate(names)
    ]
    land(tmp_path, "field_catalog", entries)
    record = {name: n for n, name in enumerate(names)} | {"email": "no number"}
    data_dir = land_records(tmp_path, "module.Leads", [json.dumps(record)])

    assert_rows(
        conform_from_catalog(spark, data_dir).select(
            "field_name", "long_value", "failed"
        ),
        [
            (name, None if name == "email" else n, name == "email")
            for n, name in enumerate(names)
        ],
    )
    assert ingest_crm_modules(spark, data_dir, tmp_path / "tables").count() == 1
    stored_row = (
        Warehouse(spark, tmp_path / "tables")["module.Leads"].read().first().asDict()
    )
    expected = {
        "Record_Id_2": 2,
        "Entity_Id_2": 3,
        "Email": 4,
        "email_2": None,
        "field__hidden": 6,
    }
    assert expected.items() <= stored_row.items()


def test_non_object_answer_still_produces_row(spark, tmp_path):
    pages = [
        {
            "id": "p",
            "questions": [{"id": "q", "answers": ["x", None, {}, {"text": "1"}]}],
        }
    ]
    body = json.dumps(
        {"data": [{"id": "r", "date_modified": START.isoformat(), "pages": pages}]}
    )
    data_dir = land(
        tmp_path,
        "api_pages",
        [(1, "forms.responses", "s", 1, START, None, None, 200, body)],
    )
    answers = ingest_survey_forms(spark, data_dir).select(
        "answer_no", "question_id", "answer_text"
    )
    assert_rows(answers, [(0, "q", None), (1, "q", "1")])


def test_relative_timestamp_handles_any_number_of_digits(spark):
    texts = [
        "*-20000000m",
        "*-000000000001h",
        "*-9999999d",
        f"*-{10**17}d",
        f"*-{10**30}m",
    ]
    df = create_df(spark, "text string", [(text,) for text in texts])
    actual = df.select(relative_timestamp(col("text"), lit(START)))
    assert_rows(actual, [(at(-20_000_000),), (at(-60),), (None,), (None,), (None,)])
