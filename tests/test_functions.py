import json
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

import pytest
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit, parse_json, to_json
from pyspark.sql.types import DayTimeIntervalType

from tests.support import assert_rows, at, create_df, rows_of
from tributary.functions.coerce import EXACT, LENIENT, Field
from tributary.functions.json import ArrayMode, Json, nodes, parse_document
from tributary.functions.multipart import extract_first_part
from tributary.functions.times import HOUR, Grid, parse_any_timestamp, utc, utc_date

NOON = utc("2024-05-06T12:00")

# JSON inputs and their expected coerced values, grouped by target type.
LENIENT_CASES = {
    "string": {
        '""': "",
        '"true"': "true",
        "true": "True",
        "71": "71",
        '[1, "a"]': '[1,"a"]',
        "null": None,
    },
    "bigint": {
        '"-3.7"': -3,
        "8.9": 8,
        '" 12 "': 12,
        '"-.5"': 0,
        "1e3": 1000,
        '"9007199254740993"': 9007199254740993,
        '"9223372036854775808"': None,
        "1e30": None,
        '"1,000"': None,
        '""': None,
        "true": None,
    },
    "int": {"2147483647": 2147483647, "2147483648": None},
    "double": {'"2.5e1"': 25.0, "4": 4.0, '"NaN"': None, '"1d"': None, '"1e999"': None},
    "decimal(5, 2)": {
        '"2.345"': Decimal("2.35"),
        "-2.345": Decimal("-2.35"),
        "1000": None,
    },
    "boolean": {
        **dict.fromkeys(
            ['"Y"', '"maybe"', '" no"', '"0.0"', "42", "[0]", "true"], True
        ),
        **dict.fromkeys(
            ['"N"', '"FALSE"', '""', "0", "0.0", "[]", "{}", "false"], False
        ),
        "null": None,
    },
    "date": {
        **dict.fromkeys(
            [
                '"2024-05-06"',
                '"05/06/2024"',
                '"06-05-2024"',
                '"2024/05/06"',
                '"20240506"',
            ],
            NOON.date(),
        ),
        '"2024-05-06T23:30:00-08:00"': date(2024, 5, 6),
        **dict.fromkeys(
            ['"2023-02-29"', '"2024-05-06T25:00:00"', '"2024"', '""'], None
        ),
    },
    "timestamp": {
        **dict.fromkeys(
            [
                *(
                    '"2024-05-06T12:00:00"',
                    '"2024-05-06 12:00:00Z"',
                    '"2024-05-06T17:30:00+05:30"',
                ),
                *('"2024-05-06T12:00"', '"2024-05-06T12:00Z"', '"2024-05-06T14:00+02"'),
                *(
                    '"2024/05/06 12:00:00"',
                    "1714996800",
                    '"/Date(1714996800000+0120)/"',
                ),
            ],
            NOON,
        ),
        "1714996800.25": NOON + timedelta(milliseconds=250),
        '"2024-05-06"': utc("2024-05-06"),
        '"/Date(-1000)/"': utc("1969-12-31T23:59:59"),
        **dict.fromkeys(
            ['"1714996800"', '"12:00:00"', '"now"', '"2024-13-01"', "1e18", "true"],
            None,
        ),
    },
    "binary": {
        '"aGk="': b"hi",
        '"68692e"': b"hi.",
        '"h i"': b"h i",
        "[104, 0, 255]": b"h\x00\xff",
        "[]": b"",
        "[256]": None,
        "7": None,
    },
    "array<bigint>": {
        '[1, "2", null]': [1, 2, None],
        "5": [5],
        "[]": [],
        '[1, "x"]': None,
        "[[1]]": None,
    },
    "map<string, bigint>": {
        '{"a": "1"}': [("a", 1)],
        "{}": [],
        '{"a": "x"}': None,
        "[1]": None,
    },
    "map<int, string>": {
        '{"1": 2}': [(1, "2")],
        '{"a": 2}': None,
        '{"1": 2, "01": 3}': None,
    },
    "struct<id: bigint NOT NULL, name: string>": {
        '{"id": "1", "other": 2}': {"id": 1, "name": None},
        **dict.fromkeys(
            ['{"id": null}', '{"name": "a"}', '{"id": "x"}', "{}", '"a"'], None
        ),
    },
}
EXACT_CASES = {
    "bigint": {'"12"': 12, "12": 12, "3.7": None, '"3.7"': None},
    "boolean": {"true": True, "false": False, '"yes"': None, "1": None},
    "timestamp": {'"2024-05-06T12:00:00Z"': NOON, "1714996800": None},
    "array<bigint>": {'[1, "x"]': [1, None]},
}


def evaluate(spark, texts, build_expr):
    df = create_df(spark, "place int, text string", enumerate(texts))
    return [
        value
        for _, value in sorted(rows_of(df.select("place", build_expr(F.col("text")))))
    ]


@pytest.fixture
def far_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    yield
    spark.conf.set("spark.sql.session.timeZone", "UTC")


@pytest.mark.usefixtures("far_time_zone")
@pytest.mark.parametrize(
    ("rules", "data_type", "cases"),
    [
        pytest.param(LENIENT, *item, id=f"lenient {item[0]}")
        for item in LENIENT_CASES.items()
    ]
    + [
        pytest.param(EXACT, *item, id=f"exact {item[0]}")
        for item in EXACT_CASES.items()
    ],
)
def test_coercion(spark, rules, data_type, cases):
    field = Field("value", data_type, path="")
    converted = evaluate(
        spark, cases, lambda text: field.column(Json(parse_json(text)), rules)
    )
    assert dict(zip(cases, converted, strict=True)) == cases


def test_coercion_rejects_unsupported_type(spark):
    with pytest.raises(TypeError, match="interval"):
        LENIENT.convert(Json("record"), DayTimeIntervalType())


def test_relative_timestamps_are_subtracted_from_now(spark):
    texts = ["*", "*-90m", "*-2h", "*-1d", "*-1w", "*+1h"]
    parsed = evaluate(spark, texts, lambda text: parse_any_timestamp(text, lit(at(0))))
    assert parsed == [at(0), at(-90), at(-120), at(-1440), None, None]


@pytest.mark.usefixtures("far_time_zone")
def test_utc_date_ignores_session_time_zone(spark):
    times = [(datetime(1969, 12, 31, 23, tzinfo=UTC),), (NOON,)]
    dates = create_df(spark, "time timestamp", times).select(utc_date("time"))
    assert_rows(dates, [(date(1969, 12, 31),), (date(2024, 5, 6),)])


def test_grid_computes_floor_and_ceiling_and_clips_last_interval(spark):
    grid = Grid(at(0), at(150), HOUR)
    times = create_df(spark, "time timestamp", [(at(-1),), (at(60),), (at(149),)])
    bucketed = times.select(
        grid.floor("time"), grid.ceiling("time"), grid.end_of(grid.floor("time"))
    )
    assert grid.size == 3
    assert_rows(bucketed, [(-1, 0, at(0)), (1, 1, at(120)), (2, 3, at(150))])
    with pytest.raises(ValueError, match="time zone"):
        Grid(datetime(2025, 1, 1), datetime(2025, 1, 2), HOUR)


def test_parse_document_returns_null_for_malformed_json(spark):
    # The malformed documents are synthetic test data.
    texts = [
        ' {"a": 1} ',
        "17",
        '{"a":1}{"a":2}',
        '{"a":1}}',
        '{"a":1},{"a":2}',
        '{"a":',
        "",
        None,
    ]
    assert (
        evaluate(spark, texts, lambda col: to_json(parse_document(col)))
        == ['{"a":1}', "17"] + [None] * 6
    )


def test_json_lookup_supports_special_characters_in_keys(spark):
    keys = ["a.b", "$id", "it's", 'say "hi"', "", "[0]"]
    text = json.dumps({key: index for index, key in enumerate(keys)})
    [values] = evaluate(
        spark,
        [text],
        lambda col: array(*(Json(parse_json(col))[key].text for key in keys)),
    )
    assert values == [str(index) for index in range(len(keys))]


def test_json_traversal_has_no_depth_limit(spark):
    text = '{"a":[' * 60 + '""' + "]}" * 60
    [paths] = evaluate(
        spark,
        [text],
        lambda col: nodes(parse_json(col), col, ArrayMode.NUMBERED)["path"],
    )
    assert len(paths) == 121 and paths[-1] == ".".join(["a.0"] * 60)


EDGE_CASE_TEXT = st.text('{}[]":, \\\naBé', max_size=5)
DOCUMENTS = st.dictionaries(
    EDGE_CASE_TEXT,
    st.recursive(
        st.none() | st.booleans() | st.integers() | EDGE_CASE_TEXT,
        lambda inner: st.lists(inner, max_size=3)
        | st.dictionaries(EDGE_CASE_TEXT, inner, max_size=3),
        max_leaves=8,
    ),
    max_size=4,
)


def test_extracts_first_part_of_multipart_body(spark):
    two_parts = (
        b"--b+1\r\nA: b\r\n\r\n\xff\r\n\r\n--b+1\x00\r\n--b+1\r\n\r\nsecond\r\n--b+1--"
    )
    cases = [
        ('multipart/related; Boundary="b+1"', two_parts, b"\xff\r\n"),
        (
            "multipart/related; boundary=x; type=y",
            b"preamble\r\n--x\r\n\r\n\xfe\r\n--x--",
            b"\xfe",
        ),
        ("multipart/related; boundary=x", b"--x\r\nA: b\r\n\r\n\r\n--x--", b""),
        (
            "multipart/related; boundary=x",
            b"--x\r\n\r\nnever closed",
            b"--x\r\n\r\nnever closed",
        ),
        ("application/dicom", two_parts, two_parts),
        (None, b"bare", b"bare"),
        ("multipart/related; boundary=x", None, None),
    ]
    bodies = create_df(spark, "kind string, content binary, wanted binary", cases)
    for actual, expected in rows_of(
        bodies.select(extract_first_part(F.col("content"), F.col("kind")), "wanted")
    ):
        assert actual == expected
