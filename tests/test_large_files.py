"""Test that files are decoded in bounded memory. All content, valid or malformed, is synthetic."""

import csv
import gzip
import io
import json
import random
import re
import tracemalloc
import zipfile
from unittest.mock import patch
from xml.etree import ElementTree

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import isnotnull, isnull, spark_partition_id, to_json

from tests.support import assert_rows, is_json, get_executed_plan, rows_of
from tributary.jobs.attribution.reports import (
    ingest_attribution_folder,
    ingest_large_attribution_files,
)
from tributary.jobs.product.events import ingest_product_folder
from tributary.sinks.table import Warehouse
from tributary.sources.files import zipped_elements
from tributary.sources.folders import (
    get_path_segment,
    scan_csv,
    scan_json_lines,
    scan_large_csv,
)
from tributary.sources.json_stream import InvalidJsonError, JsonStreamReader
from tributary.sources.xml import records_in, parse_xml_records

NAMES = st.sampled_from(["a", "Row", "row", "MetaData", "f"])
TEXTS = st.sampled_from(["", " ", "x", "y"])
ATTRIBUTES = st.dictionaries(NAMES, TEXTS, max_size=2)
TREES = st.recursive(
    st.tuples(NAMES, ATTRIBUTES, TEXTS, st.just([])),
    lambda children: st.tuples(NAMES, ATTRIBUTES, TEXTS, st.lists(children)),
)
VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.floats(-1e30, 1e30)
    | st.text('a"\\é😀]', max_size=30),
    lambda children: st.lists(children)
    | st.dictionaries(st.sampled_from(["rows", "x"]), children),
)


def measure_count_and_peak_memory(rows):
    tracemalloc.start()
    try:
        return sum(1 for _ in rows), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def element_of(tree):
    name, attributes, text, children = tree
    element = ElementTree.Element(name, attributes)
    element.text, element.tail = text, "tail"
    element.extend(map(element_of, children))
    return element


def reference_elements(element, inherited, tag_path=()):
    """Yield every element in document order, with its tag path and inherited fields."""
    yield element, tag_path, inherited
    child_inherited = dict(inherited)
    for source in (*(child for child in element if child.tag == "MetaData"), element):
        fields = [
            *((child.tag, child.text) for child in reversed(source)),
            *source.items(),
        ]
        child_inherited |= {
            name.lower(): text for name, text in fields if text and text.strip()
        }
    for child in element:
        yield from reference_elements(
            child, child_inherited, (*tag_path, child.tag.lower())
        )


@settings(deadline=None, max_examples=300)
@given(TREES)
def test_streamed_xml_records_match_full_tree_parse(tree):
    def serialize(element):
        return ElementTree.tostring(element, encoding="unicode").removesuffix("tail")

    content = serialize(element_of(tree)).encode()
    elements = list(reference_elements(ElementTree.fromstring(content), {}))
    matches_by_path = {
        "//Row|f": [
            entry for entry in elements if entry[0].tag.lower() in ("row", "f")
        ],
        "a/ROW": [entry for entry in elements if entry[1] == ("a", "row")],
    }
    expected = [
        (None, path, record_no, inherited, serialize(element))
        for path, records in matches_by_path.items()
        for record_no, (element, _, inherited) in enumerate(records)
    ]
    _, *actual = records_in(content, list(matches_by_path), ["raw_xml"], inherit=True)
    assert sorted(actual, key=lambda row: row[1:3]) == expected


def test_large_xml_file_is_parsed_in_bounded_memory(tmp_path):
    sets_xml = f"<Set><Row><Text>{'x' * 900}</Text></Row><Other/></Set>" * 10_000
    (tmp_path / "large.xml").write_text(
        f'<Feed xmlns="urn:x">{sets_xml}<Late>1</Late></Feed>'
    )
    rows = records_in(
        f"file:{tmp_path}/large.xml", ["Set/Row"], ["elements"], inherit=True
    )
    count, peak = measure_count_and_peak_memory(
        row for row in rows if row[3] == {"late": "1"}
    )
    assert count == 10_000 and peak < (tmp_path / "large.xml").stat().st_size / 10


def test_xml_parser_accepts_file_paths(spark, tmp_path):
    (tmp_path / "a b%+.xml").write_text("<Feed><Row/><Row/></Feed>")
    (tmp_path / "cut.xml").write_text("<Feed><Row/><Ro")
    records = parse_xml_records(
        spark.read.format("binaryFile").load(str(tmp_path)).select("path"), "Row"
    )
    actual = records.select("record_no", isnull("error"))
    assert_rows(actual, [(None, True), (0, True), (1, True), (None, False)])


@settings(deadline=None, max_examples=400)
@given(
    st.lists(VALUES),
    VALUES,
    st.integers(1, 40),
    st.integers(0),
    st.text('",]} 1e', max_size=1),
)
def test_streamed_array_matches_full_parse_for_any_chunk_size(
    rows, sibling, chunk_size, offset, mutation
):
    text = json.dumps(
        {"x": sibling, "rows": rows, "y": sibling}, indent=offset % 2 or None
    )
    offset %= 2 * len(text)
    text = text[:offset] + mutation + text[offset + 1 :]

    def stream_arrays():
        with patch("tributary.sources.json_stream.PIECE_CHARACTERS", chunk_size):
            arrays = JsonStreamReader(io.StringIO(text)).arrays("rows")
            return [
                array and [json.loads(element) for element in array] for array in arrays
            ]

    if is_json(text):
        parsed = json.loads(text)
        assert stream_arrays() == ([parsed["rows"]] if "rows" in parsed else [])
    else:
        with pytest.raises(InvalidJsonError):
            stream_arrays()


@pytest.mark.parametrize(("first", "rows"), [("0", 5001), ("{oops}", 1)])
def test_peak_memory_scales_with_largest_element_not_zip_member(first, rows):
    content = io.BytesIO()
    elements = ",".join([json.dumps({"text": "x" * 10_000})] * 5000)
    member = f'{{"log": {{"a": [{elements}]}}, "rows": [{first},{elements}]}}'
    with zipfile.ZipFile(
        content, "w", zipfile.ZIP_DEFLATED, compresslevel=1
    ) as archive:
        archive.writestr("a.json", member)
    count, peak = measure_count_and_peak_memory(
        zipped_elements(content.getvalue(), "rows")
    )
    assert count == rows and peak < len(member) / 10


def test_csv_headers_are_resolved_per_file(spark, tmp_path):
    edge_cases = ['a, "b"\r\nc', " back\\ ", "#1", '"', "é\n"]
    with open(tmp_path / "a +%.csv", "w", encoding="utf-8-sig", newline="") as file:
        rows = [
            ["Event Name", "ID"],
            *([text, text] for text in edge_cases),
            ["short"],
            ["", ""],
        ]
        csv.writer(file).writerows(rows)
    (tmp_path / "b.csv.gz").write_bytes(gzip.compress(b"id\n2\n3,stray\n"))
    (tmp_path / "empty.csv").write_text("")
    (tmp_path / "wide.csv").write_text("id,b,c,d,event name\n4,,,,lost")
    actual = scan_csv(spark, str(tmp_path), ["id", "event_name"], max_columns=3)
    assert_rows(
        actual.withColumn("file", get_path_segment("file")),
        [
            ("a +%.csv", row_no, text, text, None)
            for row_no, text in enumerate(edge_cases)
        ]
        + [("a +%.csv", 5, None, "short", None), ("a +%.csv", 6, None, None, None)]
        + [("b.csv.gz", 0, "2", None, None), ("b.csv.gz", 1, "3", None, "3,stray")]
        + [("wide.csv", 0, "4", None, "4,,,,lost")],
    )


def test_csv_parsing_is_independent_of_split_boundaries(spark, tmp_path):
    rng = random.Random(0)
    header = '"ID",b,"Long Note"\n'
    fragments = ['"', '""', ",", ',"', '",', "\n", "\n", "é", "text"]
    wide_columns = [f"c{i}" for i in range(300)]
    file_contents = {
        "noise.csv": header + "".join(rng.choices(fragments, k=6000)),
        "long cell.csv": header
        + '1,,"'
        + 'a,""b""\r\n\n' * 400
        + 'z"\r\n\r\n2,5" disk,x\r\n',
        "never closed.csv": "\ufeff" + header + '1,2,"open\n' + "3,4,5\n" * 200 + "end",
        "wide.csv": ",".join(
            [*wide_columns, "id\n" + wide_columns[0], *wide_columns[1:], "7"]
        ),
        "only a header.csv": header,
        "empty.csv": "",
    }
    expected = []
    for name, text in file_contents.items():
        (tmp_path / name).write_bytes(text.encode())
        lines = io.StringIO(text.lstrip("\ufeff").removesuffix("\n"), newline="")
        rows = filter(None, csv.reader(lines))
        columns = [column.lower() for column in next(rows, [])]
        for row_no, row in enumerate(rows):
            cells = {
                column: cell for column, cell in zip(columns, row, strict=False) if cell
            }
            is_corrupt = bool("".join(row[len(columns) :]).strip())
            expected.append(
                (name, row_no, *map(cells.get, ("id", "b", "long note")), is_corrupt)
            )

    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 307)
    actual = scan_large_csv(session, str(tmp_path), ["id", "b", "long_note"])
    derived_columns = {
        "file": get_path_segment("file"),
        "corrupt_record": isnotnull("corrupt_record"),
    }
    assert_rows(actual.withColumns(derived_columns), expected)
    assert session.read.text(str(tmp_path / "noise.csv")).rdd.getNumPartitions() > 20


def test_large_json_lines_file_is_read_in_parallel_without_python_udfs(spark, tmp_path):
    malformed = ["[1]", '{"n":1}{"n":2}', '{"n":']
    lines = [*(f'{{"n":{i}}}' for i in range(20_000)), " ", *malformed]
    (tmp_path / "events.jsonl").write_text("\n".join(lines), "utf-8-sig")
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 20_000)
    records = scan_json_lines(session, str(tmp_path))
    columns = to_json("record"), "corrupt_record", spark_partition_id()
    actual = sorted(rows_of(records.select("place.*", *columns)))
    expected = [
        *((line, None) for line in lines[:20_000]),
        *((None, line) for line in malformed),
    ]
    assert [row[2:4] for row in actual] == expected
    assert len({row[4] for row in actual}) > 10
    assert not re.search("Python|Arrow|Exchange", get_executed_plan(records))


def export(base_dir, path, text):
    (base_dir / "exports" / path).parent.mkdir(parents=True, exist_ok=True)
    (base_dir / "exports" / path).write_text(text)


@pytest.mark.parametrize(
    "job", [ingest_attribution_folder, ingest_large_attribution_files]
)
def test_upsert_precedence_follows_file_name_not_arrival_order(spark, tmp_path, job):
    header = "Device ID,Event Time,Campaign\n"
    time = "2025-03-01 00:00:00"
    exports = {
        "2.csv": f"a,{time},first\na,{time},second",
        "1.csv": f"a,{time},old\nb,{time},x,y",
    }
    for name, rows in exports.items():
        export(tmp_path, f"attribution.installs/my app/{name}", header + rows)
        events = job(spark, tmp_path, tmp_path / "t")
    actual = events.select("device_id", "app_id", "campaign")
    assert_rows(actual, [("a", "my app", "second"), ("b", "my app", "x")])
    corrupt_df = Warehouse(spark, tmp_path / "t")["attribution.installs_corrupt"].read()
    assert_rows(corrupt_df.select("corrupt_record"), [(f"b,{time},x,y",)])


def test_event_files_are_ingested_once_and_corrupt_lines_quarantined(spark, tmp_path):
    def make_event(insert_id, name):
        return json.dumps(
            {"event": name, "properties": {"$insert_id": insert_id, "time": 5}}
        )

    exports = {
        "1": [make_event("a", "first"), "{cut", make_event("a", "second")],
        "2": [make_event("b", "later")],
    }
    for name, lines in exports.items():
        export(tmp_path, f"product.events/site/{name}.jsonl", "\r\n".join(lines))
        events = ingest_product_folder(spark, tmp_path, tmp_path / "t")
    assert_rows(
        events.select("insert_id", "event_name"), [("a", "second"), ("b", "later")]
    )
    assert (
        Warehouse(spark, tmp_path / "t")["product_events_corrupt"].read().count() == 1
    )
