"""Test file ingestion jobs against row-by-row Python reference implementations."""

import csv
import hashlib
import io
import json
import re
import zipfile
from collections import Counter
from datetime import UTC, datetime
from email.message import Message
from xml.dom import minidom
from xml.parsers.expat import ExpatError

import pytest

from tests.support import assert_rows, at, land, landed, rows_of
from tributary.jobs.attribution.reports import ingest_attribution_reports
from tributary.jobs.imaging.files import ingest_imaging_files
from tributary.jobs.product.events import ingest_product_events
from tributary.jobs.sport.events import flatten_xml_paths, ingest_sport_events
from tributary.jobs.sport.feeds import ingest_sport_players
from tributary.jobs.sport.positions import ingest_sport_tracking
from tributary.jobs.surveys.exports import ingest_survey_exports
from tributary.sinks.table import Warehouse


def attempt(convert, value):
    try:
        return convert(value)
    except (TypeError, ValueError):
        return None


def land_single_file(data_dir, feed, content, scope_key="scope", content_type=None):
    return land(
        data_dir,
        "export_files",
        [(1, feed, scope_key, 1, at(0), content_type, content)],
    )


def test_attribution_reports(spark, data_dir):
    expected = {}
    for file in landed(data_dir, "export_files", "attribution."):
        text = (file["content"] or b"").decode("utf-8-sig")
        for row in csv.DictReader(io.StringIO(text, newline="")):
            get_cell = {
                header.lower().replace(" ", "_"): value or None
                for header, value in row.items()
                if header
            }.get
            event_time = attempt(
                lambda value: datetime.strptime(f"{value}Z", "%Y-%m-%d %H:%M:%S%z"),
                get_cell("event_time"),
            )
            key = (file["feed"], get_cell("device_id"), event_time)
            dedup_key = (
                (*key, get_cell("event_name")) if "in_app" in file["feed"] else key
            )
            if None not in dedup_key:
                text_values = map(
                    get_cell,
                    ("event_value", "media_source", "campaign", "country_code"),
                )
                revenue = attempt(float, get_cell("event_revenue"))
                expected[dedup_key] = (
                    *key,
                    get_cell("event_name"),
                    file["scope_key"],
                    revenue,
                    *text_values,
                )
    assert_rows(ingest_attribution_reports(spark, data_dir), expected.values())


def test_product_events(spark, data_dir, tmp_path):
    standard_keys = ("time", "distinct_id", "$browser", "$screen_width")
    events, malformed_counts = [], Counter()
    for file in landed(data_dir, "export_files", "product.events"):
        for line in filter(bytes.strip, (file["content"] or b"").split(b"\n")):
            event = attempt(json.loads, line)
            malformed_counts[file["file_id"]] += not isinstance(event, dict)
            props = (event.get("properties") if isinstance(event, dict) else None) or {}
            if props.get("$insert_id") is not None and isinstance(
                props.get("time"), int
            ):
                custom_props = [
                    f"{key}={value if isinstance(value, str) else json.dumps(value, separators=(',', ':'))}"
                    for key, value in props.items()
                    if key not in standard_keys and value is not None
                ]
                event_time = datetime.fromtimestamp(props["time"], UTC)
                width = attempt(int, props.get("$screen_width"))
                user_fields = (props.get("distinct_id"), props.get("$browser"))
                events.append(
                    (
                        props["$insert_id"],
                        event.get("event"),
                        event_time,
                        *user_fields,
                        width,
                        sorted(custom_props),
                    )
                )
    expected = {event[0]: event for event in sorted(events, key=lambda event: event[2])}

    assert_rows(ingest_product_events(spark, data_dir, tmp_path), expected.values())
    file_stats_df = Warehouse(spark, tmp_path)["product_event_files"].read()
    assert_rows(
        file_stats_df.select("file_id", "malformed_lines"), malformed_counts.items()
    )


def test_survey_exports(spark, data_dir, tmp_path):
    def unwrap_text_entry(value):
        return value.get("textEntry") if isinstance(value, dict) else value

    def parse_answer(value):
        answer = value if isinstance(value, dict) else {"textEntry": value}
        parts = map(answer.get, ("choiceId", "choiceText", "textEntry"))
        return [None if part is None else str(part) for part in parts]

    expected, unreadable = [], []
    for file in landed(data_dir, "export_files", "survey.responses"):
        try:
            archive = zipfile.ZipFile(io.BytesIO(file["content"]))
            member = [name for name in archive.namelist() if name.endswith(".json")][0]
            responses = json.loads(archive.read(member))["responses"]
        except (zipfile.BadZipFile, IndexError, ValueError):
            unreadable.append((file["file_id"],))
            continue
        for index, response in enumerate(responses):
            values = dict(response.get("values") or {})
            meta_keys = ("responseId", "recordedDate", "progress", "_recordId")
            meta = {
                name: unwrap_text_entry(values.pop(name, None)) for name in meta_keys
            }
            meta |= {
                name: response[name]
                for name in meta_keys[:3]
                if response.get(name) is not None
            }
            response_fields = (
                file["scope_key"],
                meta["responseId"] or meta["_recordId"],
                attempt(datetime.fromisoformat, meta["recordedDate"]),
                attempt(int, meta["progress"]),
            )
            for question, value in values.items() or [(None, None)]:
                expected.append(
                    (
                        file["file_id"],
                        index,
                        question,
                        *response_fields,
                        *parse_answer(value),
                    )
                )

    assert_rows(ingest_survey_exports(spark, data_dir, tmp_path), expected)
    assert_rows(
        Warehouse(spark, tmp_path)["unreadable_exports"].read().select("file_id"),
        unreadable,
    )


def test_imaging_files(spark, data_dir, tmp_path):
    expected, expected_contents = [], {}
    for key, file in {
        row["scope_key"]: row for row in landed(data_dir, "export_files", "imaging.")
    }.items():
        if file["content"] is None or not re.fullmatch(r"(\d[\d.]*/){2}\d[\d.]*", key):
            expected.append((key, None, None, None))
            continue
        header = Message()
        header["Content-Type"] = file["content_type"] or ""
        body = file["content"]
        if boundary := header.get_boundary():
            body = body.partition(b"\r\n\r\n")[2].partition(
                f"\r\n--{boundary}".encode()
            )[0]
        path = key + (".jpg" if "image/jpeg" in header["Content-Type"] else ".dcm")
        expected_contents[path] = body
        expected.append((key, path, len(body), hashlib.sha256(body).hexdigest()))

    root, inodes = tmp_path / "images", []
    for _ in range(2):
        assert_rows(
            ingest_imaging_files(spark, data_dir, tmp_path / "tables", root=root),
            expected,
        )
        written_files = {
            str(p.relative_to(root)): p for p in root.rglob("*") if p.is_file()
        }
        assert {
            name: path.read_bytes() for name, path in written_files.items()
        } == expected_contents
        inodes.append(
            {name: path.stat().st_ino for name, path in written_files.items()}
        )
    assert inodes[0] == inodes[1]
    with pytest.raises(ValueError, match="root folder"):
        ingest_imaging_files(spark, data_dir, root="")


def parse_valid_xml_files(data_dir, feed):
    for file in landed(data_dir, "export_files", feed):
        try:
            yield file, minidom.parseString(file["content"] or b"").documentElement
        except ExpatError:
            continue


def get_latest_files(data_dir, feed):
    return {
        file["scope_key"]: (file, root)
        for file, root in parse_valid_xml_files(data_dir, feed)
    }.values()


def children(element, name=None):
    elements = [
        node for node in element.childNodes if node.nodeType == node.ELEMENT_NODE
    ]
    return [
        child
        for child in elements
        if name is None or child.localName.lower() == name.lower()
    ]


def get_element_text(element):
    node = element.firstChild
    return node.data.strip() if node and node.nodeType == node.TEXT_NODE else ""


def first_non_blank(pairs, *names):
    lower_names = [name.lower() for name in names]
    return next(
        (
            value.strip()
            for name, value in pairs
            if name.lower() in lower_names and value.strip()
        ),
        None,
    )


def attribute(element, name):
    return first_non_blank(element.attributes.items(), name)


def field(element, name):
    child_texts = [
        (child.localName, get_element_text(child)) for child in children(element)
    ]
    return first_non_blank(element.attributes.items() + child_texts, name)


def test_sport_players(spark, data_dir, tmp_path):
    bool_lookup = dict.fromkeys(("true", "1", "yes"), True) | dict.fromkeys(
        ("false", "0", "no"), False
    )
    expected = {}
    for file, root in get_latest_files(data_dir, "sport.players"):
        for record in root.getElementsByTagName("*"):
            if record.localName.lower() in ("object", "person", "individual", "player"):
                pairs = []
                for element in [record, *record.getElementsByTagName("*")]:
                    pairs += [
                        *element.attributes.items(),
                        (element.localName, get_element_text(element)),
                    ]
                key = (
                    file["scope_key"],
                    first_non_blank(pairs, "ObjectId", "PersonId", "PlayerId"),
                )
                expected[key] = (
                    *key,
                    *(
                        first_non_blank(pairs, name)
                        for name in ("FirstName", "LastName", "ShirtNumber")
                    ),
                    first_non_blank(pairs, "PositionEN", "Position_ENG"),
                    bool_lookup.get(
                        (first_non_blank(pairs, "LocalPlayer") or "").lower()
                    ),
                )

    assert_rows(ingest_sport_players(spark, data_dir, tmp_path), expected.values())
    warehouse = Warehouse(spark, tmp_path)
    file_count = len(landed(data_dir, "export_files", "sport.players"))
    valid_count = len(list(parse_valid_xml_files(data_dir, "sport.players")))
    assert warehouse["players_malformed"].read().count() == file_count - valid_count
    player = warehouse["players"].read().first()
    assert (
        "{club_id}/{season_id}".format(**player.request_parameters) == player.scope_key
    )
    assert (
        player.source == "sport.players"
        and player.raw_xml.startswith("<")
        and player.retrieved_at
    )


def test_sport_events(spark, data_dir, tmp_path):
    expected = []
    for file, root in get_latest_files(data_dir, "sport.events"):
        for index, event in enumerate(children(root, "Event")):
            for action in children(event)[:1]:
                expected.append(
                    (
                        *(
                            file["file_id"],
                            index,
                            field(event, "MatchId") or file["scope_key"],
                        ),
                        field(event, "EventId"),
                        attempt(datetime.fromisoformat, field(event, "EventTime")),
                        action.localName,
                        "deletes" if action.localName == "Delete" else "messages",
                        *(field(action, name) for name in ("Team", "Player")),
                        *(
                            attempt(float, field(event, f"{axis}-Position"))
                            for axis in "XY"
                        ),
                    )
                )

    events = ingest_sport_events(spark, data_dir, tmp_path)
    assert_rows(events.drop("row_id"), expected)
    ids = rows_of(events.select("event_id", "row_id"))
    surrogate_keys = [row_id for event_id, row_id in ids if event_id is None]
    assert all(row_id == event_id for event_id, row_id in ids if event_id)
    assert all(re.fullmatch("[0-9a-f]{40}", key) for key in surrogate_keys)
    assert len(set(surrogate_keys)) == len(surrogate_keys) > 0

    warehouse = Warehouse(spark, tmp_path)
    for event_type, count in Counter(row[5] for row in expected).items():
        table_name = (
            "event_deletes"
            if event_type == "Delete"
            else f"events_{event_type.lower()}"
        )
        assert warehouse[table_name].read().count() == count
    assert ("SuccessfulShot",) in rows_of(
        warehouse["events_shotatgoal"].read().select("subtype")
    )


def test_sport_tracking(spark, data_dir, tmp_path):
    expected = []
    for file, root in get_latest_files(data_dir, "sport.positions"):
        for index, frame_set in enumerate(
            children(children(root, "Positions")[0], "FrameSet")
        ):
            frames = children(frame_set, "Frame")
            frame_numbers = [
                attempt(int, attribute(frame, "N")) for frame in frames
            ] or [None]
            expected.append(
                (
                    *(
                        file["file_id"],
                        index,
                        attribute(frame_set, "MatchId") or file["scope_key"],
                    ),
                    *(
                        attribute(frame_set, name)
                        for name in ("GameSection", "TeamId", "PersonId")
                    ),
                    *(len(frames), frame_numbers[0], frame_numbers[-1]),
                    json.dumps([dict(frame.attributes.items()) for frame in frames]),
                )
            )
    assert_rows(ingest_sport_tracking(spark, data_dir, tmp_path), expected, json_at=[9])
    pitch_sizes = [
        (file["scope_key"], 105.0, 68.0)
        for file, _ in get_latest_files(data_dir, "sport.positions")
    ]
    assert_rows(Warehouse(spark, tmp_path)["pitch_sizes"].read(), pitch_sizes)


def test_flattened_xml_paths(spark, data_dir):
    def flatten(element, path):
        child_elements = children(element)
        for name, value in element.attributes.items():
            yield [*path, "@" + name if child_elements else name], value, None
        if get_element_text(element):
            yield (
                [*path, "text"] if child_elements or element.attributes else path
            ), get_element_text(element), None
        for name, count in Counter(child.localName for child in child_elements).items():
            if count > 1:
                yield [*path, name], None, count
            else:
                yield from flatten(
                    next(child for child in child_elements if child.localName == name),
                    [*path, name],
                )

    expected = [
        (file["file_id"], index, ".".join(path), value, count, count)
        for file, root in parse_valid_xml_files(data_dir, "sport.events")
        for index, event in enumerate(children(root, "Event"))
        for path, value, count in flatten(event, [])
    ]
    paths = rows_of(flatten_xml_paths(spark, data_dir))
    assert_rows(
        [(*row[:-1], row[-1] and len(json.loads(row[-1]))) for row in paths], expected
    )


def test_flattening_distinguishes_text_attributes_and_repeated_elements(
    spark, tmp_path
):
    content = b"""<f:Feed xmlns:f="urn:example"><f:EVENT id=" 1 "> note <Empty/><Only k=""/>
        <Both k="v"> text </Both><Twice/><Twice>b</Twice></f:EVENT>
        <Event/><Event>bare</Event></f:Feed>"""
    assert_rows(
        flatten_xml_paths(
            spark, land_single_file(tmp_path, "sport.events", content)
        ).drop("file_id"),
        [
            (0, "@id", " 1 ", None, None),
            (0, "text", "note", None, None),
            (0, "Only.k", "", None, None),
            (0, "Both.k", "v", None, None),
            (0, "Both.text", "text", None, None),
            (0, "Twice", None, 2, '[null,"b"]'),
            (2, "", "bare", None, None),
        ],
    )


def test_empty_roster_overwrites_previous_but_malformed_roster_does_not(
    spark, tmp_path
):
    # The truncated file is synthetic test data.
    contents = [
        ("emptied/2024", b'<Feed><Player PlayerId="1"/></Feed>'),
        ("kept/2024", b'<Feed><Player PlayerId="2"/></Feed>'),
        ("emptied/2024", b"<Feed/>"),
        ("kept/2024", b'<Feed><Player PlayerId="3"/></Fe'),
    ]
    files = [
        (file_id, "sport.players", key, 1, at(0), None, xml)
        for file_id, (key, xml) in enumerate(contents)
    ]
    players = ingest_sport_players(spark, land(tmp_path, "export_files", files))
    assert_rows(players.select("scope_key", "player_id"), [("kept/2024", "2")])
