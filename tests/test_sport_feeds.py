"""Tests for the sport provider's XML feeds. The hand-written files are synthetic test data."""

from xml.etree import ElementTree

from pyspark.sql.functions import col, length

from tests.support import START, assert_rows, at, land, landed
from tributary.jobs.connections.ingest import ingest
from tributary.jobs.connections.specified import build_spec
from tributary.jobs.sport.advanced import ingest_sport_advanced_events
from tributary.jobs.sport.events import TYPE_FIELDS, ingest_sport_event_details
from tributary.jobs.sport.feeds import STATISTICS_LAYOUTS
from tributary.jobs.sport.statistics import ingest_sport_statistics
from tributary.operators.relational import union_all
from tributary.sinks.table import Warehouse
from tributary.sources.landing import LandingReader

FILES = [
    (
        "standings",
        "C/S",
        '<Feed><Table Type="away"><Entry TeamId="A" Points="1"/></Table></Feed>',
    ),
    (
        "standings",
        "C/S",
        """<Feed xmlns="urn:example">
        <Table MatchDayId="D3" TableType="overall"><Entry TeamId="A" Points="9"/></Table>
        <Table matchdayid="D3" Type=" "><Type>home</Type><Entry TeamId="A" Points="6"/></Table>
        </Feed>""",
    ),
    ("standings", "C/S", "<Feed><Table"),
    (
        "fixtures",
        "C/S/D3",
        '<Feed><Match MatchId="M" PlannedKickoffTime="2025-03-01T02:00:00+01:00"/></Feed>',
    ),
    (
        "statistics",
        "M",
        """<Feed>
        <MatchStatistic Scope="match"><TeamStatistic TeamId="A" Passes="20"/></MatchStatistic>
        <MatchStatistic Scope="firstHalf"><TeamStatistic TeamId="A" Passes="x"/></MatchStatistic>
        </Feed>""",
    ),
    (
        "rankings",
        "C/S/D3/player",
        """<Feed><RankingFeed TimeScope="season"><MetaData SeasonId="S"/><Ranking Type="Goals">
        <ListEntry Rank="1" PersonId="P" Value="2"/><ListEntry Rank="1" PersonId="Q" Value="2"/>
        </Ranking></RankingFeed></Feed>""",
    ),
]


def land_files(landing_dir, files, first_id=0):
    indexed_files = enumerate(files, first_id)
    rows = [
        (file_id, feed, scope, 1, START, xml.encode())
        for file_id, (feed, scope, xml) in indexed_files
    ]
    return land(landing_dir, "sport_files", rows)


def test_stores_records_with_entries_and_validates_each_file_once(spark, tmp_path):
    later_xml = """<Feed><Wrap><Table MatchDayId="D1"><Entry TeamId="X"/></Table></Wrap>
        <table MatchDayId="D2" SeasonId="T" Group="G"><Note/></table>
        <Table MatchDayId="D1"><entry><TeamId> B </TeamId></entry><Entry Points="3e9"/></Table>
        </Feed>"""
    ingest_sport_statistics(spark, land_files(tmp_path, FILES), tmp_path / "t")
    landing_dir = land_files(tmp_path, [("standings", "K", later_xml)], len(FILES))
    result_df = ingest_sport_statistics(spark, landing_dir, tmp_path / "t")

    def select_feed(feed, *columns):
        return result_df.filter(col("feed") == feed).select(
            "record_no", "entry_no", *columns
        )

    standings_columns = (
        "competition_id",
        "season_id",
        "matchday_id",
        "record_type",
        "group_name",
    )
    assert_rows(
        select_feed("standings", "file_id", *standings_columns, "team_id", "points"),
        [
            (0, 0, 1, "C", "S", "D3", "overall", None, "A", 9),
            (1, 0, 1, "C", "S", "D3", "home", None, "A", 6),
            (1, None, 6, "K", "T", "D2", "unknown", "G", None, None),
            (2, 0, 6, "K", None, "D1", "unknown", None, "B", None),
            (2, 1, 6, "K", None, "D1", "unknown", None, None, None),
        ],
    )
    assert_rows(
        select_feed("fixtures", "matchday_id", "planned_kickoff_time"),
        [(0, None, "D3", at(60))],
    )
    statistics_df = select_feed(
        "statistics", "match_id", "competition_id", "scope", "passes"
    )
    assert_rows(
        statistics_df,
        [(0, 0, "M", None, "match", 20), (1, 0, "M", None, "firstHalf", None)],
    )
    rankings_df = select_feed("rankings", "record_type", "person_id", "rank", "value")
    assert_rows(
        rankings_df, [(0, 0, "Goals", "P", 1, 2.0), (0, 1, "Goals", "Q", 1, 2.0)]
    )

    warehouse = Warehouse(spark, tmp_path / "t")
    assert_rows(warehouse["standings_malformed"].read().select("file_id"), [(2,)])
    assert_rows(
        warehouse["standings_checked"].read().select("file_id"),
        [(0,), (1,), (2,), (6,)],
    )
    fixture = warehouse["fixtures"].read().first()
    assert (
        fixture.raw_xml.startswith("<Match")
        and fixture.request_parameters["season_id"] == "S"
    )


def test_statistics_are_keyed_by_parent_table_scope_or_ranking(spark, tmp_path):
    landing = LandingReader(spark, land_files(tmp_path, FILES))
    warehouse = Warehouse(spark)
    combined_df = union_all(
        layout.land(landing, warehouse) for layout in STATISTICS_LAYOUTS
    )

    def read_table(name, *columns):
        return warehouse[name].read().select(*columns)

    standings_df = read_table("season_tables", "match_day_id", "table_type", "points")
    assert_rows(standings_df, [("D3", "overall", 9), ("D3", "home", 6)])
    assert_rows(read_table("season_tables_malformed", "file_id"), [(2,)])
    assert_rows(
        read_table("fixtures_schedule", "match_id", "planned_kickoff_time"),
        [("M", at(60))],
    )
    assert_rows(
        read_table("match_statistics", "scope", "passes"),
        [("match", 20), ("firstHalf", None)],
    )
    rankings_df = read_table(
        "rankings", "season_id", "ranking_type", "person_id", "rank"
    )
    assert_rows(rankings_df, [("S", "Goals", "P", 1), ("S", "Goals", "Q", 1)])
    lineage_columns = ["source", "request_parameters", "raw_xml", "retrieved_at"]
    assert combined_df.dropna(subset=lineage_columns).count() == 7


def test_advanced_event_type_comes_from_first_child_element(spark, tmp_path):
    xml = """<Feed><AdvancedEvents SeasonId="S"><Event/>
        <Event><Play EventId="1" Distance="9"/></Event>
        <Event><Play EventId="1" X-Position=" 3.5" IsPass="1" Distance="?" PlayAngle="12"/></Event>
        <Event><Carry SyncedEventTime="2025-03-01T00:01:00Z"/><Play EventId="2"/></Event>
        </AdvancedEvents></Feed>"""
    tables = {
        "advanced_events_raw": {},
        "advanced_event_plays": {"schema": "play_angle int"},
    }
    landing_dir = land_files(tmp_path, [("advanced_events", "M", xml)])
    warehouse = Warehouse(spark)
    ingest(build_spec("sport", tables), LandingReader(spark, landing_dir), warehouse)
    raw_df, plays_df = (warehouse[name].read() for name in tables)
    columns = "match_id", "season_id", "x_position", "is_pass", "distance", "play_angle"
    assert_rows(plays_df.select(*columns), [("M", "S", 3.5, True, None, 12)])
    events_df = raw_df.select("event_type", length("event_id"), "synced_event_time")
    assert_rows(events_df, [("play", 1, None), ("carry", 40, at(1))])


def test_new_file_overwrites_match_in_all_advanced_tables_unless_truncated(
    spark, tmp_path
):
    def make_file(file_id, match_id, event, closing_tags="</AdvancedEvents></Feed>"):
        xml = f"<Feed><AdvancedEvents><Event>{event}</Event>{closing_tags}"
        return file_id, "advanced_events", match_id, 1, at(0), xml.encode()

    def ingest_files(*files):
        landing_dir = land(tmp_path, "sport_files", files)
        events_df = ingest_sport_advanced_events(
            spark, landing_dir, tmp_path / "tables"
        )
        return events_df.select("table_name", "match_id", "event_id", "xg")

    shot_rows = [
        ("advanced_events_raw", "B", "2", None),
        ("advanced_event_shots_at_goal", "B", "2", 0.25),
    ]
    foul_rows = [
        (table, "A", "1", None)
        for table in ("advanced_events_raw", "advanced_event_fouls")
    ]
    first_batch = make_file(1, "A", '<Foul EventId="1"/>'), make_file(
        2, "B", '<ShotAtGoal EventId="2" xG=".25"/>'
    )
    assert_rows(ingest_files(*first_batch), shot_rows + foul_rows)
    second_batch = make_file(3, "A", '<Unknown EventId="3"/>'), make_file(
        4, "B", "<Foul/>", closing_tags=""
    )
    assert_rows(
        ingest_files(*second_batch),
        [*shot_rows, ("advanced_events_raw", "A", "3", None)],
    )
    malformed_table = Warehouse(spark, tmp_path / "tables")["advanced_events_malformed"]
    assert_rows(malformed_table.read().select("file_id"), [(4,)])


def get_local_name(element):
    return element.tag.rpartition("}")[2]


def reference_event_detail(action, column):
    """Compute the expected value of a column from an event's type element, without Spark."""
    if column == "subtype":
        has_subtype = len(action) and get_local_name(action) in ("Play", "ShotAtGoal")
        return get_local_name(action[0]) if has_subtype else None
    field_name = column.replace("_", "")
    fields = [
        *action.items(),
        *((get_local_name(child), child.text or "") for child in action),
    ]
    values = [
        text.strip()
        for name, text in fields
        if name.lower() == field_name and text.strip()
    ]
    if not values or field_name not in map(
        str.lower, TYPE_FIELDS[get_local_name(action)]
    ):
        return None
    if column == "from_open_play":
        booleans = {
            "true": True,
            "1": True,
            "yes": True,
            "false": False,
            "0": False,
            "no": False,
        }
        return booleans.get(values[0].lower())
    if column == "distance_to_goal":
        return float(values[0]) if values[0].replace(".", "", 1).isdigit() else None
    return values[0]


def test_event_details_match_reference_parse_of_latest_valid_files(
    spark, data_dir, tmp_path
):
    roots_by_match = {}
    for file in landed(data_dir, "sport_files", "events"):
        try:
            roots_by_match[file["scope_key"]] = ElementTree.fromstring(
                file["content"] or b""
            )
        except ElementTree.ParseError:
            continue
    actions = [
        (match_id, event_no, get_local_name(event[0]), event[0])
        for match_id, root in roots_by_match.items()
        for event_no, event in enumerate(
            child for child in root if get_local_name(child).lower() == "event"
        )
        if len(event)
    ]
    result_df = ingest_sport_event_details(spark, data_dir, tmp_path)
    known_actions = [row for row in actions if row[2] in TYPE_FIELDS]
    assert_rows(
        result_df,
        [
            (*key, *(reference_event_detail(action, c) for c in result_df.columns[3:]))
            for *key, action in known_actions
        ],
    )

    warehouse = Warehouse(spark, tmp_path)
    assert warehouse["raw_messages"].read().count() == sum(
        row[2] != "Delete" for row in actions
    )
    fouls_df = warehouse["raw_foul"].read()
    assert fouls_df.count() == sum(row[2] == "Foul" for row in actions)
    assert {"fouler", "raw_xml"} <= set(
        fouls_df.columns
    ) and "card_color" not in fouls_df.columns
    assert len(list(tmp_path.glob("*/data"))) == 3 and len(warehouse.tables()) == 14
