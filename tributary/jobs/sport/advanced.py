"""Advanced events (plays, carries, shots, etc.), synchronised with the position frames.

Events are read from the ``advanced_events`` feed in ``sport_files``, one file per match. There is
one table per event type plus a combined table, and every row retains its raw fields in ``fields``.
"""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    inline,
    map_filter,
    map_values,
    translate,
)

from tributary.functions.coerce import EXACT, LENIENT, Field, fields_from_schema
from tributary.functions.json import Json
from tributary.functions.text import strip
from tributary.operators.relational import union_sources
from tributary.plans.profile import Mode, Profile, land_all
from tributary.session import materialize, scratch
from tributary.sinks.merge import computed_once
from tributary.sinks.table import Warehouse
from tributary.sources.landing import LandingReader
from tributary.sources.xml import (
    XmlSnapshot,
    check_files,
    provenance_columns,
    surrogate_id,
    build_xml_snapshot,
)

HEADER_COLUMNS = ("competition_id", "season_id", "match_day_id")
COMMON_COLUMNS_DDL = """
    team_id string, player_id string, synced_event_time timestamp, synced_frame_id bigint,
    x_position double, y_position double"""
_END_COLUMNS_DDL = (
    "end_synced_event_time timestamp, x_end_position double, y_end_position double"
)
# Table name -> (event type, DDL for the main type-specific columns added to the common ones).
TABLES = {
    "advanced_events_raw": (None, "game_time string"),
    "advanced_event_plays": (
        "play",
        "receiver_id string, is_pass boolean, distance double",
    ),
    "advanced_event_receptions": (
        "reception",
        "play_id string, is_interception boolean",
    ),
    "advanced_event_carries": ("carry", f"{_END_COLUMNS_DDL}, distance double"),
    "advanced_event_team_possessions": (
        "teampossession",
        f"{_END_COLUMNS_DDL}, is_contested boolean",
    ),
    "advanced_event_other_ball_actions": ("otherballaction", "is_ball_lost boolean"),
    "advanced_event_tackling_games": (
        "tacklinggame",
        "winner_player_id string, is_foul boolean",
    ),
    "advanced_event_fouls": ("foul", "foul_type string, fouler_player_id string"),
    "advanced_event_shots_at_goal": ("shotatgoal", "shot_result string, xg double"),
}


def _read_latest_snapshot(landing: LandingReader, **kwargs: Callable) -> XmlSnapshot:
    files = landing.feeds("sport_files", "advanced_events")
    forms = ("children", "raw_xml")
    return build_xml_snapshot(
        files, "AdvancedEvents/Event", forms=forms, inherit=True, **kwargs
    )


def advanced_profile(
    table_name: str, options: Mapping[str, str], parsed_events: DataFrame | None = None
) -> Profile:
    """Build the ingestion profile for one of the ``TABLES``.

    The ``schema`` option, a DDL string, extracts additional columns or overrides column types.
    Columns are matched to fields by name, ignoring case, dashes and underscores. Within a match,
    only the last event per ID is kept, and events without an ID get a content-based surrogate key.
    Tables that are ingested together can share ``parsed_events`` to avoid reparsing the feed.
    """
    event_type, type_columns_ddl = TABLES[table_name]
    schemas = filter(
        None, [COMMON_COLUMNS_DDL, type_columns_ddl, options.get("schema")]
    )
    fields_by_name = {
        field.name.lower(): field
        for schema in schemas
        for field in fields_from_schema(schema)
    }

    def read_events(landing: LandingReader) -> DataFrame:
        events = (
            _read_latest_snapshot(landing).records
            if parsed_events is None
            else parsed_events
        )
        flattened_df = events.select("*", inline(F.slice("children", 1, 1)))
        return (
            flattened_df.filter(col("name") == event_type)
            if event_type
            else flattened_df
        ).select(
            coalesce(_text("inherited", "match_id"), "scope_key").alias("match_id"),
            coalesce(_text("fields", "event_id"), surrogate_id()).alias("event_id"),
            col("name").alias("event_type"),
            *(_text("inherited", name).alias(name) for name in HEADER_COLUMNS),
            *map(_convert_field, fields_by_name.values()),
            *("fields", "file_id", "record_no", *provenance_columns(["match_id"])),
        )

    keys = ("match_id", "event_id", "event_type")
    return Profile(
        table_name, read_events, Mode.SNAPSHOT, keys, ties=("file_id", "record_no")
    )


def ingest_sport_advanced_events(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Ingest all advanced event tables, parsing each match's latest well-formed file once.

    Returns the union of all tables' typed columns, tagged with ``table_name``. Malformed files are
    recorded in ``advanced_events_malformed``, and each file is validated only once.
    """
    landing = LandingReader(spark, data_dir)
    warehouse = Warehouse(spark, target)
    validation_table = warehouse["advanced_events_checked"]
    validator = partial(
        computed_once, validation_table, key="file_id", compute=check_files
    )
    with scratch():
        snapshot = _read_latest_snapshot(landing, check=validator)
        parsed_events = materialize(snapshot.records)
        warehouse.save("advanced_events_malformed", snapshot.malformed)
        tables = land_all(
            [advanced_profile(name, {}, parsed_events) for name in TABLES],
            landing,
            warehouse,
        )
    raw_columns = ("fields", "record_no", "source", "request_parameters", "raw_xml")
    return union_sources(tables, "table_name").drop(*raw_columns)


def _text(map_column: str, field_name: str) -> Column:
    normalized_name = field_name.lower().replace("_", "")
    matching_entries = map_filter(
        map_column, lambda key, _: translate(key, "-_", "") == normalized_name
    )
    return strip(get(map_values(matching_entries), 0))


def _convert_field(field: Field) -> Column:
    coercion_rules = LENIENT if field.type.typeName() == "boolean" else EXACT
    value = Json(_text("fields", field.name).cast("variant"))
    return coercion_rules.convert(value, field.type).alias(field.name)
