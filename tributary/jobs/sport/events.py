"""Ingest the match event feed. The first child of each ``Event`` element gives the event type."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_size, coalesce, col, lit, lower, size, when

from tributary.functions.json import Json
from tributary.functions.text import NameStyle, parse_double, parse_boolean
from tributary.functions.times import iso_timestamp
from tributary.functions.xml import Xml
from tributary.operators.relational import with_columns_evaluated_once
from tributary.operators.reshape import flatten_to_paths
from tributary.sinks.merge import computed_once
from tributary.sinks.table import Table, Warehouse
from tributary.sources.landing import LandingReader
from tributary.sources.xml import (
    check_files,
    provenance_columns,
    surrogate_id,
    parse_xml_records,
    build_xml_snapshot,
)

FEED = "sport.events"

# Detail fields for each of the provider's event types that has them.
TYPE_FIELDS = {
    "Play": ("Team", "Player", "Recipient", "Evaluation", "FromOpenPlay"),
    "ShotAtGoal": ("Team", "Player", "TypeOfShot", "DistanceToGoal"),
    "Foul": ("TeamFouler", "Fouler", "Fouled", "FoulType"),
    "Substitution": ("Team", "PlayerIn", "PlayerOut"),
    "Caution": ("Team", "Player", "CardColor", "Reason"),
    "Offside": ("Team", "Player"),
    "CornerKick": ("Team", "Side", "ExecutionMode"),
    "FreeKick": ("Team", "Side", "ExecutionMode"),
    "VarNotification": ("Incident", "Decision", "Reason"),
    "Delete": ("Reason",),
}
# Event types whose element has a subtype as its first child, such as the outcome of a shot.
TYPES_WITH_SUBTYPE = ("Play", "ShotAtGoal")

_DELETES_PARTITION = "(deletes)"
_OTHERS_PARTITION = "(others)"
_to_column_name = NameStyle.SPLIT_CAPITALS.of_name


def parse_yes_or_no(text: Column) -> Column:
    return parse_boolean(text, ("true", "1", "yes"), ("false", "0", "no"))


def decode_events(records: DataFrame) -> DataFrame:
    """Drop events without a type and add the columns common to all event types."""
    event = Xml(col("elements"))
    action = event.first_child
    extracted_df = with_columns_evaluated_once(
        records.filter(size("elements") > 1),
        match_id=coalesce(event.field("MatchId"), "scope_key"),
        event_id=event.field("EventId"),
        event_time=event.field("EventTime"),
        event_type=action.name,
        team_id=action.field("Team"),
        player_id=action.field("Player"),
        x=event.field("X-Position"),
        y=event.field("Y-Position"),
    )
    parsers = {"event_time": iso_timestamp, "x": parse_double, "y": parse_double}
    typed_df = extracted_df.withColumns(
        {name: parse(col(name)) for name, parse in parsers.items()}
    )
    return typed_df.withColumnRenamed("record_no", "event_no")


def read_match_events(landing: LandingReader) -> DataFrame:
    """Read events from each match's latest well-formed file, adding ``is_shot`` and ``is_goal``."""
    action = Xml(col("elements")).first_child
    is_shot = action.is_named("ShotAtGoal")
    events = decode_events(build_xml_snapshot(landing.files(FEED), "Event").records)
    return events.withColumns(
        {
            "is_shot": is_shot,
            "is_goal": is_shot & action.first_child.is_named("SuccessfulShot"),
        }
    )


def _add_detail_columns(events: DataFrame, event_type: Column) -> DataFrame:
    """Add ``subtype`` and a typed column per detail field, null for event types that lack it."""
    action = Xml(col("elements")).first_child

    def when_type_in(event_types: Sequence[str], value: Column) -> Column:
        return when(
            lower(event_type).isin([name.lower() for name in event_types]), value
        )

    details = {"subtype": when_type_in(TYPES_WITH_SUBTYPE, action.first_child.name)}
    for field in dict.fromkeys(
        field for fields in TYPE_FIELDS.values() for field in fields
    ):
        event_types = [name for name, fields in TYPE_FIELDS.items() if field in fields]
        details[_to_column_name(field)] = when_type_in(event_types, action.field(field))
    extracted_df = with_columns_evaluated_once(events, **details)
    parsers = {"from_open_play": parse_yes_or_no, "distance_to_goal": parse_double}
    return extracted_df.withColumns(
        {name: parse(col(name)) for name, parse in parsers.items()}
    )


def _detail_columns(*event_types: str) -> list[str]:
    """Return the detail column names for the given event types, matched case-insensitively."""
    known_types = [
        name for name in TYPE_FIELDS if name.lower() in map(str.lower, event_types)
    ]
    subtype_columns = ["subtype"] if set(known_types) & set(TYPES_WITH_SUBTYPE) else []
    fields = dict.fromkeys(field for name in known_types for field in TYPE_FIELDS[name])
    return [*subtype_columns, *map(_to_column_name, fields)]


def _write_by_event_type(
    feed_table: Table,
    events: DataFrame,
    common_columns: Sequence[str],
    partition_key: Column,
) -> list[str]:
    """Write the events once, partitioned by type, and return the columns shared by all types."""
    attributes = Xml(col("elements")).first_child.attributes.alias("attributes")
    shared_columns = [*common_columns, *provenance_columns(["match_id"]), attributes]
    feed_table.replace(
        events.select(*shared_columns, *_detail_columns(*TYPE_FIELDS)),
        split_by=partition_key,
    )
    return events.select(shared_columns).columns


def make_cached_xml_validator(
    warehouse: Warehouse, table_prefix: str
) -> Callable[[DataFrame], DataFrame]:
    """Return an XML validator that checks each file once, caching results in ``<table_prefix>_checked``."""
    validation_table = warehouse[f"{table_prefix}_checked"]
    return lambda files: computed_once(validation_table, files, "file_id", check_files)


def ingest_sport_events(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Split the feed into ``event_messages``, ``event_deletes`` and one typed table per event type.

    Every row retains its provenance, and events without an ID get a content-based surrogate key.
    The feed is written once, partitioned by type, and each table references a subset of its
    partitions and columns.
    """
    warehouse = Warehouse(spark, target)
    files = LandingReader(spark, data_dir).files(FEED)
    validator = make_cached_xml_validator(warehouse, "event_files")
    snapshot = build_xml_snapshot(
        files, "Event", forms=("elements", "raw_xml"), check=validator
    )
    is_delete = col("event_type") == "Delete"
    common_columns = [
        *(
            "file_id",
            "event_no",
            "match_id",
            "event_id",
            "event_time",
            "event_type",
            "route",
        ),
        *("team_id", "player_id", "x", "y", "row_id"),
    ]
    events = decode_events(snapshot.records).withColumns(
        {
            "route": when(is_delete, "deletes").otherwise("messages"),
            "row_id": coalesce("event_id", surrogate_id()),
        }
    )
    feed_table = warehouse["event_feed"]
    partition_key = when(is_delete, _DELETES_PARTITION).otherwise(lower("event_type"))
    previous_partitions = feed_table.parts
    shared_columns = _write_by_event_type(
        feed_table,
        _add_detail_columns(events, col("event_type")),
        common_columns,
        partition_key,
    )
    event_types = sorted(
        {*previous_partitions, *feed_table.parts} - {_DELETES_PARTITION}
    )
    warehouse["event_messages"].refer_to(feed_table, event_types, shared_columns)
    warehouse["event_deletes"].refer_to(
        feed_table, [_DELETES_PARTITION], [*shared_columns, *_detail_columns("Delete")]
    )
    for event_type in event_types:
        warehouse[f"events_{event_type}"].refer_to(
            feed_table, [event_type], [*shared_columns, *_detail_columns(event_type)]
        )
    warehouse.save("event_files_malformed", snapshot.malformed)
    return feed_table.read().select(common_columns)


def ingest_sport_event_details(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Ingest full matches into ``raw_messages`` and one ``raw_<type>`` detail table per event type.

    Returns the events of the ten types that have detail fields. As in :func:`ingest_sport_events`,
    all eleven tables are backed by a single write.
    """
    warehouse = Warehouse(spark, target)
    files = LandingReader(spark, data_dir).feeds("sport_files", "events")
    validator = make_cached_xml_validator(warehouse, "raw_event_files")
    snapshot = build_xml_snapshot(
        files, "Event", forms=("elements", "raw_xml"), check=validator
    )
    common_columns = {
        "match_id": col("scope_key"),
        "event_no": col("record_no"),
        "event_type": Xml(col("elements")).first_child.name,
    }
    events = snapshot.records.withColumns(common_columns).dropna(subset="event_type")
    partition_key = when(
        col("event_type").isin(*TYPE_FIELDS), col("event_type")
    ).otherwise(_OTHERS_PARTITION)
    feed_table = warehouse["raw_event_feed"]
    shared_columns = _write_by_event_type(
        feed_table,
        _add_detail_columns(events, partition_key),
        list(common_columns),
        partition_key,
    )
    warehouse["raw_messages"].refer_to(
        feed_table, sorted({*feed_table.parts} - {"Delete"}), shared_columns
    )
    for event_type in TYPE_FIELDS:
        detail_table = warehouse[f"raw_{_to_column_name(event_type)}"]
        detail_table.refer_to(
            feed_table, [event_type], [*shared_columns, *_detail_columns(event_type)]
        )
    warehouse.save("raw_event_files_malformed", snapshot.malformed)
    return feed_table.read(TYPE_FIELDS).select(
        *common_columns, *_detail_columns(*TYPE_FIELDS)
    )


def flatten_xml_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each event to one row per attribute or text value, keyed by its dotted path.

    This exposes fields that no table schema declares. Repeated child elements are kept together
    as one JSON array.
    """
    files = LandingReader(spark, data_dir).files(FEED).select("file_id", "content")
    events = parse_xml_records(files, "Event", forms=("record_json",))
    value = Json("value")
    return flatten_to_paths(events, "record_json", ["file_id", "record_no"]).select(
        "file_id",
        col("record_no").alias("event_no"),
        coalesce("path", lit("")).alias("field_path"),
        when(~value.is_array, value.text).alias("field_value"),
        array_size(value.elements).alias("repeat_count"),
        when(value.is_array, value.text).alias("repeated_json"),
    )
