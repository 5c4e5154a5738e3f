"""Ingest events and user profiles, which have standard properties and arbitrary custom ones."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from tributary.functions.coerce import Field, text_converter, names, project
from tributary.functions.json import Json
from tributary.functions.times import epoch_seconds, utc_timestamp
from tributary.operators.changes import change_feed
from tributary.operators.reshape import custom_properties, format_key_value_pairs
from tributary.plans.profile import Profile
from tributary.sinks.table import Warehouse
from tributary.sources.files import parse_json_lines
from tributary.sources.folders import (
    corrupt_records,
    parse_json_records,
    get_path_segment,
    open_lines,
)
from tributary.sources.landing import LandingReader
from tributary.streaming.runner import append_output, run_stream

CUSTOM_PROPERTIES_COLUMN = "custom_properties"


def _parse_last_seen(value: Json) -> Column:
    return utc_timestamp(value.text, r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d+)?Z?")


EVENT_PROPERTY_FIELDS = (
    Field("event_time", text_converter(epoch_seconds), "time"),
    Field("distinct_id", path="distinct_id"),
    Field("browser", path="$browser"),
    Field("screen_width", "bigint", "$screen_width"),
)
EVENT = (
    Field("insert_id", path="properties.$insert_id"),
    Field("event_name", path="event"),
)
PROFILE_PROPERTY_FIELDS = (
    Field("last_seen", _parse_last_seen, "$last_seen"),
    Field("email", path="$email"),
    Field("city", path="$city"),
    Field("country_code", path="$country_code"),
)


def _event_columns() -> list[Column]:
    standard_keys = [field.path for field in EVENT_PROPERTY_FIELDS]
    return [
        *project(Json("record"), EVENT),
        *project(Json("record")["properties"], EVENT_PROPERTY_FIELDS),
        custom_properties(col("line"), "properties", standard_keys).alias(
            CUSTOM_PROPERTIES_COLUMN
        ),
    ]


def event_lines(landing: LandingReader) -> DataFrame:
    is_malformed = col("record").isNull().alias("__malformed")
    lines = parse_json_lines(landing.files("product.events"))
    return lines.select(*_event_columns(), "file_id", "line_no", is_malformed)


def profile_versions(landing: LandingReader) -> DataFrame:
    """Return all versions of each user profile.

    A version without ``last_seen`` gets the minimum cursor value, so it ranks lowest instead of
    being rejected.
    """
    standard_keys = [field.path for field in PROFILE_PROPERTY_FIELDS]
    versions = landing.records("product.profiles").select(
        Field("distinct_id", path="$distinct_id").column(Json("record")),
        *project(Json("record")["$properties"], PROFILE_PROPERTY_FIELDS),
        custom_properties(col("payload"), "$properties", standard_keys).alias(
            CUSTOM_PROPERTIES_COLUMN
        ),
        "record_id",
    )
    min_timestamp = lit("0001-01-01T00:00:00Z").cast("timestamp")
    return versions.withColumn("__sequence", coalesce("last_seen", min_timestamp))


EVENTS_PROFILE = Profile(
    "product_events",
    event_lines,
    keys=("insert_id",),
    cursor="event_time",
    ties=("file_id", "line_no"),
    required=("insert_id", "event_time"),
)
USER_PROFILES_PROFILE = Profile(
    "product_profiles",
    profile_versions,
    keys=("distinct_id",),
    cursor="__sequence",
    ties=("record_id",),
    required=("distinct_id",),
)


def ingest_product_events(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Ingest and deduplicate exported events.

    Total and malformed line counts per file are appended to ``product_event_files``.
    """

    def count_lines(lines: DataFrame) -> DataFrame:
        return lines.groupBy("file_id").agg(
            count("*").alias("lines"), count_if("__malformed").alias("malformed_lines")
        )

    warehouse = Warehouse(spark, target)
    line_counts_output = append_output(warehouse["product_event_files"], count_lines)
    events = EVENTS_PROFILE.land(
        LandingReader(spark, data_dir), warehouse, line_counts_output
    )
    return events.select(
        *names(EVENT + EVENT_PROPERTY_FIELDS),
        format_key_value_pairs(CUSTOM_PROPERTIES_COLUMN).alias(
            CUSTOM_PROPERTIES_COLUMN
        ),
    )


def ingest_product_folder(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Keep every event once from JSON-lines files in ``exports/product.events/<property>/``.

    A file may be of any size, and the one whose name sorts last wins a tie. Lines that are not JSON
    objects are kept in ``product_events_corrupt``.
    """

    def to_change_feed(lines: DataFrame) -> DataFrame:
        position_columns = get_path_segment("file").alias("file_id"), col(
            "place"
        ).alias("line_no")
        return change_feed(lines.select(*_event_columns(), *position_columns))

    warehouse = Warehouse(spark, target)
    events_table, corrupt_table = (
        warehouse[f"{EVENTS_PROFILE.name}_{suffix}"]
        for suffix in ("exported", "corrupt")
    )
    line_stream = open_lines(
        spark.readStream, LandingReader(spark, data_dir).export_paths("product.events")
    )
    outputs = [
        EVENTS_PROFILE.output(events_table).of(to_change_feed),
        append_output(corrupt_table, corrupt_records),
    ]
    run_stream(line_stream, outputs, prepare=lambda batch, _: parse_json_records(batch))
    formatted_properties = format_key_value_pairs(CUSTOM_PROPERTIES_COLUMN).alias(
        CUSTOM_PROPERTIES_COLUMN
    )
    return events_table.read().select(
        *names(EVENT + EVENT_PROPERTY_FIELDS), formatted_properties
    )


def ingest_product_profiles(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert the latest version of each user profile, ordered by ``last_seen``."""
    profiles = USER_PROFILES_PROFILE.land(
        LandingReader(spark, data_dir), Warehouse(spark, target)
    )
    return profiles.select(
        "distinct_id",
        *names(PROFILE_PROPERTY_FIELDS),
        format_key_value_pairs(CUSTOM_PROPERTIES_COLUMN).alias(
            CUSTOM_PROPERTIES_COLUMN
        ),
    )
