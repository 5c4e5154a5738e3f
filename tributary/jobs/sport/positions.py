"""Ingestion of the position feed, which has one ``FrameSet`` per tracked person and game section."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, size, to_json, try_element_at

from tributary.functions.text import parse_double, parse_integer
from tributary.functions.xml import Xml, get_attribute
from tributary.jobs.sport.events import make_cached_xml_validator
from tributary.operators.relational import with_columns_evaluated_once
from tributary.session import materialize
from tributary.sinks.table import Warehouse
from tributary.sources.landing import LandingReader
from tributary.sources.xml import build_xml_snapshot

_FRAME_SET_PATH = "Positions/FrameSet"
_PITCH_SIZE_PATH = "Positions/MetaData/PitchSize"


def ingest_sport_tracking(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Overwrite ``frame_sets`` and ``pitch_sizes``, storing frames as JSON in file order."""
    warehouse = Warehouse(spark, target)
    files_df = LandingReader(spark, data_dir).files("sport.positions")
    validator = make_cached_xml_validator(warehouse, "position_files")
    snapshot = build_xml_snapshot(
        files_df, _FRAME_SET_PATH, _PITCH_SIZE_PATH, check=validator
    )
    records_df = materialize(snapshot.records)
    record = Xml(col("elements"))
    frames = col("frames")

    def get_frame_no(position: int) -> Column:
        return parse_integer(get_attribute(try_element_at(frames, lit(position)), "N"))

    def filter_by_path(path: str) -> DataFrame:
        return records_df.filter(col("record_path") == path)

    with_frames_df = with_columns_evaluated_once(
        filter_by_path(_FRAME_SET_PATH), frames=record.children("Frame")["attributes"]
    )
    frame_sets_df = with_frames_df.select(
        "file_id",
        col("record_no").alias("set_no"),
        coalesce(record.attribute("MatchId"), "scope_key").alias("match_id"),
        record.attribute("GameSection").alias("game_section"),
        record.attribute("TeamId").alias("team_id"),
        record.attribute("PersonId").alias("person_id"),
        size(frames).cast("bigint").alias("frame_count"),
        get_frame_no(1).alias("first_frame_no"),
        get_frame_no(-1).alias("last_frame_no"),
        to_json(frames).alias("frames_json"),
    )
    pitch_sizes_df = (
        filter_by_path(_PITCH_SIZE_PATH)
        .filter(col("record_no") == 0)
        .select(
            col("scope_key").alias("match_id"),
            parse_double(record.attribute("X")).alias("length_m"),
            parse_double(record.attribute("Y")).alias("width_m"),
        )
    )
    tables = {
        "frame_sets": frame_sets_df,
        "pitch_sizes": pitch_sizes_df,
        "position_files_malformed": snapshot.malformed,
    }
    return warehouse.save_all(tables)["frame_sets"]
