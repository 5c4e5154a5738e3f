"""Jobs for event frames (batches, alarms and downtimes). Open frames are re-read on every run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, lit

from tributary.functions.times import HOUR, Grid
from tributary.jobs.historian.assets import elements, points
from tributary.jobs.historian.samples import REPORT_PERIOD, read_usable_samples
from tributary.operators.hierarchy import flatten_hierarchy
from tributary.operators.intervals import (
    IntervalMatch,
    intervals_in_ranges,
    join_intervals,
    summarize_intervals,
)
from tributary.operators.relational import latest, union_all
from tributary.operators.reshape import union_references
from tributary.operators.series import TAG_COLUMN, join_samples_as_of
from tributary.plans.profile import Mode, Profile
from tributary.session import materialize
from tributary.sinks.merge import filter_new_rows
from tributary.sinks.table import Warehouse
from tributary.sources.landing import LandingReader
from tributary.streaming.runner import append_output

FRAME_VERSION_KEY = ("frame_webid", "ingested_at")
SHIFT_GRID = Grid(*REPORT_PERIOD, 8 * HOUR)


def frame_versions(landing: LandingReader) -> DataFrame:
    attributes = from_json("attributes_json", "map<string, string>")
    return (
        landing.table("event_frames")
        .withColumn("attributes", attributes)
        .drop("attributes_json")
    )


FRAMES_PROFILE = Profile(
    "event_frames", frame_versions, Mode.APPEND, once_per=FRAME_VERSION_KEY
)


def referenced_elements(frames: DataFrame) -> DataFrame:
    passthrough_cols = [*FRAME_VERSION_KEY, "start_time", "end_time"]
    return union_references(
        frames, "primary_webid", "referenced_webids", passthrough_cols, "element_webid"
    )


def get_current_frames(landing: LandingReader, *columns: str) -> DataFrame:
    versions_df = landing.table("event_frames").select(
        *FRAME_VERSION_KEY,
        "start_time",
        "end_time",
        col("primary_webid").alias("element"),
        *columns,
    )
    return latest(versions_df, ["frame_webid"], ["ingested_at"]).dropna(
        subset="start_time"
    )


def _join_frames_to_points(landing: LandingReader) -> DataFrame:
    return get_current_frames(landing).join(points(landing), "element")


def ingest_historian_frames(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Append every frame version and its element references, and return the references."""
    warehouse = Warehouse(spark, target)
    references_table = warehouse["event_frame_elements"]

    def get_new_references(frames: DataFrame) -> DataFrame:
        return referenced_elements(
            filter_new_rows(references_table, frames, FRAME_VERSION_KEY)
        )

    FRAMES_PROFILE.land(
        LandingReader(spark, data_dir),
        warehouse,
        append_output(references_table, get_new_references),
    )
    return references_table.read().select(
        *FRAME_VERSION_KEY,
        "element_webid",
        "relationship_type",
        "start_time",
        "end_time",
    )


def frames_in_ranges(
    spark: SparkSession,
    data_dir: str,
    *,
    ranges: Grid = SHIFT_GRID,
    search: IntervalMatch = IntervalMatch.OVERLAPPING,
) -> DataFrame:
    """Return the frames that overlap each work shift, flagging those that start or end in it."""
    matched_df = intervals_in_ranges(
        get_current_frames(LandingReader(spark, data_dir)), ranges, search
    )
    return matched_df.select(
        "frame_webid", "range_start", "starts_in", "ends_in", "overlap_seconds"
    )


def search_frames_by_ranges(
    spark: SparkSession, data_dir: str, *, template: str = "Downtime"
) -> DataFrame:
    """Find all other frames in the same asset tree that overlap each downtime.

    A downtime with no overlapping frames produces one row with null frame columns.
    """
    landing = LandingReader(spark, data_dir)
    hierarchy_df = flatten_hierarchy(
        elements(landing).withColumn("name", lit("")), separator=""
    )
    roots_df = hierarchy_df.select("node", "root").toDF("element", "root_webid")
    frames = materialize(
        get_current_frames(landing, "template_name").join(roots_df, "element")
    )
    ranges_df = (
        frames.filter(col("template_name") == template)
        .select("frame_webid", "root_webid", "start_time", "end_time")
        .toDF("range_webid", "root_webid", "range_start", "range_end")
    )
    overlaps_df = join_intervals(frames, ranges_df, ["root_webid"])
    # Every range matches its own frame, so a count of 1 means no other frame overlaps it.
    unmatched_df = (
        overlaps_df.groupBy("range_webid", "root_webid").count().filter("count = 1")
    )
    return union_all(
        [overlaps_df.filter("frame_webid != range_webid"), unmatched_df]
    ).select(
        *("range_webid", "frame_webid", "root_webid", "template_name"),
        *("starts_in", "ends_in", "overlap_seconds"),
    )


def value_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reading of each point on a frame's element as of the frame's start time."""
    landing = LandingReader(spark, data_dir)
    query_times_df = _join_frames_to_points(landing).select(
        "frame_webid", TAG_COLUMN, col("start_time").alias("query_time")
    )
    return join_samples_as_of(read_usable_samples(landing), query_times_df)


def frame_sample_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the readings of each point on a frame's element over the frame's duration."""
    landing = LandingReader(spark, data_dir)
    return summarize_intervals(
        read_usable_samples(landing),
        _join_frames_to_points(landing),
        ["frame_webid", TAG_COLUMN],
    )
