"""Operators for position tracking data.

A track is one person's frames in one section of a match, ordered by ``frame_no``. The operators
expect the output of :func:`clean_frames`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    element_at,
    hypot,
    isnotnull,
    lit,
    size,
    sort_array,
    struct,
    to_json,
    try_divide,
)

from tributary.functions.columns import all_of, finite_or_null
from tributary.operators.ordering import with_previous
from tributary.operators.ranges import Axis, join_points_to_boxes

TRACK_KEY = ("match_id", "game_section", "team_id", "person_id")


def clean_frames(frames: DataFrame, *keep_cols: str) -> DataFrame:
    """Replace non-finite positions and speeds with null, then deduplicate the frames."""
    return _nullify_non_finite(frames, *keep_cols).distinct()


def band_index(value: Column, thresholds: Sequence[float]) -> Column:
    """Return the number of ascending ``thresholds`` that ``value`` meets or exceeds."""
    return sum(((value >= threshold).cast("int") for threshold in thresholds), lit(0))


def pack_tracks(frames: DataFrame) -> DataFrame:
    """Aggregate raw ``frames`` to one row per track, with its sorted distinct frames as JSON."""
    json_keys = {"frame_no": "N", "x": "X", "y": "Y", "speed_kmh": "S"}
    frame = struct(*(col(column).alias(key) for column, key in json_keys.items()))
    tracks = (
        _nullify_non_finite(frames)
        .groupBy(*TRACK_KEY)
        .agg(sort_array(collect_set(frame)).alias("all"))
    )
    return tracks.select(
        *TRACK_KEY,
        size("all").cast("bigint").alias("frame_count"),
        element_at("all", 1)["N"].alias("first_frame_no"),
        element_at("all", -1)["N"].alias("last_frame_no"),
        to_json("all").alias("frames_json"),
    )


def summarize_movement(frames: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``distance_m``, ``top_speed_kmh``, ``speed_total`` and ``speed_count`` per key.

    Distance is measured between consecutive frames that have a position. Frames without one are
    partitioned separately rather than dropped, so their speeds still count. All four metrics can
    be rolled up further.
    """
    flagged = frames.withColumn("is_placed", _has_position())
    lagged = with_previous(flagged, [*TRACK_KEY, "is_placed"], "frame_no", ["x", "y"])
    return lagged.groupBy(*keys).agg(
        F.sum(_step_distance()).alias("distance_m"),
        F.max("speed_kmh").alias("top_speed_kmh"),
        F.sum("speed_kmh").alias("speed_total"),
        count("speed_kmh").alias("speed_count"),
    )


def summarize_by_band_column(
    frames: DataFrame, band: Column, band_col: str, keys: Sequence[str]
) -> DataFrame:
    """Compute frame count, entries and distance per key and band (e.g. speed range or pitch zone).

    Frames without a position or a band are skipped. A frame counts as an entry unless the previous
    frame of its track was in the same band. The distance from the previous frame is attributed to
    the current frame's band. Shares are relative to the key's total across all bands.
    """
    banded = frames.withColumn(band_col, band).filter(
        _has_position() & col(band_col).isNotNull()
    )
    totals = (
        with_previous(banded, TRACK_KEY, "frame_no", ["x", "y", band_col])
        .groupBy(*keys, band_col)
        .agg(
            count("*").alias("frame_count"),
            count_if(~col(band_col).eqNullSafe(col(f"previous_{band_col}"))).alias(
                "entries"
            ),
            F.sum(_step_distance()).alias("distance_m"),
        )
    )
    key_window = Window.partitionBy(*keys)
    return totals.withColumns(
        {
            "entry_share": try_divide("entries", F.sum("entries").over(key_window)),
            "distance_share": try_divide(
                "distance_m", F.sum("distance_m").over(key_window)
            ),
        }
    )


def summarize_by_band_table(
    frames: DataFrame,
    bands: DataFrame,
    axes: Sequence[Axis],
    keys: Sequence[str],
    join_keys: Sequence[str] = (),
) -> DataFrame:
    """Range join frames to ``bands`` and compute frame count, entries and distance per ``keys``.

    Bands are defined over one or more measures and may overlap or leave gaps. A band applies only
    to frames with matching ``join_keys``, and ``keys`` may include columns from both tables. A
    frame and its step distance count toward every band that contains it, and the frame is an entry
    for those that did not contain the track's previous frame. Frames missing a position or any
    measure are skipped.
    """
    measures = list(dict.fromkeys(["x", "y", *(axis.value for axis in axes)]))
    lagged = with_previous(
        frames.dropna(subset=measures), TRACK_KEY, "frame_no", measures
    )
    was_in_band = isnotnull("previous_x") & all_of(
        axis.contains(col(f"previous_{axis.value}")) for axis in axes
    )
    return (
        join_points_to_boxes(lagged, bands, axes, join_keys)
        .groupBy(*keys)
        .agg(
            count("*").alias("frame_count"),
            count_if(~was_in_band).alias("entries"),
            F.sum(_step_distance()).alias("distance_m"),
        )
    )


def _nullify_non_finite(frames: DataFrame, *keep_cols: str) -> DataFrame:
    measures = [finite_or_null(name).alias(name) for name in ("x", "y", "speed_kmh")]
    return frames.select(*TRACK_KEY, "frame_no", *measures, *keep_cols)


def _has_position() -> Column:
    return col("x").isNotNull() & col("y").isNotNull()


def _step_distance() -> Column:
    distance_m = hypot(col("x") - col("previous_x"), col("y") - col("previous_y"))
    return coalesce(distance_m, lit(0.0))
