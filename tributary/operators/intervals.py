"""Operators on time intervals, defined by ``start_time`` and ``end_time`` (null while open)."""

from collections.abc import Sequence
from enum import StrEnum

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    unix_micros,
)

from tributary.functions.columns import all_of, floor_div
from tributary.functions.times import DAY, HOUR, MINUTE, Grid, micros, seconds_between
from tributary.operators.ordering import slice_width
from tributary.operators.ranges import Axis, join_points_to_boxes
from tributary.operators.relational import union_all
from tributary.operators.series import TAG_COLUMN

_ALL_TIME = 2**62
# Widths in microseconds. Each level's cells nest within those of the next level.
_CELL_WIDTHS = [1, micros(MINUTE), micros(HOUR), micros(DAY), _ALL_TIME]


class IntervalMatch(StrEnum):
    OVERLAPPING = "overlapping"
    STARTING = "starting"
    ENDING = "ending"


def intervals_in_ranges(
    intervals: DataFrame,
    ranges: Grid,
    match_type: IntervalMatch | str = IntervalMatch.OVERLAPPING,
) -> DataFrame:
    """Explode each interval into one row per range that it overlaps, starts in or ends in.

    Adds ``range_start``, ``starts_in``, ``ends_in`` and ``overlap_seconds``. Intervals that have a
    null start or end before they start are dropped.
    """
    start = col("start_time")
    end = col("end_time")
    range_index = col("__range")
    range_start = ranges.start_of(range_index)
    range_end = ranges.end_of(range_index)
    matched_df = (
        intervals.filter((start < ranges.end) & (end.isNull() | (end >= start)))
        .withColumn(
            "__range", explode(ranges.steps(ranges.floor(start), ranges.floor(end)))
        )
        .withColumns(
            {
                "range_start": range_start,
                "starts_in": start >= range_start,
                "ends_in": (end < range_end).eqNullSafe(True),
                "overlap_seconds": seconds_between(
                    greatest(start, range_start), least(end, range_end)
                ),
            }
        )
        .drop("__range")
    )
    filter_col = {
        IntervalMatch.STARTING: "starts_in",
        IntervalMatch.ENDING: "ends_in",
    }.get(IntervalMatch(match_type))
    return matched_df.filter(filter_col) if filter_col else matched_df


def join_intervals(
    intervals: DataFrame,
    ranges: DataFrame,
    keys: Sequence[str] = (),
    match_type: IntervalMatch | str = IntervalMatch.OVERLAPPING,
) -> DataFrame:
    """Like :func:`intervals_in_ranges`, but join to a table of possibly overlapping or open ranges.

    Ranges span ``[range_start, range_end)`` and are joined to intervals on ``keys``. A pair
    overlaps if either side starts within the other. The two cases are mutually exclusive, so two
    point-in-interval joins produce each pair exactly once. ``overlap_seconds`` is null if both
    sides are open. Ranges with a null start or no positive duration are dropped. Both tables are
    scanned more than once.
    """
    start = col("start_time")
    end = col("end_time")
    range_start = col("range_start")
    range_end = col("range_end")
    intervals = intervals.filter(start.isNotNull() & (end.isNull() | (end >= start)))
    has_duration = range_end.isNull() | (range_end > range_start)
    ranges = ranges.filter(range_start.isNotNull() & has_duration)
    start_axis, end_axis = (
        Axis(name, "range_start", "range_end") for name in ("start_time", "end_time")
    )

    join_axis = (
        end_axis if IntervalMatch(match_type) == IntervalMatch.ENDING else start_axis
    )
    pairs = join_points_to_boxes(intervals, ranges, [join_axis], keys)
    if match_type == IntervalMatch.OVERLAPPING:
        range_start_axis = Axis(
            "range_start", "start_time", "end_time", holds_high=True
        )
        pairs = pairs.unionByName(
            join_points_to_boxes(ranges, intervals, [range_start_axis], keys)
        )
    return pairs.withColumns(
        {
            "starts_in": start >= range_start,
            "ends_in": end.isNotNull() & end_axis.contains(),
            "overlap_seconds": seconds_between(
                greatest(start, range_start), least(end, range_end)
            ),
        }
    )


def summarize_intervals(
    samples: DataFrame, intervals: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute the count, average, min and max of a tag's samples in ``[start_time, end_time)``.

    ``keys`` uniquely identify a row of ``intervals``. A direct range join would duplicate a sample
    for every interval that covers it. Instead, samples are pre-aggregated into nested time cells
    and each interval is tiled with the largest that fit: whole days in the middle, then hours,
    minutes and smaller segments toward its endpoints. A cell is part of the tiling if the interval
    contains it but not its parent cell. Such a parent always contains one of the two endpoints,
    which allows an equi-join.
    """
    start = col("start")
    end = col("end")
    level = col("level")
    width = lit(_CELL_WIDTHS)[level]
    parent_width = lit(_CELL_WIDTHS)[level + 1]
    exploded_levels = explode(sequence(lit(0), lit(len(_CELL_WIDTHS) - 2)))
    spans = intervals.withColumns(
        {
            "start": unix_micros("start_time"),
            "end": coalesce(unix_micros("end_time"), lit(_ALL_TIME - 1)),
        }
    )
    cells = (
        _aggregate_segments(
            samples, spans.select(TAG_COLUMN, explode(array(start, end)).alias("time"))
        )
        .withColumn("level", exploded_levels)
        .groupBy(TAG_COLUMN, level, _round_down(col("time"), width).alias("cell"))
        .agg(*_merge_aggregates())
        .withColumn("cell_parent", _round_down(col("cell"), parent_width))
        .withColumnsRenamed({TAG_COLUMN: f"cell_{TAG_COLUMN}", "level": "cell_level"})
    )
    parents = array_distinct(
        array(*(_round_down(time, parent_width) for time in (start, end)))
    )
    probes = spans.withColumn("level", exploded_levels).withColumn(
        "parent", explode(parents)
    )

    def is_within_interval(cell: str, cell_width: Column) -> Column:
        return (col(cell) >= start) & (col(cell) + cell_width <= end)

    same_parent = all_of(
        col(key) == col(f"cell_{key}") for key in (TAG_COLUMN, "level", "parent")
    )
    is_tile = (
        same_parent
        & is_within_interval("cell", width)
        & ~is_within_interval("parent", parent_width)
    )
    return (
        probes.join(cells, is_tile, "left")
        .groupBy(*keys)
        .agg(*_merge_aggregates())
        .select(
            *keys,
            coalesce("count", lit(0)).alias("sample_count"),
            (col("total") / col("count")).alias("average"),
            "minimum",
            "maximum",
        )
    )


def _aggregate_segments(samples: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Pre-aggregate the samples between consecutive interval endpoints, per tag and slice.

    No interval starts or ends inside a segment, so one row at the segment's earliest ``time`` can
    represent all of its samples.
    """
    readings = samples.select(
        TAG_COLUMN, unix_micros("sample_time").alias("time"), "reading"
    )
    is_endpoint = col("reading").isNull()
    slice_window = Window.partitionBy(TAG_COLUMN, "slice").orderBy("time")
    return (
        union_all([readings, endpoints.distinct()])
        .withColumn(
            "slice", floor_div(col("time"), micros(slice_width(samples.sparkSession)))
        )
        .withColumn("piece", count_if(is_endpoint).over(slice_window))
        .filter(~is_endpoint)
        .groupBy(TAG_COLUMN, "slice", "piece")
        .agg(
            F.min("time").alias("time"),
            count("*").alias("count"),
            F.sum("reading").alias("total"),
            F.min("reading").alias("minimum"),
            F.max("reading").alias("maximum"),
        )
    )


def _merge_aggregates() -> list[Column]:
    aggregates = {"count": F.sum, "total": F.sum, "minimum": F.min, "maximum": F.max}
    return [aggregate(name).alias(name) for name, aggregate in aggregates.items()]


def _round_down(time: Column, width: Column) -> Column:
    return time - pmod(time, width)
