"""Time series in long format: ``tag_webid``, ``sample_time`` and ``reading``.

The operators expect the output of :func:`get_usable_samples`. None of them collects all of a
tag's samples in a single task: they either aggregate or partition each tag by time slice.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    max_by,
    min_by,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from tributary.functions.columns import finite_or_null
from tributary.functions.times import MINUTE, Grid, micros, time_bucket
from tributary.operators.ordering import fixed_width_slice_id, with_next
from tributary.operators.partitioning import (
    hash_partition_by_size,
    range_partition_by_size,
)
from tributary.operators.relational import null_safe_join, latest, union_all
from tributary.session import materialize

TAG_COLUMN = "tag_webid"
SAMPLE_KEY = (TAG_COLUMN, "sample_time")


def nullify_bad_readings(samples: DataFrame) -> DataFrame:
    """Set readings to null if they are flagged as bad or are not finite."""
    reading = when(~col("good").eqNullSafe(False), finite_or_null("reading"))
    return samples.select(*SAMPLE_KEY, reading.alias("reading"), "ingested_at")


def apply_corrections(samples: DataFrame) -> DataFrame:
    """Keep the most recently ingested version of each sample, even if its reading is null.

    Most samples are ingested only once, so aggregation barely reduces what a task must hold. Large
    tables are therefore first split into small range partitions, which also keeps a tag's
    adjacent samples together.
    """
    partitioned = range_partition_by_size(samples, *SAMPLE_KEY)
    return partitioned.groupBy(*SAMPLE_KEY).agg(
        max_by("reading", "ingested_at").alias("reading"),
        F.max("ingested_at").alias("ingested_at"),
    )


def get_usable_samples(samples: DataFrame) -> DataFrame:
    """Return one row per tag and time whose latest version has a good, finite reading."""
    corrected = apply_corrections(nullify_bad_readings(samples))
    return corrected.filter(col("reading").isNotNull()).drop("ingested_at")


def latest_samples(samples: DataFrame) -> DataFrame:
    """Return the most recent raw sample for each tag, regardless of quality."""
    return latest(samples, [TAG_COLUMN], ["sample_time", "ingested_at"])


def summarize(samples: DataFrame) -> DataFrame:
    """Compute the unweighted total, average, minimum, maximum and count per tag, one row each.

    ``at_time`` is the time at which the minimum or maximum first occurred.
    """
    tag_stats = samples.groupBy(TAG_COLUMN).agg(
        F.sum("reading").alias("total"),
        count("*").cast("double").alias("count"),
        _min_sample().alias("lowest"),
        _max_sample().alias("highest"),
    )
    null_timestamp = lit(None).cast("timestamp")
    summaries = {
        "Total": (col("total"), null_timestamp),
        "Average": (col("total") / col("count"), null_timestamp),
        "Minimum": (col("lowest.reading"), col("lowest.sample_time")),
        "Maximum": (col("highest.reading"), col("highest.sample_time")),
        "Count": (col("count"), null_timestamp),
    }
    summary_structs = [
        struct(
            lit(summary_type).alias("summary_type"),
            value.alias("summary_value"),
            at_time.alias("at_time"),
        )
        for summary_type, (value, at_time) in summaries.items()
    ]
    return tag_stats.select(TAG_COLUMN, inline(array(*summary_structs)))


def window_start(interval: timedelta) -> Column:
    """Return the start of the epoch-aligned tumbling window that contains each sample."""
    start = timestamp_micros(time_bucket("sample_time", interval) * micros(interval))
    return start.alias("window_start")


def calculate(samples: DataFrame, interval: timedelta = MINUTE) -> DataFrame:
    """Compute the unweighted average, count, total, minimum and maximum per tag and interval."""
    return samples.groupBy(TAG_COLUMN, window_start(interval)).agg(
        avg("reading").alias("average"),
        count("reading").alias("sample_count"),
        F.sum("reading").alias("total"),
        F.min("reading").alias("minimum"),
        F.max("reading").alias("maximum"),
    )


def summarize_time_weighted(samples: DataFrame, buckets: Grid) -> DataFrame:
    """Compute time-weighted statistics per tag and bucket.

    Each reading is carried forward until the next sample, so a tag's last sample has zero
    duration. ``total`` is in reading-seconds.
    """
    segments = with_next(samples, [TAG_COLUMN], "sample_time", ["sample_time"])
    start = col("sample_time")
    end = col("next_sample_time")
    bucket = col("bucket")
    overlapping_buckets = buckets.steps(buckets.floor(start), buckets.ceiling(end) - 1)
    overlap_micros = unix_micros(least(end, buckets.end_of(bucket))) - unix_micros(
        greatest(start, buckets.start_of(bucket))
    )
    overlaps = (
        segments.withColumn(
            "bucket", explode(when(end.isNotNull(), overlapping_buckets))
        )
        .withColumn("micros", overlap_micros)
        .filter(col("micros") > 0)
    )
    seconds = F.sum("micros") / 1e6
    total = F.sum(col("reading") * (col("micros") / 1e6))
    return overlaps.groupBy(
        TAG_COLUMN, buckets.start_of(bucket).alias("bucket_start")
    ).agg(
        seconds.alias("covered_seconds"),
        total.alias("total"),
        (total / seconds).alias("average"),
        F.min("reading").alias("minimum"),
        F.max("reading").alias("maximum"),
    )


def interpolate(samples: DataFrame, grid: Grid) -> DataFrame:
    """Interpolate step and linear values at the grid times between a tag's first and last sample.

    Each sample is exploded into the grid times up to the next sample, which avoids building and
    joining a grid table.
    """
    segments = with_next(
        samples, [TAG_COLUMN], "sample_time", ["sample_time", "reading"]
    )
    last_step = coalesce(
        grid.ceiling("next_sample_time") - 1, grid.floor("sample_time")
    )
    points = segments.withColumn(
        "step", explode(grid.steps(grid.ceiling("sample_time"), last_step))
    )
    grid_time = grid.start_of(col("step"))
    before = _sample_struct("sample_time", "reading")
    after = _sample_struct("next_sample_time", "next_reading")
    return points.select(
        TAG_COLUMN,
        grid_time.alias("grid_time"),
        col("reading").alias("step_value"),
        _interpolate_linear(before, after, grid_time).alias("linear_value"),
    )


def downsample_for_plot(samples: DataFrame, intervals: Grid) -> DataFrame:
    """Return the distinct first, last, minimum and maximum samples per tag and interval."""
    sample = _sample_struct("sample_time", "reading")
    aggregates = {
        "is_first": F.min(sample),
        "is_last": F.max(sample),
        "is_min": _min_sample(),
        "is_max": _max_sample(),
    }
    downsampled = (
        samples.filter(intervals.contains(col("sample_time")))
        .groupBy(
            TAG_COLUMN, intervals.floor("sample_time").cast("int").alias("interval_no")
        )
        .agg(*(aggregate.alias(name) for name, aggregate in aggregates.items()))
        .withColumn("sample", explode(array_distinct(array(*aggregates))))
    )
    flags = [(col(name) == col("sample")).alias(name) for name in aggregates]
    return downsampled.select(
        TAG_COLUMN, "sample.sample_time", "interval_no", "sample.reading", *flags
    )


def join_samples_as_of(samples: DataFrame, queries: DataFrame) -> DataFrame:
    """As-of join each query to its tag's latest sample at or before ``query_time``.

    ``interpolated`` is the linear interpolation between that sample and the next. Queries are
    unioned with the samples and sorted within each time slice. A query with no preceding or
    following sample in its slice falls back to the boundary samples of the tag's other slices,
    with no limit on the distance.
    """

    def nearest_non_null(
        offset_function: str, column: str, window: WindowSpec
    ) -> Column:
        return expr(f"{offset_function}({column}) IGNORE NULLS").over(window)

    is_query = col("sample").isNull()
    slice_window = Window.partitionBy(TAG_COLUMN, "slice").orderBy(
        "sample_time", is_query
    )
    query_times = queries.select(
        TAG_COLUMN, col("query_time").alias("sample_time")
    ).distinct()
    slice_id = fixed_width_slice_id(samples, "sample_time")
    timeline = (
        hash_partition_by_size(
            union_all([samples, query_times]).withColumn("slice", slice_id),
            TAG_COLUMN,
            "slice",
        )
        .withColumn(
            "sample",
            when(isnotnull("reading"), _sample_struct("sample_time", "reading")),
        )
        .withColumn("before", nearest_non_null("lag", "sample", slice_window))
        .withColumn("after", nearest_non_null("lead", "sample", slice_window))
    )
    queries_and_boundaries = materialize(
        timeline.filter(is_query | isnull("before") | isnull("after"))
    )

    tag_window = Window.partitionBy(TAG_COLUMN).orderBy("slice")
    slice_neighbors = (
        queries_and_boundaries.groupBy(TAG_COLUMN, "slice")
        .agg(F.min("sample").alias("opening"), F.max("sample").alias("closing"))
        .select(
            TAG_COLUMN,
            "slice",
            nearest_non_null("lag", "closing", tag_window).alias("far_before"),
            nearest_non_null("lead", "opening", tag_window).alias("far_after"),
        )
    )
    before = coalesce("before", "far_before")
    after = coalesce("after", "far_after")
    matches = (
        queries_and_boundaries.filter(is_query)
        .join(slice_neighbors, [TAG_COLUMN, "slice"])
        .withColumnRenamed("sample_time", "query_time")
        .select(
            TAG_COLUMN,
            "query_time",
            before["sample_time"].alias("sample_time"),
            before["reading"].alias("reading"),
            _interpolate_linear(before, after, col("query_time")).alias("interpolated"),
        )
    )
    return null_safe_join(queries, matches, [TAG_COLUMN, "query_time"], "left")


def _sample_struct(time: str, reading: str) -> Column:
    return struct(col(time).alias("sample_time"), col(reading).alias("reading"))


def _min_sample() -> Column:
    return min_by(
        _sample_struct("sample_time", "reading"), struct("reading", "sample_time")
    )


def _max_sample() -> Column:
    return min_by(
        _sample_struct("sample_time", "reading"), struct(-col("reading"), "sample_time")
    )


def _interpolate_linear(before: Column, after: Column, time: Column) -> Column:
    start_micros = unix_micros(before["sample_time"])
    fraction = (unix_micros(time) - start_micros) / (
        unix_micros(after["sample_time"]) - start_micros
    )
    interpolated = before["reading"] + (after["reading"] - before["reading"]) * fraction
    return when(before["sample_time"] == time, before["reading"]).otherwise(
        interpolated
    )
