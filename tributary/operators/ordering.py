"""Skew-resistant window operators that do not require a key to fit in one task.

A window partitioned by key sends all rows of that key to one task. These operators first process
*slices*, short contiguous ranges of each key's sort order, and then combine the slices using only
the few rows at their boundaries.
"""

import json
from collections import Counter
from collections.abc import Callable, Sequence
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    from_json,
    isnull,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    sort_array,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from tributary.functions.columns import floor_div, named, bisect_right
from tributary.functions.times import time_bucket
from tributary.operators.relational import union_all
from tributary.session import materialize

NUMBERS_PER_SLICE = 4096
PARTITIONS_FOR_HOURLY_SLICES = 200
SLICES_PER_PARTITION = 8
MAX_SLICES = 16_384
SAMPLES_PER_SLICE = 16


class SliceBoundaries(NamedTuple):
    """The sorted ``starts`` of at most ``size`` slices, and the sort key (``place``) to look up.

    ``is_crowded`` flags rows of skewed keys, meaning keys that fill at least one whole slice. Any
    other key is shorter than two slices.
    """

    starts: Column
    size: int
    place: Column
    is_crowded: Column


def slice_width(spark: SparkSession) -> timedelta:
    """How much of one key's time a task takes on, unless ``spark.tributary.sliceSeconds`` says.

    It is an hour at most, and narrows as the shuffle partitions grow in number, so that a hot key
    spreads over the same share of a large cluster as of a small one.
    """
    if seconds := spark.conf.get("spark.tributary.sliceSeconds", None):
        return timedelta(seconds=float(seconds))
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return timedelta(hours=min(1, PARTITIONS_FOR_HOURLY_SLICES / num_partitions))


def range_slice_id(
    rows: DataFrame,
    keys: Sequence[str],
    order: str,
    boundaries: SliceBoundaries | None = None,
) -> Column:
    """Return a slice id that is non-decreasing in ``order`` within each key, for any column type.

    The table is split into ranges of key and order, a few per shuffle partition, at the quantiles
    of a bounded sample. Each key gets slices in proportion to its row count, regardless of how its
    values are distributed, and most keys get one. Pass ``boundaries`` from
    :func:`sample_slice_boundaries` to avoid sampling again.
    """
    boundaries = boundaries or sample_slice_boundaries(rows, keys, order)
    return bisect_right(boundaries.starts, boundaries.size, boundaries.place)


def sample_slice_boundaries(
    rows: DataFrame, keys: Sequence[str], order: str, *, count_ties: bool = False
) -> SliceBoundaries:
    """Sample slice boundaries. Rows tied on key and order count once, unless ``count_ties``."""
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_slices = min(MAX_SLICES, SLICES_PER_PARTITION * num_partitions)
    key_hash = xxhash64(*map(named, keys))
    sort_key = struct(key_hash.alias("key"), col(order).alias("at"))
    sample_hash = (
        xxhash64(sort_key, monotonically_increasing_id())
        if count_ties
        else xxhash64(sort_key)
    )
    # Keep one row per hash bucket, so the sample is bounded and no task has to see all candidates.
    candidates = rows.select(sort_key.alias("place"), sample_hash.alias("draw"))
    buckets = candidates.groupBy(pmod("draw", num_slices * SAMPLES_PER_SLICE))
    sample_df = buckets.agg(
        *(min_by(f"place.{field}", "draw").alias(field) for field in ("key", "at"))
    )
    sorted_sample = sort_array(collect_list(struct("key", "at")))
    boundaries_df = sample_df.agg(
        F.filter(sorted_sample, lambda _, i: i % SAMPLES_PER_SLICE == 0).alias("edges")
    )
    [boundaries_json] = boundaries_df.select(to_json("edges")).first()
    starts = from_json(lit(boundaries_json), boundaries_df.schema["edges"].dataType)
    key_counts = Counter(boundary["key"] for boundary in json.loads(boundaries_json))
    return SliceBoundaries(
        starts,
        num_slices,
        sort_key,
        key_hash.isin([k for k in key_counts if key_counts[k] > 1]),
    )


def fixed_width_slice_id(rows: DataFrame, order: str) -> Column:
    """Return a fixed-width slice id, for bounded-rate values like sample times or frame numbers."""
    if isinstance(rows.schema[order].dataType, IntegralType):
        return floor_div(col(order), NUMBERS_PER_SLICE)
    return time_bucket(col(order), slice_width(rows.sparkSession))


def with_previous(
    rows: DataFrame, keys: Sequence[str], order: str, columns: Sequence[str]
) -> DataFrame:
    """Add ``previous_<column>`` from the key's preceding row. ``order`` must be unique per key."""
    return _with_neighbour(rows, keys, order, columns, "previous_", lag=1)


def with_next(
    rows: DataFrame, keys: Sequence[str], order: str, columns: Sequence[str]
) -> DataFrame:
    """Add ``next_<column>`` from the key's following row. ``order`` must be unique per key."""
    return _with_neighbour(rows, keys, order, columns, "next_", lag=-1)


def _with_neighbour(
    rows: DataFrame,
    keys: Sequence[str],
    order: str,
    columns: Sequence[str],
    prefix: str,
    lag: int,
) -> DataFrame:
    def lag_columns(window: WindowSpec, source_prefix: str = "") -> dict[str, Column]:
        return {
            prefix + name: F.lag(source_prefix + name, lag).over(window)
            for name in columns
        }

    slice_window = Window.partitionBy(*keys, "__slice").orderBy(order)
    sliced_df = rows.withColumn(
        "__slice", fixed_width_slice_id(rows, order)
    ).repartition(*keys, "__slice")
    interior_df = (
        sliced_df.withColumns(
            {
                **lag_columns(slice_window),
                "__neighbour": F.lag(order, lag).over(slice_window),
            }
        )
        .dropna(subset="__neighbour")
        .drop("__slice", "__neighbour")
    )
    # One boundary row per slice takes its neighbour from the nearest end of the adjacent slice.
    boundary_agg, neighbour_agg = (min_by, max_by) if lag > 0 else (max_by, min_by)
    slice_ends = sliced_df.groupBy(*keys, "__slice").agg(
        *(
            boundary_agg(name, order).alias(name)
            for name in rows.columns
            if name not in keys
        ),
        *(neighbour_agg(name, order).alias(f"__facing_{name}") for name in columns),
    )
    boundary_df = slice_ends.withColumns(
        lag_columns(Window.partitionBy(*keys).orderBy("__slice"), "__facing_")
    )
    return interior_df.unionByName(boundary_df.select(interior_df.columns))


def with_running_aggregate(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    slice_id: Column,
    aggregate: Callable[[str], Column],
    **values: Column,
) -> DataFrame:
    """Add a per-key running aggregate of each of the non-null ``values``, through the current row.

    ``aggregate`` must be able to merge its own partial results, as ``F.sum`` can. ``slice_id``
    comes from :func:`range_slice_id` or :func:`fixed_width_slice_id`. Each slice is seeded with an
    extra row holding the aggregate of all preceding slices. The table is scanned twice.
    """
    key_columns = [named(key) for key in keys]
    preceding_window = Window.partitionBy(*key_columns).orderBy("__slice")
    preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
    running_window = Window.partitionBy(*key_columns, "__slice").orderBy(
        desc("__is_start"), *order
    )
    running_window = running_window.rowsBetween(Window.unboundedPreceding, 0)
    sliced_df = rows.withColumns({"__slice": slice_id, **values})
    seed_df = (
        sliced_df.groupBy(*key_columns, "__slice")
        .agg(*(aggregate(name).alias(name) for name in values))
        .withColumns({name: aggregate(name).over(preceding_window) for name in values})
        .dropna(subset=list(values))
    )
    return (
        union_all([sliced_df, seed_df.withColumn("__is_start", lit(True))])
        .withColumns({name: aggregate(name).over(running_window) for name in values})
        .filter(isnull("__is_start"))
        .drop("__slice", "__is_start")
    )


def with_row_number(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], name: str
) -> DataFrame:
    """Add a 1-based row number per key. Rows tied on the first ``order`` column share a task."""
    slice_id = range_slice_id(rows, keys, order[0])
    return with_running_aggregate(
        rows, keys, order, slice_id, F.sum, **{name: lit(1).cast("bigint")}
    )


def with_exclusive_prefix_sum(
    rows: DataFrame, order: Sequence[Column | str], weight: Column, name: str
) -> DataFrame:
    """Add the sum of the integer ``weight`` over all preceding rows of the whole table.

    The table is range-partitioned into roughly equal parts. Each partition computes a local prefix
    sum and adds the total of the preceding partitions, so only one value per partition is collected.
    """
    partitioned_df = materialize(
        rows.repartitionByRange(*order).withColumns(
            {"__range": spark_partition_id(), "__weight": weight.cast("bigint")}
        )
    )
    totals = dict(partitioned_df.groupBy("__range").sum("__weight").collect())
    offsets = [0]
    for partition_id in range(max(totals, default=0)):
        offsets.append(offsets[-1] + totals.get(partition_id, 0))
    offset = from_json(lit(str(offsets)), "array<bigint>")[col("__range")]
    running_window = (
        Window.partitionBy("__range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_sum = offset + F.sum("__weight").over(running_window) - col("__weight")
    return partitioned_df.withColumn(name, prefix_sum).drop("__range", "__weight")
