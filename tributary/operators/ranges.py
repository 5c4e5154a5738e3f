"""Point-in-box range joins in one or more dimensions, implemented as equi-joins.

Each axis is divided into a hierarchical grid, with every level ``FAN_OUT`` times finer than the
previous one. A box is indexed at the single level where it overlaps only a few cells, and a point
probes its own cell at every level in use. The cost per box is therefore independent of its size,
and each point matches each containing box exactly once.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_set,
    explode,
    floor,
    from_json,
    lit,
    log,
    nvl,
    struct,
    to_json,
    unix_micros,
    zeroifnull,
)
from pyspark.sql.types import TimestampType

from tributary.functions.columns import all_of, finite_or_null, inclusive_range
from tributary.operators.relational import MAX_BROADCAST_BYTES, estimate_broadcast_bytes
from tributary.operators.skew import salted_join
from tributary.session import materialize_with_metrics

FAN_OUT = 8
FINEST_LEVEL = 16


class Axis(NamedTuple):
    """A point column and the two box columns that bound it, all numeric or timestamp.

    A null bound means unbounded. The interval is ``[low, high)``, or ``(low, high]`` if
    ``holds_high`` is set.
    """

    value: str
    low: str
    high: str
    holds_high: bool = False

    def contains(self, value: Column | None = None) -> Column:
        value, low, high = col(self.value) if value is None else value, *map(
            col, self[1:3]
        )
        if self.holds_high:
            return (low.isNull() | (value > low)) & (high.isNull() | (value <= high))
        return (low.isNull() | (value >= low)) & (high.isNull() | (value < high))


def join_points_to_boxes(
    points: DataFrame, boxes: DataFrame, axes: Sequence[Axis], keys: Sequence[str] = ()
) -> DataFrame:
    """Join each point to every box that contains it and has the same ``keys``.

    Boxes may overlap, and both tables may be of any size. A small box table is broadcast. Otherwise
    a salted join spreads skewed cells across tasks and ``points`` is read twice. Null keys and
    values never match, and the tables must not share column names other than the join keys.
    """
    boxes, scalers = _fit_axis_scalers(
        boxes.dropna(subset=list(keys)) if keys else boxes, axes
    )
    lows = [scaler(boxes, axis.low) for axis, scaler in zip(axes, scalers, strict=True)]
    highs = [
        scaler(boxes, axis.high) for axis, scaler in zip(axes, scalers, strict=True)
    ]
    cell_cols = [f"__cell_{axis_index}" for axis_index in range(len(axes))]

    cells_df = boxes.withColumn("__levels", array(*map(_grid_level, lows, highs)))
    for axis_index, name in enumerate(cell_cols):
        first = _grid_cell(nvl(lows[axis_index], lit(-1)), axis_index)
        last = _grid_cell(highs[axis_index], axis_index)
        cells_df = cells_df.withColumn(name, explode(inclusive_range(first, last)))
    cells_df, metrics = materialize_with_metrics(
        cells_df,
        estimate_broadcast_bytes(cells_df).alias("bytes"),
        to_json(collect_set("__levels")).alias("levels"),
    )

    used_levels = from_json(lit(metrics.get("levels", "[]")), "array<array<int>>")
    probe_df = points.dropna(subset=[*keys, *(axis.value for axis in axes)])
    probe_df = probe_df.withColumn("__levels", explode(used_levels))
    for axis_index, name in enumerate(cell_cols):
        probe_df = probe_df.withColumn(
            name,
            _grid_cell(scalers[axis_index](points, axes[axis_index].value), axis_index),
        )

    join_keys = [*keys, "__levels", *cell_cols]
    if metrics.get("bytes", 0) <= MAX_BROADCAST_BYTES:
        candidates = probe_df.join(broadcast(cells_df), join_keys)
    else:
        candidates = salted_join(probe_df, cells_df, join_keys)
    return candidates.filter(all_of(axis.contains() for axis in axes)).drop(
        "__levels", *cell_cols
    )


class _AxisScaler(NamedTuple):
    """Min-max scaler that maps an axis's smallest finite bound to 0 and its largest to 1.

    Rounding can make two scaled values equal but never reorders them, so no match is lost.
    """

    least: float
    greatest: float

    def __call__(self, rows: DataFrame, name: str) -> Column:
        half_width = self.greatest / 2 - self.least / 2
        return (_as_double(rows, name) / 2 - self.least / 2) / (half_width or 1.0)


def _fit_axis_scalers(
    boxes: DataFrame, axes: Sequence[Axis]
) -> tuple[DataFrame, list[_AxisScaler]]:
    extents = []
    for axis in axes:
        bounds = [
            finite_or_null(_as_double(boxes, name)) for name in (axis.low, axis.high)
        ]
        min_max = F.min(F.least(*bounds)), F.max(F.greatest(*bounds))
        extents.append(struct(*map(zeroifnull, min_max)).alias(axis.value))
    materialized_df, metrics = materialize_with_metrics(boxes, *extents)
    return materialized_df, [
        _AxisScaler(*metrics.get(axis.value, (0.0, 0.0))) for axis in axes
    ]


def _as_double(rows: DataFrame, name: str) -> Column:
    is_timestamp = isinstance(rows.schema[name].dataType, TimestampType)
    return (unix_micros(name) if is_timestamp else col(name)).cast("double")


def _grid_level(low: Column, high: Column) -> Column:
    """Return the grid level at which a box spans between one and ``FAN_OUT`` cells."""
    length = F.least(high, lit(1)) - F.greatest(low, lit(0))
    return F.least(floor(-log(float(FAN_OUT), length)) + 1, lit(FINEST_LEVEL)).cast(
        "int"
    )


def _grid_cell(scaled_value: Column, axis_index: int) -> Column:
    """Return the cell index, clamped to an overflow cell at either end. Null maps to the last cell."""
    num_cells = F.pow(lit(FAN_OUT), col("__levels")[axis_index])
    return floor(F.greatest(F.least(scaled_value * num_cells, num_cells + 1), lit(-1)))
