"""Look up rows by key in a large table while minimizing the data scanned and shuffled.

1. Tables are clustered by key, so every file, row group and page covers a narrow key range.
2. The lookup keys are summarized as a few ranges by an adaptive histogram that refines dense cells.
   Spark pushes the range predicates down to Parquet, which skips data using min/max statistics.
3. The remaining rows are filtered map-side: by a broadcast join for small key sets, and otherwise
   by a bounded-size Bloom filter, so that few non-matching rows reach a shuffle.
4. History lookups select only each key's tail, so cost scales with the affected versions rather
   than the key's full history.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise
from os.path import commonprefix
from typing import Any, NamedTuple, Self

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    bitwise_not,
    bool_or,
    broadcast,
    coalesce,
    conv,
    count,
    expr,
    floor,
    inline,
    isnotnull,
    lit,
    rpad,
    struct,
    substring,
    when,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    StringType,
    StructType,
    TimestampType,
)

from tributary.functions.columns import named, quoted
from tributary.operators.changes import ChangeRules, is_affected_from
from tributary.operators.relational import (
    MAX_BROADCAST_BYTES,
    estimate_broadcast_bytes,
    null_safe_join,
)
from tributary.session import estimate_input_bytes, materialize_with_metrics

ROWS_PER_PAGE = 2048
SMALL_TABLE_BYTES = 64 << 20
SMALL_TABLE_ROWS_PER_PAGE = 200
# Histogram cells per level, approximate number of ranges per level, and maximum refinement depth.
KEY_CELLS, MAX_RANGES, ZOOM_LEVELS = 4096, 32, 3
# Maximum Bloom filter size in 64-bit words, giving a false positive rate of about 1% at 12 million
# keys. Each shift selects a six-bit field of the key's hash, which sets one bit in the key's word.
BLOOM_FILTER_WORDS = 1 << 21
BLOOM_FILTER_SHIFTS = (40, 46, 52, 58)


class _KeyEncoding(NamedTuple):
    """SQL templates to encode a key as an order-preserving number or binary, and to render a literal."""

    plain: str
    literal: str

    def spell(self, value: Any) -> str:
        return self.literal.format(
            value.hex() if isinstance(value, bytes | bytearray) else value
        )


def _get_key_encoding(data_type: DataType) -> _KeyEncoding | None:
    match data_type:
        case IntegralType():
            return _KeyEncoding("bigint({})", "{}L")
        case DecimalType():
            return _KeyEncoding(f"cast({{}} AS {data_type.simpleString()})", "{}BD")
        case TimestampType():
            return _KeyEncoding("unix_micros({})", "timestamp_micros({}L)")
        case DateType():
            return _KeyEncoding("unix_date({})", "date_from_unix_date({})")
        case StringType(collation="UTF8_BINARY"):
            return _KeyEncoding("binary({})", "string(X'{}')")
    return None


def write_clustered(df: DataFrame, keys: Sequence[str], path: str) -> None:
    """Write Parquet files clustered by ``keys``, with small pages for data skipping.

    Small tables are only sorted within partitions and use even smaller pages. This prunes about
    as well and avoids the sampling pass and shuffle of a global sort.
    """
    is_small = estimate_input_bytes(df) <= SMALL_TABLE_BYTES
    sorted_df = (df.sortWithinPartitions if is_small else df.orderBy)(*map(named, keys))
    rows_per_page = SMALL_TABLE_ROWS_PER_PAGE if is_small else ROWS_PER_PAGE
    sorted_df.write.option("parquet.page.row.count.limit", rows_per_page).parquet(path)


@dataclass(frozen=True)
class KeySet:
    """Distinct ``keys`` and the ``ranges`` that cover them. Null is a valid key value.

    Each range is a list of neighbouring histogram cells with min/max statistics per key column.
    """

    keys: DataFrame
    ranges: list[list[Row]]
    is_small: bool

    @classmethod
    def of(cls, keys: DataFrame) -> Self:
        """Materialize the distinct ``keys`` and split them into ranges at the largest gaps."""
        encodings = {
            field.name: _get_key_encoding(field.dataType) for field in keys.schema
        }
        encoded_cols = {
            name: expr(enc.plain.format(quoted(name)))
            for name, enc in encodings.items()
            if enc
        }
        keys_df, metrics = materialize_with_metrics(
            keys.distinct(),
            estimate_broadcast_bytes(keys).alias("__bytes"),
            *_key_stats_aggregates(encoded_cols),
        )
        ranges = (
            _compute_covering_ranges(keys_df, encoded_cols, metrics)
            if metrics.get("__keys")
            else []
        )
        return cls(keys_df, ranges, metrics.get("__bytes", 0) <= MAX_BROADCAST_BYTES)

    @property
    def is_empty(self) -> bool:
        return not self.ranges

    def select_from(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is in this set."""
        keys = broadcast(self.keys) if self.is_small else self.keys
        return null_safe_join(self.candidates(df), keys, keys.columns, "left_semi")

    def candidates(self, df: DataFrame) -> DataFrame:
        """Return a superset of the matching rows without shuffling ``df``."""
        pruned_df = df.filter(self._condition(df.schema))
        return (
            pruned_df
            if self.is_small
            else _join_bloom_filter(pruned_df, self.keys, "left_semi")
        )

    def _condition(self, schema: StructType) -> str:
        """Build the SQL range predicate over key columns that have the same encoding in ``schema``."""

        def build_column_predicate(cells: list[Row], name: str) -> str:
            encoding = _get_key_encoding(schema[name].dataType)
            cell_stats = [cell[name] for cell in cells]
            if encoding is None or encoding != _get_key_encoding(
                self.keys.schema[name].dataType
            ):
                return "true"
            clauses = [f"{quoted(name)} IS NULL"] * any(
                stats.has_null for stats in cell_stats
            )
            if bounds := [
                bound
                for stats in cell_stats
                for bound in stats[:2]
                if bound is not None
            ]:
                low = encoding.spell(min(bounds))
                high = encoding.spell(max(bounds))
                clauses.append(f"{quoted(name)} >= {low} AND {quoted(name)} <= {high}")
            return f"({' OR '.join(clauses)})"

        prunable_cols = [
            field.name
            for field in self.keys.schema
            if _get_key_encoding(field.dataType)
        ]
        predicates = [
            ["true", *(build_column_predicate(cells, name) for name in prunable_cols)]
            for cells in self.ranges
        ]
        return " OR ".join(map(" AND ".join, predicates)) or "false"


@dataclass(frozen=True)
class HistoryTails:
    """The history ``keys`` changed by a batch, with each key's minimum sequence value in ``starts``.

    ``earliest`` is the overall minimum as a SQL literal, or None if its type does not support
    Parquet data skipping.
    """

    keys: KeySet
    starts: DataFrame
    earliest: str | None

    @classmethod
    def of(cls, changes: DataFrame, rules: ChangeRules) -> Self:
        """Materialize the minimum sequence value per key, ignoring changes with a null sequence."""
        by_key = changes.groupBy(*map(named, rules.keys))
        starts = by_key.agg(F.min(rules.sequence_by).alias("__start")).filter(
            isnotnull("__start")
        )
        encoding = _get_key_encoding(starts.schema["__start"].dataType)
        min_start = F.min(
            expr(encoding.plain.format("__start") if encoding else "int(NULL)")
        )
        starts, metrics = materialize_with_metrics(
            starts,
            estimate_broadcast_bytes(starts).alias("bytes"),
            min_start.alias("first"),
        )
        is_small = metrics.get("bytes", 0) <= MAX_BROADCAST_BYTES
        keys = replace(KeySet.of(starts.drop("__start")), is_small=is_small)
        return cls(
            keys,
            starts,
            encoding.spell(metrics["first"]) if "first" in metrics else None,
        )

    def select_from(self, history: DataFrame) -> DataFrame:
        """Return the affected history rows, or all rows for the keys if the sequence type changed."""
        if (
            history.schema["valid_from"].dataType
            != self.starts.schema["__start"].dataType
        ):
            return self.keys.select_from(history)
        if self.earliest:
            history = history.filter(is_affected_from(expr(self.earliest)))
        starts = broadcast(self.starts) if self.keys.is_small else self.starts
        joined_df = null_safe_join(
            self.keys.candidates(history), starts, self.keys.keys.columns
        )
        return joined_df.filter(is_affected_from(F.col("__start"))).drop("__start")


def exclude_keys(df: DataFrame, keys: DataFrame, is_small: bool) -> DataFrame:
    """Anti-join ``df`` with ``keys``. Only rows that are likely to match are ever shuffled."""
    if is_small:
        return null_safe_join(df, broadcast(keys), keys.columns, "left_anti")
    false_positives = null_safe_join(
        _join_bloom_filter(df, keys, "left_semi"), keys, keys.columns, "left_anti"
    )
    return _join_bloom_filter(df, keys, "left_anti").unionByName(false_positives)


def bloom_filter_sql(columns: Sequence[str]) -> tuple[str, str]:
    """Return SQL expressions for a row's Bloom filter word index and bit mask."""
    hash_sql = f"xxhash64({', '.join([*columns, '0'])})"
    bit_masks = [
        f"shiftleft(1L, int(shiftright({hash_sql}, {shift}) & 63))"
        for shift in BLOOM_FILTER_SHIFTS
    ]
    return f"({hash_sql} & {BLOOM_FILTER_WORDS - 1})", f"({' | '.join(bit_masks)})"


def _join_bloom_filter(df: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Semi- or anti-join ``df`` with a Bloom filter of ``keys``, stored as a table of non-zero words."""
    same_type_cols = [
        quoted(field.name)
        for field in keys.schema
        if field.dataType == df.schema[field.name].dataType
    ]
    word_index, bit_mask = map(expr, bloom_filter_sql(same_type_cols))
    bloom_df = keys.groupBy(word_index.alias("__word")).agg(
        bit_or(bit_mask).alias("__bits")
    )
    might_contain = (word_index == F.col("__word")) & (
        bit_mask.bitwiseAND(bitwise_not("__bits")) == 0
    )
    return df.join(broadcast(bloom_df), might_contain, how)


def _key_stats_aggregates(encoded_cols: Mapping[str, Column]) -> list[Column]:
    """Build aggregates for the key count and each key column's min, max and null presence."""

    def build_column_stats(value: Column) -> Column:
        has_null = bool_or(value.isNull()).alias("has_null")
        return struct(F.min(value).alias("low"), F.max(value).alias("high"), has_null)

    return [
        count("*").alias("__keys"),
        *(build_column_stats(col).alias(name) for name, col in encoded_cols.items()),
    ]


def _compute_covering_ranges(
    keys: DataFrame, encoded_cols: Mapping[str, Column], global_stats: Mapping[str, Any]
) -> list[list[Row]]:
    """Compute ranges covering all ``keys``, given ``global_stats`` from :func:`_key_stats_aggregates`.

    A single outlier, or a second scope, would put all other keys in one cell and hide the gaps
    between them. A cell with more than one range's share of the keys therefore becomes a *region*
    that is subdivided at the next level. Each level runs one aggregation across all its regions.
    """
    ranges, regions = [], [(lit(True), global_stats)]
    keys_per_range = max(1, global_stats["__keys"] / MAX_RANGES)
    for level in range(1, ZOOM_LEVELS + 1):
        num_cells, max_ranges = KEY_CELLS // len(regions), max(
            2, MAX_RANGES // len(regions)
        )
        cell_exprs = [
            _key_cell_index(
                [(encoded_cols[name], *stats[name][:2]) for name in encoded_cols],
                num_cells,
            )
            for _, stats in regions
        ]
        assignments = [
            when(
                in_region,
                struct(
                    lit(region_id).alias("__region"),
                    cell_exprs[region_id].alias("__cell"),
                ),
            )
            for region_id, (in_region, _) in enumerate(regions)
        ]
        binned_df = keys.select("*", inline(array(coalesce(*assignments))))
        by_cell = binned_df.filter(isnotnull("__region")).groupBy("__region", "__cell")
        leaf_cells, dense_regions = [[] for _ in regions], []
        for cell in by_cell.agg(*_key_stats_aggregates(encoded_cols)).collect():
            region_id = cell["__region"]
            in_region, stats = regions[region_id]
            if (
                level < ZOOM_LEVELS
                and keys_per_range < cell["__keys"] < stats["__keys"]
            ):
                dense_regions.append(
                    (in_region & cell_exprs[region_id].eqNullSafe(cell["__cell"]), cell)
                )
            else:
                leaf_cells[region_id].append(cell)
        ranges += [
            key_range
            for cells in leaf_cells
            for key_range in _merge_cells_into_ranges(cells, max_ranges)
        ]
        if not (regions := dense_regions):
            break
    return ranges


def _key_cell_index(
    column_bounds: list[tuple[Column, Any, Any]], num_cells: int
) -> Column:
    """Return a key's equal-width histogram cell index along the first non-constant column."""
    for value, low, high in column_bounds:
        if isinstance(low, bytes | bytearray):
            prefix_len = len(commonprefix([bytes(low), bytes(high)]))
            value = conv(
                rpad(F.hex(substring(value, prefix_len + 1, 6)), 12, "0"), 16, 10
            )
            low, high = (
                int.from_bytes(bound[prefix_len : prefix_len + 6].ljust(6, b"\0"))
                for bound in (low, high)
            )
        if low is not None and (width := float(high) - float(low)):
            return floor((value.cast("double") - float(low)) / width * num_cells)
    return lit(None).cast("bigint")


def _merge_cells_into_ranges(cells: list[Row], max_ranges: int) -> list[list[Row]]:
    """Merge cells into at most ``max_ranges`` ranges, split at the largest gaps.

    Cells with a null index form one additional range.
    """
    sorted_cells = sorted(
        (cell for cell in cells if cell["__cell"] is not None),
        key=lambda cell: cell["__cell"],
    )
    gaps = [
        (b["__cell"] - a["__cell"], index)
        for index, (a, b) in enumerate(pairwise(sorted_cells), 1)
    ]
    split_points = sorted(
        index for gap, index in sorted(gaps)[1 - max_ranges :] if gap > 1
    )
    ranges = [
        sorted_cells[start:stop]
        for start, stop in pairwise([0, *split_points, len(sorted_cells)])
    ]
    return [
        key_range
        for key_range in (*ranges, [cell for cell in cells if cell["__cell"] is None])
        if key_range
    ]
