"""Null-safe joins, unions and deduplication for ingestion."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count,
    inline,
    lit,
    map_entries,
    max_by,
    octet_length,
    row_number,
    sort_array,
    struct,
    to_json,
    transform,
    transform_values,
    when,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType

from tributary.functions.columns import all_of, named

MAX_BROADCAST_BYTES = 64 << 20


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated exactly once per row.

    Spark inlines a regular column's expression into every filter that references it, which would
    parse a payload once per predicate. Generator output is never inlined.
    """
    values = struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select("*", inline(array(values)))


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on key columns with the same names, treating null keys as equal."""
    right_aliases = {key: f"__other_{index}" for index, key in enumerate(keys)}
    condition = all_of(named(key).eqNullSafe(named(right_aliases[key])) for key in keys)
    joined_df = left.join(right.withColumnsRenamed(right_aliases), condition, how)
    if how == "full":
        joined_df = joined_df.withColumns(
            {key: coalesce(named(key), right_aliases[key]) for key in keys}
        )
    return joined_df.drop(*right_aliases.values())


def estimate_broadcast_bytes(rows: DataFrame) -> Column:
    """Build an aggregate that estimates the in-memory size of ``rows`` as a broadcast table."""
    return F.sum(octet_length(to_json(struct(*map(named, rows.columns)))) + 64)


def latest(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    combine: Mapping[str, Callable[[str], Column]] | None = None,
) -> DataFrame:
    """Return the row with the highest ``order`` value for each key. Nulls rank lowest.

    Columns in ``combine`` are instead aggregated over all rows for the key. This uses an
    aggregation rather than a window, so each task shuffles only one row per key and hot keys do
    not cause skew.
    """
    combine = combine or {}
    value_cols = [named(name) for name in rows.columns if name not in (*keys, *combine)]
    latest_df = rows.groupBy(*map(named, keys)).agg(
        max_by(struct(*value_cols), struct(*order)).alias("__winner"),
        *(aggregate(name).alias(name) for name, aggregate in combine.items()),
    )
    return latest_df.select("*", "__winner.*").select(*map(named, rows.columns))


def to_comparable(value: Column, data_type: DataType) -> Column:
    """Recursively convert maps and variants to types that Spark can compare, group and hash."""
    match data_type:
        case VariantType():
            return to_json(value)
        case MapType():
            comparable_map = transform_values(
                value, lambda _, item: to_comparable(item, data_type.valueType)
            )
            return sort_array(map_entries(comparable_map))
        case ArrayType() if not _is_comparable(data_type):
            return transform(
                value, lambda item: to_comparable(item, data_type.elementType)
            )
        case StructType() if not _is_comparable(data_type):
            fields = [
                to_comparable(value[field.name], field.dataType) for field in data_type
            ]
            return when(value.isNotNull(), struct(*fields))
    return value


def _is_comparable(data_type: DataType) -> bool:
    match data_type:
        case ArrayType():
            return _is_comparable(data_type.elementType)
        case StructType():
            return all(_is_comparable(field.dataType) for field in data_type)
    return not isinstance(data_type, MapType | VariantType)


def content_key(rows: DataFrame, column_names: Iterable[str]) -> Column:
    """Combine columns into a struct that compares equal only when all of the columns do."""
    return struct(
        *(
            to_comparable(named(name), rows.schema[name].dataType)
            for name in column_names
        )
    )


def dedupe_rows(rows: DataFrame) -> DataFrame:
    """Drop duplicate rows, comparing all columns, including maps and variants."""
    if _is_comparable(rows.schema):
        return rows.distinct()
    keyed_df = rows.withColumn("__content", content_key(rows, rows.columns))
    return keyed_df.dropDuplicates(["__content"]).drop("__content")


def sort_based_distinct(rows: DataFrame, leading_cols: Sequence[str]) -> DataFrame:
    """Deduplicate rows using a sort that starts with ``leading_cols``.

    Input already partitioned by those columns is not reshuffled, and a downstream step that groups
    or writes by them needs no additional sort.
    """
    order = [
        *leading_cols,
        *(name for name in rows.columns if name not in leading_cols),
    ]
    window = Window.partitionBy(*map(named, order)).orderBy(lit(0))
    return (
        rows.withColumn("__copy", row_number().over(window))
        .filter("__copy = 1")
        .drop("__copy")
    )


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def union_sources(tables: Mapping[str, DataFrame], source_col: str) -> DataFrame:
    """Union tables, adding each table's name as the leading column ``source_col``."""
    return union_all(
        df.select(lit(name).alias(source_col), "*") for name, df in tables.items()
    )


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``table_name`` and ``row_count`` for each table, including empty ones."""
    counts = {
        name: df.agg(count("*").alias("row_count")) for name, df in tables.items()
    }
    return union_sources(counts, "table_name")
