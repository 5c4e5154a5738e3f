"""Full-scan data quality checks: schema validation and reconciliation between feeds."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_distinct,
    coalesce,
    col,
    concat,
    count_if,
    exists,
    explode,
    isnull,
    lit,
    when,
)

from tributary.functions.columns import named
from tributary.functions.json import ArrayMode, nodes
from tributary.operators.ordering import with_row_number
from tributary.operators.relational import null_safe_join, union_all
from tributary.session import materialize


def count_violations(
    records: DataFrame, groups: DataFrame, checks: Mapping[str, Column]
) -> DataFrame:
    """Compute ``violations`` and ``record_count`` per group and ``check_name`` in a single pass.

    Each check is a predicate that is true for failing records. The groups listed in ``groups``
    are reported even if they have no records.
    """
    keys = groups.columns
    check_results = records.select(
        *keys,
        lit(1).alias("seen"),
        *(predicate.alias(name) for name, predicate in checks.items()),
    )
    counts = (
        union_all([check_results, groups])
        .groupBy(*keys)
        .agg(
            F.count("seen").alias("record_count"),
            *(count_if(c).alias(c) for c in checks),
        )
    )
    return counts.unpivot(
        [*keys, "record_count"], list(checks), "check_name", "violations"
    ).select(*keys, "check_name", "violations", "record_count")


def count_field_paths(
    records: DataFrame, group_col: str, document_col: str, text_col: str
) -> DataFrame:
    """Count records per group and dotted ``field_path``. Arrays do not add a path segment."""
    paths = nodes(col(document_col), col(text_col), ArrayMode.TRANSPARENT)["path"]
    return (
        records.select(
            group_col, explode(array_distinct(array_compact(paths))).alias("field_path")
        )
        .groupBy(group_col, "field_path")
        .agg(F.count("*").alias("record_count"))
    )


def detect_schema_drift(
    observed: DataFrame, declared: DataFrame, group_col: str
) -> DataFrame:
    """Assign each observed or declared path a ``verdict``: matching, undeclared or never_seen.

    ``declared`` has one row per group, with its ``paths`` and the ``open_paths`` under which any
    nested key is allowed.
    """
    path = col("field_path")
    count = col("record_count")
    expected = declared.select(group_col, explode("paths").alias("field_path"))
    is_declared = array_contains("paths", path) | exists(
        "open_paths", lambda parent: path.startswith(concat(parent, lit(".")))
    )
    verdict = (
        when(count == 0, "never_seen")
        .when(is_declared, "matching")
        .otherwise("undeclared")
    )
    return (
        union_all([observed, expected])
        .groupBy(group_col, "field_path")
        .agg(coalesce(F.sum(count), lit(0)).alias("record_count"))
        .join(declared, group_col)
        .select(group_col, "field_path", verdict.alias("verdict"), "record_count")
    )


def reconcile(
    written: DataFrame,
    landed: DataFrame,
    column_map: Mapping[str, str],
    key_cols: Sequence[str],
) -> DataFrame:
    """Return distinct written rows absent from ``landed``, with ``written_count`` and ``reason``.

    ``column_map`` maps written to landed column names; comparisons are null-safe. The reason is
    ``mismatch`` if a landed row has the same non-null ``key_cols``, otherwise ``missing``.
    """
    columns = list(column_map)
    landed_renamed = landed.select(
        *(col(source).alias(name) for name, source in column_map.items())
    )
    counts = (
        union_all(
            [written.select(*columns), landed_renamed.withColumn("arrived", lit(True))]
        )
        .groupBy(*columns)
        .agg(
            count_if(col("arrived").isNull()).alias("written_count"),
            F.count("arrived").alias("landed_count"),
        )
    )
    counts = materialize(counts)
    landed_keys = (
        counts.filter(col("landed_count") > 0).select(*key_cols).dropna().distinct()
    )
    unmatched = null_safe_join(
        counts.filter(col("landed_count") == 0),
        landed_keys.withColumn("reason", lit("mismatch")),
        key_cols,
        "left",
    )
    return unmatched.select(*columns, "written_count", "reason").fillna(
        {"reason": "missing"}
    )


def count_differences(
    source: DataFrame, landed: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return each combination of ``columns`` whose row count differs between the two tables.

    Nulls compare equal, as do NaNs. The output has ``source_count``, ``landed_count`` and a
    ``reason``: ``missing`` if no rows landed, ``short`` if too few did, otherwise ``surplus``.
    """
    compare_cols = [named(name) for name in columns]
    sides = [
        source.select(*compare_cols),
        landed.select(*compare_cols, lit(True).alias("__landed")),
    ]
    expected = col("source_count")
    actual = col("landed_count")
    reason = (
        when(actual == 0, "missing")
        .when(actual < expected, "short")
        .otherwise("surplus")
    )
    counts = (
        union_all(sides)
        .groupBy(*compare_cols)
        .agg(
            count_if(isnull("__landed")).alias("source_count"),
            F.count("__landed").alias("landed_count"),
        )
    )
    return counts.filter(expected != actual).withColumn("reason", reason)


def find_missing_rows(
    source: DataFrame, landed: DataFrame, differences: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return enough full source rows to cover each shortfall found by :func:`count_differences`.

    Rows are chosen from those left unmatched in ``landed`` when comparing all source columns.
    """
    unmatched = source.exceptAll(landed.select(*map(named, source.columns)))
    if not (other_cols := [name for name in source.columns if name not in columns]):
        return unmatched
    shortfall = (col("source_count") - col("landed_count")).alias("__shortfall")
    shortfalls = differences.select(*map(named, columns), shortfall).filter(
        "__shortfall > 0"
    )
    candidates = materialize(null_safe_join(unmatched, shortfalls, columns))
    numbered = with_row_number(candidates, columns, other_cols, "__copy")
    return numbered.filter("__copy <= __shortfall").select(*map(named, source.columns))
