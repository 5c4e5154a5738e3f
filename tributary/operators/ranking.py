"""Top-N selection, ranking and detection of record-breaking results."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    desc,
    inline,
    lit,
    row_number,
    struct,
    unix_micros,
)

from tributary.functions.times import DAY, time_bucket
from tributary.operators.ordering import with_exclusive_prefix_sum
from tributary.operators.relational import null_safe_join


def top_n_rows(
    df: DataFrame, order: Sequence[Column], n: int, per: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``n`` rows, overall or ``per`` group, numbered from 1 in ``rank_no``.

    In both cases, each task emits only its local top ``n`` rows per group.
    """
    candidates = df if per else df.orderBy(*order).limit(n)
    rank = row_number().over(Window.partitionBy(*per).orderBy(*order))
    return candidates.withColumn("rank_no", rank).filter(col("rank_no") <= n)


def number_rows(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Number all rows from 1 in ``rank_no`` without a single-partition sort."""
    numbered_df = with_exclusive_prefix_sum(df, order, lit(1), "rank_no")
    return numbered_df.withColumn("rank_no", (col("rank_no") + 1).cast("int"))


def rank_leaderboards(
    scores: DataFrame, board_keys: Sequence[str], score_col: str, max_rank: int
) -> DataFrame:
    """Return each leaderboard's entries up to ``max_rank``. Tied scores share a ``rank_no``."""
    rank = F.rank().over(Window.partitionBy(*board_keys).orderBy(desc(score_col)))
    ranked_df = scores.filter(col(score_col).isNotNull()).withColumn("rank_no", rank)
    return ranked_df.filter(col("rank_no") <= max_rank)


def flag_record_breakers(
    results: DataFrame,
    keys: Sequence[str],
    measure_col: str,
    time_col: str,
    scopes: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Add a flag per scope for results that exceed every strictly earlier result in that scope.

    A scope is a subset of ``keys``; an empty scope covers all results. Only a daily record can set
    or prevent an all-time record, so days are evaluated in parallel and only the few daily
    records are compared across days.
    """

    def filter_record_breakers(
        candidates: DataFrame, *partition_cols: Column | str
    ) -> DataFrame:
        window = Window.partitionBy("scope", "members", *partition_cols).orderBy(
            unix_micros(time_col)
        )
        previous_best = F.max(measure_col).over(
            window.rangeBetween(Window.unboundedPreceding, -1)
        )
        is_new_best = coalesce(col(measure_col) > col("best"), lit(True))
        return (
            candidates.withColumn("best", previous_best)
            .filter(is_new_best)
            .drop("best")
        )

    def build_scope_key(scope: str) -> Column:
        key_values = array(*(col(key).cast("string") for key in scopes[scope]))
        return struct(
            lit(scope).alias("scope"), key_values.cast("array<string>").alias("members")
        )

    scoped_df = results.select(
        *keys, measure_col, time_col, inline(array(*map(build_scope_key, scopes)))
    )
    flags_df = (
        filter_record_breakers(
            filter_record_breakers(scoped_df, time_bucket(time_col, DAY))
        )
        .groupBy(*keys)
        .agg(*(bool_or(col("scope") == scope).alias(scope) for scope in scopes))
    )
    return null_safe_join(results, flags_df, keys, "left").fillna(False, list(scopes))
