"""A salted equi-join for skewed join keys.

Adaptive query execution (AQE) splits join partitions that are large in bytes. It does not detect
keys with few input rows but a large join output, and it does not split at all if the next step
requires the join's partitioning.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    least,
    lit,
    pmod,
    sequence,
    sqrt,
)

from tributary.functions.columns import named
from tributary.operators.relational import content_key, null_safe_join, union_all
from tributary.session import materialize


def salted_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run an inner :func:`null_safe_join`, salting hot keys to spread them across tasks.

    A key is hot if its input and output rows exceed one shuffle partition's share of the total.
    Each hot key gets a salt grid: a left row is replicated across one grid row and a right row
    across one grid column, so every pair matches in exactly one cell. Both inputs are scanned
    twice, so pass materialized DataFrames.
    """
    salt_grids = broadcast(_compute_salt_grids(left, right, keys))

    def add_salt(df: DataFrame, hash_col: str, replica_col: str) -> DataFrame:
        num_buckets, num_replicas = (
            coalesce(name, lit(1)) for name in (hash_col, replica_col)
        )
        return null_safe_join(df, salt_grids, keys, "left").select(
            *map(named, df.columns),
            pmod(F.hash(content_key(df, df.columns)), num_buckets).alias(hash_col),
            explode(sequence(lit(0), num_replicas - 1)).alias(replica_col),
        )

    salt_cols = ["__grid_rows", "__grid_columns"]
    return null_safe_join(
        add_salt(left, *salt_cols),
        add_salt(right, *reversed(salt_cols)),
        [*keys, *salt_cols],
    ).drop(*salt_cols)


def _compute_salt_grids(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute each hot key's salt grid size. There are fewer hot keys than shuffle partitions."""
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_columns = [named(key) for key in keys]
    left_count = col("__lefts")
    right_count = col("__rights")
    cost = col("__work")
    key_dfs = [
        left.select(*key_columns, lit(1.0).alias("__lefts")),
        right.select(*key_columns),
    ]
    observation = Observation()
    top_keys = materialize(
        union_all(key_dfs)
        .groupBy(*key_columns)
        .agg(
            count(left_count).alias("__lefts"),
            count_if(left_count.isNull()).alias("__rights"),
        )
        .withColumn("__work", (left_count + 1.0) * (right_count + 1.0))
        .observe(observation, F.sum(cost).alias("work"))
        .orderBy(cost.desc())
        .limit(num_partitions)
    )
    num_cells = least(
        cost * num_partitions / (observation.get.get("work") or 1.0),
        lit(num_partitions),
    )
    num_grid_rows = least(
        sqrt(num_cells * (left_count + 1) / (right_count + 1)), num_cells
    )
    return top_keys.filter(num_cells > 1).select(
        *key_columns,
        ceil(num_grid_rows).cast("int").alias("__grid_rows"),
        ceil(num_cells / ceil(num_grid_rows)).cast("int").alias("__grid_columns"),
    )
