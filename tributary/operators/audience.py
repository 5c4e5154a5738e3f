"""Approximate distinct-user counts that trade accuracy for lower cost."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    date_add,
    explode,
    lit,
    pmod,
    sequence,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

# Sketches hold 2**14 hashes: exact up to that many users, with about 0.8% error above that.
SKETCH_SIZE_BITS = 14


def estimate_rolling_users(
    events: DataFrame,
    keys: Sequence[str],
    day_col: str,
    user_col: str,
    spans: Sequence[int],
) -> DataFrame:
    """Estimate ``users_<n>d``, the distinct users in the ``n`` days ending on each active day.

    Events are scanned once to build daily sketches, which are merged for longer windows. A theta
    sketch keeps the smallest hashes, so its estimate does not depend on row order.
    """
    daily_sketches = (
        events.dropna(subset=[day_col, user_col])
        .groupBy(*keys, day_col)
        .agg(theta_sketch_agg(xxhash64(user_col), SKETCH_SIZE_BITS).alias("sketch"))
    )
    age = col("age")
    estimates = [
        theta_sketch_estimate(
            theta_union_agg(when(age < days, col("sketch")), SKETCH_SIZE_BITS)
        ).alias(f"users_{days}d")
        for days in spans
    ]
    return (
        daily_sketches.withColumn("age", explode(sequence(lit(0), lit(max(spans) - 1))))
        .groupBy(*keys, date_add(day_col, age).alias(day_col))
        .agg(F.min(age).alias("age"), *estimates)
        .filter(age == 0)
        .drop("age")
    )


def sampled_users(
    events: DataFrame, keys: Sequence[str], user_col: str, one_in: int
) -> DataFrame:
    """Estimate ``active_users`` by counting distinct users in a sample and scaling up.

    Users are sampled by a hash of their id, so the sample is consistent across groups and runs.
    """
    in_sample = col(user_col).isNotNull() & (pmod(xxhash64(user_col), one_in) == 0)
    sample_counts = (
        events.filter(in_sample)
        .groupBy(*keys)
        .agg(count_distinct(user_col).alias("sampled_users"))
    )
    return sample_counts.withColumn("active_users", col("sampled_users") * one_in)
