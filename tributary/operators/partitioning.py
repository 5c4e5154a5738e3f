"""Repartition by input size, for stages that hold all of their rows in memory.

Adaptive query execution only coalesces partitions, and does so based on their compressed size.
Narrow rows grow to about 40 times their stored size when sorted or hashed, so these stages need far
more partitions than a session is usually configured with.
"""

import math

from pyspark.sql import DataFrame

from tributary.session import estimate_input_bytes

BYTES_PER_TASK = 4 << 20
MAX_PARTITIONS = 16_384

_UNKNOWN_BYTES = 2**63 - 1


def partitions_for(df: DataFrame) -> int | None:
    """One partition for every ``spark.tributary.bytesPerTask`` of what ``rows`` are computed from.

    ``None`` leaves it to Spark: the size is unknown, or one task for each core is enough.
    """
    spark = df.sparkSession
    if df.isStreaming or (input_bytes := estimate_input_bytes(df)) >= _UNKNOWN_BYTES:
        return None
    bytes_per_task = int(
        spark.conf.get("spark.tributary.bytesPerTask", None) or BYTES_PER_TASK
    )
    required = math.ceil(input_bytes / bytes_per_task)
    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if required <= min(configured, spark.sparkContext.defaultParallelism):
        return None
    return min(required, max(configured, MAX_PARTITIONS))


def range_partition_by_size(df: DataFrame, *order: str) -> DataFrame:
    """Range-partition ``df`` by ``order`` if its input is large; otherwise return it unchanged."""
    num_partitions = partitions_for(df)
    return df.repartitionByRange(num_partitions, *order) if num_partitions else df


def hash_partition_by_size(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition ``df`` by ``keys``, with a partition count based on its input size."""
    num_partitions = partitions_for(df)
    return (
        df.repartition(num_partitions, *keys)
        if num_partitions
        else df.repartition(*keys)
    )
