"""Deterministic range sharding that depends only on the data, not on its input partitioning."""

import json
from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, from_json, lit

from tributary.functions.columns import bisect_right
from tributary.llm.sampling import hash_to_unit_interval

MAX_SHARDS = 1 << 16
SAMPLES_PER_SHARD = 16
ROW_BYTES = 256


def compute_shard_boundaries(sizes_df: DataFrame, shard_bytes: int) -> list[int]:
    """Return the starting id of each shard after the first, given each row's ``id`` and ``bytes``.

    Rows are sampled by id hash, weighted by size, and every sixteenth sample starts a shard.
    Unlike Spark's range partitioner, which is reseeded for each job, this produces the same shards
    on every run and retry. Shards hold about ``shard_bytes``, or more if the count would exceed
    ``MAX_SHARDS``, which limits the ids collected to the driver to about a million.
    """
    weight = col("bytes").cast("long") + ROW_BYTES
    total_bytes = sizes_df.agg(F.sum(weight)).first()[0] or 0
    bytes_per_sample = max(shard_bytes, total_bytes / MAX_SHARDS) / SAMPLES_PER_SHARD
    sample_count = floor(weight / bytes_per_sample + hash_to_unit_interval("id"))
    samples = (
        sizes_df.select("id", sample_count.alias("draws"))
        .filter("draws > 0")
        .toArrow()
        .sort_by("id")
    )
    shard_ids = np.cumsum(samples["draws"].to_numpy()) // SAMPLES_PER_SHARD
    return np.unique(
        samples["id"].to_numpy()[np.diff(shard_ids, prepend=0) > 0]
    ).tolist()


def partition_by_shard(df: DataFrame, boundaries: list[int]) -> DataFrame:
    """Add a ``shard`` column based on ``id`` and repartition to one partition per shard."""
    boundary_array = from_json(lit(json.dumps(boundaries)), "array<bigint>")
    sharded_df = df.withColumn(
        "shard", bisect_right(boundary_array, len(boundaries), col("id"))
    )
    return sharded_df.repartitionById(len(boundaries) + 1, "shard")


def group_batches_by_shard(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Group batches that are sorted by ``shard`` into ``(shard id, batches)`` pairs."""

    def split_at_shard_boundaries() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets = np.flatnonzero(
                np.diff(batch["shard"].to_numpy(), prepend=-1, append=-1)
            )
            yield from (batch[start:stop] for start, stop in pairwise(offsets))

    return groupby(
        split_at_shard_boundaries(), key=lambda batch: batch["shard"][0].as_py()
    )
