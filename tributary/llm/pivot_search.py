"""Exact top-k inner product search over a pivot-distance index (based on Jagadish et al., 2005).

Each vector is keyed by its nearest pivot and its distance to that pivot. Sorted by this key, a
pivot's vectors form annuli. The triangle inequality gives a lower bound on the distance from a
query to any vector in an annulus, and therefore an upper bound on its score. A query first searches
its nearest pivot. The k-th best score found there becomes its pruning threshold (the ``floor``
column), and it then searches only the pivots and annuli whose upper bound meets that threshold.

The sorted index is split into partitions of roughly equal size (the ``volume`` column), each
processed by one task. A query is sent once to each partition it needs to search, regardless of how
many pivots that partition contains.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc,
    expr,
    forall,
    greatest,
    isnotnull,
    lit,
    row_number,
    size,
    spark_partition_id,
)
from pyspark.sql.types import IntegralType

from tributary.functions.columns import finite_or_null
from tributary.llm.annuli import score_upper_bounds, search_annuli
from tributary.llm.batches import to_list_array
from tributary.llm.sampling import sample_by_hash
from tributary.operators.relational import union_all
from tributary.session import materialize

SAMPLES_PER_PIVOT = 16
MAX_SAMPLE_VALUES = 1 << 22
KMEANS_ITERATIONS = 4
BLOCK_ROWS = 1024
VALUES_PER_SHARD = 1 << 23


@dataclass(frozen=True)
class PivotIndex:
    """A pivot-distance index. Each row of ``shards`` stores consecutive annuli of one pivot.

    For each of the ``pivots``, ``radii`` and ``longest`` hold the maximum distance and maximum
    norm of its vectors, and ``volumes`` holds the first and last partition that contain them.
    """

    shards: DataFrame
    pivots: np.ndarray
    radii: np.ndarray
    longest: np.ndarray
    volumes: np.ndarray
    number: str

    @classmethod
    def build(
        cls, vectors: DataFrame, max_pivots: int = 1024, shard_size: int = 4096
    ) -> Self:
        """Index ``vec_id`` and ``vector`` rows. Integer vectors get exact integer scores.

        Pivots are fitted by k-means on ``SAMPLES_PER_PIVOT`` vectors each, up to
        ``MAX_SAMPLE_VALUES`` values in total. They affect search speed but not results. Rows with a
        null id, a null vector, or a null or non-finite component are dropped. Shorter vectors are
        zero-padded, other columns are ignored, and empty input yields an empty index.
        """
        is_integral = isinstance(
            vectors.schema["vector"].dataType.elementType, IntegralType
        )
        element_type = "long" if is_integral else "double"
        valid_df = _filter_valid_vectors(vectors, element_type)
        num_vectors, dim = valid_df.agg(
            count("*"), greatest(F.max(size("vector")), lit(1))
        ).first()
        pivot_budget = MAX_SAMPLE_VALUES // (SAMPLES_PER_PIVOT * dim)
        num_pivots = max(1, min(max_pivots, pivot_budget, round(num_vectors**0.5 / 2)))
        sample_df = sample_by_hash(
            valid_df, "vec_id", num_pivots * SAMPLES_PER_PIVOT, num_vectors
        )
        sample = _to_matrix(sample_df.toArrow()["vector"].combine_chunks(), dim)
        pivots = _fit_pivots(sample.astype(float), num_pivots)
        parallelism = vectors.sparkSession.sparkContext.defaultParallelism
        num_partitions = max(parallelism, -(-num_vectors * dim // VALUES_PER_SHARD))
        shards = materialize(
            _range_partition_vectors(
                valid_df, pivots, shard_size, num_partitions, element_type
            )
        )
        radii = np.full(len(pivots), np.nan)
        max_norms = np.full(len(pivots), np.nan)
        partition_ranges = np.full((len(pivots), 2), -1)
        agg_exprs = F.max("radius"), F.max("longest"), F.min("volume"), F.max("volume")
        for pivot_id, radius, max_norm, *partition_range in (
            shards.groupBy("pivot").agg(*agg_exprs).collect()
        ):
            radii[pivot_id], max_norms[pivot_id], partition_ranges[pivot_id] = (
                radius,
                max_norm,
                partition_range,
            )
        return cls(shards, pivots, radii, max_norms, partition_ranges, element_type)

    def search(
        self, queries: DataFrame, k: int = 10, annulus_size: int = 256
    ) -> DataFrame:
        """Return up to ``k`` matches with the highest inner product for each query.

        ``queries`` has the same columns as the indexed table and is filtered the same way. Returns
        ``query_id``, a one-based ``rank``, ``vec_id`` and ``score``. A query never matches its own
        id, and ties are broken by the smaller ``vec_id``. Every indexed row is a candidate,
        including duplicates; queries are deduplicated by id, keeping the minimum vector. An integer
        score that overflows 64 bits raises ``OverflowError`` rather than being ranked incorrectly.
        """
        if k < 1:
            raise ValueError("k must be at least 1")
        by_id = _filter_valid_vectors(queries, self.number).groupBy(
            col("vec_id").alias("query_id")
        )
        keyed_queries = materialize(
            _assign_pivots(by_id.agg(F.min("vector").alias("vector")), self.pivots)
        )
        no_threshold = lit(float("-inf"))
        initial_matches = self._visit(
            keyed_queries.withColumn("floor", no_threshold), True, k, annulus_size
        )
        initial_matches = materialize(_rank_top_k(initial_matches, k))
        thresholds = initial_matches.filter(col("rank") == k).select(
            "query_id", "score"
        )
        with_threshold = keyed_queries.join(thresholds, "query_id", "left")
        with_threshold = with_threshold.withColumn(
            "floor", coalesce("score", no_threshold)
        )
        other_matches = self._visit(with_threshold, False, k, annulus_size)
        return _rank_top_k(initial_matches.drop("rank").unionByName(other_matches), k)

    def _visit(
        self, queries: DataFrame, probe_nearest: bool, k: int, annulus_size: int
    ) -> DataFrame:
        """Search each query's nearest pivot if ``probe_nearest``, else its other unpruned pivots."""
        sc = queries.sparkSession.sparkContext
        index_broadcast = sc.broadcast(
            (self.pivots, self.radii, self.longest, self.volumes)
        )

        def should_probe(
            pivot_id: int, query_block: dict[str, np.ndarray]
        ) -> np.ndarray:
            pivots, radii, max_norms, _ = index_broadcast.value
            bounds = score_upper_bounds(
                query_block["queries"],
                pivots[pivot_id],
                0.0,
                radii[pivot_id],
                max_norms[pivot_id],
            )
            return ((query_block["homes"] == pivot_id) == probe_nearest) & (
                bounds[:, 0] >= query_block["floors"]
            )

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            pivots, _, _, partition_ranges = index_broadcast.value
            for block in _split_batches(batches):
                query_block = {
                    "query_ids": block["query_id"].to_numpy(),
                    "queries": _to_matrix(block["vector"], pivots.shape[1]),
                    "floors": block["floor"].to_numpy(),
                    "homes": block["pivot"].to_numpy(),
                }
                probe_masks = np.array(
                    [
                        should_probe(pivot_id, query_block)
                        for pivot_id in range(len(pivots))
                    ]
                )
                for partition in range(partition_ranges.max() + 1):
                    mask = probe_masks[
                        (partition_ranges[:, 0] <= partition)
                        & (partition <= partition_ranges[:, 1])
                    ].any(axis=0)
                    if mask.any():
                        yield _to_single_row_batch(
                            "volume", partition, **_select_rows(query_block, mask)
                        )

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            pivots = index_broadcast.value[0]
            for _, rows in groupby(_iter_rows(batches), itemgetter("volume")):
                shards = []
                for row in rows:
                    del row["volume"]
                    if "pivot" in row:
                        shards.append(row)
                        continue
                    row["queries"] = row["queries"].reshape(-1, pivots.shape[1])
                    for shard in shards:
                        if (mask := should_probe(shard["pivot"], row)).any():
                            search_input = shard | _select_rows(row, mask)
                            pivot = pivots[shard["pivot"]]
                            yield pa.record_batch(
                                search_annuli(search_input, pivot, k, annulus_size)
                            )

        # A shard is searched once per query block routed to it, so repartition into full blocks.
        query_blocks = queries.repartition(1 + queries.count() // BLOCK_ROWS)
        query_schema = (
            f"query_ids array<long>, queries array<{self.number}>, floors array<double>"
        )
        routed_blocks = query_blocks.mapInArrow(
            route_queries, f"volume long, {query_schema}, homes array<long>"
        )
        # Sort shards first so each task can buffer them and then stream its query blocks.
        combined = union_all([self.shards.drop("radius", "longest"), routed_blocks])
        partitioned = combined.repartitionById(
            max(1, int(self.volumes.max()) + 1), expr("int(volume)")
        )
        sorted_df = partitioned.sortWithinPartitions("volume", asc_nulls_last("pivot"))
        return sorted_df.mapInArrow(
            search_partition, f"query_id long, vec_id long, score {self.number}"
        )


def _select_rows(
    columns: dict[str, np.ndarray], mask: np.ndarray
) -> dict[str, np.ndarray]:
    return {name: values[mask] for name, values in columns.items()}


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Yield each row as a dict of its non-null values, converting lists to NumPy arrays."""
    for batch in batches:
        for i in range(len(batch)):
            scalars = {name: batch[name][i] for name in batch.schema.names}
            yield {
                name: (
                    scalar.values.to_numpy()
                    if isinstance(scalar, pa.ListScalar)
                    else scalar.as_py()
                )
                for name, scalar in scalars.items()
                if scalar.is_valid
            }


def _filter_valid_vectors(vectors: DataFrame, number: str) -> DataFrame:
    all_finite = forall(
        "vector", lambda value: isnotnull(finite_or_null(value.cast("double")))
    )
    valid_df = vectors.filter(isnotnull("vec_id") & all_finite)
    return valid_df.select(
        col("vec_id").cast("long"), col("vector").cast(f"array<{number}>")
    )


def _rank_top_k(candidates: DataFrame, k: int) -> DataFrame:
    window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    ranked = candidates.withColumn("rank", row_number().over(window))
    return ranked.filter(col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _range_partition_vectors(
    df: DataFrame, pivots: np.ndarray, shard_size: int, num_partitions: int, number: str
) -> DataFrame:
    """Range-partition and sort vectors into shards. The id in the key spreads out equal vectors."""
    dim = pivots.shape[1]

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pivot_ids, start = batch["pivot"].to_numpy(), 0
            while start < len(batch):
                stop = min(
                    start + shard_size,
                    np.searchsorted(pivot_ids, pivot_ids[start], "right"),
                )
                shard = batch[start:stop]
                ids = shard["vec_id"].to_numpy()
                distances = shard["distance"].to_numpy()
                vectors = _to_matrix(shard["vector"], dim)
                row = _to_single_row_batch(
                    "pivot",
                    pivot_ids[start],
                    ids=ids,
                    vectors=vectors,
                    distances=distances,
                )
                row = row.append_column("radius", pa.array(distances[-1:]))
                max_norm = np.linalg.norm(vectors, axis=1).max()
                yield row.append_column("longest", pa.array([max_norm]))
                start = stop

    sort_cols = ("pivot", "distance", "vec_id")
    partitioned = materialize(_assign_pivots(df, pivots)).repartitionByRange(
        num_partitions, *sort_cols
    )
    shards = partitioned.sortWithinPartitions(*sort_cols).mapInArrow(
        build_shards,
        f"pivot long, ids array<long>, vectors array<{number}>, distances array<double>, "
        "radius double, longest double",
    )
    return shards.withColumn("volume", spark_partition_id().cast("long"))


def _assign_pivots(df: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Add the nearest ``pivot`` of each ``vector`` and the ``distance`` to it."""
    pivots_broadcast = df.sparkSession.sparkContext.broadcast(pivots)

    def add_pivot_columns(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in _split_batches(batches):
            vectors = _to_matrix(block["vector"], pivots_broadcast.value.shape[1])
            pivot_ids = _nearest_pivot_indices(vectors, pivots_broadcast.value)
            distances = np.linalg.norm(
                vectors - pivots_broadcast.value[pivot_ids], axis=1
            )
            with_pivot = block.append_column("pivot", pa.array(pivot_ids))
            yield with_pivot.append_column("distance", pa.array(distances))

    return df.mapInArrow(
        add_pivot_columns, f"{df.schema.toDDL()}, pivot long, distance double"
    )


def _fit_pivots(sample: np.ndarray, num_pivots: int) -> np.ndarray:
    if not len(sample):
        return np.zeros((1, sample.shape[1]))
    pivots = np.unique(sample[:num_pivots], axis=0)
    for _ in range(KMEANS_ITERATIONS):
        blocks = np.split(sample, range(BLOCK_ROWS, len(sample), BLOCK_ROWS))
        assignments = np.concatenate(
            [_nearest_pivot_indices(block, pivots) for block in blocks]
        )
        pivots = np.array(
            [
                sample[assignments == pivot_id].mean(axis=0)
                for pivot_id in np.unique(assignments)
            ]
        )
    return pivots


def _nearest_pivot_indices(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.argmin((pivots**2).sum(axis=1) - 2 * (vectors @ pivots.T), axis=1)


def _to_matrix(lists: pa.ListArray, dim: int) -> np.ndarray:
    """Convert lists to a matrix with ``dim`` columns, zero-padding or truncating each row.

    Truncation does not affect scores because indexed vectors are zero beyond ``dim``.
    """
    values = lists.flatten().to_numpy()
    lengths = lists.value_lengths().to_numpy()
    matrix = np.zeros((len(lists), max(dim, lengths.max(initial=0))), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix[:, :dim]


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (
            batch[start : start + BLOCK_ROWS]
            for start in range(0, len(batch), BLOCK_ROWS)
        )


def _to_single_row_batch(key: str, number: int, **arrays: np.ndarray) -> pa.RecordBatch:
    """Build a one-row batch with a pivot or partition id and a flattened list column per array."""
    list_columns = {
        name: to_list_array(values.ravel(), [0, values.size])
        for name, values in arrays.items()
    }
    return pa.record_batch({key: [number], **list_columns})
