"""Spark session setup, materialization to shared storage, and concurrent Spark actions."""

import tempfile
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count_if

from tributary.storage import ScratchFolder, generate_unique_path

MAX_CONCURRENT_ACTIONS = 8

# Renames are atomic on local disk. Spark's default manager spawns several processes per rename.
_LOCAL_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    )
}


class _MaterializationRegistry:
    """Tracks this process's materialized DataFrames. Pickles as an empty registry for workers."""

    def __init__(self) -> None:
        self.folder_of: WeakKeyDictionary[DataFrame, ScratchFolder] = (
            WeakKeyDictionary()
        )
        self.in_block: ContextVar[list[DataFrame]] = ContextVar("in_block")

    def __reduce__(self) -> tuple:
        return type(self), ()


_materialization_registry = _MaterializationRegistry()


def build_session(
    master: str | None = None, conf: dict[str, str] | None = None
) -> SparkSession:
    """Build a UTC session with the web UI disabled. ``conf`` extends or overrides the defaults."""
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        # Parquet has no statistics for Spark's legacy INT96 timestamps, preventing data skipping.
        "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
        # Recording the call site of every column expression dominates planning on wide schemas.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # One session ingests many tables, each with its own generated code.
        "spark.sql.codegen.cache.maxEntries": "4000",
        **(conf or {}),
    }
    builder = SparkSession.builder.appName("tributary")
    if master and _is_local(master):
        builder = builder.config(map=_LOCAL_SETTINGS)
    builder = builder.config(map=settings)
    return (builder.master(master) if master else builder).getOrCreate()


def _is_local(master: str) -> bool:
    return master.partition("[")[0] == "local"


def shared_folder(spark: SparkSession) -> str:
    """Return the shared directory that all executors can access and that survives executor loss.

    The directory is configured by ``spark.checkpoint.dir``. Only a local session may leave it
    unset, in which case a temporary directory is created.
    """
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not _is_local(context.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="tributary-"))
    return context.getCheckpointDir()


def new_shared_path(spark: SparkSession) -> str:
    """Return a unique path under the shared directory."""
    return generate_unique_path(shared_folder(spark))


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the shared directory and read them back, so they survive executor loss.

    Parquet is used rather than ``checkpoint()`` so that downstream steps get column pruning and
    accurate size statistics for join planning. The files remain until the result is passed to
    :func:`release` or the enclosing :func:`scratch` block exits.
    """
    spark = rows.sparkSession
    folder = ScratchFolder(spark, shared_folder(spark))
    rows.write.parquet(folder.uri)
    materialized_df = spark.read.schema(rows.schema).parquet(folder.uri)
    _materialization_registry.folder_of[materialized_df] = folder
    _materialization_registry.in_block.get([]).append(materialized_df)
    return materialized_df


def release(*stored: DataFrame) -> None:
    """Delete the files backing results of :func:`materialize`. Other DataFrames are ignored."""
    for df in stored:
        if folder := _materialization_registry.folder_of.pop(df, None):
            folder.remove()


@contextmanager
def scratch() -> Iterator[None]:
    """Release everything materialized in the block on exit. Consume or write results inside it."""
    token = _materialization_registry.in_block.set([])
    try:
        yield
    finally:
        materialized_dfs = _materialization_registry.in_block.get()
        _materialization_registry.in_block.reset(token)
        release(*materialized_dfs)


def materialize_step(step: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``step`` and release its intermediate materializations."""
    outer_context = copy_context()
    with scratch():
        return outer_context.run(materialize, step())


def materialize_with_metrics(
    rows: DataFrame, *metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also return the named aggregate metrics, omitting nulls."""
    observation = Observation()
    df = materialize(rows.observe(observation, *metrics))
    return df, {
        name: value for name, value in observation.get.items() if value is not None
    }


def materialize_counting(
    rows: DataFrame, **conditions: Column
) -> tuple[DataFrame, Counter[str]]:
    """Like :func:`materialize`, but also count rows matching each condition in the same pass."""
    count_exprs = [
        count_if(condition).alias(name) for name, condition in conditions.items()
    ]
    df, counts = materialize_with_metrics(rows, *count_exprs)
    return df, Counter(counts)


def estimate_input_bytes(rows: DataFrame) -> int:
    """Sum Spark's size estimates for the plan's inputs. Very large if statistics are missing."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the block, unless they are already cached."""
    if rows.is_cached:
        yield rows
        return
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def run_concurrently[T](
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently to keep the cluster fully utilized."""
    actions = list(actions)
    if len(actions) < 2:
        return [action() for action in actions]
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        thread_targets = map(inheritable_thread_target(spark), actions)
        futures = [pool.submit(copy_context().run, action) for action in thread_targets]
        return [future.result() for future in futures]
