"""Write a stream to tables with exactly-once semantics across restarts."""

import logging
import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tributary.operators.relational import empty_dataframe
from tributary.session import cached, run_concurrently, scratch
from tributary.sinks.table import Watermarks, Table

log = logging.getLogger(__name__)

_stream_start_lock = threading.Lock()


@dataclass(frozen=True)
class Output:
    """A target table and its batch writer, which must commit exactly once with the given marks."""

    table: Table
    write: Callable[[DataFrame, Watermarks], None]

    def of(self, transform: Callable[[DataFrame], DataFrame]) -> "Output":
        """Return an output that applies ``transform`` to each batch before writing it."""
        return Output(
            self.table, lambda batch, marks: self.write(transform(batch), marks)
        )


def append_output(
    table: Table, transform: Callable[[DataFrame], DataFrame] = lambda df: df
) -> Output:
    return Output(table, table.append).of(transform)


def run_stream(
    stream: DataFrame,
    *stages: Sequence[Output],
    poll: bool = False,
    cache: bool = False,
    prepare: Callable[[DataFrame, int], DataFrame] = lambda batch, _: batch,
    settings: Mapping[str, str] | None = None,
) -> None:
    """Process all currently available data in micro-batches, then return.

    Outputs within a stage are written concurrently, and a stage may read what earlier stages
    wrote. Each table records its last committed batch ID. When Spark replays a batch after a
    restart, tables that already committed it skip it and the others catch up. Data materialized by
    the outputs is released after each batch.

    The checkpoint is stored with the first table. Use ``poll`` for sources that expose one batch
    at a time; they are polled until their offset stops advancing. Use ``cache`` for batches that
    are read by several outputs and are expensive to decode. ``prepare`` takes each batch and its ID
    and returns the DataFrame passed to the outputs; it runs even if they all skip the batch.
    ``settings`` apply to this stream only.
    """
    spark = stream.sparkSession
    outputs = [output for stage in stages for output in stage]

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        mark_key = f"batch of {query_id}"
        with scratch():
            prepared_df = prepare(batch, batch_id)
            with cached(prepared_df) if cache else nullcontext():
                for stage in stages:
                    pending = [
                        output
                        for output in stage
                        if output.table.marks.get(mark_key, -1) < batch_id
                    ]
                    run_concurrently(
                        spark,
                        [
                            partial(output.write, prepared_df, {mark_key: batch_id})
                            for output in pending
                        ],
                    )

    writer = stream.writeStream.foreachBatch(write_batch)
    writer = writer.option("checkpointLocation", outputs[0].table.checkpoint)
    with _temporary_settings(spark, settings) if settings else nullcontext():
        query = (writer if poll else writer.trigger(availableNow=True)).start()
    try:
        if poll:
            query.processAllAvailable()
        else:
            query.awaitTermination()
    finally:
        query.stop()

    for output in outputs:
        if not output.table.exists:
            with scratch():
                output.write(prepare(empty_dataframe(spark, stream.schema), -1), {})
    if log.isEnabledFor(logging.INFO):
        for progress in query.recentProgress:
            log.info(
                "%s: batch %d read %d rows %s",
                outputs[0].table.path,
                progress.batchId,
                progress.numInputRows,
                progress.observedMetrics,
            )


@contextmanager
def _temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override session settings temporarily. A query copies them on start, so it keeps them."""
    with _stream_start_lock:
        original_settings = {key: spark.conf.get(key) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in original_settings.items():
                spark.conf.set(key, value)
