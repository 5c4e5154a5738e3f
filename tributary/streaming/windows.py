"""Event-time window averages, each written once when its window closes.

Open windows are kept in Spark's state store until the watermark closes them. Spark would silently
drop rows that arrive later, so each batch also includes its raw rows, and those behind the
watermark are written to a separate table.

A *delivery* is a batch that contains new files. Deliveries are numbered from 1.
"""

import json
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    isnotnull,
    lit,
    max_by,
    window,
    zeroifnull,
)

from tributary.functions.times import EPOCH, HOUR, MINUTE, micros, time_bucket
from tributary.operators import series
from tributary.operators.ranges import Axis, join_points_to_boxes
from tributary.operators.relational import union_all
from tributary.session import materialize
from tributary.sinks.table import Watermarks, Table
from tributary.storage import SparkFolder
from tributary.streaming.runner import Output, run_stream

STREAM_SETTINGS = {
    # Otherwise Spark detects late rows with the previous batch's watermark, and lateness would
    # depend on whether a no-data batch happened to run between two deliveries.
    "spark.sql.streaming.statefulOperator.allowMultiple": "false",
    # The windows closed by a run's last delivery are emitted by the no-data batch that follows it.
    "spark.sql.streaming.noDataMicroBatches.enabled": "true",
}


@dataclass(frozen=True)
class WindowedStreamTables:
    """The output tables of a windowed stream: ``windows``, ``late`` rows and ``closings``.

    A window closes after the first delivery with a sample at least ``delay`` past the window's end.
    ``closings`` records the range of window end times closed by each such delivery.
    """

    windows: Table
    late: Table
    closings: Table
    length: timedelta = MINUTE
    delay: timedelta = HOUR

    def advance(self, samples: DataFrame) -> None:
        """Process all available raw samples in the stream and write the windows that close.

        State is keyed by sample rather than by window, so a later reading can correct a specific
        sample and a burst from one tag is spread across all tasks. If a run stops right after its
        last delivery, the windows that delivery closed are written, unchanged, with the next one.
        """
        window_config = [micros(self.length), micros(self.delay)]
        if self.closings.marks.get("shape", window_config) != window_config:
            raise ValueError("These windows were begun with another length or delay")
        windowed_samples = (
            series.nullify_bad_readings(samples)
            .withColumn("event_time", _event_time())
            .withWatermark("event_time", f"{micros(self.delay)} microseconds")
            .groupBy(
                window("event_time", f"{window_config[0]} microseconds"),
                *series.SAMPLE_KEY,
            )
            .agg(max_by("reading", "ingested_at").alias("reading"))
        )
        finalized_samples = windowed_samples.drop("window").withColumn(
            "__closes", lit(True)
        )
        run_stream(
            union_all([samples.withColumn("__closes", lit(False)), finalized_samples]),
            [
                Output(self.windows, self._append_closed),
                Output(self.late, self._set_aside),
            ],
            [
                Output(
                    self.closings,
                    lambda _, marks: self._log_closing(marks, window_config),
                )
            ],
            prepare=self._closing_or_late,
            settings=STREAM_SETTINGS,
        )

    def report(self) -> DataFrame:
        """Return each tag's closed windows that have at least one valid sample or late row."""
        key_cols = [series.TAG_COLUMN, "window_start"]
        late_by_window = self.late.read().groupBy(
            series.TAG_COLUMN, series.window_start(self.length)
        )
        late_counts = late_by_window.agg(
            count("*").alias("late_rows"), F.max(self._end()).alias("window_end")
        )
        window_end_axis = Axis(
            "window_end", "ends_after", "ends_until", holds_high=True
        )
        late_with_closings = join_points_to_boxes(
            late_counts, self.closings.read(), [window_end_axis]
        )
        return (
            union_all([self.windows.read(), late_with_closings])
            .groupBy(key_cols)
            .agg(
                F.max("closed_after").alias("closed_after"),
                zeroifnull(F.max("sample_count")).alias("sample_count"),
                F.max("average").alias("average"),
                zeroifnull(F.max("late_rows")).alias("late_rows"),
            )
        )

    def _end(self) -> Column:
        return (time_bucket(_event_time(), self.length) + 1) * micros(self.length)

    def _closing_or_late(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Materialize a batch's finalized and late rows in one pass, which also commits its state."""
        watermark, _ = self._planned(batch_id)
        return materialize(batch.filter(col("__closes") | (self._end() <= watermark)))

    def _append_closed(self, batch: DataFrame, marks: Watermarks) -> None:
        valid_samples = batch.filter(col("__closes") & isnotnull("reading"))
        averages = series.calculate(valid_samples, self.length)
        self.windows.append(
            averages.withColumn("closed_after", lit(self._deliveries)), marks
        )

    def _set_aside(self, batch: DataFrame, marks: Watermarks) -> None:
        self.late.append(
            batch.filter(~col("__closes")).drop("__closes").distinct(), marks
        )

    def _log_closing(self, marks: Watermarks, window_config: list[int]) -> None:
        batch_id = max(marks.values(), default=-1)
        (prev_watermark, prev_offsets), (watermark, offsets) = map(
            self._planned, (batch_id - 1, batch_id)
        )
        closing_df = self.closings.spark.range(1).select(
            lit(self._deliveries).alias("closed_after"),
            lit(prev_watermark).cast("bigint").alias("ends_after"),
            lit(watermark).cast("bigint").alias("ends_until"),
        )
        marks = {
            **marks,
            "shape": window_config,
            "deliveries": self._deliveries + (offsets != prev_offsets),
        }
        if watermark > prev_watermark or not self.closings.exists:
            self.closings.append(closing_df.coalesce(1), marks)
        else:
            self.closings.note(marks)

    @property
    def _deliveries(self) -> int:
        """The delivery count, excluding the current batch because ``closings`` is written last."""
        return self.closings.marks.get("deliveries", 0)

    def _planned(self, batch_id: int) -> tuple[int, list[str]]:
        """Read a batch's watermark (in microseconds) and source offsets from Spark's offset log.

        A replayed batch reads the same entry, so the rows stored as late are exactly those that
        Spark drops.
        """
        if batch_id < 0:
            return 0, []
        log_entry = SparkFolder(self.windows.spark, self.windows.checkpoint).read(
            f"offsets/{batch_id}"
        )
        _, metadata, *offsets = log_entry.splitlines()
        return json.loads(metadata)["batchWatermarkMs"] * 1000, offsets


def _event_time() -> Column:
    """Clamp ``sample_time`` to the epoch, where Spark's watermark starts.

    Pre-epoch samples therefore close with the first window after the epoch.
    """
    return greatest("sample_time", lit(EPOCH))
