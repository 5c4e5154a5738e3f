"""Test watermarked windows and append-only table repair."""

from datetime import timedelta
from math import nan

import pytest

from tests.support import assert_rows, at, land, fail_after_each_write
from tributary.jobs.historian.samples import repair_append_table, stream_closed_windows
from tributary.sinks.table import Warehouse
from tributary.sources.landing import LandingReader
from tributary.streaming.windows import STREAM_SETTINGS

PRE_EPOCH_OFFSET = -40_000_000
NO_DATA_BATCHES_CONF = "spark.sql.streaming.noDataMicroBatches.enabled"


def sample(tag, sample_minute, reading, ingest_minute, good=None):
    timestamps = {"sample_time": at(sample_minute), "ingested_at": at(ingest_minute)}
    return {"tag_webid": tag, "reading": reading, "good": good} | timestamps


INPUT_BATCHES = [
    [
        sample("a", 0, 1.0, 1),
        sample("a", 4, 9.0, 1),
        sample("a", 4, 3.0, 2),
        sample("a", 5, 100.0, 1),
        sample("b", 6, 7.0, 1),
        sample("old", PRE_EPOCH_OFFSET, 5.0, 1),
        sample("clock", 15, nan, 1),
    ],
    [
        *[sample("a", 0, 50.0, 3)] * 2,
        sample("b", 4.99, None, 3),
        sample("a", 5, 10.0, 3),
        sample("b", 6, 7.0, 3, good=False),
        sample("clock", 20, 1.0, 3),
    ],
    [sample("a", 9, 30.0, 4), sample("a", 10, 4.0, 4), sample("clock", 29.9, 1.0, 4)],
]


def test_windows_close_once_and_late_rows_persist_across_restarts(
    spark, tmp_path, monkeypatch
):
    def run_stream(length=timedelta(minutes=5)):
        return stream_closed_windows(
            spark, tmp_path, target, length=length, delay=2 * length
        )

    target = tmp_path / "tables"
    pre_epoch_window = ("old", at(PRE_EPOCH_OFFSET), 1, 1, 5.0, 0)
    land(tmp_path, "tag_samples", INPUT_BATCHES[0])
    assert_rows(run_stream(), [pre_epoch_window, ("a", at(0), 1, 2, 2.0, 0)])

    # The job fails while writing the second batch, and the third lands before the restart.
    land(tmp_path, "tag_samples", INPUT_BATCHES[1])
    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        fail_after_each_write(patch)
        run_stream()
    land(tmp_path, "tag_samples", INPUT_BATCHES[2])
    expected = [
        pre_epoch_window,
        ("a", at(0), 1, 2, 2.0, 1),
        ("b", at(0), 1, 0, None, 1),
        ("a", at(5), 2, 1, 10.0, 1),
        ("a", at(10), 3, 1, 4.0, 0),
    ]
    assert_rows(run_stream(), expected)
    assert_rows(run_stream(), expected)

    warehouse = Warehouse(spark, target)
    assert warehouse["closed_windows"].read().count() == 4
    assert_rows(
        warehouse["late_samples"].read().select("reading"), [(50.0,), (None,), (30.0,)]
    )
    state_df = spark.read.format("statestore").load(
        warehouse["closed_windows"].checkpoint
    )
    assert_rows(state_df.select("key.sample_time"), [(at(15),), (at(20),), (at(29.9),)])
    assert (
        spark.conf.get("spark.sql.streaming.statefulOperator.allowMultiple") == "true"
    )
    with pytest.raises(ValueError, match="another length"):
        run_stream(timedelta(minutes=1))


def test_windows_are_emitted_with_next_batch_after_missed_no_data_batch(
    spark, tmp_path, monkeypatch
):
    session = spark.newSession()
    length = timedelta(minutes=5)
    session.conf.set(NO_DATA_BATCHES_CONF, "false")

    def run_stream(batch):
        landing_dir = land(tmp_path, "tag_samples", batch)
        return stream_closed_windows(
            session, landing_dir, tmp_path / "t", length=length, delay=2 * length
        )

    # Simulate the checkpoint left by a failure between a data batch and its no-data micro-batch.
    with monkeypatch.context() as patch:
        patch.setitem(STREAM_SETTINGS, NO_DATA_BATCHES_CONF, "false")
        assert_rows(run_stream(INPUT_BATCHES[0]), [])
    assert_rows(
        run_stream(INPUT_BATCHES[1]),
        [
            ("old", at(PRE_EPOCH_OFFSET), 1, 1, 5.0, 0),
            ("a", at(0), 1, 2, 2.0, 1),
            ("b", at(0), 1, 0, None, 1),
            ("a", at(5), 2, 1, 10.0, 0),
        ],
    )


def test_repair_appends_only_missing_rows(spark, tmp_path):
    source = [
        *(sample("short", 0, nan, ingest_minute) for ingest_minute in (1, 2, 3, 3)),
        *(sample("mixed", 0, 1.0, ingest_minute) for ingest_minute in (1, 2, 3)),
        sample("missing", 0, None, 1),
        sample("surplus", 0, 1.0, 1),
        sample("even", 0, 1.0, 1),
    ]
    existing = [
        source[1],
        source[4],
        source[4],
        source[8],
        source[8],
        sample("even", 0, 1.0, 9),
    ]
    existing.append(sample("Even", 0, 1.0, 1))
    warehouse = Warehouse(spark, tmp_path / "t")
    landing_dir = land(tmp_path, "tag_samples", source)
    seed_reader = LandingReader(
        spark, land(tmp_path / "earlier", "tag_samples", existing)
    )
    warehouse["tag_samples"].append(seed_reader.table("tag_samples"))
    initial_files = set(warehouse["tag_samples"].read().inputFiles())

    def run_repair():
        report_df = repair_append_table(spark, landing_dir, warehouse.root)
        return report_df.select(
            "tag_webid", "source_count", "landed_count", "reason", "repaired_count"
        )

    surplus_rows = [("surplus", 1, 2, "surplus", 2), ("Even", 0, 1, "surplus", 1)]
    short_rows = [("short", 3, 1, "short", 3), ("mixed", 3, 2, "short", 3)]
    assert_rows(
        run_repair(), [*surplus_rows, *short_rows, ("missing", 1, 0, "missing", 1)]
    )
    assert_rows(run_repair(), surplus_rows)
    repaired_df = warehouse["tag_samples"].read()
    assert repaired_df.count() == len(existing) + 4 and initial_files < set(
        repaired_df.inputFiles()
    )
    ingest_times = repaired_df.filter("tag_webid = 'short'").select("ingested_at")
    assert_rows(ingest_times, [(at(1),), (at(2),), (at(3),)])
