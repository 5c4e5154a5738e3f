from datetime import date

import pytest
from pyspark.sql.functions import assert_true, col, raise_error

from tests.support import assert_rows, at, create_df
from tributary.functions.times import HOUR, Grid
from tributary.sinks.backfill import backfill, restate_days
from tributary.sinks.blobs import write_blobs
from tributary.sinks.table import Table, Warehouse


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = Table(spark, tmp_path)
    table.replace(spark.range(2), {"cursor": 1})
    with pytest.raises(Exception, match="lost"):
        table.replace(
            spark.range(2).filter(raise_error("lost").isNull()), {"cursor": 2}
        )
    reopened_table = Table(spark, tmp_path)
    assert reopened_table.marks == {"cursor": 1}
    assert_rows(reopened_table.read(), [(0,), (1,)])


def test_overwrite_keeps_previous_snapshot_readable_and_marks_it_obsolete(
    spark, tmp_path
):
    table = Table(spark, tmp_path)
    table.replace(spark.range(1).coalesce(1))
    previous_df = table.read()
    table.replace(previous_df.select((col("id") + 5).alias("id")))
    assert_rows(previous_df, [(0,)])
    assert_rows(table.read(), [(5,)])
    [obsolete_dir] = table.obsolete_folders()
    assert obsolete_dir in previous_df.inputFiles()[0]


def test_concurrent_writer_is_rejected(spark, tmp_path):
    first_writer = Table(spark, tmp_path)
    second_writer = Table(spark, tmp_path)
    first_writer.replace(spark.range(1))
    with pytest.raises(FileExistsError):
        second_writer.replace(spark.range(2))


def test_partition_values_support_special_characters_and_nulls(spark, tmp_path):
    table = Table(spark, tmp_path)
    rows = [("a/b=c",), ("*{x}",), ("é 1%",), ("",), (None,)]
    table.replace(create_df(spark, "name string", rows), split_by=col("name"))
    assert_rows(table.read(), rows)
    assert_rows(table.read(["a/b=c", "*{x}", "é 1%", "absent"]), rows[:3])


@pytest.mark.parametrize("name", ["../outside", "_versions", "", "a/b"])
def test_warehouse_rejects_unsafe_table_names(spark, tmp_path, name):
    with pytest.raises(ValueError, match="table name"):
        Warehouse(spark, tmp_path)[name]


def test_saved_tables_are_queryable_with_sql(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    warehouse.save_all({"main.raw.numbers": spark.range(3), "small": spark.range(2)})
    (tmp_path / "notes.txt").write_text("not a table")
    assert warehouse.create_views() == ["main_raw_numbers", "small"]
    assert_rows(
        spark.sql("SELECT * FROM main_raw_numbers ANTI JOIN small USING (id)"), [(2,)]
    )


def test_interrupted_backfill_resumes_without_duplicating_windows(spark, tmp_path):
    times_df = create_df(
        spark,
        "time timestamp",
        [(at(minute),) for minute in (0, 1, 60, 60, 200, 210, 211)] + [(None,)],
    )
    windows = Grid(at(0), at(210), HOUR)
    table = Table(spark, tmp_path / "table")
    source_df = Warehouse(spark, tmp_path).save("source", times_df)
    failing_df = source_df.withColumn(
        "ok", assert_true(col("time") < at(200), "stopped").isNull()
    )
    with pytest.raises(Exception, match="stopped"):
        backfill(table, failing_df, "time", windows, windows_per_write=1)
    assert table.marks["landed_until"] == at(180).isoformat()
    for _ in range(2):
        backfill(table, source_df, "time", windows, windows_per_write=1)
    expected = [
        (at(1), at(0)),
        (at(60), at(0)),
        (at(60), at(0)),
        (at(200), at(180)),
        (at(210), at(180)),
    ]
    assert_rows(table.read().select("time", "window_start"), expected)


def test_restate_days_preserves_earlier_partitions_and_drops_empty_ones(
    spark, tmp_path
):
    table = Table(spark, tmp_path)
    schema = "day date, n int"
    table.replace(
        create_df(spark, schema, [(date(2025, 3, day), 1) for day in (1, 2, 3)]),
        split_by=col("day"),
    )
    first_day_files = table.read(["2025-03-01"]).inputFiles()
    restate_days(
        table,
        lambda first_date: create_df(spark, schema, [(first_date, 2)]),
        "day",
        date(2025, 3, 3),
        1,
    )
    assert_rows(table.read(), [(date(2025, 3, 1), 1), (date(2025, 3, 2), 2)])
    assert table.read(["2025-03-01"]).inputFiles() == first_day_files


def test_write_blobs_prevents_path_traversal(spark, tmp_path):
    paths = ["a/b.bin", "../out", "/out", "a/../../out", "a//b", None]
    blobs_df = create_df(
        spark,
        "file_path string, payload binary",
        [*((path, b"x") for path in paths), ("c", None)],
    )
    manifest_df = write_blobs(blobs_df, str(tmp_path / "root")).select(
        "file_path", "size_bytes"
    )
    assert_rows(manifest_df, [("a/b.bin", 1)] + [(None, None)] * 6)
    assert [path for path in tmp_path.rglob("*") if path.is_file()] == [
        tmp_path / "root/a/b.bin"
    ]
    with pytest.raises(ValueError, match="root"):
        write_blobs(blobs_df, "")
