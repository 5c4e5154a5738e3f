"""Tests for the physical plan properties that determine how jobs scale."""

import re

import pytest
from pyspark.sql.functions import col, spark_partition_id, timestamp_seconds

from tests.support import get_executed_plan, rows_of
from tributary.jobs.chat.reports import chat_row_counts, most_recent_messages
from tributary.jobs.crm.cursors import incremental_range
from tributary.jobs.historian.samples import series_interpolate, series_time_weighted
from tributary.jobs.sport.movement import leaderboards, movement_summary, zone_entries
from tributary.jobs.web.reports import dimension_report
from tributary.operators.changes import ChangeRules, scd2
from tributary.operators.ordering import with_next
from tributary.operators.sessions import dedupe_events_by_slot


def get_final_plan(df):
    df.collect()
    return get_executed_plan(df).partition("== Initial Plan ==")[0]


def get_scan_metadata(df, metadata_key):
    scans = df._jdf.queryExecution().sparkPlan().collectLeaves()
    return " ".join(
        scans.apply(i).metadata().apply(metadata_key) for i in range(scans.size())
    )


@pytest.fixture
def zone(tables):
    return str(tables / "sf0.001")


@pytest.mark.parametrize(
    ("job", "unneeded"),
    [
        (dimension_report, "cart"),
        (series_interpolate, "units"),
        (chat_row_counts, "body"),
    ],
)
def test_unused_columns_are_pruned(spark, zone, job, unneeded):
    assert unneeded not in get_scan_metadata(job(spark, zone), "ReadSchema")


@pytest.mark.parametrize(
    "job",
    [
        series_interpolate,
        series_time_weighted,
        movement_summary,
        zone_entries,
        leaderboards,
    ],
)
def test_slicing_scans_table_once(spark, zone, job):
    assert get_final_plan(job(spark, zone)).count("FileScan") == 1


@pytest.mark.parametrize("job", [most_recent_messages, leaderboards])
def test_top_n_limit_is_applied_before_shuffle(spark, zone, job):
    assert re.search(r"WindowGroupLimit .*Partial", get_executed_plan(job(spark, zone)))


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize(
    "operator",
    [
        lambda df: with_next(df, ["key"], "time", ["id"]),
        lambda df: scd2(df, ChangeRules(("key",), "time")),
        lambda df: dedupe_events_by_slot(
            df.selectExpr(
                "id", "'p' AS property_id", "key AS visitor_id", "time AS event_time"
            )
        ),
    ],
    ids=["neighbours", "history", "sessions"],
)
def test_hot_key_is_spread_across_partitions(spark, operator):
    time_col = timestamp_seconds(col("id") * 60).alias("time")
    result_df = operator(
        spark.range(20_000).select("id", (col("id") < 0).alias("key"), time_col)
    )
    sizes = [
        size for _, size in rows_of(result_df.groupBy(spark_partition_id()).count())
    ]
    assert sum(sizes) == 20_000 and max(sizes) < 20_000 / 4
