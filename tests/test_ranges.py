"""Tests for range and interval joins, checked against brute-force cross joins."""

import random
import re
from collections import Counter
from itertools import accumulate, product
from math import inf, nan

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, spark_partition_id

from tests.support import (
    START,
    assert_rows,
    at,
    create_df,
    land,
    get_executed_plan,
    rows_of,
)
from tributary.jobs.historian.frames import search_frames_by_ranges
from tributary.jobs.sport.movement import personal_speed_bands, pitch_zone_summary
from tributary.operators.intervals import IntervalMatch, join_intervals
from tributary.operators.ordering import with_running_aggregate
from tributary.operators.ranges import Axis, join_points_to_boxes
from tributary.operators.skew import salted_join


@pytest.fixture
def nothing_broadcast(spark, monkeypatch):
    monkeypatch.setattr("tributary.operators.ranges.MAX_BROADCAST_BYTES", 0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def random_intervals(rng, count):
    """Yield intervals of widely varying lengths, including empty, reversed and open-ended ones."""
    for interval_id in range(count):
        start = rng.choice([None, *[rng.randrange(60)] * 20, 10**7])
        length = rng.choice([None, -1, 0, 1e-6, 1, 1, 2, 7, 50, 10**8])
        end = None if length is None else at((start or 0) + length)
        key = rng.choice(["a", "a", "b", None])
        yield interval_id, key, None if start is None else at(start), end


@pytest.mark.usefixtures("nothing_broadcast")
@pytest.mark.parametrize("search", IntervalMatch)
def test_interval_join_returns_each_matching_pair_once(spark, search):
    rng, far_future = random.Random(0), at(10**9)
    intervals = list(random_intervals(rng, 200))
    ranges = list(random_intervals(rng, 100))
    expected = []
    for (interval_id, key, start, end), (range_id, range_key, low, high) in product(
        intervals, ranges
    ):
        interval_end = end or far_future
        range_end = high or far_future
        if (
            key
            and key == range_key
            and start
            and low
            and start <= interval_end >= low < range_end > start
        ):
            flags = {
                IntervalMatch.STARTING: start >= low,
                IntervalMatch.ENDING: interval_end < range_end,
            }
            seconds = (
                (min(interval_end, range_end) - max(start, low)).total_seconds()
                if end or high
                else None
            )
            expected += [(interval_id, range_id, *flags.values(), seconds)] * flags.get(
                search, True
            )

    joined_df = join_intervals(
        create_df(
            spark,
            "one int, key string, start_time timestamp, end_time timestamp",
            intervals,
        ),
        create_df(
            spark,
            "other int, key string, range_start timestamp, range_end timestamp",
            ranges,
        ),
        ["key"],
        search,
    )
    assert_rows(
        joined_df.select("one", "other", "starts_in", "ends_in", "overlap_seconds"),
        expected,
    )
    assert len(expected) > 100 and not re.search(
        "NestedLoop|Cartesian", get_executed_plan(joined_df)
    )


@pytest.mark.parametrize("far", [9.0, 1e308])
def test_2d_range_join_matches_points_to_all_containing_boxes(spark, far):
    rng = random.Random(1)
    values = [
        None,
        -inf,
        inf,
        -far,
        far,
        -0.0,
        1e-300,
        *(i / 3 for i in range(-12, 12)),
    ]
    points = [(n, *rng.choices([*values, -99.0, 99.0], k=2)) for n in range(300)]
    boxes = [(n, *rng.choices(values, k=4)) for n in range(200)]

    def is_in_range(value, low, high):
        return (low is None or low <= value) and (high is None or value < high)

    joined_df = join_points_to_boxes(
        create_df(spark, "point int, x double, y double", points),
        create_df(spark, "box int, x0 double, x1 double, y0 double, y1 double", boxes),
        [Axis("x", "x0", "x1"), Axis("y", "y0", "y1")],
    )
    assert_rows(
        joined_df.select("point", "box"),
        [
            (point, box)
            for (point, x, y), (box, *bounds) in product(points, boxes)
            if None not in (x, y)
            and is_in_range(x, *bounds[:2])
            and is_in_range(y, *bounds[2:])
        ],
    )


def test_unbounded_range_among_short_ranges_does_not_cause_cross_join(spark):
    boxes_df = spark.range(200_000).selectExpr(
        "id * 10 AS low", "nullif(id * 10 + 5, 5) AS high"
    )
    points_df = spark.range(200_000).selectExpr("id * 10 + 2 AS value")
    assert (
        join_points_to_boxes(
            points_df, boxes_df, [Axis("value", "low", "high")]
        ).count()
        == 399_999
    )


@pytest.mark.usefixtures("nothing_broadcast", "many_partitions")
def test_salted_join_spreads_hot_key_across_partitions(spark):
    left_df = spark.range(900).selectExpr("if(id < 600, NULL, id) AS key", "id AS a")
    right_df = left_df.withColumnRenamed("a", "b").filter("b >= 300")
    pairs = rows_of(
        salted_join(left_df, right_df, ["key"]).select("a", "b", spark_partition_id())
    )
    expected = [
        *product(range(600), range(300, 600)),
        *((i, i) for i in range(600, 900)),
    ]
    assert sorted(pair[:2] for pair in pairs) == expected
    assert (
        max(Counter(partition_id for *_, partition_id in pairs).values())
        < len(pairs) / 2
    )


def test_running_totals_accumulate_across_slices(spark):
    df = spark.range(50).selectExpr("nullif(id % 2, 0) AS key", "id")
    totals_df = with_running_aggregate(
        df, ["key"], ["id"], floor(col("id") / 7), F.sum, total=col("id")
    )
    evens, odds = range(0, 50, 2), range(1, 50, 2)
    expected = [*zip(evens, accumulate(evens)), *zip(odds, accumulate(odds))]
    assert_rows(totals_df.select("id", "total"), expected)


def test_downtime_matches_frames_in_same_asset_hierarchy(spark, tmp_path):
    parents = {"top": "", "line": "top", "pump": "line", "other": None, "loop": "loop"}
    assets = [
        {"webid": webid, "kind": "element", "parent_webid": parent}
        for webid, parent in parents.items()
    ]
    frames = [
        ("down", "Downtime", "pump", 10, None),
        ("down", "Downtime", "pump", 10, 20),
        ("touches", "Alarm", "top", 0, 10),
        ("follows", "Alarm", "top", 20, 30),
        ("open", "Batch", "line", 15, None),
        ("instant", "Downtime", "line", 12, 12),
        ("lonely", "Downtime", "other", 0, None),
        ("rootless", "Downtime", "loop", 0, None),
    ]
    rows = [
        {
            "frame_webid": name,
            "template_name": template,
            "primary_webid": element,
            "ingested_at": at(n),
        }
        | {"start_time": at(start), "end_time": end and at(end)}
        for n, (name, template, element, start, end) in enumerate(frames)
    ]
    land(tmp_path, "plant_assets", assets)
    assert_rows(
        search_frames_by_ranges(spark, land(tmp_path, "event_frames", rows * 2)),
        [
            ("down", "touches", "top", "Alarm", False, True, 0.0),
            ("down", "open", "top", "Batch", True, False, 300.0),
            ("down", "instant", "top", "Downtime", True, True, 0.0),
            ("lonely", None, "other", None, None, None, None),
        ],
    )


def test_frame_is_counted_in_every_matching_zone_and_speed_band(spark, tmp_path):
    tracks = {
        "slow": [(-1, 1), (2, 9), (None, 10), (5, 6), (-3, nan), (1, 9)],
        "fast": [(40, 9), (41, 40)],
    }
    rows = [
        ("m", "s", 1, "first", person, person, n, START, x, 0, speed)
        for person, track in tracks.items()
        for n, (x, speed) in enumerate(track)
    ]
    landing_dir = land(tmp_path, "track_frames", rows * 2)
    schema = "team_id string, zone string, from_x int, to_x int, from_y int, to_y int"
    zones = [("slow", "right", 0, None, None, None), ("slow", "middle", -2, 3, -1, 1)]
    assert_rows(
        pitch_zone_summary(spark, landing_dir, zones=create_df(spark, schema, zones)),
        [("m", "slow", "right", 3, 2, 10.0), ("m", "slow", "middle", 3, 2, 7.0)],
    )
    assert_rows(
        personal_speed_bands(spark, landing_dir).select(
            "person_id", "band", "frame_count", "entries"
        ),
        [
            ("slow", "low", 1, 1),
            ("slow", "high_intensity", 3, 1),
            ("slow", "sprint", 2, 2),
        ]
        + [("fast", band, 1, 1) for band in ("low", "high_intensity", "sprint")],
    )
