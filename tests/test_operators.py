"""Test operators against brute-force results on small synthetic tables with edge-case rows."""

import random
import statistics

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    lit,
    parse_json,
    struct,
    timestamp_seconds,
)

from tests.support import assert_rows, at, create_df, rows_of
from tributary.functions.text import NameStyle
from tributary.functions.times import HOUR, Grid
from tributary.operators import reshape, series
from tributary.operators.chains import order_pages
from tributary.operators.hierarchy import flatten_hierarchy, roll_up
from tributary.operators.incremental import filter_cursor_range
from tributary.operators.intervals import intervals_in_ranges, summarize_intervals
from tributary.operators.ordering import fixed_width_slice_id, with_next, with_previous
from tributary.operators.ranking import flag_record_breakers, number_rows
from tributary.operators.relational import dedupe_rows, table_row_counts, union_sources
from tributary.operators.summaries import describe_numeric_column

SAMPLE_SCHEMA = "tag_webid string, sample_time timestamp, reading double"
NODE_SCHEMA = "node string, parent string, name string"


def random_samples(rng):
    minutes = {
        rng.choice([rng.randrange(4000), rng.randrange(400) / 4]) for _ in range(150)
    }
    return [("t", at(minute), float(rng.randrange(100))) for minute in sorted(minutes)]


def test_previous_and_next_values_cross_slice_boundaries(spark):
    positions = sorted(random.Random(0).sample(range(-20_000, 60_000), 40))
    df = create_df(
        spark,
        "key string, position int",
        [*((None, pos) for pos in positions), ("alone", 1)],
    )
    actual = with_next(
        with_previous(df, ["key"], "position", ["position"]),
        ["key"],
        "position",
        ["position"],
    )
    expected = zip(
        [None] * 40, positions, [None, *positions], [*positions[1:], None], strict=False
    )
    assert_rows(actual, [*expected, ("alone", 1, None, None)])


@pytest.mark.parametrize(("partitions", "slices"), [(8, 1), (200, 1), (72_000, 360)])
def test_slice_count_scales_with_shuffle_partitions(spark, partitions, slices):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", partitions)
    hour_df = session.range(3600).select(timestamp_seconds("id").alias("time"))
    assert (
        len(set(hour_df.select(fixed_width_slice_id(hour_df, "time")).collect()))
        == slices
    )


@pytest.mark.usefixtures("many_partitions")
def test_rows_are_numbered_across_range_partitions(spark):
    assert_rows(
        number_rows(spark.range(500), [desc("id")]), [(i, 500 - i) for i in range(500)]
    )


@pytest.mark.usefixtures("many_partitions")
def test_medians_are_exact(spark):
    rng = random.Random(0)
    groups = {
        key: [float(rng.randrange(40)) for _ in range(size)]
        for key, size in [("a", 1), ("b", 2), (None, 301), ("d", 100)]
    }
    rows = [(key, value) for key, values in groups.items() for value in (*values, None)]
    stats_df = describe_numeric_column(
        create_df(spark, "key string, x double", [*rows, ("e", None)]), ["key"], "x"
    )
    expected = [
        (
            key,
            len(values) + 1,
            min(values),
            max(values),
            statistics.mean(values),
            statistics.median(values),
        )
        for key, values in groups.items()
    ]
    assert_rows(stats_df, [*expected, ("e", 1, None, None, None, None)])


def test_record_breakers_exceed_all_strictly_earlier_results(spark):
    rng = random.Random(0)
    results = [
        (i, rng.choice("ab"), rng.randrange(i // 4, 20), at(720 * (i // 5)))
        for i in range(60)
    ]
    flagged_df = flag_record_breakers(
        create_df(spark, "id int, team string, speed int, time timestamp", results),
        ["id", "team"],
        "speed",
        "time",
        {"of_team": ["team"], "overall": []},
    )

    def is_record(result, teams):
        return all(
            row[2] < result[2]
            for row in results
            if row[3] < result[3] and row[1] in teams
        )

    assert_rows(
        flagged_df,
        [(*row, is_record(row, row[1]), is_record(row, "ab")) for row in results],
    )


def test_deep_hierarchies_exclude_cycles_and_orphans(spark):
    depth = 70
    chain = [
        (f"n{i}", f"n{i - 1}" if i else None, None if i == 1 else "x")
        for i in range(depth)
    ]
    unreachable = [
        ("a", "b", ""),
        ("b", "a", ""),
        ("c", "a", ""),
        ("d", "d", ""),
        ("e", "gone", ""),
        ("f", "e", ""),
    ]
    nodes = create_df(spark, NODE_SCHEMA, [*chain, ("leaf", "n2", "y"), *unreachable])

    def build_path(level):
        return "/".join(name or "" for _, _, name in chain[: level + 1])

    expected = [
        (node, parent, i, "n0", build_path(i))
        for i, (node, parent, _) in enumerate(chain)
    ]
    assert_rows(
        flatten_hierarchy(nodes), [*expected, ("leaf", "n2", 3, "n0", "x//x/y")]
    )
    sizes = [(f"n{i}", depth - i + (i <= 2)) for i in range(depth)]
    assert_rows(
        roll_up(nodes.withColumn("size", lit(1)), {"size": F.sum}),
        [*sizes, ("leaf", 1)],
    )


def test_page_ordering_is_consistent_for_short_and_long_chains(spark):
    last_token_by_outcome = {"complete": None, "broken": "lost", "looped": "2"}
    pages = []
    expected = [("refused", 0, None, "failed")]
    for outcome, last_token in last_token_by_outcome.items():
        for length in (3, 4, 11):
            request = f"{outcome} {length}"
            tokens = [None, *map(str, range(1, length)), last_token]
            for i in range(length):
                pages.append((request, len(pages), tokens[i], "superseded", True))
                expected.append((request, i + 1, len(pages), outcome))
                pages.append((request, len(pages), tokens[i], tokens[i + 1], True))
                pages.append((request, len(pages), tokens[i], "error", False))
            pages.append((request, len(pages), "stray", "1", True))
    pages += [
        ("refused", len(pages), None, "1", False),
        ("refused", len(pages) + 1, "1", None, True),
    ]
    pages_df = create_df(
        spark,
        "request string, page_id long, page_token string, next_token string, ok boolean",
        pages,
    )
    assert_rows(order_pages(pages_df, ["request"], col("ok")), expected)


@pytest.mark.usefixtures("any_slice_width")
def test_as_of_join_has_unbounded_lookback(spark):
    rng = random.Random(0)
    samples = random_samples(rng)
    query_times = [
        at(-5),
        at(9999),
        samples[0][1],
        samples[-1][1],
        *(at(rng.randrange(4000)) for _ in range(60)),
    ]
    probes = create_df(
        spark,
        "tag_webid string, query_time timestamp",
        [*(("t", ts) for ts in query_times), ("u", at(0))],
    )

    def lookup_as_of(time):
        before = max((sample for sample in samples if sample[1] <= time), default=None)
        after = min((sample for sample in samples if sample[1] > time), default=None)
        if before and after:
            fraction = (time - before[1]) / (after[1] - before[1])
            return *before[1:], before[2] + fraction * (after[2] - before[2])
        return (
            (*before[1:], before[2] if before[1] == time else None)
            if before
            else (None,) * 3
        )

    expected = [
        *(("t", ts, *lookup_as_of(ts)) for ts in query_times),
        ("u", at(0), None, None, None),
    ]
    assert_rows(
        series.join_samples_as_of(create_df(spark, SAMPLE_SCHEMA, samples), probes),
        expected,
    )


@pytest.mark.usefixtures("any_slice_width")
def test_interval_summaries_include_exactly_the_samples_in_range(spark):
    rng = random.Random(1)
    samples = random_samples(rng)
    bounds = [
        at(0),
        at(60),
        at(1440),
        at(2880),
        *(sample[1] for sample in rng.sample(samples, 20)),
    ]
    intervals = [
        (i, "t", rng.choice(bounds), rng.choice([None, *bounds])) for i in range(200)
    ]

    def summarize(start, end):
        readings = [
            row[2]
            for row in samples
            if start <= row[1] and (end is None or row[1] < end)
        ]
        return (
            (len(readings), statistics.mean(readings), min(readings), max(readings))
            if readings
            else (0, None, None, None)
        )

    intervals_df = create_df(
        spark,
        "id int, tag_webid string, start_time timestamp, end_time timestamp",
        intervals,
    )
    summaries = summarize_intervals(
        create_df(spark, SAMPLE_SCHEMA, samples), intervals_df, ["id"]
    )
    assert_rows(summaries, [(row[0], *summarize(*row[2:])) for row in intervals])


def test_samples_are_deduplicated_to_latest_before_quality_filter(spark):
    rows = [
        ("t", at(0), 1.0, True, at(1)),
        ("t", at(0), 2.0, False, at(2)),
        ("t", at(1), float("nan"), True, at(1)),
        ("t", at(2), float("-inf"), True, at(1)),
        ("t", at(3), None, True, at(1)),
        ("t", at(3), 4.0, None, at(2)),
    ]
    raw_df = create_df(
        spark, SAMPLE_SCHEMA + ", good boolean, ingested_at timestamp", rows
    )
    assert_rows(series.get_usable_samples(raw_df), [("t", at(3), 4.0)])


@pytest.mark.usefixtures("any_slice_width")
def test_resampling_uses_samples_outside_grid_bounds(spark):
    samples = create_df(
        spark,
        SAMPLE_SCHEMA,
        [
            ("t", at(-60), 0.0),
            ("t", at(90), 150.0),
            ("t", at(500), 560.0),
            ("u", at(60), 1.0),
        ],
    )
    grid = Grid(at(0), at(150), HOUR)
    assert_rows(
        series.interpolate(samples, grid),
        [
            ("t", at(0), 0.0, 60.0),
            ("t", at(60), 0.0, 120.0),
            ("t", at(120), 150.0, 180.0),
            ("u", at(60), 1.0, 1.0),
        ],
    )
    assert_rows(
        series.summarize_time_weighted(samples, grid).select(
            "bucket_start", "covered_seconds", "average"
        ),
        [(at(0), 3600.0, 0.0), (at(60), 3600.0, 75.0), (at(120), 1800.0, 150.0)],
    )


def test_intervals_match_ranges_by_overlap_start_or_end(spark):
    rows = [
        ("long", at(30), at(120)),
        ("open", at(-5), None),
        ("backwards", at(9), at(8)),
    ]
    intervals = create_df(
        spark, "id string, start_time timestamp, end_time timestamp", rows
    )

    def find_intervals(search_mode):
        return intervals_in_ranges(
            intervals, Grid(at(0), at(180), HOUR), search_mode
        ).select("id", "range_start")

    assert_rows(
        find_intervals("overlapping"),
        [(key, at(start)) for key in ("long", "open") for start in (0, 60, 120)],
    )
    assert_rows(find_intervals("starting"), [("long", at(0))])
    assert_rows(find_intervals("ending"), [("long", at(120))])


def test_cursor_range_options(spark):
    df = create_df(spark, "cursor int", [(None,), (1,), (2,), (3,)])
    assert_rows(filter_cursor_range(df, "cursor", 1, 2), [(2,)])
    assert_rows(
        filter_cursor_range(df, "cursor", 1, 2, include_since=True), [(1,), (2,)]
    )
    assert_rows(
        filter_cursor_range(df, "cursor", 2, keep_missing=True), [(None,), (3,)]
    )


def test_dedupe_rows_supports_maps_and_variants(spark):
    rows = [
        ({"a": 1, "b": 2}, '{"x":1,"y":2}'),
        ({"b": 2, "a": 1}, '{"y":2,"x":1}'),
        ({}, "1"),
        (None, "1"),
    ]
    df = create_df(spark, "bag map<string, int>, open string", rows).withColumn(
        "open", parse_json("open")
    )
    assert dedupe_rows(df.select(array(struct("*")).alias("nested"))).count() == 3


def test_tables_are_unioned_and_counted_by_source(spark):
    tables = {
        "a": create_df(spark, "x int", [(1,)]),
        "b": create_df(spark, "y int", [(2,)]),
        "c": create_df(spark, "x int", []),
    }
    assert_rows(union_sources(tables, "origin"), [("a", 1, None), ("b", None, 2)])
    assert_rows(table_row_counts(tables), [("a", 1), ("b", 1), ("c", 0)])


def test_normalize_names_renames_nested_fields(spark):
    schema = "homeURL string, byQuestion map<string, array<struct<choiceId: int>>>, a_b int, aB int"
    df = create_df(spark, schema, [("u", {"QID1": [{"choiceId": 1}]}, 1, 2)])
    renamed_df = reshape.normalize_names(df)
    assert renamed_df.columns == ["home_url", "by_question", "a_b", "aB"]
    assert rows_of(renamed_df) == [("u", [("QID1", [{"choice_id": 1}])], 1, 2)]
    assert (
        reshape.normalize_names(df, NameStyle.SPLIT_CAPITALS).columns[0] == "home_u_r_l"
    )


def test_nullify_empty_handles_nested_values(spark):
    schema = "text string, items array<struct<name: string>>, bag map<string, string>"
    df = create_df(
        spark, schema, [("", [{"name": ""}, {"name": None}], {}), (" ", [], {"k": ""})]
    )
    assert_rows(
        reshape.nullify_empty(df),
        [(None, [{"name": None}, None], None), (" ", [], [("k", None)])],
    )


def test_explode_links_accepts_map_column(spark):
    df = create_df(
        spark,
        "id int, links map<string, string>",
        [(1, {"Self": "a", "Parent": None}), (2, None)],
    )
    assert_rows(reshape.explode_links(df, "links", ["id"]), [(1, "Self", "a")])
