"""Test that CDC feeds and snapshots give the same tables for any order, batching or replay."""

import random
from functools import partial
from itertools import groupby, zip_longest

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from tests.support import assert_rows, at, create_df, rows_of, collect_row_metrics
from tributary.operators.changes import (
    DELETED_COLUMN,
    ChangeRules,
    fold_current,
    scd1,
    scd2,
)
from tributary.operators.snapshots import get_latest_snapshot
from tributary.operators.ordering import range_slice_id
from tributary.sinks.merge import apply_changes, apply_snapshot, apply_snapshots, merge
from tributary.sinks.table import Table

SCHEMA = f"key int, time timestamp, {DELETED_COLUMN} boolean, tie int, value string"
RULES = ChangeRules(("key",), "time", ("tie",))


def random_changes(seed):
    """Generate changes with frequent ties and duplicates, a hot key (0) and a null key."""
    rng = random.Random(seed)
    keys = [0, 0, 0, 0, 1, 2, 3, None]
    times = [None, *(at(20 * step) for step in range(25))]
    changes = [
        (
            rng.choice(keys),
            rng.choice(times),
            rng.random() < 0.15,
            tiebreaker,
            rng.choice(["a", "a", "A", None]),
        )
        for tiebreaker in range(120)
    ]
    changes += rng.sample(changes, 20)
    rng.shuffle(changes)
    return changes


def reference_history(changes):
    for key in {change[0] for change in changes}:
        key_changes = sorted(
            (c for c in changes if c[0] == key and c[1]), key=lambda c: c[1:4]
        )
        states = {
            time: "deleted" if deleted else (value,)
            for _, time, deleted, _, value in key_changes
        }
        runs = [(next(times), state) for state, times in groupby(states, states.get)]
        for (start, state), (end, _) in zip_longest(
            runs, runs[1:], fillvalue=(None, None)
        ):
            if state != "deleted":
                yield key, start, end, state[0]


@pytest.mark.parametrize("seed", range(3))
def test_out_of_order_and_replayed_batches_match_reference(spark, tmp_path, seed):
    changes = random_changes(seed)
    current = Table(spark, tmp_path / "current")
    history = Table(spark, tmp_path / "history")
    for batch in (changes[:30], changes[30:135], changes[:30], changes[135:]):
        apply_changes(current, create_df(spark, SCHEMA, batch), RULES)
        apply_changes(history, create_df(spark, SCHEMA, batch), RULES, history=True)

    versions = list(reference_history(changes))
    assert_rows(
        history.read().select("key", "valid_from", "valid_to", "value"), versions
    )
    open_versions = [(key, value) for key, _, end, value in versions if end is None]
    assert_rows(current.read().select("key", "value"), open_versions)


@pytest.mark.parametrize(
    "sequence",
    ["unix_seconds(time)", "string(time)", "unix_seconds(time) / 7", "struct(time, 1)"],
)
def test_scd2_accepts_any_orderable_sequence_type(spark, sequence):
    changes = create_df(spark, SCHEMA, random_changes(7)).dropna(subset="time")
    rules = ChangeRules(("key",), "nested.place", ("tie",), tracked=("value",))
    versions = scd2(
        changes.withColumn("nested", struct(expr(sequence).alias("place"))), rules
    )
    expected = [
        (key, start, end is None)
        for key, start, end, _ in reference_history(random_changes(7))
    ]
    assert_rows(versions.select("key", "time", col("valid_to").isNull()), expected)


def test_scd2_shuffles_short_histories_once(spark):
    changes = spark.range(20_000).selectExpr(
        "id % 5000 AS key", "id AS at", "id % 3 AS value"
    )
    assert (
        collect_row_metrics(scd2(changes, ChangeRules(("key",), "at")))["shuffled"]
        == 20_000
    )


def test_scd2_deduplicates_sequence_ties_before_shuffle(spark):
    changes = spark.range(20_000).selectExpr(
        "if(id % 2 = 0, 0, id) AS key", "1 AS at", "id"
    )
    versions = scd2(changes, ChangeRules(("key",), "at", ("id",)))
    assert collect_row_metrics(versions)["shuffled"] < 10_500
    assert_rows(versions.filter("key = 0").select("id"), [(19_998,)])


@pytest.mark.parametrize("crowded", [None, 0])
def test_scd2_handles_skewed_keys_with_nulls_and_duplicates(spark, crowded):
    rng = random.Random(0)
    keys = [crowded] * 600 + [None, *range(1, 200)] * 6
    times = [None, *map(at, range(8))]
    changes = [
        (
            key,
            at(rng.randrange(300)) if key == crowded else rng.choice(times),
            rng.random() < 0.15,
            tiebreaker,
            rng.choice(["a", "a", "A", None]),
        )
        for tiebreaker, key in enumerate(keys)
    ]
    for batch in (changes + changes[::7], []):
        versions = scd2(create_df(spark, SCHEMA, batch), RULES)
        expected = reference_history(batch)
        assert_rows(versions.select("key", "valid_from", "valid_to", "value"), expected)


def test_tombstones_require_only_key_and_sequence(spark):
    upserts = create_df(
        spark, "id int, at int, name string", [(1, 1, "a"), (2, 1, "b"), (2, 3, "c")]
    )
    deletes = create_df(spark, "id int, at int", [(1, 1), (2, 2), (3, 1)])
    rules = ChangeRules(("id",), "at")
    assert_rows(scd1(upserts, rules, deletes), [(2, 3, "c")])
    assert_rows(
        scd2(upserts, rules, deletes), [(2, 1, "b", 1, 2), (2, 3, "c", 3, None)]
    )


def test_scd1_is_deterministic_without_tiebreaker_columns(spark):
    rows = [(1, 1, {"k": value}) for value in "abcdef"]
    schema = "id int, at int, bag map<string, string>"
    rules = ChangeRules(("id",), "at")
    forward_df, reversed_df = (
        scd1(create_df(spark, schema, batch).coalesce(1), rules)
        for batch in (rows, rows[::-1])
    )
    assert rows_of(forward_df) == rows_of(reversed_df)


def count_last_patch_rows(table):
    return table.spark.read.parquet(table.locations()[1][-1]).count()


def test_sparse_upsert_writes_only_affected_keys(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tributary.sinks.table.MAX_PATCHES", 2)
    table = Table(spark, tmp_path)

    def upsert(keys, minute):
        changes = create_df(
            spark, SCHEMA, [(key, at(minute), False, 0, str(minute)) for key in keys]
        )
        merge(table, changes, RULES.keys, partial(fold_current, rules=RULES))

    upsert(range(20_000), 0)
    initial_files = set(table.state().inputFiles())
    rows_written = []
    for minute, keys in enumerate([range(0, 20_000, 1000), [0, 1], [1, 2]], 1):
        upsert(keys, minute)
        rows_written.append(count_last_patch_rows(table))

    assert rows_written == [20, 2, 22] and initial_files < set(
        table.state().inputFiles()
    )
    expected_counts = [("0", 19_978), ("1", 19), ("2", 1), ("3", 2)]
    assert_rows(Table(spark, tmp_path).read().groupBy("value").count(), expected_counts)
    table.compact()
    assert table.locations()[1] == [] and len(table.obsolete_folders()) == 4
    assert_rows(table.read().groupBy("value").count(), expected_counts)


def test_single_change_does_not_rewrite_long_history(spark, tmp_path):
    table = Table(spark, tmp_path)
    versions = [(1, at(i), False, 0, str(i)) for i in range(5000)]
    rows_written = []
    apply_changes(table, create_df(spark, SCHEMA, versions), RULES, history=True)
    for change in (versions[70], (1, at(70.5), False, 0, "late")):
        apply_changes(table, create_df(spark, SCHEMA, [change]), RULES, history=True)
        rows_written.append(count_last_patch_rows(table))
    assert rows_written == [0, 2] and table.read().count() == 5001


@pytest.mark.parametrize(
    "sequence",
    ["lpad(id, 20, '0')", "1740000000000 + 5000 * id", "timestamp_micros(id)"],
)
def test_hot_key_is_split_into_balanced_ranges_for_any_sequence_type(spark, sequence):
    df = spark.range(100_000).selectExpr(
        "id", "if(id % 2 = 0, 0, id) AS key", f"{sequence} AS at"
    )
    sliced_df = df.withColumn("slice", range_slice_id(df, ["key"], "at")).filter(
        "key = 0"
    )
    slices = sorted(
        rows_of(sliced_df.groupBy("slice").agg(F.min("id"), F.max("id"), F.count("*")))
    )
    assert 16 <= len(slices) <= 64 and max(count for *_, count in slices) < 5000
    assert all(earlier[2] < later[1] for earlier, later in zip(slices, slices[1:]))


def test_patch_supports_new_columns_and_type_changes(spark, tmp_path):
    table = Table(spark, tmp_path)
    table.replace(
        create_df(spark, "key string, value string", [("1", "a"), ("2", "b")])
    )
    table.patch(create_df(spark, "key string, note string", [("2", "new")]), ["key"])
    assert_rows(
        table.read().select("key", "value", "note"),
        [("1", "a", None), ("2", None, "new")],
    )
    table.patch(create_df(spark, "key bigint, value string", [(3, "c")]), ["key"])
    assert_rows(table.read().select("key", "value"), [(1, "a"), (2, None), (3, "c")])


def test_apply_changes_supports_key_type_widening(spark, tmp_path):
    table = Table(spark, tmp_path)
    initial_rows = [(key, at(0), False, 0, "a") for key in range(200)]
    apply_changes(table, create_df(spark, SCHEMA, initial_rows), RULES)
    widened_schema = SCHEMA.replace("key int", "key bigint")
    apply_changes(
        table,
        create_df(
            spark, widened_schema, [(key, at(1), False, 0, "b") for key in (5, 6)]
        ),
        RULES,
    )
    assert_rows(table.read().groupBy("value").count(), [("a", 198), ("b", 2)])


def test_apply_changes_adds_new_column_to_existing_table(spark, tmp_path):
    table = Table(spark, tmp_path)
    apply_changes(table, create_df(spark, SCHEMA, [(1, at(0), False, 0, "a")]), RULES)
    apply_changes(
        table,
        create_df(spark, SCHEMA + ", extra int", [(2, at(0), False, 0, "b", 7)]),
        RULES,
    )
    assert_rows(table.read().select("key", "extra"), [(1, None), (2, 7)])


def test_apply_snapshot_reports_changes_only_once(spark, tmp_path):
    table = Table(spark, tmp_path)
    schema = "id int, name string"
    apply_snapshot(
        table, create_df(spark, schema, [(1, "a"), (2, "b"), (None, None)]), ["id"]
    )
    snapshot = [(1, "A"), (3, None), (None, None)]
    assert_rows(
        apply_snapshot(table, create_df(spark, schema, snapshot), ["id"]),
        [
            (1, "updated", "A"),
            (2, "deleted", "b"),
            (3, "inserted", None),
            (None, "unchanged", None),
        ],
    )
    replay_df = apply_snapshot(table, create_df(spark, schema, snapshot), ["id"])
    assert_rows(replay_df.select("change_kind"), [("unchanged",)] * 3)
    assert_rows(table.read(), snapshot)


def test_apply_snapshots_builds_history_incrementally(spark, tmp_path):
    schema = "id int, listing int, name string"
    rows = [
        (1, 2, "a"),
        (1, 5, "a"),
        (1, 5, "a"),
        (1, 9, "a"),
        (2, 2, None),
        (2, 5, "b"),
        (2, 6, "b"),
    ]
    table = Table(spark, tmp_path)
    for latest_id in (2, 6, 6, 9):
        apply_snapshots(
            table,
            create_df(spark, schema, rows).filter(f"listing <= {latest_id}"),
            ["id"],
            "listing",
        )
    assert_rows(
        table.read(),
        [(1, 2, 6, "a"), (1, 9, None, "a"), (2, 2, 5, None), (2, 5, 9, "b")],
    )


def test_get_latest_snapshot_skips_snapshots_without_valid_rows(spark):
    raw_df = create_df(
        spark, "run int, ok boolean", [(1, True), (2, True), (2, False), (3, False)]
    )
    assert_rows(
        get_latest_snapshot(raw_df, "run", lambda df: df.filter("ok")), [(2, True)]
    )
    assert_rows(get_latest_snapshot(raw_df, "run", lambda df: df.filter("run > 3")), [])
