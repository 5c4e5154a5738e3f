"""Use Spark metrics to verify that merge scans, shuffles and writes scale with batch size."""

import random
import shutil
from datetime import date
from decimal import Decimal
from itertools import groupby, pairwise

import pytest
from pyspark.sql.functions import col, isnull, to_date

from tests.support import assert_rows, at, create_df, land, rows_of, collect_row_metrics
from tributary.jobs.historian.samples import stream_series_calculated
from tributary.jobs.web.reports import stream_web_sessions
from tributary.operators.changes import DELETED_COLUMN, ChangeRules, change_feed
from tributary.operators.pruning import KeySet
from tributary.sinks.catalog import publish
from tributary.sinks.merge import apply_changes, apply_snapshots
from tributary.sinks.table import Table, Warehouse
from tributary.streaming import aggregates

ROW_COUNT = 200_000
KEYS = {
    "number": {"key": "n"},
    "text": {"key": "concat('user-', lpad(n, 9, '0'))"},
    "scoped time": {"scope": "'tenant'", "key": "timestamp_seconds(n)"},
}
# Keys that prune poorly on the leading column alone or on the batch's overall min/max range.
SKEWED_KEYS = {
    "one far key": {"key": f"if(n = 0, {2**62}, n)"},
    "two scopes": {"scope": "if(n % 2 = 0, 'north', 'south')", "key": "n"},
    "a null scope and a far key": {
        "scope": "nullif(n % 3, 0)",
        "key": f"if(n = 1, {-(2**62)}, n)",
    },
    "two long prefixes": {
        "key": "concat(if(n = 0, 'lead', 'contact'), '/eu/', lpad(n, 9, '0'))"
    },
}


def create_changes_df(spark, keys, version, where="true"):
    """Build an unordered change feed with keys derived from the numbers ``n`` matching ``where``."""
    numbers_df = (
        spark.range(ROW_COUNT)
        .selectExpr(f"nullif(id * 7919 % {ROW_COUNT}, 77) AS n")
        .filter(where)
    )
    key_exprs = [f"{expr} AS {name}" for name, expr in keys.items()]
    return change_feed(
        numbers_df.selectExpr(
            *key_exprs, f"{version} AS version", f"{version} AS value"
        )
    )


@pytest.fixture
def merge_work(monkeypatch):
    """Capture scan and shuffle metrics for each merge's lookup of existing rows."""
    metrics, original_state_of = [], Table.state_of

    def state_of_spy(table, keys):
        metrics.append(collect_row_metrics(original_state_of(table, keys)))
        return original_state_of(table, keys)

    monkeypatch.setattr(Table, "state_of", state_of_spy)
    return metrics


@pytest.fixture
def as_if_large(spark, monkeypatch):
    monkeypatch.setattr("tributary.operators.pruning.SMALL_TABLE_BYTES", 0)
    monkeypatch.setattr("tributary.operators.pruning.MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr("tributary.sinks.table.MAX_BROADCAST_PATCH_BYTES", 0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize(
    ("kind", "history", "small_bytes"),
    [
        ("number", True, 0),
        ("text", False, 0),
        ("number", False, 1e9),
        ("scoped time", False, 1e9),
    ],
)
def test_batch_with_narrow_key_ranges_prunes_table_scan(
    spark, tmp_path, monkeypatch, merge_work, kind, history, small_bytes
):
    monkeypatch.setattr("tributary.operators.pruning.SMALL_TABLE_BYTES", small_bytes)
    table, keys = Table(spark, tmp_path), KEYS[kind]
    batch_filters = [
        "true",
        "n BETWEEN 90000 AND 90099",
        f"n IS NULL OR n < 9 OR n >= {ROW_COUNT - 10}",
    ]
    for version, where in enumerate(batch_filters):
        batch_df = create_changes_df(spark, keys, version, where)
        apply_changes(
            table, batch_df, ChangeRules(tuple(keys), "version"), history=history
        )
    assert len(merge_work) == 2 and all(
        0 < metrics["scanned"] < ROW_COUNT / 20 for metrics in merge_work
    )
    unchanged_count = ROW_COUNT if history else ROW_COUNT - 120
    assert_rows(
        table.read().groupBy("value").count(), [(0, unchanged_count), (1, 100), (2, 20)]
    )


@pytest.mark.parametrize("keys", SKEWED_KEYS.values(), ids=SKEWED_KEYS)
def test_pruning_skips_gaps_between_skewed_keys(spark, tmp_path, monkeypatch, keys):
    monkeypatch.setattr("tributary.operators.pruning.SMALL_TABLE_BYTES", 0)
    monkeypatch.setattr("tributary.operators.pruning.ROWS_PER_PAGE", 500)
    table = Table(spark, tmp_path)
    table.patch(create_changes_df(spark, keys, 0), list(keys))
    lookup_df = create_changes_df(
        spark, keys, 1, f"n < 300 OR n >= {ROW_COUNT - 300}"
    ).select(*keys)
    matched_df = table.state_of(KeySet.of(lookup_df)).select(*keys)
    assert collect_row_metrics(matched_df)["scanned"] < ROW_COUNT / 20
    assert_rows(matched_df, rows_of(lookup_df))


def test_range_count_is_bounded_for_keys_clustered_at_every_scale(spark):
    df = spark.range(40_000).selectExpr(
        "id % 20 AS scope", "shiftleft(id, int(id % 47)) AS key"
    )
    lookup_df = df.filter("hash(key) % 2 = 0")
    keys = KeySet.of(lookup_df)
    assert len(keys.ranges) < 200
    assert_rows(keys.select_from(df), rows_of(lookup_df))


@pytest.mark.usefixtures("as_if_large")
def test_sparse_merges_and_reads_do_not_shuffle_unchanged_rows(
    spark, tmp_path, merge_work
):
    table = Table(spark, tmp_path)
    rules = ChangeRules(("key",), "version")
    for version, where in enumerate(
        ["true", "n % 100 = 0", "n % 200 = 0 OR n IS NULL"]
    ):
        apply_changes(
            table, create_changes_df(spark, KEYS["number"], version, where), rules
        )
    assert all(metrics["shuffled"] < ROW_COUNT / 20 for metrics in merge_work)
    for df in (
        table.read(),
        spark.table(publish(table, "spark_catalog", "pruning", "large")),
    ):
        counts_df = df.groupBy("value").count()
        assert collect_row_metrics(counts_df)["shuffled"] < ROW_COUNT / 10
        assert_rows(counts_df, [(0, ROW_COUNT - 2001), (1, 1000), (2, 1001)])

    table.compact()
    apply_changes(table, create_changes_df(spark, KEYS["number"], 3, "n = 5"), rules)
    assert merge_work[-1]["scanned"] < ROW_COUNT / 20


@pytest.mark.usefixtures("as_if_large")
def test_scd2_merge_reads_only_recent_versions_of_long_history(
    spark, tmp_path, monkeypatch, merge_work
):
    table = Table(spark, tmp_path)
    rules = ChangeRules(("key",), "version")

    def apply_batch(*rows):
        batch_df = create_df(spark, "key long, version long, value long", rows)
        apply_changes(table, change_feed(batch_df), rules, history=True)

    history_df = spark.range(ROW_COUNT).selectExpr(
        "id % 2 * id AS key", "id AS version", "id AS value"
    )
    apply_changes(table, change_feed(history_df), rules, history=True)
    apply_batch((0, ROW_COUNT - 5, -1), (0, ROW_COUNT, -2))
    assert merge_work[0]["scanned"] < ROW_COUNT / 20 and merge_work[0]["shuffled"] < 50

    # A very late change to one key must not shuffle the full history of another key.
    monkeypatch.setattr("tributary.operators.pruning.MAX_BROADCAST_BYTES", 1 << 20)
    apply_batch((0, ROW_COUNT + 1, -3), (7, 0, -4))
    assert merge_work[1]["shuffled"] < 50
    versions_df = table.read().filter(
        f"value < 0 OR key = 0 AND value >= {ROW_COUNT - 6}"
    )
    starts = [ROW_COUNT + offset for offset in (-6, -5, -4, -2, 0, 1)]
    expected = [(0, *interval) for interval in pairwise([*starts, None])]
    assert_rows(
        versions_df.select("key", "valid_from", "valid_to"), [*expected, (7, 0, 7)]
    )


@pytest.mark.parametrize("sequence_type", ["int", "double"])
def test_incremental_scd2_merges_match_full_recompute(spark, tmp_path, sequence_type):
    rng = random.Random(0)
    # Random changes include late arrivals, ties, duplicates and null sequences. A null value is a delete.
    rows = [
        (
            rng.randrange(150) or None,
            max(0, n // 100 - rng.randrange(8)) or None,
            n,
            value,
        )
        for n, value in enumerate(rng.choices([None, 1, 2], [1, 3, 1], k=2400))
    ]
    table = Table(spark, tmp_path)
    rules = ChangeRules(("key",), "version", ("n",))
    for offset in (0, 600, 1200, 1800, 1500):
        batch_df = create_df(
            spark, "key int, version int, n int, value int", rows[offset : offset + 600]
        )
        cdc_columns = {
            "version": col("version").cast(sequence_type),
            DELETED_COLUMN: isnull("value"),
        }
        apply_changes(table, batch_df.withColumns(cdc_columns), rules, history=True)

    expected = []
    rows.sort(
        key=lambda row: row[3] is None
    )  # On a tie, deletes take precedence, then the last change.
    for key in {row[0] for row in rows}:
        timeline = {
            version: value
            for row_key, version, _, value in rows
            if row_key == key and version
        }
        starts = [next(group) for _, group in groupby(sorted(timeline), timeline.get)]
        intervals = pairwise([*starts, None])
        expected += [
            (key, start, end, timeline[start])
            for start, end in intervals
            if timeline[start]
        ]
    actual_df = table.read().selectExpr(
        "key", "int(valid_from)", "int(valid_to)", "value"
    )
    assert_rows(actual_df, expected)


def capture_write_metrics(monkeypatch, target, function_name):
    """Patch a write function and return a list that collects row metrics for each DataFrame written."""
    metrics = []
    original_write = getattr(target, function_name)

    def write_spy(table, df, *args):
        metrics.append(collect_row_metrics(df))
        original_write(table, df, *args)

    monkeypatch.setattr(target, function_name, write_spy)
    return metrics


@pytest.mark.usefixtures("as_if_large")
def test_correction_shuffles_only_samples_in_affected_minute(
    spark, tmp_path, monkeypatch
):
    def ingest_batch(ids_df, reading):
        ids_df.selectExpr(
            "string(id % 10) AS tag_webid",
            "timestamp_seconds(id DIV 10) AS sample_time",
            f"double({reading}) AS reading",
            f"timestamp_seconds({reading}) AS ingested_at",
        ).write.parquet(f"{tmp_path}/tag_samples.parquet", "append")
        return stream_series_calculated(spark, str(tmp_path), f"{tmp_path}/tables")

    ingest_batch(spark.range(ROW_COUNT), 0)
    metrics = capture_write_metrics(monkeypatch, Table, "patch")
    corrected_df = ingest_batch(spark.range(603, 604), 60).filter("average > 0")
    assert_rows(
        corrected_df.select("tag_webid", "sample_count", "average"), [("3", 60, 1.0)]
    )
    assert 0 < metrics[0]["shuffled"] < 500


@pytest.mark.usefixtures("as_if_large")
def test_new_events_do_not_shuffle_previously_seen_ids(spark, tmp_path, monkeypatch):
    def ingest_batch(ids_df):
        ids_df.selectExpr(
            "id AS event_id",
            "'p' AS property_id",
            "string(id % 10) AS visitor_id",
            "timestamp_seconds(id DIV 10) AS event_time",
        ).write.parquet(f"{tmp_path}/web_events.parquet", "append")
        return stream_web_sessions(spark, str(tmp_path), f"{tmp_path}/tables")

    ingest_batch(spark.range(ROW_COUNT))
    metrics = capture_write_metrics(monkeypatch, aggregates, "merge")
    sessions_df = ingest_batch(spark.range(ROW_COUNT - 20, ROW_COUNT + 10))
    assert_rows(sessions_df.select("event_count"), [(ROW_COUNT // 10 + 1,)] * 10)
    assert 0 < metrics[0]["shuffled"] < 500


def test_sessionization_shuffles_each_event_and_slot_once(spark, tmp_path, monkeypatch):
    spark.range(6000).selectExpr(
        "id AS event_id",
        "'p' AS property_id",
        "string(id % 2000) AS visitor_id",
        "timestamp_seconds(id DIV 10) AS event_time",
    ).write.parquet(f"{tmp_path}/web_events.parquet")
    metrics = capture_write_metrics(monkeypatch, Table, "patch")
    sessions_df = stream_web_sessions(spark, str(tmp_path), f"{tmp_path}/tables")
    assert_rows(sessions_df.select("event_count"), [(3,)] * 2000)
    assert metrics[0]["shuffled"] == 6000 + 2000


@pytest.mark.parametrize("partitions", [None, 5])
def test_append_distinct_deduplicates_and_partitions_rows(
    spark, tmp_path, monkeypatch, partitions
):
    monkeypatch.setattr("tributary.sinks.table.partitions_for", lambda _: partitions)
    table = Table(spark, tmp_path)
    rows = [(1, at(0)), (1, at(1)), (None, at(2000)), (2, None)]
    for batch in (rows * 3, []):
        batch_df = create_df(spark, "id bigint, time timestamp", batch)
        table.append_distinct(batch_df, None, to_date("time"), ["id"])
    assert_rows(table.read(), rows)
    assert len(table.parts) == 3


def test_only_exact_duplicate_events_are_dropped_within_batch(spark, tmp_path):
    def ingest_batch(*events):
        columns = ("event_id", "visitor_id", "event_time", "event_name", "page_path")
        land(
            tmp_path,
            "web_events",
            [dict(zip(columns, event, strict=True)) for event in events],
        )
        return stream_web_sessions(spark, str(tmp_path), f"{tmp_path}/tables")

    first_event = (1, "v", at(0), None, None)
    invalid_events = [
        (2, None, at(1), "purchase", "/"),
        (3, "v", None, "purchase", "/"),
    ]
    same_id_events = [
        (4, "v", at(60), "scroll", "/b"),
        (4, "v", at(60), "page_view", "/b"),
    ]
    separate_sessions = [
        (None, "v", at(0), at(0), 1, None, False),
        (None, "v", at(60), at(60), 2, "/b", True),
    ]
    assert_rows(
        ingest_batch(first_event, first_event, *invalid_events, *same_id_events),
        separate_sessions,
    )
    late_event = (5, "v", at(30), "scroll", "/a")
    assert_rows(
        ingest_batch(first_event, late_event, late_event),
        [(None, "v", at(0), at(60), 4, None, True)],
    )
    assert ingest_batch(*invalid_events).count() == 1
    seen_table = Warehouse(spark, f"{tmp_path}/tables")["web_sessions_seen"]
    assert_rows(seen_table.read(), [(1, at(0)), (4, at(60)), (5, at(30))])


@pytest.mark.parametrize(
    ("data_type", "values"),
    [
        ("bigint", [-(2**63), -1, 0, 1, 2**63 - 1, 2**63 - 2]),
        ("string", ["", "\x00", "a'b", "a", "😀", "￿", "é" * 300, "é" * 301]),
        (
            "decimal(38, 2)",
            [Decimal(value) for value in ("-1e35", "0", "0.01", "0.02", "1e35")],
        ),
        ("date", [date(1, 1, 1), date(1970, 1, 1), date(9999, 12, 31)]),
        ("timestamp", [at(0), at(1e-7), at(2e-7), at(-(10**8))]),
        ("double", [float("nan"), 0.5, float("inf"), 1.0]),
    ],
)
def test_key_set_selects_exact_matches_for_each_data_type(spark, data_type, values):
    schema = f"`a key` {data_type}"
    lookup_rows = [(value,) for value in (None, *values[::2])]
    df = create_df(spark, schema, [(value,) for value in (None, *values)])
    keys = KeySet.of(create_df(spark, schema, lookup_rows * 2))
    assert_rows(keys.select_from(df), lookup_rows)
    assert_rows(
        KeySet(keys.keys, keys.ranges, is_small=False).select_from(df), lookup_rows
    )


def test_string_key_ranges_are_not_applied_to_numeric_columns(spark):
    keys = KeySet.of(create_df(spark, "id string", [("10",), ("100",), ("9",)]))
    assert_rows(keys.select_from(spark.range(200)), [(9,), (10,), (100,)])


def test_snapshot_writes_only_opened_or_closed_versions(spark, tmp_path):
    table, written_counts = Table(spark, tmp_path), []
    snapshot_filters = ["true", "true", "id != 7"]
    for snapshot_no, where in enumerate(snapshot_filters):
        name_expr = f"if(id = 3 AND {snapshot_no} = 2, 'new', 'old') AS name"
        snapshot_df = (
            spark.range(500)
            .filter(where)
            .selectExpr("id", name_expr, f"{snapshot_no} AS listing")
        )
        apply_snapshots(table, snapshot_df, ["id"], "listing")
        written_counts += [
            spark.read.parquet(patch).count() for patch in table.locations()[1][-1:]
        ]
    assert written_counts == [0, 3]
    changed_df = table.read().filter(col("id").isin(3, 7))
    assert_rows(changed_df, [(3, 0, 2, "old"), (3, 2, None, "new"), (7, 0, 2, "old")])


def test_published_view_survives_compaction_and_vacuum(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)

    def upsert(*rows):
        warehouse["deals"].patch(create_df(spark, "id int, stage string", rows), ["id"])

    def run_maintenance_and_query():
        warehouse.compact()
        for folder in (obsolete_dirs := warehouse["deals"].obsolete_folders()):
            shutil.rmtree(folder)
        return len(obsolete_dirs), rows_of(
            spark.newSession().sql(f"SELECT * FROM {view_name} ORDER BY id")
        )

    upsert((1, "open"), (2, "open"))
    upsert((2, "won"))
    view_name = publish(warehouse["deals"], "spark_catalog", "upkeep", "deals")
    assert run_maintenance_and_query() == (2, [(1, "open"), (2, "won")])
    assert run_maintenance_and_query() == (0, [(1, "open"), (2, "won")])

    # A failed run leaves unpublished changes. Table maintenance must not publish them.
    upsert((1, "lost"))
    assert run_maintenance_and_query() == (1, [(1, "open"), (2, "won")])
    publish(warehouse["deals"], "spark_catalog", "upkeep", "deals")
    assert run_maintenance_and_query() == (1, [(1, "lost"), (2, "won")])


def test_view_missing_from_catalog_retains_directories_until_unpublished(
    spark, tmp_path
):
    table = Table(spark, tmp_path)
    for _ in range(2):
        table.append(spark.range(1))
    view_name = publish(table, "spark_catalog", "elsewhere", "numbers")
    spark.sql("DROP SCHEMA elsewhere CASCADE")
    table.compact()
    assert table.obsolete_folders() == []
    table.withdraw(view_name)
    assert len(table.obsolete_folders()) == 2
