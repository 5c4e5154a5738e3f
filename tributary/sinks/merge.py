"""Merge change batches and snapshots into stored tables."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, isnull, lit, spark_partition_id

from tributary.functions.columns import named
from tributary.operators.changes import (
    HIDDEN_COLUMN,
    ChangeRules,
    fold_current,
    build_scd2_history,
)
from tributary.operators.pruning import KeySet, HistoryTails
from tributary.operators.relational import content_key, null_safe_join, union_all
from tributary.operators.snapshots import (
    diff_snapshots,
    collect_run_numbers,
    build_snapshot_history,
)
from tributary.session import materialize, scratch
from tributary.sinks.table import Watermarks, Table

ReduceFn = Callable[[DataFrame], DataFrame]


def merge(
    table: Table,
    changes: DataFrame,
    keys: Sequence[str],
    reduce_fn: ReduceFn,
    marks: Watermarks | None = None,
) -> None:
    """Upsert each changed key by applying ``reduce_fn`` to its stored rows and its changes.

    Reads are pruned to the key ranges that contain changed keys. Only the rows for those keys are
    shuffled, and only their new rows are written.
    """
    if not table.exists:
        table.patch(reduce_fn(changes), keys, marks)
        return
    with scratch():
        changes = materialize(changes)
        changed_keys = KeySet.of(changes.select(*map(named, keys)))
        if changed_keys.is_empty:
            table.note(marks or {})
        else:
            table.patch(
                reduce_fn(union_all([table.state_of(changed_keys), changes])),
                keys,
                marks,
            )


def merge_history(
    table: Table,
    changes: DataFrame,
    rules: ChangeRules,
    marks: Watermarks | None = None,
) -> None:
    """Merge changes into an SCD Type 2 table, rebuilding each key from its earliest batch change.

    Only rows that differ from the stored ones are written, so a single change does not shuffle or
    rewrite the key's entire history.
    """
    version_keys = [*rules.keys, "valid_from"]
    if not table.exists:
        table.patch(build_scd2_history(changes, rules), version_keys, marks)
        return
    with scratch():
        changes = materialize(changes)
        tails = HistoryTails.of(changes, rules)
        if tails.keys.is_empty:
            table.note(marks or {})
        else:
            affected_df = materialize(table.state_of(tails))
            rebuilt_df = build_scd2_history(union_all([affected_df, changes]), rules)
            table.patch(
                _filter_changed_rows(rebuilt_df, affected_df), version_keys, marks
            )


def _filter_changed_rows(new_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    content_col = content_key(new_df, new_df.columns).alias("__content")
    stored_content = union_all([new_df.limit(0), stored_df]).select(content_col)
    return (
        new_df.select("*", content_col)
        .join(stored_content, "__content", "left_anti")
        .drop("__content")
    )


def filter_new_rows(
    table: Table, rows: DataFrame, dedup_keys: Sequence[str]
) -> DataFrame:
    """Deduplicate ``rows`` on ``dedup_keys`` and drop those already in the table.

    Returns all rows if ``dedup_keys`` is empty. If the keys include an ingestion offset, files from
    earlier batches are skipped.
    """
    if not dedup_keys:
        return rows
    deduplicated_df = rows.dropDuplicates(list(dedup_keys))
    if not table.exists:
        return deduplicated_df
    stored_keys = KeySet.of(rows.select(*dedup_keys)).select_from(
        table.read().select(*dedup_keys)
    )
    return null_safe_join(deduplicated_df, stored_keys, dedup_keys, "left_anti")


def computed_once(
    table: Table, rows: DataFrame, key: str, compute: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``compute`` to immutable rows, caching results in ``table`` so only new keys are read."""
    if not table.exists:
        table.append(compute(rows))
        return table.read()
    with scratch():
        new_keys = KeySet.of(rows.select(key).join(table.read(), key, "left_anti"))
        if not new_keys.is_empty:
            table.append(compute(new_keys.select_from(rows)))
    return table.read().join(rows.select(key), key, "left_semi")


def apply_changes(
    table: Table,
    changes: DataFrame,
    rules: ChangeRules,
    marks: Watermarks | None = None,
    *,
    history: bool = False,
) -> None:
    """Merge a change feed into a current-state table, or an SCD Type 2 table if ``history`` is set."""
    if history:
        merge_history(table, changes, rules, marks)
    else:
        merge(table, changes, rules.keys, partial(fold_current, rules=rules), marks)


def apply_backlog(
    table: Table,
    changes: DataFrame,
    rules: ChangeRules,
    num_steps: int,
    *,
    history: bool = False,
) -> None:
    """Merge a backlog that is too large for one batch, in about ``num_steps`` key ranges.

    Splitting by time would make every step scan the whole table. Splitting by key scans it once in
    total. Applying changes is idempotent, so an interrupted backlog can simply be rerun.
    """
    tasks_per_step = int(changes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    range_columns = [*map(named, rules.keys), col(rules.sequence_by)]
    partitioned_df = changes.repartitionByRange(
        num_steps * tasks_per_step, *range_columns
    )
    with scratch():
        step_index = floor(spark_partition_id() / tasks_per_step)
        backlog_df = materialize(partitioned_df.withColumn("__step", step_index))
        for step in range(num_steps):
            batch_df = backlog_df.filter(col("__step") == step).drop("__step")
            apply_changes(table, batch_df, rules, history=history)


def apply_snapshot(
    table: Table, snapshot_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Sync the table to a snapshot with one row per key, and return each key's ``change_kind``."""
    stored_df = table.read() if table.exists else snapshot_df.limit(0)
    changes = diff_snapshots(
        union_all([snapshot_df.limit(0), stored_df]), snapshot_df, keys
    )
    is_deleted = col("change_kind") == "deleted"
    table.replace(
        changes.withColumn(HIDDEN_COLUMN, is_deleted).withColumnRenamed(
            "change_kind", "__change"
        )
    )
    return (
        table.state().withColumnRenamed("__change", "change_kind").drop(HIDDEN_COLUMN)
    )


def apply_snapshots(
    table: Table,
    snapshots_df: DataFrame,
    keys: Sequence[str],
    snapshot_column: str,
    run_numbers: Sequence[int] | None = None,
    marks: Watermarks | None = None,
) -> None:
    """Extend an SCD Type 2 history with the numbered snapshots that have not been applied yet."""
    last_applied = table.marks.get("snapshot")
    run_numbers = (
        collect_run_numbers(snapshots_df, snapshot_column)
        if run_numbers is None
        else run_numbers
    )
    pending_runs = [
        number
        for number in run_numbers
        if last_applied is None or number > last_applied
    ]
    if table.exists and not pending_runs:
        return
    pending_df = (
        snapshots_df
        if last_applied is None
        else snapshots_df.filter(col(snapshot_column) > last_applied)
    )
    restate_history(table, pending_df, keys, snapshot_column, pending_runs, marks)


def restate_history(
    table: Table,
    snapshots_df: DataFrame,
    keys: Sequence[str],
    snapshot_column: str,
    run_numbers: Sequence[int],
    marks: Watermarks | None = None,
) -> None:
    """Rebuild an SCD Type 2 history from snapshots, starting at the first of ``run_numbers``.

    The snapshots are compared only with the versions open at that point, and only versions that
    are opened, closed or retracted are written. A snapshot without changes writes no rows.
    """
    marks = {**(marks or {}), "snapshot": max(run_numbers, default=None)}
    version_keys = [*keys, "valid_from"]
    if not table.exists:
        table.patch(
            build_snapshot_history(snapshots_df, keys, snapshot_column, run_numbers),
            version_keys,
            marks,
        )
        return
    open_versions = read_versions_open_before(table, run_numbers[0])
    snapshots_df = union_all(
        [snapshots_df, open_versions.drop("valid_from", "valid_to").limit(0)]
    )
    rebuilt_df = build_snapshot_history(
        snapshots_df, keys, snapshot_column, run_numbers, open_versions
    )
    stored_df = union_all(
        [rebuilt_df.limit(0), _read_versions_not_closed_before(table, run_numbers[0])]
    )
    changed_df = diff_snapshots(stored_df, rebuilt_df, version_keys).filter(
        "change_kind != 'unchanged'"
    )
    is_deleted = (col("change_kind") == "deleted").alias(HIDDEN_COLUMN)
    table.patch(
        changed_df.select(*map(named, rebuilt_df.columns), is_deleted),
        version_keys,
        marks,
    )


def read_versions_open_before(table: Table, number: int) -> DataFrame:
    """Return the open versions of a history table as of just before snapshot ``number``."""
    open_versions = _read_versions_not_closed_before(table, number).filter(
        col("valid_from") < number
    )
    return open_versions.withColumn(
        "valid_to", lit(None).cast(open_versions.schema["valid_to"].dataType)
    )


def _read_versions_not_closed_before(table: Table, number: int) -> DataFrame:
    return table.read().filter(isnull("valid_to") | (col("valid_to") >= number))
