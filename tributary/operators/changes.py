"""Apply change feeds to build current state (SCD type 1) and version history (SCD type 2).

Both reduce change rows to state rows that are themselves valid change rows. Merging the stored
state with a new batch therefore gives the same result as processing all changes at once,
regardless of arrival order, batch boundaries or replays.

To guarantee this, the state retains rows that are hidden from readers by ``HIDDEN_COLUMN``.
Tombstones are retained so that a late-arriving upsert cannot restore a deleted key. A history also
retains no-op changes, because a late change may still land between one and its predecessor.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lag,
    lit,
    row_number,
    struct,
    to_json,
    when,
    xxhash64,
)

from tributary.functions.columns import named, quoted
from tributary.operators.ordering import sample_slice_boundaries, range_slice_id
from tributary.operators.partitioning import hash_partition_by_size
from tributary.operators.relational import (
    content_key,
    null_safe_join,
    latest,
    union_all,
)

METADATA_PREFIX = "__"
DELETED_COLUMN = "__deleted"
HIDDEN_COLUMN = "__hidden"


@dataclass(frozen=True)
class ChangeRules:
    """Primary keys and ordering rules for a change feed.

    Changes are ordered by ``sequence_by`` (a column or a nested path), then with deletes after
    upserts, then by ``ties``. Including ``DELETED_COLUMN`` in ``ties`` sorts the delete flag at
    that position instead. Without tie-breaker columns a row hash is used, so the result never
    depends on arrival order. Changes with a null sequence are dropped; null keys are valid.

    ``tracked`` lists the columns that open a new SCD type 2 version when they change. It defaults
    to all data columns except the keys, the sequence and the tie-breakers.
    """

    keys: tuple[str, ...]
    sequence_by: str
    ties: tuple[str, ...] = ()
    tracked: tuple[str, ...] | None = None

    def __post_init__(self) -> None:
        if not self.keys or not self.sequence_by:
            raise ValueError(
                "Applying changes needs primary keys and a sequence column"
            )

    def order(self, changes: DataFrame) -> list[Column]:
        deletes_last = [] if DELETED_COLUMN in self.ties else [col(DELETED_COLUMN)]
        return [col(self.sequence_by), *deletes_last, *tie_breakers(changes, self.ties)]

    def tracked_in(self, changes: DataFrame) -> list[str]:
        if self.tracked is not None:
            return list(self.tracked)
        untracked = {*self.keys, self.sequence_by, *self.ties}
        return [name for name in data_columns(changes) if name not in untracked]


def tie_breakers(df: DataFrame, ties: tuple[str, ...]) -> list[Column]:
    """Return the tie-breaker columns, or a row hash if there are none."""
    if ties:
        return [named(name) for name in ties]
    return [xxhash64(to_json(content_key(df, sorted(data_columns(df)))))]


def change_feed(upserts: DataFrame, deletes: DataFrame | None = None) -> DataFrame:
    """Union upserts and deletes into one feed, flagging tombstones with ``DELETED_COLUMN``.

    Tombstones need only a key and a sequence. ``upserts`` may already contain the flag, as it does
    for sources with inline delete markers.
    """
    feed = (
        upserts
        if DELETED_COLUMN in upserts.columns
        else upserts.withColumn(DELETED_COLUMN, lit(False))
    )
    return (
        feed
        if deletes is None
        else union_all([feed, deletes.withColumn(DELETED_COLUMN, lit(True))])
    )


def select_visible(state: DataFrame) -> DataFrame:
    """Return the state without hidden rows or metadata columns."""
    visible_df = (
        state.filter(f"{HIDDEN_COLUMN} IS NOT TRUE")
        if HIDDEN_COLUMN in state.columns
        else state
    )
    return visible_df.drop(
        *(name for name in state.columns if name.startswith(METADATA_PREFIX))
    )


def scd1(
    upserts: DataFrame, rules: ChangeRules, deletes: DataFrame | None = None
) -> DataFrame:
    """Return the latest record for each key, excluding keys whose latest change is a delete."""
    return select_visible(fold_current(change_feed(upserts, deletes), rules))


def scd2(
    upserts: DataFrame, rules: ChangeRules, deletes: DataFrame | None = None
) -> DataFrame:
    """Return every version of each key, with ``valid_from`` and ``valid_to`` (null while open).

    A delete closes the current version without opening a new one.
    """
    return select_visible(build_scd2_history(change_feed(upserts, deletes), rules))


def fold_current(changes: DataFrame, rules: ChangeRules) -> DataFrame:
    """Deduplicate a change feed to the latest row per key, keeping tombstones as hidden rows."""
    sequenced = changes.drop(HIDDEN_COLUMN).filter(col(rules.sequence_by).isNotNull())
    return latest(sequenced, rules.keys, rules.order(sequenced)).withColumn(
        HIDDEN_COLUMN, col(DELETED_COLUMN)
    )


def build_scd2_history(changes: DataFrame, rules: ChangeRules) -> DataFrame:
    """Deduplicate a change feed by key and sequence, and compute each version's validity interval.

    Most keys are shuffled once, then deduplicated and versioned in the same task. Skewed keys are
    versioned within slices of their timeline, which leaves up to two unresolved rows per slice: the
    first row, which may continue a version from an earlier slice, and the last row to open a
    version, which ends in a later slice. Only these boundary rows go through a whole-key window.

    The feed is scanned once for sampling, once for unskewed keys and again for any skewed keys.
    """
    sequence = col(rules.sequence_by)
    sequenced = changes.drop(HIDDEN_COLUMN, "valid_from", "valid_to").filter(
        sequence.isNotNull()
    )
    history = sequenced.withColumn("valid_from", sequence)
    boundaries = sample_slice_boundaries(
        history, rules.keys, "valid_from", count_ties=True
    )
    keys = [named(key) for key in rules.keys]
    slice_window = Window.partitionBy(*keys, "__slice").orderBy("valid_from")
    key_window = Window.partitionBy(*keys).orderBy("valid_from")
    is_deleted = col(DELETED_COLUMN)
    is_first = col("__is_first")
    content = struct(
        is_deleted, when(~is_deleted, content_key(history, rules.tracked_in(sequenced)))
    )

    def deduplicate(df: DataFrame) -> DataFrame:
        return latest(df, [*rules.keys, "valid_from"], rules.order(sequenced))

    def has_changed(window: WindowSpec) -> Column:
        return ~content.eqNullSafe(lag(content).over(window))

    def lead_non_null(expr: str, window: WindowSpec) -> Column:
        return F.expr(f"lead({expr}) IGNORE NULLS").over(window)

    unskewed_df = (
        deduplicate(
            hash_partition_by_size(
                history.filter(~boundaries.is_crowded), *map(quoted, rules.keys)
            )
        )
        .withColumn("__opens_at", when(has_changed(key_window), col("valid_from")))
        .withColumn("valid_to", lead_non_null("__opens_at", key_window))
    )
    skewed_df = (
        deduplicate(history.filter(boundaries.is_crowded))
        .withColumn(
            "__slice", range_slice_id(history, rules.keys, "valid_from", boundaries)
        )
        .withColumns(
            {
                "__is_first": row_number().over(slice_window) == 1,
                "__opens_at": when(has_changed(slice_window), col("valid_from")),
            }
        )
        .withColumn("valid_to", lead_non_null("__opens_at", slice_window))
    )
    opens_version = col("__opens_at").isNotNull()
    is_unresolved = opens_version & (is_first | col("valid_to").isNull())
    next_version_start = lead_non_null("coalesce(__opens_at, valid_to)", key_window)
    resolved_df = (
        skewed_df.filter(is_unresolved)
        .withColumn(
            "__opens_at", when(~is_first | has_changed(key_window), col("valid_from"))
        )
        .withColumn("valid_to", coalesce("valid_to", next_version_start))
    )
    return (
        skewed_df.filter(~is_unresolved)
        .unionByName(resolved_df)
        .drop("__slice", "__is_first")
        .unionByName(unskewed_df)
        .withColumn(HIDDEN_COLUMN, is_deleted | ~opens_version)
        .drop("__opens_at")
    )


def is_affected_from(start: Column) -> Column:
    """Return a predicate for the stored rows needed to merge changes at or after ``start``.

    :func:`build_scd2_history` needs all rows from ``start`` onward, plus the version active just
    before it. Hidden rows in between only duplicate that version. If there is no such version, the
    key was deleted or did not exist yet.
    """
    reaches_start = isnull("valid_to") | (col("valid_to") >= start)
    return (col("valid_from") >= start) | (reaches_start & ~col(HIDDEN_COLUMN))


def classify_change_effects(
    before: DataFrame, after: DataFrame, batch: DataFrame, rules: ChangeRules
) -> DataFrame:
    """Return the new state of each key in ``batch``, with ``is_live`` and ``effect`` columns.

    ``before`` and ``after`` are results of :func:`fold_current`. The effect is ``inserted``,
    ``updated``, ``deleted`` or, for stale changes and repeated deletes, ``ignored``.
    """
    keys = [named(key) for key in rules.keys]
    batch_keys = (
        batch.filter(col(rules.sequence_by).isNotNull()).select(*keys).distinct()
    )
    live_before = before.filter(~col(DELETED_COLUMN)).select(
        *keys, struct(*rules.order(before)).alias("__last_before")
    )
    affected_df = null_safe_join(after, batch_keys, rules.keys, "left_semi")
    joined_df = null_safe_join(affected_df, live_before, rules.keys, "left")
    was_live = col("__last_before").isNotNull()
    is_live = ~col(DELETED_COLUMN)
    effect = (
        when(is_live & ~was_live, "inserted")
        .when(was_live & ~is_live, "deleted")
        .when(struct(*rules.order(after)) != col("__last_before"), "updated")
        .otherwise("ignored")
    )
    return select_visible(
        joined_df.withColumns({"effect": effect, "is_live": is_live}).drop(
            HIDDEN_COLUMN
        )
    )


def data_columns(df: DataFrame) -> list[str]:
    """Return the names of all non-metadata columns."""
    return [name for name in df.columns if not name.startswith(METADATA_PREFIX)]
