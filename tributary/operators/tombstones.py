"""Normalize source-specific delete markers into tombstones."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bitwise_not, col, when

from tributary.operators.changes import DELETED_COLUMN
from tributary.operators.relational import latest

CHANGED_AT = "changed_at"


def mark_deletes(
    df: DataFrame, marker: Column, deleted_at: Column, updated_at: Column
) -> DataFrame:
    """Build a change feed from records with a soft-delete marker (archived, removed or deleted).

    The new ``CHANGED_AT`` column sequences deletes by deletion time, since a deleted record usually
    keeps the update time of its last edit. A null marker is treated as not deleted.
    """
    is_delete = marker.eqNullSafe(True)
    changed_at = when(is_delete, deleted_at).otherwise(updated_at)
    return df.withColumns({DELETED_COLUMN: is_delete, CHANGED_AT: changed_at})


def extract_tombstones(
    changes: DataFrame, feed: Column, entity_id: Column
) -> DataFrame:
    """Return the deletes flagged by :func:`mark_deletes` in a common tombstone schema.

    Rows with a null feed, entity id or deletion time are dropped.
    """
    deletes = changes.filter(col(DELETED_COLUMN)).select(
        feed, entity_id.cast("string"), CHANGED_AT
    )
    return deletes.toDF("feed", "entity_id", "deleted_at").dropna()


def dedupe_tombstones(
    tombstones: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate tombstones by key, keeping the row with the lowest integer ``order_cols``."""
    return latest(tombstones, keys, [bitwise_not(name) for name in order_cols])
