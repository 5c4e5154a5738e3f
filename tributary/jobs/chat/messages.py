"""Ingest messages and replies from one change feed, whose tombstones carry little but the ID."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_size, coalesce, col, lit, when

from tributary.operators.changes import DELETED_COLUMN, ChangeRules, scd1
from tributary.operators.incremental import (
    advance_watermarks,
    cap_cursor,
    filter_cursor_range,
)
from tributary.operators.relational import union_sources
from tributary.operators.snapshots import collect_run_numbers
from tributary.operators.tombstones import CHANGED_AT, mark_deletes
from tributary.plans.profile import Mode, Profile, land_all
from tributary.sinks.table import Warehouse
from tributary.sources.landing import LandingReader

CHANNEL_KEY = ("team_id", "channel_id")


def message_changes(landing: LandingReader) -> DataFrame:
    """Read the message change feed. Deletes have no timestamp, so they use ``fetched_at``."""
    messages_df = landing.table("chat_messages")
    return mark_deletes(
        messages_df, col("removed"), col("fetched_at"), col("modified_at")
    )


def current_messages(landing: LandingReader, *columns: Column | str) -> DataFrame:
    """Return ``message_id``, ``destination`` and ``columns`` for each non-deleted message."""
    changes_df = message_changes(landing).select(
        "message_id",
        CHANGED_AT,
        DELETED_COLUMN,
        "fetched_at",
        destination().alias("destination"),
        *columns,
    )
    return scd1(changes_df, ChangeRules(("message_id",), CHANGED_AT, ("fetched_at",)))


def destination() -> Column:
    return when(col("parent_message_id").isNull(), "messages").otherwise(
        "message_replies"
    )


def _destination_profile(table_name: str) -> Profile:
    """Build the CDC profile for the messages or replies table.

    A tombstone does not say whether it deletes a message or a reply, so it goes to both tables.
    A version routed to the other table also becomes a tombstone here, but ranks as an upsert
    when breaking ties.
    """

    def read_changes(landing: LandingReader) -> DataFrame:
        changes_df = message_changes(landing)
        matches_destination = destination() == table_name
        key_and_order_columns = ("message_id", CHANGED_AT, "fetched_at")
        value_columns = [
            column
            for column in changes_df.columns
            if column not in (*key_and_order_columns, "removed", DELETED_COLUMN)
        ]
        return changes_df.select(
            *key_and_order_columns,
            *(
                when(matches_destination, col(column)).alias(column)
                for column in value_columns
            ),
            col(DELETED_COLUMN).alias("__removed"),
            (col(DELETED_COLUMN) | ~matches_destination).alias(DELETED_COLUMN),
        )

    tiebreakers = ("__removed", "fetched_at", DELETED_COLUMN)
    return Profile(
        table_name,
        read_changes,
        Mode.CDC_WITH_DELETES,
        ("message_id",),
        CHANGED_AT,
        tiebreakers,
    )


MESSAGES = _destination_profile("messages")
REPLIES = _destination_profile("message_replies")


def ingest_chat_messages(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Merge changes into the messages and replies tables and return the union of both."""
    dfs_by_destination = land_all(
        [MESSAGES, REPLIES], LandingReader(spark, data_dir), Warehouse(spark, target)
    )
    return union_sources(dfs_by_destination, "destination").select(
        "message_id",
        "destination",
        "parent_message_id",
        *CHANNEL_KEY,
        "created_at",
        "modified_at",
        "subject",
        "body.content",
        col("sender.id").alias("sender_id"),
        coalesce(array_size("reactions"), lit(0)).alias("reaction_count"),
    )


def high_water_marks(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Store each channel's watermark before and after the latest sync run.

    Runs already covered by the stored watermarks are not reprocessed.
    """
    table = Warehouse(spark, target)["channel_marks"]
    messages_df = LandingReader(spark, data_dir).table("chat_messages")
    pending_df = filter_cursor_range(
        messages_df, "sync_no", since=table.marks.get("run")
    )
    last_run = max(collect_run_numbers(pending_df, "sync_no"), default=None)
    if last_run is not None or not table.exists:
        cursor = cap_cursor("modified_at", "fetched_at")
        stored_marks_df = table.read() if table.exists else None
        previous_marks_df = advance_watermarks(
            pending_df.filter(col("sync_no") < last_run),
            CHANNEL_KEY,
            cursor,
            stored_marks_df,
        )
        last_run_df = (
            pending_df.filter(col("sync_no") == last_run)
            .select(*CHANNEL_KEY, "message_id", "modified_at", "fetched_at")
            .distinct()
        )
        table.replace(
            advance_watermarks(last_run_df, CHANNEL_KEY, cursor, previous_marks_df),
            {"run": last_run},
        )
    return table.read()
