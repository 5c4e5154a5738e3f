"""Jobs driven by the history log: deletions, incremental reads and reconciliation."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct

from tributary.functions.json import Json
from tributary.jobs.mailbox.messages import (
    LOG_POSITION,
    MESSAGE_KEY,
    MESSAGES_PROFILE,
    extract_logged_messages,
    message_versions,
)
from tributary.operators.audit import reconcile
from tributary.operators.incremental import filter_changed_entities
from tributary.operators.relational import latest
from tributary.operators.tombstones import dedupe_tombstones
from tributary.session import materialize
from tributary.sources.landing import LandingReader


def tombstones_from_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one tombstone per deleted message and per affected thread, at its earliest deletion."""

    def build_entity_struct(kind: str, id_column: str, thread_id: Column) -> Column:
        return struct(
            lit(kind).alias("entity_kind"),
            col(id_column).alias("entity_id"),
            thread_id.cast("string").alias("thread_id"),
        )

    order_columns = ("history_id", "record_id", "mention_no")
    key_columns = ("mailbox", "entity_kind", "entity_id")
    message_and_thread = array(
        build_entity_struct("message", "message_id", col("thread_id")),
        build_entity_struct("thread", "thread_id", lit(None)),
    )
    deletions = (
        extract_logged_messages(
            LandingReader(spark, data_dir).records("mail.history"), "messagesDeleted"
        )
        .filter(col("history_id").isNotNull() & (col("message_id") != ""))
        .select("mailbox", *order_columns, inline(message_and_thread))
        .filter(col("entity_id") != "")
    )
    return dedupe_tombstones(deletions, key_columns, order_columns).select(
        *key_columns, "history_id", "thread_id"
    )


def changed_messages(
    spark: SparkSession, data_dir: str, *, after_run: int = 14
) -> DataFrame:
    """Return the latest version of each message added since the log position at ``after_run``.

    A mailbox with no log position as of that run is read in full.
    """
    landing = LandingReader(spark, data_dir)
    history = landing.records("mail.history")
    stored_positions = materialize(
        history.filter(col("sync_no") <= after_run)
        .groupBy(col("scope_key").alias("mailbox"))
        .agg(F.max(LOG_POSITION.column(Json("record"))).alias("stored_position"))
        .dropna()
    )
    additions = extract_logged_messages(history, "messagesAdded").withColumnRenamed(
        "history_id", "position"
    )
    value_columns = ("history_id", "thread_id", "snippet")
    versions = message_versions(landing).select(
        *MESSAGE_KEY, *value_columns, "record_id"
    )
    latest_versions = latest(
        versions.dropna(subset=MESSAGES_PROFILE.required),
        MESSAGE_KEY,
        ["history_id", "record_id"],
    )
    changed_df = filter_changed_entities(
        latest_versions, additions, stored_positions, *MESSAGE_KEY
    )
    return changed_df.select(*MESSAGE_KEY, "read_mode", *value_columns)


def audit_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages logged as added that never landed, or landed with a different thread ID."""
    landing = LandingReader(spark, data_dir)
    additions = extract_logged_messages(
        landing.distinct_records("mail.history"), "messagesAdded"
    )
    column_mapping = {name: name for name in (*MESSAGE_KEY, "thread_id")}
    return reconcile(additions, message_versions(landing), column_mapping, MESSAGE_KEY)
