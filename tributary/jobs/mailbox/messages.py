"""Current messages and threads, using each mailbox's change counter as the cursor."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_distinct,
    col,
    collect_list,
    count,
    count_if,
    explode,
    max_by,
    sort_array,
    struct,
    when,
)

from tributary.functions.coerce import Field, text_converter, names, project
from tributary.functions.json import Json
from tributary.functions.times import epoch_millis
from tributary.operators.changes import DELETED_COLUMN, HIDDEN_COLUMN
from tributary.operators.relational import latest
from tributary.operators.reshape import explode_children
from tributary.plans.profile import Mode, Profile
from tributary.sinks.table import Warehouse
from tributary.sources.landing import LandingReader

MESSAGE_KEY = ("mailbox", "message_id")
MESSAGE_ID_FIELDS = (
    Field("message_id", path="id"),
    Field("thread_id", path="threadId"),
)
MESSAGE_FIELDS = (
    *MESSAGE_ID_FIELDS,
    Field("history_id", "bigint", "historyId"),
    Field("label_ids", "array<string>", "labelIds"),
    Field("snippet"),
    Field("received_at", text_converter(epoch_millis), "internalDate"),
    Field("size_estimate", "bigint", "sizeEstimate"),
)
MIME_CONTENT = Field("content", "variant", "payload")
LOG_POSITION = Field("history_id", "bigint", "id")

_DELETED_AT = "__deleted_at"


def message_versions(landing: LandingReader) -> DataFrame:
    columns = project(Json("record"), (*MESSAGE_FIELDS, MIME_CONTENT))
    mailbox = col("scope_key").alias("mailbox")
    return landing.records("mail.messages").select(mailbox, *columns, "record_id")


def extract_logged_messages(log_entries: DataFrame, change_type: str) -> DataFrame:
    """Return one row per message listed under ``messagesAdded`` or ``messagesDeleted``."""
    message = Json("mention")["message"]
    return (
        explode_children(log_entries, Json("record")[change_type], "mention")
        .filter(message.is_object)
        .select(
            col("scope_key").alias("mailbox"),
            *project(message, MESSAGE_ID_FIELDS),
            LOG_POSITION.column(Json("record")),
            "record_id",
            "mention_no",
        )
    )


def _read_deletions(landing: LandingReader) -> DataFrame:
    deletions = extract_logged_messages(
        landing.records("mail.history"), "messagesDeleted"
    )
    return deletions.drop("mention_no").withColumn(_DELETED_AT, col("history_id"))


def _collapse_changes(changes: DataFrame) -> DataFrame:
    """Collapse changes to one row per message, hiding deleted messages.

    A message is deleted if its *earliest* deletion is at or after its latest version. The log
    repeats deletions, and a duplicate must not remove a message that has since been restored.
    """
    order_by = [~col(DELETED_COLUMN), "history_id", "record_id"]
    latest_df = latest(
        changes.drop(HIDDEN_COLUMN), MESSAGE_KEY, order_by, {_DELETED_AT: F.min}
    )
    is_deleted = (col(_DELETED_AT) >= col("history_id")).eqNullSafe(True)
    return latest_df.withColumn(HIDDEN_COLUMN, col(DELETED_COLUMN) | is_deleted)


MESSAGES_PROFILE = Profile(
    "mail_messages",
    message_versions,
    Mode.CDC_WITH_DELETES,
    keys=MESSAGE_KEY,
    cursor="history_id",
    ties=("record_id",),
    required=("message_id", "history_id"),
    deletes=_read_deletions,
    fold=_collapse_changes,
)


def current_threads(landing: LandingReader) -> DataFrame:
    sort_key = struct("received_at", "message_id")
    return (
        MESSAGES_PROFILE.current(landing, "thread_id", "received_at", "snippet")
        .dropna(subset="thread_id")
        .groupBy("mailbox", "thread_id")
        .agg(
            count("*").alias("message_count"),
            sort_array(collect_list(sort_key))["message_id"].alias("message_ids"),
            F.max("history_id").alias("history_id"),
            max_by("snippet", sort_key).alias("snippet"),
        )
    )


def ingest_mailbox_messages(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert each mailbox's messages and apply the deletions from its history log."""
    messages = MESSAGES_PROFILE.land(
        LandingReader(spark, data_dir), Warehouse(spark, target)
    )
    return messages.select("mailbox", *names(MESSAGE_FIELDS))


def ingest_mailbox_threads(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Overwrite the threads table, listing each thread's current messages by time received."""
    return Warehouse(spark, target).save(
        "mail_threads", current_threads(LandingReader(spark, data_dir))
    )


def mailbox_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and unread messages and threads per mailbox and label."""
    message_labels = MESSAGES_PROFILE.current(
        LandingReader(spark, data_dir), "thread_id", "label_ids"
    ).select(
        "mailbox",
        "thread_id",
        array_contains("label_ids", "UNREAD").alias("is_unread"),
        explode(array_distinct(array_compact("label_ids"))).alias("label_id"),
    )
    return (
        message_labels.groupBy("mailbox", "label_id", "thread_id")
        .agg(count("*").alias("messages"), count_if("is_unread").alias("unread"))
        .groupBy("mailbox", "label_id")
        .agg(
            F.sum("messages").alias("messages_total"),
            F.sum("unread").alias("messages_unread"),
            count("thread_id").alias("threads_total"),
            count(when(col("unread") > 0, col("thread_id"))).alias("threads_unread"),
        )
    )
