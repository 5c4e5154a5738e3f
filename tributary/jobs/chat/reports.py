"""Reports on the current state of the chat data."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    bool_or,
    col,
    count,
    count_if,
    desc,
    substring,
    when,
)

from tributary.jobs.chat.directory import newest_directory
from tributary.jobs.chat.messages import CHANNEL_KEY, current_messages
from tributary.operators.ranking import top_n_rows
from tributary.operators.relational import union_all
from tributary.sources.landing import LandingReader


def channel_activity(spark: SparkSession, data_dir: str, *, n: int = 20) -> DataFrame:
    """Return the top ``n`` channels by message count, with their latest and oldest message times.

    Results are grouped by team and channel name. Replies are excluded.
    """
    landing = LandingReader(spark, data_dir)
    directory_df = newest_directory(landing)

    def get_name_lookup(kind: str) -> DataFrame:
        return (
            directory_df.filter(col("kind") == kind)
            .select(
                col("entity_id").alias(f"{kind}_id"),
                col("display_name").alias(f"{kind}_name"),
            )
            .distinct()
        )

    # Pre-aggregate by ID so that high-volume channels do not skew the joins.
    stats_by_id_df = (
        current_messages(landing, *CHANNEL_KEY, "created_at", "modified_at")
        .filter(col("destination") == "messages")
        .groupBy(*CHANNEL_KEY)
        .agg(
            count("*").alias("messages"),
            F.max("modified_at").alias("latest"),
            F.min("created_at").alias("oldest"),
        )
    )
    stats_by_name_df = (
        stats_by_id_df.join(get_name_lookup("team"), "team_id", "left")
        .join(get_name_lookup("channel"), "channel_id", "left")
        .groupBy("team_name", "channel_name")
        .agg(
            F.sum("messages").alias("message_count"),
            F.max("latest").alias("latest_message"),
            F.min("oldest").alias("oldest_message"),
        )
    )
    order_by = [
        desc("message_count"),
        asc_nulls_last("team_name"),
        asc_nulls_last("channel_name"),
    ]
    return top_n_rows(stats_by_name_df, order_by, n).select(
        "rank_no", *stats_by_name_df.columns
    )


def reply_counts(spark: SparkSession, data_dir: str, *, n: int = 10) -> DataFrame:
    """Return the top ``n`` messages by reply count, each with a short content preview."""
    columns = (
        "parent_message_id",
        "modified_at",
        "subject",
        _content_preview(80),
        "created_at",
    )
    is_post = col("destination") == "messages"
    post_columns = ("subject", "preview", "created_at")
    thread_id = when(is_post, col("message_id")).otherwise(col("parent_message_id"))
    threads_df = (
        current_messages(LandingReader(spark, data_dir), *columns)
        .groupBy(thread_id.alias("message_id"))
        .agg(
            bool_or(is_post).alias("has_post"),
            count_if(~is_post).alias("reply_count"),
            F.max(when(~is_post, col("modified_at"))).alias("latest_reply"),
            *(F.max(when(is_post, col(name))).alias(name) for name in post_columns),
        )
        .filter("has_post AND reply_count > 0")
    )
    order_by = [desc("reply_count"), desc("latest_reply"), asc("message_id")]
    return top_n_rows(threads_df, order_by, n).select(
        "rank_no",
        "message_id",
        "subject",
        "preview",
        "reply_count",
        "created_at",
        "latest_reply",
    )


def most_recent_messages(
    spark: SparkSession, data_dir: str, *, n: int = 10
) -> DataFrame:
    """Return the ``n`` most recently modified messages and replies, ranked separately."""
    messages_df = current_messages(
        LandingReader(spark, data_dir),
        "channel_id",
        "modified_at",
        _content_preview(100),
    )
    latest_df = top_n_rows(
        messages_df, [desc("modified_at"), asc("message_id")], n, per=["destination"]
    )
    return latest_df.select(
        "destination", "rank_no", "message_id", "channel_id", "modified_at", "preview"
    )


def chat_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each of the five chat tables, with a single pass over each source."""
    landing = LandingReader(spark, data_dir)

    def count_by_table(
        df: DataFrame, column: str, value_by_table: dict[str, str]
    ) -> DataFrame:
        count_exprs = [
            count_if(col(column) == value).alias(name)
            for name, value in value_by_table.items()
        ]
        return df.agg(*count_exprs).unpivot(
            [], list(value_by_table), "table_name", "row_count"
        )

    entities_df = newest_directory(landing).select("kind", "entity_id").distinct()
    destinations = {name: name for name in ("messages", "message_replies")}
    return union_all(
        [
            count_by_table(
                entities_df,
                "kind",
                {"teams": "team", "channels": "channel", "members": "member"},
            ),
            count_by_table(current_messages(landing), "destination", destinations),
        ]
    )


def _content_preview(length: int) -> Column:
    return substring("body.content", 1, length).alias("preview")
