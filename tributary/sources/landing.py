"""The landing zone: raw data from source systems, stored as one Parquet table per kind of data."""

from dataclasses import dataclass, replace
from datetime import UTC, datetime
from functools import cached_property
from typing import ClassVar, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tributary.sources import payloads
from tributary.storage import SparkFolder

_ENVELOPE_SCHEMA = "feed string, scope_key string, sync_no int, fetched_at timestamp"

# In the first five tables, `feed` identifies the source table, `scope_key` the request scope and
# `sync_no` the run that fetched the row. Their IDs increase in ingestion order.
SCHEMAS = {
    "source_records": f"record_id bigint, {_ENVELOPE_SCHEMA}, payload string",
    "api_pages": f"""
        page_id bigint, {_ENVELOPE_SCHEMA}, page_token string, next_token string, http_status int,
        body string""",
    "export_files": f"file_id bigint, {_ENVELOPE_SCHEMA}, content_type string, content binary",
    "sport_files": f"file_id bigint, {_ENVELOPE_SCHEMA}, content binary",
    "http_exchanges": f"""
        exchange_id bigint, {_ENVELOPE_SCHEMA}, url string, http_status int,
        headers array<struct<name: string, value: string>>, body string""",
    "field_catalog": """
        field_id bigint, feed string, field_name string, data_type string, is_required boolean""",
    "deal_changes": """
        change_id bigint, deal_id bigint, updated_at timestamp, archived boolean,
        archived_at timestamp, deal_name string, stage string, amount double, owner_id bigint,
        company_id bigint, contact_ids array<string>, sync_no int, fetched_at timestamp""",
    "chat_snapshots": """
        entity_id string, kind string, snapshot_no int, team_id string, display_name string,
        about string, access_level string, is_archived boolean, created_at timestamp""",
    "chat_messages": """
        message_id string, parent_message_id string, team_id string, channel_id string,
        created_at timestamp, modified_at timestamp, removed boolean, message_type string,
        subject string, body struct<content_type: string, content: string>,
        sender struct<id: string, display_name: string>,
        reactions array<struct<reaction_type: string, user_id: string>>,
        sync_no int, fetched_at timestamp""",
    "tag_samples": """
        tag_webid string, sample_time timestamp, reading double, good boolean,
        questionable boolean, substituted boolean, annotated boolean, units string,
        ingested_at timestamp""",
    "plant_assets": """
        webid string, kind string, parent_webid string, asset_name string, template_name string,
        descriptor_text string, engineering_units string,
        links array<struct<rel: string, href: string>>""",
    "event_frames": """
        frame_webid string, frame_name string, template_name string, start_time timestamp,
        end_time timestamp, primary_webid string, referenced_webids array<string>,
        attributes_json string, ingested_at timestamp""",
    # Only some preset reports need the columns after `cart`. They are null if missing from a file.
    "web_events": """
        event_id bigint, property_id string, visitor_id string, event_name string,
        event_time timestamp, received_at timestamp, country string, browser string,
        utm_source string, utm_medium string, page_path string,
        cart array<struct<item_id: string, item_name: string, quantity: int, price: double>>,
        device_category string, operating_system string, language string, audience_name string,
        default_channel_group string, item_promotion_name string, ad_cost double""",
    "track_frames": """
        match_id string, season_id string, matchday int, game_section string, team_id string,
        person_id string, frame_no int, frame_time timestamp, x double, y double,
        speed_kmh double""",
}


@dataclass(frozen=True)
class LandingReader:
    """Read ``<folder>/<table>.parquet``, a single file or a directory, with its declared schema.

    Partition directories by ``feed`` and ``sync_no`` to enable partition pruning. Batch and
    streaming jobs share the same decoding code; only this reader differs. A stream processes all
    new files in one micro-batch unless limited by ``files_per_batch`` or, as a fallback, the
    session's ``spark.tributary.filesPerBatch`` setting.

    Set ``run_time`` to backfill a missed run: computed reports resolve relative dates against it
    and include only events received by that time.
    """

    spark: SparkSession
    folder: str
    streaming: bool = False
    files_per_batch: int | None = None
    run_time: datetime | None = None

    must_poll: ClassVar[bool] = False

    @cached_property
    def now(self) -> datetime:
        return self.run_time or datetime.now(UTC)

    def as_stream(self, checkpoint: str | None = None) -> Self:
        return replace(self, streaming=True)

    def as_batch(self) -> Self:
        return replace(self, streaming=False)

    def table(self, name: str) -> DataFrame:
        location = f"{name}.parquet"
        if not self.streaming:
            return self.spark.read.schema(SCHEMAS[name]).parquet(
                f"{self.folder}/{location}"
            )
        reader = self.spark.readStream.schema(SCHEMAS[name])
        max_files = self.files_per_batch or self.spark.conf.get(
            "spark.tributary.filesPerBatch", None
        )
        if max_files:
            reader = reader.option("maxFilesPerTrigger", max_files)
        if SparkFolder(self.spark, self.folder).is_file(location):
            # The file stream source only accepts a single file if its path is a glob.
            location = "{" + location + "}"
        return reader.parquet(f"{self.folder}/{location}")

    def has(self, name: str) -> bool:
        return f"{name}.parquet" in SparkFolder(self.spark, self.folder).names(".")

    def feeds(self, table: str, *feeds: str) -> DataFrame:
        return self.table(table).filter(col("feed").isin(*feeds))

    def records(self, *feeds: str) -> DataFrame:
        """Return the given feeds' records that are JSON objects, parsed into ``record``."""
        return payloads.parse_records(self.feeds("source_records", *feeds))

    def distinct_records(self, *feeds: str) -> DataFrame:
        """Like :meth:`records`, but deduplicate rows that were ingested more than once."""
        return payloads.parse_records(self.feeds("source_records", *feeds).distinct())

    def pages(self, *feeds: str) -> DataFrame:
        """Return the given feeds' successful responses with a valid body, parsed into ``page``."""
        return payloads.parse_pages(self.feeds("api_pages", *feeds))

    def files(self, *feeds: str) -> DataFrame:
        return self.feeds("export_files", *feeds)

    def export_paths(self, feed: str) -> str:
        """Return a glob matching the raw export files in ``exports/<feed>/<scope>/``."""
        return f"{self.folder}/exports/{feed}/*/*"
