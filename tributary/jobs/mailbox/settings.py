"""Mailbox settings, merged from five settings API responses and the mailbox profile."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, max_by, struct, when

from tributary.functions.coerce import as_text, fields_from_schema, project
from tributary.functions.json import Json
from tributary.operators.reshape import normalize_names
from tributary.plans.profile import Mode, Profile
from tributary.sources.landing import LandingReader
from tributary.sources.payloads import HTTP_OK, with_parsed_json

PROFILE_FEED = "mail.profile"

# DDL schema for each settings section, using the API's field names.
SECTION_SCHEMAS = {
    "autoForwarding": "enabled boolean, emailAddress string",
    "imap": "enabled boolean, autoExpunge boolean, maxFolderSize bigint",
    "pop": "accessWindow string",
    "language": "displayLanguage string",
    "vacation": "enableAutoReply boolean, responseSubject string, startTime bigint",
}


def merged_settings(landing: LandingReader) -> DataFrame:
    """Return one row per mailbox from its latest run only. Sections that failed in it are null."""
    feeds = {section: f"mail.settings.{section}" for section in SECTION_SCHEMAS} | {
        "profile": PROFILE_FEED
    }
    exchanges = landing.feeds("http_exchanges", *feeds.values())
    latest_runs = exchanges.groupBy("scope_key").agg(F.max("sync_no").alias("sync_no"))
    success_body = when(col("http_status") == HTTP_OK, col("body"))
    parsed_df = with_parsed_json(
        exchanges.join(latest_runs, ["scope_key", "sync_no"]), success_body, "response"
    )

    def get_latest_response(feed: str) -> Column:
        is_valid_response = (col("feed") == feed) & Json("response").is_object
        return max_by("response", when(is_valid_response, col("exchange_id")))

    def parse_section(section: str) -> Column:
        return when(
            isnotnull(section),
            struct(
                *project(Json(section), fields_from_schema(SECTION_SCHEMAS[section]))
            ),
        )

    responses = [
        get_latest_response(feed).alias(section) for section, feed in feeds.items()
    ]
    email_address = coalesce(as_text(Json("profile")["emailAddress"]), "scope_key")
    return normalize_names(
        parsed_df.groupBy("scope_key")
        .agg(*responses)
        .select(
            "scope_key",
            email_address.alias("email_address"),
            *(parse_section(section).alias(section) for section in SECTION_SCHEMAS),
        )
    )


SETTINGS_PROFILE = Profile(
    "settings", merged_settings, Mode.SNAPSHOT, keys=("scope_key",)
)
