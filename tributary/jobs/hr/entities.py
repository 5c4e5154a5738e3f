"""Ingest HR entity sets using a shared profile parameterized by schema, keys and cursor."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import timestamp_seconds, unix_seconds

from tributary.functions.coerce import EXACT, Field, names, project
from tributary.functions.json import Json
from tributary.functions.times import odata_timestamp
from tributary.operators.snapshots import get_latest_snapshot
from tributary.plans.profile import Mode, Profile
from tributary.sinks.table import Warehouse
from tributary.sources.formats import parse_odata_records
from tributary.sources.landing import LandingReader
from tributary.sources.payloads import parse_pages


def _parse_timestamp_to_seconds(value: Json) -> Column:
    """Parse an OData timestamp and truncate it to whole seconds.

    The service filters at second precision, so it cannot accept a more precise cursor.
    """
    return timestamp_seconds(unix_seconds(odata_timestamp(value.text)))


ODATA_RULES = replace(EXACT, timestamp=_parse_timestamp_to_seconds)

USER_FIELDS = (
    Field("user_id", path="userId"),
    Field("modified_at", "timestamp", "lastModifiedDateTime"),
    Field("last_name", path="lastName"),
    Field("department"),
    Field("hired_at", "timestamp", "hireDate"),
    Field("salary", "double"),
    Field("manager_id", path="manager.userId"),
)
PICKLIST_OPTION_FIELDS = (
    Field("option_id", path="id"),
    Field("external_code", path="externalCode"),
    Field("option_value", path="optionValue"),
    Field("sort_order", "bigint", "sortOrder"),
    Field("status"),
)


def entity_profile(
    entity: str,
    fields: Sequence[Field],
    keys: tuple[str, ...] = (),
    cursor: str | None = None,
) -> Profile:
    """Build a profile for an entity set: CDC if it has a cursor, otherwise a full snapshot.

    A snapshot without keys is deduplicated on all columns.
    """
    tiebreakers = ("page_id", "record_no") if keys else ()

    def build_rows(landing: LandingReader) -> DataFrame:
        raw_df = landing.feeds("api_pages", f"hr.{entity}")
        pages_df = (
            parse_pages(raw_df)
            if cursor
            else get_latest_snapshot(raw_df, "sync_no", parse_pages)
        )
        return parse_odata_records(pages_df).select(
            *project(Json("record"), fields, ODATA_RULES), *tiebreakers
        )

    mode, required_cols = (Mode.CDC, (*keys, cursor)) if cursor else (Mode.SNAPSHOT, ())
    return Profile(
        f"hr_{entity}", build_rows, mode, keys, cursor, tiebreakers, required_cols
    )


USERS_PROFILE = entity_profile(
    "users", USER_FIELDS, keys=("user_id",), cursor="modified_at"
)
PICKLISTS_PROFILE = entity_profile("picklists", PICKLIST_OPTION_FIELDS)


def ingest_hr_users(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert the latest record for each user."""
    return USERS_PROFILE.land(
        LandingReader(spark, data_dir), Warehouse(spark, target)
    ).select(names(USER_FIELDS))


def ingest_hr_picklists(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Overwrite the picklist options with the latest snapshot, dropping source duplicates."""
    return PICKLISTS_PROFILE.land(
        LandingReader(spark, data_dir), Warehouse(spark, target)
    )
