"""Data quality audits that validate CRM module records against the field catalog."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, exists, forall
from pyspark.sql.types import MapType, NumericType

from tributary.functions.json import Json
from tributary.functions.text import DECIMAL, NUMERIC, matches
from tributary.operators.audit import (
    count_violations,
    count_field_paths,
    detect_schema_drift,
)
from tributary.operators.relational import with_columns_evaluated_once
from tributary.sources.catalog import Catalog, declared_paths
from tributary.sources.landing import LandingReader
from tributary.sources.payloads import with_parsed_json


def audit_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records that fail each of five schema contract checks, per module."""
    landing = LandingReader(spark, data_dir)
    catalog = Catalog.load(landing.table("field_catalog"))
    contracts = catalog.lists(
        all_fields=lambda field: [field.name],
        required=lambda field: [field.name] if field.required else [],
        numeric=lambda field: (
            [field.name] if isinstance(field.type, NumericType) else []
        ),
    )
    raw_df = landing.feeds("source_records", *catalog.fields).select(
        "record_id", "feed", "payload"
    )
    records = with_columns_evaluated_once(
        with_parsed_json(raw_df.distinct(), "payload", "record"),
        fields=Json("record").fields,
    )

    def is_null(field_name: Column | str) -> Column:
        return Json(col("fields")[field_name]).is_null

    def is_invalid_number(field_name: Column) -> Column:
        value = Json(col("fields")[field_name])
        return ~matches(value.text, DECIMAL) & (
            value.is_string | ~matches(value.text, NUMERIC)
        )

    is_tombstone = ~is_null("deleted_time")
    is_upsert = col("fields").isNotNull() & ~is_tombstone
    checks = {
        "unparseable": col("fields").isNull(),
        "tombstone_without_key": is_tombstone & is_null("id"),
        "required_null": is_upsert & exists("required", is_null),
        "all_null": is_upsert & forall("all_fields", is_null),
        "bad_number": is_upsert & exists("numeric", is_invalid_number),
    }
    return count_violations(
        records.join(broadcast(contracts), "feed"), contracts.select("feed"), checks
    )


def audit_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift by comparing each module's observed and declared field paths."""
    landing = LandingReader(spark, data_dir)
    catalog = Catalog.load(landing.table("field_catalog"))
    declared_df = catalog.lists(
        paths=declared_paths,
        open_paths=lambda field: (
            [field.name] if isinstance(field.type, MapType) else []
        ),
    )
    observed_df = count_field_paths(
        landing.distinct_records(*catalog.fields), "feed", "record", "payload"
    )
    return detect_schema_drift(observed_df, declared_df, "feed")
