"""CRM modules: tables whose schema and ingestion mode are discovered from a field catalog."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_contains, col, inline, lit, struct
from pyspark.sql.types import AtomicType

from tributary.functions.coerce import LENIENT, Field, project, with_unique_names
from tributary.functions.columns import named
from tributary.functions.json import Json
from tributary.functions.times import iso_timestamp
from tributary.operators.changes import DELETED_COLUMN, ChangeRules, scd1
from tributary.operators.conform import FAILED_FIELDS_COLUMN, conform
from tributary.operators.relational import latest, empty_dataframe, union_all
from tributary.operators.reshape import explode_children, build_junction_table
from tributary.operators.snapshots import get_latest_snapshot
from tributary.operators.tombstones import CHANGED_AT, mark_deletes
from tributary.plans.profile import Mode, Profile, land_all
from tributary.sinks.table import Warehouse
from tributary.sources.catalog import Catalog
from tributary.sources.landing import LandingReader
from tributary.sources.payloads import explode_page_records, parse_pages, parse_records

MODULE_PREFIX = "module."
APPEND_ONLY_MODULES = ("module.Attachments",)
MODIFIED_TIME = "Modified_Time"

ENTITY_ID = Field("entity_id", "bigint", "id")
LINE_ITEM_FIELDS = (
    Field("item_id", path="id"),
    Field("product_name", path="Product_Name.name"),
    Field("quantity", "double", "Quantity"),
    Field("list_price", "double", "List_Price"),
)
CAMPAIGN_LEAD_FIELDS = (
    Field("lead_id", path="id"),
    Field("email", path="Email"),
    Field("lead_status", path="Lead_Status"),
)
_METADATA_COLUMNS = (CHANGED_AT, "is_deleted", "valid_from", "valid_to")

# Maps each scalar type to its value column in the unpivoted (one row per field) output.
_VALUE_COLUMNS = {
    "bigint": "long_value",
    "double": "double_value",
    "boolean": "bool_value",
    "string": "text_value",
}


def module_changes(records: DataFrame) -> DataFrame:
    """Flag records with a ``deleted_time`` as deletes and add a change timestamp to all records."""
    deleted_at = Json("record")["deleted_time"]
    modified_at = Json("record")[MODIFIED_TIME]
    return mark_deletes(
        records,
        ~deleted_at.is_null,
        iso_timestamp(deleted_at.text),
        iso_timestamp(modified_at.text),
    )


def module_profile(feed: str, fields: Sequence[Field]) -> Profile:
    """Build the ingestion profile for a module.

    Append-only modules use append mode. Others use CDC if they have a ``Modified_Time`` field,
    and snapshot mode otherwise.
    """

    def apply_schema(records: DataFrame, *extra_columns: str) -> DataFrame:
        record = Json("record", source="payload")
        output_fields = with_unique_names(
            fields, ["record_id", ENTITY_ID.name, *_METADATA_COLUMNS]
        )
        typed_columns = project(record, output_fields, LENIENT)
        return records.select(
            "record_id", ENTITY_ID.column(record), *typed_columns, *extra_columns
        )

    def parse_keyed_records(raw_df: DataFrame) -> DataFrame:
        return parse_records(raw_df).filter(
            ENTITY_ID.column(Json("record")).isNotNull()
        )

    def read_all_records(landing: LandingReader) -> DataFrame:
        return apply_schema(landing.records(feed))

    def read_changes(landing: LandingReader) -> DataFrame:
        return apply_schema(
            module_changes(landing.records(feed)), CHANGED_AT, DELETED_COLUMN
        )

    def read_snapshot(landing: LandingReader) -> DataFrame:
        return apply_schema(
            get_latest_snapshot(
                landing.feeds("source_records", feed), "sync_no", parse_keyed_records
            )
        )

    make_profile = partial(
        Profile, feed, keys=("entity_id",), ties=("record_id",), required=("entity_id",)
    )
    if feed in APPEND_ONLY_MODULES:
        return make_profile(read_all_records, Mode.APPEND, once_per=("record_id",))
    if any(field.name == MODIFIED_TIME for field in fields):
        return make_profile(read_changes, Mode.CDC, cursor=CHANGED_AT)
    return make_profile(read_snapshot, Mode.SNAPSHOT)


def ingest_crm_modules(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Ingest each module in the catalog into a typed table and list the retained records."""
    landing = LandingReader(spark, data_dir)
    catalog = Catalog.load(landing.table("field_catalog"))
    profiles = [module_profile(feed, fields) for feed, fields in catalog.fields.items()]
    tables = land_all(profiles, landing, Warehouse(spark, target))
    retained_dfs = [
        tables[profile.name].select(
            "record_id",
            lit(profile.name).alias("feed"),
            lit(str(profile.mode)).alias("ingestion_mode"),
            "entity_id",
            *(
                [col(CHANGED_AT).alias("modified_at")]
                if profile.mode == Mode.CDC
                else []
            ),
        )
        for profile in profiles
    ]
    schema = (
        "record_id bigint, feed string, ingestion_mode string, entity_id bigint, "
        "modified_at timestamp"
    )
    return union_all([empty_dataframe(spark, schema), *retained_dfs])


def conform_from_catalog(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Cast each module's records to its catalog schema, save them, and unpivot the scalar fields.

    The result has one row per record and field, and flags values that failed type conversion.
    """
    landing = LandingReader(spark, data_dir)
    catalog = Catalog.load(landing.table("field_catalog"))
    fields_by_feed = {
        feed: with_unique_names(
            [Field(field.name, field.type) for field in fields],
            ["record_id", FAILED_FIELDS_COLUMN],
        )
        for feed, fields in catalog.fields.items()
    }

    def conform_feed(feed: str) -> DataFrame:
        record = Json("record", source="payload")
        return conform(
            landing.distinct_records(feed), record, fields_by_feed[feed], ["record_id"]
        )

    tables = Warehouse(spark, target).save_all(
        {f"{feed}.typed": conform_feed(feed) for feed in fields_by_feed}
    )
    unpivoted_dfs = [
        df.select("record_id", inline(array(*map(_field_value_struct, scalar_fields))))
        for df, fields in zip(tables.values(), fields_by_feed.values(), strict=True)
        if (
            scalar_fields := [
                field for field in fields if isinstance(field.type, AtomicType)
            ]
        )
    ]
    values_ddl = ", ".join(
        f"{name} {data_type}" for data_type, name in _VALUE_COLUMNS.items()
    )
    schema = f"record_id bigint, field_name string, target_type string, {values_ddl}, failed boolean"
    return union_all([empty_dataframe(spark, schema), *unpivoted_dfs])


def _field_value_struct(field: Field) -> Column:
    target_type = field.type.simpleString()
    values_by_type = {
        data_type: lit(None).cast(data_type) for data_type in _VALUE_COLUMNS
    }
    values_by_type[target_type] = named(field.name)
    return struct(
        lit(field.source_name).alias("field_name"),
        lit(target_type).alias("target_type"),
        *(
            value.alias(_VALUE_COLUMNS[data_type])
            for data_type, value in values_by_type.items()
        ),
        array_contains(FAILED_FIELDS_COLUMN, field.source_name).alias(
            FAILED_FIELDS_COLUMN
        ),
    )


def ingest_crm_bridges(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Overwrite the campaign-lead bridge table using the latest snapshots of both feeds.

    A campaign has no rows if the API rejected the request for its leads.
    """
    landing = LandingReader(spark, data_dir)
    campaigns = get_latest_snapshot(
        landing.feeds("source_records", "module.Campaigns"), "sync_no", parse_records
    ).select(Field("parent_id", path="id").column(Json("record")))
    pages = get_latest_snapshot(
        landing.feeds("api_pages", "module.campaign_leads"), "sync_no", parse_pages
    )
    leads = explode_page_records(pages, "data").select(
        col("scope_key").alias("parent_id"),
        "page_id",
        "record_no",
        *project(Json("record"), CAMPAIGN_LEAD_FIELDS),
    )
    deduplicated_leads = latest(
        leads, ["parent_id", "lead_id"], ["page_id", "record_no"]
    )
    bridge = build_junction_table(
        campaigns, deduplicated_leads, "parent_id", "lead_id"
    ).select(
        "parent_id",
        "lead_id",
        "junction_id",
        lit("Campaigns").alias("parent_module"),
        "email",
        "lead_status",
    )
    return Warehouse(spark, target).save("campaign_leads", bridge)


def ingest_crm_line_items(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Overwrite the line items table using the latest version of each non-deleted quote."""
    record = Json("record")
    versions = module_changes(
        LandingReader(spark, data_dir).records("module.Quotes")
    ).select(
        Field("parent_id", path="id").column(record),
        "record_id",
        CHANGED_AT,
        DELETED_COLUMN,
        record["Quoted_Items"].value.alias("items"),
    )
    rules = ChangeRules(("parent_id",), CHANGED_AT, ("record_id",))
    quotes = scd1(versions.dropna(subset="parent_id"), rules)
    line_items = explode_children(quotes, Json("items"), "line").select(
        "parent_id",
        "line_no",
        lit("Quotes").alias("parent_module"),
        *project(Json("line"), LINE_ITEM_FIELDS),
    )
    return Warehouse(spark, target).save("quote_line_items", line_items)
