"""Contacts and other CRM objects: records with a properties map and associations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, coalesce, col, transform, when

from tributary.functions.coerce import Field, as_text, project
from tributary.functions.json import Json
from tributary.functions.text import non_empty
from tributary.operators.tombstones import CHANGED_AT, mark_deletes
from tributary.plans.profile import Mode, Profile
from tributary.sinks.table import Warehouse
from tributary.sources.landing import LandingReader


def _non_empty_text(value: Json) -> Column:
    """Convert to text, mapping the source's missing-value markers (``""`` and ``{}``) to null."""
    return when(value.is_string | (value.text != "{}"), non_empty(as_text(value)))


def associated_ids(related: Json) -> Column:
    """Extract IDs from ``{"results": [{"id": ...}]}``, ``[{"id": ...}]`` or ``[...]``; never null."""
    entries = related["results"].or_else(related).elements
    ids = transform(
        entries,
        lambda x: when(Json(x).is_object, Json(x)["id"].text).otherwise(Json(x).text),
    )
    return coalesce(array_compact(ids), array())


LIFECYCLE_FIELDS = (
    Field("updated_at", "timestamp", "updatedAt"),
    Field("created_at", "timestamp", "createdAt"),
    Field("archived", "boolean"),
    Field("archived_at", "timestamp", "archivedAt"),
)
SEMI_STRUCTURED_FIELDS = (
    Field("properties", "map<string, string>"),
    Field("associations", "variant"),
)
CONTACT_FIELDS = (
    Field("email", _non_empty_text, "properties.email"),
    Field("first_name", _non_empty_text, "properties.firstName"),
    Field("annual_revenue", "decimal(18, 2)", "properties.annualRevenue"),
    Field("company_ids", associated_ids, "associations.companies"),
)


def object_profile(
    object_type: str, key: str = "id", fields: Sequence[Field] = SEMI_STRUCTURED_FIELDS
) -> Profile:
    """Build the CDC ingestion profile for a CRM object type.

    All object types share one envelope schema, and archived records are treated as deletes.
    """

    def read_changes(landing: LandingReader) -> DataFrame:
        columns = project(
            Json("record"), (Field(key, path="id"), *LIFECYCLE_FIELDS, *fields)
        )
        objects = landing.records(f"crm.{object_type}").select("record_id", *columns)
        deleted_at = coalesce("archived_at", "updated_at")
        return mark_deletes(objects, col("archived"), deleted_at, col("updated_at"))

    return Profile(
        object_type,
        read_changes,
        Mode.CDC_WITH_DELETES,
        keys=(key,),
        cursor=CHANGED_AT,
        ties=("record_id",),
        required=(key, CHANGED_AT),
    )


CONTACTS = object_profile(
    "contacts", "contact_id", CONTACT_FIELDS + SEMI_STRUCTURED_FIELDS
)


def ingest_crm_contacts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Ingest the current contacts with their company IDs, treating archived contacts as deleted."""
    contacts = CONTACTS.land(LandingReader(spark, data_dir), Warehouse(spark, target))
    return contacts.select(
        "contact_id",
        "updated_at",
        "email",
        "first_name",
        "annual_revenue",
        "company_ids",
    )
