"""Coerce a custom source's loosely typed rows to a declared schema.

Each job writes a typed table and a quarantine table with the raw payload of every row in which
a field failed coercion. ``on_error`` controls whether those rows also stay in the typed table.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lower, map_entries, size, sort_array, when

from tributary.functions.coerce import Field, as_text, as_timestamp, text_converter
from tributary.functions.json import Json
from tributary.functions.times import epoch_millis
from tributary.operators.conform import (
    FAILED_FIELDS_COLUMN,
    OnError,
    conform,
    apply_error_policy,
    failing,
)
from tributary.session import cached
from tributary.sinks.table import Warehouse
from tributary.sources.landing import LandingReader

SCALAR_FIELDS = (
    Field("label"),
    Field("quantity", "bigint"),
    Field("ratio", "double"),
    Field("price", "decimal(12, 2)"),
    Field("active", "boolean"),
    Field("blob", "binary"),
)
TIME_FIELDS = (
    Field("day_value", "date", "day"),
    Field(
        "seen_at", lambda value: as_timestamp(value, now=col("fetched_at")), "seenAt"
    ),
    Field("sent_at", text_converter(epoch_millis), "sentMs"),
)
NESTED_FIELDS = (
    Field("owner", "struct<id: bigint NOT NULL, name: string>"),
    Field("codes", "array<bigint>"),
    Field("limits", "map<string, bigint>"),
    Field("extra", "variant"),
)


def _write_conformed(
    landing: LandingReader,
    warehouse: Warehouse,
    table_name: str,
    fields: Sequence[Field],
    on_error: OnError,
) -> DataFrame:
    raw_df = landing.distinct_records("custom.rows")
    record = Json("record", source="payload")
    conformed_df = conform(raw_df, record, fields, keep=["record_id", "payload"])
    payload_if_failed = when(size(FAILED_FIELDS_COLUMN) > 0, col("payload"))
    with cached(conformed_df.withColumn("payload", payload_if_failed)) as cached_df:
        tables = {
            table_name: apply_error_policy(cached_df, on_error).drop("payload"),
            f"{table_name}_quarantine": failing(cached_df),
        }
        return warehouse.save_all(tables)[table_name]


def conform_scalars(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    *,
    on_error: OnError = OnError.NULL,
) -> DataFrame:
    """Coerce the string, numeric, boolean and binary fields. The binary field is returned as hex."""
    landing = LandingReader(spark, data_dir)
    warehouse = Warehouse(spark, target)
    typed_df = _write_conformed(
        landing, warehouse, "custom_scalars", SCALAR_FIELDS, on_error
    )
    return typed_df.withColumn("blob", lower(F.hex("blob"))).withColumnRenamed(
        "blob", "blob_hex"
    )


def conform_times(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    *,
    on_error: OnError = OnError.NULL,
) -> DataFrame:
    """Normalize dates and timestamps to UTC, resolving relative times against ``fetched_at``."""
    landing = LandingReader(spark, data_dir)
    warehouse = Warehouse(spark, target)
    return _write_conformed(landing, warehouse, "custom_times", TIME_FIELDS, on_error)


def conform_nested(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    *,
    on_error: OnError = OnError.NULL,
) -> DataFrame:
    """Coerce the struct, array, map and variant fields. They are stored nested and returned flat."""
    landing = LandingReader(spark, data_dir)
    warehouse = Warehouse(spark, target)
    limit_entries = sort_array(map_entries("limits"))
    return _write_conformed(
        landing, warehouse, "custom_nested", NESTED_FIELDS, on_error
    ).select(
        "record_id",
        col("owner.id").alias("owner_id"),
        col("owner.name").alias("owner_name"),
        "codes",
        limit_entries["key"].alias("limit_keys"),
        limit_entries["value"].alias("limit_values"),
        as_text(Json("extra")["source"]).alias("extra_source"),
        FAILED_FIELDS_COLUMN,
    )
