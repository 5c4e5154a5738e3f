"""Publish tables to Spark's catalog so that any reader can query them by name with plain SQL.

A table is published as a permanent view over the Parquet directories of one table version, so no
data is copied and readers switch between versions atomically. Each table tracks its views:
compaction repoints them, and a directory that a view references is never considered obsolete.
"""

from typing import TYPE_CHECKING

from pyspark.sql.types import StructField, StructType

from tributary.functions.columns import quoted
from tributary.operators.changes import HIDDEN_COLUMN
from tributary.operators.pruning import bloom_filter_sql
from tributary.storage import SparkFolder

if TYPE_CHECKING:
    from tributary.sinks.table import Table

SESSION_CATALOG = "spark_catalog"
MAX_VIEW_FOLDERS = 64


def publish(table: "Table", catalog: str, schema: str, name: str) -> str:
    """Publish the table's current live rows as the view ``catalog.schema.name``; return its name.

    If ``catalog`` is not configured, the view is created in the session catalog under the schema
    ``<catalog>_<schema>``.
    """
    spark = table.spark
    if catalog != SESSION_CATALOG and not spark.conf.get(
        f"spark.sql.catalog.{catalog}", None
    ):
        catalog, schema = SESSION_CATALOG, f"{catalog}_{schema}"
    if len(table.locations()[0]) > MAX_VIEW_FOLDERS:
        table.compact()
    namespace = f"{quoted(catalog)}.{quoted(schema)}"
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {namespace}")
    table.show_as(f"{namespace}.{quoted(name)}")
    return f"{namespace}.{quoted(name)}"


def live_rows_sql(table: "Table") -> str:
    """Build a query over the table's files with the same result and plan as :meth:`Table.read`."""
    spark, schema = table.spark, table.state().schema
    base_paths, patch_paths = table.locations()

    def cast_columns_sql(stored_columns: list[str]) -> str:
        return ", ".join(
            f"CAST({quoted(f.name) if f.name in stored_columns else 'NULL'} AS {_field_type_sql(f)}) "
            f"AS {quoted(f.name)}"
            for f in schema
        )

    def scan_sql(path: str, layer: int) -> str:
        columns = spark.read.parquet(path).columns
        uri = quoted(SparkFolder(spark, path).uri)
        return (
            f"SELECT {cast_columns_sql(columns)}, {layer} AS __layer FROM parquet.{uri}"
        )

    patch_scans = [scan_sql(path, layer) for layer, path in enumerate(patch_paths, 1)]
    scans = [*(scan_sql(path, 0) for path in base_paths), *patch_scans]
    sql = " UNION ALL ".join(scans) or f"SELECT {cast_columns_sql([])} LIMIT 0"
    if patch_paths:
        keys = [quoted(key) for key in table.patch_keys]
        sql = _merge_layers_sql(
            sql, " UNION ALL ".join(patch_scans), keys, table.has_small_patches
        )
    query = f"SELECT {', '.join(map(quoted, table.read().columns))} FROM ({sql})"
    return (
        f"{query} WHERE {HIDDEN_COLUMN} IS NOT TRUE"
        if HIDDEN_COLUMN in schema.names
        else query
    )


def _merge_layers_sql(
    stored_sql: str, patch_sql: str, keys: list[str], can_broadcast: bool
) -> str:
    key_conditions = [f"stored.{key} <=> newer.{key}" for key in keys]
    is_superseded = " AND ".join([*key_conditions, "stored.__layer < newer.__layer"])
    anti_join = f"ANTI JOIN ({patch_sql}) AS newer ON {is_superseded}"
    if can_broadcast:
        return f"SELECT /*+ BROADCAST(newer) */ * FROM ({stored_sql}) AS stored {anti_join}"
    word, mask = bloom_filter_sql(keys)
    bloom_sql = f"SELECT {word} AS __word, bit_or({mask}) AS __bits FROM ({patch_sql}) GROUP BY ALL"
    select = f"SELECT /*+ BROADCAST(words) */ * FROM ({stored_sql}) AS stored"
    bloom_join = (
        f"JOIN ({bloom_sql}) AS words ON __word = {word} AND ({mask} & ~__bits) = 0"
    )
    return (
        f"{select} ANTI {bloom_join} UNION ALL {select} SEMI {bloom_join} {anti_join}"
    )


def _field_type_sql(field: StructField) -> str:
    """Return the field's type as SQL DDL, quoting nested field names where needed."""
    return StructType().add("c", field.dataType).toNullable().toDDL().removeprefix("c ")
