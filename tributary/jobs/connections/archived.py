"""Connector-based jobs that use the landing zone archive in place of the remote services."""

import json
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, when

from tributary.functions.coerce import as_text, project
from tributary.functions.json import Json
from tributary.jobs.connections.ingest import ingest
from tributary.jobs.connections.specified import build_spec
from tributary.jobs.helpdesk.tickets import TICKET
from tributary.jobs.imaging.studies import decode_series
from tributary.operators.incremental import assign_batches
from tributary.operators.relational import union_sources
from tributary.plans.profile import Mode, Profile
from tributary.sinks.table import Warehouse
from tributary.sources.archive import ArchiveConnector, ArchivedTable, DeleteMarker
from tributary.sources.connector import ConnectorSource, connect
from tributary.sources.landing import LandingReader
from tributary.sources.payloads import parse_pages, parse_records
from tributary.storage import SparkFolder

_RECORD_COLUMNS = {
    "record_id": "bigint",
    "feed": "string",
    "scope_key": "string",
    "sync_no": "int",
    "payload": "string",
}
_PAGE_COLUMNS = {
    "page_id": "bigint",
    "scope_key": "string",
    "http_status": "int",
    "body": "string",
}
_ChangeTable = partial(
    ArchivedTable,
    dataset="source_records",
    position="record_id",
    columns={"record_id": "bigint", "payload": "string"},
    keys=("id",),
    ties=("record_id",),
)

_STRICT_OPTIONS = {"coercion": "exact", "on_error": "null"}
CONNECTOR_TABLES = {
    "crm.contacts": _STRICT_OPTIONS
    | {"scd_type": "SCD_TYPE_2", "track_history_by": "updatedAt"},
    "module.Leads": _STRICT_OPTIONS,
    "helpdesk.tickets": _STRICT_OPTIONS,
}


class LandingArchive(ArchiveConnector):
    name = "landing_archive"

    TABLES = {
        "records": ArchivedTable(
            dataset="source_records", position="record_id", columns=_RECORD_COLUMNS
        ),
        "helpdesk.tickets": _ChangeTable(
            feed="helpdesk.tickets",
            columns={**_RECORD_COLUMNS, "status": "string"},
            filterable=("status",),
            payload_schema="""
                id bigint NOT NULL, updated_at timestamp, created_at timestamp, subject string,
                status string, priority string, requester_id bigint, tags array<string>""",
            mode="cdc",
            cursor="updated_at",
        ),
        "crm.contacts": _ChangeTable(
            feed="crm.contacts",
            payload_schema="""
                id bigint NOT NULL, updatedAt timestamp, createdAt timestamp, archivedAt timestamp,
                properties variant, associations variant""",
            mode="cdc_with_deletes",
            cursor="updatedAt",
            marker=DeleteMarker("archived", "true"),
            deleted_at=("archivedAt", "updatedAt"),
        ),
        "module.Leads": _ChangeTable(
            feed="module.Leads",
            payload_schema="""
                id bigint NOT NULL, Modified_Time timestamp, deleted_time timestamp, Email string,
                Last_Name string, Lead_Status string""",
            mode="cdc_with_deletes",
            cursor="Modified_Time",
            marker=DeleteMarker("deleted_time"),
            deleted_at=("deleted_time",),
        ),
        "imaging.series": ArchivedTable(
            dataset="api_pages",
            feed="imaging.series",
            position="sync_no",
            columns=_PAGE_COLUMNS,
        ),
    }


def _connect_archive(spark: SparkSession, data_dir: str) -> ConnectorSource:
    folder = SparkFolder(spark, data_dir).uri
    num_partitions = spark.sparkContext.defaultParallelism
    return connect(spark, LandingArchive, folder=folder, pieces=num_partitions)


def source_batch_read(
    spark: SparkSession, data_dir: str, *, status: str = "open"
) -> DataFrame:
    """Read all ticket versions with the given status, pushing the filter down to the connector."""
    raw = _connect_archive(spark, data_dir).table(
        "helpdesk.tickets", filters={"status": status}
    )
    tickets = parse_records(raw).select(
        "record_id", "scope_key", *project(Json("record"), TICKET)
    )
    return tickets.select(
        "record_id", "scope_key", "ticket_id", "updated_at", "priority", "requester_id"
    )


def source_cursor_stream(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    *,
    max_rows: int = 100_000,
) -> DataFrame:
    """Append raw records in batches of about ``max_rows``, resuming from the stored cursor.

    Spark computes the batch boundaries once per run, so the source can plan without scanning rows.
    """
    warehouse = Warehouse(spark, target)
    backlog = LandingReader(spark, data_dir).table("source_records").select("record_id")
    if warehouse["records"].exists:
        [last_id] = warehouse["records"].read().agg(F.max("record_id")).first()
        backlog = (
            backlog if last_id is None else backlog.filter(col("record_id") > last_id)
        )
    batches = assign_batches(backlog, "record_id", max_rows)
    [batch_ends] = batches.agg(collect_set("batch_end")).first()
    options = {"maxRowsPerBatch": max_rows, "batchEnds": json.dumps(batch_ends)}
    profile = Profile(
        "records", lambda source: source.table("records", **options), Mode.APPEND
    )
    return profile.land(_connect_archive(spark, data_dir), warehouse)


def source_partitioned_stream(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Append imaging series from new sync runs, reading each run range as parallel partitions."""

    def read_series(source: ConnectorSource) -> DataFrame:
        pages = parse_pages(source.table("imaging.series"))
        return decode_series(pages).withColumnRenamed("record_no", "element_no")

    profile = Profile("series_log", read_series, Mode.APPEND)
    return profile.land(_connect_archive(spark, data_dir), Warehouse(spark, target))


def ingest_connector_spec(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Ingest a connector's upsert and delete streams into two SCD1 tables and one SCD2 table.

    One spec covers all three; the connector supplies schemas, keys, cursors and modes. Returns each
    stored row with its validity interval and a label: the contact or lead email, or ticket subject.
    """
    warehouse = Warehouse(spark, target)
    ingest(
        build_spec(LandingArchive.name, CONNECTOR_TABLES),
        _connect_archive(spark, data_dir),
        warehouse,
    )

    def read_labeled(table: str, label: Column) -> DataFrame:
        df = warehouse[table].read()
        return df.select(
            col("id").alias("entity_id"),
            col(LandingArchive.TABLES[table].cursor).alias("valid_from"),
            *{"valid_to"} & set(df.columns),
            when(~label.isin("", "{}"), label).alias("label"),
        )

    labels = [as_text(Json("properties")["email"]), col("Email"), col("subject")]
    tables = {
        name: read_labeled(name, label)
        for name, label in zip(CONNECTOR_TABLES, labels, strict=True)
    }
    return union_sources(tables, "feed")
