"""Jobs that ingest selected tables from one connection through a spec and query the results."""

import uuid
from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    map_filter,
    regexp_extract,
    zeroifnull,
)

from tributary.functions.coerce import names
from tributary.functions.times import utc
from tributary.jobs.code_hosting.repositories import REPOSITORIES
from tributary.jobs.connections.ingest import ingest
from tributary.operators.relational import union_sources
from tributary.operators.reshape import format_key_value_pairs
from tributary.sinks.catalog import SESSION_CATALOG
from tributary.sinks.table import Warehouse
from tributary.sources.landing import LandingReader

DEAL_DESTINATIONS = {
    "deals": "SCD_TYPE_1",
    "deal_history": "SCD_TYPE_2",
    "deal_log": "APPEND_ONLY",
}
REPORT_RUNS = tuple(utc(f"2025-03-{day}T12:00") for day in (15, 22, 29))
WEB_REPORTS = {
    "traffic_by_country": {
        "start_date": "2025-03-10",
        "lookback_days": 3,
        "metrics": ["activeUsers", "sessions"],
    },
    "events_summary": {
        "start_date": "30daysAgo",
        "lookback_days": 1,
        "metrics": ["activeUsers", "eventCount"],
        "dimension_filter": {
            "notExpression": {
                "filter": {
                    "fieldName": "eventName",
                    "stringFilter": {"value": "scroll", "caseSensitive": True},
                }
            }
        },
        "metric_filter": {
            "filter": {
                "fieldName": "eventCount",
                "numericFilter": {
                    "operation": "GREATER_THAN",
                    "value": {"int64Value": 1},
                },
            }
        },
    },
    "browsers": {
        "start_date": "7daysAgo",
        "dimensions": ["browser"],
        "metrics": ["activeUsers", "eventCount"],
    },
}


def build_spec(connection_name: str, table_configs: Mapping[str, Mapping]) -> dict:
    """Build a spec that ingests each table under its source name with the given configuration."""
    objects = [
        {"table": {"source_table": name, "table_configuration": options}}
        for name, options in table_configs.items()
    ]
    return {"connection_name": connection_name, "objects": objects}


def _land(
    spark: SparkSession,
    data_dir: str,
    target: str | None,
    connection_name: str,
    **table_configs: Mapping,
) -> dict[str, DataFrame]:
    """Ingest the given tables with their options and return the stored DataFrames by name."""
    warehouse = Warehouse(spark, target)
    ingest(
        build_spec(connection_name, table_configs),
        LandingReader(spark, data_dir),
        warehouse,
    )
    return {name: warehouse[name].read() for name in table_configs}


def publish_catalog_tables(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    *,
    schema: str | None = None,
    first_until_run: int = 14,
) -> DataFrame:
    """Publish the current, history and log tables for deals to the catalog and query them by name.

    Ingestion runs twice, first up to ``first_until_run``. Returns each logged deal with its change
    and version counts and, unless deleted, its current state. If ``schema`` is omitted, the tables
    are registered in a new schema.
    """
    schema = schema or f"crm_{uuid.uuid4().hex}"
    objects = [
        {
            "table": {
                "source_table": "deal_changes",
                "destination_catalog": SESSION_CATALOG,
                "destination_schema": schema,
                "destination_table": name,
                "table_configuration": {"scd_type": scd_type},
            }
        }
        for name, scd_type in DEAL_DESTINATIONS.items()
    ]
    landing = LandingReader(spark, data_dir)
    warehouse = Warehouse(spark, target)
    [last_run] = landing.table("deal_changes").agg(F.max("sync_no")).first()
    for until_run in (first_until_run, last_run or 0):
        ingest(
            {"connection_name": "landing", "objects": objects},
            landing,
            warehouse,
            until_run,
        )

    qualified_names = [
        f"{SESSION_CATALOG}.{schema}.{name}" for name in DEAL_DESTINATIONS
    ]
    deals, history, log = map(spark.table, qualified_names)
    version_counts = history.groupBy("deal_id").agg(count("*").alias("version_count"))
    return (
        log.groupBy("deal_id")
        .agg(count("*").alias("log_rows"))
        .join(version_counts, "deal_id", "left")
        .fillna({"version_count": 0})
        .join(
            deals.select("deal_id", "change_id", "stage", "amount"), "deal_id", "left"
        )
    )


def ingest_code_repositories(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Sync each owner's repositories to the latest complete listing.

    Truncated or cyclic listings delete nothing and are recorded in ``repositories_incomplete``.
    """
    [repositories] = _land(
        spark, data_dir, target, "code_hosting", repositories={}
    ).values()
    _, *value_columns = names(REPOSITORIES.fields)
    return repositories.select(
        "scope_key", col("id").alias("repository_id"), "sync_no", *value_columns
    )


def ingest_code_pulls(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Ingest typed pull requests and issue comments; return pull requests with comment counts."""
    tables = _land(
        spark, data_dir, target, "code_hosting", pull_requests={}, comments={}
    )
    issue_number = regexp_extract("issue_url", r"/([^/]*)\z", 1).alias("number_text")
    comment_stats = (
        tables["comments"]
        .groupBy("scope_key", issue_number)
        .agg(count("*").alias("comments"), F.max("updated_at").alias("last_comment_at"))
    )
    pulls = tables["pull_requests"].withColumn(
        "number_text", col("number").cast("string")
    )
    return pulls.join(comment_stats, ["scope_key", "number_text"], "left").select(
        col("id").alias("pull_id"),
        col("scope_key").alias("repository"),
        col("number").alias("pull_number"),
        *(
            "title",
            "state",
            "draft",
            "updated_at",
            "merged_at",
            "author_login",
            "base_ref",
        ),
        zeroifnull("comments").alias("comment_count"),
        "last_comment_at",
    )


def ingest_helpdesk_directory(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Ingest typed helpdesk users and organizations; return users joined to their organization."""
    tables = _land(spark, data_dir, target, "helpdesk", users={}, organizations={})
    organizations = tables["organizations"].select(
        col("id").alias("organization_id"),
        col("name").alias("organization_name"),
        "domain_names",
    )
    non_null_fields = map_filter("user_fields", lambda _, value: value.isNotNull())
    return (
        tables["users"]
        .join(organizations, "organization_id", "left")
        .select(
            col("id").alias("user_id"),
            "updated_at",
            col("name").alias("user_name"),
            *("email", "role", "active", "last_login_at", "organization_id"),
            format_key_value_pairs(non_null_fields).alias("user_fields"),
            *("organization_name", "domain_names"),
        )
    )


def ingest_historian_derived(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    *,
    time: str = "2025-03-15T00:00:00Z",
    summary_type: str = "Total",
    calculation_basis: str = "TimeWeighted",
    summary_duration: str = "1h",
) -> DataFrame:
    """Overwrite the tables holding each tag's latest value, value at ``time`` and summaries."""
    summary_options = {
        "summary_type": summary_type,
        "calculation_basis": calculation_basis,
        "summary_duration": summary_duration,
    }
    table_configs = {"end": {}, "streamset_end": {}, "recorded_at_time": {"time": time}}
    tables = _land(
        spark,
        data_dir,
        target,
        "historian",
        **table_configs,
        streamset_summary=summary_options,
    )
    return union_sources(tables, "table_name").select(
        "table_name",
        "tag_webid",
        "value_time",
        "tag_value",
        "query_time",
        "good",
        "questionable",
    )


def ingest_mailbox_settings(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Overwrite the merged mailbox settings table and return the main settings as flat columns."""
    [settings] = _land(spark, data_dir, target, "mailbox", settings={}).values()
    column_paths = {
        "forwarding_enabled": "auto_forwarding.enabled",
        "forwarding_address": "auto_forwarding.email_address",
        "imap_enabled": "imap.enabled",
        "max_folder_size": "imap.max_folder_size",
        "pop_access_window": "pop.access_window",
        "display_language": "language.display_language",
        "auto_reply": "vacation.enable_auto_reply",
        "reply_subject": "vacation.response_subject",
    }
    columns = [col(path).alias(name) for name, path in column_paths.items()]
    return settings.select("scope_key", "email_address", *columns)


def sync_preset_reports(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    *,
    run_times: Sequence[datetime] = REPORT_RUNS,
) -> DataFrame:
    """Sync two preset reports and one custom report through a single spec with per-report options.

    Daily reports resume from their last stored date; the report without a date is overwritten. A
    scheduler normally passes a single run time; pass several to backfill missed runs.
    """
    warehouse = Warehouse(spark, target)
    for run_time in sorted(run_times):
        ingest(
            build_spec("web", WEB_REPORTS),
            LandingReader(spark, data_dir, run_time=run_time),
            warehouse,
        )
    reports = union_sources(
        {name: warehouse[name].read() for name in WEB_REPORTS}, "table_name"
    )
    return reports.select(
        *("table_name", "property_id", "report_date"),
        coalesce("country", "event_name", "browser").alias("dimension_value"),
        *("active_users", "sessions", "event_count", "run_date"),
    )
