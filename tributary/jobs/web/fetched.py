"""Reports fetched from a web analytics service, as pages of positional rows per property."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tributary.operators.snapshots import get_latest_snapshot
from tributary.plans.profile import Mode, Profile
from tributary.sinks.table import Warehouse
from tributary.sources.formats import ReportLayout, parse_report_rows
from tributary.sources.landing import LandingReader
from tributary.sources.payloads import parse_pages

ENGAGEMENT_BY_COUNTRY = ReportLayout(
    dimensions=("date", "country"),
    metrics={
        "activeUsers": "TYPE_INTEGER",
        "sessions": "TYPE_INTEGER",
        "engagementRate": "TYPE_FLOAT",
    },
)


def report_profile(report_name: str, layout: ReportLayout) -> Profile:
    """Build the ingestion profile for a fetched report.

    Daily reports use CDC mode because the service restates recent days. Their rows have no version
    column, so the most recently landed page takes precedence. Other reports are fully overwritten.
    """
    is_daily = "date" in layout.dimensions

    def read_report_rows(landing: LandingReader) -> DataFrame:
        raw_df = landing.feeds("api_pages", f"web.{report_name}")
        pages_df = (
            parse_pages(raw_df)
            if is_daily
            else get_latest_snapshot(raw_df, "sync_no", parse_pages)
        )
        return parse_report_rows(
            pages_df, layout, [col("scope_key").alias("property_id"), "page_id"]
        )

    mode = Mode.CDC if is_daily else Mode.SNAPSHOT
    keys = ("property_id", *layout.key)
    return Profile(
        f"web_{report_name}",
        read_report_rows,
        mode,
        keys,
        cursor="page_id",
        ties=("page_id", "row_no"),
    )


def ingest_web_reports(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    *,
    layout: ReportLayout = ENGAGEMENT_BY_COUNTRY,
) -> DataFrame:
    """Ingest the report rows of all properties into one table, upserting restated days."""
    profile = report_profile("report", layout)
    return profile.land(LandingReader(spark, data_dir), Warehouse(spark, target)).drop(
        *profile.ties
    )
