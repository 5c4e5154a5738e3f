"""Jobs for the deals CDC feed, where archiving a deal is treated as a delete."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, explode_outer, when

from tributary.functions.times import DAY, Grid, utc
from tributary.operators.changes import DELETED_COLUMN, classify_change_effects, scd1
from tributary.operators.relational import union_all
from tributary.operators.reshape import collect_association_arrays
from tributary.operators.summaries import balances_over_time
from tributary.operators.tombstones import CHANGED_AT, mark_deletes
from tributary.plans.profile import Mode, Profile
from tributary.sinks.merge import apply_backlog, apply_changes
from tributary.sinks.table import Warehouse
from tributary.sources.landing import LandingReader

DEAL_VALUE_COLUMNS = ("deal_name", "stage", "amount", "owner_id", "company_id")
MIDNIGHT_GRID = Grid(utc("2025-03-01"), utc("2025-03-30"), DAY)

_CURRENT_COLUMNS = ("deal_id", "change_id", "updated_at", *DEAL_VALUE_COLUMNS)
_HISTORY_COLUMNS = ("deal_id", "valid_from", "valid_to", *DEAL_VALUE_COLUMNS)


def deal_changes(landing: LandingReader) -> DataFrame:
    """Return deal upserts and deletes. Deletes without ``archived_at`` use ``updated_at``."""
    return mark_deletes(
        landing.table("deal_changes"),
        marker=col("archived"),
        deleted_at=coalesce("archived_at", "updated_at"),
        updated_at=col("updated_at"),
    )


DEALS = Profile(
    "deals",
    rows=lambda landing: deal_changes(landing).filter(~col(DELETED_COLUMN)),
    deletes=lambda landing: deal_changes(landing).filter(col(DELETED_COLUMN)),
    mode=Mode.CDC_WITH_DELETES,
    keys=("deal_id",),
    cursor=CHANGED_AT,
    ties=("change_id",),
    tracked=(*DEAL_VALUE_COLUMNS, "contact_ids"),
)
DEALS_WITHOUT_DELETES = replace(
    DEALS,
    name="deals_ever_seen",
    mode=Mode.CDC,
    deletes=None,
    tracked=DEAL_VALUE_COLUMNS,
)


def ingest_cdc_current(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Ingest the latest upsert for each deal (SCD Type 1), ignoring deletes."""
    deals = DEALS_WITHOUT_DELETES.land(
        LandingReader(spark, data_dir), Warehouse(spark, target)
    )
    return deals.select(*_CURRENT_COLUMNS)


def ingest_cdc_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Ingest deal history (SCD Type 2), ignoring deletes so validity intervals have no gaps."""
    profile = replace(
        DEALS_WITHOUT_DELETES, name="deals_ever_seen_history", history=True
    )
    versions = profile.land(LandingReader(spark, data_dir), Warehouse(spark, target))
    return versions.select(*_HISTORY_COLUMNS)


def ingest_cdc_deletes_current(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Apply the upsert and delete streams to one table (SCD Type 1) and return active deals."""
    return DEALS.land(LandingReader(spark, data_dir), Warehouse(spark, target)).select(
        *_CURRENT_COLUMNS
    )


def ingest_cdc_deletes_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Ingest deal history (SCD Type 2), leaving a validity gap while a deal is deleted."""
    profile = replace(
        DEALS, name="deals_history", history=True, tracked=DEAL_VALUE_COLUMNS
    )
    versions = profile.land(LandingReader(spark, data_dir), Warehouse(spark, target))
    return versions.select(*_HISTORY_COLUMNS)


def merge_change_batch(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    *,
    after_run: int = 25,
) -> DataFrame:
    """Merge the runs after ``after_run`` into the deals table and report the effect on each deal.

    If the table does not exist, it is first initialized from the runs up to ``after_run``.
    """
    changes = deal_changes(LandingReader(spark, data_dir))
    table = Warehouse(spark, target)[DEALS.name]
    if not table.exists:
        apply_changes(table, changes.filter(col("sync_no") <= after_run), DEALS.rules)
    previous_state = table.state()
    batch = changes.filter(col("sync_no") > after_run)
    apply_changes(table, batch, DEALS.rules)
    live_values = [
        when(col("is_live"), col(name)).alias(name) for name in ("stage", "amount")
    ]
    effects = classify_change_effects(previous_state, table.state(), batch, DEALS.rules)
    return effects.select("deal_id", "effect", "change_id", "is_live", *live_values)


def merge_backlog_by_key(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    *,
    after_run: int = 14,
    steps: int = 4,
) -> DataFrame:
    """Merge all runs after ``after_run`` into the deal history, one key range at a time.

    Each step reads only its own key range of the table. If the table does not exist, it is first
    initialized from the runs up to ``after_run``.
    """
    changes = deal_changes(LandingReader(spark, data_dir))
    table = Warehouse(spark, target)["deals_history"]
    rules = replace(DEALS.rules, tracked=DEAL_VALUE_COLUMNS)
    is_backlog = col("sync_no") > after_run
    if not table.exists:
        apply_changes(table, changes.filter(~is_backlog), rules, history=True)
    apply_backlog(table, changes.filter(is_backlog), rules, steps, history=True)
    return table.read().select(*_HISTORY_COLUMNS)


def company_associations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IDs of active deals and their contacts for every company in the change feed."""
    changes = deal_changes(LandingReader(spark, data_dir)).select(
        "deal_id", "change_id", CHANGED_AT, DELETED_COLUMN, "company_id", "contact_ids"
    )
    associations = scd1(changes, DEALS.rules).select(
        "company_id", "deal_id", explode_outer("contact_ids").alias("contact_id")
    )
    edges = union_all([associations, changes.select("company_id").distinct()]).dropna(
        subset="company_id"
    )
    return collect_association_arrays(
        edges, "company_id", {"deal_ids": "deal_id", "contact_ids": "contact_id"}
    )


def deal_stage_balances(
    spark: SparkSession, data_dir: str, *, at: Grid = MIDNIGHT_GRID
) -> DataFrame:
    """Return the deal count and total amount per stage as of each ``at`` time (default: midnight)."""
    changes = deal_changes(LandingReader(spark, data_dir))
    balances = balances_over_time(changes, DEALS.rules, at, "stage", "amount")
    return balances.withColumnsRenamed({"count": "deal_count", "total": "total_amount"})
