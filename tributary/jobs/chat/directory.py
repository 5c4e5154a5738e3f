"""Ingest the directory of teams, channels and members, available only as full snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tributary.operators.snapshots import get_latest_snapshot, collect_run_numbers
from tributary.plans import profile
from tributary.plans.profile import Mode, Profile
from tributary.sinks.merge import apply_snapshot, apply_snapshots
from tributary.sinks.table import Warehouse
from tributary.sources.landing import LandingReader

ENTITY_KEY = ("kind", "entity_id")
SNAPSHOT = "snapshot_no"


def newest_directory(landing: LandingReader) -> DataFrame:
    return get_latest_snapshot(landing.table("chat_snapshots"), SNAPSHOT).drop(SNAPSHOT)


def all_directories(landing: LandingReader) -> DataFrame:
    return landing.table("chat_snapshots").withColumnRenamed(SNAPSHOT, profile.SNAPSHOT)


DIRECTORY = Profile(
    "directory",
    newest_directory,
    Mode.SNAPSHOT,
    keys=ENTITY_KEY,
    listings=all_directories,
)


def ingest_snapshot_current(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Sync the directory table to the latest snapshot and return each entity's change type.

    If the table does not exist, it is first initialized from the previous snapshot.
    """
    snapshots_df = LandingReader(spark, data_dir).table("chat_snapshots")
    previous_no, latest_no = [None, None, *collect_run_numbers(snapshots_df, SNAPSHOT)][
        -2:
    ]

    def get_snapshot(snapshot_no: int | None) -> DataFrame:
        return (
            snapshots_df.filter(col(SNAPSHOT) == snapshot_no).drop(SNAPSHOT).distinct()
        )

    table = Warehouse(spark, target)[DIRECTORY.name]
    if not table.exists:
        table.replace(get_snapshot(previous_no))
    return apply_snapshot(table, get_snapshot(latest_no), ENTITY_KEY)


def ingest_snapshot_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Maintain an SCD Type 2 history of each entity, with snapshot numbers as validity bounds."""
    table = Warehouse(spark, target)["directory_history"]
    apply_snapshots(
        table,
        LandingReader(spark, data_dir).table("chat_snapshots"),
        ENTITY_KEY,
        SNAPSHOT,
    )
    return table.read()
