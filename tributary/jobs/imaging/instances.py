"""Ingest imaging instances, enriched with their study date and optional metadata.

A study's date and an instance's metadata may arrive long after the instance itself. Each
micro-batch therefore first updates the state tables for all three feeds, and then re-enriches the
affected instances.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, when

from tributary.functions.coerce import names, project
from tributary.functions.json import Json
from tributary.functions.text import split_once
from tributary.jobs.imaging.studies import (
    POSITION_COLUMNS,
    SERIES_UID,
    STUDY_DATE,
    STUDY_UID,
)
from tributary.operators.changes import change_feed
from tributary.operators.relational import latest, union_all
from tributary.plans.profile import Profile
from tributary.sinks.merge import merge
from tributary.sinks.table import Watermarks, Table, Warehouse
from tributary.sources.formats import first_integer, first_number, dicom_tag_field
from tributary.sources.landing import LandingReader
from tributary.sources.payloads import explode_page_records
from tributary.streaming.runner import Output, run_stream

INSTANCE_FIELDS = (
    dicom_tag_field("instance_uid", "00080018"),
    STUDY_UID,
    SERIES_UID,
    STUDY_DATE,
    dicom_tag_field("instance_number", "00200013", first_integer),
)
SLICE_THICKNESS = dicom_tag_field("slice_thickness", "00180050", first_number)

_METADATA_POSITION_COLUMNS = ("metadata_page_id", "metadata_record_no")


def _read_feed_elements(landing: LandingReader) -> DataFrame:
    """Read the instance-related fields from the instance, study and metadata feeds."""
    pages_df = landing.pages("imaging.instances", "imaging.studies", "imaging.metadata")
    tag_cols = project(Json("record"), (*INSTANCE_FIELDS, SLICE_THICKNESS))
    metadata_col = when(col("feed") == "imaging.metadata", col("record")).alias(
        "metadata"
    )
    return explode_page_records(pages_df).select(
        "feed", "scope_key", *POSITION_COLUMNS, *tag_cols, metadata_col
    )


def _select_listed_instances(elements: DataFrame) -> DataFrame:
    """Select instance records, setting the ``dated_by`` join key to the study UID if undated."""
    scope_study_uid, scope_series_uid = split_once(col("scope_key"), "/")
    return (
        elements.filter(
            (col("feed") == "imaging.instances") & isnotnull("instance_uid")
        )
        .withColumn("study_uid", coalesce("study_uid", scope_study_uid))
        .withColumn("series_uid", coalesce("series_uid", scope_series_uid))
        .select(*names(INSTANCE_FIELDS), *POSITION_COLUMNS)
        .withColumn("dated_by", when(isnull("study_date"), col("study_uid")))
    )


def _select_study_dates(elements: DataFrame) -> DataFrame:
    studies_df = elements.filter(col("feed") == "imaging.studies")
    return (
        studies_df.select("study_uid", "study_date")
        .dropna()
        .toDF("dated_by", "date_of_study")
    )


def _metadata(elements: DataFrame) -> DataFrame:
    return (
        elements.filter((col("feed") == "imaging.metadata") & isnotnull("instance_uid"))
        .select("instance_uid", "slice_thickness", "metadata", *POSITION_COLUMNS)
        .withColumnsRenamed(
            dict(zip(POSITION_COLUMNS, _METADATA_POSITION_COLUMNS, strict=True))
        )
    )


@dataclass(frozen=True)
class _FeedState:
    """State for one feed: the latest row per key, by ``order``, among those ``pick`` selects."""

    pick: Callable[[DataFrame], DataFrame]
    keys: tuple[str, ...]
    order: tuple[str, ...]

    def fold(self, df: DataFrame) -> DataFrame:
        return latest(df, self.keys, self.order)

    def output(self, table: Table) -> Output:
        def upsert_state(batch_df: DataFrame, watermarks: Watermarks) -> None:
            merge(table, self.pick(batch_df), self.keys, self.fold, watermarks)

        return Output(table, upsert_state)


_FEED_STATES = {
    "sightings": _FeedState(
        _select_listed_instances,
        ("instance_uid", "dated_by"),
        ("study_date", *POSITION_COLUMNS),
    ),
    "study_dates": _FeedState(_select_study_dates, ("dated_by",), ("date_of_study",)),
    "metadata": _FeedState(_metadata, ("instance_uid",), _METADATA_POSITION_COLUMNS),
}


def enrich_instances(
    sightings: DataFrame, study_dates: DataFrame, metadata: DataFrame
) -> DataFrame:
    """Fill null dates from the parent study and left join the instance metadata."""
    dated_df = sightings.filter(isnull("dated_by"))
    backfilled_df = sightings.join(study_dates, "dated_by").withColumn(
        "study_date", col("date_of_study")
    )
    return (
        union_all([dated_df, backfilled_df])
        .drop("dated_by", "date_of_study")
        .join(metadata, "instance_uid", "left")
        .withColumn("has_metadata", isnotnull("metadata_page_id"))
    )


def _build_enriched_instances(landing: LandingReader) -> DataFrame:
    elements = _read_feed_elements(landing)
    return enrich_instances(
        **{
            name: state.fold(state.pick(elements))
            for name, state in _FEED_STATES.items()
        }
    )


class _EnrichedProfile(Profile):
    """A profile that enriches each micro-batch from the state tables before writing it."""

    def land(
        self, source: LandingReader, warehouse: Warehouse, *side_outputs: Output
    ) -> DataFrame:
        table = self._open(warehouse)
        state_tables = {name: warehouse[f"{self.name}_{name}"] for name in _FEED_STATES}

        def enrich_batch(batch_df: DataFrame, watermarks: Watermarks) -> None:
            state_dfs = {
                name: state_table.read() for name, state_table in state_tables.items()
            }
            if table.exists:
                sightings = state_dfs["sightings"]
                date_updates_df = sightings.join(
                    _select_study_dates(batch_df).distinct(), "dated_by", "left_semi"
                )
                affected_uids_df = (
                    union_all([batch_df, date_updates_df])
                    .select("instance_uid")
                    .distinct()
                )
                state_dfs["sightings"] = sightings.join(
                    affected_uids_df, "instance_uid", "left_semi"
                )
            self.output(table).write(
                change_feed(enrich_instances(**state_dfs)), watermarks
            )

        run_stream(
            _read_feed_elements(source.as_stream()),
            [
                _FEED_STATES[name].output(state_table)
                for name, state_table in state_tables.items()
            ],
            [Output(table, enrich_batch), *side_outputs],
            cache=True,
        )
        return table.read()


INSTANCES_PROFILE = _EnrichedProfile(
    "instances",
    _build_enriched_instances,
    keys=("instance_uid",),
    cursor="study_date",
    ties=POSITION_COLUMNS + _METADATA_POSITION_COLUMNS,
)


def ingest_imaging_instances(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert the latest record for each instance, enriched with its study date and metadata."""
    instances_df = INSTANCES_PROFILE.land(
        LandingReader(spark, data_dir), Warehouse(spark, target)
    )
    return instances_df.select(
        *names(INSTANCE_FIELDS), "has_metadata", "slice_thickness"
    )
