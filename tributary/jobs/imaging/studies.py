"""Decode studies and series from JSON objects keyed by DICOM tags."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce

from tributary.functions.coerce import names, project
from tributary.functions.json import Json
from tributary.plans.profile import Profile
from tributary.sinks.table import Warehouse
from tributary.sources.formats import (
    all_texts,
    first_integer,
    person_name,
    dicom_tag_field,
)
from tributary.sources.landing import LandingReader
from tributary.sources.payloads import explode_page_records

# Output columns mapped to their standard DICOM tags.
STUDY_UID = dicom_tag_field("study_uid", "0020000D")
STUDY_DATE = dicom_tag_field("study_date", "00080020")
SERIES_UID = dicom_tag_field("series_uid", "0020000E")
STUDY_FIELDS = (
    STUDY_UID,
    STUDY_DATE,
    dicom_tag_field("patient_id", "00100020"),
    dicom_tag_field("patient_name", "00100010", person_name),
    dicom_tag_field("modalities", "00080061", all_texts),
    dicom_tag_field("instance_count", "00201208", first_integer),
)
STUDY_DETAIL_FIELDS = (
    dicom_tag_field("study_time", "00080030"),
    dicom_tag_field("accession_number", "00080050"),
    dicom_tag_field("study_description", "00081030"),
    dicom_tag_field("series_count", "00201206", first_integer),
)
SERIES_FIELDS = (
    SERIES_UID,
    STUDY_UID,
    dicom_tag_field("modality", "00080060"),
    dicom_tag_field("series_number", "00200011", first_integer),
)

# Columns that define the ingestion order of landed records.
POSITION_COLUMNS = ("page_id", "record_no")


def study_versions(landing: LandingReader) -> DataFrame:
    studies = explode_page_records(landing.pages("imaging.studies"))
    return studies.select(
        *project(Json("record"), STUDY_FIELDS + STUDY_DETAIL_FIELDS), *POSITION_COLUMNS
    )


def decode_series(pages: DataFrame) -> DataFrame:
    """Decode series records.

    Series are requested per study, so a missing ``study_uid`` falls back to the request's scope key.
    """
    series = explode_page_records(pages).select(
        *POSITION_COLUMNS, *project(Json("record"), SERIES_FIELDS), "scope_key"
    )
    return series.withColumn("study_uid", coalesce("study_uid", "scope_key")).drop(
        "scope_key"
    )


STUDIES_PROFILE = Profile(
    "studies",
    study_versions,
    keys=("study_uid",),
    cursor="study_date",
    ties=POSITION_COLUMNS,
    required=("study_uid", "study_date"),
)
SERIES_PROFILE = Profile(
    "series",
    lambda landing: decode_series(landing.pages("imaging.series")),
    keys=("series_uid",),
    cursor="page_id",
    ties=("record_no",),
    required=("series_uid",),
)


def ingest_imaging_studies(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert the latest record for each study into a typed table."""
    return STUDIES_PROFILE.land(
        LandingReader(spark, data_dir), Warehouse(spark, target)
    ).select(names(STUDY_FIELDS))
