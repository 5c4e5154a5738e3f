"""Ingest downloaded images, keyed by a ``scope_key`` of the form ``study/series/instance``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, when

from tributary.functions.multipart import extract_first_part
from tributary.functions.text import matching
from tributary.session import materialize
from tributary.sinks.blobs import write_blobs
from tributary.sinks.table import Warehouse
from tributary.sources.landing import LandingReader

_UID_PATH_PATTERN = r"\d[\d.]*/\d[\d.]*/\d[\d.]*"


def ingest_imaging_files(
    spark: SparkSession, data_dir: str, target: str | None = None, *, root: str
) -> DataFrame:
    """Write each instance's latest download under ``root`` and record it in a manifest.

    Downloads already in the manifest for this root are not read or written again. If a download
    failed, or its key is not three UIDs and is therefore unsafe as a path, no file is written and
    its manifest row contains nulls.
    """
    downloads_df = LandingReader(spark, data_dir).files("imaging.files")
    manifest = Warehouse(spark, target)["image_manifest"]
    root = str(root or "")
    is_incremental = manifest.marks.get("root") == root
    pending_df = (
        downloads_df.groupBy("scope_key")
        .agg(F.max("file_id").alias("file_id"))
        .select("file_id")
    )
    pending_df = materialize(
        pending_df.join(manifest.read(), "file_id", "left_anti")
        if is_incremental
        else pending_df
    )
    # File IDs increase in arrival order, so this lower bound lets the scan skip older files.
    recent_df = downloads_df.filter(
        col("file_id") >= pending_df.agg(F.min("file_id")).first()[0]
    )
    extension = when(col("content_type").contains("image/jpeg"), ".jpg").otherwise(
        ".dcm"
    )
    images_df = recent_df.join(pending_df, "file_id", "left_semi").select(
        "scope_key",
        "file_id",
        concat(matching(col("scope_key"), _UID_PATH_PATTERN), extension).alias(
            "file_path"
        ),
        extract_first_part(col("content"), col("content_type")).alias("payload"),
    )
    if is_incremental:
        manifest.patch(materialize(write_blobs(images_df, root)), ["scope_key"])
    else:
        manifest.replace(write_blobs(images_df, root), {"root": root})
    return manifest.read().drop("file_id")
