"""Asset hierarchy jobs. Elements form a tree, and each measurement point belongs to an element."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, coalesce, col, count, desc, lit, substring_index

from tributary.functions.text import trim_to_null, non_empty, strip
from tributary.operators import reshape
from tributary.operators.hierarchy import flatten_hierarchy, roll_up
from tributary.operators.ranking import number_rows
from tributary.operators.series import SAMPLE_KEY, TAG_COLUMN
from tributary.sinks.table import Warehouse
from tributary.sources.landing import LandingReader


def _assets_of_kind(landing: LandingReader, kind: str) -> DataFrame:
    return landing.table("plant_assets").filter(col("kind") == kind)


def elements(landing: LandingReader) -> DataFrame:
    return _assets_of_kind(landing, "element").select(
        col("webid").alias("node"),
        non_empty(col("parent_webid")).alias("parent"),
        col("asset_name").alias("name"),
    )


def points(landing: LandingReader) -> DataFrame:
    """Return each point's tag and parent ``element``."""
    return (
        _assets_of_kind(landing, "point")
        .select("webid", "parent_webid")
        .toDF(TAG_COLUMN, "element")
    )


def element_hierarchy(landing: LandingReader) -> DataFrame:
    hierarchy_df = flatten_hierarchy(elements(landing)).fillna({"parent": ""})
    return hierarchy_df.toDF(
        "webid", "parent_webid", "depth", "root_webid", "element_path"
    )


def asset_links(landing: LandingReader) -> DataFrame:
    passthrough_cols = [col("kind").alias("entity_type"), "webid"]
    return reshape.explode_links(
        landing.table("plant_assets"), "links", passthrough_cols
    )


def point_types(landing: LandingReader) -> DataFrame:
    first_word = substring_index(trim_to_null(col("descriptor_text")), " ", 1)
    grouped_points = _assets_of_kind(landing, "point").groupBy(
        coalesce(first_word, lit("Unknown")).alias("point_type"),
        coalesce(strip(col("engineering_units")), lit("")).alias("engineering_units"),
    )
    order_by = [desc("count_points"), asc("point_type"), asc("engineering_units")]
    return number_rows(grouped_points.agg(count("*").alias("count_points")), order_by)


def ingest_historian_hierarchy(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Overwrite the hierarchy table with each element's parent, depth, root and path."""
    return Warehouse(spark, target).save(
        "hierarchy", element_hierarchy(LandingReader(spark, data_dir))
    )


def asset_subtree_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up element, point and sample counts and the latest sample time for each subtree."""
    landing = LandingReader(spark, data_dir)
    tag_stats_df = (
        landing.table("tag_samples")
        .select(*SAMPLE_KEY)
        .distinct()
        .groupBy(TAG_COLUMN)
        .agg(count("*").alias("samples"), F.max("sample_time").alias("last"))
    )
    element_stats_df = (
        points(landing)
        .join(tag_stats_df, TAG_COLUMN, "left")
        .groupBy(col("element").alias("node"))
        .agg(
            count("*").alias("point_count"),
            F.sum("samples").alias("sample_count"),
            F.max("last").alias("last_sample_time"),
        )
    )
    nodes_df = (
        elements(landing)
        .join(element_stats_df, "node", "left")
        .withColumn("element_count", lit(1))
    )
    measures = {"element_count": F.sum, "point_count": F.sum, "sample_count": F.sum}
    totals_df = roll_up(nodes_df.fillna(0), {**measures, "last_sample_time": F.max})
    return totals_df.withColumnRenamed("node", "webid")


def point_type_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count points by the first word of their descriptor and their unit, ranked by frequency."""
    return point_types(LandingReader(spark, data_dir))


def explode_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the links of all elements and points into one row per link."""
    return asset_links(LandingReader(spark, data_dir))
