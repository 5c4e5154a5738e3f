"""Normalize deletes from several sources to one tombstone schema for downstream consumers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tributary.functions.coerce import as_text
from tributary.functions.json import Json
from tributary.jobs.chat.messages import message_changes
from tributary.jobs.crm.deals import deal_changes
from tributary.jobs.crm.modules import MODULE_PREFIX, module_changes
from tributary.operators.relational import union_all
from tributary.operators.tombstones import extract_tombstones
from tributary.sources.landing import LandingReader
from tributary.sources.payloads import parse_records


def tombstones_from_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a tombstone for each deal archival, chat message removal or module record deletion."""
    landing = LandingReader(spark, data_dir)
    module_records = parse_records(
        landing.table("source_records").filter(col("feed").startswith(MODULE_PREFIX))
    )
    tombstones = [
        extract_tombstones(deal_changes(landing), lit("deals"), col("deal_id")),
        extract_tombstones(message_changes(landing), lit("chat"), col("message_id")),
        extract_tombstones(
            module_changes(module_records), col("feed"), as_text(Json("record")["id"])
        ),
    ]
    return union_all(tombstones).distinct()
