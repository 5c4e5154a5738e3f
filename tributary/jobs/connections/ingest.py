"""Entry point for spec-driven ingestion."""

from collections.abc import Mapping, Sequence
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tributary.jobs.connections.families import SOURCE_FAMILIES
from tributary.plans.generic import connector_profile
from tributary.plans.spec import Spec, SpecError, ingest_tables
from tributary.sinks.table import Warehouse
from tributary.sources.connector import ConnectorSource
from tributary.sources.landing import LandingReader

DEFAULT_SPEC = {
    "connection_name": "landing",
    "objects": [
        {"table": {"source_table": "deal_changes", "destination_table": "deals"}},
        {
            "table": {
                "source_table": "deal_changes",
                "destination_table": "company_deals",
                "table_configuration": {
                    "primary_keys": ["company_id"],
                    "sequence_by": "change_id",
                },
            }
        },
        {
            "table": {
                "source_table": "deal_changes",
                "destination_table": "deal_log",
                "table_configuration": {"scd_type": "APPEND_ONLY"},
            }
        },
        {"table": {"source_table": "chat_snapshots", "destination_table": "directory"}},
        {"table": {"source_table": "tag_samples", "destination_table": "samples"}},
    ],
}


def ingest(
    spec: Mapping[str, Any],
    source: LandingReader | ConnectorSource,
    warehouse: Warehouse,
    until_run: int | None = None,
    publish_in: Sequence[str] = (),
) -> DataFrame:
    """Ingest the tables in a spec from the landing zone or through a connector.

    See :mod:`tributary.plans.spec` for the format. Returns one row per destination. For the
    landing zone, ``until_run`` ingests the runs up to that ``sync_no`` instead of all new files.
    """
    parsed_spec = Spec.parse(spec)
    if isinstance(source, ConnectorSource):
        resolve_profile = partial(connector_profile, source)
        return ingest_tables(
            parsed_spec, source, resolve_profile, warehouse, publish_in=publish_in
        )
    if parsed_spec.connection_name not in SOURCE_FAMILIES:
        raise SpecError(
            f"Unknown connection {parsed_spec.connection_name!r}; use one of {sorted(SOURCE_FAMILIES)}"
        )
    resolve_profile = partial(
        SOURCE_FAMILIES[parsed_spec.connection_name].profile, source
    )
    return ingest_tables(
        parsed_spec, source, resolve_profile, warehouse, until_run, publish_in
    )


def ingest_spec(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    *,
    spec: Mapping[str, Any] = DEFAULT_SPEC,
    publish_in: Sequence[str] = (),
) -> DataFrame:
    """Ingest each table in a spec using its ingestion mode, and return the row counts."""
    return ingest(
        spec,
        LandingReader(spark, data_dir),
        Warehouse(spark, target),
        publish_in=publish_in,
    )
