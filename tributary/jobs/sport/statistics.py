"""Fixtures, match statistics, standings and rankings, stored as records with nested entries."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    lit,
    posexplode_outer,
    split,
    struct,
    transform,
)

from tributary.functions.text import non_empty, parse_double, parse_integer, strip
from tributary.functions.times import iso_timestamp
from tributary.jobs.sport.events import make_cached_xml_validator
from tributary.operators.relational import latest, union_sources
from tributary.session import run_concurrently
from tributary.sinks.table import Warehouse
from tributary.sources.landing import LandingReader
from tributary.sources.xml import provenance_columns, build_xml_snapshot

RECORD_COLUMNS = (
    *("competition_id", "season_id", "matchday_id", "match_id", "scope", "record_type"),
    *(
        "group_name",
        "home_team_id",
        "guest_team_id",
        "stadium_id",
        "planned_kickoff_time",
    ),
    "result",
)
ENTRY_TYPES = {
    **dict.fromkeys(("team_id", "team_name", "person_id"), "string"),
    "rank": "int",
    "value": "double",
    **dict.fromkeys(
        ("points", "goals", "goals_against", "shots_at_goal", "passes"), "int"
    ),
    "possession": "double",
    "fouls": "int",
}

_FIELD_NAMES = {"record_type": "type", "group_name": "group"}
_MATCHDAY_KEY = ("competition_id", "season_id", "matchday_id")


@dataclass(frozen=True)
class RecordFeed:
    """An XML feed of ``records`` with nested ``entries``, deduplicated on ``identity`` per file.

    ``parameters`` names the request parameters, which are fallbacks for IDs missing from a record.
    """

    name: str
    records: str
    identity: tuple[str, ...]
    entries: str = ""
    parameters: tuple[str, ...] = (*_MATCHDAY_KEY, "data_scope")

    def land(self, landing: LandingReader, warehouse: Warehouse) -> DataFrame:
        """Overwrite the feed's table from each scope's latest well-formed file, and return it."""
        snapshot = build_xml_snapshot(
            landing.feeds("sport_files", self.name),
            f"//{self.records}",
            forms=("fields", "children", "raw_xml"),
            check=make_cached_xml_validator(warehouse, self.name),
        )
        entry_elements = F.filter(
            "children", lambda child: child["name"] == self.entries.lower()
        )
        entries = transform(
            entry_elements, lambda child: _build_entry_struct(child["fields"])
        ).alias("entries")
        records_df = snapshot.records.select(
            *("scope_key", "record_no", "file_id"),
            *(self._column(name).alias(name) for name in RECORD_COLUMNS),
            entries,
            *provenance_columns(self.parameters),
        )
        deduplicated_df = latest(
            records_df, ["scope_key", *self.identity], ["record_no"]
        )
        tables = {
            self.name: deduplicated_df,
            f"{self.name}_malformed": snapshot.malformed,
        }
        return warehouse.save_all(tables)[self.name]

    def _column(self, name: str) -> Column:
        record_value = _get_field(col("fields"), name)
        if name in self.parameters:
            request_value = get(split("scope_key", "/"), self.parameters.index(name))
            return coalesce(record_value, non_empty(request_value))
        if name == "record_type" and self.records == "Table":
            return coalesce(
                _get_field(col("fields"), "table_type"), record_value, lit("unknown")
            )
        return (
            iso_timestamp(record_value)
            if name == "planned_kickoff_time"
            else record_value
        )


FEEDS = (
    RecordFeed("fixtures", "Fixture|Match", ("match_id",)),
    RecordFeed(
        "statistics", "MatchStatistic", ("scope",), "TeamStatistic", ("match_id",)
    ),
    RecordFeed(
        "standings", "Table", ("matchday_id", "record_type", "group_name"), "Entry"
    ),
    RecordFeed("rankings", "Ranking", ("record_type",), "ListEntry"),
)


def _get_field(fields: Column, column_name: str) -> Column:
    return strip(fields[_FIELD_NAMES.get(column_name, column_name.replace("_", ""))])


def _build_entry_struct(fields: Column) -> Column:
    parsers = {"string": lit, "int": parse_integer, "double": parse_double}
    return struct(
        *(
            parsers[data_type](_get_field(fields, name)).try_cast(data_type).alias(name)
            for name, data_type in ENTRY_TYPES.items()
        )
    )


def ingest_sport_statistics(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Overwrite the fixtures, statistics, standings and rankings tables, with provenance columns.

    Returns one row per entry across all four tables, plus one for each record without entries.
    """
    landing = LandingReader(spark, data_dir)
    warehouse = Warehouse(spark, target)
    feed_dfs = run_concurrently(
        spark, [partial(feed.land, landing, warehouse) for feed in FEEDS]
    )
    union_df = union_sources(
        {feed.name: df for feed, df in zip(FEEDS, feed_dfs, strict=True)}, "feed"
    )
    return union_df.select(
        "*", posexplode_outer("entries").alias("entry_no", "entry")
    ).select(
        "feed",
        "scope_key",
        "record_no",
        "entry_no",
        "file_id",
        *RECORD_COLUMNS,
        "entry.*",
    )
