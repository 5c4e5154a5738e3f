"""XML feeds ingested as snapshot tables: rosters, fixtures, standings, statistics and rankings.

The provider has many such feeds and they differ only in their :class:`FeedLayout`.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col

from tributary.functions.text import NameStyle, parse_double, parse_integer
from tributary.functions.times import iso_timestamp
from tributary.functions.xml import Xml, get_attribute
from tributary.jobs.sport.events import parse_yes_or_no, make_cached_xml_validator
from tributary.operators.relational import with_columns_evaluated_once, latest
from tributary.sinks.table import Warehouse
from tributary.sources.landing import LandingReader
from tributary.sources.xml import (
    XmlSnapshot,
    provenance_columns,
    surrogate_id,
    build_xml_snapshot,
)


@dataclass(frozen=True)
class FeedLayout:
    """The record path and field-to-column mapping of an XML feed.

    ``fields`` maps each column to its field aliases within the record, and ``inherited`` maps
    columns to field aliases on the record's ancestors. ``parsers`` converts non-string columns.
    Records are deduplicated on ``keys`` within a file, keeping the last one; the default key is
    derived from the record's content. ``parameters`` names the parts of the request's
    ``scope_key``. Files are read from ``feed`` in ``sport_files`` or, if ``feed`` is not set, from
    ``sport.<name>`` in ``export_files``.
    """

    name: str
    path: str
    parameters: Sequence[str]
    fields: Mapping[str, Sequence[str]]
    keys: Sequence[str] = ("row_id",)
    inherited: Mapping[str, Sequence[str]] = field(default_factory=dict)
    parsers: Mapping[str, Callable[[Column], Column]] = field(default_factory=dict)
    feed: str | None = None

    def read(self, landing: LandingReader, **options: Callable) -> XmlSnapshot:
        """Return typed rows with provenance from the latest files, plus the malformed files."""
        if self.feed:
            files_df = landing.feeds("sport_files", self.feed)
        else:
            files_df = landing.files(f"sport.{self.name}")
        forms = ("elements", "raw_xml")
        inherit = bool(self.inherited)
        snapshot = build_xml_snapshot(
            files_df, self.path, forms=forms, inherit=inherit, **options
        )
        record = Xml(col("elements"))
        field_columns = {
            name: record.find(*aliases) for name, aliases in self.fields.items()
        }
        for name, aliases in self.inherited.items():
            field_columns[name] = coalesce(
                *(get_attribute(col("inherited"), alias) for alias in aliases)
            )
        records_df = with_columns_evaluated_once(
            snapshot.records, **field_columns, row_id=surrogate_id()
        ).select(
            "scope_key",
            *field_columns,
            record.attributes.alias("attributes"),
            "record_no",
            "row_id",
            *provenance_columns(self.parameters),
        )
        typed_df = records_df.withColumns(
            {name: parse(col(name)) for name, parse in self.parsers.items()}
        )
        return replace(
            snapshot, records=latest(typed_df, ["scope_key", *self.keys], ["record_no"])
        )

    def land(self, landing: LandingReader, warehouse: Warehouse) -> DataFrame:
        """Overwrite the feed table and its malformed-files table, and return the feed table."""
        snapshot = self.read(
            landing, check=make_cached_xml_validator(warehouse, self.name)
        )
        tables = {
            self.name: snapshot.records,
            f"{self.name}_malformed": snapshot.malformed,
        }
        return warehouse.save_all(tables)[self.name]


def map_columns_to_fields(*field_names: str) -> dict[str, tuple[str]]:
    """Map each field's snake_case column name to the field name as its only alias."""
    return {NameStyle.SPLIT_CAPITALS.of_name(name): (name,) for name in field_names}


def _integer_parsers(*columns: str) -> dict[str, Callable[[Column], Column]]:
    return dict.fromkeys(columns, parse_integer)


_PERSONS = "Object|Person|Individual"
_PERSON_IDS = ("ObjectId", "PersonId")

PLAYERS_LAYOUT = FeedLayout(
    "players",
    f"//{_PERSONS}|Player",
    parameters=("club_id", "season_id"),
    fields={
        "player_id": (*_PERSON_IDS, "PlayerId"),
        **map_columns_to_fields("FirstName", "LastName", "ShirtNumber"),
        "playing_position": ("PositionEN", "Position_ENG"),
        **map_columns_to_fields("LocalPlayer"),
    },
    keys=("player_id",),
    parsers={"local_player": parse_yes_or_no},
)


def _reference_layout(
    name: str, element_names: str, key: str, *aliases: str
) -> FeedLayout:
    return FeedLayout(name, f"//{element_names}", ("scope",), {key: aliases}, (key,))


# Master data. Only the ID is guaranteed; other fields are in each row's `attributes`.
REFERENCE_LAYOUTS = (
    _reference_layout("competitions", "Competition", "competition_id", "CompetitionId"),
    _reference_layout("seasons", "Season", "season_id", "SeasonId"),
    _reference_layout("matchdays", "MatchDay", "matchday_id", "MatchDayId"),
    _reference_layout("stadiums", "Stadium", "stadium_id", "StadiumId"),
    _reference_layout("clubs", "Club", "club_id", "ClubId"),
    _reference_layout(
        "team_officials", f"{_PERSONS}|TeamOfficial|Official", "person_id", *_PERSON_IDS
    ),
    _reference_layout("referees", f"{_PERSONS}|Referee", "person_id", *_PERSON_IDS),
    _reference_layout(
        "suspensions", "Suspension", "suspension_id", "Id", "SuspensionId"
    ),
    _reference_layout("match_information", "MatchInformation", "match_id", "MatchId"),
)
_MATCHDAY_FIELDS = map_columns_to_fields("CompetitionId", "SeasonId", "MatchDayId")
STATISTICS_LAYOUTS = (
    FeedLayout(
        "fixtures_schedule",
        "//Fixture|Match",
        parameters=tuple(_MATCHDAY_FIELDS),
        fields=_MATCHDAY_FIELDS
        | map_columns_to_fields(
            "MatchId", "HomeTeamId", "GuestTeamId", "PlannedKickoffTime", "StadiumId"
        )
        | {"group_name": ("Group",)},
        keys=("match_id",),
        parsers={"planned_kickoff_time": iso_timestamp},
        feed="fixtures",
    ),
    FeedLayout(
        "season_tables",
        "//Entry",
        parameters=("competition_id", "season_id"),
        fields=map_columns_to_fields(
            "TeamId", "TeamName", "Rank", "Points", "Goals", "GoalsAgainst"
        ),
        keys=("match_day_id", "table_type", "group_name", "team_id"),
        inherited=_MATCHDAY_FIELDS
        | {"table_type": ("TableType", "Type"), "group_name": ("Group",)},
        parsers=_integer_parsers("rank", "points", "goals", "goals_against"),
        feed="standings",
    ),
    FeedLayout(
        "match_statistics",
        "//TeamStatistic",
        parameters=("match_id",),
        fields=map_columns_to_fields(
            "TeamId", "ShotsAtGoal", "Passes", "Possession", "Fouls"
        ),
        keys=("scope", "team_id"),
        inherited=_MATCHDAY_FIELDS
        | map_columns_to_fields(
            "MatchId", "HomeTeamId", "GuestTeamId", "Scope", "Result"
        ),
        parsers=_integer_parsers("shots_at_goal", "passes", "fouls")
        | {"possession": parse_double},
        feed="statistics",
    ),
    FeedLayout(
        "rankings",
        "//ListEntry",
        parameters=(*_MATCHDAY_FIELDS, "data_scope"),
        fields=map_columns_to_fields("PersonId", "TeamId", "Rank", "Value"),
        keys=("time_scope", "ranking_type", "person_id", "team_id"),
        inherited=_MATCHDAY_FIELDS
        | map_columns_to_fields("TimeScope", "DataScope")
        | {"ranking_type": ("Type",)},
        parsers={"rank": parse_integer, "value": parse_double},
        feed="rankings",
    ),
)


def ingest_sport_players(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Overwrite the players table with the latest readable roster for each club and season."""
    players_df = PLAYERS_LAYOUT.land(
        LandingReader(spark, data_dir), Warehouse(spark, target)
    )
    return players_df.select("scope_key", *PLAYERS_LAYOUT.fields)
