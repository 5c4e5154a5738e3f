"""Distance, speed, zone and record metrics computed from position frames."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from tributary.functions.columns import finite_or_null
from tributary.operators.ranges import Axis
from tributary.operators.ranking import flag_record_breakers, rank_leaderboards
from tributary.operators.tracking import (
    band_index,
    summarize_by_band_column,
    clean_frames,
    summarize_movement,
    pack_tracks,
    summarize_by_band_table,
)
from tributary.sources.landing import LandingReader

SPEED_BANDS_KMH = (0, 6, 12, 18, 24)
# Boundaries of the pitch thirds and lanes, in metres from the centre spot.
THIRD_CUTS = (-17.5, 17.5)
LANE_CUTS = (-17, 0, 17)
# Overlapping zones as (from_x, to_x, from_y, to_y) in metres from the centre spot.
# None means unbounded.
PITCH_ZONES = {
    "left_half": (None, 0, None, None),
    "right_half": (0, None, None, None),
    "middle_third": (-17.5, 17.5, None, None),
    "left_penalty_area": (-52.5, -36, -20.16, 20.16),
    "right_penalty_area": (36, 52.5, -20.16, 20.16),
    "left_goal_area": (-52.5, -47, -9.16, 9.16),
    "right_goal_area": (47, 52.5, -9.16, 9.16),
    "lower_wing": (None, None, None, -20.16),
    "upper_wing": (None, None, 20.16, None),
    "central_lane": (None, None, -9.16, 9.16),
}
# Bands as fractions of each player's top speed. The high-intensity band includes sprints.
EFFORT_BANDS = {
    "low": (0, 0.3),
    "moderate": (0.3, 0.55),
    "high_intensity": (0.55, None),
    "sprint": (0.8, None),
}

RECORD_SCOPES = {
    "personal_best": ("person_id",),
    "team_season_record": ("team_id", "season_id"),
    "season_record": ("season_id",),
    "overall_record": (),
}

_TEAM_KEY = ("match_id", "team_id")
_PLAYER_KEY = (*_TEAM_KEY, "person_id")


def _read_player_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        LandingReader(spark, data_dir)
        .table("track_frames")
        .filter(col("team_id") != "BALL")
    )


def pack_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per tracked person (or ball) and game section, with ordered frames as JSON."""
    return pack_tracks(LandingReader(spark, data_dir).table("track_frames"))


def movement_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute distance, mean speed and top speed in each match, per player and per team."""
    player_stats_df = summarize_movement(
        clean_frames(_read_player_frames(spark, data_dir)), _PLAYER_KEY
    )
    return player_stats_df.groupingSets([_PLAYER_KEY, _TEAM_KEY], *_PLAYER_KEY).agg(
        F.sum("distance_m").alias("distance_m"),
        try_divide(F.sum("speed_total"), F.sum("speed_count")).alias("mean_speed_kmh"),
        F.max("top_speed_kmh").alias("top_speed_kmh"),
    )


def speed_band_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the entry count and distance covered per match, player and speed band."""
    speed = col("speed_kmh")
    band_no = when(speed >= SPEED_BANDS_KMH[0], band_index(speed, SPEED_BANDS_KMH))
    summary_df = summarize_by_band_column(
        clean_frames(_read_player_frames(spark, data_dir)),
        band_no,
        "band_no",
        _PLAYER_KEY,
    )
    return summary_df.select(
        *_PLAYER_KEY, "band_no", "entries", "distance_m", "distance_share"
    )


def zone_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count player entries into each of the twelve pitch zones, per match and team."""
    num_lanes = len(LANE_CUTS) + 1
    zone_id = (
        num_lanes * band_index(col("x"), THIRD_CUTS)
        + band_index(col("y"), LANE_CUTS)
        + 1
    )
    summary_df = summarize_by_band_column(
        clean_frames(_read_player_frames(spark, data_dir)),
        zone_id,
        "zone_id",
        _TEAM_KEY,
    )
    return summary_df.select(
        *_TEAM_KEY, "zone_id", "frame_count", "entries", "entry_share"
    )


def pitch_zone_summary(
    spark: SparkSession, data_dir: str, *, zones: DataFrame | None = None
) -> DataFrame:
    """Compute frame count, entries and distance per match, team and zone. Zones may overlap.

    ``zones`` has the columns ``zone``, ``from_x``, ``to_x``, ``from_y`` and ``to_y``. If it also
    has ``match_id``, ``game_section`` or ``team_id``, these are used as join keys, so zones can be
    defined separately for each match, section or team.
    """
    axes = [Axis(name, f"from_{name}", f"to_{name}") for name in "xy"]
    if zones is None:
        zones = spark.range(1).select(
            _explode_bands(PITCH_ZONES, "zone", *axes[0][1:3], *axes[1][1:3])
        )
    join_keys = [name for name in (*_TEAM_KEY, "game_section") if name in zones.columns]
    frames_df = clean_frames(_read_player_frames(spark, data_dir))
    return summarize_by_band_table(
        frames_df, zones, axes, [*_TEAM_KEY, "zone"], join_keys
    )


def personal_speed_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute frame count, entries and distance per match, player and relative speed band.

    Bands are scaled to each player's top speed of the season, because fixed bands do not reflect
    that the same speed can be a jog for one player and a sprint for another.
    """
    join_keys = ["season_id", "person_id"]
    raw_df = _read_player_frames(spark, data_dir)
    top_speed = col("top_speed_kmh")
    relative_bands_df = (
        raw_df.groupBy(join_keys)
        .agg(F.max(finite_or_null("speed_kmh")).alias("top_speed_kmh"))
        .filter(top_speed > 0)
        .select("*", _explode_bands(EFFORT_BANDS, "band", "from_kmh", "to_kmh"))
    )
    bands_df = relative_bands_df.withColumns(
        {name: col(name) * top_speed for name in ("from_kmh", "to_kmh")}
    )
    axes = [Axis("speed_kmh", "from_kmh", "to_kmh")]
    group_keys = [*_PLAYER_KEY, "band", "from_kmh", "to_kmh"]
    return summarize_by_band_table(
        clean_frames(raw_df, "season_id"), bands_df, axes, group_keys, join_keys
    )


def _explode_bands(
    bands: Mapping[str, tuple], name_column: str, *bound_columns: str
) -> Column:
    """Return a generator expression that yields one row per band, with its name and bounds."""
    band_structs = [
        struct(lit(band_name), *(lit(bound).cast("double") for bound in bounds))
        for band_name, bounds in bands.items()
    ]
    return inline(array(*band_structs)).alias(name_column, *bound_columns)


def top_speed_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's top speed per match, with personal, team, season and overall record flags."""
    group_keys = ("season_id", *_PLAYER_KEY)
    fastest_frame = F.min(struct((-col("speed_kmh")).alias("slowness"), "frame_time"))
    top_speeds_df = (
        _read_player_frames(spark, data_dir)
        .filter(finite_or_null("speed_kmh").isNotNull())
        .groupBy(*group_keys)
        .agg(
            F.max("speed_kmh").alias("top_speed_kmh"),
            fastest_frame["frame_time"].alias("achieved_at"),
        )
    )
    return flag_record_breakers(
        top_speeds_df, group_keys, "top_speed_kmh", "achieved_at", RECORD_SCOPES
    )


def leaderboards(spark: SparkSession, data_dir: str, *, top: int = 50) -> DataFrame:
    """Rank the top players and teams by distance and by top speed, per matchday and per season.

    Season-level rows have a null ``matchday``.
    """

    def build_entity_struct(kind: str, id_column: str) -> Column:
        return struct(lit(kind).alias("entity_kind"), col(id_column).alias("entity_id"))

    frames_df = clean_frames(
        _read_player_frames(spark, data_dir), "season_id", "matchday"
    )
    leaderboard_keys = ["season_id", "matchday", "entity_kind"]
    scores_df = (
        summarize_movement(frames_df, ["season_id", "matchday", "team_id", "person_id"])
        .withColumn("matchday", explode(array("matchday", lit(None))))
        .select(
            "*",
            inline(
                array(
                    build_entity_struct("player", "person_id"),
                    build_entity_struct("team", "team_id"),
                )
            ),
        )
        .groupBy(*leaderboard_keys, "entity_id")
        .agg(
            F.round(F.sum("distance_m")).alias("distance"),
            F.max("top_speed_kmh").alias("top_speed"),
        )
        .unpivot(
            [*leaderboard_keys, "entity_id"],
            ["distance", "top_speed"],
            "metric",
            "score",
        )
    )
    ranked_df = rank_leaderboards(
        scores_df, [*leaderboard_keys, "metric"], "score", top
    )
    return ranked_df.select(
        *leaderboard_keys, "metric", "entity_id", "score", "rank_no"
    )
