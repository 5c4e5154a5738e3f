"""DuckDB SQL equivalents of the position frame jobs."""

from tributary.jobs.sport.movement import EFFORT_BANDS, PITCH_ZONES

_PLAYER_FRAMES = """(
    SELECT DISTINCT * REPLACE (if(isfinite(speed_kmh), speed_kmh, NULL) AS speed_kmh),
           coalesce(isfinite(x) AND isfinite(y), false) AS placed
    FROM track_frames WHERE team_id <> 'BALL')"""
_TRACK_WINDOW = "WINDOW track AS (PARTITION BY match_id, game_section, team_id, person_id ORDER BY frame_no)"
_STEP_DISTANCE = "coalesce(sqrt((x - lag(x) OVER track) ** 2 + (y - lag(y) OVER track) ** 2), 0) AS step"
_FRAME_DISTANCES = f"""(
    (SELECT *, {_STEP_DISTANCE} FROM {_PLAYER_FRAMES} WHERE placed {_TRACK_WINDOW})
    UNION ALL SELECT *, 0 FROM {_PLAYER_FRAMES} WHERE NOT placed)"""


def _banded_frames_query(band_expr: str, condition: str = "true") -> str:
    return f"""(
        SELECT *, {_STEP_DISTANCE}, band IS DISTINCT FROM lag(band) OVER track AS enters
        FROM (SELECT *, ({band_expr})::INT AS band FROM {_PLAYER_FRAMES} WHERE placed AND {condition})
        {_TRACK_WINDOW})"""


def _is_record(*scope_columns: str) -> str:
    scope_condition = "".join(
        f" AND earlier.{name} = result.{name}" for name in scope_columns
    )
    return f"""NOT EXISTS (
        FROM results earlier WHERE earlier.achieved_at < result.achieved_at
        AND earlier.top_speed_kmh >= result.top_speed_kmh {scope_condition})"""


PACKED_TRACKS = """
    SELECT match_id, game_section, team_id, person_id, count(*) AS frame_count,
           min(frame_no) AS first_frame_no, max(frame_no) AS last_frame_no,
           to_json(list(json_merge_patch('{}', json_object(
               'N', frame_no, 'X', if(isfinite(x), x, NULL), 'Y', if(isfinite(y), y, NULL),
               'S', if(isfinite(speed_kmh), speed_kmh, NULL))) ORDER BY frame_no))::VARCHAR
               AS frames_json
    FROM (SELECT DISTINCT * FROM track_frames) GROUP BY ALL"""

MOVEMENT = f"""
    SELECT match_id, team_id, person_id, sum(step) AS distance_m, avg(speed_kmh) AS mean_speed_kmh,
           max(speed_kmh) AS top_speed_kmh
    FROM {_FRAME_DISTANCES} GROUP BY match_id, team_id, ROLLUP (person_id)"""

SPEED_BANDS = f"""
    SELECT match_id, team_id, person_id, band AS band_no, count(*) FILTER (enters) AS entries,
           sum(step) AS distance_m,
           sum(step) / nullif(sum(sum(step)) OVER (PARTITION BY match_id, team_id, person_id), 0)
               AS distance_share
    FROM {_banded_frames_query("least(floor(speed_kmh / 6), 4) + 1", "speed_kmh >= 0")}
    GROUP BY match_id, team_id, person_id, band"""

_ZONE_ID = """4 * ((x >= -17.5)::INT + (x >= 17.5)::INT)
    + (y >= -17)::INT + (y >= 0)::INT + (y >= 17)::INT + 1"""

ZONE_ENTRIES = f"""
    SELECT match_id, team_id, band AS zone_id, count(*) AS frame_count,
           count(*) FILTER (enters) AS entries,
           entries / sum(entries) OVER (PARTITION BY match_id, team_id) AS entry_share
    FROM {_banded_frames_query(_ZONE_ID)} GROUP BY match_id, team_id, band"""

TOP_SPEED_RECORDS = f"""
    WITH results AS (
        SELECT season_id, match_id, team_id, person_id, max(speed_kmh) AS top_speed_kmh,
               first(frame_time ORDER BY speed_kmh DESC, frame_time) AS achieved_at
        FROM {_PLAYER_FRAMES} WHERE speed_kmh IS NOT NULL GROUP BY ALL)
    SELECT *, {_is_record("person_id")} AS personal_best,
           {_is_record("team_id", "season_id")} AS team_season_record,
           {_is_record("season_id")} AS season_record, {_is_record()} AS overall_record
    FROM results result"""

LEADERBOARDS = f"""
    WITH steps AS (FROM {_FRAME_DISTANCES}),
    scores AS (
        SELECT season_id, matchday, entity_kind, unnest(['distance', 'top_speed']) AS metric,
               entity_id, unnest([floor(sum(step) + 0.5), max(speed_kmh)]) AS score
        FROM (SELECT *, 'player' AS entity_kind, person_id AS entity_id FROM steps
              UNION ALL SELECT *, 'team', team_id FROM steps)
        GROUP BY season_id, entity_kind, entity_id, ROLLUP (matchday))
    SELECT *, rank() OVER (
               PARTITION BY season_id, matchday, entity_kind, metric ORDER BY score DESC)::INT
                   AS rank_no
    FROM scores WHERE score IS NOT NULL QUALIFY rank_no <= 50"""


def _bands_to_sql_values(bands: dict[str, tuple]) -> str:
    def format_bound(value: float | None) -> str:
        return f"{'NULL' if value is None else value}::DOUBLE"

    return ", ".join(
        f"('{name}', {', '.join(map(format_bound, bounds))})"
        for name, bounds in bands.items()
    )


_BAND_AGGREGATES = """count(*) AS frame_count, count(*) FILTER (was_inside IS NOT TRUE) AS entries,
           sum(step) AS distance_m"""

PITCH_ZONE_TOTALS = f"""
    WITH zones (zone, from_x, to_x, from_y, to_y) AS (VALUES {_bands_to_sql_values(PITCH_ZONES)}),
    judged AS (
        SELECT *, {_STEP_DISTANCE}, lag(is_inside) OVER track AS was_inside
        FROM (SELECT *, (x < from_x OR x >= to_x OR y < from_y OR y >= to_y) IS NOT TRUE
                     AS is_inside
              FROM {_PLAYER_FRAMES}, zones WHERE placed)
        {_TRACK_WINDOW.replace("person_id", "person_id, zone")})
    SELECT match_id, team_id, zone, {_BAND_AGGREGATES} FROM judged WHERE is_inside GROUP BY ALL"""

PERSONAL_BAND_TOTALS = f"""
    WITH shares (band, low, high) AS (VALUES {_bands_to_sql_values(EFFORT_BANDS)}),
    bands AS (
        SELECT season_id, person_id, band, low * max(speed_kmh) AS from_kmh,
               high * max(speed_kmh) AS to_kmh
        FROM {_PLAYER_FRAMES}, shares GROUP BY season_id, person_id, band, low, high
        HAVING max(speed_kmh) > 0),
    judged AS (
        SELECT *, {_STEP_DISTANCE}, lag(is_inside) OVER track AS was_inside
        FROM (SELECT *, (speed_kmh < from_kmh OR speed_kmh >= to_kmh) IS NOT TRUE AS is_inside
              FROM {_PLAYER_FRAMES} JOIN bands USING (season_id, person_id)
              WHERE placed AND speed_kmh IS NOT NULL)
        {_TRACK_WINDOW.replace("person_id", "person_id, band")})
    SELECT match_id, team_id, person_id, band, from_kmh, to_kmh, {_BAND_AGGREGATES}
    FROM judged WHERE is_inside GROUP BY ALL"""
