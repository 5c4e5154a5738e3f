"""DuckDB SQL equivalents of the historian jobs."""

from tributary.jobs.sql import elements, instant, qualify_latest, number, pages, text

_START = "TIMESTAMPTZ '2025-03-01 00:00:00Z'"
_END = "TIMESTAMPTZ '2025-03-29 00:00:00Z'"

_USABLE_SAMPLES = f"""(
    SELECT tag_webid, sample_time, reading FROM tag_samples
    {qualify_latest("tag_webid, sample_time", "ingested_at")} AND good IS NOT FALSE
    AND isfinite(reading))"""
_SEGMENTS = f"""(
    SELECT *, lead(sample_time) OVER tag AS next_time, lead(reading) OVER tag AS next_reading
    FROM {_USABLE_SAMPLES} WINDOW tag AS (PARTITION BY tag_webid ORDER BY sample_time))"""
_CURRENT_FRAMES = f"""(
    FROM event_frames {qualify_latest("frame_webid", "ingested_at")} AND start_time IS NOT NULL)"""
_FRAME_POINTS = f"""(
    SELECT frame_webid, webid AS tag_webid, start_time, end_time
    FROM {_CURRENT_FRAMES} JOIN plant_assets ON kind = 'point' AND parent_webid = primary_webid)"""
_ASSET_TREE_CTE = """
    WITH RECURSIVE tree AS (
        SELECT webid, '' AS parent_webid, [webid] AS line, coalesce(asset_name, '') AS element_path
        FROM plant_assets WHERE kind = 'element' AND coalesce(plant_assets.parent_webid, '') = ''
        UNION ALL
        SELECT a.webid, a.parent_webid, list_append(line, a.webid),
               element_path || '/' || coalesce(asset_name, '')
        FROM plant_assets a JOIN tree ON a.parent_webid = tree.webid WHERE kind = 'element')"""


def _interpolate_linear(time_col: str) -> str:
    return f"""if(sample_time = {time_col}, reading,
        reading + (next_reading - reading) * (epoch_us({time_col}) - epoch_us(sample_time))
                  / (epoch_us(next_time) - epoch_us(sample_time)))"""


def _parse_flag(key: str, default: str) -> str:
    return f"""CASE
        WHEN json_type(s, '$.{key}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN {number(key, "s")} <> 0
        WHEN lower(trim({text(key, "s")})) IN ('true', 't', '1', 'yes', 'y') THEN true
        WHEN lower(trim({text(key, "s")})) IN ('false', 'f', '0', 'no', 'n') THEN false
        ELSE {default} END"""


ALL_SAMPLES = "SELECT * FROM tag_samples"

DECODED_SAMPLES = f"""
    SELECT {text("WebId")} AS tag_webid, {instant("Timestamp", "s")} AS sample_time,
           if(json_type(s, '$.Value') = 'BOOLEAN', ({text("Value", "s")} = 'true')::DOUBLE,
              {number("Value", "s")}) AS reading,
           {_parse_flag("Good", "true")} AS good, {_parse_flag("Questionable", "false")} AS questionable,
           {_parse_flag("Substituted", "false")} AS substituted,
           {_parse_flag("Annotated", "false")} AS annotated,
           if(json_exists(s, '$.UnitsAbbreviation'), {text("UnitsAbbreviation", "s")}, '') AS units,
           fetched_at AS ingested_at
    FROM {elements(elements(pages("plant.recorded"), "p", "$.Items"), "r", "$.Items", "s")}
    WHERE tag_webid <> '' AND sample_time IS NOT NULL"""

LATEST_SAMPLES = f"""
    SELECT * EXCLUDE ingested_at FROM tag_samples
    {qualify_latest("tag_webid", "sample_time, ingested_at")}"""

TAG_SUMMARIES = f"""
    SELECT tag_webid, unnest(['Total', 'Average', 'Minimum', 'Maximum', 'Count']) AS summary_type,
           unnest([sum(reading), avg(reading), min(reading), max(reading), count(*)])
               AS summary_value,
           unnest([NULL, NULL, first(sample_time ORDER BY reading, sample_time),
                   first(sample_time ORDER BY reading DESC, sample_time), NULL]) AS at_time
    FROM {_USABLE_SAMPLES} GROUP BY tag_webid"""

MINUTE_AVERAGES = f"""
    SELECT tag_webid, date_trunc('minute', sample_time) AS window_start, avg(reading) AS average,
           count(*) AS sample_count
    FROM {_USABLE_SAMPLES} GROUP BY ALL"""

HOURLY_AGGREGATES = f"""
    SELECT tag_webid, to_timestamp(floor(epoch(sample_time) / 3600) * 3600) AS window_start,
           avg(reading) AS average, count(*) AS sample_count, sum(reading) AS total,
           min(reading) AS minimum, max(reading) AS maximum
    FROM {_USABLE_SAMPLES} GROUP BY ALL"""

TIME_WEIGHTED_HOURS = f"""
    WITH pieces AS (
        SELECT *, (epoch_us(least(next_time, bucket_start + INTERVAL 1 HOUR))
                   - epoch_us(greatest(sample_time, bucket_start))) / 1e6 AS held
        FROM {_SEGMENTS} JOIN range({_START}, {_END}, INTERVAL 1 HOUR) buckets(bucket_start)
             ON sample_time < bucket_start + INTERVAL 1 HOUR AND next_time > bucket_start)
    SELECT tag_webid, bucket_start, sum(held) AS covered_seconds, sum(reading * held) AS total,
           total / covered_seconds AS average, min(reading) AS minimum, max(reading) AS maximum
    FROM pieces GROUP BY tag_webid, bucket_start"""

MINUTE_GRID_VALUES = f"""
    SELECT tag_webid, grid_time, reading AS step_value, {_interpolate_linear("grid_time")} AS linear_value
    FROM {_SEGMENTS} JOIN range({_START}, {_END}, INTERVAL 1 MINUTE) grid(grid_time)
         ON grid_time >= sample_time
         AND grid_time < coalesce(next_time, sample_time + INTERVAL 1 MICROSECOND)"""

PLOT_SAMPLES = f"""
    SELECT tag_webid, sample_time, interval_no, reading,
           row_number() OVER (step ORDER BY sample_time) = 1 AS is_first,
           row_number() OVER (step ORDER BY sample_time DESC) = 1 AS is_last,
           row_number() OVER (step ORDER BY reading, sample_time) = 1 AS is_min,
           row_number() OVER (step ORDER BY reading DESC, sample_time) = 1 AS is_max
    FROM (SELECT *, ((epoch_us(sample_time) - epoch_us({_START})) // 8064000000)::INT AS interval_no
          FROM {_USABLE_SAMPLES} WHERE sample_time >= {_START} AND sample_time < {_END})
    WINDOW step AS (PARTITION BY tag_webid, interval_no)
    QUALIFY is_first OR is_last OR is_min OR is_max"""

VALUES_AT_FRAME_START = f"""
    SELECT frame_webid, f.tag_webid, start_time AS query_time, sample_time, reading,
           {_interpolate_linear("start_time")} AS interpolated
    FROM {_FRAME_POINTS} f
    ASOF LEFT JOIN {_SEGMENTS} s ON f.tag_webid = s.tag_webid AND start_time >= sample_time"""

FRAME_SAMPLE_SUMMARIES = f"""
    SELECT frame_webid, f.tag_webid, count(reading) AS sample_count, avg(reading) AS average,
           min(reading) AS minimum, max(reading) AS maximum
    FROM {_FRAME_POINTS} f LEFT JOIN {_USABLE_SAMPLES} s ON f.tag_webid = s.tag_webid
         AND sample_time >= start_time AND sample_time < coalesce(end_time, 'infinity')
    GROUP BY ALL"""

FRAMES_IN_SHIFTS = f"""
    SELECT frame_webid, range_start, start_time >= range_start AS starts_in,
           coalesce(end_time < range_end, false) AS ends_in,
           (epoch_us(least(end_time, range_end))
            - epoch_us(greatest(start_time, range_start))) / 1e6 AS overlap_seconds
    FROM {_CURRENT_FRAMES}
    JOIN (SELECT range_start, range_start + INTERVAL 8 HOUR AS range_end
          FROM range({_START}, {_END}, INTERVAL 8 HOUR) shifts(range_start))
         ON start_time < range_end AND coalesce(end_time, 'infinity') >= range_start
    WHERE end_time IS NULL OR end_time >= start_time"""

FRAME_ELEMENTS = """
    SELECT DISTINCT frame_webid, ingested_at, element_webid,
           if(element_webid = primary_webid, 'primary', 'referenced') AS relationship_type,
           start_time, end_time
    FROM (SELECT *, primary_webid AS element_webid FROM event_frames
          UNION ALL SELECT *, unnest(referenced_webids) FROM event_frames)
    WHERE element_webid <> ''"""

ELEMENT_HIERARCHY = f"""{_ASSET_TREE_CTE}
    SELECT webid, parent_webid, len(line)::INT - 1 AS depth, line[1] AS root_webid, element_path
    FROM tree"""

SUBTREE_TOTALS = f"""{_ASSET_TREE_CTE}
    SELECT ancestor AS webid, count(DISTINCT below) AS element_count,
           count(DISTINCT point.webid) AS point_count, count(sample_time) AS sample_count,
           max(sample_time) AS last_sample_time
    FROM (SELECT webid AS below, unnest(line) AS ancestor FROM tree)
    LEFT JOIN plant_assets point ON kind = 'point' AND parent_webid = below
    LEFT JOIN (SELECT DISTINCT tag_webid, sample_time FROM tag_samples) ON tag_webid = point.webid
    GROUP BY ancestor"""

POINT_TYPES = """
    SELECT *, row_number() OVER (
               ORDER BY count_points DESC, point_type, engineering_units)::INT AS rank_no
    FROM (SELECT coalesce(nullif(split_part(trim(descriptor_text), ' ', 1), ''), 'Unknown')
                     AS point_type,
                 coalesce(trim(engineering_units), '') AS engineering_units,
                 count(*) AS count_points
          FROM plant_assets WHERE kind = 'point' GROUP BY 1, 2)"""

ASSET_LINKS = """
    SELECT kind AS entity_type, webid, link.rel AS rel, link.href AS href
    FROM (SELECT *, unnest(links) AS link FROM plant_assets) WHERE link.href IS NOT NULL"""

FRAMES_DURING_DOWNTIMES = f"""{_ASSET_TREE_CTE},
    frames AS (
        SELECT frame_webid, template_name, line[1] AS root_webid, start_time, end_time,
               coalesce(end_time, 'infinity') AS stop
        FROM {_CURRENT_FRAMES} JOIN tree ON webid = primary_webid WHERE stop >= start_time)
    SELECT r.frame_webid AS range_webid, f.frame_webid, r.root_webid, f.template_name,
           f.start_time >= r.start_time AS starts_in, f.stop < r.stop AS ends_in,
           if(f.frame_webid IS NULL, NULL, (epoch_us(least(f.end_time, r.end_time))
              - epoch_us(greatest(f.start_time, r.start_time))) / 1e6) AS overlap_seconds
    FROM frames r LEFT JOIN frames f
         ON f.root_webid = r.root_webid AND f.frame_webid <> r.frame_webid
         AND f.start_time < r.stop AND f.stop >= r.start_time
    WHERE r.template_name = 'Downtime' AND r.stop > r.start_time"""


def closed_windows(batch_no_expr: str) -> str:
    """Build a query for the one-minute windows closed by a one-hour watermark delay.

    ``batch_no_expr`` is a SQL expression for the number of the batch each row arrived in.
    """
    return f"""
    WITH reads AS (
        SELECT DISTINCT *, {batch_no_expr} AS delivery, date_trunc('minute', sample_time) AS window_start
        FROM tag_samples),
    passed AS (
        SELECT delivery, max(sample_time) - INTERVAL 61 MINUTE AS last_start
        FROM reads GROUP BY delivery),
    closings AS (
        SELECT window_start, min(delivery)::INT AS closed_after
        FROM (SELECT DISTINCT window_start FROM reads) JOIN passed ON window_start <= last_start
        GROUP BY window_start),
    judged AS (
        SELECT *, delivery > closed_after AS is_late,
               NOT is_late AND good IS NOT FALSE AND isfinite(reading) AS is_usable
        FROM reads JOIN closings USING (window_start)
        {qualify_latest("tag_webid, sample_time, is_late", "ingested_at")} OR is_late)
    SELECT tag_webid, window_start, closed_after, count(*) FILTER (is_usable) AS sample_count,
           avg(reading) FILTER (is_usable) AS average, count(*) FILTER (is_late) AS late_rows
    FROM judged GROUP BY ALL HAVING sample_count + late_rows > 0"""


def row_count_diff_query(target_table: str) -> str:
    """Build a query for rows whose counts differ between ``target_table`` and distinct samples."""
    return f"""
    SELECT * EXCLUDE (ingested_at, is_stored), count(*) FILTER (NOT is_stored) AS source_count,
           count(*) FILTER (is_stored) AS landed_count,
           CASE WHEN landed_count = 0 THEN 'missing' WHEN landed_count < source_count THEN 'short'
                ELSE 'surplus' END AS reason,
           greatest(source_count, landed_count) AS repaired_count
    FROM (SELECT DISTINCT *, false AS is_stored FROM tag_samples
          UNION ALL SELECT *, true FROM {target_table})
    GROUP BY tag_webid, sample_time, reading, good, questionable, substituted, annotated, units
    HAVING source_count <> landed_count"""


SINGLE_BATCH_CLOSED_WINDOWS = closed_windows("1")
EMPTY_TABLE_ROW_COUNT_DIFF = row_count_diff_query("(FROM tag_samples LIMIT 0)")
