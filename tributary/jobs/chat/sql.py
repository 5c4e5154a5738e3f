"""DuckDB SQL reference queries for the chat jobs."""

from tributary.jobs.sql import qualify_latest

_VALUE_COLUMNS = "team_id, display_name, about, access_level, is_archived, created_at"
_LISTINGS = f"""(
    SELECT *, row({_VALUE_COLUMNS}) AS content, dense_rank() OVER (ORDER BY snapshot_no DESC) AS age
    FROM (SELECT DISTINCT * FROM chat_snapshots))"""
_CURRENT = f"""(
    SELECT *, if(parent_message_id IS NULL, 'messages', 'message_replies') AS destination
    FROM (SELECT *, removed IS TRUE AS gone, if(removed, fetched_at, modified_at) AS seq
          FROM chat_messages WHERE seq IS NOT NULL)
    {qualify_latest("message_id", "seq, gone, fetched_at")} AND NOT gone)"""

LATEST_DIRECTORY = f"(FROM {_LISTINGS} WHERE age = 1)"

DIRECTORY_CHANGES = f"""
    SELECT kind, entity_id,
           CASE WHEN age = 2 THEN 'deleted'
                WHEN lead(age) OVER entity IS NULL THEN 'inserted'
                WHEN content IS DISTINCT FROM lead(content) OVER entity THEN 'updated'
                ELSE 'unchanged' END AS change_kind, {_VALUE_COLUMNS}
    FROM {_LISTINGS} WHERE age <= 2
    WINDOW entity AS (PARTITION BY kind, entity_id ORDER BY age)
    QUALIFY row_number() OVER entity = 1"""

DIRECTORY_HISTORY = f"""
    WITH runs AS (
        SELECT *,
               age - row_number() OVER (PARTITION BY kind, entity_id, content ORDER BY age) AS run
        FROM {_LISTINGS}),
    versions AS (
        SELECT kind, entity_id, run, {_VALUE_COLUMNS}, min(snapshot_no) AS valid_from, min(age) - 1 AS age
        FROM runs GROUP BY kind, entity_id, run, {_VALUE_COLUMNS})
    SELECT kind, entity_id, valid_from, snapshot_no AS valid_to, {_VALUE_COLUMNS}
    FROM versions LEFT JOIN (SELECT DISTINCT age, snapshot_no FROM runs) USING (age)"""

CURRENT_MESSAGES = f"""
    SELECT message_id, destination, parent_message_id, team_id, channel_id, created_at, modified_at,
           subject, body.content AS content, sender.id AS sender_id,
           coalesce(len(reactions), 0)::INT AS reaction_count
    FROM {_CURRENT}"""

CHANNEL_HIGH_WATER_MARKS = """
    SELECT team_id, channel_id, max(position) FILTER (NOT is_last) AS previous_mark,
           max(position) AS new_mark, count(*) FILTER (is_last) AS rows_read,
           new_mark IS DISTINCT FROM previous_mark AS advanced
    FROM (SELECT DISTINCT *, sync_no = max(sync_no) OVER () AS is_last,
                 if(modified_at > fetched_at, fetched_at, modified_at) AS position
          FROM chat_messages)
    GROUP BY team_id, channel_id"""

BUSIEST_CHANNELS = f"""
    WITH activity AS (
        SELECT t.display_name AS team_name, c.display_name AS channel_name,
               count(*) AS message_count, max(m.modified_at) AS latest_message,
               min(m.created_at) AS oldest_message
        FROM {_CURRENT} m
        LEFT JOIN {LATEST_DIRECTORY} t ON t.kind = 'team' AND t.entity_id = m.team_id
        LEFT JOIN {LATEST_DIRECTORY} c ON c.kind = 'channel' AND c.entity_id = m.channel_id
        WHERE destination = 'messages' GROUP BY ALL)
    SELECT row_number() OVER (ORDER BY message_count DESC, team_name, channel_name)::INT
        AS rank_no, *
    FROM activity QUALIFY rank_no <= 20"""

MOST_REPLIED_MESSAGES = f"""
    WITH discussed AS (
        SELECT post.message_id, post.subject, left(post.body.content, 80) AS preview,
               count(*) AS reply_count, post.created_at, max(reply.modified_at) AS latest_reply
        FROM {_CURRENT} post JOIN {_CURRENT} reply ON reply.parent_message_id = post.message_id
        WHERE post.destination = 'messages' GROUP BY ALL)
    SELECT row_number() OVER (
               ORDER BY reply_count DESC, latest_reply DESC, message_id)::INT AS rank_no, *
    FROM discussed QUALIFY rank_no <= 10"""

MOST_RECENT_MESSAGES = f"""
    SELECT destination,
           row_number() OVER (
               PARTITION BY destination ORDER BY modified_at DESC, message_id)::INT AS rank_no,
           message_id, channel_id, modified_at, left(body.content, 100) AS preview
    FROM {_CURRENT} QUALIFY rank_no <= 10"""

TABLE_ROW_COUNTS = f"""
    SELECT table_name, count(member) AS row_count
    FROM (VALUES ('teams'), ('channels'), ('members'), ('messages'), ('message_replies'))
         tables(table_name)
    LEFT JOIN (SELECT kind || 's' AS member FROM {LATEST_DIRECTORY}
               UNION ALL SELECT destination FROM {_CURRENT}) ON member = table_name
    GROUP BY table_name"""
