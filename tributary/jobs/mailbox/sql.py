"""DuckDB SQL equivalents of the mailbox jobs."""

from tributary.jobs.sql import elements, integer, qualify_latest, records, text


def _logged_messages_query(change_type: str) -> str:
    log_entries = f"(SELECT DISTINCT * FROM {records('mail.history')})"
    return f"""(
        SELECT scope_key AS mailbox, {text("message.id", "m")} AS message_id,
               {text("message.threadId", "m")} AS thread_id, {integer("id")} AS position,
               record_id, m_no
        FROM {elements(log_entries, "r", f"$.{change_type}", "m")}
        WHERE json_type(m, '$.message') = 'OBJECT')"""


_MESSAGE_VERSIONS = f"""(
    SELECT scope_key AS mailbox, {text("id")} AS message_id, {text("threadId")} AS thread_id,
           {integer("historyId")} AS history_id,
           json_extract(r, '$.labelIds')::VARCHAR[] AS label_ids, {text("snippet")} AS snippet,
           make_timestamptz({integer("internalDate")} * 1000) AS received_at,
           {integer("sizeEstimate")} AS size_estimate, record_id
    FROM {records("mail.messages")})"""
_LATEST_VERSIONS = f"""(
    SELECT * EXCLUDE record_id FROM {_MESSAGE_VERSIONS}
    WHERE message_id IS NOT NULL AND history_id IS NOT NULL
    {qualify_latest("mailbox, message_id", "history_id, record_id")})"""

CURRENT_MESSAGES = f"""
    SELECT * EXCLUDE deleted_at FROM {_LATEST_VERSIONS}
    LEFT JOIN (SELECT mailbox, message_id, min(position) AS deleted_at
               FROM {_logged_messages_query("messagesDeleted")} GROUP BY ALL) USING (mailbox, message_id)
    WHERE deleted_at IS NULL OR deleted_at < history_id"""

CURRENT_THREADS = f"""
    SELECT mailbox, thread_id, count(*) AS message_count,
           list(message_id ORDER BY received_at NULLS FIRST, message_id) AS message_ids,
           max(history_id) AS history_id,
           last(snippet ORDER BY received_at NULLS FIRST, message_id) AS snippet
    FROM ({CURRENT_MESSAGES}) WHERE thread_id IS NOT NULL GROUP BY mailbox, thread_id"""

LABEL_COUNTS = f"""
    SELECT mailbox, label_id, count(*) AS messages_total,
           count(*) FILTER (unread) AS messages_unread,
           count(DISTINCT thread_id) AS threads_total,
           count(DISTINCT thread_id) FILTER (unread) AS threads_unread
    FROM (SELECT *, unnest(list_distinct(label_ids)) AS label_id,
                 list_contains(label_ids, 'UNREAD') AS unread
          FROM ({CURRENT_MESSAGES}))
    GROUP BY ALL"""

LOG_TOMBSTONES = f"""
    WITH deletions AS (
        FROM {_logged_messages_query("messagesDeleted")} WHERE position IS NOT NULL AND message_id <> '')
    SELECT mailbox, entity_kind, entity_id, position AS history_id,
           if(entity_kind = 'message', thread_id, NULL) AS thread_id
    FROM (SELECT *, 'message' AS entity_kind, message_id AS entity_id FROM deletions
          UNION ALL SELECT *, 'thread', thread_id FROM deletions WHERE thread_id <> '')
    QUALIFY row_number() OVER (
        PARTITION BY mailbox, entity_kind, entity_id ORDER BY position, record_id, m_no) = 1"""

CHANGED_MESSAGES = f"""
    WITH positions AS (
        SELECT scope_key AS mailbox, max({integer("id")}) AS stored_position
        FROM {records("mail.history")} WHERE sync_no <= 14 GROUP BY ALL)
    SELECT mailbox, message_id, if(stored_position IS NULL, 'full', 'incremental') AS read_mode,
           history_id, thread_id, snippet
    FROM {_LATEST_VERSIONS} m LEFT JOIN positions USING (mailbox)
    WHERE stored_position IS NULL OR EXISTS (
        FROM {_logged_messages_query("messagesAdded")} a
        WHERE a.mailbox = m.mailbox AND a.message_id = m.message_id
              AND a.position > stored_position)"""

MISSING_MESSAGES = f"""
    WITH landed AS (SELECT mailbox, message_id, thread_id FROM {_MESSAGE_VERSIONS})
    SELECT *, if(EXISTS (FROM landed l WHERE l.mailbox = w.mailbox AND l.message_id = w.message_id),
                 'mismatch', 'missing') AS reason
    FROM (SELECT mailbox, message_id, thread_id, count(*) AS written_count
          FROM {_logged_messages_query("messagesAdded")} GROUP BY ALL) w
    WHERE NOT EXISTS (
        FROM landed l WHERE l.mailbox = w.mailbox
        AND l.message_id IS NOT DISTINCT FROM w.message_id
        AND l.thread_id IS NOT DISTINCT FROM w.thread_id)"""
