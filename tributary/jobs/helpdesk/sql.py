"""DuckDB SQL equivalents of the helpdesk jobs."""

from tributary.jobs.sql import (
    elements,
    instant,
    integer,
    qualify_latest,
    pages,
    records,
    text,
)


def _record_with_field(field: str) -> str:
    return f"if(json_exists(c, '$.{field}'), c, r)"


TICKET_VERSIONS = f"""(
    SELECT {integer("id")} AS ticket_id, {instant("updated_at")} AS updated_at,
           {instant("created_at")} AS created_at, {text("subject")} AS subject,
           {text("status")} AS status, {text("priority")} AS priority,
           {integer("requester_id")} AS requester_id,
           CASE json_type(r, '$.tags') WHEN 'ARRAY' THEN {text("tags[*]")}
                                       WHEN 'VARCHAR' THEN [{text("tags")}] END AS tags,
           {text("via.channel")} AS via_channel, record_id, scope_key
    FROM {records("helpdesk.tickets")})"""

CURRENT_TICKETS = f"""
    SELECT * EXCLUDE (record_id, scope_key) FROM {TICKET_VERSIONS}
    WHERE ticket_id IS NOT NULL AND updated_at IS NOT NULL
    {qualify_latest("ticket_id", "updated_at, record_id")}"""

_EVENTS = elements(pages("helpdesk.ticket_events"), "p", "$.ticket_events")

CURRENT_COMMENTS = f"""
    SELECT {integer("id", _record_with_field("id"))} AS comment_id,
           {integer("ticket_id", _record_with_field("ticket_id"))} AS ticket_id,
           {instant("created_at", _record_with_field("created_at"))} AS created_at,
           {instant("updated_at", _record_with_field("updated_at"))} AS updated_at,
           {integer("author_id", "c")} AS author_id,
           try_cast({text("public", "c")} AS BOOLEAN) AS is_public, {text("body", "c")} AS body
    FROM {elements(_EVENTS, "r", "$.child_events", "c")}
    WHERE {text("event_type", "c")} = 'Comment'
          AND comment_id IS NOT NULL AND updated_at IS NOT NULL
    {qualify_latest("comment_id", "updated_at, page_id, r_no, c_no")}"""

RESPONSE_TIMES = f"""
    WITH t AS ({CURRENT_TICKETS}), c AS ({CURRENT_COMMENTS})
    SELECT ticket_id, count(comment_id) AS comment_count,
           min(c.created_at) FILTER (is_public AND author_id IS NOT NULL
                                     AND author_id IS DISTINCT FROM requester_id) AS first_reply_at,
           trunc(epoch(first_reply_at) - epoch(min(t.created_at)))::BIGINT AS reply_seconds
    FROM t LEFT JOIN c USING (ticket_id) GROUP BY ticket_id"""
