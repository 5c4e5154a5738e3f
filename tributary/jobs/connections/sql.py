"""DuckDB SQL equivalents of the cross-source jobs."""

from tributary.jobs.chat.sql import LATEST_DIRECTORY
from tributary.jobs.crm.sql import DEAL_CHANGES, ACTIVE_DEALS, MODULE_CHANGES
from tributary.jobs.helpdesk.sql import TICKET_VERSIONS
from tributary.jobs.imaging.sql import first_tag_value, feed_records
from tributary.jobs.sql import (
    as_integer,
    elements,
    boolean,
    instant,
    integer,
    qualify_latest,
    pages,
    records,
    text,
)

OPEN_TICKET_VERSIONS = f"""
    SELECT record_id, scope_key, ticket_id, updated_at, priority, requester_id
    FROM {TICKET_VERSIONS} WHERE status = 'open'"""

ALL_RECORDS = "SELECT record_id, feed, scope_key, sync_no, payload FROM source_records"

SERIES_LOG = f"""
    SELECT page_id, r_no AS element_no, {first_tag_value("0020000E")} AS series_uid,
           coalesce({first_tag_value("0020000D")}, scope_key) AS study_uid,
           {first_tag_value("00080060")} AS modality,
           {as_integer(first_tag_value("00200011"))} AS series_number
    FROM {feed_records("series")}"""

DESTINATION_ROW_COUNTS = f"""
    SELECT 'deals' AS destination, 'deal_changes' AS source_table,
           'cdc_with_deletes' AS ingestion_mode, count(*) AS row_count
    FROM ({ACTIVE_DEALS})
    UNION ALL
    SELECT 'company_deals', 'deal_changes', 'cdc_with_deletes', count(*)
    FROM (FROM deal_changes {qualify_latest("company_id", "change_id")} AND archived IS NOT TRUE)
    UNION ALL SELECT 'deal_log', 'deal_changes', 'append', count(*) FROM deal_changes
    UNION ALL SELECT 'directory', 'chat_snapshots', 'snapshot', count(*) FROM {LATEST_DIRECTORY}
    UNION ALL SELECT 'samples', 'tag_samples', 'append', count(*) FROM tag_samples"""

MARKER_TOMBSTONES = f"""
    SELECT 'deals' AS feed, deal_id::VARCHAR AS entity_id, seq AS deleted_at
    FROM {DEAL_CHANGES} WHERE gone
    UNION SELECT 'chat', message_id, fetched_at FROM chat_messages WHERE removed
    UNION SELECT feed, {text("id")} AS id, seq FROM {MODULE_CHANGES}
          WHERE gone AND seq IS NOT NULL AND id IS NOT NULL"""

PAGE_CHAINS = f"""
    WITH RECURSIVE usable AS (
        SELECT feed, scope_key, sync_no, page_id, page_token, next_token FROM api_pages
        WHERE http_status = 200 AND json_valid(body)
        {qualify_latest("feed, scope_key, sync_no, page_token", "page_id")}),
    reached AS (
        SELECT *, [page_token] AS tokens FROM usable WHERE page_token IS NULL
        UNION ALL
        SELECT usable.*, list_append(tokens, usable.page_token)
        FROM reached JOIN usable USING (feed, scope_key, sync_no)
        WHERE usable.page_token = reached.next_token
              AND NOT list_contains(tokens, usable.page_token))
    SELECT feed, scope_key, sync_no, coalesce(len(tokens), 0)::INT AS page_no, page_id,
           first(CASE WHEN page_id IS NULL THEN 'failed' WHEN next_token IS NULL THEN 'complete'
                      WHEN list_contains(tokens, next_token) THEN 'looped' ELSE 'broken' END)
               OVER (PARTITION BY feed, scope_key, sync_no ORDER BY len(tokens) DESC) AS outcome
    FROM (SELECT DISTINCT feed, scope_key, sync_no FROM api_pages)
    LEFT JOIN reached USING (feed, scope_key, sync_no)"""


def _latest_versions(feed: str, path: str, condition: str = "true") -> str:
    return f"""(
        SELECT *, {integer("id")} AS id, {instant("updated_at")} AS updated_at
        FROM {elements(pages(feed, "http_exchanges"), "p", path)}
        WHERE id IS NOT NULL AND updated_at IS NOT NULL AND {condition}
        {qualify_latest("id", "updated_at, exchange_id, r_no")})"""


PULL_REQUEST_COMMENT_COUNTS = f"""
WITH pulls AS (
    SELECT id AS pull_id, scope_key AS repository, {integer("number")} AS pull_number,
        {text("title")} AS title, {text("state")} AS state, {boolean("draft")} AS draft, updated_at,
        {instant("merged_at")} AS merged_at, {text("user.login")} AS author_login,
        {text("base.ref")} AS base_ref
    FROM {_latest_versions("code.pull_requests", "$", integer("number") + " IS NOT NULL")}
), comments AS (
    SELECT scope_key, updated_at AS commented_at, {text("issue_url")} AS issue_url
    FROM {_latest_versions("code.comments", "$")}
)
SELECT pulls.*, count(commented_at) AS comment_count, max(commented_at) AS last_comment_at
FROM pulls LEFT JOIN comments ON scope_key = repository AND ends_with(issue_url, '/' || pull_number)
GROUP BY ALL
"""

USERS_WITH_ORGANIZATIONS = f"""
WITH users AS (
    SELECT id AS user_id, updated_at, {text("name")} AS user_name, {text("email")} AS email,
        {text("role")} AS role, {boolean("active")} AS active,
        {instant("last_login_at")} AS last_login_at,
        {integer("organization_id")} AS organization_id,
        list_sort(list_filter(
            list_transform(
                map_entries(try_cast(json_extract(r, '$.user_fields') AS MAP(VARCHAR, VARCHAR))),
                lambda it: it.key || '=' || it.value),
            lambda it: it IS NOT NULL)) AS user_fields
    FROM {_latest_versions("helpdesk.users", "$.users")}
), organizations AS (
    SELECT id, {text("name")} AS organization_name,
        try_cast(json_extract(r, '$.domain_names') AS VARCHAR[]) AS domain_names
    FROM {_latest_versions("helpdesk.organizations", "$.organizations")}
)
SELECT users.*, organization_name, domain_names
FROM users LEFT JOIN organizations ON id = organization_id
"""

MERGED_MAILBOX_SETTINGS = f"""
WITH calls AS (
    SELECT *, CASE WHEN http_status = 200 AND json_valid(body) THEN body::JSON END AS p
    FROM http_exchanges WHERE feed = 'mail.profile' OR feed LIKE 'mail.settings.%'
    QUALIFY sync_no = max(sync_no) OVER (PARTITION BY scope_key)
), served AS (
    SELECT scope_key, feed, exchange_id, CASE WHEN json_type(p) = 'OBJECT' THEN p END AS p
    FROM calls
), parts AS (
    SELECT scope_key,
        arg_max(p, exchange_id) FILTER (feed = 'mail.profile') AS profile,
        arg_max(p, exchange_id) FILTER (feed = 'mail.settings.autoForwarding') AS forwarding,
        arg_max(p, exchange_id) FILTER (feed = 'mail.settings.imap') AS imap,
        arg_max(p, exchange_id) FILTER (feed = 'mail.settings.pop') AS pop,
        arg_max(p, exchange_id) FILTER (feed = 'mail.settings.language') AS display,
        arg_max(p, exchange_id) FILTER (feed = 'mail.settings.vacation') AS vacation
    FROM served GROUP BY scope_key
)
SELECT scope_key, coalesce({text("emailAddress", "profile")}, scope_key) AS email_address,
    {boolean("enabled", "forwarding")} AS forwarding_enabled,
    {text("emailAddress", "forwarding")} AS forwarding_address,
    {boolean("enabled", "imap")} AS imap_enabled,
    {integer("maxFolderSize", "imap")} AS max_folder_size,
    {text("accessWindow", "pop")} AS pop_access_window,
    {text("displayLanguage", "display")} AS display_language,
    {boolean("enableAutoReply", "vacation")} AS auto_reply,
    {text("responseSubject", "vacation")} AS reply_subject
FROM parts
"""

PUBLISHED_DEALS = f"""
WITH sequenced AS (
    SELECT *, archived IS TRUE AS deleted,
        CASE WHEN archived THEN coalesce(archived_at, updated_at) ELSE updated_at END AS changed
    FROM deal_changes
), changes AS (
    SELECT *, to_json((deleted, deal_name, stage, amount, owner_id, company_id, contact_ids))::TEXT
        AS content
    FROM sequenced WHERE changed IS NOT NULL
    {qualify_latest("deal_id, changed", "deleted, change_id")}
), marked AS (
    SELECT *, NOT deleted AND content IS DISTINCT FROM lag(content) OVER in_order AS opens,
        NOT deleted AND lead(changed) OVER in_order IS NULL AS is_live
    FROM changes WINDOW in_order AS (PARTITION BY deal_id ORDER BY changed)
), logged AS (SELECT deal_id, count(*) AS log_rows FROM deal_changes GROUP BY deal_id)
SELECT deal_id, log_rows, count(*) FILTER (opens) AS version_count,
    max(change_id) FILTER (is_live) AS change_id, max(stage) FILTER (is_live) AS stage,
    max(amount) FILTER (is_live) AS amount
FROM logged LEFT JOIN marked USING (deal_id) GROUP BY deal_id, log_rows
"""

DERIVED_TAG_VALUES = f"""
WITH samples AS (
    SELECT tag_webid, sample_time AS value_time, reading AS tag_value,
        NULL::TIMESTAMPTZ AS query_time, coalesce(good, true) AS good,
        coalesce(questionable, false) AS questionable
    FROM tag_samples {qualify_latest("tag_webid, sample_time", "ingested_at")}
), ends AS (SELECT * FROM samples {qualify_latest("tag_webid", "value_time")}),
at_time AS (
    SELECT * REPLACE (TIMESTAMPTZ '2025-03-15 00:00:00+00' AS query_time) FROM samples
    WHERE value_time <= TIMESTAMPTZ '2025-03-15 00:00:00+00' {qualify_latest("tag_webid", "value_time")}
), held AS (
    SELECT tag_webid, tag_value, epoch_us(value_time) AS since,
        lead(epoch_us(value_time)) OVER (PARTITION BY tag_webid ORDER BY value_time) AS until
    FROM samples WHERE good AND isfinite(tag_value)
), hours AS (
    SELECT *, unnest(range(since - since % 3600000000, until, 3600000000)) AS hour FROM held
)
SELECT 'end' AS table_name, * FROM ends
UNION ALL SELECT 'streamset_end', * FROM ends
UNION ALL SELECT 'recorded_at_time', * FROM at_time
UNION ALL SELECT 'streamset_summary', tag_webid, make_timestamp(hour)::TIMESTAMPTZ,
    sum(tag_value * ((least(until, hour + 3600000000) - greatest(since, hour)) / 1e6)),
    NULL, NULL, NULL
FROM hours GROUP BY tag_webid, hour
"""

CONNECTOR_TABLE_ROWS = f"""
WITH changes AS (
    SELECT feed, record_id, r, {boolean("archived")} IS TRUE AS gone,
        coalesce(if(gone, {instant("archivedAt")}, NULL), {instant("updatedAt")}) AS valid_from,
        {text("properties.email")} AS label
    FROM {records("crm.contacts")}
    UNION ALL
    SELECT feed, record_id, r, {text("deleted_time")} IS NOT NULL AS gone,
        if(gone, {instant("deleted_time")}, {instant("Modified_Time")}), {text("Email")}
    FROM {records("module.Leads")}
    UNION ALL
    SELECT feed, record_id, r, false, {instant("updated_at")}, {text("subject")}
    FROM {records("helpdesk.tickets")}
), counting AS (
    SELECT *, {integer("id")} AS entity_id FROM changes
    WHERE entity_id IS NOT NULL AND valid_from IS NOT NULL
    {qualify_latest("feed, entity_id, valid_from", "gone, record_id")}
)
SELECT feed, entity_id, valid_from,
    lead(valid_from) OVER (PARTITION BY feed, entity_id ORDER BY valid_from) AS valid_to,
    if(label IN ('', '{{}}'), NULL, label) AS label
FROM counting QUALIFY NOT gone AND (feed = 'crm.contacts' OR valid_to IS NULL)
"""
