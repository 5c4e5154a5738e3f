"""DuckDB SQL equivalents of the CRM jobs."""

from tributary.jobs.sql import (
    elements,
    instant,
    integer,
    qualify_latest,
    number,
    pages,
    records,
    text,
)

_VALUE_COLUMNS = "deal_name, stage, amount, owner_id, company_id"
_DECIMAL_PATTERN = r"'\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\s*'"

DEAL_CHANGES = """(
    SELECT *, archived IS TRUE AS gone,
           CASE WHEN archived THEN coalesce(archived_at, updated_at) ELSE updated_at END AS seq
    FROM deal_changes WHERE seq IS NOT NULL)"""
_UPSERTS = f"(SELECT * FROM {DEAL_CHANGES} WHERE NOT gone)"


def _latest_changes(changes: str) -> str:
    return (
        f"(SELECT * FROM {changes} {qualify_latest('deal_id', 'seq, gone, change_id')})"
    )


def _current_state_query(changes: str) -> str:
    return f"""
    SELECT deal_id, change_id, updated_at, {_VALUE_COLUMNS} FROM {_latest_changes(changes)} WHERE NOT gone"""


def _history_query(changes: str) -> str:
    return f"""
    WITH distinct_changes AS (SELECT * FROM {changes} {qualify_latest("deal_id, seq", "gone, change_id")}),
    openings AS (
        SELECT * FROM distinct_changes
        QUALIFY gone OR row(gone, {_VALUE_COLUMNS}) IS DISTINCT FROM
                lag(row(gone, {_VALUE_COLUMNS})) OVER (PARTITION BY deal_id ORDER BY seq))
    SELECT deal_id, seq AS valid_from,
           lead(seq) OVER (PARTITION BY deal_id ORDER BY seq) AS valid_to, {_VALUE_COLUMNS}
    FROM openings QUALIFY NOT gone"""


LATEST_UPSERTS = _current_state_query(_UPSERTS)
UPSERT_HISTORY = _history_query(_UPSERTS)
ACTIVE_DEALS = _current_state_query(DEAL_CHANGES)
DEAL_HISTORY = _history_query(DEAL_CHANGES)

MERGE_OUTCOMES = f"""
    SELECT a.deal_id,
           CASE WHEN NOT a.gone AND b.gone IS NOT FALSE THEN 'inserted'
                WHEN a.gone AND b.gone IS FALSE THEN 'deleted'
                WHEN NOT a.gone AND a.change_id <> b.change_id THEN 'updated'
                ELSE 'ignored' END AS effect,
           a.change_id, NOT a.gone AS is_live,
           CASE WHEN NOT a.gone THEN a.stage END AS stage,
           CASE WHEN NOT a.gone THEN a.amount END AS amount
    FROM {_latest_changes(DEAL_CHANGES)} a
    LEFT JOIN {_latest_changes(f"(FROM {DEAL_CHANGES} WHERE sync_no <= 25)")} b USING (deal_id)
    WHERE a.deal_id IN (SELECT deal_id FROM {DEAL_CHANGES} WHERE sync_no > 25)"""

COMPANY_ASSOCIATIONS = f"""
    WITH lists AS (
        SELECT company_id, list(deal_id) AS deals, flatten(list(contact_ids)) AS contacts
        FROM {_latest_changes(DEAL_CHANGES)} WHERE NOT gone GROUP BY ALL)
    SELECT company_id, coalesce(list_sort(deals), []) AS deal_ids,
           coalesce(list_sort(list_distinct(contacts)), []) AS contact_ids
    FROM (SELECT DISTINCT company_id FROM deal_changes WHERE company_id IS NOT NULL)
    LEFT JOIN lists USING (company_id)"""

STAGE_BALANCES = f"""
    WITH standing AS (
        SELECT * FROM {DEAL_CHANGES}
        JOIN generate_series(TIMESTAMPTZ '2025-03-01 00:00:00Z', TIMESTAMPTZ '2025-03-29 00:00:00Z',
                             INTERVAL 24 HOUR) midnights(as_of) ON seq <= as_of
        {qualify_latest("as_of, deal_id", "seq, gone, change_id")})
    SELECT as_of, stage, count(*) AS deal_count,
           coalesce(sum(amount) FILTER (isfinite(amount)), 0) AS total_amount
    FROM standing WHERE NOT gone GROUP BY ALL"""

CHANGES_IN_RANGE = """
    SELECT change_id, deal_id, updated_at, archived, stage, amount FROM deal_changes
    WHERE updated_at > '2025-03-10 00:00:00Z' AND updated_at <= '2025-03-20 00:00:00Z'"""

LOOKBACK_OUTCOMES = f"""
    WITH upserts AS (SELECT DISTINCT * FROM {_UPSERTS}),
    marks AS (
        SELECT sync_no, max(max(least(updated_at, fetched_at))) OVER (
                   ORDER BY sync_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
        FROM upserts GROUP BY sync_no),
    judged AS (
        SELECT *, mark IS NULL OR updated_at >= mark - INTERVAL 6 HOUR AS was_read
        FROM upserts JOIN marks USING (sync_no)),
    counts AS (
        SELECT deal_id, count(*) FILTER (was_read AND updated_at <= mark) AS recovered_count,
               count(*) FILTER (NOT was_read) AS missed_count
        FROM judged GROUP BY ALL),
    newest AS (FROM judged WHERE was_read {qualify_latest("deal_id", "updated_at, change_id")})
    SELECT deal_id, change_id, updated_at, stage, amount, recovered_count, missed_count
    FROM counts LEFT JOIN newest USING (deal_id)"""

BOUNDED_BATCHES = """
    WITH numbered AS (
        SELECT *, (rank() OVER (ORDER BY updated_at) - 1) // 200 AS batch_no
        FROM (SELECT DISTINCT change_id, updated_at FROM deal_changes WHERE updated_at IS NOT NULL))
    SELECT *, count(*) OVER batch AS batch_rows, max(updated_at) OVER batch AS batch_end
    FROM numbered WINDOW batch AS (PARTITION BY batch_no)"""

BACKFILL_WINDOWS = """
    WITH windows AS (
        SELECT window_start,
               least(window_start + INTERVAL 1 HOUR, '2025-03-29 00:00:00Z') AS window_end
        FROM range(TIMESTAMPTZ '2025-02-27 00:30:00Z', TIMESTAMPTZ '2025-03-29 00:00:00Z',
                   INTERVAL 1 HOUR) starts(window_start))
    SELECT window_start, window_end, count(deal_id) AS row_count,
           count(DISTINCT deal_id) AS deal_count, max(updated_at) AS last_cursor
    FROM windows LEFT JOIN deal_changes ON updated_at > window_start AND updated_at <= window_end
    GROUP BY ALL"""

_COMPANY_ID = "json_extract_string(c, if(json_type(c) = 'OBJECT', '$.id', '$'))"

CURRENT_CONTACTS = f"""
    WITH changes AS (
        SELECT *, {text("id")} AS contact_id,
               {text("archived")} IS NOT DISTINCT FROM 'true' AS gone,
               coalesce(CASE WHEN gone THEN {instant("archivedAt")} END, {instant("updatedAt")})
                   AS seq,
               json_extract(r, '$.associations.companies') AS companies
        FROM {records("crm.contacts")} WHERE contact_id IS NOT NULL AND seq IS NOT NULL)
    SELECT contact_id, seq AS updated_at,
           nullif({text("properties.email")}, '') AS email,
           nullif({text("properties.firstName")}, '') AS first_name,
           try_cast({text("properties.annualRevenue")} AS DECIMAL(18, 2)) AS annual_revenue,
           coalesce([{_COMPANY_ID}
                     FOR c IN json_extract(coalesce(companies -> '$.results', companies), '$[*]')
                     IF {_COMPANY_ID} IS NOT NULL], []) AS company_ids
    FROM (FROM changes {qualify_latest("contact_id", "seq, gone, record_id")}) WHERE NOT gone"""

MODULE_CHANGES = f"""(
    SELECT DISTINCT *, {text("deleted_time")} IS NOT NULL AS gone,
           CASE WHEN gone THEN {instant("deleted_time")} ELSE {instant("Modified_Time")} END AS seq
    FROM {records("module.%")})"""

RETAINED_MODULE_RECORDS = f"""
    WITH modules AS (
        SELECT feed, CASE WHEN feed = 'module.Attachments' THEN 'append'
                          WHEN bool_or(field_name = 'Modified_Time') THEN 'cdc'
                          ELSE 'snapshot' END AS ingestion_mode
        FROM field_catalog GROUP BY feed),
    identified AS (
        SELECT *, {integer("id")} AS entity_id FROM {MODULE_CHANGES} JOIN modules USING (feed)
        WHERE entity_id IS NOT NULL),
    listed AS (
        FROM identified WHERE ingestion_mode = 'snapshot'
        QUALIFY sync_no = max(sync_no) OVER (PARTITION BY feed)),
    kept AS (
        FROM identified WHERE ingestion_mode = 'append'
        UNION ALL (FROM listed {qualify_latest("feed, entity_id", "record_id")})
        UNION ALL (FROM identified WHERE ingestion_mode = 'cdc' AND seq IS NOT NULL
                   {qualify_latest("feed, entity_id", "seq, gone, record_id")} AND NOT gone))
    SELECT record_id, feed, ingestion_mode, entity_id,
           CASE WHEN ingestion_mode = 'cdc' THEN seq END AS modified_at
    FROM kept"""

_CATALOGUED_VALUES = f"""(
    SELECT DISTINCT record_id, feed, field_name, data_type, is_required, r,
           json_extract_string(r, '/' || field_name) AS written,
           json_type(r, '/' || field_name) AS kind,
           regexp_full_match(written, {_DECIMAL_PATTERN}) OR kind = 'DOUBLE' AS is_number
    FROM {records("%")} JOIN field_catalog USING (feed))"""

TYPED_MODULE_FIELDS = f"""
    WITH typed AS (
        SELECT *, CASE WHEN data_type IN ('integer', 'bigint') THEN 'bigint'
                       WHEN data_type IN ('double', 'currency', 'percent') THEN 'double'
                       WHEN data_type = 'boolean' THEN 'boolean' ELSE 'string' END AS target_type
        FROM {_CATALOGUED_VALUES}
        WHERE coalesce(data_type, '') NOT IN
              ('lookup', 'ownerlookup', 'multiselectpicklist', 'subform', 'jsonobject'))
    SELECT record_id, field_name, target_type,
           CASE WHEN target_type = 'bigint' AND is_number
                THEN try_cast(trunc(try_cast(written AS DECIMAL(38, 12))) AS BIGINT) END
                    AS long_value,
           CASE WHEN target_type = 'double' AND is_number
                THEN try_cast(written AS DOUBLE) END AS double_value,
           CASE WHEN target_type <> 'boolean' THEN NULL
                WHEN kind = 'VARCHAR' THEN lower(written) NOT IN ('', 'false', 'f', 'no', 'n', '0')
                ELSE written NOT IN ('false', '0', '0.0', '[]', '{{}}') END AS bool_value,
           CASE WHEN target_type <> 'string' THEN NULL
                WHEN kind = 'BOOLEAN' THEN if(written = 'true', 'True', 'False')
                ELSE written END AS text_value,
           written IS NOT NULL AND target_type IN ('bigint', 'double')
               AND long_value IS NULL AND double_value IS NULL AS failed
    FROM typed"""

CONTRACT_VIOLATIONS = f"""
    WITH objects AS (
        SELECT record_id, any_value({text("deleted_time")}) IS NOT NULL AS gone,
               any_value({text("id")}) IS NULL AS no_key,
               bool_or(is_required AND written IS NULL) AS lacks_required,
               bool_and(written IS NULL) AS lacks_all,
               bool_or(data_type IN ('integer', 'bigint', 'double', 'currency', 'percent')
                       AND written IS NOT NULL AND NOT is_number) AS has_bad_number
        FROM {_CATALOGUED_VALUES} GROUP BY record_id),
    counts AS (
        SELECT feed, count(record_id) AS record_count,
               count(record_id) FILTER (gone IS NULL) AS unparseable,
               count(*) FILTER (gone AND no_key) AS tombstone_without_key,
               count(*) FILTER (NOT gone AND lacks_required) AS required_null,
               count(*) FILTER (NOT gone AND lacks_all) AS all_null,
               count(*) FILTER (NOT gone AND has_bad_number) AS bad_number
        FROM (SELECT DISTINCT feed FROM field_catalog)
        LEFT JOIN (SELECT DISTINCT feed, record_id FROM source_records) USING (feed)
        LEFT JOIN objects USING (record_id) GROUP BY feed)
    SELECT feed, check_name, violations, record_count
    FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (feed, record_count))
          INTO NAME check_name VALUE violations)"""

CAMPAIGN_LEADS = f"""
    WITH campaigns AS (
        SELECT {text("id")} AS id FROM {records("module.Campaigns")}
        QUALIFY sync_no = max(sync_no) OVER ()),
    listing AS (FROM {pages("module.campaign_leads")} QUALIFY sync_no = max(sync_no) OVER ())
    SELECT scope_key AS parent_id, {text("id")} AS lead_id,
           parent_id || '_' || lead_id AS junction_id, 'Campaigns' AS parent_module,
           {text("Email")} AS email, {text("Lead_Status")} AS lead_status
    FROM {elements("listing", "p", "$.data")}
    WHERE lead_id IS NOT NULL AND scope_key IN (FROM campaigns)
    {qualify_latest("parent_id, lead_id", "page_id, r_no")}"""

QUOTE_LINE_ITEMS = f"""
    WITH quotes AS (
        SELECT *, {text("id")} AS parent_id FROM {MODULE_CHANGES}
        WHERE feed = 'module.Quotes' AND parent_id IS NOT NULL AND seq IS NOT NULL
        {qualify_latest("parent_id", "seq, gone, record_id")} AND NOT gone)
    SELECT parent_id, line_no, 'Quotes' AS parent_module, {text("id", "line")} AS item_id,
           {text("Product_Name.name", "line")} AS product_name,
           {number("Quantity", "line")} AS quantity, {number("List_Price", "line")} AS list_price
    FROM {elements("quotes", "r", "$.Quoted_Items", "line")}"""
