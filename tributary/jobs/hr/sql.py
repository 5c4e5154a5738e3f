"""DuckDB SQL equivalents of the HR jobs."""

from tributary.jobs.sql import elements, integer, qualify_latest, number, pages, text

_ODATA_RESULTS = "coalesce(json_extract(p, '$.d.results'), json_extract(p, '$.d'))"


def _parse_odata_timestamp(path: str) -> str:
    millis = (
        rf"regexp_extract({text(path)}, '^/Date\((-?[0-9]+)([+-][0-9]{{4}})?\)/$', 1)"
    )
    return f"to_timestamp(floor(try_cast({millis} AS BIGINT) / 1000))"


CURRENT_USERS = f"""
    SELECT {text("userId")} AS user_id, {_parse_odata_timestamp("lastModifiedDateTime")} AS modified_at,
           {text("lastName")} AS last_name, {text("department")} AS department,
           {_parse_odata_timestamp("hireDate")} AS hired_at, {number("salary")} AS salary,
           {text("manager.userId")} AS manager_id
    FROM {elements(pages("hr.users"), _ODATA_RESULTS, "$")}
    WHERE user_id IS NOT NULL AND modified_at IS NOT NULL
    {qualify_latest("user_id", "modified_at, page_id, r_no")}"""

PICKLIST_OPTIONS = f"""
    WITH listing AS (FROM {pages("hr.picklists")} QUALIFY sync_no = max(sync_no) OVER ())
    SELECT DISTINCT {text("id")} AS option_id, {text("externalCode")} AS external_code,
           {text("optionValue")} AS option_value, {integer("sortOrder")} AS sort_order,
           {text("status")} AS status
    FROM {elements("listing", _ODATA_RESULTS, "$")}"""
