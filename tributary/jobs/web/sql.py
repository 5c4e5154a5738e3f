"""DuckDB SQL equivalents of the web analytics jobs."""

from tributary.jobs.sql import as_integer, elements, qualify_latest, pages, text

_EVENTS = """(
    SELECT DISTINCT *, (event_time AT TIME ZONE 'UTC')::DATE AS report_date
    FROM web_events WHERE event_time IS NOT NULL)"""
_SESSION_EVENTS = f"""(
    SELECT *, if(visitor_id IS NULL, NULL, count(*) FILTER (opens) OVER visitor) AS session_no
    FROM (SELECT *, coalesce(event_time > lag(event_time) OVER visitor + INTERVAL 30 MINUTE,
                             true) AS opens
          FROM {_EVENTS}
          WINDOW visitor AS (PARTITION BY property_id, visitor_id ORDER BY event_time, event_id))
    WINDOW visitor AS (PARTITION BY property_id, visitor_id ORDER BY event_time, event_id))"""
_ITEM_VALUE = "coalesce(item.quantity, 1) * if(isfinite(item.price), item.price, 0)"
_SESSIONS = f"""(
    SELECT property_id, visitor_id, session_no, min(event_time) AS session_start,
           max(event_time) AS session_end, count(*) AS event_count, min(report_date) AS report_date,
           first(page_path ORDER BY event_time, event_id) AS landing_page,
           first(utm_source ORDER BY event_time, event_id) AS session_source,
           first(utm_medium ORDER BY event_time, event_id) AS session_medium,
           count(*) FILTER (event_name = 'purchase') AS purchases,
           sum(list_sum(list_transform(cart, lambda item: {_ITEM_VALUE})))
               FILTER (event_name = 'purchase') AS revenue,
           event_count >= 2 OR purchases > 0 AS engaged
    FROM {_SESSION_EVENTS} WHERE visitor_id IS NOT NULL
    GROUP BY property_id, visitor_id, session_no)"""


def _report_cell_value(kind: str, name: str) -> str:
    header_names = (
        f"[{text('name', 'h')} FOR h IN json_extract(p, '$.{kind}Headers[*]')]"
    )
    position = f"list_position({header_names}, '{name}')"
    return text("value", f"json_extract(r, '$.{kind}Values[*]')[{position}]")


FETCHED_REPORT_ROWS = rf"""
    SELECT scope_key AS property_id,
           regexp_replace({_report_cell_value("dimension", "date")},
                          '^([0-9]{{4}})([0-9]{{2}})([0-9]{{2}})$', '\1-\2-\3') AS report_date,
           {_report_cell_value("dimension", "country")} AS country,
           {as_integer(_report_cell_value("metric", "activeUsers"))} AS active_users,
           {as_integer(_report_cell_value("metric", "sessions"))} AS sessions,
           try_cast({_report_cell_value("metric", "engagementRate")} AS DOUBLE) AS engagement_rate
    FROM {elements(pages("web.report"), "p", "$.rows")}
    {qualify_latest("property_id, report_date, country", "page_id, r_no")}"""

EVENTS_BY_BROWSER = f"""
    SELECT property_id, report_date, event_name, browser, count(*) AS event_count,
           count(DISTINCT visitor_id) AS active_users, count(DISTINCT page_path) AS page_count
    FROM {_EVENTS}
    WHERE report_date BETWEEN '2025-03-01' AND '2025-03-28' AND event_name IS DISTINCT FROM 'scroll'
    GROUP BY ALL HAVING count(*) >= 2"""

TRAFFIC_BY_COUNTRY = f"""
    SELECT property_id, report_date, country, count(DISTINCT visitor_id) AS active_users,
           count(DISTINCT session_no || ':' || visitor_id) AS sessions,
           count(*) FILTER (event_name = 'page_view') AS page_views
    FROM {_SESSION_EVENTS} GROUP BY ALL"""

USER_ACQUISITION = f"""
    SELECT property_id, report_date, session_source, session_medium, count(*) AS sessions,
           count(DISTINCT visitor_id) AS active_users,
           count(*) FILTER (session_no = 1) AS new_users,
           count(*) FILTER (engaged) AS engaged_sessions, avg(engaged::INT) AS engagement_rate
    FROM {_SESSIONS} GROUP BY ALL"""

LANDING_PAGES = f"""
    SELECT property_id, report_date, landing_page, count(*) AS sessions,
           count(DISTINCT visitor_id) AS active_users,
           count(*) FILTER (session_no = 1) AS new_users,
           sum(purchases)::BIGINT AS key_events, coalesce(sum(revenue), 0) AS total_revenue
    FROM {_SESSIONS} GROUP BY ALL"""

USER_RETENTION = f"""
    SELECT property_id, report_date, if(session_no = 1, 'new', 'returning') AS new_vs_returning,
           count(DISTINCT visitor_id) AS active_users, count(*) AS sessions,
           avg(engaged::INT) AS engagement_rate
    FROM {_SESSIONS} GROUP BY ALL"""

PAGE_PERFORMANCE = f"""
    WITH visits AS (
        SELECT property_id, report_date, page_path, visitor_id, session_no, count(*) AS views
        FROM {_SESSION_EVENTS} WHERE event_name = 'page_view' GROUP BY ALL)
    SELECT property_id, visits.report_date, page_path, sum(views)::BIGINT AS page_views,
           count(session_start) AS sessions,
           avg((epoch_us(session_end) - epoch_us(session_start)) / 1e6) AS average_session_seconds,
           avg((event_count = 1)::INT) AS bounce_rate
    FROM visits LEFT JOIN {_SESSIONS} USING (property_id, visitor_id, session_no) GROUP BY ALL"""

ITEM_PURCHASES = f"""
    SELECT property_id, report_date, item.item_id AS item_id, item.item_name AS item_name,
           sum(if(event_name = 'view_item', units, 0))::BIGINT AS items_viewed,
           sum(if(event_name = 'add_to_cart', units, 0))::BIGINT AS items_added,
           sum(if(event_name = 'purchase', units, 0))::BIGINT AS items_purchased,
           sum(if(event_name = 'purchase', {_ITEM_VALUE}, 0)) AS item_revenue
    FROM (SELECT *, coalesce(item.quantity, 1) AS units
          FROM (SELECT *, unnest(cart) AS item FROM {_EVENTS}))
    WHERE item IS NOT NULL AND event_name IN ('view_item', 'add_to_cart', 'purchase')
    GROUP BY ALL"""

RESTATED_REPORT = f"""
    SELECT property_id, report_date, event_name, count(*) AS event_count,
           count(DISTINCT visitor_id) AS active_users, report_date >= '2025-03-18' AS restated
    FROM {_EVENTS} WHERE report_date >= '2025-03-18' OR received_at < '2025-03-22 00:00:00Z'
    GROUP BY ALL"""

VISITOR_SESSIONS = f"""
    SELECT property_id, visitor_id, session_start, session_end, event_count, landing_page, engaged
    FROM {_SESSIONS}"""
