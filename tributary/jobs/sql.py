"""DuckDB SQL fragments shared by the queries of all job packages."""


def records(feed_pattern: str) -> str:
    """Build a subquery of JSON object records from the matching feeds, parsed into ``r``."""
    return f"""(
        SELECT * FROM (
            SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS r
            FROM source_records WHERE feed LIKE '{feed_pattern}')
        WHERE json_type(r) = 'OBJECT')"""


def pages(feed: str, table: str = "api_pages") -> str:
    """Build a subquery of a feed's HTTP 200 pages with a valid JSON body, parsed into ``p``."""
    return f"""(
        SELECT * FROM (
            SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS p
            FROM {table} WHERE feed = '{feed}' AND http_status = 200)
        WHERE p IS NOT NULL)"""


def elements(source: str, json_column: str, path: str, alias: str = "r") -> str:
    """Build a subquery that explodes a JSON array into ``alias`` and its index ``<alias>_no``."""
    array_expr = f"json_extract({json_column}, '{path}[*]')"
    return f"""(
        SELECT *, unnest({array_expr}) AS {alias}, generate_subscripts({array_expr}, 1)::INT - 1 AS {alias}_no
        FROM {source})"""


def text(path: str, json_column: str = "r") -> str:
    return f"json_extract_string({json_column}, '$.{path}')"


def integer(path: str, json_column: str = "r") -> str:
    return as_integer(text(path, json_column))


def number(path: str, json_column: str = "r") -> str:
    return f"try_cast({text(path, json_column)} AS DOUBLE)"


def boolean(path: str, json_column: str = "r") -> str:
    return f"CASE {text(path, json_column)} WHEN 'true' THEN true WHEN 'false' THEN false END"


def instant(path: str, json_column: str = "r") -> str:
    return f"try_cast({text(path, json_column)} AS TIMESTAMPTZ)"


def as_integer(value: str) -> str:
    return f"try_cast(regexp_extract({value}, '^[+-]?[0-9]+$') AS BIGINT)"


def qualify_latest(keys: str, order: str) -> str:
    """Build a QUALIFY clause that keeps the latest row per key, ordered by the ``order`` columns."""
    order_by = ", ".join(f"{column} DESC NULLS LAST" for column in order.split(", "))
    return f"QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY {order_by}) = 1"
