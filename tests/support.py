"""Test helpers for comparing results and building small landing zones."""

import json
import math
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import UTC, datetime, timedelta
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tributary.sinks.table import Table
from tributary.sources.landing import SCHEMAS

START = datetime(2025, 3, 1, tzinfo=UTC)


def at(minutes: float) -> datetime:
    return START + timedelta(minutes=minutes)


def create_arrow_table(schema: str, rows: Iterable[Sequence | dict]) -> pa.Table:
    struct = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(struct))


def create_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence | dict]
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def rows_of(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def assert_rows(
    actual: DataFrame | Iterable, expected: Iterable, json_at: Sequence[int] = ()
) -> None:
    """Assert that rows match, ignoring row order, float rounding and JSON column formatting."""
    sides = []
    for side in (actual, expected):
        rows = rows_of(side) if isinstance(side, DataFrame) else side
        normalized = [
            [_normalize_value(v, i in json_at) for i, v in enumerate(row)]
            for row in rows
        ]
        sides.append(sorted(normalized, key=_sort_key))
    for got, wanted in zip(*sides, strict=False):
        assert len(got) == len(wanted) and all(
            map(_values_equal, got, wanted)
        ), f"{got} != {wanted}"
    assert len(sides[0]) == len(
        sides[1]
    ), f"{len(sides[0])} rows instead of {len(sides[1])}"


def _normalize_value(value: Any, is_json: bool) -> Any:
    if is_json and value is not None:
        return json.dumps(json.loads(value), sort_keys=True)
    return value.astimezone(UTC) if isinstance(value, datetime) else value


def _sort_key(row: list) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [f"{value:.6e}" for value in row if isinstance(value, float)]


def _values_equal(got: Any, wanted: Any) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return repr(got) == repr(wanted) or math.isclose(
            got, wanted, rel_tol=1e-9, abs_tol=1e-9
        )
    return type(got) is type(wanted) and got == wanted


def run_sql(query: str, data_dir: str | Path) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the landing zone tables and return its column names and rows."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in query:
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
                )
        result = connection.sql(query)
        return result.columns, result.fetchall()


def assert_matches_sql(df: DataFrame, query: str, data_dir: str | Path) -> None:
    columns, expected = run_sql(query, data_dir)
    assert df.columns == columns
    assert_rows(
        df, expected, [i for i, name in enumerate(columns) if name.endswith("_json")]
    )


def landed(data_dir: str | Path, table: str, feed: str = "") -> list[dict]:
    """Read a table's raw rows in landing order, optionally filtered by the ``feed`` prefix."""
    arrow_table = pq.read_table(Path(data_dir, f"{table}.parquet"))
    sorted_rows = arrow_table.sort_by(arrow_table.column_names[0]).to_pylist()
    return [row for row in sorted_rows if not feed or row["feed"].startswith(feed)]


def land(data_dir: Path, table: str, rows: pa.Table | Iterable[Sequence | dict]) -> str:
    """Append a Parquet file to a landing zone table and return ``data_dir`` as a string."""
    table_dir = data_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = (
        rows if isinstance(rows, pa.Table) else create_arrow_table(SCHEMAS[table], rows)
    )
    pq.write_table(
        arrow_table, table_dir / f"part-{len(list(table_dir.iterdir())):04d}.parquet"
    )
    return str(data_dir)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def collect_row_metrics(df: DataFrame) -> Counter[str]:
    """Run a query and return the ``scanned`` and ``shuffled`` row counts from Spark's metrics."""
    metric_names = {
        "FileSourceScanExec": "numOutputRows",
        "ShuffleExchangeExec": "shuffleRecordsWritten",
    }
    df.collect()
    row_counts = Counter()
    nodes = [df._jdf.queryExecution().executedPlan()]
    for node in nodes:
        node_type, children = node.getClass().getSimpleName(), node.children()
        if node_type in metric_names:
            name = "scanned" if "Scan" in node_type else "shuffled"
            row_counts[name] += node.metrics().apply(metric_names[node_type]).value()
        nodes += [children.apply(i) for i in range(children.size())]
        nodes += [node.executedPlan()] if node_type == "AdaptiveSparkPlanExec" else []
        nodes += [node.plan()] if node_type.endswith("QueryStageExec") else []
    return row_counts


def is_json(text: str | None) -> bool:
    try:
        json.loads(text, parse_constant=int)
    except (TypeError, ValueError):
        return False
    return True


def make_http_exchange(number: int, feed: str, body: Any, **fields: Any) -> dict:
    """Build an ``http_exchanges`` row for a fake host. ``next`` sets the next-page link."""
    next_url = fields.pop("next", None)
    headers = (
        [{"name": "LINK", "value": f'<{next_url}>; rel="next"'}] if next_url else []
    )
    defaults = {
        "scope_key": "s",
        "sync_no": 1,
        "fetched_at": START,
        "url": "one",
        "http_status": 200,
    }
    text = body if isinstance(body, str) else json.dumps(body)
    return (
        {"exchange_id": number, "feed": feed, "body": text, "headers": headers}
        | defaults
        | fields
    )


def fail_after_each_write(monkeypatch: Any) -> None:
    """Make every table write succeed and then fail its job, before Spark commits the batch."""
    original_publish = Table._publish

    def publish_and_fail(*args: Any, **kwargs: Any) -> None:
        original_publish(*args, **kwargs)
        raise RuntimeError("stopped")

    monkeypatch.setattr(Table, "_publish", publish_and_fail)


def run_checks_concurrently(
    request: Any, check: Callable[[Callable], None]
) -> dict[Callable, Future]:
    """Run ``check`` on the ``job`` parameter of each selected test in the requesting module.

    Checks run concurrently because a single job leaves most cores idle.
    """
    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    jobs = dict.fromkeys(item.callspec.params["job"] for item in selected_tests)
    with ThreadPoolExecutor(4) as pool:
        return {job: pool.submit(check, job) for job in jobs}
