"""Test every corpus job on empty tables and on id-only tables with duplicate ids."""

import inspect

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import run_checks_concurrently, land
from tributary.cli import is_job
from tributary.llm import jobs

TABLES = ("documents", "labels", "benchmark", "pages", "embeddings", "conversations")
# Expected output row counts for the ids 0, 100, 100 and null. Unlisted jobs return four rows.
EXPECTED_ID_ONLY_ROW_COUNTS = {
    jobs.store_token_ids: 3,
    jobs.flag_benchmark_leaks: 3,
    jobs.archive_pages: 2,
    jobs.group_near_duplicates: 3,
    jobs.search_embeddings: 0,
    jobs.pack_conversations: 1,
    jobs.search_documents: 0,
    jobs.find_shared_prefixes: 3,
}


@pytest.fixture(
    scope="module", params=[[], [0, 100, 100, None]], ids=["no rows", "only ids"]
)
def checks(request, spark, tables, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("barren")
    ids = request.param
    for name in TABLES:
        schema = pq.read_schema(tables / "sf0.001" / f"{name}.parquet")
        land(
            corpus_dir,
            name,
            pa.Table.from_pylist([{schema.names[0]: row_id} for row_id in ids], schema),
        )

    def check_row_count(job):
        expected = EXPECTED_ID_ONLY_ROW_COUNTS.get(job, 4) if ids else 0
        assert len(job(spark, str(corpus_dir)).collect()) == expected

    return run_checks_concurrently(request, check_row_count)


@pytest.mark.parametrize("job", dict(inspect.getmembers(jobs, is_job)).values())
def test_job_returns_expected_row_count(checks, job):
    checks[job].result()
