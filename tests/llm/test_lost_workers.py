"""Fault tolerance tests in which every Python task is killed once mid-run and then retried."""

import os
from concurrent.futures import ProcessPoolExecutor
from functools import partial
from itertools import islice
from multiprocessing import get_context
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark import TaskContext

from tests.llm.support import read_files
from tributary.llm import jobs
from tributary.session import build_session, run_concurrently

JOBS = ["store_token_ids", "archive_pages", "pack_documents", "flag_benchmark_leaks"]
OUTPUT_FILE_PATTERNS = {"store_token_ids": "shard-*", "archive_pages": "*.warc.gz"}


def results(spark, corpus: str, folder: Path) -> dict[str, list]:
    def run_job(name):
        kwargs = {"root": str(folder / name)} if name in OUTPUT_FILE_PATTERNS else {}
        return sorted(getattr(jobs, name)(spark, corpus, **kwargs).collect(), key=repr)

    return dict(
        zip(JOBS, run_concurrently(spark, [partial(run_job, name) for name in JOBS]))
    )


def crash_on_first_attempt(func):
    """Wrap ``func`` so a task's first attempt kills its worker when it requests a third batch."""

    def crash_after_two_batches(batches):
        yield from islice(batches, 2)
        os._exit(1)

    def wrapper(batches):
        return func(
            batches
            if TaskContext.get().attemptNumber()
            else crash_after_two_batches(batches)
        )

    return wrapper


def run_twice(corpus: str, folder: Path) -> tuple[dict, dict]:
    spark_conf = {
        "spark.checkpoint.dir": str(folder / "shared"),
        "spark.sql.execution.arrow.maxRecordsPerBatch": "16",
        "spark.sql.shuffle.partitions": "2",
        "spark.ui.showConsoleProgress": "false",
    }
    with build_session("local[4,2]", spark_conf) as spark:
        spark.sparkContext.setLogLevel("OFF")
        baseline = results(spark, corpus, folder / "undisturbed")
        df_class = type(spark.range(0))
        map_in_arrow = df_class.mapInArrow
        with patch.object(
            df_class,
            "mapInArrow",
            lambda df, f, ddl: map_in_arrow(df, crash_on_first_attempt(f), ddl),
        ):
            return baseline, results(spark, corpus, folder / "disturbed")


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> Path:
    return tmp_path_factory.mktemp("lost_workers")


@pytest.fixture(scope="module")
def runs(tables, folder):
    """Run the jobs in a separate process, because the shared session does not retry tasks."""
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        return pool.submit(run_twice, str(tables / "sf0.001"), folder).result()


@pytest.mark.parametrize("name", JOBS)
def test_results_match_baseline_after_task_retries(runs, name):
    baseline, retried = runs
    assert retried[name] == baseline[name] != []


@pytest.mark.parametrize(("name", "pattern"), OUTPUT_FILE_PATTERNS.items())
def test_partial_files_are_never_committed(runs, folder, name, pattern):
    baseline_dir = folder / "undisturbed" / name
    retried_dir = folder / "disturbed" / name
    assert list(retried_dir.glob(f".{pattern}.*")), "no task was killed while it wrote"
    assert read_files(retried_dir, pattern) == read_files(baseline_dir, pattern) != {}
