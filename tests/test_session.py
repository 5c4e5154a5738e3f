from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock
from urllib.parse import urlsplit

import pytest
from pyspark import cloudpickle

from tributary.cli import main
from tributary.session import (
    run_concurrently,
    materialize,
    materialize_step,
    release,
    scratch,
    shared_folder,
)


def make_fake_session(master, conf):
    spark_context = Mock(master=master)
    spark_context.getCheckpointDir.return_value = None
    return SimpleNamespace(sparkContext=spark_context, conf=conf)


def folder_of(df):
    return Path(urlsplit(df.inputFiles()[0]).path).parent


def test_materialize_writes_to_shared_folder(spark):
    [file] = materialize(spark.range(1).coalesce(1)).inputFiles()
    assert urlsplit(file).path.startswith(urlsplit(shared_folder(spark)).path)


def test_release_deletes_only_materialized_dataframes(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "given"))
    source_df = spark.read.parquet(str(tmp_path / "given"))
    materialized_df = materialize(source_df)
    release(source_df, materialized_df.select("id"))
    assert source_df.count() == materialized_df.count() == 3
    release(materialized_df, materialized_df)
    assert folder_of(source_df).exists() and not folder_of(materialized_df).exists()


def test_scratch_scope_releases_own_dataframes_from_all_threads_on_error(spark):
    outer_df = materialize(spark.range(1))
    with pytest.raises(ZeroDivisionError), scratch():
        scoped_dfs = run_concurrently(spark, [lambda: materialize(outer_df)] * 2)
        raise ZeroDivisionError
    assert [folder_of(df).exists() for df in (outer_df, *scoped_dfs)] == [
        True,
        False,
        False,
    ]


def test_materialize_step_keeps_only_its_result_in_enclosing_scope(spark):
    intermediate_dfs = []

    def step():
        intermediate_dfs.append(materialize(spark.range(5)))
        return intermediate_dfs[0].filter("id > 2")

    with scratch():
        result_df = materialize_step(step)
        assert result_df.count() == 2 and not folder_of(intermediate_dfs[0]).exists()
    assert not folder_of(result_df).exists()


def test_cli_cleans_up_its_materialized_data(
    spark, tables, tmp_path, own_shared_folder
):
    output_path = str(tmp_path / "result")
    other_run_dir = own_shared_folder / "tributary-of-another-run"
    other_run_dir.mkdir()
    main(
        [
            "run",
            "drain_page_chains",
            "--data",
            str(tables / "sf0.001"),
            "--output",
            output_path,
        ]
    )
    assert spark.read.parquet(output_path).count() > 0
    assert list(own_shared_folder.iterdir()) == [other_run_dir]


def test_materialize_is_picklable_and_unpickled_release_keeps_driver_data(spark):
    materialized_df = materialize(spark.range(1))
    _, unpickled_release = cloudpickle.loads(cloudpickle.dumps((materialize, release)))
    unpickled_release(materialized_df)
    assert folder_of(materialized_df).exists()


def test_configured_checkpoint_dir_is_used_unchanged():
    session = make_fake_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared"})
    assert shared_folder(session) == "hdfs:///shared"
    session.sparkContext.setCheckpointDir.assert_not_called()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(make_fake_session(master, {}))


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, [spark.range(size).count for size in (3, 1, 2)]) == [
        3,
        1,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [lambda: 1, lambda: 1 / 0])
