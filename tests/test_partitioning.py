"""Test that a large time series is split into small partitions. All samples are synthetic."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import isnull, spark_partition_id, unix_seconds

from tests.support import assert_rows, rows_of
from tributary.jobs.historian.samples import (
    stream_series_calculated,
    read_usable_samples,
)
from tributary.operators import series
from tributary.operators.partitioning import partitions_for
from tributary.session import materialize
from tributary.sources.landing import LandingReader

pytestmark = pytest.mark.usefixtures("small_tasks")

SAMPLE_COUNT = 36_000
# Half the rows per partition of an even split across the session's eight shuffle partitions.
MAX_ROWS_PER_TASK = SAMPLE_COUNT / 16


def land_samples(spark, landing_dir, reading_expr="id", read_at=0):
    """Write one sample per second to the landing zone, all for a single tag and day."""
    spark.range(SAMPLE_COUNT).selectExpr(
        "'t' AS tag_webid",
        "timestamp_seconds(id) AS sample_time",
        f"double({reading_expr}) AS reading",
        f"timestamp_seconds({read_at}) AS ingested_at",
    ).write.parquet(f"{landing_dir}/tag_samples.parquet", "append")
    return LandingReader(spark, str(landing_dir))


def get_partition_sizes(df):
    return [size for _, size in rows_of(df.groupBy(spark_partition_id()).count())]


def test_partition_count_scales_with_input_size_unless_small_or_unknown(
    spark, tmp_path
):
    assert [partitions_for(spark.range(n << 10)) for n in (1, 20, 200)] == [
        None,
        20,
        200,
    ]
    assert partitions_for(spark.createDataFrame([(1,)], "id int")) is None
    assert (
        partitions_for(land_samples(spark, tmp_path).as_stream().table("tag_samples"))
        is None
    )


def test_corrections_are_applied_in_small_partitions(spark, tmp_path):
    land_samples(spark, tmp_path)
    usable_df = read_usable_samples(
        land_samples(spark, tmp_path, "nullif(-id, 0)", read_at=1)
    )
    assert max(get_partition_sizes(usable_df)) < MAX_ROWS_PER_TASK
    actual = usable_df.select(unix_seconds("sample_time"), "reading")
    assert_rows(actual, [(i, -float(i)) for i in range(1, SAMPLE_COUNT)])


def test_large_batch_is_logged_in_small_partitions_and_accepts_corrections(
    spark, tmp_path
):
    for read_at, sign in enumerate((1, -1)):
        land_samples(spark, tmp_path, f"{sign} * id", read_at)
        averages = stream_series_calculated(spark, str(tmp_path), f"{tmp_path}/tables")
        assert_rows(
            averages.select(unix_seconds("window_start"), "average", "sample_count"),
            [
                (start, sign * (start + 29.5), 60)
                for start in range(0, SAMPLE_COUNT, 60)
            ],
        )
    log_files = (tmp_path / "tables/minute_averages_readings").rglob("*.parquet")
    sizes = [pq.read_metadata(file).num_rows for file in log_files]
    assert sum(sizes) == 2 * SAMPLE_COUNT and max(sizes) < MAX_ROWS_PER_TASK


@pytest.mark.parametrize("any_slice_width", [7], indirect=True)
def test_as_of_join_runs_in_small_partitions(
    spark, tmp_path, monkeypatch, any_slice_width
):
    def materialize_spy(timeline):
        sizes.extend(get_partition_sizes(timeline.filter(isnull("sample"))))
        return materialize(timeline)

    sizes, landing = [], land_samples(spark, tmp_path)
    monkeypatch.setattr(series, "materialize", materialize_spy)
    midpoint_expr = "sample_time + INTERVAL 0.5 SECONDS AS query_time"
    probes = landing.table("tag_samples").selectExpr("tag_webid", midpoint_expr)
    joined_df = series.join_samples_as_of(read_usable_samples(landing), probes)
    assert sum(sizes) == SAMPLE_COUNT and max(sizes) < MAX_ROWS_PER_TASK
    assert_rows(
        joined_df.select(unix_seconds("query_time"), "reading", "interpolated"),
        [
            (i, float(i), i + 0.5 if i < SAMPLE_COUNT - 1 else None)
            for i in range(SAMPLE_COUNT)
        ],
    )
