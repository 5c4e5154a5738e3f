"""Verify that jobs write the same tables regardless of input batching or interruptions."""

import random
from dataclasses import replace

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from tests.support import assert_rows, land, rows_of
from tributary.jobs.chat import directory
from tributary.jobs.chat import messages as chat
from tributary.jobs.code_hosting import repositories
from tributary.jobs.connections import archived
from tributary.jobs.crm import cursors, deals, modules
from tributary.jobs.product import events as product

INCREMENTAL_JOBS = {
    cursors.incremental_lookback: ("deal_changes", "sync_no"),
    chat.high_water_marks: ("chat_messages", "sync_no"),
    directory.ingest_snapshot_history: ("chat_snapshots", "snapshot_no"),
    repositories.ingest_code_reviews: ("api_pages", "sync_no"),
    archived.source_cursor_stream: ("source_records", "record_id"),
    archived.source_partitioned_stream: ("api_pages", "sync_no"),
}


def test_merging_same_batch_twice_is_idempotent(spark, tables, tmp_path):
    first_df, second_df = (
        deals.merge_change_batch(spark, tables / "sf0.001", tmp_path) for _ in range(2)
    )
    assert_rows(second_df.drop("effect"), rows_of(first_df.drop("effect")))
    assert_rows(second_df.select("effect").distinct(), [("ignored",)])


def test_stream_without_input_files_produces_empty_table(spark, tmp_path):
    (tmp_path / "deal_changes.parquet").mkdir()
    assert_rows(deals.ingest_cdc_deletes_history(spark, tmp_path), [])
