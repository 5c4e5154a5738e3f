import math
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import documents, read_files, random_text, read_corpus_rows
from tests.support import assert_rows
from tributary.llm.elias_fano import EliasFano
from tributary.llm.jobs import store_token_ids
from tributary.llm.token_store import read_token_store, write_token_store
from tributary.llm.tokens import Encoder

ROWS = [
    (-(2**63), None),
    (-4, ""),
    *((n * 7, random_text(n)) for n in range(40)),
    (500, "copy"),
    (500, "copy"),
    (500, "other"),
    (2**63 - 1, random_text(0, 50_000)),
]


@settings(deadline=None)
@given(st.lists(st.integers(-(2**63), 2**63 - 1) | st.integers(0, 9)).map(sorted))
def test_select_returns_every_value_after_round_trip(values):
    encoded = EliasFano.from_bytes(
        EliasFano.encode(np.array(values, np.int64)).to_bytes()
    )
    assert encoded.select(np.arange(len(values))[::-1]).tolist() == values[::-1]


def test_encoded_offsets_use_near_optimal_space():
    rng = np.random.default_rng(0)
    offsets = np.cumsum(rng.geometric(1 / 1000, 100_000))
    encoded = EliasFano.encode(offsets)
    assert len(encoded.to_bytes()) * 8 / len(offsets) < math.log2(1000) + 2.25
    indices = rng.integers(len(offsets), size=5000)
    assert (encoded.select(indices) == offsets[indices]).all()


def test_rejects_unsorted_values_out_of_range_indices_and_truncated_bytes():
    with pytest.raises(ValueError, match="ascending"):
        EliasFano.encode(np.array([2, 1]))
    with pytest.raises(IndexError):
        EliasFano.encode(np.array([1, 2])).select(np.array([2]))
    with pytest.raises(ValueError, match="cut short"):
        EliasFano.from_bytes(EliasFano.encode(np.arange(0, 9000, 90)).to_bytes()[:-1])


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("store")
    docs_df = documents(spark, [*ROWS[::-1], (None, "no id")])
    write_token_store(docs_df, str(root), Encoder(), 2, shard_bytes=8000)
    return root


def test_edge_case_rows_round_trip_in_order(spark, store, plain_ids):
    expected, offset = [], 0
    for position, (doc_id, text) in enumerate(ROWS):
        ids = np.array([*plain_ids(text), 2], "<u4")
        expected.append((doc_id, position, offset, len(ids), ids.tobytes()))
        offset += len(ids)
    assert_rows(read_token_store(spark, str(store)), expected)
    assert_rows(read_token_store(spark, str(store), 9, 31), expected[9:31])


def test_concatenated_id_files_form_flat_token_array(store, plain_ids):
    files = read_files(store, "*.ids")
    all_ids = np.frombuffer(b"".join(files.values()), "<u2")
    assert len(files) > 2
    assert all_ids.tolist() == [
        token for _, text in ROWS for token in [*plain_ids(text), 2]
    ]


def test_output_files_are_independent_of_input_partitioning(spark, store, tmp_path):
    write_token_store(
        documents(spark, ROWS).repartition(5), str(tmp_path), Encoder(), 2, 8000
    )
    assert read_files(tmp_path, "shard-*") == read_files(store, "shard-*")


def test_completed_store_is_not_overwritten(spark, store):
    with pytest.raises(FileExistsError):
        write_token_store(documents(spark, []), str(store), Encoder(), 2)


def test_ids_above_16_bits_use_wider_dtype(spark, tmp_path):
    write_token_store(documents(spark, [(1, "")]), str(tmp_path), Encoder(), 70_000)
    assert read_token_store(spark, str(tmp_path)).first().ids == (70_000).to_bytes(
        4, "little"
    )


def test_empty_input_writes_empty_store(spark, tmp_path):
    assert (
        write_token_store(documents(spark, []), str(tmp_path), Encoder(), 2)["shards"]
        == []
    )
    assert read_token_store(spark, str(tmp_path)).count() == 0


def test_job_reports_every_document(spark, corpus, plain_ids):
    expected, offset = [], 0
    for row in read_corpus_rows(corpus, "documents"):
        ids = np.array([*plain_ids(row["text"]), 2], "<u4")
        expected.append((row["doc_id"], offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert_rows(store_token_ids(spark, corpus), expected)
