import random
import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    CONFLICTING_COLUMNS,
    documents,
    random_text,
    read_corpus_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows, create_df
from tributary.llm import decontamination
from tributary.llm.decontamination import (
    find_benchmark_matches,
    find_contaminated_documents,
    drop_contaminated,
)
from tributary.llm.jobs import flag_benchmark_leaks
from tributary.llm.tiling import greedy_tiles
from tributary.llm.words import PolynomialHasher

ITEM = random_text(100, 30).split()


def create_items_df(spark, rows):
    return with_conflicting_columns(create_df(spark, "item_id long, text string", rows))


def tokenize(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def reference_greedy_tiling(pattern, text, min_match):
    """Compute greedy string tiling by brute force, checking every position pair for each tile."""
    pattern = [*pattern, object()]
    text = [*text, object()]
    tiles = []
    while True:
        best = (0, 0, 0)
        for pattern_pos, text_pos in product(range(len(pattern)), range(len(text))):
            length = 0
            while pattern[pattern_pos + length] == text[text_pos + length]:
                length += 1
            best = (pattern_pos, text_pos, length) if length > best[2] else best
        pattern_pos, text_pos, length = best
        if length < min_match:
            return tiles
        tiles.append(best)
        pattern[pattern_pos : pattern_pos + length] = [object()] * length
        text[text_pos : text_pos + length] = [object()] * length


@settings(deadline=None, max_examples=300)
@given(*[st.lists(st.integers(1, 3), max_size=25)] * 2, st.integers(1, 4))
def test_greedy_tiles_match_reference(pattern, text, min_match):
    arrays = np.array(pattern, np.int64), np.array(text, np.int64)
    assert greedy_tiles(
        *arrays, min_match, PolynomialHasher()
    ) == reference_greedy_tiling(pattern, text, min_match)


def test_word_hashes_ignore_case_punctuation_and_adjacent_texts():
    hashes, offsets = PolynomialHasher().words(
        pa.array(["“Été,\xa0ÉTÉ”", None, "", "x-été", "漢字漢"])
    )
    assert offsets.tolist() == [0, 2, 2, 2, 4, 7]
    assert (
        hashes[0] == hashes[1] == hashes[3] != hashes[2]
        and hashes[4] == hashes[6] != hashes[5]
    )


def test_word_hashes_are_independent_of_chunk_size(monkeypatch):
    texts = pa.array(
        [random_text(1), None, "x" * 50, random_text(2).replace(" ", "\n")]
    )
    expected = PolynomialHasher().words(texts, stems=(4,))
    monkeypatch.setattr("tributary.llm.words.CHARACTERS_PER_PASS", 7)
    assert all(
        map(np.array_equal, PolynomialHasher().words(texts, stems=(4,)), expected)
    )


def test_coverage_sums_reordered_and_scattered_passages(spark):
    first, second, third = (" ".join(ITEM[start : start + 6]) for start in (0, 10, 20))
    rows = [
        (
            1,
            f"{random_text(1, 3)} {third.upper()}! {random_text(2, 4)} {first}; {second}",
        ),
        (
            2,
            f"{first} {random_text(3)} {first} {random_text(4)} {first} {random_text(5)} {second}",
        ),
        (3, " ".join(reversed(ITEM))),
    ]
    items_df = create_items_df(spark, [(7, " ".join(ITEM))])
    [match] = find_benchmark_matches(documents(spark, rows), items_df).collect()
    assert (match.doc_id, match.item_id, match.coverage) == (1, 7, 0.6)
    assert match.tiles == [(0, 13, 6), (10, 19, 6), (20, 3, 6)]


def test_short_item_requires_full_contiguous_match(spark):
    items = [(1, "Red fox jumps"), (2, "zyzzyva"), (3, " ".join(ITEM)), (4, "?")]
    rows = [
        (1, "red fox jumps"),
        (2, f"{' '.join(ITEM)} red, FOX jumps zyzzyva"),
        (3, "jumps red fox"),
        (4, "jumps and red fox never jumps"),
    ]
    matches_df = find_benchmark_matches(
        documents(spark, rows).coalesce(1), create_items_df(spark, items)
    )
    expected = [(1, 1, 1.0), (2, 1, 1.0), (2, 2, 1.0), (2, 3, 1.0)]
    assert_rows(matches_df.select("doc_id", "item_id", "coverage"), expected)


@pytest.mark.parametrize(("common_uses", "cells"), [(1, 1 << 22), (1000, 1)])
def test_no_false_negatives_with_common_phrases_or_saturated_filter(
    spark, monkeypatch, common_uses, cells
):
    monkeypatch.setattr(decontamination, "MAX_FILTER_CELLS", cells)
    rng = random.Random(0)
    phrases = [random_text(seed, 2 + seed % 5) for seed in range(30)]

    def generate_rows(n_rows, n_phrases):
        weights = [8, 8, 8, *[1] * 27]
        return [
            (n, " ".join(rng.choices(phrases, weights, k=n_phrases)))
            for n in range(n_rows)
        ]

    rows = generate_rows(40, 12)
    items = generate_rows(15, 4)
    expected = []
    for (doc_id, text), (item_id, item) in product(rows, items):
        covered_words = sum(
            tile[2] for tile in reference_greedy_tiling(item.split(), text.split(), 3)
        )
        if (coverage := covered_words / len(item.split())) >= 0.6:
            expected.append((doc_id, item_id, coverage))
    matches_df = find_benchmark_matches(
        documents(spark, rows), create_items_df(spark, items), 3, 0.6, common_uses
    )
    assert expected
    assert_rows(matches_df.select("doc_id", "item_id", "coverage"), expected)


def test_duplicate_passages_and_items_are_tiled_once(spark, monkeypatch):
    call_count = spark.sparkContext.accumulator(0)

    def greedy_tiles_spy(*args):
        call_count.add(1)
        return greedy_tiles(*args)

    monkeypatch.setattr(decontamination, "greedy_tiles", greedy_tiles_spy)
    item = " ".join(ITEM)
    docs = documents(
        spark, [(n, f"{random_text(100 + n, n)} {item}") for n in range(30)]
    )
    items_df = create_items_df(
        spark, [(1, item), (1, item), (2, item.upper()), (3, f"{item}?")]
    )
    matches = (
        find_benchmark_matches(docs, items_df)
        .select("doc_id", "item_id", "tiles")
        .collect()
    )
    assert sorted(matches) == [
        (n, item_id, [(0, n, len(ITEM))]) for n in range(30) for item_id in (1, 2, 3)
    ]
    assert call_count.value == 1
    contaminated_df = find_contaminated_documents(docs.union(docs), items_df).drop(
        "text_hash"
    )
    assert_rows(contaminated_df, [(n, 1.0, 3) for n in range(30)])


def test_edge_case_rows_are_dropped_only_if_contaminated(spark):
    item = " ".join(ITEM)
    long_text = random_text(1, 100_000)
    items_df = create_items_df(
        spark, [(None, item), (None, item), (2, None), (3, ""), (4, "far too short")]
    )
    clean_rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (4, "too short"),
        (None, "fine"),
        (6, "fine"),
    ]
    contaminated_rows = [
        (5, f"{long_text} {item}"),
        (6, item),
        (6, item),
        (None, item),
        (7, "far too short"),
    ]
    result_df = drop_contaminated(
        documents(spark, [*contaminated_rows, *clean_rows]), items_df
    )
    assert_rows(result_df, [(*row, *CONFLICTING_COLUMNS) for row in clean_rows])


def test_empty_documents_or_items_return_no_matches(spark):
    rows = [(1, " ".join(ITEM))]
    assert (
        find_benchmark_matches(
            documents(spark, []), create_items_df(spark, rows)
        ).count()
        == 0
    )
    assert (
        find_benchmark_matches(
            documents(spark, rows), create_items_df(spark, [])
        ).count()
        == 0
    )


def test_job_flags_documents_containing_benchmark_items(spark, corpus):
    items = [
        " ".join(tokenize(row["text"])) for row in read_corpus_rows(corpus, "benchmark")
    ]
    doc_rows = read_corpus_rows(corpus, "documents")
    texts = {row["doc_id"]: " ".join(tokenize(row["text"])) for row in doc_rows}
    expected = {
        doc_id: any(item and item in text for item in items)
        for doc_id, text in texts.items()
    }
    assert any(expected.values())
    flags_df = flag_benchmark_leaks(spark, corpus).select("doc_id", "contaminated")
    assert_rows(flags_df, expected.items())
