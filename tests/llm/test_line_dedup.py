import random
import re
from collections import defaultdict

import pytest

from tests.llm.support import CONFLICTING_COLUMNS, documents, random_text
from tests.support import assert_matches_sql, assert_rows, get_executed_plan
from tributary.llm.jobs import dedupe_lines
from tributary.llm.line_dedup import apply_bitmaps, build_keep_bitmaps
from tributary.llm.sql import KEPT_LINE_DIGESTS

SHARED_LINE = "a line that many documents share"
LINES = [
    SHARED_LINE,
    f" \t{SHARED_LINE.upper()}\r\x0b\x0c",
    f"\xa0{SHARED_LINE}",
    "É is not lowered, so this differs",
    "é is not lowered, so this differs",
    "😀" * 19,
    "😀" * 20,
    "short",
    "",
    *(random_text(seed, 6) for seed in range(60)),
]


def reference_line_dedup(rows):
    def normalize(line):
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n") if doc_id is not None else ():
            doc_ids_by_line[normalize(line)].add(doc_id)
    owner_by_line = {
        key: max(ids)
        for key, ids in doc_ids_by_line.items()
        if len(key) >= 20 and len(ids) >= 3
    }
    for doc_id, text in rows:
        if doc_id is not None and text:
            kept_lines = [
                line
                for line in text.split("\n")
                if owner_by_line.get(normalize(line), doc_id) == doc_id
            ]
            text = "\n".join(kept_lines)
        yield doc_id, text, *CONFLICTING_COLUMNS


@pytest.mark.parametrize("hot_draws", [1, 6, 10**9])
def test_dedup_matches_reference_for_any_hot_key_threshold(
    spark, many_partitions, hot_draws
):
    rng = random.Random(0)
    weights = [30, 10, 3, 3, 3, 3, 3, 5, 5, *[1] * 60]
    rows = [(n, "\n".join(rng.choices(LINES, weights, k=n % 9))) for n in range(-5, 70)]
    long_text = "\n".join(
        SHARED_LINE if n % 3 else random_text(n + 99, 5) for n in range(30_000)
    )
    rows += [
        rows[7],
        (7, f"{SHARED_LINE}\nown"),
        (71, None),
        (None, SHARED_LINE),
        (-9, long_text),
    ]
    docs = documents(spark, rows)
    assert_rows(
        apply_bitmaps(docs, build_keep_bitmaps(docs, hot_draws=hot_draws)),
        reference_line_dedup(rows),
    )


def test_bitmap_run_length_encodes_kept_lines(spark):
    rows = [
        (1, f"{SHARED_LINE}\na\nb\n{SHARED_LINE}\nc"),
        (2, SHARED_LINE),
        (3, f"{SHARED_LINE}\n{SHARED_LINE}"),
        (4, None),
    ]
    bitmaps = build_keep_bitmaps(documents(spark, rows)).collect()
    assert {
        row.doc_id: (row.n_lines, row.n_dropped, row.keep_runs) for row in bitmaps
    } == {
        1: (5, 2, [(1, 2), (4, 1)]),
        2: (1, 1, []),
        3: (2, 0, [(0, 2)]),
        4: (1, 0, [(0, 1)]),
    }


def test_keeps_lines_duplicated_in_only_two_documents(spark):
    rows = [
        (1, f"{SHARED_LINE}\n{SHARED_LINE}"),
        (1, SHARED_LINE),
        (2, SHARED_LINE),
        (2, SHARED_LINE),
    ]
    assert (
        build_keep_bitmaps(documents(spark, rows)).where("n_dropped > 0").count() == 0
    )


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    assert apply_bitmaps(docs, build_keep_bitmaps(docs)).count() == 0


def test_job_matches_reference_sql_without_python_udfs(spark, data_dir):
    result_df = dedupe_lines(spark, data_dir)
    assert "rangepartitioning" in get_executed_plan(result_df)
    assert not re.search("Python|Pandas|Arrow", get_executed_plan(result_df))
    assert_matches_sql(result_df, KEPT_LINE_DIGESTS, data_dir)
