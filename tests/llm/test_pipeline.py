from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

import corpus_pipeline
from tests.llm.support import read_corpus_rows, with_conflicting_columns
from tests.support import create_df
from tributary.session import materialize

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
FILTER_STAGES = corpus_pipeline.STAGES[:-1]


@pytest.fixture(scope="module")
def good_lines(corpus):
    """Return long, unique lines from high-quality documents that contain no benchmark item."""
    good_ids = {
        row["doc_id"]
        for row in read_corpus_rows(corpus, "labels")
        if row["quality"] == 1
    }
    texts = {
        row["doc_id"]: row["text"] or ""
        for row in read_corpus_rows(corpus, "documents")
    }
    items = [
        row["text"] for row in read_corpus_rows(corpus, "benchmark") if row["text"]
    ]
    line_counts = Counter(line for text in texts.values() for line in text.split("\n"))
    clean_texts = [
        texts[n]
        for n in sorted(good_ids)
        if not any(item in texts[n] for item in items)
    ]
    return [
        line
        for text in clean_texts
        for line in text.split("\n")
        if len(line) > 500 and line_counts[line] == 1
    ]


def test_each_stage_removes_only_targeted_content(spark, corpus, good_lines, plain_ids):
    (
        shared_line,
        near_dup_line,
        contaminated_line,
        dup_line,
        null_id_line,
        *unique_lines,
    ) = good_lines
    item = next(
        row["text"] for row in read_corpus_rows(corpus, "benchmark") if row["text"]
    )
    # Synthetic low-quality text.
    low_quality_text = unique_lines[0].upper().replace(" ", "!! ")
    rows = [
        (1, low_quality_text),
        *((n, f"{unique_lines[n]}\n{shared_line}") for n in (2, 3, 4)),
        *((5, near_dup_line), (6, near_dup_line.replace(" ", "  ", 1))),
        (7, f"{contaminated_line} {item}"),
        *((8, dup_line), (8, dup_line), (None, null_id_line)),
        (9, " ".join(unique_lines[5:] * 5)),
    ]
    docs = with_conflicting_columns(
        create_df(spark, SCHEMA, [(*row, None, None, None) for row in rows])
    )
    input_dtypes, ids_per_stage = docs.dtypes, []
    for _, stage in FILTER_STAGES:
        docs = materialize(stage(spark, docs, corpus))
        assert docs.dtypes == input_dtypes
        ids_per_stage.append(
            [row.doc_id for row in docs.select("doc_id").orderBy("doc_id").collect()]
        )
    assert ids_per_stage == [
        [None, 2, 3, 4, 5, 6, 7, 8, 8, 9],
        [None, 2, 3, 4, 5, 6, 7, 8, 8, 9],
        [None, 2, 3, 4, 5, 7, 8, 9],
        [None, 2, 3, 4, 5, 8, 9],
    ]
    rows_by_id = {row.doc_id: row for row in docs.collect()}
    assert [rows_by_id[n].text for n in (2, 3, 4)] == [
        unique_lines[2],
        unique_lines[3],
        f"{unique_lines[4]}\n{shared_line}",
    ]
    assert all(row.n_chars == len(row.text) for row in rows_by_id.values())
    token_counts_df = (
        corpus_pipeline.pack_sequences(spark, docs, corpus)
        .groupBy("doc_id")
        .sum("length")
    )
    assert dict(token_counts_df.collect()) == {
        n: len(plain_ids(row.text)) + 1 for n, row in rows_by_id.items()
    }


def test_filter_stages_handle_null_empty_and_blank_texts(spark, corpus):
    docs = create_df(
        spark,
        SCHEMA,
        [(n, text, None, None, 0) for n, text in enumerate([None, "", " "])],
    )
    texts_by_stage = {
        name: [
            row.text for row in stage(spark, docs, corpus).orderBy("doc_id").collect()
        ]
        for name, stage in FILTER_STAGES
    }
    assert texts_by_stage["quality"] == []
    assert (
        texts_by_stage["line_dedup"]
        == texts_by_stage["decontamination"]
        == [None, "", " "]
    )
    assert texts_by_stage["near_dedup"] == [None]


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_empty_input_returns_no_rows(spark, corpus, name):
    assert (
        dict(corpus_pipeline.STAGES)[name](
            spark, create_df(spark, SCHEMA, []), corpus
        ).count()
        == 0
    )


def test_run_packs_most_documents_and_cleans_up_intermediate_tables(
    spark, corpus, own_shared_folder
):
    agg_exprs = count_distinct("doc_id"), F.sum("length") / count_distinct(
        "sequence_id"
    )
    n_packed_docs, avg_seq_length = (
        corpus_pipeline.run(spark, corpus).agg(*agg_exprs).first()
    )
    assert (
        0.6 < n_packed_docs / len(read_corpus_rows(corpus, "documents")) < 0.9
        and avg_seq_length > 1010
    )
    assert len(list(own_shared_folder.iterdir())) == 1
