import numpy as np
import pytest

from tests.llm.support import (
    documents,
    random_text,
    read_corpus_rows,
    with_conflicting_columns,
)
from tests.support import create_df, get_executed_plan
from tributary.llm import language
from tributary.llm.jobs import identify_languages
from tributary.llm.language import Landmarks, LanguageModel, hash_ngrams

# Three synthetic languages. The last has only a few training examples.
ALPHABETS = {"aa": "etaoinsh", "bb": "etaurlkz", "cc": "абвгдежз"}
ROWS = [
    (lang, random_text(seed, 40, ALPHABETS[lang]))
    for lang, count in (("aa", 300), ("bb", 60), ("cc", 3))
    for seed in range(count)
]


def fit_model(spark, rows):
    docs = with_conflicting_columns(create_df(spark, "lang string, text string", rows))
    return LanguageModel.fit(docs, landmarks=24, per_language=50)


def predicted(spark, model, texts):
    docs = documents(spark, [(None, text) for text in texts])
    return [row[0] for row in docs.select(model.predict("text")).collect()]


@pytest.fixture(scope="module")
def model(spark):
    return fit_model(
        spark, [*ROWS, *[ROWS[0]] * 200, (None, "text"), ("dd", None), ("dd", "12 3")]
    )


def test_kernel_counts_shared_ngrams_of_every_length():
    texts = ["Banana bread", "bandana", "ab", "ÀB"]
    ngrams = [
        {text[i : i + n] for n in (1, 2, 3) for i in range(len(text) - n + 1)}
        for text in map(str.lower, texts)
    ]
    expected = [
        [len(a & b) / (len(a) * len(b)) ** 0.5 for b in ngrams[:3]] for a in ngrams
    ]
    ngram_hashes = [hash_ngrams(text, 3) for text in texts]
    assert Landmarks.of(ngram_hashes[:3]).kernel(ngram_hashes) == pytest.approx(
        np.array(expected)
    )


@pytest.mark.parametrize(
    "text", ["", "ωψ", "Banana ωψ", random_text(1), random_text(2)], ids=range(5)
)
def test_sparse_ngram_weighting_matches_dense_product(monkeypatch, text):
    monkeypatch.setattr(language, "GRAMS_PER_PRODUCT", 7)
    landmarks = Landmarks.of(
        [hash_ngrams(sample, 4) for sample in ("banana bread", random_text(1))]
    )
    weights = np.random.default_rng(0).normal(size=(len(landmarks.grams), 3))
    [dense] = landmarks.product([hash_ngrams(text, 4)], lambda rows: weights[rows])
    assert landmarks.weigh(hash_ngrams(text, 4), weights) == pytest.approx(
        dense, abs=1e-12
    )


def test_predictions_match_exact_kernel_ridge_regression(spark):
    def extract_ngrams(text):
        return {text[i : i + n] for n in (1, 2, 3, 4) for i in range(len(text) - n + 1)}

    def compute_kernel(texts):
        train_ngrams = [extract_ngrams(text) for _, text in rows]
        return [
            [len(a & b) / (len(a) * len(b)) ** 0.5 for b in train_ngrams]
            for a in map(extract_ngrams, texts)
        ]

    rows = [
        (lang, random_text(seed, 6, alphabet))
        for lang, alphabet in ALPHABETS.items()
        for seed in (1, 2)
    ]
    test_texts = [random_text(3, 6, alphabet) for alphabet in ALPHABETS.values()]
    targets = [[lang == label for label in ALPHABETS] for lang, _ in rows]
    regularized_kernel = compute_kernel(text for _, text in rows) + 0.1 * np.eye(
        len(rows)
    )
    scores = compute_kernel(test_texts) @ np.linalg.solve(regularized_kernel, targets)
    predictions = predicted(spark, fit_model(spark, rows), test_texts)
    assert [row.lang for row in predictions] == [
        list(ALPHABETS)[i] for i in scores.argmax(axis=1)
    ]
    assert [row.score for row in predictions] == pytest.approx(
        scores.max(axis=1), abs=1e-4
    )


def test_learns_languages_from_few_heavily_duplicated_texts(spark):
    texts_df = create_df(spark, "lang string, text string", [*ROWS[:3], *ROWS[-2:]])
    duplicated_df = texts_df.selectExpr("*", "explode(sequence(1, 40000))")
    model = LanguageModel.fit(duplicated_df, per_language=2)
    assert len(model.landmarks.scales) == 4
    assert [row.lang for row in predicted(spark, model, [ROWS[9][1], ROWS[-3][1]])] == [
        "aa",
        "cc",
    ]


def test_sampling_avoids_excessive_text_hashing(spark, tmp_path):
    edge_case_rows = [ROWS[-1], (None, "text"), ("dd", None), ("dd", "")]
    create_df(spark, "lang string, text string", ROWS + edge_case_rows).write.parquet(
        f"{tmp_path}/docs"
    )
    sample_df = language._sample_training_texts(
        spark.read.parquet(f"{tmp_path}/docs"), 50
    )
    assert get_executed_plan(sample_df).count("xxhash64(text") < 10
    assert dict(sample_df.groupBy("lang").count().collect()) == {
        "aa": 50,
        "bb": 50,
        "cc": 3,
    }


def test_ngram_hashes_are_independent_of_chunk_size(monkeypatch):
    expected = hash_ngrams(random_text(1), 4)
    monkeypatch.setattr(language, "CHARACTERS_PER_PASS", 7)
    assert np.array_equal(hash_ngrams(random_text(1), 4), expected)


def test_detects_rare_languages_and_does_not_truncate_long_texts(spark, model):
    texts = [
        random_text(-1000, 30, alphabet).upper() for alphabet in ALPHABETS.values()
    ]
    predictions = predicted(
        spark, model, [*texts, texts[0], "0 " * 1_200_000 + texts[2]]
    )
    assert model.languages == ("aa", "bb", "cc")
    assert [row.lang for row in predictions] == ["aa", "bb", "cc", "aa", "cc"]
    assert all(0 < row.score <= 1 for row in predictions)


def test_texts_without_letters_are_undetermined(spark, model):
    assert predicted(spark, model, [None, "", " 12 ?! ½ 😀"]) == [("und", 0.0)] * 3
    assert predicted(spark, model, []) == []


def test_ties_are_broken_alphabetically(spark):
    tied_model = fit_model(spark, [("bb", "same words"), ("aa", "same words")])
    assert predicted(spark, tied_model, ["same words"])[0].lang == "aa"


def test_empty_training_set_predicts_undetermined(spark):
    assert predicted(spark, fit_model(spark, []), ["some words"]) == [("und", 0.0)]


def test_job_is_accurate_on_held_out_documents(spark, corpus):
    predictions = {
        row.doc_id: row for row in identify_languages(spark, corpus).collect()
    }
    labeled = [
        doc
        for doc in read_corpus_rows(corpus, "documents")
        if doc["lang"] and doc["text"]
    ]
    held_out = [doc for doc in labeled if predictions[doc["doc_id"]].held_out]
    assert (
        np.mean(
            [predictions[doc["doc_id"]].lang_pred == doc["lang"] for doc in held_out]
        )
        > 0.97
    )
