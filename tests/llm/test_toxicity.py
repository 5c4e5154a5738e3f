import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import documents, random_text, read_corpus_rows
from tests.support import create_df
from tributary.llm.jobs import grade_toxicity
from tributary.llm.toxicity import SeverityModel, fit_ordinal
from tributary.llm.words import PolynomialHasher

# Made-up insults for testing, ordered from non-toxic to most severe.
TOXIC_WORDS_BY_SEVERITY = [
    [""],
    ["blorp", "fleem"],
    ["grazzle", "snork"],
    ["vorgle", "zurk"],
]
ROWS = [
    (n, f"{random_text(n)} {random.Random(n).choice(TOXIC_WORDS_BY_SEVERITY[n % 4])}")
    for n in range(400)
]


def fit_model(spark, labels, rows=ROWS, **options):
    labels_df = create_df(spark, "doc_id long, toxic int", labels)
    return SeverityModel.fit(documents(spark, rows), labels_df, **options)


def predict_severity(spark, model, texts):
    docs_df = documents(spark, [(None, text) for text in texts])
    return [row[0] for row in docs_df.select(model.severity("text")).collect()]


@pytest.fixture(scope="module")
def model(spark):
    return fit_model(
        spark, [*((n, n % 4) for n in range(400)), (3, 3), (4, None), (None, 1)]
    )


def test_fit_ordinal_recovers_true_parameters():
    rng = np.random.default_rng(0)
    weights = np.array([0.0, 1.0, 2.0, 3.0])
    thresholds = np.array([1.0, 2.5, 4.5])
    features = rng.random((20_000, 4)) < 0.4
    grades = np.searchsorted(thresholds, features @ weights + rng.logistic(size=20_000))
    fitted = fit_ordinal(*np.nonzero(features), grades, 4, penalty=0)
    assert np.concatenate(fitted) == pytest.approx([*weights, *thresholds], abs=0.12)


def test_fit_ordinal_finds_local_maximum_of_penalised_likelihood():
    rng = np.random.default_rng(1)
    features = rng.random((300, 3)) < 0.4
    grades = np.searchsorted([0.5, 2.0], features @ [-1, 1, 2] + rng.logistic(size=300))

    def penalised_log_likelihood(params):
        weights = params[:3]
        thresholds = [-math.inf, *params[3:], math.inf]
        cdfs = [
            [1 / (1 + math.exp(row @ weights - threshold)) for threshold in thresholds]
            for row in features
        ]
        probabilities = [
            cdf[grade + 1] - cdf[grade] for cdf, grade in zip(cdfs, grades, strict=True)
        ]
        return sum(map(math.log, probabilities)) - 2 * sum(weights)

    fitted = np.concatenate(fit_ordinal(*np.nonzero(features), grades, 3, penalty=2))
    perturbed = [
        params
        for params in fitted + 0.03 * np.vstack([np.eye(5), -np.eye(5)])
        if min(params[:3]) >= 0
    ]
    assert fitted[0] == 0 and max(
        map(penalised_log_likelihood, perturbed)
    ) < penalised_log_likelihood(fitted)


def test_severity_matches_reference_from_word_and_stem_counts(spark, model):
    weights = dict(zip(model.features.tolist(), model.weights, strict=True))

    def reference_severity(text):
        words = re.findall(r"\w+", text.lower())
        counts = Counter(word[:length] for word in words for length in (None, 4, 6))
        hashes = dict(
            zip(
                counts,
                PolynomialHasher().words(pa.array(list(counts)))[0].tolist(),
                strict=True,
            )
        )
        features = {
            hashes[term] ^ min_count
            for term in counts
            for min_count in (1, 2, 4)
            if counts[term] >= min_count
        }
        score = sum(weights.get(feature, 0) for feature in features)
        return sum(
            1 / (1 + math.exp(threshold - score)) for threshold in model.thresholds
        )

    texts = [
        "Blorp, blorp!",
        "grazzled snorkels",
        f"{random_text(3)} FLEEM",
        random_text(4),
    ]
    actual = [row.expected_severity for row in predict_severity(spark, model, texts)]
    assert actual == pytest.approx([reference_severity(text) for text in texts])


def test_learns_all_predictive_words_with_small_working_set(spark):
    model = fit_model(
        spark, [(n, min(n % 4, 1)) for n in range(400)], features_per_round=4
    )
    insults = [word for words in TOXIC_WORDS_BY_SEVERITY for word in words]
    assert [row.grade for row in predict_severity(spark, model, insults)] == [
        0,
        *[1] * 6,
    ]


def test_documents_tied_at_threshold_get_lower_grade(spark):
    rows = [(n, "calm words" if n % 4 else "zurk") for n in range(80)]
    model = fit_model(
        spark, [(n, int(text == "zurk")) for n, text in rows], rows, split_top_grade=3
    )
    assert [
        row.grade for row in predict_severity(spark, model, ["calm words", "zurk"])
    ] == [0, 1]


def test_severity_increases_with_grade(spark, model):
    predictions = predict_severity(
        spark,
        model,
        [f"{words[0].upper()}, {random_text(-5)}" for words in TOXIC_WORDS_BY_SEVERITY],
    )
    assert [row.grade for row in predictions] == [0, 1, 2, 3]
    assert [row.expected_severity for row in predictions] == pytest.approx(
        [0, 1, 2, 3], abs=0.35
    )
    assert (np.diff(model.thresholds) > 0).all()


def test_grade_is_independent_of_text_length(spark, model):
    long_text = random_text(7, 200_000)
    predictions = predict_severity(
        spark, model, [None, "", long_text, f"{long_text} zurk", "zurk", "zurk"]
    )
    assert [row.grade for row in predictions] == [0, 0, 0, 3, 3, 3]
    assert predictions[0] == predictions[1] and predictions[4] == predictions[5]
    assert predict_severity(spark, model, []) == []


@pytest.mark.parametrize("labels", [[], [(1, 1), (2, 1)]])
def test_predicts_non_toxic_when_fitted_on_fewer_than_two_grades(spark, labels):
    assert predict_severity(spark, fit_model(spark, labels), ["zurk"]) == [
        (0.0, 0, 0.0)
    ]


def test_job_has_high_recall_on_held_out_documents(spark, tables):
    corpus = str(tables / "sf0.1")
    rows_by_id = {
        row.doc_id: row
        for row in grade_toxicity(spark, corpus, hold_out=True).collect()
    }
    labels = [
        row
        for row in read_corpus_rows(corpus, "labels")
        if rows_by_id[row["doc_id"]].held_out
    ]
    for toxic in (0, 1):
        predictions = [
            rows_by_id[row["doc_id"]].toxic for row in labels if row["toxic"] == toxic
        ]
        assert predictions.count(toxic) >= 0.9 * len(predictions) > 0
    assert {row.grade for row in rows_by_id.values()} == {0, 1, 2, 3}
