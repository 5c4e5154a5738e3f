import math
from itertools import islice

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tests.llm.support import (
    CONFLICTING_COLUMNS,
    documents,
    random_text,
    read_corpus_rows,
)
from tests.support import assert_rows, create_df
from tributary.llm import byte_cnn
from tributary.llm.jobs import score_quality
from tributary.llm.quality import STEPS_PER_FETCH, QualityModel, iter_minibatches


def low_quality_text(seed, num_words=60):
    """Return synthetic low-quality text: uppercase words separated by exclamation marks."""
    return random_text(seed, num_words).upper().replace(" ", "!! ")


ROWS = [(n, random_text(n) if n % 2 else low_quality_text(n)) for n in range(60)]
LABELS = [*((n, n % 2) for n in range(60)), (1, 1), (2, None), (None, 0), (999, 0)]


def fit_model(spark, rows, labels):
    labels_df = create_df(spark, "doc_id long, quality int", labels)
    return QualityModel.fit(documents(spark, rows), labels_df, steps=60)


@pytest.fixture(scope="module")
def model(spark):
    return fit_model(spark, ROWS, LABELS)


@pytest.mark.parametrize("size", [0, 1, 131, 132, 133, 259, 260, 1000])
def test_chunks_cover_every_convolution_window(size):
    text = random_text(size, 300)[:size]
    chunks, offsets = byte_cnn.split_into_chunks(pa.array(["BEFORE", text, "AFTER"]))
    text_chunks = [
        bytes(chunk).rstrip(b"\xff").decode()
        for chunk in chunks[offsets[1] : offsets[2]]
    ]
    assert text_chunks and all(chunk in text for chunk in text_chunks)
    assert all(
        any(text[i : i + byte_cnn.WIDTH] in chunk for chunk in text_chunks)
        for i in range(size)
    )


def test_scores_match_reference_forward_pass():
    rng = np.random.default_rng(0)
    initial_weights = byte_cnn.init_weights(rng)
    weights = {
        name: value + rng.normal(0, 0.1, value.shape)
        for name, value in initial_weights.items()
    }

    def reference_logit(chunk):
        activations = [
            np.concatenate(
                [weights["embedding"][byte] for byte in chunk[i : i + byte_cnn.WIDTH]]
            )
            @ weights["filters"]
            for i in range(byte_cnn.STRIDE)
        ]
        features = np.maximum(0, np.max(activations, axis=0) + weights["filter_bias"])
        hidden = np.tanh(features @ weights["hidden"] + weights["hidden_bias"])
        return hidden @ weights["output"] + weights["output_bias"][0]

    def reference_probability(text):
        data = text.encode().ljust(byte_cnn.CHUNK_SIZE, b"\xff")
        last_start = len(data) - byte_cnn.CHUNK_SIZE
        starts = {*range(0, last_start, byte_cnn.STRIDE), last_start}
        logits = [
            reference_logit(data[start : start + byte_cnn.CHUNK_SIZE])
            for start in starts
        ]
        return 1 / (1 + math.exp(-np.mean(logits)))

    texts = ["", "é", random_text(1), low_quality_text(2, 100)]
    actual = byte_cnn.predict_probabilities(weights, pa.array(texts))
    assert actual == pytest.approx([reference_probability(text) for text in texts])


def test_minibatches_sample_every_chunk_of_long_text(spark):
    text = random_text(0, 20_000)
    sample_df = create_df(spark, "label int, text string", [(1, text), (0, None)])
    batches = islice(iter_minibatches(sample_df, seed=0), STEPS_PER_FETCH + 1)
    seen = {
        bytes(chunk)
        for chunks, labels in batches
        for example in chunks[labels == 1]
        for chunk in example
    }
    assert (
        seen == set(map(bytes, byte_cnn.split_into_chunks(pa.array([text]))[0]))
        and len(seen) > 1000
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    initial_weights = byte_cnn.init_weights(rng)
    weights = {
        name: value + rng.normal(0, 0.1, value.shape)
        for name, value in initial_weights.items()
    }
    batch = rng.integers(256, size=(3, 2, byte_cnn.CHUNK_SIZE))
    labels = np.array([0, 1, 1])
    loss, gradients = byte_cnn.loss_and_gradients(weights, batch, labels)
    for name, gradient in gradients.items():
        step = rng.normal(0, 1e-7, gradient.shape)
        perturbed_weights = weights | {name: weights[name] + step}
        perturbed_loss, _ = byte_cnn.loss_and_gradients(
            perturbed_weights, batch, labels
        )
        assert perturbed_loss - loss == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        ), name


def test_long_text_is_scored_without_truncation(spark, model):
    good_rows = [
        (1, f"{low_quality_text(1, 3000)} {random_text(2, 200_000)}"),
        (None, random_text(3)),
        (4, random_text(4)),
    ]
    good_rows.append(good_rows[-1])
    bad_rows = [
        (2, f"{random_text(1, 3000)} {low_quality_text(2, 200_000)}"),
        (3, low_quality_text(99)),
    ]
    result_df = model.keep_good(documents(spark, [*bad_rows, *good_rows]))
    assert_rows(result_df, [(*row, *CONFLICTING_COLUMNS) for row in good_rows])


def test_null_and_empty_texts_have_equal_scores(spark, model):
    scores = (
        documents(spark, [(1, None), (2, "")]).select(model.score("text")).collect()
    )
    assert 0 <= scores[0][0] <= 1 and scores[0] == pytest.approx(scores[1])
    assert model.keep_good(documents(spark, [])).count() == 0


def test_fit_is_invariant_to_row_order_and_duplicates(spark, model):
    refitted = fit_model(spark, [*ROWS[::-1], ROWS[3], (None, "no id")], LABELS[::-1])
    assert all(
        np.array_equal(refitted.weights[name], value)
        for name, value in model.weights.items()
    )


def test_scores_default_to_one_half_without_labels(spark):
    score = fit_model(spark, ROWS, []).score("text")
    assert_rows(documents(spark, ROWS).select(score).distinct(), [(0.5,)])


def test_job_has_high_recall_on_held_out_documents(spark, corpus):
    result_df = score_quality(spark, corpus)
    held_out = dict(
        result_df.filter(col("held_out")).select("doc_id", "predicted").collect()
    )
    labels = [
        row for row in read_corpus_rows(corpus, "labels") if row["doc_id"] in held_out
    ]
    for quality in (0, 1):
        predictions = [
            held_out[row["doc_id"]] for row in labels if row["quality"] == quality
        ]
        assert predictions.count(quality) >= 0.9 * len(predictions) > 0
