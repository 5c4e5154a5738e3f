"""Toxicity severity grading with cumulative-link ordinal regression (McCullagh, 1980).

Binary features indicate which words and stems occur at least once, twice or four times in a
document. Stems generalize to inflected forms not seen in training. Each feature has one weight
shared by all grades, and ordered thresholds map the weighted sum to a grade:
``P(grade > g) = sigmoid(sum of feature weights - threshold[g])``.
Weights are non-negative and not length-normalized, so benign text cannot dilute abusive content.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrow_udf,
    col,
    collect_list,
    count,
    count_if,
    desc,
    exp,
    explode,
    lit,
    monotonically_increasing_id,
    percentile,
    sqrt,
)

from tributary.llm.batches import (
    to_binary_array,
    edges,
    flatten_to_bytes,
    to_list_array,
    rebatch_by_bytes,
    slice_texts_by_bytes,
)
from tributary.llm.optimize import Adam, sigmoid
from tributary.llm.sampling import sample_labelled_docs
from tributary.llm.words import BATCH_BYTES, PolynomialHasher
from tributary.operators.pruning import KeySet
from tributary.operators.relational import union_all
from tributary.session import materialize, scratch

STEM_LENGTHS = (4, 6)
REPEAT_THRESHOLDS = (1, 2, 4)
# Minimum z-score to keep a feature: its documents must exceed some grade more often than expected.
MIN_EXCESS = 3.0
TRAINING_STEPS = 400


@dataclass(frozen=True)
class SeverityModel:
    """Ordinal model holding the selected ``features`` (hashes), ``weights`` and ``thresholds``."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label: str = "toxic",
        split_top_grade: int = 1,
        max_examples: int = 20_000,
        features_per_round: int = 2048,
        penalty: float = 0.5,
    ) -> Self:
        """Train on ``docs`` to predict the integer grades in ``labels``, where 0 is non-toxic.

        For binary labels, ``split_top_grade`` derives finer grades: an initial fit scores the
        documents of the highest grade, which are then split into that many quantile bins. Documents
        tied at a bin boundary all go to the lower bin, so a bin may be empty.

        Training uses at most ``max_examples`` full documents from :func:`sample_labelled_docs` and
        considers every feature positively associated with the grade, with no cap on their number.
        :func:`_fit_with_active_set` selects among them with an L1 ``penalty``. Other columns are
        ignored. With fewer than two distinct grades, the model predicts grade 0 for every text.
        """
        with scratch():
            sample_df = sample_labelled_docs(docs, labels, label, max_examples)
            examples = materialize(_extract_feature_sets(sample_df))
            grade_counts = dict(examples.groupBy("grade").count().collect())
            if len(grade_counts) < 2:
                return cls(np.zeros(0, np.int64), np.zeros(0), np.array([np.inf]))
            examples = materialize(_select_informative_features(examples, grade_counts))
            model = _fit_with_active_set(
                examples, np.zeros(0, np.int64), features_per_round, penalty
            )
            if split_top_grade == 1:
                return model
            binned_df = materialize(
                _split_grade_by_score(
                    examples, model, max(grade_counts), split_top_grade
                )
            )
            return _fit_with_active_set(
                binned_df, model.features, features_per_round, penalty
            )

    def severity(self, text: Column | str, min_probability: float = 0.5) -> Column:
        """Score the full text as a struct of ``expected_severity``, ``grade``, ``toxic_probability``.

        ``grade`` is the highest grade reached with at least ``min_probability``, and
        ``toxic_probability`` is ``P(grade > 0)``. Null or empty text has no features and therefore
        gets the minimum severity.
        """

        @arrow_udf("expected_severity double, grade int, toxic_probability double")
        def severity(texts: pa.Array) -> pa.Array:
            hasher = PolynomialHasher()
            scores = np.zeros(len(texts))
            for span in slice_texts_by_bytes(texts, BATCH_BYTES):
                rows, columns = _find_text_feature_pairs(
                    *extract_text_features(texts[span], hasher), self.features
                )
                scores[span] = np.bincount(
                    rows, self.weights[columns], span.stop - span.start
                )
            exceedance_probs = sigmoid(scores[:, None] - self.thresholds)
            fields = {
                "expected_severity": exceedance_probs.sum(axis=1),
                "grade": (exceedance_probs >= min_probability).sum(
                    axis=1, dtype=np.int32
                ),
                "toxic_probability": exceedance_probs[:, 0],
            }
            return pa.record_batch(fields).to_struct_array()

        return severity(text)


def extract_text_features(
    texts: pa.Array, hasher: PolynomialHasher
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct feature hashes, concatenated, and the per-text offsets."""
    hashes, offsets = hasher.words(texts, STEM_LENGTHS)
    features_per_text = []
    for start, stop in pairwise(offsets):
        terms, counts = np.unique(hashes[start:stop], return_counts=True)
        features_per_text.append(
            np.concatenate(
                [
                    terms[counts >= min_count] ^ min_count
                    for min_count in REPEAT_THRESHOLDS
                ]
            )
        )
    return np.concatenate(features_per_text), edges(
        np.array([len(features) for features in features_per_text])
    )


def fit_ordinal(
    rows: np.ndarray,
    columns: np.ndarray,
    grades: np.ndarray,
    num_features: int,
    penalty: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds by penalized maximum likelihood on a sparse binary design matrix.

    Thresholds are parameterized as the first threshold and the gaps after it. After each step, the
    gaps are clipped to keep the thresholds ordered and the weights to keep them non-negative.
    """
    params = {"weights": np.zeros(num_features), "gaps": np.ones(grades.max())}
    optimizer = Adam(params, rate=0.2, steps=TRAINING_STEPS)
    for _ in range(TRAINING_STEPS):
        cutpoints = np.concatenate([[-np.inf], np.cumsum(params["gaps"]), [np.inf]])
        scores = np.bincount(rows, params["weights"][columns], len(grades))
        upper = sigmoid(cutpoints[grades + 1] - scores)
        lower = sigmoid(cutpoints[grades] - scores)
        # Gradients of -log(upper - lower), in a form that is stable when both are near 0 or 1.
        gap_term = 1 / np.expm1(np.diff(cutpoints))[grades]
        cutpoint_grad = np.bincount(grades, lower + gap_term, len(cutpoints))
        cutpoint_grad -= np.bincount(grades + 1, 1 - upper + gap_term, len(cutpoints))
        weight_grad = (
            np.bincount(columns, (1 - upper - lower)[rows], num_features) + penalty
        )
        optimizer.step(
            {"weights": weight_grad, "gaps": np.cumsum(cutpoint_grad[-2:0:-1])[::-1]}
        )
        np.maximum(params["weights"], 0, out=params["weights"])
        np.maximum(params["gaps"][1:], 1e-3, out=params["gaps"][1:])
    return params["weights"], np.cumsum(params["gaps"])


def _extract_feature_sets(sample_df: DataFrame) -> DataFrame:
    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = PolynomialHasher()
        for batch in rebatch_by_bytes(batches, "text", BATCH_BYTES):
            features = to_list_array(*extract_text_features(batch["text"], hasher))
            yield pa.record_batch({"grade": batch["label"], "features": features})

    examples = sample_df.filter("label >= 0").mapInArrow(
        featurize, "grade int, features array<long>"
    )
    return examples.withColumn("example", monotonically_increasing_id())


def _fit_with_active_set(
    examples: DataFrame,
    active_features: np.ndarray,
    features_per_round: int,
    penalty: float,
) -> SeverityModel:
    """Fit over all features using an active set, initialized with ``active_features``.

    A weight stays at zero unless its log-likelihood gradient exceeds the L1 penalty. After each
    fit, the executors therefore compute that gradient for every untried feature. The top candidates
    join the features with nonzero weights, and this repeats until no candidates remain.
    """
    tried_features = active_features
    while True:
        weights, thresholds = fit_ordinal(
            *_build_design_matrix(examples, active_features),
            len(active_features),
            penalty,
        )
        model = SeverityModel(
            active_features[weights > 0], weights[weights > 0], thresholds
        )
        tried_df = examples.sparkSession.createDataFrame(
            pa.table({"feature": tried_features})
        )
        candidates_df = _find_candidate_features(examples, model, penalty).join(
            tried_df, "feature", "left_anti"
        )
        top_candidates_df = candidates_df.orderBy(desc("clarity"), "feature").limit(
            features_per_round
        )
        if not len(new_features := top_candidates_df.toArrow()["feature"].to_numpy()):
            return model
        active_features = np.append(model.features, new_features)
        tried_features = np.append(tried_features, new_features)


def _find_candidate_features(
    examples: DataFrame, model: SeverityModel, penalty: float
) -> DataFrame:
    """Return each ``feature`` whose log-likelihood gradient exceeds the penalty.

    ``clarity`` is the margin over the penalty, divided by the square root of the document count.
    """
    cutpoints = lit([-np.inf, *model.thresholds.tolist(), np.inf])
    score = col("evidence")
    lower, upper = (
        1 / (1 + exp(score - cutpoints[col("grade") + offset])) for offset in (0, 1)
    )
    gradients_df = examples.withColumn("evidence", _linear_score(model)).withColumn(
        "pull", lower + upper - 1
    )
    scaled_margin = ((F.sum("pull") - penalty) / sqrt(count("*"))).alias("clarity")
    occurrences_df = gradients_df.select(explode("features").alias("feature"), "pull")
    return occurrences_df.groupBy("feature").agg(scaled_margin).filter("clarity > 0")


def _linear_score(model: SeverityModel) -> Column:
    """Return the sum of the model weights for each example's ``features``."""

    @arrow_udf("double")
    def sum_weights(feature_lists: pa.Array) -> pa.Array:
        offsets = edges(feature_lists.value_lengths().to_numpy())
        rows, columns = _find_text_feature_pairs(
            feature_lists.flatten().to_numpy(), offsets, model.features
        )
        return pa.array(
            np.bincount(rows, model.weights[columns], len(feature_lists)), pa.float64()
        )

    return sum_weights("features")


def _split_grade_by_score(
    examples: DataFrame, model: SeverityModel, grade: int, num_bins: int
) -> DataFrame:
    """Split the examples of one ``grade`` into ``num_bins`` grades by model score quantile."""
    scored_df = examples.withColumn("evidence", _linear_score(model))
    is_target_grade = col("grade") == grade
    quantiles = [i / num_bins for i in range(1, num_bins)]
    [cutoffs] = (
        scored_df.filter(is_target_grade).agg(percentile("evidence", quantiles)).first()
    )
    bin_index = sum(
        (is_target_grade & (col("evidence") > cutoff)).cast("int") for cutoff in cutoffs
    )
    return scored_df.select((col("grade") + bin_index).alias("grade"), "features")


def _select_informative_features(
    examples: DataFrame, grade_counts: dict[int, int]
) -> DataFrame:
    """Keep only each example's features that are significantly associated with higher grades."""

    def z_score(grade: int) -> Column:
        base_rate = sum(grade_counts[g] for g in grade_counts if g > grade) / sum(
            grade_counts.values()
        )
        num_above = count_if(col("grade") > grade)
        num_docs = count("*")
        return (num_above - num_docs * base_rate) / sqrt(
            num_docs * base_rate * (1 - base_rate)
        )

    max_z_score = array_max(array(*map(z_score, sorted(grade_counts)[:-1]))).alias(
        "excess"
    )
    occurrences_df = examples.select(
        "example", "grade", explode("features").alias("feature")
    )
    feature_stats_df = occurrences_df.groupBy("feature").agg(
        max_z_score, count("*").alias("documents")
    )
    informative_df = feature_stats_df.filter(
        (col("excess") >= MIN_EXCESS) & (col("documents") > 1)
    )
    filtered_df = KeySet.of(informative_df.select("feature")).select_from(
        occurrences_df
    )
    by_example = union_all([filtered_df, examples.drop("features")]).groupBy(
        "example", "grade"
    )
    return by_example.agg(collect_list("feature").alias("features")).drop("example")


def _build_design_matrix(
    examples: DataFrame, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the binary design matrix as COO row and column indices, plus each row's grade."""

    def index_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["features"].value_lengths().to_numpy()
            hashes = batch["features"].flatten().to_numpy()
            rows, columns = _find_text_feature_pairs(hashes, edges(sizes), features)
            offsets = np.searchsorted(rows, np.arange(len(batch) + 1))
            packed_columns = to_binary_array(columns.astype(np.int32), offsets)
            yield pa.record_batch({"grade": batch["grade"], "columns": packed_columns})

    table = examples.mapInArrow(index_features, "grade int, columns binary").toArrow()
    table = table.sort_by([("grade", "ascending"), ("columns", "ascending")])
    data, offsets = flatten_to_bytes(table["columns"].combine_chunks())
    rows = np.repeat(np.arange(len(table)), np.diff(offsets) // 4)
    return (
        rows,
        data.view(np.int32).astype(np.intp),
        table["grade"].to_numpy().astype(np.intp),
    )


def _find_text_feature_pairs(
    hashes: np.ndarray, offsets: np.ndarray, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted, distinct (text index, feature index) pairs for the ``features`` in each text."""
    columns = pc.index_in(hashes, value_set=pa.array(features)).fill_null(-1).to_numpy()
    matched = np.flatnonzero(columns >= 0)
    rows = np.searchsorted(offsets, matched, "right") - 1
    return np.divmod(np.unique(rows * len(features) + columns[matched]), len(features))
