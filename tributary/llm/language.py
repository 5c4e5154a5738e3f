"""Language identification with a string kernel and kernel ridge regression.

The blended-spectrum presence kernel counts the character n-grams, up to a maximum length, that two
texts have in common, normalised so that a text scores 1 against itself. The Nystrom method
restricts the regression to kernel values against a small set of landmark texts, with one
one-vs-rest regression per language.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, isnotnull, lit, struct, xxhash64

from tributary.llm.batches import iter_text_bytes, slice_texts_by_bytes
from tributary.operators.pruning import KeySet
from tributary.operators.ranking import top_n_rows
from tributary.session import materialize

UNDETERMINED = "und"
# N-grams are hashed to this many bits, which bounds the model size.
NGRAM_HASH_BITS = 20
HASH_MULTIPLIER = np.uint32(0x9E3779B1)
CHARACTERS_PER_PASS = 1 << 20
BATCH_BYTES, ROW_BYTES = 256 << 10, 1024
GRAMS_PER_PRODUCT = 8192
AGGREGATION_TASKS = 8
MAX_LANGUAGES = 10_000


def hash_ngrams(text: str, max_n: int) -> np.ndarray:
    """Return the distinct hashes of the lowercased text's n-grams of 1 to ``max_n`` characters."""
    text = text.lower()
    unique_hashes = np.zeros(0, np.uint32)
    for start in range(0, len(text), CHARACTERS_PER_PASS):
        window = text[start : start + CHARACTERS_PER_PASS + max_n - 1]
        code_points = np.frombuffer(window.encode("utf-32-le"), np.uint32)
        hashes = np.full(len(code_points) + 1, 1 << 24, np.uint32)
        parts = [unique_hashes]
        for offset in range(min(max_n, len(code_points))):
            hashes = (hashes[:-1] ^ code_points[offset:]) * HASH_MULTIPLIER
            parts.append(hashes >> (32 - NGRAM_HASH_BITS))
        ngrams = np.sort(np.concatenate(parts))
        unique_hashes = ngrams.compress(np.append(True, ngrams[1:] != ngrams[:-1]))
    return unique_hashes


@dataclass(frozen=True)
class Landmarks:
    """The sorted n-grams of all landmark texts, each with a bitmap of the landmarks it is in."""

    grams: np.ndarray
    holders: np.ndarray
    scales: np.ndarray

    @classmethod
    def of(cls, ngram_sets: list[np.ndarray]) -> Self:
        vocabulary = np.unique(np.concatenate(ngram_sets))
        bitmaps = np.zeros((len(vocabulary), -(-len(ngram_sets) // 8)), np.uint8)
        for i, ngrams in enumerate(ngram_sets):
            bitmaps[np.searchsorted(vocabulary, ngrams), i // 8] |= 0x80 >> i % 8
        return cls(
            vocabulary.astype(np.intp),
            bitmaps,
            np.array([len(ngrams) ** -0.5 for ngrams in ngram_sets]),
        )

    def presence(self, rows: np.ndarray | slice) -> np.ndarray:
        """Return the given ``rows`` of the binary n-gram by landmark presence matrix."""
        return np.unpackbits(self.holders[rows], axis=1, count=len(self.scales)).astype(
            np.float32
        )

    def kernel(self, ngram_sets: list[np.ndarray]) -> np.ndarray:
        """Compute the kernel matrix between the given texts and the landmarks."""
        return self.product(ngram_sets, self.presence) * self.scales

    def product(
        self, ngram_sets: list[np.ndarray], get_matrix_rows: Callable
    ) -> np.ndarray:
        """Multiply the texts' normalised presence vectors by a matrix with rows for ``grams``.

        Only n-grams that occur in these texts are used, which keeps the product small and dense.
        """
        all_ngrams = np.concatenate(ngram_sets).astype(np.intp)
        sizes = np.array([len(ngrams) for ngrams in ngram_sets])
        column_index = np.zeros(1 << NGRAM_HASH_BITS, np.int32)
        column_index[all_ngrams] = -1
        active = np.flatnonzero(column_index[self.grams])
        column_index[self.grams[active]] = np.arange(len(active))
        # N-grams absent from every landmark map to an extra last column, which is ignored.
        present = np.zeros((len(ngram_sets), len(active) + 1), bool)
        present[
            np.repeat(np.arange(len(ngram_sets)), sizes), column_index[all_ngrams]
        ] = True
        total = sum(
            present[:, :-1][:, block].astype(np.float32)
            @ get_matrix_rows(active[block])
            for block in _ngram_block_slices(len(active))
        )
        return total / np.sqrt(np.maximum(sizes, 1))[:, None]

    def weigh(self, ngrams: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Compute one text's :meth:`product` with ``weights``, reading only its n-grams' rows."""
        rows = self._row_of.take(ngrams)
        total = sum(
            (rows[block] >= 0).astype(float) @ weights.take(rows[block], 0, mode="clip")
            for block in _ngram_block_slices(len(rows))
        )
        return total / max(len(ngrams), 1) ** 0.5

    @cached_property
    def _row_of(self) -> np.ndarray:
        """Lookup table from n-gram hash to index in ``grams``, or -1 if no landmark contains it."""
        rows = np.full(1 << NGRAM_HASH_BITS, -1, np.int32)
        rows[self.grams] = np.arange(len(self.grams))
        return rows


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier with one weight per landmark n-gram and language.

    The weights are the landmark matrix multiplied by the regression coefficients, so a single
    matrix product evaluates both the kernel and the regression.
    """

    languages: tuple[str, ...]
    landmarks: Landmarks | None
    weights: np.ndarray | None
    longest: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        max_n: int = 4,
        landmarks: int = 256,
        per_language: int = 2000,
        ridge: float = 0.1,
    ) -> Self:
        """Train a model to predict ``lang`` from ``text``, skipping rows with no label or letters.

        Training uses up to ``per_language`` distinct, untruncated texts per language, chosen by
        lowest hash, so duplicates count once. Landmarks are drawn from this sample about evenly
        across languages; set ``landmarks`` to allow several per expected language. Executors
        aggregate the normal equations, whose size depends only on the number of landmarks and
        languages. Other columns are ignored. With no usable rows, the model always predicts
        ``und``.
        """
        sample = materialize(_sample_training_texts(docs, per_language))
        languages = tuple(
            sorted(row.lang for row in sample.select("lang").distinct().collect())
        )
        if not languages:
            return cls((), None, None, max_n)
        ngram_sets = _collect_landmark_ngrams(sample, landmarks, max_n)
        basis = Landmarks.of(ngram_sets)
        gram_matrix, targets = _compute_normal_equations(
            sample, basis, languages, max_n
        )
        regularised = (
            gram_matrix
            + ridge * basis.kernel(ngram_sets)
            + 1e-6 * np.eye(len(ngram_sets))
        )
        coefficients = basis.scales[:, None] * np.linalg.solve(regularised, targets)
        weights = [
            basis.presence(block) @ coefficients
            for block in _ngram_block_slices(len(basis.grams))
        ]
        return cls(languages, basis, np.concatenate(weights), max_n)

    def predict(self, text: Column | str) -> Column:
        """Return a struct of the full text's predicted ``lang`` and its ``score``.

        The score is that language's regression value, clipped to [0, 1]. Text that is null or has
        no letters gets ``und`` with score 0. Ties go to the language that sorts first.
        """
        undetermined_index = len(self.languages)

        @arrow_udf("lang string, score double")
        def predict_language(texts: pa.Array) -> pa.Array:
            lang_indices = np.full(len(texts), undetermined_index)
            scores = np.zeros(len(texts))
            for span in (
                slice_texts_by_bytes(texts, BATCH_BYTES, ROW_BYTES)
                if self.languages
                else ()
            ):
                decoded = _decode_texts(texts[span])
                ngram_sets = (hash_ngrams(text, self.longest) for text in decoded)
                values = np.array(
                    [
                        self.landmarks.weigh(ngrams, self.weights)
                        for ngrams in ngram_sets
                    ]
                )
                has_letter = [any(map(str.isalpha, text)) for text in decoded]
                lang_indices[span] = np.where(
                    has_letter, values.argmax(axis=1), undetermined_index
                )
                scores[span] = np.where(has_letter, values.max(axis=1).clip(0, 1), 0)
            labels = pa.array([*self.languages, UNDETERMINED]).take(lang_indices)
            return pa.record_batch({"lang": labels, "score": scores}).to_struct_array()

        return predict_language(text)


def _sample_training_texts(docs: DataFrame, per_language: int) -> DataFrame:
    """Sample the distinct texts with the lowest hashes per ``lang``, with ``turn`` as a sort key.

    Only the hashes are ranked, so only the sampled texts are shuffled.
    """
    labelled = docs.filter(isnotnull("lang") & col("text").rlike(r"\p{L}"))
    hashed = labelled.select("lang", "text", xxhash64("text").alias("hash"))
    ranked = materialize(
        top_n_rows(hashed.drop("text").distinct(), ["hash"], per_language, ["lang"])
    )
    if ranked.filter("rank_no = 1").count() > MAX_LANGUAGES:
        raise ValueError(f"The column lang holds over {MAX_LANGUAGES} languages")
    key_set = KeySet.of(ranked.select("hash"))
    # Merge the ranges: Parquet cannot prune on a computed hash, and each bound rehashes the text.
    cells = [cell for key_range in key_set.ranges for cell in key_range]
    candidates = (
        replace(key_set, ranges=[cells] if cells else []).select_from(hashed).distinct()
    )
    sort_key = struct("rank_no", "hash", "lang").alias("turn")
    return candidates.join(ranked, ["lang", "hash"]).select("lang", "text", sort_key)


def _collect_landmark_ngrams(
    sample: DataFrame, landmarks: int, max_n: int
) -> list[np.ndarray]:
    """Collect the n-grams of the first ``landmarks`` texts by ``turn``; texts stay on executors."""

    @arrow_udf("binary")
    def extract_ngrams(texts: pa.Array) -> pa.Array:
        ngram_sets = [
            hash_ngrams(text, max_n).tobytes() for text in _decode_texts(texts)
        ]
        return pa.array(ngram_sets, pa.binary())

    last_key = sample.select("turn").orderBy("turn").take(landmarks)[-1].turn
    cutoff = struct(
        *(lit(value).alias(name) for name, value in last_key.asDict().items())
    )
    selected = sample.filter(col("turn") <= cutoff).select(
        "turn", extract_ngrams("text")
    )
    return [
        np.frombuffer(ngrams, np.uint32) for _, ngrams in sorted(selected.collect())
    ]


def _compute_normal_equations(
    sample: DataFrame, landmarks: Landmarks, languages: tuple[str, ...], max_n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute ``K'K`` and ``K'Y`` for the sample's kernel ``K`` and one-hot targets ``Y``."""
    n_landmarks = len(landmarks.scales)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((n_landmarks, n_landmarks + len(languages)))
        for batch in batches:
            for span in slice_texts_by_bytes(batch["text"], BATCH_BYTES, ROW_BYTES):
                texts, langs = (
                    _decode_texts(batch["text"][span]),
                    batch["lang"][span].to_pylist(),
                )
                kernel = landmarks.kernel([hash_ngrams(text, max_n) for text in texts])
                sums += kernel.T @ np.hstack([kernel, np.equal.outer(langs, languages)])
        yield pa.record_batch({"sums": [sums.tobytes()]})

    parts = (
        sample.coalesce(AGGREGATION_TASKS)
        .mapInArrow(compute_partial_sums, "sums binary")
        .collect()
    )
    sums = sum(np.frombuffer(part.sums) for part in sorted(parts)).reshape(
        n_landmarks, -1
    )
    return sums[:, :n_landmarks], sums[:, n_landmarks:]


def _ngram_block_slices(n_ngrams: int) -> list[slice]:
    return [
        slice(i, i + GRAMS_PER_PRODUCT)
        for i in range(0, n_ngrams + 1, GRAMS_PER_PRODUCT)
    ]


def _decode_texts(texts: pa.Array) -> list[str]:
    return [text.decode(errors="replace") for text in iter_text_bytes(texts)]
