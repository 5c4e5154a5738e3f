"""A document quality classifier that runs a byte-level convolutional network over the full text."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count, pairwise
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, shiftrightunsigned, xxhash64

from tributary.llm import byte_cnn
from tributary.llm.batches import (
    flatten_to_bytes,
    rebatch_by_bytes,
    slice_texts_by_bytes,
)
from tributary.llm.optimize import Weights
from tributary.llm.sampling import sample_labelled_docs
from tributary.session import materialize, scratch

BATCH_BYTES = 1 << 20
STEPS_PER_FETCH = 500


@dataclass(frozen=True)
class QualityModel:
    """A trained :mod:`byte_cnn` with a few thousand parameters, regardless of training set size."""

    weights: Weights

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label: str = "quality",
        max_examples: int = 8000,
        steps: int = 1500,
        seed: int = 0,
    ) -> Self:
        """Train a binary classifier on the ``text`` of ``docs`` using the 0/1 ``labels``.

        Up to ``max_examples`` full documents are selected by :func:`sample_labelled_docs` and
        batched by :func:`iter_minibatches`. The model does not depend on row order, and other
        columns are ignored. If there are no valid labels, every score is 0.5.
        """
        with scratch():
            sample = materialize(
                sample_labelled_docs(docs, labels, label, max_examples)
            )
            return cls(byte_cnn.train(iter_minibatches(sample, seed), steps, seed))

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is high quality. Null is scored as empty."""
        weights = self.weights

        @arrow_udf("double")
        def quality(texts: pa.Array) -> pa.Array:
            scores = np.empty(len(texts))
            for span in slice_texts_by_bytes(texts, BATCH_BYTES, byte_cnn.CHUNK_SIZE):
                scores[span] = byte_cnn.predict_probabilities(weights, texts[span])
            return pa.array(scores)

        return quality(text)

    def keep_good(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Filter to rows whose ``text`` scores at least ``threshold``.

        Duplicate rows and all columns are preserved. Null, empty and whitespace-only texts have no
        training value and are dropped regardless of score.
        """
        return docs.filter(
            col("text").rlike(r"(?U)\S") & (self.score("text") >= threshold)
        )


def iter_minibatches(
    sample: DataFrame, seed: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield minibatches indefinitely, sampling chunks with replacement from each full ``text``.

    The texts stay on the executors, which sample chunks for ``STEPS_PER_FETCH`` steps at a time.
    Each fetch collects about 13 MB to the driver, regardless of text length.
    """
    num_texts = sample.count()
    examples = sample.withColumn("lot", shiftrightunsigned(xxhash64("text"), 1))
    shape = (
        -(-STEPS_PER_FETCH * byte_cnn.TEXTS_PER_STEP // max(num_texts, 1)),
        byte_cnn.CHUNKS_PER_TEXT,
    )

    def sample_chunks(
        batches: Iterator[pa.RecordBatch], fetch_id: int
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "text", BATCH_BYTES):
            chunks, offsets = byte_cnn.split_into_chunks(batch["text"])
            sampled_chunks = [
                chunks[
                    np.random.default_rng([seed, fetch_id, text_hash]).integers(
                        *chunk_range, shape
                    )
                ].tobytes()
                for text_hash, chunk_range in zip(
                    batch["lot"].to_pylist(), pairwise(offsets), strict=True
                )
            ]
            yield pa.record_batch({"chunks": sampled_chunks, "label": batch["label"]})

    for fetch_id in count() if num_texts else ():
        rows = examples.mapInArrow(
            partial(sample_chunks, fetch_id=fetch_id), "chunks binary, label int"
        )
        rows = rows.toArrow().sort_by([("chunks", "ascending"), ("label", "ascending")])
        inputs = flatten_to_bytes(rows["chunks"].combine_chunks())[0].reshape(
            -1, shape[1], byte_cnn.CHUNK_SIZE
        )
        labels = np.repeat(rows["label"].to_numpy() > 0, shape[0]).astype(np.float32)
        permutation = np.random.default_rng([seed, fetch_id]).permutation(len(labels))
        for batch_indices in np.array_split(
            permutation, len(permutation) // byte_cnn.TEXTS_PER_STEP
        ):
            yield inputs[batch_indices], labels[batch_indices]
