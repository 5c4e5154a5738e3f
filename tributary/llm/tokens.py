"""Encode full texts as token ids using a vocabulary file from the ``tokenizers`` library."""

import json
import os
import re
from collections.abc import Callable
from functools import cached_property
from itertools import count, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tributary.llm.batches import (
    to_binary_array,
    flatten_to_bytes,
    to_list_array,
    slice_texts_by_bytes,
)

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
ID_TYPE = np.dtype("<u4")
BATCH_BYTES = 4 << 20
MEMO_BYTES = 48 << 20
CALL_BYTES = 64 << 10

# In UTF-8, the second-to-last byte of every non-ASCII whitespace character is one of these.
WIDE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xA0, 0xC2)
# An optional space, then Latin, Greek or Cyrillic letters: never split by byte-level pre-tokenization.
PLAIN_WORD = r"^ ?[^\PL\x{530}-\x{10FFFF}]+$"


class Encoder:
    """Tokenizer wrapper that produces identical token ids but caches them per distinct word.

    A byte-level tokenizer never merges across the start of whitespace, or between a letter and a
    following period or comma, so a text can be split there and its words' ids concatenated. Other
    tokenizers receive whole texts. The cache is limited to about ``MEMO_BYTES``.

    ``path`` defaults to ``DEFAULT_VOCABULARY`` in the directory given by ``TOKENIZER_DIR``.
    """

    def __init__(self, path: str | None = None) -> None:
        vocab_file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        self._definition = vocab_file.read_text(encoding="utf-8")
        self._by_word = _is_word_splittable(json.loads(self._definition))
        self._words = pa.array([], pa.binary())
        self._word_ids = pa.array([], pa.list_(pa.uint32()))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def largest_id(self) -> int:
        return max(self._tokenizer.get_vocab().values())

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's start offset, plus the final end offset.

        Null text is treated as empty. The only special token added is ``end_id``, after each text.
        """
        data, text_offsets = flatten_to_bytes(texts)
        is_boundary = (
            _word_start_mask(data) if self._by_word else np.zeros(len(data) + 1, bool)
        )
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        ids_per_word = self._recall(words.dictionary).take(words.indices)
        token_ids = ids_per_word.values.to_numpy()
        token_offsets = ids_per_word.offsets.to_numpy()[
            np.searchsorted(word_offsets, text_offsets)
        ].astype(np.int64)
        if end_id is None:
            return token_ids, token_offsets
        return np.insert(
            token_ids, token_offsets[1:], end_id
        ), token_offsets + np.arange(len(token_offsets))

    def _recall(self, words: pa.Array) -> pa.ListArray:
        """Look up the token ids of distinct ``words``, tokenizing and caching any misses."""
        if self._words.nbytes + self._word_ids.nbytes > MEMO_BYTES:
            # Evict the newer half of the cache, since frequent words tend to be seen first.
            half = len(self._words) // 2
            self._words, self._word_ids = self._words[:half], self._word_ids[:half]
        word_indices = (
            pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(word_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        is_plain = pc.match_substring_regex(
            words.take(misses).view(pa.string()), PLAIN_WORD
        )
        is_plain = is_plain.to_numpy(zero_copy_only=False) & self._by_word
        plain, mixed = misses[is_plain], misses[~is_plain]
        cache_indices[np.concatenate([plain, mixed])] = len(self._words) + np.arange(
            len(misses)
        )
        plain, mixed = words.take(plain), words.take(mixed)
        mixed_ids = [
            self._tokenize(mixed[span])
            for span in slice_texts_by_bytes(mixed, CALL_BYTES)
        ]
        self._words = pa.concat_arrays([self._words, plain, mixed])
        self._word_ids = pa.concat_arrays(
            [self._word_ids, self._merge(plain), *mixed_ids]
        )
        return self._word_ids.take(cache_indices)

    def _merge(self, words: pa.Array) -> pa.ListArray:
        """Encode plain words directly with the tokenizer's model; they need no pre-tokenization."""
        data, offsets = flatten_to_bytes(words)
        byte_level_text = _byte_to_unicode_table()[data].tobytes().decode("utf-16-le")
        tokenize = self._tokenizer.model.tokenize
        token_ids, token_offsets = [], [0]
        for start, stop in pairwise(offsets.tolist()):
            token_ids += [token.id for token in tokenize(byte_level_text[start:stop])]
            token_offsets.append(len(token_ids))
        return to_list_array(np.array(token_ids, ID_TYPE), np.array(token_offsets))

    def _tokenize(self, words: pa.Array) -> pa.ListArray:
        texts = [word.decode(errors="replace") for word in words.to_pylist()]
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return pa.array([encoding.ids for encoding in encodings], self._word_ids.type)


def share(spark: SparkSession, encoder: Encoder) -> Callable[[], Encoder]:
    """Broadcast an encoder and return a function that tasks call to get it.

    The broadcast is about the size of the vocabulary. Each worker deserializes the encoder once
    and reuses it, along with its cache, across tasks. It is pickled together with its code, so
    executors need neither the vocabulary file nor this package.
    """
    broadcast = spark.sparkContext.broadcast({"packed": cloudpickle.dumps(encoder)})

    def get_encoder() -> Encoder:
        if "unpacked" not in broadcast.value:
            # Each task has one core, so tokenizer parallelism would only cause thread contention.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            broadcast.value["unpacked"] = cloudpickle.loads(broadcast.value["packed"])
        return broadcast.value["unpacked"]

    return get_encoder


def _is_word_splittable(config: dict) -> bool:
    """Return whether this tokenizer's tokens never span a :func:`_word_start_mask` boundary."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            token["rstrip"]
            or token["single_word"]
            or token["content"].isalpha()
            or re.search(r"[\s.,]", token["content"])
            for token in config.get("added_tokens", ())
        )
    )


def _byte_to_unicode_table() -> np.ndarray:
    """Build the byte-level BPE alphabet: visible bytes map to themselves, others to U+0100 and up."""
    extra_code_points = count(0x100)
    code_points = [
        byte if byte > 32 and chr(byte).isprintable() else next(extra_code_points)
        for byte in range(256)
    ]
    return np.array(code_points, "<u2")


def _word_start_mask(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of word starts in ``data``, with one extra position past the end."""
    is_start = np.zeros(len(data) + 1, bool)
    candidates = np.flatnonzero(data[2:] <= ord(".")) + 2
    prev_byte = data[candidates - 1]
    byte = data[candidates]
    after_space = prev_byte <= ord(" ")
    multibyte = np.flatnonzero(prev_byte >= 0x80)
    after_space[multibyte] = np.isin(data[candidates[multibyte] - 2], WIDE_SPACE_BYTES)
    after_letter = (prev_byte | 0x20 >= ord("a")) & (prev_byte | 0x20 <= ord("z"))
    starts_whitespace = ~after_space & ((byte == ord(" ")) | (byte == ord("\n")))
    is_start[candidates] = starts_whitespace | after_letter & (
        (byte == ord(".")) | (byte == ord(","))
    )
    return is_start
