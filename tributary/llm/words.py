"""Tokenize texts into 64-bit word hashes and compute Karp-Rabin hashes over sliding windows."""

import re
import unicodedata
from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from tributary.llm.batches import iter_text_bytes, edges

BATCH_BYTES = 256 << 10
CHARACTERS_PER_PASS = 1 << 20
# The multipliers are odd so that they are invertible modulo 2**64.
HASH_BASE = 0x9E3779B97F4A7C15
MIX_MULTIPLIER = 0xD6E8FEB86659FD93
# Kana and CJK ideographs, which are written without spaces.
CJK_CODE_POINTS = range(0x3040, 0xA000)

_SPACE = re.compile(r"\s")


class PolynomialHasher:
    """Compute polynomial hashes modulo 2**64 of arbitrary slices using prefix sums."""

    def __init__(self) -> None:
        self._powers = self._inverses = np.ones(1, np.uint64)

    def stretches(
        self, values: np.ndarray, starts: np.ndarray | slice, stops: np.ndarray | slice
    ) -> np.ndarray:
        """Return a position-independent hash of ``values[start:stop]`` for each start and stop."""
        if len(values) >= len(self._powers):
            size = len(values) * 5 // 4 + 1
            self._powers = np.cumprod(np.full(size, HASH_BASE, np.uint64))
            self._inverses = np.cumprod(
                np.full(size, pow(HASH_BASE, -1, 1 << 64), np.uint64)
            )
        prefix_sums = np.zeros(len(values) + 1, np.uint64)
        np.multiply(values, self._powers[: len(values)], out=prefix_sums[1:])
        np.cumsum(prefix_sums, out=prefix_sums)
        hashes = (prefix_sums[stops] - prefix_sums[starts]) * self._inverses[starts]
        hashes = (hashes ^ hashes >> 32) * np.uint64(MIX_MULTIPLIER)
        return (hashes ^ hashes >> 32).view(np.int64)

    def windows(self, words: np.ndarray, width: int) -> np.ndarray:
        """Hash every sliding window of ``width`` consecutive word hashes."""
        count = max(0, len(words) - width + 1)
        return self.stretches(
            words.view(np.uint64), slice(0, count), slice(width, width + count)
        )

    def words(
        self, texts: pa.Array, stems: Sequence[int] = ()
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of word hashes and the ``len(texts) + 1`` offsets delimiting texts.

        A word is a lowercased run of letters, marks and digits in any script; each kana or CJK
        ideograph is a separate word. Null texts have no words. For each length in ``stems``, a
        word's hash is followed by the hash of its prefix of up to that many characters.
        """
        decoded = [text.decode(errors="replace") for text in iter_text_bytes(texts)]
        joined = " ".join(["", *decoded, ""])
        hashes, starts, chunk_start = [], [], 0
        # Process long text in chunks split on whitespace to bound the size of intermediate arrays.
        while chunk_start < len(joined) - 1:
            chunk_end = _SPACE.search(
                joined, min(chunk_start + CHARACTERS_PER_PASS, len(joined) - 1)
            ).start()
            word_hashes, word_starts = self._words_between_spaces(
                joined[chunk_start : chunk_end + 1], stems
            )
            hashes.append(word_hashes.ravel())
            starts.append(chunk_start + word_starts)
            chunk_start = chunk_end
        text_offsets = edges(np.array([len(text) + 1 for text in decoded]))
        word_offsets = np.searchsorted(np.concatenate(starts), text_offsets, "right")
        return np.concatenate(hashes), word_offsets * (1 + len(stems))

    def _words_between_spaces(
        self, text: str, stems: Sequence[int]
    ) -> tuple[np.ndarray, ...]:
        """Return one row of hashes per word, along with each word's start offset."""
        code_points = _normalize_code_points(
            np.frombuffer(text.encode("utf-32-le"), np.uint32)
        )
        in_word = code_points != 0
        is_boundary = in_word[1:] != in_word[:-1]
        is_cjk = (code_points >= CJK_CODE_POINTS.start) & (
            code_points < CJK_CODE_POINTS.stop
        )
        is_boundary |= is_cjk[1:] | is_cjk[:-1]
        starts = np.flatnonzero(is_boundary & in_word[1:]) + 1
        stops = np.flatnonzero(is_boundary & in_word[:-1]) + 1
        ends = np.column_stack(
            [stops, *(np.minimum(stops, starts + length) for length in stems)]
        )
        return self.stretches(code_points, starts[:, None], ends), starts


def _normalize_code_points(code_points: np.ndarray) -> np.ndarray:
    """Lowercase the code points and map non-word characters to zero."""
    code_points = code_points.astype(np.intp)
    lookup = np.zeros(code_points.max() + 1, np.uint32)
    lookup[code_points] = 1
    for code_point in np.flatnonzero(lookup).tolist():
        is_word_char = unicodedata.category(chr(code_point))[0] in "LMN"
        lookup[code_point] = ord(chr(code_point).lower()[0]) if is_word_char else 0
    return lookup.take(code_points)
