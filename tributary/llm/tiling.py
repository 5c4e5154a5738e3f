"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993)."""

from collections import defaultdict, deque
from typing import NamedTuple

import numpy as np

from tributary.llm.batches import edges
from tributary.llm.words import PolynomialHasher


class Tile(NamedTuple):
    """A contiguous sequence of words that occurs in both the pattern and the text."""

    pattern_start: int
    text_start: int
    length: int


def greedy_tiles(
    pattern: np.ndarray, text: np.ndarray, min_match: int, hasher: PolynomialHasher
) -> list[Tile]:
    """Find tiles by repeatedly marking the longest unmarked match of at least ``min_match`` words.

    Tiles never overlap and may occur in any order, so reordered passages are detected. Ties in
    length are broken by earliest position in the pattern, then in the text. The match length is
    found by binary search using Karp-Rabin hashes, which avoids O(n * m) cost on repetitive input.
    Each hash match is verified word by word before it is marked.
    """
    pattern_marks = np.zeros(len(pattern), bool)
    text_marks = np.zeros(len(text), bool)

    def hash_unmarked_windows(
        words: np.ndarray, marks: np.ndarray, length: int
    ) -> tuple[list[int], list[int]]:
        prefix_sums = edges(marks)
        starts = np.flatnonzero(prefix_sums[length:] == prefix_sums[:-length])
        return starts.tolist(), hasher.windows(words, length)[starts].tolist()

    def has_match(length: int) -> bool:
        pattern_hashes = set(hash_unmarked_windows(pattern, pattern_marks, length)[1])
        return not pattern_hashes.isdisjoint(
            hash_unmarked_windows(text, text_marks, length)[1]
        )

    tiles = []
    max_length = min(len(pattern), len(text))
    while max_length >= min_match and has_match(min_match):
        length = max_length if has_match(max_length) else min_match
        while length < max_length:
            mid = (length + max_length + 1) // 2
            length, max_length = (
                (mid, max_length) if has_match(mid) else (length, mid - 1)
            )
        starts_by_hash = defaultdict(deque)
        for start, window_hash in zip(*hash_unmarked_windows(text, text_marks, length)):
            starts_by_hash[window_hash].append(start)
        for start, window_hash in zip(
            *hash_unmarked_windows(pattern, pattern_marks, length)
        ):
            pattern_span = slice(start, start + length)
            while starts_by_hash[window_hash] and not pattern_marks[pattern_span].any():
                text_start = starts_by_hash[window_hash].popleft()
                text_span = slice(text_start, text_start + length)
                if not text_marks[text_span].any() and np.array_equal(
                    pattern[pattern_span], text[text_span]
                ):
                    pattern_marks[pattern_span] = text_marks[text_span] = True
                    tiles.append(Tile(start, text_start, length))
        max_length = length - 1
    return tiles
