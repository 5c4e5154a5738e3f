"""A frequent-pattern tree of documents (Han, Pei and Yin, 2000), searched by branch and bound.

Each document is a path of terms in descending frequency order, so documents with the same common
terms share a branch. The tree is stored in depth-first order: documents are sorted by path, and
each records the length of its common prefix with the previous one. A subtree is therefore a
contiguous range of documents, and its postings are a single slice.
"""

import heapq
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tributary.llm.batches import to_binary_array, edges, slice_by_size

# Each search step splits a node into up to this many subtrees and computes their bounds together.
FAN_OUT = 16
# Queries traverse the tree in batches of about this many terms.
TERMS_PER_TRAVERSAL = 1 << 14

# Maps a term count and a document length norm to the term's score contribution per unit of weight.
# Must be non-decreasing in the count, non-increasing in the norm, and 0 for a count of 0.
Saturation = Callable[[np.ndarray, np.ndarray], np.ndarray]


class QueryBatch(NamedTuple):
    """Flattened query ``terms``, per-query offsets (``bounds``) and per-term ``weights``."""

    terms: np.ndarray
    bounds: np.ndarray
    weights: np.ndarray


class TopKResults:
    """Track each query's top ``k`` documents and the score and id that a candidate must beat."""

    def __init__(self, k: int, floor_scores: np.ndarray, floor_ids: np.ndarray) -> None:
        self.k = k
        self.floor_scores = floor_scores.copy()
        self.floor_ids = floor_ids.copy()
        self._heaps: dict[int, list[tuple[int, int]]] = {}

    def admits(
        self, queries: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> np.ndarray:
        thresholds = self.floor_scores[queries]
        return (scores > thresholds) | (
            (scores == thresholds) & (ids < self.floor_ids[queries])
        )

    def add(self, query: int, score: int, doc_id: int) -> None:
        heap = self._heaps.setdefault(query, [])
        (heapq.heappush if len(heap) < self.k else heapq.heappushpop)(
            heap, (score, -doc_id)
        )
        if len(heap) == self.k:
            self.floor_scores[query], self.floor_ids[query] = heap[0][0], -heap[0][1]

    def __iter__(self) -> Iterator[tuple[int, int, int]]:
        """Yield ``(query index, doc_id, score)`` for every result."""
        for query, heap in self._heaps.items():
            yield from ((query, -negated_id, score) for score, negated_id in heap)


class DocumentTree:
    """An FP-tree built from document ``ids``, length ``norms``, and flat ``terms`` and ``counts``.

    Term ids are assigned in descending frequency order. Every document must have at least one term.
    """

    def __init__(
        self,
        ids: np.ndarray,
        norms: np.ndarray,
        offsets: np.ndarray,
        terms: np.ndarray,
        counts: np.ndarray,
    ) -> None:
        doc_indices = np.repeat(np.arange(len(ids)), np.diff(offsets))
        term_order = np.argsort(doc_indices << 32 | terms)
        paths = to_binary_array(
            terms[term_order].astype(">u4").view(np.uint32), offsets
        )
        keys = pa.table({"path": paths, "norm": norms, "id": ids})
        order = pc.sort_indices(
            keys, [(name, "ascending") for name in keys.column_names]
        )
        order = order.to_numpy().astype(np.intp)
        indices, self.bounds = _gather_list_indices(offsets, order)
        self.ids, self.norms = ids[order], norms[order]
        self.terms = terms[term_order[indices]]
        self.counts = counts[term_order[indices]]
        # Random jitter breaks ties between branch points of equal depth, keeping splits balanced.
        self.forks = self._shared_steps() + np.random.default_rng(0).random(len(ids))

    def search(
        self, queries: QueryBatch, saturation: Saturation, top_k: TopKResults
    ) -> int:
        """Add qualifying documents to ``top_k``; return the number of query-document pairs scored.

        A subtree is pruned for a query unless a document with the subtree's maximum count of every
        term, minimum norm and minimum id would qualify. For a single document this upper bound is
        its exact score. The most promising subtree is searched first to raise the thresholds early.
        """
        n_scored = 0
        columns = np.zeros(len(queries.weights), np.intp)
        for group in slice_by_size(np.diff(queries.bounds), TERMS_PER_TRAVERSAL):
            query_indices = np.arange(group.start, group.stop)
            unbounded = np.full(len(query_indices), np.iinfo(np.int64).max)
            stack = [(0, len(self.ids), self.ids.min(), query_indices, unbounded)]
            while stack:
                start, stop, min_id, active, max_scores = stack.pop()
                active = active[top_k.admits(active, max_scores, min_id)]
                if not len(active):
                    continue
                splits = self._subtrees(start, stop)
                max_scores = self._limits(splits, queries, active, saturation, columns)
                min_ids = np.minimum.reduceat(self.ids[:stop], splits[:-1])
                qualifies = top_k.admits(active, max_scores, min_ids[:, None])
                n_scored += len(active) * np.count_nonzero(np.diff(splits) == 1)
                priority = (max_scores - top_k.floor_scores[active]).max(axis=1)
                by_priority = np.lexsort((~min_ids, priority))
                for child in by_priority[qualifies.any(axis=1)[by_priority]].tolist():
                    selected = active[qualifies[child]]
                    bounds = max_scores[child, qualifies[child]]
                    if splits[child + 1] - splits[child] > 1:
                        stack.append(
                            (
                                *splits[child : child + 2],
                                min_ids[child],
                                selected,
                                bounds,
                            )
                        )
                        continue
                    for query, score in zip(
                        selected.tolist(), bounds.tolist(), strict=True
                    ):
                        top_k.add(query, score, int(min_ids[child]))
        return n_scored

    def _shared_steps(self) -> np.ndarray:
        """Return the common prefix length of each document's path and the previous document's."""
        sizes = np.diff(self.bounds)
        indices = np.arange(len(self.terms))
        depths = indices - np.repeat(self.bounds[:-1], sizes)
        prev_sizes = np.repeat(np.append(0, sizes[:-1]), sizes)
        matches_prev = (depths < prev_sizes) & (
            self.terms == self.terms[indices - prev_sizes]
        )
        mismatch_depths = np.where(matches_prev, np.repeat(sizes, sizes), depths)
        return np.minimum.reduceat(mismatch_depths, self.bounds[:-1])

    def _subtrees(self, start: int, stop: int) -> np.ndarray:
        """Split a subtree at its shallowest branch points and return the range boundaries."""
        if stop - start <= FAN_OUT:
            return np.arange(start, stop + 1)
        shallowest = np.argpartition(self.forks[start + 1 : stop], FAN_OUT - 1)[
            : FAN_OUT - 1
        ]
        return np.concatenate([[start], np.sort(shallowest) + start + 1, [stop]])

    def _limits(
        self,
        splits: np.ndarray,
        queries: QueryBatch,
        active: np.ndarray,
        saturation: Saturation,
        columns: np.ndarray,
    ) -> np.ndarray:
        """Return each subtree's score upper bound for each of the ``active`` queries.

        ``columns`` is a scratch buffer that is all zeros on entry and exit. Terms that appear in no
        active query map to column 0.
        """
        indices, query_offsets = _gather_list_indices(queries.bounds, active)
        query_terms = queries.terms[indices]
        columns[query_terms] = np.arange(1, len(query_terms) + 1)
        max_counts = np.zeros(
            (len(splits) - 1, len(query_terms) + 1), self.counts.dtype
        )
        postings = slice(self.bounds[splits[0]], self.bounds[splits[-1]])
        row_starts = np.arange(0, max_counts.size, len(query_terms) + 1)
        cells = (
            np.repeat(row_starts, np.diff(self.bounds[splits]))
            + columns[self.terms[postings]]
        )
        np.maximum.at(max_counts.ravel(), cells, self.counts[postings])
        max_counts = max_counts.take(columns[query_terms], axis=1).astype(np.int64)
        columns[query_terms] = 0
        min_norms = np.minimum.reduceat(self.norms[: splits[-1]], splits[:-1])
        term_scores = (
            saturation(max_counts, min_norms[:, None]) * queries.weights[query_terms]
        )
        return np.add.reduceat(term_scores, query_offsets[:-1], axis=1)


def _gather_list_indices(
    offsets: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat element indices of the lists at ``rows``, and those lists' new offsets."""
    sizes = offsets[rows + 1] - offsets[rows]
    new_offsets = edges(sizes)
    return (
        np.arange(new_offsets[-1]) + np.repeat(offsets[rows] - new_offsets[:-1], sizes),
        new_offsets,
    )
