"""Hamming-distance self-join of 64-bit fingerprints, using a dual traversal of a binary trie."""

from collections.abc import Iterator

import numpy as np

PAIRS_PER_STEP = 1 << 16


class TrieForest:
    """Path-compressed binary tries, one per group of distinct, sorted fingerprints.

    For ``i < len(keys)``, node ``i`` is the leaf for key ``i``. The rest are internal nodes, one
    between each pair of adjacent keys in a group. A node's ``prefix`` holds the leading bits shared
    by all keys under it, and ``settled`` is the bitmask of those bits.
    """

    def __init__(self, keys: np.ndarray, groups: np.ndarray) -> None:
        self.leaves = n_leaves = len(keys)
        splits = np.flatnonzero(groups[1:] == groups[:-1])
        suffix_masks = keys[splits] ^ keys[splits + 1]
        for shift in (1, 2, 4, 8, 16, 32):
            suffix_masks |= suffix_masks >> shift
        self.prefix = np.concatenate([keys, keys[splits]])
        self.settled = ~np.concatenate([np.zeros(n_leaves, np.uint64), suffix_masks])
        self.children = np.zeros((2, len(self.prefix)), np.int64)

        # Build bottom-up: each internal node merges the subtrees on either side of its split.
        # ``roots`` and ``other_end`` are only maintained at the two outermost leaves of a subtree.
        roots = np.arange(n_leaves)
        other_end = np.arange(n_leaves)
        heights = np.bitwise_count(suffix_masks)
        for height in np.unique(heights):
            split_indices = np.flatnonzero(heights == height)
            left = splits[split_indices]
            node = n_leaves + split_indices
            self.children[:, node] = roots[left], roots[left + 1]
            first, last = other_end[left], other_end[left + 1]
            roots[first] = roots[last] = node
            other_end[first], other_end[last] = last, first

    def close_pairs(self, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each pair of same-group keys within Hamming distance ``max_distance`` exactly once.

        The traversal starts from the two children of each internal node and expands the shallower
        node of each pair. Prefix distance never decreases with depth, so a pair over the limit is
        pruned along with its descendants. Depth-first order bounds memory use.
        """
        stack = [tuple(self.children[:, self.leaves :])]
        while stack:
            a, b = stack.pop()
            if len(a) > PAIRS_PER_STEP:
                stack.append((a[PAIRS_PER_STEP:], b[PAIRS_PER_STEP:]))
                a, b = a[:PAIRS_PER_STEP], b[:PAIRS_PER_STEP]
            mask_a, mask_b = self.settled[a], self.settled[b]
            distances = np.bitwise_count(
                (self.prefix[a] ^ self.prefix[b]) & mask_a & mask_b
            )
            in_range = np.flatnonzero(distances <= max_distance)
            a = a[in_range]
            b = b[in_range]
            a_is_shallower = mask_a[in_range] < mask_b[in_range]
            shallow = np.where(a_is_shallower, a, b)
            deep = np.where(a_is_shallower, b, a)
            is_match = shallow < self.leaves
            if is_match.any():
                yield shallow[is_match], deep[is_match]
                shallow = shallow[~is_match]
                deep = deep[~is_match]
            if len(shallow):
                stack.append((self.children[:, shallow].ravel(), np.tile(deep, 2)))


def find_spanning_edges(
    keys: np.ndarray, groups: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return fewer than ``len(keys)`` index pairs with the close pairs' connected components."""
    roots = np.arange(len(keys))
    for a, b in TrieForest(keys, groups).close_pairs(max_distance):
        while (unmerged := roots[a] != roots[b]).any():
            a, b = roots[a[unmerged]], roots[b[unmerged]]
            np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(grandparents := roots[roots], roots):
                roots = grandparents
    non_roots = np.flatnonzero(roots != np.arange(len(keys)))
    return non_roots, roots[non_roots]
