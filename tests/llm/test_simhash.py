import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from tests.llm.support import (
    CONFLICTING_COLUMNS,
    documents,
    random_text,
    read_corpus_rows,
)
from tests.support import assert_rows, create_df
from tributary.llm import hamming_trie
from tributary.llm.components import connected_components
from tributary.llm.jobs import group_near_duplicates
from tributary.llm.simhash import (
    find_near_duplicate_edges,
    drop_near_duplicates,
    fingerprint,
    simhash_groups,
)

UINT64_MASK = 2**64 - 1


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 3] for i in range(max(1, len(words) - 2))] if words else []
    )
    hash_bits = [
        f"{xxh64_intdigest(b' '.join(shingle), 42):064b}" for shingle in shingles
    ]
    majority_bits = [
        str(int(2 * column.count("1") > len(hash_bits))) for column in zip(*hash_bits)
    ]
    return int("".join(majority_bits) or "0", 2)


def reference_components(fingerprints, max_distance=3):
    components = {node: {node} for node in fingerprints}
    for a, b in combinations(fingerprints, 2):
        if (
            fingerprints[a] ^ fingerprints[b]
        ).bit_count() <= max_distance and b not in components[a]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def random_near_fingerprints(seed, count):
    """Return distinct fingerprints, most within a small Hamming distance of an earlier one."""
    rng, keys = random.Random(seed), [0, UINT64_MASK]
    while len(keys) < count:
        key = rng.choice(keys) if rng.random() < 0.9 else rng.getrandbits(64)
        key ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        keys += [key] * (key not in keys)
    return keys


@settings(deadline=None)
@given(st.text("aBÉé \t\n\x0b\x0c\r\x1c\xa0", max_size=30))
def test_fingerprint_is_bitwise_majority_of_shingle_hashes(text):
    assert fingerprint(text.encode(), 3) & UINT64_MASK == reference_fingerprint(text)


@pytest.mark.parametrize("max_distance", [0, 1, 3, 6])
def test_trie_traversal_finds_each_close_pair_once(max_distance, monkeypatch):
    monkeypatch.setattr(hamming_trie, "PAIRS_PER_STEP", 50)
    keys = [
        *sorted(random_near_fingerprints(1, 200)),
        5,
        *sorted(random_near_fingerprints(1, 80)),
    ]
    groups = [0] * 200 + [1] + [2] * 80
    forest = hamming_trie.TrieForest(np.array(keys, np.uint64), np.array(groups))
    pairs = [
        sorted(pair) for a, b in forest.close_pairs(max_distance) for pair in zip(a, b)
    ]
    assert sorted(pairs) == [
        [a, b]
        for a, b in combinations(range(len(keys)), 2)
        if groups[a] == groups[b] and (keys[a] ^ keys[b]).bit_count() <= max_distance
    ]


@pytest.mark.parametrize("max_trie_keys", [12, 1 << 20])
def test_splitting_oversized_subtries_preserves_components(spark, max_trie_keys):
    fingerprints = dict(enumerate(random_near_fingerprints(2, 300)[::-1]))
    signed_fingerprints = (
        np.array(list(fingerprints.values()), np.uint64).view(np.int64).tolist()
    )
    fingerprints_df = create_df(
        spark, "node long, fingerprint long", enumerate(signed_fingerprints)
    )
    expected = [
        (node, root)
        for node, root in reference_components(fingerprints).items()
        if node != root
    ]
    assert_rows(
        connected_components(
            find_near_duplicate_edges(fingerprints_df, 3, max_trie_keys)
        ),
        expected,
    )


def test_long_path_and_star_graph_each_form_one_component(spark):
    path = random.Random(0).sample(range(300), 300)
    edges = [
        *zip(path, path[1:]),
        *((2000, node) for node in range(1000, 1200)),
        (5000, 5000),
    ]
    expected = [
        *((n, 0) for n in range(1, 300)),
        *((n, 1000) for n in [*range(1001, 1200), 2000]),
    ]
    assert_rows(
        connected_components(create_df(spark, "a long, b long", edges)), expected
    )


def test_deduplication_keeps_one_row_per_group_for_edge_cases(spark):
    long_text = random_text(1, 140_000)
    retained_rows = [
        (1, None),
        (4, long_text),
        (7, random_text(7)),
        (8, random_text(8)),
        (None, random_text(7)),
    ]
    duplicate_rows = [
        (2, ""),
        (3, " \n"),
        (5, f"{long_text} more".upper()),
        (7, random_text(7)),
        (9, random_text(8)),
    ]
    result_df = drop_near_duplicates(
        documents(spark, [*duplicate_rows, *retained_rows])
    )
    assert_rows(result_df, [(*row, *CONFLICTING_COLUMNS) for row in retained_rows])


def test_keeps_distinct_text_that_shares_id_with_near_duplicate(spark):
    original = random_text(1, 300)
    original_fingerprint = reference_fingerprint(original)
    variants = (f"{original} {random_text(seed, 1)}" for seed in range(100))
    near_duplicate = next(
        text
        for text in variants
        if 0 < (reference_fingerprint(text) ^ original_fingerprint).bit_count() <= 3
    )
    docs_df = documents(
        spark, [(3, original), (7, near_duplicate), (7, random_text(2))]
    )
    assert_rows(simhash_groups(docs_df).drop("fingerprint"), [(3, 3), (7, 3), (7, 7)])
    assert random_text(2) in [
        row.text for row in drop_near_duplicates(docs_df).collect()
    ]


def test_empty_input_returns_no_groups(spark):
    assert simhash_groups(documents(spark, [])).count() == 0


def test_job_matches_brute_force_pairwise_comparison(spark, corpus):
    docs = read_corpus_rows(corpus, "documents")
    fingerprints = {row["doc_id"]: reference_fingerprint(row["text"]) for row in docs}
    expected = [
        (n, f"{fingerprints[n]:016x}", root)
        for n, root in reference_components(fingerprints).items()
    ]
    assert_rows(group_near_duplicates(spark, corpus), expected)
