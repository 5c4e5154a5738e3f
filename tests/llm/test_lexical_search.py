import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import documents, with_conflicting_columns
from tests.support import assert_matches_sql, assert_rows, create_df
from tributary.llm.batches import edges
from tributary.llm.fp_tree import DocumentTree, TopKResults, QueryBatch
from tributary.llm.jobs import search_documents
from tributary.llm.lexical_search import Bm25, rank_documents, split_terms
from tributary.llm.sql import BM25_TOP_DOCUMENTS


def tokenize(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def reference_bm25_search(docs, items, k, k1_tenths=20, b_percent=50):
    term_counts = [
        (doc_id, Counter(tokenize(text))) for doc_id, text in docs if doc_id is not None
    ]
    term_counts = [(doc_id, counts) for doc_id, counts in term_counts if counts]
    n_docs = len(term_counts)
    total_terms = sum(counts.total() for _, counts in term_counts)
    doc_freqs = Counter(term for _, counts in term_counts for term in counts)
    query_terms = defaultdict(set)
    for item_id, text in items:
        query_terms[item_id].update(tokenize(text))

    def score(terms, counts):
        length_norm = (
            100 - b_percent + b_percent * counts.total() * n_docs // total_terms
        )
        return sum(
            math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freqs[term] + 1)))
            * (10**9 * counts[term] // (1000 * counts[term] + k1_tenths * length_norm))
            for term in terms & counts.keys()
        )

    for item_id, terms in query_terms.items():
        ranking = sorted(
            (-score(terms, counts), doc_id) for doc_id, counts in term_counts
        )[:k]
        yield from (
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(ranking, 1)
            if neg_score
        )


def zipf_text(rng, n_words):
    return " ".join(f"w{int(rng.paretovariate(0.6)) % 300}" for _ in range(n_words))


def create_items_df(spark, rows):
    return with_conflicting_columns(create_df(spark, "item_id long, text string", rows))


@settings(deadline=None)
@given(
    st.lists(st.none() | st.text("aZ09É😀 _/:@[`{\x00\x7f", max_size=12), min_size=1)
)
def test_terms_do_not_cross_text_boundaries(texts):
    terms, offsets = split_terms(pa.array(["skipped", *texts], pa.string())[1:])
    actual = [
        terms[start:stop].to_pylist() for start, stop in zip(offsets, offsets[1:])
    ]
    assert actual == [tokenize(text) for text in texts]


def search_tree(vectors, norms, query_terms, weights, k):
    def flatten(lists):
        return np.array([value for values in lists for value in values], np.int32)

    sizes = np.array([len(vector) for vector in vectors])
    counts = flatten(vector.values() for vector in vectors)
    tree = DocumentTree(
        np.arange(len(sizes)), np.array(norms), edges(sizes), flatten(vectors), counts
    )
    queries = QueryBatch(
        flatten(query_terms),
        edges(np.array([len(terms) for terms in query_terms])),
        np.array(weights),
    )
    top_k = TopKResults(
        k, np.zeros(len(query_terms), np.int64), np.full(len(query_terms), -1)
    )
    return tree.search(queries, Bm25().saturation, top_k), sorted(top_k)


@settings(deadline=None)
@given(st.randoms(use_true_random=True), st.integers(1, 150), st.integers(1, 6))
def test_pruning_preserves_top_k_with_ties(rng, n_docs, k):
    def sample_terms():
        return rng.sample(range(7), rng.randint(1, 5))

    vectors = [
        {term: rng.choice([1, 1, 9]) for term in sample_terms()} for _ in range(n_docs)
    ]
    norms = rng.choices([50, 50, 400], k=n_docs)
    weights = rng.choices(range(4), k=7)
    query_terms = [sample_terms() for _ in range(3)]
    expected = []
    for query_id, terms in enumerate(query_terms):
        scores = [
            sum(
                weights[t] * (10**9 * tf[t] // (1000 * tf[t] + 20 * norm))
                for t in terms
                if t in tf
            )
            for tf, norm in zip(vectors, norms, strict=True)
        ]
        top_ids = sorted(range(n_docs), key=lambda doc_id: -scores[doc_id])[:k]
        expected += [
            (query_id, doc_id, scores[doc_id]) for doc_id in top_ids if scores[doc_id]
        ]
    assert search_tree(vectors, norms, query_terms, weights, k)[1] == sorted(expected)


@pytest.mark.parametrize("distinct", [True, False], ids=["varied", "copies"])
def test_pruning_skips_most_documents(distinct):
    rng = random.Random(0)
    vectors = [
        Counter(int(rng.paretovariate(0.4)) % 500 for _ in range(12))
        for _ in range(4000)
    ]
    vectors = vectors if distinct else vectors[:1] * 4000
    weights = [100 * (1 + term).bit_length() for term in range(500)]
    n_scored, hits = search_tree(vectors, [100] * 4000, [list(vectors[7])], weights, 5)
    assert len(hits) == 5 and n_scored < len(vectors) / 3


@pytest.mark.parametrize(
    ("k", "bm25", "block_bytes"), [(3, Bm25(), 1 << 20), (400, Bm25(0, 100), 12_000)]
)
def test_ranking_matches_brute_force_for_any_block_size(spark, k, bm25, block_bytes):
    rng = random.Random(1)
    rows = [(n, zipf_text(rng, n % 40)) for n in range(-20, 300)]
    rows += [(n, "w2 w3 copy") for n in range(300, 450)]
    rows += [
        rows[30],
        (30, "w7"),
        (None, "w1 w7"),
        (450, None),
        (451, "?!"),
        (452, "W7,É"),
    ]
    rows.append((453, zipf_text(rng, 700_000) + " finally"))
    items = [(n, zipf_text(rng, 9)) for n in range(3)]
    items += [
        (0, "é É"),
        (5, None),
        (6, ""),
        (7, "unheard"),
        (8, "copy copy"),
        (None, "Finally"),
    ]
    docs = documents(spark, rows).repartition(3)
    ranked_df = rank_documents(
        docs, create_items_df(spark, items), k, bm25, block_bytes
    )
    assert_rows(ranked_df, reference_bm25_search(rows, items, k, *bm25))


def test_empty_documents_or_queries_return_no_rows(spark):
    for docs, items in (([], [(1, "word")]), ([(1, "word")], [])):
        ranked_df = rank_documents(
            documents(spark, docs), create_items_df(spark, items)
        )
        assert (ranked_df.count(), ranked_df.columns) == (
            0,
            ["item_id", "rank", "doc_id", "score"],
        )


def test_job_matches_reference_sql(spark, corpus):
    assert_matches_sql(search_documents(spark, corpus), BM25_TOP_DOCUMENTS, corpus)
