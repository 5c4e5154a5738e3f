import numpy as np
import pytest

from tests.llm.support import with_conflicting_columns
from tests.support import (
    assert_matches_sql,
    assert_rows,
    create_df,
    collect_row_metrics,
)
from tributary.llm import annuli
from tributary.llm.jobs import search_embeddings
from tributary.llm.pivot_search import PivotIndex
from tributary.llm.sql import TOP_INNER_PRODUCTS


def create_vectors_df(spark, rows, number="long"):
    return with_conflicting_columns(
        create_df(spark, f"vec_id long, vector array<{number}>", rows)
    )


def reference_top_k(queries, rows, k):
    for query_id, query in queries:
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in rows
        ]
        top_k = sorted(pair for pair in scores if pair[1] != query_id)[:k]
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_k, 1)
        )


def test_search_matches_brute_force_with_clusters_ties_and_unequal_lengths(
    spark, many_partitions
):
    rng = np.random.default_rng(0)
    centres = rng.integers(-60, 60, (6, 4)) * rng.integers(1, 9, (6, 1))
    clustered = centres[rng.integers(6, size=400)] + rng.integers(-3, 4, (400, 4))
    duplicates = [clustered[0].tolist()] * 200
    rows = list(
        enumerate([*clustered.tolist(), *duplicates, [0] * 4, [], [900], [-2, 5]])
    )
    queries = [*rows[:-4:9], *rows[-4:]]
    rows.append(rows[18])
    index = PivotIndex.build(create_vectors_df(spark, rows), shard_size=40)
    result_df = index.search(
        create_vectors_df(spark, [*queries, queries[1]]), 7, annulus_size=8
    )
    assert_rows(result_df, reference_top_k(queries, rows, 7))


def test_search_ignores_invalid_vectors_and_may_return_fewer_than_k(spark):
    rows = [(1, [1.0, 2.0]), (2, [0.5, -1.0]), (3, [0.5, -1.0])]
    invalid_rows = [
        (4, None),
        (5, [1.0, None]),
        (6, [np.nan, 1.0]),
        (7, [np.inf, 1.0]),
        (None, [1.0, 1.0]),
    ]
    vectors_df = create_vectors_df(spark, [*rows, *invalid_rows], "double")
    assert_rows(
        PivotIndex.build(vectors_df).search(vectors_df), reference_top_k(rows, rows, 10)
    )


def test_query_shuffle_does_not_grow_with_pivot_count(spark):
    rows = list(
        enumerate(np.random.default_rng(0).integers(-99, 99, (10_000, 16)).tolist())
    )
    index = PivotIndex.build(create_vectors_df(spark, rows))
    result_df = index.search(create_vectors_df(spark, rows[:1]), k=1)
    num_volumes = index.volumes.max() + 1
    # Excluding the shards, each volume shuffles one query row in and one result row out.
    assert (
        collect_row_metrics(result_df)["shuffled"] - index.shards.count()
        <= 2 * num_volumes + 1
    )
    assert len(index.pivots) > 40
    assert_rows(result_df, reference_top_k(rows[:1], rows, 1))


def test_empty_index_returns_no_results(spark):
    index = PivotIndex.build(create_vectors_df(spark, []))
    assert index.search(create_vectors_df(spark, [(1, [1, 2])])).count() == 0


def test_large_integer_inner_products_are_exact_or_raise_overflow():
    mask = np.ones((1, 1), bool)
    large_vectors = np.array([[2**31 + 1, 1]])
    assert (
        annuli.inner_products(large_vectors, large_vectors, mask).item()
        == (2**31 + 1) ** 2 + 1
    )
    with pytest.raises(OverflowError):
        annuli.inner_products(large_vectors * 4, large_vectors, mask)


def test_score_bounds_prune_most_annuli(monkeypatch):
    vectors = np.random.default_rng(0).integers(-1000, 1000, (4000, 2))
    vectors = vectors[np.argsort(np.linalg.norm(vectors, axis=1))]
    query = np.array([30, 40])
    pair_counts = []
    inner_products = annuli.inner_products

    def inner_products_spy(queries, members, mask):
        pair_counts.append(mask.size)
        return inner_products(queries, members, mask)

    monkeypatch.setattr(annuli, "inner_products", inner_products_spy)
    search_input = {
        "ids": np.arange(4000),
        "vectors": vectors,
        "distances": np.linalg.norm(vectors, axis=1),
        "query_ids": np.array([-1]),
        "queries": query,
        "floors": np.array([-np.inf]),
    }
    result = annuli.search_annuli(search_input, np.zeros(2), 5, 50)
    assert result["score"].tolist() == sorted(vectors @ query, reverse=True)[:5]
    assert sum(pair_counts) <= 200


def test_job_matches_reference_sql(spark, corpus):
    assert_matches_sql(search_embeddings(spark, corpus), TOP_INNER_PRODUCTS, corpus)
