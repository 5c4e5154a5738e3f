"""Top-k inner product search, pruned with score upper bounds for annuli around a pivot."""

import numpy as np

# Relative tolerance on the squared norms. It pads the bounds by far more than any rounding error.
BOUND_TOLERANCE = 1e-9

Radii = np.ndarray | float


def score_upper_bounds(
    queries: np.ndarray,
    pivot: np.ndarray,
    inner_radius: Radii,
    outer_radius: Radii,
    max_norm: Radii,
) -> np.ndarray:
    """Return an upper bound on the inner product for each query and annulus.

    Takes the tightest of three bounds. First, the triangle inequality puts every vector ``v`` in
    the annulus at least ``min_distance`` from the query ``q``, and
    ``2 * (q @ v) = |q|^2 + |v|^2 - |q - v|^2``. Second, the score is at most the pivot's score plus
    ``|q| * outer_radius``. Third, it is at most the product of the norms (Cauchy-Schwarz).
    """
    query_norm = np.linalg.norm(queries, axis=1, keepdims=True)
    pivot_distance = np.linalg.norm(queries - pivot, axis=1, keepdims=True)
    min_distance = np.maximum(
        0, np.maximum(inner_radius - pivot_distance, pivot_distance - outer_radius)
    )
    distance_bound = (query_norm**2 + max_norm**2 - min_distance**2) / 2
    pivot_bound = (queries @ pivot)[:, None] + query_norm * outer_radius
    tolerance = (
        BOUND_TOLERANCE * (query_norm + max_norm + pivot_distance + outer_radius) ** 2
    )
    return (
        np.minimum(np.minimum(distance_bound, pivot_bound), query_norm * max_norm)
        + tolerance
    )


def search_annuli(
    task: dict[str, np.ndarray], pivot: np.ndarray, k: int, annulus_size: int
) -> dict[str, np.ndarray]:
    """Return each query's top ``k`` vectors in a shard that score at or above its threshold.

    ``task`` holds the shard's ``ids``, ``vectors`` and ascending ``distances`` from the pivot, and
    the query block's ``query_ids``, ``queries`` and ``floors`` (initial score thresholds). Annuli
    are scanned in descending order of upper bound, and each threshold rises to the query's k-th
    best score so far. A query skips annuli whose bound is below its threshold, and the search stops
    early once the highest remaining bound is below every threshold.
    """
    ids = task["ids"]
    query_ids = task["query_ids"]
    distances = task["distances"]
    vectors, queries = (
        task[name].reshape(-1, len(pivot)) for name in ("vectors", "queries")
    )
    thresholds = task["floors"].copy()
    starts = np.arange(0, len(ids), annulus_size)
    max_norms = np.maximum.reduceat(np.linalg.norm(vectors, axis=1), starts)
    outer_radii = np.maximum.reduceat(distances, starts)
    upper_bounds = score_upper_bounds(
        queries, pivot, distances[starts], outer_radii, max_norms
    )

    query_idx = np.empty(0, np.int64)
    hit_ids = np.empty(0, np.int64)
    hit_scores = np.empty(0, vectors.dtype)
    for annulus in np.argsort(-upper_bounds.max(axis=0), kind="stable"):
        if upper_bounds[:, annulus].max() < thresholds.min():
            break
        active = np.flatnonzero(upper_bounds[:, annulus] >= thresholds)
        members = slice(starts[annulus], starts[annulus] + annulus_size)
        not_self = query_ids[active, None] != ids[members]
        scores = inner_products(queries[active], vectors[members], not_self)
        masked_scores = np.where(not_self, scores, -np.inf)
        kth_score = (
            np.partition(masked_scores, -k, axis=1)[:, -k]
            if masked_scores.shape[1] >= k
            else -np.inf
        )
        rows, cols = np.nonzero(
            not_self
            & (masked_scores >= np.maximum(thresholds[active], kth_score)[:, None])
        )
        query_idx = np.append(query_idx, active[rows])
        hit_ids = np.append(hit_ids, ids[members][cols])
        hit_scores = np.append(hit_scores, scores[rows, cols])
        order = np.lexsort((hit_ids, -hit_scores, query_idx))
        rank = np.arange(len(order)) - np.searchsorted(
            query_idx[order], query_idx[order]
        )
        kth, top_k = order[rank == k - 1], order[rank < k]
        thresholds[query_idx[kth]] = hit_scores[kth]
        query_idx = query_idx[top_k]
        hit_ids = hit_ids[top_k]
        hit_scores = hit_scores[top_k]
    return {"query_id": query_ids[query_idx], "vec_id": hit_ids, "score": hit_scores}


def inner_products(
    queries: np.ndarray, vectors: np.ndarray, wanted: np.ndarray
) -> np.ndarray:
    """Compute all pairwise inner products, using floating point for integers only when exact.

    ``wanted`` is a mask of the pairs to check for 64-bit overflow.
    """
    left = queries.astype(float)
    right = vectors.astype(float)
    if queries.dtype == np.float64:
        # Unlike BLAS, einsum uses a fixed summation order, so identical vectors get equal scores.
        return np.einsum("ik,jk->ij", left, right)
    float_products = left @ right.T
    if np.abs(left).sum(axis=1).max(initial=0) * np.abs(right).max() < 2**53:
        return float_products.astype(np.int64)
    if (np.abs(float_products[wanted]) >= 2**63).any():
        raise OverflowError("An inner product does not fit in 64 bits")
    return queries @ vectors.T
