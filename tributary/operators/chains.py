"""Order the pages of token-paginated requests and check whether pagination completed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, max_by, when

from tributary.operators.relational import latest, union_all
from tributary.session import materialize, materialize_counting, release


def order_pages(
    pages: DataFrame, request_keys: Sequence[str], usable: Column
) -> DataFrame:
    """Return ``page_no``, ``page_id`` and the request's ``outcome`` for each page in its chain.

    A chain starts at the page with a null ``page_token`` and follows ``next_token``. If several
    ``usable`` pages share a token, the latest is kept. The outcome is ``complete``, ``looped`` or
    ``broken``; a request with no usable first page gets a single ``failed`` row.

    Pages are ranked by pointer doubling, so the work stays distributed for chains of any length.
    """
    attempts = pages.select(
        *request_keys, "page_id", "page_token", "next_token", usable.alias("usable")
    )
    latest_pages = materialize(
        latest(attempts, [*request_keys, "page_token"], ["usable", "page_id"])
    )
    is_first_page = col("page_token").isNull() & col("usable")
    failed = (
        latest_pages.groupBy(*request_keys)
        .agg(count_if(is_first_page).alias("first_pages"))
        .filter("first_pages = 0")
        .select(*request_keys, lit(0).alias("page_no"), lit("failed").alias("outcome"))
    )
    return union_all([_rank_pages(latest_pages.filter("usable"), request_keys), failed])


def _chain_outcome(next_token: Column, has_next_page: Column) -> Column:
    """Return the outcome of a chain when evaluated on its last page."""
    return (
        when(next_token.isNull(), "complete")
        .when(has_next_page, "looped")
        .otherwise("broken")
    )


def _rank_pages(pages: DataFrame, request_keys: Sequence[str]) -> DataFrame:
    next_pages = pages.select(
        *request_keys,
        col("page_token").alias("next_token"),
        col("page_id").alias("jump"),
    )
    linked = materialize(
        pages.join(next_pages, [*request_keys, "next_token"], "left").select(
            *request_keys,
            "page_id",
            "jump",
            when(col("page_token").isNull(), 1).alias("page_no"),
            _chain_outcome(col("next_token"), col("jump").isNotNull()).alias("outcome"),
        )
    )
    reachable = linked.drop("page_no").join(number_linked_pages(linked), "page_id")
    outcomes = reachable.groupBy(*request_keys).agg(
        max_by("outcome", "page_no").alias("outcome")
    )
    return reachable.select(*request_keys, "page_no", "page_id").join(
        outcomes, list(request_keys)
    )


def number_linked_pages(linked: DataFrame) -> DataFrame:
    """Return ``page_id`` and ``page_no`` for all pages reachable from a first page via ``jump``."""
    # Loop invariant: the first `stride` pages are numbered and each jump points `stride` ahead.
    state = linked.select("page_id", "jump", "page_no")
    stride = 1
    has_more = True
    while has_more:
        candidate_ranks = (
            state.filter(col("page_no").isNotNull())
            .groupBy(col("jump").alias("page_id"))
            .agg((F.min("page_no") + stride).alias("offer"))
        )
        next_jumps = state.select(
            col("page_id").alias("jump"), col("jump").alias("onward")
        )
        doubled = union_all(
            [state.join(next_jumps, "jump"), state.filter(col("jump").isNull())]
        )
        next_state, counts = materialize_counting(
            doubled.join(candidate_ranks, "page_id", "left").select(
                "page_id",
                col("onward").alias("jump"),
                coalesce("page_no", "offer").alias("page_no"),
            ),
            at_limit=col("page_no") == 2 * stride,
        )
        release(state)
        state = next_state
        stride = 2 * stride
        has_more = counts["at_limit"] > 0
    return state.dropna(subset="page_no").drop("jump")
