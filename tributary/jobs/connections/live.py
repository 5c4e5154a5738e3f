"""Fetch live API responses into the landing zone and check that pagination completed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    isnotnull,
    lit,
    monotonically_increasing_id,
    try_parse_url,
    when,
)

from tributary.functions.columns import all_of
from tributary.operators.chains import order_pages
from tributary.operators.relational import latest
from tributary.sinks.table import Warehouse
from tributary.sources.http import RequestLimits, Transport, fetch_pages
from tributary.sources.landing import SCHEMAS, LandingReader
from tributary.sources.paging import Paginator
from tributary.sources.payloads import HTTP_OK, is_valid_response, get_page_field_text
from tributary.storage import SparkFolder
from tributary.streaming.tokens import SCOPE_KEYS, TokenFeed

REQUEST_KEY = ("feed", "scope_key", "sync_no")


def land_responses(
    requests: DataFrame,
    landing: LandingReader,
    transport: Transport,
    paginator: Paginator | Sequence[Paginator],
    limits: RequestLimits,
) -> DataFrame:
    """Execute requests and append the responses to ``api_pages`` for downstream jobs.

    ``requests`` has a ``url`` and the ``REQUEST_KEY`` columns, and may have a ``resume_token`` from
    :meth:`TokenFeed.resuming`. On a rerun, only failed or new requests consume API quota. Returns
    all pages in the landing zone with their outcomes.
    """
    pages_path = f"{landing.folder}/api_pages.parquet"

    def read_landed_pages() -> DataFrame:
        fetch_schema = (
            "stripe int, page_no int, attempt int, request_id string, outcome string"
        )
        return landing.spark.read.schema(
            f"{SCHEMAS['api_pages']}, {fetch_schema}"
        ).parquet(pages_path)

    last_id = 0
    if SparkFolder(landing.spark, pages_path).names("."):
        last_id = read_landed_pages().agg(F.max("page_id")).first()[0] or 0
        requests = requests.join(
            _finished_requests(read_landed_pages()), list(REQUEST_KEY), "left_anti"
        )
    pending = requests.select(
        *REQUEST_KEY, "url", *{"resume_token"} & set(requests.columns)
    )
    pages = fetch_pages(pending, transport, paginator, limits)
    page_id = monotonically_increasing_id() + last_id + 1
    pages.withColumn("page_id", page_id).write.mode("append").parquet(pages_path)
    return read_landed_pages()


def page_outcomes(pages: DataFrame) -> DataFrame:
    """Return the latest attempt for each page from :func:`land_responses`, with its ``attempts``.

    ``outcome`` is ``landed``, ``malformed`` (invalid JSON body), ``skipped`` (HTTP 403 or 404)
    or ``failed``. ``body`` is null unless the outcome is ``landed``.
    """
    status = col("http_status")
    outcome = (
        when(is_valid_response(), "landed")
        .when(status == HTTP_OK, "malformed")
        .when(status.isin(403, 404), "skipped")
        .otherwise("failed")
    )
    return (
        latest(pages, [*REQUEST_KEY, "stripe", "page_no"], ["page_id"])
        .withColumn("outcome", outcome)
        .withColumn("body", when(col("outcome") == "landed", col("body")))
        .withColumnRenamed("attempt", "attempts")
    )


def resume_from_delta_links(
    requests: DataFrame, pages: DataFrame, key: str
) -> DataFrame:
    """Replace each request's URL with the delta link from its scope's last complete read.

    Some services have no cursor. Instead, the last of the parsed ``pages`` holds an opaque link
    under ``key`` that returns only later changes. If a scope has no link, or its link points to
    another origin, it keeps its ``url`` and is read in full.
    """
    scope_keys = ["feed", "scope_key"]
    delta_links = pages.select(
        *scope_keys, "page_id", get_page_field_text(key).alias("link")
    ).dropna()
    same_origin = all_of(
        try_parse_url("link", lit(part)) == try_parse_url("url", lit(part))
        for part in ("PROTOCOL", "AUTHORITY")
    )
    return (
        requests.join(latest(delta_links, scope_keys, ["page_id"]), scope_keys, "left")
        .withColumn("url", when(same_origin, col("link")).otherwise(col("url")))
        .select(requests.columns)
    )


def _finished_requests(pages: DataFrame) -> DataFrame:
    """Return the requests whose stripes have all reached a terminal, non-retryable outcome."""
    finished_stripes = count_distinct(when(col("outcome") != "failed", col("stripe")))
    return (
        pages.dropna(subset="outcome")
        .groupBy(*REQUEST_KEY)
        .agg((finished_stripes > F.max("stripe")).alias("is_settled"))
        .filter("is_settled")
    )


def drain_page_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each request's landed pages and report whether pagination completed."""
    return order_pages(
        LandingReader(spark, data_dir).table("api_pages"),
        REQUEST_KEY,
        usable=is_valid_response(),
    )


def stream_change_tokens(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Ingest pages by following each scope's change tokens, and return its resume position.

    A scope whose next page failed or has not arrived keeps its ``resume_token`` for a later run.
    """
    feed = TokenFeed(Warehouse(spark, target)["change_pages"])
    feed.advance(LandingReader(spark, data_dir).as_stream().table("api_pages"))
    is_in_progress = isnotnull("resume_token").cast("bigint")
    return feed.positions().select(
        *(*SCOPE_KEYS, "resume_token", "last_page_id", "pages_landed"),
        (col("pages_seen") - col("pages_landed")).alias("pages_ignored"),
        "rounds_completed",
        (col("rounds_begun") - col("rounds_completed") - is_in_progress).alias(
            "rounds_abandoned"
        ),
        "landed_bytes",
    )
