"""Paginated full listings. Deletions can only be inferred from a complete listing."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    get,
    lit,
    lower,
    min_by,
    nullif,
    regexp_extract_all,
)

from tributary.operators.chains import order_pages
from tributary.session import materialize
from tributary.sources.payloads import is_valid_response, parse_pages

LISTING_KEYS = ["scope_key", "sync_no"]

Transform = Callable[[DataFrame], DataFrame]

_NEXT_LINK_PATTERN = r'<([^<>]*)>\s*;\s*rel="next"'


def extract_next_link(headers: Column | str) -> Column:
    """Return the first ``rel="next"`` URL in a response's first ``Link`` header, or null."""
    links = F.filter(headers, lambda header: lower(header["name"]) == "link")
    return get(regexp_extract_all(get(links, 0)["value"], lit(_NEXT_LINK_PATTERN)), 0)


def with_link_tokens(exchanges: DataFrame) -> DataFrame:
    """Add URL-based page tokens to recorded HTTP exchanges.

    The URL of each listing's first request is treated as its first page and gets a null token.
    """
    first_urls = materialize(
        exchanges.groupBy(LISTING_KEYS).agg(min_by("url", "page_id").alias("first_url"))
    )
    return exchanges.join(first_urls, LISTING_KEYS).withColumns(
        {
            "page_token": nullif("url", "first_url"),
            "next_token": extract_next_link("headers"),
        }
    )


@dataclass(frozen=True)
class PaginatedFeed:
    """A feed's ``raw`` pages from landing table ``origin``, with a ``decode`` step for parsed pages.

    A successful response is valid if its body is a JSON array (when ``of_arrays`` is true) or a
    JSON object (otherwise). Validation requires reading the body, so the optional ``remember``
    callback can cache the results across runs by the given key column.
    """

    raw: DataFrame
    origin: str
    decode: Transform
    of_arrays: bool
    remember: Callable[[DataFrame, str, Transform], DataFrame] | None = None

    @cached_property
    def chains(self) -> DataFrame:
        """The ordered pages of each listing, with the listing's outcome."""
        is_valid = is_valid_response() & col("body").rlike(
            r"\A\s*\[" if self.of_arrays else r"\A\s*\{"
        )
        if not self.remember:
            return materialize(order_pages(self.raw, LISTING_KEYS, is_valid))

        def validate_pages(pages: DataFrame) -> DataFrame:
            return pages.select("page_id", is_valid.alias("usable"))

        flagged_pages = self.raw.join(
            self.remember(self.raw, "page_id", validate_pages), "page_id"
        )
        return materialize(order_pages(flagged_pages, LISTING_KEYS, col("usable")))

    @property
    def outcomes(self) -> DataFrame:
        return self.chains.filter(col("page_no") <= 1).select(*LISTING_KEYS, "outcome")

    @property
    def complete(self) -> DataFrame:
        return self.outcomes.filter(col("outcome") == "complete").select(LISTING_KEYS)

    def pages_per_run(self) -> dict[int, int]:
        return dict(self.raw.groupBy("sync_no").count().dropna().collect())

    def rows_of(self, listings: DataFrame) -> DataFrame:
        """Return the decoded rows of the given listings without parsing any other page bodies."""
        selected_pages = self.chains.join(listings, LISTING_KEYS, "left_semi").select(
            "page_id", "page_no"
        )
        bodies = self.raw.select(*LISTING_KEYS, "page_id", "http_status", "body")
        return self.decode(
            parse_pages(bodies.join(materialize(selected_pages), "page_id"))
        )

    def newest_rows(self) -> DataFrame:
        """Return the rows of the latest complete listing for each scope."""
        latest_listings = self.complete.groupBy("scope_key").agg(
            F.max("sync_no").alias("sync_no")
        )
        return self.rows_of(latest_listings)
