"""Pagination strategies for HTTP APIs.

Each paginator builds a URL from a page *token* (``None`` for the first page) and extracts the next
token from the response. Paths are dot-separated keys; an empty path refers to the whole body.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import Any, Protocol, Self
from urllib.parse import urlencode, urljoin, urlsplit


class Paginator(Protocol):
    def url_of(self, url: str, token: str | None) -> str | None:
        """Return the page URL for ``token``, or ``None`` if that page must not be fetched."""

    def token_after(
        self, token: str | None, body: Any, headers: Mapping[str, str]
    ) -> str | None:
        """Return the next page token, or ``None`` on the last page. Header names are lowercase."""


@dataclass(frozen=True)
class PageNumberPaginator:
    """Increment the page number until an empty page is returned."""

    records: str = ""
    parameter: str = "page"
    first: int = 1
    step: int = 1

    def url_of(self, url: str, token: str | None) -> str:
        return _add_query_parameter(url, self.parameter, token or self.first)

    def token_after(
        self, token: str | None, body: Any, headers: Mapping[str, str]
    ) -> str | None:
        return (
            str(int(token or self.first) + self.step)
            if _at(body, self.records)
            else None
        )

    def stripes(self, count: int) -> list[Self]:
        """Split the pages among ``count`` paginators that each read every ``count``-th page."""
        start_pages = range(self.first, self.first + count * self.step, self.step)
        return [
            replace(self, first=start_page, step=count * self.step)
            for start_page in start_pages
        ]


@dataclass(frozen=True)
class OffsetPaginator:
    """Advance the offset by the number of records read until an empty page is returned.

    If pages are known to be full, ``PageNumberPaginator(first=0, step=page_size)`` is equivalent
    and can be striped for parallel reads.
    """

    records: str = ""
    parameter: str = "offset"

    def url_of(self, url: str, token: str | None) -> str:
        return _add_query_parameter(url, self.parameter, token or 0)

    def token_after(
        self, token: str | None, body: Any, headers: Mapping[str, str]
    ) -> str | None:
        records = _at(body, self.records)
        return str(int(token or 0) + len(records)) if records else None


@dataclass(frozen=True)
class ContinuationTokenPaginator:
    """Paginate with a continuation token from ``path`` in the body or, if unset, from ``header``."""

    parameter: str
    path: str | None = None
    header: str = ""

    def url_of(self, url: str, token: str | None) -> str:
        return (
            url if token is None else _add_query_parameter(url, self.parameter, token)
        )

    def token_after(
        self, token: str | None, body: Any, headers: Mapping[str, str]
    ) -> str | None:
        next_token = (
            _at(body, self.path) if self.path else headers.get(self.header.lower())
        )
        return None if next_token in (None, "") else str(next_token)


@dataclass(frozen=True)
class NextLinkPaginator:
    """Follow the next link at ``path`` in the body or, if unset, in the ``Link`` header.

    Cross-origin links are not followed, to avoid leaking the request's credentials.
    """

    path: str | None = None

    def url_of(self, url: str, token: str | None) -> str | None:
        page_url = urljoin(url, token or "")
        return page_url if urlsplit(page_url)[:2] == urlsplit(url)[:2] else None

    def token_after(
        self, token: str | None, body: Any, headers: Mapping[str, str]
    ) -> str | None:
        if self.path:
            return _at(body, self.path) or None
        link_match = re.search(
            r'<([^>]*)>[^,<]*\brel="?next\b', headers.get("link", "")
        )
        return link_match[1] if link_match else None


def _at(body: Any, path: str) -> Any:
    if isinstance(body, dict) and path in body:
        return body[path]
    for key in path.split(".") if path else ():
        body = body.get(key) if isinstance(body, dict) else None
    return body


def _add_query_parameter(url: str, name: str, value: object) -> str:
    return f"{url}{'&' if '?' in url else '?'}{urlencode({name: value})}"
