"""Fetch JSON pages from web services across the cluster.

The input is a table of requests, so parallelism comes from its rows: one per time window for a
backfill, one per parent for a fan-out. The output is raw responses, ready to be landed and then
decoded like any other page.
"""

import json
import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime
from email.utils import parsedate_to_datetime
from http.client import HTTPException
from typing import Any
from urllib.error import HTTPError
from urllib.request import Request, urlopen

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, sequence, struct

from tributary.sources.json_stream import refuse_constant
from tributary.sources.paging import Paginator
from tributary.sources.unpack import flat_map_column

RESPONSE_SCHEMA = """
    page_no int, attempt int, fetched_at timestamp, page_token string, next_token string,
    http_status int, body string, request_id string, outcome string"""

_SKIP_REASONS_BY_STATUS = {403: "forbidden", 404: "missing"}
_PAGES_PER_ARROW_BATCH = 64


@dataclass(frozen=True)
class Response:
    """``status`` is ``None`` if no response came. Header names are in lower case."""

    status: int | None
    body: str | None = None
    headers: Mapping[str, str] = field(default_factory=dict)


Transport = Callable[[str], Response]


@dataclass(frozen=True)
class HttpTransport:
    """Plain GET requests. ``headers`` is called for each, so it can renew an expiring token."""

    headers: Callable[[], Mapping[str, str]] = dict
    timeout_seconds: float = 60.0

    def __call__(self, url: str) -> Response:
        if not url.startswith(("https://", "http://")):
            raise ValueError(f"Not a web address: {url}")
        request = Request(url)
        for name, value in self.headers().items():
            request.add_unredirected_header(name, value)
        try:
            try:
                reply = urlopen(request, timeout=self.timeout_seconds)
            except HTTPError as refusal:
                reply = refusal
            with reply:
                headers = {name.lower(): value for name, value in reply.headers.items()}
                return Response(
                    reply.status, reply.read().decode(errors="replace"), headers
                )
        except (OSError, HTTPException):
            return Response(None)


@dataclass(frozen=True)
class RequestLimits:
    """What a service tolerates. The rate is for the whole cluster; lanes share it equally."""

    requests_per_second: float
    lanes: int = 8
    attempts: int = 5
    backoff_seconds: float = 1.0
    # A 200 is retried if its body was cut, and a 401 because the next attempt renews its headers.
    retried: tuple[int | None, ...] = (None, 200, 401, 408, 429, 500, 502, 503, 504)


def fetch_pages(
    requests: DataFrame,
    transport: Transport,
    paging: Paginator | Sequence[Paginator],
    limits: RequestLimits,
) -> DataFrame:
    """Read each request's ``url`` to its last page. Its other columns are stamped on every page.

    There is one row per response, failed attempts included, with the service's ``X-Request-Id``.
    The last row of a request has its ``outcome``: ``complete``, ``looped``, ``forbidden``,
    ``missing``, or ``failed`` once the attempts are used up. A request that goes wrong never fails
    the job.

    Given the :meth:`~PageNumber.stripes` of a paging, each request is read by that many tasks at
    once, and every ``stripe`` has its own outcome. A chain of tokens can only be read in order, and
    starts at the request's ``resume_token`` if it has one.
    """
    stripes = list(paging) if isinstance(paging, Sequence) else [paging]
    token = col("resume_token") if "resume_token" in requests.columns else lit(None)
    lanes = (
        requests.withColumn("stripe", explode(sequence(lit(0), lit(len(stripes) - 1))))
        .withColumn("url", struct("url", "stripe", token.cast("string").alias("token")))
        .drop("resume_token")
        .repartitionByRange(limits.lanes, "url")
        .sortWithinPartitions("url")
    )
    lane = _PageFetcher(transport, limits)

    def drain(request: dict) -> Iterator[tuple]:
        return lane.drain(request["url"], stripes[request["stripe"]], request["token"])

    return flat_map_column(lanes, "url", drain, RESPONSE_SCHEMA, _PAGES_PER_ARROW_BATCH)


@dataclass
class _PageFetcher:
    """One task's connection to the service. Every task works on its own copy."""

    transport: Transport
    limits: RequestLimits
    not_before: float = 0.0

    def drain(self, url: str, paging: Paginator, token: str | None) -> Iterator[tuple]:
        token = token if paging.url_of(url, token) else None
        visited = {paging.url_of(url, token)}
        attempt = 1
        outcome = None
        while outcome is None:
            response = self._get(paging.url_of(url, token))
            place = (len(visited), attempt, datetime.now(UTC), token)
            is_usable, body = _parse_response(response)
            if is_usable:
                token = paging.token_after(token, body, response.headers)
                attempt = 1
                if (address := paging.url_of(url, token)) in visited or token is None:
                    outcome = "complete" if token is None else "looped"
                elif address is None:
                    outcome = "failed"
                visited.add(address)
            elif (
                response.status in self.limits.retried
                and attempt < self.limits.attempts
            ):
                self._back_off(response, attempt)
                attempt += 1
            else:
                outcome = _SKIP_REASONS_BY_STATUS.get(response.status, "failed")
            answer = (
                response.status,
                response.body,
                response.headers.get("x-request-id"),
            )
            yield *place, token if is_usable else None, *answer, outcome

    def _get(self, url: str) -> Response:
        if (wait := self.not_before - time.monotonic()) > 0:
            time.sleep(wait)
        self.not_before = (
            time.monotonic() + self.limits.lanes / self.limits.requests_per_second
        )
        return self.transport(url)

    def _back_off(self, response: Response, attempt: int) -> None:
        asked = parse_retry_after(
            response.headers.get("retry-after", ""), datetime.now(UTC)
        )
        pause = (
            self.limits.backoff_seconds * 2 ** (attempt - 1) if asked is None else asked
        )
        self.not_before = max(self.not_before, time.monotonic() + pause)


def parse_retry_after(header: str, now: datetime) -> float | None:
    """The wait that a ``Retry-After`` header asks for, in seconds or by date, if any."""
    if header.isdecimal():
        return float(header)
    try:
        return max(0.0, (parsedate_to_datetime(header) - now).total_seconds())
    except (TypeError, ValueError):
        return None


def _parse_response(response: Response) -> tuple[bool, Any]:
    """Whether a response can be used, which a body that was cut short cannot, and its content."""
    try:
        return response.status == 200, json.loads(
            response.body, parse_constant=refuse_constant
        )
    except (TypeError, ValueError):
        return False, None
