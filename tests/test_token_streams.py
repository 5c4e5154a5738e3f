"""Tests for streaming token-paginated feeds. The hand-written pages are synthetic."""

import random
from collections import defaultdict

import pytest

from tests.support import (
    START,
    assert_rows,
    create_df,
    is_json,
    land,
    landed,
    fail_after_each_write,
)
from tributary.jobs.connections.live import land_responses, stream_change_tokens
from tributary.sinks.table import Warehouse
from tributary.sources.http import RequestLimits, Response
from tributary.sources.landing import LandingReader
from tributary.sources.paging import ContinuationTokenPaginator
from tributary.streaming.tokens import TokenFeed


def reference_pagination(pages):
    """Return each scope's final pagination state and the ids and bodies of all accepted pages."""
    pages_by_scope = defaultdict(list)
    states = []
    all_accepted = []
    for page in pages:
        pages_by_scope[page["feed"], page["scope_key"]].append(page)
    for scope, scope_pages in pages_by_scope.items():
        token, sync_nos, seen_tokens, accepted, completed, abandoned = (
            None,
            [],
            set(),
            [],
            0,
            0,
        )
        for page in (
            p for p in scope_pages if p["http_status"] == 200 and is_json(p["body"])
        ):
            if page["page_token"] is None and all(
                page["sync_no"] > n for n in sync_nos
            ):
                abandoned += token is not None
                sync_nos.append(page["sync_no"])
                seen_tokens.clear()
            elif token is None or page["page_token"] != token or token in seen_tokens:
                continue
            seen_tokens.add(page["page_token"])
            token = page["next_token"]
            completed += token is None
            accepted.append((page["page_id"], page["body"]))
        last_id = accepted[-1][0] if accepted else None
        num_bytes = sum(len(body.encode()) for _, body in accepted)
        counts = len(accepted), len(scope_pages) - len(accepted), completed, abandoned
        states.append((*scope, token, last_id, *counts, num_bytes))
        all_accepted += accepted
    return states, all_accepted


def page(number, scope, sync_no, token, next_token, status=200, body='"é"'):
    metadata = {"page_id": number, "feed": "f", "scope_key": scope, "sync_no": sync_no}
    response = {"fetched_at": START, "http_status": status, "body": body}
    return metadata | response | {"page_token": token, "next_token": next_token}


def test_recorded_pages_match_sequential_reference(spark, data_dir):
    expected_states, _ = reference_pagination(landed(data_dir, "api_pages"))
    assert_rows(stream_change_tokens(spark, data_dir), expected_states)


def test_pagination_resumes_across_batches_and_failures(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tributary.operators.ordering.NUMBERS_PER_SLICE", 64)
    rng = random.Random(0)
    tokens = [None, "", "a", "A", "b", "c"]
    pages = [
        page(
            number,
            f"scope {rng.randrange(12)}",
            number // 300 + rng.randrange(2),
            *rng.choices(tokens, k=2),
            rng.choice([200] * 8 + [500, None]),
            rng.choice([f"[{number}]"] * 8 + ["[", None]),
        )
        for number in range(-100, 1100)
    ]
    target = tmp_path / "tables"
    for batch_end in (400, 800, 1200):
        landing_dir = land(tmp_path, "api_pages", pages[batch_end - 400 : batch_end])
        if batch_end == 800:
            with monkeypatch.context() as patch, pytest.raises(
                Exception, match="stopped"
            ):
                fail_after_each_write(patch)
                stream_change_tokens(spark, landing_dir, target)
        expected_states, expected_pages = reference_pagination(pages[:batch_end])
        assert any(state[2] is not None for state in expected_states)
        assert_rows(stream_change_tokens(spark, landing_dir, target), expected_states)
    stored_df = TokenFeed(Warehouse(spark, target)["change_pages"]).pages()
    assert_rows(stored_df.select("page_id", "body"), expected_pages)


def test_tracks_resume_token_per_scope(spark, tmp_path):
    scenarios = {
        "retried": [
            (1, None, "a"),
            (1, "a", None, 503),
            (1, "a", None, 200, "{"),
            (1, "a", None),
        ],
        "failing": [(1, "a", None), (1, None, "a"), (1, "a", None, 403)],
        "looped": [(1, None, "a"), (1, "a", "a"), (1, "a", None)],
        "abandoned": [(2, None, "a"), (1, None, None), (3, None, "b"), (2, "a", None)],
        "refused": [(1, None, None, 404)],
    }
    rows = [(scope, *row) for scope, scenario in scenarios.items() for row in scenario]
    landing_dir = land(
        tmp_path, "api_pages", [page(number, *row) for number, row in enumerate(rows)]
    )
    assert_rows(
        stream_change_tokens(spark, landing_dir).drop("feed"),
        [
            ("retried", None, 3, 2, 2, 1, 0, 8),
            ("failing", "a", 5, 1, 2, 0, 0, 4),
            ("looped", "a", 8, 2, 1, 0, 0, 8),
            ("abandoned", "b", 12, 2, 2, 0, 1, 8),
            ("refused", None, None, 0, 1, 0, 0, 0),
        ],
    )


def test_fetch_resumes_from_stored_token(spark, tmp_path):
    response_bodies = {"": '{"next": "a"}', "?t=a": '{"next": "b"}', "?t=b": "{}"}
    base_url = "https://service.example/"
    target = tmp_path / "tables"

    def run_sync(sync_no, failing_query):
        def fake_service(url):
            query = url.removeprefix(base_url)
            return (
                Response(500)
                if query == failing_query
                else Response(200, response_bodies[query])
            )

        schema = "feed string, scope_key string, sync_no int, url string"
        feed = TokenFeed(Warehouse(spark, target)["change_pages"])
        requests_df = feed.resuming(
            create_df(spark, schema, [("f", "s", sync_no, base_url)])
        )
        fetch_args = ContinuationTokenPaginator("t", "next"), RequestLimits(
            1000, lanes=1, attempts=1
        )
        land_responses(
            requests_df, LandingReader(spark, tmp_path), fake_service, *fetch_args
        )
        state = stream_change_tokens(spark, tmp_path, target).first()
        return state.resume_token, state.pages_landed, state.rounds_completed

    assert run_sync(1, failing_query="?t=b") == ("b", 2, 0)
    assert run_sync(2, failing_query="") == (None, 3, 1)
