"""Ingest paginated change feeds that track their position with one opaque token per scope.

These services have no comparable cursor, so they are read in *rounds*: a first page, requested
without a token, starts a round, each page returns the next page's token, and a page with no next
token completes it. Raw pages include errors, retries and orphans; only those on the chain land:

- A first page starts a round if its run is later than those of the scope's earlier rounds. Any
  round still open is abandoned, but its pages are kept.
- Any other page lands if it was requested with the scope's current token, unless that token has
  already landed in this round.

Pages are evaluated in ID order, but not sequentially. Each is linked to the first later page
requested with its next token, and the links are resolved by pointer doubling, so a scope is not
limited to a single task.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    bitwise_not,
    col,
    collect_list,
    isnull,
    lit,
    max_by,
    octet_length,
    struct,
    when,
    zeroifnull,
)

from tributary.operators.chains import number_linked_pages
from tributary.operators.ordering import fixed_width_slice_id, with_running_aggregate
from tributary.operators.ranking import top_n_rows
from tributary.operators.relational import empty_dataframe, union_all
from tributary.session import materialize
from tributary.sinks.table import Watermarks, Table
from tributary.sources.payloads import is_valid_response
from tributary.streaming.runner import Output, run_stream

SCOPE_KEYS = ["feed", "scope_key"]
ROUND_KEYS = [*SCOPE_KEYS, "round_no"]
COUNTER_COLUMNS = (
    "pages_seen",
    "pages_landed",
    "rounds_begun",
    "rounds_completed",
    "landed_bytes",
)

_PAGES, _POSITIONS = "pages", "positions"
_CURSOR_SCHEMA = {"round_no": "int", "resume_token": "string", "last_page_id": "bigint"}
_POSITION_SCHEMA = (
    dict.fromkeys(SCOPE_KEYS, "string")
    | _CURSOR_SCHEMA
    | dict.fromkeys(COUNTER_COLUMNS, "bigint")
)
_MIN_BIGINT = -(2**63)


@dataclass(frozen=True)
class TokenFeed:
    """Landed pages and per-scope positions, stored as two table partitions updated atomically."""

    table: Table

    def pages(self) -> DataFrame:
        """Return the landed raw pages, each with ``round_no``, the run that started its round."""
        return self.table.read([_PAGES]).drop(*_POSITION_SCHEMA.keys() - ROUND_KEYS)

    def positions(self) -> DataFrame:
        """Return each scope's last round, ``resume_token``, ``last_page_id`` and ``COUNTER_COLUMNS``."""
        if self.table.exists:
            return self.table.read([_POSITIONS]).select(*_POSITION_SCHEMA)
        return empty_dataframe(
            self.table.spark, ", ".join(map(" ".join, _POSITION_SCHEMA.items()))
        )

    def resuming(self, requests: DataFrame) -> DataFrame:
        """Add each scope's ``resume_token`` to its requests, so a fetch can resume mid-chain."""
        return requests.join(
            self.positions().select(*SCOPE_KEYS, "resume_token"), SCOPE_KEYS, "left"
        )

    def advance(self, raw_pages: DataFrame) -> None:
        """Process all available raw pages in the stream, resuming from the stored tokens."""
        run_stream(raw_pages, [Output(self.table, self._land)])

    def _land(self, batch: DataFrame, marks: Watermarks) -> None:
        positions = self.positions()
        body_size = when(is_valid_response(), octet_length("body")).alias("bytes")
        seen_pages = materialize(
            batch.select(
                *SCOPE_KEYS, "page_id", "sync_no", "page_token", "next_token", body_size
            )
        )
        candidates = _assign_rounds(seen_pages.dropna(subset="bytes"), positions)
        open_rounds = positions.dropna(subset="resume_token")
        landed_pages = materialize(
            _follow_token_chains(
                self._not_yet_landed(candidates, open_rounds), open_rounds
            )
        )

        pages = batch.join(landed_pages.select("page_id", "round_no"), "page_id")
        output_df = union_all(
            [pages, _advance_positions(positions, seen_pages, landed_pages)]
        )
        partition_col = when(isnull("page_id"), _POSITIONS).otherwise(_PAGES)
        self.table.replace(output_df, marks, split_by=partition_col, parts=[_POSITIONS])

    def _not_yet_landed(
        self, candidates: DataFrame, open_rounds: DataFrame
    ) -> DataFrame:
        """Drop pages whose token already landed in an open round. Older rounds are not scanned."""
        [oldest_round] = open_rounds.agg(F.min("round_no")).first()
        if oldest_round is None:
            return candidates
        recent_pages = self.pages().filter(col("round_no") >= oldest_round)
        return candidates.join(recent_pages, [*ROUND_KEYS, "page_token"], "left_anti")


def _assign_rounds(pages: DataFrame, positions: DataFrame) -> DataFrame:
    """Add ``round_no``, keeping only pages that start a round or have a token within one."""
    first_pages_by_round = pages.filter(isnull("page_token")).groupBy(
        *SCOPE_KEYS, col("sync_no").alias("round_no")
    )
    stored_rounds = positions.select(
        *ROUND_KEYS, lit(_MIN_BIGINT).alias("begins")
    ).dropna()
    preceding_window = (
        Window.partitionBy(SCOPE_KEYS)
        .orderBy("begins")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # A scope has at most one round per run, which bounds the window partition and collected list.
    rounds = materialize(
        union_all(
            [first_pages_by_round.agg(F.min("page_id").alias("begins")), stored_rounds]
        )
        .withColumn(
            "is_stale", col("round_no") <= F.max("round_no").over(preceding_window)
        )
        .filter("is_stale IS NOT TRUE")
        .groupBy(SCOPE_KEYS)
        .agg(collect_list(struct("begins", "round_no")).alias("rounds"))
    )
    page_round = array_max(F.filter("rounds", lambda x: x["begins"] <= col("page_id")))
    return (
        pages.join(rounds, SCOPE_KEYS)
        .select(*pages.columns, page_round.alias("own"))
        .filter("own.begins = page_id OR own IS NOT NULL AND page_token IS NOT NULL")
        .select(*pages.columns, "own.round_no")
    )


def _follow_token_chains(candidates: DataFrame, open_rounds: DataFrame) -> DataFrame:
    """Return candidates reachable from a first page or an open round's token, with ``page_no``."""
    # Represent each stored token as a placeholder for the page that returned it, sorted first.
    placeholder_pages = open_rounds.select(
        *ROUND_KEYS,
        col("last_page_id").alias("page_id"),
        col("resume_token").alias("next_token"),
        lit(_MIN_BIGINT).alias("place"),
    )
    pages = materialize(
        union_all([candidates.withColumn("place", col("page_id")), placeholder_pages])
    )

    reverse_order = bitwise_not("place").alias("from_last")
    page_no = when(isnull("page_token"), 1).alias("page_no")
    link_sources = pages.select(
        *ROUND_KEYS, col("next_token").alias("token"), reverse_order, "page_id", page_no
    )
    link_targets = pages.dropna(subset="page_token").select(
        *ROUND_KEYS,
        col("page_token").alias("token"),
        reverse_order,
        col("page_id").alias("answer"),
    )
    combined_df = union_all([link_sources, link_targets])
    order_cols = ["from_last", "answer"]
    slice_id = fixed_width_slice_id(combined_df, "from_last")
    links = with_running_aggregate(
        combined_df,
        [*ROUND_KEYS, "token"],
        order_cols,
        slice_id,
        F.min,
        jump=col("answer"),
    )
    links = materialize(
        links.select("page_id", "jump", "page_no").dropna(subset="page_id")
    )

    reachable_pages = materialize(pages.join(number_linked_pages(links), "page_id"))
    repeated_tokens = top_n_rows(
        reachable_pages, [col("page_no")], 2, [*ROUND_KEYS, "page_token"]
    ).filter("rank_no = 2")
    cycles = repeated_tokens.groupBy(ROUND_KEYS).agg(F.min("page_no").alias("loops_at"))
    acyclic_pages = reachable_pages.join(cycles, ROUND_KEYS, "left").filter(
        "(page_no >= loops_at) IS NOT TRUE"
    )
    return acyclic_pages.filter(col("place") != _MIN_BIGINT).select(
        *candidates.columns, "page_no"
    )


def _advance_positions(
    positions: DataFrame, seen_pages: DataFrame, landed_pages: DataFrame
) -> DataFrame:
    """Update each scope's cursor and counters from the pages seen and landed in a batch."""
    updates = landed_pages.select(
        *ROUND_KEYS,
        "page_no",
        col("next_token").alias("resume_token"),
        col("page_id").alias("last_page_id"),
        lit(1).alias("pages_landed"),
        isnull("page_token").cast("int").alias("rounds_begun"),
        isnull("next_token").cast("int").alias("rounds_completed"),
        col("bytes").alias("landed_bytes"),
    )
    latest_cursor = max_by(
        struct(*_CURSOR_SCHEMA), struct("round_no", "page_no")
    ).alias("last")
    return (
        union_all(
            [
                positions,
                updates,
                seen_pages.select(*SCOPE_KEYS, lit(1).alias("pages_seen")),
            ]
        )
        .groupBy(SCOPE_KEYS)
        .agg(
            latest_cursor,
            *(zeroifnull(F.sum(name)).alias(name) for name in COUNTER_COLUMNS),
        )
        .select(*SCOPE_KEYS, "last.*", *COUNTER_COLUMNS)
    )
