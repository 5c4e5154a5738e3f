"""Ingestion profiles: how a source table is decoded and how its destination is updated."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from enum import StrEnum
from functools import partial
from typing import Any, Protocol, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, lit

from tributary.functions.columns import all_of
from tributary.operators.changes import (
    DELETED_COLUMN,
    ChangeRules,
    change_feed,
    data_columns,
    scd1,
    tie_breakers,
    select_visible,
)
from tributary.operators.relational import dedupe_rows, latest
from tributary.operators.snapshots import collect_run_numbers
from tributary.session import run_concurrently, materialize
from tributary.sinks.backfill import RollingConfig, roll_forward
from tributary.sinks.listings import SNAPSHOT, extend_scope_history, replace_scopes
from tributary.sinks.merge import (
    ReduceFn,
    apply_changes,
    apply_snapshots,
    computed_once,
    merge,
    filter_new_rows,
)
from tributary.sinks.table import Watermarks, Table, Warehouse
from tributary.sources.listings import LISTING_KEYS, PaginatedFeed
from tributary.streaming.runner import Output, run_stream


class Mode(StrEnum):
    SNAPSHOT = (
        "snapshot"  # The source returns a full snapshot that replaces the destination.
    )
    CDC = "cdc"  # The source sends inserts and updates.
    CDC_WITH_DELETES = "cdc_with_deletes"  # The source also sends tombstones.
    APPEND = "append"  # Every row is kept, without keys or deduplication.


class Source(Protocol):
    """The input that a profile reads from, such as the landing zone or a connector."""

    must_poll: bool

    def as_stream(self, checkpoint: str | None = None) -> Self:
        """Return a streaming version of this source that stores offsets under ``checkpoint``."""


@dataclass(frozen=True)
class Profile:
    """Configuration for ingesting one table.

    ``rows`` decodes a source into typed rows, and must support streaming unless the mode is
    snapshot. Tombstones come from ``deletes``, a stream with its own offsets, or are rows flagged
    by :func:`~tributary.operators.tombstones.mark_deletes`. Rows with a null in a ``required``
    column are rejected. See :class:`ChangeRules` for ``ties`` and ``tracked``. ``fold`` is a
    custom reducer that replaces last-write-wins for sources that define current state differently.
    ``once_per`` is the deduplication key that lets appends skip redelivered rows.

    If ``parents`` is set, appended rows are joined to it on ``scope_key`` and stay pending until
    their parent appears. ``listings`` returns every snapshot the source still retains, numbered in
    ``SNAPSHOT``, so that a history table misses none. ``paged`` does the same for a source that
    paginates each scope independently, where only complete snapshots are used. ``logs_listings``
    appends the snapshots of a snapshot-only source. ``rolling`` configures a daily table that
    resumes from its last stored date. ``column_for`` maps source column names to decoded ones, so
    that a spec can use the source's names.
    """

    name: str
    rows: Callable[[Any], DataFrame]
    mode: Mode = Mode.CDC
    keys: tuple[str, ...] = ()
    cursor: str | None = None
    ties: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    tracked: tuple[str, ...] | None = None
    deletes: Callable[[Any], DataFrame] | None = None
    fold: ReduceFn | None = None
    once_per: tuple[str, ...] = ()
    history: bool = False
    parents: Callable[[Any], DataFrame] | None = None
    listings: Callable[[Any], DataFrame] | None = None
    paged: Callable[[Any], PaginatedFeed] | None = None
    logs_listings: bool = False
    rolling: RollingConfig | None = None
    column_for: Callable[[str], str] = str

    def __post_init__(self) -> None:
        if self.mode not in Mode:
            raise ValueError(f"{self.name}: unknown ingestion mode {self.mode!r}")
        if self._is_change_feed and not (self.keys and self.cursor):
            raise ValueError(
                f"{self.name}: mode {self.mode} needs primary keys and a cursor"
            )
        if self.history and (self.mode == Mode.APPEND or not self.keys):
            raise ValueError(
                f"{self.name}: only a table with primary keys can keep a history"
            )

    @property
    def rules(self) -> ChangeRules:
        return ChangeRules(self.keys, self.cursor, self.ties, self.tracked)

    def feed(self, source: Source) -> DataFrame:
        """Return the decoded rows. In CDC modes, this is a change feed including tombstones."""
        df = self.rows(source)
        if self.deletes or self._is_change_feed:
            return change_feed(df, self.deletes(source) if self.deletes else None)
        return df

    def current(self, source: Source, *columns: str) -> DataFrame:
        """Compute the table's current state in one batch, without writing it.

        Pass ``columns`` to avoid decoding and shuffling the others. Key, cursor and tie-breaker
        columns are always retained.
        """
        df = self.feed(source).filter(self._is_accepted())
        if self.parents:
            df = df.join(self.parents(source), "scope_key")
        if columns:
            retained_columns = {*columns, *self.keys, self.cursor, *self.ties}
            df = df.drop(
                *(name for name in data_columns(df) if name not in retained_columns)
            )
        if self.mode == Mode.APPEND:
            append_df = df.withColumnRenamed(DELETED_COLUMN, "is_deleted")
            return (
                append_df.dropDuplicates(list(self.once_per))
                if self.once_per
                else append_df
            )
        if self.mode != Mode.SNAPSHOT:
            return select_visible(self.fold(df)) if self.fold else scd1(df, self.rules)
        return self._one_per(df, self.keys)

    def output(self, table: Table) -> Output:
        """Build the output that writes batches of :meth:`feed` to the destination table."""

        def write_batch(batch: DataFrame, watermarks: Watermarks) -> None:
            valid = batch.filter(self._is_accepted())
            watermarks = {**watermarks, **self._definition}
            if self.mode == Mode.APPEND:
                append_df = valid.withColumnRenamed(DELETED_COLUMN, "is_deleted")
                table.append(
                    filter_new_rows(table, append_df, self.once_per), watermarks
                )
            elif self.fold and not self.history:
                merge(table, valid, self.keys, self.fold, watermarks)
            else:
                apply_changes(
                    table, valid, self.rules, watermarks, history=self.history
                )

        return Output(table, write_batch)

    def land(
        self, source: Source, warehouse: Warehouse, *side_outputs: Output
    ) -> DataFrame:
        """Ingest new data into this profile's table and return the table's contents.

        When streaming, ``side_outputs`` receive the same batches, including rejected rows.
        """
        table = self._open(warehouse)
        if "run" in table.marks:
            raise ValueError(f"{self.name} is landed by run number; go on that way")
        if self.rolling:
            self._land_days(source, table)
        elif self.logs_listings:
            self._log_listings(source, warehouse, table)
        elif self.mode == Mode.SNAPSHOT and self.paged:
            self._land_paged(source, warehouse, table)
        elif self.mode == Mode.SNAPSHOT:
            self._land_listing(source, table)
        elif self.parents:
            self._land_children(source, warehouse, table)
        else:
            stream = self.feed(source.as_stream(table.checkpoint))
            if self._required:
                rejected_count = count_if(~self._is_accepted()).alias("rejected")
                stream = stream.observe("checks", rejected_count)
            outputs = [self.output(table), *side_outputs]
            run_stream(stream, outputs, poll=source.must_poll, cache=bool(side_outputs))
        return table.read()

    def land_runs(
        self, source: Source, warehouse: Warehouse, until_run: int
    ) -> DataFrame:
        """Like :meth:`land`, but ingest every new ``sync_no`` up to ``until_run`` in one batch."""
        table = self._open(warehouse)
        if (
            self.rolling
            or self.mode == Mode.SNAPSHOT
            or table.exists
            and "run" not in table.marks
        ):
            raise ValueError(f"{self.name} cannot be landed by run number")
        last_run = table.marks.get("run")
        run = col("sync_no")
        if last_run is None or last_run < until_run:
            is_new = (
                run <= until_run
                if last_run is None
                else run.between(last_run + 1, until_run)
            )
            self.output(table).write(
                self.feed(source).filter(is_new), {"run": until_run}
            )
        return table.read()

    def _land_listing(self, source: Source, table: Table) -> None:
        if self.history and self.listings:
            df = replace(self, rows=self.listings, keys=(*self.keys, SNAPSHOT)).current(
                source
            )
            run_numbers = collect_run_numbers(self.listings(source), SNAPSHOT)
            apply_snapshots(
                table, df, self.keys, SNAPSHOT, run_numbers, self._definition
            )
            return
        snapshot_df = self.current(source)
        if self.history:
            run_number = table.marks.get("snapshot", 0) + 1
            numbered_df = snapshot_df.drop(*self.ties).withColumn(
                SNAPSHOT, lit(run_number)
            )
            apply_snapshots(
                table, numbered_df, self.keys, SNAPSHOT, [run_number], self._definition
            )
        else:
            table.replace(snapshot_df, self._definition)

    def _paged_listings(self, source: Source, warehouse: Warehouse) -> PaginatedFeed:
        """Return the paginated feed, caching results so that only new page bodies are validated."""
        feed = self.paged(source)
        validation_cache = warehouse[f"{self.name}_checked_{feed.origin}"]
        return replace(feed, remember=partial(computed_once, validation_cache))

    def _land_paged(self, source: Source, warehouse: Warehouse, table: Table) -> None:
        def dedupe_versions(df: DataFrame, keys: Sequence[str]) -> DataFrame:
            return self._one_per(df, keys).drop(*self.ties)

        raw_feed = self._paged_listings(source, warehouse)
        feed = replace(
            raw_feed, decode=lambda df: raw_feed.decode(df).filter(self._is_accepted())
        )
        warehouse.save(
            f"{self.name}_incomplete", feed.outcomes.filter("outcome != 'complete'")
        )
        if self.history:
            extend_scope_history(
                table, feed, self.keys, dedupe_versions, self._definition
            )
        else:
            replace_scopes(table, feed, self.keys, self._one_per, self._definition)

    def _log_listings(self, source: Source, warehouse: Warehouse, table: Table) -> None:
        """Append each snapshot once, or on every run if the source only exposes current state."""
        if self.paged:
            feed = self._paged_listings(source, warehouse)
            df = feed.rows_of(feed.complete)
            snapshot_keys = LISTING_KEYS
        elif self.listings:
            snapshot_keys = ["listing_no"]
            df = self.listings(source).withColumnRenamed(SNAPSHOT, *snapshot_keys)
        else:
            df, snapshot_keys = self.rows(source), []
        if snapshot_keys and table.exists:
            df = df.join(
                table.read().select(snapshot_keys).distinct(),
                snapshot_keys,
                "left_anti",
            )
        table.append(df.filter(self._is_accepted()), self._definition)

    def _land_days(self, source: Any, table: Table) -> None:
        compute, date_column, *period = self.rolling
        overwrite = (
            self._is_change_feed and not self.history and date_column in self.keys
        )
        output = (
            self.output(table).of(change_feed)
            if self._is_change_feed
            else self.output(table)
        )
        compute_range = partial(compute, source)
        write = None if overwrite else output.write
        roll_forward(
            table,
            compute_range,
            date_column,
            source.now,
            *period,
            self._definition,
            write,
        )

    def _one_per(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        return (
            latest(df, keys, tie_breakers(df, self.ties)) if keys else dedupe_rows(df)
        )

    def _land_children(
        self, source: Source, warehouse: Warehouse, table: Table
    ) -> None:
        """Append child rows whose parent exists, and leave the rest in a staging table.

        Rows are removed from staging only after they are written, so an interruption loses none.
        """
        staging = replace(self, name=f"{self.name}_waiting", parents=None, once_per=())
        pending_df = staging.land(source, warehouse)
        parents_df = materialize(self.parents(source))
        matched_df = pending_df.join(parents_df, "scope_key")
        table.append(
            filter_new_rows(table, matched_df, self.once_per), self._definition
        )
        warehouse[staging.name].replace(
            pending_df.join(parents_df, "scope_key", "left_anti")
        )

    def _open(self, warehouse: Warehouse) -> Table:
        """Open the destination table and check that its settings match this profile.

        Stored state is only valid under the settings it was built with.
        """
        table = warehouse[self.name]
        for setting, expected in self._definition.items():
            if (actual := table.marks.get(setting, expected)) != expected:
                raise ValueError(
                    f"{self.name} was built with {setting} {actual!r}, not {expected!r}; "
                    "land it under a new name"
                )
        return table

    @property
    def _definition(self) -> Watermarks:
        return {
            "mode": str(self.mode),
            "keys": list(self.keys),
            "sequence": self.cursor,
            "history": self.history,
        }

    @property
    def _is_change_feed(self) -> bool:
        return self.mode in (Mode.CDC, Mode.CDC_WITH_DELETES)

    @property
    def _required(self) -> set[str]:
        return (
            {*self.required, self.cursor} if self._is_change_feed else {*self.required}
        )

    def _is_accepted(self) -> Column:
        return all_of(col(name).isNotNull() for name in sorted(self._required))


def land_all(
    profiles: Iterable[Profile],
    source: Source,
    warehouse: Warehouse,
    until_run: int | None = None,
) -> dict[str, DataFrame]:
    """Ingest tables concurrently, each tracking its own progress, and return them by name."""
    ingest = (
        Profile.land
        if until_run is None
        else partial(Profile.land_runs, until_run=until_run)
    )
    tasks = {
        profile.name: partial(ingest, profile, source, warehouse)
        for profile in profiles
    }
    return dict(
        zip(tasks, run_concurrently(warehouse.spark, tasks.values()), strict=True)
    )
