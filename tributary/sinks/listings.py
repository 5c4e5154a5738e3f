"""Maintain tables from paginated snapshots, where each scope is fetched and can fail independently.

Data still in the landing zone is always re-evaluated, so refetched or late-arriving pages give the
same result as an initial load. Existing table rows are reused only for runs that have expired.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lead, lit, size

from tributary.operators.relational import union_all
from tributary.sinks.merge import read_versions_open_before, restate_history
from tributary.sinks.table import Watermarks, Table
from tributary.sources.listings import LISTING_KEYS, PaginatedFeed

SNAPSHOT = "__snapshot"

DedupeFn = Callable[[DataFrame, Sequence[str]], DataFrame]


@dataclass(frozen=True)
class _RunChanges:
    """Changes in per-run page counts since the table was last written.

    ``intact`` holds the runs after the latest one that lost pages. ``first_changed`` is the
    earliest of those that gained pages.
    """

    intact: list[int]
    first_changed: int | None
    marks: Watermarks

    @classmethod
    def compare(cls, table: Table, feed: PaginatedFeed) -> Self:
        current = feed.pages_per_run()
        previous = dict(table.marks.get("pages_per_run", ()))
        expired_runs = [
            run for run, pages in previous.items() if current.get(run, 0) < pages
        ]
        last_expired = sorted([*table.marks.get("last_expired", ()), *expired_runs])[
            -1:
        ]
        intact = sorted(
            run for run in current if all(run > expired for expired in last_expired)
        )
        changed_runs = (run for run in intact if current[run] != previous.get(run))
        watermarks = {
            "pages_per_run": [[r, current[r]] for r in intact],
            "last_expired": last_expired,
        }
        return cls(intact, next(changed_runs, None), watermarks)


def replace_scopes(
    table: Table,
    feed: PaginatedFeed,
    keys: Sequence[str],
    dedupe: DedupeFn,
    watermarks: Watermarks,
) -> None:
    """Replace each scope's rows with its latest complete snapshot."""
    runs = _RunChanges.compare(table, feed)
    df = feed.newest_rows()
    if table.exists:
        expired_df = table.read().filter(~col("sync_no").isin(runs.intact))
        df = union_all([df, expired_df.join(feed.complete, "scope_key", "left_anti")])
    table.replace(dedupe(df, keys), {**watermarks, **runs.marks})


def extend_scope_history(
    table: Table,
    feed: PaginatedFeed,
    keys: Sequence[str],
    dedupe: DedupeFn,
    watermarks: Watermarks,
) -> None:
    """Apply all new complete snapshots to an SCD Type 2 table, versioned by run number.

    A snapshot is valid for its scope from its own run until the scope's next complete snapshot.
    """
    runs = _RunChanges.compare(table, feed)
    if table.exists and runs.first_changed is None:
        return
    run_numbers = [run for run in runs.intact if run >= runs.first_changed]

    def get_runs_in_range(since: Column, until: Column) -> Column:
        def is_in_range(run: Column) -> Column:
            return ~(run < since).eqNullSafe(True) & ~(run >= until).eqNullSafe(True)

        return F.filter(lit(run_numbers).cast("array<int>"), is_in_range)

    scope_window = Window.partitionBy("scope_key").orderBy("sync_no")
    active_snapshots = (
        feed.complete.withColumn("until", lead("sync_no").over(scope_window))
        .select(
            *LISTING_KEYS,
            get_runs_in_range(col("sync_no"), col("until")).alias(SNAPSHOT)
        )
        .filter(size(SNAPSHOT) > 0)
    )
    df = feed.rows_of(active_snapshots).join(active_snapshots, LISTING_KEYS)
    if table.exists:
        first_runs = feed.complete.groupBy("scope_key").agg(
            F.min("sync_no").alias("__first")
        )
        open_df = read_versions_open_before(table, run_numbers[0]).join(
            first_runs, "scope_key", "left"
        )
        open_df = open_df.withColumn(
            SNAPSHOT, get_runs_in_range(col("valid_from"), col("__first"))
        )
        df = union_all([df, open_df.drop("valid_from", "valid_to", "__first")])
    snapshots_df = dedupe(df.withColumn(SNAPSHOT, explode(SNAPSHOT)), [*keys, SNAPSHOT])
    restate_history(
        table, snapshots_df, keys, SNAPSHOT, run_numbers, {**watermarks, **runs.marks}
    )
