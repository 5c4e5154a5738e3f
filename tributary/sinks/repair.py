"""Reconcile a keyless table against a full read of its source."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from tributary.functions.columns import named
from tributary.operators.audit import count_differences, find_missing_rows
from tributary.operators.pruning import KeySet
from tributary.operators.relational import null_safe_join
from tributary.session import scratch
from tributary.sinks.table import Table


def repair(
    table: Table, source_df: DataFrame, columns: Sequence[str], audit_table: Table
) -> DataFrame:
    """Append source rows missing from ``table``, compared on ``columns``, without modifying stored rows.

    ``audit_table`` is overwritten with the :func:`count_differences` from before the repair. These
    are returned with ``repaired_count``, the number of matching rows in the table afterwards. The
    append is atomic, so an interrupted or repeated repair never inserts a row twice.
    """
    stored_df = table.read() if table.exists else source_df.limit(0)
    audit_table.replace(count_differences(source_df, stored_df, columns))
    mismatched_keys = KeySet.of(audit_table.read().select(*map(named, columns)))
    with scratch():
        pruned_dfs = map(mismatched_keys.select_from, (source_df, stored_df))
        if (
            not table.exists
            or not audit_table.read().filter("reason != 'surplus'").isEmpty()
        ):
            table.append(find_missing_rows(*pruned_dfs, audit_table.read(), columns))
    grouped = mismatched_keys.select_from(table.read()).groupBy(*map(named, columns))
    return null_safe_join(
        audit_table.read(), grouped.agg(count("*").alias("repaired_count")), columns
    )
