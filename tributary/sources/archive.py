"""A connector that replays archived responses by table and offset, like the original service."""

import json
import math
import re
from bisect import bisect_right
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Any, ClassVar, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.dataset as ds

from tributary.sources.connector import Connector, Scan, TableInfo
from tributary.storage import open_file_system


class DeleteMarker(NamedTuple):
    """A top-level field that flags a tombstone when it equals ``text`` (by default, any non-null value)."""

    field: str
    text: str | None = None

    def marks(self, payloads: pa.ChunkedArray) -> np.ndarray:
        """Return a boolean mask of the payloads that have this marker.

        Only payloads that contain the marker literally or have an escaped ASCII character are parsed.
        """
        pattern = rf'"{re.escape(self.field)}"\s*:\s*"?{re.escape(self.text or "")}|\\u00[2-7]'
        mask = (
            pc.match_substring_regex(payloads, pattern)
            .fill_null(False)
            .to_numpy()
            .copy()
        )
        values = [
            _get_json_field(payload, self.field)
            for payload in payloads.filter(mask).to_pylist()
        ]
        texts = [
            value if value is None or isinstance(value, str) else json.dumps(value)
            for value in values
        ]
        mask[mask.copy()] = [
            text is not None and self.text in (None, text) for text in texts
        ]
        return mask


@dataclass(frozen=True, kw_only=True)
class ArchivedTable(TableInfo):
    """A table backed by a Parquet dataset, ordered by the integer offset column ``position``.

    If ``feed`` is set, only that feed's rows are included. The ``filterable`` columns are top-level
    string fields of the JSON ``payload`` column. Records matching ``marker`` are served as deletes,
    and all others as upserts.
    """

    dataset: str
    position: str
    feed: str | None = None
    marker: DeleteMarker | None = None
    mode: str = "append"


class _InputSplit(NamedTuple):
    row_group: ds.ParquetFileFragment
    schema: pa.Schema
    share: int
    shares: int


class _RowGroup(NamedTuple):
    """A row group and its offset range, taken from the file footer or partition folder."""

    fragment: ds.ParquetFileFragment
    rows: int
    first: int
    last: int


class ArchiveConnector(Connector):
    """Reads ``TABLES`` from the URI in the ``folder`` option, in about ``pieces`` splits or more.

    Planning reads the Parquet footers once and no row data. A bounded batch ends at the next offset
    in the ``batchEnds`` option (a JSON list), or otherwise at a row group boundary.
    """

    TABLES: ClassVar[Mapping[str, ArchivedTable]]

    def __init__(self, options: Mapping[str, str]) -> None:
        super().__init__(options)
        self._indexes: dict[str, tuple[pa.Schema, list[_RowGroup]]] = {}

    @classmethod
    def takes(cls, option: str) -> bool:
        return option.lower() in ("filters", "pieces", "batchends", "maxrowsperbatch")

    def tables(self) -> Mapping[str, TableInfo]:
        return self.TABLES

    def split(self, scan: Scan) -> Sequence[_InputSplit]:
        schema, groups = self._row_groups(scan)
        num_slices = math.ceil(int(self.options.get("pieces", 1)) / max(len(groups), 1))
        return [
            _InputSplit(group.fragment, schema, i, num_slices)
            for group in groups
            for i in range(num_slices)
        ]

    def read(self, scan: Scan, input_split: _InputSplit) -> Iterator[pa.RecordBatch]:
        table = self.TABLES[scan.table]
        stored_columns = [
            name for name in table.columns if name not in table.filterable
        ]
        predicate = self._condition(scan)
        rows = input_split.row_group.to_table(
            input_split.schema, stored_columns, predicate, use_threads=False
        )
        slice_size = math.ceil(len(rows) / input_split.shares)
        rows = rows.slice(input_split.share * slice_size, slice_size)
        if table.marker and len(rows):
            rows = rows.filter(table.marker.marks(rows["payload"]) == scan.deletes)
        for value in scan.filters.values():
            # Prefilter before parsing: a matching payload contains the value verbatim or has escapes.
            contains_value = pc.match_substring(pc.field("payload"), f'"{value}"')
            rows = rows.filter(
                contains_value | pc.match_substring(pc.field("payload"), "\\")
            )
        for name in table.filterable:
            values = [
                _get_json_text_field(payload, name)
                for payload in rows["payload"].to_pylist()
            ]
            rows = rows.append_column(name, pa.array(values, pa.string()))
            if name in scan.filters:
                rows = rows.filter(pc.field(name) == scan.filters[name])
        yield from rows.select(list(table.columns)).to_batches()

    def next_position(self, scan: Scan, max_rows: int | None) -> Any:
        batch_index = (
            0 if scan.after is None else bisect_right(self._batch_ends, scan.after)
        )
        if batch_index < len(self._batch_ends):
            return self._batch_ends[batch_index]
        end_offset, row_count = scan.after, 0
        for group in self._row_groups(scan)[1]:
            end_offset = group.last
            row_count = row_count + group.rows
            if max_rows and row_count >= max_rows:
                break
        return end_offset

    @cached_property
    def _batch_ends(self) -> list[int]:
        return sorted(json.loads(self.options.get("batchEnds", "[]")))

    def _condition(self, scan: Scan) -> pc.Expression:
        table = self.TABLES[scan.table]
        condition = pc.field(table.position).is_valid()
        if table.feed is not None:
            condition &= pc.field("feed") == table.feed
        if scan.after is not None:
            condition &= pc.field(table.position) > scan.after
        if scan.until is not None:
            condition &= pc.field(table.position) <= scan.until
        return condition

    def _row_groups(self, scan: Scan) -> tuple[pa.Schema, list[_RowGroup]]:
        """Return the dataset schema and the row groups overlapping the scan, sorted by last offset.

        The file listing is cached and only refreshed once all known row groups have been consumed.
        """
        start_offset = -math.inf if scan.after is None else scan.after
        end_offset = math.inf if scan.until is None else scan.until
        schema, groups = self._indexes.get(scan.table, (None, []))
        if not groups or groups[-1].last <= start_offset:
            schema, groups = self._indexes[scan.table] = self._index(scan.table)
        if scan.deletes and not self.TABLES[scan.table].marker:
            return schema, []
        return schema, [
            group
            for group in groups
            if group.last > start_offset and group.first <= end_offset
        ]

    def _index(self, table_name: str) -> tuple[pa.Schema, list[_RowGroup]]:
        table = self.TABLES[table_name]
        predicate = self._condition(Scan(table_name))
        filesystem, folder = open_file_system(self.options["folder"])
        location = f"{folder}/{table.dataset}.parquet"
        dataset = ds.dataset(location, filesystem=filesystem, partitioning="hive")
        groups = [
            _RowGroup(
                group,
                group.row_groups[0].num_rows,
                *_get_column_bounds(group, table.position),
            )
            for file in dataset.get_fragments(predicate)
            for group in file.split_by_row_group(predicate, dataset.schema)
            if group.row_groups[0].num_rows
        ]
        return dataset.schema, sorted(groups, key=lambda group: group.last)


def _get_column_bounds(group: ds.ParquetFileFragment, column: str) -> tuple[int, int]:
    """Return a column's min and max values, scanning the data only if statistics are missing."""
    if (
        partition_value := ds.get_partition_keys(group.partition_expression).get(column)
    ) is not None:
        return partition_value, partition_value
    # Decode only this column's statistics: Arrow fails on those of Spark's legacy timestamps.
    metadata = group.row_groups[0].metadata
    chunks = map(metadata.column, range(metadata.num_columns))
    stats = next(
        (chunk.statistics for chunk in chunks if chunk.path_in_schema == column), None
    )
    if stats is not None and stats.has_min_max:
        return stats.min, stats.max
    bounds = pc.min_max(group.to_table(columns=[column])[column]).as_py()
    return bounds["min"], bounds["max"]


def _get_json_field(payload: str | None, name: str) -> Any:
    try:
        return json.loads(payload)[name]
    except (TypeError, ValueError, KeyError, RecursionError):
        return None


def _get_json_text_field(payload: str | None, name: str) -> bytes | None:
    value = _get_json_field(payload, name)
    return value.encode(errors="replace") if isinstance(value, str) else None
