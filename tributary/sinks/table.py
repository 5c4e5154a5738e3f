"""Parquet tables that can be updated safely without a transactional table format.

Every write goes to a new folder and is committed by publishing a small version file that lists the
table's folders. A job that fails before the commit leaves the table unchanged, and DataFrames read
earlier stay valid. Files are never overwritten or deleted. A table supports one writer at a time.

Updates are merge-on-read. Each is written as a *patch* containing only the new rows for the
affected keys. Readers take each key's rows from the latest patch that contains it, until
compaction merges the patches into the base data. Keyed tables and their patches are clustered by
key, so a merge can skip most of the data.
"""

import json
import re
import uuid
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, substring_index
from pyspark.sql.types import StructType

from tributary.functions.columns import named
from tributary.functions.text import non_empty
from tributary.operators.changes import select_visible
from tributary.operators.partitioning import partitions_for
from tributary.operators.pruning import (
    KeySet,
    HistoryTails,
    exclude_keys,
    write_clustered,
)
from tributary.operators.relational import (
    sort_based_distinct,
    null_safe_join,
    union_all,
)
from tributary.session import run_concurrently, new_shared_path
from tributary.sinks.catalog import live_rows_sql
from tributary.storage import SparkFolder

Watermarks = Mapping[str, Any]

_PARTITION_COLUMN = "__part"
_PATCH_COLUMN = "__patch"
_UNPARTITIONED = ""

MAX_PATCHES = 16
MAX_BROADCAST_PATCH_BYTES = 8 << 20


@dataclass(frozen=True)
class _TableVersion:
    number: int = 0
    schema: dict | None = None
    parts: dict[str, list[str]] = field(default_factory=dict)
    marks: dict[str, Any] = field(default_factory=dict)
    patches: list[str] = field(default_factory=list)
    patch_keys: list[str] = field(default_factory=list)
    views: dict[str, list[str]] = field(default_factory=dict)


class Table:
    """A stored table with optional named partitions (``parts``) that can be overwritten independently.

    Watermarks (``marks``) are small values such as a cursor or the last applied batch. They are
    committed atomically with the data of the same write, so the two are always consistent.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._files = SparkFolder(spark, self.path)
        version_files = [
            name for name in self._files.names("_versions") if name.endswith(".json")
        ]
        self._version = _TableVersion()
        if version_files:
            self._version = _TableVersion(
                **json.loads(self._files.read(f"_versions/{max(version_files)}"))
            )

    @property
    def exists(self) -> bool:
        return self._version.number > 0

    @property
    def marks(self) -> Watermarks:
        return self._version.marks

    @property
    def parts(self) -> list[str]:
        return sorted(self._version.parts)

    @property
    def checkpoint(self) -> str:
        """The checkpoint location for a stream that writes to this table."""
        return f"{self.path}/_checkpoint"

    def read(self, parts: Collection[str] | None = None) -> DataFrame:
        """Return the table's rows, optionally limited to the given partitions."""
        return select_visible(self.state(parts))

    def state(self, parts: Collection[str] | None = None) -> DataFrame:
        """Like :meth:`read`, but include tombstones and other internal metadata."""
        if not self.exists:
            raise FileNotFoundError(f"No table has been written to {self.path}")
        base_df = self._scan(self._folders(parts))
        if not self._version.patches:
            return base_df
        patched_keys = self._scan(self._version.patches).select(
            *map(named, self.patch_keys)
        )
        unpatched_df = exclude_keys(base_df, patched_keys, self.has_small_patches)
        return union_all([self._patched_rows(), unpatched_df])

    def state_of(self, key_filter: KeySet | HistoryTails) -> DataFrame:
        """Return the :meth:`state` of the given keys or history tails, pruning most other rows."""
        base_df = self._scan(self._folders())
        if not self._version.patches:
            return key_filter.select_from(base_df)
        if isinstance(key_filter, KeySet):
            return self._newest(
                key_filter.select_from(union_all([base_df, self._patch_layers()]))
            )
        # Filter patches by key only: a patch row before the tail may have closed an older row.
        layers = [
            key_filter.select_from(base_df),
            key_filter.keys.select_from(self._patch_layers()),
        ]
        return key_filter.select_from(self._newest(union_all(layers)))

    @property
    def has_small_patches(self) -> bool:
        return (
            sum(map(self._files.size, self._version.patches))
            <= MAX_BROADCAST_PATCH_BYTES
        )

    @property
    def patch_keys(self) -> list[str]:
        return self._version.patch_keys

    def locations(self) -> tuple[list[str], list[str]]:
        """Return the base data folders and the patch folders, with the oldest patch first."""
        folders = [f"{self.path}/{folder}" for folder in self._folders()]
        return folders, [f"{self.path}/{patch}" for patch in self._version.patches]

    def obsolete_folders(self) -> list[str]:
        """Return folders not referenced by the table or its views, for a retention job to expire."""
        live_folders = set(self._live_folders()).union(*self._version.views.values())
        obsolete = []
        for write_dir in (f"data/{name}" for name in self._files.names("data")):
            parts = [
                f"{write_dir}/{name}"
                for name in self._files.names(write_dir)
                if _PARTITION_COLUMN in name
            ]
            obsolete += [
                folder for folder in parts or [write_dir] if folder not in live_folders
            ]
        return sorted(f"{self.path}/{folder}" for folder in obsolete)

    def append(
        self,
        rows: DataFrame,
        marks: Watermarks | None = None,
        split_by: Column | None = None,
        cluster_by: Sequence[str] = (),
    ) -> None:
        """Append rows. Each partition of a large batch is written in small ``cluster_by`` ranges."""
        self._write(rows, split_by, self._version.parts, marks, cluster_by)

    def append_distinct(
        self,
        rows: DataFrame,
        marks: Watermarks | None,
        split_by: Column,
        cluster_by: Sequence[str],
    ) -> None:
        """Like :meth:`append`, but deduplicate ``rows`` in the same shuffle that partitions them."""
        self._write(
            rows, split_by, self._version.parts, marks, cluster_by, distinct=True
        )

    def replace(
        self,
        rows: DataFrame,
        marks: Watermarks | None = None,
        split_by: Column | None = None,
        parts: Collection[str] | None = None,
    ) -> None:
        """Overwrite the whole table, or only the partitions in ``parts``, with ``rows``."""
        replaced_parts = set(self.parts if parts is None else parts)
        retained_parts = {
            part: dirs
            for part, dirs in self._version.parts.items()
            if part not in replaced_parts
        }
        self._write(rows, split_by, retained_parts, marks)

    def patch(
        self, rows: DataFrame, keys: Sequence[str], marks: Watermarks | None = None
    ) -> None:
        """Upsert ``rows`` by ``keys``, writing only those rows as a new patch.

        Once there are ``MAX_PATCHES`` patches they are merged into one to limit read amplification.
        The table is rewritten instead if it is partitioned, was patched on different keys, or a
        column type changes.
        """
        if not self.exists:
            self._rewrite(rows, keys, marks)
            return
        patches = self._version.patches
        schema_df = self._scan([])
        rows = union_all([rows, schema_df.limit(0)])
        has_type_change = not set(schema_df.dtypes) <= set(rows.dtypes)
        if (
            self.parts != [_UNPARTITIONED]
            or has_type_change
            or patches
            and list(keys) != self.patch_keys
        ):
            self._rewrite(_upsert_rows(self.state(), rows, keys), keys, marks)
            return
        if len(patches) >= MAX_PATCHES:
            rows = _upsert_rows(self._patched_rows(), rows, keys)
            patches = []
        folder = self._new_folder()
        write_clustered(rows, keys, f"{self.path}/{folder}")
        schema = rows.schema.jsonValue()
        self._publish(
            marks, schema=schema, patches=[*patches, folder], patch_keys=list(keys)
        )

    def note(self, marks: Watermarks) -> None:
        """Commit watermarks for a batch that changed no rows."""
        self._publish(marks)

    def show_as(self, view: str) -> None:
        """Create or replace a catalog view over the current table version.

        Both the old and new folders are protected from expiry during the switch, so it is safe to
        interrupt.
        """
        views = self._version.views
        live_folders = self._live_folders()
        if views.get(view) != live_folders:
            self._publish(
                None, views=views | {view: [*views.get(view, ()), *live_folders]}
            )
        self.spark.sql(f"CREATE OR REPLACE VIEW {view} AS {live_rows_sql(self)}")
        if self._version.views[view] != live_folders:
            self._publish(None, views=views | {view: live_folders})

    def withdraw(self, view: str) -> None:
        """Drop a view, making the folders that only it referenced obsolete."""
        self.spark.sql(f"DROP VIEW IF EXISTS {view}")
        remaining_views = {
            name: folders
            for name, folders in self._version.views.items()
            if name != view
        }
        self._publish(None, views=remaining_views)

    def refer_to(
        self, source: "Table", parts: Collection[str], columns: Sequence[str]
    ) -> None:
        """Make this table a shallow clone of the given partitions and columns of a sibling table."""
        relative_path = f"../{source.path.rpartition('/')[2]}"
        schema = source.state(()).select(*map(named, columns)).schema.jsonValue()
        shared_parts = {
            part: [f"{relative_path}/{folder}" for folder in source._folders([part])]
            for part in parts
        }
        self._publish(None, schema=schema, parts=shared_parts, patches=[])

    def compact(self) -> None:
        """Rewrite an unpartitioned table into one folder if it has patches or multiple appends.

        Views of the current version are updated too. A view that is stale after a failed run, or
        missing from this session's catalog, keeps its folders.
        """
        live_folders = self._live_folders()
        if self.parts == [_UNPARTITIONED] and len(live_folders) > 1:
            self._rewrite(self.state(), self.patch_keys)
            for view, view_folders in self._version.views.items():
                if view_folders == live_folders and self.spark.catalog.tableExists(
                    view
                ):
                    self.show_as(view)

    def _rewrite(
        self, rows: DataFrame, keys: Sequence[str], marks: Watermarks | None = None
    ) -> None:
        if not keys or not set(keys) <= set(rows.columns):
            self.replace(rows, marks)
            return
        folder = self._new_folder()
        schema = rows.schema.jsonValue()
        write_clustered(rows, keys, f"{self.path}/{folder}")
        parts = {_UNPARTITIONED: [folder]}
        self._publish(
            marks, schema=schema, parts=parts, patches=[], patch_keys=list(keys)
        )

    def _live_folders(self) -> list[str]:
        return [*self._folders(), *self._version.patches]

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(StructType.fromJson(self._version.schema))
        return reader.parquet(*(f"{self.path}/{folder}" for folder in folders))

    def _patched_rows(self) -> DataFrame:
        """Return each patched key's rows from the latest patch that contains it."""
        patches = self._version.patches
        return (
            self._scan(patches)
            if len(patches) == 1
            else self._newest(self._patch_layers())
        )

    def _patch_layers(self) -> DataFrame:
        """Return all patch rows tagged with their folder name, which sorts in commit order."""
        rows = self._scan(self._version.patches)
        path = rows.metadataColumn("_metadata")["file_path"]
        return rows.withColumn(
            _PATCH_COLUMN, substring_index(substring_index(path, "/", -2), "/", 1)
        )

    def _newest(self, layers_df: DataFrame) -> DataFrame:
        latest_patch = F.max(_PATCH_COLUMN).over(
            Window.partitionBy(*map(named, self.patch_keys))
        )
        flagged_df = layers_df.withColumn(
            "__is_newest", latest_patch.eqNullSafe(col(_PATCH_COLUMN))
        )
        return flagged_df.filter("__is_newest").drop(_PATCH_COLUMN, "__is_newest")

    def _new_folder(self) -> str:
        return f"data/{self._version.number + 1:08d}-{uuid.uuid4().hex[:8]}"

    def _publish(self, marks: Watermarks | None, **changes: Any) -> None:
        number = self._version.number + 1
        marks = {**self.marks, **(marks or {})}
        version = replace(self._version, number=number, marks=marks, **changes)
        self._files.publish(f"_versions/{number:08d}.json", json.dumps(asdict(version)))
        self._version = version

    def _folders(self, parts: Collection[str] | None = None) -> list[str]:
        selected_parts = self.parts if parts is None else parts
        return [
            folder
            for part in selected_parts
            for folder in self._version.parts.get(part, ())
        ]

    def _write(
        self,
        rows: DataFrame,
        split_by: Column | None,
        retained_parts: dict[str, list[str]],
        marks: Watermarks | None,
        cluster_by: Sequence[str] = (),
        distinct: bool = False,
    ) -> None:
        if retained_parts and self._version.patches:
            raise ValueError(
                f"{self.path} has patches; compact it before adding rows without keys"
            )
        folder = self._new_folder()
        if split_by is None:
            rows.write.parquet(f"{self.path}/{folder}")
            new_folders = {_UNPARTITIONED: folder}
        else:
            output_df = rows.withColumn(_PARTITION_COLUMN, partition_name(split_by))
            if cluster_by and (num_partitions := partitions_for(rows)):
                output_df = output_df.repartitionByRange(
                    num_partitions, _PARTITION_COLUMN, *map(named, cluster_by)
                )
            elif distinct:
                output_df = output_df.repartitionByRange(
                    _PARTITION_COLUMN, *map(named, cluster_by)
                )
            else:
                # Rebalancing writes few files per partition while still splitting skewed partitions.
                output_df = output_df.hint("rebalance", _PARTITION_COLUMN)
            if distinct:
                output_df = sort_based_distinct(
                    output_df, [_PARTITION_COLUMN, *cluster_by]
                )
            output_df.write.partitionBy(_PARTITION_COLUMN).parquet(
                f"{self.path}/{folder}"
            )
            new_folders = {
                unquote(name.partition("=")[2]): f"{folder}/{name}"
                for name in self._files.names(folder)
                if name.startswith(_PARTITION_COLUMN)
            }
        parts = retained_parts | {
            part: [*retained_parts.get(part, ()), path]
            for part, path in new_folders.items()
        }
        schema = rows.schema.jsonValue()
        if retained_parts:
            existing_fields = self._version.schema["fields"]
            schema["fields"] += [
                column
                for column in existing_fields
                if column["name"] not in rows.columns
            ]
        self._publish(marks, schema=schema, parts=parts, patches=[])


def _upsert_rows(
    target_df: DataFrame, updates_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    return union_all(
        [
            updates_df,
            null_safe_join(
                target_df, updates_df.select(*map(named, keys)), keys, "left_anti"
            ),
        ]
    )


def partition_name(split_by: Column) -> Column:
    """Return an expression for the name of each row's partition."""
    return coalesce(non_empty(split_by.cast("string")), lit("null"))


def collect_partition_names(rows: DataFrame, split_by: Column) -> list[str]:
    """Collect the distinct partition names in ``rows``. The driver gets one per folder, not per row."""
    return [
        name for (name,) in rows.select(partition_name(split_by)).distinct().collect()
    ]


class Warehouse:
    """A folder of tables. ``root`` defaults to a new folder under the cluster's shared folder."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/") if root else new_shared_path(spark)

    def __getitem__(self, name: str) -> Table:
        if not re.fullmatch(r"[^\W_][\w.-]*", name):
            raise ValueError(f"{name!r} cannot be a table name")
        return Table(self.spark, f"{self.root}/{name}")

    def tables(self) -> dict[str, Table]:
        """Return the existing tables, keyed by name."""
        names = sorted(SparkFolder(self.spark, self.root).names("."))
        candidates = {name: Table(self.spark, f"{self.root}/{name}") for name in names}
        return {name: table for name, table in candidates.items() if table.exists}

    def create_views(self) -> list[str]:
        """Register each table as a temp view, replacing dots with underscores, and return the names."""
        views = {name.replace(".", "_"): table for name, table in self.tables().items()}
        for name, table in views.items():
            table.read().createOrReplaceTempView(f"`{name}`")
        return list(views)

    def compact(self) -> None:
        """Compact all tables. Run between ingestion runs, as often as read performance requires."""
        run_concurrently(
            self.spark, [table.compact for table in self.tables().values()]
        )

    def save(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite a table and return a DataFrame that reads it back."""
        table = self[name]
        table.replace(rows)
        return table.read()

    def save_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Overwrite several tables concurrently."""
        save_tasks = [partial(self.save, name, rows) for name, rows in tables.items()]
        return dict(zip(tables, run_concurrently(self.spark, save_tasks), strict=True))
