"""Ingest multiple tables from a declarative spec.

A spec is plain data, typically loaded from JSON or YAML::

    {
        "connection_name": "helpdesk",
        "objects": [
            {"table": {"source_table": "tickets"}},
            {"table": {
                "source_table": "tickets",
                "destination_catalog": "spark_catalog",
                "destination_schema": "support",
                "destination_table": "ticket_history",
                "table_configuration": {"scd_type": "SCD_TYPE_2"},
            }},
        ],
    }

The source provides the default keys, cursor and mode. In ``table_configuration``,
``primary_keys``, ``sequence_by`` and ``scd_type`` override them, and ``track_history_by`` lists the
columns whose changes create a new version. All other entries are passed to the source as options,
and any option that the source does not read is rejected.

A destination with both a catalog and a schema is also published under that name in Spark's catalog.
"""

import json
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from enum import StrEnum
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tributary.operators.relational import table_row_counts, union_all
from tributary.plans.profile import Mode, Profile, Source, land_all
from tributary.sinks.catalog import publish
from tributary.sinks.table import Warehouse

Options = Mapping[str, str]
ProfileLookup = Callable[[str, Options], Profile]


class SpecError(ValueError):
    """The spec is malformed or requests something that its source does not support."""


class ScdType(StrEnum):
    CURRENT = "SCD_TYPE_1"
    HISTORY = "SCD_TYPE_2"
    APPEND_ONLY = "APPEND_ONLY"


class _TrackedOptions(Mapping[str, str]):
    """An options mapping that tracks unread keys, to detect unsupported or misspelled options."""

    def __init__(self, options: Options) -> None:
        self._options, self.unread = options, set(options)

    def __getitem__(self, key: str) -> str:
        self.unread.discard(key)
        return self._options[key]

    def __iter__(self) -> Iterator[str]:
        return iter(self._options)

    def __len__(self) -> int:
        return len(self._options)


@dataclass(frozen=True)
class TableSpec:
    source_table: str
    name: str
    namespace: tuple[str, ...] = ()
    scd_type: ScdType = ScdType.CURRENT
    primary_keys: tuple[str, ...] = ()
    sequence_by: str | None = None
    tracked: tuple[str, ...] = ()
    options: Options = field(default_factory=dict)

    @property
    def destination(self) -> str:
        """The destination table name, qualified by catalog and schema if both were given."""
        return ".".join([*self.namespace, self.name])

    @classmethod
    def parse(cls, entry: Any) -> "TableSpec":
        dest_keys = ("destination_catalog", "destination_schema", "destination_table")
        table = _checked(entry, "an object", required=["table"])["table"]
        _checked(
            table,
            "a table",
            required=["source_table"],
            optional=[*dest_keys, "table_configuration"],
        )
        source_table = _name(table["source_table"], "source_table")
        catalog, schema, name = (
            table.get(key) and _name(table[key], key) for key in dest_keys
        )
        options = table.get("table_configuration") or {}
        if not isinstance(options, Mapping):
            raise SpecError("table_configuration must be a mapping")
        options = {key: value for key, value in options.items() if value is not None}
        scd_type = str(options.pop("scd_type", ScdType.CURRENT)).upper()
        if scd_type not in ScdType:
            raise SpecError(
                f"Unknown scd_type {scd_type!r}; use one of {', '.join(ScdType)}"
            )
        sequence_by = options.pop("sequence_by", None)
        return cls(
            source_table=source_table,
            name=name or source_table,
            namespace=(catalog, schema) if catalog and schema else (),
            scd_type=ScdType(scd_type),
            primary_keys=_names(options.pop("primary_keys", ()), "primary_keys"),
            sequence_by=sequence_by and _name(sequence_by, "sequence_by"),
            tracked=_names(options.pop("track_history_by", ()), "track_history_by"),
            options={
                key: value if isinstance(value, str) else json.dumps(value)
                for key, value in options.items()
            },
        )

    def resolve(self, get_profile: ProfileLookup, source: Source) -> Profile:
        """Apply this entry's overrides to the source's profile. Referenced columns must exist."""
        options = _TrackedOptions(self.options)
        profile = get_profile(self.source_table, options)
        if options.unread:
            unused_options = ", ".join(sorted(options.unread))
            raise SpecError(f"{self.source_table} takes no option {unused_options}")
        keys = tuple(map(profile.column_for, self.primary_keys))
        tracked = tuple(map(profile.column_for, self.tracked))
        cursor = self.sequence_by and profile.column_for(self.sequence_by)
        overrides = [*keys, *tracked, *filter(None, [cursor])]
        tracked = tracked or profile.tracked
        if overrides:
            columns = profile.feed(source).columns
            if unknown := [
                name for name in overrides if name.partition(".")[0] not in columns
            ]:
                raise SpecError(
                    f"{self.source_table} has no column {', '.join(unknown)}"
                )
        return replace(
            profile,
            name=self.destination,
            mode=Mode.APPEND if self.scd_type == ScdType.APPEND_ONLY else profile.mode,
            logs_listings=self.scd_type == ScdType.APPEND_ONLY
            and profile.mode == Mode.SNAPSHOT,
            keys=keys or profile.keys,
            cursor=cursor or profile.cursor,
            tracked=tracked and tuple(dict.fromkeys((*profile.keys, *tracked))),
            fold=None if overrides else profile.fold,
            history=self.scd_type == ScdType.HISTORY,
        )


@dataclass(frozen=True)
class Spec:
    connection_name: str
    tables: tuple[TableSpec, ...]

    @classmethod
    def parse(cls, spec: Any) -> "Spec":
        _checked(spec, "the spec", required=["connection_name", "objects"])
        if not isinstance(spec["objects"], list) or not spec["objects"]:
            raise SpecError("objects must be a list of at least one table")
        tables = tuple(map(TableSpec.parse, spec["objects"]))
        [(destination, count)] = Counter(
            table.destination for table in tables
        ).most_common(1)
        if count > 1:
            raise SpecError(f"Several tables have the destination {destination!r}")
        return cls(_name(spec["connection_name"], "connection_name"), tables)


def ingest_tables(
    spec: Spec,
    source: Source,
    get_profile: ProfileLookup,
    warehouse: Warehouse,
    until_run: int | None = None,
    publish_in: Sequence[str] = (),
) -> DataFrame:
    """Ingest every table in the spec and return each table's ingestion mode and row count.

    All entries are resolved before anything is written, so an invalid spec leaves no partial
    output. Tables are published only after all of them are ingested, so after a failed run the
    catalog still shows the last successful one. ``until_run`` ingests by run number instead of by
    file. ``publish_in`` is the default catalog and schema for unqualified destinations.
    """
    try:
        profiles = [table.resolve(get_profile, source) for table in spec.tables]
    except ValueError as error:
        raise SpecError(str(error)) from error
    ingested_tables = land_all(profiles, source, warehouse, until_run)
    for table in spec.tables:
        if namespace := table.namespace or publish_in:
            publish(warehouse[table.destination], *namespace, table.name)
    return union_all(
        table_row_counts({table.name: ingested_tables[profile.name]}).select(
            col("table_name").alias("destination"),
            lit(table.source_table).alias("source_table"),
            lit(str(profile.mode)).alias("ingestion_mode"),
            "row_count",
        )
        for table, profile in zip(spec.tables, profiles, strict=True)
    )


def _checked(
    value: Any, label: str, required: list[str], optional: list[str] | None = None
) -> Mapping:
    if not isinstance(value, Mapping):
        raise SpecError(f"Expected a mapping for {label}, not {value!r}")
    if missing := [key for key in required if key not in value]:
        raise SpecError(f"Missing in {label}: {', '.join(missing)}")
    if unknown := [
        str(key) for key in value if key not in (*required, *(optional or ()))
    ]:
        raise SpecError(f"Unknown in {label}: {', '.join(unknown)}")
    return value


def _name(value: Any, label: str) -> str:
    if not isinstance(value, str) or not value.strip():
        raise SpecError(f"{label} must be a name, not {value!r}")
    return value


def _names(value: Any, label: str) -> tuple[str, ...]:
    """Parse names from a list, a JSON-encoded list or a single name."""
    if isinstance(value, str) and value.lstrip().startswith("["):
        try:
            value = json.loads(value)
        except json.JSONDecodeError as error:
            raise SpecError(f"{label} is not a valid list: {error}") from error
    return tuple(
        _name(x, label) for x in (value if isinstance(value, list | tuple) else [value])
    )
