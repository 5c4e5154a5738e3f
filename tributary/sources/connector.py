"""Write a connector once and read it through Spark's Data Source API, as a batch or a stream.

A connector only plans input splits and fetches raw records. Executors read the splits, and Spark
parses the records into typed columns afterwards::

    source = connect(spark, MyConnector, region="eu")
    source.table("orders", filters={"status": "open"})
    source.as_stream().table("orders")
"""

import json
from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from itertools import batched
from typing import Any, ClassVar, Self

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import (
    CaseInsensitiveDict,
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    InputPartition,
)

from tributary.storage import (
    SparkFolder,
    open_file_system,
    read_file_if_exists,
    write_file_atomically,
)

RECORDS_PER_ARROW_BATCH = 2048


@dataclass(frozen=True, kw_only=True)
class TableInfo:
    """Table metadata that a connector declares before any data is read.

    ``columns`` maps output column names to types and defaults to one JSON ``payload`` per record.
    ``payload_schema`` is the DDL of the fields inside that payload. Equality filters on the
    ``filterable`` columns are pushed down to the connector. ``ties`` are the tiebreaker columns for
    changes with the same cursor value. A tombstone is sequenced by the first ``deleted_at`` field
    it contains instead of by the cursor.
    """

    columns: Mapping[str, str] = field(default_factory=lambda: {"payload": "string"})
    payload_schema: str | None = None
    filterable: tuple[str, ...] = ()
    mode: str = "cdc"
    keys: tuple[str, ...] = ()
    cursor: str | None = None
    ties: tuple[str, ...] = ()
    deleted_at: tuple[str, ...] = ()


@dataclass(frozen=True)
class Scan:
    """A request for a table's records or tombstones in the offset range ``(after, until]``.

    An offset is any JSON value that the connector understands; ``None`` means unbounded.
    """

    table: str
    deletes: bool = False
    after: Any = None
    until: Any = None
    filters: Mapping[str, Any] = field(default_factory=dict)


class Connector(ABC):
    """A source of named tables. ``options`` holds the read options, with case-insensitive keys."""

    name: ClassVar[str]

    def __init__(self, options: Mapping[str, str]) -> None:
        self.options = options

    @classmethod
    def takes(cls, option: str) -> bool:
        """Return whether a spec may set this option. Override to reject unknown ones and catch typos."""
        return True

    @abstractmethod
    def tables(self) -> Mapping[str, TableInfo]:
        """Return the available tables, keyed by name."""

    @abstractmethod
    def split(self, scan: Scan) -> Sequence[Any]:
        """Return lightweight input splits that together cover exactly the scan's records."""

    @abstractmethod
    def read(self, scan: Scan, input_split: Any) -> Iterator[pa.RecordBatch]:
        """Read the records of one split. Runs on an executor and is retried if the executor is lost."""

    def next_position(self, scan: Scan, max_rows: int | None) -> Any:
        """Return the end offset of the next batch of about ``max_rows``, or ``scan.after`` if caught up."""
        raise NotImplementedError(f"{self.name} cannot be read as a stream")


def to_payload_batches(records: Iterable[Mapping]) -> Iterator[pa.RecordBatch]:
    """Serialize records into Arrow batches of JSON payloads, for a table with the default ``columns``."""
    for chunk in batched(records, RECORDS_PER_ARROW_BATCH):
        yield pa.record_batch(
            {"payload": [json.dumps(record, default=str) for record in chunk]}
        )


class _PartitionReader:
    def __init__(self, connector: Connector, scan: Scan) -> None:
        self.connector = connector
        self.scan = scan

    def pieces(self, scan: Scan) -> list[InputPartition]:
        return [
            InputPartition((scan, input_split))
            for input_split in self.connector.split(scan)
        ]

    def read(self, partition: InputPartition | None) -> Iterator[pa.RecordBatch]:
        return self.connector.read(*partition.value) if partition else iter(())


class _BatchReader(_PartitionReader, DataSourceReader):
    def partitions(self) -> Sequence[InputPartition]:
        return self.pieces(self.scan)


class _StreamReader(_PartitionReader, DataSourceStreamReader):
    """A stream reader that tracks its own offset so that it can limit micro-batch size.

    Spark does not pass the previous end offset to ``latestOffset``, so the reader saves each
    batch's end offset to ``positionFile``. It does so when the batch is planned, by which time
    Spark has logged the offset and will replay the batch after a restart.
    """

    def __init__(self, connector: Connector, scan: Scan) -> None:
        super().__init__(connector, scan)
        self.position_file = connector.options.get("positionFile")
        self.max_rows = int(connector.options.get("maxRowsPerBatch", 0)) or None
        if self.max_rows and not self.position_file:
            raise ValueError("The option maxRowsPerBatch needs a positionFile")

    def initialOffset(self) -> dict:
        return {"position": None}

    def latestOffset(self) -> dict:
        if self.scan.after is None and self.position_file:
            saved_offset = read_file_if_exists(*open_file_system(self.position_file))
            self.scan = replace(
                self.scan, after=json.loads(saved_offset) if saved_offset else None
            )
        return {"position": self.connector.next_position(self.scan, self.max_rows)}

    def partitions(self, start: dict, end: dict) -> Sequence[InputPartition]:
        after, until = start["position"], end["position"]
        self.scan = replace(self.scan, after=until)
        if self.position_file:
            write_file_atomically(
                *open_file_system(self.position_file), json.dumps(until).encode()
            )
        return (
            []
            if after == until
            else self.pieces(replace(self.scan, after=after, until=until))
        )


def _build_scan(connector: Connector) -> Scan:
    options = connector.options
    tables = connector.tables()
    table = options.get("table")
    filters = json.loads(options.get("filters", "{}"))
    if table not in tables:
        raise ValueError(
            f"Unknown table {table!r}; {connector.name} has {', '.join(sorted(tables))}"
        )
    if unsupported_filters := filters.keys() - tables[table].filterable:
        raise ValueError(
            f"{table} cannot be filtered by {', '.join(sorted(unsupported_filters))}"
        )
    return Scan(table, options.get("deletes") == "true", filters=filters)


def register(spark: SparkSession, connector_type: type[Connector]) -> None:
    """Register a connector for ``spark.read.format(name).option("table", ...)`` and streaming reads.

    The option ``deletes=true`` selects a table's tombstones, and ``filters`` is a JSON object of
    column equality filters. Filters are passed as an option rather than pushed down from ``where``
    because Spark keeps the filters pushed to a Python source for all later uses of the same
    DataFrame, which would then silently lose rows.
    """

    class ConnectorDataSource(DataSource):
        def __init__(self, options: dict[str, str]) -> None:
            super().__init__(options)
            self.connector = connector_type(options)
            self.scan = _build_scan(self.connector)

        @classmethod
        def name(cls) -> str:
            return connector_type.name

        def schema(self) -> str:
            columns = self.connector.tables()[self.scan.table].columns
            return ", ".join(
                f"`{name}` {data_type}" for name, data_type in columns.items()
            )

        def reader(self, schema: Any) -> DataSourceReader:
            return _BatchReader(self.connector, self.scan)

        def streamReader(self, schema: Any) -> DataSourceStreamReader:
            return _StreamReader(self.connector, self.scan)

    spark.dataSource.register(ConnectorDataSource)


@dataclass(frozen=True)
class ConnectorSource:
    """A registered connector and its connection options."""

    spark: SparkSession
    connector_type: type[Connector]
    options: Mapping[str, Any]
    streaming: bool = False
    checkpoint: str | None = None

    must_poll: ClassVar[bool] = True

    def as_stream(self, checkpoint: str | None = None) -> Self:
        """Return a streaming copy of this source. Rate-limited streams save offsets in ``checkpoint``."""
        return replace(self, streaming=True, checkpoint=checkpoint)

    def connector(self, **options: Any) -> Connector:
        """Create a connector instance for inspecting its metadata."""
        merged_options = {**self.options, **options}
        return self.connector_type(
            CaseInsensitiveDict(
                {key: str(value) for key, value in merged_options.items()}
            )
        )

    def table(
        self,
        name: str,
        /,
        *,
        deletes: bool = False,
        filters: Mapping | str = "{}",
        **options: Any,
    ) -> DataFrame:
        """Read a table's raw records, pushing the equality ``filters`` down to the connector."""
        reader = self.spark.readStream if self.streaming else self.spark.read
        if self.checkpoint:
            feed = "deletes" if deletes else "records"
            checkpoint_uri = SparkFolder(self.spark, self.checkpoint).uri
            reader = reader.option(
                "positionFile", f"{checkpoint_uri}/position-{name}-{feed}"
            )
        reader = reader.format(self.connector_type.name).options(
            **{**self.options, **options}
        )
        filters_json = filters if isinstance(filters, str) else json.dumps(filters)
        return reader.load(table=name, deletes=deletes, filters=filters_json)


def connect(
    spark: SparkSession, connector_type: type[Connector], **options: Any
) -> ConnectorSource:
    """Register a connector and return a source configured with ``options``."""
    register(spark, connector_type)
    return ConnectorSource(spark, connector_type, options)
