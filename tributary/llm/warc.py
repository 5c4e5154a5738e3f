"""Read and write web pages as sharded WARC archives that are byte-for-byte reproducible."""

import gzip
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import count, groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, first, isnull, length, lit, sha2, unhex
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tributary.llm.batches import rebatch_by_bytes
from tributary.llm.shards import (
    group_batches_by_shard,
    partition_by_shard,
    compute_shard_boundaries,
)
from tributary.llm.warc_records import (
    RECORD_SCHEMA,
    Capture,
    compress_record,
    parse_records,
)
from tributary.session import materialize
from tributary.storage import SparkFolder, drafted, open_file_system

MANIFEST_DIR = "manifest"
COMMIT_MARKER = "_COMMITTED"
MANIFEST_SCHEMA = (
    "file string, records long, bytes long, first_page_id long, last_page_id long"
)
BATCH_BYTES = 4 << 20
RECORD_BYTES = 1024


def write_warc(
    pages: DataFrame,
    root: str,
    captured_at: datetime = datetime(1970, 1, 1, tzinfo=UTC),
    min_revisit_bytes: int = 0,
    max_file_bytes: int = 16 << 20,
    shard_bytes: int = 48 << 20,
    level: int = 6,
) -> DataFrame:
    """Archive each ``page_id``, ``url`` and ``html`` under ``root``, and return the manifest.

    Pages are range-partitioned and sorted by id into shards of about ``shard_bytes``, one per task.
    A shard rolls over to a new ``.warc.gz`` file before the compressed size would exceed
    ``max_file_bytes``; an oversized record gets its own file. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the smallest id is written as a response
    record and the others as revisit records that refer to it.

    Each file gets its final name only once fully written. The manifest lists the files from
    successful tasks, and a commit marker is published after it. Readers only see committed files,
    and a committed archive is never overwritten.

    Null html becomes an empty payload, and a null or empty url becomes ``urn:page:<id>``. Rows with
    the same id and payload are merged into one record with the smallest url. Rows with a null id
    are dropped, other columns are ignored, and empty input produces an empty manifest.
    """
    spark = pages.sparkSession
    folder = SparkFolder(spark, root)
    if folder.is_file(COMMIT_MARKER):
        raise FileExistsError(f"{root} already holds an archive")
    uri = folder.uri
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, shard_batches in group_batches_by_shard(batches):
            records = (
                (page.id, compress_record(page, date, level))
                for page in _iter_distinct_captures(shard_batches)
            )
            yield pa.RecordBatch.from_pylist(
                list(_write_rolling_files(records, uri, shard, max_file_bytes))
            )

    captures = _sorted_captures(pages, min_revisit_bytes, shard_bytes)
    attempt_dir = f"{MANIFEST_DIR}/attempt-{len(folder.names(MANIFEST_DIR))}"
    captures.mapInArrow(write_partition, MANIFEST_SCHEMA).write.json(
        f"{uri}/{attempt_dir}"
    )
    folder.publish(COMMIT_MARKER, attempt_dir)
    return read_manifest(spark, root)


def read_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Return one row per file in a committed archive, with its size and page id range."""
    folder = SparkFolder(spark, root)
    if not folder.is_file(COMMIT_MARKER):
        raise FileNotFoundError(f"{root} holds no committed archive")
    return spark.read.schema(MANIFEST_SCHEMA).json(
        f"{folder.uri}/{folder.read(COMMIT_MARKER)}"
    )


def read_warc(spark: SparkSession, root: str, with_payload: bool = True) -> DataFrame:
    """Read all records in an archive, validating digests and checking sizes against the manifest.

    Revisit records have a null ``payload`` but carry the original payload's length and digest.
    """
    manifest = read_manifest(spark, root)
    uri = SparkFolder(spark, root).uri
    full_schema = StructType.fromDDL(RECORD_SCHEMA)
    schema = StructType(
        [field for field in full_schema if with_payload or field.name != "payload"]
    )
    arrow_schema = to_arrow_schema(schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            for row in _read_file(uri, entry):
                rows.append(row)
                buffered_bytes += RECORD_BYTES + len(row["payload"] or b"")
                if buffered_bytes >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return manifest.repartitionByRange(max(1, manifest.count()), "file").mapInArrow(
        read_partition, schema
    )


def _sorted_captures(
    pages: DataFrame, min_revisit_bytes: int, shard_bytes: int
) -> DataFrame:
    """Return pages sorted by shard and id, with ``refers_to`` set for revisits.

    Revisits are detected from digests alone, so payloads are shuffled only once. Each revisit is
    added to that shuffle as a small marker row that sorts immediately before its page.
    """
    captures = pages.select(
        col("page_id").cast("long").alias("id"),
        col("url").cast("binary").alias("url"),
        coalesce(col("html").cast("binary"), lit(b"")).alias("payload"),
    ).dropna(subset="id")
    captures = captures.withColumn("content", unhex(sha2("payload", 256)))
    sizes = materialize(
        captures.select("id", "content", length("payload").alias("bytes"))
    )
    originals = materialize(
        sizes.where(col("bytes") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.min("id").alias("refers_to"), F.max("id").alias("last"))
        .where("refers_to < last")
    )
    # Both sides are materialized, so AQE can split partitions skewed by a very common payload.
    revisits = sizes.join(originals, "content").where("id > refers_to")
    with_markers = captures.unionByName(
        revisits.select("id", "content", "refers_to"), True
    )
    page_window = Window.partitionBy("id", "shard", "content").orderBy(
        isnull("refers_to"), "url"
    )
    running_window = page_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        partition_by_shard(with_markers, compute_shard_boundaries(sizes, shard_bytes))
        .withColumn("refers_to", first("refers_to").over(running_window))
        .dropna(subset="payload")
        .sortWithinPartitions("id", "shard", "content")
    )


def _iter_distinct_captures(batches: Iterator[pa.RecordBatch]) -> Iterator[Capture]:
    """Deduplicate a sorted shard by id and payload, keeping the first row of each group."""
    rows = (
        Capture(*row)
        for batch in rebatch_by_bytes(batches, "payload", BATCH_BYTES)
        for row in zip(*(batch[name].to_pylist() for name in Capture._fields))
    )
    return (
        next(group) for _, group in groupby(rows, key=lambda row: (row.id, row.payload))
    )


def _write_rolling_files(
    records: Iterator[tuple[int, bytes]], uri: str, shard: int, max_bytes: int
) -> Iterator[dict]:
    """Write a shard's records, rolling over at ``max_bytes``, and yield a manifest row per file."""
    fs, folder = open_file_system(uri)
    part_numbers = count()
    page_id, record = next(records, (None, b""))
    while record:
        name = f"pages-{shard:06d}-{next(part_numbers):05d}.warc.gz"
        entry = {"file": name, "records": 0, "bytes": 0, "first_page_id": page_id}
        with drafted(fs, f"{folder}/{name}") as stream:
            while record and (
                not entry["records"] or entry["bytes"] + len(record) <= max_bytes
            ):
                entry["bytes"] += stream.write(record)
                entry["records"] += 1
                entry["last_page_id"] = page_id
                page_id, record = next(records, (None, b""))
        yield entry


def _read_file(uri: str, entry: dict) -> Iterator[dict]:
    fs, path = open_file_system(f"{uri}/{entry['file']}")
    with fs.open_input_file(path) as file, gzip.GzipFile(
        fileobj=file, mode="rb"
    ) as stream:
        if file.size() != entry["bytes"]:
            raise ValueError(f"{path} does not have the size that the manifest gives")
        yield from parse_records(stream)
