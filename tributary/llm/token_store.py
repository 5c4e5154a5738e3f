"""Store a corpus as a flat array of token ids, with Elias-Fano encoded document offsets.

A store is a directory of shards, each covering a range of document ids:

- ``shard-N.ids`` holds the concatenated token ids as little-endian integers, 16-bit if the
  vocabulary fits and 32-bit otherwise. A trainer can memory-map it directly.
- ``shard-N.bounds`` holds each document's start offset, followed by the final end offset.
- ``shard-N.docs`` holds the document ids. Like the offsets, they are an :class:`EliasFano` sequence.
- ``manifest.json`` lists the shards with their global document and token offsets. It is written
  last as the commit marker: a store without it is treated as nonexistent.
"""

import json
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, octet_length, zeroifnull

from tributary.llm.batches import (
    to_binary_array,
    edges,
    rebatch_by_bytes,
    slice_by_size,
)
from tributary.llm.elias_fano import EliasFano
from tributary.llm.shards import (
    group_batches_by_shard,
    partition_by_shard,
    compute_shard_boundaries,
)
from tributary.llm.tokens import BATCH_BYTES, ID_TYPE, Encoder, share
from tributary.session import materialize
from tributary.storage import (
    SparkFolder,
    drafted,
    open_file_system,
    write_file_atomically,
)

MANIFEST_FILE = "manifest.json"
SHARD_SCHEMA = "name string, documents long, tokens long"
DOCUMENT_SCHEMA = "doc_id long, position long, start long, n_tokens long, ids binary"
DOCUMENTS_PER_SELECT = 4096
IDS_PER_BATCH = 1 << 20


def write_token_store(
    docs: DataFrame,
    root: str,
    encoder: Encoder,
    end_id: int,
    shard_bytes: int = 32 << 20,
) -> dict:
    """Write the token ids of every ``text`` in ascending ``doc_id`` order and return the manifest.

    Every document ends with ``end_id``, so null or empty text is stored as just that token. Long
    text is never truncated. Rows with duplicate ids are all stored, ordered by text. Rows with a
    null id are dropped, other columns are ignored, and empty input produces a store with no shards.

    Each shard covers about ``shard_bytes`` of text and is written by one task. Its contents depend
    only on the data, so task retries are idempotent. A committed store is never overwritten.
    """
    spark = docs.sparkSession
    folder = SparkFolder(spark, root)
    if folder.is_file(MANIFEST_FILE):
        raise FileExistsError(f"{root} already holds a token store")
    valid_df = docs.select(col("doc_id").cast("long").alias("id"), "text").dropna(
        subset="id"
    )
    sizes_df = materialize(
        valid_df.select("id", zeroifnull(octet_length("text")).alias("bytes"))
    )
    sharded_df = partition_by_shard(
        valid_df, compute_shard_boundaries(sizes_df, shard_bytes)
    )
    uri = folder.uri
    get_encoder = share(spark, encoder)
    id_type = "<u2" if max(encoder.largest_id, end_id) < 1 << 16 else "<u4"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_id, shard_batches in group_batches_by_shard(batches):
            name = f"shard-{shard_id:06d}"
            counts = _write_shard(
                shard_batches, f"{uri}/{name}", get_encoder(), end_id, id_type
            )
            yield pa.RecordBatch.from_pylist([{"name": name, **counts}])

    shard_stats_df = sharded_df.sortWithinPartitions("id", "text").mapInArrow(
        write_partition, SHARD_SCHEMA
    )
    manifest = {
        "id_type": id_type,
        "end_id": end_id,
        "documents": 0,
        "tokens": 0,
        "shards": [],
    }
    for shard in sorted(shard_stats_df.collect()):
        offsets = {"position": manifest["documents"], "start": manifest["tokens"]}
        manifest["shards"].append(shard.asDict() | offsets)
        manifest["documents"] += shard.documents
        manifest["tokens"] += shard.tokens
    folder.publish(MANIFEST_FILE, json.dumps(manifest, indent=1))
    return manifest


def read_token_store(
    spark: SparkSession, root: str, start: int = 0, stop: int | None = None
) -> DataFrame:
    """Read the documents at positions ``[start, stop)``, or all documents by default.

    The ``position`` and ``start`` columns are a document's global document and token offsets.
    ``ids`` holds its token ids as little-endian unsigned 32-bit integers. Offsets are looked up
    with Elias-Fano select queries, so only the token ids in the requested range are read.
    """
    folder = SparkFolder(spark, root)
    manifest = json.loads(folder.read(MANIFEST_FILE))
    uri = folder.uri
    id_type = np.dtype(manifest["id_type"])
    stop = manifest["documents"] if stop is None else stop
    shards = [
        s for s in manifest["shards"] if start - s["documents"] < s["position"] < stop
    ]

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in (shards[index] for index in batch["id"].to_pylist()):
                doc_offset = shard["position"]
                doc_range = range(
                    max(0, start - doc_offset),
                    min(stop - doc_offset, shard["documents"]),
                )
                yield from _read_shard(
                    f"{uri}/{shard['name']}", shard, doc_range, id_type
                )

    shard_indices_df = spark.range(len(shards), numPartitions=max(1, len(shards)))
    return shard_indices_df.mapInArrow(read_partition, DOCUMENT_SCHEMA)


def _write_shard(
    batches: Iterable[pa.RecordBatch],
    uri: str,
    encoder: Encoder,
    end_id: int,
    id_type: str,
) -> dict[str, int]:
    fs, base_path = open_file_system(uri)
    doc_ids, lengths = [], []
    with drafted(fs, f"{base_path}.ids") as stream:
        for batch in rebatch_by_bytes(batches, "text", BATCH_BYTES):
            token_ids, offsets = encoder.encode(batch["text"], end_id)
            stream.write(token_ids.astype(id_type))
            doc_ids.append(batch["id"].to_numpy().copy())
            lengths.append(np.diff(offsets))
    offsets = edges(np.concatenate(lengths))
    write_file_atomically(
        fs, f"{base_path}.bounds", EliasFano.encode(offsets).to_bytes()
    )
    write_file_atomically(
        fs, f"{base_path}.docs", EliasFano.encode(np.concatenate(doc_ids)).to_bytes()
    )
    return {"documents": len(offsets) - 1, "tokens": int(offsets[-1])}


def _read_shard(
    uri: str, shard: dict, doc_range: range, id_type: np.dtype
) -> Iterator[pa.RecordBatch]:
    fs, base_path = open_file_system(uri)

    def load_sequence(suffix: str) -> EliasFano:
        with fs.open_input_file(f"{base_path}.{suffix}") as file:
            return EliasFano.from_bytes(file.read())

    boundaries = load_sequence("bounds")
    doc_ids = load_sequence("docs")
    with fs.open_input_file(f"{base_path}.ids") as file:
        if file.size() != shard["tokens"] * id_type.itemsize:
            raise ValueError(
                f"{uri}.ids does not have the size that the manifest gives"
            )
        for chunk_start in doc_range[::DOCUMENTS_PER_SELECT]:
            doc_indices = np.arange(
                chunk_start, min(chunk_start + DOCUMENTS_PER_SELECT, doc_range.stop) + 1
            )
            offsets = boundaries.select(doc_indices)
            for span in slice_by_size(np.diff(offsets), IDS_PER_BATCH):
                batch_offsets = offsets[span.start : span.stop + 1]
                start_byte, end_byte = (
                    batch_offsets[[0, -1]] * id_type.itemsize
                ).tolist()
                token_ids = np.frombuffer(
                    file.read_at(end_byte - start_byte, start_byte), id_type
                ).astype(ID_TYPE)
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids.select(doc_indices[span]),
                        "position": shard["position"] + doc_indices[span],
                        "start": shard["start"] + batch_offsets[:-1],
                        "n_tokens": np.diff(batch_offsets),
                        "ids": to_binary_array(
                            token_ids, batch_offsets - batch_offsets[0]
                        ),
                    }
                )
