"""Write binary payloads to a directory tree."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, sha2, when

from tributary.storage import SparkFolder, open_file_system, write_file_atomically

_UNSAFE_PATH_PATTERN = r"(?:\A|/)\.{0,2}(?:/|\z)|[\\\x00]"


def write_blobs(blobs: DataFrame, root: str) -> DataFrame:
    """Write each row's ``payload`` to its ``file_path`` under ``root``, and return a manifest.

    The manifest replaces the payload with ``size_bytes`` and ``sha256``. Rows with a null payload,
    a null path or a path that could escape ``root`` are not written, and have a null path, size
    and hash. Files are written each time the manifest is evaluated, so save it before reusing it.
    """
    if not root:
        raise ValueError("Writing files needs a root folder")
    uri = SparkFolder(blobs.sparkSession, root).uri
    is_writable = col("payload").isNotNull() & ~col("file_path").rlike(
        _UNSAFE_PATH_PATTERN
    )
    annotated_df = blobs.withColumns(
        {
            "file_path": when(is_writable, col("file_path")),
            "size_bytes": when(is_writable, length("payload").cast("bigint")),
            "sha256": when(is_writable, sha2("payload", 256)),
        }
    )

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root_path = open_file_system(uri)
        for batch in batches:
            for path, payload in zip(
                batch["file_path"].to_pylist(), batch["payload"], strict=True
            ):
                if path is not None:
                    write_file_atomically(fs, f"{root_path}/{path}", payload.as_py())
            yield batch.drop_columns("payload")

    return annotated_df.mapInArrow(write_batches, annotated_df.drop("payload").schema)
