"""Arrow-based helpers for running Python code on Spark rows, shared by the decoders and fetcher."""

import io
from collections.abc import Callable, Iterable, Iterator
from typing import Any, BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from tributary.storage import open_file_system

CHARACTERS_PER_BATCH = 4 << 20
# Estimated size, in characters, of each item in a value of the given type.
_SIZE_WEIGHTS_BY_TYPE = {str: 1, list: 100}


def get_file_column_name(files: DataFrame) -> str:
    """Return ``content`` for inline bytes, otherwise ``path``, which supports files of any size."""
    return "content" if "content" in files.columns else "path"


def open_binary_stream(file: bytes | str | None) -> BinaryIO:
    """Open a value from the :func:`get_file_column_name` column. Null is read as an empty file."""
    if isinstance(file, str):
        file_system, path = open_file_system(file)
        return file_system.open_input_file(path)
    return io.BytesIO(file or b"")


def flat_map_column(
    df: DataFrame,
    column: str,
    func: Callable[[Any], Iterable[tuple]],
    schema: str,
    rows_per_batch: int = 1024,
) -> DataFrame:
    """Replace each value of ``column`` with the rows ``func`` yields, which must match ``schema``.

    Other columns are repeated on each output row without leaving Arrow. Output batches are limited
    by row count and text size, so a value's rows never have to fit in memory all at once.
    """
    generated_schema = StructType.fromDDL(schema)
    arrow_types = to_arrow_schema(generated_schema).types
    output_schema = StructType(
        [*(field for field in df.schema if field.name != column), *generated_schema]
    )

    def flat_map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passthrough = batch.drop_columns(column)
            indexed_rows = (
                (row_index, *row)
                for row_index, value in enumerate(batch[column])
                for row in func(value.as_py())
            )
            for chunk in _chunk_rows(indexed_rows, rows_per_batch):
                row_indices, *column_values = zip(*chunk, strict=True)
                arrays = [
                    *passthrough.take(list(row_indices)).columns,
                    *map(pa.array, column_values, arrow_types),
                ]
                yield pa.RecordBatch.from_arrays(arrays, output_schema.names)

    return df.mapInArrow(flat_map_batches, output_schema)


def _chunk_rows(rows: Iterable[tuple], max_rows: int) -> Iterator[list[tuple]]:
    chunk, char_count = [], 0
    for row in rows:
        chunk.append(row)
        char_count += sum(
            len(value) * _SIZE_WEIGHTS_BY_TYPE[type(value)]
            for value in row
            if type(value) in _SIZE_WEIGHTS_BY_TYPE
        )
        if len(chunk) == max_rows or char_count >= CHARACTERS_PER_BATCH:
            yield chunk
            chunk, char_count = [], 0
    if chunk:
        yield chunk
