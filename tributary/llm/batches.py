"""Helpers for splitting Arrow batches by size and converting columns to and from NumPy arrays."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def edges(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive item, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices of items totaling at most ``max_size``; an oversized item gets its own slice."""
    offsets = edges(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def slice_texts_by_bytes(
    texts: pa.Array, max_bytes: int, row_overhead: int = 64
) -> Iterator[slice]:
    """Yield slices of whole texts of about ``max_bytes``, adding ``row_overhead`` bytes per row."""
    return slice_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy() + row_overhead, max_bytes
    )


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds at most about ``max_bytes`` of ``column``."""
    for batch in batches:
        for span in slice_texts_by_bytes(batch[column], max_bytes):
            yield batch[span]


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' concatenated bytes and offsets (see :func:`edges`). Nulls count as empty."""
    values = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, values.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def iter_text_bytes(texts: pa.Array) -> Iterator[bytes]:
    """Yield each text as UTF-8 bytes. Nulls count as empty."""
    return (value.as_py() or b"" for value in texts.cast(pa.large_binary()))


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from the raw bytes of ``values``, split at ``offsets``."""
    offset_buffer = pa.array(offsets * values.itemsize).cast(pa.int32()).buffers()[1]
    buffers = [None, offset_buffer, pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array from ``values``, split at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))
