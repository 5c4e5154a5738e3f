"""Pack examples into training sequences using vector bin packing.

A sequence is a bin with three capacities: tokens, segments and loss tokens (those included in the
training loss). Bins are filled one at a time using the dot-product heuristic (Panigrahy et al.,
"Heuristics for Vector Bin Packing", 2011): among the segments that fit, pick the one whose demand
vector has the largest dot product with the remaining capacity.
"""

from collections.abc import Iterable, Iterator
from itertools import batched, pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    flatten,
    inline,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    substring,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tributary.functions.columns import floor_div
from tributary.llm.batches import edges, slice_by_size
from tributary.llm.tokens import BATCH_BYTES, ID_TYPE, Encoder, share
from tributary.operators.ordering import with_row_number

ID_BYTES = ID_TYPE.itemsize
SEQUENCE_SCHEMA = (
    "n_tokens long, loss_tokens long, ids binary, loss_mask binary, pieces array<struct<"
    "doc_id: long, start: long, length: long, offset: long, loss_tokens: long, doc_tokens: long>>"
)


class SequenceLimits(NamedTuple):
    """Capacity limits for a single packed sequence."""

    tokens: int = 1024
    segments: int = 64
    loss_tokens: int = 1024


class Segment(NamedTuple):
    """A contiguous slice of an example's token ids, with its loss mask in ``bears_loss``."""

    doc_id: int | None
    start: int
    ids: np.ndarray
    bears_loss: np.ndarray
    doc_tokens: int

    @property
    def loss_tokens(self) -> int:
        return int(np.count_nonzero(self.bears_loss))

    @property
    def demand(self) -> tuple[int, int, int]:
        return len(self.ids), 1, self.loss_tokens

    def cut(self, max_tokens: int, max_loss_tokens: int) -> tuple[Self, Self]:
        """Split into the longest prefix that satisfies both limits and the remainder."""
        loss_indices = np.flatnonzero(self.bears_loss[:max_tokens])
        split_at = (
            int(loss_indices[max_loss_tokens])
            if len(loss_indices) > max_loss_tokens
            else max_tokens
        )
        head = self._replace(
            ids=self.ids[:split_at].copy(), bears_loss=self.bears_loss[:split_at].copy()
        )
        tail = self._replace(
            ids=self.ids[split_at:], bears_loss=self.bears_loss[split_at:]
        )
        return head, tail._replace(start=self.start + split_at)


def pack_examples(
    examples: DataFrame,
    encoder: Encoder,
    end_id: int,
    limits: SequenceLimits = SequenceLimits(),
    prompt_col: str | None = None,
    max_gap: int | None = None,
    pad_id: int = 0,
    pool_size: int = 1024,
    keep_powers_of_two: bool = False,
) -> DataFrame:
    """Pack ``doc_id`` and ``text`` rows into sequences that satisfy all ``limits``.

    An example consists of the token ids of ``prompt_col``, if given, followed by those of its text
    and ``end_id``. Only the text and end token count towards the loss. An example that exceeds a
    limit on its own is split into segments. Other examples are not split unless ``max_gap`` is
    set, in which case a sequence that would need more padding than that is filled with a prefix of
    another segment.

    Returns one row per sequence: a unique ``sequence_id``, ``ids`` as little-endian unsigned
    32-bit integers, a ``loss_mask`` with one bit per token (most significant bit first), and the
    segment metadata in ``pieces``. Sequences are padded with ``pad_id``, unless
    ``keep_powers_of_two`` is set and their length is already a power of two. Each task packs its
    own partition, ``pool_size`` segments at a time, so there is no shuffle and memory use does not
    grow with the data.

    A null text or prompt is treated as empty. Every row is an example, even if its id is null or
    duplicated. Ties are broken by input order, other columns are ignored, and empty input yields
    no sequences.
    """
    prompt_parts = (
        [_build_text_part(col(prompt_col), lit(False), ends=False)]
        if prompt_col
        else []
    )
    parts = array(*prompt_parts, _build_text_part(col("text"), lit(True), ends=True))
    parts_df = examples.select(
        col("doc_id").cast("long").alias("doc_id"), parts.alias("parts")
    )
    return _pack(
        parts_df,
        encoder,
        end_id,
        limits,
        max_gap,
        pad_id,
        pool_size,
        keep_powers_of_two,
    )


def pack_dialogues(
    turns: DataFrame,
    encoder: Encoder,
    end_id: int,
    limits: SequenceLimits = SequenceLimits(),
    target_role: str = "assistant",
    **options: int,
) -> DataFrame:
    """Pack whole conversations like :func:`pack_examples`, using ``conv_id`` as ``doc_id``.

    Each turn is encoded as its ``role``, a newline, its ``text`` and ``end_id``. Only the text and
    end token of ``target_role`` turns count towards the loss, so each response is trained on with
    all preceding turns as context.

    Every row is a turn. Turns are ordered by ``turn`` (nulls first), then by role and text. A null
    role or text is treated as empty, and rows with a null ``conv_id`` are dropped. A conversation
    with more turns than ``limits.tokens`` would have to be split anyway, and becomes multiple
    examples.
    """
    clean_turns = turns.select(
        col("conv_id").cast("long").alias("doc_id"), "turn", "role", "text"
    )
    clean_turns = clean_turns.dropna(subset="doc_id").fillna("", ["role", "text"])
    numbered = with_row_number(
        clean_turns, ["doc_id"], ["turn", "role", "text"], "position"
    )
    turn_parts = array(
        _build_text_part(concat("role", lit("\n")), lit(False), ends=False),
        _build_text_part(col("text"), col("role") == target_role, ends=True),
    )
    sorted_turns = sort_array(
        collect_list(struct("position", turn_parts.alias("parts")))
    )
    grouped = numbered.groupBy("doc_id", floor_div(col("position") - 1, limits.tokens))
    examples = grouped.agg(flatten(sorted_turns["parts"]).alias("parts")).select(
        "doc_id", "parts"
    )
    return _pack(examples, encoder, end_id, limits, **options)


def _build_text_part(text: Column, in_loss: Column, ends: bool) -> Column:
    """Build a struct for a separately tokenised text. If ``ends``, it includes the end token."""
    return struct(
        text.alias("text"), in_loss.alias("bears_loss"), lit(ends).alias("ends")
    )


def _pack(
    examples: DataFrame,
    encoder: Encoder,
    end_id: int,
    limits: SequenceLimits,
    max_gap: int | None = None,
    pad_id: int = 0,
    pool_size: int = 1024,
    keep_powers_of_two: bool = False,
) -> DataFrame:
    if min(limits) < 1:
        raise ValueError(f"Every limit must be at least 1: {limits}")
    get_encoder = share(examples.sparkSession, encoder)
    arrow_schema = to_arrow_schema(StructType.fromDDL(SEQUENCE_SCHEMA))
    padding = np.full(limits.tokens, pad_id, ID_TYPE)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = pack_stream(
            _encode_examples(batches, get_encoder(), end_id), limits, max_gap, pool_size
        )
        for bin_batch in batched(bins, 1 + BATCH_BYTES // padding.nbytes):
            rows = [
                _build_sequence_row(segments, padding, keep_powers_of_two)
                for segments in bin_batch
            ]
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    sequences = examples.mapInArrow(pack_partition, SEQUENCE_SCHEMA)
    return sequences.select(monotonically_increasing_id().alias("sequence_id"), "*")


def explode_segments(sequences: DataFrame) -> DataFrame:
    """Explode packed ``sequences`` into one row per segment, each with its own slice of ``ids``."""
    segments = sequences.select("sequence_id", "ids", inline("pieces"))
    start_byte = col("offset") * ID_BYTES + 1
    num_bytes = col("length") * ID_BYTES
    return segments.withColumn(
        "ids", substring("ids", start_byte.cast("int"), num_bytes.cast("int"))
    )


def pack_stream(
    examples: Iterable[Segment],
    limits: SequenceLimits,
    max_gap: int | None,
    pool_size: int,
) -> Iterator[list[Segment]]:
    """Pack a stream of examples one pool at a time, carrying each last bin into the next pool."""
    pool: list[Segment] = []
    for remainder in examples:
        while len(remainder.ids):
            head, remainder = remainder.cut(limits.tokens, limits.loss_tokens)
            if len(head.ids) == limits.tokens:
                yield [head]
                continue
            pool.append(head)
            if len(pool) >= pool_size:
                *closed_bins, pool = fill_bins(pool, limits, max_gap)
                yield from closed_bins
    if pool:
        yield from fill_bins(pool, limits, max_gap)


def fill_bins(
    segments: list[Segment], limits: SequenceLimits, max_gap: int | None
) -> Iterator[list[Segment]]:
    """Assign segments to bins using the dot-product heuristic. Each must fit in an empty bin.

    Demand and remaining capacity are normalised by the bin capacity. Each dimension is weighted by
    its mean normalised demand, so the scarcest resource has the most influence.
    """
    segments, capacity = list(segments), np.array(limits, float)
    demand = np.array([segment.demand for segment in segments], float).T.copy()
    weights = demand.mean(axis=1) / capacity**3
    pending = np.ones(len(segments), bool)
    while pending.any():
        current_bin, remaining = [], capacity.copy()
        while remaining[0] and remaining[1] and pending.any():
            candidates = np.flatnonzero(
                pending & (demand[0] <= remaining[0]) & (demand[2] <= remaining[2])
            )
            if len(candidates):
                best = candidates[((weights * remaining) @ demand)[candidates].argmax()]
                segment, pending[best] = segments[best], False
            elif max_gap is not None and remaining[0] > max_gap and remaining[2]:
                # Splitting the shortest segment leaves the smallest remainder, the easiest to pack.
                shortest = np.where(pending, demand[0], np.inf).argmin()
                segment, segments[shortest] = segments[shortest].cut(
                    int(remaining[0]), int(remaining[2])
                )
                demand[:, shortest] = segments[shortest].demand
            else:
                break
            current_bin.append(segment)
            remaining -= segment.demand
        yield current_bin


def _encode_examples(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, end_id: int
) -> Iterator[Segment]:
    for batch in batches:
        texts, loss_flags, end_flags = batch["parts"].flatten().flatten()
        part_offsets = edges(batch["parts"].value_lengths().to_numpy())
        sizes = np.diff(
            edges(pc.binary_length(texts).fill_null(0).to_numpy() + 64)[part_offsets]
        )
        for span in slice_by_size(sizes, BATCH_BYTES):
            part_span = slice(part_offsets[span.start], part_offsets[span.stop])
            ids, offsets = encoder.encode(texts[part_span])
            has_end_token = np.asarray(end_flags[part_span])
            ids = np.insert(ids, offsets[1:][has_end_token], end_id)
            offsets = offsets + edges(has_end_token)
            loss_mask = np.repeat(np.asarray(loss_flags[part_span]), np.diff(offsets))
            example_offsets = offsets[
                part_offsets[span.start : span.stop + 1] - part_span.start
            ].tolist()
            for doc_id, (start, stop) in zip(
                batch["doc_id"][span].to_pylist(), pairwise(example_offsets)
            ):
                yield Segment(
                    doc_id, 0, ids[start:stop], loss_mask[start:stop], stop - start
                )


def _build_sequence_row(
    segments: list[Segment], padding: np.ndarray, keep_powers_of_two: bool
) -> dict:
    segment_metadata, offset = [], 0
    for segment in segments:
        location = segment.doc_id, segment.start, len(segment.ids), offset
        segment_metadata.append((*location, segment.loss_tokens, segment.doc_tokens))
        offset += len(segment.ids)
    padding = (
        padding[:0]
        if keep_powers_of_two and offset.bit_count() == 1
        else padding[offset:]
    )
    loss_mask = np.concatenate(
        [*(segment.bears_loss for segment in segments), np.zeros(len(padding), bool)]
    )
    return {
        "n_tokens": offset,
        "loss_tokens": np.count_nonzero(loss_mask),
        "ids": b"".join([*(segment.ids for segment in segments), padding]),
        "loss_mask": np.packbits(loss_mask).tobytes(),
        "pieces": segment_metadata,
    }
