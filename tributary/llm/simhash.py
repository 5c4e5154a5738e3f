"""SimHash near-duplicate detection using a binary trie self-join."""

from collections.abc import Iterator
from functools import reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    any_value,
    array,
    arrow_udf,
    bit_and,
    bit_or,
    bitwise_not,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
)
from xxhash import xxh64_intdigest

from tributary.functions.columns import let
from tributary.llm.batches import iter_text_bytes, slice_by_size
from tributary.llm.components import connected_components
from tributary.llm.hamming_trie import find_spanning_edges
from tributary.session import materialize

SEED = 42
SHINGLES_PER_COUNT = 65_535
KEYS_PER_FOREST = 1 << 17
BIT_MASKS = np.left_shift(1, np.arange(64), dtype=np.int64)


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash of a UTF-8 text as a signed 64-bit integer.

    The text is split on ASCII whitespace and A-Z is lowercased. A bit is set if it is set in more
    than half of the shingles' XXH64 hashes, counting duplicates. A text shorter than
    ``shingle_words`` forms a single shingle, and a text with no words has fingerprint zero.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), SHINGLES_PER_COUNT):
        bits = np.unpackbits(hashes[start : start + SHINGLES_PER_COUNT].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def simhash_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    max_trie_keys: int = 1 << 20,
) -> DataFrame:
    """Return the ``doc_id``, ``fingerprint`` and ``component_id`` of each row.

    Two documents share an edge if the Hamming distance between their fingerprints is at most
    ``max_distance``, and ``component_id`` is the smallest id in the connected component.
    ``max_trie_keys`` only bounds the data held per task and never causes an edge to be missed.

    Fingerprints are deduplicated before the join, so a group of exact duplicates costs no more than
    a single document. Null text is treated as empty, and text is never truncated. Rows with the
    same id keep their own fingerprints and are not connected by that id. Rows with a null id are
    dropped, other columns are ignored, and empty input produces empty output.
    """

    @arrow_udf("long")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        fingerprints = [
            fingerprint(text, shingle_words) for text in iter_text_bytes(texts)
        ]
        return pa.array(fingerprints, pa.int64())

    valid_df = docs.filter(isnotnull("doc_id"))
    fingerprints_df = materialize(
        valid_df.select("doc_id", fingerprint_udf("text").alias("fingerprint"))
    )
    min_doc_id = F.min("doc_id").cast("long").alias("least")
    keys = materialize(fingerprints_df.groupBy("fingerprint").agg(min_doc_id))
    nodes = keys.select("fingerprint", col("fingerprint").alias("node"))
    roots = connected_components(
        find_near_duplicate_edges(nodes, max_distance, max_trie_keys)
    )
    components_df = _assign_component_ids(keys, roots)
    # Both sides are shuffled only for this join, so AQE can split a skewed fingerprint.
    return fingerprints_df.join(components_df, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Deduplicate ``docs``, keeping the smallest id in each SimHash group and all columns.

    If several rows share a retained id, one row per distinct text is kept. Rows with a null id
    cannot be grouped and are all kept.
    """
    groups_df = simhash_groups(docs, shingle_words, max_distance)
    is_canonical = bool_or(col("doc_id") == col("component_id")).alias("leads")
    id_stats_df = groups_df.groupBy("doc_id").agg(
        count("*").alias("rows"), is_canonical
    )
    canonical_ids = materialize(id_stats_df.filter("leads"))
    records_df = docs.select("doc_id", struct("*").alias("doc"))
    # The ids are the small side, so a shuffle hash join avoids sorting the texts.
    unique_id_df = records_df.join(
        canonical_ids.filter("rows = 1").hint("shuffle_hash"), "doc_id", "left_semi"
    )
    duplicate_id_df = records_df.join(
        materialize(canonical_ids.filter("rows > 1")), "doc_id", "left_semi"
    )
    deduplicated_df = duplicate_id_df.groupBy("doc_id", "doc.text").agg(
        any_value("doc").alias("doc")
    )
    null_id_df = records_df.filter(isnull("doc_id"))
    return (
        unique_id_df.union(deduplicated_df.drop("text"))
        .union(null_id_df)
        .select("doc.*")
    )


def find_near_duplicate_edges(
    keys: DataFrame, max_distance: int, max_trie_keys: int
) -> DataFrame:
    """Return edges ``(a, b)`` that connect the ``node`` values of near-duplicate fingerprints.

    Any two distinct fingerprints within ``max_distance`` bits end up in the same component.
    """

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["keys"].value_lengths().to_numpy()
            for span in slice_by_size(sizes, KEYS_PER_FOREST):
                fingerprints, nodes = map(
                    np.asarray, batch["keys"][span].flatten().flatten()
                )
                trie_ids = np.repeat(np.arange(span.stop - span.start), sizes[span])
                src, dst = find_spanning_edges(
                    fingerprints.view(np.uint64), trie_ids, max_distance
                )
                yield pa.record_batch({"a": nodes[src], "b": nodes[dst]})

    sorted_keys = sort_array(collect_set(struct("fingerprint", "node"))).alias("keys")
    subtries = (
        _partition_into_subtries(keys, max_distance, max_trie_keys)
        .groupBy("mask", "path")
        .agg(sorted_keys)
    )
    return (
        subtries.filter(size("keys") > 1)
        .select("keys")
        .mapInArrow(find_edges, "a long, b long")
    )


def _assign_component_ids(keys: DataFrame, roots: DataFrame) -> DataFrame:
    """Map each fingerprint to its ``component_id``, the smallest document id with the same root."""
    keys_with_root = keys.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    keys_with_root = materialize(
        keys_with_root.withColumn("root", coalesce("root", "fingerprint"))
    )
    component_ids = materialize(
        keys_with_root.groupBy("root").agg(F.min("least").alias("component_id"))
    )
    # Both sides are materialized, so AQE can split the skewed partition of a very large component.
    return keys_with_root.join(component_ids, "root").select(
        "fingerprint", "component_id"
    )


def _partition_into_subtries(
    keys: DataFrame, max_distance: int, max_trie_keys: int
) -> DataFrame:
    """Partition fingerprints into bounded-size subtries so every near-duplicate pair shares one.

    The bits are split into ``max_distance + 1`` blocks, so by the pigeonhole principle such a pair
    matches on at least one block. A trie that branches on that block first has the pair under one
    node, identified by the block's ``mask`` and the ``path`` through it. Oversized subtries are
    split again in the same way, on the bits that still vary among their keys, until none remain.
    """
    if not 0 <= max_distance < 16:
        raise ValueError("max_distance must be between 0 and 15")
    num_blocks = max_distance + 1
    # Above this size, keys vary in at least one bit per block, so every split makes progress.
    size_limit = max(max_trie_keys, 1 << max_distance)
    varying_bits = (
        bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint")).alias("varying")
    )
    child_masks = _split_into_block_masks(col("varying"), num_blocks).alias("masks")
    completed_dfs = []
    pending_df = _explode_by_masks(
        keys,
        _long_array_literal(
            [BIT_MASKS[block::num_blocks].sum() for block in range(num_blocks)]
        ),
    )
    while True:
        sizes_df = pending_df.groupBy("mask", "path").agg(
            count("*").alias("size"), varying_bits
        )
        oversized_df = materialize(
            sizes_df.filter(col("size") > size_limit).select(
                "mask", "path", child_masks
            )
        )
        if oversized_df.isEmpty():
            return reduce(DataFrame.unionByName, completed_dfs, pending_df)
        completed_dfs.append(
            pending_df.join(oversized_df, ["mask", "path"], "left_anti")
        )
        pending_df = materialize(
            _explode_by_masks(
                pending_df.join(oversized_df, ["mask", "path"]), col("masks")
            ).distinct()
        )


def _explode_by_masks(keys: DataFrame, masks: Column) -> DataFrame:
    exploded_df = keys.select("fingerprint", "node", explode(masks).alias("mask"))
    return exploded_df.withColumn("path", col("fingerprint").bitwiseAND(col("mask")))


def _split_into_block_masks(varying_bits: Column, num_blocks: int) -> Column:
    """Split the set bits of ``varying_bits`` round-robin into masks, each with all unset bits."""

    def build_masks(bits: Column) -> Column:
        def build_mask(block: Column) -> Column:
            block_bits = F.filter(bits, lambda _, index: index % num_blocks == block)
            return aggregate(
                block_bits,
                bitwise_not(varying_bits),
                lambda acc, bit: acc.bitwiseOR(bit),
            )

        return transform(sequence(lit(0), lit(num_blocks - 1)), build_mask)

    return let(
        F.filter(
            _long_array_literal(BIT_MASKS),
            lambda bit: bit.bitwiseAND(varying_bits) != 0,
        ),
        build_masks,
    )


def _long_array_literal(values: np.ndarray | list) -> Column:
    return array(*(lit(int(value)).cast("long") for value in values))
