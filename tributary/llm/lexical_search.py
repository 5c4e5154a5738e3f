"""Exact BM25 top-k search over a corpus, for a query table of any size.

Queries are processed in blocks of bounded size. For each block:

1. A single pass reduces each document to its length and its term frequencies for the block's
   vocabulary. The text is never shuffled or rescanned.
2. Spark aggregates the corpus statistics from these term vectors.
3. Each task builds :mod:`fp_tree` trees from its vectors and searches them for all queries.
4. The per-task top-k results are merged and ranked. A small pilot sample of the corpus is searched
   first, and its scores set the initial thresholds for all other tasks. The number of candidates
   they emit therefore depends on ``k`` rather than on the corpus size.
"""

from collections.abc import Iterator
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc,
    call_function,
    col,
    collect_set,
    count,
    desc,
    explode,
    lit,
    pmod,
    size,
    xxhash64,
)

from tributary.functions.columns import floor_div
from tributary.llm.batches import (
    to_binary_array,
    edges,
    flatten_to_bytes,
    to_list_array,
    rebatch_by_bytes,
    slice_by_size,
)
from tributary.llm.fp_tree import DocumentTree, TopKResults, QueryBatch
from tributary.operators.ordering import with_exclusive_prefix_sum
from tributary.operators.ranking import top_n_rows
from tributary.operators.relational import empty_dataframe, union_all
from tributary.session import materialize, materialize_step

BATCH_BYTES = 2 << 20
POSTINGS_PER_TREE = 1 << 20
# One in this many documents goes into the pilot sample, which is searched first.
PILOT_SAMPLE_ONE_IN = 16
RESULT_SCHEMA = "item_id long, rank int, doc_id long, score long"

# Lowercases ASCII letters, preserves digits and non-ASCII bytes, and maps delimiters to zero.
_CASE_FOLD_TABLE = np.array(
    [
        ord(bytes([byte]).lower()) if byte > 127 or chr(byte).isalnum() else 0
        for byte in range(256)
    ],
    np.uint8,
)


class Bm25(NamedTuple):
    """BM25 in integer arithmetic, so scores and ties are reproducible across machines."""

    k1_tenths: int = 20
    b_percent: int = 50

    @staticmethod
    def weights(doc_freqs: np.ndarray, n_docs: int) -> np.ndarray:
        """Return non-negative inverse document frequencies, scaled by 1,000."""
        return np.floor(1000 * np.log((2 * n_docs + 2) / (2 * doc_freqs + 1))).astype(
            np.int64
        )

    def norm(self, length: Column, n_docs: int, total_length: int) -> Column:
        """Return document length relative to the mean, damped by ``b``, as a percentage."""
        scaled = length.cast("decimal(10)") * lit(self.b_percent * n_docs)
        return 100 - self.b_percent + call_function("div", scaled, lit(total_length))

    def saturation(self, counts: np.ndarray, norms: np.ndarray) -> np.ndarray:
        return (
            1_000_000_000
            * counts
            // np.maximum(1000 * counts + self.k1_tenths * norms, 1)
        )


def split_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenise ``texts`` into a flat array of terms and per-text offsets into that array.

    Terms are delimited by non-alphanumeric ASCII characters, and A-Z is lowercased.
    """
    data, offsets = flatten_to_bytes(texts)
    folded = _CASE_FOLD_TABLE.take(data)
    in_term = folded != 0
    is_boundary = np.diff(in_term, prepend=False, append=False)
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary[:-1] & in_term)
    ends = np.flatnonzero(is_boundary[1:] & in_term)
    return to_binary_array(folded[in_term], edges(ends + 1 - starts)), np.searchsorted(
        starts, offsets
    )


def rank_documents(
    docs: DataFrame,
    items: DataFrame,
    k: int = 50,
    bm25: Bm25 = Bm25(),
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Return each item's top ``k`` documents with a positive score, breaking ties by smaller id.

    ``docs`` has ``doc_id`` and ``text``, and ``items`` has ``item_id`` and ``text``. Returns
    ``item_id``, 1-based ``rank``, ``doc_id`` and ``score``. Texts are not truncated, and an item's
    terms are deduplicated. ``block_bytes`` limits the broadcast size and does not affect results.

    Null or empty text has no terms: such items match nothing, and such documents are excluded from
    the corpus statistics. Every row of ``docs`` with a non-null id counts as a document, including
    duplicates. Rows of ``items`` with the same id (including null) are merged into one query. Other
    columns are ignored, and the result is empty if either input is empty.
    """
    if k < 1 or bm25.k1_tenths < 0 or not 0 <= bm25.b_percent <= 100:
        raise ValueError(
            "k must be at least 1, k1 at least 0, and b between 0 and 100 percent"
        )
    docs = docs.select(col("doc_id").cast("long"), "text").dropna(subset="doc_id")
    item_bytes = aggregate(
        "terms", lit(8 * k), lambda acc, term: acc + F.length(term) + 8
    )
    with_offsets = with_exclusive_prefix_sum(
        materialize(_extract_item_terms(items)), ["item_id"], item_bytes, "offset"
    )
    blocks = materialize(
        with_offsets.withColumn("block", floor_div(col("offset"), block_bytes))
    )

    def search(block_id: int) -> DataFrame:
        block = (
            blocks.filter(col("block") == block_id).select("item_id", "terms").toArrow()
        )
        return materialize_step(lambda: _search_block(docs, block, k, bm25))

    results = [
        search(block_id) for (block_id,) in blocks.select("block").distinct().collect()
    ]
    return (
        union_all(results)
        if results
        else empty_dataframe(docs.sparkSession, RESULT_SCHEMA)
    )


def _extract_item_terms(items: DataFrame) -> DataFrame:
    def explode_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "text", BATCH_BYTES):
            terms, offsets = split_terms(batch["text"])
            row_indices = np.repeat(np.arange(len(batch)), np.diff(offsets))
            yield pa.record_batch(
                {"item_id": batch["item_id"].take(row_indices), "term": terms}
            )

    item_texts = items.select(col("item_id").cast("long"), "text")
    item_terms = item_texts.mapInArrow(explode_terms, "item_id long, term binary")
    return item_terms.groupBy("item_id").agg(collect_set("term").alias("terms"))


def _search_block(docs: DataFrame, block: pa.Table, k: int, bm25: Bm25) -> DataFrame:
    item_ids, item_terms = (
        block[name].combine_chunks() for name in ("item_id", "terms")
    )
    encoded = item_terms.flatten().cast(pa.binary()).dictionary_encode()
    vectors = materialize(_build_term_vectors(docs, encoded.dictionary))
    n_docs, total_length = vectors.agg(count("*"), F.sum("length")).first()
    doc_counts = (
        vectors.select(explode("terms").alias("term")).groupBy("term").count().toArrow()
    )
    doc_freqs = np.zeros(len(encoded.dictionary), np.int64)
    doc_freqs[doc_counts["term"].to_numpy()] = doc_counts["count"].to_numpy()

    by_frequency = np.argsort(-doc_freqs, kind="stable")
    term_ranks = np.argsort(by_frequency).astype(np.int32)
    queries = QueryBatch(
        term_ranks[encoded.indices.to_numpy()],
        edges(item_terms.value_lengths().to_numpy()),
        bm25.weights(doc_freqs[by_frequency], n_docs),
    )
    norm = bm25.norm(col("length"), n_docs, total_length or 1)
    matching = vectors.filter(size("terms") > 0).withColumn("norm", norm)
    queries_bc = docs.sparkSession.sparkContext.broadcast(
        (item_ids, term_ranks, tuple(queries))
    )

    def find_candidates(
        df: DataFrame, thresholds: tuple[np.ndarray, np.ndarray]
    ) -> DataFrame:
        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            query_item_ids, ranks, query_arrays = queries_bc.value
            top_k = TopKResults(k, *thresholds)
            for tree in _build_document_trees(batches, ranks):
                tree.search(QueryBatch(*query_arrays), bm25.saturation, top_k)
            for chunk in batched(top_k, 1 << 16):
                query, doc_id, score = np.array(chunk, np.int64).T.copy()
                columns = {
                    "item_id": query_item_ids.take(query),
                    "doc_id": doc_id,
                    "score": score,
                }
                yield pa.record_batch({"query": query, **columns})

        return df.mapInArrow(
            search_partition, "query long, item_id long, doc_id long, score long"
        )

    def select_top_k(candidates: DataFrame) -> DataFrame:
        return top_n_rows(candidates, [desc("score"), asc("doc_id")], k, ["query"])

    # No id can win a tie against the minimum int64, so initially only positive scores qualify.
    scores = np.zeros(len(block), np.int64)
    ids = np.full(len(block), np.iinfo(np.int64).min)
    is_pilot = pmod(xxhash64("doc_id"), PILOT_SAMPLE_ONE_IN) == 0
    pilot_hits = materialize(
        select_top_k(
            find_candidates(matching.filter(is_pilot).hint("rebalance"), (scores, ids))
        )
    )
    kth_hits = pilot_hits.filter(col("rank_no") == k).toArrow()
    query_indices = kth_hits["query"].to_numpy()
    scores[query_indices], ids[query_indices] = (
        kth_hits["score"].to_numpy(),
        kth_hits["doc_id"].to_numpy(),
    )
    remaining_hits = find_candidates(matching.filter(~is_pilot), (scores, ids))
    ranked = select_top_k(pilot_hits.drop("rank_no").unionByName(remaining_hits))
    return ranked.select("item_id", col("rank_no").alias("rank"), "doc_id", "score")


def _build_term_vectors(docs: DataFrame, vocabulary: pa.Array) -> DataFrame:
    """Return the ``length``, vocabulary ``terms`` and ``counts`` of each document with any term."""
    vocabulary_bc = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "text", BATCH_BYTES):
            terms, offsets = split_terms(batch["text"])
            term_ids = (
                pc.index_in(terms, value_set=vocabulary_bc.value)
                .fill_null(-1)
                .to_numpy()
            )
            doc_term_keys = (
                np.repeat(np.arange(len(batch)), np.diff(offsets)) << 32 | term_ids
            )
            postings, counts = np.unique(
                doc_term_keys[term_ids >= 0], return_counts=True
            )
            posting_offsets = np.searchsorted(postings >> 32, np.arange(len(batch) + 1))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "length": np.diff(offsets),
                    "terms": to_list_array(postings.astype(np.int32), posting_offsets),
                    "counts": to_list_array(counts.astype(np.int32), posting_offsets),
                }
            )

    schema = "doc_id long, length long, terms array<int>, counts array<int>"
    return docs.mapInArrow(count_terms, schema).filter("length > 0")


def _build_document_trees(
    batches: Iterator[pa.RecordBatch], term_ranks: np.ndarray
) -> Iterator[DocumentTree]:
    """Yield size-bounded trees of a partition's vectors, mapping term ids to frequency ranks."""
    for batch in batches:
        sizes = batch["terms"].value_lengths().to_numpy()
        for span in slice_by_size(sizes, POSTINGS_PER_TREE):
            ids, norms = (batch[name][span].to_numpy() for name in ("doc_id", "norm"))
            terms, counts = (
                batch[name][span].flatten().to_numpy() for name in ("terms", "counts")
            )
            yield DocumentTree(
                ids, norms, edges(sizes[span]), term_ranks[terms], counts
            )
