"""Detect documents that contain benchmark test items, even when their passages are reordered.

1. Hash every ``min_match``-word n-gram of each item into a seed; a shorter item is a single seed.
   Add the seeds to a Bloom filter of bounded size.
2. Scan the corpus once, reducing each document to an excerpt of the words covered by seeds that
   pass the filter. The excerpt contains every tile, so the full text is never reread or shuffled.
3. Deduplicate excerpts and items, so each leaked passage is scored once regardless of how often it
   was copied or what text surrounds it.
4. Join excerpts to items on their seeds and prune pairs that cannot reach ``min_coverage``.
5. Score the remaining candidate pairs with greedy string tiling.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bit_or,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    flatten,
    get,
    isnotnull,
    least,
    lit,
    nullif,
    posexplode,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from xxhash import xxh3_128_digest

from tributary.llm.batches import to_list_array, rebatch_by_bytes
from tributary.llm.tiling import greedy_tiles
from tributary.llm.words import BATCH_BYTES, PolynomialHasher
from tributary.session import materialize

MAX_FILTER_CELLS = 1 << 22
# Offsets of the six-bit fields in a seed's hash. Each field selects one bit in the seed's cell.
BLOOM_FILTER_SHIFTS = (40, 46, 52, 58)
DOCUMENT_KEY = ["doc_id", "text_hash"]
EXCERPT_SCHEMA = (
    "doc_id long, text_hash long, seeds array<long>, words array<long>, positions array<long>, "
    "excerpt binary"
)
MATCH_SCHEMA = (
    "excerpt binary, item binary, coverage double, "
    "tiles array<struct<item_start: long, doc_start: long, length: long>>"
)


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = 5,
    min_coverage: float = 0.5,
    common_uses: int = 8,
) -> DataFrame:
    """Find document-item pairs whose tiles cover at least ``min_coverage`` of the item's words.

    ``docs`` has ``doc_id`` and ``text``; ``benchmark`` has ``item_id`` and ``text``. Texts are
    compared in full, ignoring case, punctuation and whitespace. Returns ``doc_id``, ``text_hash``
    (which distinguishes rows sharing an id), ``item_id``, ``coverage`` and ``tiles`` as word
    positions, longest first.

    An item shorter than ``min_match`` words matches wherever it appears in full, so exclude items
    that are common phrases. Null and empty texts never match. Null ids are preserved, duplicate
    rows produce one pair, extra columns are ignored, and an empty input on either side gives an
    empty result. ``common_uses`` affects only performance, not the result.
    """
    matches, doc_excerpts, item_ids = _compute_tile_matches(
        docs, benchmark, min_match, min_coverage, common_uses
    )

    def to_doc_position(tile: Column) -> Column:
        return tile.withField(
            "doc_start", get("positions", tile["doc_start"].cast("int"))
        )

    tiles = transform("tiles", to_doc_position).alias("tiles")
    pairs = doc_excerpts.join(matches, "excerpt").join(item_ids, "item")
    return pairs.select(*DOCUMENT_KEY, "item_id", "coverage", tiles).distinct()


def find_contaminated_documents(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = 5,
    min_coverage: float = 0.5,
    common_uses: int = 8,
) -> DataFrame:
    """Return one row per ``doc_id`` and ``text_hash`` matched by :func:`find_benchmark_matches`.

    ``n_items`` is the number of matched items and ``coverage`` is their maximum coverage. The pairs
    are never expanded, so m copies of a document and n copies of an item cost O(m + n) rather than
    O(m * n).
    """
    matches, doc_excerpts, item_ids = _compute_tile_matches(
        docs, benchmark, min_match, min_coverage, common_uses
    )
    aggregates = F.max("coverage").alias("coverage"), F.sum("count").alias("n_items")
    item_counts = materialize(item_ids.groupBy("item").count())
    excerpt_stats = materialize(
        matches.join(item_counts, "item").groupBy("excerpt").agg(*aggregates)
    )
    # Both sides are materialized so adaptive query execution can handle skew on the excerpt key.
    contaminated = doc_excerpts.join(excerpt_stats, "excerpt")
    return contaminated.select(*DOCUMENT_KEY, "coverage", "n_items").distinct()


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Drop rows of ``docs`` matched by :func:`find_benchmark_matches`, preserving the schema."""
    contaminated = materialize(
        find_contaminated_documents(docs, benchmark, **options).select(DOCUMENT_KEY)
    )
    same_id = col("doc.doc_id").eqNullSafe(col("doc_id"))
    join_condition = same_id & (xxhash64("doc.text") == col("text_hash"))
    nested_docs = docs.select(struct("*").alias("doc"))
    return nested_docs.join(contaminated, join_condition, "left_anti").select("doc.*")


def _compute_tile_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int,
    min_coverage: float,
    common_uses: int,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the distinct excerpt-item matches, each excerpt's documents, and each item's ids."""
    if min_match < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "min_match must be at least 1, and min_coverage above 0 and at most 1"
        )
    arrow_schema = to_arrow_schema(StructType.fromDDL(MATCH_SCHEMA))

    def score_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = PolynomialHasher()
        for batch in batches:
            rows = batch.select(["excerpt", "item"]).to_pylist()
            for row, *word_lists in zip(rows, batch["item_words"], batch["words"]):
                item_words, excerpt_words = (
                    values.values.to_numpy() for values in word_lists
                )
                row["tiles"] = greedy_tiles(
                    item_words, excerpt_words, min(min_match, len(item_words)), hasher
                )
                row["coverage"] = sum(tile.length for tile in row["tiles"]) / len(
                    item_words
                )
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    all_items = materialize(_prepare_benchmark_items(benchmark, min_match))
    items = materialize(all_items.drop("item_id").distinct())
    seed_width = nullif(least(F.size("item_words"), lit(min_match)), lit(0))
    [widths] = items.agg(collect_set(seed_width)).first()
    doc_excerpts = materialize(
        _extract_excerpts(docs, _build_bloom_filter(items), widths or [min_match])
    )
    excerpts = materialize(doc_excerpts.select("excerpt", "seeds", "words").distinct())
    candidates = _find_candidate_pairs(
        excerpts, items, min_match, min_coverage, common_uses
    )
    candidate_words = candidates.join(items.drop("seeds"), "item").join(
        excerpts.drop("seeds"), "excerpt"
    )
    matches = candidate_words.mapInArrow(score_pairs, MATCH_SCHEMA).where(
        col("coverage") >= min_coverage
    )
    return (
        materialize(matches),
        doc_excerpts,
        all_items.select("item", "item_id").distinct(),
    )


def _prepare_benchmark_items(benchmark: DataFrame, min_match: int) -> DataFrame:
    """Tokenize each benchmark row into words and seeds, with a digest of the words as ``item``."""

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = PolynomialHasher()
        for batch in rebatch_by_bytes(batches, "text", BATCH_BYTES):
            words, offsets = hasher.words(batch["text"])
            widths = np.repeat(
                np.minimum(np.diff(offsets), min_match), np.diff(offsets)
            )
            starts = _drop_cross_text_windows(np.arange(len(words)), offsets, widths)
            seeds = hasher.stretches(
                words.view(np.uint64), starts, starts + widths[starts]
            )
            yield pa.record_batch(
                {
                    "item_id": batch["item_id"],
                    "item": _hash_sequences(np.split(words, offsets[1:-1])),
                    "item_words": to_list_array(words, offsets),
                    "seeds": to_list_array(seeds, np.searchsorted(starts, offsets)),
                }
            )

    input_df = benchmark.select(col("item_id").cast("long"), "text")
    schema = "item_id long, item binary, item_words array<long>, seeds array<long>"
    return input_df.mapInArrow(tokenize, schema)


def _build_bloom_filter(items: DataFrame) -> np.ndarray:
    """Build a blocked Bloom filter of all seeds, capped at 32 MiB regardless of benchmark size.

    A fuller filter passes more false positives to the join, but never gives false negatives.
    """
    seeds = items.select(explode("seeds").alias("seed"))
    num_cells = min(MAX_FILTER_CELLS, 4 << seeds.count().bit_length())
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))"
        for shift in BLOOM_FILTER_SHIFTS
    )
    cell_idx = col("seed").bitwiseAND(num_cells - 1).cast("int").alias("cell")
    cell_masks = (
        seeds.groupBy(cell_idx).agg(bit_or(expr(mask_sql)).alias("bits")).toArrow()
    )
    cells = np.zeros(num_cells, np.int64)
    cells[cell_masks["cell"].to_numpy()] = cell_masks["bits"].to_numpy()
    return cells


def _extract_excerpts(
    docs: DataFrame, cells: np.ndarray, widths: list[int]
) -> DataFrame:
    """Extract each document's seeds that pass the Bloom filter, along with the words they cover.

    Documents with no hits are dropped. Non-adjacent word spans are separated by a zero sentinel so
    that a tile cannot cross between them. ``excerpt`` is the digest of the extracted words.
    """
    broadcast_filter = docs.sparkSession.sparkContext.broadcast(cells)

    def find_hits(
        words: np.ndarray, offsets: np.ndarray, width: int, hasher: PolynomialHasher
    ) -> np.ndarray:
        """Return a (start, stop, seed) row for each ``width``-word n-gram that passes the filter."""
        seeds = hasher.windows(words, width)
        starts = _drop_cross_text_windows(
            _probe_bloom_filter(seeds, broadcast_filter.value), offsets, width
        )
        return np.column_stack([starts, starts + width, seeds[starts]])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = PolynomialHasher()
        for batch in rebatch_by_bytes(batches, "text", BATCH_BYTES):
            words, offsets = hasher.words(batch["text"])
            hits = np.concatenate(
                [find_hits(words, offsets, width, hasher) for width in widths]
            )
            hits = hits[np.argsort(hits[:, 0], kind="stable")]
            doc_idx = np.searchsorted(offsets, hits[:, 0], "right") - 1
            rows, first_hit_idx = np.unique(doc_idx, return_index=True)
            columns = {"seeds": [], "words": [], "positions": []}
            for row, doc_hits in zip(rows, np.split(hits, first_hit_idx[1:])):
                starts, stops, seeds = np.hsplit(doc_hits, 3)
                covered = np.unique(
                    np.minimum(starts + np.arange(max(widths)), stops - 1)
                )
                gaps = np.flatnonzero(np.diff(covered) > 1) + 1
                columns["seeds"].append(np.unique(seeds))
                columns["words"].append(np.insert(words[covered], gaps, 0))
                columns["positions"].append(np.insert(covered - offsets[row], gaps, -1))
            if len(rows):
                columns["excerpt"] = _hash_sequences(columns["words"])
                yield pa.record_batch(
                    {name: batch[name].take(rows) for name in DOCUMENT_KEY} | columns
                )

    input_df = docs.select(
        col("doc_id").cast("long"), xxhash64("text").alias("text_hash"), "text"
    )
    return input_df.mapInArrow(extract, EXCERPT_SCHEMA)


def _find_candidate_pairs(
    excerpts: DataFrame,
    items: DataFrame,
    min_match: int,
    min_coverage: float,
    common_uses: int,
) -> DataFrame:
    """Return the (``excerpt``, ``item``) pairs whose shared seeds could reach ``min_coverage``."""
    probes = materialize(
        _select_probe_seeds(items, min_match, min_coverage, common_uses)
    )
    # Both sides are materialized so adaptive query execution can handle skew from frequent seeds.
    shared_seeds = excerpts.select("excerpt", explode("seeds").alias("seed")).join(
        probes, "seed"
    )
    max_coverage = (col("credit") + col("count") * min_match) / col("size")
    pair_counts = shared_seeds.groupBy("excerpt", "item", "size", "credit").count()
    return pair_counts.where(max_coverage >= min_coverage).select("excerpt", "item")


def _select_probe_seeds(
    items: DataFrame, min_match: int, min_coverage: float, common_uses: int
) -> DataFrame:
    """Select the seeds to use as each item's join keys, with its ``size`` and ``credit``.

    A seed that occurs more than ``common_uses`` times in the benchmark would fan out the join,
    pairing every document that contains it with all of those items. Such seeds are excluded, and
    the number of words they cover is added to every pair as ``credit``. To avoid missing matches,
    an item keeps all its seeds if the common ones alone could reach ``min_coverage``.
    """
    size = F.size("item_words").alias("size")
    item_seeds = items.select("item", size, posexplode("seeds").alias("at", "seed"))
    common_seeds = materialize(
        item_seeds.groupBy("seed").count().where(col("count") > common_uses)
    )
    is_common = isnotnull("count")
    common_positions = when(is_common, sequence("at", col("at") + min_match - 1))
    per_item = (
        item_seeds.join(common_seeds, "seed", "left")
        .groupBy("item", "size")
        .agg(
            F.size(array_distinct(flatten(collect_list(common_positions)))).alias(
                "stock_words"
            ),
            collect_list(when(~is_common, col("seed"))).alias("rare"),
            collect_list("seed").alias("seeds"),
        )
    )
    needs_rare_seed = col("stock_words") / col("size") < min_coverage
    return per_item.select(
        "item",
        "size",
        when(needs_rare_seed, col("stock_words")).otherwise(0).alias("credit"),
        explode(when(needs_rare_seed, col("rare")).otherwise(col("seeds"))).alias(
            "seed"
        ),
    )


def _hash_sequences(sequences: list[np.ndarray]) -> pa.Array:
    return pa.array(
        [xxh3_128_digest(words.tobytes()) for words in sequences], pa.binary()
    )


def _probe_bloom_filter(seeds: np.ndarray, cells: np.ndarray) -> np.ndarray:
    """Return the indices of the seeds that may be in the Bloom filter."""
    bits = cells[seeds & (len(cells) - 1)]
    candidates = np.flatnonzero(bits != 0)
    for shift in BLOOM_FILTER_SHIFTS:
        bit_idx = (seeds[candidates] >> shift) & 63
        candidates = candidates[(bits[candidates] >> bit_idx) & 1 == 1]
    return candidates


def _drop_cross_text_windows(
    starts: np.ndarray, offsets: np.ndarray, width: int | np.ndarray
) -> np.ndarray:
    """Return the start positions of the windows that do not cross a text boundary."""
    return starts[starts + width <= offsets[np.searchsorted(offsets, starts, "right")]]
