"""Removing lines that many documents share, with DataFrame functions alone.

:func:`keep_bitmaps` decides on hashes and returns a run-length coded bitmap for each document, so
the decision can be stored, audited and reused without copying the corpus. :func:`apply_bitmaps`
carries it out.
"""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_prepend,
    broadcast,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    count_if,
    desc,
    first,
    flatten,
    isnotnull,
    lag,
    left,
    length,
    lit,
    md5,
    posexplode,
    sort_array,
    split,
    struct,
    transform,
    translate,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from tributary.functions.columns import let
from tributary.session import materialize

LINE_SAMPLE_SIZE = 1_000_000
MAX_HOT_LINES = 65_536


def split_lines(text: Column) -> Column:
    """Split a text into lines. A null or empty text yields one empty line."""
    return split(coalesce(text, lit("")), "\n")


def build_keep_bitmaps(
    docs: DataFrame, min_chars: int = 20, min_documents: int = 3, hot_draws: int = 16
) -> DataFrame:
    """Build a bitmap of the lines to keep for each ``doc_id`` and ``text``.

    A line's deduplication key is the line with ASCII whitespace trimmed and A-Z lowercased. A key
    of at least ``min_chars`` code points that appears in at least ``min_documents`` documents is
    kept only in the document with the largest id, including any repeats within that document.

    Returns ``doc_id``, ``text_hash``, ``n_lines``, ``n_dropped`` and ``keep_runs``, which encodes
    the bitmap as runs of kept lines, each with a zero-based ``start`` and a ``length``. Texts are
    not truncated, and a null text is one empty line. Rows that share an id count as one document
    and get one bitmap per distinct text. Rows with a null id and other columns are ignored, and
    empty input yields no bitmaps. A line that appears at least ``hot_draws`` times in a sample of
    ``LINE_SAMPLE_SIZE`` lines is treated as a hot key and spread across tasks, which never changes
    the result.
    """
    hashed = materialize(_hash_lines(docs.filter(isnotnull("doc_id")), min_chars))
    occurrences = hashed.select(
        "doc_id", "text_hash", posexplode("hashes").alias("line_no", "hash")
    ).dropna(subset="hash")
    total_lines = hashed.agg(F.sum("n_lines")).first()[0] or 1
    hot_lines = _find_hot_lines(
        occurrences, min(1.0, LINE_SAMPLE_SIZE / total_lines), hot_draws
    )
    gaps = sort_array(collect_set("line_no")).alias("gaps")
    per_document = (
        hashed.drop("hashes")
        .unionByName(
            _find_duplicate_occurrences(occurrences, hot_lines, min_documents),
            allowMissingColumns=True,
        )
        .groupBy("doc_id", "text_hash")
        .agg(F.max("n_lines").alias("n_lines"), gaps)
    )
    return per_document.select(
        "doc_id",
        "text_hash",
        col("n_lines").cast("long").alias("n_lines"),
        F.size("gaps").cast("long").alias("n_dropped"),
        _ranges_between_gaps(col("gaps"), col("n_lines")).alias("keep_runs"),
    )


def apply_bitmaps(
    docs: DataFrame, bitmaps: DataFrame, counts: bool = False
) -> DataFrame:
    """Remove the dropped lines from each ``text``, preserving all rows and columns of ``docs``.

    A text, even a null one, is returned unchanged if it has no dropped lines, has no bitmap, or
    was modified after its bitmap was built. If ``counts`` is set, the ``n_lines`` and
    ``n_dropped`` columns are added or replaced.
    """
    nested_docs = docs.select(struct("*").alias("doc"))
    text = col("doc.text")
    join_condition = (col("doc.doc_id") == col("doc_id")) & (
        xxhash64(text) == col("text_hash")
    )
    required_bitmaps = bitmaps if counts else bitmaps.filter("n_dropped > 0")
    # The bitmaps are the smaller side, so use a shuffle hash join to avoid sorting the texts.
    joined = nested_docs.join(
        required_bitmaps.hint("shuffle_hash"), join_condition, "left"
    )
    deduped_text = when(
        col("n_dropped") > 0, _join_kept_lines(text, col("keep_runs"))
    ).otherwise(text)
    columns = {name: col("doc").getField(name) for name in docs.columns} | {
        "text": deduped_text
    }
    if counts:
        columns |= {name: col(name) for name in ("n_lines", "n_dropped")}
    return joined.select(*(column.alias(name) for name, column in columns.items()))


def _hash_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """Compute the 128-bit hash of each line's key per document, or null if the key is too short."""

    def hash_line(line: Column) -> Column:
        lowercased = translate(line, string.ascii_uppercase, string.ascii_lowercase)
        is_long_enough = length(left(line, lit(min_chars))) >= min_chars
        return when(is_long_enough, unhex(md5(lowercased)))

    whitespace = lit(string.whitespace)
    trimmed = transform(split_lines(col("text")), lambda line: btrim(line, whitespace))
    hashes = transform(trimmed, hash_line).alias("hashes")
    hashed = docs.select("doc_id", xxhash64("text").alias("text_hash"), hashes)
    return hashed.withColumn("n_lines", F.size("hashes"))


def _find_hot_lines(
    occurrences: DataFrame, fraction: float, hot_draws: int
) -> DataFrame:
    """Find lines too frequent for one task, with their exact document count and largest ``doc_id``.

    The sample only selects the lines; their statistics are computed over all rows using partial
    aggregation. At most ``MAX_HOT_LINES`` are returned, which bounds the size of both broadcasts.
    """
    sample_counts = occurrences.sample(fraction, seed=0).groupBy("hash").count()
    frequent = sample_counts.filter(col("count") >= hot_draws).orderBy(
        desc("count"), "hash"
    )
    return (
        occurrences.join(broadcast(frequent.limit(MAX_HOT_LINES)), "hash", "left_semi")
        .groupBy("hash")
        .agg(
            count_distinct("doc_id").alias("hot_documents"),
            F.max("doc_id").alias("hot_first"),
        )
    )


def _find_duplicate_occurrences(
    occurrences: DataFrame, hot_lines: DataFrame, min_documents: int
) -> DataFrame:
    """Return the occurrences of duplicated lines outside the document that keeps each line.

    Rows are range-partitioned by hash, then sorted by descending ``doc_id`` and line number. The
    document that keeps a line therefore comes first in its window, so one pass is enough. For hot
    lines the partition key also includes ``doc_id``, which spreads them across as many partitions
    as needed.
    """
    partitioned = (
        occurrences.join(broadcast(hot_lines), "hash", "left")
        .withColumn("part", when(isnotnull("hot_first"), col("doc_id")))
        .repartitionByRange("hash", "part")
    )
    window = Window.partitionBy("hash", "part").orderBy(desc("doc_id"), "line_no")
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_new_document = ~lag("doc_id").over(window).eqNullSafe(col("doc_id"))
    with_stats = partitioned.withColumn("opens_document", is_new_document).withColumns(
        {
            "first": coalesce("hot_first", first("doc_id").over(unbounded_window)),
            "documents": coalesce(
                "hot_documents", count_if("opens_document").over(unbounded_window)
            ),
        }
    )
    is_duplicate = (col("documents") >= min_documents) & (col("doc_id") != col("first"))
    return with_stats.filter(is_duplicate).select("doc_id", "text_hash", "line_no")


def _ranges_between_gaps(gaps: Column, size: Column) -> Column:
    """Return the runs of positions in ``[0, size)`` that lie between the sorted ``gaps``."""

    def build_run(prev_gap: Column, next_gap: Column) -> Column:
        return struct(
            (prev_gap + 1).alias("start"), (next_gap - prev_gap - 1).alias("length")
        )

    runs = zip_with(array_prepend(gaps, -1), array_append(gaps, size), build_run)
    return F.filter(runs, lambda run: run["length"] > 0)


def _join_kept_lines(text: Column, runs: Column) -> Column:
    def slice_runs(lines: Column) -> Column:
        return transform(
            runs, lambda run: F.slice(lines, run["start"] + 1, run["length"])
        )

    return array_join(flatten(let(split_lines(text), slice_runs)), "\n")
