"""Deterministic fold assignment and size-limited training samples."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, shiftrightunsigned, xxhash64

from tributary.session import materialize


def hash_to_unit_interval(*keys: Column | str) -> Column:
    """Hash the keys to a deterministic pseudorandom number in [0, 1)."""
    return shiftrightunsigned(xxhash64(*keys), 11) / float(1 << 53)


def fold(key: str, num_folds: int) -> Column:
    """Assign each row a fold: the CRC-32 of its key as a string, modulo ``num_folds``."""
    return crc32(col(key).cast("string").cast("binary")) % num_folds


def sample_by_hash(df: DataFrame, key: str, limit: int, row_count: int) -> DataFrame:
    """Sample the ``limit`` rows with the lowest ``key`` hashes out of ``row_count`` rows.

    Rows with a negligible chance of being selected are filtered out first. Otherwise every
    partition would send ``limit`` rows to the single task that applies the global limit.
    """
    candidates = df.filter(hash_to_unit_interval(key) * row_count < 2 * limit + 100)
    return candidates.orderBy(hash_to_unit_interval(key), key).limit(limit)


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, limit: int
) -> DataFrame:
    """Return the ``text`` and ``label`` of up to ``limit`` documents, sampled by id hash.

    Null ids, null labels and labels with no matching document are ignored. Duplicate ids are
    resolved by taking the maximum label and text. Only the sampled ids are broadcast, and only
    their texts are shuffled.
    """
    valid_labels = labels.select(
        "doc_id", col(label_col).cast("int").alias("label")
    ).dropna()
    matched_labels = valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    doc_labels = materialize(
        matched_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    )
    sampled_labels = sample_by_hash(doc_labels, "doc_id", limit, doc_labels.count())
    sampled_docs = docs.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    return (
        sampled_docs.groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
        .drop("doc_id")
    )
