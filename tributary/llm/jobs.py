"""Jobs that run each operator over a full table in a corpus directory and return a report.

The directory contains ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text), ``pages`` (page_id, url, html), ``embeddings`` (vec_id, embedding)
and ``conversations`` (conv_id, turn, role, text), each stored as ``<name>.parquet``.
"""

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    crc32,
    floor,
    format_string,
    lit,
    sha2,
    transform,
    zeroifnull,
)

from tributary.functions.columns import finite_or_null
from tributary.llm.decontamination import find_contaminated_documents
from tributary.llm.language import LanguageModel
from tributary.llm.lexical_search import rank_documents
from tributary.llm.line_dedup import apply_bitmaps, build_keep_bitmaps
from tributary.llm.packing import (
    SequenceLimits,
    pack_dialogues,
    pack_examples,
    explode_segments,
)
from tributary.llm.pivot_search import PivotIndex
from tributary.llm.prefix_trie import PrefixTrie
from tributary.llm.quality import QualityModel
from tributary.llm.sampling import fold
from tributary.llm.simhash import simhash_groups
from tributary.llm.token_store import read_token_store, write_token_store
from tributary.llm.tokens import Encoder
from tributary.llm.toxicity import SeverityModel
from tributary.llm.url_filter import ALLOW, BLOCK, classify_urls
from tributary.llm.warc import read_warc, write_warc
from tributary.session import new_shared_path

URL_RULES = {
    "net/": BLOCK,
    "example.net/en/": ALLOW,
    "example.com/de/": BLOCK,
    "org/fr/": ALLOW,
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def store_token_ids(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    vocabulary: str | None = None,
) -> DataFrame:
    """Write all documents to a token store and read back each one's offset, length and checksum."""
    root = root or new_shared_path(spark)
    docs = read_corpus_table(spark, data_dir, "documents")
    write_token_store(docs, root, Encoder(vocabulary), end_id=2)
    stored = read_token_store(spark, root)
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def flag_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents containing at least half of a benchmark item, in spans of five or more words.

    ``coverage`` is the maximum matched fraction of any such item, or 0 for a clean document.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    contaminated = find_contaminated_documents(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    )
    combined = docs.select("doc_id").unionByName(contaminated.drop("text_hash"), True)
    return combined.groupBy("doc_id").agg(
        (count("coverage") > 0).alias("contaminated"),
        zeroifnull(F.max("coverage")).alias("coverage"),
        zeroifnull(F.sum("n_items")).alias("n_items"),
    )


def archive_pages(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write all pages to WARC, with duplicate payloads as revisits, and read the records back."""
    root = root or new_shared_path(spark)
    write_warc(read_corpus_table(spark, data_dir, "pages"), root)
    records = read_warc(spark, root, with_payload=False)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def packing_report(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Pack ``docs`` into 1,024-token sequences and return each segment's position and checksum."""
    sequences = pack_examples(
        docs,
        Encoder(vocabulary),
        end_id=0,
        limits=SequenceLimits(1024),
        max_gap=8,
        keep_powers_of_two=True,
    )
    checksum = crc32("ids").alias("ids_crc32")
    return explode_segments(sequences).select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def pack_documents(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Pack all documents into 1,024-token sequences and return each segment's position."""
    return packing_report(read_corpus_table(spark, data_dir, "documents"), vocabulary)


def pack_conversations(
    spark: SparkSession,
    data_dir: str,
    vocabulary: str | None = None,
    limits: SequenceLimits = SequenceLimits(tokens=2048, segments=8, loss_tokens=1664),
) -> DataFrame:
    """Pack whole conversations for instruction tuning, with loss on assistant turns only.

    Conversations that fit in one sequence are never split. A segment's ``doc_id`` is its
    conversation id.
    """
    turns = read_corpus_table(spark, data_dir, "conversations")
    return pack_dialogues(turns, Encoder(vocabulary), 0, limits)


def dedupe_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop long lines shared by three or more documents and hash each document's remaining text."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    deduplicated = apply_bitmaps(docs, build_keep_bitmaps(docs), counts=True)
    digest = sha2(coalesce("text", lit("")), 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_lines", "n_dropped", digest)


def search_embeddings(
    spark: SparkSession, data_dir: str, k: int = 10, query_every: int = 100
) -> DataFrame:
    """Find the exact top ``k`` neighbours by inner product for every ``query_every``-th embedding.

    Embeddings are quantised to multiples of 1/1,024.
    """
    quantised = transform(
        "embedding", lambda value: floor(finite_or_null(value.cast("double")) * 1024)
    )
    vectors = read_corpus_table(spark, data_dir, "embeddings").select(
        "vec_id", quantised.alias("vector")
    )
    return PivotIndex.build(vectors).search(
        vectors.filter(col("vec_id") % query_every == 0), k
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose SimHashes of three-word shingles are within Hamming distance 3."""
    groups = simhash_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality classifier on two of the three folds of the corpus labels."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(fold("doc_id", 3) != 1)
    return QualityModel.fit(read_corpus_table(spark, data_dir, "documents"), labels)


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, marking those whose labels were held out of training."""
    score = train_quality_model(spark, data_dir).score("text").alias("score")
    docs = read_corpus_table(spark, data_dir, "documents")
    scored = docs.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), score)
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def grade_toxicity(
    spark: SparkSession,
    data_dir: str,
    min_probability: float = 0.25,
    hold_out: bool = False,
) -> DataFrame:
    """Grade every document from 0 (harmless) to 3 (severe) and return its expected severity.

    The labels are binary, so the three toxic grades are bands within the toxic class. The default
    ``min_probability`` assumes that a false negative costs three times as much as a false positive.
    All labels are available for training unless ``hold_out`` is set, which excludes one of three
    folds and marks it in the output.
    """
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = lit(hold_out) & (fold("doc_id", 3) == 1)
    model = SeverityModel.fit(docs, labels.filter(~held_out), split_top_grade=3)
    predictions = docs.select(
        "doc_id", model.severity("text", min_probability).alias("found")
    )
    graded = predictions.select(
        "doc_id", (col("found.grade") > 0).alias("toxic"), "found.*"
    )
    return graded.withColumn("held_out", held_out) if hold_out else graded


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model trained on three of four folds."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = fold("doc_id", 4) == 2
    prediction = (
        LanguageModel.fit(docs.filter(~held_out)).predict("text").alias("found")
    )
    predicted = docs.select("doc_id", held_out.alias("held_out"), prediction)
    return predicted.select("doc_id", "held_out", "found.*").withColumnRenamed(
        "lang", "lang_pred"
    )


def search_documents(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    """Return the top ``k`` documents by BM25 score for each benchmark item."""
    docs, items = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return rank_documents(docs, items, k)


def apply_url_rules(
    spark: SparkSession, data_dir: str, rules: Mapping[str, str] = URL_RULES
) -> DataFrame:
    """Allow or block each page by the longest rule matching its URL, defaulting to allow."""
    rule_table = pa.table({"entry": list(rules), "verdict": list(rules.values())})
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    classified = classify_urls(
        pages, spark.createDataFrame(rule_table, "entry string, verdict string")
    )
    return classified.select("page.page_id", "host", "path", "rule", "verdict")


def prefix_report(
    turns: DataFrame, conversations: DataFrame | None = None
) -> DataFrame:
    """Return :class:`PrefixTrie` nodes with end digests, keyed by smallest member and depth."""
    return (
        PrefixTrie.build(turns, conversations).with_end_digests().drop("node", "parent")
    )


def find_shared_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each distinct conversation prefix with the prefix-sharing savings in its subtree."""
    return prefix_report(read_corpus_table(spark, data_dir, "conversations"))
