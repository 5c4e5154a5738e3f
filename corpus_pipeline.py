"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory, and processes
the full output of the previous stage. All stages but the last preserve their input columns,
including extra ones. Every stage returns an empty DataFrame for empty input.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tributary.llm.decontamination import drop_contaminated
from tributary.llm.jobs import read_corpus_table, packing_report, train_quality_model
from tributary.llm.line_dedup import apply_bitmaps, build_keep_bitmaps
from tributary.llm.simhash import drop_near_duplicates
from tributary.session import materialize_step, release


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that the corpus's quality classifier scores below 0.5.

    Each row is scored only on its text, without truncation. Null, empty and blank texts are dropped.
    """
    return train_quality_model(spark, sf_dir).keep_good(docs)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate long lines that appear in three or more documents.

    Each such line is kept only in the document with the largest id. No rows are dropped, even if all
    their lines are removed, and ``n_chars`` is recomputed. Null texts and the texts of rows with a
    null id are unchanged. Every line is checked, regardless of text length.
    """
    deduped_df = apply_bitmaps(docs, build_keep_bitmaps(docs))
    return deduped_df.withColumn("n_chars", length("text").cast("long"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep only the row with the smallest id in each group of near duplicates.

    Texts are not truncated. Null, empty and blank texts form a single group, and rows with a null
    id are kept.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain at least half of a benchmark item.

    The full text is searched, regardless of length. Null and empty texts are kept.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 1,024-token sequences and return one row per segment.

    A null or empty text is encoded as just the EOS token. Long texts are split into as many
    segments as needed.
    """
    return packing_report(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("line_dedup", drop_shared_lines),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output as Parquet in the shared folder.

    A stage's output is released once the next one is written, so the folder holds at most two
    copies of the corpus and only the final output remains at the end.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        output_df = materialize_step(partial(stage, spark, docs, sf_dir))
        release(docs)
        docs = output_df
    return docs
