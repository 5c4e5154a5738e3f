"""Helpers for building small test corpora. All generated text is synthetic."""

import random
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "id bytes shard doc hash hashes text_hash n_lines n_dropped keep_runs fingerprint node rows "
    "component_id score label count turn found seeds words item coverage content payload "
    "refers_to pivot distance rank query_id ids pieces start prompt"
).split()


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit(name) for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame of (id, text) rows plus columns that operators must ignore and preserve."""
    return with_conflicting_columns(create_df(spark, "doc_id long, text string", rows))


def random_text(seed: int, n_words: int = 60, alphabet: str = "etaoinshrdlu") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(n_words)
    )


def read_corpus_rows(data_dir: str, table_name: str) -> list[dict]:
    """Return the rows of a corpus table, sorted by its first column."""
    table = pq.read_table(Path(data_dir, f"{table_name}.parquet"))
    return table.sort_by(table.column_names[0]).to_pylist()


def read_files(directory: Path, pattern: str) -> dict[str, bytes]:
    return {path.name: path.read_bytes() for path in sorted(directory.glob(pattern))}
