"""Read exports from folders using Spark's native file readers.

These readers use no Python UDFs and never load a whole file into memory. Compression is detected
from the file extension, and uncompressed JSON Lines files are split across tasks by size.
:func:`scan_large_csv` also splits CSV files, at the cost of a shuffle. Each format has separate
read and parse steps, so a stream can discover new files and decode them per micro-batch.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    array_position,
    col,
    element_at,
    lit,
    lower,
    min_by,
    monotonically_increasing_id,
    nullif,
    replace,
    rtrim,
    size,
    struct,
    transform,
    translate,
    try_element_at,
    url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from tributary.functions.json import Json
from tributary.functions.text import non_empty, strip
from tributary.session import materialize, materialize_step
from tributary.sources.csv_splits import parse_csv_cells
from tributary.sources.payloads import with_parsed_json

Reader = DataFrameReader | DataStreamReader

MAX_COLUMNS = 96
# RFC 4180 quoting. An explicit line separator preserves line breaks inside quoted cells.
_CSV_DIALECT = {"multiLine": True, "escape": '"', "lineSep": "\n"}


def scan_csv(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    max_columns: int = MAX_COLUMNS,
) -> DataFrame:
    """Read a file, folder or glob with :func:`csv_records`, sizing the schema to the widest row."""
    # When a column is pruned, Spark pads short rows. This is fast but loses the raw row text.
    cell_fields = [f"cell_{index} string" for index in range(max_columns + 2)]
    padded = spark.read.option("columnPruning", True).csv(
        path, ", ".join(cell_fields), **_CSV_DIALECT
    )
    [width] = padded.agg(
        F.max(_last_non_empty_position(array(*padded.columns[:-1])))
    ).first()
    return csv_records(
        open_csv(spark.read, path, min(width or 0, max_columns)), columns
    )


def scan_large_csv(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read a file, folder or glob with :func:`large_csv_records`."""
    return large_csv_records(open_lines(spark.read, path), columns)


def scan_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, folder or glob with :func:`parse_json_records`."""
    return parse_json_records(open_lines(spark.read, path))


def open_csv(reader: Reader, path: str, max_columns: int = MAX_COLUMNS) -> DataFrame:
    """Read all rows of each ``file``, including headers, as positional ``cells`` arrays.

    Spark throws and catches an exception for every missing cell, so narrow files are read several
    times faster when ``max_columns`` is close to their actual column count.
    """
    cell_columns = [f"cell_{index}" for index in range(max_columns + 1)]
    schema = ", ".join(f"{name} string" for name in (*cell_columns, "row_text"))
    rows = reader.csv(
        path, schema, columnNameOfCorruptRecord="row_text", **_CSV_DIALECT
    )
    return rows.select(
        _file_path_column(), array(*cell_columns).alias("cells"), "row_text"
    )


def csv_records(opened: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``file``, ``row_no`` and the requested string columns, using each file's own header.

    Headers are lowercased and spaces are replaced with underscores before matching. Empty and
    missing cells are null. ``corrupt_record`` holds the raw text of rows with data beyond the last
    header column, and of all rows in a file whose header exceeds the ``max_columns`` used to read it.
    """
    is_full = element_at("cells", -1).isNotNull()
    cells = F.slice("cells", 1, _last_non_empty_position("cells"))
    trimmed = opened.withColumns({"cells": cells, "is_full": is_full})
    # Each file is read sequentially by a single task, so its header has the lowest row number.
    rows = materialize(trimmed.withColumn("number", monotonically_increasing_id()))
    return _map_cells_to_columns(rows, columns)


def large_csv_records(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Like :func:`csv_records`, but parse :func:`open_lines` output with no size or column limit."""
    rows = materialize_step(lambda: parse_csv_cells(lines))
    return _map_cells_to_columns(rows.withColumn("is_full", lit(False)), columns)


def _map_cells_to_columns(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    header_names = transform(
        min_by("cells", "number"), lambda name: translate(lower(name), " \r\ufeff", "_")
    )
    headers = materialize(
        rows.groupBy("file").agg(
            F.min("number").alias("header_number"),
            header_names.alias("titles"),
            min_by("is_full", "number").alias("is_too_wide"),
        )
    )

    def get_cell(name: str) -> Column:
        position = nullif(array_position("titles", name), lit(0)).cast("int")
        return non_empty(rtrim(try_element_at("cells", position), lit("\r"))).alias(
            name
        )

    extra_text = array_join(F.slice("cells", size("titles") + 1, size("cells")), "")
    is_corrupt = col("is_too_wide") | (strip(extra_text) != "")
    return (
        rows.join(headers, "file")
        .filter("number > header_number")
        .select(
            "file",
            (col("number") - col("header_number") - 1).alias("row_no"),
            *map(get_cell, columns),
            when(is_corrupt, strip(col("row_text"))).alias("corrupt_record"),
        )
    )


def open_lines(reader: Reader, path: str) -> DataFrame:
    """Read each ``line`` with its source ``file`` and the byte offset of its input ``split``."""
    split = col("_metadata.file_block_start").alias("split")
    return reader.text(path, lineSep="\n").select(
        _file_path_column(), split, col("value").alias("line")
    )


def parse_json_records(opened: DataFrame) -> DataFrame:
    """Return ``file``, ``line``, ``record`` and the sort key ``place`` for each non-blank line.

    A line that is not a JSON object has a null ``record`` and is copied to ``corrupt_record``.
    Parsing is separate from reading because Spark's JSON reader ignores anything after the first
    value on a line, and would accept two concatenated records as one.
    """
    sort_key = struct("split", monotonically_increasing_id().alias("row")).alias(
        "place"
    )
    lines = opened.filter(strip(col("line")) != "").select("file", sort_key, "line")
    is_object = Json("record").is_object
    return with_parsed_json(lines, "line", "record").withColumns(
        {
            "record": when(is_object, col("record")),
            "corrupt_record": when(~is_object, col("line")),
        }
    )


def corrupt_records(records: DataFrame) -> DataFrame:
    """Return ``file`` and ``corrupt_record`` for malformed rows."""
    return records.select("file", "corrupt_record").dropna()


def get_path_segment(file_path: Column | str, from_end: int = 1) -> Column:
    """Return a URL-decoded path segment, counting from the end. Defaults to the file name."""
    encoded_segment = element_at(F.split(file_path, "/"), -from_end)
    return url_decode(replace(encoded_segment, lit("+"), lit("%2B")))


def _last_non_empty_position(cells: Column | str) -> Column:
    positions = transform(
        cells, lambda cell, index: when(cell.isNotNull(), index + 1).otherwise(0)
    )
    return array_max(positions)


def _file_path_column() -> Column:
    return col("_metadata.file_path").alias("file")
