"""Decode downloaded files, stored as bytes in a ``content`` column, into rows.

Each decoder takes a DataFrame, so it works with both landed exports and Spark's ``binaryFile``
source, in batch or streaming mode. Python only unpacks formats that Spark cannot read from a
column; type conversion and later steps use column expressions. For CSV and JSON Lines files stored
in folders, prefer :mod:`tributary.sources.folders`.
"""

import csv
import io
import zipfile
import zlib
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, ltrim, posexplode, split, when

from tributary.functions.json import Json
from tributary.functions.text import strip
from tributary.sources.json_stream import InvalidJsonError, JsonStreamReader
from tributary.sources.payloads import with_parsed_json
from tributary.sources.unpack import (
    get_file_column_name,
    open_binary_stream,
    flat_map_column,
)

_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    EOFError,
    OSError,
    RuntimeError,
    ValueError,
)


def parse_csv_rows(files: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse CSV files, each with its own header, into ``row_no`` and the requested string columns.

    Headers are lowercased and spaces are replaced with underscores before matching. Empty and
    missing cells are null.
    """

    def parse_file(content: bytes | None) -> Iterator[tuple]:
        csv.field_size_limit(max(len(content or b""), csv.field_size_limit()))
        reader = csv.reader(
            io.TextIOWrapper(
                open_binary_stream(content), "utf-8-sig", "replace", newline=""
            )
        )
        header = [name.lower().replace(" ", "_") for name in next(reader, [])]
        for row_no, row in enumerate(reader):
            cells = dict(zip(header, row, strict=False))
            yield row_no, *(cells.get(column) or None for column in columns)

    schema = ", ".join(["row_no int", *(f"`{name}` string" for name in columns)])
    return flat_map_column(files, "content", parse_file, schema)


def parse_json_lines(files: DataFrame) -> DataFrame:
    """Return ``line_no``, ``line`` and the parsed ``record`` for each non-blank line.

    ``record`` is null if the line is not a JSON object, so callers can count invalid lines.
    """
    text = ltrim(col("content").cast("string"), lit("\ufeff"))
    lines = (
        files.select("*", posexplode(split(text, "\n")).alias("line_no", "line"))
        .drop("content")
        .filter(strip(col("line")) != "")
    )
    parsed = with_parsed_json(lines, "line", "record")
    return parsed.withColumn("record", when(Json("record").is_object, col("record")))


def parse_zipped_json(files: DataFrame, array: str) -> DataFrame:
    """Explode the top-level ``array`` in the first JSON member of each ZIP archive.

    Each row has ``element_no``, the parsed ``element`` and its raw ``text``. The member is
    decompressed and parsed incrementally, so it may be of any size. If the archive is unreadable or
    that member is missing, invalid or lacks the array, a single ``error`` row is returned for it.
    """
    parse_archive = partial(zipped_elements, array=array)
    elements = flat_map_column(
        files,
        get_file_column_name(files),
        parse_archive,
        "element_no int, text string, error string",
    )
    return with_parsed_json(elements, "text", "element")


def zipped_elements(file: bytes | str | None, array: str) -> Iterator[tuple]:
    """Yield ``(element_no, text, error)`` rows for one archive.

    The member is decompressed twice so that it is fully validated before any element is emitted.
    """

    def iter_arrays(member: zipfile.ZipInfo) -> Iterator[Iterator[str] | None]:
        with io.TextIOWrapper(archive.open(member), "utf-8-sig", newline="") as text:
            yield from JsonStreamReader(text).arrays(array)

    with open_binary_stream(file) as stream:
        try:
            archive = zipfile.ZipFile(stream)
            members = [
                info for info in archive.infolist() if info.filename.endswith(".json")
            ][:1]
            is_array = [
                value is not None for member in members for value in iter_arrays(member)
            ]
        except (InvalidJsonError, RecursionError):
            yield None, None, "invalid JSON"
        except _ARCHIVE_ERRORS as error:
            yield None, None, f"unreadable archive: {error}"
        else:
            if is_array[-1:] != [True]:
                yield None, None, f"no {array}" if members else "no JSON member"
                return
            # If the key is duplicated, use its last occurrence.
            for elements in islice(
                iter_arrays(members[0]), len(is_array) - 1, len(is_array)
            ):
                yield from (
                    (element_no, text, None) for element_no, text in enumerate(elements)
                )
