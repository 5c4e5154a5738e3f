"""Trimming, number parsing and case conversion for string columns."""

import re
from enum import Enum

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import btrim, get, lit, lower, regexp_replace, split, when

WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

INTEGER = r"[+-]?\d+"
DECIMAL = r"\s*[+-]?(?:\d++(?:\.\d*+)?|\.\d++)\s*"
NUMERIC = r"\s*[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d{1,4})?\s*"


def strip(text: Column) -> Column:
    """Remove leading and trailing whitespace, including Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def non_empty(text: Column) -> Column:
    return when(text != "", text)


def trim_to_null(text: Column) -> Column:
    """Trim the text, returning null if the result is empty."""
    return non_empty(strip(text))


def matches(text: Column, pattern: str) -> Column:
    """Check whether the entire text matches the regex ``pattern``."""
    return text.rlike(rf"\A(?:{pattern})\z")


def matching(text: Column, pattern: str) -> Column:
    """Return the text if it fully matches the regex ``pattern``, otherwise null."""
    return when(matches(text, pattern), text)


def parse_integer(text: Column) -> Column:
    """Parse an optionally signed integer as a bigint. Anything else, even a decimal, is null."""
    return matching(text, INTEGER).try_cast("bigint")


def parse_double(text: Column) -> Column:
    """Parse numeric text as a double. Returns null for literals such as ``NaN`` and on overflow."""
    number = matching(text, NUMERIC).try_cast("double")
    return when(F.abs(number) < float("inf"), number)


def parse_boolean(
    text: Column, true_values: tuple[str, ...], false_values: tuple[str, ...]
) -> Column:
    """Parse the listed values as booleans, ignoring the text's case. Anything else is null."""
    lowercased = lower(text)
    return when(lowercased.isin(*true_values), True).when(
        lowercased.isin(*false_values), False
    )


def split_once(text: Column, separator: str) -> tuple[Column, Column]:
    """Split the text at the first separator. The second part is null if there is no separator."""
    parts = split(text, re.escape(separator), 2)
    return get(parts, 0), get(parts, 1)


class NameStyle(Enum):
    """Rules for converting camelCase to snake_case. Each regex matches where underscores go."""

    KEEP_ACRONYMS = r"(?<=[a-z0-9])(?=[A-Z])|(?!\A)(?=[A-Z][a-z])"
    SPLIT_CAPITALS = r"(?!\A)(?=[A-Z])"

    def of_name(self, name: str) -> str:
        return re.sub(self.value, "_", name).lower()

    def of_column(self, name: Column) -> Column:
        return lower(regexp_replace(name, self.value, "_"))
