"""Extract the payload from a multipart HTTP body."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    decode,
    encode,
    get,
    lit,
    regexp_extract,
    regexp_replace,
    size,
    split,
    when,
)

from tributary.functions.columns import let
from tributary.functions.text import non_empty

_BOUNDARY = r'(?i)(?:\A|;)\s*boundary\s*=\s*(?:"([^"]*)"|([^;\s]*))'

# This charset maps each byte to one character, so string functions can split binary data safely.
_BINARY_CHARSET = "ISO-8859-1"


def extract_first_part(content: Column, content_type: Column) -> Column:
    """Return the body of the first part, or all of ``content`` if it has no complete part."""
    boundary = non_empty(
        concat(*(regexp_extract(content_type, _BOUNDARY, group) for group in (1, 2)))
    )
    delimiter = concat(lit("\r\n--"), regexp_replace(boundary, r"\p{Punct}", r"\\$0"))
    message = concat(lit("\r\n"), decode(content, _BINARY_CHARSET))

    def extract_body(sections: Column) -> Column:
        first_part = when(size(sections) == 3, get(sections, 1))
        return get(split(first_part, "\r\n\r\n", 2), 1)

    body = when(boundary.isNotNull(), let(split(message, delimiter, 3), extract_body))
    return coalesce(encode(body, _BINARY_CHARSET), content)
