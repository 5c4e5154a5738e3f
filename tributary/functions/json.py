"""Query JSON documents stored as variants.

A variant preserves the type of every value, which parsing with a fixed schema loses: it
distinguishes ``12`` from ``"12"`` and a missing field from an explicit null.
"""

from collections.abc import Callable
from dataclasses import dataclass
from enum import Enum, auto

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    coalesce,
    concat,
    concat_ws,
    element_at,
    exists,
    flatten,
    from_json,
    json_array_length,
    lit,
    map_entries,
    map_from_entries,
    map_keys,
    octet_length,
    raise_error,
    regexp_extract_all,
    regexp_replace,
    schema_of_variant,
    size,
    struct,
    transform,
    transform_values,
    try_parse_json,
    try_variant_get,
    when,
    zip_with,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

from tributary.functions.columns import let

# Spark limits a variant to 128 MiB, and a variant can be several times larger than its JSON text.
SURELY_FITS_BYTES = 16 << 20

# An arbitrary sentinel that never occurs in source data, used to mark positions in JSON text.
_NUMBER_MARKER = "k7Qz1vXe9Rw4"
_NEXT_NUMBER_PATTERN = r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)(-?\d[\d.eE+-]*+)'


@dataclass(frozen=True, eq=False)
class Json:
    """A node in a JSON document, addressed by path: ``Json("record")["user"]["login"].text``.

    Accessors return null, or false, if the value is missing or has the wrong type. ``source`` is
    the JSON text the document was parsed from, for callers that need a value's raw text.
    """

    document: Column | str
    path: str = "$"
    source: Column | str | None = None
    keys: tuple[str, ...] = ()

    def __getitem__(self, step: str | int) -> "Json":
        if isinstance(step, int):
            return Json(self.document, f"{self.path}[{step}]")
        if "'" in step:
            return Json(self.fields[step], "$", self.source, (*self.keys, step))
        return Json(
            self.document, f"{self.path}['{step}']", self.source, (*self.keys, step)
        )

    def at(self, dotted_path: str) -> "Json":
        """Return the node at a dot-separated path. An empty path returns this node."""
        node = self
        for key in dotted_path.split(".") if dotted_path else ():
            node = node[key]
        return node

    def _as(self, data_type: str) -> Column:
        return try_variant_get(self.document, self.path, data_type)

    @property
    def value(self) -> Column:
        return self._as("variant")

    @property
    def text(self) -> Column:
        """The value as text: strings unchanged, JSON null as null, and anything else as JSON."""
        return self._as("string")

    @property
    def spelling(self) -> Column:
        """Like :attr:`text`, but with the key order and number formatting of ``source``, if set.

        A variant sorts keys and drops trailing zeros from numbers. Integers, such as most IDs,
        have only one representation, so the source is not reparsed for them.
        """
        if self.source is None:
            return self.text
        if not self.keys:
            return coalesce(self.source, self.text)
        raw_text = _unquote_numbers(
            _parse_preserving_numbers(self.source, self.keys, StringType())
        )
        return coalesce(when(~self._has_one_spelling, raw_text), self.text)

    @property
    def _has_one_spelling(self) -> Column:
        # 2.0 also renders as 2, but its type is decimal. Zero may have been written as -0.
        is_integer = schema_of_variant(self.value) == "BIGINT"
        return self.text.rlike(r"\A-?[1-9]") & is_integer

    @property
    def element_spellings(self) -> Column | None:
        """The raw text of each element, or of a non-array value. None without ``source``."""
        if self.source is None:
            return None
        raw_elements = extract_raw_elements(self.source, *self.keys)
        return when(self.is_array, raw_elements).otherwise(array(self.spelling))

    @property
    def field_spellings(self) -> Column | None:
        """The raw text of each field value, in :attr:`fields` order. None without ``source``."""
        if self.source is None:
            return None
        raw_fields = extract_raw_fields(self.source, *self.keys)
        keys = map_keys(self.fields)
        return let(
            raw_fields, lambda raw_by_key: transform(keys, lambda key: raw_by_key[key])
        )

    @property
    def elements(self) -> Column:
        return self._as("array<variant>")

    @property
    def texts(self) -> Column:
        """The :attr:`text` of each element of an array."""
        return self._as("array<string>")

    @property
    def fields(self) -> Column:
        return self._as("map<string, variant>")

    def each_field(self, convert: Callable[["Json"], Column]) -> Column:
        """Convert an object's values into a map, preserving each value's :attr:`spelling`."""
        if self.source is None:
            return transform_values(self.fields, lambda _, value: convert(Json(value)))

        def convert_fields(raw_by_key: Column) -> Column:
            return transform_values(
                self.fields,
                lambda key, value: convert(Json(value, source=raw_by_key[key])),
            )

        return let(extract_raw_fields(self.source, *self.keys), convert_fields)

    @property
    def is_present(self) -> Column:
        """Whether the path exists, even if its value is a JSON null."""
        return self.value.isNotNull()

    @property
    def is_null(self) -> Column:
        """Whether the path is missing or its value is a JSON null."""
        return self.text.isNull()

    @property
    def is_object(self) -> Column:
        return self._as("struct<>").isNotNull()

    @property
    def is_array(self) -> Column:
        return self._as("array<struct<>>").isNotNull()

    @property
    def is_string(self) -> Column:
        # Strings are the only JSON values that can be cast to binary.
        return self._as("binary").isNotNull()

    def or_else(self, fallback: "Json") -> "Json":
        """Return this node if it is present, even as a JSON null, and ``fallback`` otherwise."""
        return Json(coalesce(self.value, fallback.value))


def convert_values(
    values: Column, raw_texts: Column | None, convert: Callable[[Json], Column]
) -> Column:
    """Apply ``convert`` to each variant in an array.

    ``raw_texts`` is evaluated once, or not at all if every value is a string.
    """
    if raw_texts is None:
        return transform(values, lambda value: convert(Json(value)))
    needs_raw_text = exists(values, lambda value: ~Json(value).is_string)
    sources = coalesce(when(needs_raw_text, raw_texts), array())
    return zip_with(
        values, sources, lambda value, source: convert(Json(value, source=source))
    )


def is_json(text: Column) -> Column:
    """Check that text of any size is exactly one JSON value, without materializing the value.

    Spark's parsers stop after the first value. Trailing content that is valid inside an array is a
    syntax error inside an object, and vice versa, so the text must parse in both contexts.
    """
    array_length = json_array_length(concat(lit("["), text, lit("]")))
    object_text = concat(lit('{"value":'), text, lit(f',"{_NUMBER_MARKER}":true}}'))
    strict_options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    parsed_object = from_json(object_text, f"{_NUMBER_MARKER} boolean", strict_options)
    return array_length.eqNullSafe(1) & parsed_object[_NUMBER_MARKER].eqNullSafe(True)


def parse_if_fitting(text: Column) -> Column:
    """Parse ``text`` as a variant, returning null if it is invalid JSON or exceeds the size limit.

    The text is parsed as the first element of an array and accepted only if a sentinel is the
    second. This rejects trailing content, such as two concatenated records.
    """

    def unwrap(wrapped: Column) -> Column:
        return when(Json(wrapped)[1].text == _NUMBER_MARKER, Json(wrapped)[0].value)

    return let(
        try_parse_json(concat(lit("["), text, lit(f',"{_NUMBER_MARKER}"]'))), unwrap
    )


def is_large_json(text: Column) -> Column:
    """Check whether text rejected by :func:`parse_if_fitting` is valid but oversized JSON."""
    return when(octet_length(text) > SURELY_FITS_BYTES, is_json(text)).otherwise(False)


def raise_too_large() -> Column:
    return raise_error(
        "A valid JSON document is too large to parse whole; land it in pages"
    )


def parse_document(text: Column) -> Column:
    """Parse ``text`` as a variant, returning null for invalid JSON of any size.

    A valid document that is too large for a variant raises an error, so that it is not mistaken
    for a malformed one.
    """
    return coalesce(
        parse_if_fitting(text), when(is_large_json(text), raise_too_large())
    )


def extract_elements(text: Column | str, *keys: str) -> Column:
    """Parse the array at ``keys`` element by element, from valid JSON text of any size.

    Returns null if there is no such array. An element too large for a variant raises an error.
    """
    is_array = _parse_at_path(text, keys, ArrayType(StringType())).isNotNull()
    return when(
        is_array, _parse_at_path(text, keys, ArrayType(VariantType()), mode="FAILFAST")
    )


def extract_text(text: Column | str, *keys: str) -> Column:
    """Extract the :attr:`Json.text` at ``keys`` from valid JSON text of any size."""
    return Json(_parse_at_path(text, keys, VariantType())).text


def extract_raw_elements(source: Column | str, *keys: str) -> Column:
    """Extract the raw text (:attr:`Json.spelling`) of each element of the array at ``keys``."""
    return transform(
        _parse_preserving_numbers(source, keys, ArrayType(StringType())),
        _unquote_numbers,
    )


def extract_raw_fields(source: Column | str, *keys: str) -> Column:
    """Extract the object at ``keys`` as a map from key to raw text (:attr:`Json.spelling`).

    For duplicate keys, the last value is kept.
    """

    def deduplicate_keys(fields: Column) -> Column:
        keys = map_keys(fields)
        entries = map_entries(fields)

        def is_last_occurrence(entry: Column, index: Column) -> Column:
            return ~array_contains(F.slice(keys, index + 2, size(keys)), entry["key"])

        has_duplicates = size(array_distinct(keys)) < size(keys)
        return when(
            has_duplicates, map_from_entries(F.filter(entries, is_last_occurrence))
        ).otherwise(fields)

    fields = _parse_preserving_numbers(
        source, keys, MapType(StringType(), StringType())
    )
    return transform_values(
        let(fields, deduplicate_keys), lambda _, value: _unquote_numbers(value)
    )


def _parse_preserving_numbers(
    source: Column | str, keys: tuple[str, ...], data_type: DataType
) -> Column:
    """Parse the value at ``keys``, quoting and marking numbers so Spark cannot reformat them."""
    return _parse_at_path(
        regexp_replace(source, _NEXT_NUMBER_PATTERN, f'$1"{_NUMBER_MARKER}$2"'),
        keys,
        data_type,
    )


def _parse_at_path(
    text: Column | str, keys: tuple[str, ...], data_type: DataType, **options: str
) -> Column:
    for key in reversed(keys):
        data_type = StructType().add(key, data_type)
    value = from_json(text, data_type, {"maxStringLen": str(2**31 - 1), **options})
    for key in keys:
        value = value.getField(key)
    return value


def _unquote_numbers(text: Column) -> Column:
    return regexp_replace(text, rf'"{_NUMBER_MARKER}([^"]*)"|\A{_NUMBER_MARKER}', "$1")


class ArrayMode(Enum):
    """How arrays are handled when traversing a document."""

    NUMBERED = auto()  # Visit each element and append its index to the path.
    TRANSPARENT = auto()  # Visit each element under the array's own path.
    CLOSED = auto()  # Treat the array as a leaf value.


def nodes(document: Column, text: Column, array_mode: ArrayMode) -> Column:
    """Flatten a document into an array of ``struct<path, value>``, one per node at any depth.

    Paths are dot-separated; the root comes first, with a null path. The traversal is breadth-first
    and descends one level per opening bracket in ``text``, the document's JSON text. The bracket
    count is an upper bound on the depth, and iterations after an empty level are no-ops.
    """

    def make_node(path: Column, value: Column) -> Column:
        return struct(path.alias("path"), value.alias("value"))

    def get_children(parent: Column) -> Column:
        path = parent["path"]
        parent_json = Json(parent["value"])

        def make_field_node(entry: Column) -> Column:
            return make_node(concat_ws(".", path, entry["key"]), entry["value"])

        def make_element_node(value: Column, index: Column) -> Column:
            indexed_path = concat_ws(".", path, index.cast("string"))
            return make_node(
                indexed_path if array_mode is ArrayMode.NUMBERED else path, value
            )

        field_nodes = transform(map_entries(parent_json.fields), make_field_node)
        if array_mode is ArrayMode.CLOSED:
            return field_nodes
        return coalesce(field_nodes, transform(parent_json.elements, make_element_node))

    def append_next_level(levels: Column, _bracket: Column) -> Column:
        current_level = element_at(levels, -1)
        next_level = flatten(array_compact(transform(current_level, get_children)))
        return when(size(current_level) == 0, levels).otherwise(
            array_append(levels, next_level)
        )

    initial_levels = array(array(make_node(lit(None).cast("string"), document)))
    levels = initial_levels.cast("array<array<struct<path: string, value: variant>>>")
    brackets = regexp_extract_all(text, lit(r"[\[{]"), 0)
    return flatten(aggregate(brackets, levels, append_next_level))
