"""Coerce loosely typed JSON values to declared Spark types.

A converter maps a :class:`Json` value to a column and returns null if conversion fails, so a null
result for a non-null input indicates a failure. There are two rule sets:

``EXACT``
    accepts a value only if it already represents the target type. Keys and cursors need this: an
    id of ``3.7`` must not become record 3.
``LENIENT``
    converts on a best-effort basis: it truncates fractions, coerces any value to a boolean and
    parses every supported timestamp format. A nested value converts completely or becomes null.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace
from datetime import timedelta
from functools import cache
from itertools import chain, count

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    lit,
    lower,
    lpad,
    map_from_arrays,
    map_keys,
    map_values,
    regexp_replace,
    size,
    struct,
    transform,
    unbase64,
    unhex,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    MapType,
    StringType,
    StructType,
    TimestampType,
    UserDefinedType,
    VariantType,
)

from tributary.functions import text, times
from tributary.functions.columns import all_of, let
from tributary.functions.json import Json, convert_values, parse_document

Converter = Callable[[Json], Column]

# Lowercase string representations of booleans used by source systems.
TRUE_WORDS = ("true", "t", "yes", "y", "1")
FALSE_WORDS = ("false", "f", "no", "n", "0")

_BASE64 = r"(?:[A-Za-z0-9+/]{4})*+(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?"
_HEX = r"(?:[0-9A-Fa-f]{2})*+"
_BYTE = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
_BYTE_LIST = rf"\[(?:{_BYTE}(?:,{_BYTE})*+)?\]"


def text_converter(parse: Callable[[Column], Column]) -> Converter:
    """Return a converter that applies ``parse`` to the value's text."""
    return lambda value: parse(value.text)


def as_text(value: Json) -> Column:
    """Return strings unchanged, booleans as ``True`` or ``False``, and the rest as compact JSON."""
    value_text = value.text
    return (
        when(value.is_string, value_text)
        .when(value_text == "true", "True")
        .when(value_text == "false", "False")
        .when(value_text.isNotNull(), value.spelling)
    )


def text_array_converter(path: str) -> Converter:
    """Return a converter that extracts the text at ``path`` from each array element."""

    def convert(value: Json) -> Column:
        return convert_values(
            value.elements, value.element_spellings, lambda x: as_text(x.at(path))
        )

    return convert


def as_object_text(value: Json) -> Column:
    """Return an object as JSON text, or null for any other value."""
    return when(value.is_object, value.text)


def as_truncated_integer(value: Json) -> Column:
    """Truncate a number or decimal string toward zero.

    Plain decimals are not cast through a double, which would lose precision.
    """
    value_text = value.text
    integer_part = regexp_replace(
        value_text, r"\A\s*(?<sign>[+-]?)(\d*)\S*\s*", "${sign}0$2"
    )
    return when(
        text.matches(value_text, text.DECIMAL), integer_part.try_cast("bigint")
    ).when(~value.is_string, text.parse_double(value_text).try_cast("bigint"))


def as_boolean(value: Json) -> Column:
    return text.matching(value.text, "true|false") == "true"


def as_truth(value: Json) -> Column:
    """Return the value's truthiness: false, zero, empty values and ``FALSE_WORDS`` are false."""
    value_text = value.text
    return when(value.is_string, ~lower(value_text).isin("", *FALSE_WORDS)).otherwise(
        ~value_text.isin("false", "0", "0.0", "-0.0", "[]", "{}")
    )


def as_timestamp(value: Json, now: Column | None = None) -> Column:
    """Parse a string in any supported timestamp format, or a number as epoch seconds."""
    seconds = text.matching(value.text, text.NUMERIC).try_cast("decimal(18, 6)")
    return when(value.is_string, times.parse_any_timestamp(value.text, now)).otherwise(
        times.from_epoch(seconds, timedelta(seconds=1))
    )


def as_binary(value: Json) -> Column:
    """Convert a byte array or a string to binary, trying padded base64, then hex, then UTF-8."""
    value_text = value.text
    decoded = (
        when(text.matches(value_text, _BASE64), unbase64(value_text))
        .when(text.matches(value_text, _HEX), unhex(value_text))
        .otherwise(value_text.cast("binary"))
    )
    hex_bytes = transform(
        value.texts, lambda byte: lpad(F.hex(byte.try_cast("int")), 2, "0")
    )
    return when(value.is_string, decoded).when(
        text.matches(value_text, _BYTE_LIST), unhex(array_join(hex_bytes, ""))
    )


def as_variant(value: Json) -> Column:
    return when(~value.is_null, value.value)


def as_parsed_variant(value: Json) -> Column:
    """Convert any JSON value to a variant. Strings are parsed and must contain valid JSON."""
    return when(value.is_string, parse_document(value.text)).otherwise(
        as_variant(value)
    )


def has_fields(value: Json) -> Column:
    return size(value.fields) > 0


@dataclass(frozen=True)
class CoercionRules:
    """The converters that differ between strict and lenient parsing of a source."""

    integer: Converter
    boolean: Converter
    timestamp: Converter
    variant: Converter
    all_or_nothing: bool
    is_struct: Converter = has_fields

    def convert(self, value: Json, data_type: DataType) -> Column:
        match data_type:
            case StringType():
                return as_text(value)
            case IntegralType():
                return self.integer(value).try_cast(data_type.simpleString())
            case DoubleType() | FloatType():
                return text.parse_double(value.text).cast(data_type.simpleString())
            case DecimalType():
                return text.matching(value.text, text.NUMERIC).try_cast(
                    data_type.simpleString()
                )
            case BooleanType():
                return self.boolean(value)
            case DateType():
                return times.parse_any_date(value.text)
            case TimestampType():
                return self.timestamp(value)
            case BinaryType():
                return as_binary(value)
            case VariantType():
                return self.variant(value)
            case StructType():
                return self._struct(value, data_type)
            case ArrayType():
                return self._array(value, data_type)
            case MapType():
                return self._map(value, data_type)
            case UserDefinedType():
                return self.convert(value, data_type.sqlType())
        raise TypeError(f"JSON values cannot be coerced to {data_type.simpleString()}")

    def _whole(
        self, converted: Column, is_complete: Callable[[Column], Column]
    ) -> Column:
        if not self.all_or_nothing:
            return converted
        return let(converted, lambda result: when(is_complete(result), result))

    def _struct(self, value: Json, data_type: StructType) -> Column:
        """Convert an object to a struct, dropping unknown fields. ``{}`` is null by default."""

        def is_complete(result: Column) -> Column:
            return all_of(
                result[field.name].isNotNull()
                | (value[field.name].is_null & lit(field.nullable))
                for field in data_type
            )

        field_cols = [
            self.convert(value[field.name], field.dataType).alias(field.name)
            for field in data_type
        ]
        return when(
            self.is_struct(value), self._whole(struct(*field_cols), is_complete)
        )

    def _array(self, value: Json, data_type: ArrayType) -> Column:
        elements = value.elements
        if data_type.containsNull:
            elements = coalesce(elements, when(~value.is_null, array(value.value)))
        return self._each(elements, data_type.elementType, value.element_spellings)

    def _map(self, value: Json, data_type: MapType) -> Column:
        if data_type.keyType == data_type.valueType == StringType():
            return value.each_field(as_text)
        keys = map_keys(value.fields)
        if not isinstance(data_type.keyType, StringType):
            converted = self._each(keys.cast("array<variant>"), data_type.keyType)
            keys_are_valid = size(array_distinct(array_compact(converted))) == size(
                keys
            )
            keys = when(keys_are_valid, converted)
        values = self._each(
            map_values(value.fields), data_type.valueType, value.field_spellings
        )
        return map_from_arrays(keys, values)

    def _each(
        self, values: Column, data_type: DataType, raw_texts: Column | None = None
    ) -> Column:
        def is_complete(result: Column) -> Column:
            non_null_values = F.filter(values, lambda value: ~Json(value).is_null)
            return size(array_compact(result)) == size(non_null_values)

        raw_texts = raw_texts if _contains_string_type(data_type) else None
        converted = convert_values(
            values, raw_texts, lambda value: self.convert(value, data_type)
        )
        return self._whole(converted, is_complete)


def _contains_string_type(data_type: DataType) -> bool:
    """Return whether the type holds string values, which can expose a value's raw JSON text."""
    match data_type:
        case ArrayType():
            return _contains_string_type(data_type.elementType)
        case MapType():
            return _contains_string_type(data_type.valueType)
        case StructType():
            return any(_contains_string_type(field.dataType) for field in data_type)
        case UserDefinedType():
            return _contains_string_type(data_type.sqlType())
    return isinstance(data_type, StringType)


EXACT = CoercionRules(
    integer=text_converter(text.parse_integer),
    boolean=as_boolean,
    timestamp=text_converter(times.iso_timestamp),
    variant=as_variant,
    all_or_nothing=False,
)
LENIENT = CoercionRules(
    integer=as_truncated_integer,
    boolean=as_truth,
    timestamp=as_timestamp,
    variant=as_parsed_variant,
    all_or_nothing=True,
)


@cache
def _parse_type(ddl: str) -> DataType:
    return DataType.fromDDL(ddl)


@dataclass(frozen=True)
class Field:
    """A column definition for a JSON record.

    ``type`` is a Spark type, a DDL string or a converter. ``path`` is the dot-separated path to
    the value. Without a path, the value is read from ``key``, which defaults to the field name.
    """

    name: str
    type: str | DataType | Converter = "string"
    path: str | None = None
    required: bool = False
    key: str | None = None

    @property
    def source_name(self) -> str:
        return self.path or (self.name if self.key is None else self.key)

    def place(self, record: Json) -> Json:
        return record[self.source_name] if self.path is None else record.at(self.path)

    def column(self, record: Json, rules: CoercionRules = EXACT) -> Column:
        field_type = _parse_type(self.type) if isinstance(self.type, str) else self.type
        if isinstance(field_type, DataType):
            return rules.convert(self.place(record), field_type).alias(self.name)
        return field_type(self.place(record)).alias(self.name)


def fields_from_schema(schema: StructType | str) -> list[Field]:
    """Build fields from a Spark schema, marking ``NOT NULL`` columns as required."""
    schema = _parse_type(schema) if isinstance(schema, str) else schema
    return [
        Field(field.name, field.dataType, required=not field.nullable)
        for field in schema
    ]


def names(fields: Iterable[Field]) -> list[str]:
    return [field.name for field in fields]


def with_unique_names(
    fields: Iterable[Field], reserved_names: Iterable[str]
) -> list[Field]:
    """Rename fields to avoid case-insensitive collisions with each other and ``reserved_names``.

    A colliding name gets the first available suffix, starting at ``_2``. A name that starts with
    two underscores, as internal columns do, is prefixed with ``field``.
    """
    used_names = {name.lower() for name in reserved_names}
    unique_fields = []
    for field in fields:
        base_name = (
            f"field{field.name}"
            if field.name.startswith("__")
            else field.name or "field"
        )
        candidates = chain(
            [base_name], (f"{base_name}_{suffix}" for suffix in count(2))
        )
        name = next(
            candidate for candidate in candidates if candidate.lower() not in used_names
        )
        used_names.add(name.lower())
        unique_fields.append(replace(field, name=name, key=field.source_name))
    return unique_fields


def project(
    record: Json, fields: Iterable[Field], rules: CoercionRules = EXACT
) -> list[Column]:
    """Return one typed column per field."""
    return [field.column(record, rules) for field in fields]
