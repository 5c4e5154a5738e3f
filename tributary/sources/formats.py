"""Decoders for JSON-based wire formats: OData envelopes, DICOM tags and positional reports.

Pages may be of any size, provided each record fits within the VARIANT size limit.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    get,
    map_filter,
    posexplode,
    regexp_replace,
    to_variant_object,
    transform,
    trim,
    try_variant_get,
    when,
)

from tributary.functions.coerce import Converter, Field
from tributary.functions.json import Json
from tributary.functions.text import NameStyle, non_empty, parse_double, parse_integer
from tributary.operators.relational import with_columns_evaluated_once
from tributary.sources.payloads import get_page_elements, explode_page_records


def parse_odata_records(pages: DataFrame) -> DataFrame:
    """Explode each page's ``d.results`` or ``d`` array into ``record_no`` and ``record``.

    Protocol fields (prefixed with two underscores) and deferred navigation links are dropped.
    """
    exploded = posexplode(
        coalesce(get_page_elements("d.results"), get_page_elements("d"))
    )
    entries = pages.select("*", exploded.alias("record_no", "record")).drop("page")
    data_fields = map_filter(
        Json("record").fields,
        lambda key, value: ~key.startswith("__")
        & ~Json(value)["__deferred"].is_present,
    )
    cleaned = with_columns_evaluated_once(
        entries, cleaned=to_variant_object(data_fields)
    ).drop("record")
    return cleaned.withColumnRenamed("cleaned", "record").filter(
        col("record").isNotNull()
    )


def get_dicom_tag_values(record: Json, tag: str) -> Json:
    """Return the ``Value`` array of a DICOM tag, matching its hex digits case-insensitively."""
    case_variants = product(
        *(dict.fromkeys([digit.upper(), digit.lower()]) for digit in tag)
    )
    return Json(
        coalesce(*(record["".join(key)]["Value"].value for key in case_variants))
    )


def first_text(values: Json) -> Column:
    return non_empty(values[0].text)


def first_integer(values: Json) -> Column:
    return parse_integer(trim(values[0].text))


def first_number(values: Json) -> Column:
    return parse_double(values[0].text)


def all_texts(values: Json) -> Column:
    return when(values[0].is_present, values.texts)


def person_name(values: Json) -> Column:
    """Return a DICOM person name from a plain string or its first non-empty component group."""
    name = values[0]
    component_groups = [
        name[group].text for group in ("Alphabetic", "Ideographic", "Phonetic")
    ]
    return coalesce(
        *map(non_empty, [when(name.is_string, name.text), *component_groups])
    )


def dicom_tag_field(name: str, tag: str, converter: Converter = first_text) -> Field:
    """Define a field that converts the values of a DICOM tag into the column ``name``."""
    return Field(
        name, lambda record: converter(get_dicom_tag_values(record, tag)), path=""
    )


@dataclass(frozen=True)
class ReportLayout:
    """The dimensions and metrics requested from a reporting API, which define the table schema.

    ``metrics`` maps each metric name to its API type. Column names are converted to snake case,
    and the dimensions form the primary key.
    """

    dimensions: Sequence[str]
    metrics: Mapping[str, str]

    @staticmethod
    def column_name(name: str) -> str:
        return (
            "report_date" if name == "date" else NameStyle.KEEP_ACRONYMS.of_name(name)
        )

    @property
    def key(self) -> tuple[str, ...]:
        return tuple(map(self.column_name, self.dimensions))


def parse_report_rows(
    pages: DataFrame, layout: ReportLayout, passthrough_columns: Sequence[Column | str]
) -> DataFrame:
    """Parse report rows into ``row_no`` and typed columns, using each page's own headers.

    Values that are missing from a short row or cannot be parsed as the metric's type are null.
    """

    def get_header_names(kind: str) -> Column:
        return transform(
            get_page_elements(f"{kind}Headers"),
            lambda header: Json(header)["name"].text,
        )

    def get_values(kind: str) -> Column:
        entries = try_variant_get(
            "record", f"$.{kind}Values", "array<struct<value: string>>"
        )
        return entries["value"]

    def get_cell(kind: str, name: str) -> Column:
        return get(
            f"{kind}_values", array_position(f"{kind}_names", name).cast("int") - 1
        )

    def parse_dimension(name: str) -> Column:
        value = get_cell("dimension", name)
        is_date = name == "date" or name.endswith("Date")
        return (
            regexp_replace(value, r"\A(\d{4})(\d\d)(\d\d)\z", "$1-$2-$3")
            if is_date
            else value
        )

    def parse_metric(name: str) -> Column:
        parse = (
            parse_integer if layout.metrics[name] == "TYPE_INTEGER" else parse_double
        )
        return parse(get_cell("metric", name))

    pages_with_headers = with_columns_evaluated_once(
        pages,
        dimension_names=get_header_names("dimension"),
        metric_names=get_header_names("metric"),
    )
    records = explode_page_records(pages_with_headers, "rows")
    rows = with_columns_evaluated_once(
        records,
        dimension_values=get_values("dimension"),
        metric_values=get_values("metric"),
    )
    return rows.select(
        *passthrough_columns,
        col("record_no").alias("row_no"),
        *(
            parse_dimension(name).alias(layout.column_name(name))
            for name in layout.dimensions
        ),
        *(
            parse_metric(name).alias(layout.column_name(name))
            for name in layout.metrics
        ),
    )
