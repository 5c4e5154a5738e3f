"""Dynamic schemas loaded from a source's field catalog."""

import json
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tributary.functions.coerce import Field

MAX_CATALOG_FIELDS = 100_000


def _string_struct(*names: str) -> StructType:
    return StructType([StructField(name, StringType()) for name in names])


# Spark types for CRM type names. All other types, including dates and times, remain strings.
CRM_TYPES: dict[str, DataType] = {
    "integer": LongType(),
    "bigint": LongType(),
    "double": DoubleType(),
    "currency": DoubleType(),
    "percent": DoubleType(),
    "boolean": BooleanType(),
    "lookup": _string_struct("id", "name", "email"),
    "ownerlookup": _string_struct("id", "name", "email"),
    "multiselectpicklist": ArrayType(StringType()),
    "subform": ArrayType(_string_struct("id")),
    "jsonobject": MapType(StringType(), StringType()),
}
# Spark types for the non-string OData primitive types.
ODATA_TYPES: dict[str, DataType] = {
    **dict.fromkeys(
        ("Edm.Byte", "Edm.SByte", "Edm.Int16", "Edm.Int32", "Edm.Int64"), LongType()
    ),
    **dict.fromkeys(("Edm.Single", "Edm.Double", "Edm.Decimal"), DoubleType()),
    **dict.fromkeys(("Edm.DateTime", "Edm.DateTimeOffset"), TimestampType()),
    "Edm.Boolean": BooleanType(),
    "Edm.Binary": BinaryType(),
}


@dataclass(frozen=True)
class Catalog:
    """The declared fields of each feed."""

    spark: SparkSession
    fields: dict[str, list[Field]]

    @classmethod
    def load(
        cls, catalog_df: DataFrame, type_mapping: Mapping[str, DataType] = CRM_TYPES
    ) -> "Catalog":
        """Collect a field catalog to the driver, with a size limit. It is needed to build query plans."""
        rows = catalog_df.take(MAX_CATALOG_FIELDS + 1)
        if len(rows) > MAX_CATALOG_FIELDS:
            raise ValueError(
                f"A field catalogue cannot exceed {MAX_CATALOG_FIELDS} fields"
            )
        fields = defaultdict(dict)
        for row in sorted(rows, key=lambda row: row.field_id):
            data_type = type_mapping.get(row.data_type, StringType())
            field = Field(row.field_name, data_type, required=bool(row.is_required))
            fields[row.feed][row.field_name] = field
        return cls(
            catalog_df.sparkSession,
            {feed: list(by_name.values()) for feed, by_name in fields.items()},
        )

    def lists(self, **columns: Callable[[Field], Iterable[str]]) -> DataFrame:
        """Return one row per ``feed``, with an array column for each function in ``columns``.

        Each array is the result of flat-mapping the function over the feed's fields. The size limit
        in :meth:`load` makes the result safe to broadcast.
        """
        rows = [
            {"feed": feed}
            | {
                name: [value for field in fields for value in extract(field)]
                for name, extract in columns.items()
            }
            for feed, fields in self.fields.items()
        ]
        fields_ddl = ", ".join(
            ["feed: string", *(f"{name}: array<string>" for name in columns)]
        )
        rows_literal = from_json(lit(json.dumps(rows)), f"array<struct<{fields_ddl}>>")
        return self.spark.range(0, 1, 1, 1).select(inline(rows_literal))


def declared_paths(field: Field) -> list[str]:
    """Return the dotted paths of a field and all of its nested fields."""

    def collect_paths(path: str, data_type: DataType) -> list[str]:
        if isinstance(data_type, ArrayType):
            return collect_paths(path, data_type.elementType)
        paths = [path]
        for nested_field in data_type if isinstance(data_type, StructType) else ():
            paths += collect_paths(f"{path}.{nested_field.name}", nested_field.dataType)
        return paths

    return collect_paths(field.name, field.type)
