"""Unnest, rename and clean records."""

from collections.abc import Callable, Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    collect_set,
    concat_ws,
    create_map,
    inline,
    map_entries,
    map_filter,
    parse_json,
    posexplode,
    posexplode_outer,
    size,
    sort_array,
    struct,
    transform,
    transform_values,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from tributary.functions.columns import all_of, named
from tributary.functions.json import ArrayMode, Json, nodes, extract_raw_fields
from tributary.functions.text import NameStyle, non_empty


def explode_children(
    df: DataFrame, parent: Json, name: str, *, outer: bool = False
) -> DataFrame:
    """Explode a JSON array into the variant column ``name`` and its position ``<name>_no``.

    All other columns are preserved, so calls can be chained to any depth. With ``outer``, rows
    without children are kept, with nulls in the new columns.
    """
    explode = posexplode_outer if outer else posexplode
    return df.select("*", explode(parent.elements).alias(f"{name}_no", name))


def explode_links(
    df: DataFrame, links_col: str, keep_cols: Sequence[Column | str]
) -> DataFrame:
    """Explode an array or map of ``(rel, href)`` entries, dropping those with a null ``href``."""
    entries = col(links_col)
    if isinstance(df.schema[links_col].dataType, MapType):
        entries = map_entries(entries)
    exploded = df.select(*keep_cols, inline(entries).alias("rel", "href"))
    return exploded.filter(col("href").isNotNull())


def union_references(
    df: DataFrame,
    primary_id_col: str,
    other_ids_col: str,
    keep_cols: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Explode each row into its distinct non-empty referenced ids, with a ``relationship_type``."""
    primary_id = col(primary_id_col)
    ids = array_union(array(primary_id), coalesce(other_ids_col, array()))
    relationship_type = when(col(output_col) == primary_id, "primary").otherwise(
        "referenced"
    )
    return (
        df.withColumn(output_col, F.explode(ids))
        .filter(col(output_col) != "")
        .select(*keep_cols, output_col, relationship_type.alias("relationship_type"))
    )


def build_junction_table(
    parents: DataFrame, children: DataFrame, parent_id: str, child_id: str
) -> DataFrame:
    """Return children with a matching parent, keyed by ``junction_id`` (``<parent id>_<child id>``)."""
    matched = children.join(
        parents.select(parent_id).distinct(), parent_id, "left_semi"
    )
    return matched.filter(col(child_id).isNotNull()).withColumn(
        "junction_id", concat_ws("_", parent_id, child_id)
    )


def collect_association_arrays(
    edges: DataFrame, owner_col: str, id_cols: Mapping[str, str]
) -> DataFrame:
    """Collect sorted arrays of distinct ids per owner. Arrays may be empty but are never null.

    ``id_cols`` maps each output column to the column of ``edges`` that holds its ids. Sets are
    partially aggregated before the shuffle, so an owner's cost scales with its array sizes rather
    than its edge count.
    """
    id_arrays = [
        sort_array(collect_set(id_col)).alias(name) for name, id_col in id_cols.items()
    ]
    return edges.groupBy(owner_col).agg(*id_arrays)


def custom_properties(
    json_text: Column, field_name: str, standard_keys: Collection[str]
) -> Column:
    """Extract the top-level object ``field_name`` as a map, without nulls or ``standard_keys``.

    Strings are unquoted. Other values are compact JSON that preserves the source's key order and
    number formatting.
    """
    custom = map_filter(
        extract_raw_fields(json_text, field_name),
        lambda key, value: ~key.isin(*standard_keys) & value.isNotNull(),
    )
    return coalesce(custom, create_map())


def format_key_value_pairs(properties: Column | str) -> Column:
    """Format a string map as a sorted array of ``key=value`` strings."""
    entries = map_entries(properties)
    return sort_array(
        transform(entries, lambda entry: concat_ws("=", entry["key"], entry["value"]))
    )


def flatten_to_paths(
    df: DataFrame, json_col: str, keep_cols: Sequence[str]
) -> DataFrame:
    """Flatten a JSON document to one row per leaf, with a dotted ``path`` and a variant ``value``.

    Arrays are treated as leaves and are not exploded. Nulls are dropped.
    """
    document = col(json_col)
    nodes_df = df.select(
        *keep_cols, inline(nodes(parse_json(document), document, ArrayMode.CLOSED))
    )
    return nodes_df.filter(~Json("value").is_object & ~Json("value").is_null)


def normalize_names(
    df: DataFrame, style: NameStyle = NameStyle.KEEP_ACRONYMS
) -> DataFrame:
    """Recursively rename columns and struct fields. Map keys are data and are left unchanged.

    Sibling fields whose normalized names would collide keep their original names.
    """

    def rename_fields(data_type: DataType) -> DataType:
        match data_type:
            case StructType():
                names = [style.of_name(field.name) for field in data_type]
                field_specs = [
                    (
                        name if names.count(name) == 1 else field.name,
                        rename_fields(field.dataType),
                    )
                    for name, field in zip(names, data_type, strict=True)
                ]
                return StructType([StructField(*spec) for spec in field_specs])
            case ArrayType():
                return ArrayType(rename_fields(data_type.elementType))
            case MapType():
                return MapType(data_type.keyType, rename_fields(data_type.valueType))
        return data_type

    return df.select(struct("*").cast(rename_fields(df.schema)).alias("row")).select(
        "row.*"
    )


def nullify_empty(df: DataFrame, *, strings: bool = True) -> DataFrame:
    """Recursively replace empty values in a typed DataFrame with null.

    This covers empty maps, structs whose fields are all null (the result of applying a schema to
    ``{}``) and, unless ``strings`` is false, empty strings.
    """

    def make_nullifier(data_type: DataType) -> Callable[[Column], Column]:
        return lambda value: nullify(value, data_type)

    def nullify(value: Column, data_type: DataType) -> Column:
        match data_type:
            case StringType() if strings:
                return non_empty(value)
            case ArrayType():
                return transform(value, make_nullifier(data_type.elementType))
            case MapType():
                entries = transform_values(
                    value, lambda _, v: nullify(v, data_type.valueType)
                )
                return when(size(value) > 0, entries)
            case StructType():
                is_empty = all_of(value[field.name].isNull() for field in data_type)
                fields = [
                    nullify(value[field.name], field.dataType).alias(field.name)
                    for field in data_type
                ]
                return when(~is_empty, struct(*fields))
        return value

    return df.select(
        *(
            nullify(named(field.name), field.dataType).alias(field.name)
            for field in df.schema
        )
    )
