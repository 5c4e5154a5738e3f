"""Cast raw JSON records to a declared schema and apply an error policy to invalid records."""

from collections.abc import Sequence
from enum import StrEnum

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    assert_true,
    col,
    concat,
    lit,
    size,
    struct,
)

from tributary.functions.coerce import (
    LENIENT,
    Field,
    CoercionRules,
    project,
    with_unique_names,
)
from tributary.functions.columns import named, matching_condition_names
from tributary.functions.json import Json
from tributary.operators.relational import with_columns_evaluated_once

FAILED_FIELDS_COLUMN = "failed"


class OnError(StrEnum):
    FAIL = "fail"  # Fail the job.
    NULL = "null"  # Keep the row, with nulls in the invalid fields.
    QUARANTINE = "quarantine"  # Exclude the row from the output.


def conform(
    df: DataFrame,
    record: Json,
    fields: Sequence[Field],
    keep: Sequence[str] = (),
    rules: CoercionRules = LENIENT,
) -> DataFrame:
    """Return the ``keep`` columns, one typed column per field, and ``FAILED_FIELDS_COLUMN``.

    ``FAILED_FIELDS_COLUMN`` is a sorted array of the source fields that could not be cast or that
    are required but missing. Their typed columns are null. Fields with colliding names are renamed
    by :func:`with_unique_names`.
    """
    fields = with_unique_names(fields, [*keep, FAILED_FIELDS_COLUMN])
    typed_df = with_columns_evaluated_once(
        df, __typed=struct(*project(record, fields, rules))
    )
    failures = {}
    for field in fields:
        is_null = col("__typed")[field.name].isNull()
        is_invalid = (
            is_null if field.required else is_null & ~field.place(record).is_null
        )
        failures[field.source_name] = is_invalid
    return typed_df.select(
        *map(named, keep),
        "__typed.*",
        matching_condition_names(failures).alias(FAILED_FIELDS_COLUMN),
    )


def failing(conformed_df: DataFrame) -> DataFrame:
    """Filter the output of :func:`conform` to rows with at least one invalid field."""
    return conformed_df.filter(size(FAILED_FIELDS_COLUMN) > 0)


def apply_error_policy(conformed_df: DataFrame, on_error: OnError | str) -> DataFrame:
    """Keep, drop or fail on invalid rows from :func:`conform`, according to ``on_error``."""
    is_valid = size(FAILED_FIELDS_COLUMN) == 0
    match OnError(on_error):
        case OnError.NULL:
            return conformed_df
        case OnError.QUARANTINE:
            return conformed_df.filter(is_valid)
        case OnError.FAIL:
            message = concat(
                lit("Fields do not conform: "), array_join(FAILED_FIELDS_COLUMN, ", ")
            )
            return conformed_df.filter(assert_true(is_valid, message).isNull())
