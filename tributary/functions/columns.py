"""Small building blocks for column expressions."""

import json
from collections.abc import Callable, Iterable, Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    call_function,
    col,
    from_json,
    get,
    lit,
    pmod,
    sequence,
    transform,
    when,
)


def quoted(name: str) -> str:
    """Quote a name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Return the top-level column with this exact name, even if it contains dots or backticks."""
    return col(quoted(name))


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions, lit(True))


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once however often it is referenced."""
    return transform(array(value), lambda x: func(x))[0]


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    value = col(value) if isinstance(value, str) else value
    return when(F.abs(value) < float("inf"), value)


def floor_div(value: Column, divisor: int | Column) -> Column:
    """Divide integers, rounding toward negative infinity. Exact over the whole bigint range."""
    divisor = lit(divisor)
    return call_function("div", value - pmod(value, divisor), divisor)


def inclusive_range(start: Column, end: Column) -> Column:
    """Return the integers from ``start`` to ``end`` inclusive.

    If ``start > end``, the result is null rather than a descending sequence.
    """
    return when(start <= end, sequence(start, end))


def matching_condition_names(conditions: dict[str, Column]) -> Column:
    """Return a sorted array of the names of the conditions that are true."""
    name_cols = [when(conditions[name], lit(name)) for name in sorted(conditions)]
    return array_compact(array(*name_cols).cast("array<string>"))


def lookup(
    mapping: Mapping[int, int], key: Column, value_type: str = "bigint"
) -> Column:
    """Look up ``key`` in a small integer mapping, returning null if it is missing.

    The mapping is embedded in the query plan as a single literal.
    """
    map_literal = from_json(lit(json.dumps(mapping)), f"map<string, {value_type}>")
    return map_literal[key.cast("string")]


def bisect_right(sorted_array: Column, size: int, key: Column) -> Column:
    """Count the values ``<= key`` in a sorted array of length ``size`` using binary search."""
    steps = array(*(lit(1 << bit) for bit in range(size.bit_length(), -1, -1)))

    def advance(rank: Column, step: Column) -> Column:
        return when(get(sorted_array, rank + step - 1) <= key, rank + step).otherwise(
            rank
        )

    return aggregate(steps, lit(0), advance)
