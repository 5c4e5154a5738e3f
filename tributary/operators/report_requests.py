"""Parse report requests in the web analytics API format: camelCase names and filter expression trees.

A filter expression is plain data, as parsed from JSON. Each node has exactly one of these keys::

    {"andGroup": {"expressions": [...]}}
    {"orGroup": {"expressions": [...]}}
    {"notExpression": {...}}
    {"filter": {"fieldName": "country", "stringFilter": {"matchType": "EXACT", "value": "DE"}}}

``inListFilter``, ``numericFilter``, ``betweenFilter`` or ``emptyFilter`` can be used instead of
``stringFilter``. String comparisons are case-insensitive unless ``caseSensitive`` is set.
"""

import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    contains,
    date_format,
    endswith,
    lit,
    lower,
    startswith,
)

from tributary.functions.columns import all_of
from tributary.functions.text import NameStyle, matches
from tributary.operators.reports import (
    DATE_DIMENSION,
    DIMENSION_COLUMNS,
    METRICS,
    NEW_VS_RETURNING,
    Report,
    Scope,
    dimension_value,
)

# Maps API field names (in snake_case) to internal names where the two differ.
API_NAME_ALIASES = {
    "date": DATE_DIMENSION,
    "screen_page_views": "page_views",
    "average_session_duration": "average_session_seconds",
    "items_added_to_cart": "items_added",
    "advertiser_ad_cost": "ad_cost",
}
ITEM_DIMENSIONS = ("item_id", "item_name")

_TEXT_MATCHES = {
    "EXACT": operator.eq,
    "BEGINS_WITH": startswith,
    "ENDS_WITH": endswith,
    "CONTAINS": contains,
}
_COMPARISONS = {
    "EQUAL": operator.eq,
    "LESS_THAN": operator.lt,
    "LESS_THAN_OR_EQUAL": operator.le,
    "GREATER_THAN": operator.gt,
    "GREATER_THAN_OR_EQUAL": operator.ge,
}


def own_name(name: str) -> str:
    """Return the internal column name for a dimension or metric, given its internal or API name."""
    snake_case_name = NameStyle.KEEP_ACRONYMS.of_name(name)
    return API_NAME_ALIASES.get(snake_case_name, snake_case_name)


def build_report(
    base: Report | None,
    dimensions: Sequence[str] | None = None,
    metrics: Sequence[str] | None = None,
    dimension_filter: Mapping | None = None,
    metric_filter: Mapping | None = None,
) -> Report:
    """Build a custom report, or override the ``base`` preset with the given settings."""
    settings = {"dimensions": dimensions, "metrics": metrics}
    overrides = {
        key: _to_internal_names(names)
        for key, names in settings.items()
        if names is not None
    }
    dimensions, metrics = (
        overrides.get(key, getattr(base, key, ())) for key in settings
    )
    scope = _infer_scope(dimensions, metrics)
    report = (
        replace(base, **overrides, scope=scope)
        if base
        else Report(dimensions, metrics, scope)
    )

    def resolve_metric(name: str) -> Column:
        if name not in metrics:
            raise ValueError(
                f"The filter names {name!r}, which is not a metric of this report"
            )
        return col(name)

    if dimension_filter is not None:
        report = replace(
            report, where=build_filter_condition(dimension_filter, _api_dimension_value)
        )
    if metric_filter is not None:
        report = replace(
            report, having=build_filter_condition(metric_filter, resolve_metric)
        )
    return report


def build_filter_condition(
    expression: Any, resolve_field: Callable[[str], Column]
) -> Column:
    """Convert a filter tree to a condition that is never null, so negating it keeps rows with null values."""
    match list(expression.items()) if isinstance(expression, Mapping) else None:
        case [("andGroup", {"expressions": [*operands]})]:
            return all_of(
                build_filter_condition(expr, resolve_field) for expr in operands
            )
        case [("orGroup", {"expressions": [*operands]})]:
            return reduce(
                operator.or_,
                (build_filter_condition(expr, resolve_field) for expr in operands),
                lit(False),
            )
        case [("notExpression", operand)]:
            return ~build_filter_condition(operand, resolve_field)
        case [("filter", {"fieldName": str(name), **test})] if len(test) == 1:
            return _build_field_predicate(
                resolve_field(own_name(name)), test
            ).eqNullSafe(True)
    raise ValueError(f"Not a filter: {expression!r}")


def _build_field_predicate(column: Column, field_filter: Mapping) -> Column:
    string_col = column.cast("string")
    numeric_col = column.try_cast("double")
    match field_filter:
        case {"stringFilter": {"value": str(expected), **how}}:
            match_type = how.get("matchType", "EXACT")
            normalize_case = _get_case_normalizer(how)
            pattern = expected if how.get("caseSensitive") else f"(?iu){expected}"
            if match_type in _TEXT_MATCHES:
                return _TEXT_MATCHES[match_type](
                    normalize_case(string_col), normalize_case(lit(expected))
                )
            if match_type in ("FULL_REGEXP", "PARTIAL_REGEXP"):
                return (
                    matches(string_col, pattern)
                    if match_type == "FULL_REGEXP"
                    else string_col.rlike(pattern)
                )
        case {"inListFilter": {"values": [*expected], **how}}:
            return _get_case_normalizer(how)(string_col).isin(
                [_get_case_normalizer(how)(lit(str(v))) for v in expected]
            )
        case {"numericFilter": {"operation": str(name), "value": bound}} if (
            name in _COMPARISONS
        ):
            return _COMPARISONS[name](numeric_col, _parse_number(bound))
        case {"betweenFilter": {"fromValue": low, "toValue": high}}:
            return numeric_col.between(_parse_number(low), _parse_number(high))
        case {"emptyFilter": _}:
            return string_col.isNull() | (string_col == "")
    raise ValueError(f"Not a test of a field: {field_filter!r}")


def _get_case_normalizer(match_options: Mapping) -> Callable[[Column], Column]:
    return lit if match_options.get("caseSensitive") else lower


def _parse_number(value: Any) -> float:
    match value:
        case {"int64Value": number} | {"doubleValue": number}:
            return float(number)
    raise ValueError(f"Not a number: {value!r}")


def _api_dimension_value(name: str) -> Column:
    """Return a dimension's value in the API format, which uses ``yyyyMMdd`` for the date."""
    value = dimension_value(name)
    return date_format(value, "yyyyMMdd") if name == DATE_DIMENSION else value


def _to_internal_names(names: Any) -> tuple[str, ...]:
    if not isinstance(names, list | tuple) or not all(
        isinstance(name, str) for name in names
    ):
        raise ValueError(f"Expected a list of names, not {names!r}")
    return tuple(map(own_name, names))


def _infer_scope(dimensions: Sequence[str], metrics: Sequence[str]) -> Scope:
    item_metrics = [
        name for name, metric in METRICS.items() if metric.scopes == (Scope.ITEM,)
    ]
    if {*dimensions, *metrics} & {*ITEM_DIMENSIONS, *item_metrics}:
        return Scope.ITEM
    return (
        Scope.SESSION
        if {*dimensions} & {*DIMENSION_COLUMNS, NEW_VS_RETURNING}
        else Scope.EVENT
    )
