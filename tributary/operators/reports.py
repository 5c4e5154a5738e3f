"""Web analytics reports: metrics grouped by dimensions, computed from raw visitor events.

A report aggregates *facts*, which are events, sessions or cart items. Only the columns required by
the requested metrics are read, and events are sessionized only when the report needs sessions.
"""

from dataclasses import dataclass, replace
from datetime import UTC, date, datetime, time, timedelta
from enum import StrEnum
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    inline,
    lit,
    posexplode,
    when,
)

from tributary.functions.columns import finite_or_null
from tributary.functions.times import DAY, seconds_between, time_bucket, utc_date
from tributary.operators.relational import union_all
from tributary.operators.sessions import (
    SESSION_GAP,
    VISITOR_KEY,
    is_in_period,
    build_event_fragments,
    get_events_with_session_context,
    build_first_visit_fragments,
    is_engaged,
    number_sessions,
)
from tributary.session import materialize

MAX_DIMENSIONS = 9
MAX_METRICS = 10


class Scope(StrEnum):
    """The grain at which a report's dimensions are evaluated."""

    EVENT = "event"  # Per event. A session is counted in every row that includes one of its events.
    SESSION = "session"  # Per session, using the attributes of its first event.
    ITEM = "item"  # Per item in an event's cart.


@dataclass(frozen=True)
class Metric:
    """A SQL aggregate over facts, and the per-event measure it reads, if any.

    Whether two events share a session depends only on the events between them, so session counts
    need only the report's date range. Metrics on session attributes set ``needs_whole_sessions``.
    """

    aggregate: str
    measure: str | None = None
    scopes: tuple[Scope, ...] = (Scope.EVENT, Scope.SESSION)
    needs_sessions: bool = False
    needs_whole_sessions: bool = False


def _sum_metric(measure: str, *scopes: Scope) -> Metric:
    return Metric(f"coalesce(sum({measure}), 0)", measure, scopes or Metric.scopes)


def _whole_session_metric(aggregate: str) -> Metric:
    return Metric(aggregate, needs_sessions=True, needs_whole_sessions=True)


METRICS = {
    "active_users": Metric("count(DISTINCT _visitor)", "_visitor", tuple(Scope)),
    "event_count": _sum_metric("_events"),
    "page_views": _sum_metric("_page_views"),
    "page_count": Metric("count(DISTINCT _page)", "_page", (Scope.EVENT,)),
    "key_events": _sum_metric("_purchases"),
    "total_revenue": _sum_metric("_revenue"),
    "sessions": Metric("count(session_no)", needs_sessions=True),
    "new_users": _whole_session_metric("count_if(session_no = 1)"),
    "engaged_sessions": _whole_session_metric("count_if(_engaged)"),
    "engagement_rate": _whole_session_metric("avg(int(_engaged))"),
    "bounce_rate": _whole_session_metric("avg(int(_bounced))"),
    "average_session_seconds": _whole_session_metric("avg(_seconds)"),
    "items_viewed": _sum_metric("_items_viewed", Scope.ITEM),
    "items_added": _sum_metric("_items_added", Scope.ITEM),
    "items_purchased": _sum_metric("_items_purchased", Scope.ITEM),
    "item_revenue": _sum_metric("_item_revenue", Scope.ITEM),
    "items_viewed_in_promotion": _sum_metric("_promotion_views", Scope.ITEM),
    "items_clicked_in_promotion": _sum_metric("_promotion_clicks", Scope.ITEM),
    "ad_cost": _sum_metric("_ad_cost"),
}

# Maps dimension aliases to event columns. Any other event column is also a valid dimension.
DIMENSION_COLUMNS = {
    "session_source": "utm_source",
    "session_medium": "utm_medium",
    "landing_page": "page_path",
}
DATE_DIMENSION = "report_date"
NEW_VS_RETURNING = "new_vs_returning"


@dataclass(frozen=True)
class Report:
    """A report request. The result has one row per property and combination of dimension values.

    Dates are inclusive and in UTC. ``where`` filters on events, or on a session's first event in
    session scope, and ``having`` filters on metrics. Neither the date range nor ``where``
    truncates sessions.
    """

    dimensions: tuple[str, ...]
    metrics: tuple[str, ...]
    scope: Scope = Scope.EVENT
    first_date: date | None = None
    last_date: date | None = None
    where: Column | str = "true"
    having: Column | str = "true"
    gap: timedelta = SESSION_GAP

    def __post_init__(self) -> None:
        if len(self.dimensions) > MAX_DIMENSIONS:
            raise ValueError(f"A report has at most {MAX_DIMENSIONS} dimensions")
        if not 1 <= len(self.metrics) <= MAX_METRICS:
            raise ValueError(f"A report has 1 to {MAX_METRICS} metrics")
        for name in self.metrics:
            if name not in METRICS or self.scope not in METRICS[name].scopes:
                raise ValueError(f"There is no metric {name!r} in {self.scope} scope")
        if NEW_VS_RETURNING in self.dimensions and self.scope != Scope.SESSION:
            raise ValueError(f"The dimension {NEW_VS_RETURNING} needs session scope")

    @property
    def period(self) -> tuple[datetime | None, datetime | None]:
        """The report's date range as a half-open ``[start, end)`` pair of UTC timestamps."""
        boundary_dates = (self.first_date, self.last_date and self.last_date + DAY)
        return tuple(
            day and datetime.combine(day, time(), UTC) for day in boundary_dates
        )


def _daily_report(
    dimensions: str, metrics: str, scope: Scope = Scope.EVENT, where: str = "true"
) -> Report:
    return Report(
        (DATE_DIMENSION, *dimensions.split()),
        tuple(metrics.split()),
        scope,
        where=where,
    )


PRESETS = {
    "traffic_by_country": _daily_report("country", "active_users sessions page_views"),
    "user_acquisition": _daily_report(
        "session_source session_medium",
        "sessions active_users new_users engaged_sessions engagement_rate",
        Scope.SESSION,
    ),
    "events_summary": _daily_report("event_name", "event_count active_users"),
    "page_performance": _daily_report(
        "page_path",
        "page_views sessions average_session_seconds bounce_rate",
        where="event_name = 'page_view'",
    ),
    "device_breakdown": _daily_report(
        "device_category browser", "active_users sessions engagement_rate"
    ),
    "landing_page_performance": _daily_report(
        "landing_page",
        "sessions active_users new_users key_events total_revenue",
        Scope.SESSION,
    ),
    "ecommerce_purchases": _daily_report(
        "item_id item_name",
        "items_viewed items_added items_purchased item_revenue",
        Scope.ITEM,
        "event_name IN ('view_item', 'add_to_cart', 'purchase')",
    ),
    "purchase_journey": _daily_report("event_name", "active_users event_count"),
    "checkout_journey": _daily_report("event_name", "active_users event_count"),
    "promotions_performance": _daily_report(
        "item_promotion_name",
        "items_viewed_in_promotion items_clicked_in_promotion item_revenue",
        Scope.ITEM,
    ),
    "user_retention": _daily_report(
        NEW_VS_RETURNING, "active_users sessions engagement_rate", Scope.SESSION
    ),
    "demographic_details": _daily_report(
        "language country", "active_users new_users engaged_sessions"
    ),
    "audience_performance": _daily_report(
        "audience_name", "active_users sessions key_events"
    ),
    "tech_details": _daily_report(
        "browser operating_system", "active_users sessions engagement_rate"
    ),
    "advertising_channels": _daily_report(
        "default_channel_group", "key_events ad_cost total_revenue"
    ),
}


def get_preset(name: str, **overrides: Any) -> Report:
    """Return the named preset with ``overrides`` applied."""
    if name not in PRESETS:
        raise ValueError(
            f"Unknown report {name!r}; the presets are {', '.join(PRESETS)}"
        )
    return replace(PRESETS[name], **overrides)


def run_report(events: DataFrame, report: Report) -> DataFrame:
    """Compute a report, deduplicating events and ignoring those with a null ``event_time``.

    Only the report's date range is read, plus events from sessions that extend beyond it.
    Classifying visitors as new or returning also reads the visitor and time of earlier events.
    """
    metrics = {name: METRICS[name] for name in report.metrics}
    measures = {metric.measure for metric in metrics.values()} - {None}
    valid_events = events.filter(col("event_time").isNotNull())
    if report.scope == Scope.SESSION:
        facts = _build_session_facts(valid_events, report, measures)
    elif any(metric.needs_sessions for metric in metrics.values()):
        facts = _build_event_and_session_facts(valid_events, report, measures)
    elif report.scope == Scope.ITEM:
        facts = _build_item_facts(valid_events, report, measures)
    else:
        facts = _project_distinct_events(
            valid_events.filter(_is_selected(report)), report, measures
        )
    group_keys = [
        "property_id",
        *(col(_dimension_key_name(name)).alias(name) for name in report.dimensions),
    ]
    aggregates = [
        expr(metric.aggregate).alias(name) for name, metric in metrics.items()
    ]
    return facts.groupBy(*group_keys).agg(*aggregates).filter(report.having)


def dimension_value(name: str) -> Column:
    """Return the per-event column expression for a dimension."""
    return (
        utc_date("event_time")
        if name == DATE_DIMENSION
        else col(DIMENSION_COLUMNS.get(name, name))
    )


def validate_report(events: DataFrame, report: Report) -> None:
    """Check that Spark can resolve the report's dimensions and ``where`` filter, without running it."""
    df = events.select("*", inline("cart")) if report.scope == Scope.ITEM else events
    df.filter(_is_selected(report)).select(*_event_key_columns(report).values())


def _dimension_key_name(dimension: str) -> str:
    return f"_by_{dimension}"


def _event_key_columns(report: Report) -> dict[str, Column]:
    return {
        _dimension_key_name(name): dimension_value(name)
        for name in report.dimensions
        if name != NEW_VS_RETURNING
    }


def _is_selected(report: Report) -> Column:
    condition = expr(report.where) if isinstance(report.where, str) else report.where
    return condition & is_in_period(*report.period)


def _build_measure(name: str) -> Column:
    def when_event(event_name: str, amount: Column | int = 1) -> Column:
        return when(col("event_name") == event_name, amount).otherwise(0)

    def item_quantity(item: Column) -> Column:
        return coalesce(item["quantity"], lit(1))

    def item_value(item: Column) -> Column:
        return item_quantity(item) * coalesce(finite_or_null(item["price"]), lit(0.0))

    def cart_value() -> Column:
        return F.aggregate(
            "cart", lit(0.0), lambda total, item: total + item_value(item)
        )

    def quantity_for_event(event_name: str) -> Column:
        return when_event(event_name, item_quantity(col("item")))

    builders = {
        "_visitor": lambda: col("visitor_id"),
        "_page": lambda: col("page_path"),
        "_events": lambda: lit(1),
        "_page_views": lambda: when_event("page_view"),
        "_purchases": lambda: when_event("purchase"),
        "_revenue": lambda: when_event("purchase", cart_value()),
        "_ad_cost": lambda: finite_or_null("ad_cost"),
        "_items_viewed": lambda: quantity_for_event("view_item"),
        "_items_added": lambda: quantity_for_event("add_to_cart"),
        "_items_purchased": lambda: quantity_for_event("purchase"),
        "_item_revenue": lambda: when_event("purchase", item_value(col("item"))),
        "_promotion_views": lambda: quantity_for_event("view_promotion"),
        "_promotion_clicks": lambda: quantity_for_event("select_promotion"),
    }
    return builders[name]().alias(name)


def _project_distinct_events(
    events: DataFrame, report: Report, measures: set[str], *extra_cols: Column | str
) -> DataFrame:
    """Deduplicate events, projecting only the columns the report needs before the shuffle."""
    key_cols = [value.alias(name) for name, value in _event_key_columns(report).items()]
    measure_cols = [_build_measure(name) for name in sorted(measures)]
    return events.select(
        "event_id", "property_id", *key_cols, *measure_cols, *extra_cols
    ).distinct()


def _build_item_facts(
    events: DataFrame, report: Report, measures: set[str]
) -> DataFrame:
    items = (
        events.select("*", posexplode("cart").alias("item_no", "item"))
        .filter(col("item").isNotNull())
        .select("*", "item.*")
    )
    return _project_distinct_events(
        items.filter(_is_selected(report)), report, measures, "item_no"
    )


def _prepare_session_events(
    events: DataFrame, report: Report, measures: set[str]
) -> tuple[DataFrame, list[str]]:
    """Return the projected session events with a ``_selected`` flag, and the additive measure names."""
    needs_whole_sessions = any(
        METRICS[name].needs_whole_sessions for name in report.metrics
    )
    if needs_whole_sessions or report.scope == Scope.SESSION:
        events = get_events_with_session_context(events, *report.period, report.gap)
    else:
        events = events.filter(is_in_period(*report.period))
    measures = measures | {"_events", "_purchases"}
    is_selected = _is_selected(report).alias("_selected")
    projected_df = _project_distinct_events(
        events, report, measures, "visitor_id", "event_time", is_selected
    )
    return projected_df, sorted(measures - {"_visitor", "_page"})


def _build_sessions_with_engagement(
    fragments: DataFrame, events: DataFrame, report: Report
) -> DataFrame:
    needs_first_visits = (
        "new_users" in report.metrics or NEW_VS_RETURNING in report.dimensions
    )
    if needs_first_visits and report.first_date:
        fragments = union_all(
            [fragments, build_first_visit_fragments(events, *report.period)]
        )
    return number_sessions(fragments, report.gap).withColumns(
        {
            "_engaged": is_engaged(col("_events"), col("_purchases")),
            "_bounced": col("_events") == 1,
            "_seconds": seconds_between("session_start", "session_end"),
        }
    )


def _build_session_facts(
    events: DataFrame, report: Report, measures: set[str]
) -> DataFrame:
    projected_df, additive_measures = _prepare_session_events(events, report, measures)
    first_event_cols = [*_event_key_columns(report), "_selected"]
    fragments = build_event_fragments(
        projected_df, {name: col(name) for name in additive_measures}, first_event_cols
    )
    visitor_type = when(col("session_no") == 1, "new").otherwise("returning")
    return (
        _build_sessions_with_engagement(fragments, events, report)
        .select("*", "first_event.*")
        .filter("_selected")
        .withColumns(
            {
                _dimension_key_name(NEW_VS_RETURNING): visitor_type,
                "_visitor": col("visitor_id"),
            }
        )
    )


def _build_event_and_session_facts(
    events: DataFrame, report: Report, measures: set[str]
) -> DataFrame:
    """Return facts for the selected events, plus one per session and report row its events fall in.

    Events are read once and pre-aggregated by visitor, time slot and report row. A visitor's events
    in one slot always share a session, so both fact types can be derived from those totals.
    """
    projected_df, additive_measures = _prepare_session_events(events, report, measures)
    dimension_keys = list(_event_key_columns(report))
    slot = time_bucket("event_time", report.gap).alias("slot")
    group_cols = [
        when(col("_selected"), col(name)).alias(name)
        for name in (*dimension_keys, *measures - {*additive_measures})
    ]
    slot_totals = materialize(
        projected_df.groupBy(*VISITOR_KEY, slot, "_selected", *group_cols).agg(
            F.min("event_time").alias("session_start"),
            F.max("event_time").alias("session_end"),
            *(F.sum(name).alias(name) for name in additive_measures),
        )
    )
    fragments = slot_totals.dropna(subset="visitor_id").select(
        *VISITOR_KEY, "session_start", "session_end", *additive_measures
    )
    sessions_by_slot = _build_sessions_with_engagement(
        fragments, events, report
    ).select(
        *VISITOR_KEY,
        explode("slots").alias("slot"),
        "session_no",
        "_engaged",
        "_bounced",
        "_seconds",
    )
    event_facts = slot_totals.filter("_selected")
    session_facts = event_facts.select(*VISITOR_KEY, "slot", *dimension_keys).join(
        sessions_by_slot, [*VISITOR_KEY, "slot"]
    )
    return union_all([event_facts, session_facts.drop("slot").distinct()])
