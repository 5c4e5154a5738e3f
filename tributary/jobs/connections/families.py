"""Registry of the landing zone tables available to a spec, keyed by connection name.

A table is either a :class:`Profile` with its own decoder or a :class:`PagedTable`, whose pages
land under the feed ``<prefix>.<table>``. Some sources also have dynamic tables, which are not
registered here and are described by the spec's options.
"""

import json
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tributary.functions.coerce import Field, fields_from_schema
from tributary.functions.times import iso_timestamp
from tributary.jobs.attribution import reports as attribution
from tributary.jobs.chat import directory as chat_directory
from tributary.jobs.chat import messages as chat
from tributary.jobs.code_hosting import repositories as code
from tributary.jobs.crm import deals, modules, objects
from tributary.jobs.helpdesk import directory as helpdesk_directory
from tributary.jobs.helpdesk import tickets as helpdesk
from tributary.jobs.historian import assets, derived, frames, samples
from tributary.jobs.hr import entities as hr
from tributary.jobs.imaging import instances, studies
from tributary.jobs.mailbox import messages as mail
from tributary.jobs.mailbox import settings as mail_settings
from tributary.jobs.product import events as product
from tributary.jobs.sport import advanced
from tributary.jobs.sport import feeds as sport
from tributary.jobs.surveys import exports, forms
from tributary.jobs.web import fetched as web
from tributary.jobs.web.computed import computed_report_profile
from tributary.operators import series
from tributary.operators.reports import PRESETS
from tributary.plans.generic import WHOLE_PAGE, PagedTable
from tributary.plans.profile import Mode, Profile
from tributary.plans.spec import Options, SpecError
from tributary.sources.catalog import ODATA_TYPES, Catalog
from tributary.sources.formats import ReportLayout
from tributary.sources.landing import LandingReader


@dataclass(frozen=True)
class SourceFamily:
    """Table definitions for one source type, with ``discover`` as the fallback for other tables."""

    prefix: str
    tables: Mapping[str, Profile | PagedTable] = field(default_factory=dict)
    discover: Callable[[LandingReader, str, Options], Profile | None] = lambda *_: None

    def profile(self, landing: LandingReader, table: str, options: Options) -> Profile:
        definition = self.tables.get(table) or self.discover(landing, table, options)
        if definition is None:
            raise SpecError(
                f"Unknown table {table!r}; the listed ones are {sorted(self.tables)}"
            )
        is_paged = isinstance(definition, PagedTable)
        return (
            definition.profile(f"{self.prefix}.{table}", options)
            if is_paged
            else definition
        )


def _tables_with_definition(
    table_names: str, definition: PagedTable
) -> dict[str, PagedTable]:
    return dict.fromkeys(table_names.split(), definition)


def _computed_profile(
    build_df: Callable[[LandingReader], DataFrame], *keys: str
) -> Profile:
    """Build a snapshot profile for a table that Spark recomputes and overwrites on every run."""
    return Profile("computed", build_df, Mode.SNAPSHOT, keys)


def _derived_profile(
    table: str, transform: Callable[[DataFrame], DataFrame], *keys: str
) -> Profile:
    return _computed_profile(lambda landing: transform(landing.table(table)), *keys)


def _sample_derived_profile(
    transform: Callable[[DataFrame], DataFrame], key: str
) -> Profile:
    return _computed_profile(
        lambda landing: transform(samples.read_usable_samples(landing)),
        series.TAG_COLUMN,
        key,
    )


def _directory_profile(kind: str) -> Profile:
    return replace(
        chat_directory.DIRECTORY,
        rows=lambda landing: chat_directory.newest_directory(landing).filter(
            f"kind = '{kind}'"
        ),
        listings=lambda landing: chat_directory.all_directories(landing).filter(
            f"kind = '{kind}'"
        ),
    )


def _discover_crm_object(_: LandingReader, table: str, options: Options) -> Profile:
    """Build a profile for a standard or custom object, typing its properties from ``schema``."""
    schema_fields = fields_from_schema(options["schema"]) if "schema" in options else []
    properties = [
        replace(prop, path=f"properties.{prop.name}") for prop in schema_fields
    ]
    return objects.object_profile(
        table, fields=(*objects.SEMI_STRUCTURED_FIELDS, *properties)
    )


def _discover_crm_module(
    landing: LandingReader, table: str, _: Options
) -> Profile | None:
    """Build a profile for a module listed in the field catalog."""
    feed = modules.MODULE_PREFIX + table
    fields = Catalog.load(landing.table("field_catalog")).fields.get(feed)
    return fields and modules.module_profile(feed, fields)


def _discover_hr_entity(
    landing: LandingReader, table: str, options: Options
) -> Profile | None:
    """Build an entity set profile from the ``schema`` option, falling back to the field catalog."""
    if "schema" in options:
        fields = fields_from_schema(options["schema"])
    else:
        fields = Catalog.load(landing.table("field_catalog"), ODATA_TYPES).fields.get(
            f"hr.{table}"
        )
    keys = tuple(json.loads(options.get("keys", "[]")))
    return fields and hr.entity_profile(table, fields, keys, options.get("cursor"))


def _discover_web_report(
    landing: LandingReader, table: str, options: Options
) -> Profile | None:
    """Build a report profile: fetched if ``metrics`` maps names to types, else from events."""
    metrics = json.loads(options.get("metrics", "null"))
    if isinstance(metrics, Mapping):
        dimensions = json.loads(options.get("dimensions", "[]"))
        return web.report_profile(table, ReportLayout(dimensions, metrics))
    is_defined = table in PRESETS or "prebuilt_report" in options or metrics is not None
    return computed_report_profile(landing, table, options) if is_defined else None


def _discover_historian_request(
    _: LandingReader, table: str, options: Options
) -> Profile | None:
    """Build a profile for interval summaries or each point's value as of the ``time`` option."""
    if table == "streamset_summary":
        return derived.interval_summary_profile(options)
    if table == "recorded_at_time":
        return derived.recorded_at_time(options)
    if table != "value_at_time" or "time" not in options:
        return None

    def read_values_as_of(landing: LandingReader) -> DataFrame:
        query_time = iso_timestamp(lit(options["time"])).alias("query_time")
        query_points = assets.points(landing).select(series.TAG_COLUMN, query_time)
        return series.join_samples_as_of(
            samples.read_usable_samples(landing), query_points
        )

    return _computed_profile(read_values_as_of, series.TAG_COLUMN)


def _sport_profile(layout: sport.FeedLayout) -> Profile:
    return Profile(
        layout.name,
        lambda landing: layout.read(landing).records,
        Mode.SNAPSHOT,
        keys=("scope_key", *layout.keys),
        ties=("record_no", "retrieved_at"),
    )


def _discover_sport_feed(
    _: LandingReader, table: str, options: Options
) -> Profile | None:
    """Build a profile for advanced events, or an XML feed given ``records`` path and ``fields``."""
    if table in advanced.TABLES:
        return advanced.advanced_profile(table, options)
    if "records" not in options:
        return None
    fields = sport.map_columns_to_fields(*json.loads(options.get("fields", "[]")))
    return _sport_profile(
        sport.FeedLayout(table, options["records"], ("scope",), fields)
    )


SOURCE_FAMILIES = {
    "landing": SourceFamily(
        "",
        {
            "deal_changes": deals.DEALS,
            "chat_snapshots": chat_directory.DIRECTORY,
            "tag_samples": samples.TAG_SAMPLES_PROFILE,
            "event_frames": frames.FRAMES_PROFILE,
        },
    ),
    "attribution": SourceFamily(
        "attribution",
        {"apps": PagedTable("data")}
        | {
            prefix + report: attribution.report_profile(prefix + report)
            for prefix in ("", "organic_")
            for report in attribution.REPORTS
        },
    ),
    "chat": SourceFamily(
        "chat",
        {"messages": chat.MESSAGES, "message_replies": chat.REPLIES}
        | {
            f"{kind}s": _directory_profile(kind)
            for kind in ("team", "channel", "member")
        },
    ),
    "code_hosting": SourceFamily(
        "code",
        {"issues": code.ISSUES, "commits": code.COMMITS, "reviews": code.REVIEWS}
        | {"pull_requests": code.PULL_REQUESTS, "comments": code.COMMENTS}
        | {"pulls": replace(code.PULL_REQUESTS, raw_table="api_pages")}
        | {"repositories": code.REPOSITORIES}
        | _tables_with_definition("organizations teams", PagedTable(""))
        | _tables_with_definition(
            "assignees collaborators", PagedTable("", scoped=True)
        )
        | {
            "branches": PagedTable("", ("name",), scoped=True),
            "users": PagedTable(WHOLE_PAGE),
        },
    ),
    "crm_modules": SourceFamily(
        "module",
        {
            "Users": PagedTable("users", cursor="Modified_Time"),
            "Roles": PagedTable("roles"),
            "Profiles": PagedTable("profiles"),
        }
        | _tables_with_definition(
            "campaign_leads campaign_contacts deal_contacts",
            PagedTable("data", scoped=True),
        ),
        _discover_crm_module,
    ),
    "crm_objects": SourceFamily(
        "crm",
        {"contacts": objects.CONTACTS, "deals": deals.DEALS},
        _discover_crm_object,
    ),
    "helpdesk": SourceFamily(
        "helpdesk",
        {"tickets": helpdesk.TICKETS, "ticket_comments": helpdesk.COMMENTS}
        | {
            "users": helpdesk_directory.USERS,
            "organizations": helpdesk_directory.ORGANIZATIONS,
        }
        | {
            table: PagedTable(table, cursor="updated_at")
            for table in ("articles", "brands", "groups", "topics")
        },
    ),
    "historian": SourceFamily(
        "plant",
        {
            prefix + value_type: samples.stream_profile(prefix + value_type)
            for prefix in ("", "streamset_")
            for value_type in ("recorded", "interpolated", "plot")
        }
        | {
            "current_value": _derived_profile(
                "tag_samples", series.latest_samples, series.TAG_COLUMN
            ),
            "end": derived.END_VALUES_PROFILE,
            "streamset_end": derived.END_VALUES_PROFILE,
            "summary": _sample_derived_profile(series.summarize, "summary_type"),
            "calculated": _sample_derived_profile(series.calculate, "window_start"),
            "event_frames": frames.FRAMES_PROFILE,
            "eventframe_referenced_elements": _derived_profile(
                "event_frames", frames.referenced_elements
            ),
            "hierarchy": _computed_profile(assets.element_hierarchy, "webid"),
            "links": _computed_profile(assets.asset_links),
            "point_type_catalog": _computed_profile(
                assets.point_types, "point_type", "engineering_units"
            ),
        }
        | _tables_with_definition(
            """dataservers points assetservers assetdatabases element_attributes element_templates
            element_template_attributes attribute_templates categories analyses analysis_templates
            tables units_of_measure eventframe_attributes eventframe_templates
            eventframe_template_attributes""",
            PagedTable("Items", ("WebId",)),
        )
        | _tables_with_definition(
            "eventframe_acknowledgements eventframe_annotations",
            PagedTable("Items", ("Id",), scoped=True),
        )
        | {
            "point_attributes": PagedTable("Items", ("Name",), scoped=True),
            "table_rows": PagedTable("Rows", ()),
        },
        _discover_historian_request,
    ),
    "hr": SourceFamily(
        "hr",
        {"users": hr.USERS_PROFILE, "picklists": hr.PICKLISTS_PROFILE},
        _discover_hr_entity,
    ),
    "imaging": SourceFamily(
        "imaging",
        {
            "studies": studies.STUDIES_PROFILE,
            "series": studies.SERIES_PROFILE,
            "instances": instances.INSTANCES_PROFILE,
        },
    ),
    "mailbox": SourceFamily(
        "mail",
        {
            "messages": mail.MESSAGES_PROFILE,
            "threads": _computed_profile(mail.current_threads, "mailbox", "thread_id"),
            "labels": PagedTable(
                "labels",
                scoped=True,
                fields=(Field("name"), Field("type")),
                raw_table="http_exchanges",
            ),
            "drafts": PagedTable("drafts", scoped=True),
            "filters": PagedTable("filter", scoped=True),
            "profile": PagedTable(
                WHOLE_PAGE, ("emailAddress",), raw_table="http_exchanges"
            ),
            "settings": mail_settings.SETTINGS_PROFILE,
            "forwarding_addresses": PagedTable(
                "forwardingAddresses", ("forwardingEmail",), scoped=True
            ),
            "send_as": PagedTable("sendAs", ("sendAsEmail",), scoped=True),
            "delegates": PagedTable("delegates", ("delegateEmail",), scoped=True),
        },
    ),
    "product": SourceFamily(
        "product",
        {
            "events": product.EVENTS_PROFILE,
            "profiles": product.USER_PROFILES_PROFILE,
            "cohorts": PagedTable(""),
            "cohort_members": PagedTable("results", ("$distinct_id",), scoped=True),
        },
    ),
    "sport": SourceFamily(
        "sport",
        {
            layout.name: _sport_profile(layout)
            for layout in (
                sport.PLAYERS_LAYOUT,
                *sport.REFERENCE_LAYOUTS,
                *sport.STATISTICS_LAYOUTS,
            )
        },
        _discover_sport_feed,
    ),
    "survey_exports": SourceFamily(
        "survey",
        {
            "responses": exports.RESPONSES_PROFILE,
            "surveys": PagedTable("result.elements", cursor="lastModified"),
            "distributions": PagedTable("result.elements", cursor="modifiedDate"),
            "definitions": PagedTable(WHOLE_PAGE, (), scoped=True),
            "mailing_lists": PagedTable("result.elements", ("mailingListId",)),
            "mailing_list_contacts": PagedTable(
                "result.elements", ("contactId",), scoped=True
            ),
            "directory_contacts": PagedTable("result.elements", ("contactId",)),
            "directories": PagedTable("result.elements", ("directoryId",)),
            "users": PagedTable("result.elements"),
        },
    ),
    "survey_forms": SourceFamily(
        "forms",
        {"responses": forms.RESPONSES, "users": PagedTable(WHOLE_PAGE)}
        | _tables_with_definition(
            "surveys collectors", PagedTable("data", cursor="date_modified")
        )
        | _tables_with_definition(
            "pages questions rollups group_members", PagedTable("data", scoped=True)
        )
        | _tables_with_definition(
            """folders categories templates languages contact_lists contacts groups workgroups
            webhooks benchmark_bundles""",
            PagedTable("data"),
        ),
    ),
    "web": SourceFamily(
        "web",
        {"report": web.report_profile("report", web.ENGAGEMENT_BY_COUNTRY)},
        _discover_web_report,
    ),
}
