"""Table definitions for helpdesk users and organizations."""

from tributary.functions.coerce import Field, text_array_converter
from tributary.plans.generic import PagedTable

USERS = PagedTable(
    "users",
    cursor="updated_at",
    fields=(
        Field("id", "bigint"),
        Field("name"),
        Field("email"),
        Field("role"),
        Field("active", "boolean"),
        Field("last_login_at", "timestamp"),
        Field("organization_id", "bigint"),
        Field("user_fields", "map<string, string>"),
    ),
    raw_table="http_exchanges",
)
ORGANIZATIONS = PagedTable(
    "organizations",
    cursor="updated_at",
    fields=(
        Field("id", "bigint"),
        Field("name"),
        Field("domain_names", text_array_converter("")),
        Field("shared_tickets", "boolean"),
    ),
    raw_table="http_exchanges",
)
