"""Column definitions and schemas for the three feeds and the published contact table."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

Feeds = Mapping[str, DataFrame]

# Sentinels for unknown values in string and numeric columns.
UNKNOWN = "N/A"
UNKNOWN_NUMBER = -1

IDENTITY_COLUMNS = (
    "name",
    "email_address",
    "phone_number",
    "title",
    "company_name",
    "company_domain",
)
# The identity columns that may still differ between two records with the same email.
DETAIL_COLUMNS = tuple(
    column for column in IDENTITY_COLUMNS if column != "email_address"
)
DATE_COLUMNS = ("created_at", "updated_at")
COMPANY_ATTRIBUTE_COLUMNS = (
    "country",
    "company_industry",
    "company_employees",
    "company_revenue",
)
VISIT_COLUMNS = ("ip_address", "intent_signals", "do_not_call")

# The columns of each feed, in file order.
FEED_COLUMNS = {
    "crm": (*IDENTITY_COLUMNS, *DATE_COLUMNS, "favorite_color"),
    "acme": (*IDENTITY_COLUMNS, *DATE_COLUMNS, *COMPANY_ATTRIBUTE_COLUMNS),
    "rapid": (*IDENTITY_COLUMNS, *DATE_COLUMNS, *VISIT_COLUMNS),
}
FEEDS = tuple(FEED_COLUMNS)
ALL_FEED_COLUMNS = tuple(
    dict.fromkeys(column for columns in FEED_COLUMNS.values() for column in columns)
)

# The staging data type of every non-string column.
COLUMN_TYPES = {
    "created_at": "DATE",
    "updated_at": "DATE",
    "company_employees": "INT",
    "company_revenue": "BIGINT",
    "do_not_call": "BOOLEAN",
}
NUMERIC_COLUMNS = ("company_employees", "company_revenue")

VISITOR_KEY = ("name", "ip_address")
CONTACT_KEY = ("name", "phone_number")

# The published columns that follow contact_id, in output order.
CONTACT_COLUMNS = (
    "name",
    "email_address",
    "phone_number",
    "country",
    "favorite_color",
    "title",
    "company_name",
    "company_domain",
    "company_revenue",
    "company_employees",
    "company_industry",
    "intent_signals",
    "do_not_call",
    "created_at",
    "updated_at",
)

# Total order used to select donors, break ties and assign contact ids: ascending, nulls first.
CONTACT_SORT_ORDER = (
    "name",
    "phone_number",
    "email_address",
    "favorite_color",
    "title",
    "company_name",
    "company_domain",
    "intent_signals",
    "do_not_call",
    "created_at",
    "updated_at",
    "country",
    "company_revenue",
    "company_employees",
    "company_industry",
)


def raw_schema(feed: str) -> str:
    """Return the DDL schema of a raw feed, in which every column is a string."""
    return ", ".join(f"{column} STRING" for column in FEED_COLUMNS[feed])


def typed_schema(columns: Iterable[str]) -> str:
    """Return the DDL schema of the given columns after staging."""
    return ", ".join(
        f"{column} {COLUMN_TYPES.get(column, 'STRING')}" for column in columns
    )


def get_contact_sort_columns(columns: Iterable[str]) -> list[str]:
    """Order columns by sort priority: those in ``CONTACT_SORT_ORDER`` first, then the rest."""
    columns = list(columns)
    priority_columns = [column for column in CONTACT_SORT_ORDER if column in columns]
    return priority_columns + [
        column for column in columns if column not in priority_columns
    ]
