"""Deduplicate records by keeping the latest rows of each group.

Groups are reduced with partial aggregation rather than window functions, so even a skewed group
is processed in parallel by all the tasks that hold its rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from kinfold.functions.cells import format_date, is_known
from kinfold.functions.sql import all_of, comma_join
from kinfold.model import CONTACT_KEY, VISITOR_KEY, get_contact_sort_columns
from kinfold.operators.frames import aggregate_by
from kinfold.operators.skew import lookup_join


def record_lifespan(df: DataFrame, keys: Sequence[str] = VISITOR_KEY) -> DataFrame:
    """Return each group's row count (``sightings``), ``first_created`` and ``last_updated``."""
    return aggregate_by(
        df,
        keys,
        sightings="count(*)",
        first_created="min(created_at)",
        last_updated="max(updated_at)",
    )


def keep_latest(df: DataFrame, keys: Sequence[str] = VISITOR_KEY) -> DataFrame:
    """Keep all rows with a group's latest ``updated_at`` and give them its earliest ``created_at``.

    Rows with a null key or a null update date are dropped.
    """
    group_dates = record_lifespan(df, keys).selectExpr(
        *keys, "first_created AS created_at", "last_updated AS updated_at"
    )
    latest_df = lookup_join(
        df.drop("created_at"), group_dates, [*keys, "updated_at"], "inner"
    )
    return latest_df.selectExpr(*df.columns)


def merge_survivors(
    df: DataFrame,
    keys: Sequence[str] = CONTACT_KEY,
    *,
    month_first: bool = False,
    inherit_created: bool = True,
    merge_when: str | None = None,
) -> DataFrame:
    """Keep the most recently updated row per group; on ties, the last in contact sort order.

    Args:
        month_first: Compare update dates as ``MM/DD/YY`` strings instead of as dates.
        inherit_created: Set the survivor's ``created_at`` to the earliest in its group.
        merge_when: A SQL predicate that is never null. Rows that fail it pass through unmerged.
    """
    columns = df.columns
    value_columns = get_contact_sort_columns(
        column for column in columns if column not in keys
    )
    recency_expr = format_date("updated_at") if month_first else "updated_at"
    groups = aggregate_by(
        df.filter(merge_when) if merge_when else df,
        keys,
        survivor=f"max(struct({recency_expr} AS _recency, {comma_join(value_columns)}))",
        first_created="min(created_at)",
    )
    column_exprs = {column: f"survivor.{column}" for column in value_columns}
    if inherit_created:
        column_exprs["created_at"] = "first_created"
    survivors = groups.selectExpr(
        *(f"{column_exprs.get(c, c)} AS {c}" for c in columns)
    )
    return survivors.union(df.filter(f"NOT {merge_when}")) if merge_when else survivors


def has_known_key(keys: Sequence[str]) -> str:
    """Return a SQL predicate that is true when no key column is null or ``N/A``."""
    return all_of(map(is_known, keys))
