"""Propagate company attributes from one complete contact (the donor) to the rest of its company."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from kinfold.functions.cells import is_known, known
from kinfold.functions.sql import all_of, comma_join
from kinfold.model import COMPANY_ATTRIBUTE_COLUMNS, CONTACT_SORT_ORDER
from kinfold.operators.frames import with_columns, aggregate_by
from kinfold.operators.skew import lookup_join


def is_complete(attributes: Sequence[str] = COMPANY_ATTRIBUTE_COLUMNS) -> str:
    """Return a SQL predicate that is true when every attribute has a known value."""
    return all_of(map(is_known, attributes))


def filter_complete_rows(
    df: DataFrame, attributes: Sequence[str] = COMPANY_ATTRIBUTE_COLUMNS
) -> DataFrame:
    """Return the donor candidates: rows with a known value for every attribute."""
    return df.filter(is_complete(attributes))


def donor_profiles(
    contacts: DataFrame,
    key: str = "company_name",
    attributes: Sequence[str] = COMPANY_ATTRIBUTE_COLUMNS,
    order_by: Sequence[str] = CONTACT_SORT_ORDER,
) -> DataFrame:
    """Return the first complete row for each key that has one, as a ``donor`` struct."""
    fields = comma_join(dict.fromkeys([*order_by, *attributes]))
    return aggregate_by(
        filter_complete_rows(contacts, attributes),
        [key],
        donor=f"min(struct({fields}))",
    )


def propagate_attributes(
    contacts: DataFrame,
    key: str = "company_name",
    attributes: Sequence[str] = COMPANY_ATTRIBUTE_COLUMNS,
    *,
    overwrite: bool = False,
    share_unknown: bool = False,
) -> DataFrame:
    """Fill each contact's attributes from its company's donor, if there is one.

    Args:
        overwrite: Replace known values as well as unknown ones.
        share_unknown: Treat all contacts whose key is ``N/A`` as one company.
    """
    candidates = contacts if share_unknown else contacts.filter(is_known(key))
    donors = donor_profiles(candidates, key, attributes).selectExpr(
        key, *(f"donor.{column} AS donor_{column}" for column in attributes)
    )
    fill_exprs = {
        column: f"coalesce({'NULL' if overwrite else known(column)}, donor_{column}, {column})"
        for column in attributes
    }
    return with_columns(lookup_join(contacts, donors, [key]), **fill_exprs).selectExpr(
        *contacts.columns
    )
