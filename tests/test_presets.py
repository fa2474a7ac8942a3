"""Test each pipeline rule against manually derived results under both presets."""

from datetime import date

import pytest

from kinfold.operators import cleaning, resolution
from kinfold.rules import PRESETS
from kinfold.sources.dataset import raw_feed, staged_feeds
from tests.support import record, write_tables

NULL_COMPANY_ATTRIBUTES = dict.fromkeys(
    ["country", "company_industry", "company_employees", "company_revenue"]
)

# Each case lists its input records as (feed, field overrides), the column to check, and the
# expected values of that column under the literal and corrected presets.
CASES = {
    "country code NA": ([("acme", {"country": "NA"})], "country", ["N/A"], ["NA"]),
    "lower-case opt-out": (
        [("rapid", {"do_not_call": "true"})],
        "do_not_call",
        [False],
        [True],
    ),
    "negative phone": (
        [("crm", {"phone_number": "-42"})],
        "phone_number",
        ["N/A"],
        ["N/A"],
    ),
    "revenue beyond 32 bits": (
        [("acme", {"company_revenue": "3000000000"})],
        "company_revenue",
        [3_000_000_000],
        [3_000_000_000],
    ),
    "no signals": ([("crm", {})], "intent_signals", ['"[]"'], ["[]"]),
    "sighting without an address": (
        [("rapid", {"ip_address": None})],
        "title",
        [],
        ["Buyer"],
    ),
    "undated sightings": (
        [("rapid", {"updated_at": None})] * 2,
        "title",
        [],
        ["Buyer"],
    ),
    "newest sighting inherits the first creation": (
        [
            ("rapid", {"created_at": "2023-01-01", "updated_at": "2023-02-01"}),
            ("rapid", {"created_at": "2023-01-05", "updated_at": "2023-03-01"}),
        ],
        "created_at",
        [date(2023, 1, 1)],
        [date(2023, 1, 1)],
    ),
    "most trusted value that is present": (
        [
            ("acme", {"title": None}),
            ("rapid", {"title": "VP"}),
            ("crm", {"title": "CEO"}),
        ],
        "title",
        ["VP"],
        ["VP"],
    ),
    "unknown name against a real one": (
        [("rapid", {"name": None}), ("crm", {"name": "Ann"})],
        "name",
        ["N/A"],
        ["Ann"],
    ),
    "second link sees the merged name": (
        [("rapid", {"name": None}), ("crm", {"name": "Ann"}), ("acme", {"name": "Bo"})],
        "name",
        ["Bo"],
        ["Ann", "Bo"],
    ),
    "colleague without facts": (
        [
            ("acme", {"name": "Ann", **NULL_COMPANY_ATTRIBUTES}),
            ("acme", {"name": "Bo"}),
        ],
        "company_employees",
        [10, 10],
        [10, 10],
    ),
    "colleagues who disagree": (
        [
            ("acme", {"name": "Ann"}),
            ("acme", {"name": "Bo", "company_employees": "20"}),
        ],
        "company_employees",
        [10, 10],
        [10, 20],
    ),
    "no complete colleague": (
        [
            ("acme", {"name": "Ann", "country": None}),
            ("acme", {"name": "Bo", "company_employees": None}),
        ],
        "company_employees",
        [10, -1],
        [10, -1],
    ),
    "strangers without a company": (
        [
            ("acme", {"name": "Ann", "company_name": None}),
            ("crm", {"name": "Bo", "company_name": None}),
        ],
        "country",
        ["US", "US"],
        ["US", "N/A"],
    ),
    "December against the next January": (
        [("crm", {"updated_at": "2022-12-01"}), ("crm", {"updated_at": "2023-01-15"})],
        "updated_at",
        [date(2022, 12, 1)],
        [date(2023, 1, 15)],
    ),
    "survivor's creation date": (
        [
            ("crm", {"created_at": "2023-06-30", "updated_at": "2023-07-31"}),
            ("crm", {"created_at": "2023-06-20", "updated_at": "2023-07-21"}),
        ],
        "created_at",
        [date(2023, 6, 30)],
        [date(2023, 6, 20)],
    ),
    "tie goes to the last in order": (
        [("crm", {"title": "B"}), ("crm", {"title": "A"})],
        "title",
        ["B"],
        ["B"],
    ),
    "survivor takes nothing from the others": (
        [("crm", {"favorite_color": None, "updated_at": "2023-03-01"}), ("crm", {})],
        "favorite_color",
        ["N/A"],
        ["N/A"],
    ),
    "namesakes without phones": (
        [("crm", {"phone_number": None, "title": title}) for title in "AB"],
        "title",
        ["B"],
        ["A", "B"],
    ),
}


@pytest.fixture(scope="module")
def contacts(spark, tmp_path_factory):
    """Return resolved contacts for all cases by preset. Cases share no name, email, phone or company."""
    tables = {}
    isolation_columns = (
        "name",
        "email_address",
        "phone_number",
        "company_name",
        "company_domain",
        "ip_address",
    )
    for case, (records, *_) in CASES.items():
        for feed, overrides in records:
            row = record(**{**dict.fromkeys(isolation_columns, case), **overrides})
            tables.setdefault(f"{feed}_feed", []).append(row)
    data_dir = write_tables(tmp_path_factory.mktemp("cases"), **tables)
    contacts_by_preset = {}
    for name, preset in PRESETS.items():
        combined_df = resolution.combine_with_counts(
            staged_feeds(spark, data_dir, preset=preset), preset
        )
        contacts_by_preset[name] = sorted(
            resolution.resolve(combined_df, preset).collect()
        )
    return contacts_by_preset


@pytest.mark.parametrize("case", CASES)
def test_presets_produce_expected_values(contacts, case):
    _, column, expected_literal, expected_corrected = CASES[case]
    actual = {
        preset: [row[column] for row in rows if row.email_address == case]
        for preset, rows in contacts.items()
    }
    assert actual == {"literal": expected_literal, "corrected": expected_corrected}


@pytest.mark.parametrize("preset", PRESETS)
def test_ids_are_sequential_from_zero_in_name_order(contacts, preset):
    rows = contacts[preset]
    assert [row.contact_id for row in rows] == list(range(len(rows)))
    assert [row.name for row in rows] == sorted(row.name for row in rows)


def test_strict_staging_reports_malformed_column_and_value(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        crm_feed=[record(created_at="null")],
        acme_feed=[record(company_employees="51-200")],
    )
    crm_df, acme_df = (
        cleaning.stage(raw_feed(spark, data_dir, feed), feed, strict=True)
        for feed in ("crm", "acme")
    )
    assert crm_df.first().created_at is None
    with pytest.raises(Exception, match="malformed acme.company_employees: 51-200"):
        acme_df.collect()
