"""Tests against hand-computed results, covering each tie-breaking and null-handling rule."""

from datetime import date, datetime

from kinfold.plans import (
    candidates,
    companies,
    history,
    link_audit,
    linking,
    merge_audit,
    people,
)
from tests.support import record, values, write_tables


def person(name, **overrides):
    """Build a record whose default email, phone and IP address are unique to `name`."""
    phone = int.from_bytes(name.encode()) % 10**10
    identifiers = {
        "email_address": f"{name}@oak.example",
        "phone_number": f"{phone:010}",
    }
    return record(**{"name": name, **identifiers, "ip_address": name, **overrides})


def test_employer_change_requires_lasting_company_and_domain_change_on_later_day(
    spark, tmp_path
):
    def make_job(name, company, day, domain=None):
        updated_at = day and f"2023-01-0{day}"
        return person(
            name,
            company_name=company,
            company_domain=domain or company,
            updated_at=updated_at,
        )

    crm = [
        *(
            make_job("mover", "oak", 1),
            make_job("mover", "elm", 2),
            make_job("mover", "oak", None),
        ),
        *(
            make_job("returner", "oak", 1),
            make_job("returner", "elm", 2),
            make_job("returner", "oak", 3),
        ),
        *(make_job("renamed", "oak", 1), make_job("renamed", "elm", 2, domain="oak")),
        *(
            make_job("sameday", "oak", 1),
            make_job("sameday", "elm", 1),
            make_job("sameday", None, 2),
        ),
        *(make_job("tied", "oak", 1), make_job("tied", "elm", 2)),
    ]
    data_dir = write_tables(
        tmp_path, crm_feed=crm, acme_feed=[make_job("tied", "ash", 2)]
    )
    changes_df = people.employer_changes(spark, data_dir)
    assert values(
        changes_df, "name_key", "feed", "record_id", "from_company", "to_company"
    ) == [
        ("mover", "crm", 2, "oak", "elm"),
        ("returner", "crm", 6, "elm", "oak"),
        ("tied", "acme", 1, "oak", "ash"),
    ]


def test_best_match_prefers_lowest_tier_then_latest_date_then_highest_id(
    spark, tmp_path
):
    crm = [person("ann"), person("ann"), person("ann", updated_at=None), person("bo")]
    crm += [person("ann", email_address=None, updated_at="2024-01-01")]
    rapid = [
        person("ann"),
        person("ann", email_address=None),
        person("bo", email_address=None, phone_number=None),
        {**person("bo"), "name": None},
        {**person("ann"), "name": None},
    ]
    data_dir = write_tables(tmp_path, crm_feed=crm, rapid_feed=rapid)
    assert sorted(candidates.tiered_best_match(spark, data_dir).collect()) == [
        (1, 1, 3, 2),
        (2, 2, 4, 5),
        (3, 3, 1, 4),
        (4, 4, 1, 4),
        (5, None, 0, None),
    ]


def test_validity_period_ends_when_contact_changes_or_is_missing(spark, tmp_path):
    day_by_version = {1: 1, 2: 4, 3: 2, 4: 2, 5: 3}
    versions = [
        {"version_id": version_id, "feed": "crm", "modified_at": datetime(2025, 1, day)}
        for version_id, day in day_by_version.items()
    ]
    rows = [
        *(
            record(version_id=1, title=None),
            record(version_id=1, title="Z", updated_at=None),
        ),
        *(record(version_id=3, title=None), record(version_id=3, email_address=None)),
        *(record(version_id=4, title="a"), record(version_id=4, title="B")),
        *(record(version_id=2, title="a"), record(version_id=99, title="unlisted")),
    ]
    data_dir = write_tables(tmp_path, feed_versions=versions, crm_snapshots=rows)
    history_df = history.crm_contact_history(spark, data_dir)
    actual_df = history_df.selectExpr(
        "version_id", "title", "day(valid_from)", "day(valid_to)"
    )
    assert sorted(actual_df.collect()) == [
        (1, None, 1, 2),
        (2, "a", 4, None),
        (4, "a", 2, 3),
    ]


def test_golden_field_prefers_latest_date_then_feed_priority_then_highest_id(
    spark, tmp_path
):
    crm = [record(title="crm", favorite_color=color) for color in ("red", "blue")]
    crm += [record(favorite_color="green", updated_at=None, created_at="2020-01-01")]
    acme = [record(title="acme", phone_number="-1", country=None)]
    rapid = [
        record(phone_number="2"),
        record(updated_at="2001-01-01", do_not_call="tRuE"),
    ]
    rapid += [person("bo", do_not_call=" 1", created_at=None, title=None)]
    data_dir = write_tables(tmp_path, crm_feed=crm, acme_feed=acme, rapid_feed=rapid)
    ann, bo = sorted(people.golden_records(spark, data_dir).collect())
    assert (ann[:4], bo[:4]) == (("acme", 1, 6, True), ("rapid", 3, 1, False))
    assert (ann.title, ann.phone_number, ann.favorite_color) == ("acme", "2", "blue")
    assert (ann.country, ann.do_not_call, ann.created_at) == (
        None,
        True,
        date(2020, 1, 1),
    )
    assert (bo.title, bo.do_not_call, bo.created_at) == (None, False, None)


def test_unmatched_record_reports_first_applicable_reason(spark, tmp_path):
    crm = [person(name) for name in "abcdef"] + [person("g", email_address=None)]
    rapid = [
        person("a"),
        *[{**person("b"), "name": None, "company_name": None, "company_domain": None}]
        * 2,
        person("x", email_address="b@oak.example"),
        person("y", email_address="c@oak.example"),
        *(person("c", ip_address=None), person("d", ip_address=None)),
        person("e", email_address=" E@OAK.example "),
        person("f", email_address="\tf@oak.example"),
        person("g", email_address=None),
    ]
    data_dir = write_tables(tmp_path, crm_feed=crm, rapid_feed=rapid)
    assert values(
        link_audit.unmatched_crm_reasons(spark, data_dir), "record_id", "reason"
    ) == [
        (2, "company_differs"),
        (3, "name_differs"),
        (4, "dropped_as_duplicate"),
        (5, "email_spelling"),
        (6, "not_in_rapid"),
        (7, "no_email"),
    ]


def test_companies_cluster_through_keys_with_degree_ten_but_not_eleven(spark, tmp_path):
    edges = [("a", "x"), ("b", "x"), ("b", "y"), ("c", "y")]
    edges += [("d", None), ("e", None), (None, "x")]
    edges += [(f"ten{n}", "ten") for n in range(10)] + [
        (f"many{n}", "many") for n in range(11)
    ]
    edges += [("hub", domain) for domain in "x0123456789"]
    crm = [record(company_name=name, company_domain=domain) for name, domain in edges]
    rows = companies.cluster_companies(
        spark, write_tables(tmp_path, crm_feed=crm)
    ).collect()
    accounts = {row.company_key: row[1:] for row in rows}
    assert len(rows) == 27
    assert [accounts[key] for key in ("b", "c", "e", "ten9", "many9", "hub")] == [
        ("a", 3, 2, False),
        ("a", 3, 1, False),
        ("e", 1, 1, False),
        ("ten0", 10, 1, False),
        ("many9", 1, 1, False),
        ("hub", 1, 11, True),
    ]


def test_rollup_counts_topics_once_per_contact_and_breaks_ties_by_smallest(
    spark, tmp_path
):
    rapid = [
        person("a", intent_signals='["b", "b", "Z"]', do_not_call="1"),
        person("b", intent_signals='["b", 1]', phone_number=None),
        person("c", intent_signals='["b"', email_address=None, updated_at=None),
        person("d", company_name="Elm", intent_signals=None, updated_at=None),
        person("e", company_name=None),
    ]
    accounts_df = companies.account_rollup(
        spark, write_tables(tmp_path, rapid_feed=rapid)
    )
    assert sorted(accounts_df.collect()) == [
        ("Elm", 1, 0, 1, 1, 0, None, None),
        ("Oak", 3, 1, 1, 2, 1, "Z", date(2023, 2, 1)),
    ]


def test_reports_opt_outs_lost_to_later_record_or_flag_format(spark, tmp_path):
    rapid = [
        *[person("a", do_not_call="TRUE", updated_at="2022-01-01")] * 2,
        person("a"),
        *(person("b", do_not_call="1", updated_at=None), person("b", do_not_call=None)),
        person("c", do_not_call="TRUE"),
        person("d", do_not_call=" true"),
        person("e", do_not_call="true", email_address="N/A"),
    ]
    lost_df = merge_audit.lost_opt_outs(spark, write_tables(tmp_path, rapid_feed=rapid))
    assert values(lost_df, "name", "requests", "last_requested") == [
        ("a", 2, date(2022, 1, 1)),
        ("b", 1, None),
    ]


def test_case_insensitive_match_ignores_only_case_and_trailing_spaces(spark, tmp_path):
    crm = [person(name) for name in "abcd"] + [person("e", email_address=None)]
    rapid = [
        person("A ", email_address="A@OAK.example  ", ip_address="FE80"),
        person("a", ip_address="fe80 ", updated_at="2020-01-01"),
        person("n/A", email_address="b@oak.example"),
        person(" c", email_address="c@oak.example"),
        person("d\t", email_address="d@oak.example"),
        person("e", email_address=None),
    ]
    data_dir = write_tables(tmp_path, crm_feed=crm, rapid_feed=rapid)
    combined = linking.combine_contacts_ignoring_case(spark, data_dir).collect()
    linked_names = [
        row.name for row in combined if row.favorite_color and row.intent_signals
    ]
    assert (sorted(linked_names), len(combined)) == (["A ", "n/A"], 8)
