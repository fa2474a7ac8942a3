"""Company-level jobs: attribute enrichment, name clustering and sales account rollups."""

from pyspark.sql import DataFrame, SparkSession

from kinfold.functions.cells import is_known, known
from kinfold.functions.sql import weighted_mode, comma_join, present
from kinfold.functions.topics import parse_topics
from kinfold.model import COMPANY_ATTRIBUTE_COLUMNS
from kinfold.operators import enrichment, resolution
from kinfold.operators.cleaning import fill_defaults, add_comparison_keys
from kinfold.operators.components import connected_components
from kinfold.operators.frames import with_columns, melt, union_feeds, aggregate_by
from kinfold.operators.skew import lookup_join
from kinfold.rules import CORRECTED
from kinfold.sources.dataset import staged_feed, staged_feeds
from kinfold.sources.scratch import materialize


def donor_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each company name with the complete donor attributes used to enrich its contacts."""
    contacts = fill_defaults(
        resolution.combine_with_counts(staged_feeds(spark, data_dir))
    )
    row_counts = aggregate_by(
        contacts,
        ["company_name"],
        contact_rows="sum(copies)",
        complete_rows=f"sum(IF({enrichment.is_complete()}, copies, 0))",
    )
    return row_counts.join(
        enrichment.donor_profiles(contacts), "company_name", "left"
    ).selectExpr(
        *row_counts.columns,
        "donor.name AS donor_name",
        *(f"donor.{column}" for column in COMPANY_ATTRIBUTE_COLUMNS),
    )


def enrich_crm_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each crm record with the attributes of its company's latest complete acme row.

    The company is looked up by name, falling back to domain.
    """
    donors = enrichment.filter_complete_rows(staged_feed(spark, data_dir, "acme"))
    latest_expr = (
        f"max(struct(updated_at, record_id, {comma_join(COMPANY_ATTRIBUTE_COLUMNS)}))"
    )
    crm = staged_feed(spark, data_dir, "crm")
    crm = lookup_join(
        crm,
        aggregate_by(donors, ["company_name"], by_name=latest_expr),
        ["company_name"],
    )
    crm = lookup_join(
        crm,
        aggregate_by(donors, ["company_domain"], by_domain=latest_expr),
        ["company_domain"],
    )
    return with_columns(crm, donor="coalesce(by_name, by_domain)").selectExpr(
        "record_id",
        "company_name",
        "company_domain",
        "IF(donor IS NULL, NULL, IF(by_name IS NULL, 'domain', 'name')) AS matched_on",
        "donor.record_id AS donor_id",
        *(f"donor.{column}" for column in COMPANY_ATTRIBUTE_COLUMNS),
    )


def company_attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find attributes that conflict across a company's acme contacts, with the most common value."""
    acme = staged_feed(spark, data_dir, "acme").filter("company_name IS NOT NULL")
    attributes = with_columns(
        acme, **{column: known(column) for column in COMPANY_ATTRIBUTE_COLUMNS}
    )
    unpivoted = melt(
        attributes, ["company_name"], COMPANY_ATTRIBUTE_COLUMNS, "attribute", "value"
    )
    group_keys = ["company_name", "attribute"]
    value_counts = aggregate_by(
        unpivoted.filter("value IS NOT NULL"), [*group_keys, "value"], n="count(*)"
    )
    return aggregate_by(
        value_counts,
        group_keys,
        known_rows="sum(n)",
        value_count="count(*)",
        top_value=weighted_mode("value", "n"),
        top_rows="max(n)",
    ).filter("value_count > 1")


def cluster_companies(
    spark: SparkSession, data_dir: str, max_degree: int = 10
) -> DataFrame:
    """Cluster company name variants and former names into accounts by shared domain.

    A name or domain with more than ``max_degree`` neighbours in the name-domain graph, such as
    ``Self-employed`` or an email provider, is a hub and contributes no edges.
    """
    records = union_feeds(staged_feeds(spark, data_dir))
    variants = aggregate_by(
        records, ["company_name", "company_domain"], records="count(*)"
    )
    name_domain_pairs = aggregate_by(
        add_comparison_keys(variants),
        ["company_key", "domain_key"],
        records="sum(records)",
    )
    name_domain_pairs = materialize(name_domain_pairs, "partners").filter(
        "company_key IS NOT NULL"
    )
    companies = aggregate_by(
        name_domain_pairs,
        ["company_key"],
        records="sum(records)",
        is_hub=f"count(domain_key) > {max_degree}",
    )
    links = lookup_join(
        name_domain_pairs.filter("domain_key IS NOT NULL"),
        companies.drop("records"),
        ["company_key"],
    )
    domains = aggregate_by(
        links,
        ["domain_key"],
        names="count(*)",
        anchor="min(IF(is_hub, NULL, company_key))",
    )
    edges = lookup_join(
        links.filter("NOT is_hub"),
        domains.filter(f"names BETWEEN 2 AND {max_degree}"),
        ["domain_key"],
        "inner",
    )
    components = connected_components(
        edges.selectExpr("company_key AS src", "anchor AS dst")
    )
    accounts = aggregate_by(
        components, ["component"], first_name="min(node)", names="count(*)"
    )
    members = lookup_join(components, accounts, ["component"]).withColumnRenamed(
        "node", "company_key"
    )
    return companies.join(members, "company_key", "left").selectExpr(
        "company_key",
        "coalesce(first_name, company_key) AS account_key",
        "coalesce(names, 1) AS account_names",
        "records",
        "is_hub",
    )


def infer_visitor_companies(
    spark: SparkSession, data_dir: str, min_share: float = 0.8, min_support: int = 2
) -> DataFrame:
    """Infer missing company domains for rapid records from others with the same IP address.

    An IP address maps to its most common domain if that appears in at least ``min_support`` of
    its records and ``min_share`` of those with a domain. This excludes widely shared gateways.
    """
    rapid = add_comparison_keys(staged_feed(spark, data_dir, "rapid"))
    keys = ["ip_address", "domain_key"]
    domain_counts = aggregate_by(rapid.filter(present(*keys)), keys, n="count(*)")
    domain_by_ip = aggregate_by(
        domain_counts,
        ["ip_address"],
        proposed_domain=weighted_mode("domain_key", "n"),
        support="max(n)",
        share="max(n) / sum(n)",
    ).filter(f"support >= {min_support} AND share >= {min_share}D")
    missing_domain = rapid.filter("domain_key IS NULL").selectExpr(
        "record_id", "ip_address"
    )
    return lookup_join(missing_domain, domain_by_ip, ["ip_address"], "inner")


def account_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize corrected contacts per company: reachability, opt-outs, activity and top topic."""
    staged = staged_feeds(spark, data_dir, preset=CORRECTED)
    merged = resolution.merge(
        resolution.combine_with_counts(staged, CORRECTED), CORRECTED
    )
    contact_topics = merged.filter(is_known("company_name")).selectExpr(
        "*", f"posexplode_outer({parse_topics('intent_signals')}) AS (position, topic)"
    )
    conditions = {
        "contacts": "TRUE",
        "opted_out": "do_not_call",
        "callable": f"NOT do_not_call AND {is_known('phone_number')}",
        "with_email": is_known("email_address"),
        "with_intent": "topic IS NOT NULL",
    }
    # A contact has one row per topic; count only the first to avoid double counting.
    topic_stats = aggregate_by(
        with_columns(contact_topics, people="IF(position > 0, 0, copies)"),
        ["company_name", "topic"],
        **{
            name: f"sum(IF({condition}, people, 0))"
            for name, condition in conditions.items()
        },
        holders="sum(copies)",
        last_updated="max(updated_at)",
    )
    return aggregate_by(
        topic_stats,
        ["company_name"],
        **{name: f"sum({name})" for name in conditions},
        top_topic=weighted_mode("topic", "holders"),
        last_updated="max(last_updated)",
    )
