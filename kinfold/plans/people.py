"""Person-level entity resolution jobs: record clustering and the outputs derived from it."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from kinfold.functions.keys import PLACEHOLDER_PHONE_KEY, phone_key
from kinfold.functions.sql import comma_join, literal, present
from kinfold.model import DATE_COLUMNS
from kinfold.operators import clustering
from kinfold.operators.blocking import COMMUNAL_NAMES
from kinfold.operators.cleaning import add_comparison_keys
from kinfold.operators.clustering import GOLDEN_FIELDS, LINK_COLUMNS, RECORD, ROOT
from kinfold.operators.frames import with_columns, union_feeds, aggregate_by
from kinfold.operators.maintenance import ClusterTable
from kinfold.operators.skew import lookup_join
from kinfold.operators.splitting import split_clusters
from kinfold.operators.tracing import trace_links
from kinfold.rules import LITERAL_WITH_LENIENT_FLAGS
from kinfold.sources.csv_files import write_csv
from kinfold.sources.dataset import keyed_records, staged_feeds
from kinfold.sources.scratch import materialize, output_folder
from kinfold.sources.tables import refresh_table

NEW_FROM = date(2024, 10, 1)

_GOLDEN_INPUTS = (*GOLDEN_FIELDS, *DATE_COLUMNS, "do_not_call")
_COUNTRY_PARTITION_EXPR = (
    r"IF(country RLIKE r'\A[A-Za-z0-9-]{1,32}\z', country, sha2(country, 256))"
)


def _records(spark: SparkSession, data_dir: str, *extra_columns: str) -> DataFrame:
    """Load the records of all feeds with their link columns and any ``extra_columns``."""
    records = union_feeds(
        staged_feeds(spark, data_dir, preset=LITERAL_WITH_LENIENT_FLAGS)
    )
    return records.selectExpr(*dict.fromkeys([*RECORD, *LINK_COLUMNS, *extra_columns]))


def cluster_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all records by transitive matches, identifying each cluster by its first record."""
    clustered = clustering.cluster_records(_records(spark, data_dir))
    records_with_roots = clustering.with_roots(clustered.selectExpr(*RECORD, "cluster"))
    return records_with_roots.drop("cluster")


def trace_cluster_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's hop count to its cluster root, its next hop and that hop's rule."""
    return trace_links(_records(spark, data_dir, "updated_at"))


def update_contact_clusters(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    new_from: date = NEW_FROM,
) -> DataFrame:
    """Add new records to the ``clusters`` table and report created, extended and merged clusters.

    If the table does not exist, it is first initialized from the records whose ``updated_at`` is
    null or earlier than ``new_from``.
    """
    records = _records(spark, data_dir, "updated_at")
    table = ClusterTable(spark, f"{output_folder(spark, out_dir)}/clusters")
    if not table.exists():
        table.create(records.filter(f"(updated_at >= DATE '{new_from}') IS NOT TRUE"))
    return table.add(records)


def split_overmerged_clusters(
    spark: SparkSession, data_dir: str, max_sharers: int = COMMUNAL_NAMES
) -> DataFrame:
    """Split clusters over-merged through shared mailboxes, placeholders or records with no name.

    Returns one row per record with its cluster's root, the root and size of its person-level
    subcluster, and whether the cluster was split. A name or value associated with more than
    ``max_sharers`` domains or names is treated as a placeholder.
    """
    nodes = clustering.as_nodes(
        add_comparison_keys(_records(spark, data_dir)), compact=True
    )
    clusters = clustering.with_clusters(nodes, clustering.memberships(nodes))
    clusters = materialize(
        clusters.selectExpr("node", *RECORD, "cluster AS original"), "clusters"
    )
    subclusters = split_clusters(nodes, clusters, "original", max_sharers)
    members = materialize(subclusters.drop("node"), "members")
    people = clustering.per_cluster(
        members, original="min(original)", person_size="count(*)"
    )
    people = materialize(people, "people")
    original_clusters = aggregate_by(
        people,
        ["original"],
        root=f"min(struct({comma_join(ROOT)}))",
        cluster_size="sum(person_size)",
    )
    people = lookup_join(people, original_clusters.hint("merge"), ["original"]).hint(
        "merge"
    )
    return lookup_join(members.drop("original"), people, ["cluster"]).selectExpr(
        *RECORD,
        "root.*",
        "cluster_size",
        "root_feed AS person_feed",
        "root_id AS person_id",
        "person_size",
        "person_size < cluster_size AS was_split",
    )


def golden_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write one record per person to ``golden_records``, using each field's latest known value."""
    clustered = clustering.cluster_records(_records(spark, data_dir, *_GOLDEN_INPUTS))
    golden = clustering.golden_records(clustered).drop("cluster")
    return refresh_table(golden, f"{output_folder(spark, out_dir)}/golden_records")


def export_call_list(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export callable numbers as CSV to ``call_list/country=<code>``, honouring every opt-out.

    An opt-out suppresses every number in any of the person's records, including for colleagues
    who share it. A shared number is listed under the most recently updated person.

    Country values that are not short, path-safe codes are hashed for the partition directory
    name. The original value is preserved in ``country_text``.
    """
    clustered = clustering.cluster_records(_records(spark, data_dir, *_GOLDEN_INPUTS))
    fields = ("name", "phone_number", "company_name", "country")
    golden = clustering.golden_records(clustered, fields)
    golden = materialize(
        with_columns(golden, phone_key=phone_key("phone_number")), "golden"
    )
    opted_out_records = lookup_join(
        clustered,
        golden.filter("do_not_call").select("cluster"),
        ["cluster"],
        "left_semi",
    )
    suppression_list = opted_out_records.selectExpr(
        f"{phone_key('phone_number')} AS phone_key"
    ).distinct()

    newest_first = "updated_at IS NULL, -unix_date(updated_at)"
    phone_numbers = aggregate_by(
        golden.filter(f"phone_key <> {literal(PLACEHOLDER_PHONE_KEY)}"),
        ["phone_key"],
        people="count(*)",
        listed_as=f"min(struct({newest_first}, {comma_join(ROOT)}, name, company_name, country))",
    )
    call_list = phone_numbers.join(
        suppression_list, "phone_key", "left_anti"
    ).selectExpr(
        "phone_key",
        "people",
        *(f"listed_as.{column}" for column in (*ROOT, "name", "company_name")),
        "coalesce(listed_as.country, 'unknown') AS country",
    )
    call_list = materialize(call_list, "calls")
    output_path = f"{output_folder(spark, out_dir)}/call_list"
    export_rows = with_columns(
        call_list, country_text="country", country=_COUNTRY_PARTITION_EXPR
    )
    write_csv(
        export_rows.hint("rebalance", "country"), output_path, partition_by=["country"]
    )
    return call_list


def employer_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect people, identified by name and phone, who changed employer and did not return.

    Changes are detected between the last record of one day and the first of a later day. Records
    are pre-aggregated to those two per day, so each window partition has at most one row per date.
    """
    person_keys = ["name_key", "phone_key"]
    columns = [*RECORD, *person_keys, "company_key", "domain_key", "updated_at"]
    records = materialize(keyed_records(spark, data_dir).selectExpr(*columns), "keys")
    records = records.filter(present(*columns))
    employment = f"struct({comma_join(RECORD)}, company_key, domain_key, updated_at)"
    daily = aggregate_by(
        records,
        [*person_keys, "updated_at"],
        first=f"min({employment})",
        last=f"max({employment})",
    )
    transitions = with_columns(
        daily,
        before=f"lag(last) OVER (PARTITION BY {comma_join(person_keys)} ORDER BY updated_at)",
    )
    changes = transitions.filter(
        "first.company_key <> before.company_key AND first.domain_key <> before.domain_key"
    ).selectExpr(
        "first.feed",
        "first.record_id",
        *person_keys,
        "before.company_key AS from_company",
        "first.company_key AS to_company",
        "before.updated_at AS last_seen",
        "updated_at AS first_seen",
    )
    last_seen_by_company = aggregate_by(
        with_columns(records, from_company="company_key"),
        [*person_keys, "from_company"],
        last_seen="max(updated_at)",
    )
    return lookup_join(
        changes, last_seen_by_company, last_seen_by_company.columns, "left_semi"
    )
