"""Split over-merged clusters in which weak matches transitively linked different people.

Over-merging is caused by shared mailboxes, phone numbers and IP addresses, by placeholder names,
and by unnamed records that match everyone. Each cluster is relinked using only evidence that
identifies a single person. Clusters can split but never merge.
"""

from functools import partial

from pyspark.sql import DataFrame

from kinfold.functions.keys import STANDARD_KEYS
from kinfold.functions.names import similar_names
from kinfold.functions.sql import is_in, comma_join, present, weighted_mode_struct
from kinfold.operators.blocking import COMMUNAL_NAMES
from kinfold.operators.clustering import LinkGroup, memberships, with_clusters
from kinfold.operators.frames import with_columns, aggregate_by
from kinfold.operators.skew import AddTotalsFn, lookup_join, transform_groups
from kinfold.sources.scratch import materialize

IDENTIFIERS = ("phone_key", "email_key", "ip_address")

# Role-based mailboxes, which belong to a business function rather than a person.
ROLE_MAILBOXES = (
    "admin",
    "contact",
    "hello",
    "info",
    "office",
    "sales",
    "support",
    "team",
)

_KEYS = (*STANDARD_KEYS, "ip_address")
_VALUE = ("value", "identifier")


def _mask_placeholder_names(
    nodes: DataFrame, clusters: DataFrame, parent_col: str, max_sharers: int
) -> DataFrame:
    """Null out names that occur at many company domains in a cluster, with no majority domain."""
    group_keys = [parent_col, "name_key"]
    cluster_sizes = aggregate_by(clusters, [parent_col], n="count(*)")
    large_clusters = lookup_join(
        clusters, cluster_sizes.filter(f"n > {max_sharers}"), [parent_col], "left_semi"
    )
    named_nodes = nodes.filter(present("name_key")).join(
        large_clusters.hint("merge"), "node"
    )
    named_nodes = materialize(
        named_nodes.select("node", *group_keys, "domain_key"), "named"
    )
    domain_counts = aggregate_by(
        named_nodes.filter(present("domain_key")),
        [*group_keys, "domain_key"],
        n="count(*)",
    )
    names = aggregate_by(
        domain_counts,
        group_keys,
        is_filler=f"count(*) > {max_sharers} AND 2 * max(n) <= sum(n)",
    )
    placeholders = lookup_join(
        named_nodes, names.filter("is_filler"), group_keys, "inner"
    ).select("node", "is_filler")
    flagged = nodes.join(materialize(placeholders, "fillers"), "node", "left")
    return with_columns(flagged, name_key="IF(is_filler, NULL, name_key)").drop(
        "is_filler"
    )


def _resolve_identifier_owners(
    uses: DataFrame, totals: AddTotalsFn, max_sharers: int
) -> DataFrame:
    """Resolve the owner (``holder``) of each occurrence of a phone, email or IP address.

    Variants of an identifier's most frequent name are mapped to that name. Unnamed occurrences
    are assigned to it if it covers at least half of the named ones. An identifier with more than
    ``max_sharers`` names and no such dominant name has no owner.
    """
    with_name_counts = totals(
        uses, [*_VALUE, "name_key"], n="count(*)", first_use="min(node)"
    )
    with_mode = totals(
        with_name_counts,
        _VALUE,
        usual=weighted_mode_struct("name_key", "n"),
        names="count_if(name_key IS NOT NULL AND node = first_use)",
    )
    with_mode = with_columns(
        with_mode.drop("n", "first_use"), usual="coalesce(usual.value, '')"
    )
    matches_mode = f"name_key IS NULL OR {similar_names('name_key', 'usual')}"
    with_margin = totals(
        with_columns(with_mode, holder=f"IF({matches_mode}, usual, name_key)"),
        _VALUE,
        lead="sum(CASE WHEN name_key IS NULL THEN 0 WHEN holder = usual THEN 1 ELSE -1 END)",
    )
    is_reliable = f"lead >= 0 OR name_key IS NOT NULL AND names <= {max_sharers}"
    return with_columns(with_margin, holder=f"IF({is_reliable}, holder, NULL)")


def _with_identifier_owners(nodes: DataFrame, max_sharers: int) -> DataFrame:
    """Add each identifier's owner, joining only the owners that differ from the record's name."""
    stack_args = comma_join(f"{index}, {key}" for index, key in enumerate(IDENTIFIERS))
    uses = nodes.selectExpr(
        "node",
        "name_key",
        f"stack({len(IDENTIFIERS)}, {stack_args}) AS (identifier, value)",
    )
    with_owners = transform_groups(
        uses.filter("value IS NOT NULL"),
        _VALUE,
        partial(_resolve_identifier_owners, max_sharers=max_sharers),
    )
    owner_overrides = aggregate_by(
        with_owners.filter("NOT holder <=> name_key").repartition("node"),
        ["node"],
        others="map_from_entries(collect_list(struct(identifier, holder)))",
    )
    owner_exprs = {
        f"{key}_holder": f"IF(map_contains_key(others, {index}), others[{index}], name_key)"
        for index, key in enumerate(IDENTIFIERS)
    }
    return with_columns(
        nodes.join(owner_overrides.hint("merge"), "node", "left"), **owner_exprs
    ).drop("others")


def split_clusters(
    nodes: DataFrame,
    clusters: DataFrame,
    parent_col: str,
    max_sharers: int = COMMUNAL_NAMES,
) -> DataFrame:
    """Add a finer-grained ``cluster`` column to ``clusters``.

    Records that match on every key are never separated. Names that occur at more than
    ``max_sharers`` domains in a cluster, and identifiers with more than that many names, are
    ignored as evidence unless one domain or name dominates.

    Args:
        nodes: Materialized, standardized records, each with a unique ``node``.
        clusters: One materialized row per ``node``, with its current cluster in ``parent_col``.
    """
    node_keys = nodes.selectExpr("node", *_KEYS, "name_key AS given_name")
    masked = _mask_placeholder_names(node_keys, clusters, parent_col, max_sharers)
    masked = with_columns(masked, filler="IF(name_key IS NULL, given_name, NULL)").drop(
        "given_name"
    )
    parent_clusters = clusters.select("node", parent_col).hint("merge")
    with_owners = _with_identifier_owners(masked, max_sharers).join(
        parent_clusters, "node", "left"
    )
    # Unnamed records link by phone, and by email only if it is a personal one with the same owner.
    is_role = is_in("substring_index(email_key, '@', 1)", ROLE_MAILBOXES)
    is_ambiguous_email = (
        f"{is_role} OR NOT {similar_names('phone_key_holder', 'email_key_holder')}"
    )
    with_owners = with_columns(
        with_owners,
        email_key_holder=f"IF(name_key IS NULL AND ({is_ambiguous_email}), NULL, email_key_holder)",
        ip_address_holder="IF(name_key IS NULL, NULL, ip_address_holder)",
    )
    has_personal_email_and_phone = (
        f"{present('email_key_holder', 'phone_key_holder')} AND NOT {is_role}"
    )
    # Most owners equal the record's name, so store only those that differ.
    owner_cols = [f"{key}_holder" for key in IDENTIFIERS]
    encode_exprs = {
        c: f"IF({c} <=> name_key, NULL, struct({c} AS other))" for c in owner_cols
    }
    decode_exprs = {c: f"IF({c} IS NULL, name_key, {c}.other)" for c in owner_cols}
    with_owners = with_columns(
        materialize(with_columns(with_owners, **encode_exprs), "held", compact=True),
        **decode_exprs,
    )
    match_keys = [
        (f"to_json(array({comma_join(_KEYS)}, filler))",),
        # An identifier that never occurs with a name links records only within one company.
        *(
            (key, f"IF({key}_holder = '', domain_key, {key}_holder)")
            for key in IDENTIFIERS
        ),
        ("name_key", "domain_key"),
        ("name_key", "company_key"),
        # A match on both personal email and phone overrides the name, which may use another script.
        ("email_key", f"IF({has_personal_email_and_phone}, phone_key, NULL)"),
    ]
    groups = [LinkGroup((parent_col, *key_exprs)) for key_exprs in match_keys]
    return with_clusters(clusters, memberships(with_owners, groups))
