"""Fuzzy matching jobs for spelling variants and near-duplicates that exact matching misses."""

from pyspark.sql import DataFrame, SparkSession

from kinfold.functions.keys import trigrams
from kinfold.functions.sql import array_literal, weighted_mode, comma_join, present
from kinfold.operators.cleaning import add_comparison_keys
from kinfold.operators.frames import with_columns, union_feeds, aggregate_by
from kinfold.operators.similarity import one_edit_pairs, similar_sets
from kinfold.operators.skew import lookup_join, skew_join
from kinfold.sources.dataset import keyed_records, staged_feeds
from kinfold.sources.scratch import materialize

# Patterns for deriving an email's local part from a name. Earlier patterns win ties.
EMAIL_PATTERNS = {
    "first.last": "concat(given, '.', family)",
    "flast": "concat(left(given, 1), family)",
    "firstlast": "concat(given, family)",
    "first_last": "concat(given, '_', family)",
    "last.first": "concat(family, '.', given)",
    "first": "given",
}


def _count_names_by_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ``records`` for each ``domain_key`` and ``name_key``."""
    group_keys = ("domain_key", "name_key")
    records = union_feeds(staged_feeds(spark, data_dir))
    raw_name_counts = aggregate_by(
        records, ["company_domain", "name"], records="count(*)"
    )
    name_counts = aggregate_by(
        add_comparison_keys(raw_name_counts), group_keys, records="sum(records)"
    )
    return materialize(name_counts, "staff-names").filter(present(*group_keys))


def fuzzy_name_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely typos: all name pairs within a company domain with an edit distance of one."""
    pairs = one_edit_pairs(
        _count_names_by_domain(spark, data_dir), "domain_key", "name_key"
    )
    name_structs = comma_join(
        f"struct({side}_name_key AS name, {side}_records AS records)"
        for side in ("left", "right")
    )
    return with_columns(
        pairs, a=f"least({name_structs})", b=f"greatest({name_structs})"
    ).selectExpr(
        "left_domain_key AS domain_key",
        "a.name AS name_a",
        "b.name AS name_b",
        "a.records AS records_a",
        "b.records AS records_b",
    )


def phonetic_name_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group name variants that share Soundex codes within each company domain."""
    name_counts = _count_names_by_domain(spark, data_dir).filter(
        "name_key NOT RLIKE '[^a-z ]'"
    )
    soundex_codes = "transform(split(name_key, ' '), word -> soundex(word))"
    return aggregate_by(
        with_columns(
            name_counts, sound_key=f"array_join(sort_array({soundex_codes}), ' ')"
        ),
        ["domain_key", "sound_key"],
        spellings="count(*)",
        records="sum(records)",
        top_name=weighted_mode("name_key", "records"),
    ).filter("spellings > 1")


def similar_company_names(
    spark: SparkSession, data_dir: str, threshold: float = 0.7
) -> DataFrame:
    """Find near-duplicate company names across all feeds by trigram similarity."""
    company_names = (
        union_feeds(staged_feeds(spark, data_dir)).select("company_name").distinct()
    )
    company_keys = add_comparison_keys(company_names).select("company_key").distinct()
    pairs = similar_sets(
        with_columns(company_keys, tokens=trigrams("company_key")), threshold
    )
    return pairs.selectExpr(
        "least(left_company_key, right_company_key) AS company_a",
        "greatest(left_company_key, right_company_key) AS company_b",
        "similarity",
    )


def near_duplicate_records(
    spark: SparkSession, data_dir: str, threshold: float = 0.75
) -> DataFrame:
    """Find near-duplicate crm records by name, email local part and phone.

    Records with the same trigram set share a ``shape`` id. Distinct sets are compared once, and
    only the similar ones are expanded back to record pairs.
    """
    crm = keyed_records(spark, data_dir, ["crm"])
    trigram_expr = trigrams(
        "name_key", "substring_index(email_key, '@', 1)", "phone_key"
    )
    tokenized = crm.selectExpr(
        "record_id",
        f"IF(name_key IS NULL, array(), sort_array({trigram_expr})) AS tokens",
    )
    tokenized = materialize(tokenized, "trigrams").filter("size(tokens) > 0")
    token_sets = aggregate_by(
        tokenized, ["tokens"], shape="min(record_id)", entries="count(*)"
    )
    token_sets = materialize(token_sets, "shapes")
    members = lookup_join(tokenized, token_sets, ["tokens"], "inner").selectExpr(
        "shape", "record_id"
    )
    members = materialize(members, "members")

    similar_pairs = similar_sets(token_sets, threshold).selectExpr(
        "left_shape", "right_shape", "similarity"
    )
    self_pairs = token_sets.filter("entries > 1").selectExpr("shape", "shape", "1D")
    set_pairs = materialize(similar_pairs.union(self_pairs), "similar-shapes")
    left = members.toDF("left_shape", "a")
    right = members.toDF("right_shape", "b")
    left_expanded = skew_join(set_pairs, left, "left_shape", "right_shape", "a")
    record_pairs = skew_join(left_expanded, right, "right_shape", "a", "b")
    return record_pairs.filter("left_shape <> right_shape OR a < b").selectExpr(
        "least(a, b) AS left_id", "greatest(a, b) AS right_id", "similarity"
    )


def infer_missing_emails(
    spark: SparkSession, data_dir: str, min_support: int = 3
) -> DataFrame:
    """Infer each domain's email pattern and propose addresses for crm records without one.

    Only names of exactly two ASCII words are used, both for inference and for proposals.
    """
    records = union_feeds(staged_feeds(spark, data_dir)).filter(
        r"company_domain IS NOT NULL AND name RLIKE r'\A[A-Za-z]+ [A-Za-z]+\z'"
    )
    records = with_columns(
        records,
        given="lower(substring_index(name, ' ', 1))",
        family="lower(substring_index(name, ' ', -1))",
    )
    email_exprs = comma_join(
        f"concat({local_part}, '@', company_domain)"
        for local_part in EMAIL_PATTERNS.values()
    )
    candidates = records.selectExpr(
        "*", f"posexplode(array({email_exprs})) AS (choice, address)"
    )
    pattern_counts = aggregate_by(
        candidates.filter("address = email_address"),
        ["company_domain", "choice"],
        n="count(*)",
    )
    top_patterns = aggregate_by(
        pattern_counts.filter(f"n >= {min_support}"),
        ["company_domain"],
        choice=weighted_mode("choice", "n"),
        support="max(n)",
    )
    crm_without_email = records.filter("feed = 'crm' AND email_address IS NULL")
    return lookup_join(
        crm_without_email, top_patterns, ["company_domain"], "inner"
    ).selectExpr(
        "record_id",
        "company_domain",
        f"{array_literal(EMAIL_PATTERNS)}[choice] AS pattern",
        "support",
        f"array({email_exprs})[choice] AS proposed_email",
    )
