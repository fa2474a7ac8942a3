"""Matching on standardized keys: blocking, candidate pairs and their evaluation."""

from pyspark.sql import DataFrame, SparkSession

from kinfold.functions.cells import coalesce_unknown
from kinfold.functions.keys import STANDARD_KEYS
from kinfold.functions.sql import weighted_mode, comma_join, literal, present
from kinfold.operators import blocking
from kinfold.operators.blocking import PAIR, RAPID_AND_CRM
from kinfold.operators.cleaning import add_comparison_keys
from kinfold.operators.frames import (
    with_columns,
    melt,
    create_local_df,
    union_feeds,
    aggregate_by,
    union_all,
)
from kinfold.operators.matching import match_condition
from kinfold.operators.sampling import sample_undecided
from kinfold.operators.skew import lookup_join
from kinfold.rules import EMAIL_RULE
from kinfold.sources.dataset import keyed_records, read_table, staged_feed, staged_feeds
from kinfold.sources.scratch import materialize

# The two join keys for each match tier, from strictest to loosest.
TIERS = {
    1: ("email_key", "name_key"),
    2: ("phone_key", "name_key"),
    3: ("domain_key", "name_key"),
    4: ("email_key", "''"),
}
# This tier matches on email alone, so the email must belong to exactly one crm record.
SOLE_EMAIL_TIER = 4

EVALUATED_RULES = {
    "email_name_company": match_condition(EMAIL_RULE),
    "name_phone": (
        f"left_name = right_name "
        f"AND {coalesce_unknown('left_phone_number')} = {coalesce_unknown('right_phone_number')}"
    ),
    "email_key": "left_email_key = right_email_key",
    "name_domain_keys": "left_name_key = right_name_key AND left_domain_key = right_domain_key",
}


def standardize_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each record's match keys, ignoring case, formatting, name word order and legal forms."""
    records = add_comparison_keys(union_feeds(staged_feeds(spark, data_dir)))
    return records.selectExpr("feed", "record_id", *STANDARD_KEYS)


def blocking_key_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rapid-crm blocking statistics for each key from counts, without generating pairs."""
    records = keyed_records(spark, data_dir, RAPID_AND_CRM)
    value_counts = aggregate_by(
        melt(records, ["feed"], list(STANDARD_KEYS), "key_name", "value"),
        ["key_name", "value"],
        rapid="count_if(feed = 'rapid')",
        crm="count_if(feed = 'crm')",
    )
    zero_counts = create_local_df(
        spark,
        [(key, 0, 0) for key in STANDARD_KEYS],
        "key_name STRING, rapid BIGINT, crm BIGINT",
    )
    block_sizes = with_columns(
        union_all([value_counts, zero_counts]), n="IF(value IS NULL, 0, rapid * crm)"
    )
    return aggregate_by(
        block_sizes,
        ["key_name"],
        blocks="count_if(n > 0)",
        pairs="sum(n)",
        top_value=weighted_mode("IF(n > 0, value, NULL)", "n"),
        top_pairs="max(n)",
        rapid_unpaired="sum(IF(n = 0, rapid, 0))",
        crm_unpaired="sum(IF(n = 0, crm, 0))",
    )


def _keys(spark: SparkSession, data_dir: str) -> DataFrame:
    records = keyed_records(spark, data_dir, RAPID_AND_CRM)
    return materialize(records.selectExpr("feed", "record_id", *STANDARD_KEYS), "keys")


def compare_candidate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate rapid-crm candidate pairs and compute each pair's agreement pattern."""
    pairs = blocking.candidate_pairs(blocking.flag_communal(_keys(spark, data_dir)))
    comparisons = pairs.selectExpr(*PAIR, f"{blocking.agreement_pattern()} AS pattern")
    return with_columns(comparisons, agreements="length(translate(pattern, '0?', ''))")


def sample_pairs_for_review(
    spark: SparkSession, data_dir: str, per_pattern: int = 20, seed: int = 0
) -> DataFrame:
    """Sample undecided candidate pairs, stratified by agreement pattern, with sampling weights."""
    verdicts = blocking.latest_verdicts(read_table(spark, data_dir, "pair_reviews"))
    sample = sample_undecided(
        _keys(spark, data_dir), STANDARD_KEYS, verdicts, per_pattern, seed
    )
    return with_columns(
        sample, weight=f"stratum_pairs / least(stratum_pairs, {per_pattern})"
    )


def tiered_best_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the best crm match for each rapid record using tiered rules, strictest first.

    The crm feed is first aggregated to a count and latest record per key to avoid generating pairs.
    """
    join_keys = ["tier", "first", "second"]
    stack_args = comma_join(
        f"{tier}, {comma_join(keys)}" for tier, keys in TIERS.items()
    )

    def explode_tiers(feed: str) -> DataFrame:
        return keyed_records(spark, data_dir, [feed]).selectExpr(
            "record_id",
            "updated_at",
            f"stack({len(TIERS)}, {stack_args}) AS ({comma_join(join_keys)})",
        )

    crm_candidates = aggregate_by(
        explode_tiers("crm").filter(present(*join_keys)),
        join_keys,
        candidates="count(*)",
        crm_id="max(struct(updated_at, record_id)).record_id",
    ).filter(f"tier <> {SOLE_EMAIL_TIER} OR candidates = 1")
    best_matches = aggregate_by(
        lookup_join(explode_tiers("rapid"), crm_candidates, join_keys),
        ["record_id"],
        best_tier="min(IF(crm_id IS NULL, NULL, tier))",
        n="min_by(candidates, IF(crm_id IS NULL, NULL, tier))",
        crm_id="min_by(crm_id, IF(crm_id IS NULL, NULL, tier))",
    )
    return best_matches.selectExpr(
        "record_id AS rapid_id",
        "best_tier AS tier",
        "coalesce(n, 0) AS candidates",
        "crm_id",
    )


def evaluate_match_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the precision and recall of four match rules against the data stewards' labels."""
    rapid, crm = (
        add_comparison_keys(staged_feed(spark, data_dir, feed))
        for feed in RAPID_AND_CRM
    )
    pairs = blocking.labelled_pairs(
        read_table(spark, data_dir, "pair_reviews"), rapid, crm
    )
    outcomes = {
        "true_pos": "({}) IS TRUE AND label",
        "false_pos": "({}) IS TRUE AND NOT label",
        "false_neg": "({}) IS NOT TRUE AND label",
        "true_neg": "({}) IS NOT TRUE AND NOT label",
    }
    count_exprs = (
        comma_join(
            [
                literal(name),
                *(
                    f"count_if({template.format(rule)})"
                    for template in outcomes.values()
                ),
            ]
        )
        for name, rule in EVALUATED_RULES.items()
    )
    confusion_counts = pairs.selectExpr(
        f"stack({len(EVALUATED_RULES)}, {comma_join(count_exprs)}) AS (rule, {comma_join(outcomes)})"
    )
    return with_columns(
        confusion_counts,
        precision="try_divide(true_pos, true_pos + false_pos)",
        recall="try_divide(true_pos, true_pos + false_neg)",
    )
