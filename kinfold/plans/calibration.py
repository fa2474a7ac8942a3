"""Unsupervised estimation of field match weights and feed trust scores.

Both models depend on the data only through the counts of a few agreement patterns. Spark
computes those counts in one pass, and the driver then fits the models on a few dozen numbers.
"""

import math
from collections import Counter

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from kinfold.functions.cells import is_known
from kinfold.functions.sql import comma_join, literal, present
from kinfold.model import DETAIL_COLUMNS, FEEDS
from kinfold.operators.blocking import RAPID_AND_CRM
from kinfold.operators.frames import (
    with_columns,
    create_local_df,
    union_feeds,
    aggregate_by,
    union_all,
)
from kinfold.operators.matching import subsets
from kinfold.operators.skew import repartition_and_split_hot_groups
from kinfold.sources.dataset import keyed_records, staged_feeds

WEIGHTED_FIELDS = ("name_key", "email_key", "phone_key", "title")

# Initial EM estimates: the match proportion and the m and u probabilities.
START_SHARE, START_M, START_U = 0.01, 0.9, 0.01
# Clip estimates this far from 0 and 1 to keep the weights finite.
MARGIN = 1e-9

AgreementPattern = frozenset[str]


def _count_pairs_per_group(
    records: DataFrame, patterns: list[tuple[str, ...]]
) -> DataFrame:
    """Count rapid-crm pairs per ``pattern`` index, domain and values of the pattern's fields."""
    record_counts = aggregate_by(
        records,
        ["domain_key", *WEIGHTED_FIELDS],
        rapid="count_if(feed = 'rapid')",
        crm="count_if(feed = 'crm')",
    )
    mask_exprs = (
        comma_join(
            [
                f"IF({present('domain_key', *pattern)}, {pattern_id}, NULL)",
                *(field if field in pattern else "''" for field in WEIGHTED_FIELDS),
            ]
        )
        for pattern_id, pattern in enumerate(patterns)
    )
    stack_expr = f"stack({len(patterns)}, {comma_join(mask_exprs)}) AS (pattern, {comma_join(WEIGHTED_FIELDS)})"
    return aggregate_by(
        record_counts.selectExpr("domain_key", "rapid", "crm", stack_expr).filter(
            "pattern IS NOT NULL"
        ),
        ["pattern", "domain_key", *WEIGHTED_FIELDS],
        pairs="CAST(sum(rapid) AS DECIMAL(18)) * CAST(sum(crm) AS DECIMAL(18))",
    )


def count_agreement_patterns(records: DataFrame) -> dict[AgreementPattern, int]:
    """Count the same-domain rapid-crm pairs that agree on exactly each set of fields.

    Pairs are never generated. The number that agree on at least a set of fields is a sum of
    products of group sizes; subtracting the superset counts gives the exact count. Records are
    shuffled once, by domain; only hot domains are distributed across tasks by pattern.
    """
    patterns = subsets(WEIGHTED_FIELDS)
    splits = repartition_and_split_hot_groups(
        records.filter(present("domain_key")), ["domain_key"]
    )
    group_counts = union_all(
        _count_pairs_per_group(df, patterns) for df in splits if df is not None
    )
    inclusive_counts = dict(
        aggregate_by(group_counts, ["pattern"], pairs="sum(pairs)").collect()
    )

    exact_counts: dict[AgreementPattern, int] = {}
    for pattern_id, fields in reversed(list(enumerate(map(frozenset, patterns)))):
        superset_count = sum(
            count for other, count in exact_counts.items() if other > fields
        )
        exact_counts[fields] = int(inclusive_counts.get(pattern_id, 0)) - superset_count
    return exact_counts


def _fit_two_class_em(
    counts: dict[AgreementPattern, int], iterations: int
) -> tuple[float, list[float], list[float]]:
    """Fit the match share, m and u by expectation-maximization, assuming conditional independence."""
    agreement = np.array(
        [[field in pattern for field in WEIGHTED_FIELDS] for pattern in counts]
    )
    pair_counts = np.array(list(counts.values()), dtype=float)
    match_share = START_SHARE
    m = np.full(agreement.shape[1], START_M)
    u = np.full(agreement.shape[1], START_U)
    for _ in range(iterations):
        p_match = match_share * np.where(agreement, m, 1 - m).prod(axis=1)
        p_non_match = (1 - match_share) * np.where(agreement, u, 1 - u).prod(axis=1)
        matches, non_matches = (
            pair_counts * p / (p_match + p_non_match) for p in (p_match, p_non_match)
        )
        match_share, m, u = (
            np.clip(estimate, MARGIN, 1 - MARGIN)
            for estimate in (
                matches.sum() / pair_counts.sum(),
                matches @ agreement / matches.sum(),
                non_matches @ agreement / non_matches.sum(),
            )
        )
    return float(match_share), m.tolist(), u.tolist()


def estimate_match_weights(
    spark: SparkSession, data_dir: str, iterations: int = 20
) -> DataFrame:
    """Estimate each field's match weight for record pairs that share a company domain.

    Uses the Fellegi-Sunter model: ``m`` and ``u`` are a field's agreement probabilities among
    matches and non-matches, and ``weight`` is the base-2 logarithm of their ratio.
    """
    counts = count_agreement_patterns(keyed_records(spark, data_dir, RAPID_AND_CRM))
    rows = []
    if total_pairs := sum(counts.values()):
        match_share, m_probs, u_probs = _fit_two_class_em(counts, iterations)
        for field, m, u in zip(WEIGHTED_FIELDS, m_probs, u_probs, strict=True):
            agreeing_pairs = sum(
                count for pattern, count in counts.items() if field in pattern
            )
            rows.append(
                (
                    field,
                    total_pairs,
                    agreeing_pairs,
                    match_share,
                    m,
                    u,
                    math.log2(m / u),
                )
            )
    return create_local_df(
        spark,
        rows,
        "field STRING, pairs BIGINT, agreeing_pairs BIGINT, match_share DOUBLE, "
        "m DOUBLE, u DOUBLE, weight DOUBLE",
    )


def _count_claim_patterns(records: DataFrame) -> dict[str, Counter]:
    """Count emails by field and pattern of agreement between the feeds' claims.

    A feed's claim is its latest known value for the email. A pattern is a tuple with one entry
    per feed: ``None`` if it has no claim, otherwise a group ID shared by feeds that agree.
    """
    claims = aggregate_by(
        with_columns(records, recency="struct(updated_at, record_id)").filter(
            present("email_address")
        ),
        ["email_address"],
        **{
            f"{feed}_{field}": (
                f"max_by({field}, IF(feed = {literal(feed)} AND {is_known(field)}, recency, NULL))"
            )
            for field in DETAIL_COLUMNS
            for feed in FEEDS
        },
    )
    stack_args = []
    for field in DETAIL_COLUMNS:
        claim_columns = [f"{feed}_{field}" for feed in FEEDS]
        stack_args.append(literal(field))
        stack_args += [
            f"array_position(array({comma_join(claim_columns)}), {column})"
            for column in claim_columns
        ]
    patterns = claims.selectExpr(
        f"stack({len(DETAIL_COLUMNS)}, {comma_join(stack_args)}) AS (field, {comma_join(FEEDS)})"
    )
    counts = {field: Counter() for field in DETAIL_COLUMNS}
    for field, *pattern, email_count in aggregate_by(
        patterns, patterns.columns, emails="count(*)"
    ).collect():
        if len(pattern) - pattern.count(None) > 1:
            counts[field][tuple(pattern)] = email_count
    return counts


def _fit_trust(
    pattern_counts: Counter, iterations: int
) -> list[tuple[str, int, float]]:
    """Return ``(feed, claim count, trust)`` per feed with claims; trust is mean claim support."""
    weighted_patterns = [
        (
            {
                feed: group_id
                for feed, group_id in zip(FEEDS, pattern, strict=True)
                if group_id
            },
            email_count,
        )
        for pattern, email_count in sorted(pattern_counts.items(), key=str)
    ]
    claim_counts = Counter()
    for feed_groups, email_count in weighted_patterns:
        claim_counts.update(dict.fromkeys(feed_groups, email_count))
    trust = dict.fromkeys(claim_counts, 1.0)
    for _ in range(iterations):
        support = Counter()
        for feed_groups, email_count in weighted_patterns:
            for feed, group_id in feed_groups.items():
                group_trust = sum(
                    trust[other]
                    for other in feed_groups
                    if feed_groups[other] == group_id
                )
                support[feed] += (
                    email_count
                    * group_trust
                    / sum(trust[other] for other in feed_groups)
                )
        trust = {feed: support[feed] / claim_counts[feed] for feed in claim_counts}
    return [(feed, claim_counts[feed], trust[feed]) for feed in claim_counts]


def learn_feed_trust(
    spark: SparkSession, data_dir: str, iterations: int = 10
) -> DataFrame:
    """Estimate each feed's trust score per field from its agreement with the other feeds.

    A claim's support is its value's trust-weighted vote share among the feeds with a claim for
    the same email. A feed's trust is the mean support of its claims.
    """
    counts_by_field = _count_claim_patterns(union_feeds(staged_feeds(spark, data_dir)))
    rows = [
        (field, *row)
        for field, counts in counts_by_field.items()
        for row in _fit_trust(counts, iterations)
    ]
    return create_local_df(
        spark, rows, "field STRING, feed STRING, claims BIGINT, trust DOUBLE"
    )
