"""Estimates from fixed-size, mergeable sketches: one scan, and only the sketches are shuffled."""

from collections.abc import Sequence
from datetime import date
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

from kinfold.functions.cells import known
from kinfold.functions.sql import array_literal, comma_join, literal
from kinfold.model import FEED_COLUMNS, FEEDS
from kinfold.operators.frames import with_columns, union_feeds, aggregate_by
from kinfold.sources.dataset import staged_feeds
from kinfold.sources.scratch import output_folder
from kinfold.sources.tables import refresh_table

KEY_COLUMNS = (
    "name",
    "email_address",
    "phone_number",
    "company_name",
    "company_domain",
)
OVERLAP_COLUMNS = ("email_address", "phone_number", "company_domain")
AGE_PERCENTILES = (10, 25, 50, 75, 90, 99)

# 2^14 buckets give distinct counts a standard error of about 0.8%.
SKETCH_PRECISION_BITS = 14
# Tracking this many values bounds each count's error at 0.03% of the feed's row count.
MAX_TRACKED_VALUES = 10_000
# Percentiles have a relative rank error of at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 2_000


def _aggregate_per_column(
    rows: DataFrame, columns: Sequence[str], **aggregates: str
) -> DataFrame:
    """Return one row per column, substituting its name for ``{}`` in each aggregate template."""
    stack_args = (
        comma_join(
            [
                literal(column),
                *(template.format(column) for template in aggregates.values()),
            ]
        )
        for column in columns
    )
    aliases = comma_join(["column_name", *aggregates])
    return rows.selectExpr(
        f"stack({len(columns)}, {comma_join(stack_args)}) AS ({aliases})"
    )


def _sketch_known_values(
    spark: SparkSession, data_dir: str, columns: Sequence[str], **aggregates: str
) -> DataFrame:
    """Apply ``_aggregate_per_column`` to every feed, excluding ``N/A`` values."""
    known_exprs = {column: known(column) for column in columns}
    return union_feeds(
        {
            feed: _aggregate_per_column(
                with_columns(df, **known_exprs), columns, **aggregates
            )
            for feed, df in staged_feeds(spark, data_dir).items()
        }
    )


def estimate_distinct(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts per feed and for ``all`` feeds by merging ``key_sketches`` rows.

    The sketches may come from one or more runs.
    """
    with_rollup = with_columns(sketches, feed="explode(array(feed, 'all'))")
    return aggregate_by(
        with_rollup,
        ["feed", "column_name"],
        known_rows="sum(known_rows)",
        distinct_estimate="hll_sketch_estimate(hll_union_agg(sketch))",
    )


def approx_distinct_keys(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate the distinct names, emails, phones and companies, and write ``key_sketches``."""
    sketches = _sketch_known_values(
        spark,
        data_dir,
        KEY_COLUMNS,
        known_rows="count({})",
        sketch=f"hll_sketch_agg({{}}, {SKETCH_PRECISION_BITS})",
    )
    stored = refresh_table(sketches, f"{output_folder(spark, out_dir)}/key_sketches")
    return estimate_distinct(stored)


def approx_feed_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the email, phone and domain overlap of each pair of feeds without linking them."""
    sketches = _sketch_known_values(
        spark,
        data_dir,
        OVERLAP_COLUMNS,
        sketch=f"theta_sketch_agg({{}}, {SKETCH_PRECISION_BITS})",
    )
    pivoted = aggregate_by(
        sketches,
        ["column_name"],
        **{feed: f"max(IF(feed = {literal(feed)}, sketch, NULL))" for feed in FEEDS},
    )
    pairs = [
        f"{literal(a)}, {literal(b)}, {a}, {b}"
        for a, b in combinations(sorted(FEEDS), 2)
    ]
    union_size = f"theta_sketch_estimate(theta_union(a, b, {SKETCH_PRECISION_BITS}))"
    intersection_size = "theta_sketch_estimate(theta_intersection(a, b))"
    return pivoted.selectExpr(
        "column_name",
        f"stack({len(pairs)}, {comma_join(pairs)}) AS (left_feed, right_feed, a, b)",
    ).selectExpr(
        "left_feed",
        "right_feed",
        "column_name",
        f"{union_size} AS union_estimate",
        f"least({intersection_size}, {union_size}) AS shared_estimate",
    )


def approx_hot_keys(
    spark: SparkSession, data_dir: str, share: float = 0.005
) -> DataFrame:
    """Find hot keys: values that account for at least ``share`` of a feed's rows.

    Typical examples are placeholder values, gateway IPs and very large companies.
    The threshold is set 10% below ``share`` so that underestimated hot keys are not missed.
    """
    threshold = 0.9 * share
    top_k_by_feed = {}
    for feed, df in staged_feeds(spark, data_dir).items():
        columns = [c for c in (*KEY_COLUMNS, "ip_address") if c in FEED_COLUMNS[feed]]
        # At most 1 / threshold values can qualify. Add one because null also takes a top-k slot.
        top_k_expr = (
            f"approx_top_k({{}}, {int(1 / threshold) + 1}, {MAX_TRACKED_VALUES})"
        )
        top_k_by_feed[feed] = _aggregate_per_column(
            df, columns, top=top_k_expr, feed_rows="count(*)"
        )
    value_counts = union_feeds(top_k_by_feed).selectExpr(
        "feed", "column_name", "inline(top) AS (key_value, rows_estimate)", "feed_rows"
    )
    return value_counts.filter(
        f"key_value IS NOT NULL AND rows_estimate >= {threshold}D * feed_rows"
    )


def approx_record_age(
    spark: SparkSession, data_dir: str, as_of: date = date(2025, 1, 1)
) -> DataFrame:
    """Estimate percentiles of the days since each feed's records were last updated."""
    dated_records = union_feeds(staged_feeds(spark, data_dir)).filter(
        "updated_at IS NOT NULL"
    )
    quantiles = comma_join(f"{percentile / 100}D" for percentile in AGE_PERCENTILES)
    age_expr = f"datediff(DATE '{as_of}', updated_at)"
    age_percentiles = aggregate_by(
        dated_records,
        ["feed"],
        dated_rows="count(*)",
        ages=f"percentile_approx({age_expr}, array({quantiles}), {RANK_ACCURACY})",
    )
    return age_percentiles.selectExpr(
        "*", "posexplode(ages) AS (position, age_days)"
    ).selectExpr(
        "feed",
        f"{array_literal(AGE_PERCENTILES)}[position] AS percentile",
        "dated_rows",
        "age_days",
    )
