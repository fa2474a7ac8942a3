"""Test that tables that scale with the input avoid driver collection and unnecessary shuffles."""

from kinfold.operators import linking, matching
from kinfold.plans import calibration, merge_audit
from kinfold.rules import NAME_RULE
from tests.support import assert_matches_reference_sql, get_physical_plan, find_shuffles


def test_skewed_block_rows_are_never_broadcast(spark):
    left_df, right_df = (
        spark.range(start, start + 50).selectExpr(
            "id AS slot",
            "'Ann' AS name",
            "STRING(id) AS email_address",
            "'N/A' AS phone_number",
        )
        for start in (0, 30)
    )
    pairs_df = matching.join_on_match_keys(left_df, right_df, NAME_RULE, "slot")
    unmatched_df = linking.find_unmatched_by_side(left_df, right_df, NAME_RULE)
    assert "Broadcast" not in get_physical_plan(pairs_df) + get_physical_plan(
        unmatched_df
    )
    assert (pairs_df.count(), unmatched_df.count()) == (20, 60)


def test_preset_comparison_does_not_shuffle_on_all_columns(spark, small_dir):
    changes_df = merge_audit.compare_rule_presets(spark, small_dir)
    assert [line for line in find_shuffles(changes_df) if "title" in line] == []
    assert_matches_reference_sql(changes_df, small_dir, "compare_rule_presets")


def test_agreement_patterns_are_counted_without_per_pattern_shuffle(
    spark, small_dir, monkeypatch
):
    df_class, shuffles = type(spark.range(0)), []
    collect = df_class.collect

    def collect_spy(df):
        shuffles.extend(find_shuffles(df))
        return collect(df)

    monkeypatch.setattr(df_class, "collect", collect_spy)
    weights_df = calibration.estimate_match_weights(spark, small_dir)
    assert len([line for line in shuffles if "domain_key" in line]) == 1
    assert_matches_reference_sql(weights_df, small_dir, "estimate_match_weights")
