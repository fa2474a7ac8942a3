"""Tests that jobs match their reference SQL and use scalable physical plans."""

import pytest

from kinfold import statements
from kinfold.catalog import get_all_jobs
from tests.support import (
    assert_matches_reference_sql,
    to_multiset,
    lower_skew_thresholds,
    run_jobs_concurrently,
)

JOBS = get_all_jobs()
JOBS_WITH_REFERENCE_SQL = sorted(set(JOBS) & set(statements.names()))

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@pytest.fixture(scope="module")
def sample_run(spark, small_dir):
    """Return all job results and the physical plan of every DataFrame written or returned."""
    plans = []

    def with_plan_capture(func):
        def capture_plan(df):
            plans.append(df._jdf.queryExecution().sparkPlan().toString())
            return func(df)

        return capture_plan

    df_class = type(spark.range(0))
    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(
            df_class, "write", property(with_plan_capture(df_class.write.fget))
        )
        monkeypatch.setattr(df_class, "toArrow", with_plan_capture(df_class.toArrow))
        return run_jobs_concurrently(spark, small_dir, JOBS), plans


@pytest.fixture(scope="module")
def hostile_results(spark, hostile_dir):
    with pytest.MonkeyPatch.context() as monkeypatch:
        lower_skew_thresholds(monkeypatch)
        return run_jobs_concurrently(spark, hostile_dir, JOBS_WITH_REFERENCE_SQL)


@pytest.fixture(scope="module")
def empty_results(spark, empty_dir):
    return run_jobs_concurrently(spark, empty_dir, JOBS)


@pytest.mark.parametrize("name", JOBS)
def test_job_output_on_sample_tables(sample_run, small_dir, name):
    result = sample_run[0][name].result()
    assert len(result) > 0
    if name in JOBS_WITH_REFERENCE_SQL:
        assert_matches_reference_sql(result, small_dir, name)


@pytest.mark.parametrize("operator", UNSCALABLE_OPERATORS)
def test_plans_avoid_cross_joins_and_row_wise_python_udfs(sample_run, operator):
    _, plans = sample_run
    assert len(plans) > len(JOBS)
    assert [plan for plan in plans if operator in plan] == []


@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
def test_job_output_on_adversarial_tables_with_skew_handling(
    hostile_results, hostile_dir, name
):
    assert_matches_reference_sql(hostile_results[name].result(), hostile_dir, name)


@pytest.mark.parametrize("name", JOBS)
def test_job_output_on_empty_tables(empty_results, empty_dir, name):
    result = empty_results[name].result()
    if name in JOBS_WITH_REFERENCE_SQL:
        assert_matches_reference_sql(result, empty_dir, name)
    else:
        assert all(row[-1] == 0 for row in to_multiset(result))
