"""Physical plans stay on the JVM and shuffle only where they must."""

import json

import pytest

from ledgerline import jobs

JOBS = ["stg_transactions_unified", "int_transactions_metrics", "fct_transactions", "fct_user_metrics",
        "dim_merchants", "user_source_journey", "quality_report", "batch_load_audit", "merchant_history_scd2",
        "cross_source_users", "segment_category_revenue"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_no_python_udf_or_cartesian_product(spark, sf_dir, name):
    plan = _plan(getattr(jobs, name)(spark, sf_dir))
    for bad in ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]:
        assert bad not in plan, bad


def test_staging_shuffles_each_source_once(spark, sf_dir):
    plan = _plan(jobs.stg_transactions_unified(spark, sf_dir))
    assert plan.count("Exchange hashpartitioning(tx_id") == 2


def test_merchant_winner_is_reduced_before_the_shuffle(spark, sf_dir):
    plan = _plan(jobs.dim_merchants(spark, sf_dir))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_filters_reach_the_scan(spark, sf_dir):
    from pyspark.sql import functions as F

    df = jobs.stg_users(spark, sf_dir).filter(F.col("state") == "NY").select("user_id")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(state), EqualTo(state,NY)]" in plan


@pytest.mark.parametrize("name", [j for j in JOBS] + ["cross_source_dedup", "unusual_spending_users",
                                                      "category_trend_by_region", "segment_growth_rates"])
def test_windows_are_partitioned(spark, sf_dir, name):
    assert _unpartitioned_windows(getattr(jobs, name)(spark, sf_dir)) == 0


def _unpartitioned_windows(df) -> int:
    """Window nodes of the optimized plan whose partition spec is empty."""
    nodes = json.loads(df._jdf.queryExecution().optimizedPlan().toJSON())
    windows = [n for n in nodes if n.get("class", "").endswith("logical.Window")]
    return sum(1 for n in windows if not n.get("partitionSpec"))


def test_the_top_k_report_is_the_only_global_ordering(spark, sf_dir):
    # Its window ranks at most 100 rows after the top-k limit.
    assert _unpartitioned_windows(jobs.top_risk_merchants(spark, sf_dir)) == 1


def test_reports_look_up_only_the_keys_they_use(spark, sf_dir):
    plan = jobs.segment_category_revenue(spark, sf_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert "category_key" in plan and "merchant_key" not in plan and "date_key" not in plan


def test_facts_are_not_dealt_by_currency_or_category(spark, sf_dir):
    plan = _plan(jobs.referential_integrity_checks(spark, sf_dir))
    assert "hashpartitioning(currency" not in plan and "hashpartitioning(category" not in plan
