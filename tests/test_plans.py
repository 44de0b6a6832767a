"""Plan shape: built-in expressions only, pruned scans, and the bounded broadcasts."""

import os

from orderlens.plans import audit_jobs, summary_jobs


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_core_plan_uses_no_python(spark, data_dir):
    plan = _plan(summary_jobs.monthly_summary(spark, os.path.join(data_dir, "sf0.001")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_value_audit_reads_one_column(spark, data_dir):
    df = audit_jobs.parsed_quantities(spark, os.path.join(data_dir, "sf0.001"))
    plan = _plan(df)
    assert "ReadSchema: struct<quantity:string>" in plan


def test_long_jobs_keep_short_plans(spark, data_dir):
    """Values are computed once, however many conditions and later columns use them."""
    df = summary_jobs.top_customers_per_month(spark, os.path.join(data_dir, "sf0.001"))
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RLIKE") < 60
