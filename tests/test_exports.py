"""Round trips of the written artifacts on the given tables."""

import json
import os

from orderlens.operators.report import RUN_SUMMARY_KEYS
from orderlens.plans import report_jobs


def _folder(data_dir):
    odd = os.path.join(data_dir, "odd")
    return odd if os.path.isdir(odd) else os.path.join(data_dir, "sf0.001")


def test_run_summary_json_keeps_every_key_in_order(spark, data_dir):
    root = _folder(data_dir)
    text = report_jobs.run_summary_json(spark, root).first().json
    record = json.loads(text)
    assert list(record) == list(RUN_SUMMARY_KEYS)
    row = report_jobs.run_summary(spark, root).first()
    assert record["total_orders"] == row.total_orders
    assert record["issue_counts"] == dict(row.issue_counts)
    assert list(record["monthly_revenue"]) == sorted(record["monthly_revenue"])
