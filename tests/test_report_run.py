"""End-to-end report runs: publishing as one set, failed reconciliation, the gate."""

import pytest

from conftest import make_feed, order
from orderlens import sinks
from orderlens.plans.report_jobs import tamper
from orderlens.plans.report_run import ARTIFACTS, SchemaError, gate_passes, published_artifacts, run_report


def _feed(spark):
    rows = [order("O-1"), order("O-2", status="pending", note='said "hi", then\nleft'), order("O-1"),
            order("O-3", quantity="0"), order("O-4", unit_price="1.005", quantity="3", product_name="  Desk ")]
    return make_feed(spark, rows)


def test_publish_then_fail_keeps_the_previous_set(spark, scratch):
    out = f"{scratch}/reports"
    feed = _feed(spark)
    first = run_report(feed, out, "run-a", "feed")
    assert first.outcome == "published" and first.exit_code == 0
    assert (first.total_orders, first.valid_orders, first.rejected_records) == (5, 3, 2)
    assert first.gross_revenue_cents == 2540 + 2540 + 303
    counts = {r.artifact: r.data_rows for r in published_artifacts(spark, out).collect()}
    assert set(counts) == set(ARTIFACTS)
    assert counts["cleaned_orders"] == 3 and counts["rejected_orders"] == 2 and counts["pipeline_summary"] == 1
    assert sinks.current_run(spark, out)[0] == "run-a"

    failed = run_report(feed, out, "run-b", "feed", tamper=tamper)
    assert failed.outcome == "reconciliation_failed" and failed.exit_code == 1 and not failed.published
    names = {(m["summary"], m["metric"]) for m in failed.mismatches}
    assert names == {("customer", "revenue_cents"), ("product", "order_count"), ("product", "units_ordered")}
    assert sinks.current_run(spark, out)[0] == "run-a"

    second = run_report(feed, out, "run-c", "feed")
    assert second.published and sinks.current_run(spark, out)[0] == "run-c"


def test_cleaned_orders_keep_text_and_two_decimals(spark, scratch):
    out = f"{scratch}/reports_text"
    run_report(_feed(spark), out, "run-t", "feed")
    cleaned = sinks.read_csv(spark, f"{sinks.run_folder(out, 'run-t')}/cleaned_orders")
    rows = {r.order_id: r for r in cleaned.collect()}
    assert rows["O-4"].unit_price == "1.01" and rows["O-4"].gross_revenue == "3.03"
    assert rows["O-2"].note == 'said "hi", then\nleft'
    assert "unit_price_cents" not in cleaned.columns and rows["O-1"].order_date == "2024-09-17"
    summary = spark.read.text(f"{sinks.run_folder(out, 'run-t')}/pipeline_summary").first().value
    assert summary.startswith('{"run_id":"run-t"') and '"best_selling_product":' in summary


def test_missing_column_fails_before_any_row_work(spark, scratch):
    with pytest.raises(SchemaError, match="status"):
        run_report(_feed(spark).drop("status"), f"{scratch}/reports_bad", "run-x", "feed")


def test_gate_compares_counts():
    from orderlens.plans.report_run import RunResult

    result = RunResult(run_id="r", outcome="published", exit_code=0, total_orders=160, rejected_records=1)
    assert not gate_passes(result, 0.0)
    assert gate_passes(result, 1 / 160)
    assert not gate_passes(result, 0.006)
