"""Retention, corrections and repairable revenue on small made-up feeds, and their laws on whole tables."""

import os

from conftest import make_feed, order
from orderlens.operators.insights import customer_retention, order_corrections, repairable_revenue
from orderlens.operators.normalize import normalize_lines
from orderlens.operators.pricing import price_orders
from orderlens.operators.quality import accepted_lines, tag_lines
from orderlens.plans import insight_jobs, report_jobs


def tag(spark, rows):
    return tag_lines(normalize_lines(make_feed(spark, rows)))


def revenue(tagged):
    return sum(r.sales_revenue_cents for r in price_orders(accepted_lines(tagged)).collect())


def test_customers_are_followed_from_their_first_month(spark):
    rows = [
        order("A1", customer_id="x", order_date="2023-11-30", quantity="1", unit_price="2"),
        order("A2", customer_id="x", order_date="2024-02-01", quantity="1", unit_price="3"),
        order("A3", customer_id="x", order_date="2024-02-09", quantity="1", unit_price="4", status="pending"),
        order("A4", customer_id="X", order_date="2023-11-01", quantity="1", unit_price="5"),
    ]
    got = sorted(map(tuple, customer_retention(price_orders(accepted_lines(tag(spark, rows)))).collect()))
    assert got == [("2023-11", 0, 2, 2, 2, 700), ("2023-11", 3, 2, 1, 2, 300)]


def test_the_last_correction_of_a_line_counts(spark):
    rows = [
        order("A1", quantity="1", unit_price="2"), order("A1", quantity="5", unit_price="2"),
        order("A1", quantity="3", unit_price="2.001", country="SE"), order("A1", product_id="other", quantity="9"),
        order("A1", quantity="3", unit_price="2.001", country="SE"),  # resent unchanged
        order("A2"), order("A2", note="only the remark differs"), order("A3", quantity="x"), order("A3"),
    ]
    got = [tuple(r) for r in order_corrections(tag(spark, rows)).collect()]
    assert got == [("A1", 0, 2, ["quantity", "country"], 400)]


def test_mending_the_field_brings_the_stated_revenue(spark):
    rows = [
        order("A1"), order("A2", customer_id=None, quantity="2", unit_price="3"), order("A3", customer_id=" ", status="pending"),
        order("A4", customer_id=None, country="NA"), order("A1", customer_id=None), order("A5", order_date="soon", unit_price="1"),
    ]
    files = spark.createDataFrame([("f1.csv", "till")], "file_name string, source_system string")
    tagged = tag(spark, rows)
    got = {(r.source_system, r.reason): (r.lines, r.revenue_cents) for r in repairable_revenue(tagged, files).collect()}
    assert got == {("till", "missing_customer_id"): (2, 600), ("till", "invalid_order_date"): (1, 400)}
    mended = [rows[0], *[{**row, "customer_id": "K1"} for row in rows[1:3]], *rows[3:]]
    assert revenue(tag(spark, mended)) - revenue(tagged) == 600


def test_retention_adds_up_to_the_report(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    rows = insight_jobs.customer_retention(spark, root).collect()
    first = [r for r in rows if r.months_later == 0]
    assert all(r.customers == r.cohort_customers for r in first)
    assert sum(r.customers for r in first) == report_jobs.unique_customers(spark, root).first()[0]
    assert sum(r.revenue_cents for r in rows) == report_jobs.revenue_totals(spark, root).first()["revenue_cents"]
