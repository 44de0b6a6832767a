"""Run-level figures over the whole feed: totals, leaders, maps, reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators import approx, audits, reconcile, report
from orderlens.operators import summaries as S
from orderlens.operators.quality import accepted_orders as _accepted
from orderlens.plans.feed import priced_feed, received_month, tagged_feed, with_source
from orderlens.session import scratch_path, stored
from orderlens.sources import tables

# Run metadata used when a job is run without its own.
DEFAULT_RUN = {
    "run_id": "orderlens-run",
    "started_at": "2026-01-01T00:00:00+00:00",
    "completed_at": "2026-01-01T00:00:00+00:00",
    "duration_seconds": 0.0,
}


def revenue_totals(spark: SparkSession, root: str) -> DataFrame:
    """Gross and recognized revenue totals and their ratio."""
    return report.revenue_totals(priced_feed(spark, root))


def average_order_value(spark: SparkSession, root: str) -> DataFrame:
    """Mean recognized revenue over lines with recognized revenue."""
    return report.average_order_value(priced_feed(spark, root))


def unique_customers(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct customers among accepted orders."""
    return report.unique_customers(priced_feed(spark, root))


def monthly_revenue_map(spark: SparkSession, root: str) -> DataFrame:
    """Recognized revenue per order month as one map."""
    return report.monthly_revenue_map(S.monthly_summary(priced_feed(spark, root)))


def status_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Accepted lines per status."""
    return report.status_distribution(priced_feed(spark, root))


def best_selling_product(spark: SparkSession, root: str) -> DataFrame:
    """Product name with the most units."""
    return report.best_selling_product(S.product_summary(priced_feed(spark, root)))


def highest_revenue_product(spark: SparkSession, root: str) -> DataFrame:
    """Product name with the most recognized revenue."""
    return report.highest_revenue_product(S.product_summary(priced_feed(spark, root)))


def highest_revenue_customer(spark: SparkSession, root: str) -> DataFrame:
    """Customer with the most recognized revenue."""
    return report.highest_revenue_customer(S.customer_summary(priced_feed(spark, root)))


def reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """The sixteen summary-against-detail checks."""
    priced = stored(priced_feed(spark, root).select(*S.SUMMARY_INPUTS), "priced_orders")
    return reconcile.reconciliation(priced, S.four_summaries(priced))


def tamper(summaries: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Summaries with a one-cent error on the top customer and a one-order,
    one-unit error on the top product; used to prove the reconciliation."""
    cust = summaries["customer"]
    top_customer = cust.agg(
        F.min_by("customer_id", F.struct((-F.col("revenue_cents")).alias("r"), F.col("customer_id").alias("c")))
    ).scalar()
    cust = cust.withColumn(
        "revenue_cents",
        F.col("revenue_cents") + F.when(F.col("customer_id") == top_customer, F.lit(1)).otherwise(F.lit(0)),
    )
    prod = summaries["product"]
    key = F.struct("product_id", "product_name", "category")
    rank = F.struct((-F.col("revenue_cents")).alias("r"), "product_id", "product_name", "category")
    top_product = prod.agg(F.min_by(key, rank)).scalar()
    bump = F.when(key == top_product, F.lit(1)).otherwise(F.lit(0))
    prod = prod.withColumn("order_count", F.col("order_count") + bump).withColumn(
        "units_ordered", F.col("units_ordered") + bump
    )
    return {**summaries, "customer": cust, "product": prod}


def reconciliation_tampered(spark: SparkSession, root: str) -> DataFrame:
    """The mismatches found after tampering with two summaries."""
    priced = stored(priced_feed(spark, root).select(*S.SUMMARY_INPUTS), "priced_orders")
    checks = reconcile.reconciliation(priced, tamper(S.four_summaries(priced)))
    return reconcile.mismatches(checks)


def run_summary(spark: SparkSession, root: str, source: str | None = None, **run) -> DataFrame:
    """The run summary record of one report run over the whole feed."""
    meta = {**DEFAULT_RUN, **run}
    from orderlens.operators.pricing import price_orders
    from orderlens.operators.quality import RULES, accepted_lines

    read = ("order_id", "order_date", "customer_id", "product_id", "product_name", "category", "quantity", "unit_price", "status")
    tagged = stored(tagged_feed(spark, root).select(*read, *RULES, "accepted"), "tagged_lines")
    priced = price_orders(accepted_lines(tagged))
    return report.run_summary(
        tagged,
        priced,
        S.four_summaries(priced),
        source=source or f"{root.rstrip('/')}/order_feed.parquet",
        **meta,
    )


def run_summary_json(spark: SparkSession, root: str) -> DataFrame:
    """The run summary written as one JSON record and read back as text."""
    from orderlens.sinks import read_json_record, write_json_record

    path = scratch_path(spark, "run_summary_json")
    write_json_record(run_summary(spark, root), path)
    return read_json_record(spark, path)


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Accepted lines and recognized revenue by order month against arrival month."""
    priced = with_source(priced_feed(spark, root), tables.feed_files(spark, root), ["received_at"])
    return priced.groupBy("order_month", received_month().alias("received_month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("sales_revenue_cents").cast("long").alias("revenue_cents"),
    )


def product_name_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Product ids accepted under several names or categories."""
    return audits.product_name_conflicts(_accepted(tagged_feed(spark, root)))


def approx_unique_customers(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_unique_customers(priced_feed(spark, root))


def approx_unique_customers_by_month(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_unique_customers_by_month(priced_feed(spark, root))


def approx_order_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_order_value_quantiles(priced_feed(spark, root))


def approx_top_products_by_units(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_top_products_by_units(priced_feed(spark, root))
