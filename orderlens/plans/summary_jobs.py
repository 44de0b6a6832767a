"""Summaries of accepted orders by customer, product, category, month and more."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators import summaries as S
from orderlens.operators.ranking import top_k, top_per_group
from orderlens.plans.feed import priced_feed, with_source
from orderlens.session import scratch_path, stored
from orderlens.sinks import write_table
from orderlens.sources import tables

_SUMMARY_COLUMNS = ("order_count", "units_ordered", "gross_revenue_cents", "revenue_cents")
_MONEY_COLUMNS = _SUMMARY_COLUMNS + ("gross_revenue", "revenue")


def customer_summary(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Orders, units, gross and recognized revenue per customer, written as a table."""
    summary = S.customer_summary(priced_feed(spark, root)).select("customer_id", *_MONEY_COLUMNS)
    return write_table(summary, output or scratch_path(spark, "customer_summary"))


def product_summary(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Orders, units and revenue per (product id, name, category), written as a table."""
    summary = S.product_summary(priced_feed(spark, root)).select(
        "product_id", "product_name", "category", *_MONEY_COLUMNS
    )
    return write_table(summary, output or scratch_path(spark, "product_summary"))


def category_summary(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Orders, units and revenue per category, written as a table."""
    summary = S.category_summary(priced_feed(spark, root)).select("category", *_MONEY_COLUMNS)
    return write_table(summary, output or scratch_path(spark, "category_summary"))


def monthly_summary(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Orders, units and revenue per order month, written as a table."""
    summary = S.monthly_summary(priced_feed(spark, root)).select("order_month", *_MONEY_COLUMNS)
    return write_table(summary, output or scratch_path(spark, "monthly_summary"))


def country_summary(spark: SparkSession, root: str) -> DataFrame:
    """Orders, units and revenue per country code."""
    return S.summarize(priced_feed(spark, root), ["country"]).select("country", *_SUMMARY_COLUMNS)


def customer_month_summary(spark: SparkSession, root: str) -> DataFrame:
    """Orders, units and revenue per customer and order month."""
    return S.summarize(priced_feed(spark, root), ["customer_id", "order_month"])


def category_month_summary(spark: SparkSession, root: str) -> DataFrame:
    """Orders, units and revenue per category and order month."""
    return S.summarize(priced_feed(spark, root), ["category", "order_month"])


def channel_summary(spark: SparkSession, root: str) -> DataFrame:
    """Orders, units and revenue per sales channel, as sent."""
    return S.summarize(priced_feed(spark, root), ["sales_channel"])


def status_summary(spark: SparkSession, root: str) -> DataFrame:
    """Orders, units and revenue per normalized status."""
    return S.summarize(priced_feed(spark, root), ["status"])


def source_month_summary(spark: SparkSession, root: str) -> DataFrame:
    """Orders, units and revenue per sending system and order month."""
    priced = with_source(priced_feed(spark, root), tables.feed_files(spark, root))
    return S.summarize(priced, ["source_system", "order_month"])


def summary_positions(spark: SparkSession, root: str) -> DataFrame:
    """Each summary row's position in the published order of its summary."""
    return S.summary_positions(S.four_summaries(stored(priced_feed(spark, root).select(*S.SUMMARY_INPUTS), "priced_orders")))


def top_customers_per_month(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """The ``k`` customers with the most recognized revenue in each order month."""
    per_month = S.summarize(priced_feed(spark, root), ["customer_id", "order_month"])
    order = [F.col("revenue_cents").desc(), F.col("customer_id").asc()]
    ranked = top_per_group(per_month, ["order_month"], order, k, split_by=["customer_id"])
    return ranked.select("order_month", "rank", "customer_id", "revenue_cents")


def top_products_by_revenue(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` product rows with the most recognized revenue."""
    products = S.product_summary(priced_feed(spark, root))
    order = [
        F.col("revenue_cents").desc(),
        F.col("product_name").asc(),
        F.col("product_id").asc(),
        F.col("category").asc(),
    ]
    return top_k(products, order, k).select(
        "rank", "product_id", "product_name", "category", "revenue_cents", "units_ordered"
    )
