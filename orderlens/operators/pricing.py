"""Exact-cent pricing of accepted orders."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.dates import month_key
from orderlens.functions.numbers import cents_to_money, price_cents
from orderlens.schema import REVENUE_STATUSES

PRICED_COLUMNS = (
    "line_id",
    "order_id",
    "customer_id",
    "product_id",
    "product_name",
    "category",
    "status",
    "quantity",
    "unit_price",
    "unit_price_cents",
    "gross_revenue_cents",
    "sales_revenue_cents",
    "gross_revenue",
    "sales_revenue",
    "order_month",
)


def price_orders(accepted: DataFrame, revenue_statuses: Sequence[str] = REVENUE_STATUSES) -> DataFrame:
    """Add cents, gross and recognized revenue and the order month.

    The price is rounded to cents first and then multiplied, so three units
    at 1.005 cost 303 cents.  Arithmetic is on 64-bit integers under ANSI
    rules: an overflow fails the job instead of wrapping.  Pending and
    cancelled orders stay, with zero recognized revenue.
    """
    unit_cents = price_cents(F.col("unit_price"))
    gross = F.col("quantity") * F.col("unit_price_cents")
    recognized = F.when(F.col("status").isin(*revenue_statuses), F.col("gross_revenue_cents")).otherwise(
        F.lit(0).cast("long")
    )
    return (
        accepted.withColumn("unit_price_cents", unit_cents)
        .withColumn("gross_revenue_cents", gross)
        .withColumn("sales_revenue_cents", recognized)
        .withColumn("gross_revenue", cents_to_money(F.col("gross_revenue_cents"), 20))
        .withColumn("sales_revenue", cents_to_money(F.col("sales_revenue_cents"), 20))
        .withColumn("order_month", month_key(F.col("order_date")))
    )


def priced_orders(priced: DataFrame) -> DataFrame:
    """The published columns of priced orders."""
    return priced.select(*PRICED_COLUMNS)
