"""Grouped summaries of priced orders and their published sort orders."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.numbers import cents_to_money
from orderlens.operators.ranking import global_positions

# Columns of priced orders that the summaries and their reconciliation read.
SUMMARY_INPUTS = (
    "order_id", "customer_id", "product_id", "product_name", "category", "order_month",
    "quantity", "gross_revenue_cents", "sales_revenue_cents",
)

MEASURES = ("order_count", "units_ordered", "gross_revenue_cents", "revenue_cents")

# The four published summaries: name, grouping keys.
SUMMARY_KEYS = {
    "customer": ("customer_id",),
    "product": ("product_id", "product_name", "category"),
    "category": ("category",),
    "month": ("order_month",),
}


def occur_once(rows: DataFrame, *columns: str) -> bool:
    """Whether no two rows share their values of ``columns``; moves these columns only."""
    return rows.groupBy(*columns).agg(F.count("*").alias("_n")).where("_n > 1").isEmpty()


def summarize(priced: DataFrame, keys: Sequence[str], money: bool = False, once: bool = False) -> DataFrame:
    """Distinct orders, units, gross and recognized cents per group.

    Pending and cancelled orders count in orders and units.  With ``money``
    the two revenue sums are repeated in currency units.  ``once`` says that no
    order id repeats, so rows can be added up before they are shuffled.
    """
    out = priced.groupBy(*keys).agg(
        (F.count("order_id") if once else F.count_distinct("order_id")).alias("order_count"),
        F.sum("quantity").cast("long").alias("units_ordered"),
        F.sum("gross_revenue_cents").cast("long").alias("gross_revenue_cents"),
        F.sum("sales_revenue_cents").cast("long").alias("revenue_cents"),
    )
    if money:
        out = out.withColumn("gross_revenue", cents_to_money(F.col("gross_revenue_cents"), 22)).withColumn(
            "revenue", cents_to_money(F.col("revenue_cents"), 22)
        )
    return out


def customer_summary(priced: DataFrame) -> DataFrame:
    return summarize(priced, SUMMARY_KEYS["customer"], money=True)


def product_summary(priced: DataFrame) -> DataFrame:
    return summarize(priced, SUMMARY_KEYS["product"], money=True)


def category_summary(priced: DataFrame) -> DataFrame:
    return summarize(priced, SUMMARY_KEYS["category"], money=True)


def monthly_summary(priced: DataFrame) -> DataFrame:
    return summarize(priced, SUMMARY_KEYS["month"], money=True)


def summary_order(summary: str) -> list[Column]:
    """Published row order: revenue descending then key descending; months ascending."""
    if summary == "month":
        return [F.col("order_month").asc()]
    keys = SUMMARY_KEYS[summary]
    order = [F.col("revenue_cents").desc(), F.col(keys[0]).desc()]
    return order + [F.col(k).asc() for k in keys[1:]]


def four_summaries(priced: DataFrame) -> dict[str, DataFrame]:
    """The customer, product, category and month summaries, with money columns.

    Looks first whether an order id repeats, so ``priced`` should be a stored table.
    """
    once = occur_once(priced.where("order_id is not null"), "order_id")
    return {name: summarize(priced, keys, money=True, once=once) for name, keys in SUMMARY_KEYS.items()}


def summary_positions(summaries: dict[str, DataFrame]) -> DataFrame:
    """Every row of the four summaries with its 1-based position in the published order.

    The four summaries are stacked and ranked by one distributed sort (see
    ``global_positions``): summary first, then revenue descending and key
    descending (months: key ascending), then product name and category.  A
    row's position is its rank minus the rank where its summary starts.
    """
    names = list(SUMMARY_KEYS)
    month = names.index("month")
    parts = []
    for idx, (name, keys) in enumerate(SUMMARY_KEYS.items()):
        is_product = name == "product"
        parts.append(
            summaries[name].select(
                F.lit(idx).alias("_idx"),
                F.lit(name).alias("summary"),
                F.col(keys[0]).alias("key_value"),
                (F.col("product_name") if is_product else F.lit(None).cast("string")).alias("product_name"),
                (F.col("category") if is_product else F.lit(None).cast("string")).alias("category_name"),
                (F.lit(0).cast("long") if name == "month" else F.col("revenue_cents")).alias("_revenue"),
            )
        )
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part)
    is_month = F.col("_idx") == month
    order = [
        F.col("_idx").asc(),
        F.col("_revenue").desc(),
        F.when(~is_month, F.col("key_value")).desc_nulls_last(),
        F.when(is_month, F.col("key_value")).asc_nulls_last(),
        F.col("product_name").asc_nulls_last(),
        F.col("category_name").asc_nulls_last(),
    ]
    ranked = global_positions(stacked, order, "_rank")
    # One row per summary (four rows).
    starts = ranked.groupBy("_idx").agg(F.min("_rank").alias("_start"))
    out = ranked.join(F.broadcast(starts), "_idx")
    return out.select(
        "summary",
        "key_value",
        "product_name",
        "category_name",
        (F.col("_rank") - F.col("_start") + 1).alias("position"),
    )
