"""Run-level figures: revenue totals, leaders, maps and the run summary record."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.numbers import cents_to_money, divide_half_even, rate_half_up
from orderlens.operators.quality import quality_rates

# Keys of the run summary record, in their published order.
RUN_SUMMARY_KEYS = (
    "run_id",
    "started_at",
    "completed_at",
    "duration_seconds",
    "source",
    "total_orders",
    "valid_orders",
    "rejected_records",
    "acceptance_rate",
    "rejection_rate",
    "gross_revenue",
    "total_sales_revenue",
    "recognized_revenue_rate",
    "average_order_value",
    "unique_customers",
    "best_selling_product",
    "highest_revenue_product",
    "highest_revenue_customer",
    "monthly_revenue",
    "order_status_distribution",
    "issue_counts",
)


def _total(col: str) -> Column:
    return F.coalesce(F.sum(col), F.lit(0)).cast("long")


def revenue_totals(priced: DataFrame) -> DataFrame:
    """Gross and recognized revenue totals (0 when nothing is accepted) and their ratio."""
    sums = priced.agg(
        _total("gross_revenue_cents").alias("gross_revenue_cents"),
        _total("sales_revenue_cents").alias("revenue_cents"),
    )
    return sums.select(
        "gross_revenue_cents",
        "revenue_cents",
        cents_to_money(F.col("gross_revenue_cents"), 22).alias("gross_revenue"),
        cents_to_money(F.col("revenue_cents"), 22).alias("total_sales_revenue"),
        rate_half_up(F.col("revenue_cents"), F.col("gross_revenue_cents")).alias("recognized_revenue_rate"),
    )


def average_order_value(priced: DataFrame) -> DataFrame:
    """Mean recognized revenue over lines whose recognized revenue is above zero.

    Rounded half to even to whole cents; 0.00 when no such line exists.
    """
    positive = F.col("sales_revenue_cents") > 0
    sums = priced.agg(
        F.count_if(positive).alias("revenue_orders"),
        F.coalesce(F.sum(F.when(positive, F.col("sales_revenue_cents"))), F.lit(0)).cast("long").alias("_cents"),
    )
    mean = F.coalesce(divide_half_even(F.col("_cents"), F.col("revenue_orders")), F.lit(0))
    return sums.select("revenue_orders", cents_to_money(mean, 20).alias("average_order_value"))


def unique_customers(priced: DataFrame) -> DataFrame:
    """Exact number of distinct customer ids among accepted orders."""
    return priced.agg(F.count_distinct("customer_id").alias("unique_customers"))


def leader(summary: DataFrame, value: str, label: str, name: str) -> DataFrame:
    """The label with the largest ``value``, the smallest label on a tie; null when empty.

    A single partial-then-final aggregation: each task keeps its own leader.
    """
    key = F.struct((-F.col(value)).alias("v"), F.col(label).alias("l"))
    return summary.agg(F.min_by(F.col(label), key).alias(name))


def best_selling_product(product_summary: DataFrame) -> DataFrame:
    return leader(product_summary, "units_ordered", "product_name", "best_selling_product")


def highest_revenue_product(product_summary: DataFrame) -> DataFrame:
    return leader(product_summary, "revenue_cents", "product_name", "highest_revenue_product")


def highest_revenue_customer(customer_summary: DataFrame) -> DataFrame:
    return leader(customer_summary, "revenue_cents", "customer_id", "highest_revenue_customer")


def monthly_revenue_map(monthly_summary: DataFrame) -> DataFrame:
    """One map from order month to recognized revenue, months ascending.

    Built from the monthly summary, so it holds one entry per calendar month
    with orders (a few hundred at most), not per line.
    """
    entries = F.array_sort(F.collect_list(F.struct(F.col("order_month"), F.col("revenue"))))
    return monthly_summary.agg(F.map_from_entries(entries).alias("monthly_revenue"))


def status_distribution(priced: DataFrame) -> DataFrame:
    """Accepted lines per normalized status."""
    return priced.groupBy("status").agg(F.count(F.lit(1)).alias("orders"))


def _count_map(df: DataFrame, key: str, value: str, name: str) -> DataFrame:
    entries = F.array_sort(F.collect_list(F.struct(F.col(key), F.col(value))))
    return df.agg(F.map_from_entries(entries).alias(name))


def combine_rows(frames: Sequence[DataFrame]) -> DataFrame:
    """Merge one-row frames with distinct columns into one row, without a cross join.

    The frames are stacked with their missing columns null and folded with
    ``first(ignorenulls)``; a column that is null in its own frame stays null.
    """
    columns: list[str] = []
    for frame in frames:
        columns += [c for c in frame.columns if c not in columns]
    tagged = [frame.withColumn("_part", F.lit(i)) for i, frame in enumerate(frames)]
    stacked = tagged[0]
    for frame in tagged[1:]:
        stacked = stacked.unionByName(frame, allowMissingColumns=True)
    owner = {c: next(i for i, f in enumerate(frames) if c in f.columns) for c in columns}
    return stacked.agg(
        *[F.first(F.when(F.col("_part") == owner[c], F.col(c)), ignorenulls=True).alias(c) for c in columns]
    )


def run_summary(
    tagged: DataFrame,
    priced: DataFrame,
    summaries: dict[str, DataFrame],
    run_id: str,
    started_at: str,
    completed_at: str,
    duration_seconds: float,
    source: str,
) -> DataFrame:
    """The 21-key run summary record as one row, keys in published order."""
    from orderlens.operators.quality import issue_counts

    rates = quality_rates(tagged).select(
        F.col("total_records").alias("total_orders"),
        F.col("valid_records").alias("valid_orders"),
        F.col("invalid_records").alias("rejected_records"),
        "acceptance_rate",
        "rejection_rate",
    )
    money = revenue_totals(priced).select("gross_revenue", "total_sales_revenue", "recognized_revenue_rate")
    aov = average_order_value(priced).select("average_order_value")
    parts = [
        rates,
        money,
        aov,
        unique_customers(priced),
        best_selling_product(summaries["product"]),
        highest_revenue_product(summaries["product"]),
        highest_revenue_customer(summaries["customer"]),
        monthly_revenue_map(summaries["month"]),
        _count_map(status_distribution(priced), "status", "orders", "order_status_distribution"),
        _count_map(issue_counts(tagged), "reason", "lines", "issue_counts"),
    ]
    row = combine_rows(parts)
    meta = [
        F.lit(run_id).alias("run_id"),
        F.lit(started_at).alias("started_at"),
        F.lit(completed_at).alias("completed_at"),
        F.lit(round(float(duration_seconds), 3)).alias("duration_seconds"),
        F.lit(source).alias("source"),
    ]
    return row.select(*meta, *[c for c in RUN_SUMMARY_KEYS if c not in {m for m in RUN_SUMMARY_KEYS[:5]}])

