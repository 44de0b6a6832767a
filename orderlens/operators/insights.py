"""Questions to the accepted and the rejected lines together: who returns, what was corrected, what can be repaired."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.operators.pricing import price_orders
from orderlens.operators.quality import typed_orders

# Faults that leave a line's quantity, price and status intact, so that its revenue is known.
REPAIRABLE = (
    "missing_order_id",
    "invalid_order_date",
    "missing_customer_id",
    "missing_product_id",
    "missing_product_name",
    "missing_category",
    "missing_country",
)

CORRECTABLE = ("order_date", "customer_id", "product_name", "category", "quantity", "unit_price", "country", "status")


def customer_retention(priced: DataFrame) -> DataFrame:
    """Customers by the month of their first order, followed through each later month in which some order again.

    Lines are added up per customer and month first, so a customer with very
    many orders costs one row per month afterwards.
    """
    active = priced.groupBy("customer_id", "order_month").agg(
        F.count("*").alias("order_count"), F.sum("sales_revenue_cents").alias("revenue_cents")
    )
    cohorts = active.groupBy("customer_id").agg(F.min("order_month").alias("cohort_month"))
    month, cohort = (F.to_date(F.concat(name, F.lit("-01"))) for name in ("order_month", "cohort_month"))
    followed = active.join(cohorts, "customer_id").withColumn("months_later", F.months_between(month, cohort).cast("int"))
    grid = followed.groupBy("cohort_month", "months_later").agg(
        F.count("*").alias("customers"), F.sum("order_count").alias("order_count"), F.sum("revenue_cents").alias("revenue_cents")
    )
    # Every customer of a cohort orders in its first month.
    first_month = F.max(F.when(F.col("months_later") == 0, F.col("customers"))).over(Window.partitionBy("cohort_month"))
    return grid.select("cohort_month", "months_later", first_month.alias("cohort_customers"), "customers", "order_count", "revenue_cents")


def order_corrections(tagged: DataFrame) -> DataFrame:
    """Accepted lines that a later, otherwise valid line for the same order and product contradicts.

    The latest such line counts.  ``revenue_change_cents`` is what taking it
    instead would do to recognized revenue.
    """
    corrects = F.array_join("reasons", ";") == "duplicate_order_id"
    lines = price_orders(typed_orders(tagged.where(F.col("accepted") | corrects)))
    values = F.struct("line_id", *CORRECTABLE, "sales_revenue_cents")
    pairs = lines.groupBy("order_id", "product_id").agg(
        F.max(F.when(F.col("accepted"), values)).alias("old"), F.max(F.when(~F.col("accepted"), values)).alias("new")
    )
    changed = F.array_compact(F.array(*[F.when(F.col(f"old.{c}") != F.col(f"new.{c}"), F.lit(c)) for c in CORRECTABLE]))
    return pairs.where("old is not null and new is not null").select(
        "order_id",
        F.col("old.line_id").alias("line_id"),
        F.col("new.line_id").alias("correction_line_id"),
        changed.alias("changed_columns"),
        (F.col("new.sales_revenue_cents") - F.col("old.sales_revenue_cents")).alias("revenue_change_cents"),
    ).where(F.size("changed_columns") > 0)


def repairable_revenue(tagged: DataFrame, files: DataFrame) -> DataFrame:
    """Recognized revenue of lines rejected for a single missing or unreadable field, per sender and fault.

    ``files`` names the sender of each file; lines of unlisted files have none.
    """
    single = tagged.where((F.size("reasons") == 1) & F.col("reasons")[0].isin(*REPAIRABLE))
    priced = price_orders(typed_orders(single)).withColumn("reason", F.col("reasons")[0])
    by_file = priced.groupBy("file_name", "reason").agg(F.count("*").alias("lines"), F.sum("sales_revenue_cents").alias("revenue_cents"))
    sent = by_file.join(files.select("file_name", "source_system"), "file_name", "left")
    return sent.groupBy("source_system", "reason").agg(F.sum("lines").alias("lines"), F.sum("revenue_cents").alias("revenue_cents"))
