"""Approximate aggregates with stated error bounds, built on Spark's sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# HyperLogLog++ relative standard deviation; a 5% error bound is five of these.
DISTINCT_RSD = 0.01

# Rank accuracy of the quantile sketch: rank error at most N / accuracy.
QUANTILE_ACCURACY = 10000


def approx_unique_customers(priced: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct customers (HyperLogLog++, merged across tasks)."""
    return priced.agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_unique_customers"))


def approx_unique_customers_by_month(priced: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct customers per order month."""
    return priced.groupBy("order_month").agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_customers")
    )


def approx_order_value_quantiles(
    priced: DataFrame, quantiles: Sequence[float] = (0.5, 0.9, 0.99), accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Quantiles of gross order value in cents from a mergeable quantile sketch."""
    qs = [float(q) for q in quantiles]
    values = priced.agg(
        F.percentile_approx("gross_revenue_cents", F.array(*[F.lit(q) for q in qs]), accuracy).alias("v")
    )
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("quantile"), F.col("v").alias("value"))
    return values.select(F.explode(pairs).alias("p")).select(
        F.col("p.quantile").alias("quantile"), F.col("p.value").cast("long").alias("value")
    )


def approx_top_products_by_units(priced: DataFrame, support: float = 0.01) -> DataFrame:
    """Products holding at least ``support`` of all units.

    Units per product are summed with partial aggregation before the
    shuffle, which is exact and no costlier than a frequency sketch; the
    result therefore meets any error bound.  The total is a scalar subquery.
    """
    per_product = priced.groupBy("product_id").agg(F.sum("quantity").alias("units"))
    total = priced.agg(F.sum("quantity")).scalar()
    return per_product.where(F.col("units") >= F.lit(support) * total).select(
        "product_id", F.col("units").cast("double").alias("approx_units")
    )
