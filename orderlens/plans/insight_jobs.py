"""Retention, corrections and repairable revenue over the whole feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators import insights
from orderlens.plans.feed import priced_feed, tagged_feed
from orderlens.sources import tables


def customer_retention(spark: SparkSession, root: str) -> DataFrame:
    """How many customers of each first-order month order again later, and what they bring in."""
    return insights.customer_retention(priced_feed(spark, root))


def order_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Accepted orders that a later line corrects, with the changed columns and the effect on revenue."""
    return insights.order_corrections(tagged_feed(spark, root))


def repairable_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue that one missing or unreadable field holds back, per sending system and rule."""
    return insights.repairable_revenue(tagged_feed(spark, root), tables.feed_files(spark, root))
