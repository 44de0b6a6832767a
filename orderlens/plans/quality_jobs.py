"""Line-level jobs: normalization, rule verdicts and the accepted/rejected split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators import quality
from orderlens.operators.normalize import normalized_orders as _normalized
from orderlens.operators.pricing import price_orders, priced_orders as _priced_columns
from orderlens.plans.feed import feed_lines, status_sets, tagged_feed
from orderlens.session import scratch_path
from orderlens.sinks import write_table
from orderlens.sources import tables


def normalized_orders(spark: SparkSession, root: str) -> DataFrame:
    """Every feed line with null tokens nulled, text trimmed and values parsed."""
    return _normalized(tables.order_feed(spark, root))


def rule_flags(spark: SparkSession, root: str) -> DataFrame:
    """All fourteen rule verdicts of every feed line."""
    return quality.rule_flags(tagged_feed(spark, root))


def rejection_reasons(spark: SparkSession, root: str) -> DataFrame:
    """The ordered reason codes of every line and whether it is accepted."""
    return quality.rejection_reasons(tagged_feed(spark, root))


def accepted_orders(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Lines breaking no rule, fully typed, written as the cleaned-orders table."""
    accepted = quality.accepted_only(feed_lines(spark, root)).select(*quality.ACCEPTED_COLUMNS)
    return write_table(accepted, output or scratch_path(spark, "accepted_orders"))


def rejected_orders(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Quarantined lines with normalized values and joined reason codes, written
    to a quarantine table."""
    rejected = quality.rejected_orders(tagged_feed(spark, root))
    return write_table(rejected, output or scratch_path(spark, "quarantine"))


def accepted_first_valid(spark: SparkSession, root: str) -> DataFrame:
    """Accepted lines when each order id goes to its earliest otherwise-valid line."""
    return quality.first_valid_accepted(feed_lines(spark, root)).select(*quality.ACCEPTED_COLUMNS)


def record_counts(spark: SparkSession, root: str) -> DataFrame:
    """All, accepted and rejected line counts."""
    return quality.record_counts(tagged_feed(spark, root))


def issue_counts(spark: SparkSession, root: str) -> DataFrame:
    """Lines breaking each rule."""
    return quality.issue_counts(tagged_feed(spark, root))


def quality_rates(spark: SparkSession, root: str) -> DataFrame:
    """Acceptance and rejection rates, half up to four places."""
    return quality.quality_rates(tagged_feed(spark, root))


def priced_orders(spark: SparkSession, root: str) -> DataFrame:
    """Accepted orders priced in exact cents."""
    from orderlens.plans.feed import priced_feed

    return _priced_columns(priced_feed(spark, root))


def custom_status_sets(spark: SparkSession, root: str) -> DataFrame:
    """Validation and revenue with the status sets of the configuration table."""
    supported, recognized = status_sets(tables.order_statuses(spark, root))
    tagged = quality.tag_lines(feed_lines(spark, root), supported)
    priced = price_orders(quality.accepted_lines(tagged), recognized)
    return priced.select("line_id", "status", "sales_revenue_cents")
