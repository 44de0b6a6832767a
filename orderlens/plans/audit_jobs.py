"""Audit jobs over raw feed values, repeats and feed files."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.numbers import rate_half_up
from orderlens.operators import audits, feeds
from orderlens.operators.quality import RULES, issue_counts as _issue_counts
from orderlens.plans.feed import feed_lines, in_utc, tagged_feed, with_source
from orderlens.sources import tables


def parsed_order_dates(spark: SparkSession, root: str) -> DataFrame:
    return audits.parsed_order_dates(tables.order_feed(spark, root))


def parsed_quantities(spark: SparkSession, root: str) -> DataFrame:
    return audits.parsed_quantities(tables.order_feed(spark, root))


def parsed_unit_prices(spark: SparkSession, root: str) -> DataFrame:
    return audits.parsed_unit_prices(tables.order_feed(spark, root))


def status_audit(spark: SparkSession, root: str) -> DataFrame:
    return audits.status_audit(tables.order_feed(spark, root))


def null_token_counts(spark: SparkSession, root: str) -> DataFrame:
    return audits.null_token_counts(tables.order_feed(spark, root))


def duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    return audits.duplicate_rows(feed_lines(spark, root))


def duplicate_order_ids(spark: SparkSession, root: str) -> DataFrame:
    return audits.duplicate_order_ids(feed_lines(spark, root))


def resent_lines_by_file(spark: SparkSession, root: str) -> DataFrame:
    return audits.resent_lines_by_file(feed_lines(spark, root))


def multi_line_orders(spark: SparkSession, root: str) -> DataFrame:
    return audits.multi_line_orders(tagged_feed(spark, root))


def declared_rows_check(spark: SparkSession, root: str) -> DataFrame:
    return audits.declared_rows_check(tables.order_feed(spark, root), tables.feed_files(spark, root))


def feed_header_check(spark: SparkSession, root: str) -> DataFrame:
    return feeds.feed_header_check(tables.feed_files(spark, root))


def resume_pending_files(spark: SparkSession, root: str) -> DataFrame:
    return feeds.resume_pending_files(tables.feed_files(spark, root), tables.load_runs(spark, root))


def issue_counts_by_source(spark: SparkSession, root: str) -> DataFrame:
    """Rule hits per sending system."""
    tagged = with_source(tagged_feed(spark, root), tables.feed_files(spark, root))
    return _issue_counts(tagged, ["source_system"])


def daily_feed_quality(spark: SparkSession, root: str) -> DataFrame:
    """Files, lines and rejection rate per arrival day and sending system."""
    tagged = with_source(tagged_feed(spark, root), tables.feed_files(spark, root), ["source_system", "received_at"])
    grouped = tagged.groupBy(F.to_date(in_utc()).alias("received_date"), "source_system").agg(
        F.count_distinct("file_name").alias("files"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(~F.col("accepted")).alias("rejected_lines"),
    )
    return grouped.withColumn("rejection_rate", rate_half_up(F.col("rejected_lines"), F.col("lines")))


def rule_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    """Lines breaking each pair of rules together.

    All 91 pair counts are conditional counts of one aggregation, so no
    line is ever expanded into pairs.
    """
    pairs = list(combinations(RULES, 2))
    tagged = tagged_feed(spark, root)
    counts = tagged.agg(*[F.count_if(F.col(a) & F.col(b)).alias(f"{a}|{b}") for a, b in pairs])
    stacked = counts.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(a).alias("first_reason"), F.lit(b).alias("second_reason"), F.col(f"`{a}|{b}`").alias("lines"))
                    for a, b in pairs
                ]
            )
        ).alias("p")
    )
    return stacked.select("p.*").where(F.col("lines") > 0)


def rejected_lines_by_customer(spark: SparkSession, root: str) -> DataFrame:
    """Lines, rejected lines and rejection rate per customer."""
    tagged = tagged_feed(spark, root)
    grouped = (
        tagged.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("lines"), F.count_if(~F.col("accepted")).alias("rejected_lines"))
    )
    return grouped.withColumn("rejection_rate", rate_half_up(F.col("rejected_lines"), F.col("lines")))
