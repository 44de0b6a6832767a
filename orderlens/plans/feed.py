"""Shared building blocks of the feed jobs: load, normalize, tag and price."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators.normalize import normalize_lines
from orderlens.operators.pricing import price_orders
from orderlens.operators.quality import accepted_only, tag_lines
from orderlens.schema import REVENUE_STATUSES, SUPPORTED_STATUSES
from orderlens.sources import tables


def feed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Normalized lines of the whole feed."""
    return normalize_lines(tables.order_feed(spark, root))


def tagged_feed(spark: SparkSession, root: str, supported: Sequence[str] = SUPPORTED_STATUSES) -> DataFrame:
    """Normalized lines of the whole feed with every rule verdict."""
    return tag_lines(feed_lines(spark, root), supported)


def priced_feed(
    spark: SparkSession,
    root: str,
    supported: Sequence[str] = SUPPORTED_STATUSES,
    recognized: Sequence[str] = REVENUE_STATUSES,
) -> DataFrame:
    """Accepted lines of the whole feed, priced."""
    return price_orders(accepted_only(feed_lines(spark, root), supported), recognized)


def with_source(df: DataFrame, files: DataFrame, columns: Sequence[str] = ("source_system",)) -> DataFrame:
    """Attach feed-file attributes to lines by ``file_name``.

    There is one file row per many lines; adaptive execution broadcasts the
    file table when its measured size is under the broadcast threshold and
    otherwise plans a shuffle join.
    """
    return df.join(files.select("file_name", *columns), "file_name", "left")


def status_sets(statuses: DataFrame) -> tuple[list[str], list[str]]:
    """Supported and recognized codes from a status configuration table, used as given.

    The table is configuration, one row per status code that the company uses.
    """
    rows = statuses.select("status", "supported", "recognized").collect()
    supported = [r.status for r in rows if r.supported and r.status is not None]
    recognized = [r.status for r in rows if r.recognized and r.status is not None]
    return supported, recognized


def in_utc(col: str = "received_at") -> Column:
    """A point in time as UTC wall-clock time, whatever the session's time zone."""
    return F.to_utc_timestamp(F.col(col), F.current_timezone())


def received_month(col: str = "received_at") -> Column:
    return F.date_format(in_utc(col), "yyyy-MM")
