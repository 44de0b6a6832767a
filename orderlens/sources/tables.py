"""Parquet tables of a feed warehouse, one folder holding one file per table."""

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """``<root>/<name>.parquet`` as a DataFrame; filters and projections reach the scan."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def order_feed(spark: SparkSession, root: str) -> DataFrame:
    """One row per received feed line, every content column as sent."""
    return read_table(spark, root, "order_feed")


def feed_files(spark: SparkSession, root: str) -> DataFrame:
    """One row per received feed file: sender, arrival time, header, declared lines."""
    return read_table(spark, root, "feed_files")


def inbox_files(spark: SparkSession, root: str) -> DataFrame:
    """One row per uploaded CSV file, kept as bytes."""
    return read_table(spark, root, "inbox_files")


def order_statuses(spark: SparkSession, root: str) -> DataFrame:
    """Configured status codes with their supported and recognized flags."""
    return read_table(spark, root, "order_statuses")


def load_runs(spark: SparkSession, root: str) -> DataFrame:
    """History of report runs and the feed files each one read."""
    return read_table(spark, root, "load_runs")
