"""Writers for report artifacts and the commit log that publishes a set of them.

A report run writes each artifact under ``<output>/runs/<run_id>/`` and then
publishes the whole set by writing one commit record under
``<output>/_commits/``.  Spark makes a write visible only when its job
commits, so a reader that resolves the newest commit record never sees a
partial set, a failed run or a stale artifact, on a shared file system or an
object store alike.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.session import shuffles_removed

COMMITS = "_commits"
RUNS = "runs"


def write_csv(df: DataFrame, path: str) -> None:
    """CSV with a header row, ``""`` escaping, ISO dates and white space kept."""
    with shuffles_removed(df.sparkSession):
        (
            df.write.mode("errorifexists")
            .option("header", True)
            .option("escape", '"')
            .option("dateFormat", "yyyy-MM-dd")
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(path)
        )


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read back an artifact written by ``write_csv``; every column as text."""
    return (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def json_text(df: DataFrame) -> DataFrame:
    """Each row as one JSON object in column order, null fields kept."""
    return df.select(F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("value"))


def write_json_record(df: DataFrame, path: str) -> None:
    """Write a one-row frame as a single JSON line."""
    json_text(df).coalesce(1).write.mode("errorifexists").text(path)


def read_json_record(spark: SparkSession, path: str) -> DataFrame:
    """The JSON text written by ``write_json_record``."""
    return spark.read.text(path).select(F.col("value").alias("json"))


def run_folder(output: str, run_id: str) -> str:
    return f"{output.rstrip('/')}/{RUNS}/{run_id}"


def utc_now() -> datetime:
    return datetime.now(timezone.utc)


def commit(spark: SparkSession, output: str, run_id: str, artifacts: list[str]) -> None:
    """Publish a run: write its commit record last.

    The record names the run and its artifacts; its folder name sorts by
    commit time, and the write becomes visible atomically at job commit.
    """
    now = utc_now()
    key = f"{now.strftime('%Y%m%dT%H%M%S%fZ')}-{run_id}"
    record = spark.createDataFrame(
        [(run_id, now.isoformat(), artifacts)], "run_id string, committed_at string, artifacts array<string>"
    )
    record.coalesce(1).write.mode("errorifexists").json(f"{output.rstrip('/')}/{COMMITS}/{key}")


def committed_runs(spark: SparkSession, output: str) -> DataFrame:
    """All commit records of ``output``: run_id, committed_at, artifacts."""
    return spark.read.schema("run_id string, committed_at string, artifacts array<string>").json(
        f"{output.rstrip('/')}/{COMMITS}/*"
    )


def write_read_files(files: DataFrame, output: str, run_id: str) -> DataFrame:
    """Record which feed files (file_name) a run reads; they count once the run commits."""
    return write_table(files.select("file_name", F.lit(run_id).alias("run_id")), f"{run_folder(output, run_id)}/read_files")


def committed_files(spark: SparkSession, output: str) -> DataFrame:
    """Names of the feed files that committed runs of ``output`` recorded as read."""
    none = spark.createDataFrame([], "file_name string")
    if current_run(spark, output) is None:
        return none
    try:
        recorded = spark.read.schema("file_name string, run_id string").parquet(f"{output.rstrip('/')}/{RUNS}/*/read_files")
    except Exception as err:  # committed runs, but none that recorded its files
        if "PATH_NOT_FOUND" in str(err):
            return none
        raise
    return recorded.join(committed_runs(spark, output), "run_id", "left_semi").select("file_name").distinct()


def current_run(spark: SparkSession, output: str) -> tuple[str, list[str]] | None:
    """The newest committed run and its artifacts, or None before the first commit."""
    try:
        newest = committed_runs(spark, output).orderBy(F.col("committed_at").desc(), F.col("run_id").desc()).first()
    except Exception as err:  # no commit folder yet
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return None
        raise
    if newest is None:
        return None
    return newest.run_id, list(newest.artifacts)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a Parquet table at ``path`` and return the table as written."""
    with shuffles_removed(df.sparkSession):
        df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
