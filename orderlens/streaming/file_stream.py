"""Report runs triggered by arriving feed files.

The feed-file manifest is read as a stream; when a file's row arrives (its
lines already stored in the feed table) the file gets its own report run.
Each batch commits the report sets of its files under ``<state>/reports``.
Results are written per batch id with overwrite, and a batch skips files
that an earlier batch already handled, so every file is run exactly once
across stops and restarts.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.plans.file_jobs import per_file_outcomes
from orderlens.session import stored

FILES_SCHEMA = "file_name string, source_system string, received_at timestamp, header string, declared_rows bigint"


class FileRunStream:
    """Runs each arriving feed file against the feed table.

    ``feed`` opens that table; it is called for every batch, so that lines of
    files which arrived since the last one are seen.
    """

    def __init__(self, spark: SparkSession, state: str, feed: Callable[[], DataFrame]):
        self.spark = spark
        self.state = state.rstrip("/")
        self.feed = feed

    def _results(self) -> DataFrame | None:
        try:
            return self.spark.read.parquet(f"{self.state}/runs")
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
                return None
            raise

    def process(self, batch: DataFrame, batch_id: int) -> None:
        files = batch.dropDuplicates(["file_name"])
        done = self._results()
        if done is not None:
            files = files.join(done.where(F.col("batch") < batch_id).select("file_name"), "file_name", "left_anti")
        files = stored(files, "arrived_files")
        lines = self.feed().join(files.select("file_name"), "file_name", "left_semi")
        outcomes = per_file_outcomes(lines, files, f"{self.state}/reports", f"batch-{batch_id}-{uuid.uuid4().hex[:12]}")
        outcomes.write.mode("overwrite").parquet(f"{self.state}/runs/batch={batch_id}")

    def results(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.state}/runs").drop("batch")
