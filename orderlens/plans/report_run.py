"""The end-to-end report job: validate, split, price, summarize, reconcile,
report and publish one consistent set of seven artifacts.

Stages are cut at shared storage rather than cached: the tagged lines and
the four summaries are written once under the run's folder and read back,
so every later step (reconciliation, run summary, artifact writes) scans
those files instead of recomputing the duplicate joins, and the job
survives the loss of executors.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens import sinks
from orderlens.operators import quality, reconcile, report
from orderlens.operators.normalize import normalize_lines
from orderlens.operators.pricing import price_orders
from orderlens.operators.summaries import SUMMARY_KEYS, four_summaries, summary_order
from orderlens.schema import CONTENT_COLUMNS, REQUIRED_COLUMNS, REVENUE_STATUSES, SUPPORTED_STATUSES
from orderlens.session import shuffles_removed

ARTIFACTS = (
    "cleaned_orders",
    "rejected_orders",
    "customer_summary",
    "product_summary",
    "category_summary",
    "monthly_summary",
    "pipeline_summary",
)

CLEANED_COLUMNS = CONTENT_COLUMNS + ("gross_revenue", "sales_revenue", "order_month")


class SchemaError(ValueError):
    """The input lacks a required column or names one twice."""


@dataclass(frozen=True)
class RunResult:
    run_id: str
    outcome: str
    exit_code: int
    total_orders: int | None = None
    valid_orders: int | None = None
    rejected_records: int | None = None
    gross_revenue_cents: int | None = None
    revenue_cents: int | None = None
    published: bool = False
    artifacts: dict = field(default_factory=dict)
    mismatches: list = field(default_factory=list)


def check_columns(columns: Sequence[str]) -> None:
    """Raise one ``SchemaError`` naming missing (sorted) and repeated columns."""
    missing = sorted(set(REQUIRED_COLUMNS) - set(columns))
    repeated = sorted({c for c in columns if list(columns).count(c) > 1})
    if missing or repeated:
        raise SchemaError(f"missing columns: {missing}; duplicate columns: {repeated}")


def cleaned_orders(priced: DataFrame) -> DataFrame:
    """The cleaned-orders artifact: input columns, rounded price, money and month, no cents."""
    return priced.select(*CLEANED_COLUMNS)


def _stage(df: DataFrame, path: str) -> DataFrame:
    with shuffles_removed(df.sparkSession):
        df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def run_report(
    feed: DataFrame,
    output: str,
    run_id: str,
    source: str,
    supported: Sequence[str] = SUPPORTED_STATUSES,
    recognized: Sequence[str] = REVENUE_STATUSES,
    tamper=None,
) -> RunResult:
    """Run the report job on ``feed`` and publish its artifacts under ``output``.

    The required columns are checked before any row is read.  Nothing is
    published when the summaries do not reconcile; otherwise the seven
    artifacts are written and then made visible together by one commit
    record.  ``duration_seconds`` in the run summary excludes writing.
    ``tamper`` optionally rewrites the summaries before they are checked
    (used to prove the reconciliation).
    """
    check_columns(feed.columns)
    started = sinks.utc_now()
    folder = sinks.run_folder(output, run_id)

    tagged = _stage(quality.tag_lines(normalize_lines(feed), supported).drop("raw"), f"{folder}/_staged/lines")
    priced = price_orders(quality.accepted_lines(tagged), recognized)
    summaries = four_summaries(priced)
    if tamper is not None:
        summaries = tamper(summaries)
    summaries = {name: _stage(df, f"{folder}/_staged/{name}_summary") for name, df in summaries.items()}
    return publish_report(tagged, priced, summaries, output, run_id, source, started)


def publish_report(
    tagged: DataFrame, priced: DataFrame, summaries: dict[str, DataFrame], output: str, run_id: str, source: str, started: datetime
) -> RunResult:
    """Reconcile the summaries of judged lines, then write the seven artifacts and commit them as one set.

    Every input is read several times, so it should be a stored table.
    """
    spark = tagged.sparkSession
    folder = sinks.run_folder(output, run_id)
    summary = _stage(report.run_summary(tagged, priced, summaries, run_id, "", "", 0.0, source), f"{folder}/_staged/run_summary")
    row = summary.first().asDict()
    figures = dict(
        run_id=run_id,
        total_orders=row["total_orders"],
        valid_orders=row["valid_orders"],
        rejected_records=row["rejected_records"],
        gross_revenue_cents=int(row["gross_revenue"] * 100),
        revenue_cents=int(row["total_sales_revenue"] * 100),
    )
    bad = reconcile.mismatches(reconcile.reconciliation(priced, summaries)).collect()
    if bad:
        return RunResult(outcome="reconciliation_failed", exit_code=1, mismatches=[r.asDict() for r in bad], **figures)

    completed = sinks.utc_now()
    record = summary.withColumns({
        "started_at": F.lit(started.isoformat()),
        "completed_at": F.lit(completed.isoformat()),
        "duration_seconds": F.lit(round((completed - started).total_seconds(), 3)),
    })

    paths = {name: f"{folder}/{name}" for name in ARTIFACTS}
    sinks.write_csv(cleaned_orders(priced), paths["cleaned_orders"])
    sinks.write_csv(quality.rejected_orders(tagged).drop("line_id", "file_name", "line_no"), paths["rejected_orders"])
    for name in SUMMARY_KEYS:
        ordered = summaries[name].orderBy(*summary_order(name))
        sinks.write_csv(ordered, paths[f"{'monthly' if name == 'month' else name}_summary"])
    sinks.write_json_record(record, paths["pipeline_summary"])
    sinks.commit(spark, output, run_id, list(ARTIFACTS))
    return RunResult(outcome="published", exit_code=0, published=True, artifacts=paths, **figures)


def gate_passes(result: RunResult, max_rejection_rate: float) -> bool:
    """True when rejected lines are at most ``max_rejection_rate`` of all lines, on counts."""
    from decimal import Decimal

    return Decimal(result.rejected_records) <= Decimal(str(max_rejection_rate)) * Decimal(result.total_orders)


def published_artifacts(spark: SparkSession, output: str) -> DataFrame:
    """Artifacts of the newest committed run with their data row counts."""
    current = sinks.current_run(spark, output)
    if current is None:
        return spark.createDataFrame([], "artifact string, data_rows bigint")
    run_id, names = current
    folder = sinks.run_folder(output, run_id)
    parts = []
    for name in names:
        path = f"{folder}/{name}"
        if name == "pipeline_summary":
            rows = spark.read.text(path)
        else:
            rows = sinks.read_csv(spark, path)
        parts.append(rows.agg(F.count(F.lit(1)).alias("data_rows")).select(F.lit(name).alias("artifact"), "data_rows"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
