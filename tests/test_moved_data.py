"""Large feeds: what jobs shuffle and store per line."""

import glob
import os
import re

from conftest import make_feed, order
from orderlens import sinks
from orderlens.operators.normalize import normalize_lines
from orderlens.operators.quality import accepted_only, tag_lines
from orderlens.operators.summaries import four_summaries
from orderlens.plans import  report_jobs
from orderlens.session import shared_dir


def test_texts_are_shuffled_once(spark):
    lines = normalize_lines(make_feed(spark, [order("A"), order("A"), order(None), order(None)]))
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        tagged = tag_lines(lines).select("line_id", "product_name", "reasons")
        plan = tagged._jdf.queryExecution().executedPlan().toString().splitlines()
        found = {r.line_id: r.reasons for r in tagged.collect()}
    finally:
        spark.conf.set(threshold, before)
    shuffled = [below for above, below in zip(plan, plan[1:]) if "Exchange hashpartitioning" in above and re.search(r"product_name#\d+,", below)]
    assert len(shuffled) == 1
    assert found == {0: [], 1: ["duplicate_row", "duplicate_order_id"], 2: ["missing_order_id"], 3: ["duplicate_row", "missing_order_id"]}


def test_run_summary_stores_only_what_it_reads(spark, data_dir):
    pattern = f"{shared_dir(spark).removeprefix('file:')}/tagged_lines/*"
    before = set(glob.glob(pattern))
    report_jobs.run_summary(spark, os.path.join(data_dir, "sf0.001"))
    (path,) = set(glob.glob(pattern)) - before
    assert not {"raw", "note", "file_name"} & set(spark.read.parquet(path).columns)


def test_written_tables_leave_no_shuffle_files(spark, scratch):
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    before = disk.getAllFiles().size()
    rows = spark.range(1000).repartition(5)
    sinks.write_table(rows, f"{scratch}/no_shuffle_files/table")
    sinks.write_csv(rows, f"{scratch}/no_shuffle_files/csv")
    assert disk.getAllFiles().size() <= before


def plan_without_broadcasts(spark, build):
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        return build()._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(threshold, before)


def test_lines_meet_repeats_without_being_sorted(spark):
    lines = normalize_lines(make_feed(spark, [order("A"), order("A"), order("B")]))
    tagged = plan_without_broadcasts(spark, lambda: tag_lines(lines).select("line_id", "product_name", "reasons"))
    assert not re.search(r"Sort \[(line_id|_id)#\d+L? ASC NULLS FIRST(, _mark#\d+L ASC NULLS FIRST)?\]", tagged)
    assert "Sort" not in plan_without_broadcasts(spark, lambda: accepted_only(lines).select("line_id", "product_name"))


def test_contents_are_shuffled_once(spark):
    lines = normalize_lines(make_feed(spark, [order("A"), order("A"), order("B")]))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = plan_without_broadcasts(spark, lambda: tag_lines(lines).select("line_id", "reasons"))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert len(re.findall(r"\+?- Exchange hashpartitioning\(_id#", plan)) == 1


PRICED = "order_id string, customer_id string, product_id string, product_name string, category string, order_month string, quantity long, gross_revenue_cents long, sales_revenue_cents long"


def test_orders_that_occur_once_are_added_up_before_the_shuffle(spark):
    row = lambda order_id: (order_id, "K1", "T-1", "Oolong", "Tea", "2024-09", 2, 10, 10)
    for ids, orders in ((["A", "B"], 2), (["A", "A", "B", None], 2)):
        months = four_summaries(spark.createDataFrame([row(i) for i in ids], PRICED))["month"]
        plan = months._jdf.queryExecution().executedPlan().toString()
        assert bool(re.search(r"Exchange hashpartitioning\([^)]*order_id#", plan)) == (len(ids) > 2)
        assert [(r.order_count, r.units_ordered) for r in months.collect()] == [(orders, 2 * len(ids))]
