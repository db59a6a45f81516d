"""Plan shape of the headline report: built-in expressions only, top-k pushed into the window."""

from __future__ import annotations

import re

from shelfscan import jobs
from shelfscan.plans import reports
from shelfscan.sources import clustered, exports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_brands_plan(spark, data_root):
    plan = _plan(jobs.top_brands_by_month(spark, f"{data_root}/sf0.001"))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "WindowGroupLimit" in plan
    assert "PushedFilters: [IsNotNull(dateScanned), GreaterThanOrEqual(dateScanned," in plan


def test_lines_are_summed_before_the_items_join(spark, data_root):
    plan = _plan(jobs.brand_units_by_scan_month(spark, f"{data_root}/sf0.001"))
    # The per-(barcode, month) sum sits below the join with the product table.
    join_at = plan.index("Join [barcode")
    assert "HashAggregate(keys=[barcode" in plan[join_at:]


def test_user_sequences_window_per_bucket(spark, data_root):
    plan = _plan(jobs.user_scan_summary(spark, f"{data_root}/sf0.001"))
    raw = [line for line in plan.splitlines() if "Window [" in line and "lag(dateScanned" in line]
    # The lag over raw scans is partitioned by user and hour bucket, not by user alone.
    partitions = [re.search(r"\], \[([^\]]*)\], \[[^\]]*\]$", line).group(1) for line in raw]
    assert raw and all("userId#" in p and "_b#" in p for p in partitions)


def test_stored_headers_and_lines_join_without_a_shuffle(spark, data_root, tmp_path):
    """The report reads the stored tables alone, and its first join takes them bucket by bucket."""
    docs = exports.receipt_docs(spark, f"{data_root}/sf0.001")
    for _ in range(2):
        clustered.store_report_tables(spark, docs, str(tmp_path), "report_plans", buckets=4)
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        joined = reports.joined_lines(*clustered.report_tables(spark, "report_plans")[:2])
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Exchange" not in plan
        report = jobs.top_brands_from_stored_tables(spark, "no exports here", database="report_plans")
        assert "receipt_docs" not in report._jdf.queryExecution().toString()
        assert sorted(report.collect(), key=str) == sorted(jobs.top_brands_by_month(spark, f"{data_root}/sf0.001").collect(), key=str)
    finally:
        spark.conf.set(threshold, before)


def test_raw_lines_are_parsed_once(spark, data_root):
    for frame in exports.parse_receipt_export_lines(exports.receipt_jsonl(spark, f"{data_root}/sf0.001"), extra_fields=("receiptSource",)):
        plan = frame._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("from_json") == 1
