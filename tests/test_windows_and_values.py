"""Hand-worked cases: month bounds in any session zone, exact sums, white space, stored jobs and old export files."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from shelfscan import jobs
from shelfscan.functions.decimals import sum_money
from shelfscan.functions.text import state_code
from shelfscan.plans import receipts, reports
from shelfscan.sources import exports, storage
from shelfscan.streaming import exports as streams


@pytest.fixture(params=["UTC", "America/Los_Angeles", "Asia/Tokyo"])
def zone(spark, request):
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_months_are_utc_in_every_session(spark, zone):
    scans = {
        "2020-12-31T23:59:59": "N/A",
        "2021-01-01T00:00:00": "01-2021",
        "2021-01-31T20:00:00": "01-2021",
        "2021-02-28T23:59:59": "02-2021",
        "2021-03-01T00:00:00": "N/A",
    }
    rows = spark.createDataFrame([(s,) for s in scans], "at string").select("at", F.to_timestamp_ntz("at").alias("ts"))
    assert dict(rows.select("at", reports.month_bucket(F.col("ts"))).collect()) == scans
    ms = [(s, int(dt.datetime.fromisoformat(s + "+00:00").timestamp() * 1000)) for s in scans]
    kept = reports.scanned_in_window(spark.createDataFrame(ms, "at string, dateScanned long"), "2021-01-01", "2021-03-01")
    assert {r["at"] for r in kept.collect()} == {s for s, month in scans.items() if month != "N/A"}


def test_windows_start_and_end_with_a_month():
    for window in (("2021-01-15", "2021-03-01"), ("2021-01-01", "2021-02-15")):
        with pytest.raises(ValueError, match="month"):
            reports._window_bounds(*window)


@pytest.mark.parametrize(
    "texts,total",
    [
        (["1.0049999"], "1.00"),
        (["1.005"], "1.01"),
        (["-1.005"], "-1.01"),
        (["-0.5", "0.495"], "-0.01"),
        (["0.004", "0.004"], "0.01"),
        (["+2", "-0.25", "abc", "", None, " 1"], "1.75"),
        (["1" * 36], "1" * 36 + ".00"),
        (["x", None], None),
    ],
)
def test_sums_are_exact(spark, texts, total):
    value = spark.createDataFrame([(t,) for t in texts], "t string").agg(sum_money(F.col("t"))).first()[0]
    assert (None if value is None else str(value)) == total


def test_any_white_space_is_trimmed(spark):
    rows = spark.createDataFrame([("\tohio\n",), (" oh ",), (" \t",), ("New\tYork",)], "s string")
    assert [r[0] for r in rows.select(state_code(F.col("s"))).collect()] == ["OH", "OH", None, "NY"]


def _same(a, b) -> bool:
    b = b.select(*a.columns)
    return a.exceptAll(b).count() == b.exceptAll(a).count() == 0


def test_merging_exports_in_any_order_or_twice(spark, data_root, tmp_path):
    docs = spark.read.parquet(f"{data_root}/sf0.001/receipt_docs.parquet")
    late = F.col("export_batch") > docs.agg(F.avg("export_batch")).first()[0]
    for name, part in (("old", docs.filter(~late)), ("new", docs.filter(late))):
        part.write.parquet(f"{tmp_path}/{name}/receipt_docs.parquet")
    expected = receipts.upsert_receipt_versions(docs)
    for order in (("old", "new", "new"), ("new", "old")):
        target = f"{tmp_path}/{'-'.join(order)}"
        for name in order:
            merged = jobs.upsert_receipt_versions(spark, f"{tmp_path}/{name}", target)
        # Documents tied in both times may differ in the rest.
        assert _same(merged.select("receiptId", "modifyDate"), expected)


def test_tables_are_replaced_and_queried(spark, data_root, tmp_path):
    target = str(tmp_path / "tables")
    with pytest.raises(ValueError, match="unknown"):
        jobs.refresh_stored_tables(spark, f"{data_root}/odd", target, ("users", "nothing"))
    assert not storage.table_exists(spark, target, "users")
    jobs.build_users_table(spark, f"{data_root}/odd", target)
    counts = dict(jobs.refresh_stored_tables(spark, f"{data_root}/sf0.001", target).collect())
    assert counts["users"] == exports.user_docs(spark, f"{data_root}/sf0.001").count()
    assert all(storage.read_stored(spark, target, n).count() == rows for n, rows in counts.items())
    by_status = jobs.query_stored_tables(spark, f"{data_root}/sf0.001", target=target)
    assert by_status.agg(F.sum("receipts")).first()[0] == counts["receipts"]
    brands = jobs.query_stored_tables(spark, f"{data_root}/sf0.001", "SELECT count(*) AS n FROM brands", target)
    assert brands.first().n == counts["brands"]


def test_quarantined_documents_are_stored(spark, data_root, tmp_path):
    counted = jobs.validate_receipt_docs(spark, f"{data_root}/odd", str(tmp_path))
    kept = storage.read_stored(spark, str(tmp_path), "quarantined_receipts")
    assert kept.filter(F.size("rules") == 0).count() == 0
    assert counted.agg(F.sum("documents")).first()[0] == kept.agg(F.sum(F.size("rules"))).first()[0]


def test_streams_read_files_of_any_age(spark, data_root, tmp_path):
    docs = spark.read.parquet(f"{data_root}/sf0.001/receipt_docs.parquet").limit(40).cache()
    inbox, out = tmp_path / "inbox", str(tmp_path / "out")
    inbox.mkdir()
    ids = [r[0] for r in docs.select("_id").distinct().collect()]
    for age_days, part in ((0, ids[::2]), (10, ids[1::2])):
        docs.filter(F.col("_id").isin(part)).coalesce(1).write.parquet(f"{tmp_path}/staged-{age_days}")
        for file in (tmp_path / f"staged-{age_days}").glob("*.parquet"):
            moved = file.rename(inbox / f"{age_days}-{file.name}")
            then = moved.stat().st_mtime - age_days * 86_400
            os.utime(moved, (then, then))
        streams.start_build_receipts(streams.export_stream(spark, str(inbox)), out, str(tmp_path / "checkpoint")).awaitTermination()
    expected = docs.filter(F.size("rewardsReceiptItemList") > 0).select("_id").distinct().count()
    assert spark.read.parquet(out).select("receiptId").distinct().count() == expected
