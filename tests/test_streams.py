"""Streaming brand totals end equal to the batch report, whatever the arrival order.

Documents are delivered as Parquet files in two parts, with the query
stopped and restarted between them; the running totals must then equal the
batch totals per (brand, scan month), in units and in joined lines.
"""

from __future__ import annotations

import os
import re
import uuid

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscan.plans import reports, tables
from shelfscan.plans.receipts import upsert_receipt_versions
from shelfscan.sources.exports import RECEIPT_DOCS_SCHEMA, parse_receipt_export_lines, receipt_docs
from shelfscan.streaming import exports as st
from shelfscan.streaming.batchlog import BatchLog

# Receipts made up for the test.  The second part brings a new header
# version of r1 (its lines joined again), a repeat of r2 (no change), a new
# description for barcode A (earlier lines of A count once more for ALPHA),
# and a line with no quantity.
FIRST = [
    '{"_id":{"$oid":"r1"},"userId":"u1","dateScanned":{"$date":1609459200000},"purchaseDate":{"$date":1607990400000},"rewardsReceiptStatus":"SUBMITTED","rewardsReceiptItemList":[{"partnerItemId":"1","barcode":"A","brandCode":"ALPHA","description":"apple","quantityPurchased":2},{"partnerItemId":"2","barcode":"B","brandCode":"BETA","description":"bread","quantityPurchased":3}]}',
    '{"_id":{"$oid":"r2"},"userId":"u2","dateScanned":{"$date":1612137600000},"purchaseDate":{"$date":1610668800000},"rewardsReceiptItemList":[{"partnerItemId":"1","barcode":"A","brandCode":"ALPHA","description":"apple","quantityPurchased":5},{"partnerItemId":"2","description":"unknown","quantityPurchased":7}]}',
]
SECOND = [
    '{"_id":{"$oid":"r1"},"userId":"u1","dateScanned":{"$date":1609459200000},"purchaseDate":{"$date":1607990400000},"rewardsReceiptStatus":"FINISHED","rewardsReceiptItemList":[{"partnerItemId":"1","barcode":"A","brandCode":"ALPHA","description":"apple","quantityPurchased":2},{"partnerItemId":"2","barcode":"B","brandCode":"BETA","description":"bread","quantityPurchased":3}]}',
    '{"_id":{"$oid":"r2"},"userId":"u2","dateScanned":{"$date":1612137600000},"purchaseDate":{"$date":1610668800000},"rewardsReceiptItemList":[{"partnerItemId":"1","barcode":"A","brandCode":"ALPHA","description":"apple","quantityPurchased":5},{"partnerItemId":"2","description":"unknown","quantityPurchased":7}]}',
    '{"_id":{"$oid":"r3"},"userId":"u3","dateScanned":{"$date":1612224000000},"purchaseDate":{"$date":1612137600000},"rewardsReceiptItemList":[{"partnerItemId":"1","barcode":"A","brandCode":"ALPHA","description":"green apple","quantityPurchased":1},{"partnerItemId":"2","barcode":"B","brandCode":"BETA","description":"bread"}]}',
]


def _docs(spark, lines: list[str], batch: int) -> DataFrame:
    raw = spark.createDataFrame([(i + 1, t) for i, t in enumerate(lines)], "line_no bigint, line string")
    parsed, rejects = parse_receipt_export_lines(raw)
    assert rejects.count() == 0
    parsed = parsed.withColumn("export_batch", F.lit(batch).cast("bigint")).withColumn(
        "exported_at", F.lit(None).cast("timestamp_ntz")
    )
    return parsed.select(*[F.col(f.name).cast(f.dataType) for f in RECEIPT_DOCS_SCHEMA.fields])


def _run_parts(spark, tmp: str, parts: list[DataFrame], start) -> str:
    """Deliver each part into one inbox and run the query over it, restarting from its checkpoint."""
    inbox, root, checkpoint = f"{tmp}/inbox", f"{tmp}/out", f"{tmp}/checkpoint"
    os.makedirs(inbox)
    for k, part in enumerate(parts):
        staged = f"{tmp}/staged-{k}"
        part.coalesce(1).write.parquet(staged)
        for j, name in enumerate(sorted(f for f in os.listdir(staged) if f.endswith(".parquet"))):
            os.rename(f"{staged}/{name}", f"{inbox}/part-{k:03d}-{j:03d}.parquet")
        q = start(st.export_stream(spark, inbox), root, checkpoint)
        q.awaitTermination()
        assert q.exception() is None
    return root


def _plans_of_writes(monkeypatch) -> dict[str, str]:
    """From now on, gets the plan of the last write to each log by its name."""
    plans, write = {}, BatchLog.write

    def noted(log, df, name, *args, **kwargs):
        plans[name] = df._jdf.queryExecution().optimizedPlan().toString()
        write(log, df, name, *args, **kwargs)

    monkeypatch.setattr(BatchLog, "write", noted)
    return plans


def _stream_totals(spark, tmp: str, parts: list[DataFrame]) -> DataFrame:
    root = _run_parts(spark, tmp, parts, st.start_top_brands_by_month)
    changes = spark.read.parquet(f"{root}/brand_changes")
    return changes.groupBy("brandCode", F.to_date("month_start").alias("month")).agg(
        F.sum("q").cast("bigint").alias("units"), F.sum("n").cast("bigint").alias("lines")
    )


def _batch_totals(docs: DataFrame) -> DataFrame:
    month = F.trunc(F.to_date("dateScanned"), "month")
    built = tables.build_receipts(docs), tables.build_purchases(docs), tables.build_items(docs)
    return reports.brand_month_units(*built, month).select("brandCode", "month", "units", "lines")


def _equal(a: DataFrame, b: DataFrame) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_stream_brand_totals_on_made_up_receipts(spark, tmp_path):
    first, second = _docs(spark, FIRST, 1), _docs(spark, SECOND, 2)
    got = _stream_totals(spark, str(tmp_path), [first, second])
    assert _equal(got, _batch_totals(first.unionByName(second)))
    rows = {(r.brandCode, str(r.month)): (r.units, r.lines) for r in got.collect()}
    # r1 has two header versions, so each of its lines counts twice; r3 adds
    # a second items row for A, so every A line counts twice for ALPHA.
    assert rows[("ALPHA", "2021-01-01")] == (8, 4)
    assert rows[("BETA", "2021-01-01")] == (6, 2)
    assert rows[("ALPHA", "2021-02-01")] == (12, 4)
    assert rows[("BETA", "2021-02-01")] == (None, 1)


def test_stream_brand_totals_on_exports(spark, data_root, tmp_path):
    path = f"{data_root}/sf0.001"
    if not os.path.isdir(path):
        pytest.skip(f"{path} absent")
    docs = receipt_docs(spark, path)
    cut = docs.agg(F.percentile_approx("export_batch", 0.5)).first()[0]
    parts = [docs.filter(F.col("export_batch") <= cut), docs.filter(F.col("export_batch") > cut)]
    got = _stream_totals(spark, f"{tmp_path}/{uuid.uuid4().hex}", parts)
    assert _equal(got, _batch_totals(docs))


def test_brand_totals_reread_only_repeated_receipts(spark, tmp_path):
    """Of the first part, the second one needs the documents of r1 and r2, which it brings again; r4 stays unread."""
    other = FIRST[0].replace('"r1"', '"r4"')
    root = _run_parts(spark, str(tmp_path), [_docs(spark, [*FIRST, other], 1), _docs(spark, SECOND, 2)], st.start_top_brands_by_month)
    again = spark.read.parquet(f"{root}/documents_again")
    assert sorted((r.batch_id, r._id) for r in again.select("batch_id", "_id").collect()) == [(1, "r1"), (1, "r2")]


def test_brand_totals_read_whole_documents_of_weeks_with_repeats_only(spark, tmp_path, monkeypatch):
    """Made-up receipts of the weeks 2661 and 2664: the second part repeats one of the first week and adds one to each."""
    a, b, c, d = (FIRST[0].replace('"r1"', f'"{i}"') for i in ("5ff00000a", "60100000b", "5ff00000c", "60100000d"))
    first, second = _docs(spark, [a, b], 1), _docs(spark, [a, c, d], 2)
    plans = _plans_of_writes(monkeypatch)
    assert _equal(_stream_totals(spark, str(tmp_path), [first, second]), _batch_totals(first.unionByName(second)))
    assert set(re.findall(r"week#\d+ (?:= |IN \()([\d,]+)", plans["documents_again"])) == {"2661"}


def test_late_receipts_go_through_the_documents_once_per_result(spark, tmp_path, monkeypatch):
    """Made-up receipts, scanned on these days of 2021 and exported in three batches, two of them at once."""
    days = {1: (5, 20, None), 2: (12, 14, 40, 40), 3: (1, 32, 34, None)}
    line = '{"_id":{"$oid":"%s"},"userId":null,"dateScanned":%s}'
    made = {
        batch: _docs(spark, [line % (f"r{batch}", "null" if d is None else '{"$date":%d}' % (1609459200000 + d * st.DAY_MS)) for d in scans], batch)
        for batch, scans in days.items()
    }
    plans = _plans_of_writes(monkeypatch)
    root = _run_parts(spark, str(tmp_path), [made[1], made[2].unionByName(made[3])], st.start_late_receipts)
    got = st.read_late_receipts(spark, root)
    assert {tuple(r) for r in got.collect()} == {(1, 3, 0), (2, 4, 1), (3, 4, 2)}
    assert _equal(got, st.late_receipts_from_docs(made[1].unionByName(made[2]).unionByName(made[3])))
    assert st.read_late_documents(spark, root).count() == 3
    assert {name: plan.count("InMemoryRelation [_id") for name, plan in plans.items()} == {"maxima": 1, "late": 1, "counts": 1}


# Scans made up for the test, minutes after 2021-01-01 00:00 UTC.  The second
# part brings s7, which joins u1's two sessions into one; an earlier scan of
# s5 by u3, which takes s5 away from u2; a copy of s6 naming u1, which had no
# user at the same time; and a repeat of s1.
SCANS_FIRST = [("s1", "u1", 0), ("s2", "u1", 50), ("s3", "u2", 10), ("s4", "u2", 20), ("s5", "u2", 40), ("s6", None, 1)]
SCANS_SECOND = [("s7", "u1", 25), ("s5", "u3", 5), ("s6", "u1", 1), ("s1", "u1", 0)]


def _scan_line(receipt: str, user: str | None, minute: int, modified: int | None = None) -> str:
    who = f'"userId":"{user}",' if user else ""
    who += f'"modifyDate":{{"$date":{modified}}},' if modified else ""
    return (
        f'{{"_id":{{"$oid":"{receipt}"}},{who}"dateScanned":{{"$date":{1609459200000 + minute * 60_000}}},'
        '"rewardsReceiptItemList":[{"partnerItemId":"1","barcode":"A","quantityPurchased":1}]}'
    )


def test_stream_sessions_on_made_up_scans(spark, tmp_path):
    first = _docs(spark, [_scan_line(*r) for r in SCANS_FIRST], 1)
    second = _docs(spark, [_scan_line(*r) for r in SCANS_SECOND], 2)
    root = _run_parts(spark, str(tmp_path), [first, second], st.start_scan_sessions)
    got = st.read_scan_sessions(spark, root)
    assert _equal(got, st.sessions_from_docs(first.unionByName(second)))
    rows = sorted(
        (r.userId, r.session_start.minute, r.session_end.minute, r.receipts) for r in got.collect()
    )
    assert rows == [("u1", 0, 50, 4), ("u2", 10, 20, 2), ("u3", 5, 5, 1)]


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0)])
def test_user_of_a_session_is_that_of_the_latest_version(spark, tmp_path, order):
    """Three made-up versions of a receipt scanned at one time; the latest names no user, the one before it u2."""
    versions = [("s1", "u1", 0, 1), ("s1", "u2", 0, 2), ("s1", None, 0, 3)]
    parts = [_docs(spark, [_scan_line(*versions[i])], day) for day, i in enumerate(order, 1)]
    root = _run_parts(spark, str(tmp_path), parts, st.start_scan_sessions)
    assert [r.userId for r in st.read_scan_sessions(spark, root).filter("receipts > 0").collect()] == ["u2"]


def test_later_version_of_a_scan_touches_no_sessions(spark, tmp_path):
    """Made-up scans: s1 comes again with a later version only, s2 is new."""
    parts = [_docs(spark, [_scan_line("s1", "u1", 0, 1)], 1), _docs(spark, [_scan_line("s1", "u1", 0, 2), _scan_line("s2", "u2", 0, 1)], 2)]
    root = _run_parts(spark, str(tmp_path), parts, st.start_scan_sessions)
    assert [r.userId for r in spark.read.parquet(f"{root}/touched").filter("batch_id = 1").collect()] == ["u2"]
    assert _equal(st.read_scan_sessions(spark, root), st.sessions_from_docs(parts[0].unionByName(parts[1])))


def test_stream_of_current_receipts(spark, data_root, tmp_path):
    """Merged part by part, the newest first, the table equals the current receipts of all exports."""
    docs = receipt_docs(spark, f"{data_root}/odd")
    cut = docs.agg(F.percentile_approx("export_batch", 0.5)).first()[0]
    parts = [docs.filter(F.col("export_batch") > cut), docs.filter(F.col("export_batch") <= cut)]
    root = _run_parts(spark, str(tmp_path), parts, st.start_receipt_upserts)
    assert _equal(st.read_receipt_upserts(spark, root), upsert_receipt_versions(docs))
