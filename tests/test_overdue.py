"""Overdue alerts against a plain replay of the exports, in a stream with restarts and in one batch."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from shelfscan.sources.exports import RECEIPT_DOCS_SCHEMA, receipt_docs
from shelfscan.streaming.overdue import overdue_receipts_from_docs, read_overdue_receipts, start_overdue_receipts
from tests.test_streams import _run_parts

EPOCH = datetime(1970, 1, 1)
FIELDS = ("_id", "export_batch", "exported_at", "modifyDate", "userId", "dateScanned", "rewardsReceiptStatus")


def replayed(rows: list[tuple], limit: timedelta) -> set[tuple]:
    """The alerts, found by looking at every receipt after every export."""
    state, alerts, settled, clock = {}, {}, {}, datetime.min
    for batch in sorted({r[1] for r in rows}):
        for receipt, _, exported, modified, user, scanned, status in (r for r in rows if r[1] == batch):
            clock = max(clock, exported)
            version = (-1 if modified is None else modified, exported)
            if receipt not in state or version > state[receipt][0]:
                state[receipt] = version, user, scanned and EPOCH + timedelta(milliseconds=scanned), status
        for receipt, (_, user, scanned, status) in state.items():
            if status in ("FINISHED", "REJECTED"):
                if receipt in alerts:
                    settled.setdefault(receipt, batch)
            elif receipt not in alerts and scanned and clock >= scanned + limit:
                alerts[receipt] = user, scanned, status, batch
    return {(receipt, *alert, settled.get(receipt)) for receipt, alert in alerts.items()}


def made_up_receipts() -> list[tuple]:
    """Versions in any order over 30 daily exports, some of them copies, some without a time or status."""
    rng = random.Random(5)
    start, rows = datetime(2021, 1, 1, 3), []
    for n in range(120):
        created = rng.randrange(30)
        scanned = int((start + timedelta(days=created, minutes=n) - EPOCH).total_seconds() * 1000)
        receipt = f"{scanned // 1000:08x}{n:016x}"
        for version in range(rng.randint(1, 4)):
            day = rng.randint(created, 30)
            status = rng.choice(["PENDING", "FLAGGED", "FINISHED", "REJECTED", None, "finished"])
            row = (receipt, day, start + timedelta(days=day), rng.choice([version, None]), f"u{version}", rng.choice([scanned, scanned, None]), status)
            if all((r[0], r[1]) != (receipt, day) for r in rows):
                rows += [row] * rng.randint(1, 2)
    return rows


def test_alerts_of_made_up_receipts(spark, tmp_path):
    rows = made_up_receipts()
    expected = replayed(rows, timedelta(days=5))
    assert any(r[-1] for r in expected) and any(r[-1] is None for r in expected)
    types = {f.name: f.dataType.simpleString() for f in RECEIPT_DOCS_SCHEMA}
    docs = spark.createDataFrame(rows, ", ".join(f"{f} {types[f]}" for f in FIELDS))
    docs = docs.select(*[F.col(n) if n in FIELDS else F.lit(None).cast(t).alias(n) for n, t in types.items()])
    assert {tuple(r) for r in overdue_receipts_from_docs(docs, 5).collect()} == expected
    parts = [docs.filter(F.col("export_batch").between(a, b)) for a, b in ((0, 6), (7, 7), (8, 19), (20, 30))]
    root = _run_parts(spark, str(tmp_path / "run"), parts, lambda *a: start_overdue_receipts(*a, limit_days=5))
    assert {tuple(r) for r in read_overdue_receipts(spark, root).collect()} == expected


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_alerts_of_exports(spark, data_root, folder):
    docs = receipt_docs(spark, f"{data_root}/{folder}")
    rows = [tuple(r) for r in docs.filter("_id IS NOT NULL").select(*FIELDS).collect()]
    assert {tuple(r) for r in overdue_receipts_from_docs(docs).collect()} == replayed(rows, timedelta(days=14))
