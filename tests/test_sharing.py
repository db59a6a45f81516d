"""Extracts for companies on made-up receipts, and their keyed digests against Python's own."""

from __future__ import annotations

import hashlib
import hmac
import os

import pytest
from pyspark.sql import functions as F

from shelfscan.plans.sharing import company_purchases, keyed_digest, write_extracts

DOCS = "_id string, modifyDate long, exported_at timestamp_ntz, userId string, purchaseDate long, rewardsReceiptItemList array<string>"
JANUARY = 1_610_668_800_000


def _line(brand: str | None, price: str) -> str:
    code = f'"brandCode":"{brand}",' if brand else ""
    return f'{{{code}"barcode":"1","quantityPurchased":2,"finalPrice":"{price}"}}'


@pytest.fixture
def purchases(spark):
    """Made-up receipts: r1 has an outdated version, r3 no user and no date."""
    docs = [
        ("r1", 1, None, "u1", JANUARY, [_line("A", "9.99")]),
        ("r1", 2, None, "u1", JANUARY, [_line("A", "1.00"), _line("A", "1.00"), _line("B", "2.00"), _line(None, "3.00")]),
        ("r2", 1, None, "u2", JANUARY, [_line("A", "4.00"), _line("a", "5.00"), _line("C", "6.00")]),
        ("r3", 1, None, None, None, [_line("B", "7.00")]),
        ("r4", 1, None, "u1", JANUARY, None),
    ]
    brands = [("A", "x"), ("A", "x"), ("A", "y/1"), ("B", "y/1"), ("C", None), (None, "x")]
    return company_purchases(spark.createDataFrame(docs, DOCS), spark.createDataFrame(brands, "brandCode string, cpg_id string"), "made-up secret")


def test_each_company_gets_the_lines_of_its_brands(spark, purchases, tmp_path):
    stored = write_extracts(spark, purchases, str(tmp_path))
    rows = stored.collect()
    assert sorted((r.company_id, r.brandCode, r.finalPrice, r.purchase_month or "") for r in rows) == [
        ("x", "A", "1.00", "2021-01"),
        ("x", "A", "1.00", "2021-01"),
        ("x", "A", "4.00", "2021-01"),
        ("y/1", "A", "1.00", "2021-01"),
        ("y/1", "A", "1.00", "2021-01"),
        ("y/1", "A", "4.00", "2021-01"),
        ("y/1", "B", "2.00", "2021-01"),
        ("y/1", "B", "7.00", ""),
    ]
    buyers = {company: {r.buyer for r in rows if r.company_id == company} for company in ("x", "y/1")}
    assert len(buyers["x"]) == 2 and len(buyers["y/1"]) == 3 and buyers["x"].isdisjoint(buyers["y/1"])
    assert [r.buyer for r in rows if r.finalPrice == "7.00"] == [None]
    (version,) = os.listdir(tmp_path / "company_purchases")
    folders = [f for f in os.listdir(tmp_path / "company_purchases" / version) if f.startswith("company=")]
    assert len(folders) == 2
    for folder in folders:
        assert spark.read.parquet(str(tmp_path / "company_purchases" / version / folder)).select("company_id").distinct().count() == 1


@pytest.mark.parametrize("secret", ["short", "long" * 40])
def test_keyed_digest(spark, secret):
    (row,) = spark.createDataFrame([("ü1",)], "user string").select(keyed_digest(F.col("user"), secret).alias("d")).collect()
    assert row.d == hmac.new(secret.encode(), "ü1".encode(), hashlib.sha256).hexdigest()
