"""Audits, histories, erasure and file loading on small receipts worked out by hand.

All receipts and users are made up for the test.
"""

from __future__ import annotations

import json
from decimal import Decimal

import pytest

from shelfscan.operators.joins import spread_left_join
from shelfscan.plans import audits, receipts, tables
from shelfscan.sources import erasure, exports, storage

JAN, FEB = 1610668800000, 1613347200000  # 15 January and 15 February 2021
SCHEMA = exports.RECEIPT_DOCS_SCHEMA


def doc(receipt, user="u1", modified=1, lines=(), scanned=JAN, **other):
    values = dict.fromkeys(SCHEMA.names) | {"_id": receipt, "userId": user, "modifyDate": modified, "dateScanned": scanned}
    values |= {"rewardsReceiptItemList": None if lines is None else [json.dumps(x) for x in lines]} | other
    return tuple(values[n] for n in SCHEMA.names)


@pytest.fixture
def docs(spark):
    return lambda *rows: spark.createDataFrame(list(rows), SCHEMA)


def test_completeness_counts_absent_and_empty_apart(docs):
    old = doc("r1", modified=1, lines=[{"barcode": "old"}] * 5)
    new = doc("r1", modified=2, totalSpent="", lines=[{"barcode": "A"}, {"barcode": ""}, {"brandCode": "X"}, {"barcode": None}])
    bare = doc("r2", scanned=FEB, lines=[])
    found = {(r.level, r.field, r.scan_month): (r.total, r.missing, r.empty) for r in audits.field_completeness(docs(old, new, bare)).collect()}
    assert found["line", "barcode", "2021-01"] == (4, 2, 1)
    assert found["line", "itemNumber", "2021-01"] == (4, 4, 0)
    assert found["receipt", "totalSpent", "2021-01"] == (1, 0, 1)
    assert found["receipt", "rewardsReceiptItemList", "2021-02"] == (1, 0, 1)
    assert not [k for k in found if k[0] == "line" and k[2] == "2021-02"]


def test_only_a_sole_candidate_recovers_a_barcode(docs):
    known = [{"barcode": "1", "description": "Rye Bread"}, {"barcode": "2", "description": "milk"}, {"barcode": "3", "description": "MILK"}]
    lost = [{"description": " rye  BREAD"}, {"description": "Milk"}, {"description": "ITEM NOT FOUND"}, {"partnerItemId": "9"}, {"partnerItemId": "9"}]
    rows = docs(doc("r1", lines=known), doc("r2", lines=lost))
    found = audits.recover_missing_barcodes(rows, tables.build_items(rows)).collect()
    assert sorted((r.description or "", r.candidates, r.recovered_barcode or "") for r in found) == [
        ("", 0, ""), ("", 0, ""), (" rye  BREAD", 1, "1"), ("ITEM NOT FOUND", 0, ""), ("Milk", 2, ""),
    ]


def test_same_purchase_under_two_ids(docs):
    a, b = {"barcode": "A", "quantityPurchased": 1, "finalPrice": "1.00"}, {"quantityPurchased": 2, "finalPrice": "2.00"}
    same = {"purchaseDate": JAN, "totalSpent": "3.00"}
    rows = docs(
        doc("r2", "u1", lines=[a, b], **same),
        doc("r1", "u2", lines=[b | {"description": "read otherwise"}, a], **same | {"purchaseDate": JAN + 3_600_000}),
        doc("r3", "u3", lines=[a, b, b], **same),
        doc("r4", "u3", lines=[a, b | {"barcode": ""}], **same),
        doc("r5", "u3", lines=[a, b], purchaseDate=JAN, totalSpent="3.0"),
    )
    found = audits.resubmitted_receipts(rows.unionAll(rows)).collect()
    assert sorted(map(tuple, found)) == [("r1", "r1", "u2", 2, 2), ("r2", "r1", "u1", 2, 2)]


def test_spend_of_new_users(spark, docs):
    users = spark.sql("SELECT * FROM VALUES ('u1', TIMESTAMP_NTZ '2020-09-01'), ('u2', TIMESTAMP_NTZ '2021-03-01') AS t(userId, dateCreated)")
    lines = [{"brandCode": "X", "finalPrice": "1.005"}, {"brandCode": "X", "finalPrice": "two"}, {"finalPrice": None}]
    rows = docs(doc("r1", lines=lines), doc("r2", "u2", lines=lines), doc("r3", lines=lines, scanned=FEB * 2))
    found = {r.brandCode: (r.spend, r.receipts, r.users) for r in receipts.new_user_brand_spend(rows, users).collect()}
    assert found == {"X": (Decimal("1.01"), 1, 1), None: (None, 1, 1)}


def test_erasure_takes_all_versions_and_can_be_repeated(spark, docs, tmp_path):
    rows = docs(doc("r1", "u1", lines=[{"barcode": "A"}]), doc("r1", None, 2, lines=[{"barcode": "A"}]), doc("r2", None, lines=[{"barcode": "B"}]))
    target = str(tmp_path)
    built = {"receipts": tables.build_receipts(rows), "purchases": tables.build_purchases(rows), "rewards": tables.build_rewards(rows)}
    built["users"] = spark.createDataFrame([("u1",), ("u1",), ("u2",)], "userId string")
    for name, table in built.items():
        storage.replace_table(spark, table, target, name)
    ids = spark.createDataFrame([("u1",), ("nobody",)], "userId string")
    first = {r.table_name: (r.rows_before, r.rows_removed) for r in erasure.erase_users(spark, target, ids, rows).collect()}
    assert first == {"users": (3, 2), "receipts": (3, 2), "purchases": (3, 2), "rewards": (2, 1)}
    assert all(r.rows_removed == 0 for r in erasure.erase_users(spark, target, ids, rows).collect())
    assert [r.receiptId for r in storage.read_stored(spark, target, "receipts").collect()] == ["r2"]


def test_rows_without_a_key_are_spread(spark):
    left = spark.range(1000).selectExpr("id", "IF(id = 7, 'k', NULL) AS key")
    joined = spread_left_join(left, spark.createDataFrame([("k", 1)], "key string, v int").hint("merge"), "key")
    assert {(r.id, r.v) for r in joined.filter("v IS NOT NULL").collect()} == {(7, 1)}
    assert joined.count() == 1000
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(key" in plan and "_spread" in plan.split("hashpartitioning(key")[1].split(")")[0]
