"""Hand-worked results on eight small receipts built to expose each tricky rule.

The receipts are made up for the test, in the raw export shape, and go
through the raw-export parser first.  r1 sits exactly on the window's lower
bound with a repeated line; r2 has a NULL brand, lines without barcode and
an all-NULL product row; r3 sits exactly between the months and has a NULL
quantity; r4 sits on the upper bound; r5 has no purchase date; r6 and r7
have no lines; r8 has no user and every field filled.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shelfscan.plans import reports, tables
from shelfscan.sources.exports import parse_receipt_export_lines

RECEIPT_LINES = [
    '{"_id":{"$oid":"r1"},"userId":"u1","dateScanned":{"$date":1609459200000},"purchaseDate":{"$date":1607990400000},"pointsEarned":"100.0","rewardsReceiptItemList":[{"partnerItemId":"1","barcode":"A","brandCode":"ALPHA","description":"apple","quantityPurchased":2},{"partnerItemId":"1","barcode":"A","brandCode":"ALPHA","description":"apple","quantityPurchased":2},{"partnerItemId":"2","barcode":"A","brandCode":"ALPHA","description":"apple","quantityPurchased":2},{"partnerItemId":"3","barcode":"B","brandCode":"BETA","description":"bread","quantityPurchased":2,"pointsEarned":"5.0"}]}',
    '{"_id":{"$oid":"r2"},"userId":"u1","dateScanned":{"$date":1610668800000},"purchaseDate":{"$date":1610668800000},"rewardsReceiptItemList":[{"partnerItemId":"1","barcode":"C","description":"corn","quantityPurchased":9,"pointsEarned":"7.0"},{"partnerItemId":"2","description":"unknown","quantityPurchased":7},{"partnerItemId":"3","barcode":"D","brandCode":"DELTA","description":"dates","quantityPurchased":1},{"partnerItemId":"4"}]}',
    '{"_id":{"$oid":"r3"},"userId":"u2","dateScanned":{"$date":1612137600000},"purchaseDate":{"$date":1610668800000},"rewardsReceiptItemList":[{"partnerItemId":"1","barcode":"B","brandCode":"BETA","description":"bread loaf","quantityPurchased":3},{"partnerItemId":"2","barcode":"D","brandCode":"DELTA","description":"dates"}]}',
    '{"_id":{"$oid":"r4"},"userId":"u2","dateScanned":{"$date":1614556800000},"purchaseDate":{"$date":1613347200000},"rewardsReceiptItemList":[{"partnerItemId":"1","barcode":"A","brandCode":"ALPHA","description":"apple","quantityPurchased":50},{"partnerItemId":"2","description":"unknown","quantityPurchased":1}]}',
    '{"_id":{"$oid":"r5"},"userId":"u9","dateScanned":{"$date":1613347200000},"rewardsReceiptItemList":[{"partnerItemId":"1","barcode":"A","brandCode":"ALPHA","description":"apple","quantityPurchased":60},{"partnerItemId":"2","description":"unknown","quantityPurchased":1}]}',
    '{"_id":{"$oid":"r6"},"userId":"u1","dateScanned":{"$date":1613347200000},"purchaseDate":{"$date":1613347200000}}',
    '{"_id":{"$oid":"r7"},"userId":"u1","dateScanned":{"$date":1613347200000},"purchaseDate":{"$date":1613347200000},"rewardsReceiptItemList":[]}',
    '{"_id":{"$oid":"r8"},"dateScanned":{"$date":1613347200000},"purchaseDate":{"$date":1613347200000},"createDate":{"$date":1613347200001},"finishedDate":{"$date":1613347200002},"modifyDate":{"$date":1613347200003},"pointsAwardedDate":{"$date":1613347200004},"totalSpent":"70.00","pointsEarned":"25.0","bonusPointsEarned":5,"bonusPointsEarnedReason":"promo","purchasedItemCount":70,"rewardsReceiptStatus":"DONE","rewardsReceiptItemList":[{"partnerItemId":"1","barcode":"007","brandCode":"ECHO","description":"eggs","quantityPurchased":70,"finalPrice":"70.00","itemPrice":"1.00","needsFetchReview":true,"preventTargetGapPoints":false,"userFlaggedBarcode":"008","userFlaggedNewItem":true,"userFlaggedPrice":"1.10","userFlaggedQuantity":71,"needsFetchReviewReason":"flagged","pointsNotAwardedReason":"none","userFlaggedDescription":"egg","originalMetaBriteBarcode":"009","originalMetaBriteDescription":"EGGS","discountedItemPrice":"0.90","originalMetaBriteQuantityPurchased":69,"pointsEarned":"20.0","targetPrice":"1.20","originalFinalPrice":"69.00","originalMetaBriteItemPrice":"1.05","priceAfterCoupon":"0.80","originalReceiptItemText":"EGG 12","itemNumber":"42","competitiveProduct":false,"metabriteCampaignId":"c1","pointsPayerId":"p1","rewardsGroup":"g1","rewardsProductPartnerId":"p2","competitorRewardsGroup":"g2"}]}',
]


@pytest.fixture(scope="module")
def docs(spark):
    lines = spark.createDataFrame([(i + 1, t) for i, t in enumerate(RECEIPT_LINES)], "line_no bigint, line string")
    parsed, rejects = parse_receipt_export_lines(lines)
    assert rejects.count() == 0
    return parsed.cache()


@pytest.fixture(scope="module")
def built(docs):
    return tables.build_receipts(docs), tables.build_purchases(docs), tables.build_items(docs)


def test_table_sizes(docs, built):
    r, p, i = built
    assert r.count() == 6
    assert p.count() == 14
    assert i.count() == 7
    assert tables.build_rewards(docs).count() == 12
    assert reports.purchase_detail(r, p, i).count() == 10


def test_header_points_win_in_receipts(built):
    r, _, _ = built
    pts = {row.receiptId: row.pointsEarned for row in r.collect()}
    assert pts["r1"] == "100.0"
    assert pts["r2"] is None
    assert "r6" not in pts and "r7" not in pts


def test_dates_keep_milliseconds(built):
    r, _, _ = built
    row = r.filter(F.col("receiptId") == "r8").first()
    assert row.createdDate.microsecond == 1000
    assert row.pointsAwardedDate.microsecond == 4000


def _top(built, n):
    return {(x.brandCode, x.month, x.monthly_purchase_cnt) for x in reports.top_brands_by_month(*built, n=n).collect()}


def test_top_brands_with_ties(built):
    assert _top(built, 5) == {
        (None, "01-2021", 9),
        ("ALPHA", "01-2021", 4),
        ("BETA", "01-2021", 4),
        ("DELTA", "01-2021", 1),
        ("BETA", "02-2021", 6),
        ("DELTA", "02-2021", None),
    }
    assert len(_top(built, 2)) == 5
    assert len(_top(built, 1)) == 2
    assert _top(built, 0) == set()


def test_n_must_be_an_integer(built):
    with pytest.raises(TypeError):
        reports.top_brands_by_month(*built, n="5")


def test_barcode_coverage(built):
    _, p, _ = built
    got = {tuple(x) for x in reports.barcode_coverage(p).collect()}
    assert got == {("01", "2021", 4, 2), ("02", "2021", 2, 1)}
    share = reports.missing_barcode_share(p).first()
    assert (share.total_lines, share.no_barcode_lines, share.months_covered) == (14, 4, 3)
    all_groups = reports.barcode_coverage_all_groups(p).collect()
    assert sum(x.cnt_barcode + x.cnt_no_barcode for x in all_groups) == 14


def test_users_and_brands_flatten(spark):
    users = spark.read.json(
        spark.sparkContext.parallelize(
            [
                '{"_id":{"$oid":"u1"},"tier":"gold","createdDate":{"$date":1609459200123},"lastLogin":{"$date":1610668800000}}',
                '{"_id":{"$oid":"u1"},"tier":"gold","createdDate":{"$date":1609459200123},"lastLogin":{"$date":1610668800000}}',
                '{"_id":{"$oid":"u2"},"createdDate":{"$date":1612137600000},"home":{"region":"north"}}',
            ]
        )
    )
    u = tables.build_users(users)
    assert u.count() == 3
    assert set(u.columns) == {"tier", "userId", "dateCreated", "lastLogin", "home_region"}
    u1 = u.filter(F.col("userId") == "u1").first()
    assert u1.dateCreated.microsecond == 123000
    assert u.filter(F.col("userId") == "u2").first().lastLogin is None
    brands = spark.read.json(
        spark.sparkContext.parallelize(
            ['{"_id":{"$oid":"b1"},"name":"Alpha","cpg":{"$id":{"$oid":"c1"},"$ref":"makers"}}', '{"_id":{"$oid":"b2"},"name":"Beta"}']
        )
    )
    b = tables.build_brands(brands)
    assert set(b.columns) == {"name", "brandId", "cpg_id", "cpg_ref"}
    assert {(x.brandId, x.cpg_id, x.cpg_ref) for x in b.collect()} == {("b1", "c1", "makers"), ("b2", None, None)}


def test_table_by_name(spark, data_root):
    base = f"{data_root}/sf0.001"
    assert tables.build_table_by_name(spark, "PurChases", base).columns[:3] == ["barcode", "userId", "receiptId"]
    with pytest.raises(ValueError):
        tables.build_table_by_name(spark, "orders", base)


def test_raw_export_reader_edge_cases(spark):
    # Made-up export lines: blank, truncated, a quoted quantity and a lower-case user key.
    lines = [
        "",
        "   ",
        '{"_id":{"$oid":"x1"},"userid":"u5","rewardsReceiptItemList":[{"quantityPurchased":"2"}]}',
        '{"_id":{"$oid":"x2"},"totalSpent":12.5,"rewardsReceiptItemList":[{"quantityPurchased":2.0}]',
        '{"_id":{"$oid":"x3"},"purchasedItemCount":"3","extra":1}',
    ]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(lines)], "line_no bigint, line string")
    docs, rejects = parse_receipt_export_lines(df)
    got = {r["_id"]: r for r in docs.collect()}
    assert set(got) == {"x1", "x3"}
    assert got["x1"].userId == "u5"
    assert got["x3"].purchasedItemCount == 3
    assert [r.reason for r in rejects.collect()] == ["malformed_json"]
    qty = tables.build_purchases(docs).filter(F.col("receiptId") == "x1").first().quantityPurchased
    assert qty == 2
