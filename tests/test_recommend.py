"""Brand recommendations: what they may hold, and that they follow the users' tastes."""

from __future__ import annotations

import json
import random

import pytest

from shelfscan.plans import recommend

SCHEMA = "_id string, modifyDate long, exported_at long, dateScanned long, userId string, rewardsReceiptItemList array<string>"
TASTES = {"sweet": [f"S{i}" for i in range(12)], "savoury": [f"P{i}" for i in range(12)]}


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up receipts of users who each buy from one of two groups of brands."""
    rng = random.Random(8)
    rows = []
    for user in range(80):
        brands = TASTES["sweet" if user % 2 else "savoury"]
        for receipt in range(5):
            lines = [json.dumps({"brandCode": b}) for b in rng.sample(brands, 2)]
            rows.append((f"r{user}-{receipt}", 1, 1, receipt, f"u{user}", [*lines, '{"brandCode": ""}', "{}"]))
    rows += [("r-none", 1, 1, 1, None, ['{"brandCode": "X"}']), ("r-empty", 1, 1, 1, "u-empty", None)]
    # An older version of a receipt, with a brand that its current one lacks.
    rows.append(("r0-0", 0, 1, 0, "u0", ['{"brandCode": "OLD"}']))
    return spark.createDataFrame(rows, SCHEMA)


def test_recommendations_follow_tastes(docs):
    own = {}
    for r in recommend.receipt_brands(docs).collect():
        own.setdefault(r.userId, set()).add(r.brandCode)
    found = {}
    for r in recommend.recommend_brands(docs, 3).orderBy("userId", "rank").collect():
        found.setdefault(r.userId, []).append(r)
    assert found.keys() == own.keys() == {f"u{i}" for i in range(80)}
    fitting = 0
    for user, rows in found.items():
        assert [r["rank"] for r in rows] == [1, 2, 3]
        assert [r.score for r in rows] == sorted((r.score for r in rows), reverse=True)
        brands = {r.brandCode for r in rows}
        assert len(brands) == 3 and not brands & own[user] and "OLD" not in brands
        left = set(TASTES["sweet" if int(user[1:]) % 2 else "savoury"]) - own[user]
        fitting += len(brands & left) == min(3, len(left))
    assert fitting >= 72


def test_all_other_brands_where_few_are_left(docs):
    found = recommend.recommend_brands(docs, 50).groupBy("userId").count().collect()
    own = {r.userId: r["count"] for r in recommend.receipt_brands(docs).select("userId", "brandCode").distinct().groupBy("userId").count().collect()}
    assert {r.userId: r["count"] for r in found} == {u: 24 - n for u, n in own.items()}


def test_hidden_receipts_are_met_more_often_than_by_chance(docs):
    rate = {r.method: r.hit_rate for r in recommend.recommendation_hits(docs, 3).collect()}
    assert rate["learned"] > 1.5 * rate["equal_chance"] and rate["learned"] > rate["most_bought"]


def test_no_purchases(docs):
    assert recommend.recommend_brands(docs.filter("userId IS NULL")).count() == 0
