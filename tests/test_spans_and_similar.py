"""Span statistics against exact figures, and similar products against comparing all descriptions."""

from __future__ import annotations

import json
import random
import time

import pytest
from pyspark.sql import functions as F

from shelfscan.functions.text import normalize_text
from shelfscan.plans import similar, spans
from shelfscan.sources import exports
from tests.compare import duck

EXACT_SPANS = """WITH months AS (SELECT DISTINCT strftime(epoch_ms(dateScanned), '%Y-%m') AS m FROM receipt_docs),
spans AS (SELECT a.m AS f, b.m AS t FROM months a JOIN months b ON a.m <= b.m),
cur AS (SELECT DISTINCT ON (_id) * FROM receipt_docs ORDER BY _id, modifyDate DESC, exported_at DESC),
users AS (
  SELECT f, t, count(DISTINCT userId) AS users
  FROM spans JOIN receipt_docs ON strftime(epoch_ms(dateScanned), '%Y-%m') BETWEEN f AND t GROUP BY ALL
),
spend AS (
  SELECT f, t, quantile_disc(CAST(totalSpent AS DOUBLE), 0.5) AS p50, quantile_disc(CAST(totalSpent AS DOUBLE), 0.9) AS p90
  FROM spans JOIN cur ON strftime(epoch_ms(dateScanned), '%Y-%m') BETWEEN f AND t
  WHERE regexp_full_match(totalSpent, '[+-]?[0-9]+(\\.[0-9]+)?') GROUP BY ALL
)
SELECT f, t, users, p50, p90 FROM users LEFT JOIN spend USING (f, t)"""


def check_spans(summaries, folder):
    found = {(r.from_month, r.to_month): tuple(r)[2:] for r in spans.span_statistics(summaries).collect()}
    exact = {r[:2]: r[2:] for r in duck(folder).sql(EXACT_SPANS).fetchall()}
    assert found.keys() == exact.keys()
    for span, figures in exact.items():
        assert found[span] == pytest.approx(figures, rel=0.05), span


def test_span_statistics(spark, data_root, tmp_path):
    """From summaries made in two steps, of which the second renews only the months that it touches."""
    folder = f"{data_root}/odd"
    docs = exports.receipt_docs(spark, folder)
    early = docs.filter("export_batch < 20210415")
    first = spans.renew_summaries(spark, str(tmp_path), early).select("scan_month", F.input_file_name().alias("file"))
    before = {r.scan_month: r.file for r in first.collect()}
    summaries = spans.renew_summaries(spark, str(tmp_path), docs)
    after = {r.scan_month: r.file for r in summaries.select("scan_month", F.input_file_name().alias("file")).collect()}
    assert before["2020-10"] == after["2020-10"] and before["2021-04"] != after["2021-04"]
    check_spans(summaries, folder)


def grams(text):
    return {text[i : i + 3] for i in range(max(1, len(text) - 2))}


def brute_force(wanted, products, least):
    out = {}
    for a in set(wanted):
        scores = [(len(grams(a) & grams(b)) / len(grams(a) | grams(b)), barcode) for barcode, b in products]
        best = min(((-s, barcode) for s, barcode in scores if s >= least), default=None)
        if best:
            out[a] = (wanted.count(a), best[1], -best[0])
    return out


def test_similar_products(spark):
    """Made-up lines with typing errors, among them short and repeated descriptions."""
    rng = random.Random(9)
    names = [" ".join(rng.choices(["Blue", "corn", "Chips", "tortilla", "crème", "salt", "🙂", "12 oz"], k=rng.randint(1, 6))) for _ in range(120)]
    names += ["a", "ab", "abc", "aaaaaaaa", "ITEM NOT FOUND", ""]

    def mistyped(text):
        at = rng.randrange(len(text) + 1)
        return text[:at] + rng.choice(["", "x", " "]) + text[at + rng.randint(0, 1) :]

    lines = [{"barcode": f"{i % 90:03d}", "description": n} for i, n in enumerate(names)]
    lines += [{"description": mistyped(rng.choice(names))} for _ in range(300)] + [{}, {"description": "unlike any other product"}]
    docs = spark.createDataFrame([(str(i), 1, 1, [json.dumps(x)]) for i, x in enumerate(lines)], "_id string, modifyDate long, exported_at long, rewardsReceiptItemList array<string>")
    items = spark.createDataFrame([(x["barcode"], x["description"]) for x in lines if "barcode" in x], "barcode string, description string")

    said = [(x.get("barcode"), normalize_text(x.get("description"))) for x in lines]
    said = [(b, d) for b, d in said if d and d != "item not found"]
    products = [(b, d) for b, d in said if b]
    known = {d for _, d in products}
    for least in (0.8, 0.5):
        got = {r.description: (r.lines, r.barcode, r.similarity) for r in similar.match_similar_products(docs, items, least).collect()}
        assert got == brute_force([d for b, d in said if not b and d not in known], products, least)
        assert got


def test_accuracy_on_hidden_barcodes(spark):
    """Made-up products, each with two almost equal descriptions: most hidden ones are found again."""
    rows = []
    for i in range(200):
        name = " ".join(random.Random(i).choices(["alpha", "bravo", "charlie", "delta", "echo", "foxtrot", "golf", "hotel", "india"], k=8)) + f" {i * 7919}"
        rows += [(str(i), name), (str(i), name + "s")]
    r = similar.similar_product_accuracy(spark.createDataFrame(rows, "barcode string, description string")).first()
    assert r.hidden > 40 and r.precision > 0.9 and r.recall > 0.6


def test_substrings_of_a_long_description(spark):
    """Each character of a made-up text is visited a fixed number of times, so half a million take no minutes."""
    text = "".join(random.Random(4).choices("abc🙂é ", k=500_000)) + "x"
    start = time.monotonic()
    found = spark.createDataFrame([(text,)], "t string").select(F.size(similar.grams(F.col("t")))).first()[0]
    assert found == len(grams(text)) and time.monotonic() - start < 30


def test_accuracy_among_long_descriptions(spark):
    """Made-up products whose long descriptions differ by one word: none is taken apart once for every other."""
    rows = [(str(i), "corn chips with sea salt " * 800 + f"no{i}") for i in range(60)]
    start = time.monotonic()
    r = similar.similar_product_accuracy(spark.createDataFrame(rows, "barcode string, description string")).first()
    assert r.hidden == r.proposed > 5 and r.right == 0 and time.monotonic() - start < 60
