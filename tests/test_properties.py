"""Properties of the tables and reports under repeated, reordered and extended input."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shelfscan.plans import reports, tables
from shelfscan.sources import exports, storage


@pytest.fixture(scope="module")
def docs(spark, data_root):
    return exports.receipt_docs(spark, f"{data_root}/odd")


def _same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("build", [tables.build_receipts, tables.build_purchases, tables.build_items, tables.build_rewards])
def test_repeating_and_reordering_documents_changes_nothing(docs, build):
    shuffled = exports.union_exports(docs, docs.sample(fraction=0.3, seed=3)).orderBy(F.rand(5))
    assert _same(build(docs), build(shuffled))


def test_top_n_is_inside_top_n_plus_one(docs):
    r, p, i = tables.build_receipts(docs), tables.build_purchases(docs), tables.build_items(docs)
    for n in (1, 3, 5):
        small = reports.top_brands_all_months(r, p, i, n).drop("rank")
        large = reports.top_brands_all_months(r, p, i, n + 1).drop("rank")
        assert small.exceptAll(large).count() == 0


def test_unfiltered_coverage_adds_up(docs):
    p = tables.build_purchases(docs)
    total = reports.barcode_coverage_all_groups(p).agg(F.sum(F.col("cnt_barcode") + F.col("cnt_no_barcode"))).first()[0]
    assert total == p.count()


def test_union_of_exports_fills_missing_columns(spark):
    a = spark.createDataFrame([("r1", 1)], "_id string, x int")
    b = spark.createDataFrame([("r2", "t")], "_id string, y string")
    got = {tuple(r) for r in exports.union_exports(a, b).collect()}
    assert got == {("r1", 1, None), ("r2", None, "t")}


def test_stored_tables_answer_sql(spark, data_root, tmp_path):
    docs = exports.receipt_docs(spark, f"{data_root}/sf0.001")
    target = str(tmp_path / "tables")
    storage.materialize_tables(spark, docs, target)
    got = storage.query_tables(
        spark, target, "SELECT count(*) AS n FROM purchases WHERE barcode IS NULL AND purchaseDate >= :since", since="2000-01-01"
    ).first().n
    want = tables.build_purchases(docs).filter(F.col("barcode").isNull() & (F.col("purchaseDate") >= "2000-01-01")).count()
    assert got == want


def test_nan_becomes_null(spark):
    from shelfscan.operators.nested import nan_to_null

    df = spark.createDataFrame([(float("nan"),), (None,), (1.5,)], "v double")
    assert sorted(nan_to_null(df).distinct().collect(), key=lambda r: (r.v is not None, r.v)) == [(None,), (1.5,)]
