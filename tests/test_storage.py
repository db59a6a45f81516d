"""Stored tables: complete or absent, kept or replaced as asked."""

from __future__ import annotations

import uuid

from shelfscan.plans import tables
from shelfscan.sources import exports, storage


def test_materialize_writes_once_and_keeps_existing(spark, data_root, tmp_path):
    docs = exports.receipt_docs(spark, f"{data_root}/sf0.001")
    target = str(tmp_path / "tables")
    first = {r.table_name: r for r in storage.materialize_tables(spark, docs, target).collect()}
    assert all(r.written for r in first.values())
    assert first["items"].row_count == tables.build_items(docs).count()
    assert set(storage.read_stored(spark, target, "receipts").columns) == set(tables.RECEIPTS_SPEC.columns)
    other = exports.receipt_docs(spark, f"{data_root}/odd")
    second = {r.table_name: r for r in storage.materialize_tables(spark, other, target).collect()}
    assert not any(r.written for r in second.values())
    assert {n: r.row_count for n, r in second.items()} == {n: r.row_count for n, r in first.items()}


def test_version_without_completion_marker_is_ignored(spark, data_root, tmp_path):
    docs = exports.receipt_docs(spark, f"{data_root}/sf0.001")
    target = str(tmp_path / "tables")
    storage.write_table(spark, tables.build_items(docs), target, "items")
    # Leftover of a write that stopped part way.
    tables.build_receipts(docs).limit(3).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(storage.new_version(spark, target, "receipts"))
    assert not storage.table_exists(spark, target, "receipts")
    out = {r.table_name: r for r in storage.materialize_tables(spark, docs, target).collect()}
    assert out["items"].written is False
    assert out["receipts"].written is True
    assert out["receipts"].row_count == tables.build_receipts(docs).count()
    assert out["purchases"].row_count == tables.build_purchases(docs).count()


def test_catalog_registration_points_at_complete_tables(spark, data_root, tmp_path):
    docs = exports.receipt_docs(spark, f"{data_root}/sf0.001")
    target = str(tmp_path / "tables")
    storage.write_table(spark, tables.build_items(docs), target, "items")
    db = f"reports_{uuid.uuid4().hex[:8]}"
    assert storage.register_in_catalog(spark, target, db) == ["items"]
    assert spark.table(f"{db}.items").count() == tables.build_items(docs).count()
    assert not spark.catalog.tableExists(f"{db}.receipts")
    assert storage.register_in_catalog(spark, target, db) == []
