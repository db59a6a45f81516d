"""Merges into tables cut into buckets, and exports taken back and loaded again."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shelfscan import jobs
from shelfscan.plans import receipts
from shelfscan.plans.tables import RECEIPT_SPECS, normalize
from shelfscan.sources import buckets, exports, storage, upkeep


def files(table):
    return set(table.select(F.input_file_name()).distinct().toPandas().iloc[:, 0])


def same(a, b):
    return a.exceptAll(b.select(*a.columns)).isEmpty() and b.select(*a.columns).exceptAll(a).isEmpty()


@pytest.fixture(scope="module")
def docs(spark, data_root):
    return exports.receipt_docs(spark, f"{data_root}/odd")


def test_small_merge_rewrites_only_its_buckets(spark, docs, tmp_path):
    target = str(tmp_path)
    rows, bucket = receipts.current_receipt_rows(docs), buckets.by_creation("receiptId")
    day = docs.filter("export_batch = 20210215").select("_id").distinct()
    early, late = docs.join(day, "_id", "left_anti"), docs.join(day, "_id", "left_semi")
    before = files(buckets.merge(spark, target, "current", receipts.current_receipt_rows(early), bucket, receipts.merge_receipt_versions))
    merged = buckets.merge(spark, target, "current", receipts.current_receipt_rows(late), bucket, receipts.merge_receipt_versions)
    touched = late.select(buckets.by_creation("_id")).distinct().count()
    assert same(merged, rows)
    assert len(before - files(merged)) <= touched < len(before) / 2
    again = buckets.merge(spark, target, "current", receipts.current_receipt_rows(late), bucket, receipts.merge_receipt_versions)
    assert same(again, rows)


def test_merge_stopped_part_way_changes_nothing(spark, tmp_path, monkeypatch):
    target, rows = str(tmp_path), spark.createDataFrame([(1, "a"), (2, "b")], "key int, text string")

    def combine(old, new):
        return old.join(new, "key", "left_anti").unionByName(new)

    buckets.merge(spark, target, "t", rows, F.col("key"), combine)
    changes = spark.createDataFrame([(2, "new"), (3, "c")], rows.schema)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        # The new data are written, the manifest isn't.
        patch.setattr(storage, "replace_table", stop)
        with pytest.raises(RuntimeError):
            buckets.merge(spark, target, "t", changes, F.col("key"), combine)
    assert same(buckets.read(spark, target, "t"), rows)
    done = buckets.merge(spark, target, "t", changes, F.col("key"), combine)
    assert {tuple(r) for r in done.collect()} == {(1, "a"), (2, "new"), (3, "c")}


def test_withdrawn_and_reloaded_exports(spark, data_root, tmp_path):
    """After each step every table is what its builder gives for the exports then loaded."""
    docs = exports.receipt_docs(spark, f"{data_root}/sf0.001")
    target = str(tmp_path)
    faulty = F.col("export_batch").between(20210215, 20210221)

    def check(present):
        for name, spec in RECEIPT_SPECS.items():
            assert same(upkeep.read_table(spark, target, name), normalize(present, spec)), name

    upkeep.load_exports(spark, target, docs)
    counts = {r.table_name: r for r in upkeep.withdraw_exports(spark, target, 20210215, 20210221).collect()}
    check(docs.filter(~faulty))
    for name, spec in RECEIPT_SPECS.items():
        before, after = normalize(docs, spec).count(), normalize(docs.filter(~faulty), spec).count()
        assert tuple(counts[name]) == (name, before, before - after) and before > after
    assert all(r.rows_removed == 0 for r in upkeep.withdraw_exports(spark, target, 20210215, 20210221).collect())
    # A corrected export takes the place of the faulty one.
    corrected = docs.filter(faulty).withColumn("userId", F.lit("corrected"))
    upkeep.load_exports(spark, target, docs.filter(faulty))
    check(docs)
    upkeep.load_exports(spark, target, corrected)
    check(docs.filter(~faulty).unionByName(corrected))


def test_merging_exports_in_two_parts(spark, data_root, tmp_path):
    """Current receipts and version histories of two folders of exports equal those of both at once."""
    whole = exports.receipt_docs(spark, f"{data_root}/sf0.001")
    for name, part in (("late", whole.filter("export_batch > 20210101")), ("early", whole.filter("export_batch <= 20210101"))):
        part.write.parquet(f"{tmp_path}/{name}/receipt_docs.parquet")
    for job in (jobs.upsert_receipt_versions, jobs.receipt_version_history):
        for part in ("late", "early", "late"):
            merged = job(spark, f"{tmp_path}/{part}", target=f"{tmp_path}/tables")
        assert same(merged, job(spark, f"{data_root}/sf0.001"))


def counted(rows):
    """``rows``, and a counter of how many of them were computed."""
    seen = rows.sparkSession.sparkContext.accumulator(0)

    def count(_):
        seen.add(1)
        return True

    return rows.filter(F.udf(count, "boolean").asNondeterministic()(F.col("key"))), seen


def test_first_merge_computes_the_changes_once(spark, tmp_path):
    changes, seen = counted(spark.createDataFrame([(1, "a"), (2, "b")], "key int, text string"))
    assert buckets.merge(spark, str(tmp_path), "t", changes, F.col("key"), lambda old, new: new).count() == seen.value == 2


def test_later_merge_with_keys_computes_the_changes_once(spark, tmp_path):
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "key int, text string")
    buckets.merge(spark, str(tmp_path), "t", rows, F.col("key"), lambda old, new: new)
    changes, seen = counted(rows.filter("key = 2"))
    merged = buckets.merge(spark, str(tmp_path), "t", changes, F.col("key"), lambda old, new: new, keys=rows.filter("key = 2"))
    assert merged.count() == 2 and seen.value == 1
