"""Upkeep of the distinct tables export by export, also when an export turns out faulty.

The tables made of receipt documents hold distinct rows, and a row may come
from several exports.  So each stored row keeps the set of exports that gave
it: taking an export back removes the rows that no other gave, and loading one
adds only what is new.  The result doesn't depend on the order of the steps.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscan.plans.tables import RECEIPT_SPECS, TableSpec, flat_rows
from shelfscan.sources import buckets

EXPORT, GIVEN_BY = "export_batch", "given_by"


def _bucket(spec: TableSpec) -> Column:
    return buckets.by_creation("receiptId") if "receiptId" in spec.columns else buckets.by_hash("barcode")


def rows_with_exports(docs: DataFrame, spec: TableSpec) -> DataFrame:
    """The distinct rows of ``spec``'s table, each with the set of exports in ``docs`` that give it."""
    carried = replace(spec, columns=(*spec.columns, EXPORT), header={**spec.header, EXPORT: EXPORT}, drop_all_null=False)
    rows = flat_rows(docs, carried)
    if spec.drop_all_null:
        rows = rows.na.drop(how="all", subset=list(spec.columns))
    return rows.groupBy(*spec.columns).agg(F.sort_array(F.collect_set(F.coalesce(EXPORT, F.lit(0)))).alias(GIVEN_BY))


def _replace(spark: SparkSession, target: str, name: str, new: DataFrame | None, replaced: Callable[[Column], Column]) -> tuple[str, int, int]:
    """Put ``new``, if any, in place of what the exports that ``replaced`` selects gave table ``name``; its rows before and after."""
    spec, present = RECEIPT_SPECS[name], buckets.exists(spark, target, name)

    def combine(old: DataFrame, changes: DataFrame) -> DataFrame:
        # Stored rows are distinct, and so are new ones; only both together may hold a row twice.
        if not present:
            return changes
        others = old.withColumn(GIVEN_BY, F.filter(GIVEN_BY, lambda e: ~replaced(e))).filter(F.size(GIVEN_BY) > 0)
        if new is None:
            return others
        exports = F.array_distinct(F.flatten(F.collect_list(GIVEN_BY)))
        return others.unionByName(changes).groupBy(*spec.columns).agg(F.sort_array(exports).alias(GIVEN_BY))

    def affected(old: DataFrame) -> DataFrame:
        return old.filter(F.exists(GIVEN_BY, replaced))

    before = buckets.read(spark, target, name).count() if present else 0
    changes = spark.createDataFrame([], buckets.read(spark, target, name).schema) if new is None else new
    return name, before, buckets.merge(spark, target, name, changes, _bucket(spec), combine, affected).count()


def load_exports(spark: SparkSession, target: str, docs: DataFrame) -> DataFrame:
    """Load the exports in ``docs``, each whole, in place of what was loaded of them before.

    Returns ``table_name, rows_before, rows_after``.  Running it again changes
    nothing, and finishes a run that was stopped.
    """
    numbers = [r[0] for r in docs.select(F.coalesce(EXPORT, F.lit(0))).distinct().collect()]
    counts = [_replace(spark, target, n, rows_with_exports(docs, s), lambda e: e.isin(numbers)) for n, s in RECEIPT_SPECS.items()]
    return spark.createDataFrame(counts, "table_name string, rows_before bigint, rows_after bigint")


def withdraw_exports(spark: SparkSession, target: str, first: int, last: int) -> DataFrame:
    """Take the exports from ``first`` to ``last`` back out of the tables.

    Rows that another export gave as well stay.  Returns ``table_name,
    rows_before, rows_removed``.  Exports that aren't there remove nothing, so a
    stopped run is finished by running again.
    """
    counts = []
    for name in RECEIPT_SPECS:
        _, before, after = _replace(spark, target, name, None, lambda e: e.between(first, last))
        counts.append((name, before, before - after))
    return spark.createDataFrame(counts, "table_name string, rows_before bigint, rows_removed bigint")


def read_table(spark: SparkSession, target: str, name: str) -> DataFrame:
    """A table as its builder gives it, without the sets of exports."""
    return buckets.read(spark, target, name).drop(GIVEN_BY)
