"""Erasing users from the stored tables, with everything that hangs on their receipts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfscan.sources import storage

# The stored tables that name users, and the column by which their rows are erased.
ERASED_BY = {"users": "userId", "receipts": "receiptId", "purchases": "receiptId", "rewards": "receiptId"}


def erase_users(spark: SparkSession, target: str, user_ids: DataFrame, docs: DataFrame) -> DataFrame:
    """Remove the users in ``user_ids`` (``userId``) from the tables under ``target``.

    A receipt goes if any document in ``docs`` gives it to one of them, with all
    of its versions.  Returns ``table_name, rows_before, rows_removed``.  Each
    table is replaced as a whole, so a stopped run is finished by running again.

    Older versions of the tables still hold the erased rows: to complete an
    erasure, the owner of the storage must remove them.
    """
    users = user_ids.select("userId").filter("userId IS NOT NULL").distinct()
    receipts = docs.select("userId", "_id").join(users, "userId", "left_semi").selectExpr("_id AS receiptId").distinct()
    counts = []
    for name, key in ERASED_BY.items():
        table = storage.read_stored(spark, target, name)
        erased = users if key == "userId" else receipts
        before = table.count()
        removed = table.select(key).join(erased, key, "left_semi").count()
        if removed:
            storage.replace_table(spark, table.join(erased, key, "left_anti").select(*table.columns), target, name)
        counts.append((name, before, removed))
    return spark.createDataFrame(counts, "table_name string, rows_before bigint, rows_removed bigint")
