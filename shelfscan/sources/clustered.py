"""Report tables stored so that headers and lines of a receipt lie together.

``receipts`` and ``purchases`` are catalog tables clustered by the columns
that join them, with the same number of buckets.  Reports over them parse no
export line and join bucket by bucket, without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfscan.plans import tables
from shelfscan.plans.reports import JOIN_KEYS
from shelfscan.sources.storage import new_version

CLUSTERED = ("receipts", "purchases")
BUCKETS = 64


def store_report_tables(spark: SparkSession, docs: DataFrame, target: str, database: str, buckets: int = BUCKETS) -> None:
    """Build ``receipts``, ``purchases`` and ``items`` from ``docs``, with their files under ``target``, as tables of ``database``.

    A table that the catalog has already is pointed at the new files once they
    are complete.  For large exports, choose ``buckets`` so that one holds a few
    hundred megabytes.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    for name in ("items", *CLUSTERED):
        table, path = tables.normalize(docs, tables.RECEIPT_SPECS[name]), new_version(spark, target, name)
        full = f"`{database}`.`{name}`"
        if name not in CLUSTERED:
            table.write.parquet(path)
            clustering = ""
        else:
            # The writer takes a bucketing only together with a catalog entry.
            staged = f"`{database}`.`{name}_{path[-32:]}`"
            dealt = table.repartition(buckets, *JOIN_KEYS)
            dealt.write.bucketBy(buckets, *JOIN_KEYS).sortBy(*JOIN_KEYS).option("path", path).saveAsTable(staged)
            spark.sql(f"DROP TABLE {staged}")
            keys = ", ".join(JOIN_KEYS)
            clustering = f"CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {buckets} BUCKETS"
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in table.schema)
        spark.sql(f"DROP TABLE IF EXISTS {full}")
        spark.sql(f"CREATE TABLE {full} ({columns}) USING parquet {clustering} LOCATION '{path}'")


def report_tables(spark: SparkSession, database: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The stored ``receipts``, ``purchases`` and ``items``."""
    return tuple(spark.table(f"`{database}`.`{name}`") for name in (*CLUSTERED, "items"))
