"""Stored tables cut into buckets, of which a merge rewrites only those it touches.

Each merge writes the new content of the touched buckets to a folder of its
own.  A small stored table, the manifest, lists the folder of every bucket and is
replaced last, so a merge that stops part way changes nothing and is simply
run again.  A table has one writer at a time; readers see the state before or after a
merge.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfscan.sources import storage

BUCKET = "bucket"
# The row without a bucket holds the table's schema.
MANIFEST_SCHEMA = "bucket int, path string, schema string"


def by_creation(id_col: str, days: int = 7) -> Column:
    """Bucket of a document id, whose first eight hexadecimal digits are its second of creation: one for each week.

    A daily export mostly holds new documents, so it touches few buckets.
    """
    second = F.conv(F.substring(id_col, 1, 8), 16, 10).cast("bigint")
    return F.coalesce(F.floor(second / (days * 86_400)).cast("int"), F.lit(-1))


def by_hash(column: str, buckets: int = 16) -> Column:
    """Bucket by a hash of a column without an order in time."""
    return F.pmod(F.hash(column), F.lit(buckets))


def _manifest(spark: SparkSession, target: str, name: str) -> tuple[dict[int, str], T.StructType] | None:
    folder = f"{target.rstrip('/')}/{name}"
    if not storage.table_exists(spark, folder, "manifest"):
        return None
    rows = storage.read_stored(spark, folder, "manifest").collect()
    schema = next(r["schema"] for r in rows if r[BUCKET] is None)
    return {r[BUCKET]: r["path"] for r in rows if r[BUCKET] is not None}, T.StructType.fromDDL(schema)


def _read(spark: SparkSession, paths: list[str], schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def exists(spark: SparkSession, target: str, name: str) -> bool:
    return _manifest(spark, target, name) is not None


def read(spark: SparkSession, target: str, name: str) -> DataFrame:
    """The whole table."""
    found = _manifest(spark, target, name)
    if found is None:
        raise ValueError(f"no table {name} in buckets under {target}")
    return _read(spark, list(found[0].values()), found[1])


def read_touched(spark: SparkSession, target: str, name: str, changes: DataFrame, bucket: Column) -> DataFrame:
    """The rows of those buckets that a merge of ``changes`` would rewrite."""
    found = _manifest(spark, target, name)
    if found is None:
        raise ValueError(f"no table {name} in buckets under {target}")
    touched = {r[BUCKET] for r in changes.select(bucket.alias(BUCKET)).distinct().collect()}
    return _read(spark, [path for b, path in found[0].items() if b in touched], found[1])


def merge(
    spark: SparkSession,
    target: str,
    name: str,
    changes: DataFrame,
    bucket: Column,
    combine: Callable[[DataFrame, DataFrame], DataFrame],
    affected: Callable[[DataFrame], DataFrame] | None = None,
    keys: DataFrame | None = None,
) -> DataFrame:
    """Merge ``changes`` into a table, which is made if there is none, and return the table.

    ``combine`` gets the present rows of the touched buckets and the changes, and
    returns these buckets' new rows; both have the same columns.  ``bucket``
    is computed from them.  Touched are the buckets of the changes and those of the
    present rows that ``affected`` selects.  Where the changes are costly to
    compute, ``keys`` gives rows with the same buckets more cheaply.
    """
    present, schema = _manifest(spark, target, name) or ({}, changes.schema)
    touched = set()
    if present:
        found = (changes if keys is None else keys).select(bucket.alias(BUCKET))
        if affected:
            found = found.unionAll(affected(_read(spark, list(present.values()), schema)).select(bucket.alias(BUCKET)))
        touched = {r[BUCKET] for r in found.distinct().collect()}
        if not touched:
            return read(spark, target, name)
    old = _read(spark, [p for b, p in present.items() if b in touched], schema)
    folder = f"{target.rstrip('/')}/{name}/data/{uuid.uuid4().hex}"
    # Adaptive execution cuts large buckets into several files, and packs small ones into one task.
    new = combine(old, changes).select(*schema.names).withColumn(BUCKET, bucket).hint("rebalance", F.col(BUCKET))
    new.write.partitionBy(BUCKET).parquet(folder)
    written = {int(path.rsplit("=", 1)[1]): path for path in storage.subfolders(spark, folder)}
    kept = {b: p for b, p in present.items() if b not in touched}
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    rows = [(None, None, ddl), *[(b, p, None) for b, p in sorted({**kept, **written}.items())]]
    storage.replace_table(spark, spark.createDataFrame(rows, MANIFEST_SCHEMA).coalesce(1), f"{target.rstrip('/')}/{name}", "manifest")
    return read(spark, target, name)
