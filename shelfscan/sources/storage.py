"""Storing the normalised tables in a folder, each table as numbered versions.

A write goes straight to a new version folder ``<target>/<name>/<number>-<unique>``.
Spark puts its completion marker there last, and readers take the newest
version that has one.  So a table is always complete, old or new, also where
the write stopped part way or two runs raced, and nothing depends on renaming
folders, which object stores can't do in one step.  Older versions stay until
the owner of the storage removes them; running queries may still read them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from shelfscan.plans import tables as tb

# The file that Spark writes last.
COMPLETE = "_SUCCESS"
REPORT_TABLES = ("items", "receipts", "purchases")

MATERIALIZE_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType(), False),
        T.StructField("written", T.BooleanType(), False),
        T.StructField("row_count", T.LongType(), False),
    ]
)

_BUILDERS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "receipts": tb.build_receipts,
    "purchases": tb.build_purchases,
    "items": tb.build_items,
    "rewards": tb.build_rewards,
}


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Paths of the folders directly under ``path``; none if it doesn't exist."""
    fs, p = _fs(spark, path)
    return sorted(st.getPath().toString() for st in fs.listStatus(p) if st.isDirectory()) if fs.exists(p) else []


def files_in(spark: SparkSession, path: str) -> list[tuple[str, str]]:
    """Path and name of each file directly under ``path``, but for hidden ones; empty files are among them."""
    fs, p = _fs(spark, path)
    found = [st.getPath() for st in fs.listStatus(p) if st.isFile()]
    return sorted((f.toString(), f.getName()) for f in found if not f.getName().startswith(("_", ".")))


def new_version(spark: SparkSession, target: str, name: str) -> str:
    """Path of a version of table ``name`` that is newer than all there are."""
    fs, folder = _fs(spark, f"{target.rstrip('/')}/{name}")
    numbers = [int(st.getPath().getName().split("-")[0]) for st in fs.listStatus(folder)] if fs.exists(folder) else []
    return f"{target.rstrip('/')}/{name}/{max(numbers, default=0) + 1:08d}-{uuid.uuid4().hex}"


def table_location(spark: SparkSession, target: str, name: str) -> str | None:
    """Path of the newest complete version of a table, None if there is none."""
    fs, folder = _fs(spark, f"{target.rstrip('/')}/{name}")
    if not fs.exists(folder):
        return None
    versions = sorted((st.getPath().toString() for st in fs.listStatus(folder)), reverse=True)
    return next((v for v in versions if fs.exists(_fs(spark, f"{v}/{COMPLETE}")[1])), None)


def table_exists(spark: SparkSession, target: str, name: str) -> bool:
    """True when a complete table of that name exists under ``target``."""
    return table_location(spark, target, name) is not None


def read_stored(spark: SparkSession, target: str, name: str) -> DataFrame:
    """A stored table, as its newest complete version."""
    location = table_location(spark, target, name)
    if location is None:
        raise ValueError(f"no table {name} under {target}")
    return spark.read.parquet(location)


def replace_table(spark: SparkSession, df: DataFrame, target: str, name: str) -> DataFrame:
    """Store ``df`` as table ``name``, in place of what was there, and return the stored table.

    ``df`` may itself read the table that it replaces.
    """
    df.write.mode("errorifexists").parquet(new_version(spark, target, name))
    return read_stored(spark, target, name)


def write_table(spark: SparkSession, df: DataFrame, target: str, name: str) -> bool:
    """Store ``df`` as table ``name`` under ``target`` unless it already exists; True when this call stored it."""
    if table_exists(spark, target, name):
        return False
    replace_table(spark, df, target, name)
    return True


def refresh_tables(spark: SparkSession, base_dir: str, target: str, names: Iterable[str] = tb.TABLE_NAMES) -> DataFrame:
    """Build the named tables anew from the exports under ``base_dir`` and store them in place of the old ones.

    Case in names doesn't matter; an unknown name raises ``ValueError`` before
    anything is stored.  Returns ``table_name, row_count`` of the stored tables.
    """
    built = {n.strip().lower(): tb.build_table_by_name(spark, n, base_dir) for n in names}
    rows = [(n, replace_table(spark, df, target, n).count()) for n, df in built.items()]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def materialize_tables(
    spark: SparkSession,
    docs: DataFrame,
    target: str,
    names: Iterable[str] = REPORT_TABLES,
) -> DataFrame:
    """Store each named receipt-derived table under ``target`` only if it is absent.

    Returns one row per table: ``written`` is True when this run stored it,
    ``row_count`` the rows of the stored table afterwards (existing tables
    are counted as they are).
    """
    names = [n.lower() for n in names]
    unknown = [n for n in names if n not in _BUILDERS]
    if unknown:
        raise ValueError(f"unknown receipt tables: {unknown}")
    missing = [n for n in names if not table_exists(spark, target, n)]
    # Each table reads only the columns it needs from the documents; at scale
    # re-scanning those is cheaper than caching the whole input between writes.
    written = {n: write_table(spark, _BUILDERS[n](docs), target, n) for n in missing}
    rows = [(n, written.get(n, False), read_stored(spark, target, n).count()) for n in names]
    return spark.createDataFrame(rows, MATERIALIZE_SCHEMA)


def register_views(spark: SparkSession, target: str, names: Iterable[str] | None = None) -> list[str]:
    """Register the stored tables under ``target`` as temporary views of the same names, for SQL.

    Returns the names registered.  With ``names`` unset, every complete
    table found under ``target`` is registered.
    """
    if names is None:
        fs, root = _fs(spark, target)
        names = [
            st.getPath().getName()
            for st in fs.listStatus(root)
            if st.isDirectory() and table_exists(spark, target, st.getPath().getName())
        ]
    done = []
    for name in names:
        read_stored(spark, target, name).createOrReplaceTempView(name)
        done.append(name)
    return done


def query_tables(spark: SparkSession, target: str, sql: str, **params) -> DataFrame:
    """Run SQL over the stored tables under ``target``, with named parameters (``:name``) bound safely."""
    register_views(spark, target)
    return spark.sql(sql, args=params or None)


def register_in_catalog(spark: SparkSession, target: str, database: str, names: Iterable[str] = REPORT_TABLES) -> list[str]:
    """Make the stored tables under ``target`` catalog tables ``database.<name>`` (external, Parquet).

    Only complete tables are registered.  An entry that exists is pointed at
    the newest version; the names returned are those newly registered.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    done = []
    for name in names:
        location = table_location(spark, target, name)
        if location is None:
            continue
        if spark.catalog.tableExists(f"{database}.{name}"):
            spark.sql(f"ALTER TABLE `{database}`.`{name}` SET LOCATION '{location}'")
            spark.catalog.refreshTable(f"{database}.{name}")
        else:
            spark.catalog.createTable(f"{database}.{name}", path=location, source="parquet")
            done.append(name)
    return done
