"""Per-micro-batch tables for ``foreachBatch`` jobs.

Each micro-batch writes what it adds under ``<root>/<name>/batch_id=<id>``,
computed only from entries of *earlier* batch ids.  When a stream restarts
and replays a micro-batch that was not committed, the replay recomputes the
same entries and overwrites its own folder, so nothing is lost or counted
twice.  Reading a table is a plain Parquet scan with partition pruning on
``batch_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfscan.sources.storage import subfolders


class BatchLog:
    """Append-only tables of per-batch entries under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _exists(self, name: str) -> bool:
        sc = self.spark.sparkContext
        p = sc._jvm.org.apache.hadoop.fs.Path(self._path(name))
        return bool(p.getFileSystem(sc._jsc.hadoopConfiguration()).exists(p))

    def write(self, df: DataFrame, name: str, batch_id: int, by: str | None = None) -> None:
        """Store ``df`` as the entries of ``batch_id`` (replacing a partial earlier attempt), in one folder for each value of ``by``."""
        df.write.mode("overwrite").partitionBy(*([by] if by else [])).parquet(f"{self._path(name)}/batch_id={int(batch_id)}")

    def folders(self, name: str, batch_id: int) -> list[int]:
        """The numbers by which :meth:`write` divided the entries of one batch, from the names of its folders."""
        return [int(path.rsplit("=", 1)[1]) for path in subfolders(self.spark, f"{self._path(name)}/batch_id={int(batch_id)}")]

    def holds(self, name: str, batch_id: int) -> bool:
        """Whether the entries of ``batch_id`` are complete."""
        return self._exists(f"{name}/batch_id={int(batch_id)}/_SUCCESS")

    def read(self, name: str, schema: T.StructType, before: int | None = None) -> DataFrame:
        """Entries of ``name`` (with their ``batch_id``), optionally only those of batches before ``before``."""
        full = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])
        if not self._exists(name):
            return self.spark.createDataFrame([], full)
        df = self.spark.read.schema(full).parquet(self._path(name))
        if before is not None:
            df = df.filter(F.col("batch_id") < F.lit(int(before)))
        return df

    def read_batch(self, name: str, schema: T.StructType, batch_id: int) -> DataFrame:
        """The entries of one batch, without the ``batch_id`` column."""
        return self.read(name, schema).filter(F.col("batch_id") == F.lit(int(batch_id))).drop("batch_id")

    def read_rows(self, name: str, schema: T.StructType, before: int | None = None) -> DataFrame:
        """Like :meth:`read` without the ``batch_id`` column."""
        return self.read(name, schema, before).drop("batch_id")
