"""Helpers shared by the corpus operators: stored intermediate tables, row keys, numbering, Arrow texts."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfscan.session import scratch_path

# Rows of one group are numbered in this many independent parts.
NUMBERING_PARTS = 1024


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to the session's shared checkpoint folder and return the written table.

    Later steps read the files, so a lost executor costs no recomputation of
    what came before.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_key(id_col: str, text_col: str) -> Column:
    """A 16-byte key of a row's id and text; only rows equal in both share it. NULL differs from empty."""
    part = [F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), F.lit("-")) for c in (id_col, text_col)]
    return F.unhex(F.md5(F.concat(part[0], F.lit("\n"), part[1])))


def numbered(df: DataFrame, group: list[str], order: list[str], name: str) -> DataFrame:
    """Add ``name``: a gapless number from 0 for every row within its ``group``.

    A group may hold most of the table, so it is cut into parts by a hash of
    ``order``; each part is numbered by itself and starts where the parts
    before it end.
    """
    parted = df.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(NUMBERING_PARTS)))
    before = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        parted.groupBy(*group, "_part")
        .agg(F.count(F.lit(1)).alias("_n"))
        .select(*group, "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    )
    within = F.row_number().over(Window.partitionBy(*group, "_part").orderBy(*order)) - 1
    return (
        parted.withColumn("_within", within)
        .join(starts, [*group, "_part"])
        .withColumn(name, (F.col("_start") + F.col("_within")).cast("long"))
        .drop("_part", "_within", "_start")
    )


def raw_texts(batch: pa.RecordBatch, column: str) -> list[bytes | None]:
    """The UTF-8 bytes of a text column, NULL as None."""
    return batch.column(column).cast(pa.large_binary()).to_pylist()


def slices(batches, rows: int = 512):
    """Arrow batches cut to at most ``rows`` rows, so that few long texts are unpacked at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
