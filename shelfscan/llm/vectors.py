"""Helpers for tables of vectors: which rows count, and Arrow lists as matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def finite(vector: Column) -> Column:
    """True where a vector is present and all its entries are finite numbers."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf"))))
    return F.coalesce(~bad, F.lit(False))


def usable_vectors(rows: DataFrame, id_col: str, vector_col: str) -> tuple[DataFrame, int]:
    """``id, vec`` of the rows whose vector is finite, and the vectors' length.

    Vectors of different lengths can't be compared: those of the most common
    length stay (the longer of two equally common), others are left out.  The
    length is 0 if there is no vector with an entry.
    """
    vec = F.col(vector_col).cast("array<double>")
    kept = rows.select(F.col(id_col).alias("id"), vec.alias("vec")).filter(finite(F.col("vec")))
    lengths = kept.groupBy(F.size("vec").alias("length")).count().filter("length > 0")
    most = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    length = most["length"] if most else 0
    return kept.filter((F.size("vec") == length) & (F.size("vec") > 0)), length


def matrix(column: pa.Array | pa.ChunkedArray, length: int) -> np.ndarray:
    """Equally long lists as the rows of a matrix."""
    parts = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    flat = [np.asarray(p.flatten(), np.float64) for p in parts]
    return np.concatenate(flat or [np.empty(0)]).reshape(len(column), length)
