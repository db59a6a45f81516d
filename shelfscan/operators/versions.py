"""Current versions of re-exported documents.

A receipt may be exported several times: identical copies in one export,
and later versions with a later ``modifyDate`` and a settled status.  The
current version of a receipt is the document with the greatest
``modifyDate``; on a tie the greatest ``exported_at``; a remaining tie keeps
any one.

The choice is one ``max_by`` aggregate keyed by the id, so the map-side
partial aggregate collapses copies before the shuffle and a receipt copied
many times costs no more than one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_by(df: DataFrame, key: str, order: Column) -> DataFrame:
    """One row per ``key`` value: the row with the greatest ``order`` (ties: any one)."""
    rest = [c for c in df.columns if c != key]
    picked = df.groupBy(key).agg(F.max_by(F.struct(*[F.col(f"`{c}`") for c in rest]), order).alias("_v"))
    return picked.select(key, *[F.col("_v").getField(c).alias(c) for c in rest])


def version_order() -> Column:
    """Ordering of receipt versions: modifyDate, then exported_at."""
    return F.struct(F.col("modifyDate"), F.col("exported_at"))


def current_documents(docs: DataFrame) -> DataFrame:
    """One current receipt document per ``_id``, all fields kept (lines included)."""
    return latest_by(docs, "_id", version_order())
