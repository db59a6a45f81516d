"""Joins that stay balanced where many rows have no key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def spread_left_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Left join on ``key``, in which rows without a key are spread over all tasks.

    Such rows match nothing, but a plain left join would still send them all
    to one task.  Here a second join key scatters them by their contents; it
    is 0 for every row that can match.
    """
    zero = F.pmod(F.xxhash64(key), F.lit(1))
    spread = F.when(F.col(key).isNull(), F.xxhash64(*[F.col(f"`{c}`") for c in left.columns])).otherwise(zero)
    return left.withColumn("_spread", spread).join(right.withColumn("_spread", zero), [key, "_spread"], "left").drop("_spread")
