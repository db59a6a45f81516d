"""Ordered-sequence operators per key -- previous event, gaps, sessions -- that stay
balanced when one key holds a large share of all rows.

A plain ``Window.partitionBy(key).orderBy(ts)`` sends every row of a key to
one task; a user with a third of all scans would then sort a third of the
data alone.  Here rows are windowed per (key, time bucket), which bounds a
task by one key's events in one bucket, and only a per-bucket summary (one
row per non-empty bucket) is windowed per key to carry values across bucket
boundaries.  The results equal those of the per-key window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOUR_MS = 3_600_000


def with_previous(df: DataFrame, key: str, ts_ms: str, out: str = "prev_ms", bucket_ms: int = HOUR_MS) -> DataFrame:
    """Adds ``out``: the greatest ``ts_ms`` of an earlier row (in time order) of the same key, NULL for the first.

    Rows with equal times are consecutive, so the later of two equal times
    sees the earlier as its previous value.
    """
    b = F.floor(F.col(ts_ms) / F.lit(bucket_ms))
    local = df.withColumn("_b", b).withColumn(
        "_local_prev", F.lag(ts_ms).over(Window.partitionBy(key, "_b").orderBy(ts_ms))
    )
    summary = local.groupBy(key, "_b").agg(F.max(ts_ms).alias("_bmax"))
    carried = summary.select(
        key, "_b", F.lag("_bmax").over(Window.partitionBy(key).orderBy("_b")).alias("_carry")
    )
    joined = local.join(carried, [key, "_b"], "inner")
    return joined.withColumn(out, F.coalesce("_local_prev", "_carry")).drop("_b", "_local_prev", "_carry")


def sessions(df: DataFrame, key: str, ts_ms: str, gap_ms: int, bucket_ms: int = HOUR_MS) -> DataFrame:
    """Sessions per key: events whose gap to the previous event is at most ``gap_ms`` share a session.

    Returns ``key, session_start_ms, session_end_ms, events``.
    """
    prev = with_previous(df.select(key, ts_ms), key, ts_ms, "_prev", bucket_ms)
    flagged = prev.withColumn(
        "_start", F.when(F.col("_prev").isNull() | (F.col(ts_ms) - F.col("_prev") > F.lit(gap_ms)), F.col(ts_ms))
    ).withColumn("_b", F.floor(F.col(ts_ms) / F.lit(bucket_ms)))
    running = flagged.withColumn(
        "_local_start",
        # A range frame: scans at the same time are peers, so a tied session start is always seen.
        F.max("_start").over(
            Window.partitionBy(key, "_b").orderBy(ts_ms).rangeBetween(Window.unboundedPreceding, Window.currentRow)
        ),
    )
    summary = flagged.groupBy(key, "_b").agg(F.max("_start").alias("_last_start"))
    carried = summary.select(
        key,
        "_b",
        F.max("_last_start")
        .over(Window.partitionBy(key).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1))
        .alias("_carry"),
    )
    labelled = running.join(carried, [key, "_b"], "inner").withColumn(
        "session_start_ms", F.coalesce("_local_start", "_carry")
    )
    return labelled.groupBy(key, "session_start_ms").agg(
        F.max(ts_ms).alias("session_end_ms"), F.count(F.lit(1)).alias("events")
    )
