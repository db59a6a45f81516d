"""Alerts for receipts that stay unsettled too long after their scan, raised as exports arrive.

The clock is the latest export time so far.  A table keyed by receipt holds
each one's latest version.  A micro-batch looks at the receipts that it
mentions, and at those whose time ran out between its clock and the one before;
the scan of the table for the latter is a range of scan times, which the Parquet statistics prune.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shelfscan.functions.dates import epoch_ms_to_ts
from shelfscan.operators.versions import latest_by, version_order
from shelfscan.sources import buckets
from shelfscan.streaming.batchlog import BatchLog
from shelfscan.streaming.exports import DAY_MS, start_batches

LIMIT_DAYS = 14
SETTLED = ("FINISHED", "REJECTED")
STATE = ("modifyDate", "exported_at", "userId", "dateScanned", "rewardsReceiptStatus")
TABLE = "latest_receipts"
# The clock before any export.
NEVER = -(1 << 62)

_CLOCKS = T.StructType([T.StructField("export_batch", T.LongType()), T.StructField("clock", T.LongType())])
_ALERTS = T.StructType(
    [
        T.StructField("receiptId", T.StringType()),
        T.StructField("userId", T.StringType()),
        T.StructField("dateScanned", T.LongType()),
        T.StructField("rewardsReceiptStatus", T.StringType()),
        T.StructField("alert_batch", T.LongType()),
    ]
)
_SETTLED = T.StructType([T.StructField("receiptId", T.StringType()), T.StructField("export_batch", T.LongType())])


def _is_settled() -> Column:
    return F.coalesce(F.col("rewardsReceiptStatus").isin(*SETTLED), F.lit(False))


def clocks_after(docs: DataFrame, before: int = NEVER) -> list[tuple[int, int]]:
    """The clock, in epoch milliseconds, after each export of ``docs``, in order; there is one row for each export."""
    out = []
    for batch, latest in sorted(tuple(r) for r in docs.groupBy("export_batch").agg(F.max("exported_at")).collect()):
        if latest is not None:
            before = max(before, (latest - datetime(1970, 1, 1)) // timedelta(milliseconds=1))
        out.append((batch, before))
    return out


def receipt_states(docs: DataFrame, prior: DataFrame | None = None) -> DataFrame:
    """Each state of a receipt, from ``export_batch`` on and before ``until`` (NULL: to the end).

    ``prior`` holds states from before these exports; theirs have a NULL
    ``export_batch``.  Copies and outdated versions change no state.
    """
    state = F.struct(*STATE).alias("state")
    versions = docs.filter("_id IS NOT NULL").groupBy(F.col("_id").alias("receiptId"), "export_batch").agg(F.max(F.struct(*STATE)).alias("state"))
    if prior is not None:
        versions = versions.unionByName(prior.select("receiptId", F.lit(None).cast("long").alias("export_batch"), state))
    # A window holds one row for each export that mentions the receipt.
    ordered = Window.partitionBy("receiptId").orderBy("export_batch")
    earlier = F.max("state").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    changes = versions.withColumn("earlier", earlier).filter("earlier IS NULL OR state > earlier")
    until = F.lead("export_batch").over(ordered)
    return changes.select("receiptId", "export_batch", until.alias("until"), "state.*")


def overdue_states(states: DataFrame, clocks: list[tuple[int, int]], limit_ms: int) -> DataFrame:
    """The unsettled states that the clock overtook, with the first export after which it had as ``alert_batch``."""
    after = F.array(*[F.struct(F.lit(b).cast("long").alias("batch"), F.lit(t).cast("long").alias("clock")) for b, t in clocks])
    due, start, until = F.col("dateScanned") + limit_ms, F.col("export_batch"), F.col("until")
    reached = F.filter(
        after,
        lambda a: (a["clock"] >= due) & (start.isNull() | (a["batch"] >= start)) & (until.isNull() | (a["batch"] < until)),
    )
    found = states.filter(~_is_settled() & (F.col("dateScanned") <= clocks[-1][1] - limit_ms))
    return found.withColumn("alert_batch", F.get(reached, F.lit(0))["batch"]).filter("alert_batch IS NOT NULL").select(*_ALERTS.names)


def _alerts_with_settlement(alerts: DataFrame, settled: DataFrame) -> DataFrame:
    """A receipt's first alert, and the first export after it that settled the receipt."""
    rest = [c for c in _ALERTS.names if c != "receiptId"]
    first = alerts.groupBy("receiptId").agg(F.min_by(F.struct(*rest), "alert_batch").alias("a")).select("receiptId", "a.*")
    later = (
        first.select("receiptId", "alert_batch")
        .join(settled, "receiptId")
        .filter("export_batch > alert_batch")
        .groupBy("receiptId")
        .agg(F.min("export_batch").alias("settled_batch"))
    )
    return first.join(later, "receiptId", "left").select(
        "receiptId", "userId", epoch_ms_to_ts(F.col("dateScanned")).alias("dateScanned"), "rewardsReceiptStatus", "alert_batch", "settled_batch"
    )


def _overdue_batch(log: BatchLog, docs: DataFrame, batch_id: int, limit_ms: int) -> None:
    spark, bucket = log.spark, buckets.by_creation("receiptId")
    docs = docs.select("_id", "export_batch", *STATE).persist()
    try:
        new = latest_by(docs.filter("_id IS NOT NULL").select(F.col("_id").alias("receiptId"), *STATE), "receiptId", version_order())
        # A micro-batch that runs again after its alerts were written may find its own versions
        # in the table already, so the alerts stay as they are.
        if not log.holds("alerts", batch_id):
            before = log.read_rows("clocks", _CLOCKS, batch_id).agg(F.coalesce(F.max("clock"), F.lit(NEVER))).first()[0]
            clocks = clocks_after(docs, before)
            if not clocks:
                return
            prior = None
            if buckets.exists(spark, log.root, TABLE):
                mentioned = buckets.read_touched(spark, log.root, TABLE, new, bucket).join(new.select("receiptId"), "receiptId", "left_semi")
                ran_out = F.col("dateScanned").between(before - limit_ms + 1, clocks[-1][1] - limit_ms)
                others = buckets.read(spark, log.root, TABLE).filter(ran_out & ~_is_settled()).join(new.select("receiptId"), "receiptId", "left_anti")
                prior = mentioned.unionByName(others)
            states = receipt_states(docs, prior).persist()
            log.write(spark.createDataFrame(clocks, _CLOCKS), "clocks", batch_id)
            log.write(states.filter(_is_settled() & F.col("export_batch").isNotNull()).select(*_SETTLED.names), "settled", batch_id)
            log.write(overdue_states(states, clocks, limit_ms), "alerts", batch_id)
            states.unpersist()
        buckets.merge(spark, log.root, TABLE, new, bucket, lambda old, add: latest_by(old.unionByName(add), "receiptId", version_order()))
    finally:
        docs.unpersist()


def start_overdue_receipts(
    stream: DataFrame, root: str, checkpoint: str, limit_days: float = LIMIT_DAYS, available_now: bool = True
) -> StreamingQuery:
    """Raise an alert once a receipt is unsettled ``limit_days`` after its scan, whether or not an export mentions it then.

    All files of an export must arrive in one micro-batch, as they do when an export is one file.
    Documents without an id are left out.
    """
    log = BatchLog(stream.sparkSession, root)
    return start_batches(stream, lambda docs, batch_id: _overdue_batch(log, docs, batch_id, int(limit_days * DAY_MS)), checkpoint, available_now)


def read_overdue_receipts(spark: SparkSession, root: str) -> DataFrame:
    """One row per receipt that was ever overdue, with the export that settled it later, if any."""
    log = BatchLog(spark, root)
    return _alerts_with_settlement(log.read_rows("alerts", _ALERTS), log.read_rows("settled", _SETTLED))


def overdue_receipts_from_docs(docs: DataFrame, limit_days: float = LIMIT_DAYS) -> DataFrame:
    """The same alerts computed in one batch over all documents."""
    states = receipt_states(docs)
    clocks = clocks_after(docs) or [(0, NEVER)]
    return _alerts_with_settlement(overdue_states(states, clocks, int(limit_days * DAY_MS)), states.filter(_is_settled()).select(*_SETTLED.names))
