"""Structured Streaming upkeep of the receipt tables and reports as exports arrive.

Every job reads receipt documents as a stream (:func:`export_stream`: one
Parquet file or more per daily export, taken oldest first), checkpoints its
progress in a folder of the caller's choice, and can be stopped and
restarted at any point without losing or repeating rows.  A job is started
with ``start_*`` (returning the running query) and its current result is
read with ``read_*``.

* Receipts table and barcode coverage use Spark's own stateful operators
  (``dropDuplicates``, streaming aggregation) with exactly-once sinks.
* Current receipts are merged into a table of which each micro-batch
  rewrites only the buckets it touches.
* Top brands, late arrivals and scan sessions run in ``foreachBatch`` over a
  :class:`BatchLog`, each batch computed only from earlier batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shelfscan.functions.dates import epoch_ms_to_ts, month_label, month_year_label, year_label
from shelfscan.operators.nested import has_lines
from shelfscan.operators.sequences import sessions
from shelfscan.plans import reports
from shelfscan.plans.receipts import current_receipt_rows, merge_receipt_versions
from shelfscan.plans.tables import RECEIPTS_SPEC, build_items, build_purchases, build_receipts, header_column
from shelfscan.sources import buckets
from shelfscan.sources.exports import RECEIPT_DOCS_SCHEMA
from shelfscan.streaming.batchlog import BatchLog


# By default, the file source skips files a week older than the newest one seen.
ANY_AGE = "36500d"


def export_stream(spark: SparkSession, inbox: str, files_per_trigger: int = 1) -> DataFrame:
    """Receipt documents arriving as Parquet files in ``inbox``, oldest file first.

    Files are read whatever their age, so late or copied exports with old times count too.
    """
    return (
        spark.readStream.schema(RECEIPT_DOCS_SCHEMA)
        .option("maxFilesPerTrigger", int(files_per_trigger))
        .option("maxFileAge", ANY_AGE)
        .parquet(inbox)
    )


def _start(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def start_batches(stream: DataFrame, process, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Call ``process(docs, batch_id)`` for each micro-batch."""
    return _start(stream.writeStream.foreachBatch(process), checkpoint, available_now)


# Receipts table.


def start_build_receipts(stream: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append each distinct receipt header (as the receipts table defines it) the first time it is seen.

    The de-duplication state lives in the checkpoint; the Parquet file sink
    commits each micro-batch exactly once.
    """
    header = [header_column(stream, src, out_, out_ in RECEIPTS_SPEC.dates).alias(out_) for out_, src in RECEIPTS_SPEC.header.items()]
    rows = stream.filter(has_lines()).select(*header).dropDuplicates()
    return _start(rows.writeStream.format("parquet").option("path", out).outputMode("append"), checkpoint, available_now)


def read_build_receipts(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(out)


# Current receipts.


def start_receipt_upserts(stream: DataFrame, root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep a table with the current version of every receipt, merged by receiptId.

    A version replaces the stored one only with a later modifyDate, or an
    equal one and a later exported_at, so late or repeated versions, and
    micro-batches that run again after a stop, resolve the same.  A
    micro-batch rewrites only the buckets of its own receipts.
    """

    def merge(docs: DataFrame, _: int) -> None:
        rows, bucket = current_receipt_rows(docs), buckets.by_creation("receiptId")
        ids = docs.select(F.col("_id").alias("receiptId"))
        buckets.merge(docs.sparkSession, root, "current_receipts", rows, bucket, merge_receipt_versions, keys=ids)

    return _start(stream.writeStream.foreachBatch(merge), checkpoint, available_now)


def read_receipt_upserts(spark: SparkSession, root: str) -> DataFrame:
    """The current-receipt table."""
    return buckets.read(spark, root, "current_receipts").drop("exported_at")


# Barcode coverage.


def start_barcode_coverage(stream: DataFrame, root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Running line counts with and without barcode per purchase (month, year), each distinct line once.

    No watermark: a line is never dropped for arriving late.  Each
    micro-batch logs the complete running counts.
    """
    spark = stream.sparkSession
    lines = build_purchases(stream.drop("export_batch", "exported_at"))
    counts = (
        lines.select("barcode", year_label(F.col("purchaseDate")).alias("year"), month_label(F.col("purchaseDate")).alias("month"))
        .groupBy("month", "year")
        .agg(
            F.count("barcode").alias("cnt_barcode"),
            F.count_if(F.col("barcode").isNull()).cast("bigint").alias("cnt_no_barcode"),
        )
    )
    log = BatchLog(spark, root)
    writer = counts.writeStream.outputMode("complete").foreachBatch(lambda df, bid: log.write(df, "coverage", bid))
    return _start(writer, checkpoint, available_now)


_COVERAGE_SCHEMA = T.StructType(
    [
        T.StructField("month", T.StringType()),
        T.StructField("year", T.StringType()),
        T.StructField("cnt_barcode", T.LongType()),
        T.StructField("cnt_no_barcode", T.LongType()),
    ]
)


def read_barcode_coverage(spark: SparkSession, root: str) -> DataFrame:
    """The latest running counts, with the report's filter: dated months holding both kinds of line."""
    logged = BatchLog(spark, root).read("coverage", _COVERAGE_SCHEMA)
    latest = logged.agg(F.max("batch_id").alias("_last"))
    return (
        logged.join(latest, logged["batch_id"] == latest["_last"], "inner")
        .filter(F.col("month").isNotNull() & (F.col("cnt_barcode") > 0) & (F.col("cnt_no_barcode") > 0))
        .select("month", "year", "cnt_barcode", "cnt_no_barcode")
    )


# Top brands per scan month.

_BRAND_DELTAS = T.StructType(
    [
        T.StructField("brandCode", T.StringType()),
        T.StructField("month_start", T.StringType()),
        T.StructField("q", T.LongType()),
        T.StructField("n", T.LongType()),
    ]
)
_BARCODE_SUMS = T.StructType(
    [
        T.StructField("barcode", T.StringType()),
        T.StructField("month_start", T.StringType()),
        T.StructField("q", T.LongType()),
        T.StructField("n", T.LongType()),
    ]
)
_WEEK = T.StructField("week", T.IntegerType())
_REPEATED = T.StructType([T.StructField("_id", T.StringType()), _WEEK])
_DOCS_BY_WEEK = T.StructType([*RECEIPT_DOCS_SCHEMA.fields, _WEEK])


def _same_weeks(log: BatchLog, name: str, schema: T.StructType, batch_id: int) -> DataFrame:
    """Entries of earlier batches in those weeks that the batch has entries in, too."""
    return log.read_rows(name, schema, batch_id).filter(F.col("week").isin(log.folders(name, batch_id)))


def _barcode_sums(docs: DataFrame) -> DataFrame:
    month = F.date_format(F.trunc(F.to_date("dateScanned"), "month"), "yyyy-MM-dd")
    return reports.barcode_month_units(build_receipts(docs), build_purchases(docs), month).withColumnRenamed("month", "month_start")


def _brands_batch(log: BatchLog, docs: DataFrame, batch_id: int) -> None:
    """Log the change in units per (brandCode, scan month) that these documents make.

    Headers and lines only meet within a receipt.  So the change in a barcode's
    sums is what the batch's receipts give with these documents, less what they gave before.
    """
    log.write(docs.withColumn("week", buckets.by_creation("_id")), "documents", batch_id, by="week")
    new = log.read_batch("documents", _DOCS_BY_WEEK, batch_id)
    # Few receipts come again. Found by their ids alone, they tell which weeks' documents to read whole.
    ids = _same_weeks(log, "documents", _DOCS_BY_WEEK, batch_id).select("_id", "week")
    log.write(ids.join(new.select("_id"), "_id", "left_semi"), "repeated", batch_id)
    repeated = log.read_batch("repeated", _REPEATED, batch_id)
    weeks = [r.week for r in repeated.select("week").distinct().collect()]
    earlier = log.read_rows("documents", _DOCS_BY_WEEK, batch_id).filter(F.col("week").isin(weeks))
    # Stored, as the documents of these receipts are read several times.
    log.write(earlier.join(repeated, "_id", "left_semi").select(*new.columns), "documents_again", batch_id)
    again = log.read_batch("documents_again", _DOCS_BY_WEEK, batch_id)
    before = _barcode_sums(again).select("barcode", "month_start", (-F.col("q")).alias("q"), (-F.col("n")).alias("n"))
    sums = _barcode_sums(again.unionByName(new)).unionByName(before).groupBy("barcode", "month_start").agg(F.sum("q").alias("q"), F.sum("n").alias("n"))
    log.write(sums.filter("n > 0"), "barcode_sums", batch_id)

    items = build_items(new).filter(F.col("barcode").isNotNull())
    log.write(items.subtract(log.read_rows("items", items.schema, batch_id)), "items", batch_id)
    # New sums count for every items row of their barcode, earlier sums for the new rows only.
    parts = (
        (log.read_batch("barcode_sums", _BARCODE_SUMS, batch_id), log.read_rows("items", items.schema, batch_id + 1)),
        (log.read_rows("barcode_sums", _BARCODE_SUMS, batch_id), log.read_batch("items", items.schema, batch_id)),
    )
    each, more = (s.join(reports.brand_variants(i), "barcode").select("brandCode", "month_start", *[(F.col(c) * F.col("variants")).alias(c) for c in "qn"]) for s, i in parts)
    changes = each.unionByName(more).groupBy("brandCode", "month_start").agg(F.sum("q").alias("q"), F.sum("n").alias("n"))
    log.write(changes, "brand_changes", batch_id)


def start_top_brands_by_month(stream: DataFrame, root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Maintain brand totals per scan month as lines, headers and items rows arrive, in any order.

    Each micro-batch logs the changes that it makes.  Of earlier documents
    created in the same weeks as its own it reads the ids, and whole documents
    only of weeks in which some of its own receipts came before.
    """
    log = BatchLog(stream.sparkSession, root)
    return start_batches(stream, lambda docs, batch_id: _brands_batch(log, docs, batch_id), checkpoint, available_now)


def read_top_brands_by_month(
    spark: SparkSession, root: str, n: int = 5, start: str = "2021-01-01", end: str = "2021-03-01"
) -> DataFrame:
    """Top-n brands per scan month of the window from the summed changes (ties kept)."""
    changes = spark.read.schema(_BRAND_DELTAS).parquet(f"{root.rstrip('/')}/brand_changes")
    lo, hi = reports._window_bounds(start, end)
    month_start = F.to_date("month_start")
    units = (
        changes.filter((month_start >= F.lit(lo)) & (month_start < F.lit(hi)))
        .groupBy("brandCode", month_start.alias("month_start"))
        .agg(F.sum("q").cast("bigint").alias("monthly_purchase_cnt"))
        .select("brandCode", month_year_label(F.col("month_start")).alias("month"), "monthly_purchase_cnt")
    )
    return reports._top_n(reports.rank_in_month(units), n).select("brandCode", "month", "monthly_purchase_cnt")


# Late arrivals.

DAY_MS = 86_400_000

_MAXIMA_SCHEMA = T.StructType([T.StructField("export_batch", T.LongType()), T.StructField("max_scanned", T.LongType())])
_LATE_COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("export_batch", T.LongType()),
        T.StructField("documents", T.LongType()),
        T.StructField("late_documents", T.LongType()),
    ]
)


def _latest_scans_before(log: BatchLog, batch_id: int) -> DataFrame:
    """For each export batch seen so far, the latest scan in those before it: a small, date-bounded table."""
    seen = log.read_rows("maxima", _MAXIMA_SCHEMA, batch_id + 1)
    per_batch = seen.groupBy("export_batch").agg(F.max("max_scanned").alias("max_scanned"))
    earlier = Window.orderBy("export_batch").rowsBetween(Window.unboundedPreceding, -1)
    return per_batch.select("export_batch", F.max("max_scanned").over(earlier).alias("_prev_max"))


def _late_batch(log: BatchLog, docs: DataFrame, batch_id: int, delay_ms: int) -> None:
    docs = docs.persist()
    try:
        # Logged first, so that what follows doesn't look for the maxima in the documents again.
        log.write(docs.groupBy("export_batch").agg(F.max("dateScanned").alias("max_scanned")), "maxima", batch_id)
        before = _latest_scans_before(log, batch_id).persist()
        marked = docs.join(F.broadcast(before), "export_batch", "inner").withColumn(
            "_late", F.coalesce(F.col("dateScanned") < F.col("_prev_max") - F.lit(delay_ms), F.lit(False))
        )
        counts = marked.groupBy("export_batch").agg(
            F.count(F.lit(1)).alias("documents"), F.count_if("_late").cast("bigint").alias("late_documents")
        )
        log.write(marked.filter("_late").drop("_late", "_prev_max"), "late", batch_id)
        log.write(counts, "counts", batch_id)
        before.unpersist()
    finally:
        docs.unpersist()


def start_late_receipts(
    stream: DataFrame, root: str, checkpoint: str, delay_days: float = 7, available_now: bool = True
) -> StreamingQuery:
    """Count, per export batch, documents scanned before the watermark of the batches before it.

    The watermark after a batch is the latest ``dateScanned`` seen in it and
    all earlier batches, minus the delay.  Late documents are kept as a side
    output (``read_late_documents``).
    """
    log = BatchLog(stream.sparkSession, root)
    delay_ms = int(delay_days * DAY_MS)
    writer = stream.writeStream.foreachBatch(lambda df, bid: _late_batch(log, df, bid, delay_ms))
    return _start(writer, checkpoint, available_now)


def read_late_receipts(spark: SparkSession, root: str) -> DataFrame:
    counts = BatchLog(spark, root).read_rows("counts", _LATE_COUNTS_SCHEMA)
    return counts.groupBy("export_batch").agg(
        F.sum("documents").cast("bigint").alias("documents"),
        F.sum("late_documents").cast("bigint").alias("late_documents"),
    )


def read_late_documents(spark: SparkSession, root: str) -> DataFrame:
    """The side output: every document that arrived behind the watermark."""
    return BatchLog(spark, root).read_rows("late", RECEIPT_DOCS_SCHEMA)


# Scan sessions.

_SCANS_SCHEMA = T.StructType(
    [
        T.StructField("receiptId", T.StringType()),
        T.StructField("scanned", T.LongType()),
        T.StructField("modified", T.LongType()),
        T.StructField("userId", T.StringType()),
    ]
)
_SESSIONS_SCHEMA = T.StructType(
    [
        T.StructField("userId", T.StringType()),
        T.StructField("session_start_ms", T.LongType()),
        T.StructField("session_end_ms", T.LongType()),
        T.StructField("events", T.LongType()),
    ]
)
_SCANS_BY_WEEK = T.StructType([*_SCANS_SCHEMA.fields, _WEEK])
_SCAN_CHANGES = T.StructType([T.StructField("userId", T.StringType()), T.StructField("scanned", T.LongType()), T.StructField("n", T.LongType())])
_TOUCHED_SCHEMA = T.StructType([T.StructField("userId", T.StringType())])


def _scan_order() -> Column:
    """Earliest scan first; among equally early rows those that name a user, the latest version before others."""
    scanned, modified, user = (F.col(c) for c in ("scanned", "modified", "userId"))
    return F.struct(scanned.alias("scanned"), user.isNull().alias("no_user"), (-modified).alias("age"), user.alias("userId"))


def _scans(docs: DataFrame) -> DataFrame:
    return docs.select(
        F.col("_id").alias("receiptId"), F.col("dateScanned").alias("scanned"), F.coalesce("modifyDate", F.lit(0)).alias("modified"), "userId"
    )


def _first_scans(scans: DataFrame) -> DataFrame:
    """Each receipt's earliest scan and the user of that scan."""
    picked = scans.groupBy("receiptId").agg(F.min(_scan_order()).alias("_s"))
    return picked.select("receiptId", F.col("_s.scanned").alias("scanned"), (-F.col("_s.age")).alias("modified"), F.col("_s.userId").alias("userId"))


def _sessions_batch(log: BatchLog, docs: DataFrame, batch_id: int, gap_ms: int) -> None:
    """Log which scans each user gains and loses by these documents, and the sessions of those users."""
    log.write(_first_scans(_scans(docs)).withColumn("week", buckets.by_creation("receiptId")), "scans", batch_id, by="week")
    new = log.read_batch("scans", _SCANS_BY_WEEK, batch_id).withColumn("new", F.lit(True))
    seen = _same_weeks(log, "scans", _SCANS_BY_WEEK, batch_id).withColumn("new", F.lit(False))
    both = new.unionByName(seen).groupBy("receiptId").agg(
        F.max("new").alias("mentioned"), F.min(F.when(~F.col("new"), _scan_order())).alias("old"), F.min(_scan_order()).alias("now")
    )
    # A later version with the same user and time changes no session.
    moved = both.filter("mentioned AND (old IS NULL OR NOT (old.userId <=> now.userId AND old.scanned <=> now.scanned))")
    each = moved.select(F.inline(F.array(*[F.struct(F.col(f"{s}.userId"), F.col(f"{s}.scanned"), F.lit(n).cast("long").alias("n")) for s, n in (("old", -1), ("now", 1))])))
    log.write(each.filter("userId IS NOT NULL").groupBy("userId", "scanned").agg(F.sum("n").alias("n")), "scan_changes", batch_id)
    log.write(log.read_batch("scan_changes", _SCAN_CHANGES, batch_id).select("userId").distinct(), "touched", batch_id)

    touched = log.read_batch("touched", _TOUCHED_SCHEMA, batch_id)
    changes = log.read_rows("scan_changes", _SCAN_CHANGES, batch_id + 1).join(touched, "userId", "left_semi")
    held = changes.groupBy("userId", "scanned").agg(F.sum("n").cast("int").alias("n")).filter("n > 0")
    mine = held.select("userId", "scanned", F.explode(F.array_repeat(F.lit(1), F.col("n"))))
    log.write(sessions(mine, "userId", "scanned", gap_ms), "sessions", batch_id)


def start_scan_sessions(
    stream: DataFrame, root: str, checkpoint: str, gap_minutes: float = 30, available_now: bool = True
) -> StreamingQuery:
    """Keep scan sessions per user: scans at most ``gap_minutes`` apart share a session.

    Each receipt counts once, at its earliest scan.  A micro-batch
    recomputes the sessions of the users it touches (including a user who
    lost a receipt to an earlier scan by someone else), so late arrivals
    merge or split sessions correctly.
    """
    log = BatchLog(stream.sparkSession, root)
    gap_ms = int(gap_minutes * 60_000)
    writer = stream.writeStream.foreachBatch(lambda df, bid: _sessions_batch(log, df, bid, gap_ms))
    return _start(writer, checkpoint, available_now)


def read_scan_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Each user's sessions as last recomputed."""
    log = BatchLog(spark, root)
    last = log.read("touched", _TOUCHED_SCHEMA).groupBy("userId").agg(F.max("batch_id").alias("batch_id"))
    s = log.read("sessions", _SESSIONS_SCHEMA).join(last, ["userId", "batch_id"], "inner")
    return s.select(
        "userId",
        epoch_ms_to_ts(F.col("session_start_ms")).alias("session_start"),
        epoch_ms_to_ts(F.col("session_end_ms")).alias("session_end"),
        F.col("events").alias("receipts"),
    )


def sessions_from_docs(docs: DataFrame, gap_minutes: float = 30) -> DataFrame:
    """The same sessions computed in one batch over all documents."""
    first = _first_scans(_scans(docs))
    s = sessions(first.filter(F.col("userId").isNotNull()), "userId", "scanned", int(gap_minutes * 60_000))
    return s.select(
        "userId",
        epoch_ms_to_ts(F.col("session_start_ms")).alias("session_start"),
        epoch_ms_to_ts(F.col("session_end_ms")).alias("session_end"),
        F.col("events").alias("receipts"),
    )


def late_receipts_from_docs(docs: DataFrame, delay_days: float = 7) -> DataFrame:
    """The same late counts computed in one batch over all documents."""
    per_batch = docs.groupBy("export_batch").agg(F.max("dateScanned").alias("m"))
    before = per_batch.select(
        "export_batch",
        F.max("m").over(Window.orderBy("export_batch").rowsBetween(Window.unboundedPreceding, -1)).alias("_prev"),
    )
    late = F.coalesce(F.col("dateScanned") < F.col("_prev") - F.lit(int(delay_days * DAY_MS)), F.lit(False))
    return (
        docs.join(before, "export_batch", "inner")
        .groupBy("export_batch")
        .agg(F.count(F.lit(1)).alias("documents"), F.count_if(late).cast("bigint").alias("late_documents"))
    )


__all__ = [
    "export_stream",
    "start_batches",
    "start_build_receipts",
    "read_build_receipts",
    "start_receipt_upserts",
    "read_receipt_upserts",
    "start_barcode_coverage",
    "read_barcode_coverage",
    "start_top_brands_by_month",
    "read_top_brands_by_month",
    "start_late_receipts",
    "read_late_receipts",
    "read_late_documents",
    "start_scan_sessions",
    "read_scan_sessions",
    "sessions_from_docs",
    "late_receipts_from_docs",
]
