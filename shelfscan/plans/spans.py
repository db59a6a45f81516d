"""Statistics over any span of scan months, from one small stored summary for each month.

A summary holds a theta sketch of the month's users and a KLL sketch of its
receipts' spend.  Sketches of several months merge into that of their span, so
a user who scans in each of them counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfscan.functions.decimals import decimal_or_null
from shelfscan.operators.versions import current_documents
from shelfscan.plans.receipts import scan_month
from shelfscan.sources import buckets

SUMMARIES = "scan_month_summaries"
# Sizes of the sketches: counts within about 1%, quantiles within 0.1% of the ranks.
USER_ENTRIES_LOG2, SPEND_ITEMS = 14, 4000


def month_summaries(docs: DataFrame) -> DataFrame:
    """``scan_month, users, spend, seen_until``: the sketches of every scan month, and the latest export in them."""
    month = scan_month(F.col("dateScanned")).alias("scan_month")
    users = docs.groupBy(month).agg(
        F.theta_sketch_agg("userId", USER_ENTRIES_LOG2).alias("users"), F.max("exported_at").alias("seen_until")
    )
    current = current_documents(docs.select("_id", "modifyDate", "exported_at", "dateScanned", "totalSpent"))
    amounts = current.select(month, decimal_or_null(F.col("totalSpent")).cast("double").alias("amount")).filter("amount IS NOT NULL")
    spend = amounts.groupBy("scan_month").agg(F.kll_sketch_agg_double("amount", SPEND_ITEMS).alias("spend"))
    return users.join(spend, "scan_month", "left").select("scan_month", "users", "spend", "seen_until")


def renew_summaries(spark: SparkSession, target: str, docs: DataFrame) -> DataFrame:
    """Bring the summaries stored under ``target`` up to date with ``docs``, all exports so far; returns them.

    Only months that newer exports touch are summarised again, from the receipts
    that have a version in them.
    """
    if buckets.exists(spark, target, SUMMARIES):
        seen = buckets.read(spark, target, SUMMARIES).agg(F.max("seen_until")).first()[0]
        new = docs.filter(F.col("exported_at") > F.lit(seen)).select("_id").distinct()
        month = scan_month(F.col("dateScanned"))
        touched = [r[0] for r in docs.join(new, "_id", "left_semi").select(month).distinct().collect()]
        there = docs.filter(month.isin(touched)).select("_id").distinct()
        docs = docs.join(there, "_id", "left_semi")
        changes = month_summaries(docs).filter(F.col("scan_month").isin(touched))
    else:
        changes = month_summaries(docs)
    bucket = F.replace("scan_month", F.lit("-"), F.lit("")).cast("int")
    return buckets.merge(spark, target, SUMMARIES, changes, bucket, lambda old, new: new)


def span_statistics(summaries: DataFrame) -> DataFrame:
    """``from_month, to_month, approx_users, p50, p90`` for every span of the summarised months.

    For each first month the sketches are merged month by month, so every span adds one merge.
    """
    months = summaries.select("scan_month").distinct()
    firsts = F.filter(F.lit([r[0] for r in months.collect()] or [""]), lambda m: m <= F.col("scan_month"))
    each = summaries.withColumn("from_month", F.explode(firsts))
    so_far = Window.partitionBy("from_month").orderBy("scan_month").rowsBetween(Window.unboundedPreceding, 0)
    merged = each.select(
        "from_month",
        F.col("scan_month").alias("to_month"),
        F.theta_union_agg("users", USER_ENTRIES_LOG2).over(so_far).alias("users"),
        F.kll_merge_agg_double("spend", SPEND_ITEMS).over(so_far).alias("spend"),
    )
    some = F.kll_sketch_get_n_double("spend") > 0
    quantiles = [F.when(some, F.kll_sketch_get_quantile_double("spend", F.lit(q))).alias(n) for q, n in ((0.5, "p50"), (0.9, "p90"))]
    return merged.select("from_month", "to_month", F.theta_sketch_estimate("users").cast("double").alias("approx_users"), *quantiles)
