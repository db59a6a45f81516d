"""Monthly figures as they stood at every later month-end."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfscan.functions.decimals import money_parts, money_total
from shelfscan.plans.receipts import scan_month

SETTLED = ("FINISHED", "REJECTED")


def restated_monthly_spend(docs: DataFrame) -> DataFrame:
    """``as_of, scan_month, receipts, settled, total_spent``: what was known of each scan month at each first of a month.

    ``as_of`` runs from the first one after the earliest export to the first one after
    the latest.  A receipt counts as its latest version known by then.

    A receipt's versions become changes: what a version adds when it becomes known, the
    next one takes away.  The changes are summed for each month, and the figures are running totals of
    these few rows; no receipt is repeated for the months in which it stays the same.
    """
    version = F.struct("modifyDate", "exported_at", "dateScanned", "rewardsReceiptStatus", "totalSpent")
    known = F.add_months(F.trunc("exported_at", "month"), 1)
    monthly = docs.groupBy("_id", known.alias("as_of")).agg(F.max(version).alias("v"))
    by_time = Window.partitionBy("_id").orderBy("as_of")
    running = monthly.withColumn("v", F.max("v").over(by_time.rowsBetween(Window.unboundedPreceding, 0)))
    steps = running.withColumn("before", F.lag("v").over(by_time)).filter(~F.col("v").eqNullSafe(F.col("before")))
    change = F.array(F.struct(F.lit(1).alias("sign"), F.col("v").alias("v")), F.struct(F.lit(-1).alias("sign"), F.col("before").alias("v")))
    changes = steps.select("as_of", F.inline(change)).filter("v IS NOT NULL").select("as_of", "sign", "v.*")

    def signed(value: Column) -> Column:
        return F.when(F.col("sign") < 0, -value).otherwise(value)

    whole, fraction = money_parts(F.col("totalSpent"))
    sums = {
        "receipts": F.col("sign"),
        "settled": F.when(F.col("rewardsReceiptStatus").isin(*SETTLED), F.col("sign")).otherwise(0),
        "amounts": F.when(whole.isNotNull(), F.col("sign")).otherwise(0),
        "units": signed(whole),
        "fractions": signed(fraction),
    }
    month = scan_month(F.col("dateScanned")).alias("scan_month")
    deltas = changes.select("as_of", month, *[c.alias(n) for n, c in sums.items()]).groupBy("scan_month", "as_of").agg(
        *[F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in sums]
    )
    # Months in which nothing changed for a scan month repeat the figures before them.
    last = docs.agg(F.max(known).alias("last"))
    next_change = F.lead("as_of").over(Window.partitionBy("scan_month").orderBy("as_of"))
    totals = Window.partitionBy("scan_month").orderBy("as_of").rowsBetween(Window.unboundedPreceding, 0)
    figures = deltas.select("scan_month", "as_of", next_change.alias("until"), *[F.sum(n).over(totals).alias(n) for n in sums])
    until = F.coalesce(F.add_months("until", -1), last.scalar())
    each = figures.withColumn("as_of", F.explode(F.sequence("as_of", until, F.expr("interval 1 month")))).filter("receipts > 0")
    return each.select(
        "as_of",
        "scan_month",
        F.col("receipts").cast("long").alias("receipts"),
        F.col("settled").cast("long").alias("settled"),
        F.when(F.col("amounts") > 0, money_total(F.col("units"), F.col("fractions"))).alias("total_spent"),
    )
