"""Reports over current receipt versions: status, activity, spend, points, settlement,
line summaries, co-bought brands and per-user scan history.

Each starts from :func:`upsert_receipt_versions` or the raw current
documents (one per receipt).  Line-level figures are computed inside the
document with higher-order array functions, so they need no explode and no
shuffle beyond the version choice.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfscan.functions.dates import date_to_epoch_ms, epoch_ms_to_ts, year_month_label
from shelfscan.functions.decimals import is_bad_decimal_text, is_decimal_text, money_parts, money_total, sum_money
from shelfscan.functions.items import whole_number
from shelfscan.operators.nested import LINES
from shelfscan.operators.sequences import with_previous
from shelfscan.operators.versions import current_documents, latest_by, version_order
from shelfscan.plans.tables import RECEIPTS_SPEC, header_column

DAY_MS = 86_400_000


def _line_value(x: Column, field: str) -> Column:
    return F.get_json_object(x, f"$.{field}")


def line_units(lines: Column) -> Column:
    """Sum of quantityPurchased over every element of a line list, NULLs ignored, 0 when none."""
    qty = F.transform(lines, lambda x: F.coalesce(whole_number(_line_value(x, "quantityPurchased")), F.lit(0)))
    return F.coalesce(F.aggregate(qty, F.lit(0).cast("bigint"), lambda acc, q: acc + q), F.lit(0).cast("bigint"))


def line_count(lines: Column) -> Column:
    """Number of elements; 0 for a NULL list."""
    return F.coalesce(F.size(lines), F.lit(0))


def scan_month(ms: Column) -> Column:
    """"yyyy-MM" of an epoch-millisecond time, in UTC."""
    return year_month_label(epoch_ms_to_ts(ms))


def current_receipt_rows(docs: DataFrame) -> DataFrame:
    """Current receipt rows (receipts-table columns, ``export_batch``) plus the ``exported_at`` that ranks ties."""
    cur = current_documents(docs)
    spec = RECEIPTS_SPEC
    cols = [header_column(cur, src, out, out in spec.dates).alias(out) for out, src in spec.header.items()]
    return cur.select(*cols, "export_batch", "exported_at")


def upsert_receipt_versions(docs: DataFrame) -> DataFrame:
    """One current row per receipt: greatest modifyDate, then greatest exported_at.

    Columns and conversions as the receipts table, plus ``export_batch`` of
    the chosen document.  Receipts without lines are included.  The result
    does not depend on the order documents arrive in, and merging a batch
    twice changes nothing.
    """
    return current_receipt_rows(docs).drop("exported_at")


def merge_receipt_versions(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge two tables of :func:`current_receipt_rows`.

    An older version never replaces a newer one: the union is reduced again
    by (modifyDate, exported_at), so merging batches in any order, or the
    same batch twice, gives the same table.
    """
    return latest_by(current.unionByName(incoming), "receiptId", version_order())


def receipt_status_by_month(docs: DataFrame) -> DataFrame:
    """Current receipts per scan month ("yyyy-MM") and status; receipts without lines count too."""
    cur = current_documents(docs.select("_id", "modifyDate", "exported_at", "dateScanned", "rewardsReceiptStatus"))
    return cur.groupBy(scan_month(F.col("dateScanned")).alias("scan_month"), "rewardsReceiptStatus").agg(
        F.count(F.lit(1)).alias("receipts")
    )


def user_monthly_activity(docs: DataFrame) -> DataFrame:
    """Receipts and units per user and scan month over current versions; units 0 when no quantity."""
    units = line_units(F.col(LINES)).alias("u")
    cur = current_documents(docs.select("_id", "modifyDate", "exported_at", "dateScanned", "userId", units))
    return (
        cur.filter(F.col("userId").isNotNull())
        .select("userId", scan_month(F.col("dateScanned")).alias("scan_month"), "u")
        .groupBy("userId", "scan_month")
        .agg(F.count(F.lit(1)).alias("receipts"), F.sum("u").cast("bigint").alias("units"))
    )


def spend_by_purchase_month(docs: DataFrame) -> DataFrame:
    """Receipts, exact spend and unparseable totals per purchase month ("yyyy-MM"; undated is a group)."""
    cur = current_documents(docs.select("_id", "modifyDate", "exported_at", "purchaseDate", "totalSpent"))
    return cur.groupBy(scan_month(F.col("purchaseDate")).alias("purchase_month")).agg(
        F.count(F.lit(1)).alias("receipts"),
        sum_money(F.col("totalSpent")).alias("total_spent"),
        F.count_if(is_bad_decimal_text(F.col("totalSpent"))).cast("bigint").alias("unparsed"),
    )


def points_by_user(docs: DataFrame) -> DataFrame:
    """Receipts, exact header points and bonus points per user over current versions."""
    cur = current_documents(
        docs.select("_id", "modifyDate", "exported_at", "userId", "pointsEarned", "bonusPointsEarned")
    )
    return (
        cur.filter(F.col("userId").isNotNull())
        .groupBy("userId")
        .agg(
            F.count(F.lit(1)).alias("receipts"),
            sum_money(F.col("pointsEarned")).alias("points_earned"),
            F.sum("bonusPointsEarned").cast("bigint").alias("bonus_points"),
        )
    )


def receipt_settlement_times(docs: DataFrame) -> DataFrame:
    """Hours from scan to settlement of current FINISHED and REJECTED receipts, per status and scan month."""
    cur = current_documents(
        docs.select("_id", "modifyDate", "exported_at", "dateScanned", "finishedDate", "rewardsReceiptStatus")
    )
    kept = cur.filter(F.col("rewardsReceiptStatus").isin("FINISHED", "REJECTED") & F.col("finishedDate").isNotNull())
    hours = (F.col("finishedDate") - F.col("dateScanned")).cast("double") / F.lit(3_600_000.0)
    return (
        kept.select("rewardsReceiptStatus", scan_month(F.col("dateScanned")).alias("scan_month"), hours.alias("h"))
        .groupBy("rewardsReceiptStatus", "scan_month")
        .agg(
            F.count(F.lit(1)).alias("receipts"),
            F.avg("h").alias("avg_hours"),
            F.max("h").alias("max_hours"),
            F.count_if(F.col("h") < 0).cast("bigint").alias("negative"),
        )
    )


def receipt_line_summary(docs: DataFrame) -> DataFrame:
    """Per current receipt: lines, units, lines without barcode and distinct barcodes (exact text)."""
    lines = F.col(LINES)
    barcodes = F.transform(lines, lambda x: _line_value(x, "barcode"))
    figures = docs.select(
        "_id",
        "modifyDate",
        "exported_at",
        "userId",
        line_count(lines).cast("bigint").alias("lines"),
        line_units(lines).alias("units"),
        F.coalesce(F.size(F.filter(barcodes, lambda b: b.isNull())), F.lit(0)).cast("bigint").alias("no_barcode_lines"),
        F.coalesce(F.size(F.array_distinct(F.filter(barcodes, lambda b: b.isNotNull()))), F.lit(0))
        .cast("bigint")
        .alias("barcodes"),
    )
    return current_documents(figures).drop("modifyDate", "exported_at").withColumnRenamed("_id", "receiptId")


def item_count_mismatch(docs: DataFrame) -> DataFrame:
    """Current receipts with lines whose claimed item count differs from the units summed over the lines."""
    figures = [line_units(F.col(LINES)).alias("line_units"), line_count(F.col(LINES)).cast("int").alias("lines")]
    cur = current_documents(docs.select("_id", "modifyDate", "exported_at", "purchasedItemCount", *figures))
    return cur.filter((F.col("lines") > 0) & (F.col("purchasedItemCount") != F.col("line_units"))).select(
        F.col("_id").alias("receiptId"), "purchasedItemCount", "line_units", "lines"
    )


def current_brands(docs: DataFrame) -> DataFrame:
    """``receiptId, userId, brand``: the distinct non-empty brand codes on each current receipt's lines."""
    codes = F.array_distinct(F.filter(F.transform(LINES, lambda x: _line_value(x, "brandCode")), lambda b: b != ""))
    cur = current_documents(docs.select("_id", "modifyDate", "exported_at", "userId", codes.alias("brands")))
    return cur.select(F.col("_id").alias("receiptId"), "userId", F.explode("brands").alias("brand"))


def new_user_brand_spend(docs: DataFrame, users: DataFrame, start: str = "2020-09-01", end: str = "2021-03-01") -> DataFrame:
    """Spend, receipts and users per brand code on the lines of users who signed up from ``start`` to before ``end``.

    ``users`` has one row per ``userId``, with ``dateCreated``.  Current
    receipts scanned before ``end`` count, with every line; NULL is a brand
    code of its own.
    """
    first, last = (F.lit(f"{_dt.date.fromisoformat(d)} 00:00:00").cast("timestamp_ntz") for d in (start, end))
    new = users.filter((F.col("dateCreated") >= first) & (F.col("dateCreated") < last)).select("userId")
    lines = F.transform(LINES, lambda x: F.from_json(x, "brandCode string, finalPrice string"))
    cur = current_documents(docs.select("_id", "modifyDate", "exported_at", "userId", "dateScanned", lines.alias("lines")))
    bought = cur.filter(F.col("dateScanned") < date_to_epoch_ms(end)).join(new, "userId", "left_semi")
    return (
        bought.select("_id", "userId", F.inline("lines"))
        .groupBy("brandCode")
        .agg(
            sum_money(F.col("finalPrice")).alias("spend"),
            F.count_distinct("_id").alias("receipts"),
            F.count_distinct("userId").alias("users"),
        )
    )


def brand_pairs_in_receipts(docs: DataFrame, min_receipts: int = 5) -> DataFrame:
    """Pairs of brand codes bought together on at least ``min_receipts`` current receipts.

    A receipt's brands are its distinct non-empty codes (exact text).  Only
    brands that themselves occur on ``min_receipts`` receipts can be in such
    a pair, so rarer brands are removed before pairing -- an exact pruning,
    not a cap.  Pairs are then formed per receipt, bounded by that receipt's
    own distinct brands.
    """
    if isinstance(min_receipts, bool) or not isinstance(min_receipts, int):
        raise TypeError("min_receipts must be an integer")
    rb = current_brands(docs)
    frequent = rb.groupBy("brand").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") >= min_receipts).select("brand")
    kept = rb.join(frequent, "brand", "left_semi")
    a = kept.select("receiptId", "userId", F.col("brand").alias("brand_a"))
    b = kept.select("receiptId", F.col("brand").alias("brand_b"))
    pairs = a.join(b, "receiptId", "inner").filter(F.col("brand_a") < F.col("brand_b"))
    return (
        pairs.groupBy("brand_a", "brand_b")
        .agg(F.count(F.lit(1)).alias("receipts"), F.count_distinct("userId").alias("users"))
        .filter(F.col("receipts") >= min_receipts)
    )


def user_scan_summary(docs: DataFrame, user_docs: DataFrame) -> DataFrame:
    """Per user over current receipts: first and last scan, receipts, active months, longest pause, known flag.

    The longest pause uses the bucketed previous-scan operator, so the user
    with the most receipts is spread over many tasks.
    """
    cur = current_documents(docs.select("_id", "modifyDate", "exported_at", "userId", "dateScanned")).filter(
        F.col("userId").isNotNull()
    )
    prev = with_previous(cur.select("userId", "dateScanned"), "userId", "dateScanned", "_prev")
    gaps = prev.groupBy("userId").agg(F.max(F.col("dateScanned") - F.col("_prev")).alias("_gap"))
    base = cur.groupBy("userId").agg(
        F.min("dateScanned").alias("_first"),
        F.max("dateScanned").alias("_last"),
        F.count(F.lit(1)).alias("receipts"),
        F.count_distinct(scan_month(F.col("dateScanned"))).alias("active_months"),
    )
    known = user_docs.select(F.col("_id").alias("userId")).distinct().withColumn("known_user", F.lit(True))
    return (
        base.join(gaps, "userId", "inner")
        .join(known, "userId", "left")
        .select(
            "userId",
            epoch_ms_to_ts(F.col("_first")).alias("first_scan"),
            epoch_ms_to_ts(F.col("_last")).alias("last_scan"),
            "receipts",
            "active_months",
            (F.coalesce(F.col("_gap"), F.lit(0)).cast("double") / F.lit(float(DAY_MS))).alias("max_gap_days"),
            F.coalesce(F.col("known_user"), F.lit(False)).alias("known_user"),
        )
    )


def user_points_ledger(docs: DataFrame) -> DataFrame:
    """Every award of points on a current receipt, in time order, with its user's balance after it.

    Awards are numbered and summed within each hour of a user, and each hour
    starts from the totals of the hours before it, so a user with very many
    awards is spread over many tasks.
    """
    cur = current_documents(docs.select("_id", "modifyDate", "exported_at", "userId", "pointsAwardedDate", "pointsEarned"))
    awards = cur.filter(F.col("userId").isNotNull() & F.col("pointsAwardedDate").isNotNull() & is_decimal_text(F.col("pointsEarned"))).select(
        "userId",
        F.floor(F.col("pointsAwardedDate") / 3_600_000).alias("hour"),
        F.col("pointsAwardedDate").alias("ms"),
        F.col("_id").alias("receiptId"),
        money_total(*money_parts(F.col("pointsEarned"))).alias("points"),
    )
    earlier = Window.partitionBy("userId").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = awards.groupBy("userId", "hour").agg(F.count(F.lit(1)).alias("n"), F.sum("points").alias("total"))
    starts = hours.select("userId", "hour", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in ("n", "total")])
    so_far = Window.partitionBy("userId", "hour").orderBy("ms", "receiptId").rowsBetween(Window.unboundedPreceding, 0)
    counted = awards.withColumns({"n": F.count(F.lit(1)).over(so_far), "total": F.sum("points").over(so_far)})
    return counted.join(starts, ["userId", "hour"]).select(
        "userId",
        (F.col("n_before") + F.col("n")).alias("entry"),
        epoch_ms_to_ts(F.col("ms")).alias("awarded_at"),
        "receiptId",
        "points",
        (F.col("total_before") + F.col("total")).cast("decimal(38,2)").alias("balance"),
    )
