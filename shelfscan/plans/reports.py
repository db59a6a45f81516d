"""Brand and barcode reports over the normalised tables.

Joined lines are receipts and purchases rows equal in receiptId,
purchaseDate and userId, each joined to every items row of equal barcode.
NULL keys never match.  ``items`` is not unique on barcode (one barcode may
carry several descriptions or brand codes), and every match counts: a
barcode with k items rows, or a receipt with k header versions, counts k
times.

The brand reports never materialise the full joined bag.  Lines are first
summed per (barcode, month) -- a map-side partial aggregate, so a barcode
on a third of all lines still becomes a handful of rows before any shuffle
-- and only then joined to ``items`` reduced to (barcode, brandCode,
variants).  Summing ``units * variants`` gives exactly the totals of the
line-level join.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfscan.functions.dates import date_to_epoch_ms, month_index, month_label, month_year_label, year_label, year_month_label

JOIN_KEYS = ["receiptId", "purchaseDate", "userId"]


def _check_n(n: int) -> int:
    if isinstance(n, bool) or not isinstance(n, int):
        raise TypeError(f"n must be an integer, got {n!r}")
    return n


def _window_bounds(start: str, end: str) -> tuple[_dt.date, _dt.date]:
    """The window's dates; both must start a month, since the reports are monthly."""
    bounds = _dt.date.fromisoformat(start), _dt.date.fromisoformat(end)
    for day in bounds:
        if day.day != 1:
            raise ValueError(f"a window starts and ends with a month, not on {day}")
    return bounds


def _midnight(day: _dt.date) -> Column:
    """The start of a day without a time zone, the same in every session."""
    return F.lit(f"{day.isoformat()} 00:00:00").cast("timestamp_ntz")


def in_window(ts: Column, start: str, end: str) -> Column:
    """True when ``ts`` falls in a calendar month from ``start`` up to ``end`` (exclusive).

    A plain range on the converted timestamp, applied before the joins; to
    skip data at the Parquet scan as well, filter the documents with
    :func:`scanned_in_window`.
    """
    lo, hi = _window_bounds(start, end)
    return (ts >= _midnight(lo)) & (ts < _midnight(hi))


def scanned_in_window(docs: DataFrame, start: str, end: str) -> DataFrame:
    """Documents scanned in the window, filtered on the raw epoch milliseconds.

    A plain range on a stored column, so Parquet scans receive it as a
    pushed filter and skip row groups outside the window.  Use it for the
    receipts side of a windowed report only: a line may join an in-window
    version of its receipt from any document.
    """
    lo, hi = _window_bounds(start, end)
    return docs.filter(
        (F.col("dateScanned") >= F.lit(date_to_epoch_ms(lo))) & (F.col("dateScanned") < F.lit(date_to_epoch_ms(hi)))
    )


def month_bucket(ts: Column, start: str = "2021-01-01", end: str = "2021-03-01") -> Column:
    """"MM-yyyy" of the calendar month of ``ts`` inside the window, else "N/A" (NULL included)."""
    return F.when(in_window(ts, start, end), month_year_label(ts)).otherwise(F.lit("N/A"))


def scan_month_buckets(receipts: DataFrame, start: str = "2021-01-01", end: str = "2021-03-01") -> DataFrame:
    """Every receipts row with its scan-month bucket in the window, or "N/A"."""
    return receipts.select("receiptId", "dateScanned", month_bucket(F.col("dateScanned"), start, end).alias("month"))


def joined_lines(receipts: DataFrame, purchases: DataFrame) -> DataFrame:
    """Receipt headers joined to their lines on receiptId, purchaseDate and userId (inner, NULLs never match)."""
    r = receipts.select(*JOIN_KEYS, "dateScanned")
    p = purchases.select(*JOIN_KEYS, "barcode", "quantityPurchased")
    return r.join(p, JOIN_KEYS, "inner")


def purchase_detail(receipts: DataFrame, purchases: DataFrame, items: DataFrame) -> DataFrame:
    """Joined lines with receiptId, userId, dateScanned, barcode, quantityPurchased and brandCode.

    A bag: every match of header version and items row gives a row.
    """
    lines = joined_lines(receipts, purchases)
    return lines.join(items.select("barcode", "brandCode"), "barcode", "inner").select(
        "receiptId", "userId", "dateScanned", "barcode", "quantityPurchased", "brandCode"
    )


def brand_variants(items: DataFrame) -> DataFrame:
    """``items`` reduced to (barcode, brandCode, variants): how many items rows carry that pair."""
    return (
        items.filter(F.col("barcode").isNotNull())
        .groupBy("barcode", "brandCode")
        .agg(F.count(F.lit(1)).alias("variants"))
    )


def barcode_month_units(receipts: DataFrame, purchases: DataFrame, month: Column, row_filter: Column | None = None) -> DataFrame:
    """Per (barcode, month): units ``q`` (NULL if all NULL) and joined lines ``n``; lines without barcode or month are dropped."""
    r = receipts.select(*JOIN_KEYS, "dateScanned")
    p = purchases.select(*JOIN_KEYS, "barcode", "quantityPurchased").filter(F.col("barcode").isNotNull())
    if row_filter is not None:
        r = r.filter(row_filter)
    lines = r.join(p, JOIN_KEYS, "inner").select("barcode", "quantityPurchased", month.alias("month"))
    return (
        lines.filter(F.col("month").isNotNull())
        .groupBy("barcode", "month")
        .agg(F.sum("quantityPurchased").alias("q"), F.count(F.lit(1)).alias("n"))
    )


def brand_month_units(
    receipts: DataFrame,
    purchases: DataFrame,
    items: DataFrame,
    month: Column,
    row_filter: Column | None = None,
) -> DataFrame:
    """Per (brandCode, month): units (sum of quantityPurchased, NULL if all NULL) and joined lines.

    ``month`` is an expression over the joined line (``dateScanned`` or
    ``purchaseDate``); lines where it is NULL are dropped.  Lines are summed
    per (barcode, month) before the items join, which is exact because the
    items side only multiplies each line by its variant count.
    """
    return (
        barcode_month_units(receipts, purchases, month, row_filter)
        .join(brand_variants(items), "barcode", "inner")
        .groupBy("brandCode", "month")
        .agg(
            F.sum(F.col("q") * F.col("variants")).cast("bigint").alias("units"),
            F.sum(F.col("n") * F.col("variants")).cast("bigint").alias("lines"),
        )
    )


def rank_in_month(units: DataFrame, count_col: str = "monthly_purchase_cnt") -> DataFrame:
    """Adds ``rank``: 1 + groups in the month with a strictly greater count; NULL counts rank last and tie."""
    w = Window.partitionBy("month").orderBy(F.col(count_col).desc_nulls_last())
    return units.withColumn("rank", F.rank().over(w).cast("bigint"))


def monthly_brand_ranking(
    receipts: DataFrame,
    purchases: DataFrame,
    items: DataFrame,
    start: str = "2021-01-01",
    end: str = "2021-03-01",
) -> DataFrame:
    """Units per brand and scan month of the window, with each group's rank within its month."""
    units = brand_month_units(
        receipts,
        purchases,
        items,
        month_year_label(F.col("dateScanned")),
        row_filter=in_window(F.col("dateScanned"), start, end),
    )
    ranked = rank_in_month(units.select("brandCode", "month", F.col("units").alias("monthly_purchase_cnt")))
    return ranked


def _top_n(ranked: DataFrame, n: int) -> DataFrame:
    return ranked.filter(F.col("rank") <= F.lit(_check_n(n)))


def top_brands_by_month(
    receipts: DataFrame,
    purchases: DataFrame,
    items: DataFrame,
    n: int = 5,
    start: str = "2021-01-01",
    end: str = "2021-03-01",
) -> DataFrame:
    """The brands with the most units in each scan month of the window; ties at the cut are kept.

    ``n`` must be an integer; n = 0 gives no rows.  Brand totals count each
    items row of a barcode, so a barcode listed under k variants counts k
    times, exactly as the line-level join would.
    """
    ranked = monthly_brand_ranking(receipts, purchases, items, start, end)
    return _top_n(ranked, n).select("brandCode", "month", "monthly_purchase_cnt")


def brand_units_by_scan_month(receipts: DataFrame, purchases: DataFrame, items: DataFrame) -> DataFrame:
    """Units and joined lines per brand and calendar scan month ("yyyy-MM") over the whole history."""
    units = brand_month_units(receipts, purchases, items, year_month_label(F.col("dateScanned")))
    return units.select("brandCode", F.col("month").alias("scan_month"), "units", "lines")


def top_brands_all_months(receipts: DataFrame, purchases: DataFrame, items: DataFrame, n: int = 5) -> DataFrame:
    """Top-n brands by units in every calendar scan month ("MM-yyyy") present in the data."""
    units = brand_month_units(receipts, purchases, items, month_year_label(F.col("dateScanned")))
    ranked = rank_in_month(units.select("brandCode", "month", F.col("units").alias("monthly_purchase_cnt")))
    return _top_n(ranked, n)


def top_brands_by_purchase_month(
    receipts: DataFrame, purchases: DataFrame, items: DataFrame, n: int = 5
) -> DataFrame:
    """Top-n brands by units in each calendar month of purchase ("MM-yyyy"), the coverage report's basis."""
    units = brand_month_units(receipts, purchases, items, month_year_label(F.col("purchaseDate")))
    ranked = rank_in_month(units.select("brandCode", "month", F.col("units").alias("monthly_purchase_cnt")))
    return _top_n(ranked, n)


def brand_units_month_over_month(brand_units: DataFrame) -> DataFrame:
    """Each (brandCode, scan_month) row beside the brand's units in the calendar month just before.

    A brand's row before counts only if it is of the adjacent month, so a gap
    month gives NULL rather than bridging to an older one.  NULL brandCode is
    its own brand.
    """
    month = month_index(F.to_date(F.concat("scan_month", F.lit("-01"))))
    by_month = Window.partitionBy("brandCode").orderBy(month)
    previous = F.when(F.lag(month).over(by_month) == month - 1, F.lag("units").over(by_month))
    return brand_units.select(
        "brandCode", "scan_month", "units", previous.alias("prev_units"), (F.col("units") - previous).alias("change")
    )


def brand_units_by_company(
    receipts: DataFrame, purchases: DataFrame, items: DataFrame, brand_docs: DataFrame
) -> DataFrame:
    """Units per owning packaged-goods company and scan month, through the brand code on items rows.

    A joined line counts in full for each distinct company (``cpg_id``) of
    the brand documents with exactly its brandCode; a line with no company
    counts once under NULL.  ``brands`` counts distinct non-NULL codes.
    """
    lines = joined_lines(receipts, purchases).filter(F.col("barcode").isNotNull())
    per_barcode = lines.groupBy("barcode", year_month_label(F.col("dateScanned")).alias("scan_month")).agg(
        F.sum("quantityPurchased").alias("q"), F.count(F.lit(1)).alias("n")
    )
    per_brand = (
        per_barcode.join(brand_variants(items), "barcode", "inner")
        .groupBy("brandCode", "scan_month")
        .agg(
            F.sum(F.col("q") * F.col("variants")).alias("q"),
            F.sum(F.col("n") * F.col("variants")).alias("n"),
        )
    )
    companies = (
        brand_docs.filter(F.col("brandCode").isNotNull() & F.col("cpg_id").isNotNull())
        .select(F.col("brandCode").alias("_code"), F.col("cpg_id").alias("company_id"))
        .distinct()
    )
    with_company = per_brand.join(companies, per_brand["brandCode"] == companies["_code"], "left")
    return with_company.groupBy("company_id", "scan_month").agg(
        F.sum("q").cast("bigint").alias("units"),
        F.sum("n").cast("bigint").alias("lines"),
        F.count_distinct("brandCode").alias("brands"),
    )


def purchase_months(purchases: DataFrame) -> DataFrame:
    """Purchase lines with four-digit year and two-digit month of purchaseDate as text (NULL when undated)."""
    d = F.col("purchaseDate")
    return purchases.select("barcode", "userId", "purchaseDate", year_label(d).alias("year"), month_label(d).alias("month"))


def _coverage_counts(purchases: DataFrame) -> DataFrame:
    pm = purchase_months(purchases)
    return pm.groupBy("month", "year").agg(
        F.count("barcode").alias("cnt_barcode"),
        F.count_if(F.col("barcode").isNull()).cast("bigint").alias("cnt_no_barcode"),
    )


def barcode_coverage(purchases: DataFrame) -> DataFrame:
    """Lines with and without a barcode per purchase (month, year), for dated months holding both kinds.

    One pass with two conditional counts; the empty string counts as a
    barcode.
    """
    counts = _coverage_counts(purchases.filter(F.col("purchaseDate").isNotNull()))
    return counts.filter((F.col("cnt_barcode") > 0) & (F.col("cnt_no_barcode") > 0))


def barcode_coverage_all_groups(purchases: DataFrame) -> DataFrame:
    """Coverage without the report's filter: every group, the undated one included; counts sum to all lines."""
    return _coverage_counts(purchases)


def missing_barcode_share(purchases: DataFrame) -> DataFrame:
    """One row: all lines, those without barcode, their share, and distinct purchase months covered."""
    d = F.col("purchaseDate")
    return purchases.agg(
        F.count(F.lit(1)).alias("total_lines"),
        F.count_if(F.col("barcode").isNull()).cast("bigint").alias("no_barcode_lines"),
        F.try_divide(F.count_if(F.col("barcode").isNull()).cast("double"), F.count(F.lit(1)).cast("double")).alias(
            "no_barcode_share"
        ),
        F.count_distinct(F.when(d.isNotNull(), year_month_label(d))).alias("months_covered"),
    )


def run_receipt_reports(
    receipts: DataFrame,
    purchases: DataFrame,
    items: DataFrame,
    n: int = 5,
    start: str = "2021-01-01",
    end: str = "2021-03-01",
) -> tuple[DataFrame, DataFrame]:
    """The two headline reports over stored tables: top-n brands per scan month, and barcode coverage."""
    return top_brands_by_month(receipts, purchases, items, n, start, end), barcode_coverage(purchases)


def labelled_reports(top: DataFrame, coverage: DataFrame) -> DataFrame:
    """Both headline reports as rows of one table; columns that a report lacks are NULL."""
    dated = coverage.withColumn("month", F.concat_ws("-", "month", "year")).drop("year")
    rows = top.withColumn("report", F.lit("top_brands")).unionByName(
        dated.withColumn("report", F.lit("barcode_coverage")), allowMissingColumns=True
    )
    return rows.select("report", "month", "brandCode", "monthly_purchase_cnt", "cnt_barcode", "cnt_no_barcode")
