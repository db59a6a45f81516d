"""Data-quality reports: copies and versions, orphans, unreadable documents, and
the barcode/brand irregularities that inflate brand totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscan.functions.decimals import is_bad_decimal_text
from shelfscan.functions.items import ITEM_FIELDS
from shelfscan.functions.text import trimmed
from shelfscan.operators.joins import spread_left_join
from shelfscan.operators.nested import LINES, explode_lines, flatten
from shelfscan.plans.tables import build_users

RULES = ("no_user", "no_purchase_date", "no_lines", "bad_total", "bad_line_price")


def flatten_receipt_headers(docs: DataFrame) -> DataFrame:
    """Every receipt document's header fields, one column each, values unchanged; the line list left out."""
    return flatten(docs.drop(LINES), sep="_")


def receipt_rule_flags(docs: DataFrame) -> DataFrame:
    """Each document with ``rules``: the names of the rules it breaks (empty when none).

    no_user, no_purchase_date and no_lines mark documents the reports drop;
    bad_total and bad_line_price mark decimal text that cannot be read.
    """
    lines = F.col(LINES)
    bad_price = F.exists(
        F.coalesce(lines, F.array().cast("array<string>")),
        lambda x: is_bad_decimal_text(F.get_json_object(x, "$.finalPrice")),
    )
    flags = [
        F.when(F.col("userId").isNull(), F.lit("no_user")),
        F.when(F.col("purchaseDate").isNull(), F.lit("no_purchase_date")),
        F.when(F.coalesce(F.size(lines), F.lit(0)) == 0, F.lit("no_lines")),
        F.when(is_bad_decimal_text(F.col("totalSpent")), F.lit("bad_total")),
        F.when(bad_price, F.lit("bad_line_price")),
    ]
    return docs.withColumn("rules", F.filter(F.array(*flags), lambda r: r.isNotNull()))


def quarantine_receipt_docs(docs: DataFrame) -> DataFrame:
    """The documents breaking at least one rule, with the names of their rules."""
    flagged = receipt_rule_flags(docs)
    return flagged.filter(F.size("rules") > 0)


def broken_rules(quarantined: DataFrame) -> DataFrame:
    """Per receipt id and broken rule: how many of the quarantined documents of that id break it."""
    return (
        quarantined.select(F.col("_id").alias("receiptId"), F.explode("rules").alias("rule"))
        .groupBy("receiptId", "rule")
        .agg(F.count(F.lit(1)).alias("documents"))
    )


def duplicate_receipt_docs(docs: DataFrame) -> DataFrame:
    """Receipts exported more than once: copies, distinct document versions and distinct export batches.

    Versions compare every document field (lists element by element, NULL
    equal to NULL) but not ``export_batch`` or ``exported_at``.
    """
    fields = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in ("export_batch", "exported_at")])
    # Only a digest of each document is shuffled, not its lines.
    copies = docs.select("_id", "export_batch", F.unhex(F.sha2(F.to_json(fields), 256)).alias("version"))
    return (
        copies.groupBy("_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("version").alias("versions"),
            F.count_distinct("export_batch").alias("batches"),
        )
        .filter(F.col("copies") >= 2)
        .withColumnRenamed("_id", "receiptId")
    )


def duplicate_user_docs(user_docs: DataFrame) -> DataFrame:
    """User ids exported more than once, with copies and distinct versions (all columns, NULL equal to NULL)."""
    per_version = user_docs.groupBy(*user_docs.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_version.groupBy("_id")
        .agg(F.sum("_n").cast("bigint").alias("copies"), F.count(F.lit(1)).alias("versions"))
        .filter(F.col("copies") >= 2)
        .select(F.col("_id").alias("userId"), "copies", "versions")
    )


def dedupe_user_docs(user_docs: DataFrame) -> DataFrame:
    """The users table with one row per userId: the copy with the latest lastLogin wins (NULL loses)."""
    users = build_users(user_docs)
    rest = [c for c in users.columns if c != "userId"]
    order = F.struct(F.col("lastLogin").isNotNull(), F.col("lastLogin"))
    picked = users.groupBy("userId").agg(F.max_by(F.struct(*rest), order).alias("_v"))
    return picked.select("userId", *[F.col("_v").getField(c).alias(c) for c in rest])


def receipts_without_lines(docs: DataFrame) -> DataFrame:
    """Receipt ids none of whose documents carries a line: documents, and how many had a NULL list."""
    lines = F.col(LINES)
    per_id = docs.groupBy("_id").agg(
        F.max(F.coalesce(F.size(lines), F.lit(0)) > 0).alias("_any"),
        F.count(F.lit(1)).alias("documents"),
        F.count_if(lines.isNull()).cast("bigint").alias("null_lists"),
    )
    return per_id.filter(~F.col("_any")).select(F.col("_id").alias("receiptId"), "documents", "null_lists")


def orphan_receipt_users(docs: DataFrame, user_docs: DataFrame) -> DataFrame:
    """User ids on receipts that match no user document exactly, with their distinct receipt count."""
    known = user_docs.select(F.col("_id").alias("userId")).distinct()
    # Count per user before the anti-join, so the busiest user is one row when it reaches the join.
    per_user = (
        docs.filter(F.col("userId").isNotNull()).groupBy("userId").agg(F.count_distinct("_id").alias("receipts"))
    )
    return per_user.join(known, "userId", "left_anti")


def barcode_variants(items: DataFrame) -> DataFrame:
    """Barcodes with two or more items rows: the row count, distinct brand codes and distinct descriptions."""
    return (
        items.filter(F.col("barcode").isNotNull())
        .groupBy("barcode")
        .agg(
            F.count(F.lit(1)).alias("variants"),
            F.count_distinct("brandCode").alias("brand_codes"),
            F.count_distinct("description").alias("descriptions"),
        )
        .filter(F.col("variants") >= 2)
    )


def unknown_brand_codes(items: DataFrame, brand_docs: DataFrame) -> DataFrame:
    """Items brand codes matching no brand document exactly; near_match when they match trimmed and upper-cased."""
    exact = brand_docs.filter(F.col("brandCode").isNotNull()).select("brandCode").distinct()
    loose = exact.select(F.upper(trimmed(F.col("brandCode"))).alias("_norm")).distinct().withColumn("near_match", F.lit(True))
    unknown = (
        items.filter(F.col("brandCode").isNotNull())
        .groupBy("brandCode")
        .agg(F.count(F.lit(1)).alias("items"))
        .join(exact, "brandCode", "left_anti")
    )
    return (
        unknown.withColumn("_norm", F.upper(trimmed(F.col("brandCode"))))
        .join(loose, "_norm", "left")
        .select("brandCode", "items", F.coalesce("near_match", F.lit(False)).alias("near_match"))
    )


def line_brand_fanout(purchases: DataFrame, items: DataFrame) -> DataFrame:
    """Per purchases barcode: lines, items rows it joins, the rows it adds to that join, and distinct brands."""
    lines = purchases.filter(F.col("barcode").isNotNull()).groupBy("barcode").agg(F.count(F.lit(1)).alias("lines"))
    rows = (
        items.filter(F.col("barcode").isNotNull())
        .groupBy("barcode")
        .agg(F.count(F.lit(1)).alias("item_rows"), F.count_distinct("brandCode").alias("brand_codes"))
    )
    j = lines.join(rows, "barcode", "left")
    return j.select(
        "barcode",
        "lines",
        F.coalesce("item_rows", F.lit(0)).cast("bigint").alias("item_rows"),
        (F.col("lines") * F.coalesce("item_rows", F.lit(0))).cast("bigint").alias("joined_rows"),
        F.coalesce("brand_codes", F.lit(0)).cast("bigint").alias("brand_codes"),
    )


def brand_code_backfill(items: DataFrame) -> DataFrame:
    """Items rows with ``filled_brandCode``: the own code, else the one code the barcode carries elsewhere."""
    single = (
        items.filter(F.col("barcode").isNotNull() & F.col("brandCode").isNotNull())
        .groupBy("barcode")
        .agg(F.count_distinct("brandCode").alias("_k"), F.max("brandCode").alias("_code"))
        .filter(F.col("_k") == 1)
        .select("barcode", "_code")
    )
    j = spread_left_join(items, single, "barcode")
    filled = F.coalesce(F.col("brandCode"), F.col("_code"))
    return j.select(
        *items.columns,
        filled.alias("filled_brandCode"),
        (F.col("brandCode").isNull() & F.col("_code").isNotNull()).alias("filled"),
    )


def items_with_brands(items: DataFrame, brand_docs: DataFrame) -> DataFrame:
    """Items rows paired with every distinct brand document of exactly their brand code (left join)."""
    brands = brand_docs.distinct().select(
        "brandCode",
        F.col("_id").alias("brandId"),
        F.col("name").alias("brand_name"),
        "category",
        "topBrand",
    )
    j = spread_left_join(items, brands, "brandCode")
    return j.select(*items.columns, "brandId", "brand_name", "category", "topBrand")


def barcode_coverage_by_brand(docs: DataFrame) -> DataFrame:
    """Share of distinct receipt lines lacking a barcode, per brand code on the line (exact; NULL a group).

    A line is one element with its receiptId, userId and purchaseDate; lines
    equal in all of these count once.
    """
    header = {"_receiptId": F.col("_id"), "_userId": F.col("userId"), "_purchaseDate": F.col("purchaseDate")}
    lines = explode_lines(docs, header, ITEM_FIELDS).distinct()
    return lines.groupBy("brandCode").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("barcode").isNull()).cast("bigint").alias("no_barcode_lines"),
        (F.count_if(F.col("barcode").isNull()) / F.count(F.lit(1))).alias("no_barcode_share"),
    )


def rewards_partner_summary(rewards: DataFrame) -> DataFrame:
    """Per points payer and rewards group: rewards rows, distinct receipts and distinct barcodes."""
    return rewards.groupBy("pointsPayerId", "rewardsGroup").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("receiptId").alias("receipts"),
        F.count_distinct("barcode").alias("barcodes"),
    )
