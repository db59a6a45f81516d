"""Audits of what the exports lack or hold twice: field completeness, lost barcodes, purchases submitted again.

All of them look at current receipts.  What they need of a receipt's lines is
worked out inside each document first, so choosing the current version
shuffles a few figures instead of the lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscan.functions.dates import epoch_ms_to_ts
from shelfscan.functions.items import ITEM_FIELDS, whole_number
from shelfscan.functions.text import normalize_description
from shelfscan.operators.joins import spread_left_join
from shelfscan.operators.nested import LINES
from shelfscan.operators.versions import current_documents
from shelfscan.plans.clusters import UNINFORMATIVE_DESCRIPTIONS
from shelfscan.plans.receipts import scan_month

EXPORT_FIELDS = ("export_batch", "exported_at")


def _is_empty(docs: DataFrame, field: str) -> Column:
    value, kind = F.col(f"`{field}`"), docs.schema[field].dataType.typeName()
    empty = F.size(value) == 0 if kind == "array" else value == "" if kind == "string" else F.lit(False)
    return F.coalesce(empty, F.lit(False))


def field_completeness(docs: DataFrame) -> DataFrame:
    """``level, field, scan_month, total, missing, empty, filled_share`` over current receipts and their lines.

    ``missing`` counts absent and NULL values, ``empty`` empty text and empty
    lists.  Every field has its row in each month, also where it is never
    filled; a month without lines has none for line fields.
    """
    headers = [c for c in docs.columns if c not in EXPORT_FIELDS]
    lines = F.transform(F.coalesce(F.col(LINES), F.array().cast("array<string>")), lambda x: F.from_json(x, "map<string,string>"))
    fields = F.array(*[F.lit(f) for f in ITEM_FIELDS])

    def in_lines(is_gap) -> Column:
        return F.transform(fields, lambda field: F.size(F.filter("lines", lambda line: is_gap(line[field]))))

    # Choosing versions shuffles two short lists of numbers per document; fields are told by their place in them.
    figures = docs.select(
        "_id",
        "modifyDate",
        "exported_at",
        "dateScanned",
        lines.alias("lines"),
        F.array(*[F.col(f"`{c}`").isNull().cast("int") for c in headers]).alias("missing"),
        F.array(*[_is_empty(docs, c).cast("int") for c in headers]).alias("empty"),
    ).select(
        "_id",
        "modifyDate",
        "exported_at",
        "dateScanned",
        F.size("lines").alias("n_lines"),
        F.concat("missing", in_lines(lambda v: v.isNull())).alias("missing"),
        F.concat("empty", in_lines(lambda v: v == "")).alias("empty"),
    )
    of_line = F.col("place") >= len(headers)
    return (
        current_documents(figures)
        .select(scan_month(F.col("dateScanned")).alias("scan_month"), "n_lines", F.posexplode(F.arrays_zip("missing", "empty")).alias("place", "gaps"))
        .groupBy("place", "scan_month")
        .agg(F.sum(F.when(of_line, F.col("n_lines")).otherwise(1)).alias("total"), *[F.sum(f"gaps.{c}").alias(c) for c in ("missing", "empty")])
        .select(
            F.when(of_line, "line").otherwise("receipt").alias("level"),
            F.get(F.array(*[F.lit(f) for f in (*headers, *ITEM_FIELDS)]), F.col("place")).alias("field"),
            "scan_month",
            "total",
            "missing",
            "empty",
        )
        .filter("total > 0")
        .withColumn("filled_share", (F.col("total") - F.col("missing") - F.col("empty")) / F.col("total"))
    )


def recover_missing_barcodes(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Current lines without a barcode, with the barcode that products of the same description carry.

    ``candidates`` counts the distinct barcodes of such products; only a sole
    candidate is taken as ``recovered_barcode``.  Descriptions compare
    without regard to case, spacing and Unicode form.
    """
    parsed = F.transform(LINES, lambda x: F.from_json(x, "barcode string, partnerItemId string, description string"))
    without = F.transform(
        F.filter(parsed, lambda x: x["barcode"].isNull()),
        lambda x: F.struct(x["partnerItemId"].alias("partnerItemId"), x["description"].alias("description")),
    )
    current = current_documents(docs.select("_id", "modifyDate", "exported_at", without.alias("lines")))
    lines = current.select(F.col("_id").alias("receiptId"), F.inline("lines"))
    known = (
        items.filter("barcode != '' AND description IS NOT NULL")
        .select("barcode", "description")
        .distinct()
        .withColumn("product", normalize_description(F.col("description")))
        .groupBy("product")
        .agg(F.count_distinct("barcode").alias("n"), F.min("barcode").alias("only"))
    )
    product = normalize_description(F.col("description"))
    named = lines.withColumn("product", product).withColumn(
        "product", F.when(~F.col("product").isin(*UNINFORMATIVE_DESCRIPTIONS), F.col("product"))
    )
    return spread_left_join(named, known, "product").select(
        "receiptId",
        "partnerItemId",
        "description",
        F.coalesce("n", F.lit(0)).cast("long").alias("candidates"),
        F.when(F.col("n") == 1, F.col("only")).alias("recovered_barcode"),
    )


def resubmitted_receipts(docs: DataFrame) -> DataFrame:
    """Current receipts whose purchase stands under another receipt id too.

    Purchases are the same if they agree in the UTC day, the total and the
    barcodes, quantities and prices of their lines, in any order.
    ``purchase_id`` is the least receipt id of the purchase.
    """
    line = F.transform(LINES, lambda x: F.from_json(x, "barcode string, quantityPurchased string, finalPrice string"))
    bought = F.transform(
        line,
        lambda x: F.struct(x["barcode"].alias("b"), whole_number(x["quantityPurchased"]).alias("q"), x["finalPrice"].alias("p")),
    )
    # NULL fields are left out of the JSON text, so they differ from empty ones.
    digest = F.unhex(F.sha2(F.to_json(F.sort_array(bought)), 256))
    figures = docs.select(
        "_id", "modifyDate", "exported_at", "userId", "purchaseDate", "totalSpent",
        F.when(F.size(LINES) > 0, digest).alias("lines"),
    )
    kept = current_documents(figures).filter("purchaseDate IS NOT NULL AND totalSpent IS NOT NULL AND lines IS NOT NULL")
    purchase = ["day", "totalSpent", "lines"]
    rows = kept.select(F.col("_id").alias("receiptId"), "userId", F.to_date(epoch_ms_to_ts(F.col("purchaseDate"))).alias("day"), *purchase[1:])
    again = (
        rows.groupBy(*purchase)
        .agg(F.min("receiptId").alias("purchase_id"), F.count(F.lit(1)).alias("receipts"), F.count_distinct("userId").alias("users"))
        .filter("receipts > 1")
    )
    return rows.join(again, purchase).select("receiptId", "purchase_id", "userId", "receipts", "users")
