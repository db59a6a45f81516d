"""Purchase lines for the companies whose brands were bought, without revealing the buyers.

A buyer's name is a keyed digest (HMAC-SHA256) of the user id that differs from company to
company: it can't be derived without the secret, and two companies can't match
their data.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscan.operators.nested import LINES, explode_lines
from shelfscan.operators.versions import current_documents
from shelfscan.plans.receipts import scan_month
from shelfscan.sources.storage import new_version

SHARED_FIELDS = ("brandCode", "barcode", "quantityPurchased", "finalPrice")
HMAC_BLOCK = 64


def keyed_digest(message: Column, secret: str) -> Column:
    """HMAC-SHA256 of a string column, in hexadecimal digits."""
    key = secret.encode()
    if len(key) > HMAC_BLOCK:
        key = hashlib.sha256(key).digest()
    inner, outer = (F.lit(bytes(b ^ pad for b in key.ljust(HMAC_BLOCK, b"\0"))) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, message.cast("binary")), 256))), 256)


def company_purchases(docs: DataFrame, brands: DataFrame, secret: str) -> DataFrame:
    """One row per line of a current receipt and company that owns the line's brand code.

    Repeated lines stay; lines whose code no company owns are left out.  ``buyer`` is
    NULL for a receipt without a user.  The secret stands in the query's plan, so
    keep event logs as safe as the secret itself.
    """
    if not secret:
        raise ValueError("a secret is needed to hide the buyers")
    used = docs.select("_id", "modifyDate", "exported_at", "userId", "purchaseDate", LINES)
    header = {"userId": F.col("userId"), "purchase_month": scan_month(F.col("purchaseDate"))}
    lines = explode_lines(current_documents(used), header, SHARED_FIELDS).filter("brandCode IS NOT NULL")
    owners = brands.select("brandCode", F.col("cpg_id").alias("company_id")).dropna().distinct()
    # The company's own digest has a fixed length, so no two pairs of company and user read alike.
    buyer = keyed_digest(F.concat(F.sha2("company_id", 256), F.col("userId")), secret)
    return lines.join(owners, "brandCode").select(
        "company_id", buyer.alias("buyer"), "purchase_month", *SHARED_FIELDS
    )


def write_extracts(spark: SparkSession, purchases: DataFrame, target: str, name: str = "company_purchases") -> DataFrame:
    """Store a folder for each company under ``target``, holding only its own rows, and return all of them.

    Companies with many rows get several files, written by several tasks.
    """
    path = new_version(spark, target, name)
    cut = purchases.withColumn("company", F.col("company_id")).hint("rebalance", F.col("company"))
    cut.write.partitionBy("company").parquet(path)
    return spark.read.schema(purchases.schema).parquet(path).select(*purchases.columns)
