"""Readers for the shopping-rewards exports.

The exports arrive in two shapes:

* flattened Parquet tables -- ``receipt_docs``, ``user_docs`` and
  ``brand_docs`` -- where an object id is its hex text, a date is a bigint of
  epoch milliseconds and each receipt line is the text of one JSON object;
* raw JSON-lines export files (``receipt_jsonl`` holds their lines), in the
  document-store shape: ``{"_id": {"$oid": ...}}``, ``{"$date": ms}`` and
  nested line objects.

:func:`parse_receipt_export_lines` turns the raw shape into the flattened one,
so every table builder works on either.  Paths are always arguments.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfscan.functions.items import whole_number

RECEIPT_DOCS = "receipt_docs"
USER_DOCS = "user_docs"
BRAND_DOCS = "brand_docs"
RECEIPT_JSONL = "receipt_jsonl"

READ_PARTITIONS = "shelfscan.read.partitions"

# Epoch-millisecond date fields of a receipt document.
RECEIPT_DATE_FIELDS = (
    "createDate",
    "dateScanned",
    "finishedDate",
    "modifyDate",
    "pointsAwardedDate",
    "purchaseDate",
)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One Parquet export table under ``base_dir``.

    A table written as one row group is scanned, and its lines parsed, by one
    task.  For such tables set ``shelfscan.read.partitions`` in the session to
    deal the rows to that many tasks; unset, the scan is left as it is.
    """
    table = spark.read.parquet(table_path(base_dir, name))
    partitions = spark.conf.get(READ_PARTITIONS, None)
    return table.repartition(int(partitions)) if partitions else table


def union_exports(*frames: DataFrame) -> DataFrame:
    """Stack export frames whose columns differ, by name; a column missing from one frame is NULL there."""
    if not frames:
        raise ValueError("no frames to union")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def receipt_docs(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, RECEIPT_DOCS)


def user_docs(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, USER_DOCS)


def brand_docs(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, BRAND_DOCS)


def receipt_jsonl(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, RECEIPT_JSONL)


# Schema of the flattened receipt export table (``receipt_docs``), for stream readers.
RECEIPT_DOCS_SCHEMA = T.StructType(
    [
        T.StructField("_id", T.StringType()),
        T.StructField("bonusPointsEarned", T.LongType()),
        T.StructField("bonusPointsEarnedReason", T.StringType()),
        T.StructField("createDate", T.LongType()),
        T.StructField("dateScanned", T.LongType()),
        T.StructField("finishedDate", T.LongType()),
        T.StructField("modifyDate", T.LongType()),
        T.StructField("pointsAwardedDate", T.LongType()),
        T.StructField("pointsEarned", T.StringType()),
        T.StructField("purchaseDate", T.LongType()),
        T.StructField("purchasedItemCount", T.LongType()),
        T.StructField("rewardsReceiptItemList", T.ArrayType(T.StringType())),
        T.StructField("rewardsReceiptStatus", T.StringType()),
        T.StructField("totalSpent", T.StringType()),
        T.StructField("userId", T.StringType()),
        T.StructField("export_batch", T.LongType()),
        T.StructField("exported_at", T.TimestampNTZType()),
    ]
)


# Raw export document, read leniently: numbers and dates as text (converted
# afterwards) and line objects kept as their JSON text.
_DATE = T.StructType([T.StructField("$date", T.StringType())])
RAW_RECEIPT_SCHEMA = T.StructType(
    [
        T.StructField("_id", T.StructType([T.StructField("$oid", T.StringType())])),
        T.StructField("bonusPointsEarned", T.StringType()),
        T.StructField("bonusPointsEarnedReason", T.StringType()),
        *[T.StructField(d, _DATE) for d in RECEIPT_DATE_FIELDS],
        T.StructField("pointsEarned", T.StringType()),
        T.StructField("purchasedItemCount", T.StringType()),
        T.StructField("rewardsReceiptItemList", T.ArrayType(T.StringType())),
        T.StructField("rewardsReceiptStatus", T.StringType()),
        T.StructField("totalSpent", T.StringType()),
        T.StructField("userId", T.StringType()),
        T.StructField("_corrupt", T.StringType()),
    ]
)


# A total written as a bare number, whose digits the JSON reader would rewrite (5.60 as 5.6).
_BARE_TOTAL = r'"totalSpent"\s*:\s*(-?[0-9][0-9.eE+-]*)'


def _date_ms(raw: Column, field: str) -> Column:
    return whole_number(raw.getField(field).getField("$date"))


def parse_receipt_export_lines(
    lines: DataFrame, text_col: str = "line", extra_fields: tuple[str, ...] = ()
) -> tuple[DataFrame, DataFrame]:
    """Parse raw export lines into receipt documents in the flattened shape.

    Returns ``(docs, rejects)``.  Blank lines are skipped.  A line that is not
    a complete JSON document, or has no receipt id, goes to ``rejects`` with a
    ``reason`` instead of failing the load.  A ``userid`` key stands in for a
    missing ``userId``; unknown extra fields are ignored, except those named in
    ``extra_fields``, which are read as text.  Other columns of ``lines`` (such
    as ``export_batch``) are carried along.
    """
    keep = [c for c in lines.columns if c != text_col]
    body = lines.filter(F.col(text_col).rlike(r"(?U)\S"))
    schema = T.StructType([*RAW_RECEIPT_SCHEMA.fields, *[T.StructField(f, T.StringType()) for f in extra_fields]])
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt"}
    # Exploding the parsed line keeps it one parse; a bare from_json would be repeated for each field read from it.
    doc = F.explode(F.transform(F.array(text_col), lambda line: F.from_json(line, schema, options)))
    parsed = body.select(*keep, text_col, doc.alias("doc"))
    d = F.col("doc")
    bad = d.isNull() | d.getField("_corrupt").isNotNull() | d.getField("_id").getField("$oid").isNull()
    docs = parsed.filter(~bad).select(
        d.getField("_id").getField("$oid").alias("_id"),
        whole_number(d.getField("bonusPointsEarned")).alias("bonusPointsEarned"),
        d.getField("bonusPointsEarnedReason").alias("bonusPointsEarnedReason"),
        _date_ms(d, "createDate").alias("createDate"),
        _date_ms(d, "dateScanned").alias("dateScanned"),
        _date_ms(d, "finishedDate").alias("finishedDate"),
        _date_ms(d, "modifyDate").alias("modifyDate"),
        _date_ms(d, "pointsAwardedDate").alias("pointsAwardedDate"),
        d.getField("pointsEarned").alias("pointsEarned"),
        _date_ms(d, "purchaseDate").alias("purchaseDate"),
        whole_number(d.getField("purchasedItemCount")).alias("purchasedItemCount"),
        d.getField("rewardsReceiptItemList").alias("rewardsReceiptItemList"),
        d.getField("rewardsReceiptStatus").alias("rewardsReceiptStatus"),
        F.coalesce(F.nullif(F.regexp_extract(F.col(text_col), _BARE_TOTAL, 1), F.lit("")), d.getField("totalSpent")).alias("totalSpent"),
        F.coalesce(d.getField("userId"), F.get_json_object(F.col(text_col), "$.userid")).alias("userId"),
        *[d.getField(f).alias(f) for f in extra_fields],
        *keep,
    )
    rejects = parsed.filter(bad).select(
        *keep,
        F.col(text_col),
        F.when(d.isNull() | d.getField("_corrupt").isNotNull(), F.lit("malformed_json"))
        .otherwise(F.lit("no_receipt_id"))
        .alias("reason"),
    )
    return docs, rejects


def read_receipt_export_files(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Read JSON-lines receipt export files (one document per line) from ``path``.

    Files are read as text and parsed with :func:`parse_receipt_export_lines`,
    so a last line without a newline still counts and a bad line is rejected
    rather than failing the whole load.
    """
    lines = spark.read.text(path).select(F.col("value").alias("line"), F.input_file_name().alias("file_name"))
    return parse_receipt_export_lines(lines)
