"""The six normalised tables: users, brands, receipts, purchases, items, rewards.

Receipt-derived tables come from one spec each (:class:`TableSpec`): which
header fields each line inherits, which line fields it keeps, and the output
order.  A builder explodes the line list, attaches header columns, converts
the epoch-millisecond dates, projects, and removes whole-row duplicates
(NULL equal to NULL).  Receipts without any line are absent from every
receipt-derived table, ``receipts`` included.

Users and brands are one projection each: unwrap the id, convert the dates,
flatten the rest.  Their duplicates stay.

Every builder is a lazy plan over a DataFrame of documents; paths never
appear here.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscan.functions.dates import epoch_ms_to_ts, null_ts
from shelfscan.functions.items import ITEM_FIELDS, item_type
from shelfscan.operators.nested import LINES, explode_lines, flatten, has_lines, nan_to_null
from shelfscan.sources import exports

TABLE_NAMES = ("users", "brands", "receipts", "purchases", "items", "rewards")


@dataclass(frozen=True)
class TableSpec:
    """How one receipt-derived table is cut from the documents.

    ``header`` maps output names to header fields copied onto each line;
    ``dates`` lists output columns holding epoch milliseconds to convert;
    ``columns`` is the output order.  Line fields are those of ``columns``
    not in ``header``.  ``explode`` is False for tables of one row per
    document (receipt headers).
    """

    name: str
    columns: tuple[str, ...]
    header: dict[str, str] = field(default_factory=dict)
    dates: tuple[str, ...] = ()
    explode: bool = True
    drop_all_null: bool = False


RECEIPTS_SPEC = TableSpec(
    name="receipts",
    columns=(
        "receiptId",
        "userId",
        "purchaseDate",
        "createdDate",
        "finishedDate",
        "dateScanned",
        "modifyDate",
        "pointsAwardedDate",
        "totalSpent",
        "pointsEarned",
        "bonusPointsEarned",
        "purchasedItemCount",
        "rewardsReceiptStatus",
    ),
    header={
        "receiptId": "_id",
        "userId": "userId",
        "purchaseDate": "purchaseDate",
        "createdDate": "createDate",
        "finishedDate": "finishedDate",
        "dateScanned": "dateScanned",
        "modifyDate": "modifyDate",
        "pointsAwardedDate": "pointsAwardedDate",
        "totalSpent": "totalSpent",
        "pointsEarned": "pointsEarned",
        "bonusPointsEarned": "bonusPointsEarned",
        "purchasedItemCount": "purchasedItemCount",
        "rewardsReceiptStatus": "rewardsReceiptStatus",
    },
    dates=("purchaseDate", "createdDate", "finishedDate", "dateScanned", "modifyDate", "pointsAwardedDate"),
    explode=False,
)

PURCHASES_SPEC = TableSpec(
    name="purchases",
    columns=(
        "barcode",
        "userId",
        "receiptId",
        "purchaseDate",
        "finalPrice",
        "itemPrice",
        "needsFetchReview",
        "partnerItemId",
        "preventTargetGapPoints",
        "quantityPurchased",
        "userFlaggedBarcode",
        "userFlaggedNewItem",
        "userFlaggedPrice",
        "userFlaggedQuantity",
        "needsFetchReviewReason",
        "pointsNotAwardedReason",
        "userFlaggedDescription",
        "originalMetaBriteBarcode",
        "originalMetaBriteDescription",
        "discountedItemPrice",
        "originalMetaBriteQuantityPurchased",
        "pointsEarned",
        "targetPrice",
        "originalFinalPrice",
        "originalMetaBriteItemPrice",
        "priceAfterCoupon",
    ),
    header={"receiptId": "_id", "userId": "userId", "purchaseDate": "purchaseDate"},
    dates=("purchaseDate",),
)

ITEMS_SPEC = TableSpec(
    name="items",
    columns=(
        "barcode",
        "description",
        "brandCode",
        "originalReceiptItemText",
        "itemNumber",
        "competitiveProduct",
        "metabriteCampaignId",
    ),
    drop_all_null=True,
)

REWARDS_SPEC = TableSpec(
    name="rewards",
    columns=(
        "barcode",
        "receiptId",
        "pointsPayerId",
        "rewardsGroup",
        "rewardsProductPartnerId",
        "competitorRewardsGroup",
    ),
    header={"receiptId": "_id"},
)

RECEIPT_SPECS = {s.name: s for s in (RECEIPTS_SPEC, PURCHASES_SPEC, ITEMS_SPEC, REWARDS_SPEC)}


def header_column(docs: DataFrame, source: str, out: str, is_date: bool) -> Column:
    if source not in docs.columns:
        # A field absent from every document still gives a typed column.
        return null_ts() if is_date else F.lit(None).cast(item_type(out))
    c = F.col(f"`{source}`")
    return epoch_ms_to_ts(c) if is_date else c


def flat_rows(docs: DataFrame, spec: TableSpec) -> DataFrame:
    """The rows of ``spec``'s table before de-duplication: explode, attach header, convert, project, clean NaN.

    Rows in which every column is NULL are dropped when the spec asks for it.
    """
    header = {out: header_column(docs, src, out, out in spec.dates) for out, src in spec.header.items()}
    if spec.explode:
        line_fields = tuple(c for c in spec.columns if c not in spec.header)
        unknown = [c for c in line_fields if c not in ITEM_FIELDS]
        if unknown:
            raise ValueError(f"{spec.name}: not line fields: {unknown}")
        flat = explode_lines(docs, header, line_fields)
    else:
        flat = docs.filter(has_lines()).select(*[c.alias(n) for n, c in header.items()])
    out = nan_to_null(flat.select(*spec.columns))
    if spec.drop_all_null:
        out = out.na.drop(how="all")
    return out


def normalize(docs: DataFrame, spec: TableSpec) -> DataFrame:
    """Flat, de-duplicated table for ``spec``: :func:`flat_rows`, then distinct.

    Duplicates are removed after projection, so two lines agreeing on all
    output columns count once.  The de-duplication is a hash aggregate with
    a map-side partial step, so repeated documents collapse before the
    shuffle.
    """
    return flat_rows(docs, spec).distinct()


def build_receipts(docs: DataFrame) -> DataFrame:
    """Distinct receipt headers with six converted dates, for receipts with at least one line.

    A receipt re-exported with another ``modifyDate`` or status gives one row
    per distinct version, so ``receiptId`` may repeat.
    """
    return normalize(docs, RECEIPTS_SPEC)


def build_purchases(docs: DataFrame) -> DataFrame:
    """Distinct receipt lines: 23 line fields plus receiptId, userId and purchaseDate of the header.

    ``pointsEarned`` here is the line's own.
    """
    return normalize(docs, PURCHASES_SPEC)


def build_items(docs: DataFrame) -> DataFrame:
    """Every distinct combination of the seven product attributes seen on any line.

    Text compares exactly, so one barcode may have several rows (case,
    spacing, Unicode form or brand code differ).  All-NULL rows are dropped.
    """
    return normalize(docs, ITEMS_SPEC)


def build_rewards(docs: DataFrame) -> DataFrame:
    """Distinct reward attributes per receipt and barcode; lines without reward data still give a row."""
    return normalize(docs, REWARDS_SPEC)


def _rename_and_convert(df: DataFrame, renames: dict[str, str], dates: dict[str, str]) -> DataFrame:
    flat = flatten(df, sep="_")
    cols = []
    used = set()
    for out, src in {**renames, **dates}.items():
        if src in flat.columns:
            c = F.col(f"`{src}`")
            cols.append((epoch_ms_to_ts(c) if out in dates else c).alias(out))
        else:
            cols.append((null_ts() if out in dates else F.lit(None).cast("string")).alias(out))
        used.add(src)
    rest = [F.col(f"`{c}`") for c in flat.columns if c not in used]
    return flat.select(*cols, *rest)


def build_users(user_docs: DataFrame) -> DataFrame:
    """Users: ``userId`` from ``_id``, ``dateCreated`` and ``lastLogin`` converted, other fields as they are.

    One row per input row; identical rows stay.  A pure projection.
    """
    return _rename_and_convert(
        user_docs,
        renames={"userId": "_id"},
        dates={"dateCreated": "createdDate", "lastLogin": "lastLogin"},
    )


def build_brands(brand_docs: DataFrame) -> DataFrame:
    """Brands: ``brandId`` from ``_id``; the company reference as ``cpg_id`` and ``cpg_ref``; the rest as is.

    A nested ``cpg`` struct (``$id``/``$ref``) is flattened to the same two
    columns.  One row per input row; identical rows stay.
    """
    flat = brand_docs
    if "cpg" in brand_docs.columns:
        ref = F.col("cpg")
        flat = brand_docs.withColumns(
            {"cpg_id": ref.getField("$id").getField("$oid"), "cpg_ref": ref.getField("$ref")}
        ).drop("cpg")
    out = _rename_and_convert(flat, renames={"brandId": "_id"}, dates={})
    front = ["brandId"] + [c for c in ("barcode", "brandCode", "category", "categoryCode", "cpg_id", "cpg_ref") if c in out.columns]
    return out.select(*front, *[c for c in out.columns if c not in front])


_RECEIPT_BUILDERS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "receipts": build_receipts,
    "purchases": build_purchases,
    "items": build_items,
    "rewards": build_rewards,
}


def build_table_by_name(spark: SparkSession, name: str, base_dir: str) -> DataFrame:
    """Build one of the six tables chosen by name, ignoring case, from the exports under ``base_dir``.

    An unknown name raises ``ValueError``.
    """
    if not isinstance(name, str):
        raise ValueError(f"table name must be text, got {name!r}")
    key = name.strip().lower()
    if key == "users":
        return build_users(exports.user_docs(spark, base_dir))
    if key == "brands":
        return build_brands(exports.brand_docs(spark, base_dir))
    if key in _RECEIPT_BUILDERS:
        return _RECEIPT_BUILDERS[key](exports.receipt_docs(spark, base_dir))
    raise ValueError(f"unknown table {name!r}; expected one of {', '.join(TABLE_NAMES)}")


__all__ = [
    "LINES",
    "TABLE_NAMES",
    "TableSpec",
    "RECEIPT_SPECS",
    "normalize",
    "build_receipts",
    "build_purchases",
    "build_items",
    "build_rewards",
    "build_users",
    "build_brands",
    "build_table_by_name",
]
