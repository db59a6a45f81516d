"""Receipt line items: each element of ``rewardsReceiptItemList`` is the text of
one JSON object.  Absent fields read as NULL.

Lines are parsed leniently: every field is first read as text, then the
integer and boolean fields are converted, so a quantity written as ``2``,
``"2"`` or ``2.0`` reads as 2 and a non-integral or unreadable one as NULL.
A malformed element parses to all-NULL fields.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Integer fields of a receipt line.
ITEM_BIGINT_FIELDS = ("quantityPurchased", "userFlaggedQuantity", "originalMetaBriteQuantityPurchased")

# Boolean fields of a receipt line.
ITEM_BOOLEAN_FIELDS = (
    "needsFetchReview",
    "preventTargetGapPoints",
    "userFlaggedNewItem",
    "competitiveProduct",
    "deleted",
)

# All 34 fields of a receipt line, in export order; the rest are text
# (prices and points are decimal text and stay text).
ITEM_FIELDS = (
    "barcode",
    "partnerItemId",
    "description",
    "brandCode",
    "quantityPurchased",
    "finalPrice",
    "itemPrice",
    "discountedItemPrice",
    "priceAfterCoupon",
    "targetPrice",
    "originalFinalPrice",
    "originalMetaBriteItemPrice",
    "pointsEarned",
    "userFlaggedPrice",
    "userFlaggedQuantity",
    "originalMetaBriteQuantityPurchased",
    "needsFetchReview",
    "preventTargetGapPoints",
    "userFlaggedNewItem",
    "competitiveProduct",
    "deleted",
    "userFlaggedBarcode",
    "userFlaggedDescription",
    "needsFetchReviewReason",
    "pointsNotAwardedReason",
    "originalMetaBriteBarcode",
    "originalMetaBriteDescription",
    "originalReceiptItemText",
    "itemNumber",
    "metabriteCampaignId",
    "pointsPayerId",
    "rewardsGroup",
    "rewardsProductPartnerId",
    "competitorRewardsGroup",
)

ITEM_TEXT_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in ITEM_FIELDS])


def item_type(field: str) -> T.DataType:
    if field in ITEM_BIGINT_FIELDS:
        return T.LongType()
    if field in ITEM_BOOLEAN_FIELDS:
        return T.BooleanType()
    return T.StringType()


ITEM_SCHEMA = T.StructType([T.StructField(f, item_type(f)) for f in ITEM_FIELDS])


def whole_number(text: Column) -> Column:
    """Integer value of numeric text such as "2" or "2.0"; NULL if absent, non-numeric or fractional."""
    d = text.try_cast("decimal(38,6)")
    return F.when(d == F.floor(d), d.try_cast("bigint"))


def typed_field(item: Column, field: str) -> Column:
    """One field of a parsed line struct (see :func:`parse_items`), converted to its type."""
    raw = item.getField(field)
    if field in ITEM_BIGINT_FIELDS:
        return whole_number(raw)
    if field in ITEM_BOOLEAN_FIELDS:
        return raw.try_cast("boolean")
    return raw


def parse_items(lines: Column, fields: tuple[str, ...] = ITEM_FIELDS) -> Column:
    """The line list parsed element by element into structs of the requested text fields.

    Parsing inside ``transform`` keeps a single parse per element: field
    accesses on the exploded struct cannot be split into one parse per
    field, as they would be on a bare ``from_json``.
    """
    schema = T.StructType([T.StructField(f, T.StringType()) for f in fields])
    return F.transform(lines, lambda x: F.from_json(x, schema))
