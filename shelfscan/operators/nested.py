"""Nested-document operators: flatten structs, unwrap extended-JSON wrappers,
and explode receipt lines with their header fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfscan.functions.items import ITEM_FIELDS, parse_items, typed_field

LINES = "rewardsReceiptItemList"


def _is_wrapper(dt: T.DataType, key: str) -> bool:
    return isinstance(dt, T.StructType) and [f.name for f in dt.fields] == [key]


def unwrap_extended_json(df: DataFrame) -> DataFrame:
    """Replace ``{"$oid": x}`` by x and ``{"$date": ms}`` by ms at the top level.

    Exports already flattened pass through unchanged.
    """
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if _is_wrapper(f.dataType, "$oid"):
            c = c.getField("$oid")
        elif _is_wrapper(f.dataType, "$date"):
            c = c.getField("$date")
        cols.append(c.alias(f.name))
    return df.select(*cols)


def _flat_columns(dt: T.StructType, path: list[str], sep: str) -> list[Column]:
    out = []
    for f in dt.fields:
        here = path + [f.name]
        if _is_wrapper(f.dataType, "$oid") or _is_wrapper(f.dataType, "$date"):
            key = f.dataType.fields[0].name
            out.append(_get(here + [key]).alias(sep.join(here)))
        elif isinstance(f.dataType, T.StructType):
            out.extend(_flat_columns(f.dataType, here, sep))
        else:
            out.append(_get(here).alias(sep.join(here)))
    return out


def _get(path: list[str]) -> Column:
    c = F.col(f"`{path[0]}`")
    for p in path[1:]:
        c = c.getField(p)
    return c


def flatten(df: DataFrame, sep: str = "_") -> DataFrame:
    """Flatten nested structs into top-level columns named by their path joined with ``sep``.

    Extended-JSON wrappers (``$oid``, ``$date``) collapse into their parent's
    name.  Arrays stay whole.  A pure projection: no shuffle.
    """
    return df.select(*_flat_columns(df.schema, [], sep))


def explode_lines(docs: DataFrame, header: dict[str, Column], fields: tuple[str, ...] = ITEM_FIELDS) -> DataFrame:
    """One row per receipt line with the chosen line fields and header columns.

    A NULL or empty line list gives no row.  Header columns are taken from the
    document; when a header name equals a line field, the header's value wins
    (even NULL), as in the normalised tables.
    """
    line_fields = tuple(f for f in fields if f not in header)
    exploded = docs.select(*[c.alias(n) for n, c in header.items()], F.explode(parse_items(F.col(LINES), line_fields)).alias("_line"))
    item = F.col("_line")
    return exploded.select(*header.keys(), *[typed_field(item, f).alias(f) for f in line_fields])


def has_lines(docs_col: str = LINES) -> Column:
    """True when the line list is present and non-empty."""
    return F.coalesce(F.size(F.col(docs_col)) > 0, F.lit(False))


def nan_to_null(df: DataFrame) -> DataFrame:
    """Floating-point NaN becomes NULL, so de-duplication treats a missing number like any other NULL."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = F.nanvl(c, F.lit(None).cast(f.dataType))
        cols.append(c.alias(f.name))
    return df.select(*cols)
