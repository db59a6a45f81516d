"""Awkward documents that every operator must take."""

from __future__ import annotations

import pytest

# Made up for the tests.
LONG = "the quick brown fox " * 15_000
ODD_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "Ünïcode 日本語 текст 🙂 and more"),
    (5, "one"),
    (5, "one"),
    (6, "one"),
    (None, "a row without an id"),
    (None, None),
    (7, LONG),
    (8, "???? !!!! ----"),
]
ODD_SCHEMA = "doc_id long, text string"
# Columns named like the operators' own intermediate ones.
CLASHING = ("id", "key", "fp", "words", "start", "end", "all", "spans", "item", "size", "shard", "seen", "doc", "n", "lang")


def with_clashing_columns(df):
    return df.selectExpr("*", *[f"'x' AS `{c}`" for c in CLASHING])


@pytest.fixture(scope="session")
def odd(spark):
    """Nulls, empty and very long texts, repeated rows, and columns with clashing names."""
    return with_clashing_columns(spark.createDataFrame(ODD_ROWS, ODD_SCHEMA))


@pytest.fixture(scope="session")
def empty(spark):
    return with_clashing_columns(spark.createDataFrame([], ODD_SCHEMA))
