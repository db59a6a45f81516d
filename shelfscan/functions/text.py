"""Text normalisation: US state codes and product descriptions."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Full names of the 50 US states and the District of Columbia, upper-cased, with
# their two-letter postal codes.
US_STATE_CODES = {
    "ALABAMA": "AL",
    "ALASKA": "AK",
    "ARIZONA": "AZ",
    "ARKANSAS": "AR",
    "CALIFORNIA": "CA",
    "COLORADO": "CO",
    "CONNECTICUT": "CT",
    "DELAWARE": "DE",
    "DISTRICT OF COLUMBIA": "DC",
    "FLORIDA": "FL",
    "GEORGIA": "GA",
    "HAWAII": "HI",
    "IDAHO": "ID",
    "ILLINOIS": "IL",
    "INDIANA": "IN",
    "IOWA": "IA",
    "KANSAS": "KS",
    "KENTUCKY": "KY",
    "LOUISIANA": "LA",
    "MAINE": "ME",
    "MARYLAND": "MD",
    "MASSACHUSETTS": "MA",
    "MICHIGAN": "MI",
    "MINNESOTA": "MN",
    "MISSISSIPPI": "MS",
    "MISSOURI": "MO",
    "MONTANA": "MT",
    "NEBRASKA": "NE",
    "NEVADA": "NV",
    "NEW HAMPSHIRE": "NH",
    "NEW JERSEY": "NJ",
    "NEW MEXICO": "NM",
    "NEW YORK": "NY",
    "NORTH CAROLINA": "NC",
    "NORTH DAKOTA": "ND",
    "OHIO": "OH",
    "OKLAHOMA": "OK",
    "OREGON": "OR",
    "PENNSYLVANIA": "PA",
    "RHODE ISLAND": "RI",
    "SOUTH CAROLINA": "SC",
    "SOUTH DAKOTA": "SD",
    "TENNESSEE": "TN",
    "TEXAS": "TX",
    "UTAH": "UT",
    "VERMONT": "VT",
    "VIRGINIA": "VA",
    "WASHINGTON": "WA",
    "WEST VIRGINIA": "WV",
    "WISCONSIN": "WI",
    "WYOMING": "WY",
}


def trimmed(text: Column) -> Column:
    """``text`` without white space of any kind at both ends."""
    return F.regexp_replace(text, r"(?U)^\s+|\s+\z", "")


def state_code(state: Column) -> Column:
    """Trimmed, upper-cased state text; full state names become postal codes; empty gives NULL."""
    up = F.upper(trimmed(state))
    spaced = F.regexp_replace(up, r"\s+", " ")
    names = F.create_map(*[x for kv in US_STATE_CODES.items() for x in map(F.lit, kv)])
    code = F.coalesce(names[spaced], up)
    return F.when(code != "", code)


def _normalizer():
    """The text normaliser, defined inside a function so it is shipped to Python workers by value."""
    import unicodedata

    def normalize_text(s: str | None) -> str | None:
        """NFC, trimmed, white-space runs collapsed to one space, case-folded."""
        if s is None:
            return None
        s = " ".join(unicodedata.normalize("NFC", s).split()).casefold()
        return unicodedata.normalize("NFC", s)

    return normalize_text


normalize_text = _normalizer()


def _description_udf():
    norm = _normalizer()

    def normalize(col: pd.Series) -> pd.Series:
        return col.map(norm, na_action="ignore")

    return F.pandas_udf(normalize, T.StringType())


# Vectorised description normaliser (Spark SQL has no Unicode normalisation).
normalize_description = _description_udf()
