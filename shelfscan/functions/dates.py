"""Date expressions for epoch-millisecond fields.

Every date in the exports is a bigint of milliseconds since 1970-01-01 UTC.
Converting it with ``timestamp_add`` onto a zone-less epoch literal keeps the
milliseconds and gives the same wall-clock value in any session time zone,
which a cast through ``timestamp_millis`` would not.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def epoch_ms_to_ts(ms: Column | str) -> Column:
    """Epoch milliseconds to a zone-less (``timestamp_ntz``) UTC timestamp; NULL stays NULL."""
    c = F.col(ms) if isinstance(ms, str) else ms
    return F.timestamp_add("MILLISECOND", c, _epoch())


def null_ts() -> Column:
    """A typed NULL ``timestamp_ntz`` for date fields absent from an input."""
    return F.lit(None).cast("timestamp_ntz")


def _pad(c: Column, n: int) -> Column:
    return F.lpad(c.cast("string"), n, "0")


def month_label(ts: Column) -> Column:
    """Two-digit month of a timestamp as text, "01" to "12"."""
    return _pad(F.month(ts), 2)


def year_label(ts: Column) -> Column:
    """Four-digit year of a timestamp as text."""
    return _pad(F.year(ts), 4)


def month_year_label(ts: Column) -> Column:
    """Calendar month as "MM-yyyy", the label of the brand reports."""
    return F.concat(month_label(ts), F.lit("-"), year_label(ts))


def year_month_label(ts: Column) -> Column:
    """Calendar month as "yyyy-MM", which sorts in time order."""
    return F.concat(year_label(ts), F.lit("-"), month_label(ts))


def month_index(ts: Column) -> Column:
    """Months since year 0, so that calendar-month differences are a subtraction."""
    return F.year(ts) * 12 + F.month(ts) - 1


def date_to_epoch_ms(day: str | _dt.date) -> int:
    """A 'YYYY-MM-DD' date (midnight UTC) as epoch milliseconds."""
    if isinstance(day, str):
        day = _dt.date.fromisoformat(day)
    start = _dt.datetime(day.year, day.month, day.day, tzinfo=_dt.timezone.utc)
    return int(start.timestamp() * 1000)
