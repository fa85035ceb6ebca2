"""Calendar helpers over wall-clock (zone-less) invoice times.

Invoice times are ``timestamp_ntz``. ``date_trunc`` would turn them into
session-zone timestamps, so months are taken from the calendar date instead.
``months_between`` is fractional; cohort periods count whole calendar months
(31 January to 1 February is one), so they use year and month arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(ts: Column) -> Column:
    """First day of the calendar month of a timestamp or date, as a date."""
    return F.trunc(F.to_date(ts), "month")


def calendar_month_diff(later: Column, earlier: Column) -> Column:
    """Whole calendar months from ``earlier`` to ``later`` (dates or timestamps)."""
    return ((F.year(later) - F.year(earlier)) * 12 + (F.month(later) - F.month(earlier))).cast("int")
