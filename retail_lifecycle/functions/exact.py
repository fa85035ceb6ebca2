"""Exact decimal rounding for ratios, means and percentages.

Spark divides decimals to a fixed scale (six places once precision runs out)
and rounds there, so rounding that quotient again to one or two places can
round twice. Doubles round as printed, which differs from exact arithmetic at
ties. Every published ratio in this library is therefore computed in whole
numbers: both sides are scaled to integers held in ``decimal(38,0)``, the
quotient is truncated with an exact remainder, and ties go away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WHOLE = "decimal(38,0)"


def _pow10(n: int) -> Column:
    return F.lit(10**n).cast(f"decimal({n + 1},0)")


def _trunc_div(x: Column, y: Column) -> Column:
    """Integer quotient of two whole decimals, truncated toward zero, exactly."""
    return ((x - x % y) / y).cast(_WHOLE)


def round_ratio(num: Column, den: Column, places: int, scale: int = 0,
                out_type: str | None = None) -> Column:
    """``num / den`` rounded half away from zero to ``places`` decimals.

    ``scale`` is the largest number of decimal places carried by either input
    (0 for counts, 2 for money), so that ``num * 10**scale`` and
    ``den * 10**scale`` are whole. The result is NULL when either input is NULL
    or the denominator is zero.
    """
    a = (num * _pow10(places + scale)).cast(_WHOLE)
    b = (den * _pow10(scale)).cast(_WHOLE)
    # Normalise to a positive denominator.
    a = F.when(b < 0, -a).otherwise(a)
    b = F.abs(b)
    magnitude = _trunc_div(F.abs(a) * 2 + b, b * 2)
    signed = F.when(a < 0, -magnitude).otherwise(magnitude)
    value = signed / _pow10(places) if places else signed
    typed = value.cast(out_type or f"decimal(38,{places})")
    return F.when(b == 0, F.lit(None).cast(out_type or f"decimal(38,{places})")).otherwise(typed)


def percent(part: Column, whole: Column, places: int = 1, scale: int = 0,
            out_type: str = "decimal(12,1)") -> Column:
    """``100 * part / whole`` rounded half away from zero; NULL when ``whole`` is 0."""
    return round_ratio(part * F.lit(100), whole, places, scale, out_type)


def exact_mean(col: Column, places: int, scale: int = 0,
               out_type: str | None = None) -> Column:
    """Aggregate: mean of the non-NULL values, rounded exactly half away from zero."""
    return round_ratio(F.sum(col), F.count(col), places, scale, out_type)


def round_half_away(col: Column, places: int, scale: int,
                    out_type: str | None = None) -> Column:
    """Round a decimal of ``scale`` places to ``places`` places, half away from zero."""
    return round_ratio(col, F.lit(1), places, scale, out_type)
