"""Decimal arithmetic with half-up rounding, as stored percentages and hours need."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cadence.functions.text import ColumnOrName, _col


def round_half_up(c: ColumnOrName, scale: int = 2, precision: int = 10) -> Column:
    """Round to ``scale`` places, half away from zero, as ``decimal(precision, scale)``.

    Spark's ``round`` on decimals is half-up; the value is widened first so the
    division feeding it keeps enough digits.
    """
    return F.round(_col(c).cast("decimal(38,12)"), scale).cast(f"decimal({precision},{scale})")


def percent(numerator: ColumnOrName, denominator: ColumnOrName, scale: int | None = 2) -> Column:
    """``100 * numerator / denominator``; NULL when the denominator is 0 or NULL.

    With ``scale`` the result is a half-up rounded decimal; with ``None`` an
    unrounded double.
    """
    num, den = _col(numerator), _col(denominator)
    if scale is None:
        return F.try_divide(num.cast("double") * F.lit(100.0), den.cast("double"))
    exact = F.try_divide(num.cast("decimal(20,0)") * F.lit(100), den.cast("decimal(20,0)"))
    return round_half_up(exact, scale)


def hours_from_minutes(minutes: ColumnOrName, rounded: bool = True) -> Column:
    """Minutes / 60, half-up rounded to ``decimal(10,2)``, or an unrounded double."""
    m = _col(minutes)
    if rounded:
        return round_half_up(m.cast("decimal(20,0)") / F.lit(60), 2)
    return m.cast("double") / F.lit(60.0)
