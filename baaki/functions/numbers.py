"""Exact decimal ratios with half-up rounding.

Dividing decimals in Spark rounds the quotient to a fixed scale first, and a
second rounding can then land on the wrong side of a half. These helpers work
on whole units (paise, tenths of a percent) and divide only when the division
is exact.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHOLE = "decimal(38,0)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def half_up_units(numerator_units, denominator) -> Column:
    """round_half_up(numerator / denominator) for whole numbers, away from
    zero on a half; null when the denominator is 0 or null."""
    n = _col(numerator_units).cast(WHOLE)
    d = _col(denominator).cast(WHOLE)
    x = F.abs(n) * 2 + F.abs(d)
    y = F.abs(d) * 2
    # floor(x / y) as an exact division of x - (x mod y) by y.
    q = ((x - F.pmod(x, y)) / y).cast(WHOLE)
    sign = (F.signum(n) * F.signum(d)).cast(WHOLE)
    return F.when(d != 0, (sign * q).cast(WHOLE))


def mean_money(total, count) -> Column:
    """Mean of a money sum over a row count, rounded half-up to 2 places;
    0 when there are no rows."""
    units = half_up_units(_col(total) * 100, count)
    return F.coalesce(units / 100, F.lit(0)).cast("decimal(18,2)")


def percent_one_place(part, whole) -> Column:
    """100 * part / whole rounded half-up to one place; 0 when whole is 0."""
    tenths = half_up_units(_col(part) * 1000, whole)
    return F.coalesce(tenths / 10, F.lit(0)).cast("decimal(4,1)")


def ratio_half_up(part, whole, scale: int = 0) -> Column:
    """part / whole rounded half-up to ``scale`` places, for decimals with
    at most two places; null when whole is not positive."""
    factor = 10 ** (scale + 2)
    units = half_up_units(_col(part) * factor, _col(whole) * 100)
    return units / (10**scale)
