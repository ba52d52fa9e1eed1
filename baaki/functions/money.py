"""Money as text: symbol, sign, digit grouping and two decimals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from baaki.sources.schemas import MONEY

STYLES = ("western", "indian", "plain")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money_text(value, style: str = "western", symbol: str = "₹") -> Column:
    """``₹`` then ``-`` if negative, grouped digits and 2 decimals; null is 0.

    western groups by thousands (1,00,000 is 100,000.00), indian keeps the last
    three digits and then groups by two (1,00,000.00), plain does not group.
    """
    if style not in STYLES:
        raise ValueError(f"unknown money style {style!r}")
    v = F.coalesce(F.round(_col(value).cast(MONEY), 2), F.lit(0).cast(MONEY))
    magnitude = F.abs(v)
    if style == "western":
        digits = F.format_number(magnitude, 2)
    else:
        # Casting decimal(18,2) to text gives plain digits with 2 decimals.
        digits = magnitude.cast("string")
        if style == "indian":
            digits = F.regexp_replace(digits, r"(\d)(?=(\d\d)*\d{3}\.)", "$1,")
    sign = F.when(v < 0, F.lit("-")).otherwise(F.lit(""))
    return F.concat(F.lit(symbol), sign, digits)
