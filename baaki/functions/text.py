"""Text helpers for rendered messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def html_escape(text) -> Column:
    """Escape the five HTML special characters; null stays null."""
    t = _col(text)
    for raw, entity in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#x27;")):
        t = F.replace(t, F.lit(raw), F.lit(entity))
    return t


def non_empty(text) -> Column:
    """Not null and not the empty string."""
    t = _col(text)
    return t.isNotNull() & (t != "")


def date_long(date_col) -> Column:
    """``01 Jun 2025``: day, English month abbreviation, year."""
    return F.date_format(_col(date_col), "dd MMM yyyy")
