"""Money arithmetic and display text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(12,2)"
MONEY_SUM = "decimal(22,2)"


def money_sum(col: Column | str) -> Column:
    """Exact sum of a money column as ``decimal(22,2)``; nulls add nothing."""
    col = F.col(col) if isinstance(col, str) else col
    return F.sum(col).cast(MONEY_SUM)


def money_text(col: Column | str) -> Column:
    """Display text: rounded half away from zero to two decimals, ',' between
    groups of three digits, '.' as decimal point; null stays null.

    ``format_number`` rounds half to even, so the value is rounded as a
    decimal first (``round`` on decimals is half up)."""
    col = F.col(col) if isinstance(col, str) else col
    return F.format_number(F.round(col.cast("decimal(38,6)"), 2), 2)
