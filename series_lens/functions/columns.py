"""Small helpers shared by the column functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(c) -> Column:
    """Accept a column name or a ``Column``."""
    return c if isinstance(c, Column) else F.col(c)


def relative_change(cur, prev) -> Column:
    """``(cur - prev) / prev`` as a fraction; NULL for a NULL value or a zero divisor."""
    cur, prev = as_column(cur), as_column(prev)
    return F.try_divide((cur - prev).cast("double"), prev.cast("double"))


def intraday_move(open_, close) -> Column:
    """Signed ``close - open``; NULL when either side is NULL."""
    return as_column(close) - as_column(open_)


def round_outward(lo, hi, step: int = 10):
    """Widen ``(lo, hi)`` to multiples of ``step``: floor for the low end, ceil for the high."""
    lo, hi = as_column(lo).cast("double"), as_column(hi).cast("double")
    return ((F.floor(lo / step) * step).cast("double"),
            (F.ceil(hi / step) * step).cast("double"))
