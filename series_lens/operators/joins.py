"""Joins against small sides, broadcasting only behind a size check.

The daily index holds at most one row per calendar day. When a date range bounds it, that bound is
proof enough to broadcast; otherwise its row count is checked with one small job (cheap when the
index is materialised) and, beyond the limit, the join stays a shuffled equi-join. Other small sides
(lists of names or symbols) go through the same check. Sides that grow with the data are marked by
``large_side``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest index broadcast to every task: 200,000 days, over five centuries of daily rows.
MAX_BROADCAST_ROWS = 200_000


def is_bounded(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; reads at most ``max_rows + 1``."""
    return df.limit(max_rows + 1).count() <= max_rows


def large_side(df: DataFrame) -> DataFrame:
    """``df`` marked to be joined by a shuffle, never by a broadcast.

    Spark estimates a side by its compressed files and by its rows before lists are exploded, so a side of
    millions of rows can look small enough to be gathered on the driver.
    """
    return df.hint("merge")


def small_side(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS,
               known_rows: int | None = None) -> DataFrame:
    """``df`` marked for broadcast when its size is proven or checked to be small."""
    if known_rows is not None:
        return F.broadcast(df) if known_rows <= max_rows else large_side(df)
    return F.broadcast(df) if is_bounded(df, max_rows) else large_side(df)


def join_daily_index(rows: DataFrame, index: DataFrame, columns: list[str] | None = None,
                     how: str = "inner", span_days: int | None = None) -> DataFrame:
    """Add index columns to ``rows`` by date; an inner join drops dates without an index row.

    ``span_days`` is the number of days the index is known to cover (e.g. a report's range),
    which bounds its row count without running a job.
    """
    cols = columns or ["open", "close", "diff"]
    idx = index.select("date", *cols)
    return rows.join(small_side(idx, known_rows=span_days), "date", how)
