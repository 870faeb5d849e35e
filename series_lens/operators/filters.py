"""Row filters and projections shared by the jobs.

All are predicates on plain columns, so Spark pushes them into Parquet scans where the column is
stored (region, name) and evaluates them before any shuffle otherwise (derived dates).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from series_lens.operators.joins import small_side


def filter_region(df: DataFrame, value: str = "Europe", column: str = "continent") -> DataFrame:
    """Rows whose region equals ``value`` exactly (case-sensitive, untrimmed); NULLs drop out."""
    return df.where(F.col(column) == F.lit(value))


def exclude_entities(df: DataFrame, names: Iterable[str], column: str = "country") -> DataFrame:
    """Rows whose name is not one of ``names`` (exact match); rows without a name are kept."""
    names = list(names)
    if not names:
        return df
    c = F.col(column)
    return df.where(c.isNull() | ~c.isin(names))


def filter_date_range(df: DataFrame, start, end, column: str = "date") -> DataFrame:
    """Rows dated within ``start..end``, both ends included."""
    return df.where(F.col(column).between(F.lit(start).cast("date"), F.lit(end).cast("date")))


def filter_entities(df: DataFrame, names: Iterable[str] | DataFrame,
                    column: str = "country") -> DataFrame:
    """Rows whose name is listed; a name listed twice does not repeat rows.

    A Python list becomes an ``IN`` predicate; a DataFrame of names (column ``column``) becomes
    a semi-join, broadcast only when its size is checked small.
    """
    if isinstance(names, DataFrame):
        listed = names.select(column).distinct()
        return df.join(small_side(listed), column, "left_semi")
    return df.where(F.col(column).isin(list(dict.fromkeys(names))))
