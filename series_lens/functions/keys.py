"""Request identity: a canonical key so identical requests can share one computed report."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from series_lens.functions.columns import as_column


def unpadded_date(c) -> Column:
    """``year-month-day`` without zero padding, e.g. 2020-3-5."""
    d = as_column(c)
    return F.concat_ws("-", F.year(d).cast("string"), F.month(d).cast("string"),
                       F.dayofmonth(d).cast("string"))


def metric_name(measure, relative) -> Column:
    """Served column a request reports: ``cases``/``deaths``, ``_rel_diff`` when relative.

    A missing measure means deaths, the form's default.
    """
    m = F.coalesce(as_column(measure), F.lit("deaths"))
    return F.when(F.coalesce(as_column(relative), F.lit(False)),
                  F.concat(m, F.lit("_rel_diff"))).otherwise(m)


def canonical_entities(entities) -> Column:
    """Distinct names sorted by code point and joined by ','; order and repeats do not matter."""
    return F.array_join(F.array_sort(F.array_distinct(as_column(entities))), ",")


def request_key(start, end, measure, relative, entities, grain) -> Column:
    """``start/end/metric/names/grain``; names are case-sensitive and not trimmed."""
    return F.concat_ws("/", unpadded_date(start), unpadded_date(end),
                       metric_name(measure, relative), canonical_entities(entities),
                       as_column(grain))
