"""Comparison reports: period totals of a case measure beside the basket index move.

A report is defined by a *spec*: date range, metric column, grain and a set of territory names.
One engine answers any number of specs at once; a single report is a batch of one.

Plan shape, per batch:

1. spec-entity pairs (one row per spec and distinct name) join the panel on ``country`` with the
   date range as an extra condition. Batches read the panel from a published table, so both sides
   are shuffled and adaptive execution can split a name that many specs ask for.
2. The joined rows take the day's index move from the index, broadcast when its row count is
   bounded (see ``join_daily_index``); dates without an index row drop out.
3. One grouped aggregation per (spec, year, period), then a running total in a window
   partitioned by spec; a spec has at most one row per period, so windows stay small.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from series_lens.functions.dates import choose_grain, period_label, period_of
from series_lens.functions.keys import metric_name
from series_lens.operators.joins import join_daily_index

REPORT_COLUMNS = ["grain", "year", "period", "label", "metric", "index_move", "index_running"]
MOVE_TYPE = "decimal(38,4)"
METRICS = ("cases", "deaths", "cases_rel_diff", "deaths_rel_diff")


def metric_value(metric) -> F.Column:
    """The panel value a spec's metric names, as double; NULL for an unknown metric."""
    m = metric if isinstance(metric, F.Column) else F.col(metric)
    expr = None
    for name in METRICS:
        expr = (F.when(m == name, F.col(name)) if expr is None
                else expr.when(m == name, F.col(name)))
    return expr.cast("double")


def report_rows(panel: DataFrame, index: DataFrame, pairs: DataFrame,
                index_once: bool = False, index_span_days: int | None = None) -> DataFrame:
    """Report rows for many specs.

    ``pairs``: ``spec_id, country, start, end, metric, grain``, one row per spec and distinct
    name. Returns ``spec_id`` and the report columns; specs whose names or range join no panel
    row give no rows.

    With ``index_once`` the index move of a period sums each date once, however many
    territories joined it; otherwise it sums over joined rows (once per territory).
    """
    p = panel.select("date", F.col("country").alias("_name"), *METRICS)

    asked = ((pairs["country"] == p["_name"]) & (p["date"] >= pairs["start"]) & (p["date"] <= pairs["end"]))
    joined = pairs.join(p, asked).select(
        "spec_id", "grain", "date", metric_value(F.col("metric")).alias("value"))
    joined = join_daily_index(joined, index, ["diff"], span_days=index_span_days)
    period = period_of(F.col("grain"), F.col("date")).alias("period")
    year = F.year("date").alias("year")
    if index_once:
        per_day = joined.groupBy("spec_id", "grain", "date").agg(
            F.sum("value").alias("value"), F.max("diff").alias("diff"))
        grouped = per_day.groupBy("spec_id", "grain", year, period).agg(
            F.sum("value").alias("metric"), F.sum("diff").alias("index_move"))
    else:
        grouped = joined.groupBy("spec_id", "grain", year, period).agg(
            F.sum("value").alias("metric"), F.sum("diff").alias("index_move"))
    return finished_rows(grouped)


def finished_rows(grouped: DataFrame) -> DataFrame:
    """``spec_id`` and the report columns from period totals: adds labels and the running index move."""
    w = (Window.partitionBy("spec_id").orderBy("year", "period")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    running = F.sum(F.coalesce(F.col("index_move"), F.lit(0).cast(MOVE_TYPE))).over(w)
    return grouped.select(
        "spec_id", "grain", F.col("year").cast("int"), F.col("period").cast("int"),
        period_label(F.col("grain"), F.col("year"), F.col("period")).alias("label"),
        F.col("metric").cast("double"), F.col("index_move").cast(MOVE_TYPE),
        running.cast(MOVE_TYPE).alias("index_running"))


def _as_date(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def entity_frame(spark: SparkSession, entities: Iterable[str] | DataFrame) -> DataFrame:
    """Names as a one-column DataFrame ``country``; a DataFrame must have that column."""
    if isinstance(entities, DataFrame):
        return entities.select("country")
    return spark.createDataFrame([(e,) for e in entities], "country string")


def compare_report(panel: DataFrame, index: DataFrame, start, end,
                   entities: Iterable[str] | DataFrame, measure: str = "deaths",
                   relative: bool = False, grain: str | None = None,
                   index_once: bool = False) -> DataFrame:
    """One labelled comparison report, sorted by (year, period).

    ``entities`` is a list of territory names or a DataFrame with a ``country`` column; a name
    listed twice counts once. ``grain`` defaults to the range's own (see ``choose_grain``).
    The index is cut to the range first, which bounds it to one row per day of the range.
    """
    spark = panel.sparkSession
    start, end = _as_date(start), _as_date(end)
    if measure not in ("cases", "deaths"):
        raise ValueError(f"measure must be 'cases' or 'deaths', not {measure!r}")
    g = F.lit(grain) if grain else choose_grain(F.lit(start), F.lit(end))
    names = entity_frame(spark, entities).where(F.col("country").isNotNull()).distinct()
    pairs = names.select(
        F.lit(0).cast("long").alias("spec_id"), "country", F.lit(start).alias("start"),
        F.lit(end).alias("end"),
        metric_name(F.lit(measure), F.lit(relative)).alias("metric"), g.alias("grain"))
    in_range = F.col("date").between(F.lit(start), F.lit(end))
    span = max((end - start).days + 1, 0)
    rows = report_rows(panel.where(in_range), index.where(in_range), pairs,
                       index_once=index_once, index_span_days=span)
    return rows.select(*REPORT_COLUMNS).orderBy("year", "period")
