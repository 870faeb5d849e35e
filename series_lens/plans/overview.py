"""Whole-span views over the serving tables: territory list, calendar, per-territory monthly
reports and the weekly index curve."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from series_lens.functions.dates import day_label, month_label, sunday_week, week_label, year_month
from series_lens.operators.joins import join_daily_index
from series_lens.plans.report import MOVE_TYPE


def running_total(report: DataFrame, column: str, by: list[str] | None = None,
                  order: list[str] | None = None, name: str | None = None) -> DataFrame:
    """Add the running total of ``column`` in ``order`` within each ``by`` group; NULL adds 0.

    Meant for report-sized inputs (one row per period); with ``by`` empty the whole input is one
    ordered series in one task.
    """
    w = Window.orderBy(*(order or ["year", "period"]))
    if by:
        w = Window.partitionBy(*by).orderBy(*(order or ["year", "period"]))
    w = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return report.withColumn(name or f"{column}_running",
                             F.sum(F.coalesce(F.col(column), F.lit(0))).over(w))


def list_territories(panel: DataFrame) -> DataFrame:
    """Distinct territory names of the panel, ascending by code point (Spark compares UTF-8
    bytes, which orders like code points)."""
    return panel.select("country").distinct().orderBy("country")


def period_calendar(typed: DataFrame) -> DataFrame:
    """Each distinct report date with its year, month, day of year, Sunday week and labels."""
    dates = typed.select("date").where(F.col("date").isNotNull()).distinct()
    week = sunday_week("date")
    return dates.select(
        "date", F.year("date").alias("year"), F.month("date").alias("month"),
        F.dayofyear("date").alias("day_of_year"), week.alias("sunday_week"),
        day_label("date").alias("day_label"),
        week_label(week, F.year("date")).alias("week_label"),
        month_label(F.month("date"), F.year("date")).alias("month_label"))


def monthly_reports_all_territories(panel: DataFrame, index: DataFrame) -> DataFrame:
    """Per territory and month: case total, summed index move and the territory's running
    index, over every date that has an index row."""
    joined = join_daily_index(panel.select("date", "country", "cases"), index, ["diff"])
    g = joined.withColumn("of", year_month("date")).groupBy("country", "of.year", "of.month").agg(
        F.sum("cases").alias("metric"), F.sum("diff").alias("index_move"))
    w = (Window.partitionBy("country").orderBy("year", "month")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    running = F.sum(F.coalesce("index_move", F.lit(0).cast(MOVE_TYPE))).over(w)
    return g.select("country", F.col("year").cast("int"), F.col("month").cast("int"),
                    month_label("month", "year").alias("label"),
                    F.col("metric").cast("long"), F.col("index_move").cast(MOVE_TYPE),
                    running.cast(MOVE_TYPE).alias("index_running"))


def index_period_moves(index: DataFrame) -> DataFrame:
    """Weekly index moves and their running total over the whole span.

    The running total is one ordered series, so its window has no partition key; it runs on
    the weekly rows (at most 54 per year), never on daily or raw rows.
    """
    g = index.groupBy(F.year("date").alias("year"), sunday_week("date").alias("week")).agg(
        F.count("*").alias("dates"), F.sum("diff").alias("index_move"))
    w = Window.orderBy("year", "week").rowsBetween(Window.unboundedPreceding,
                                                   Window.currentRow)
    running = F.sum(F.coalesce("index_move", F.lit(0).cast(MOVE_TYPE))).over(w)
    return g.select(F.col("year").cast("int"), F.col("week").cast("int"),
                    week_label("week", "year").alias("label"), F.col("dates").cast("long"),
                    F.col("index_move").cast(MOVE_TYPE),
                    running.cast(MOVE_TYPE).alias("index_running"))
