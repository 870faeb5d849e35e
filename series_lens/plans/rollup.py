"""Period totals of the panel beside the index, from which reports over many date ranges are added up.

A roll-up holds the joined panel and index rows summed per territory and *span*: every day, Sunday-based
week and month. A report's range is covered by the whole weeks or months inside it and the single days
at its edges, so what a request joins grows with its number of periods, not of days. The join is on
territory, span and first day together, which also spreads a territory that many requests name.

A roll-up may hold later changes beside the first totals, each with the moment ``since`` when it took effect. A
report as of some moment adds the changes made by then (see ``plans.versions``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from series_lens.functions.dates import period_of
from series_lens.operators.joins import join_daily_index, large_side
from series_lens.plans.report import METRICS, MOVE_TYPE, metric_value
from series_lens.workspace import written

CELL = ["country", "span", "first_day"]
_TOTALS = [*METRICS, "diff", "n_rows", "n_diffs"]


def span_bounds(span: Column, day: Column) -> tuple[Column, Column]:
    """First and last day of the day, week or month that holds ``day``; New Year splits a week."""
    sunday = F.date_sub(day, F.dayofweek(day) - 1)
    new_year, year_end = F.trunc(day, "year"), F.make_date(F.year(day), F.lit(12), F.lit(31))
    first = (F.when(span == "day", day).when(span == "week", F.greatest(sunday, new_year))
             .otherwise(F.trunc(day, "month")))
    last = (F.when(span == "day", day).when(span == "week", F.least(F.date_add(sunday, 6), year_end))
            .otherwise(F.last_day(day)))
    return first, last


def cell_totals(joined: DataFrame, *keys: str) -> DataFrame:
    """Sums per territory and span of daily rows with the panel's measures, ``diff``, ``n_rows`` and ``n_diffs``.

    Single days stay as they are: whoever reads a cell adds its rows up, so only weeks and months are shuffled.
    """
    days = joined.select("country", F.lit("day").alias("span"), F.col("date").alias("first_day"), *keys, *_TOTALS)
    spans = [F.struct(F.lit(s).alias("span"), span_bounds(F.lit(s), F.col("date"))[0].alias("first_day"))
             for s in ("week", "month")]
    longer = joined.select("country", F.inline(F.array(*spans)), *keys, *_TOTALS)
    return days.unionByName(longer.groupBy(*CELL, *keys).agg(*(F.sum(c).alias(c) for c in _TOTALS)))


def joined_days(panel: DataFrame, index: DataFrame) -> DataFrame:
    """Panel rows with the index move of their day, ready for ``cell_totals``; days without an index drop out."""
    return join_daily_index(panel.select("date", "country", *METRICS), index, ["diff"]).select(
        "date", "country", *(F.col(c).cast("double").alias(c) for c in METRICS), F.col("diff").cast(MOVE_TYPE).alias("diff"),
        F.lit(1).alias("n_rows"), F.col("diff").isNotNull().cast("int").alias("n_diffs"))


def report_rollup(panel: DataFrame, index: DataFrame) -> DataFrame:
    """The roll-up of a panel and an index, written once so that any number of reports read it."""
    return written(cell_totals(joined_days(panel, index)), "report-rollup")


def covering_cells(specs: DataFrame, rollup: DataFrame) -> DataFrame:
    """The cells whose totals make up each spec's range, one row per spec, name and cell.

    ``specs`` has ``spec_id, entities, start, end, metric, grain``; other columns are kept.
    """
    held = rollup.where(F.col("span") == "day").agg(F.min("first_day"), F.max("first_day")).first()
    start, end = (F.greatest("start", F.lit(held[0]).cast("date")), F.least("end", F.lit(held[1]).cast("date")))
    if held[0] is None:
        specs = specs.limit(0)
    days = specs.select("*", F.explode(F.when(start <= end, F.sequence(start, end))).alias("day"))
    first, last = span_bounds(F.col("grain"), F.col("day"))
    whole = (first >= F.col("start")) & (last <= F.col("end"))
    # A whole span is named once, at its first day that the roll-up can hold.
    cells = days.where(~whole | (F.col("day") == F.greatest(first, start))).select(
        "*", F.when(whole, F.col("grain")).otherwise("day").alias("span"),
        F.when(whole, first).otherwise(F.col("day")).alias("first_day"))
    return (cells.select(*(c for c in cells.columns if c not in ("entities", "day", "start", "end")),
                         F.explode(F.array_distinct("entities")).alias("country"))
            .where(F.col("country").isNotNull()))


def period_sums(cells: DataFrame, rollup: DataFrame, as_of: str | None = None) -> DataFrame:
    """Metric and index move per spec and period, from the cells that cover its range.

    With ``as_of``, a column of ``cells``, only totals and changes that had taken effect by then count.
    """
    joined = large_side(cells).join(rollup, CELL)
    if as_of:
        joined = joined.where(F.col("since").isNull() | (F.col("since") <= F.col(as_of)))
    period = period_of(F.col("grain"), F.col("first_day")).alias("period")
    return (joined.groupBy("spec_id", "grain", F.year("first_day").alias("year"), period)
            .agg(F.sum(metric_value("metric")).alias("metric"),
                 F.when(F.sum("n_diffs") > 0, F.sum("diff")).alias("index_move"), F.sum("n_rows").alias("n_rows"))
            .where(F.col("n_rows") > 0).drop("n_rows"))
