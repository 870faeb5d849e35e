"""Totals over the daily case rows: by week, by continent, cumulative, latest status, and
roll-ups of territories to their parent country.

All take ``daily`` rows unique per (date, country) unless stated otherwise. Sums skip NULLs and are
NULL only when every input is NULL; running totals treat NULL as 0.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from series_lens.functions.columns import relative_change
from series_lens.functions.dates import parse_day_first, sunday_week
from series_lens.operators.panel import one_row_per_key, with_previous_day


def weekly_territory_totals(daily: DataFrame) -> DataFrame:
    """Per territory, calendar year and Sunday week: days reported, case and death sums."""
    return daily.groupBy(
        "country", F.year("date").alias("year"), sunday_week("date").alias("week")
    ).agg(F.count("*").cast("long").alias("days"), F.sum("cases").cast("long").alias("cases"),
          F.sum("deaths").cast("long").alias("deaths"))


def continent_daily_totals(daily: DataFrame) -> DataFrame:
    """Per day and continent (NULL is its own group): territories, case and death sums.

    ``daily`` has one row per (date, country), so counting rows counts distinct territories.
    """
    return daily.groupBy("date", "continent").agg(
        F.count("*").cast("long").alias("territories"),
        F.sum("cases").cast("long").alias("cases"),
        F.sum("deaths").cast("long").alias("deaths"))


def cumulative_cases(daily: DataFrame) -> DataFrame:
    """Each territory-day with its running case and death totals (NULL adds 0).

    The window is partitioned by territory; a territory has at most one row per calendar day,
    so every partition is bounded by the feed's span of days.
    """
    w = (Window.partitionBy("country").orderBy("date")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.select(
        "country", "date", "cases", "deaths",
        F.sum(F.coalesce("cases", F.lit(0))).over(w).cast("long").alias("cumulative_cases"),
        F.sum(F.coalesce("deaths", F.lit(0))).over(w).cast("long").alias("cumulative_deaths"))


def latest_territory_status(daily: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Per territory: latest report, its counts, totals to date and days since it.

    One aggregation: the latest row is ``max(struct(date, cases, deaths))``.
    """
    g = daily.groupBy("country").agg(
        F.max(F.struct("date", "cases", "deaths")).alias("_last"),
        F.sum(F.coalesce("cases", F.lit(0))).alias("cumulative_cases"),
        F.sum(F.coalesce("deaths", F.lit(0))).alias("cumulative_deaths"))
    return g.select(
        "country", F.col("_last.date").alias("last_date"), F.col("_last.cases").alias("cases"),
        F.col("_last.deaths").alias("deaths"),
        F.col("cumulative_cases").cast("long"), F.col("cumulative_deaths").cast("long"),
        F.datediff(F.lit(as_of).cast("date"), F.col("_last.date")).cast("int")
        .alias("days_since_report"))


def country_rollup_panel(case_records: DataFrame) -> DataFrame:
    """Territory rows rolled up to the parent country code per day, with the previous day.

    Repeated (date, territory) reports keep the one with the most cases, then deaths. Per
    (date, code): distinct territories, case and death sums; then the same code's cases on the
    previous calendar day and the relative change. Nothing is filled with 0. The window runs on
    the aggregated rows, one per code and day, so a large country costs one row per day.
    """
    rows = case_records.select(
        parse_day_first("dateRep").alias("date"), "geoId",
        F.col("countryterritoryCode").alias("code"), "cases", "deaths",
    ).where(F.col("date").isNotNull() & F.col("code").isNotNull())
    per_territory = one_row_per_key(rows, ["date", "geoId"], ["cases", "deaths"], ["code"])
    # One row per (date, geoId) remains, so counting geoIds counts distinct territories.
    per_code = per_territory.groupBy("date", "code").agg(
        F.count("geoId").alias("territories"),
        F.sum("cases").alias("cases"), F.sum("deaths").alias("deaths"))
    paired = with_previous_day(per_code, key="code", measures={"cases": "cases_prev"})
    return paired.select(
        "date", "code", F.col("territories").cast("long"), F.col("cases").cast("long"),
        F.col("deaths").cast("long"), F.col("cases_prev").cast("long"),
        relative_change("cases", "cases_prev").alias("cases_rel_diff"))
