"""Case incidence of territories of different size, the waves in it, and a forecast of the coming week.

Windows are partitioned by territory. After repeated reports are merged a territory has at most one row
per calendar day, so a window's size is bounded by the span of the feed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from series_lens.operators.joins import join_daily_index, large_side
from series_lens.workspace import cut_lineage

PERIOD_DAYS, PER_RESIDENTS = 14, 100_000
# A day belongs to a wave from this incidence on.
WAVE_THRESHOLD = 120
# So much of last week's growth is expected to go on; small weeks count as this many cases more.
KEPT_GROWTH, SMALL_WEEK = 0.6, 5


def territory_incidence(daily: DataFrame, case_records: DataFrame, *keep: str) -> DataFrame:
    """``country, date, population, cases_14d, incidence_14d`` for every row of ``daily``, and its columns to keep.

    The window spans calendar days, not rows, so missing days count as 0. A territory's first 13 days have no sum.
    Of several published populations the greatest counts.
    """
    population = (case_records.where((F.col("popData2019") > 0) & F.col("countriesAndTerritories").isNotNull())
                  .groupBy(F.col("countriesAndTerritories").alias("country"))
                  .agg(F.max("popData2019").cast("long").alias("population")))
    of_country = Window.partitionBy("country")
    last_days = of_country.orderBy("day").rangeBetween(1 - PERIOD_DAYS, 0)
    numbered = daily.select("country", "date", *dict.fromkeys(["cases", *keep]), F.unix_date("date").alias("day"))
    started = F.col("day") - F.min("day").over(of_country) >= PERIOD_DAYS - 1
    summed = numbered.select("country", "date", *keep, F.when(started, F.sum(F.coalesce("cases", F.lit(0))).over(last_days))
                             .cast("long").alias("cases_14d"))
    rate = F.col("cases_14d") * PER_RESIDENTS / F.col("population")
    return summed.join(population, "country", "left").select(
        "country", "date", "population", "cases_14d", rate.cast("double").alias("incidence_14d"), *keep)


def case_waves(incidence: DataFrame, index: DataFrame, threshold: int = WAVE_THRESHOLD) -> DataFrame:
    """Every territory's longest unbroken runs of rows with an incidence of at least ``threshold``, beside the index.

    ``incidence`` also holds each day's ``cases``. ``index_move`` sums the index moves of all days from a wave's
    first to its last, also of those without a case row.
    """
    high = F.coalesce(F.col("cases_14d") * PER_RESIDENTS >= threshold * F.col("population"), F.lit(False))
    in_time = Window.partitionBy("country").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Rows of one wave have the same number of lower rows before them. Waves are few, and are read twice.
    waves = cut_lineage(
        incidence.withColumn("high", high).withColumn("lower", F.count_if(~F.col("high")).over(in_time)).where("high")
        .groupBy("country", "lower").agg(
            F.min("date").alias("first_date"), F.max("date").alias("last_date"), F.count("*").alias("days"),
            F.sum(F.coalesce("cases", F.lit(0))).alias("cases"),
            F.max(F.struct("incidence_14d", (-F.unix_date("date")).alias("back"))).alias("peak")))
    days = waves.select("country", "first_date", F.explode(F.sequence("first_date", "last_date")).alias("date"))
    moves = join_daily_index(days, index, ["diff"]).groupBy("country", "first_date").agg(F.sum("diff").alias("index_move"))
    return waves.join(large_side(moves), ["country", "first_date"], "left").select(
        "country", "first_date", "last_date", "days", "cases", F.date_from_unix_date(-F.col("peak.back")).alias("peak_date"),
        F.col("peak.incidence_14d").alias("peak_incidence"), F.col("index_move").cast("decimal(38,4)").alias("index_move"))


def forecast_weekly_cases(panel: DataFrame, coming: str, earliest: str) -> DataFrame:
    """Per territory and week, a forecast of its cases beside the reported ones and those of the week before.

    Weeks start at ``coming`` and every seventh day before, back to ``earliest``. The forecast carries last week's
    total on with a part of its growth over the week before, so it only reads earlier rows.
    """
    last, first = dt.date.fromisoformat(coming), dt.date.fromisoformat(earliest)
    weeks = (last - first).days // 7
    # Week 0 is the coming one, week k starts 7k days before it.
    week = F.ceil(F.datediff(F.lit(last), "date") / 7).cast("int")
    totals = panel.groupBy("country", week.alias("week")).agg(F.sum("cases").alias("cases"))
    begun = totals.groupBy("country").agg(F.max("week").alias("begun"))
    grid = begun.select("country", "begun", F.explode(F.sequence(F.lit(0), F.least(F.lit(weeks + 2), "begun")))
                        .alias("week"))
    in_time = Window.partitionBy("country").orderBy(F.desc("week"))
    filled = grid.join(totals, ["country", "week"], "left").withColumn("total", F.coalesce("cases", F.lit(0)))
    last_week, week_before = (F.greatest(F.lag("total", k).over(in_time), F.lit(0)) for k in (1, 2))
    growth = F.coalesce(F.log((last_week + SMALL_WEEK) / (week_before + SMALL_WEEK)), F.lit(0.0))
    return filled.select(
        "country", F.date_sub(F.lit(last), F.col("week") * 7).alias("week_start"), "week", "begun",
        (last_week * F.exp(KEPT_GROWTH * growth)).alias("forecast"), F.col("cases").alias("actual"),
        F.coalesce(F.lag("total").over(in_time), F.lit(0)).cast("long").alias("last_week"),
    ).where((F.col("week") < F.col("begun")) & (F.col("week") <= weeks)).drop("week", "begun")
