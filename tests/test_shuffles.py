"""What large tables put into shuffles, sorts and files stays small."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from series_lens.operators.incidence import case_waves
from series_lens.operators.merge import merge_case_updates
from series_lens.operators.panel import one_row_per_key
from series_lens.operators.quality import duplicate_case_keys
from series_lens.sources.tables import CASE_COLUMNS

DAY = dt.date(2021, 3, 1)


def _records(spark, rows):
    """Case records from (dateRep, territory, cases, rate, code); made up for the test."""
    df = spark.createDataFrame(rows, "dateRep string, countriesAndTerritories string, cases long, "
                                     "notification_rate_14d double, geoId string")
    return df.select(*(F.col(c) if c in df.columns else F.lit(None).cast("string").alias(c) for c in CASE_COLUMNS))


def test_repeated_reports_are_told_apart_without_shuffling_full_rows(spark):
    found = duplicate_case_keys(_records(spark, [
        ("01/03/2021", "A", 1, 0.0, None), ("1/3/2021", "A", 1, 0.0, None), ("01/03/2021", "A", 1, 0.0, ""),
        ("01/03/2021", "B", 1, 0.0, "b"), ("01/03/2021", "B", 1, -0.0, "b"), ("01/03/2021", "C", 1, 0.0, "c")]))
    assert sorted(tuple(r) for r in found.collect()) == [(DAY, "A", 3, 3), (DAY, "B", 2, 1)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    grouped = [line for line in plan.splitlines() if "Aggregate [" in line]
    assert grouped and all("geoId" not in line for line in grouped)


def test_landed_rows_are_ranked_without_the_columns_of_updates(spark):
    typed = spark.createDataFrame([(DAY, "A", 1, 0, "Europe"), (DAY, "A", 3, None, "Europe"), (DAY, "B", 5, 1, "Asia")],
                                  "date date, country string, cases long, deaths long, continent string")
    moment = dt.datetime(2021, 4, 1)
    updates = spark.createDataFrame(
        [(DAY, "B", "Asia", None, 2, 7, moment, 1), (DAY, "B", "Asia", 9, 2, 7, moment, 0), (DAY, "N", "Asia", 4, 4, 6, moment, 0)],
        "date date, country string, continent string, cases long, deaths long, doc_id long, fetched_at timestamp, record_pos long")
    merged = merge_case_updates(typed, updates)
    assert sorted(tuple(r) for r in merged.collect()) == [
        (DAY, "A", "Europe", 3, None, None), (DAY, "B", "Asia", None, 2, 7), (DAY, "N", "Asia", 4, 4, 6)]
    plan = merged._jdf.queryExecution().optimizedPlan().toString()
    assert "Union" not in plan


def test_waves_take_their_cases_from_the_incidence_rows(spark):
    days = [DAY + dt.timedelta(k) for k in range(4)]
    rates = spark.createDataFrame([("A", d, 1000, n, n * 100.0, n) for d, n in zip(days, (2, 3, 1, 2))],
                                  "country string, date date, population long, cases_14d long, incidence_14d double, cases long")
    index = spark.createDataFrame([(d, 1) for d in days], "date date, diff int")
    waves = case_waves(rates, index).select("first_date", "days", "cases", "peak_date", F.col("index_move").cast("int"))
    assert sorted(tuple(r) for r in waves.collect()) == [(days[0], 2, 5, days[1], 2), (days[3], 1, 2, days[3], 1)]


def test_repeated_rows_are_ranked_after_the_shuffle_alone(spark):
    rows = spark.createDataFrame([(DAY, "A", 1, "x"), (DAY, "A", 2, "y"), (DAY, None, 1, "z")], "date date, country string, cases long, note string")
    best = one_row_per_key(rows, ["date", "country"], ["cases"], ["note"])
    assert sorted(best.collect(), key=str) == [(DAY, "A", 2, "y"), (DAY, None, 1, "z")]
    plan = best._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1]
    # What comes last in the text runs first.
    assert plan.count("Exchange") == 1 and "Aggregate" not in plan.split("Exchange")[1]
