"""Column functions: calendar edges, report grains, labels and request identity."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from series_lens.functions import (
    choose_grain,
    period_label,
    previous_date,
    request_key,
    round_outward,
    sunday_week,
    year_month,
)

D = dt.date


def test_previous_date_and_year_month(spark):
    row = spark.range(1).select(previous_date(F.lit(D(2020, 3, 1))).alias("p"), previous_date(F.lit(D(2020, 1, 3)), 3).alias("q"),
                                year_month(F.lit(D(2020, 12, 31))).alias("m"), previous_date(F.lit(None).cast("date")).alias("n")).first()
    assert (row.p, row.q, tuple(row.m), row.n) == (D(2020, 2, 29), D(2019, 12, 31), (2020, 12), None)


def test_sunday_weeks_at_year_ends(spark):
    cases = {D(2020, 1, 1): 0, D(2020, 12, 31): 52, D(2021, 1, 1): 0, D(2023, 1, 1): 1,
             D(2023, 12, 31): 53}
    df = spark.createDataFrame([(d,) for d in cases], "d date")
    got = {r.d: r.w for r in df.select("d", sunday_week("d").alias("w")).collect()}
    assert got == cases


@settings(max_examples=1, deadline=None)
@given(st.just(None))
def test_sunday_week_equals_strftime_u_on_every_day(spark, _):
    days = spark.sql("SELECT explode(sequence(DATE'1995-01-01', DATE'2031-12-31')) AS d")
    got = {r.d: r.w for r in days.select("d", sunday_week("d").alias("w")).collect()}
    assert all(int(d.strftime("%U")) == w for d, w in got.items())


@pytest.mark.parametrize("start,end,grain,true_grain", [
    ("2020-02-01", "2020-02-28", "day", "day"),
    ("2020-02-01", "2020-02-29", "week", "week"),
    ("2020-01-01", "2020-05-31", "week", "week"),
    ("2020-01-31", "2020-06-01", "month", "month"),
    ("2020-06-01", "2021-03-01", "week", "month"),
])
def test_grain_rules(spark, start, end, grain, true_grain):
    row = spark.range(1).select(
        choose_grain(F.lit(start).cast("date"), F.lit(end).cast("date")).alias("g"),
        choose_grain(F.lit(start).cast("date"), F.lit(end).cast("date"), True).alias("t"),
    ).collect()[0]
    assert (row.g, row.t) == (grain, true_grain)


def test_period_labels(spark):
    row = spark.range(1).select(
        period_label(F.lit("day"), F.lit(2020), F.lit(65)).alias("d"),
        period_label(F.lit("week"), F.lit(2020), F.lit(9)).alias("w"),
        period_label(F.lit("month"), F.lit(2020), F.lit(3)).alias("m"),
        period_label(F.lit("month"), F.lit(2020), F.lit(3), shift_month=True).alias("s"),
    ).collect()[0]
    assert (row.d, row.w, row.m, row.s) == ("05.03.2020", "KW 9 2020", "März 2020", "April 2020")


def test_request_key_ignores_name_order_and_repeats(spark):
    df = spark.createDataFrame(
        [(D(2020, 3, 5), D(2020, 4, 15), None, False, ["b", "a", "b"]),
         (D(2020, 3, 5), D(2020, 4, 15), "deaths", False, ["a", "b"]),
         (D(2020, 3, 5), D(2020, 4, 15), "cases", True, ["B", "a"])],
        "s date, e date, m string, r boolean, n array<string>")
    keys = [r.k for r in df.select(request_key("s", "e", "m", "r", "n",
                                               F.lit("week")).alias("k")).collect()]
    assert keys[0] == keys[1] == "2020-3-5/2020-4-15/deaths/a,b/week"
    assert keys[2] == "2020-3-5/2020-4-15/cases_rel_diff/B,a/week"


def test_round_outward(spark):
    lo, hi = round_outward(F.lit(-5.0), F.lit(93.0))
    row = spark.range(1).select(lo.alias("lo"), hi.alias("hi")).collect()[0]
    assert (row.lo, row.hi) == (-10.0, 100.0)
