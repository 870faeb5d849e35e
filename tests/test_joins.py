"""Sides that grow with the data are shuffled, however small their files look."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from series_lens.operators.basket import weighted_basket_index
from series_lens.plans.rollup import covering_cells, period_sums


def _run_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def test_cells_of_requests_are_never_broadcast(spark):
    days = spark.range(10).select(F.date_add(F.lit("2021-01-03"), F.col("id").cast("int")).alias("first_day"))
    rollup = days.select(F.lit("A").alias("country"), F.lit("day").alias("span"), "first_day", F.lit(2.0).alias("cases"),
                         *(F.lit(0.0).alias(c) for c in ("deaths", "cases_rel_diff", "deaths_rel_diff")),
                         F.lit(1).alias("diff"), F.lit(1).alias("n_rows"), F.lit(1).alias("n_diffs"))
    specs = spark.createDataFrame([(1, ["A"], dt.date(2021, 1, 4), dt.date(2021, 1, 6), "cases", "day")],
                                  "spec_id long, entities array<string>, start date, end date, metric string, grain string")
    sums = period_sums(covering_cells(specs, rollup), rollup)
    assert "Broadcast" not in _run_plan(sums)
    assert sorted(r.metric for r in sums.collect()) == [2.0, 2.0, 2.0]


def test_weights_are_never_broadcast(spark):
    days = [dt.date(2021, 1, d) for d in (4, 5)]
    quotes = spark.createDataFrame([(d, "S", p) for d, p in zip(days, (10, 11))], "date date, share string, close int")
    weights = spark.createDataFrame([(d, "S", 1.0) for d in days], "Date date, Share string, Weight double")
    index = weighted_basket_index(quotes, weights)
    # Only the list of days is small for certain.
    assert _run_plan(index).count("BroadcastHashJoin") == 1
    assert [round(r.level) for r in index.collect()] == [110]
