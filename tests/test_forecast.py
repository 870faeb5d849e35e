"""Weekly forecasts read earlier rows only and beat carrying the last week on."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from series_lens import jobs
from series_lens.operators.incidence import forecast_weekly_cases


def test_forecasts_beat_the_last_week_and_ignore_later_rows(spark, root):
    panel = jobs._panel(spark, f"{root}/sf0.01").cache()
    rows = forecast_weekly_cases(panel, jobs.FORECAST_WEEK, jobs.FIRST_FORECAST).collect()
    cut = dt.date(2021, 6, 2)
    earlier = forecast_weekly_cases(panel.where(F.col("date") < cut), jobs.FORECAST_WEEK, jobs.FIRST_FORECAST).collect()
    known = {(r.country, r.week_start): r.forecast for r in earlier}
    assert all(known[r.country, r.week_start] == r.forecast for r in rows if r.week_start <= cut)

    totals, first = {}, {}
    for r in panel.collect():
        week = dt.date(2021, 12, 1) - dt.timedelta(-((r.date - dt.date(2021, 12, 1)).days // 7) * 7)
        totals[r.country, week] = totals.get((r.country, week), 0) + r.cases
        first[r.country] = min(first.get(r.country, r.date), r.date)
    weeks = [dt.date(2021, 12, 1) - dt.timedelta(7 * k) for k in range(48)]
    assert {(r.country, r.week_start) for r in rows} == {(c, w) for c, d in first.items() for w in weeks if d < w}
    assert len(rows) == len({(r.country, r.week_start) for r in rows}) and all(r.forecast >= 0 for r in rows)
    for r in rows:
        assert r.actual == totals.get((r.country, r.week_start))
        assert r.last_week == totals.get((r.country, r.week_start - dt.timedelta(7)), 0)
    past = [r for r in rows if r.actual is not None]
    assert sum(abs(r.forecast - r.actual) for r in past) < 0.9 * sum(abs(r.last_week - r.actual) for r in past)
