"""Worked examples: the panel, the index and reports on small feeds with known answers."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from series_lens.operators.basket import build_basket_index
from series_lens.operators.panel import build_case_panel, expand_counts, previous_day_join
from series_lens.plans.batch import scaled_report_batch, series_bounds
from series_lens.plans.report import compare_report
from series_lens.sources.tables import typed_case_rows, typed_quote_rows
from tests import fixtures

D = dt.date


@pytest.fixture(scope="module")
def served(spark):
    panel = build_case_panel(typed_case_rows(fixtures.case_records(spark)))
    index = build_basket_index(typed_quote_rows(fixtures.share_quotes(spark)))
    return panel, index


def test_panel_pairs_calendar_days_and_fills_after_ratios(served):
    panel, _ = served
    rows = {(r.date, r.country): r for r in panel.collect()}
    assert len(rows) == 8 and all(c in ("France", "Germany") for _, c in rows)
    fr6 = rows[(D(2020, 3, 6), "France")]
    # the missing count is unknown, so its change is unknown and reads as 0, not -1
    assert (fr6.cases, fr6.cases_prev, fr6.dead_prev, fr6.cases_rel_diff,
            fr6.deaths_rel_diff) == (0, 50, 1, 0.0, 0.0)
    de6 = rows[(D(2020, 3, 6), "Germany")]
    assert (de6.cases_rel_diff, de6.deaths_rel_diff) == (0.5, 0.0)  # zero divisor -> 0
    de7 = rows[(D(2020, 3, 7), "Germany")]
    assert de7.cases_rel_diff == pytest.approx(-0.2) and de7.deaths_rel_diff == 0.5
    de9 = rows[(D(2020, 3, 9), "Germany")]
    assert (de9.cases_prev, de9.dead_prev, de9.cases_rel_diff) == (0, 0, 0.0)  # gap
    de10 = rows[(D(2020, 3, 10), "Germany")]
    assert de10.cases_rel_diff == pytest.approx(-1.05) and de10.deaths_rel_diff == 0.0


def test_index_sums_open_and_close_separately(served):
    _, index = served
    got = {r.date: (r.open, r.close, r.diff) for r in index.collect()}
    assert got == {
        D(2020, 3, 5): (Decimal("150"), Decimal("147.5"), Decimal("-2.5")),
        D(2020, 3, 6): (Decimal("98"), Decimal("147"), Decimal("49")),
        D(2020, 3, 9): (Decimal("147"), Decimal("134"), Decimal("-13")),
        D(2020, 3, 10): (None, Decimal("91"), None),
        D(2020, 3, 11): (Decimal("91"), Decimal("92"), Decimal("1")),
    }
    assert dict(index.dtypes) == {"date": "date", "open": "decimal(28,4)",
                                  "close": "decimal(28,4)", "diff": "decimal(29,4)"}


def _report(served, start, end, **kw):
    panel, index = served
    rows = compare_report(panel, index, start, end, ["France", "Germany", "France"],
                          measure=kw.pop("measure", "cases"), **kw).collect()
    return [(r.grain, r.label, r.metric, r.index_move, r.index_running) for r in rows]


def _dec(x):
    return None if x is None else Decimal(str(x))


def test_day_report(served):
    assert _report(served, "2020-03-05", "2020-03-11") == [
        ("day", "05.03.2020", 150.0, _dec(-5), _dec(-5)),
        ("day", "06.03.2020", 150.0, _dec(98), _dec(93)),
        ("day", "09.03.2020", 280.0, _dec(-26), _dec(67)),
        ("day", "10.03.2020", -10.0, None, _dec(67)),
    ]


def test_week_and_month_reports(served):
    assert _report(served, "2020-03-01", "2020-03-31") == [
        ("week", "KW 9 2020", 300.0, _dec(93), _dec(93)),
        ("week", "KW 10 2020", 270.0, _dec(-26), _dec(67)),
    ]
    assert _report(served, "2020-01-01", "2020-06-30") == [
        ("month", "März 2020", 570.0, _dec(67), _dec(67))]


def test_index_counted_once_per_date(served):
    day = _report(served, "2020-03-05", "2020-03-11", index_once=True)
    assert [m for *_, m, _r in day] == [_dec(-2.5), _dec(49), _dec(-13), None]
    week = _report(served, "2020-03-01", "2020-03-31", index_once=True)
    assert [m for *_, m, _r in week] == [_dec(46.5), _dec(-13)]
    month = _report(served, "2020-01-01", "2020-06-30", index_once=True)
    assert [m for *_, m, _r in month] == [_dec(33.5)]


def test_relative_metric_sums_daily_ratios(served):
    rows = _report(served, "2020-03-01", "2020-03-31", relative=True)
    assert [r[2] for r in rows] == pytest.approx([0.5, -1.05])


def test_bounds_and_scaling_of_the_day_report(served):
    panel, index = served
    rep = compare_report(panel, index, "2020-03-05", "2020-03-11", ["France", "Germany"],
                         measure="cases").withColumn("request_id", F.lit(1).cast("long"))
    b = series_bounds(rep).collect()[0]
    assert (b.metric_min, b.metric_max, b.index_min, b.index_max) == (-10, 280, -10, 100)
    scaled = [(r.scaled_metric, r.scaled_index)
              for r in scaled_report_batch(rep).orderBy("period").collect()]
    assert [s for s, _ in scaled] == pytest.approx([160 / 290, 160 / 290, 1.0, 0.0])
    assert [s for _, s in scaled] == pytest.approx([5 / 110, 103 / 110, 77 / 110, 77 / 110])


def test_one_row_report_has_no_metric_scale(served):
    panel, index = served
    rep = compare_report(panel, index, "2020-03-10", "2020-03-10", ["Germany"],
                         measure="cases").withColumn("request_id", F.lit(7).cast("long"))
    row = scaled_report_batch(rep).collect()[0]
    assert row.scaled_metric is None


def test_unknown_names_and_reversed_range_give_no_rows(served):
    panel, index = served
    assert compare_report(panel, index, "2020-03-01", "2020-03-31", ["germany", "Atlantis"],
                          measure="cases").count() == 0
    assert compare_report(panel, index, "2020-03-31", "2020-03-01", ["Germany"],
                          measure="cases").count() == 0


def test_previous_day_join_multiplies_repeated_rows(spark):
    rows = fixtures.CASES + [("05/03/2020", 100, 0, "Germany", "Europe")]
    joined = previous_day_join(typed_case_rows(fixtures.case_records(spark, rows)))
    de6 = joined.where((F.col("country") == "Germany") & (F.col("date") == D(2020, 3, 6)))
    assert de6.count() == 2
    fr5 = joined.where((F.col("country") == "France") & (F.col("date") == D(2020, 3, 5)))
    assert [(r.cases_prev, r.dead_prev) for r in fr5.collect()] == [(None, None)]


def test_repeated_day_keeps_most_cases_then_most_deaths(spark):
    rows = [("05/03/2020", 10, 1, "Germany", "Europe"),
            ("05/03/2020", 12, 0, "Germany", "Europe"),
            ("05/03/2020", 12, 3, "Germany", "Europe"),
            ("05/03/2020", None, 9, "Germany", "Europe")]
    panel = build_case_panel(typed_case_rows(fixtures.case_records(spark, rows)))
    assert [(r.cases, r.deaths) for r in panel.collect()] == [(12, 3)]


def test_broken_dates_read_as_null_without_error(spark):
    rows = [("31/02/2020", 1, 0, "Germany", "Europe"), ("2020-03-05", 1, 0, "Germany", "Europe"),
            ("5/3/2020", 1, 0, "Germany", "Europe"), ("", 1, 0, "Germany", "Europe"),
            ("00/00/0000", 1, 0, "Germany", "Europe"), ("n/a", 1, 0, "Germany", "Europe")]
    dates = [r.date for r in typed_case_rows(fixtures.case_records(spark, rows)).collect()]
    assert dates == [None, None, D(2020, 3, 5), None, None, None]


def test_expand_counts_spreads_large_groups(spark):
    df = spark.createDataFrame([("a", "x", 3), ("b", "y", 25), ("c", "z", 1)],
                               "k string, v string, n long")
    got = expand_counts(df, "n", chunk_rows=10).groupBy("k").count()
    assert {r.k: r["count"] for r in got.collect()} == {"a": 3, "b": 25, "c": 1}


def test_previous_day_join_with_many_copies(spark):
    rows = [("05/03/2020", 1, 0, "Germany", "Europe")] * 30 + \
        [("06/03/2020", 2, 0, "Germany", "Europe")] * 4
    joined = previous_day_join(typed_case_rows(fixtures.case_records(spark, rows)))
    got = {r.date: r["count"] for r in joined.groupBy("date").count().collect()}
    assert got == {D(2020, 3, 5): 30, D(2020, 3, 6): 120}
