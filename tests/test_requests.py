"""Request tables: validation, result reuse, and batch answers equal to single reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from series_lens import jobs
from series_lens.operators.basket import build_basket_index
from series_lens.operators.panel import build_case_panel
from series_lens.plans.batch import compare_report_batch, report_json_series
from series_lens.plans.report import compare_report
from series_lens.plans.requests import (
    popular_territories,
    reuse_fresh_reports,
    validate_requests,
)
from series_lens.sources.tables import typed_case_rows, typed_quote_rows
from tests import fixtures
from tests.compare import assert_same_rows, spark_rows

D = dt.date
T0 = dt.datetime(2021, 3, 1, 12, 0, 0)
SCHEMA = ("request_id long, submitted_at timestamp, start_date date, end_date date, "
          "measure string, relative boolean, entities array<string>")


def _requests(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_validation_reasons(spark):
    reqs = _requests(spark, [
        (1, T0, D(2020, 3, 1), None, "cases", False, ["Germany"]),
        (2, T0, D(2020, 3, 1), D(2020, 3, 9), "cases", False, []),
        (3, T0, None, D(2020, 3, 9), None, False, []),
        (4, T0, D(2020, 3, 9), D(2020, 3, 1), None, True, ["nowhere", "nowhere"]),
    ])
    got = {r.request_id: r.reject_reason for r in validate_requests(reqs).collect()}
    assert got == {1: "missing_dates", 2: "no_entities", 3: "missing_dates", 4: None}


def test_reuse_within_lifetime_only(spark):
    same = (D(2020, 3, 1), D(2020, 3, 31), "cases", False)
    reqs = _requests(spark, [
        (10, T0, *same, ["Germany", "France"]),
        (11, T0 + dt.timedelta(seconds=299), *same, ["France", "Germany"]),
        (12, T0 + dt.timedelta(seconds=301), *same, ["Germany", "France"]),
        (13, T0 + dt.timedelta(seconds=500), *same, ["Germany", "France"]),
        (14, T0 + dt.timedelta(seconds=100), D(2020, 3, 1), D(2020, 3, 31), "deaths", False,
         ["Germany"]),
        (15, T0 + dt.timedelta(seconds=5000), *same, ["Germany", "France"]),
    ])
    got = {r.request_id: (r.hit, r.served_by) for r in reuse_fresh_reports(reqs).collect()}
    assert got == {10: (False, 10), 11: (True, 10), 12: (False, 12), 13: (True, 12),
                   14: (False, 14), 15: (False, 15)}


def test_batch_answers_equal_single_reports(spark):
    panel = build_case_panel(typed_case_rows(fixtures.case_records(spark)))
    index = build_basket_index(typed_quote_rows(fixtures.share_quotes(spark)))
    specs = [
        (1, D(2020, 3, 5), D(2020, 3, 11), "cases", False, ["France", "Germany"]),
        (2, D(2020, 3, 1), D(2020, 3, 31), "cases", True, ["Germany", "France", "Germany"]),
        (3, D(2020, 1, 1), D(2020, 6, 30), None, False, ["Germany"]),
        (4, D(2020, 3, 1), D(2020, 3, 31), "cases", True, ["France", "Germany"]),
        (5, D(2020, 3, 31), D(2020, 3, 1), "cases", False, ["Germany"]),
    ]
    reqs = _requests(spark, [(i, T0, s, e, m, r, n) for i, s, e, m, r, n in specs])
    answered = compare_report_batch(panel, index, reqs).cache()
    for i, s, e, m, r, n in specs:
        single = compare_report(panel, index, s, e, n, measure=m or "deaths", relative=r)
        got = answered.where(F.col("request_id") == i).drop("request_id").orderBy(
            "year", "period").collect()
        assert got == single.collect(), f"request {i}"
    assert answered.where(F.col("request_id") == 5).count() == 0
    series = {r.request_id: r.series for r in report_json_series(answered, reqs).collect()}
    assert series[5] == "[]"
    assert series[1].startswith('[{"fieldname":"05.03.2020","corona":150.0,"dax":-5')


def test_saved_report_names_include_coded_territories(spark, root):
    names = {r.country for r in jobs._report_names(spark, f"{root}/sf0.01").collect()}
    assert {"velkarad", "Unknown land 12", "Velkarad"} <= names


def test_stored_reports_answer_like_fresh_ones(spark, root):
    tables = f"{root}/sf0.001"
    answered = jobs.serve_stored_reports(spark, tables)
    assert_same_rows(*spark_rows(answered.drop("served_by")), *spark_rows(jobs.compare_report_batch(spark, tables)))
    served = answered.select("request_id", "served_by").distinct()
    decided = jobs.reuse_fresh_reports(spark, tables).select("request_id", "served_by")
    assert served.count() > 0 and served.exceptAll(decided).isEmpty()


def test_a_batch_scans_the_panel_once(spark, root):
    tables = f"{root}/sf0.001"
    reports = compare_report_batch(jobs.build_case_panel(spark, tables), jobs._served_index(spark, tables),
                                   jobs._requests(spark, tables))
    plan = reports._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("cases_rel_diff#") > 0 and plan.count("parquet") == 1


def test_stored_reports_are_reused_only_while_fresh(spark):
    from series_lens.plans.batch import serve_with_stored_reports, store_reports
    from series_lens.plans.rollup import report_rollup

    panel = build_case_panel(typed_case_rows(fixtures.case_records(spark)))
    index = build_basket_index(typed_quote_rows(fixtures.share_quotes(spark)))
    reqs = _requests(spark, [
        (1, T0, D(2020, 3, 5), D(2020, 3, 11), "cases", False, ["France", "Germany"]),
        (2, T0, D(2020, 3, 1), D(2020, 3, 31), "deaths", False, ["Germany"]),
    ])
    answered = compare_report_batch(panel, index, reqs)
    stored = store_reports(answered.where("request_id = 1"), reqs, "before", T0).cache()
    rollup = report_rollup(panel, index)
    later = _requests(spark, [
        (3, T0, D(2020, 3, 5), D(2020, 3, 11), "cases", False, ["Germany", "France"]),
        (4, T0, D(2020, 3, 1), D(2020, 3, 31), "deaths", False, ["Germany"]),
    ])
    # A report from an earlier snapshot is never served after a refresh.
    for snapshot, age, reused in (("before", 299, True), ("before", 301, False), ("after", 10, False)):
        reused = {3: reused, 4: False}
        got = serve_with_stored_reports(rollup, later, stored, snapshot, T0 + dt.timedelta(seconds=age))
        assert {r.request_id: r.reused for r in got.collect()} == reused
        fresh = compare_report_batch(panel, index, later)
        assert_same_rows(*spark_rows(got.drop("reused")), *spark_rows(fresh))


def test_reuse_across_bucket_edges_and_long_bursts(spark):
    same = (D(2020, 3, 1), D(2020, 3, 31), "cases", False, ["Germany"])
    base = dt.datetime(2021, 3, 1, 12, 4, 59)  # one second before a 300-second boundary
    offsets = [0, 2, 250, 299, 300, 301, 550, 599, 600, 899, 900, 1300, 1301, 1601, 2000]
    reqs = _requests(spark, [(100 + i, base + dt.timedelta(seconds=o), *same)
                             for i, o in enumerate(offsets)])
    got = {r.request_id: (r.hit, r.served_by) for r in reuse_fresh_reports(reqs).collect()}
    want, open_t, open_id = {}, None, None
    for i, o in enumerate(offsets):  # walk the cache by hand
        if open_t is not None and o - open_t < 300:
            want[100 + i] = (True, open_id)
        else:
            open_t, open_id = o, 100 + i
            want[100 + i] = (False, 100 + i)
    assert got == want


def test_a_continuously_requested_report(spark):
    same = (D(2020, 3, 1), D(2020, 3, 31), "cases", False, ["Germany"])
    steps, seconds = [1, 7, 0, 40, 299, 3, 120, 0, 250, 11], 0
    reqs, want, opened = [], {}, None
    for n in range(600):  # made-up requests, never 300 seconds apart, with ties; the cache walked by hand
        seconds += steps[(n * n) % 10]
        reqs.append((n, T0 + dt.timedelta(seconds=seconds), *same))
        if opened is None or seconds - opened[0] >= 300:
            opened = (seconds, n)
        want[n] = (n != opened[1], opened[1])
    got = {r.request_id: (r.hit, r.served_by) for r in reuse_fresh_reports(_requests(spark, reqs)).collect()}
    assert len({by for _, by in want.values()}) > 50 and got == want


def test_popular_names_count_each_request_once(spark):
    reqs = _requests(spark, [
        (1, T0, D(2020, 3, 1), D(2020, 3, 9), None, False, ["A", "A", None, "b"]),
        (2, T0, D(2020, 3, 1), D(2020, 3, 9), None, False, ["A"]),
        (3, T0, None, D(2020, 3, 9), None, False, ["A"]),
    ])
    got = {r.name: r.requests for r in popular_territories(reqs).collect()}
    assert got == {"A": 2, "b": 1}
