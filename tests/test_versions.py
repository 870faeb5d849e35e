"""Corrections and past reports equal full recomputation from each state of the panel."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from series_lens import jobs
from series_lens.operators import merge, panel
from series_lens.plans import batch, history, requests, versions
from series_lens.sources import tables
from tests.compare import assert_same_rows, spark_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_corrections_are_the_differences_of_both_answers(spark, root, folder):
    path = f"{root}/{folder}"
    asked, index = jobs._requests(spark, path), jobs._served_index(spark, path)
    answers = [{(r.request_id, r.year, r.period): r for r in batch.compare_report_batch(p, index, asked).collect()}
               for p in (jobs._panel(spark, path), jobs.build_case_panel_merged(spark, path))]
    want = []
    for key in answers[0].keys() | answers[1].keys():
        old, new = (a.get(key) for a in answers)
        if old and new and old.index_move == new.index_move and \
                abs(old.metric - new.metric) <= 1e-9 * max(1, abs(old.metric), abs(new.metric)):
            continue
        some = old or new
        want.append((key[0], some.grain, *key[1:], some.label, old and old.metric, new and new.metric,
                     old and old.index_move, new and new.index_move))
    assert want
    got = jobs.report_corrections(spark, path)
    assert_same_rows(got.columns, [tuple(r) for r in got.collect()], got.columns, want)


def test_past_reports_come_from_the_snapshot_of_their_time(spark, root, scratch):
    path = f"{root}/sf0.001"
    documents, runs = jobs._table(spark, path, tables.FEED_DOCUMENTS), jobs._table(spark, path, "refresh_runs")
    # Move the requests into the weeks in which documents arrived, so that many states are asked for.
    moved = F.timestamp_seconds(F.unix_seconds(F.lit(dt.datetime(2021, 12, 2))) + F.pmod(F.xxhash64("request_id"), F.lit(33 * 86_400)))
    asked = jobs._requests(spark, path).withColumn("submitted_at", moved)
    late = F.date_add("end_date", 400)
    asked = asked.withColumn("end_date", F.when(F.col("request_id") % 2 == 0, late).otherwise(F.col("end_date"))).cache()
    days = spark.range(34).select((F.col("id") + 10**6).alias("run_id"), F.timestamp_seconds(
        F.unix_seconds(F.lit(dt.datetime(2021, 12, 1, 6))) + F.col("id") * 86_400).alias("started_at"))
    runs = runs.unionByName(days.withColumn("published_at", F.col("started_at") + F.expr("interval 20 minutes")))
    typed, index = jobs._typed_cases(spark, path), jobs._served_index(spark, path)
    got = versions.reports_as_served(typed, jobs._updates(spark, path), index, asked, runs, f"{scratch}/reports").cache()

    of_run = {r.request_id: r.run_id for r in requests.report_request_latency(asked, runs).collect()}
    started = {r.run_id: r.started_at for r in runs.collect()}
    chosen = sorted({run for run in of_run.values() if run and run >= 10**6})[::5]
    assert len(chosen) >= 3
    for run in chosen:
        seen = history.document_updates(documents.where(F.col("fetched_at") <= started[run]))
        as_then = panel.case_panel_from_daily(merge.merge_case_updates(typed, seen))
        ids = [i for i, r in of_run.items() if r == run]
        want = batch.compare_report_batch(as_then, index, asked.where(F.col("request_id").isin(ids)))
        assert_same_rows(*spark_rows(got.where(F.col("run_id") == run).drop("run_id", "served_by")), *spark_rows(want))
    by = {r.request_id: r.served_by for r in got.collect()}
    assert all(of_run[i] == of_run[j] and by[j] == j for i, j in by.items())
