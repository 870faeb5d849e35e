"""Approximate aggregates stay within their stated error bounds of brute-force answers."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from series_lens import jobs
from series_lens.functions.dates import sunday_week


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reporting_territories_within_five_percent(spark, root, folder):
    tables = f"{root}/{folder}"
    est = jobs.approx_reporting_territories(spark, tables)
    rows = jobs.typed_case_rows(spark, tables).where("date IS NOT NULL AND country IS NOT NULL")
    exact = rows.groupBy("continent", F.year("date").alias("year"),
                         sunday_week("date").alias("week")).agg(
        F.count_distinct("country").alias("exact"))
    keys = ["continent", "year", "week"]
    joined = est.join(exact, [est[k].eqNullSafe(exact[k]) for k in keys], "full").collect()
    assert len(joined) == est.count() == exact.count()
    for r in joined:
        assert abs(r.territories - r.exact) <= 0.05 * r.exact


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_change_quantiles_rank_error(spark, root, folder):
    tables = f"{root}/{folder}"
    est = {(r.year, r.week): r for r in jobs.approx_change_quantiles(spark, tables).collect()}
    panel = jobs.build_case_panel(spark, tables).where("cases_prev > 0")
    groups = panel.groupBy(F.year("date").alias("year"), sunday_week("date").alias("week")).agg(
        F.sort_array(F.collect_list("cases_rel_diff")).alias("v")).collect()
    assert len(groups) == len(est)
    for g in groups:
        e = est[(g.year, g.week)]
        n = len(g.v)
        assert e.rows == n
        for q, got in ((0.5, e.p50), (0.9, e.p90)):
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(g.v) if x == got]
            assert ranks, f"{got} is not a value of the group"
            assert min(abs(r - exact_rank) for r in ranks) <= 0.01 * n + 1e-9
