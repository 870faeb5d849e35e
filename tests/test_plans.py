"""Plan shape of every named job: built-in expressions only, no all-pairs joins, pruned scans."""

from __future__ import annotations

import inspect
import re

import pytest

from series_lens import jobs
from series_lens.operators.panel import build_case_panel
from series_lens.plans.batch import compare_report_batch
from series_lens.sources.tables import read_table, typed_case_rows

JOBS = sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
              if not name.startswith("_") and fn.__module__ == jobs.__name__)
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
             "CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF"]


def _plan(df) -> str:
    qe = df._jdf.queryExecution()
    return qe.executedPlan().toString() + "\n" + qe.optimizedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_plan_has_no_python_and_no_all_pairs_join(spark, root, name):
    df = getattr(jobs, name)(spark, f"{root}/sf0.001")
    plan = _plan(df)
    for marker in FORBIDDEN:
        assert marker not in plan, f"{name} plans {marker}"


def test_case_scans_read_only_needed_columns(spark, root):
    cases = read_table(spark, f"{root}/sf0.001", "case_records")
    plan = _plan(build_case_panel(typed_case_rows(cases)))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas and all("notification_rate_14d" not in s and "geoId" not in s
                           for s in schemas)
    assert "PushedFilters: [IsNotNull(continentExp), EqualTo(continentExp,Europe)" in plan


def test_single_report_broadcasts_only_the_bounded_index(spark, root):
    plan = _plan(jobs.compare_report(spark, f"{root}/sf0.001"))
    assert "BroadcastHashJoin" in plan


@pytest.mark.parametrize("build", ["panel", "index", "batch"])
def test_written_tables_are_planned_without_python_or_all_pairs(spark, root, build):
    tables = f"{root}/sf0.001"
    df = {"panel": lambda: jobs._panel(spark, tables),
          "index": lambda: jobs._index(spark, tables),
          "batch": lambda: compare_report_batch(jobs._panel(spark, tables),
                                                jobs._index(spark, tables),
                                                jobs._requests(spark, tables))}[build]()
    plan = _plan(df)
    for marker in FORBIDDEN:
        assert marker not in plan, f"{build} plans {marker}"
