"""Every query with reference SQL returns exactly what the SQL returns, on several table sets.

The SQL (DuckDB dialect) is written independently of the Spark code: previous days by
self-join, Sunday weeks with ``strftime('%U')``, deduplication with ``row_number``.
"""

from __future__ import annotations

import os

import pytest

from series_lens import jobs
from series_lens.oracles import oracle_queries
from tests.compare import assert_same_rows, duck_rows, parse_json_column, spark_rows

ORACLES = oracle_queries()
FOLDERS = os.environ.get("ORACLE_FOLDERS", "sf0.001,sf0.01,odd").split(",")
ORDERED = {"list_territories", "compare_report", "compare_report_index_once",
           "compare_report_relative", "country_compare_report", "continent_compare_report"}
# Results holding JSON text compare as parsed JSON.
JSON_COLUMNS = {"report_json_series": "series"}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_query_matches_reference_sql(spark, root, folder, name):
    tables = f"{root}/{folder}"
    got_cols, got = spark_rows(getattr(jobs, name)(spark, tables))
    want_cols, want = duck_rows(tables, ORACLES[name])
    if name in JSON_COLUMNS:
        pos = got_cols.index(JSON_COLUMNS[name])
        got, want = parse_json_column(got, pos), parse_json_column(want, pos)
    assert_same_rows(got_cols, got, want_cols, want, ordered=name in ORDERED)
