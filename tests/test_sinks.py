"""Sinks: result folders, landings, SQL export and snapshot publishing."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from series_lens.operators.basket import build_basket_index
from series_lens.operators.panel import build_case_panel
from series_lens.plans import refresh
from series_lens.sources.delimited import read_landed_cases, write_landing
from series_lens.sources.tables import read_table, typed_case_rows, typed_quote_rows
from series_lens.sources.versions import published_versions, resolve
from tests import fixtures
from tests.compare import assert_same_rows, spark_rows


@pytest.fixture(scope="module")
def served(spark, root):
    tables = f"{root}/sf0.001"
    panel = build_case_panel(typed_case_rows(read_table(spark, tables, "case_records")))
    index = build_basket_index(typed_quote_rows(read_table(spark, tables, "share_quotes")))
    return panel.cache(), index.cache()


def _parts(spark, path):
    current = resolve(spark, path)
    return [f for f in os.listdir(current) if f.startswith("part-")]


def test_result_folders_round_trip(spark, served, scratch):
    panel, index = served
    for _ in range(2):  # writing again replaces what readers see, deleting nothing
        refresh.write_result_folders(panel, index, f"{scratch}/corona", f"{scratch}/dax",
                                     panel_parts=3)
    assert len(published_versions(spark, f"{scratch}/corona")) == 2
    assert len(_parts(spark, f"{scratch}/corona")) >= 3
    assert len(_parts(spark, f"{scratch}/dax")) == 1
    back = refresh.read_panel_result(spark, f"{scratch}/corona")
    assert_same_rows(*spark_rows(back), *spark_rows(panel))
    dates = [r.date for r in refresh.read_index_result(spark, f"{scratch}/dax").collect()]
    assert dates == sorted(dates) and len(dates) == index.count()


def test_landing_keeps_non_ascii_names_and_binds_by_header(spark, scratch):
    rows = [("05/03/2020", 1, None, "Curaçao; Ö-Land", "America")]
    df = fixtures.case_records(spark, rows)
    write_landing(df, f"{scratch}/land", columns=list(reversed(df.columns)))
    full = {"day": None, "month": None, "year": None, "geoId": "X", "countryterritoryCode": None,
            "popData2019": None, "notification_rate_14d": None}
    wide = df
    for name, value in full.items():
        wide = wide.withColumn(name, F.lit(value).cast(
            "long" if name == "popData2019" else
            "double" if name == "notification_rate_14d" else "string"))
    write_landing(wide, f"{scratch}/land", columns=list(reversed(wide.columns)))
    back = read_landed_cases(spark, f"{scratch}/land").collect()[0]
    assert back.countriesAndTerritories == "Curaçao; Ö-Land" and back.deaths is None
    assert back.cases == 1 and back.geoId == "X"


def test_sql_export_twice_leaves_one_copy(spark, served):
    panel, index = served
    url = "jdbc:derby:memory:series_lens_test_export;create=true"
    refresh.export_sql_tables(panel, index, url)
    back = refresh.export_sql_tables(panel, index, url)
    assert_same_rows(*spark_rows(back), *spark_rows(panel))
    assert refresh.reconcile_sql_export(panel, index, url).count() == 0


def test_reconcile_reports_a_changed_row(spark, served):
    panel, index = served
    url = "jdbc:derby:memory:series_lens_test_reconcile;create=true"
    refresh.export_sql_tables(panel.limit(10), index, url)
    diff = refresh.reconcile_sql_export(panel, index, url)
    assert diff.where("side = 'missing' AND table_name = 'infects'").count() == panel.count() - 10


def test_refresh_job_counts_published_rows(spark, root, scratch):
    tables = f"{root}/sf0.001"
    counts = refresh.refresh_serving_snapshot(
        spark, f"{tables}/case_records.parquet", f"{tables}/share_quotes.parquet",
        f"{scratch}/serving")
    got = {r.table_name: r.rows for r in counts.collect()}
    panel = build_case_panel(typed_case_rows(read_table(spark, tables, "case_records")))
    index = build_basket_index(typed_quote_rows(read_table(spark, tables, "share_quotes")))
    assert got == {"infects": panel.count(), "dax": index.count()}


def test_run_sql_binds_parameters(spark, served):
    panel, index = served
    out = refresh.run_sql(spark, "SELECT COUNT(*) AS n FROM infects WHERE country = :c",
                          {"infects": panel, "dax": index}, {"c": "no such place'; --"})
    assert out.collect()[0].n == 0


def test_run_sql_leaves_the_callers_views_alone(spark):
    spark.range(3).createOrReplaceTempView("infects")
    other = spark.range(5)
    got = refresh.run_sql(spark, "WITH x AS (SELECT * FROM infects) SELECT id FROM x ORDER BY id DESC", {"infects": other})
    assert [r.id for r in got.collect()] == [4, 3, 2, 1, 0]
    assert spark.table("infects").count() == 3
    spark.catalog.dropTempView("infects")
