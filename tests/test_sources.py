"""Readers and small operators: JSON envelopes, quote landings, tagged unions, filters."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from series_lens.plans.landing import land_quotes_by_symbol
from series_lens.sources.delimited import read_landed_quotes
from series_lens.operators.filters import exclude_entities, filter_date_range, filter_entities
from series_lens.plans.overview import running_total
from series_lens.sources.delimited import read_delimited
from series_lens.sources.documents import document_records, read_json_records
from series_lens.sources.tables import QUOTE_COLUMNS, read_quotes, read_table, union_tagged
from tests import fixtures

D = dt.date


def test_json_envelope_files(spark, scratch):
    # made-up feed responses: one good, one cut short, one without records
    bodies = {
        "a.json": '{"records":[{"dateRep":"01/12/2021","cases":"7","deaths":7,'
                  '"countriesAndTerritories":"Far\\u00f6nalo"},{"cases":""}]}',
        "b.json": '{"records":[{"dateRep":"01/12/20',
        "c.json": '{"error": "unavailable", "records": null}',
    }
    os.makedirs(f"{scratch}/docs")
    for name, text in bodies.items():
        with open(f"{scratch}/docs/{name}", "w", encoding="utf-8") as f:
            f.write(text)
    rows = read_json_records(spark, f"{scratch}/docs").orderBy("cases").collect()
    assert [(r.dateRep, r.cases, r.deaths, r.countriesAndTerritories) for r in rows] == [
        (None, None, None, None), ("01/12/2021", 7, 7, "Farönalo")]


def test_quote_landing_by_symbol_folder(spark, root, scratch):
    quotes = read_table(spark, f"{root}/sf0.01", "share_quotes")
    quotes.write.partitionBy("Share").parquet(f"{scratch}/quotes")
    some = [r.Share for r in quotes.select("Share").distinct().limit(3).collect()]
    got = read_quotes(spark, f"{scratch}/quotes", some, "2020-06-01", "2020-06-30")
    plan = got._jdf.queryExecution().executedPlan().toString()
    pruned = plan.split("PartitionFilters: [")[1].split("]")[0]
    assert "Share#" in pruned and " IN (" in pruned  # whole symbol folders are skipped
    want = (quotes.where(F.col("Share").isin(some))
            .where(F.to_date("Date").between(D(2020, 6, 1), D(2020, 6, 30))))
    assert got.count() == want.count() and set(got.columns) >= {"Date", "Share", "Open"}


def test_histories_with_different_columns_are_stacked(spark, scratch):
    # Made-up symbols that look like a number, a date and a path.
    rows = {"007": [("2020-03-05", 1.25, None)], "2020-01-01": [("2020-03-05", None, 2.0), ("2020-03-05", None, 2.0)],
            "a/b c=d%": [("2020-03-06", 3.0, 4.0), ("2019-12-31", 3.0, 4.0)], "unlisted": [("2020-03-06", 1.0, 1.0)]}
    for symbol, history in rows.items():
        df = spark.createDataFrame(history, "Date string, Open double, Close double").withColumn("Share", F.lit(symbol))
        held = [c for c, at in (("Open", 1), ("Close", 2)) if any(r[at] is not None for r in history)]
        df.select("Date", "Share", *held).write.partitionBy("Share").mode("append").parquet(f"{scratch}/fetched")
    listed = spark.createDataFrame([(s,) for s in (*rows, "no history") if s != "unlisted"], "Share string")
    got = land_quotes_by_symbol(spark, f"{scratch}/fetched", listed, "2020-01-01", "2021-12-31", f"{scratch}/landing")
    assert got.columns == QUOTE_COLUMNS
    want = [(D(2020, 3, 5), "007", 1.25, None), (D(2020, 3, 5), "2020-01-01", None, 2), (D(2020, 3, 5), "2020-01-01", None, 2),
            (D(2020, 3, 6), "a/b c=d%", 3, 4)]
    for df in (got, read_landed_quotes(spark, f"{scratch}/landing")):
        assert sorted(tuple(r) for r in df.select("Date", "Share", "Open", "Close").collect()) == want


def test_union_tagged_keeps_duplicates(spark):
    a = fixtures.share_quotes(spark).drop("Share").limit(2)
    b = fixtures.share_quotes(spark).drop("Share", "Open").limit(3)
    got = union_tagged({"AAA": a, "BBB": b})
    assert got.count() == 5 and got.where("Share = 'BBB' AND Open IS NULL").count() == 3


def test_filters(spark):
    typed = fixtures.case_records(spark, fixtures.CASES + [("05/03/2020", 1, 0, None, "Asia")])
    typed = typed.withColumnRenamed("countriesAndTerritories", "country")
    kept = {r.country for r in exclude_entities(typed, ["Germany", "Curaçao"]).collect()}
    assert kept == {"France", "Japan", None}
    assert exclude_entities(typed, []).count() == typed.count()
    names = spark.createDataFrame([("France",), ("France",)], "country string")
    assert filter_entities(typed, names).count() == 3
    assert filter_entities(typed, ["France", "France"]).count() == 3
    dated = typed.withColumn("date", F.to_date("dateRep", "dd/MM/yyyy"))
    assert filter_date_range(dated, "2020-03-06", "2020-03-07").count() == 3


def test_running_total_treats_null_as_zero(spark):
    df = spark.createDataFrame([(2020, 1, 5), (2020, 2, None), (2020, 3, -2)],
                               "year int, period int, m int")
    got = [r.m_running for r in running_total(df, "m").orderBy("period").collect()]
    assert got == [5, 5, 3]


def test_delimited_reader_without_types(spark, scratch):
    fixtures.case_records(spark).write.option("header", True).option("sep", ";").csv(
        f"{scratch}/land")
    text = read_delimited(spark, f"{scratch}/land")
    inferred = read_delimited(spark, f"{scratch}/land", infer_types=True)
    assert dict(text.dtypes)["cases"] == "string"
    assert dict(inferred.dtypes)["cases"] in ("int", "bigint")


def test_json_envelope_files_round_trip_the_document_table(spark, root, scratch):
    docs = read_table(spark, f"{root}/sf0.01", "feed_documents")
    os.makedirs(f"{scratch}/fetched")
    for row in docs.select("doc_id", "body").collect():
        with open(f"{scratch}/fetched/doc-{row.doc_id}.json", "w", encoding="utf-8") as f:
            f.write(row.body)
    cols = ["dateRep", "cases", "deaths", "countriesAndTerritories", "continentExp", "geoId",
            "countryterritoryCode", "popData2019", "day", "month", "year"]
    from_files = read_json_records(spark, f"{scratch}/fetched").select(*cols)
    from_table = document_records(docs).select(*cols)
    assert from_files.exceptAll(from_table).count() == 0
    assert from_table.exceptAll(from_files).count() == 0
