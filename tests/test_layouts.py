"""Results do not depend on how tables are laid out, and text survives files exactly."""

from __future__ import annotations

import datetime as dt
import pathlib

import pytest
from pyspark.sql import functions as F

from series_lens import jobs
from series_lens.operators import merge
from series_lens.plans import history, requests
from series_lens.sources import delimited, documents, tables
from tests import fixtures

STREAMED = {"stream_basket_index": "build_basket_index", "stream_report_requests": "compare_report_batch",
            "refresh_on_notice": None, "stream_case_documents": "merge_case_updates"}


@pytest.fixture(scope="module")
def part_files(spark, root, tmp_path_factory):
    """The smallest tables, each a folder of three part files."""
    out = str(tmp_path_factory.mktemp("tables"))
    for name in (tables.CASE_RECORDS, tables.SHARE_QUOTES, tables.SHARE_LIST, tables.FEED_DOCUMENTS,
                 tables.REPORT_REQUESTS, tables.NOTICES):
        spark.read.parquet(f"{root}/sf0.001/{name}.parquet").repartition(3).write.parquet(f"{out}/{name}.parquet")
    return out


def _rows(df, columns):
    # Sums of doubles differ in their last digits with the order of rows.
    return sorted(str([f"{v:.9g}" if isinstance(v, float) else v for v in row]) for row in df.select(*columns).collect())


@pytest.mark.parametrize("name", STREAMED)
def test_streams_read_part_files(spark, root, part_files, name):
    streamed = getattr(jobs, name)(spark, part_files)
    expected = getattr(jobs, STREAMED[name] or name)(spark, f"{root}/sf0.001")
    columns = [c for c in streamed.columns if c in expected.columns and c != "timestamp"]
    assert _rows(streamed, columns) == _rows(expected, columns) != []


def test_a_name_with_a_comma_is_one_name(spark):
    day = dt.date(2020, 3, 1)
    # Made-up requests: one name holding a comma, and two names.
    df = spark.createDataFrame(
        [(1, dt.datetime(2020, 5, 1), day, day, "cases", False, ["A,B"]),
         (2, dt.datetime(2020, 5, 1), day, day, "cases", False, ["B", "A", "B"]),
         (3, dt.datetime(2020, 5, 1), day, day, "cases", False, ["A", "B", None])],
        "request_id long, submitted_at timestamp, start_date date, end_date date, measure string, "
        "relative boolean, entities array<string>")
    specs = {r.request_id: r.spec_id for r in requests.request_specs(df).collect()}
    assert specs[1] != specs[2] == specs[3]
    hits = requests.reuse_fresh_reports(df, identity=requests.spec_column()).collect()
    assert {r.request_id: r.hit for r in hits} == {1: False, 2: False, 3: True}
    # The published key text doesn't tell the first two apart.
    assert {r.request_id: r.hit for r in requests.reuse_fresh_reports(df).collect()} == {1: False, 2: True, 3: True}


def test_result_tables_are_written_in_several_part_files(spark, scratch):
    df = spark.range(3).repartition(1)
    version = delimited.write_result(df, f"{scratch}/r")
    parts = list(pathlib.Path(f"{scratch}/r/v={version}").glob("part-*.csv"))
    assert len(parts) >= 2 and all(p.read_text().startswith("id\n") for p in parts)
    assert delimited.read_result(spark, f"{scratch}/r", {"id": "long"}).count() == 3


def test_text_survives_result_folders(spark, scratch):
    texts = ["", " edge ", 'a "quote", b', "two\nlines", "back\\slash\\", None, "é;ü"]
    df = spark.createDataFrame(list(enumerate(texts)), "n int, t string")
    delimited.write_result(df, f"{scratch}/r")
    assert dict(delimited.read_result(spark, f"{scratch}/r", {"n": "int", "t": "string"}).collect()) == dict(enumerate(texts))
    delimited.write_landing(df, f"{scratch}/l")
    landed = dict(delimited.read_delimited(spark, f"{scratch}/l", ";", {"n": "int", "t": "string"}).collect())
    assert landed == {n: t or None for n, t in enumerate(texts)}


def test_merging_twice_gives_the_same_history(spark, root, scratch):
    cases, docs = (spark.read.parquet(f"{root}/sf0.001/{t}.parquet")
                        for t in (tables.CASE_RECORDS, tables.FEED_DOCUMENTS))
    runs = [_rows(history.merge_documents_into_history(cases, docs, f"{scratch}/h", f"{scratch}/r"),
                  merge.MERGED_COLUMNS) for _ in range(2)]
    assert runs[0] == runs[1] != []


# Made-up bodies: odd or damaged JSON, with the cases landed from each or the reason for its rejection.
BODIES = [
    ('{"records":[{"cases":7},{"cases":"7"},{"cases":7.0},{"cases":7.9},{"cases":"7.9"},{"cases":""},{}]}',
     [7, 7, 7, None, None, None, None]),
    ('{"records":[{"cases":1}],"records":[{"cases":2,"cases":3}]}', [3]),
    ('{"records":[]}\n', []),
    ('{"records":[{"cases":1}]} tail', "invalid_json"),
    ('{"records":[{"cases":1}]}, 5', "invalid_json"),
    ('{"records":[{"cases":1}]}] x', "invalid_json"),
    ('{"records":[{"cases":1}', "invalid_json"),
    ("", "invalid_json"), (None, "invalid_json"),
    ('{"records":[1,2]}', "no_records"), ('{"records":[{"cases":1},null]}', "no_records"),
    ('{"records":null}', "no_records"), ("[1]", "no_records"), ("5", "no_records"), ("null", "no_records"),
]


def test_odd_documents(spark):
    at = dt.datetime(2021, 1, 1)
    docs = spark.createDataFrame([(n, at, body) for n, (body, _) in enumerate(BODIES)],
                                 "doc_id long, fetched_at timestamp, body string")
    got = {n: [] for n in range(len(BODIES))}
    for r in documents.document_records(docs, with_position=True).orderBy("doc_id", "record_pos").collect():
        got[r.doc_id].append(r.cases)
    for r in documents.rejected_documents(docs).collect():
        assert got[r.doc_id] == []
        got[r.doc_id] = r.reason
    assert got == {n: want for n, (_, want) in enumerate(BODIES)}


def test_a_very_large_document_lands_whole(spark):
    # Made-up document of about 150 MB, more than a parsed VARIANT value may hold.
    record = F.lit('{"cases":7,"note":"' + "x" * 1000 + '","countriesAndTerritories":"A"}')
    body = F.concat(F.lit('{"records":['), F.array_join(F.array_repeat(record, 145_000), ","), F.lit("]}"))
    docs = spark.range(1).select(F.col("id").alias("doc_id"), F.current_timestamp().alias("fetched_at"), body.alias("body"))
    assert documents.document_records(docs).agg(F.count("*"), F.sum("cases")).first()[:] == (145_000, 7 * 145_000)


def test_a_month_emptied_by_an_update_ends_empty(spark, scratch):
    # Made-up feed: the only European row of May moves to another continent.
    cases = fixtures.case_records(spark).limit(0)
    row = {"dateRep": "05/05/2020", "countriesAndTerritories": "A", "continentExp": "Europe", "cases": 1, "deaths": 0}
    june = {**row, "dateRep": "05/06/2020"}
    cases = cases.unionByName(spark.createDataFrame([row, june]), allowMissingColumns=True).select(*cases.columns)
    body = '{"records":[{"dateRep":"05/05/2020","countriesAndTerritories":"A","continentExp":"Asia","cases":1}]}'
    docs = spark.createDataFrame([(1, dt.datetime(2021, 1, 1), body)], "doc_id long, fetched_at timestamp, body string")
    history.serve_case_panel(cases, f"{scratch}/panel")
    for _ in range(2):
        history.upsert_case_panel(cases, docs, f"{scratch}/panel")
        served = history.read_partitioned(spark, f"{scratch}/panel", ["date"]).collect()
        assert [r.date for r in served] == [dt.date(2020, 6, 5)]
