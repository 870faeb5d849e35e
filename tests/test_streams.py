"""Streams end equal to their batch counterparts, whatever the arrival order and batching,
and a restart from the checkpoint processes nothing twice."""

from __future__ import annotations

import shutil

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from series_lens import jobs
from series_lens.streaming import documents as doc_stream
from series_lens.streaming import notices as notice_stream
from series_lens.streaming import quotes as quote_stream
from series_lens.streaming import requests as request_stream
from series_lens.sources.tables import read_table
from tests.compare import assert_same_rows, spark_rows


def _drop_files(df, folder, n, order_by, descending=False):
    """Write ``df`` as ``n`` parquet files (one per slice of ``order_by``) into ``folder``."""
    order = F.col(order_by).desc() if descending else F.col(order_by)
    ranked = df.withColumn("_slice", F.ntile(n).over(Window.orderBy(order)))
    for i in range(1, n + 1):
        (ranked.where(F.col("_slice") == i).drop("_slice").coalesce(1)
         .write.mode("overwrite").parquet(f"{folder}/slice-{i:03d}"))


def _stream(spark, folder, schema):
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", 1)
            .option("recursiveFileLookup", True).parquet(folder))


@pytest.fixture(scope="module")
def tables(root):
    return f"{root}/sf0.01"


def test_documents_merge_in_any_order_and_survive_restart(spark, tables, tmp_path):
    src, state = str(tmp_path / "src"), str(tmp_path / "state")
    docs = read_table(spark, tables, "feed_documents")
    # newest documents arrive first, so older fetches must not overwrite them
    _drop_files(docs, src, 3, "fetched_at", descending=True)
    cases = read_table(spark, tables, "case_records")
    for _ in range(2):  # the second run restarts from the checkpoint and finds nothing new
        doc_stream.stream_case_documents(_stream(spark, src, docs.schema), cases,
                                         f"{state}/history", f"{state}/rejected",
                                         f"{state}/checkpoint")
    got = doc_stream.merged_history(spark, f"{state}/history")
    assert_same_rows(*spark_rows(got), *spark_rows(jobs.merge_case_updates(spark, tables)))
    rejected = spark.read.parquet(f"{state}/rejected").select("doc_id", "fetched_at", "reason")
    assert_same_rows(*spark_rows(rejected), *spark_rows(jobs.rejected_documents(spark, tables)))


def test_replayed_documents_change_nothing(spark, tables, tmp_path):
    docs = read_table(spark, tables, "feed_documents")
    cases = read_table(spark, tables, "case_records")
    hist = str(tmp_path / "history")
    doc_stream.start_history(cases, hist)
    for batch_id in (0, 0, 1):
        doc_stream.merge_batch(spark, docs, hist, str(tmp_path / "rejected"), batch_id)
    got = doc_stream.merged_history(spark, hist)
    assert_same_rows(*spark_rows(got), *spark_rows(jobs.merge_case_updates(spark, tables)))


def test_index_stream_with_late_and_repeated_rows(spark, tables, tmp_path):
    src, state = str(tmp_path / "src"), str(tmp_path / "state")
    quotes = read_table(spark, tables, "share_quotes")
    _drop_files(quotes, src, 4, "Share")  # every file spans all dates: late rows for old days
    quotes.limit(500).coalesce(1).write.parquet(f"{src}/slice-repeat")  # rows seen before
    quote_stream.stream_basket_index(_stream(spark, src, quotes.schema), state,
                                     str(tmp_path / "checkpoint"))
    got = quote_stream.served_index(spark, state)
    assert_same_rows(*spark_rows(got), *spark_rows(jobs.build_basket_index(spark, tables)))


def test_request_stream_equals_batch(spark, tables, tmp_path):
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    reqs = read_table(spark, tables, "report_requests")
    _drop_files(reqs, src, 3, "request_id", descending=True)
    panel = jobs.build_case_panel(spark, tables).cache()
    index = jobs.build_basket_index(spark, tables).cache()
    for _ in range(2):
        request_stream.stream_report_requests(_stream(spark, src, reqs.schema), panel, index,
                                              f"{out}/reports", f"{out}/rejected",
                                              f"{out}/checkpoint")
    got = request_stream.answered_reports(spark, f"{out}/reports")
    assert_same_rows(*spark_rows(got), *spark_rows(jobs.compare_report_batch(spark, tables)))
    rejected = spark.read.parquet(f"{out}/rejected").count()
    assert rejected == jobs.request_validation(spark, tables).where(
        "reject_reason IS NOT NULL").count()


def test_refresh_on_notice_triggers_exactly(spark, tables, tmp_path):
    src, state = str(tmp_path / "src"), str(tmp_path / "state")
    notices = read_table(spark, tables, "notices")
    _drop_files(notices, src + "-all", 3, "offset")
    refreshes = []

    def refresh():
        refreshes.append(1)

    # first run sees two slices, the restart sees the third
    for i in (1, 2):
        shutil.copytree(f"{src}-all/slice-{i:03d}", f"{src}/slice-{i:03d}")
    notice_stream.refresh_on_notice(_stream(spark, src, notices.schema), refresh, state,
                                    f"{state}/checkpoint")
    first = len(refreshes)
    shutil.copytree(f"{src}-all/slice-003", f"{src}/slice-003")
    notice_stream.refresh_on_notice(_stream(spark, src, notices.schema), refresh, state,
                                    f"{state}/checkpoint")
    assert first == 3 and len(refreshes) == 5  # start-up + one per batch holding a trigger
    got = notice_stream.recorded_triggers(spark, state)
    want = notices.where((F.col("topic") == "spark_notification")
                         & (F.col("value") == F.lit(b"new_data_available"))).select(
        "partition", "offset", "timestamp").distinct()
    assert_same_rows(*spark_rows(got), *spark_rows(want))


def test_documents_arriving_after_a_restart(spark, tables, tmp_path):
    src, state = str(tmp_path / "src"), str(tmp_path / "state")
    docs = read_table(spark, tables, "feed_documents")
    _drop_files(docs, src + "-all", 3, "doc_id")
    cases = read_table(spark, tables, "case_records")
    for i in (1, 2, 3):  # one new file per run; each run resumes from the checkpoint
        shutil.copytree(f"{src}-all/slice-{i:03d}", f"{src}/slice-{i:03d}")
        doc_stream.stream_case_documents(_stream(spark, src, docs.schema), cases,
                                         f"{state}/history", f"{state}/rejected",
                                         f"{state}/checkpoint")
    got = doc_stream.merged_history(spark, f"{state}/history")
    assert_same_rows(*spark_rows(got), *spark_rows(jobs.merge_case_updates(spark, tables)))
