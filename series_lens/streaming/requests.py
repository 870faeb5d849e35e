"""Answering comparison requests as they are submitted.

The panel and index stay fixed during a run (a published snapshot). Each micro-batch of
requests is answered by the batch report engine and written under its batch id, together with
the batch's rejected requests; rewriting a batch id replaces its own output, so a replayed
batch answers nothing twice, and the checkpoint keeps a restart from re-reading old requests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from series_lens.plans.batch import BATCH_COLUMNS, answer_requests
from series_lens.plans.rollup import report_rollup
from series_lens.plans.requests import rejected_requests

REPORT_SCHEMA = ("request_id long, grain string, year int, period int, label string, "
                 "metric double, index_move decimal(38,4), index_running decimal(38,4), "
                 "batch_id long")


def stream_report_requests(requests: DataFrame, panel: DataFrame, index: DataFrame,
                           reports_path: str, rejects_path: str, checkpoint: str,
                           available_now: bool = True):
    """Answer a stream of requests (``report_requests`` columns) against a fixed panel and
    index, appending each batch's reports to ``reports_path``."""

    rollup = report_rollup(panel, index)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        rejected_requests(batch).write.mode("overwrite").parquet(
            f"{rejects_path}/batch_id={batch_id}")
        (answer_requests(rollup, batch).write.mode("overwrite")
         .parquet(f"{reports_path}/batch_id={batch_id}"))
        batch.unpersist()

    writer = (requests.writeStream.foreachBatch(on_batch)
              .option("checkpointLocation", checkpoint))
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()


def answered_reports(spark: SparkSession, reports_path: str) -> DataFrame:
    """Every report row written so far."""
    return spark.read.schema(REPORT_SCHEMA).parquet(reports_path).select(*BATCH_COLUMNS)
