"""Continuous landing and merging of feed documents.

The merged case history is a Parquet folder partitioned by month. Each micro-batch of documents
is parsed, its unreadable documents are quarantined (recorded under the batch id), and its
usable records are merged into the months they touch: those months are read, combined with
the updates by the same priority rules as the batch merge, materialised, and written back with
dynamic partition overwrite. The merge is order-insensitive and idempotent, so documents may
arrive in any order or batching, and a replayed batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from series_lens.operators.merge import (
    HISTORY_COLUMNS,
    MERGED_COLUMNS,
    base_history,
    merge_into_history,
)
from series_lens.plans.history import (
    PART_COLUMN,
    document_updates,
    parse_once,
    write_partitioned,
)
from series_lens.sources.documents import rejected_documents
from series_lens.sources.tables import typed_case_rows
from series_lens.sources.versions import current_version, new_version_id, publish
from series_lens.workspace import cut_lineage

HISTORY_SCHEMA = ("date date, country string, continent string, cases long, deaths long, "
                  "doc_id long, fetched_at timestamp, record_pos long, month string")


def read_history(spark: SparkSession, history_path: str, months: list[str] | None = None
                 ) -> DataFrame:
    """The stored history, optionally only some months (pruned to those partitions)."""
    df = spark.read.schema(HISTORY_SCHEMA).parquet(history_path)
    if months is not None:
        df = df.where(F.col(PART_COLUMN).isin(months))
    return df.select(*HISTORY_COLUMNS)


def start_history(case_records: DataFrame, history_path: str) -> None:
    """Write the landed rows as the starting history, unless a history already exists.

    A marker is set once the history is complete, so a start that broke off is done again.
    """
    spark = case_records.sparkSession
    if current_version(spark, history_path) is None:
        write_partitioned(base_history(typed_case_rows(case_records)), history_path)
        publish(spark, history_path, new_version_id())


def merge_batch(spark: SparkSession, documents: DataFrame, history_path: str,
                rejects_path: str, batch_id: int) -> None:
    """Quarantine and merge one batch of documents into the stored history."""
    parsed = parse_once(documents)
    rejected_documents(documents, parsed=parsed).write.mode("overwrite").parquet(
        f"{rejects_path}/batch_id={batch_id}")
    updates = cut_lineage(document_updates(documents, parsed=parsed))
    months = sorted(r[0] for r in updates.select(
        F.date_format("date", "yyyy-MM")).distinct().collect())
    if not months:
        return
    current = read_history(spark, history_path, months)
    merged = cut_lineage(merge_into_history(current, updates))
    write_partitioned(merged, history_path)


def stream_case_documents(documents: DataFrame, case_records: DataFrame, history_path: str,
                          rejects_path: str, checkpoint: str, available_now: bool = True):
    """Keep the merged case history current from a stream of feed documents.

    ``documents`` is a streaming DataFrame with ``doc_id, fetched_at, body``. The history
    starts from ``case_records`` on the first run; progress is kept in ``checkpoint``.
    """
    spark = case_records.sparkSession
    start_history(case_records, history_path)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        merge_batch(spark, batch, history_path, rejects_path, batch_id)

    writer = (documents.writeStream.foreachBatch(on_batch)
              .option("checkpointLocation", checkpoint))
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()


def merged_history(spark: SparkSession, history_path: str) -> DataFrame:
    """The merged case history in its published columns."""
    return read_history(spark, history_path).select(*MERGED_COLUMNS)
