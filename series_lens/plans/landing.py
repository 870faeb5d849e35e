"""Landing the feeds and announcing new data.

The case feed arrives as JSON documents and the quote feed as per-symbol daily rows. Both are
landed as ``;``-separated CSV folders that replace the previous landing whole; unreadable
documents are quarantined beside them. Once both landings are complete a single
``new_data_available`` message tells the refresh job to run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from series_lens.operators.joins import small_side
from series_lens.sources.delimited import write_landing
from series_lens.sources.documents import (
    RECORD_COLUMNS,
    document_records,
    parsed_documents,
    rejected_documents,
)
from series_lens.sources.tables import CASE_COLUMNS, QUOTE_COLUMNS, full_quote_rows, read_quotes
from series_lens.sources.versions import write_version
from series_lens.workspace import cut_lineage

NOTICE_TOPIC = "spark_notification"
NOTICE_TOKEN = "new_data_available"


def ingest_case_documents(documents: DataFrame, landing_path: str,
                          rejects_path: str) -> DataFrame:
    """Land every record of every readable document; quarantine the unreadable ones.

    Bodies are parsed once (the parsed documents are checkpointed), and the records are
    checkpointed before being written as the landing and returned. Returns the landed records.
    """
    parsed = cut_lineage(parsed_documents(documents.select("doc_id", "fetched_at", "body")))
    records = cut_lineage(document_records(documents, parsed=parsed).select(*RECORD_COLUMNS))
    rejects = rejected_documents(documents, parsed=parsed)
    write_version(documents.sparkSession, rejects_path,
                  lambda target: rejects.write.mode("errorifexists").parquet(target))
    write_landing(records, landing_path)
    return records


def ingest_share_quotes(share_quotes: DataFrame, symbols: DataFrame, start, end,
                        landing_path: str | None = None) -> DataFrame:
    """Quotes of the listed symbols within ``start..end`` (inclusive), in landing order.

    ``symbols`` has a ``Share`` column; matching is exact. Rows with an unreadable date are
    left out; repeats stay. The symbol list is broadcast only when its size is checked small,
    otherwise it is a shuffled semi-join.
    """
    listed = symbols.select("Share").distinct()
    rows = full_quote_rows(share_quotes).where(
        F.col("Date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    landed = rows.join(small_side(listed), "Share", "left_semi").select(*QUOTE_COLUMNS)
    if landing_path is not None:
        write_landing(landed, landing_path)
    return landed


def land_quotes_by_symbol(spark: SparkSession, histories_path: str, symbols: DataFrame, start, end,
                          landing_path: str) -> DataFrame:
    """Land the listed symbols' fetched histories (see ``read_quotes``) as one table; returns the landed rows."""
    landed = read_quotes(spark, histories_path, symbols, start, end).select(*QUOTE_COLUMNS)
    write_landing(landed, landing_path)
    return landed


def notice_frame(spark: SparkSession, topic: str = NOTICE_TOPIC,
                 token: str = NOTICE_TOKEN) -> DataFrame:
    """The one-row notification: ``topic`` and the token's UTF-8 bytes as ``value``."""
    return spark.range(1).select(F.lit(topic).alias("topic"),
                                 F.encode(F.lit(token), "UTF-8").alias("value"))


def send_notice(notice: DataFrame, sink_format: str, sink_options: dict[str, str],
                path: str | None = None) -> None:
    """Write the notification; any failure propagates and fails the job.

    ``sink_format='kafka'`` with ``kafka.bootstrap.servers`` sends to a broker (the Kafka
    connector must be on the classpath); a file format appends to ``path``.
    """
    writer = notice.write.format(sink_format).options(**sink_options)
    if sink_format == "kafka":
        writer.save()
    else:
        writer.mode("append").save(path)


def publish_landing_notice(case_records: DataFrame, share_quotes: DataFrame,
                           symbols: DataFrame, landing_root: str, notice_path: str,
                           start: dt.date | str = "2020-01-01",
                           end: dt.date | str = "2021-12-31",
                           sink_format: str = "parquet",
                           sink_options: dict[str, str] | None = None) -> DataFrame:
    """Land both feeds, then send one ``new_data_available`` notice; returns the notice sent.

    Each landing is a separate write that must succeed before the next step starts, so no
    notice is sent when either landing fails, and a failed send fails the job.
    """
    spark = case_records.sparkSession
    root = landing_root.rstrip("/")
    write_landing(case_records.select(*CASE_COLUMNS), f"{root}/infections")
    ingest_share_quotes(share_quotes, symbols, start, end, f"{root}/quotes")
    notice = notice_frame(spark)
    send_notice(notice, sink_format, sink_options or {}, notice_path)
    return notice
