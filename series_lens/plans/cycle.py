"""The whole import cycle: land both feeds, merge, publish, announce and answer every request.

The cycle is a list of steps that read what earlier steps wrote. A *record* notes each finished step, so a cycle
that breaks off goes on at the step that failed when it is run again under the same name; a finished
cycle changes nothing. Every step replaces its output whole by publishing a new version, so a repeated step
leaves no copies, and readers keep the last complete tables until then.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from series_lens.operators.basket import build_basket_index
from series_lens.operators.panel import case_panel_from_daily
from series_lens.plans import batch, history, landing
from series_lens.plans.snapshots import INDEX_TABLE, PANEL_TABLE, read_serving, write_snapshot
from series_lens.sources.delimited import read_landed_quotes
from series_lens.sources.tables import typed_quote_rows
from series_lens.sources.versions import publish, published_versions, resolve


@dataclass(frozen=True)
class Feeds:
    """What a cycle reads: fetched documents and quotes, the landed history, and the submitted requests."""

    documents: DataFrame
    case_records: DataFrame
    share_quotes: DataFrame
    symbols: DataFrame
    requests: DataFrame
    start: str
    end: str


def cycle_steps(feeds: Feeds, root: str) -> list[tuple[str, Callable[[], object]]]:
    """The steps in order, by name; ``root`` holds all their outputs."""
    spark = feeds.documents.sparkSession

    def publish_tables() -> None:
        merged = history.read_partitioned(spark, resolve(spark, f"{root}/history"), ["date", "country", "continent", "cases", "deaths"])
        quotes = typed_quote_rows(read_landed_quotes(spark, f"{root}/quotes"))
        write_snapshot(case_panel_from_daily(merged), build_basket_index(quotes), f"{root}/serving")

    def answer() -> None:
        panel, index = (read_serving(spark, f"{root}/serving", t) for t in (PANEL_TABLE, INDEX_TABLE))
        batch.run_report_batch(panel, index, feeds.requests, f"{root}/reports", f"{root}/rejected_requests")

    return [
        ("land-cases", lambda: landing.ingest_case_documents(feeds.documents, f"{root}/infections", f"{root}/rejected_documents")),
        ("land-quotes", lambda: landing.ingest_share_quotes(feeds.share_quotes, feeds.symbols, feeds.start, feeds.end,
                                                            f"{root}/quotes")),
        # A notice may be sent twice if the cycle breaks off before noting it; refreshing twice is harmless.
        ("announce", lambda: landing.send_notice(landing.notice_frame(spark), "parquet", {}, f"{root}/notices")),
        ("merge-history", lambda: history.merge_documents_into_history(
            feeds.case_records, feeds.documents, f"{root}/history", f"{root}/rejected_merges")),
        ("publish-tables", publish_tables),
        ("answer-requests", answer),
    ]


def finished_steps(spark: SparkSession, root: str, name: str) -> list[str]:
    """Steps of the named cycle that are done."""
    return published_versions(spark, f"{root}/cycles/{name}")


def run_import_cycle(feeds: Feeds, root: str, name: str) -> DataFrame:
    """Run the named cycle from its first unfinished step on; returns the reports.

    ``root`` is kept from cycle to cycle and ``name`` tells them apart, for example by the hour of the fetch.
    """
    spark = feeds.documents.sparkSession
    done = finished_steps(spark, root, name)
    for step, run in cycle_steps(feeds, root):
        if step not in done:
            run()
            publish(spark, f"{root}/cycles/{name}", step)
    return spark.read.parquet(resolve(spark, f"{root}/reports"))
