"""Answering a whole table of comparison requests in one job, and shaping the answers.

Identical requests (same range, metric, grain and set of names, in any order) are answered once:
periods are added up from a roll-up of panel and index (see ``plans.rollup``) once per distinct spec, and
the rows are then attached to every request that asked for them. Rejected requests are skipped, never fatal, and kept as a side output by
``run_report_batch``. Bounds, 0-1 scaling and the chart's JSON are shaped from the report rows
with per-request windows and aggregates, each bounded by the request's number of periods.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from series_lens.functions.columns import round_outward
from series_lens.operators.joins import large_side
from series_lens.plans.report import REPORT_COLUMNS, finished_rows
from series_lens.plans.requests import (
    CACHE_SECONDS,
    rejected_requests,
    request_specs,
    reuse_fresh_reports,
    spec_column,
    valid_requests,
)
from series_lens.plans.rollup import covering_cells, period_sums, report_rollup
from series_lens.sources.versions import resolve, write_version
from series_lens.workspace import cut_lineage

BATCH_COLUMNS = ["request_id", *REPORT_COLUMNS]


def shared_specs(requests: DataFrame, *keep: str) -> DataFrame:
    """Valid requests with the spec they ask for (see ``request_specs``) and ``leader``, the first that asks for it.

    Requests that differ in a column to keep don't share a spec.
    """
    asked = request_specs(requests, *keep)
    leaders = asked.groupBy("spec_id", *keep).agg(F.min("request_id").alias("leader"))
    return cut_lineage(asked.join(large_side(leaders), ["spec_id", *keep]).drop("spec_id"))


def leading_specs(shared: DataFrame) -> DataFrame:
    """Each distinct spec once, named by its leader."""
    return (shared.where(F.col("request_id") == F.col("leader")).drop("request_id")
            .withColumnRenamed("leader", "spec_id").dropDuplicates(["spec_id"]))


def answer_requests(rollup: DataFrame, requests: DataFrame, as_of: str | None = None) -> DataFrame:
    """Report rows for every valid request from the roll-up of a panel and an index (see ``report_rollup``).

    With ``as_of``, a column of the requests, each is answered from what had taken effect by then.
    """
    shared = shared_specs(requests, *([as_of] if as_of else []))
    rows = finished_rows(period_sums(covering_cells(leading_specs(shared), rollup), rollup, as_of))
    return (shared.select("request_id", F.col("leader").alias("spec_id")).join(large_side(rows), "spec_id")
            .select(*BATCH_COLUMNS))


def compare_report_batch(panel: DataFrame, index: DataFrame, requests: DataFrame) -> DataFrame:
    """Report rows for every valid request, keyed by (request_id, year, period).

    Each request gets exactly the rows the single report gives for its own range, names,
    measure (deaths when missing), relative flag and grain. Panel and index are first rolled up by period;
    to answer several batches from the same tables, keep the roll-up and call ``answer_requests``.
    """
    return answer_requests(report_rollup(panel, index), requests)


STORED_COLUMNS = ["request_key", "snapshot_id", "computed_at", *REPORT_COLUMNS]


def store_reports(reports: DataFrame, requests: DataFrame, snapshot_id: str, computed_at) -> DataFrame:
    """Report rows keyed for reuse: ``STORED_COLUMNS``, one set of rows per distinct key.

    ``snapshot_id`` names the serving snapshot that the reports were computed from.
    """
    keys = request_specs(requests).select("request_id", F.col("spec_id").alias("request_key"))
    keyed = reports.join(large_side(keys), "request_id")
    first = keyed.groupBy("request_key").agg(F.min("request_id").alias("request_id"))
    return (keyed.join(large_side(first), ["request_key", "request_id"], "left_semi")
            .select("request_key", F.lit(snapshot_id).alias("snapshot_id"),
                    F.lit(computed_at).cast("timestamp").alias("computed_at"), *REPORT_COLUMNS))


def serve_with_stored_reports(rollup: DataFrame, requests: DataFrame, stored: DataFrame, snapshot_id: str, as_of,
                              ttl_seconds: int = 300) -> DataFrame:
    """Answer requests, reusing stored reports that are still fresh and computing the rest.

    ``stored`` holds ``STORED_COLUMNS``. A stored report is fresh when it comes from the same snapshot as ``rollup``,
    named ``snapshot_id``, and was computed less than ``ttl_seconds`` before ``as_of`` (and not after it); so a
    refresh ends the life of every older report. Of several fresh computations of one key the latest is used.
    Returns the batch columns plus ``reused``.
    """
    as_of_ts = F.lit(as_of).cast("timestamp")
    fresh_window = ((F.col("snapshot_id") == snapshot_id) & (F.col("computed_at") <= as_of_ts)
                    & (F.col("computed_at") > as_of_ts - F.make_interval(secs=F.lit(ttl_seconds))))
    fresh = stored.where(fresh_window)
    latest = fresh.groupBy("request_key").agg(F.max("computed_at").alias("computed_at"))
    fresh = fresh.join(large_side(latest), ["request_key", "computed_at"], "left_semi")
    keyed = request_specs(requests).select("request_id", F.col("spec_id").alias("request_key"))
    hits = keyed.join(large_side(latest.select("request_key")), "request_key", "left_semi")
    reused = hits.join(large_side(fresh), "request_key").select(*BATCH_COLUMNS, F.lit(True).alias("reused"))
    misses = requests.join(large_side(hits.select("request_id")), "request_id", "left_anti")
    computed = answer_requests(rollup, misses).select(*BATCH_COLUMNS, F.lit(False).alias("reused"))
    return reused.unionByName(computed)


def serve_stored_reports(panel: DataFrame, index: DataFrame, requests: DataFrame, reports_path: str,
                         ttl_seconds: int = CACHE_SECONDS) -> DataFrame:
    """Answer a history of requests, computing only reports that no fresh stored one answers.

    A request is served by an identical one that had its report computed less than ``ttl_seconds``
    before (see ``reuse_fresh_reports``). Computed reports are stored below ``reports_path`` with the
    time of their request. Returns the batch columns with ``served_by``, the request whose report it is.
    """
    spark = requests.sparkSession
    served = cut_lineage(reuse_fresh_reports(requests, ttl_seconds, spec_column()))
    computing = requests.join(large_side(served.where(~F.col("hit"))), "request_id", "left_semi")
    computed = (compare_report_batch(panel, index, computing)
                .join(large_side(computing.select("request_id", F.col("submitted_at").alias("computed_at"))), "request_id"))
    write_version(spark, reports_path, lambda target: computed.write.mode("errorifexists").parquet(target))
    stored = spark.read.parquet(resolve(spark, reports_path)).withColumnRenamed("request_id", "served_by")
    return served.join(large_side(stored), "served_by").select("request_id", "served_by", *REPORT_COLUMNS)


def run_report_batch(panel: DataFrame, index: DataFrame, requests: DataFrame,
                     reports_path: str, rejects_path: str) -> DataFrame:
    """Answer a request table and write the answers as a table keyed by ``request_id``.

    Reports are clustered by ``request_id`` (all rows of a request in one file, ordered by
    year and period) and published as a new version of ``reports_path``; rejected requests are
    written with their reason, as a side output, to ``rejects_path``. Rejected requests never
    fail the job. Returns the published reports.
    """
    spark = requests.sparkSession
    reports = (compare_report_batch(panel, index, requests)
               .repartition("request_id").sortWithinPartitions("request_id", "year", "period"))
    write_version(spark, reports_path,
                  lambda target: reports.write.mode("errorifexists").parquet(target))
    rejected = rejected_requests(requests)
    write_version(spark, rejects_path,
                  lambda target: rejected.write.mode("errorifexists").parquet(target))
    return spark.read.parquet(resolve(spark, reports_path))


def _bounds_window() -> Window:
    return Window.partitionBy("request_id")


def with_series_bounds(reports: DataFrame) -> DataFrame:
    """Add each request's axis bounds to its rows (a window per request, no join).

    The metric's bounds are its range; the running index's bounds include 0 and are rounded
    outward to tens.
    """
    w = _bounds_window()
    run = F.col("index_running").cast("double")
    lo, hi = round_outward(F.least(F.min(run).over(w), F.lit(0.0)),
                           F.greatest(F.max(run).over(w), F.lit(0.0)))
    return reports.select(
        "*", F.min("metric").over(w).alias("metric_min"),
        F.max("metric").over(w).alias("metric_max"),
        lo.alias("index_min"), hi.alias("index_max"))


def series_bounds(reports: DataFrame) -> DataFrame:
    """One row per request with report rows: metric and running-index bounds."""
    run = F.col("index_running").cast("double")
    g = reports.groupBy("request_id").agg(
        F.min("metric").alias("metric_min"), F.max("metric").alias("metric_max"),
        F.min(run).alias("_lo"), F.max(run).alias("_hi"))
    lo, hi = round_outward(F.least("_lo", F.lit(0.0)), F.greatest("_hi", F.lit(0.0)))
    return g.select("request_id", F.col("metric_min").cast("double"),
                    F.col("metric_max").cast("double"), lo.alias("index_min"),
                    hi.alias("index_max"))


def scaled_report_batch(reports: DataFrame) -> DataFrame:
    """Report rows with metric and running index scaled onto 0..1 by the request's bounds.

    A scale is NULL when its two bounds are equal (for example a one-row report's metric).
    """
    return _scaled(with_series_bounds(reports)).select(*BATCH_COLUMNS, "scaled_metric", "scaled_index")


def scaled_report(report: DataFrame) -> DataFrame:
    """A single report with its bounds in every row and both curves scaled onto 0..1."""
    b = with_series_bounds(report.withColumn("request_id", F.lit(0)))
    bounds = [F.col(c).cast("double").alias(c) for c in ("metric_min", "metric_max", "index_min", "index_max")]
    return _scaled(b).select(*REPORT_COLUMNS, *bounds, "scaled_metric", "scaled_index")


def _scaled(b: DataFrame) -> DataFrame:
    """Rows with bounds, and their metric and running index scaled by them."""
    scaled_metric = F.try_divide(F.col("metric") - F.col("metric_min"),
                                 F.col("metric_max") - F.col("metric_min"))
    scaled_index = F.try_divide(F.col("index_running").cast("double") - F.col("index_min"),
                                F.col("index_max") - F.col("index_min"))
    return b.select("*", scaled_metric.cast("double").alias("scaled_metric"),
                    scaled_index.cast("double").alias("scaled_index"))


def report_json_series(reports: DataFrame, requests: DataFrame) -> DataFrame:
    """Per valid request, its report as the JSON array the chart reads.

    Elements are ordered by (year, period) and hold exactly ``fieldname`` (label), ``corona``
    (metric) and ``dax`` (index move), NULL written as JSON null; a request without rows gets
    ``[]``. The list per request is bounded by its number of periods.
    """
    item = F.struct("year", "period", "label", "metric", "index_move")
    per_request = reports.groupBy("request_id").agg(
        F.array_sort(F.collect_list(item)).alias("_items"))
    shaped = F.transform("_items", lambda x: F.struct(
        x["label"].alias("fieldname"), x["metric"].alias("corona"),
        x["index_move"].alias("dax")))
    series = per_request.select(
        "request_id", F.to_json(shaped, {"ignoreNullFields": "false"}).alias("series"))
    ids = valid_requests(requests).select("request_id")
    return ids.join(large_side(series), "request_id", "left").select(
        "request_id", F.coalesce("series", F.lit("[]")).alias("series"))
