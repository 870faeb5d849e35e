"""Reports across feed fetches: what later documents changed, and what users saw at the time.

The served panel depends on which feed documents had been merged when it was built. Instead of one
panel per state, the first panel is kept with the *changes* that documents made to it: for each territory
and day, what the panel's values differ by from a moment on. Roll-ups hold both, so a report as of any
moment is the sum of the first totals and the changes made by then, and reports that no change
touches are never computed again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from series_lens.functions.columns import relative_change
from series_lens.functions.dates import period_label, period_of
from series_lens.operators.joins import join_daily_index, large_side
from series_lens.operators.merge import base_history
from series_lens.operators.panel import case_panel_from_daily
from series_lens.plans.batch import answer_requests, leading_specs, shared_specs
from series_lens.plans.report import METRICS, MOVE_TYPE, REPORT_COLUMNS, metric_value
from series_lens.plans.requests import CACHE_SECONDS, report_request_latency, reuse_fresh_reports, spec_column
from series_lens.plans.rollup import CELL, cell_totals, covering_cells, joined_days
from series_lens.sources.versions import resolve, write_version
from series_lens.workspace import cut_lineage, written

_VALUES = [*METRICS, "n_rows"]
# Two sums of daily values are the same report value within this share.
SAME_WITHIN = 1e-9


def _value_columns() -> list[Column]:
    return [*(F.col(c).cast("double").alias(c) for c in METRICS), F.lit(1).alias("n_rows")]


def panel_differences(old: DataFrame, new: DataFrame) -> DataFrame:
    """``date, country`` and by how much the new panel's values and row count differ from the old one's.

    Equal rows cancel out in one grouped sum over both panels.
    """
    negated = old.select("date", "country", *_value_columns()).select(
        "date", "country", *((-F.col(c)).alias(c) for c in _VALUES))
    both = new.select("date", "country", *_value_columns()).unionByName(negated)
    changed = F.lit(False)
    for c in _VALUES:
        changed = changed | (F.col(c) != 0)
    return both.groupBy("date", "country").agg(*(F.sum(c).alias(c) for c in _VALUES)).where(changed)


def panel_changes(typed: DataFrame, updates: DataFrame, continent: str = "Europe") -> DataFrame:
    """What each fetch changed in the panel: ``date, country, since`` and the differences of its values.

    A day's values follow from its own counts and those of the day before, so either's updates count. Only
    updated days and their neighbours are read from the landed rows.
    """
    counts = ["continent", "cases", "deaths"]
    fetched = cut_lineage(updates.groupBy("date", "country", F.col("fetched_at").alias("since")).agg(
        F.max(F.struct("doc_id", "record_pos", *counts)).alias("won")).select(
        "date", "country", "since", *(F.col(f"won.{c}").alias(c) for c in counts)))
    following = F.explode(F.array(F.col("date"), F.date_add("date", 1))).alias("date")
    touched = fetched.select(following, "country").distinct()
    needed = touched.select(F.explode(F.array(F.col("date"), F.date_sub("date", 1))).alias("date"), "country").distinct()
    landed = base_history(typed.join(large_side(needed), ["date", "country"], "left_semi"))
    states = landed.select("date", "country", F.lit(None).cast("timestamp").alias("since"), *counts).unionByName(fetched)

    # Every state counts for its own day and, as the previous day, for the next.
    slots = F.array(F.struct(F.col("date"), F.lit("own").alias("slot")),
                    F.struct(F.date_add("date", 1).alias("date"), F.lit("before").alias("slot")))
    events = (states.select(F.inline(slots), "country", "since", F.struct(*counts).alias("state"))
              .join(large_side(touched), ["date", "country"], "left_semi")
              .groupBy("date", "country", "since").agg(
                  F.max(F.when(F.col("slot") == "own", F.col("state"))).alias("own"),
                  F.max(F.when(F.col("slot") == "before", F.col("state"))).alias("before")))
    in_time = Window.partitionBy("date", "country").orderBy(F.col("since").asc_nulls_first())
    upto = in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = events.select("date", "country", "since", *(F.last(c, ignorenulls=True).over(upto).alias(c)
                                                        for c in ("own", "before")))
    served = F.coalesce(F.col("own.continent") == continent, F.lit(False))

    def value(c: Column) -> Column:
        return F.when(served, F.coalesce(c.cast("double"), F.lit(0.0))).otherwise(0.0)

    def ratio(c: str) -> Column:
        return value(relative_change(f"own.{c}", F.when(F.col("before.continent") == continent, F.col(f"before.{c}"))))

    values = known.select("date", "country", "since", value(F.col("own.cases")).alias("cases"),
                          value(F.col("own.deaths")).alias("deaths"), ratio("cases").alias("cases_rel_diff"),
                          ratio("deaths").alias("deaths_rel_diff"), served.cast("int").alias("n_rows"))
    steps = values.select("date", "country", "since", *(
        (F.col(c) - F.coalesce(F.lag(c).over(in_time), F.lit(0))).alias(c) for c in _VALUES))
    return steps.where(F.col("since").isNotNull())


def rollup_with_changes(panel: DataFrame, changes: DataFrame, index: DataFrame) -> DataFrame:
    """A roll-up of the panel beside the index, with the changes and the moments from which they hold."""
    moved = join_daily_index(changes, index, ["diff"]).select(
        "date", "country", "since", *METRICS, "n_rows", (F.col("diff") * F.col("n_rows")).cast(MOVE_TYPE).alias("diff"),
        (F.col("n_rows") * F.col("diff").isNotNull().cast("int")).alias("n_diffs"))
    first = cell_totals(joined_days(panel, index)).withColumn("since", F.lit(None).cast("timestamp"))
    return written(first.unionByName(cell_totals(moved, "since")), "versioned-rollup")


def report_corrections(old: DataFrame, new: DataFrame, index: DataFrame, requests: DataFrame) -> DataFrame:
    """Periods of the requests' reports that differ between an old and a new panel, with both answers.

    Changed days are rolled up like the panel; a request is computed again only if they touch a span of its range.
    """
    changes = cut_lineage(panel_differences(old, new).withColumn("since", F.timestamp_seconds(F.lit(0))))
    rollup = rollup_with_changes(old, changes, index)
    shared = shared_specs(requests)
    cells = cut_lineage(covering_cells(leading_specs(shared), rollup))
    changed = rollup.where(F.col("since").isNotNull()).select(*CELL).distinct()
    touched = cells.join(large_side(changed), CELL, "left_semi")
    asked = cells.join(large_side(touched.select("spec_id").distinct()), "spec_id", "left_semi")

    first, metric = F.col("since").isNull(), metric_value("metric")

    def move(rows: Column) -> Column:
        return F.when(F.sum(F.when(rows, F.col("n_diffs"))) > 0, F.sum(F.when(rows, F.col("diff")))).cast(MOVE_TYPE)

    answers = large_side(asked).join(rollup, CELL).groupBy(
        "spec_id", "grain", F.year("first_day").alias("year"),
        period_of(F.col("grain"), F.col("first_day")).alias("period")).agg(
        F.sum(F.when(first, F.col("n_rows"))).alias("old_rows"), F.sum("n_rows").alias("new_rows"),
        F.sum(F.when(first, metric)).alias("old_metric"), F.sum(metric).alias("new_metric"),
        move(first).alias("old_index_move"), move(F.lit(True)).alias("new_index_move"))
    had, has = F.coalesce(F.col("old_rows") > 0, F.lit(False)), F.col("new_rows") > 0
    apart = F.abs(F.col("old_metric") - F.col("new_metric"))
    same = (had & has & F.col("old_index_move").eqNullSafe(F.col("new_index_move"))
            & (apart <= SAME_WITHIN * F.greatest(F.lit(1.0), F.abs("old_metric"), F.abs("new_metric"))))
    differing = answers.where((had | has) & ~same).select(
        "spec_id", "grain", "year", "period", period_label(F.col("grain"), F.col("year"), F.col("period")).alias("label"),
        F.when(had, F.col("old_metric")).alias("old_metric"), F.when(has, F.col("new_metric")).alias("new_metric"),
        F.when(had, F.col("old_index_move")).alias("old_index_move"), F.when(has, F.col("new_index_move")).alias("new_index_move"))
    return shared.select("request_id", F.col("leader").alias("spec_id")).join(large_side(differing), "spec_id").drop("spec_id")


def reports_as_served(typed: DataFrame, updates: DataFrame, index: DataFrame, requests: DataFrame,
                      refresh_runs: DataFrame, reports_path: str, ttl_seconds: int = CACHE_SECONDS) -> DataFrame:
    """Every past report as its user saw it, with ``run_id`` and ``served_by``.

    A request is answered from the snapshot published last before it, which holds the documents fetched by the
    time its run started. It takes the report of an identical request answered less than ``ttl_seconds`` before from
    the same run; other reports are computed and stored below ``reports_path`` with their run and time.
    """
    spark = requests.sparkSession
    answered = report_request_latency(requests, refresh_runs).where(F.col("run_id").isNotNull()).select("request_id", "run_id")
    runs = answered.join(large_side(refresh_runs.select("run_id", "started_at")), "run_id")
    dated = cut_lineage(requests.join(large_side(runs), "request_id"))
    identity = F.concat_ws("/", F.col("run_id").cast("string"), spec_column())
    served = cut_lineage(reuse_fresh_reports(dated, ttl_seconds, identity))
    computing = dated.join(large_side(served.where(~F.col("hit"))), "request_id", "left_semi")

    base = case_panel_from_daily(base_history(typed))
    rollup = rollup_with_changes(base, panel_changes(typed, updates), index)
    computed = answer_requests(rollup, computing, as_of="started_at").join(
        large_side(computing.select("request_id", "run_id", F.col("submitted_at").alias("computed_at"))), "request_id")
    write_version(spark, reports_path, lambda target: computed.write.mode("errorifexists").parquet(target))
    stored = spark.read.parquet(resolve(spark, reports_path)).withColumnRenamed("request_id", "served_by")
    return served.join(large_side(stored), "served_by").select("request_id", "run_id", "served_by", *REPORT_COLUMNS)
