"""Named jobs over a folder of landed tables.

Every function takes ``(spark, tables_dir)``, where ``tables_dir`` holds the landed tables as
``<name>.parquet`` (``case_records``, ``feed_documents``, ``share_list``, ``share_quotes``,
``report_requests``, ``notices``), and returns a DataFrame. Jobs that publish or land data write
below a fresh folder inside the session's shared checkpoint folder (``spark.checkpoint.dir``)
and return what they wrote, read back from where they wrote it when that is the result.

Saved report definitions (date ranges, names, measures) are module constants, so a scheduled
run always asks the same question of new data.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from series_lens.operators import basket, filters, incidence, merge, panel, quality, stats, totals
from series_lens.operators.joins import join_daily_index
from series_lens.plans import batch, cycle, history, landing, overview, refresh, report, requests, versions
from series_lens.plans.snapshots import INDEX_TABLE, PANEL_TABLE, read_serving, write_snapshot
from series_lens.sources import tables as T
from series_lens.sources.documents import rejected_documents as rejected_docs
from series_lens.streaming import documents as doc_stream
from series_lens.streaming import notices as notice_stream
from series_lens.streaming import quotes as quote_stream
from series_lens.streaming import requests as request_stream
from series_lens.workspace import cut_lineage, new_run_dir

# Region the served panel covers.
PANEL_CONTINENT = "Europe"
# Territory names left out by the exclusion job.
EXCLUDED_NAMES = ["Reports_from_transit_vessels", "Velkarad"]
# Date range of the quote landing.
QUOTE_START, QUOTE_END = "2020-01-01", "2021-12-31"
# Last day of the landed case feed; staleness is counted from this day.
FEED_AS_OF = "2021-11-30"
# Forecasts start the day after the feed ends, and are shown for the weeks since this day.
FORECAST_WEEK, FIRST_FORECAST = "2021-12-01", "2021-01-06"
# The flagship saved report: weekly cases of the hot country's territories.
REPORT_START, REPORT_END = "2020-09-01", "2021-02-28"
REPORT_CODE = "VLK"
REPORT_NAMES = ["velkarad", "Unknown land 12"]
# Day-grain report with the index counted once per date.
ONCE_START, ONCE_END = "2021-01-04", "2021-01-22"
# Month-grain report of relative daily change of deaths.
RELATIVE_START, RELATIVE_END = "2020-03-01", "2020-12-31"
# Continent-level saved report: continents as listed (exact match).
CONTINENTS = ["Europe", "Asia"]
# Country-level saved report: parent-country codes as listed (exact match).
COUNTRY_CODES = ["VLK", "vlk"]
# Parameters of the saved SQL query run against the serving tables.
SQL_ARGS = {"start": "2020-09-01", "end": "2021-02-28"}
SAVED_SQL = """
SELECT i.date, COUNT(*) AS territories, SUM(i.cases) AS cases, SUM(i.deaths) AS deaths,
       MAX(d.diff) AS index_move
FROM infects i JOIN dax d ON i.date = d.date
WHERE i.date BETWEEN CAST(:start AS DATE) AND CAST(:end AS DATE)
GROUP BY i.date
"""


# Shared inputs -----------------------------------------------------------------------------

def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return T.read_table(spark, tables_dir, name)


def _typed_cases(spark, tables_dir) -> DataFrame:
    return T.typed_case_rows(_table(spark, tables_dir, T.CASE_RECORDS))


def _typed_quotes(spark, tables_dir) -> DataFrame:
    return T.typed_quote_rows(_table(spark, tables_dir, T.SHARE_QUOTES))


def _panel(spark, tables_dir) -> DataFrame:
    return panel.build_case_panel(_typed_cases(spark, tables_dir), PANEL_CONTINENT)


def _index(spark, tables_dir) -> DataFrame:
    return basket.build_basket_index(_typed_quotes(spark, tables_dir))


def _served_index(spark, tables_dir) -> DataFrame:
    """The index materialised once, so its size check and its joins read it cheaply."""
    return cut_lineage(_index(spark, tables_dir))


def _daily(spark, tables_dir) -> DataFrame:
    """Landed rows unique per (date, country), all continents, before any document."""
    return panel.daily_case_rows(_typed_cases(spark, tables_dir))


def _updates(spark, tables_dir) -> DataFrame:
    return history.document_updates(_table(spark, tables_dir, T.FEED_DOCUMENTS))


def _requests(spark, tables_dir) -> DataFrame:
    return _table(spark, tables_dir, T.REPORT_REQUESTS)


def _report_names(spark, tables_dir) -> DataFrame:
    """Saved names plus every territory the feed files under the report's country code."""
    coded = (_table(spark, tables_dir, T.CASE_RECORDS)
             .where(F.col("countryterritoryCode") == REPORT_CODE)
             .select(F.col("countriesAndTerritories").alias("country")))
    listed = spark.createDataFrame([(n,) for n in REPORT_NAMES], "country string")
    return coded.unionByName(listed).where(F.col("country").isNotNull()).distinct()


def _saved_report(spark, tables_dir, start: str, end: str, measure: str, relative: bool = False,
                  index_once: bool = False) -> DataFrame:
    """A report on the saved names. Only their rows of the range, and of the day before it for the
    changes of its first day, go into the panel."""
    names = _report_names(spark, tables_dir)
    day_before = F.date_sub(F.lit(start).cast("date"), 1)
    rows = filters.filter_date_range(_typed_cases(spark, tables_dir), day_before, end)
    rows = rows.join(names, "country", "left_semi")
    return report.compare_report(panel.build_case_panel(rows, PANEL_CONTINENT), _index(spark, tables_dir),
                                 start, end, names, measure=measure, relative=relative, index_once=index_once)


def _batch_reports(spark, tables_dir) -> DataFrame:
    return batch.compare_report_batch(build_case_panel(spark, tables_dir),
                                      _served_index(spark, tables_dir),
                                      _requests(spark, tables_dir))


# Typed views, filters and joins ------------------------------------------------------------

def typed_case_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed case record with a real date and short column names."""
    return _typed_cases(spark, tables_dir)


def typed_quote_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed quote's date, symbol, open and close, prices as exact decimals."""
    return _typed_quotes(spark, tables_dir)


def continent_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed case rows of the panel's continent, exact match."""
    return filters.filter_region(_typed_cases(spark, tables_dir), PANEL_CONTINENT)


def exclude_territory_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed case rows without the excluded names; rows without a name are kept."""
    return filters.exclude_entities(_typed_cases(spark, tables_dir), EXCLUDED_NAMES)


def previous_day_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """European rows paired with every row of the same territory one day earlier."""
    return panel.previous_day_join(_typed_cases(spark, tables_dir), PANEL_CONTINENT)


def build_case_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The served case panel, published as serving table infects."""
    return refresh.serve_table(_panel(spark, tables_dir), new_run_dir(spark, "serving"),
                               PANEL_TABLE)


def build_basket_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The served basket index, published as serving table dax."""
    return refresh.serve_table(_index(spark, tables_dir), new_run_dir(spark, "serving"),
                               INDEX_TABLE)


def align_on_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Panel rows beside the same day's index; days without an index row drop out."""
    return join_daily_index(_panel(spark, tables_dir), _served_index(spark, tables_dir))


def unquoted_listed_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed symbols the quote feed delivered nothing for."""
    return quality.unquoted_listed_shares(_table(spark, tables_dir, T.SHARE_LIST),
                                          _table(spark, tables_dir, T.SHARE_QUOTES))


# Feed documents and merges -----------------------------------------------------------------

def ingest_case_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land every record of the readable feed documents as a ``;`` CSV landing."""
    run = new_run_dir(spark, "case-landing")
    return landing.ingest_case_documents(_table(spark, tables_dir, T.FEED_DOCUMENTS),
                                         f"{run}/infections", f"{run}/rejected")


def rejected_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed documents that cannot be landed, with the reason."""
    return rejected_docs(_table(spark, tables_dir, T.FEED_DOCUMENTS))


def ingest_share_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land every listed symbol's quotes in the landing range as a ``;`` CSV landing."""
    run = new_run_dir(spark, "quote-landing")
    return landing.ingest_share_quotes(_table(spark, tables_dir, T.SHARE_QUOTES),
                                       _table(spark, tables_dir, T.SHARE_LIST),
                                       QUOTE_START, QUOTE_END, f"{run}/quotes")


def merge_case_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the feed documents into the landed history and write it as the new history."""
    run = new_run_dir(spark, "case-history")
    merged = history.merge_documents_into_history(
        _table(spark, tables_dir, T.CASE_RECORDS), _table(spark, tables_dir, T.FEED_DOCUMENTS),
        f"{run}/history", f"{run}/rejected")
    return merged.select(*merge.MERGED_COLUMNS)


def feed_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed day counts changed by a later fetch, with old and new values."""
    return merge.feed_revisions(_typed_cases(spark, tables_dir), _updates(spark, tables_dir))


def build_case_panel_merged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The case panel built from the merged history."""
    merged = merge.merge_case_updates(_typed_cases(spark, tables_dir),
                                      _updates(spark, tables_dir))
    return panel.case_panel_from_daily(merged, PANEL_CONTINENT)


def upsert_case_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Serve the panel, apply the feed documents to the affected months, read it back."""
    run = new_run_dir(spark, "served-panel")
    path = f"{run}/infects"
    cases = _table(spark, tables_dir, T.CASE_RECORDS)
    history.serve_case_panel(cases, path)
    history.upsert_case_panel(cases, _table(spark, tables_dir, T.FEED_DOCUMENTS), path)
    return history.read_partitioned(spark, path, panel.PANEL_COLUMNS)


# Landing, refresh and export ---------------------------------------------------------------

def publish_landing_notice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land both feeds, then write one new-data notice; returns the notice written."""
    run = new_run_dir(spark, "publish")
    landing.publish_landing_notice(
        _table(spark, tables_dir, T.CASE_RECORDS), _table(spark, tables_dir, T.SHARE_QUOTES),
        _table(spark, tables_dir, T.SHARE_LIST), f"{run}/landing", f"{run}/notices",
        QUOTE_START, QUOTE_END)
    return spark.read.parquet(f"{run}/notices").select("topic", "value")


def refresh_serving_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild and publish the serving snapshot; returns the row count of each table."""
    run = new_run_dir(spark, "serving")
    return refresh.refresh_serving_snapshot(
        spark, T.table_path(tables_dir, T.CASE_RECORDS),
        T.table_path(tables_dir, T.SHARE_QUOTES), run)


def import_cycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole cycle from fetched feeds to answered requests; returns every valid request's report."""
    feeds = cycle.Feeds(*(_table(spark, tables_dir, name) for name in (
        T.FEED_DOCUMENTS, T.CASE_RECORDS, T.SHARE_QUOTES, T.SHARE_LIST, T.REPORT_REQUESTS)), QUOTE_START, QUOTE_END)
    return cycle.run_import_cycle(feeds, new_run_dir(spark, "import-cycle"), "first")


def result_folder_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the panel as a multi-part CSV folder and the index as one sorted file; read the
    panel folder back."""
    run = new_run_dir(spark, "results")
    refresh.write_result_folders(_panel(spark, tables_dir), _index(spark, tables_dir),
                                 f"{run}/corona", f"{run}/dax")
    return refresh.read_panel_result(spark, f"{run}/corona")


def _sql_url() -> str:
    # An embedded in-memory database: only this Spark process sees it.
    return f"jdbc:derby:memory:series_lens_{uuid.uuid4().hex[:10]};create=true"


def export_sql_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace SQL tables infects and dax with the serving tables; read infects back."""
    p = cut_lineage(_panel(spark, tables_dir))
    return refresh.export_sql_tables(p, _served_index(spark, tables_dir), _sql_url())


def reconcile_sql_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the serving tables, then list rows that differ from a fresh computation."""
    url = _sql_url()
    p, i = cut_lineage(_panel(spark, tables_dir)), _served_index(spark, tables_dir)
    refresh.export_sql_tables(p, i, url)
    return refresh.reconcile_sql_export(_panel(spark, tables_dir), _index(spark, tables_dir),
                                        url)


def run_sql_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The saved SQL query with bound parameters over the serving tables."""
    run = new_run_dir(spark, "serving")
    write_snapshot(_panel(spark, tables_dir), _index(spark, tables_dir), run)
    served = {PANEL_TABLE: read_serving(spark, run, PANEL_TABLE),
              INDEX_TABLE: read_serving(spark, run, INDEX_TABLE)}
    return refresh.run_sql(spark, SAVED_SQL, served, SQL_ARGS)


def refresh_on_notice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consume the notification stream, refreshing the snapshot on each trigger; returns the
    distinct triggering messages."""
    run = new_run_dir(spark, "notice-refresh")
    cases_path = T.table_path(tables_dir, T.CASE_RECORDS)
    quotes_path = T.table_path(tables_dir, T.SHARE_QUOTES)

    def do_refresh() -> None:
        refresh.refresh_serving_snapshot(spark, cases_path, quotes_path, f"{run}/serving")

    source = _table_stream(spark, tables_dir, T.NOTICES)
    notice_stream.refresh_on_notice(source, do_refresh, f"{run}/state", f"{run}/checkpoint")
    return notice_stream.recorded_triggers(spark, f"{run}/state")


# Requests and reports ----------------------------------------------------------------------

def request_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every request with its rejection reason, NULL when usable."""
    return requests.validate_requests(_requests(spark, tables_dir))


def request_grains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report grain of every request with both dates."""
    return requests.request_grains(_requests(spark, tables_dir))


def request_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canonical identity of every valid request."""
    return requests.request_keys(_requests(spark, tables_dir))


def popular_territories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many valid requests name each territory."""
    return requests.popular_territories(_requests(spark, tables_dir))


def reuse_fresh_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which valid requests a 300-second result cache would serve, and from which request."""
    return requests.reuse_fresh_reports(_requests(spark, tables_dir))


def compare_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The saved weekly comparison report of the hot country's territories."""
    return _saved_report(spark, tables_dir, REPORT_START, REPORT_END, "cases")


def compare_report_index_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The saved daily report with the index move counted once per date."""
    return _saved_report(spark, tables_dir, ONCE_START, ONCE_END, "cases", index_once=True)


def compare_report_relative(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The saved monthly report of summed daily relative changes of deaths."""
    return _saved_report(spark, tables_dir, RELATIVE_START, RELATIVE_END, "deaths", relative=True)


def country_compare_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The saved weekly report at parent-country level."""
    rollup = totals.country_rollup_panel(_table(spark, tables_dir, T.CASE_RECORDS))
    as_panel = rollup.select("date", F.col("code").alias("country"), "cases",
                             F.lit(None).cast("long").alias("deaths"),
                             F.lit(None).cast("double").alias("cases_rel_diff"),
                             F.lit(None).cast("double").alias("deaths_rel_diff"))
    return report.compare_report(as_panel, _index(spark, tables_dir), REPORT_START, REPORT_END,
                                 COUNTRY_CODES, measure="cases", relative=False)


def compare_report_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid submitted request answered in one job, written as a report table keyed by
    request_id, with rejected requests kept as a side output."""
    run = new_run_dir(spark, "reports")
    return batch.run_report_batch(build_case_panel(spark, tables_dir), _served_index(spark, tables_dir),
                                  _requests(spark, tables_dir), f"{run}/reports",
                                  f"{run}/rejected")


def serve_stored_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid request's report rows, served from a stored report while an identical one is fresh."""
    return batch.serve_stored_reports(build_case_panel(spark, tables_dir), _served_index(spark, tables_dir),
                                      _requests(spark, tables_dir), f"{new_run_dir(spark, 'stored-reports')}/reports")


def series_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Axis bounds of every answered request."""
    return batch.series_bounds(_batch_reports(spark, tables_dir))


def scaled_report_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every answered request's rows scaled onto 0..1."""
    return batch.scaled_report_batch(_batch_reports(spark, tables_dir))


def report_json_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid request's report as the chart's JSON series."""
    return batch.report_json_series(_batch_reports(spark, tables_dir),
                                    _requests(spark, tables_dir))


def monthly_reports_all_territories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly case totals and index moves for every served territory."""
    return overview.monthly_reports_all_territories(_panel(spark, tables_dir),
                                                    _served_index(spark, tables_dir))


def index_period_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly index moves and their running total."""
    return overview.index_period_moves(_index(spark, tables_dir))


def list_territories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Territories a user can pick, ascending."""
    return overview.list_territories(_panel(spark, tables_dir))


def period_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar attributes and labels of every report date."""
    return overview.period_calendar(_typed_cases(spark, tables_dir))


# Profiles and totals -----------------------------------------------------------------------

def weekly_territory_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly case and death totals for every territory on all continents."""
    return totals.weekly_territory_totals(_daily(spark, tables_dir))


def country_rollup_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Territories rolled up to their parent country per day, with the previous day."""
    return totals.country_rollup_panel(_table(spark, tables_dir, T.CASE_RECORDS))


def continent_daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily case and death totals per continent across all territories."""
    return totals.continent_daily_totals(_daily(spark, tables_dir))


def cumulative_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running case and death totals for every territory and day."""
    return totals.cumulative_cases(_daily(spark, tables_dir))


def latest_territory_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each territory's latest report, totals to date and days since it."""
    return totals.latest_territory_status(_daily(spark, tables_dir), FEED_AS_OF)


def territory_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each territory's reporting span and the calendar days missing inside it."""
    return quality.territory_gaps(_daily(spark, tables_dir))


def duplicate_case_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Territory-days reported more than once, exact repeats told from conflicts."""
    return quality.duplicate_case_keys(_table(spark, tables_dir, T.CASE_RECORDS))


def quarantine_case_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed case rows the refresh cannot use, with the reason."""
    return quality.quarantine_case_records(_table(spark, tables_dir, T.CASE_RECORDS))


def quote_quality_by_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quote feed profile per symbol: coverage, missing prices, repeats, weekends."""
    return quality.quote_quality_by_share(_table(spark, tables_dir, T.SHARE_QUOTES))


def index_coverage_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, how many shares contributed an open, a close and both."""
    return quality.index_coverage_by_date(_typed_quotes(spark, tables_dir))


def territory_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One attribute row per territory code: name, country code, continent, population."""
    return quality.territory_directory(_table(spark, tables_dir, T.CASE_RECORDS))


def territory_index_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per served territory, correlation of daily cases with the index move."""
    return stats.territory_index_correlation(align_on_date(spark, tables_dir))


def approx_reporting_territories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated reporting territories per continent and week (sketch-based)."""
    return stats.approx_reporting_territories(_typed_cases(spark, tables_dir))


def approx_change_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated weekly median and 90th percentile of day-over-day case change."""
    return stats.approx_change_quantiles(_panel(spark, tables_dir))


# Streams -----------------------------------------------------------------------------------

def _table_stream(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A landed table, one file or a folder of part files, read as a file stream."""
    schema = _table(spark, tables_dir, name).schema
    # A pattern, even one that fits only this path, lets the source take a file as well as a folder.
    return spark.readStream.schema(schema).parquet(f"{tables_dir}/{name}.parque[t]")


def stream_case_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge streamed feed documents into the case history; returns the history."""
    run = new_run_dir(spark, "document-stream")
    doc_stream.stream_case_documents(
        _table_stream(spark, tables_dir, T.FEED_DOCUMENTS),
        _table(spark, tables_dir, T.CASE_RECORDS), f"{run}/history", f"{run}/rejected",
        f"{run}/checkpoint")
    return doc_stream.merged_history(spark, f"{run}/history")


def stream_basket_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maintain the index from streamed quote rows; returns the index."""
    run = new_run_dir(spark, "quote-stream")
    quote_stream.stream_basket_index(_table_stream(spark, tables_dir, T.SHARE_QUOTES),
                                     f"{run}/state", f"{run}/checkpoint")
    return quote_stream.served_index(spark, f"{run}/state")


def stream_report_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answer streamed requests against a fixed published snapshot; returns the reports."""
    run = new_run_dir(spark, "request-stream")
    write_snapshot(_panel(spark, tables_dir), _index(spark, tables_dir), f"{run}/serving")
    p = read_serving(spark, f"{run}/serving", PANEL_TABLE)
    i = read_serving(spark, f"{run}/serving", INDEX_TABLE)
    request_stream.stream_report_requests(
        _table_stream(spark, tables_dir, T.REPORT_REQUESTS), p, i, f"{run}/reports",
        f"{run}/rejected", f"{run}/checkpoint")
    return request_stream.answered_reports(spark, f"{run}/reports")


# Queries of the comparison domain beyond the served tables ---------------------------------

def share_contributions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which shares drive the basket: weekly contribution of each share to the index move."""
    return basket.share_contributions(_typed_quotes(spark, tables_dir))


def lagged_index_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lead-lag relation: correlation of each territory's cases with earlier index moves."""
    return stats.lagged_index_correlation(_panel(spark, tables_dir),
                                          _served_index(spark, tables_dir))


def continent_compare_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The saved weekly report at continent level: daily continent case totals (all reporting
    territories) beside the index move and its running total."""
    daily = totals.continent_daily_totals(_daily(spark, tables_dir))
    as_panel = daily.select("date", F.col("continent").alias("country"), "cases", "deaths",
                            F.lit(None).cast("double").alias("cases_rel_diff"),
                            F.lit(None).cast("double").alias("deaths_rel_diff"))
    return report.compare_report(as_panel, _index(spark, tables_dir), REPORT_START, REPORT_END,
                                 CONTINENTS, measure="cases", relative=False)


def request_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report-service load per day: requests, rejections, cache hits and misses, distinct
    reports asked for."""
    return requests.request_traffic(_requests(spark, tables_dir))


def territory_compare_report_scaled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The saved comparison report with its bounds and both curves scaled to 0-1, for one chart."""
    return batch.scaled_report(compare_report(spark, tables_dir))


def report_request_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How old the snapshot was that answered each valid request."""
    return requests.report_request_latency(_requests(spark, tables_dir),
                                           _table(spark, tables_dir, "refresh_runs"))


# Reports across feed fetches ---------------------------------------------------------------

def report_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods of submitted reports that later feed documents changed, with old and new values."""
    return versions.report_corrections(_panel(spark, tables_dir), build_case_panel_merged(spark, tables_dir),
                                       _served_index(spark, tables_dir), _requests(spark, tables_dir))


def reports_as_served(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid request's report from the snapshot that was served when it was submitted."""
    return versions.reports_as_served(
        _typed_cases(spark, tables_dir), _updates(spark, tables_dir), _served_index(spark, tables_dir),
        _requests(spark, tables_dir), _table(spark, tables_dir, "refresh_runs"),
        f"{new_run_dir(spark, 'served-reports')}/reports")


# Quotes, incidence and names ---------------------------------------------------------------

def weighted_basket_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A weighted daily index whose level doesn't jump when a share joins, leaves or misses a day."""
    return basket.weighted_basket_index(_typed_quotes(spark, tables_dir), _table(spark, tables_dir, "share_weights"))


def quote_calendar_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trading days that a share has no quote for, and quotes dated off the exchange calendar."""
    return quality.quote_calendar_gaps(_typed_quotes(spark, tables_dir), _table(spark, tables_dir, "exchange_calendar"))


def territory_incidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cases of the last 14 calendar days per 100,000 residents, for every territory and day."""
    return incidence.territory_incidence(_daily(spark, tables_dir), _table(spark, tables_dir, T.CASE_RECORDS))


def case_waves_beside_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every territory's case waves, each with the index move from its first to its last day."""
    rates = incidence.territory_incidence(_daily(spark, tables_dir), _table(spark, tables_dir, T.CASE_RECORDS), "cases")
    return incidence.case_waves(rates, _served_index(spark, tables_dir))


def forecast_weekly_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast cases of every served territory for the coming week, and for past weeks beside the reported ones."""
    return incidence.forecast_weekly_cases(_panel(spark, tables_dir), FORECAST_WEEK, FIRST_FORECAST)


def unmatched_requested_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requested names that match no served territory, with served names that differ only in case."""
    typed = _typed_cases(spark, tables_dir)
    served = filters.filter_region(typed, PANEL_CONTINENT).where(F.col("date").isNotNull() & F.col("country").isNotNull())
    return requests.unmatched_requested_names(_requests(spark, tables_dir), served.select("country"), typed.select("country"))
