"""Data-quality profiles of the landed feeds.

These find what distorts the serving tables before it reaches them: repeated and conflicting
reports, rows the refresh cannot use, gaps in a territory's series, and quotes that leave the
basket index unbalanced. Every profile is a grouped aggregation with partial (map-side)
combining, so a territory or share holding a large share of all rows costs no more than any
other group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from series_lens.operators.joins import small_side

from series_lens.functions.dates import parse_day_first, parse_iso_date
from series_lens.sources.tables import CASE_COLUMNS, QUOTE_COLUMNS


def _row_digest(case_records: DataFrame) -> Column:
    """A 128-bit digest of all landed columns; NULL differs from empty text, and 0.0 equals -0.0."""
    fractions = {f.name for f in case_records.schema if f.dataType.typeName() in ("float", "double")}
    values = [(F.col(c) + F.lit(0.0)).alias(c) if c in fractions else F.col(c) for c in CASE_COLUMNS]
    return F.unhex(F.md5(F.to_json(F.struct(*values))))


def duplicate_case_keys(case_records: DataFrame) -> DataFrame:
    """(date, country) keys held by more than one row, with the count of distinct rows.

    ``distinct_rows`` compares all twelve landed columns, NULL equal to NULL, so 1 means exact
    repeats only. Rows are told apart by a digest, so the one shuffle carries no full rows, and
    exact repeats collapse before it.
    """
    keyed = case_records.select(parse_day_first("dateRep").alias("date"),
                                F.col("countriesAndTerritories").alias("country"),
                                _row_digest(case_records).alias("row"))
    keyed = keyed.where(F.col("date").isNotNull() & F.col("country").isNotNull())
    per_key = keyed.groupBy("date", "country").agg(F.count("*").alias("rows"),
                                                   F.size(F.collect_set("row")).alias("distinct_rows"))
    return per_key.where(F.col("rows") > 1).select(
        "date", "country", F.col("rows").cast("long"), F.col("distinct_rows").cast("long"))


def quarantine_case_records(case_records: DataFrame) -> DataFrame:
    """Landed rows the refresh cannot use, unchanged, with a reason.

    ``bad_date`` when ``dateRep`` is not a day/month/year date; otherwise ``missing_territory``
    when the territory name is NULL. A map-only filter: no shuffle.
    """
    reason = (F.when(parse_day_first("dateRep").isNull(), F.lit("bad_date"))
              .when(F.col("countriesAndTerritories").isNull(), F.lit("missing_territory")))
    return (case_records.select(reason.alias("reason"), *CASE_COLUMNS)
            .where(F.col("reason").isNotNull()))


def territory_gaps(daily: DataFrame) -> DataFrame:
    """Per territory: first and last date, days reported and calendar days missing between."""
    g = daily.groupBy("country").agg(F.min("date").alias("first_date"),
                                     F.max("date").alias("last_date"),
                                     F.count("*").alias("days_reported"))
    span = F.datediff("last_date", "first_date") + F.lit(1)
    return g.select("country", "first_date", "last_date",
                    F.col("days_reported").cast("long"),
                    (span - F.col("days_reported")).cast("long").alias("days_missing"))


def territory_directory(case_records: DataFrame) -> DataFrame:
    """One attribute row per territory code: least non-NULL name, country code, continent and
    population (text by code point), and the number of landed rows."""
    return case_records.groupBy("geoId").agg(
        F.min("countriesAndTerritories").alias("name"),
        F.min("countryterritoryCode").alias("code"),
        F.min("continentExp").alias("continent"),
        F.min("popData2019").cast("long").alias("population"),
        F.count("*").cast("long").alias("rows"),
    )


def quote_quality_by_share(share_quotes: DataFrame) -> DataFrame:
    """Per symbol: rows, distinct dates and their range, missing prices, repeats, weekend rows.

    Rows are first counted per distinct full row, so ``repeated_rows`` is rows minus distinct
    rows over all twelve columns; the per-symbol roll-up then combines partially on each task.
    """
    per_row = share_quotes.groupBy(*QUOTE_COLUMNS).agg(F.count("*").alias("n"))
    d = parse_iso_date("Date")
    weekend = F.dayofweek(d).isin(1, 7)
    rolled = per_row.groupBy(F.col("Share").alias("share")).agg(
        F.sum("n").alias("rows"),
        F.count_distinct(d).alias("distinct_dates"),
        F.min(d).alias("first_date"),
        F.max(d).alias("last_date"),
        F.sum(F.when(F.col("Open").isNull(), F.col("n")).otherwise(0)).alias("missing_open"),
        F.sum(F.when(F.col("Close").isNull(), F.col("n")).otherwise(0)).alias("missing_close"),
        (F.sum("n") - F.count("*")).alias("repeated_rows"),
        F.sum(F.when(weekend, F.col("n")).otherwise(0)).alias("weekend_rows"),
    )
    return rolled.select("share", *[F.col(c).cast("long").alias(c) for c in
                                    ("rows", "distinct_dates")],
                         "first_date", "last_date",
                         *[F.col(c).cast("long").alias(c) for c in
                           ("missing_open", "missing_close", "repeated_rows", "weekend_rows")])


def index_coverage_by_date(typed_quotes: DataFrame) -> DataFrame:
    """Per day, how many shares contributed an open, a close, and both in one row.

    First one row per (date, share) with flags, then counts per date; both steps combine
    partially, so a day's row count never gathers in one task.
    """
    per_share = (typed_quotes.where(F.col("date").isNotNull())
                 .groupBy("date", "share").agg(
                     F.max(F.col("open").isNotNull().cast("int")).alias("o"),
                     F.max(F.col("close").isNotNull().cast("int")).alias("c"),
                     F.max((F.col("open").isNotNull() & F.col("close").isNotNull())
                           .cast("int")).alias("b")))
    return per_share.groupBy("date").agg(
        F.count("*").cast("long").alias("shares"),
        F.sum("o").cast("long").alias("with_open"),
        F.sum("c").cast("long").alias("with_close"),
        F.sum("b").cast("long").alias("with_both"),
    )


def unquoted_listed_shares(share_list: DataFrame, share_quotes: DataFrame) -> DataFrame:
    """Listed symbols without a single quote row (exact, case-sensitive match)."""
    quoted = share_quotes.select("Share").distinct()
    return share_list.select("Share", "company").join(quoted, "Share", "left_anti")


def quote_calendar_gaps(typed_quotes: DataFrame, calendar: DataFrame, late_days: int = 7) -> DataFrame:
    """``share, date, issue, late_for``: trading days that a share misses, and its quotes dated off the calendar.

    A quote off the calendar was probably delivered late for the latest trading day of the ``late_days`` before
    it that the share has no quote for; without such a day it is a stray quote.
    """
    quoted = typed_quotes.where(F.col("date").isNotNull()).select("share", "date").distinct()
    trading = small_side(calendar.where(F.col("Day_Type") == "trading").select(F.col("Date").alias("date")).distinct())
    spans = quoted.groupBy("share").agg(F.min("date").alias("first"), F.max("date").alias("last"))
    missing = (spans.select("share", F.explode(F.sequence("first", "last")).alias("date")).join(trading, "date", "left_semi")
               .join(quoted, ["share", "date"], "left_anti"))
    off = quoted.join(trading, "date", "left_anti")
    free = (off.select("share", F.col("date").alias("off"), F.explode(F.sequence(
        F.date_sub("date", late_days), F.date_sub("date", 1))).alias("date"))
        .join(trading, "date", "left_semi").join(quoted, ["share", "date"], "left_anti")
        .groupBy("share", F.col("off").alias("date")).agg(F.max("date").alias("late_for")))
    return missing.select("share", "date", F.lit("missing").alias("issue"), F.lit(None).cast("date").alias("late_for")).unionByName(
        off.join(free, ["share", "date"], "left").select("share", "date", F.lit("off_calendar").alias("issue"), "late_for"))
