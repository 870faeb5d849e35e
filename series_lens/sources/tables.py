"""Landed feed tables and their typed views.

The landed tables keep every field as the feed gave it. The typed views give each row a real date
and the short column names the serving tables use, without dropping, merging or reordering rows.
Selecting only the needed columns right after the scan lets Parquet prune the rest.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from series_lens.functions.dates import parse_day_first, parse_iso_date
from series_lens.operators.joins import small_side

# Names of the landed and auxiliary tables, stored as <tables_dir>/<name>.parquet.
CASE_RECORDS = "case_records"
FEED_DOCUMENTS = "feed_documents"
SHARE_LIST = "share_list"
SHARE_QUOTES = "share_quotes"
REPORT_REQUESTS = "report_requests"
NOTICES = "notices"

CASE_COLUMNS = [
    "dateRep", "day", "month", "year", "cases", "deaths", "countriesAndTerritories", "geoId",
    "countryterritoryCode", "popData2019", "continentExp", "notification_rate_14d",
]
QUOTE_COLUMNS = [
    "Date", "Share", "Open", "High", "Low", "Close", "Change", "Traded_Volume", "Turnover",
    "Last_Price_of_the_Day", "Daily_Traded_Units", "Daily_Turnover",
]
PRICE_TYPE = "decimal(18,4)"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One landed table as a DataFrame (lazy; columns are pruned by later selects)."""
    return spark.read.parquet(table_path(tables_dir, name))


def typed_case_rows(case_records: DataFrame) -> DataFrame:
    """``date, cases, deaths, country, continent`` for every case record, repeats kept.

    ``date`` reads ``dateRep`` as day/month/year; unreadable text gives NULL. Names are kept
    exactly as landed (no trimming, case kept, NULLs kept).
    """
    return case_records.select(
        parse_day_first("dateRep").alias("date"),
        F.col("cases").cast("long").alias("cases"),
        F.col("deaths").cast("long").alias("deaths"),
        F.col("countriesAndTerritories").alias("country"),
        F.col("continentExp").alias("continent"),
    )


def typed_quote_rows(share_quotes: DataFrame) -> DataFrame:
    """``date, share, open, close`` for every landed quote, prices as exact decimals."""
    return share_quotes.select(
        parse_iso_date("Date").alias("date"),
        F.col("Share").alias("share"),
        F.col("Open").cast(PRICE_TYPE).alias("open"),
        F.col("Close").cast(PRICE_TYPE).alias("close"),
    )


def full_quote_rows(share_quotes: DataFrame) -> DataFrame:
    """All twelve quote columns in the landing order, the date typed and prices as decimals."""
    prices = {"Open", "High", "Low", "Close"}
    cols = []
    for name in QUOTE_COLUMNS:
        if name == "Date":
            cols.append(parse_iso_date("Date").alias("Date"))
        elif name == "Share":
            cols.append(F.col("Share"))
        elif name in prices:
            cols.append(F.col(name).cast(PRICE_TYPE).alias(name))
        else:
            cols.append(F.col(name).cast("double").alias(name))
    return share_quotes.select(*cols)


def union_tagged(frames: dict[str, DataFrame], tag: str = "Share") -> DataFrame:
    """Stack per-origin tables by column name, tagging each row with its origin.

    Duplicates are kept and missing columns become NULL. For many origins, prefer one scan of a
    folder partitioned by the tag (see ``read_quotes``): one plan instead of a union per origin.
    """
    tagged = [df.withColumn(tag, F.lit(name)) for name, df in frames.items()]
    out = tagged[0]
    for df in tagged[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


# What a symbol's history may hold; the symbol itself is the name of its folder.
HISTORY_SCHEMA = "Date string, Share string, " + ", ".join(
    f"{name} double" for name in QUOTE_COLUMNS if name not in ("Date", "Share"))


def read_quotes(spark: SparkSession, path: str, symbols: DataFrame | Iterable[str], start, end) -> DataFrame:
    """The histories of the given symbols within ``start..end`` (inclusive), stacked, all columns typed.

    ``path`` holds one folder of Parquet files per symbol, ``Share=<symbol>/``. One scan reads them all by column
    name: a column that a history lacks is NULL in its rows. Symbols are declared as text, so one that looks like a
    number or a date stays as listed. A listed symbol without a history adds no rows. ``symbols`` is a list, or
    a DataFrame with ``Share``; folders of other symbols are skipped.
    """
    raw = spark.read.schema(HISTORY_SCHEMA).parquet(path)
    if isinstance(symbols, DataFrame):
        raw = raw.join(small_side(symbols.select("Share").distinct()), "Share", "left_semi")
    else:
        raw = raw.where(F.col("Share").isin(list(symbols)))
    rows = full_quote_rows(raw)
    return rows.where(F.col("Date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
