"""Delimited text: landing files (``;``) and result folders (``,``).

Readers bind columns by their header names, never by position: a folder is read with every
column as text, then each wanted column is selected by name and converted with a ``try_``
cast, so a landing written in another column order still lands in the right place and a bad
value becomes NULL instead of failing the job.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from series_lens.functions.dates import parse_iso_date
from series_lens.sources.tables import CASE_COLUMNS, PRICE_TYPE, QUOTE_COLUMNS
from series_lens.sources.versions import resolve, write_version

# Declared types of the landed case feed, by header name.
CASE_TYPES = {
    "dateRep": "string", "day": "string", "month": "string", "year": "string",
    "cases": "long", "deaths": "long", "countriesAndTerritories": "string", "geoId": "string",
    "countryterritoryCode": "string", "popData2019": "long", "continentExp": "string",
    "notification_rate_14d": "double",
}

# Declared types of the landed quote feed, by header name.
QUOTE_TYPES = {
    "Date": "date", "Share": "string", "Open": PRICE_TYPE, "High": PRICE_TYPE,
    "Low": PRICE_TYPE, "Close": PRICE_TYPE, "Change": "double", "Traded_Volume": "double",
    "Turnover": "double", "Last_Price_of_the_Day": "double", "Daily_Traded_Units": "double",
    "Daily_Turnover": "double",
}


# A file is read by one task, so files hold at most so many rows.
MAX_FILE_ROWS = 1_000_000
# Quotes are doubled inside quoted values, and text is neither trimmed nor cut at line breaks.
_EMPTY = "\0"  # stands for a quoted empty text while reading, as Spark takes "" for NULL
_EXACT_TEXT = {"escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def _convert(name: str, type_name: str, empty_is_missing: bool):
    c = F.col(f"`{name}`")
    if type_name == "string" and not empty_is_missing:
        return F.when(c == _EMPTY, "").otherwise(c).alias(name)
    c = F.when(c != "", c)
    if type_name == "string":
        return c.alias(name)
    if type_name == "date":
        return parse_iso_date(c).alias(name)
    return c.try_cast(type_name).alias(name)


def read_delimited(spark: SparkSession, path: str, sep: str = ";",
                   types: Mapping[str, str] | None = None,
                   infer_types: bool = False, empty_is_missing: bool = True) -> DataFrame:
    """Read a header CSV folder, binding columns by header name.

    A versioned output (see ``sources.versions``) is read at its current version.

    With ``types`` the result has exactly those columns, in that order, converted by name; a
    column missing from the header is an error. Without ``types`` every header column is
    returned as text, or with inferred types when ``infer_types`` (an extra pass over the
    data). Empty fields read as NULL; without ``empty_is_missing`` a quoted empty text stays. A
    value may hold line breaks, so each file is read by one task; a single huge file can't be split.
    """
    raw = (spark.read.option("header", True).option("sep", sep).option("encoding", "UTF-8")
           .option("inferSchema", infer_types and types is None).option("mode", "PERMISSIVE")
           .options(multiLine=True, emptyValue="" if empty_is_missing else _EMPTY, **_EXACT_TEXT)
           .csv(resolve(spark, path)))
    if types is None:
        return raw
    missing = [n for n in types if n not in raw.columns]
    if missing:
        raise ValueError(f"columns {missing} are not in the header of {path}")
    return raw.select(*[_convert(n, t, empty_is_missing) for n, t in types.items()])


def read_landed_cases(spark: SparkSession, path: str) -> DataFrame:
    """The landed case feed with declared types, in the table's column order."""
    return read_delimited(spark, path, ";", {n: CASE_TYPES[n] for n in CASE_COLUMNS})


def read_landed_quotes(spark: SparkSession, path: str) -> DataFrame:
    """The landed quote feed with declared types, prices as exact decimals."""
    return read_delimited(spark, path, ";", {n: QUOTE_TYPES[n] for n in QUOTE_COLUMNS})


def write_landing(df: DataFrame, path: str, columns: list[str] | None = None) -> str:
    """Replace a feed landing with ``;``-separated UTF-8 CSV part files with headers.

    The landing is versioned: the new files go to a new version folder that is published once
    complete, so readers switch from the old landing to the whole new one at once and nothing
    is deleted. Returns the version id.
    """
    out = df.select(*columns) if columns else df
    return write_version(df.sparkSession, path, lambda target: (
        out.write.mode("errorifexists").option("header", True).option("sep", ";").option("maxRecordsPerFile", MAX_FILE_ROWS)
        .option("encoding", "UTF-8").options(**_EXACT_TEXT).csv(target)))


def write_result(df: DataFrame, path: str, single_file: bool = False,
                 sort_by: list[str] | None = None, parts: int | None = None) -> str:
    """Write a comma-separated result folder with headers, replacing its current contents.

    ``single_file`` gathers the rows into one part file, sorted by ``sort_by``; use it only for
    tables with a bounded row count such as the daily index. Otherwise the rows are spread over ``parts``
    part files, by default as many as the cluster runs tasks at once and at least two, or more if they get
    large. Like landings, results are versioned; returns the id.
    """
    out = df
    if single_file:
        out = out.repartition(1)
        if sort_by:
            out = out.sortWithinPartitions(*sort_by)
    else:
        out = out.repartition(parts or max(2, df.sparkSession.sparkContext.defaultParallelism))
    return write_version(df.sparkSession, path, lambda target: (
        out.write.mode("errorifexists").option("header", True).option("sep", ",")
        .option("maxRecordsPerFile", 0 if single_file else MAX_FILE_ROWS).options(**_EXACT_TEXT).csv(target)))


def read_result(spark: SparkSession, path: str, types: Mapping[str, str]) -> DataFrame:
    """Read every part of a result folder (marker files are skipped) with declared types."""
    return read_delimited(spark, path, ",", types, empty_is_missing=False)
