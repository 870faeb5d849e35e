"""Small hand-made feeds with known answers (all names, counts and prices are made up).

Cases: 7 March 2020 is a Saturday and 8 March is missing. Quotes: one share lacks an open on
6 March, and 11 March has quotes but no cases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CASES = [
    ("05/03/2020", 100, 0, "Germany", "Europe"),
    ("06/03/2020", 150, 2, "Germany", "Europe"),
    ("07/03/2020", 120, 3, "Germany", "Europe"),
    ("09/03/2020", 200, 4, "Germany", "Europe"),
    ("10/03/2020", -10, 4, "Germany", "Europe"),
    ("05/03/2020", 50, 1, "France", "Europe"),
    ("06/03/2020", None, 1, "France", "Europe"),
    ("09/03/2020", 80, 2, "France", "Europe"),
    ("05/03/2020", 30, 0, "Japan", "Asia"),
    ("05/03/2020", 1, 0, "Curaçao", "America"),
]
CASE_SCHEMA = ("dateRep string, cases long, deaths long, countriesAndTerritories string, "
               "continentExp string")

QUOTES = [
    ("2020-03-05", "AAA", 100.00, 98.00),
    ("2020-03-05", "BBB", 50.00, 49.50),
    ("2020-03-06", "AAA", 98.00, 99.00),
    ("2020-03-06", "BBB", None, 48.00),
    ("2020-03-09", "AAA", 99.00, 90.00),
    ("2020-03-09", "BBB", 48.00, 44.00),
    ("2020-03-10", "AAA", None, 91.00),
    ("2020-03-11", "AAA", 91.00, 92.00),
]
QUOTE_SCHEMA = "Date string, Share string, Open double, Close double"


def case_records(spark: SparkSession, rows=None) -> DataFrame:
    return spark.createDataFrame(rows if rows is not None else CASES, CASE_SCHEMA)


def share_quotes(spark: SparkSession, rows=None) -> DataFrame:
    return spark.createDataFrame(rows if rows is not None else QUOTES, QUOTE_SCHEMA)
