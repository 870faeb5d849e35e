"""series_lens: compare daily case series with a basket-of-shares index on Spark.

The package turns two landed feeds -- daily case counts per reporting territory and daily quotes
per share -- into two serving tables (a European case panel with day-over-day changes, and a daily
basket index), and answers comparison reports over them: period totals of a case measure beside
the index move and its running total, for one request or a whole table of requests.

Modules:
    functions  Column expressions: date parsing, Sunday weeks, period labels, report grain, keys.
    sources    Reading and writing feeds: typed views of the landed tables, feed documents,
               landing and result CSV folders, JDBC export.
    operators  DataFrame operators: case panel, basket index, merges, quality profiles, totals.
    plans      End-to-end jobs: refresh, comparison reports, request batches, SQL access.
    streaming  Structured Streaming jobs: refresh on notice, document merge, index upkeep,
               request answering.
    jobs       One function per named query, taking (spark, tables_dir).
"""

__version__ = "0.1.0"
