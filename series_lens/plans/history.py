"""Keeping the landed case history and the served panel current with later feed fetches.

The merged history and the served panel are stored as Parquet folders partitioned by month of
``date``. An update rewrites only the months it touches (dynamic partition overwrite), so a
batch of late corrections costs the size of the affected months, not of the whole history.
New content is always computed from the sources (landed rows plus documents) or materialised
before it replaces what it was read from, and every rewrite is idempotent. A table is created
once (the folder must be new) and afterwards only updated in place, month by month.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from series_lens.operators.merge import case_updates, merge_case_updates
from series_lens.operators.panel import PANEL_COLUMNS, build_case_panel, case_panel_from_daily
from series_lens.sources.documents import document_records, parsed_documents, rejected_documents
from series_lens.sources.tables import typed_case_rows
from series_lens.sources.versions import version_path, write_version
from series_lens.workspace import cut_lineage

PART_COLUMN = "month"


def with_month(df: DataFrame) -> DataFrame:
    """Add the ``month`` partition column (``yyyy-MM``) derived from ``date``."""
    return df.withColumn(PART_COLUMN, F.date_format("date", "yyyy-MM"))


def write_partitioned(df: DataFrame, path: str, replace_all: bool = False, months: Sequence[str] = ()) -> None:
    """Write a month-partitioned table.

    ``replace_all`` creates the table (the folder must not exist yet). Otherwise the table is
    updated in place: only the months present in ``df`` and those of ``months`` are replaced (dynamic
    partition overwrite, committed per job), every other month stays untouched. One of ``months``
    that has no rows left gets a row without a date, which ``read_partitioned`` skips.
    """
    rows = with_month(df)
    if months:
        listed = df.sparkSession.createDataFrame([(m,) for m in months], f"{PART_COLUMN} string")
        emptied = listed.join(rows.select(PART_COLUMN).distinct(), PART_COLUMN, "left_anti")
        rows = rows.unionByName(emptied, allowMissingColumns=True)
    # Rows of a month go to few tasks, so that it gets few files; adaptive execution splits large months.
    out = rows.hint("rebalance", F.col(PART_COLUMN)).write.partitionBy(PART_COLUMN)
    if replace_all:
        out.mode("errorifexists").parquet(path)
    else:
        out.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)


def read_partitioned(spark, path: str, columns: list[str]) -> DataFrame:
    """The rows of a month-partitioned table."""
    return spark.read.parquet(path).where(F.col("date").isNotNull()).select(*columns)


def document_updates(documents: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """Usable update rows of all readable documents (with record positions)."""
    return case_updates(document_records(documents, with_position=True, parsed=parsed))


def parse_once(documents: DataFrame) -> DataFrame:
    """Parsed documents, materialised so records and rejects share one parse."""
    return cut_lineage(parsed_documents(documents.select("doc_id", "fetched_at", "body")))


def merge_documents_into_history(case_records: DataFrame, documents: DataFrame,
                                 history_path: str, rejects_path: str) -> DataFrame:
    """Merge the documents into the landed rows and write the result as the case history.

    The history is published as a new version of ``history_path``, month by month, so a rerun
    replaces what readers see with the same table. Returns the rows as written. Unreadable
    documents are written, as a new version, to ``rejects_path``.
    """
    parsed = parse_once(documents)
    rejects = rejected_documents(documents, parsed=parsed)
    write_version(documents.sparkSession, rejects_path,
                  lambda target: rejects.write.mode("errorifexists").parquet(target))
    merged = merge_case_updates(typed_case_rows(case_records), document_updates(documents, parsed=parsed))
    spark = documents.sparkSession
    version = write_version(spark, history_path,
                            lambda target: write_partitioned(merged, target, replace_all=True))
    return read_partitioned(spark, version_path(history_path, version), merged.columns)


def affected_months(updates: DataFrame) -> list[str]:
    """Months (``yyyy-MM``) whose panel rows an update can change: its own month and, through
    the next day's previous-day values, the month of the following day.

    The list holds at most one entry per calendar month, so it is small whatever the data
    volume; as a plain list it becomes a partition filter on month-partitioned tables.
    """
    days = updates.select(F.explode(F.array(F.col("date"), F.date_add("date", 1))).alias("d"))
    months = days.select(F.date_format("d", "yyyy-MM").alias(PART_COLUMN)).distinct()
    return sorted(r[PART_COLUMN] for r in months.collect())


def serve_case_panel(case_records: DataFrame, panel_path: str) -> DataFrame:
    """Write the panel built from the landed rows as the served, month-partitioned panel."""
    panel = build_case_panel(typed_case_rows(case_records))
    write_partitioned(panel, panel_path, replace_all=True)
    return panel


def upsert_case_panel(case_records: DataFrame, documents: DataFrame,
                      panel_path: str) -> DataFrame:
    """Bring a served panel up to date with feed documents, rewriting only affected months.

    For every month an update touches (or whose first day follows an updated day) the panel
    rows are recomputed from the merged history of that month and the day before it, then
    those month partitions are replaced, also by nothing; other months are left as they are. Applying the same
    documents again rewrites the same rows with the same values. Returns the rewritten rows.
    """
    updates = cut_lineage(document_updates(documents))
    months = affected_months(updates)
    if not months:
        return read_partitioned(case_records.sparkSession, panel_path, PANEL_COLUMNS).limit(0)
    month_of = F.date_format("date", "yyyy-MM")
    next_month_of = F.date_format(F.date_add("date", 1), "yyyy-MM")
    in_scope = month_of.isin(months) | next_month_of.isin(months)
    typed = typed_case_rows(case_records).where(in_scope)
    merged = merge_case_updates(typed, updates.where(in_scope))
    recomputed = case_panel_from_daily(merged).where(month_of.isin(months))
    fresh = cut_lineage(recomputed.select(*PANEL_COLUMNS))
    write_partitioned(fresh, panel_path, months=months)
    return fresh
