"""The refresh job and the ways its results leave it: snapshot, result folders, SQL tables.

``refresh_serving_snapshot`` rebuilds the case panel and the basket index from the landed feeds
and publishes both as one snapshot. Reruns on the same input publish the same contents again in
a new snapshot; nothing is appended to an existing table, so no row is ever doubled.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from series_lens.operators.basket import INDEX_TYPES, build_basket_index
from series_lens.operators.panel import PANEL_TYPES, build_case_panel
from series_lens.plans.snapshots import (
    INDEX_TABLE,
    PANEL_TABLE,
    read_serving,
    snapshot_dir,
    write_snapshot,
)
from series_lens.sources.delimited import (
    read_landed_cases,
    read_landed_quotes,
    read_result,
    write_result,
)
from series_lens.sources.jdbc import conform, differing_rows, read_sql_table, replace_table
from series_lens.sources.tables import typed_case_rows, typed_quote_rows
from series_lens.sources.versions import resolve, write_version


def read_landed(spark: SparkSession, path: str, kind: str, fmt: str = "parquet") -> DataFrame:
    """A landed feed by path; CSV landings are bound by header name."""
    if fmt == "parquet":
        return spark.read.parquet(path)
    if fmt == "csv":
        return read_landed_cases(spark, path) if kind == "cases" else read_landed_quotes(
            spark, path)
    raise ValueError(f"unknown landing format {fmt!r}")


def serving_tables(case_records: DataFrame, share_quotes: DataFrame) -> tuple[DataFrame,
                                                                              DataFrame]:
    """The case panel and the basket index from the landed feeds."""
    panel = build_case_panel(typed_case_rows(case_records))
    index = build_basket_index(typed_quote_rows(share_quotes))
    return panel, index


def refresh_serving_snapshot(spark: SparkSession, cases_path: str, quotes_path: str,
                             snapshot_root: str, fmt: str = "parquet") -> DataFrame:
    """Rebuild both serving tables and publish them together.

    Returns ``table_name, rows`` for ``infects`` and ``dax``, counted from the published files.
    A failure before publishing leaves the previous snapshot current.
    """
    cases = read_landed(spark, cases_path, "cases", fmt)
    quotes = read_landed(spark, quotes_path, "quotes", fmt)
    panel, index = serving_tables(cases, quotes)
    sid = write_snapshot(panel, index, snapshot_root)
    base = snapshot_dir(snapshot_root, sid)
    counts = [spark.read.parquet(f"{base}/{t}").groupBy().count()
              .select(F.lit(t).alias("table_name"), F.col("count").cast("long").alias("rows"))
              for t in (PANEL_TABLE, INDEX_TABLE)]
    return counts[0].unionByName(counts[1])


def serve_table(df: DataFrame, root: str, name: str) -> DataFrame:
    """Publish ``df`` as serving table ``name`` below ``root`` (a new version replacing the
    previous one) and return the table as published."""
    spark = df.sparkSession
    path = f"{root.rstrip('/')}/{name}"
    write_version(spark, path, lambda target: df.write.mode("errorifexists").parquet(target))
    return spark.read.parquet(resolve(spark, path))


def write_result_folders(panel: DataFrame, index: DataFrame, panel_path: str,
                         index_path: str, panel_parts: int | None = None) -> None:
    """Write the panel as a CSV folder of part files and the index as one date-ordered file.

    The index holds at most one row per day, so gathering it into one file is bounded.
    """
    write_result(panel, panel_path, parts=panel_parts)
    write_result(index, index_path, single_file=True, sort_by=["date"])


def read_panel_result(spark: SparkSession, path: str) -> DataFrame:
    """Every part of a panel result folder, with the panel's names and types."""
    return read_result(spark, path, PANEL_TYPES)


def read_index_result(spark: SparkSession, path: str) -> DataFrame:
    """The index result file, with the index's names and types."""
    return read_result(spark, path, INDEX_TYPES)


def export_sql_tables(panel: DataFrame, index: DataFrame, url: str,
                      properties: Mapping[str, str] | None = None) -> DataFrame:
    """Replace SQL tables ``dax`` and ``infects`` and return ``infects`` as read back."""
    spark = panel.sparkSession
    replace_table(index.select("date", "open", "close", "diff"), url, INDEX_TABLE, properties)
    replace_table(panel, url, PANEL_TABLE, properties)
    return conform(read_sql_table(spark, url, PANEL_TABLE, properties, partition_column="date"),
                   panel)


def reconcile_sql_export(panel: DataFrame, index: DataFrame, url: str,
                         properties: Mapping[str, str] | None = None) -> DataFrame:
    """Rows that differ between the exported SQL tables and freshly computed ones.

    ``table_name, side, row``: side is ``missing`` (computed, not exported) or ``unexpected``
    (exported, not computed); ``row`` is the row as JSON. Empty when the export is current.
    """
    spark = panel.sparkSession
    parts = []
    for name, fresh in ((PANEL_TABLE, panel), (INDEX_TABLE, index)):
        exported = read_sql_table(spark, url, name, properties, partition_column="date")
        diff = differing_rows(fresh, exported)
        cols = [c for c in diff.columns if c != "side"]
        parts.append(diff.select(F.lit(name).alias("table_name"), "side",
                                 F.to_json(F.struct(*cols)).alias("row")))
    return parts[0].unionByName(parts[1])


def run_sql(spark: SparkSession, text: str, tables: Mapping[str, DataFrame],
            args: Mapping[str, object] | None = None) -> DataFrame:
    """Run SQL text against DataFrames registered under the given names.

    Values are bound as named parameters (``:name``), never pasted into the text.
    """
    # The names hold for this text alone; the caller's views of the same names stay as they are.
    views = {name: f"{name}_{uuid.uuid4().hex}" for name in tables}
    for name, df in tables.items():
        df.createTempView(views[name])
    named = ", ".join(f"`{name}` AS (SELECT * FROM `{view}`)" for name, view in views.items())
    try:
        return spark.sql(f"WITH {named} ({text})" if views else text, args=dict(args) if args else None)
    finally:
        for view in views.values():
            spark.catalog.dropTempView(view)


def refresh_from_landings(spark: SparkSession, cases_path: str, quotes_path: str,
                          snapshot_root: str) -> DataFrame:
    """Publish both serving tables from landed ``;``-separated files.

    Returns the published panel, each row with the published index of its date.
    """
    refresh_serving_snapshot(spark, cases_path, quotes_path, snapshot_root, fmt="csv")
    panel, index = (read_serving(spark, snapshot_root, t) for t in (PANEL_TABLE, INDEX_TABLE))
    return panel.join(index, "date", "left")
