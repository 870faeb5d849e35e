"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from series_lens.workspace import new_run_dir


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a fresh folder and read it back.

    The rows are computed once and survive the loss of an executor; readers start from the files.
    """
    path = f"{new_run_dir(df.sparkSession, purpose)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
