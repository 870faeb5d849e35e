"""Continuous upkeep of the basket index from arriving quote rows.

Two month-partitioned Parquet folders hold the state: ``seen`` (each distinct date, share, open
and close once) and ``index`` (the daily sums). For each micro-batch, rows not yet seen are
found with a null-safe anti-join against the months the batch touches and appended to
``seen``; then the index of exactly those months is recomputed from ``seen`` and replaced with
dynamic partition overwrite. A late row for an already summed day therefore updates that day,
a repeated row (even in another batch) counts once, and a replayed batch recomputes the same
months to the same values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from series_lens.operators.basket import INDEX_COLUMNS, daily_sums
from series_lens.plans.history import PART_COLUMN, with_month, write_partitioned
from series_lens.sources.tables import typed_quote_rows
from series_lens.workspace import cut_lineage

SEEN_SCHEMA = "date date, share string, open decimal(18,4), close decimal(18,4), month string"
INDEX_SCHEMA = ("date date, open decimal(28,4), close decimal(28,4), diff decimal(29,4), "
                "month string")
_KEYS = ["date", "share", "open", "close"]


def _read(spark: SparkSession, path: str, schema: str, months: list[str]) -> DataFrame:
    return spark.read.schema(schema).parquet(path).where(F.col(PART_COLUMN).isin(months))


def update_index(spark: SparkSession, quotes: DataFrame, state_dir: str) -> None:
    """Fold one batch of landed quote rows into the stored index."""
    seen_path, index_path = f"{state_dir}/seen", f"{state_dir}/index"
    rows = cut_lineage(with_month(typed_quote_rows(quotes).where(F.col("date").isNotNull())
                                  .select(*_KEYS).distinct()))
    months = sorted(r[0] for r in rows.select(PART_COLUMN).distinct().collect())
    if not months:
        return
    seen = _read(spark, seen_path, SEEN_SCHEMA, months)
    cond = [rows[k].eqNullSafe(seen[k]) for k in _KEYS] + [rows[PART_COLUMN] == seen[PART_COLUMN]]
    new_rows = rows.join(seen, cond, "left_anti")
    new_rows.write.mode("append").partitionBy(PART_COLUMN).parquet(seen_path)
    summed = daily_sums(_read(spark, seen_path, SEEN_SCHEMA, months).select(*_KEYS))
    write_partitioned(cut_lineage(summed), index_path)


def init_state(spark: SparkSession, state_dir: str) -> None:
    """Create empty state folders so the first batch can read them."""
    for name, schema in (("seen", SEEN_SCHEMA), ("index", INDEX_SCHEMA)):
        empty = spark.createDataFrame([], schema)
        empty.write.mode("ignore").partitionBy(PART_COLUMN).parquet(f"{state_dir}/{name}")


def stream_basket_index(quotes: DataFrame, state_dir: str, checkpoint: str,
                        available_now: bool = True):
    """Maintain the daily index from a stream of landed quote rows (``share_quotes`` columns)."""
    spark = quotes.sparkSession
    init_state(spark, state_dir)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        update_index(spark, batch, state_dir)

    writer = (quotes.writeStream.foreachBatch(on_batch)
              .option("checkpointLocation", checkpoint))
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()


def served_index(spark: SparkSession, state_dir: str) -> DataFrame:
    """The index as maintained so far."""
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{state_dir}/index").select(*INDEX_COLUMNS)
