"""Refresh on notice: rebuild the serving tables whenever the new-data token arrives.

The stream carries no data, only messages; a message triggers when its topic is the
notification topic and its value is exactly the token's bytes (no trimming or case folding).
Each micro-batch that holds a trigger runs the refresh once, however many triggers it holds,
and records its triggering (partition, offset) pairs under its batch id, so a replayed batch
rewrites the same record. Offsets live in the checkpoint, so a restart replays nothing that was
processed; a failing refresh fails the batch, which is then retried from the same offsets.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from series_lens.plans.landing import NOTICE_TOKEN, NOTICE_TOPIC
from series_lens.workspace import path_exists

TRIGGER_COLUMNS = ["partition", "offset", "timestamp"]


def is_trigger(topic: str = NOTICE_TOPIC, token: str = NOTICE_TOKEN) -> F.Column:
    """Exact match of topic and value bytes; NULL values never trigger."""
    return ((F.col("topic") == F.lit(topic))
            & F.coalesce(F.col("value") == F.encode(F.lit(token), "UTF-8"), F.lit(False)))


def refresh_on_notice(notices: DataFrame, refresh: Callable[[], object], state_dir: str,
                      checkpoint: str, available_now: bool = True,
                      refresh_at_start: bool = True):
    """Run ``refresh`` at start-up and after every micro-batch holding a trigger.

    ``notices`` is a streaming DataFrame with the message-bus columns (``topic``, ``value``,
    ``partition``, ``offset``, ``timestamp``), e.g. ``spark.readStream.format("kafka")``.
    Triggers are recorded below ``state_dir/triggers``. With ``available_now`` the call
    processes what is available and returns; otherwise the running query is returned.
    """
    if refresh_at_start:
        refresh()
    triggers = notices.where(is_trigger()).select(*TRIGGER_COLUMNS)
    out = f"{state_dir.rstrip('/')}/triggers"

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        found = batch.dropDuplicates(["partition", "offset"])
        if found.isEmpty():
            return
        refresh()
        found.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    writer = (triggers.writeStream.foreachBatch(on_batch)
              .option("checkpointLocation", checkpoint))
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()


def recorded_triggers(spark: SparkSession, state_dir: str) -> DataFrame:
    """Every distinct triggering (partition, offset) recorded so far."""
    path = f"{state_dir.rstrip('/')}/triggers"
    schema = "partition int, offset long, timestamp timestamp, batch_id long"
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema).select(*TRIGGER_COLUMNS)
    df = spark.read.schema(schema).parquet(path)
    return df.dropDuplicates(["partition", "offset"]).select(*TRIGGER_COLUMNS)
