"""Hourly message volume per table, counted incrementally over the message stream.

Copies of a message id are dropped by streaming deduplication; the hourly
counts are a streaming aggregation in update mode, so each micro-batch
emits only the windows it changed.  No watermark is set: a message landing
late still updates its window.  Both operators keep state in the query's
checkpoint (use the RocksDB state store provider for large id sets).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyguard.functions.text import attribute, body_status
from tallyguard.operators.messages import TABLE_NAME_KEY
from tallyguard.streaming.batchlog import latest_per_key, read_log, run_available, write_batch

WINDOW_ROWS = "window_start timestamp, table_name string, messages bigint, bad_bodies bigint"


def hourly_volume(messages: DataFrame) -> DataFrame:
    """Streaming (or batch) counts per hour window and table name."""
    unique = messages.dropDuplicates(["message_id"])
    return unique.groupBy(
        F.window("publish_time", "1 hour").start.alias("window_start"),
        attribute(F.col("attributes"), TABLE_NAME_KEY).alias("table_name"),
    ).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(body_status(F.col("data")) != F.lit("ok")).alias("bad_bodies"),
    )


def stream_hourly_volume(spark: SparkSession, messages: DataFrame, area: str) -> DataFrame:
    """Run the volume stream over everything available; return the current window counts."""
    updates = f"{area}/updates"

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, updates, batch_id)

    run_available(hourly_volume(messages), handle, f"{area}/checkpoint", output_mode="update")
    return latest_per_key(read_log(spark, updates, WINDOW_ROWS), ["window_start", "table_name"])
