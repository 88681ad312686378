"""Refresh requests that wait while a full refresh is going, as a stream.

Every micro-batch joins its new requests with those that the batch before
left waiting, and releases each at the first open poll at or after its own.
Its clock is the latest poll among them: whatever no poll up to then could
serve waits on.  An open poll stays open, so requests are released at the
same polls however the messages are cut into batches, late ones included.

The waiting requests are a table per batch, so a replayed batch starts from
the same ones.  They are as many as arrive during one full refresh.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyguard.functions.timefn import hours_between
from tallyguard.operators.asof import asof_earliest
from tallyguard.operators.gate import open_polls, span_of_polls
from tallyguard.operators.messages import decode, request_rows
from tallyguard.streaming.batchlog import batch_folder, read_log, run_available, write_batch

WAITING_ROWS = "poll_time timestamp, name string, message_id bigint"
RELEASED_ROWS = f"{WAITING_ROWS}, open_poll timestamp"


def _release(waiting: DataFrame, polls: DataFrame) -> DataFrame:
    """Waiting requests with the first open poll at or after their own; null while there is none."""
    return asof_earliest(waiting, polls, "poll_time", "open_poll", ["open_poll"], prefix="")


def stream_held_requests(
    spark: SparkSession, messages: DataFrame, models: DataFrame, workflow_runs: DataFrame, area: str
) -> DataFrame:
    """Run the stream over everything available; one row per model and poll that served it.

    ``messages`` is a streaming DataFrame of landed messages, ``models`` has the
    eligible model names.  Columns: ``open_poll`` (null for requests that still
    wait), ``name``, ``messages`` (distinct ones), ``first_poll`` (the earliest
    poll that asked) and ``hours_held`` between the two.  After the last
    message the clock goes on to the last end of a full run.
    """
    released_path, waiting_path = f"{area}/released", f"{area}/waiting"
    names = models.select("name").distinct()

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        rows = request_rows(decode(batch), names)
        if batch_id:
            rows = rows.unionByName(session.read.schema(WAITING_ROWS).parquet(batch_folder(waiting_path, batch_id - 1)))
        rows = rows.distinct().persist()
        clock = rows.agg(F.min("poll_time").alias("first"), F.max("poll_time").alias("until"))
        decided = _release(rows, open_polls(clock, workflow_runs)).persist()
        try:
            write_batch(decided.where("open_poll is not null"), released_path, batch_id)
            write_batch(decided.where("open_poll is null").drop("open_poll"), waiting_path, batch_id)
        finally:
            decided.unpersist()
            rows.unpersist()

    run_available(messages, handle, f"{area}/checkpoint")
    released = read_log(spark, released_path, RELEASED_ROWS)
    waiting = read_log(spark, waiting_path, WAITING_ROWS)
    batches = released.select("batch_id").unionByName(waiting.select("batch_id"))
    newest = F.col("batch_id") == F.lit(batches.agg(F.max("batch_id")).first()[0])
    released, waiting = released.drop("batch_id"), waiting.where(newest).drop("batch_id")
    every = released.select("poll_time").unionByName(waiting.select("poll_time"))
    now = _release(waiting, open_polls(span_of_polls(every, workflow_runs), workflow_runs))
    return (
        released.unionByName(now)
        .groupBy("open_poll", "name")
        .agg(F.count_distinct("message_id").alias("messages"), F.min("poll_time").alias("first_poll"))
        .withColumn("hours_held", hours_between(F.col("open_poll"), F.col("first_poll")))
    )
