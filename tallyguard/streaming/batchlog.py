"""Idempotent micro-batch output: one folder per batch id, readable as a table."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyguard.session import area_path


# Bumped whenever the layout or meaning of persisted job state changes, so
# a new release never resumes from state written by an older one.
STATE_VERSION = "3"


def job_area(spark: SparkSession, job: str, *identity: str) -> str:
    """Stable folder for a streaming job over given inputs: checkpoint plus outputs."""
    key = hashlib.sha1("|".join((STATE_VERSION, *identity)).encode()).hexdigest()[:16]
    return area_path(spark, f"streams/{job}/{key}")


def batch_folder(path: str, batch_id: int) -> str:
    return f"{path}/batch_id={batch_id}"


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows; a replay of the same batch overwrites them."""
    df.write.mode("overwrite").parquet(batch_folder(path, batch_id))


def read_log(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All batches written so far, with their ``batch_id``; empty when none."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], f"{schema}, batch_id int")


def latest_per_key(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The newest version of each key in an update log (greatest batch id wins)."""
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    newest = F.max_by(F.struct(*values), F.col("batch_id")).alias("__v")
    return log.groupBy(*keys).agg(newest).select(*keys, *[F.col(f"__v.{c}").alias(c) for c in values])


def run_available(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "append",
) -> StreamingQuery:
    """Process everything available now, batch by batch, then stop.

    A stateful stream keeps the number of state partitions that
    ``spark.sql.shuffle.partitions`` had when its checkpoint was created, so
    set it for the state's final size before the first run.
    """
    query = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query
