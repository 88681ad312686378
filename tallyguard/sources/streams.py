"""Streaming reads of landed tables.

A landing folder receives Parquet files; the file source picks up new files
on every trigger and records what it read in the query's checkpoint, so a
restarted query resumes where it stopped.  A relation stored as one file
``<folder>/<name>.parquet`` is streamed from its folder with a file-name
filter; a relation stored as a folder is streamed from that folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyguard.sources.tables import files_key, table_path


#: Files in a micro-batch, so that a first run over a long history proceeds in steps.
FILES_PER_BATCH = 1000


def _is_one_file(spark: SparkSession, data_dir: str, name: str) -> bool:
    first = spark.read.format("binaryFile").load(table_path(data_dir, name)).select("path").first()
    return bool(first) and first["path"].endswith(f"/{name}.parquet")


def stream_key(spark: SparkSession, data_dir: str, name: str) -> str:
    """What the state of a stream over a relation belongs to.

    New files in a landing folder continue the stream.  A relation that is one
    file can only change by being replaced, and then the stream starts anew.
    """
    version = files_key(spark, data_dir, name) if _is_one_file(spark, data_dir, name) else "landing folder"
    return f"{table_path(data_dir, name)}|{version}"


def read_stream(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Stream a relation's files, at most ``max_files_per_trigger`` in a micro-batch."""
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(spark.read.parquet(path).schema).option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_one_file(spark, data_dir, name):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)
    return reader.parquet(path)
