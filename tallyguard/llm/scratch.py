"""Intermediate tables of a job, written below the shared work folder and read again."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallyguard.session import fresh_path


#: Lets Spark remove a query's shuffle files when it ends; otherwise they stay until the driver collects garbage.
_CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Queries that run inside leave no shuffle files; the session's own setting returns afterwards."""
    before = spark.conf.get(_CLEAN_UP, None)
    spark.conf.set(_CLEAN_UP, "true")
    try:
        yield
    finally:
        spark.conf.unset(_CLEAN_UP) if before is None else spark.conf.set(_CLEAN_UP, before)


class Scratch:
    """The intermediate tables of one run.

    A written table cuts the lineage and survives the loss of executors.
    Every run has a folder of its own, and only its own tables are removed.
    """

    def __init__(self, spark: SparkSession, job: str):
        self._spark = spark
        self._root = fresh_path(spark, f"llm/{job}")
        self._made = 0

    def keep(self, df: DataFrame) -> DataFrame:
        """Write a frame and return it as read from its files."""
        self._made += 1
        path = f"{self._root}/{self._made}"
        with short_lived_shuffles(self._spark):
            df.write.parquet(path)
        out = self._spark.read.schema(df.schema).parquet(path)
        out._scratch_path = path
        return out

    def drop(self, df: DataFrame) -> None:
        """Remove a table that this run wrote and no later step reads."""
        path = self._spark._jvm.org.apache.hadoop.fs.Path(df._scratch_path)
        path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)
