"""Sinks: versioned writes with a view switch, clustered tables and audit tables.

Plain Parquet has no atomic replace, so a relation that readers must always
find whole is written to a new folder below the shared work folder and a
catalog view is repointed once the write has succeeded.  Until then the
previous version stays readable.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyguard.functions.timefn import instant_lit
from tallyguard.session import area_path, fresh_path


def quote_name(name: str) -> str:
    """Backtick-quote every part of a dotted identifier."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def ensure_schema(spark: SparkSession, qualified: str) -> None:
    parts = qualified.split(".")
    if len(parts) > 1:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_name('.'.join(parts[:-1]))}")


def publish_view(spark: SparkSession, name: str, query: str) -> None:
    """Create or replace a persistent view in the catalog."""
    ensure_schema(spark, name)
    spark.sql(f"CREATE OR REPLACE VIEW {quote_name(name)} AS {query}")


def point_view_at(spark: SparkSession, name: str, path: str) -> None:
    """Repoint view ``name`` at a Parquet folder."""
    publish_view(spark, name, f"SELECT * FROM parquet.`{path}`")


def write_version(df: DataFrame, area: str, view: str | None = None) -> str:
    """Write ``df`` to a fresh folder below the work folder, then switch view ``view`` to it."""
    spark = df.sparkSession
    path = fresh_path(spark, area)
    df.write.mode("errorifexists").parquet(path)
    if view:
        point_view_at(spark, view, path)
    return path


def log_version(spark: SparkSession, area: str, path: str, run) -> None:
    """Record a written version of an area under the time of its run, for runs in later sessions."""
    entry = spark.range(1).select(F.lit(path).alias("path"), instant_lit(run).alias("run"), F.current_timestamp().alias("written_at"))
    entry.write.mode("append").parquet(f"{area_path(spark, area)}/runs")


def logged_version(spark: SparkSession, area: str, before=None) -> str | None:
    """The folder of the area's newest version, or None without one.

    Versions are ordered by the time of their run, and a run that was repeated
    counts with its last version.  ``before`` leaves out that run and later ones.
    """
    try:
        log = spark.read.schema("path string, run timestamp, written_at timestamp").parquet(f"{area_path(spark, area)}/runs")
    except AnalysisException:
        return None
    if before is not None:
        log = log.where(F.col("run") < instant_lit(before))
    return log.agg(F.max_by("path", F.struct("run", "written_at"))).first()[0]


def cluster_rows(df: DataFrame, keys: Sequence[str], partitions: int | None = None) -> DataFrame:
    """Co-locate rows by key: range-partition on the keys and sort each partition.

    A hash of the row comes after the keys, so the rows of one frequent key
    spread over as many partitions as they fill.

    Files then hold narrow key ranges, so Parquet min/max statistics let
    filters on the keys skip row groups and files.
    """
    cols = [F.col(k) for k in keys]
    hashable = [f.name for f in df.schema if "map<" not in f.dataType.simpleString()]
    order = [*cols, F.xxhash64(*hashable)]
    ranged = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    return ranged.sortWithinPartitions(*cols)


def materialize_table(
    df: DataFrame, name: str, cluster_by: Sequence[str] = (), path: str | None = None, files: int | None = None
) -> None:
    """Fully rebuild table ``name`` from ``df``, optionally clustered by keys.

    Without ``files`` adaptive execution sizes the clustered partitions, so
    files stay near the advisory partition size whatever the input size.
    """
    spark = df.sparkSession
    ensure_schema(spark, name)
    if cluster_by:
        df = cluster_rows(df, cluster_by, files)
    writer = df.write.mode("overwrite").format("parquet")
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(name)


def store_failures(df: DataFrame, area: str, view: str) -> tuple[str, int]:
    """Persist a check's violating rows as the new audit result; returns its folder and row count.

    The count comes from the written files' footers, not from recomputing the checks.
    """
    path = write_version(df, area, view)
    return path, df.sparkSession.read.parquet(path).count()
