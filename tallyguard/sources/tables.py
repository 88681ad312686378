"""Relation scans by name.

A data folder holds one Parquet dataset per relation, named
``<folder>/<relation>.parquet``.  Scans stay lazy so filters and column
selections reach the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan relation ``name`` from a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def files_key(spark: SparkSession, data_dir: str, name: str) -> str:
    """A key of a relation's files, which changes when one is added, removed or replaced; reads no content."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(table_path(data_dir, name))
    mixed = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    row = files.agg(F.count("*").alias("n"), F.coalesce(mixed, F.lit(0)).alias("mixed")).first()
    return f"{row['n']}-{row['mixed'] % 2**64:016x}"


def scan_relation(spark: SparkSession, name: str) -> DataFrame:
    """Scan a relation registered in the session catalog (table or view)."""
    return spark.table(name)
