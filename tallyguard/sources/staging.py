"""Staging views over raw sources: every column listed explicitly under its lower-case name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyguard.sources.sinks import publish_view, quote_name


def lower_case_columns(columns: list[str]) -> list[tuple[str, str]]:
    """(source, staged) column names; raises when two names collide once lower-cased."""
    seen: dict[str, str] = {}
    pairs = []
    for name in columns:
        low = name.lower()
        if low in seen:
            raise ValueError(f"columns {seen[low]!r} and {name!r} both stage as {low!r}")
        seen[low] = name
        pairs.append((name, low))
    return pairs


def stage_source(df: DataFrame) -> DataFrame:
    """The staging projection of a source DataFrame."""
    return df.select(*[df[f"`{src}`"].alias(dst) for src, dst in lower_case_columns(df.columns)])


def publish_staging_view(spark: SparkSession, view: str, path: str) -> str:
    """Publish ``view`` over the Parquet source at ``path`` and return its SQL."""
    source = spark.read.parquet(path)
    columns = ", ".join(f"{quote_name(src)} AS {quote_name(dst)}" for src, dst in lower_case_columns(source.columns))
    query = f"SELECT {columns} FROM parquet.`{path}`"
    publish_view(spark, view, query)
    return query
