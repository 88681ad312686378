"""Profiles of the monitored event table: duplicates, lateness, skew and spellings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyguard.functions.text import strip_unicode_space
from tallyguard.functions.timefn import date_lit, hours_between, instant_lit, midnight_utc

LATE_AFTER_HOURS = 48.0


def latest_copies(events: DataFrame, key: str = "event_id", loaded: str = "loaded_at") -> DataFrame:
    """Keep the latest loaded copy of each event, each distinct row once.

    The latest load of each key comes from those two columns alone.  Full rows
    are shuffled once, for the semi join that drops older ones; exact repeats
    then lie together already.  Rows without a key are kept, each distinct
    row once.
    """
    keyed = events.where(F.col(key).isNotNull())
    latest = keyed.groupBy(key).agg(F.max(loaded).alias(loaded))
    kept = keyed.join(latest, [key, loaded], "left_semi").select(*events.columns).distinct()
    return kept.unionByName(events.where(F.col(key).isNull()).distinct())


def delay_hours() -> Column:
    """Hours from midnight UTC of the event day to the load."""
    return hours_between(F.col("loaded_at"), midnight_utc(F.col("event_date")))


def late_arrivals(events: DataFrame, late_after: float = LATE_AFTER_HOURS) -> DataFrame:
    """Per event month: rows, rows loaded more than ``late_after`` hours late, share and worst delay."""
    delay = delay_hours()
    return (
        events.select(F.trunc("event_month", "month").alias("event_month"), delay.alias("__d"))
        .groupBy("event_month")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("__d") > F.lit(late_after)).alias("late_rows"),
            F.max("__d").alias("max_delay_hours"),
        )
        .select("event_month", "rows", "late_rows", (F.col("late_rows") / F.col("rows")).alias("late_share"), "max_delay_hours")
    )


def hot_keys(events: DataFrame, key: str = "client_id", top: int = 10) -> DataFrame:
    """The ``top`` keys with the most rows and their share of all rows.

    Counting is pre-aggregated per task, the top rows are taken with a
    bounded per-partition heap, and the total is a scalar subquery.
    """
    total = events.select(F.count(F.lit(1))).scalar()
    counts = events.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    best = counts.orderBy(F.col("rows").desc(), F.col(key).asc()).limit(top)
    # The ranking window sees only the ``top`` rows kept above.
    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(F.col("rows").desc(), F.col(key).asc())))
    return ranked.select(
        F.col("rank").cast("int").alias("rank"), key, "rows", (F.col("rows") / total.cast("double")).alias("share")
    )


def spelling_variants(events: DataFrame, column: str = "event_type") -> DataFrame:
    """Raw spellings and the value they collapse to once case and surrounding space are ignored."""
    raw = events.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("raw")).agg(F.count(F.lit(1)).alias("rows"))
    normalized = raw.withColumn("normalized", F.lower(strip_unicode_space(F.col("raw"))))
    variants = F.count(F.lit(1)).over(Window.partitionBy("normalized"))
    return normalized.select("normalized", "raw", "rows", variants.alias("variants"))


def daily_distinct(events: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Rows and approximate distinct clients per event day (HyperLogLog++)."""
    return events.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("rows"), F.approx_count_distinct("client_id", rsd).alias("clients")
    )


def restatement(events: DataFrame, as_of_date: str, cutoff) -> DataFrame:
    """Per event month: rows loaded before ``cutoff`` against all rows, up to ``as_of_date``."""
    scoped = events.where(F.col("event_date") <= date_lit(as_of_date))
    return (
        scoped.groupBy(F.trunc("event_month", "month").alias("event_month"))
        .agg(
            F.count_if(F.col("loaded_at") < instant_lit(cutoff)).alias("before_count"),
            F.count(F.lit(1)).alias("after_count"),
        )
        .withColumn("restated", F.col("after_count") - F.col("before_count"))
        .withColumn("restated_share", F.col("restated") / F.col("after_count"))
    )
