"""Jobs over the monitored member_events model: staging, owners, profiles, seeds, streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyguard.operators import events as E
from tallyguard.operators.layout import files_per_lookup, write_for_two_keys
from tallyguard.operators.table_functions import (
    call_owner_function,
    create_owner_function,
    create_table_function,
    owner_filter,
)
from tallyguard.plans.snapshots import DEFAULT_AS_OF, HISTORY_COUNTERS, month_of_event, snapshot_filter
from tallyguard.session import cut_lineage, fresh_path, labelled_jobs, use_utc
from tallyguard.sources import seeds as S
from tallyguard.sources.sinks import materialize_table, point_view_at, quote_name
from tallyguard.sources.staging import publish_staging_view
from tallyguard.sources.streams import read_stream, stream_key
from tallyguard.sources.tables import read_table, table_path
from tallyguard.streaming.batchlog import job_area
from tallyguard.streaming.snapshot import stream_snapshot

STAGING_VIEW = "source_tables.member_events"
CORE_TABLE = "core_member_events"
OWNER_FUNCTION = "tf_core_member_events"
OWNER_REGION_VIEW = "monitoring.member_events_by_owner_and_region"
RANGE_FUNCTION = "tf_member_events_range"
SEED_TABLE = "seeds.owner_labels"

# Owner ids of the example lookups: repeated, upper-case, malformed and null entries included.
OWNER_LOOKUP_IDS = (
    "550a203abc94c9dbe888a0e8fdbf1922",
    "550a203abc94c9dbe888a0e8fdbf1922",
    "1F43DAE16646C19BCBD9B9E7F30B4C32",
    "abc",
    None,
)
OWNER_CALL_IDS = (
    "1f43dae16646c19bcbd9b9e7f30b4c32",
    "1f43dae16646c19bcbd9b9e7f30b4c32",
    "550A203ABC94C9DBE888A0E8FDBF1922",
    None,
)


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "member_events")


def stage_source_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the staging view over raw member_events and return its content."""
    use_utc(spark)
    publish_staging_view(spark, STAGING_VIEW, table_path(data_dir, "member_events"))
    return spark.table(STAGING_VIEW)


def member_events_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """member_events without repeated deliveries and superseded reloads."""
    use_utc(spark)
    return E.latest_copies(_events(spark, data_dir))


def event_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event month: how many rows arrived more than two days late, and how late."""
    use_utc(spark)
    return E.late_arrivals(_events(spark, data_dir))


def hot_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten busiest clients and their share of all rows."""
    use_utc(spark)
    return E.hot_keys(_events(spark, data_dir))


def event_type_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw event_type spellings against their case- and space-insensitive form."""
    use_utc(spark)
    return E.spelling_variants(_events(spark, data_dir))


def approx_distinct_clients_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and approximate distinct clients per event day."""
    use_utc(spark)
    return E.daily_distinct(_events(spark, data_dir))


def snapshot_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late loads changed monthly row counts after 1 December."""
    use_utc(spark)
    return E.restatement(_events(spark, data_dir), "2026-12-31", "2026-12-01T00:00:00+00:00")


def owner_lookup(spark: SparkSession, data_dir: str, ids=OWNER_LOOKUP_IDS) -> DataFrame:
    """member_events rows of the listed owners (lower-case hex ids)."""
    use_utc(spark)
    return owner_filter(_events(spark, data_dir), ids)


def owner_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per owner: rows, distinct events and the date span exposed to that owner."""
    use_utc(spark)
    return _events(spark, data_dir).groupBy("data_owner_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("event_id").alias("events"),
        F.min("event_date").alias("first_date"),
        F.max("event_date").alias("last_date"),
    ).select(F.lower(F.hex("data_owner_id")).alias("owner_hex"), "rows", "events", "first_date", "last_date")


def date_range_function(
    spark: SparkSession, data_dir: str, start: str = "2026-06-01", end: str = "2026-06-30"
) -> DataFrame:
    """Publish ``tf_member_events_range(start_date, end_date)`` and call it for one month."""
    use_utc(spark)
    publish_staging_view(spark, STAGING_VIEW, table_path(data_dir, "member_events"))
    create_table_function(
        spark, RANGE_FUNCTION, "start_date DATE, end_date DATE",
        f"SELECT * FROM {quote_name(STAGING_VIEW)} WHERE event_date BETWEEN start_date AND end_date",
    )
    return spark.sql(f"SELECT * FROM {quote_name(RANGE_FUNCTION)}(DATE'{start}', DATE'{end}')")


def owner_table_publish(spark: SparkSession, data_dir: str, ids=OWNER_CALL_IDS) -> DataFrame:
    """Rebuild core_member_events clustered by region, republish its owner function, call it once."""
    use_utc(spark)
    location = fresh_path(spark, f"tables/{CORE_TABLE}")
    with labelled_jobs(spark, CORE_TABLE):
        materialize_table(_events(spark, data_dir), CORE_TABLE, cluster_by=["cluster_field"], path=location)
        function = create_owner_function(spark, CORE_TABLE, OWNER_FUNCTION)
    return call_owner_function(spark, function, list(ids))


def owner_region_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store member_events so that lookups by owner and by region both skip most files; returns the files each lookup opens."""
    use_utc(spark)
    path = fresh_path(spark, "tables/member_events_by_owner_and_region")
    write_for_two_keys(_events(spark, data_dir), "cluster_field", "data_owner_id", path)
    point_view_at(spark, OWNER_REGION_VIEW, path)
    keys = {"data_owner_id": F.lower(F.hex("data_owner_id")), "cluster_field": F.col("cluster_field")}
    return files_per_lookup(spark.read.parquet(path), keys)


def _parsed_seed(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = read_table(spark, data_dir, "seed_lines").where(F.col("seed_name") == F.lit("owner_labels"))
    return S.parse_seed(lines, S.OWNER_LABELS)


def seed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the owner_labels seed into a typed table; quarantine the lines that do not parse."""
    use_utc(spark)
    parsed = cut_lineage(_parsed_seed(spark, data_dir))
    loaded = S.loaded_rows(parsed, S.OWNER_LABELS)
    materialize_table(loaded, SEED_TABLE, path=fresh_path(spark, "tables/seeds/owner_labels"))
    rejects = fresh_path(spark, "quarantine/seeds/owner_labels")
    S.rejected_rows(parsed).write.mode("errorifexists").parquet(rejects)
    point_view_at(spark, "seeds.owner_labels_rejects", rejects)
    return spark.table(SEED_TABLE)


def seed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed lines that fail to load, with the first reason."""
    use_utc(spark)
    return S.rejected_rows(_parsed_seed(spark, data_dir))


def streaming_control_snapshot(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The three-grain snapshot of member_events maintained incrementally over a stream."""
    use_utc(spark)
    rows = read_stream(spark, data_dir, "member_events")
    for predicate in snapshot_filter(as_of):
        rows = rows.where(predicate)
    rows = rows.withColumn("event_month", month_of_event())
    groupings = {"total": [], "month": ["event_month"], "region_month": ["cluster_field", "event_month"]}
    area = job_area(spark, "control_snapshot", stream_key(spark, data_dir, "member_events"), str(as_of))
    return stream_snapshot(spark, rows, groupings, HISTORY_COUNTERS, as_of, area)



# DuckDB statements over views named after the tables; tests compare the jobs with them.

MEMBER_EVENTS_DEDUP_SQL = """
SELECT DISTINCT * FROM member_events e
WHERE event_id IS NULL OR loaded_at = (SELECT max(loaded_at) FROM member_events x WHERE x.event_id = e.event_id)
"""

EVENT_LATE_ARRIVALS_SQL = """
WITH d AS (
  SELECT CAST(date_trunc('month', event_month) AS DATE) AS event_month,
         (epoch_us(loaded_at) - epoch_us(CAST(event_date AS TIMESTAMPTZ))) / 3600e6 AS h
  FROM member_events
)
SELECT event_month, count(*) AS rows, count(*) FILTER (WHERE h > 48) AS late_rows,
       count(*) FILTER (WHERE h > 48) / count(*) AS late_share, max(h) AS max_delay_hours
FROM d GROUP BY ALL
"""

HOT_KEY_PROFILE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY rows DESC, client_id) AS INTEGER) AS rank, client_id, rows,
       rows / (SELECT count(*) FROM member_events) AS share
FROM (SELECT client_id, count(*) AS rows FROM member_events WHERE client_id IS NOT NULL GROUP BY 1)
ORDER BY rows DESC, client_id LIMIT 10
"""

SNAPSHOT_RESTATEMENT_SQL = """
SELECT CAST(date_trunc('month', event_month) AS DATE) AS event_month,
       count(*) FILTER (WHERE loaded_at < TIMESTAMPTZ '2026-12-01 00:00:00+00') AS before_count,
       count(*) AS after_count,
       count(*) - count(*) FILTER (WHERE loaded_at < TIMESTAMPTZ '2026-12-01 00:00:00+00') AS restated,
       (count(*) - count(*) FILTER (WHERE loaded_at < TIMESTAMPTZ '2026-12-01 00:00:00+00')) / count(*) AS restated_share
FROM member_events WHERE event_date <= DATE '2026-12-31' GROUP BY 1
"""

OWNER_FILTER_SQL = """
SELECT * FROM member_events WHERE lower(hex(data_owner_id)) IN ('550a203abc94c9dbe888a0e8fdbf1922')
"""

OWNER_TABLE_PUBLISH_SQL = """
SELECT * FROM member_events WHERE lower(hex(data_owner_id)) IN ('1f43dae16646c19bcbd9b9e7f30b4c32')
"""

OWNER_VOLUME_SQL = """
SELECT lower(hex(data_owner_id)) AS owner_hex, count(*) AS rows, count(DISTINCT event_id) AS events,
       min(event_date) AS first_date, max(event_date) AS last_date
FROM member_events GROUP BY data_owner_id
"""

DATE_RANGE_FUNCTION_SQL = """
SELECT * FROM member_events WHERE event_date BETWEEN DATE '2026-06-01' AND DATE '2026-06-30'
"""

STAGE_SOURCE_VIEW_SQL = "SELECT * FROM member_events"
