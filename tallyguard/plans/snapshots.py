"""Control snapshots of the monitored ``member_events`` model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyguard.functions.timefn import as_instant, date_lit, hours_between, midnight_utc
from tallyguard.operators.snapshot import SnapshotSpec, control_snapshot
from tallyguard.session import use_utc
from tallyguard.sources.tables import read_table

DEFAULT_AS_OF = "2026-12-31T00:00:00+00:00"

def month_of_event():
    """The month dimension: the raw event_month truncated to the first of its month."""
    return F.trunc(F.col("event_month"), "month")

# The distinct counters kept in the counter history.
HISTORY_COUNTERS = ("event_id", "client_id", "event_type")


def snapshot_filter(as_of) -> list:
    """Events dated up to the run's UTC date."""
    return [F.col("event_date") <= date_lit(as_instant(as_of).date())]


def month_total_spec(as_of, approx_rsd: float | None = None) -> SnapshotSpec:
    return SnapshotSpec(
        groupings={"month": ["event_month"], "total": []},
        counters=HISTORY_COUNTERS,
        calc_columns={"event_month": month_of_event()},
        filters=snapshot_filter(as_of),
        approx_rsd=approx_rsd,
    )


def three_grain_spec(as_of) -> SnapshotSpec:
    """The grains of the stored counter history: total, month, region by month."""
    return SnapshotSpec(
        groupings={"total": [], "month": ["event_month"], "region_month": ["cluster_field", "event_month"]},
        counters=HISTORY_COUNTERS,
        calc_columns={"event_month": month_of_event()},
        filters=snapshot_filter(as_of),
    )


def custom_counter_spec(as_of) -> SnapshotSpec:
    """Monthly and total counters with user aggregates beside a distinct count."""
    late = hours_between(F.col("loaded_at"), midnight_utc(F.col("event_date"))) > F.lit(48.0)
    return SnapshotSpec(
        groupings={"month": ["event_month"], "total": []},
        counters=("client_id", "purchases", "late_rows", "owners"),
        calc_columns={
            "event_month": month_of_event(),
            "purchases": F.count_if(F.col("event_type") == F.lit("purchase")),
            "late_rows": F.count_if(late),
            "owners": F.count_distinct(F.col("data_owner_id")),
        },
        filters=snapshot_filter(as_of),
    )


def member_events_snapshot(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Month and total cohort counters of member_events with exact distinct counts."""
    use_utc(spark)
    return control_snapshot(read_table(spark, data_dir, "member_events"), month_total_spec(as_of), as_of)


def member_events_three_grains(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Cohort counters of member_events at total, month and region-by-month grains."""
    use_utc(spark)
    return control_snapshot(read_table(spark, data_dir, "member_events"), three_grain_spec(as_of), as_of)


def member_events_custom_counters(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Month and total counters: rows, distinct clients, purchases, late rows, distinct owners."""
    use_utc(spark)
    return control_snapshot(read_table(spark, data_dir, "member_events"), custom_counter_spec(as_of), as_of)


def member_events_approx_snapshot(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Month and total counters with estimated distinct counts (1% standard error): a sketch per month, merged for the total."""
    use_utc(spark)
    spec = month_total_spec(as_of, approx_rsd=0.01)
    return control_snapshot(read_table(spark, data_dir, "member_events"), spec, as_of)


# DuckDB statement for the month and total snapshot at 2026-12-31, over a view
# named member_events.  Tests compare member_events_snapshot with it.
MONTH_TOTAL_SNAPSHOT_SQL = """
WITH f AS (
  SELECT *, CAST(date_trunc('month', event_month) AS DATE) AS m
  FROM member_events WHERE event_date <= DATE '2026-12-31'
), g AS (
  SELECT m AS event_month, 'month' AS label, count(*) AS all_count,
         count(DISTINCT event_id) AS event_id, count(DISTINCT client_id) AS client_id,
         count(DISTINCT event_type) AS event_type
  FROM f GROUP BY m
  UNION ALL
  SELECT NULL, 'total', count(*), count(DISTINCT event_id), count(DISTINCT client_id),
         count(DISTINCT event_type)
  FROM f
), j AS (
  SELECT *, coalesce('"' || strftime(event_month, '%Y-%m-%d') || '"', 'null') AS m_json FROM g
)
SELECT TIMESTAMPTZ '2026-12-31 00:00:00+00' AS updated_at, event_month, label, all_count,
       event_id, client_id, event_type,
       CAST('0x' || substr(md5('{"event_month":' || m_json || ',"label":"' || label || '"}'), 1, 15) AS BIGINT) AS row_id,
       CASE label WHEN 'month' THEN '{"label":"month","event_month":' || m_json || '}'
                  ELSE '{"label":"total"}' END AS row_cohort
FROM j
"""

# DuckDB statement for the three-grain snapshot at 2026-12-31.
THREE_GRAIN_SNAPSHOT_SQL = """
WITH f AS (
  SELECT *, CAST(date_trunc('month', event_month) AS DATE) AS m
  FROM member_events WHERE event_date <= DATE '2026-12-31'
), g AS (
  SELECT cluster_field, m AS event_month,
         CASE GROUPING(cluster_field, m) WHEN 3 THEN 'total' WHEN 2 THEN 'month' ELSE 'region_month' END AS label,
         count(*) AS all_count, count(DISTINCT event_id) AS event_id,
         count(DISTINCT client_id) AS client_id, count(DISTINCT event_type) AS event_type
  FROM f GROUP BY GROUPING SETS ((), (m), (cluster_field, m))
), j AS (
  SELECT *, coalesce('"' || strftime(event_month, '%Y-%m-%d') || '"', 'null') AS m_json,
         coalesce(to_json(cluster_field)::VARCHAR, 'null') AS r_json FROM g
)
SELECT TIMESTAMPTZ '2026-12-31 00:00:00+00' AS updated_at, cluster_field, event_month, label,
       all_count, event_id, client_id, event_type,
       CAST('0x' || substr(md5('{"cluster_field":' || r_json || ',"event_month":' || m_json
            || ',"label":"' || label || '"}'), 1, 15) AS BIGINT) AS row_id,
       CASE label WHEN 'total' THEN '{"label":"total"}'
                  WHEN 'month' THEN '{"label":"month","event_month":' || m_json || '}'
                  ELSE '{"label":"region_month","cluster_field":' || r_json || ',"event_month":' || m_json || '}'
       END AS row_cohort
FROM j
"""

# DuckDB statement for the month and total snapshot with custom counters at 2026-12-31.
CUSTOM_COUNTERS_SQL = """
WITH f AS (
  SELECT *, CAST(date_trunc('month', event_month) AS DATE) AS m,
         (epoch_us(loaded_at) - epoch_us(CAST(event_date AS TIMESTAMPTZ))) / 3600e6 > 48 AS late
  FROM member_events WHERE event_date <= DATE '2026-12-31'
), g AS (
  SELECT m AS event_month, 'month' AS label, count(*) AS all_count, count(DISTINCT client_id) AS client_id,
         count(*) FILTER (WHERE event_type = 'purchase') AS purchases, count(*) FILTER (WHERE late) AS late_rows,
         count(DISTINCT data_owner_id) AS owners
  FROM f GROUP BY m
  UNION ALL
  SELECT NULL, 'total', count(*), count(DISTINCT client_id), count(*) FILTER (WHERE event_type = 'purchase'),
         count(*) FILTER (WHERE late), count(DISTINCT data_owner_id)
  FROM f
), j AS (SELECT *, coalesce('"' || strftime(event_month, '%Y-%m-%d') || '"', 'null') AS m_json FROM g)
SELECT TIMESTAMPTZ '2026-12-31 00:00:00+00' AS updated_at, event_month, label, all_count, client_id,
       purchases, late_rows, owners,
       CAST('0x' || substr(md5('{"event_month":' || m_json || ',"label":"' || label || '"}'), 1, 15) AS BIGINT) AS row_id,
       CASE label WHEN 'month' THEN '{"label":"month","event_month":' || m_json || '}' ELSE '{"label":"total"}' END AS row_cohort
FROM j
"""
