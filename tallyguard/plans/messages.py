"""Jobs over landed change messages: decoding, requests, volume, latency and savings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyguard.operators import messages as M
from tallyguard.operators import runlog as R
from tallyguard.operators.asof import asof_earliest
from tallyguard.operators.registry import MANUAL_ONLY_TAG, NO_EVENT_REFRESH_TAG, without_tag
from tallyguard.session import cut_lineage, fresh_path, use_utc
from tallyguard.sources.streams import read_stream, stream_key
from tallyguard.sources.tables import read_table
from tallyguard.streaming.batchlog import job_area
from tallyguard.streaming.change_requests import stream_change_requests
from tallyguard.streaming.volume import stream_hourly_volume


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "change_messages")


def request_models(registry: DataFrame) -> DataFrame:
    """Models an event may refresh: resource type model without the two opt-out tags."""
    return registry.where(
        (F.col("resource_type") == F.lit("model")) & without_tag(NO_EVENT_REFRESH_TAG, MANUAL_ONLY_TAG)
    ).select("name")


def decode_change_messages(spark: SparkSession, data_dir: str, quarantine: bool = True) -> DataFrame:
    """Every landed message once, with routing attributes and body status; bad bodies quarantined."""
    use_utc(spark)
    decoded = M.decode(_messages(spark, data_dir).dropDuplicates(["message_id"]))
    if quarantine:
        # Bodies are parsed once: the quarantine and the result both read the checkpoint.
        decoded = cut_lineage(decoded)
        bad = decoded.where(F.col("status") != F.lit("ok")).select("message_id", "publish_time", "status", "data")
        bad.write.mode("errorifexists").parquet(fresh_path(spark, "quarantine/change_messages"))
    return decoded.drop("data")


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages delivered more than once, with their number of copies."""
    use_utc(spark)
    return M.duplicate_deliveries(_messages(spark, data_dir))


def change_request_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the messages into hourly polls: one request per poll and eligible model."""
    use_utc(spark)
    models = request_models(read_table(spark, data_dir, "model_registry"))
    stream = read_stream(spark, data_dir, "change_messages")
    return stream_change_requests(spark, stream, models, job_area(spark, "change_requests", stream_key(spark, data_dir, "change_messages")))


def batch_change_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same requests computed in one batch pass (for reports over the whole table)."""
    models = request_models(read_table(spark, data_dir, "model_registry"))
    return M.count_requests(M.request_rows(M.decode(_messages(spark, data_dir)), models))


def message_volume_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming hourly message counts per named table, with bad-body counts."""
    use_utc(spark)
    stream = read_stream(spark, data_dir, "change_messages")
    return stream_hourly_volume(spark, stream, job_area(spark, "message_volume", stream_key(spark, data_dir, "change_messages")))


def message_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds from each routable message until a successful event build of its model started."""
    use_utc(spark)
    decoded = M.decode(_messages(spark, data_dir).dropDuplicates(["message_id"]))
    routed = M.routable(decoded).select(
        "message_id", "table_name", "publish_time",
        R.task_name(F.col("table_name"), R.EVENT_WORKFLOW).alias("task"),
    )
    builds = read_table(spark, data_dir, "task_runs").where(
        (F.col("workflow") == F.lit(R.EVENT_WORKFLOW)) & (F.col("state") == F.lit("success"))
    ).select(F.col("name").alias("task"), F.col("start_date").alias("served_at"))
    served = asof_earliest(routed, builds, "publish_time", "served_at", ["served_at"], keys=["task"], prefix="")
    return served.select(
        "message_id", "table_name", "publish_time", "served_at",
        ((F.unix_micros("served_at") - F.unix_micros("publish_time")) / F.lit(1_000_000.0)).alias("latency_seconds"),
    )


def throttle_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model: hourly requests and their messages against successful event builds."""
    use_utc(spark)
    requests = batch_change_requests(spark, data_dir).groupBy("name").agg(
        F.count(F.lit(1)).alias("requested_polls"), F.sum("messages").alias("messages")
    )
    runs = R.distinct_attempts(read_table(spark, data_dir, "task_runs"))
    builds = (
        runs.where(
            (F.col("workflow") == F.lit(R.EVENT_WORKFLOW))
            & (F.col("state") == F.lit("success"))
            & F.col("name").startswith(R.TASK_GROUP_PREFIX)
            & F.col("name").endswith(R.TASK_SUFFIX)
        )
        .groupBy(R.model_of_task(F.col("name")).alias("name"))
        .agg(F.count_distinct("run_id", "try_number").alias("builds"))
    )
    joined = requests.join(builds, "name", "full")
    return joined.select(
        "name",
        F.coalesce("requested_polls", F.lit(0)).cast("long").alias("requested_polls"),
        F.coalesce("messages", F.lit(0)).cast("long").alias("messages"),
        F.coalesce("builds", F.lit(0)).cast("long").alias("builds"),
    ).where((F.col("requested_polls") > 0) | (F.col("builds") > 0))


# DuckDB statements over views named after the tables; tests compare the jobs with them.

DUPLICATE_DELIVERIES_SQL = """
SELECT message_id, any_value(publish_time) AS publish_time, any_value(attributes['table-name']) AS table_name,
       count(*) AS copies
FROM change_messages GROUP BY message_id HAVING count(*) > 1
"""

MESSAGE_LATENCY_SQL = """
WITH m AS (
  SELECT DISTINCT message_id, attributes['table-name'] AS table_name, publish_time FROM change_messages
  WHERE attributes['event-type'] = 'dbt' AND attributes['table-name'] <> ''
), s AS (
  SELECT m.message_id, min(t.start_date) AS served_at FROM m JOIN task_runs t
    ON t.workflow = 'event_update' AND t.state = 'success' AND t.name = 'run_models.' || m.table_name || '_run'
   AND t.start_date >= m.publish_time
  GROUP BY m.message_id
)
SELECT m.message_id, m.table_name, m.publish_time, s.served_at,
       (epoch_us(s.served_at) - epoch_us(m.publish_time)) / 1e6 AS latency_seconds
FROM m LEFT JOIN s USING (message_id)
"""


def late_message_report(spark: SparkSession, data_dir: str, delay_seconds: int = 600) -> DataFrame:
    """Landed messages whose hourly window had closed under a ten-minute watermark when they arrived."""
    use_utc(spark)
    return M.late_arrivals(M.with_arrival_order(_messages(spark, data_dir)), delay_seconds)
