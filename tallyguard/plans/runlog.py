"""Jobs over the run log (task_runs), workflow runs and the model registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyguard.functions.timefn import hours_between, instant_lit, seconds_between
from tallyguard.operators import runlog as R
from tallyguard.operators.asof import asof_latest, interval_pairs
from tallyguard.operators.backlog import count_by_next_poll, drain
from tallyguard.operators.dataage import oldest_raw_data
from tallyguard.operators.forecast import play_refresh
from tallyguard.operators.registry import buildable, listed_edges, parent_edges, without_tag
from tallyguard.session import area_path, cut_lineage, use_utc
from tallyguard.sources.tables import read_table

THROTTLE_AS_OF = "2026-12-30T12:10:00+00:00"
FULL_RUN_AS_OF = "2026-12-31T00:00:00+00:00"
OPEN_RUN_END = "2026-12-31T06:00:00+00:00"
UNUSED_AS_OF = "2026-12-31T00:00:00+00:00"
ENVIRONMENT = "prod"


def last_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest successful start per task and workflow, with the number of successes."""
    use_utc(spark)
    return R.last_success(read_table(spark, data_dir, "task_runs"))


def throttle_decisions(spark: SparkSession, data_dir: str, as_of=THROTTLE_AS_OF) -> DataFrame:
    """Whether each model may rebuild now in each workflow, or must wait for its minimum interval."""
    use_utc(spark)
    models = read_table(spark, data_dir, "model_registry").where(F.col("resource_type") == F.lit("model"))
    successes = R.successes_before(read_table(spark, data_dir, "task_runs"), as_of, inclusive=True)
    per_workflow = [
        models.select(
            F.lit(wf).alias("workflow"), "unique_id", R.task_name(F.col("name"), wf).alias("task"),
            F.col("min_period_between_updates_hours").alias("min_hours"),
        )
        for wf in (R.FULL_WORKFLOW, R.EVENT_WORKFLOW)
    ]
    tasks = per_workflow[0].unionByName(per_workflow[1])
    joined = tasks.join(
        successes.withColumnRenamed("name", "task"), ["workflow", "task"], "left"
    )
    hours, decision = R.throttle(F.col("last_success"), as_of, F.col("min_hours"))
    return joined.select("workflow", "unique_id", "last_success", hours.alias("hours_since"), "min_hours", decision.alias("decision"))


def full_refresh_selection(spark: SparkSession, data_dir: str, as_of=FULL_RUN_AS_OF) -> DataFrame:
    """Daily full run: build or throttle every buildable node except manual-only ones."""
    use_utc(spark)
    registry = read_table(spark, data_dir, "model_registry")
    nodes = registry.where(buildable() & without_tag("updated_only_manually"))
    runs = read_table(spark, data_dir, "task_runs").where(F.col("workflow") == F.lit(R.FULL_WORKFLOW))
    successes = R.successes_before(runs, as_of, inclusive=False).select(F.col("name").alias("task"), "last_success")
    joined = nodes.withColumn("task", R.task_name(F.col("name"), R.FULL_WORKFLOW)).join(successes, "task", "left")
    hours, decision = R.throttle(F.col("last_success"), as_of, F.col("min_period_between_updates_hours"))
    return joined.select("unique_id", "name", "last_success", hours.alias("hours_since"), decision.alias("decision"))


def full_refresh_forecast(spark: SparkSession, data_dir: str, as_of=FULL_RUN_AS_OF) -> DataFrame:
    """Tonight's full run played through the dependency graph: what builds, and when it can be done at the earliest.

    Build times are the medians of past successful builds in full runs, and 0
    for a node that has none.
    """
    use_utc(spark)
    selected = cut_lineage(full_refresh_selection(spark, data_dir, as_of).select("unique_id", "name", "decision"))
    attempts = R.distinct_attempts(read_table(spark, data_dir, "task_runs")).where(
        (F.col("workflow") == R.FULL_WORKFLOW) & (F.col("state") == "success") & (F.col("start_date") < instant_lit(as_of)) & F.col("end_date").isNotNull()
    )
    usual = attempts.groupBy(F.col("name").alias("task")).agg(F.median(seconds_between(F.col("end_date"), F.col("start_date"))).alias("seconds"))
    nodes = selected.withColumn("task", R.task_name(F.col("name"), R.FULL_WORKFLOW)).join(usual, "task", "left").select(
        F.col("unique_id").alias("id"), (F.col("decision") == "throttled").alias("throttled"), F.coalesce("seconds", F.lit(0.0)).alias("seconds")
    )
    registry = read_table(spark, data_dir, "model_registry")
    ids = selected.select(F.col("unique_id").alias("src"))
    edges = registry.select(F.explode("depends_on").alias("src"), F.col("unique_id").alias("dst")).join(ids, "src", "left_semi")
    edges = edges.join(ids.toDF("dst"), "dst", "left_semi")
    return play_refresh(nodes, edges).withColumnRenamed("id", "unique_id").join(selected, "unique_id").select(
        "unique_id", "name", "outcome", "seconds", "finish_seconds"
    )


def source_data_age(spark: SparkSession, data_dir: str, as_of=FULL_RUN_AS_OF) -> DataFrame:
    """How old the raw data inside every model, seed and snapshot is, through the builds of everything upstream."""
    use_utc(spark)
    registry = read_table(spark, data_dir, "model_registry").where(buildable())
    read_through = F.coalesce(F.col("materialized").isin("view", "table_function", "ephemeral"), F.lit(False))
    nodes = registry.select(F.col("unique_id").alias("id"), "name", (~read_through).alias("stored"))
    edges = listed_edges(registry).select(F.col("child_id").alias("id"), F.col("parent_id").alias("parent"))
    successes = read_table(spark, data_dir, "task_runs").where(F.col("state") == "success")
    built = successes.select(R.model_of_task(F.col("name")).alias("name"), F.col("start_date").alias("started")).distinct()
    oldest = oldest_raw_data(nodes, edges, built.join(nodes, "name").select("id", "started"), as_of)
    age = hours_between(instant_lit(as_of), F.col("oldest_raw"))
    return nodes.join(oldest, "id").select(F.col("id").alias("unique_id"), "name", "oldest_raw", age.alias("age_hours"))


def latest_run_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the event job may start: blocked while the newest full run is running or queued."""
    use_utc(spark)
    return R.latest_full_run(read_table(spark, data_dir, "workflow_runs"))


def poll_backlog(spark: SparkSession, data_dir: str, per_pull: int = 1000) -> DataFrame:
    """How many change messages wait after every hourly poll, with pulls of bounded size and polls held back by full runs.

    A poll is held back while the newest full run that has started, or is
    queued, has not ended.  Redelivered messages count once.
    """
    use_utc(spark)
    runs = read_table(spark, data_dir, "workflow_runs")
    polls = runs.where(F.col("workflow") == R.EVENT_WORKFLOW).select("run_id", "execution_date")
    queued = F.when(F.col("state") == "queued", F.col("execution_date"))
    full = runs.where(F.col("workflow") == R.FULL_WORKFLOW).select(
        F.coalesce("start_date", queued).alias("present_from"), F.struct("execution_date", "run_id", "end_date").alias("run")
    )
    # A full run a day at most, so one task can carry the newest one on.
    newest = full.where("present_from is not null").withColumn("newest", F.max("run").over(Window.orderBy("present_from")))
    steps = newest.groupBy("present_from").agg(F.max("newest").alias("newest"))
    gated = asof_latest(polls, steps, "execution_date", "present_from", ["present_from", "newest"])
    ended = F.col("match_newest.end_date") <= F.col("execution_date")
    polled = gated.select("run_id", "execution_date", (F.col("match_present_from").isNotNull() & ~F.coalesce(ended, F.lit(False))).alias("blocked"))

    messages = read_table(spark, data_dir, "change_messages").groupBy("message_id").agg(F.min("publish_time").alias("publish_time"))
    arrivals = count_by_next_poll(messages, "publish_time", polls, "execution_date")
    first = polls.groupBy("execution_date").agg(F.min("run_id").alias("run_id")).join(arrivals, "execution_date")
    counted = polled.join(first.select("run_id", "arrived"), "run_id", "left").withColumns(
        {
            "arrived": F.coalesce("arrived", F.lit(0)),
            "capacity": F.when(F.col("blocked"), 0).otherwise(per_pull),
            "month": F.trunc("execution_date", "month"),
        }
    )
    return drain(counted, ["execution_date", "run_id"], "arrived", "capacity", "month").select(
        "run_id", "execution_date", "blocked", "arrived", "pulled", "waiting"
    )


def gate_blocked_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every event poll, whether the latest full run at that moment was in progress."""
    use_utc(spark)
    runs = read_table(spark, data_dir, "workflow_runs")
    polls = runs.where(F.col("workflow") == F.lit(R.EVENT_WORKFLOW)).select("run_id", "execution_date")
    full = runs.where(F.col("workflow") == F.lit(R.FULL_WORKFLOW)).select(
        F.col("run_id").alias("full_run_id"), F.col("execution_date").alias("full_execution_date"),
        "start_date", "end_date", "state",
    )
    matched = asof_latest(
        polls, full, "execution_date", "full_execution_date",
        payload=["full_run_id", "start_date", "end_date", "state"], tiebreak=["full_run_id"], prefix="c_",
    )
    t = F.col("execution_date")
    in_progress = (F.col("c_start_date") <= t) & (F.col("c_end_date").isNull() | (F.col("c_end_date") > t))
    queued = F.col("c_start_date").isNull() & (F.col("c_state") == F.lit("queued"))
    blocked = F.coalesce(F.col("c_full_run_id").isNotNull() & (in_progress | queued), F.lit(False))
    return matched.select(
        "run_id", "execution_date", blocked.alias("blocked"),
        F.when(blocked, F.col("c_full_run_id")).alias("blocking_run_id"),
    )


def stale_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Models last built before one of their parents was last built."""
    use_utc(spark)
    registry = read_table(spark, data_dir, "model_registry")
    builds = R.build_times(read_table(spark, data_dir, "task_runs"))
    nodes = registry.select("unique_id", "name")
    built = nodes.join(builds, nodes["name"] == builds["model"]).select("unique_id", "last_build")
    edges = parent_edges(registry)
    child = built.select(F.col("unique_id"), F.col("last_build"))
    parent = built.select(F.col("unique_id").alias("parent_id"), F.col("last_build").alias("parent_last_build"))
    pairs = edges.join(child, edges["child_id"] == child["unique_id"]).join(parent, "parent_id")
    return pairs.where(F.col("parent_last_build") > F.col("last_build")).select(
        "unique_id", "parent_id", "last_build", "parent_last_build",
        hours_between(F.col("parent_last_build"), F.col("last_build")).alias("lag_hours"),
    )


def unused_models(spark: SparkSession, data_dir: str, as_of=UNUSED_AS_OF, days: int = 30) -> DataFrame:
    """Buildable models with no dependants and no successful build in the last ``days`` days."""
    use_utc(spark)
    registry = read_table(spark, data_dir, "model_registry")
    uses = registry.select(F.col("unique_id").alias("user"), F.explode("depends_on").alias("unique_id"))
    used = uses.where(F.col("user") != F.col("unique_id")).select("unique_id").distinct()
    candidates = registry.where(
        (F.col("resource_type") == F.lit("model")) & (F.col("materialized") != F.lit("ephemeral"))
    ).join(used, "unique_id", "left_anti")
    builds = R.build_times(read_table(spark, data_dir, "task_runs"))
    joined = candidates.join(builds, candidates["name"] == builds["model"], "left")
    cutoff = instant_lit(as_of) - F.expr(f"INTERVAL {days} DAYS")
    return joined.where(F.col("last_build").isNull() | (F.col("last_build") < cutoff)).select(
        "unique_id", "materialized", "last_build"
    )


def run_cost_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempts and busy time per cost-attribution label."""
    use_utc(spark)
    return R.cost_labels(read_table(spark, data_dir, "task_runs"))


def task_duration_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build-time profile per task: attempts, total, median and 95th percentile."""
    use_utc(spark)
    return R.duration_stats(read_table(spark, data_dir, "task_runs"))


def approx_task_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate duration percentiles per workflow and day."""
    use_utc(spark)
    return R.approx_duration_quantiles(read_table(spark, data_dir, "task_runs"))


def task_failure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly reliability per task."""
    use_utc(spark)
    return R.failure_rates(read_table(spark, data_dir, "task_runs"))


def retry_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempt states of every task run in try order."""
    use_utc(spark)
    return R.retry_chains(read_table(spark, data_dir, "task_runs"))


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per workflow run: duration, task runs, attempts, failures and retries."""
    use_utc(spark)
    return R.run_summary(read_table(spark, data_dir, "workflow_runs"), read_table(spark, data_dir, "task_runs"))


def run_overlaps(spark: SparkSession, data_dir: str, open_end=OPEN_RUN_END) -> DataFrame:
    """Event runs that executed while a full refresh was executing, with the overlap length."""
    use_utc(spark)
    runs = read_table(spark, data_dir, "workflow_runs").where(F.col("start_date").isNotNull())
    end = F.coalesce(F.col("end_date"), instant_lit(open_end))
    events = runs.where(F.col("workflow") == F.lit(R.EVENT_WORKFLOW)).select(
        F.col("run_id").alias("event_run_id"), F.col("start_date").alias("e_start"), end.alias("e_end")
    )
    fulls = runs.where(F.col("workflow") == F.lit(R.FULL_WORKFLOW)).select(
        F.col("run_id").alias("full_run_id"), F.col("start_date").alias("f_start"), end.alias("f_end")
    )
    pairs = interval_pairs(events, fulls, ("e_start", "e_end"), ("f_start", "f_end"))
    overlap = seconds_between(F.least("e_end", "f_end"), F.greatest("e_start", "f_start"))
    return pairs.select("event_run_id", "full_run_id", overlap.alias("overlap_seconds"))


def failure_alert_feed(spark: SparkSession, data_dir: str, environment: str = ENVIRONMENT, append: bool = True) -> DataFrame:
    """One alert per failed attempt; new alerts are appended to the alerts table once."""
    use_utc(spark)
    alerts = R.failure_alerts(read_table(spark, data_dir, "task_runs"), environment)
    if append:
        append_new(alerts, area_path(spark, "alerts/task_failures"), ["workflow", "run_id", "task", "try_number"])
    return alerts


def append_new(df: DataFrame, path: str, keys: list[str]) -> int:
    """Append the rows of ``df`` whose keys the table at ``path`` does not hold yet.

    Returns the number of rows appended.  Re-running with the same input
    appends nothing, so a retried job never duplicates a record.
    """
    spark = df.sparkSession
    try:
        existing = spark.read.parquet(path).select(*keys)
        fresh = df.join(existing, keys, "left_anti")
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
        fresh = df
    fresh = cut_lineage(fresh)
    count = fresh.count()
    if count:
        fresh.write.mode("append").parquet(path)
    return count


# Attributes of every outgoing refresh message.
APP_NAME = "warehouse-builder"
APP_HOST = "spark"
REFRESH_EVENT = "table_refreshed"


def refresh_messages(spark: SparkSession, data_dir: str, environment: str = ENVIRONMENT) -> DataFrame:
    """One outgoing message per successful build of a table-materialized model."""
    attempts = R.distinct_attempts(read_table(spark, data_dir, "task_runs")).where(F.col("state") == F.lit("success"))
    tables = read_table(spark, data_dir, "model_registry").where(F.col("materialized") == F.lit("table"))
    names = tables.select(F.col("name").alias("table_name")).distinct()
    built = attempts.withColumn("table_name", R.model_of_task(F.col("name"))).join(names, "table_name", "left_semi")
    sent_at = F.date_format("end_date", "yyyy-MM-dd'T'HH:mm:ssxxx")
    quoted = F.to_json(F.array(F.col("table_name")))
    body = F.concat(F.lit('{"table_name": '), F.regexp_extract(quoted, r"^\[(.*)\]$", 1), F.lit("}"))
    return built.select(
        "workflow", "run_id", "name", "try_number", "table_name", sent_at.alias("sent_at"),
        F.encode(body, "UTF-8").alias("body"),
        F.create_map(
            F.lit("app-name"), F.lit(APP_NAME), F.lit("app-environment"), F.lit(environment),
            F.lit("sent-at"), sent_at, F.lit("app-host"), F.lit(APP_HOST), F.lit("event"), F.lit(REFRESH_EVENT),
            F.lit("event-type"), F.lit("dbt"), F.lit("table_name"), F.col("table_name"),
        ).alias("attributes"),
    )


def refresh_event_publish(spark: SparkSession, data_dir: str, publish: bool = True) -> DataFrame:
    """Refresh messages for successful table builds, published once each to the outgoing folder.

    Publishing appends only attempts the outgoing folder does not hold yet,
    so a restarted job publishes no attempt twice and loses none.
    """
    use_utc(spark)
    messages = refresh_messages(spark, data_dir)
    if publish:
        append_new(messages, area_path(spark, "outgoing/refresh_events"), list(R.ATTEMPT_KEYS))
    return messages.drop("attributes")


# DuckDB statements over views named after the tables; tests compare the jobs with them.

# Attempts deduplicated on their key columns.
_ATTEMPTS = "(SELECT DISTINCT ON (workflow, run_id, name, try_number) * FROM task_runs)"

LAST_SUCCESS_SQL = """
SELECT workflow, name, max(start_date) AS last_start, count(DISTINCT (run_id, try_number)) AS successes
FROM task_runs WHERE state = 'success' GROUP BY workflow, name HAVING max(start_date) IS NOT NULL
"""

THROTTLE_DECISIONS_SQL = """
WITH m AS (
  SELECT 'full_update' AS workflow, unique_id, name || '_run' AS task, min_period_between_updates_hours AS min_hours
  FROM model_registry WHERE resource_type = 'model'
  UNION ALL
  SELECT 'event_update', unique_id, 'run_models.' || name || '_run', min_period_between_updates_hours
  FROM model_registry WHERE resource_type = 'model'
), s AS (
  SELECT workflow, name AS task, max(start_date) AS last_success FROM task_runs
  WHERE state = 'success' AND start_date <= TIMESTAMPTZ '2026-12-30 12:10:00+00' GROUP BY ALL
), j AS (
  SELECT m.workflow, m.unique_id, s.last_success, m.min_hours,
         (epoch_us(TIMESTAMPTZ '2026-12-30 12:10:00+00') - epoch_us(s.last_success)) / 3600e6 AS hours_since
  FROM m LEFT JOIN s USING (workflow, task)
)
SELECT workflow, unique_id, last_success, hours_since, min_hours,
       CASE WHEN min_hours > 0 AND hours_since < min_hours THEN 'throttled' ELSE 'run' END AS decision
FROM j
"""

FULL_REFRESH_SELECTION_SQL = """
WITH n AS (
  SELECT * FROM model_registry WHERE resource_type IN ('model', 'seed', 'snapshot')
    AND NOT coalesce(list_contains(tags, 'updated_only_manually'), false)
), s AS (
  SELECT name AS task, max(start_date) AS last_success FROM task_runs
  WHERE workflow = 'full_update' AND state = 'success' AND start_date < TIMESTAMPTZ '2026-12-31 00:00:00+00'
  GROUP BY ALL
), j AS (
  SELECT n.unique_id, n.name, s.last_success, n.min_period_between_updates_hours AS min_hours,
         (epoch_us(TIMESTAMPTZ '2026-12-31 00:00:00+00') - epoch_us(s.last_success)) / 3600e6 AS hours_since
  FROM n LEFT JOIN s ON s.task = n.name || '_run'
)
SELECT unique_id, name, last_success, hours_since,
       CASE WHEN min_hours > 0 AND hours_since < min_hours THEN 'throttled' ELSE 'run' END AS decision
FROM j
"""

LATEST_RUN_GATE_SQL = """
WITH r AS (SELECT * FROM workflow_runs WHERE workflow = 'full_update'
           ORDER BY execution_date DESC, run_id DESC LIMIT 1)
SELECT r.run_id, r.state, coalesce(r.state IN ('running', 'queued'), false) AS blocked
FROM (SELECT 1) d LEFT JOIN r ON true
"""

GATE_BLOCKED_POLLS_SQL = """
WITH p AS (SELECT run_id, execution_date FROM workflow_runs WHERE workflow = 'event_update'),
f AS (SELECT run_id AS f_id, execution_date AS f_exec, start_date, end_date, state FROM workflow_runs WHERE workflow = 'full_update'),
c AS (
  SELECT p.run_id, p.execution_date, arg_max(f, (f.f_exec, f.f_id)) AS f
  FROM p LEFT JOIN f ON f.f_exec <= p.execution_date GROUP BY ALL
), b AS (
  SELECT run_id, execution_date, f.f_id AS f_id,
         coalesce((f.start_date <= execution_date AND (f.end_date IS NULL OR f.end_date > execution_date))
                  OR (f.start_date IS NULL AND f.state = 'queued'), false) AS blocked
  FROM c
)
SELECT run_id, execution_date, blocked, CASE WHEN blocked THEN f_id END AS blocking_run_id FROM b
"""

_LAST_BUILD = """
  SELECT regexp_replace(regexp_replace(name, '^run_models\\.', ''), '_run$', '') AS model, max(start_date) AS last_build
  FROM task_runs WHERE state = 'success' AND start_date IS NOT NULL GROUP BY 1
"""

STALE_MODELS_SQL = f"""
WITH b AS ({_LAST_BUILD}),
nb AS (SELECT r.unique_id, b.last_build FROM model_registry r JOIN b ON b.model = r.name),
e AS (SELECT DISTINCT r.unique_id AS child_id, d.parent_id FROM model_registry r, unnest(r.depends_on) d(parent_id)
      WHERE d.parent_id IN (SELECT unique_id FROM model_registry))
SELECT e.child_id AS unique_id, e.parent_id, c.last_build, p.last_build AS parent_last_build,
       (epoch_us(p.last_build) - epoch_us(c.last_build)) / 3600e6 AS lag_hours
FROM e JOIN nb c ON c.unique_id = e.child_id JOIN nb p ON p.unique_id = e.parent_id
WHERE p.last_build > c.last_build
"""

UNUSED_MODELS_SQL = f"""
WITH b AS ({_LAST_BUILD}),
used AS (SELECT DISTINCT d.x AS unique_id FROM model_registry r, unnest(r.depends_on) d(x))
SELECT r.unique_id, r.materialized, b.last_build
FROM model_registry r LEFT JOIN b ON b.model = r.name
WHERE r.resource_type = 'model' AND r.materialized <> 'ephemeral'
  AND r.unique_id NOT IN (SELECT unique_id FROM used WHERE unique_id IS NOT NULL)
  AND (b.last_build IS NULL OR b.last_build < TIMESTAMPTZ '2026-12-01 00:00:00+00')
"""

RUN_COST_LABELS_SQL = f"""
SELECT 'dbt_process' AS bq_job_type,
       CASE WHEN name LIKE '%\\_run' ESCAPE '\\' THEN regexp_replace(regexp_replace(name, '^run_models\\.', ''), '_run$', '') END AS additional_info,
       CASE WHEN name LIKE '%\\_run' ESCAPE '\\' THEN NULL ELSE 'internal' END AS node_id,
       count(*) AS attempts,
       sum((epoch_us(end_date) - epoch_us(start_date)) / 1e6) AS busy_seconds
FROM {_ATTEMPTS} GROUP BY ALL
"""

TASK_DURATION_STATS_SQL = f"""
SELECT workflow, name, count(*) AS attempts, sum(d) AS total_seconds,
       quantile_cont(d, 0.5) AS p50, quantile_cont(d, 0.95) AS p95
FROM (SELECT *, (epoch_us(end_date) - epoch_us(start_date)) / 1e6 AS d FROM {_ATTEMPTS}
      WHERE state = 'success' AND start_date IS NOT NULL AND end_date IS NOT NULL)
GROUP BY ALL
"""

_TASK_RUNS = f"""
  SELECT workflow, run_id, name, count(*) AS attempts, arg_max(state, try_number) AS final_state,
         arg_max(logical_date, try_number) AS logical_date,
         list(state ORDER BY try_number) AS states, min(start_date) AS first_start, max(end_date) AS last_end
  FROM {_ATTEMPTS} GROUP BY ALL
"""

TASK_FAILURE_RATES_SQL = f"""
SELECT workflow, name, CAST(date_trunc('week', logical_date) AS DATE) AS week, count(*) AS runs,
       count(*) FILTER (WHERE final_state IN ('failed', 'upstream_failed')) AS failed,
       count(*) FILTER (WHERE attempts > 1) AS retried,
       count(*) FILTER (WHERE final_state IN ('failed', 'upstream_failed')) / count(*) AS failure_share
FROM ({_TASK_RUNS}) GROUP BY ALL
"""

RETRY_CHAINS_SQL = f"""
SELECT workflow, run_id, name, CAST(attempts AS INTEGER) AS attempts, states, final_state, first_start, last_end
FROM ({_TASK_RUNS})
"""

RUN_SUMMARY_SQL = f"""
WITH t AS ({_TASK_RUNS}),
r AS (SELECT workflow, run_id, count(*) AS task_runs, sum(attempts) AS attempts,
             count(*) FILTER (WHERE final_state IN ('failed', 'upstream_failed')) AS failed_tasks,
             count(*) FILTER (WHERE attempts > 1) AS retried_tasks FROM t GROUP BY ALL)
SELECT w.workflow, w.run_id, w.state, (epoch_us(w.end_date) - epoch_us(w.start_date)) / 1e6 AS duration_seconds,
       coalesce(r.task_runs, 0) AS task_runs, CAST(coalesce(r.attempts, 0) AS BIGINT) AS attempts,
       coalesce(r.failed_tasks, 0) AS failed_tasks, coalesce(r.retried_tasks, 0) AS retried_tasks
FROM workflow_runs w LEFT JOIN r USING (workflow, run_id)
"""

RUN_OVERLAPS_SQL = """
WITH r AS (SELECT workflow, run_id, start_date AS s,
                  coalesce(end_date, TIMESTAMPTZ '2026-12-31 06:00:00+00') AS e
           FROM workflow_runs WHERE start_date IS NOT NULL)
SELECT a.run_id AS event_run_id, b.run_id AS full_run_id,
       (epoch_us(least(a.e, b.e)) - epoch_us(greatest(a.s, b.s))) / 1e6 AS overlap_seconds
FROM r a JOIN r b ON a.workflow = 'event_update' AND b.workflow = 'full_update' AND a.s < b.e AND b.s < a.e
"""

FAILURE_ALERT_FEED_SQL = f"""
SELECT 'prod' AS environment, workflow, run_id, name AS task, try_number,
       strftime(logical_date, '%Y-%m-%d %H:%M:%S UTC') AS execution_time, log_url
FROM {_ATTEMPTS} WHERE state = 'failed'
"""

REFRESH_EVENT_PUBLISH_SQL = f"""
SELECT a.workflow, a.run_id, a.name, a.try_number, m.table_name,
       strftime(a.end_date, '%Y-%m-%dT%H:%M:%S+00:00') AS sent_at,
       encode('{{"table_name": "' || m.table_name || '"}}') AS body
FROM {_ATTEMPTS} a
JOIN (SELECT DISTINCT name AS table_name FROM model_registry WHERE materialized = 'table') m
  ON m.table_name = regexp_replace(regexp_replace(a.name, '^run_models\\.', ''), '_run$', '')
WHERE a.state = 'success'
"""
