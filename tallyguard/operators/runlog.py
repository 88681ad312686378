"""Run-log operators: successes, throttling, gates, retries, durations and alerts.

The run log has one row per task attempt: (workflow, run_id, name,
try_number) with a state, start and end.  Exported logs may repeat an
attempt; rows equal on those four keys are copies and count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyguard.functions.timefn import hours_between, instant_lit, seconds_between, utc_date, utc_text

ATTEMPT_KEYS = ["workflow", "run_id", "name", "try_number"]
TASK_RUN_KEYS = ["workflow", "run_id", "name"]
FAILED_STATES = ("failed", "upstream_failed")

# Task ids: the full refresh names a model's task "<model>_run"; the event
# refresh runs it inside a task group as "run_models.<model>_run".
FULL_WORKFLOW = "full_update"
EVENT_WORKFLOW = "event_update"
TASK_GROUP_PREFIX = "run_models."
TASK_SUFFIX = "_run"


def distinct_attempts(task_runs: DataFrame) -> DataFrame:
    """One row per attempt; exported copies collapse."""
    return task_runs.dropDuplicates(ATTEMPT_KEYS)


def task_name(model: Column, workflow: str) -> Column:
    """The task id that builds ``model`` in ``workflow``."""
    if workflow == EVENT_WORKFLOW:
        return F.concat(F.lit(TASK_GROUP_PREFIX), model, F.lit(TASK_SUFFIX))
    return F.concat(model, F.lit(TASK_SUFFIX))


def model_of_task(name: Column) -> Column:
    """The model a task builds: the task id without a leading group prefix and a trailing ``_run``."""
    return F.regexp_replace(F.regexp_replace(name, r"^run_models\.", ""), "_run$", "")


def last_success(task_runs: DataFrame) -> DataFrame:
    """Latest start of a successful attempt per (workflow, name), with distinct successes."""
    ok = task_runs.where(F.col("state") == F.lit("success"))
    return (
        ok.groupBy("workflow", "name")
        .agg(F.max("start_date").alias("last_start"), F.count_distinct("run_id", "try_number").alias("successes"))
        .where(F.col("last_start").isNotNull())
    )


def successes_before(task_runs: DataFrame, as_of, inclusive: bool = True) -> DataFrame:
    """Latest successful start per (workflow, name) at or before (or strictly before) ``as_of``."""
    t = instant_lit(as_of)
    cond = (F.col("start_date") <= t) if inclusive else (F.col("start_date") < t)
    return (
        task_runs.where((F.col("state") == F.lit("success")) & cond)
        .groupBy("workflow", "name")
        .agg(F.max("start_date").alias("last_success"))
    )


def throttle(last: Column, as_of, min_hours: Column) -> tuple[Column, Column]:
    """Hours since the last success and the decision: ``throttled`` or ``run``.

    A model waits while fewer than its minimum hours have passed; no
    minimum, a zero minimum or no earlier success lets it run.
    """
    hours = hours_between(instant_lit(as_of), last)
    throttled = (min_hours > F.lit(0)) & hours.isNotNull() & (hours < min_hours)
    return hours, F.when(F.coalesce(throttled, F.lit(False)), F.lit("throttled")).otherwise(F.lit("run"))


def latest_full_run(workflow_runs: DataFrame, workflow: str = FULL_WORKFLOW) -> DataFrame:
    """One row: the newest run of ``workflow`` (ties: greatest run id) and whether it blocks."""
    newest = F.max_by(F.struct("run_id", "state"), F.struct("execution_date", "run_id"))
    return (
        workflow_runs.where(F.col("workflow") == F.lit(workflow))
        .agg(newest.alias("r"))
        .select(
            F.col("r.run_id").alias("run_id"),
            F.col("r.state").alias("state"),
            F.coalesce(F.col("r.state").isin("running", "queued"), F.lit(False)).alias("blocked"),
        )
    )


def task_run_outcomes(attempts: DataFrame) -> DataFrame:
    """Per task run: attempts, final state (greatest try), first start, last end."""
    return attempts.groupBy(*TASK_RUN_KEYS).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max_by("state", "try_number").alias("final_state"),
        F.max_by("logical_date", "try_number").alias("logical_date"),
        F.min("start_date").alias("first_start"),
        F.max("end_date").alias("last_end"),
        F.array_sort(F.collect_list(F.struct("try_number", "state"))).alias("__tries"),
    )


def retry_chains(task_runs: DataFrame) -> DataFrame:
    """Every task run with its attempt states in try order and how it ended."""
    runs = task_run_outcomes(distinct_attempts(task_runs))
    return runs.select(
        *TASK_RUN_KEYS,
        F.col("attempts").cast("int").alias("attempts"),
        F.transform("__tries", lambda x: x["state"]).alias("states"),
        "final_state", "first_start", "last_end",
    )


def failure_rates(task_runs: DataFrame) -> DataFrame:
    """Weekly task reliability: runs, final failures, retried runs and failure share."""
    runs = task_run_outcomes(distinct_attempts(task_runs))
    week = F.date_trunc("week", F.col("logical_date")).cast("date")
    return (
        runs.withColumn("week", week)
        .groupBy("workflow", "name", "week")
        .agg(
            F.count(F.lit(1)).alias("runs"),
            F.count_if(F.col("final_state").isin(*FAILED_STATES)).alias("failed"),
            F.count_if(F.col("attempts") > 1).alias("retried"),
        )
        .withColumn("failure_share", F.col("failed") / F.col("runs"))
    )


def durations(task_runs: DataFrame) -> DataFrame:
    """Distinct successful attempts with both times and their duration in seconds."""
    ok = distinct_attempts(task_runs).where(
        (F.col("state") == F.lit("success")) & F.col("start_date").isNotNull() & F.col("end_date").isNotNull()
    )
    return ok.withColumn("duration", seconds_between(F.col("end_date"), F.col("start_date")))


def duration_stats(task_runs: DataFrame) -> DataFrame:
    """Per (workflow, name): attempts, total seconds, exact median and 95th percentile."""
    return durations(task_runs).groupBy("workflow", "name").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.sum("duration").alias("total_seconds"),
        F.percentile(F.col("duration"), 0.5).alias("p50"),
        F.percentile(F.col("duration"), 0.95).alias("p95"),
    )


def approx_duration_quantiles(task_runs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per (workflow, UTC day): exact attempts and approximate p50, p90, p99 durations.

    ``percentile_approx`` returns observed values with rank error at most
    ``n / accuracy`` and keeps a bounded sketch per group.
    """
    q = F.percentile_approx(F.col("duration"), [0.5, 0.9, 0.99], accuracy)
    return (
        durations(task_runs)
        .withColumn("day", utc_date(F.col("start_date")))
        .groupBy("workflow", "day")
        .agg(F.count(F.lit(1)).alias("attempts"), q.alias("__q"))
        .select("workflow", "day", "attempts", F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p90"), F.col("__q")[2].alias("p99"))
    )


def cost_labels(task_runs: DataFrame, job_type: str = "dbt_process") -> DataFrame:
    """Attempts and busy seconds per cost label.

    A model task is labelled with its model name in ``additional_info``;
    any other task gets ``node_id = 'internal'``.
    """
    attempts = distinct_attempts(task_runs)
    is_model = F.col("name").endswith(TASK_SUFFIX)
    busy = F.when(
        F.col("start_date").isNotNull() & F.col("end_date").isNotNull(),
        seconds_between(F.col("end_date"), F.col("start_date")),
    )
    return (
        attempts.select(
            F.lit(job_type).alias("bq_job_type"),
            F.when(is_model, model_of_task(F.col("name"))).alias("additional_info"),
            F.when(~is_model, F.lit("internal")).alias("node_id"),
            busy.alias("__busy"),
        )
        .groupBy("bq_job_type", "additional_info", "node_id")
        .agg(F.count(F.lit(1)).alias("attempts"), F.sum("__busy").alias("busy_seconds"))
    )


def failure_alerts(task_runs: DataFrame, environment: str) -> DataFrame:
    """One alert record per failed attempt."""
    failed = distinct_attempts(task_runs).where(F.col("state") == F.lit("failed"))
    return failed.select(
        F.lit(environment).alias("environment"),
        "workflow", "run_id", F.col("name").alias("task"), "try_number",
        utc_text(F.col("logical_date"), "yyyy-MM-dd HH:mm:ss 'UTC'").alias("execution_time"),
        "log_url",
    )


def run_summary(workflow_runs: DataFrame, task_runs: DataFrame) -> DataFrame:
    """Per workflow run: duration, task runs, attempts, failed and retried tasks."""
    per_task = task_run_outcomes(distinct_attempts(task_runs))
    per_run = per_task.groupBy("workflow", "run_id").agg(
        F.count(F.lit(1)).alias("task_runs"),
        F.sum("attempts").alias("attempts"),
        F.count_if(F.col("final_state").isin(*FAILED_STATES)).alias("failed_tasks"),
        F.count_if(F.col("attempts") > 1).alias("retried_tasks"),
    )
    counts = ["task_runs", "attempts", "failed_tasks", "retried_tasks"]
    return workflow_runs.join(per_run, ["workflow", "run_id"], "left").select(
        "workflow", "run_id", "state",
        seconds_between(F.col("end_date"), F.col("start_date")).alias("duration_seconds"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts],
    )


def build_times(task_runs: DataFrame) -> DataFrame:
    """Latest successful start per model over every workflow (``last_build``)."""
    ok = task_runs.where((F.col("state") == F.lit("success")) & F.col("start_date").isNotNull())
    return ok.groupBy(model_of_task(F.col("name")).alias("model")).agg(F.max("start_date").alias("last_build"))
