"""The gate of the hourly event job: the polls that no full refresh holds back."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyguard.operators import runlog as R
from tallyguard.operators.asof import asof_latest


def span_of_polls(requests: DataFrame, workflow_runs: DataFrame) -> DataFrame:
    """``first`` request poll, and ``until``: an hour after the last request or the last end of a full run."""
    ended = workflow_runs.where(F.col("workflow") == F.lit(R.FULL_WORKFLOW)).agg(F.max("end_date").alias("ended"))
    span = requests.agg(F.min("poll_time").alias("first"), F.max("poll_time").alias("last")).join(ended)
    return span.select("first", (F.greatest("last", "ended") + F.expr("INTERVAL 1 HOUR")).alias("until"))


def open_polls(span: DataFrame, workflow_runs: DataFrame) -> DataFrame:
    """``open_poll``: the hourly polls from ``first`` to ``until`` at which the newest full run is neither running nor queued."""
    grid = span.select(F.explode(F.sequence("first", "until", F.expr("INTERVAL 1 HOUR"))).alias("poll"))
    full = workflow_runs.where(F.col("workflow") == F.lit(R.FULL_WORKFLOW)).select(
        F.col("run_id").alias("full_run_id"), F.col("execution_date").alias("full_execution_date"),
        "start_date", "end_date", "state",
    )
    gated = asof_latest(grid, full, "poll", "full_execution_date", ["full_run_id", "start_date", "end_date", "state"],
                        tiebreak=["full_run_id"], prefix="g_")
    t = F.col("poll")
    running = (F.col("g_start_date") <= t) & (F.col("g_end_date").isNull() | (F.col("g_end_date") > t))
    queued = F.col("g_start_date").isNull() & (F.col("g_state") == F.lit("queued"))
    blocked = F.coalesce(F.col("g_full_run_id").isNotNull() & (running | queued), F.lit(False))
    return gated.where(~blocked).select(F.col("poll").alias("open_poll"))
