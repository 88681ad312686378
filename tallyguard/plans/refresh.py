"""The hourly event job: from landed change messages to the list of tables to rebuild.

Steps, all as DataFrame jobs:

1. Stream the messages into per-poll refresh requests (see
   ``streaming.change_requests``): decode, quarantine bad bodies, keep the
   refresh event type and eligible model names, one request per poll and
   model.
2. Gate: a poll is held back while the newest full refresh at that moment is
   running (or queued); its requests move to the first open poll after it.
3. Throttle and expand: starting from each poll's requested models, walk
   the dependency graph downwards through eligible nodes.  A node whose last
   successful event build is more recent than its minimum interval is
   throttled; it is reported and blocks the walk below it.  The walk runs for
   every poll at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyguard.functions.timefn import hours_between
from tallyguard.operators import graph as G
from tallyguard.operators import runlog as R
from tallyguard.operators.asof import asof_earliest, asof_latest
from tallyguard.operators.gate import open_polls, span_of_polls
from tallyguard.operators.registry import event_eligible, parent_edges
from tallyguard.plans.messages import request_models
from tallyguard.session import cut_lineage, use_utc
from tallyguard.sources.streams import read_stream, stream_key
from tallyguard.sources.tables import read_table
from tallyguard.streaming.batchlog import job_area
from tallyguard.streaming.change_requests import stream_change_requests
from tallyguard.streaming.held_requests import stream_held_requests

PLAN_COLUMNS = ["poll_time", "unique_id", "name", "depth", "decision", "last_success", "messages"]


def gate_requests(requests: DataFrame, workflow_runs: DataFrame) -> DataFrame:
    """Move every request to the first open poll at or after its own.

    ``pending`` marks requests that no open poll has served yet; they keep their own poll.
    """
    polls = open_polls(span_of_polls(requests, workflow_runs), workflow_runs)
    moved = asof_earliest(requests, polls, "poll_time", "open_poll", ["open_poll"], prefix="")
    poll, pending = F.coalesce("open_poll", "poll_time").alias("poll_time"), F.col("open_poll").isNull().alias("pending")
    return moved.groupBy(poll, "name", pending).agg(F.sum("messages").alias("messages"))


def _throttled_polls(polls: DataFrame, builds: DataFrame) -> DataFrame:
    """The polls at which a node was built too recently, as marks of the numbered ``polls``.

    ``builds`` has unique_id, min_hours and built_at.  A build counts until the next one of its node.
    """
    day = 86_400
    following = F.lead("built_at").over(Window.partitionBy("unique_id").orderBy("built_at"))
    spans = builds.distinct().withColumn("next_build", following)
    last = F.least(F.unix_seconds("built_at") + F.ceil(F.col("min_hours") * 3600), F.coalesce(F.unix_seconds("next_build"), F.lit(2**62)))
    bounds = polls.agg(F.max(F.unix_seconds("poll_time")).alias("end"))
    days = F.sequence(F.floor(F.unix_seconds("built_at") / day), F.floor(F.least(last, "end") / day))
    near = spans.join(F.broadcast(bounds)).where(F.unix_seconds("built_at") <= F.col("end")).withColumn("day", F.explode(days))
    held = near.join(polls.withColumn("day", F.floor(F.unix_seconds("poll_time") / day)), "day").where(
        (F.col("poll_time") >= F.col("built_at"))
        & (F.col("next_build").isNull() | (F.col("poll_time") < F.col("next_build")))
        & (hours_between(F.col("poll_time"), F.col("built_at")) < F.col("min_hours"))
    )
    return G.marks_of(held, "unique_id")


def expand_with_throttle(requests: DataFrame, registry: DataFrame, task_runs: DataFrame) -> DataFrame:
    """Walk down from each poll's requested models, throttling nodes built too recently.

    All polls walk at once, each as one bit, and do not go on below a node
    that is throttled at that poll.  Only the nodes that a poll has reached are
    then looked up in the run log.
    """
    eligible = registry.where(event_eligible()).select(
        "unique_id", "name", F.col("min_period_between_updates_hours").alias("min_hours")
    )
    edges = parent_edges(registry, registry.where(event_eligible())).select(
        F.col("parent_id").alias("src"), F.col("child_id").alias("dst")
    )
    builds = cut_lineage(task_runs.where(
        (F.col("workflow") == F.lit(R.EVENT_WORKFLOW)) & (F.col("state") == F.lit("success")) & F.col("start_date").isNotNull()
    ).select(R.model_of_task(F.col("name")).alias("name"), F.col("start_date").alias("built_at")).distinct())
    polls = G.numbered(requests.select("poll_time").distinct(), "poll_time")
    requested = requests.join(eligible.select("unique_id", "name"), "name").select("poll_time", "unique_id", "messages")
    throttled = _throttled_polls(polls, eligible.where("min_hours > 0").join(builds, "name").select("unique_id", "min_hours", "built_at"))
    walked = G.spread_marks(edges, G.marks_of(requested.join(polls, "poll_time"), "unique_id"), throttled)
    reached = G.rows_of_marks(walked).join(polls, ["word", "bit"]).select("poll_time", F.col("node").alias("unique_id"), F.col("dist").alias("depth"))

    last = asof_latest(reached.join(eligible, "unique_id"), builds, "poll_time", "built_at", ["built_at"], keys=["name"], prefix="")
    recent = F.coalesce((F.col("min_hours") > 0) & (hours_between(F.col("poll_time"), F.col("built_at")) < F.col("min_hours")), F.lit(False))
    decided = last.select(
        "poll_time", "unique_id", "name", "depth", F.when(recent, F.lit("throttled")).otherwise(F.lit("refresh")).alias("decision"),
        F.col("built_at").alias("last_success"),
    )
    return decided.join(requested, ["poll_time", "unique_id"], "left").select(*PLAN_COLUMNS)


def event_refresh_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly event job over every landed message: gated, throttled and expanded refresh list.

    Columns: poll_time, unique_id, name, depth (edges from a requested
    model), decision (``refresh``, ``throttled`` or ``pending``), last_success
    (latest successful event build before the poll) and messages (for
    requested models).  A pending request still waits for a full refresh to
    end; it has the poll in which it came, and nothing below it is listed.
    """
    use_utc(spark)
    registry = read_table(spark, data_dir, "model_registry")
    stream = read_stream(spark, data_dir, "change_messages")
    requests = stream_change_requests(spark, stream, request_models(registry), job_area(spark, "change_requests", stream_key(spark, data_dir, "change_messages")))
    gated = cut_lineage(gate_requests(requests, read_table(spark, data_dir, "workflow_runs")))
    served = expand_with_throttle(gated.where("not pending"), registry, read_table(spark, data_dir, "task_runs"))
    waiting = gated.where("pending").join(registry.where(event_eligible()).select("unique_id", "name"), "name")
    return served.unionByName(
        waiting.select(
            "poll_time", "unique_id", "name", F.lit(0).alias("depth"), F.lit("pending").alias("decision"),
            F.lit(None).cast("timestamp").alias("last_success"), "messages",
        )
    )


def held_refresh_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long full refreshes hold requests back: each model's requests with the poll that serves them.

    Runs as a stream that keeps waiting requests from batch to batch.
    Columns: open_poll (null while requests wait), name, messages, first_poll and hours_held.
    """
    use_utc(spark)
    keys = [stream_key(spark, data_dir, name) for name in ("change_messages", "workflow_runs")]
    return stream_held_requests(
        spark, read_stream(spark, data_dir, "change_messages"), request_models(read_table(spark, data_dir, "model_registry")),
        read_table(spark, data_dir, "workflow_runs"), job_area(spark, "held_requests", *keys),
    )
