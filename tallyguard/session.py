"""Session helpers: time zone, shared work folder and fresh output paths."""

from __future__ import annotations

import datetime as dt
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    All stamps in the monitored tables are UTC instants; dates of instants,
    month truncation and text renderings are defined in UTC.  JSON bodies may
    repeat a key, so the parser has to accept that too.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def workspace(spark: SparkSession) -> str:
    """The shared folder for checkpoints, history versions and audit tables.

    It is the cluster's ``spark.checkpoint.dir``, or else the folder that the
    application gave to ``SparkContext.setCheckpointDir``.  When neither is
    set, a folder under the session's warehouse directory is used and given
    to the context, as the setting itself is fixed once a session runs.
    """
    path = spark.conf.get(CHECKPOINT_CONF, None)
    current = spark.sparkContext.getCheckpointDir()
    if not path and current:
        path = current.rstrip("/").rpartition("/")[0]  # Spark adds a folder of its own for each context
    if not path:
        path = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_tallyguard_work"
    if not current:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def fresh_path(spark: SparkSession, area: str) -> str:
    """A new, never used path below the workspace, for write-then-switch."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{workspace(spark)}/{area}/v{stamp}-{uuid.uuid4().hex[:12]}"


def area_path(spark: SparkSession, area: str) -> str:
    """A stable path below the workspace, for state that outlives one run."""
    return f"{workspace(spark)}/{area}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Checkpoint a frame to the shared checkpoint folder, computing it only once.

    The checkpoint's one job computes and writes it.  The frame is not cached
    for that: a cached frame keeps all shuffle partitions, however few rows
    they hold.  The returned frame reads the checkpoint files, which survive
    the loss of executors.
    """
    workspace(df.sparkSession)
    return df.checkpoint(eager=True)


@contextmanager
def labelled_jobs(spark: SparkSession, node: str | None = None, job_type: str = "dbt_process"):
    """Tag every Spark job started inside the block for cost attribution.

    The tags carry the same labels as the run-log cost report: a fixed job
    type plus ``additional_info=<node>`` for a model build, or
    ``node_id=internal`` for work that builds no model.  Jobs can then be
    listed or cancelled by tag.
    """
    tags = [f"bq_job_type={job_type}", f"additional_info={node}" if node else "node_id=internal"]
    for tag in tags:
        spark.addTag(tag)
    try:
        yield tags
    finally:
        for tag in tags:
            spark.removeTag(tag)
