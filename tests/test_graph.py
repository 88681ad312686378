"""Dependency-graph jobs against a plain breadth-first search on the collected registry."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import deque

import pytest
from conftest import rows_of
from pyspark.sql import functions as F
from tallyguard.session import cut_lineage

ELIGIBLE_TYPES = {"model", "seed", "snapshot"}
OPT_OUT = {"not_updated_by_pubsub", "updated_only_manually"}


def registry(spark, data_dir):
    return spark.read.parquet(os.path.join(data_dir, "model_registry.parquet")).collect()


def bfs(start, children):
    dist = {start: 0}
    queue = deque([start])
    while queue:
        node = queue.popleft()
        for nxt in children.get(node, ()):
            if nxt not in dist:
                dist[nxt] = dist[node] + 1
                queue.append(nxt)
    return dist


def eligible_graph(rows):
    eligible = {r["unique_id"] for r in rows if r["resource_type"] in ELIGIBLE_TYPES and not (set(r["tags"] or []) & OPT_OUT)}
    children = {}
    for r in rows:
        if r["unique_id"] in eligible:
            for parent in set(r["depends_on"] or []):
                if parent in eligible:
                    children.setdefault(parent, set()).add(r["unique_id"])
    return eligible, children


def test_a_cut_frame_has_no_empty_partitions(spark):
    counted = spark.range(100).groupBy((F.col("id") % 3).alias("k")).count()
    cut = cut_lineage(counted)
    assert cut.rdd.getNumPartitions() == 1 and rows_of(cut) == rows_of(counted)
