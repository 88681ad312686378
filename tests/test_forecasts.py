"""The backlog of messages and the forecast of a full refresh, against plain simulations."""

from __future__ import annotations

import datetime as dt
import random
import statistics

import pytest
from conftest import rows_of
from pyspark.sql import functions as F

from tallyguard.operators import forecast
from tallyguard.operators.backlog import drain
from tallyguard.operators.forecast import play_refresh
from tallyguard.plans import runlog
from tallyguard.session import cut_lineage


def test_a_queue_drained_in_chunks_equals_step_by_step(spark):
    rng = random.Random(2)
    steps = [(k, k // 7, rng.choice([0, 3, 20, 45]), rng.choice([0, 0, 10, 30])) for k in range(200)]
    expected, waiting = [], 0
    for k, _, arrived, capacity in steps:
        pulled = min(waiting + arrived, capacity)
        waiting += arrived - pulled
        expected.append((k, pulled, waiting))
    found = drain(spark.createDataFrame(steps, "k int, part int, arrived long, capacity long"), ["k"], "arrived", "capacity", "part")
    assert sorted(map(tuple, found.select("k", "pulled", "waiting").collect())) == expected


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_backlog_equals_polling_message_by_message(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    found = runlog.poll_backlog(spark, data_dir, per_pull=3).orderBy("execution_date", "run_id").collect()
    runs = spark.read.parquet(f"{data_dir}/workflow_runs.parquet").collect()
    messages = spark.read.parquet(f"{data_dir}/change_messages.parquet").select("message_id", "publish_time").distinct().collect()
    times, at, waiting = sorted(m["publish_time"] for m in messages), 0, 0
    full = [r for r in runs if r["workflow"] == "full_update"]
    polls = sorted((r["execution_date"], r["run_id"]) for r in runs if r["workflow"] == "event_update")
    expected = []
    for now, run_id in polls:
        present = [r for r in full if (r["start_date"] and r["start_date"] <= now) or (not r["start_date"] and r["state"] == "queued" and r["execution_date"] <= now)]
        newest = max(present, key=lambda r: (r["execution_date"], r["run_id"]), default=None)
        blocked = newest is not None and (newest["end_date"] is None or newest["end_date"] > now)
        before = at
        while at < len(times) and times[at] < now:
            at += 1
        pulled = 0 if blocked else min(3, waiting + at - before)
        waiting += at - before - pulled
        expected.append((run_id, now, blocked, at - before, pulled, waiting))
    assert list(map(tuple, found)) == expected and any(r[2] for r in expected)


def test_refresh_rules_on_a_small_graph(spark):
    # a -> b -> c; d and e are on a cycle with f below; g is its own parent; h hangs on a throttled node and on a building one.
    nodes = [(n, n in "bx", float(k + 1)) for k, n in enumerate("abcdefghx")]
    edges = [("a", "b"), ("b", "c"), ("d", "e"), ("e", "d"), ("e", "f"), ("a", "f"), ("g", "g"), ("x", "h"), ("a", "h"), ("a", "h")]
    found = play_refresh(spark.createDataFrame(nodes, "id string, throttled boolean, seconds double"), spark.createDataFrame(edges, "src string, dst string"))
    assert {r["id"]: tuple(r)[1:] for r in found.collect()} == {
        "a": ("build", 1.0, 1.0),
        "b": ("throttled", 0.0, 1.0),
        "c": ("skipped", 0.0, 1.0),
        "x": ("throttled", 0.0, 0.0),
        "h": ("build", 8.0, 9.0),
        **{n: ("blocked", None, None) for n in "defg"},
    }


def test_a_deep_graph_is_written_less_often_than_it_has_layers(spark, monkeypatch):
    written = []
    monkeypatch.setattr(forecast, "cut_lineage", lambda df: written.append(1) or cut_lineage(df))
    monkeypatch.setattr(forecast, "STEPS_TOGETHER", 3)
    nodes = spark.createDataFrame([(k, k == 5, 0.5) for k in range(30)], "id long, throttled boolean, seconds double")
    edges = spark.createDataFrame([(k, k + 1) for k in range(29)] + [(0, 6)], "src long, dst long")
    found = {r["id"]: (r["outcome"], r["finish_seconds"]) for r in play_refresh(nodes, edges).collect()}
    assert found == {k: ("throttled", 2.5) if k == 5 else ("build", 0.5 * (k + (k < 5))) for k in range(30)}
    assert len(written) < 30


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_forecast_equals_walking_the_graph(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    selected = {r["unique_id"]: r for r in runlog.full_refresh_selection(spark, data_dir).collect()}
    registry = {r["unique_id"]: r for r in spark.read.parquet(f"{data_dir}/model_registry.parquet").collect()}
    as_of = F.lit(dt.datetime(2026, 12, 31, tzinfo=dt.timezone.utc))
    attempts = spark.read.parquet(f"{data_dir}/task_runs.parquet").where((F.col("start_date") < as_of) & (F.col("workflow") == "full_update"))
    times: dict = {}
    for r in attempts.where("state = 'success' and end_date is not null").distinct().collect():
        times.setdefault(r["name"], []).append((r["end_date"] - r["start_date"]).total_seconds())
    settled: dict = {}
    while True:
        ready = {}
        for node, r in selected.items():
            parents = {p for p in registry[node]["depends_on"] or [] if p in selected}
            if node in settled or not parents <= settled.keys():
                continue
            builds = not parents or any(settled[p][0] == "build" for p in parents)
            outcome = "skipped" if not builds else "throttled" if r["decision"] == "throttled" else "build"
            seconds = statistics.median(times.get(r["name"] + "_run", [0.0])) if outcome == "build" else 0.0
            ready[node] = outcome, seconds, seconds + max((settled[p][2] for p in parents), default=0.0)
        if not ready:
            break
        settled |= ready
    found = {r[0]: r[2:] for r in rows_of(runlog.full_refresh_forecast(spark, data_dir))}
    assert found == {n: (o, round(s, 6), round(f, 6)) for n, (o, s, f) in ((n, settled.get(n, ("blocked", 0, 0))) for n in selected)}
