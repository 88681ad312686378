"""The hourly event job against a plain-Python simulation of gate, throttle and walk."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict, deque

import pytest
from pyspark.sql import functions as F

from conftest import normalize, rows_of
from tallyguard.plans import messages, refresh
from tallyguard.sources.streams import read_stream
from tallyguard.streaming.held_requests import stream_held_requests
from test_messages import expected_requests

UTC = dt.timezone.utc
ELIGIBLE = {"model", "seed", "snapshot"}
OPT_OUT = {"not_updated_by_pubsub", "updated_only_manually"}


def utc(t):
    return None if t is None else t.astimezone(UTC).replace(tzinfo=None)


def simulate(msgs, reg, runs, tasks):
    requests = expected_requests(msgs, reg)
    fulls = [r for r in runs if r["workflow"] == "full_update"]

    def blocked(p):
        older = [r for r in fulls if utc(r["execution_date"]) <= p]
        if not older:
            return False
        r = max(older, key=lambda r: (utc(r["execution_date"]), r["run_id"]))
        s, e = utc(r["start_date"]), utc(r["end_date"])
        return (s is not None and s <= p and (e is None or e > p)) or (s is None and r["state"] == "queued")

    first, last = min(p for p, _ in requests), max(p for p, _ in requests)
    grid, p = [], first
    while p <= last + dt.timedelta(days=2):
        grid.append(p)
        p += dt.timedelta(hours=1)
    open_polls = [g for g in grid if not blocked(g)]
    moved = defaultdict(int)
    for (p, name), n in requests.items():
        later = [g for g in open_polls if g >= p]
        if later:
            moved[(later[0], name)] += n

    eligible = {r["unique_id"]: r for r in reg if r["resource_type"] in ELIGIBLE and not (set(r["tags"] or []) & OPT_OUT)}
    by_name = defaultdict(list)
    for uid, r in eligible.items():
        by_name[r["name"]].append(uid)
    children = defaultdict(set)
    for uid, r in eligible.items():
        for parent in set(r["depends_on"] or []):
            if parent in eligible:
                children[parent].add(uid)
    builds = defaultdict(list)
    for t in tasks:
        if t["workflow"] == "event_update" and t["state"] == "success" and t["start_date"] is not None:
            name = t["name"]
            if name.startswith("run_models."):
                name = name[len("run_models."):]
            if name.endswith("_run"):
                name = name[: -len("_run")]
            builds[name].append(utc(t["start_date"]))

    def decide(poll, uid):
        r = eligible[uid]
        before = [b for b in builds[r["name"]] if b <= poll]
        last_build = max(before) if before else None
        m = r["min_period_between_updates_hours"]
        hours = None if last_build is None else (poll - last_build).total_seconds() / 3600
        throttled = m is not None and m > 0 and hours is not None and hours < m
        return ("throttled" if throttled else "refresh"), last_build

    out = {}
    polls = defaultdict(dict)
    for (poll, name), n in moved.items():
        for uid in by_name.get(name, []):
            polls[poll][uid] = n
    for poll, seeds in polls.items():
        depth = {uid: 0 for uid in seeds}
        queue = deque(seeds)
        while queue:
            uid = queue.popleft()
            decision, last_build = decide(poll, uid)
            out[(poll, uid)] = (depth[uid], decision, last_build, seeds.get(uid) if depth[uid] == 0 else None)
            if decision == "refresh":
                for child in children[uid]:
                    if child not in depth:
                        depth[child] = depth[uid] + 1
                        queue.append(child)
    return out


def test_event_refresh_requests_match_simulation(spark, sf0001):
    d = sf0001
    load = lambda t: spark.read.parquet(os.path.join(d, f"{t}.parquet")).collect()
    expected = simulate(load("change_messages"), load("model_registry"), load("workflow_runs"), load("task_runs"))
    got = {
        (normalize(r["poll_time"]), r["unique_id"]): (r["depth"], r["decision"], normalize(r["last_success"]), r["messages"])
        for r in refresh.event_refresh_requests(spark, d).collect()
    }
    assert got == expected


def served(df):
    """Messages per model and poll that served them; waiting requests of a model together."""
    return rows_of(df.groupBy("open_poll", "name").agg(F.sum("messages")))


def gated(spark, d):
    """The same from all requests at once."""
    requests = refresh.gate_requests(messages.batch_change_requests(spark, d), spark.read.parquet(f"{d}/workflow_runs.parquet"))
    return served(requests.withColumn("open_poll", F.when(~F.col("pending"), F.col("poll_time"))))


@pytest.mark.parametrize("order", ["publish_time", "xxhash64(message_id)"])
def test_requests_are_held_and_released_alike_however_the_messages_are_cut(spark, sf0001, tmp_path, order):
    landed = spark.read.parquet(f"{sf0001}/change_messages.parquet")
    for k in range(4):
        part = landed.withColumn("part", F.expr(f"ntile(4) over (order by {order})")).where(f"part = {k + 1}").drop("part")
        part.coalesce(1).write.mode("append").parquet(str(tmp_path / "change_messages.parquet"))
    models = messages.request_models(spark.read.parquet(f"{sf0001}/model_registry.parquet"))
    runs = spark.read.parquet(f"{sf0001}/workflow_runs.parquet")

    def run():
        stream = read_stream(spark, str(tmp_path), "change_messages", 1)
        return stream_held_requests(spark, stream, models, runs, str(tmp_path / "state"))

    expected = gated(spark, sf0001)
    first = run()
    assert served(first) == expected
    assert served(run()) == expected  # nothing new has landed
    assert first.where("hours_held > 0").count() and not first.where("hours_held < 0").count()


def test_a_request_waits_through_batches_until_the_full_refresh_ends(spark, tmp_path):
    """Runs and messages are made up: a full refresh from 2:00 to 4:30, and another from 8:00 that has not ended."""
    day = "2026-05-01"
    runs = spark.sql(f"""
        select 'full_update' workflow, run_id, timestamp'{day} 00:00' + make_interval(0,0,0,0,s) execution_date, state,
               timestamp'{day} 00:00' + make_interval(0,0,0,0,s) start_date, e end_date
        from values ('a', 2, 'success', timestamp'{day} 04:30'), ('b', 8, 'running', null) as t(run_id, s, state, e)""")
    for k, at in enumerate(["01:30", "02:30", "03:30", "02:40", "08:30"]):
        spark.sql(f"""select bigint({k}) message_id, timestamp'{day} {at}' publish_time,
            map('event-type', 'dbt', 'table-name', 'm') attributes, binary('{{}}') data
        """).coalesce(1).write.mode("append").parquet(str(tmp_path / "change_messages.parquet"))
    stream = read_stream(spark, str(tmp_path), "change_messages", 1)
    got = stream_held_requests(spark, stream, spark.sql("select 'm' name"), runs, str(tmp_path / "state"))
    hours = got.selectExpr("hour(open_poll)", "hour(first_poll)", "messages", "hours_held").collect()
    assert {tuple(row) for row in hours} == {(5, 2, 4, 3.0), (None, 9, 1, None)}


def test_held_requests_of_odd_tables(spark, odd):
    assert served(refresh.held_refresh_requests(spark, odd)) == gated(spark, odd)
