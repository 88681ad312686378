"""Approximate and profiling jobs against exact values computed in plain Python."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter, defaultdict

import pytest

from conftest import normalize
from tallyguard.plans import events, messages, runlog
from test_messages import expected_requests


def rows(spark, d, table):
    return spark.read.parquet(os.path.join(d, f"{table}.parquet")).collect()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_clients_within_two_percent(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    exact_rows, exact_clients = Counter(), defaultdict(set)
    for r in rows(spark, d, "member_events"):
        exact_rows[r["event_date"]] += 1
        if r["client_id"] is not None:
            exact_clients[r["event_date"]].add(r["client_id"])
    got = {r["event_date"]: (r["rows"], r["clients"]) for r in events.approx_distinct_clients_daily(spark, d).collect()}
    assert set(got) == set(exact_rows)
    for day, (n, clients) in got.items():
        assert n == exact_rows[day]
        exact = len(exact_clients[day])
        assert clients == 0 if exact == 0 else abs(clients - exact) <= 0.02 * exact


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_duration_quantiles_rank_error(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    attempts = {}
    for r in rows(spark, d, "task_runs"):
        if r["state"] == "success" and r["start_date"] is not None and r["end_date"] is not None:
            attempts[(r["workflow"], r["run_id"], r["name"], r["try_number"])] = r
    groups = defaultdict(list)
    for (wf, *_), r in attempts.items():
        start = r["start_date"].astimezone(dt.timezone.utc)
        groups[(wf, start.date())].append((r["end_date"] - r["start_date"]).total_seconds())
    got = {(r["workflow"], r["day"]): r for r in runlog.approx_task_duration_quantiles(spark, d).collect()}
    assert set(got) == set(groups)
    for key, values in groups.items():
        values.sort()
        n = len(values)
        assert got[key]["attempts"] == n
        for p, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            value = got[key][col]
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(values) if abs(v - value) < 1e-6]
            assert ranks, (key, col, value)
            assert min(abs(r - target) for r in ranks) <= max(0.01 * n, 1), (key, col)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_event_type_variants(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    raw = Counter(r["event_type"] for r in rows(spark, d, "member_events") if r["event_type"] is not None)
    norm = {v: v.strip().lower() for v in raw}
    variants = Counter(norm.values())
    got = {r["raw"]: (r["normalized"], r["rows"], r["variants"]) for r in events.event_type_variants(spark, d).collect()}
    assert got == {v: (norm[v], n, variants[norm[v]]) for v, n in raw.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_throttle_savings(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    requests = expected_requests(rows(spark, d, "change_messages"), rows(spark, d, "model_registry"))
    polls, msgs = Counter(), Counter()
    for (_, name), n in requests.items():
        polls[name] += 1
        msgs[name] += n
    builds = defaultdict(set)
    for r in rows(spark, d, "task_runs"):
        name = r["name"]
        if r["workflow"] == "event_update" and r["state"] == "success" and name.startswith("run_models.") and name.endswith("_run"):
            builds[name[len("run_models."):-len("_run")]].add((r["run_id"], r["try_number"]))
    names = set(polls) | {n for n, b in builds.items() if b}
    expected = {n: (polls[n], msgs[n], len(builds[n])) for n in names}
    got = {r["name"]: (r["requested_polls"], r["messages"], r["builds"]) for r in messages.throttle_savings(spark, d).collect()}
    assert got == expected


def test_history_integrity_audit_is_clean_on_stored_history(spark, data_root):
    from tallyguard.plans import history

    d = os.path.join(data_root, "sf0.01")
    assert history.history_audit(spark, d).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_seed_load_columns(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    df = events.seed_load(spark, d)
    assert [f.name for f in df.schema] == ["line_no", "id", "bytes_field_name", "label", "valid_from"]
    assert [f.dataType.simpleString() for f in df.schema] == ["bigint", "bigint", "binary", "string", "date"]
    assert all(normalize(r["line_no"]) > 1 for r in df.collect())
