"""The incremental snapshot, the two-key layout, the age of raw data and the comparison by value, against plain Python."""

from __future__ import annotations

import bisect
import datetime as dt
from collections import defaultdict

import pytest
from conftest import rows_of

from pyspark.sql import functions as F
from tallyguard.operators.incremental import cohort_words, unseen_bits
from tallyguard.operators.layout import files_per_lookup, write_for_two_keys
from tallyguard.operators.reconcile import value_differences
from tallyguard.plans import events, history, runlog

FOLDERS = pytest.mark.parametrize("folder", ["sf0.001", "odd"])


def _snapshot(rows, run):
    """Rows and distinct values of every cohort at a run."""
    found = defaultdict(lambda: (set(), set(), set(), []))
    for r in rows:
        if r["loaded_at"] <= run and r["event_date"] is not None and r["event_date"] <= run.date():
            month = r["event_month"] and r["event_month"].replace(day=1)
            for cohort in (("total", None, None), ("month", None, month), ("region_month", r["cluster_field"], month)):
                *seen, count = found[cohort]
                count.append(1)
                for values, column in zip(seen, ("event_id", "client_id", "event_type")):
                    if r[column] is not None:
                        values.add(r[column])
    return {k: (len(v[3]), *map(len, v[:3])) for k, v in found.items()}


@FOLDERS
def test_incremental_runs_equal_snapshots_from_scratch(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    rows = spark.read.parquet(f"{data_dir}/member_events.parquet").collect()
    history.incremental_control_snapshot(spark, data_dir, "2026-12-27", "2026-12-29")
    found = history.incremental_control_snapshot(spark, data_dir, "2026-12-27", "2026-12-31")  # goes on from the run before
    expected, before = [], {}
    for run in (dt.datetime(2026, 12, day, 2) for day in range(27, 32)):
        now = _snapshot(rows, run)
        expected += [(run, *k, v[0] - before.get(k, (0,))[0], *v) for k, v in now.items() if v[0] > before.get(k, (0,))[0]]
        before = now
    shown = found.select("updated_at", "label", "cluster_field", "event_month", "new_rows", "all_count", "event_id", "client_id", "event_type")
    assert rows_of(shown) == sorted(expected, key=repr)
    ids = {(r["row_id"], r["row_cohort"]) for r in found.collect()}
    assert ids <= {(r["row_id"], r["row_cohort"]) for r in history._three_grains_of_runs(spark, data_dir, history.replay_runs("2026-12-31", "2026-12-31")).collect()}


@FOLDERS
def test_layout_keeps_all_rows_and_opens_few_files(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    found = events.owner_region_layout(spark, data_dir).collect()
    origin = spark.read.parquet(f"{data_dir}/member_events.parquet")
    stored = spark.table(events.OWNER_REGION_VIEW)
    assert stored.columns == origin.columns and rows_of(stored) == rows_of(origin)
    path = stored.inputFiles()[0].rpartition("/")[0]
    table = spark.read.parquet(path)
    files = defaultdict(list)
    for r in table.select("_metadata.file_path", "data_owner_id", "cluster_field").collect():
        files[r["file_path"]].append(r)
    sizes = [len(rows) for rows in files.values()]
    assert len(sizes) == 64 and max(sizes) <= 2 * sum(sizes) / 64
    for field, shown in (("data_owner_id", lambda v: bytes(v).hex()), ("cluster_field", str)):
        column = [[r[field] for r in rows if r[field] is not None] for rows in files.values()]
        spans = [(min(v), max(v)) for v in column if v]
        counts = defaultdict(int)
        for v in (v for values in column for v in values):
            counts[bytes(v) if field == "data_owner_id" else v] += 1
        expected = {(shown(v), n, sum(low <= v <= high for low, high in spans)) for v, n in counts.items()}
        opened = {(r["value"], r["rows"], r["files"]) for r in found if r["field"] == field}
        assert opened == expected
        assert sum(r[2] for r in opened) / len(opened) <= 20


def test_layout_of_few_and_equal_rows(spark, tmp_path):
    for name, rows in {"none": [], "three": [(1, None), (1, None), (None, "b")], "equal": [(7, "x")] * 640}.items():
        write_for_two_keys(spark.createDataFrame(rows, "a int, b string"), "a", "b", str(tmp_path / name))
        table = spark.read.parquet(str(tmp_path / name))
        assert rows_of(table) == sorted(rows, key=repr)
        found = files_per_lookup(table, {"a": table["a"].cast("string"), "b": table["b"]})
        assert {r["rows"] for r in found.collect()} == {"none": set(), "three": {1, 2}, "equal": {640}}[name]
    assert {r["files"] for r in found.collect()} == {64}


@FOLDERS
def test_data_age_equals_walking_up_from_each_node(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    registry = spark.read.parquet(f"{data_dir}/model_registry.parquet").where("resource_type in ('model', 'seed', 'snapshot')").collect()
    nodes = {r["unique_id"]: r for r in registry}
    builds = defaultdict(set)
    for r in spark.read.parquet(f"{data_dir}/task_runs.parquet").where("state = 'success' and start_date is not null").collect():
        builds[r["name"].removeprefix("run_models.").removesuffix("_run")].add(r["start_date"])
    builds = {name: sorted(times) for name, times in builds.items()}

    def oldest(node):
        found, seen, todo = [], set(), [(node, dt.datetime(2026, 12, 31))]
        while todo:
            read = node, at = todo.pop()
            if read in seen:
                continue
            seen.add(read)
            if node not in nodes:
                found.append(at)
                continue
            if nodes[node]["materialized"] not in ("view", "table_function", "ephemeral"):
                times = builds.get(nodes[node]["name"], [])
                before = bisect.bisect_left(times, at)
                if not before:
                    continue
                at = times[before - 1]
            parents = [p for p in nodes[node]["depends_on"] or [] if p is not None]
            todo += [(p, at) for p in parents]
            if not parents:
                found.append(at)
        return min(found, default=None)

    found = {r["unique_id"]: r["oldest_raw"] for r in runlog.source_data_age(spark, data_dir).collect()}
    assert found == {node: oldest(node) for node in nodes}


def test_value_differences_compare_sets_of_values(spark):
    long = "x" * 40
    origin = [(1, "a", [1]), (1, "b", [1]), (1, "b", [1]), (2, None, None), (3, long, [2]), (4, "a", []), (None, "a", [9])]
    rebuilt = [(1, "b", [1]), (1, "a", [1]), (2, "", None), (3, long + "y", [2]), (5, "a", [1])]
    kind = "id long, t string, n array<int>"
    found = value_differences(spark.createDataFrame(origin, kind), spark.createDataFrame(rebuilt, kind), "id")
    assert rows_of(found) == [("n", 3, 0, None, 1, 1), ("t", 3, 2, 2, 1, 1)]
    nothing = value_differences(spark.createDataFrame([], kind), spark.createDataFrame([], kind), "id")
    assert rows_of(nothing) == [("n", 0, 0, None, 0, 0), ("t", 0, 0, None, 0, 0)]


def test_value_differences_of_keys_with_many_rows(spark):
    middle = [(i, t, len(t), None) for i in (1, 2) for t in ("a", "b", "c", "d")]
    origin = middle + [(3, None, 1, 1), (3, "a", 1, 1), (4, "a", 1, None)]
    rebuilt = [r for r in middle if r[:2] != (2, "c")] + [(2, "d", 1, None), (3, "a", 1, 1), (4, "a", 1, 0)]
    kind = "id long, t string, n int, m int"
    found = value_differences(spark.createDataFrame(origin, kind), spark.createDataFrame(rebuilt, kind), "id")
    assert rows_of(found) == [("m", 4, 1, 4, 0, 0), ("n", 4, 0, None, 0, 0), ("t", 4, 2, 2, 0, 0)]


def test_value_differences_shuffle_whole_rows(spark):
    table = spark.range(1000).select("id", *[F.col("id").alias(f"c{i}") for i in range(9)])
    found = value_differences(table, table, "id")
    found.collect()
    plan = found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert not [x for x in plan.splitlines() if "hashpartitioning(key" in x and "ENSURE_REQUIREMENTS" in x]


def test_a_run_shuffles_few_of_the_stored_words(spark):
    def words(ids):
        return cohort_words(ids.withColumn("name", F.concat(F.lit("n"), "id")), {"total": []}, ["id", "name"]).localCheckpoint()

    stored = words(spark.range(20_000))
    fresh = unseen_bits(words(spark.range(19_999, 20_002)), stored)
    assert {(r["counter"], r["text"], bin(r["word"]).count("1"), r["n"]) for r in fresh.collect()} == {
        (0, None, 0, 3), (1, None, 2, 0), (2, "n20000", 1, 0), (2, "n20001", 1, 0)
    }
    lines = fresh._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0].splitlines()
    joined = next(i for i, x in enumerate(lines) if "BroadcastHashJoin" in x and "spot" in x)
    assert any("bit_or(word" in x for x in lines[:joined])  # stored words are filtered before they are grouped
