"""Type-2 history: merge, hard deletes, retention, laws and the daily job."""

from __future__ import annotations

import datetime as dt
import shutil

from pyspark.sql import functions as F

from conftest import normalize, rows_of

from tallyguard.operators import history as H
from tallyguard.operators.checks import check_counters
from tallyguard.operators.snapshot import control_snapshot
from tallyguard.plans import history as P
from tallyguard.plans import snapshots

UTC = dt.timezone.utc
SNAP = "updated_at timestamp, label string, all_count long, row_id long, row_cohort string"


def t(day: int) -> dt.datetime:
    return dt.datetime(2024, 4, day, 2, tzinfo=UTC)


def snapshot(spark, day, keys):
    return spark.createDataFrame([(t(day), "x", 10 * day + k, k, str(k)) for k in keys], SNAP)


def empty_history(spark):
    return snapshot(spark, 1, []).withColumns({"valid_from": F.col("updated_at"), "valid_to": F.lit(None).cast("timestamp")})


def versions(history):
    out = {}
    for r in history.collect():
        out.setdefault(r["row_id"], []).append((r["valid_from"], r["valid_to"]))
    return {k: sorted(v, key=lambda x: x[0]) for k, v in out.items()}


def norm(x):
    return None if x is None else x.astimezone(UTC)


def test_three_runs_open_close_and_reopen(spark):
    # Keys: A=1 in all runs, B=2 only first, C=3 first and third, D=4 only third.
    h = empty_history(spark)
    for day, keys in ((1, [1, 2, 3]), (2, [1]), (3, [1, 3, 4])):
        h = H.scd2_merge(h, snapshot(spark, day, keys), t(day), retention_months=None).checkpoint()
    v = {k: [(norm(a), norm(b)) for a, b in vs] for k, vs in versions(h).items()}
    assert v[1] == [(t(1), t(2)), (t(2), t(3)), (t(3), None)]
    assert v[2] == [(t(1), t(2))]
    assert v[3] == [(t(1), t(2)), (t(3), None)]
    assert v[4] == [(t(3), None)]
    prev = {r["row_id"]: norm(r["valid_from"]) for r in H.previous_state(h).collect()}
    assert prev == {1: t(2), 2: t(1), 3: t(1)}
    cur = {r["row_id"]: norm(r["valid_from"]) for r in H.current_state(h).collect()}
    assert cur == {1: t(3), 3: t(3), 4: t(3)}


def test_repeating_a_run_changes_nothing(spark):
    h = H.scd2_merge(empty_history(spark), snapshot(spark, 1, [1, 2]), t(1), None).checkpoint()
    once = H.scd2_merge(h, snapshot(spark, 2, [1]), t(2), None).checkpoint()
    twice = H.scd2_merge(once, snapshot(spark, 2, [1]), t(2), None).checkpoint()
    assert rows_of(once) == rows_of(twice)


def test_retention_boundary(spark):
    # Run on 2024-04-30 cuts at 2024-02-29 00:00 UTC: one second earlier goes, the cutoff and open rows stay.
    cut = dt.datetime(2024, 2, 29, tzinfo=UTC)
    rows = [
        (cut - dt.timedelta(days=5), "x", 1, 1, "1", cut - dt.timedelta(days=5), cut - dt.timedelta(seconds=1)),
        (cut - dt.timedelta(days=4), "x", 1, 2, "2", cut - dt.timedelta(days=4), cut),
        (cut - dt.timedelta(days=3), "x", 1, 3, "3", cut - dt.timedelta(days=3), None),
    ]
    h = spark.createDataFrame(rows, SNAP + ", valid_from timestamp, valid_to timestamp")
    kept = sorted(r["row_id"] for r in H.expire_history(h, "2024-04-30T00:00:00+00:00").collect())
    assert kept == [2, 3]


def test_merged_history_laws(spark, sf001):
    merged = P.history_merge(spark, sf001)
    per_key = merged.groupBy("row_id").agg(F.count_if(F.col("valid_to").isNull()).alias("open"))
    assert per_key.where("open > 1").count() == 0
    assert H.integrity_audit(merged).where("problem = 'overlap'").count() == 0
    snapshot_rows = snapshots.member_events_three_grains(spark, sf001, as_of=P.RUN_AS_OF).count()
    assert merged.where("valid_to IS NULL").count() == snapshot_rows


def test_merge_again_is_a_no_op(spark, sf001):
    first = P.history_merge(spark, sf001)
    events = spark.read.parquet(f"{sf001}/member_events.parquet")
    again = P.merge_snapshot(spark, first, events, P.RUN_AS_OF)
    assert rows_of(first) == rows_of(again)


def test_daily_runs_continue_from_the_last_one(spark, sf0001, tmp_path):
    # A copy of the tables, so that other tests' runs do not count.
    for name in ("member_events", "counter_history"):
        shutil.copy(f"{sf0001}/{name}.parquet", tmp_path)
    data_dir = str(tmp_path)
    first, second = "2026-12-31T02:00:00+00:00", "2027-01-01T02:00:00+00:00"

    def run(as_of):
        violations = rows_of(P.daily_control_refresh(spark, data_dir, as_of))
        return violations, rows_of(P.latest_history(spark, data_dir))

    once, both = run(first), run(second)
    stamps = {norm(r[0]) for r in spark.table(P.HISTORY_VIEW).select("updated_at").distinct().collect()}
    assert {dt.datetime.fromisoformat(first), dt.datetime.fromisoformat(second)} <= stamps
    assert once[1] != both[1] and run(second) == both
    assert run(first)[1] == both[1]


def test_a_run_in_the_past_closes_nothing_newer(spark):
    h = H.scd2_merge(empty_history(spark), snapshot(spark, 3, [1, 2]), t(3), None)
    late = versions(H.scd2_merge(h, snapshot(spark, 2, [1]), t(2), None))
    assert [(norm(a), b) for a, b in late[2]] == [(t(3), None)]


def test_integrity_audit_finds_each_problem(spark):
    a, b, c = (dt.datetime(2024, 1, d, tzinfo=UTC) for d in (1, 2, 3))
    rows = [
        (a, "x", 1, 1, "1", a, None), (b, "x", 1, 1, "1", b, None),      # two open versions, overlapping
        (a, "x", 1, 2, "2", a, a),                                      # empty interval
        (a, "x", 1, 3, "3", b, c),                                      # stamp differs from valid_from
        (a, "x", 1, 4, "4", a, b), (b, "y", 1, 4, "4b", b, None),       # cohort changed
    ]
    h = spark.createDataFrame(rows, SNAP + ", valid_from timestamp, valid_to timestamp")
    found = {(r["row_id"], r["problem"]): r["n"] for r in H.integrity_audit(h).collect()}
    assert found == {
        (1, "multiple_open"): 2, (1, "overlap"): 2, (2, "bad_interval"): 1,
        (3, "stamp_mismatch"): 1, (4, "cohort_changed"): 2,
    }


def test_daily_refresh_matches_checks_on_merged_history(spark, sf001):
    violations = P.daily_control_refresh(spark, sf001)
    merged = spark.table(P.HISTORY_VIEW)
    direct = check_counters(merged, P.drift_checks(P.RUN_AS_OF), P.default_check())
    assert rows_of(violations) == rows_of(direct)


def test_replay_equals_one_version_per_run_and_cohort(spark, sf0001):
    """Every run versions every present cohort; the next run closes it."""
    start, end = "2026-12-29", "2026-12-31"
    replayed = P.history_replay(spark, sf0001, start, end)
    runs = P.replay_runs(start, end)
    events = spark.read.parquet(f"{sf0001}/member_events.parquet")
    expected = []
    for i, run in enumerate(runs):
        loaded = events.where(F.col("loaded_at") <= F.lit(run))
        snap = control_snapshot(loaded, snapshots.three_grain_spec(run), run)
        closing = F.lit(runs[i + 1]) if i + 1 < len(runs) else F.lit(None).cast("timestamp")
        expected.extend(snap.withColumns({"valid_from": F.col("updated_at"), "valid_to": closing}).collect())
    got = rows_of(replayed.select(*expected[0].__fields__))
    assert got == sorted((tuple(normalize(v) for v in r) for r in expected), key=repr)
