"""Series of daily runs: catching up, replays with counters of our own, and backtests of the checks."""

from __future__ import annotations

import datetime as dt
import shutil
import statistics

import pyarrow.parquet as pq
import pytest
from conftest import normalize, rows_of
from pyspark.sql import functions as F

from tallyguard.operators.snapshot import control_snapshot
from tallyguard.plans import history as P
from tallyguard.plans import snapshots

UTC = dt.timezone.utc


@pytest.fixture
def own_folder(tmp_path):
    """A copy of tables, so that other tests' runs do not count."""

    def copy(source):
        for name in ("member_events", "counter_history"):
            shutil.copyfile(f"{source}/{name}.parquet", tmp_path / f"{name}.parquet")  # writable, whatever the source is
        return str(tmp_path)

    return copy


def test_a_week_equals_merging_each_day(spark, sf0001, own_folder):
    data_dir = own_folder(sf0001)
    found = P.control_refresh_week(spark, data_dir, "2026-12-31", "2027-01-02")
    events, history = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("member_events", "counter_history"))
    for run in P.replay_runs("2026-12-31", "2027-01-02"):
        history = P.merge_snapshot(spark, history, events.where(F.col("loaded_at") <= F.lit(run)), run)
    assert rows_of(found) == rows_of(history.select(*found.columns))
    assert rows_of(P.control_refresh_week(spark, data_dir, "2026-12-31", "2027-01-02")) == rows_of(found)


def test_a_repeated_run_replaces_its_own_result(spark, sf0001, own_folder):
    data_dir = own_folder(sf0001)
    first, later = "2026-12-31T02:00:00Z", "2027-01-02T02:00:00Z"
    before = rows_of(P.history_merge(spark, data_dir, first))
    P.history_merge(spark, data_dir, later)
    assert rows_of(P.history_merge(spark, data_dir, first)) == before
    events = f"{data_dir}/member_events.parquet"
    pq.write_table(pq.read_table(events).slice(0, 50), events)
    total = P.history_merge(spark, data_dir, first).where("label = 'total' and valid_to is null").first()
    assert total["all_count"] <= 50


def test_a_run_before_the_stored_ones_finds_the_history_of_its_time(spark, sf0001, own_folder):
    data_dir = own_folder(sf0001)
    merged = P.history_merge(spark, data_dir, "2026-12-20T12:00:00Z")
    newest = merged.agg(F.max("updated_at"), F.max("valid_to")).first()
    assert [x.astimezone(UTC) for x in newest] == [dt.datetime(2026, 12, 20, 12, tzinfo=UTC)] * 2


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_replayed_counters_equal_a_snapshot_for_every_run(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    found = P.history_replay_counters(spark, data_dir, "2026-12-29", "2026-12-31")
    events = spark.read.parquet(f"{data_dir}/member_events.parquet")
    for run in P.replay_runs("2026-12-29", "2026-12-31"):
        loaded = events.where((F.col("loaded_at") <= F.lit(run)) & (F.col("event_date") <= F.lit(run.date())))
        alone = control_snapshot(loaded, snapshots.custom_counter_spec(run), run)
        own = found.where(F.col("valid_from") == F.lit(run))
        assert rows_of(own.select(*alone.columns)) == rows_of(alone)
        delays: dict = {}
        seen: dict = {}
        for r in loaded.select("event_id", "event_date", "event_month", "loaded_at").collect():
            start = dt.datetime.combine(r["event_date"], dt.time(), UTC)
            loaded_at = r["loaded_at"].replace(tzinfo=UTC) if r["loaded_at"].tzinfo is None else r["loaded_at"]
            for key in (("total", None), ("month", r["event_month"] and r["event_month"].replace(day=1))):
                delays.setdefault(key, []).append((loaded_at - start) / dt.timedelta(hours=1))
                seen.setdefault(key, []).append(r["event_id"])
        for r in own.collect():
            key = r["label"], r["event_month"]
            ids = [i for i in seen[key] if i is not None]
            assert r["repeated_rows"] == len(ids) - len(set(ids))
            assert r["median_delay_hours"] == pytest.approx(statistics.median(delays[key]), abs=1e-9)


def test_backtest_equals_checking_the_history_after_every_run(spark):
    # A made-up history with ties, gaps, repeated openings and a cohort that never closes.
    days = [dt.datetime(2026, 11, d, 2, tzinfo=UTC) for d in range(1, 8)]
    months = [None, dt.date(2026, 9, 1), dt.date(2026, 10, 1), dt.date(2023, 10, 1), dt.date(2023, 11, 1)]
    rows = []
    for key in range(12):
        label = "total" if key % 3 == 0 else "month"
        for i, day in enumerate(days):
            if (key * 7 + i * 3) % 5 == 0:
                continue
            count = 1000 + (key * 131 + i * 517) % 4000
            end = None if key == 5 else days[i + 1] if i + 1 < len(days) else None
            rows.append((day, label, months[key % 5], key, count, count, count % 12, None if i < 2 else count, day, end))
    schema = (
        "updated_at timestamp, label string, event_month date, row_id long, all_count long, client_id long, "
        "event_type long, event_id long, valid_from timestamp, valid_to timestamp"
    )
    found = P.backtest_checks(spark.createDataFrame(rows, schema), P.drift_checks(), P.default_check())

    limits = {"total": 0.1, "month": 0.15}
    least = {"client_id": 2000, "event_type": 9, "event_id": 3000}
    names = ["all_count", "client_id", "event_type", "event_id"]
    expected: dict = {}
    for run in days:
        then = [(r[3], r[1], r[2], r[4:8], r[9] if r[9] and r[9] <= run else None) for r in rows if r[8] <= run]
        for key in {t[0] for t in then}:
            ends = [t[4] for t in then if t[0] == key and t[4]]
            opened = [t for t in then if t[0] == key and not t[4]] or [None]
            for p in (t for t in then if t[0] == key and t[4] and t[4] == max(ends)):
                if p[1] == "month" and not (p[2] and dt.date(2023, 11, 1) <= p[2] < dt.date(2026, 10, 1)):
                    continue
                for c in opened:
                    for k, name in enumerate(names):
                        before, now = p[3][k], c and c[3][k]
                        change = abs(now / before - 1) if before and now is not None else 1.0
                        counts = expected.setdefault((run, p[1], name), [0, 0, 0])
                        counts[0] += 1
                        counts[1] += p[1] == "total" and name in least and now is not None and now < least[name]
                        counts[2] += change >= limits[p[1]]
    assert rows_of(found) == sorted((tuple(map(normalize, (*k, *v))) for k, v in expected.items()), key=repr)
