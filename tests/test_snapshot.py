"""Control snapshot edge cases on small hand-made inputs."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from conftest import rows_of
from pyspark.sql import functions as F

from tallyguard.operators import snapshot as S
from tallyguard.operators.snapshot import SnapshotSpec, control_snapshot
from tallyguard.plans import snapshots

SCHEMA = "event_id long, client_id long, event_type string, event_date date, event_month date"
D = dt.date


def _rows():
    return [
        (1, 10, "view", D(2024, 1, 5), D(2024, 1, 5)),
        (2, 10, "click", D(2024, 1, 20), D(2024, 1, 20)),
        (2, 11, "click", D(2024, 1, 20), D(2024, 1, 20)),
        (3, None, "view", D(2024, 2, 1), D(2024, 2, 1)),
        (4, 12, "view", D(2024, 2, 10), None),
        (5, 13, "buy", D(2024, 5, 1), D(2024, 5, 1)),
    ]


def _spec():
    return SnapshotSpec(
        groupings={"month": ["event_month"], "total": []},
        counters=("event_id", "client_id", "event_type"),
        calc_columns={"event_month": F.trunc("event_month", "month")},
        filters=[F.col("event_date") <= F.lit(D(2024, 4, 30))],
    )


def test_snapshot_counts_truncated_months_and_keeps_null_cohort(spark):
    df = spark.createDataFrame(_rows(), SCHEMA)
    out = {r["row_cohort"]: r for r in control_snapshot(df, _spec(), "2024-04-30").collect()}
    assert set(out) == {
        '{"label":"month","event_month":"2024-01-01"}',
        '{"label":"month","event_month":"2024-02-01"}',
        '{"label":"month","event_month":null}',
        '{"label":"total"}',
    }
    jan = out['{"label":"month","event_month":"2024-01-01"}']
    assert (jan["all_count"], jan["event_id"], jan["client_id"], jan["event_type"]) == (3, 2, 2, 2)
    feb = out['{"label":"month","event_month":"2024-02-01"}']
    assert (feb["all_count"], feb["event_id"], feb["client_id"], feb["event_type"]) == (1, 1, 0, 1)
    total = out['{"label":"total"}']
    assert (total["all_count"], total["event_id"], total["client_id"], total["event_type"]) == (5, 4, 3, 2)
    assert total["updated_at"].replace(tzinfo=None) == dt.datetime(2024, 4, 30)


def test_row_id_is_md5_prefix_of_sorted_json(spark):
    import hashlib

    df = spark.createDataFrame(_rows(), SCHEMA)
    for r in control_snapshot(df, _spec(), "2024-04-30").collect():
        month = None if r["event_month"] is None else r["event_month"].isoformat()
        key = json.dumps({"event_month": month, "label": r["label"]}, separators=(",", ":"))
        assert r["row_id"] == int(hashlib.md5(key.encode()).hexdigest()[:15], 16)


def test_empty_input_gives_total_row_with_zeros(spark):
    df = spark.createDataFrame([], SCHEMA)
    rows = control_snapshot(df, _spec(), "2024-04-30").collect()
    assert len(rows) == 1
    assert rows[0]["label"] == "total"
    assert (rows[0]["all_count"], rows[0]["event_id"], rows[0]["client_id"], rows[0]["event_type"]) == (0, 0, 0, 0)


def test_empty_input_custom_counters_are_zero(spark, sf0001):
    events = spark.read.parquet(f"{sf0001}/member_events.parquet").limit(0)
    spec = snapshots.custom_counter_spec("2026-12-31T00:00:00+00:00")
    rows = control_snapshot(events, spec, "2026-12-31T00:00:00+00:00").collect()
    assert [(r["label"], r["all_count"], r["client_id"], r["purchases"], r["late_rows"], r["owners"]) for r in rows] == [
        ("total", 0, 0, 0, 0, 0)
    ]


def test_repeated_grouping_sets_are_rejected(spark):
    df = spark.createDataFrame(_rows(), SCHEMA)
    spec = SnapshotSpec(groupings={"a": ["event_month"], "b": ["event_month"]}, counters=("event_id",))
    with pytest.raises(ValueError):
        control_snapshot(df, spec, "2024-04-30")


def test_label_totals_sum_to_filtered_rows(spark, sf001):
    out = snapshots.member_events_three_grains(spark, sf001)
    sums = {r["label"]: r["s"] for r in out.groupBy("label").agg(F.sum("all_count").alias("s")).collect()}
    expected = spark.read.parquet(f"{sf001}/member_events.parquet").where("event_date <= DATE'2026-12-31'").count()
    assert sums == {"total": expected, "month": expected, "region_month": expected}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approximate_counters_within_five_percent(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    exact = {(r["label"], r["event_month"]): r for r in snapshots.member_events_snapshot(spark, data_dir).collect()}
    approx = snapshots.member_events_approx_snapshot(spark, data_dir).collect()
    assert len(approx) == len(exact)
    for r in approx:
        e = exact[(r["label"], r["event_month"])]
        assert (r["all_count"], r["row_id"], r["row_cohort"]) == (e["all_count"], e["row_id"], e["row_cohort"])
        for c in ("event_id", "client_id", "event_type"):
            if e[c] == 0:
                assert r[c] == 0
            else:
                assert abs(r[c] - e[c]) <= 0.05 * e[c]


def test_exact_counts_are_taken_in_parts_of_bounded_size(spark):
    df = spark.createDataFrame([("a", 1), ("a", None), ("b", 1)], "k string, v long")
    found = control_snapshot(df, SnapshotSpec(groupings={"k": ["k"], "total": []}, counters=("v",)), "2024-04-30")
    assert "REBALANCE_PARTITIONS" in found._jdf.queryExecution().executedPlan().toString()
    assert {(r["k"], r["all_count"], r["v"]) for r in found.collect()} == {("a", 2, 1), ("b", 1, 1), (None, 3, 1)}


def test_distinct_values_are_counted_in_parts_of_bounded_size(spark, monkeypatch):
    rows = spark.range(1000).selectExpr("id % 7 as region", "id % 400 as client")
    spec = S.SnapshotSpec(groupings={"total": [], "region": ["region"]}, counters=["client"])
    whole = rows_of(S.control_snapshot(rows, spec, "2026-12-31T00:00:00+00:00"))
    monkeypatch.setattr(S, "PART_ROWS", 100)
    assert S._in_even_parts(rows, spec).rdd.getNumPartitions() == 10
    assert rows_of(S.control_snapshot(rows, spec, "2026-12-31T00:00:00+00:00")) == whole
