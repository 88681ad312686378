"""Message decoding, refresh requests and hourly volume against plain Python over the collected rows."""

from __future__ import annotations

import datetime as dt
import json
import os
import random
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from conftest import normalize, rows_of
from tallyguard.plans import messages
from tallyguard.sources.streams import read_stream
from tallyguard.streaming.batchlog import run_available
from tallyguard.streaming.snapshot import stream_snapshot

UTC = dt.timezone.utc
OPT_OUT = {"not_updated_by_pubsub", "updated_only_manually"}


def status_of(data: bytes) -> tuple[str, str | None]:
    try:
        text = data.decode("utf-8")
    except UnicodeDecodeError:
        return "bad_utf8", None
    try:
        json.loads(text, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except ValueError:
        return "bad_json", None
    return "ok", text


def load(spark, d):
    msgs = spark.read.parquet(os.path.join(d, "change_messages.parquet")).collect()
    reg = spark.read.parquet(os.path.join(d, "model_registry.parquet")).collect()
    return msgs, reg


def next_poll(t: dt.datetime) -> dt.datetime:
    base = t.replace(minute=10, second=0, microsecond=0)
    return base if t < base else base + dt.timedelta(hours=1)


def expected_requests(msgs, reg):
    models = {r["name"] for r in reg if r["resource_type"] == "model" and not (set(r["tags"] or []) & OPT_OUT)}
    seen = defaultdict(set)
    for m in msgs:
        attrs = dict(m["attributes"])
        name = attrs.get("table-name")
        if attrs.get("event-type") != "dbt" or not name or name not in models:
            continue
        if status_of(bytes(m["data"]))[0] != "ok":
            continue
        seen[(next_poll(m["publish_time"].astimezone(UTC)).replace(tzinfo=None), name)].add(m["message_id"])
    return {k: len(v) for k, v in seen.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_decode_statuses(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    msgs, _ = load(spark, d)
    expected = {}
    for m in msgs:
        attrs = dict(m["attributes"])
        status, body = status_of(bytes(m["data"]))
        expected[m["message_id"]] = (attrs.get("event-type"), attrs.get("table-name"), status, body)
    got = {r["message_id"]: (r["event_type"], r["table_name"], r["status"], r["body"])
           for r in messages.decode_change_messages(spark, d).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_change_request_batches_stream_equals_python(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    msgs, reg = load(spark, d)
    expected = expected_requests(msgs, reg)
    got = {(normalize(r["poll_time"]), r["name"]): r["messages"] for r in messages.change_request_batches(spark, d).collect()}
    assert got == expected
    # Running again resumes from the checkpoint: nothing new, nothing repeated.
    again = {(normalize(r["poll_time"]), r["name"]): r["messages"] for r in messages.change_request_batches(spark, d).collect()}
    assert again == expected
    batch = {(normalize(r["poll_time"]), r["name"]): r["messages"] for r in messages.batch_change_requests(spark, d).collect()}
    assert batch == expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_message_volume_windows(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    msgs, _ = load(spark, d)
    first = {}
    for m in msgs:
        first.setdefault(m["message_id"], m)
    expected = defaultdict(lambda: [0, 0])
    for m in first.values():
        t = m["publish_time"].astimezone(UTC).replace(minute=0, second=0, microsecond=0, tzinfo=None)
        key = (t, dict(m["attributes"]).get("table-name"))
        expected[key][0] += 1
        expected[key][1] += status_of(bytes(m["data"]))[0] != "ok"
    got = {(normalize(r["window_start"]), r["table_name"]): [r["messages"], r["bad_bodies"]]
           for r in messages.message_volume_windows(spark, d).collect()}
    assert got == dict(expected)


def test_stream_restart_after_new_files_counts_each_message_once(spark, tmp_path, sf0001):
    """Land the messages in two files; a second run picks up only the new file."""
    landing = tmp_path / "landing"
    src = spark.read.parquet(os.path.join(sf0001, "change_messages.parquet"))
    reg = spark.read.parquet(os.path.join(sf0001, "model_registry.parquet"))
    reg.write.parquet(str(landing / "model_registry.parquet"))
    first, second = src.randomSplit([0.5, 0.5], seed=7)
    first.write.parquet(str(landing / "change_messages.parquet"))
    d = str(landing)
    messages.change_request_batches(spark, d)
    second.write.mode("append").parquet(str(landing / "change_messages.parquet"))
    got = {(normalize(r["poll_time"]), r["name"]): r["messages"] for r in messages.change_request_batches(spark, d).collect()}
    assert got == expected_requests(src.collect(), reg.collect())


def _random_times(rng, n, base):
    return [base + dt.timedelta(minutes=rng.randrange(0, 60 * 24 * 5)) for _ in range(n)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_late_message_report_matches_landing_order_scan(spark, data_root, folder):
    import pyarrow.parquet as pq

    d = os.path.join(data_root, folder)
    table = pq.read_table(os.path.join(d, "change_messages.parquet")).to_pylist()
    delay = dt.timedelta(seconds=600)
    expected = defaultdict(lambda: [0, set()])
    highest = None
    for row in table:
        t = row["publish_time"].astimezone(UTC)
        start = t.replace(minute=0, second=0, microsecond=0)
        if highest is not None and start + dt.timedelta(hours=1) <= highest - delay:
            key = (start.replace(tzinfo=None), dict(row["attributes"]).get("table-name"))
            expected[key][0] += 1
            expected[key][1].add(row["message_id"])
        highest = t if highest is None else max(highest, t)
    got = {(normalize(r["window_start"]), r["table_name"]): (r["late_rows"], r["late_messages"])
           for r in messages.late_message_report(spark, d).collect()}
    assert got == {k: (v[0], len(v[1])) for k, v in expected.items()}


def test_streaming_snapshot_survives_a_restart_between_files(spark, tmp_path, sf0001):
    """Rows land in two files; the second run resumes and the result equals the batch snapshot."""
    from tallyguard.plans import events, snapshots

    landing = tmp_path / "landing_events"
    src = spark.read.parquet(os.path.join(sf0001, "member_events.parquet"))
    first, second = src.randomSplit([0.6, 0.4], seed=11)
    first.write.parquet(str(landing / "member_events.parquet"))
    events.streaming_control_snapshot(spark, str(landing)).collect()
    second.write.mode("append").parquet(str(landing / "member_events.parquet"))
    streamed = rows_of(events.streaming_control_snapshot(spark, str(landing)))
    assert streamed == rows_of(snapshots.member_events_three_grains(spark, sf0001))


def test_a_landing_folder_is_read_in_bounded_batches(spark, tmp_path):
    for k in range(5):
        spark.range(k, k + 1).coalesce(1).write.mode("append").parquet(str(tmp_path / "landed.parquet"))
    sizes = []
    run_available(
        read_stream(spark, str(tmp_path), "landed", 2), lambda df, batch: sizes.append(df.count()), str(tmp_path / "state")
    )
    assert sizes == [2, 2, 1]


def test_a_replaced_file_starts_its_streams_anew(spark, sf0001, tmp_path):
    source = f"{sf0001}/change_messages.parquet"
    path = str(tmp_path / "change_messages.parquet")
    few = pq.read_table(source).slice(0, 40)
    pq.write_table(pq.read_table(source), path)
    every = messages.message_volume_windows(spark, str(tmp_path)).agg(F.sum("messages")).first()[0]
    pq.write_table(few, path)
    assert messages.message_volume_windows(spark, str(tmp_path)).agg(F.sum("messages")).first()[0] <= 40 < every


def test_streamed_snapshot_stores_a_bit_for_each_value(spark, tmp_path):
    landing, area = str(tmp_path / "rows"), str(tmp_path / "area")
    first = spark.range(6400).selectExpr("id", "cast(null as string) as place")
    first.union(first).coalesce(1).write.parquet(landing)
    spark.range(3200, 9600).selectExpr("id", "'x' as place").coalesce(1).write.mode("append").parquet(landing)
    rows = spark.readStream.schema(first.schema).option("maxFilesPerTrigger", 1).parquet(landing)
    found = stream_snapshot(spark, rows, {"total": [], "place": ["place"]}, ["id"], "2026-12-31T00:00:00Z", area)
    counts = {(r["label"], r["place"]): (r["all_count"], r["id"]) for r in found.collect()}
    assert counts == {("total", None): (19200, 9600), ("place", None): (12800, 6400), ("place", "x"): (6400, 6400)}
    assert spark.read.parquet(f"{area}/words").count() < 500
