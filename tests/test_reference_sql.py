"""Every job with a DuckDB statement must return exactly the statement's rows.

Runs on the 0.01 data folder and on the small folder with nulls, repeated
rows and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from conftest import assert_same_rows, duck_rows, rows_of
from tallyguard.plans import events, history, messages, runlog, snapshots

HISTORY = ["counter_history"]
RUNS = ["task_runs", "workflow_runs", "model_registry"]
CATALOG = ["model_registry", "catalog_objects"]
MESSAGES = ["change_messages", "task_runs"]
EVENTS = ["member_events"]

CASES = [
    (snapshots.member_events_snapshot, snapshots.MONTH_TOTAL_SNAPSHOT_SQL, EVENTS),
    (snapshots.member_events_three_grains, snapshots.THREE_GRAIN_SNAPSHOT_SQL, EVENTS),
    (snapshots.member_events_custom_counters, snapshots.CUSTOM_COUNTERS_SQL, EVENTS),
    (history.history_current, history.CURRENT_STATE_SQL, HISTORY),
    (history.history_previous, history.PREVIOUS_STATE_SQL, HISTORY),
    (history.history_at, history.HISTORY_AS_OF_SQL, HISTORY),
    (history.history_expired, history.HISTORY_EXPIRE_SQL, HISTORY),
    (history.history_vanished, history.VANISHED_COHORTS_SQL, HISTORY),
    (history.history_unchecked, history.UNCHECKED_COHORTS_SQL, HISTORY),
    (history.history_drift, history.COUNTER_DRIFT_REPORT_SQL, HISTORY),
    (history.history_violations, history.CHECK_COUNTERS_SQL, HISTORY),
    (history.history_trend, history.COUNTER_TREND_BASELINE_SQL, HISTORY),
    (history.history_spans, history.HISTORY_CHANGE_POINTS_SQL, HISTORY),
    (history.history_audit, history.HISTORY_INTEGRITY_AUDIT_SQL, HISTORY),
    (runlog.last_success, runlog.LAST_SUCCESS_SQL, RUNS),
    (runlog.throttle_decisions, runlog.THROTTLE_DECISIONS_SQL, RUNS),
    (runlog.full_refresh_selection, runlog.FULL_REFRESH_SELECTION_SQL, RUNS),
    (runlog.latest_run_gate, runlog.LATEST_RUN_GATE_SQL, RUNS),
    (runlog.gate_blocked_polls, runlog.GATE_BLOCKED_POLLS_SQL, RUNS),
    (runlog.stale_models, runlog.STALE_MODELS_SQL, RUNS),
    (runlog.unused_models, runlog.UNUSED_MODELS_SQL, RUNS),
    (runlog.run_cost_labels, runlog.RUN_COST_LABELS_SQL, RUNS),
    (runlog.task_duration_stats, runlog.TASK_DURATION_STATS_SQL, RUNS),
    (runlog.task_failure_rates, runlog.TASK_FAILURE_RATES_SQL, RUNS),
    (runlog.retry_chains, runlog.RETRY_CHAINS_SQL, RUNS),
    (runlog.run_summary, runlog.RUN_SUMMARY_SQL, RUNS),
    (runlog.run_overlaps, runlog.RUN_OVERLAPS_SQL, RUNS),
    (runlog.failure_alert_feed, runlog.FAILURE_ALERT_FEED_SQL, RUNS),
    (runlog.refresh_event_publish, runlog.REFRESH_EVENT_PUBLISH_SQL, RUNS),
    (messages.duplicate_deliveries, messages.DUPLICATE_DELIVERIES_SQL, MESSAGES),
    (messages.message_latency, messages.MESSAGE_LATENCY_SQL, MESSAGES),
    (events.member_events_dedup, events.MEMBER_EVENTS_DEDUP_SQL, EVENTS),
    (events.event_late_arrivals, events.EVENT_LATE_ARRIVALS_SQL, EVENTS),
    (events.hot_key_profile, events.HOT_KEY_PROFILE_SQL, EVENTS),
    (events.snapshot_restatement, events.SNAPSHOT_RESTATEMENT_SQL, EVENTS),
    (events.owner_lookup, events.OWNER_FILTER_SQL, EVENTS),
    (events.owner_table_publish, events.OWNER_TABLE_PUBLISH_SQL, EVENTS),
    (events.owner_volume, events.OWNER_VOLUME_SQL, EVENTS),
    (events.date_range_function, events.DATE_RANGE_FUNCTION_SQL, EVENTS),
    (events.stage_source_view, events.STAGE_SOURCE_VIEW_SQL, EVENTS),
    (events.streaming_control_snapshot, snapshots.THREE_GRAIN_SNAPSHOT_SQL, EVENTS),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,tables", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, data_root, folder, job, sql, tables):
    data_dir = os.path.join(data_root, folder)
    assert_same_rows(rows_of(job(spark, data_dir)), duck_rows(sql, data_dir, tables))
