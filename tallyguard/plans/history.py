"""Jobs over the stored counter history of member_events: views, merge, checks, replay."""

from __future__ import annotations

import datetime as dt
import hashlib
import logging
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyguard.functions.cohort import sort_names
from tallyguard.functions.timefn import MICROS_PER_HOUR, add_calendar_months, as_instant, date_lit, instant_lit, midnight_utc
from tallyguard.operators import history as H
from tallyguard.operators.backtest import backtest_checks
from tallyguard.operators.checks import CounterCheck, check_counters, drift_report
from tallyguard.operators.incremental import changed_cohorts, cohort_words, unseen_bits
from tallyguard.operators.replay import replay_medians, replay_snapshots
from tallyguard.operators.snapshot import control_snapshot
from tallyguard.plans.snapshots import custom_counter_spec, month_of_event, three_grain_spec
from tallyguard.session import area_path, cut_lineage, use_utc
from tallyguard.sources.sinks import log_version, logged_version, point_view_at, store_failures, write_version
from tallyguard.sources.streams import stream_key
from tallyguard.sources.tables import files_key, read_table
from tallyguard.streaming.batchlog import STATE_VERSION, job_area

log = logging.getLogger(__name__)

RUN_AS_OF = "2026-12-31T02:00:00+00:00"
CHECK_AS_OF = "2026-12-31T00:00:00+00:00"
POINT_IN_TIME = "2026-11-15T00:00:00+00:00"
TREND_ORIGIN = "2026-10-01T00:00:00+00:00"

HISTORY_VIEW = "monitoring.counter_history"
VIOLATIONS_VIEW = "monitoring.counter_check_failures"

# Counters every check looks at.
CHECKED_COUNTERS = ("all_count", "client_id", "event_type", "event_id")


def default_check() -> CounterCheck:
    return CounterCheck(ctl_values_list=CHECKED_COUNTERS)


def drift_checks(as_of=CHECK_AS_OF) -> list[CounterCheck]:
    """Totals within 10% and lower bounds on distinct counts; settled months within 15%.

    Settled months run from three years before the run's month up to, not
    including, the month before it.
    """
    month = as_instant(as_of).date().replace(day=1)
    first = add_calendar_months(month, -36)
    last = add_calendar_months(month, -1)
    return [
        CounterCheck(
            label="total",
            limit_range={"client_id": (2000, None), "event_type": (9, None), "event_id": (3000, None)},
            all_diff_limit=0.1,
        ),
        CounterCheck(
            label="month",
            all_diff_limit=0.15,
            filters=(
                f"previous_state.event_month >= DATE'{first.isoformat()}'",
                f"previous_state.event_month < DATE'{last.isoformat()}'",
            ),
        ),
    ]


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "counter_history")


def _history_area(spark: SparkSession, data_dir: str) -> str:
    return f"counter_history/{files_key(spark, data_dir, 'counter_history')}"


def latest_history(spark: SparkSession, data_dir: str, before=None) -> DataFrame:
    """The history of the newest run, or of the newest one before a time; without one, that of the data folder.

    So a run that is repeated starts where it first started and replaces its
    own result.  Replacing the data folder's history starts anew from it.
    """
    path = logged_version(spark, _history_area(spark, data_dir), before)
    return spark.read.parquet(path) if path else read_history(spark, data_dir)


def write_history(spark: SparkSession, data_dir: str, merged: DataFrame, as_of) -> DataFrame:
    """Write the history of a run to a new folder, then make it the one that readers and later runs see."""
    area = _history_area(spark, data_dir)
    path = write_version(merged, area, HISTORY_VIEW)
    log_version(spark, area, path, as_of)
    return spark.read.parquet(path)


def history_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """The open version of every cohort."""
    use_utc(spark)
    return H.current_state(read_history(spark, data_dir))


def history_previous(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest closed version of every cohort, ties kept: the drift baseline."""
    use_utc(spark)
    return H.previous_state(read_history(spark, data_dir))


def history_at(spark: SparkSession, data_dir: str, instant=POINT_IN_TIME) -> DataFrame:
    """The version of each cohort valid at an instant."""
    use_utc(spark)
    return H.history_as_of(read_history(spark, data_dir), instant)


def history_expired(spark: SparkSession, data_dir: str, as_of=CHECK_AS_OF) -> DataFrame:
    """The history after two-month retention of closed versions."""
    use_utc(spark)
    return H.expire_history(read_history(spark, data_dir), as_of)


def history_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohorts whose versions break the history's rules."""
    use_utc(spark)
    return H.integrity_audit(read_history(spark, data_dir))


def history_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans of consecutive versions with identical counters."""
    use_utc(spark)
    return H.change_points(read_history(spark, data_dir))


def history_vanished(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohorts missing from the latest snapshot, with their last counts."""
    use_utc(spark)
    return H.vanished_cohorts(read_history(spark, data_dir))


def history_unchecked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open cohorts that have never been closed, so never checked."""
    use_utc(spark)
    return H.unchecked_cohorts(read_history(spark, data_dir))


def history_trend(spark: SparkSession, data_dir: str, origin=TREND_ORIGIN) -> DataFrame:
    """Per-cohort linear trend of row counts, scored at the open version."""
    use_utc(spark)
    return H.trend_baseline(read_history(spark, data_dir), origin)


def history_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Previous and current value and relative change of every counter of every cohort."""
    use_utc(spark)
    return drift_report(read_history(spark, data_dir), ("all_count", "client_id", "event_id", "event_type"))


def history_violations(spark: SparkSession, data_dir: str, as_of=CHECK_AS_OF, store: bool = True) -> DataFrame:
    """Drift-check violations of the stored history, stored as the audit result."""
    use_utc(spark)
    violations = check_counters(read_history(spark, data_dir), drift_checks(as_of), default_check())
    if not store:
        return violations
    path, _ = store_failures(violations, "audit/counter_checks", VIOLATIONS_VIEW)
    return spark.read.parquet(path)


def _validated_snapshot(spark: SparkSession, events: DataFrame, as_of) -> DataFrame:
    """The three-grain snapshot, materialized once and checked for usable keys."""
    snapshot = cut_lineage(control_snapshot(events, three_grain_spec(as_of), as_of))
    problems = H.snapshot_key_problems(snapshot).first()
    if problems["null_keys"] or problems["repeated_keys"]:
        raise ValueError(
            f"snapshot has {problems['null_keys']} null and {problems['repeated_keys']} repeated row_id values"
        )
    return snapshot


def merge_snapshot(spark: SparkSession, history: DataFrame | None, events: DataFrame, as_of) -> DataFrame:
    """Snapshot ``events`` at ``as_of`` and merge it into ``history`` with retention (not written).

    ``None`` stands for an empty history.  A run in the past is merged into
    the history as it was then.
    """
    if history is not None and history.agg(F.max("updated_at") > instant_lit(as_of)).first()[0]:
        log.warning("the history has runs after %s, which are left out", as_instant(as_of).isoformat())
        history = H.history_before(history, as_of)
    snapshot = _validated_snapshot(spark, events, as_of)
    if history is None:
        history = snapshot.limit(0).withColumns(
            {"valid_from": F.col("updated_at"), "valid_to": F.lit(None).cast("timestamp")}
        )
    return H.scd2_merge(history, snapshot, as_of)


def history_merge(spark: SparkSession, data_dir: str, as_of=RUN_AS_OF) -> DataFrame:
    """Merge today's three-grain snapshot into the history before it and switch readers to the result."""
    use_utc(spark)
    events = read_table(spark, data_dir, "member_events")
    merged = merge_snapshot(spark, latest_history(spark, data_dir, before=as_of), events, as_of)
    return write_history(spark, data_dir, merged, as_of)


def daily_control_refresh(spark: SparkSession, data_dir: str, as_of=RUN_AS_OF) -> DataFrame:
    """Daily run: snapshot, merge with retention, check drift, store and count the violations.

    Each run continues from the history that the one before it wrote.  The merged
    history is written to a new folder and becomes the current history only
    after the write succeeds; violations replace the previous
    audit result the same way.  The count is taken while writing.
    """
    use_utc(spark)
    history = history_merge(spark, data_dir, as_of)
    violations = check_counters(history, drift_checks(as_of), default_check())
    path, count = store_failures(violations, "audit/counter_checks", VIOLATIONS_VIEW)
    log.warning("daily control refresh at %s: %d violations stored in %s", as_instant(as_of).isoformat(), count, path)
    return spark.read.parquet(path)


def replay_runs(start: str, end: str, hour: int = 2) -> list[dt.datetime]:
    first = dt.date.fromisoformat(start)
    last = dt.date.fromisoformat(end)
    days = (last - first).days
    return [
        dt.datetime(d.year, d.month, d.day, hour, tzinfo=dt.timezone.utc)
        for d in (first + dt.timedelta(days=i) for i in range(days + 1))
    ]


def _completed(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.text(path + "/_SUCCESS").limit(1).collect()
        return True
    except AnalysisException:
        return False


def _run_series(spark: SparkSession, data_dir: str, job: str, runs: list[dt.datetime], *tables: str) -> tuple[str, list[str]]:
    """The folder of a series of runs over the present files of some tables, and the folder of the history after each run."""
    inputs = [files_key(spark, data_dir, name) for name in tables]
    key = hashlib.sha1("|".join([STATE_VERSION, *inputs, runs[0].isoformat(), runs[-1].isoformat()]).encode()).hexdigest()[:16]
    base = area_path(spark, f"{job}/{key}")
    return base, [f"{base}/run={t.strftime('%Y%m%dT%H%M')}" for t in runs]


def _kept(spark: SparkSession, path: str, make: Callable[[], DataFrame]) -> DataFrame:
    """A frame that a series of runs has written, or writes now."""
    if not _completed(spark, path):
        make().write.mode("overwrite").partitionBy("run_index").parquet(path)
    return spark.read.parquet(path)


def _merge_runs(
    spark: SparkSession,
    runs: list[dt.datetime],
    paths: list[str],
    snapshots: DataFrame,
    history: DataFrame | None = None,
    finish: Callable[[dt.datetime, str], None] | None = None,
    done: Callable[[str], bool] | None = None,
) -> DataFrame:
    """Merge the snapshots of all runs in order, writing the history after every run; finished runs are not repeated.

    ``snapshots`` tells the runs apart by ``run_index``.  ``finish`` does the
    rest of a run's work once its history is written, and ``done`` tells
    whether a run went through to its end.
    """
    done = done or (lambda path: _completed(spark, path))
    first = next((i + 1 for i in range(len(runs) - 1, -1, -1) if done(paths[i])), 0)
    if first:
        history = spark.read.parquet(paths[first - 1])
    for i in range(first, len(runs)):
        snapshot = snapshots.where(F.col("run_index") == F.lit(i)).drop("run_index")
        if history is None:
            history = snapshot.limit(0).withColumns(
                {"valid_from": F.col("updated_at"), "valid_to": F.lit(None).cast("timestamp")}
            )
        H.scd2_merge(history, snapshot, runs[i]).write.mode("overwrite").parquet(paths[i])
        if finish:
            finish(runs[i], paths[i])
        history = spark.read.parquet(paths[i])
    return history


def history_replay(spark: SparkSession, data_dir: str, start: str = "2026-12-01", end: str = "2026-12-31") -> DataFrame:
    """Rebuild a history from nothing by replaying daily runs over the rows loaded by each run.

    Run ``t`` snapshots the member_events rows with ``loaded_at <= t`` (and an
    event day up to ``t``'s date) and merges the snapshot with retention.
    The snapshots of all runs come from one scan (see
    ``operators.replay``) and are persisted first; then the runs are merged
    in order and the history after every run is persisted, so a stopped
    replay resumes after its last finished run.  Changed files of
    member_events start a new replay.
    """
    use_utc(spark)
    runs = replay_runs(start, end)
    base, paths = _run_series(spark, data_dir, "replay", runs, "member_events")
    return _merge_runs(spark, runs, paths, _kept(spark, f"{base}/snapshots", lambda: _three_grains_of_runs(spark, data_dir, runs)))


def _three_grains_of_runs(spark: SparkSession, data_dir: str, runs: list[dt.datetime]) -> DataFrame:
    spec = three_grain_spec(runs[0])
    return replay_snapshots(read_table(spark, data_dir, "member_events"), spec.groupings, spec.counters, spec.calc_columns, runs)


def control_refresh_week(spark: SparkSession, data_dir: str, start: str = "2026-12-31", end: str = "2027-01-06") -> DataFrame:
    """Catch up on a week of daily refreshes, each over the rows that were loaded by its time.

    The first run continues from the history before it, each later one from
    the run before.  After every run its history becomes the current one, and
    the drift checks' violations replace the last audit result.  The snapshots
    of all runs come from one scan.  A stopped week resumes at its first
    unfinished run; repeating a finished one changes nothing.
    """
    use_utc(spark)
    runs = replay_runs(start, end)
    base, paths = _run_series(spark, data_dir, "refresh_series", runs, "member_events", "counter_history")
    snapshots = _kept(spark, f"{base}/snapshots", lambda: _three_grains_of_runs(spark, data_dir, runs))

    def checked(path: str) -> str:
        return path.replace("/run=", "/finished=")

    def finish(run: dt.datetime, path: str) -> None:
        point_view_at(spark, HISTORY_VIEW, path)
        log_version(spark, _history_area(spark, data_dir), path, run)
        violations = check_counters(spark.read.parquet(path), drift_checks(run), default_check())
        stored, count = store_failures(violations, "audit/counter_checks", VIOLATIONS_VIEW)
        log.warning("control refresh at %s: %d violations stored in %s", run.isoformat(), count, stored)
        spark.range(1).select(F.lit(stored).alias("violations"), F.lit(count).alias("n")).write.mode("overwrite").parquet(checked(path))

    before = latest_history(spark, data_dir, before=runs[0])
    return _merge_runs(spark, runs, paths, snapshots, before, finish, lambda path: _completed(spark, checked(path)))


def history_replay_counters(spark: SparkSession, data_dir: str, start: str = "2026-12-01", end: str = "2026-12-31") -> DataFrame:
    """Replay daily runs as ``history_replay`` does, with counters of our own, some of which can fall between runs.

    ``repeated_rows`` is the number of rows with an event id less that of
    distinct ids; ``median_delay_hours`` is the median time from the start of
    an event's day until it was loaded.  No run scans the table by itself:
    sums and first appearances give the counts of all runs, and the medians
    are narrowed down for all runs at once.
    """
    use_utc(spark)
    runs = replay_runs(start, end)
    base, paths = _run_series(spark, data_dir, "replay_counters", runs, "member_events")

    def snapshots() -> DataFrame:
        events = read_table(spark, data_dir, "member_events")
        month = {"event_month": month_of_event()}
        delay = F.unix_micros("loaded_at") - F.unix_micros(midnight_utc(F.col("event_date")))
        groupings = custom_counter_spec(runs[0]).groupings
        counted = replay_snapshots(
            events,
            groupings,
            ["client_id", "owners", "event_ids"],
            month | {"owners": F.hex("data_owner_id"), "event_ids": F.col("event_id")},
            runs,
            sums={
                "purchases": F.col("event_type") == "purchase",
                "late_rows": delay > 48 * MICROS_PER_HOUR,
                "event_rows": F.col("event_id").isNotNull(),
            },
        )
        counted = cut_lineage(counted)
        medians = replay_medians(events, groupings, month, runs, delay, counted)
        joined = counted.join(medians, ["row_id", "run_index"], "left")
        hours = (F.col("lower") / MICROS_PER_HOUR + F.col("upper") / MICROS_PER_HOUR) / 2
        return joined.select(
            "updated_at", "event_month", "label", "all_count", "client_id", "purchases", "late_rows", "owners",
            (F.col("event_rows") - F.col("event_ids")).alias("repeated_rows"), hours.alias("median_delay_hours"),
            "row_id", "row_cohort", "run_index",
        )

    return _merge_runs(spark, runs, paths, _kept(spark, f"{base}/snapshots", snapshots))


def incremental_control_snapshot(spark: SparkSession, data_dir: str, start: str = "2026-12-01", end: str = "2026-12-31") -> DataFrame:
    """Keep the three-grain snapshot current by daily runs that read only newly loaded rows; returns what each run changed.

    Rows loaded before their event day wait in a table of their own until a
    run reaches that day.  Every run stores the distinct values that it was the
    first to see, then its changed cohorts, which mark it as done: a stopped
    series resumes at the next run, a finished run is not repeated, and a later
    ``end`` goes on from the last one.
    """
    use_utc(spark)
    events, spec = read_table(spark, data_dir, "member_events"), three_grain_spec(start)
    base = job_area(spark, "incremental_snapshot", stream_key(spark, data_dir, "member_events"), start)
    runs = replay_runs(start, end)
    paths = {part: [f"{base}/{part}/run={t.strftime('%Y%m%dT%H%M')}" for t in runs] for part in ("waiting", "words", "changes")}
    needed = ["event_date", "event_month", *sort_names({*spec.counters, "cluster_field"})]
    for i, run in enumerate(runs):
        waiting, words, changes = (paths[part][i] for part in ("waiting", "words", "changes"))
        if _completed(spark, changes):
            continue
        loaded = events.where(F.col("loaded_at") <= instant_lit(run))
        if i:
            loaded = loaded.where(F.col("loaded_at") > instant_lit(runs[i - 1]))
        loaded, today = loaded.select(*needed), date_lit(run.date())
        loaded.where(F.col("event_date") > today).write.mode("overwrite").parquet(waiting)
        due = loaded.where(F.col("event_date") <= today)
        if i:
            reached = spark.read.schema(loaded.schema).parquet(*paths["waiting"][:i])
            due = due.union(reached.where((F.col("event_date") > date_lit(runs[i - 1].date())) & (F.col("event_date") <= today)))
        found = cohort_words(due.withColumn("event_month", month_of_event()), spec.groupings, spec.counters)
        if i:
            found = unseen_bits(found, spark.read.schema(found.schema).parquet(*paths["words"][:i]))
        found.write.mode("overwrite").parquet(words)
        before = spark.read.parquet(*paths["changes"][:i]) if i else None
        changed_cohorts(spark.read.schema(found.schema).parquet(words), before, spec.groupings, spec.counters, run).write.mode("overwrite").parquet(changes)
    return spark.read.parquet(*paths["changes"])


def check_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each drift limit would have fired after every stored run."""
    use_utc(spark)
    return backtest_checks(read_history(spark, data_dir), drift_checks(), default_check())


# DuckDB statements over a view named counter_history; tests compare the jobs with them.

# Open versions.
CURRENT_STATE_SQL = "SELECT * FROM counter_history WHERE valid_to IS NULL"

# Latest closed versions, ties kept.
PREVIOUS_STATE_SQL = """
SELECT * EXCLUDE (latest) FROM (
  SELECT *, max(valid_to) OVER (PARTITION BY row_id) AS latest
  FROM counter_history WHERE valid_to IS NOT NULL) WHERE valid_to = latest
"""

# Versions valid at 2026-11-15 00:00 UTC.
HISTORY_AS_OF_SQL = """
SELECT * FROM counter_history
WHERE valid_from <= TIMESTAMPTZ '2026-11-15 00:00:00+00'
  AND (valid_to IS NULL OR valid_to > TIMESTAMPTZ '2026-11-15 00:00:00+00')
"""

# Retention at 2026-12-31: closed versions before 2026-10-31 00:00 UTC go.
HISTORY_EXPIRE_SQL = """
SELECT * FROM counter_history
WHERE NOT coalesce(valid_to < TIMESTAMPTZ '2026-10-31 00:00:00+00', false)
"""

# Cohorts without an open version.
VANISHED_COHORTS_SQL = """
SELECT row_id, arg_max(label, (valid_to, all_count)) AS label,
       arg_max(row_cohort, (valid_to, all_count)) AS row_cohort,
       max(valid_to) AS last_valid_to, arg_max(all_count, (valid_to, all_count)) AS last_all_count,
       count(*) AS versions
FROM counter_history GROUP BY row_id HAVING count(*) FILTER (WHERE valid_to IS NULL) = 0
"""

# Open versions of cohorts never closed.
UNCHECKED_COHORTS_SQL = """
SELECT row_id, label, row_cohort, valid_from, all_count FROM counter_history h
WHERE valid_to IS NULL AND NOT EXISTS (
  SELECT 1 FROM counter_history o WHERE o.row_id = h.row_id AND o.valid_to IS NOT NULL)
"""

# Previous against current value per counter.
COUNTER_DRIFT_REPORT_SQL = """
WITH p AS (
  SELECT * EXCLUDE (latest) FROM (
    SELECT *, max(valid_to) OVER (PARTITION BY row_id) AS latest
    FROM counter_history WHERE valid_to IS NOT NULL) WHERE valid_to = latest
), c AS (SELECT * FROM counter_history WHERE valid_to IS NULL),
j AS (SELECT p.row_id, p.valid_to AS previous_valid_to, p.label, p.row_cohort,
             [p.all_count, p.client_id, p.event_id, p.event_type] AS pv,
             [c.all_count, c.client_id, c.event_id, c.event_type] AS cv
      FROM p LEFT JOIN c ON p.row_id = c.row_id)
SELECT row_id, previous_valid_to, label, row_cohort, k.counter,
       pv[k.i] AS previous, cv[k.i] AS current,
       CAST(cv[k.i] AS DOUBLE) / nullif(CAST(pv[k.i] AS DOUBLE), 0) - 1 AS rel_change
FROM j, (VALUES (1, 'all_count'), (2, 'client_id'), (3, 'event_id'), (4, 'event_type')) k(i, counter)
"""


def _check_sql(limit: float, label_filter: str, ranges: dict) -> str:
    def fails(c):
        parts = []
        if c in ranges:
            lo, hi = ranges[c]
            conds = []
            if lo is not None:
                conds.append(f"c.{c} < {lo}")
            if hi is not None:
                conds.append(f"c.{c} > {hi}")
            parts.append(f"CASE WHEN {' OR '.join(conds)} THEN 'limit_range: [{lo}, {hi if hi is not None else 'None'}]' END")
        parts.append(
            f"CASE WHEN coalesce(abs(CAST(c.{c} AS DOUBLE) / nullif(CAST(p.{c} AS DOUBLE), 0) - 1), 1) >= {limit} "
            f"THEN 'diff_limit: {limit}' END"
        )
        return f"list_filter([{', '.join(parts)}], lambda x: x IS NOT NULL)"

    cols = ", ".join(
        f"p.{c} AS previous_{c}, c.{c} AS current_{c}, {fails(c)} AS failed_checks_{c}"
        for c in ("all_count", "client_id", "event_id", "event_type")
    )
    return f"SELECT p.label, p.row_cohort, p.row_id, {cols} FROM p LEFT JOIN c ON p.row_id = c.row_id WHERE {label_filter}"


# Violations of the two drift checks at 2026-12-31.
CHECK_COUNTERS_SQL = f"""
WITH p AS (
  SELECT * EXCLUDE (latest) FROM (
    SELECT *, max(valid_to) OVER (PARTITION BY row_id) AS latest
    FROM counter_history WHERE valid_to IS NOT NULL) WHERE valid_to = latest
), c AS (SELECT * FROM counter_history WHERE valid_to IS NULL),
k AS (
  {_check_sql(0.1, "p.label = 'total'", {"client_id": (2000, None), "event_type": (9, None), "event_id": (3000, None)})}
  UNION ALL
  {_check_sql(0.15, "p.label = 'month' AND p.event_month >= DATE '2023-12-01' AND p.event_month < DATE '2026-11-01'", {})}
)
SELECT * FROM k
WHERE len(failed_checks_all_count) + len(failed_checks_client_id) + len(failed_checks_event_id)
      + len(failed_checks_event_type) > 0
"""

# Least-squares trend of all_count per cohort over days since 2026-10-01.
COUNTER_TREND_BASELINE_SQL = """
WITH pts AS (
  SELECT row_id, (epoch_us(valid_from) - epoch_us(TIMESTAMPTZ '2026-10-01 00:00:00+00')) / 86400e6 AS x,
         CAST(all_count AS DOUBLE) AS y, valid_to IS NULL AS is_open
  FROM counter_history
), fit AS (
  SELECT row_id, count(*) AS versions, regr_slope(y, x) AS slope_per_day, regr_intercept(y, x) AS intercept,
         arg_max(x, x) FILTER (WHERE is_open) AS ox, arg_max(y, x) FILTER (WHERE is_open) AS oy
  FROM pts GROUP BY row_id HAVING count(*) >= 3 AND min(x) < max(x)
)
SELECT row_id, versions, slope_per_day, intercept, intercept + slope_per_day * ox AS expected_now,
       oy - (intercept + slope_per_day * ox) AS residual
FROM fit
"""

# Maximal spans of consecutive versions with equal counters.
HISTORY_CHANGE_POINTS_SQL = """
WITH o AS (
  SELECT *, CASE WHEN lag(valid_to) OVER w = valid_from
                  AND lag(all_count) OVER w IS NOT DISTINCT FROM all_count
                  AND lag(event_id) OVER w IS NOT DISTINCT FROM event_id
                  AND lag(client_id) OVER w IS NOT DISTINCT FROM client_id
                  AND lag(event_type) OVER w IS NOT DISTINCT FROM event_type
             THEN 0 ELSE 1 END AS new_span
  FROM counter_history WINDOW w AS (PARTITION BY row_id ORDER BY valid_from)
), s AS (
  SELECT *, sum(new_span) OVER (PARTITION BY row_id ORDER BY valid_from ROWS UNBOUNDED PRECEDING) AS span
  FROM o
)
SELECT row_id, min(valid_from) AS span_from,
       CASE WHEN count(*) FILTER (WHERE valid_to IS NULL) > 0 THEN NULL ELSE max(valid_to) END AS span_to,
       count(*) AS versions,
       first(all_count) AS all_count, first(event_id) AS event_id, first(client_id) AS client_id,
       first(event_type) AS event_type
FROM s GROUP BY row_id, span
"""

# Rule breaks per cohort: several open versions, intersecting intervals, empty intervals,
# stamps differing from valid_from, and a cohort key carrying several cohorts.
HISTORY_INTEGRITY_AUDIT_SQL = """
WITH h AS (SELECT *, row_number() OVER () AS vid FROM counter_history),
ne AS (SELECT * FROM h WHERE valid_to IS NULL OR valid_to > valid_from),
ov AS (
  SELECT DISTINCT a.row_id, a.vid FROM ne a JOIN ne b ON a.row_id = b.row_id AND a.vid <> b.vid
  WHERE a.valid_from < coalesce(b.valid_to, TIMESTAMPTZ 'infinity')
    AND b.valid_from < coalesce(a.valid_to, TIMESTAMPTZ 'infinity')
)
SELECT row_id, 'multiple_open' AS problem, count(*) AS n FROM h WHERE valid_to IS NULL
GROUP BY row_id HAVING count(*) > 1
UNION ALL SELECT row_id, 'overlap', count(*) FROM ov GROUP BY row_id
UNION ALL SELECT row_id, 'bad_interval', count(*) FROM h WHERE valid_to <= valid_from GROUP BY row_id
UNION ALL SELECT row_id, 'stamp_mismatch', count(*) FROM h WHERE valid_from IS DISTINCT FROM updated_at GROUP BY row_id
UNION ALL SELECT row_id, 'cohort_changed', count(*) FROM h GROUP BY row_id
HAVING count(DISTINCT (label, row_cohort)) > 1
"""
