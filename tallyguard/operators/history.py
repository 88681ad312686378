"""Type-2 history of snapshots: merge, retention and point-in-time views.

A history holds versions of cohorts keyed by ``row_id``.  Each version is a
snapshot row plus ``valid_from`` (its run stamp) and ``valid_to`` (the stamp
of the run that replaced or dropped it; null while open).  Versions of one
key are grouped with a single shuffle on ``row_id``; a key holds at most one
version per run inside the retention window, so no group grows with the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyguard.functions.timefn import days_between, instant_lit, retention_cutoff

KEY = "row_id"
COUNTERS = ("all_count", "event_id", "client_id", "event_type")


def current_state(history: DataFrame) -> DataFrame:
    """The open version of each key (``valid_to`` is null)."""
    return history.where(F.col("valid_to").isNull())


def previous_state(history: DataFrame) -> DataFrame:
    """The latest closed version of each key; versions tied on ``valid_to`` are all kept."""
    latest = F.max("valid_to").over(Window.partitionBy(KEY))
    return history.where(F.col("valid_to").isNotNull()).withColumn("__latest", latest).where(
        F.col("valid_to") == F.col("__latest")
    ).drop("__latest")


def history_as_of(history: DataFrame, instant) -> DataFrame:
    """The versions valid at an instant: ``valid_from <= t < valid_to`` (open is unbounded)."""
    t = instant_lit(instant)
    return history.where((F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (F.col("valid_to") > t)))


def history_before(history: DataFrame, as_of) -> DataFrame:
    """The history as a run at ``as_of`` found it, or left it when it ran before.

    Later versions go, and what later runs closed is open again.  Versions
    that retention has removed since do not come back.
    """
    t = instant_lit(as_of)
    return history.where(F.col("valid_from") <= t).withColumn("valid_to", F.when(F.col("valid_to") <= t, F.col("valid_to")))


def retention_predicate(as_of, months: int = 2) -> Column:
    """Rows to keep: open versions and those closed at or after the retention cutoff."""
    cutoff = instant_lit(retention_cutoff(as_of, months))
    return F.col("valid_to").isNull() | (F.col("valid_to") >= cutoff)


def expire_history(history: DataFrame, as_of, months: int = 2) -> DataFrame:
    """Drop versions closed before midnight UTC ``months`` calendar months before the run date."""
    return history.where(retention_predicate(as_of, months))


def _ordered_columns(history: DataFrame, snapshot: DataFrame) -> list[str]:
    validity = ["valid_from", "valid_to"]
    cols = [c for c in history.columns if c not in validity]
    cols += [c for c in snapshot.columns if c not in cols and c not in validity]
    return cols + validity


def scd2_merge(history: DataFrame, snapshot: DataFrame, as_of, retention_months: int | None = 2) -> DataFrame:
    """Merge a snapshot stamped ``as_of`` into a history.

    * A key in the snapshot whose open version is older than ``as_of`` has
      that version closed at ``as_of`` and gains the snapshot row as its new
      open version (``valid_from = updated_at = as_of``).
    * An open version whose key is absent from the snapshot is closed at
      ``as_of`` (hard delete); a returning key later opens a new version.
    * An open version stamped at or after ``as_of`` stays, and the snapshot
      row is not added again, so repeating a run changes nothing.  An open
      version newer than ``as_of`` is never closed.
    * Closed versions are kept as they are, then retention removes those
      closed before the cutoff.  Counters new to the snapshot are null in
      older versions.

    The snapshot must have unique, non-null keys (see ``snapshot_key_problems``).
    """
    run = instant_lit(as_of)
    closed = history.where(F.col("valid_to").isNotNull())
    open_versions = history.where(F.col("valid_to").isNull())

    snapshot_keys = snapshot.select(KEY).withColumn("__in_snapshot", F.lit(True))
    open_now = open_versions.join(snapshot_keys, KEY, "left")
    vanished = F.col("__in_snapshot").isNull() & F.coalesce(F.col("updated_at") <= run, F.lit(True))
    closes = vanished | (F.col("updated_at") < run)
    open_out = open_now.withColumn(
        "valid_to", F.when(closes, run).otherwise(F.lit(None).cast("timestamp"))
    ).drop("__in_snapshot")

    current_run = open_versions.where(F.col("updated_at") >= run).select(KEY)
    added = snapshot.join(current_run, KEY, "left_anti").withColumns(
        {"valid_from": F.col("updated_at"), "valid_to": F.lit(None).cast("timestamp")}
    )

    merged = closed.unionByName(open_out).unionByName(added, allowMissingColumns=True)
    if retention_months is not None:
        merged = merged.where(retention_predicate(as_of, retention_months))
    return merged.select(*_ordered_columns(history, snapshot))


def snapshot_key_problems(snapshot: DataFrame) -> DataFrame:
    """One row: how many snapshot rows have a null key and how many repeat a key."""
    return snapshot.agg(
        F.count_if(F.col(KEY).isNull()).alias("null_keys"),
        (F.count(F.col(KEY)) - F.count_distinct(F.col(KEY))).alias("repeated_keys"),
    )


def integrity_audit(history: DataFrame) -> DataFrame:
    """Keys whose versions break the history's rules, with how many versions are involved.

    Problems: ``multiple_open``, ``overlap`` (half-open intervals that
    intersect), ``bad_interval`` (``valid_to <= valid_from``),
    ``stamp_mismatch`` (``valid_from`` differs from ``updated_at``) and
    ``cohort_changed`` (one key with several (label, row_cohort)).
    Overlaps are found by sorting each key's versions by ``valid_from``: a
    version overlaps an earlier one exactly when it starts before the
    furthest end seen so far, so no pairs are built.
    """
    by_key = Window.partitionBy(KEY)
    ordered = by_key.orderBy(F.col("valid_from").asc_nulls_first(), F.col("valid_to").asc_nulls_last())
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    after = ordered.rowsBetween(1, Window.unboundedFollowing)
    # Ends in microseconds, an open end being the largest value.  Empty
    # intervals (valid_to <= valid_from) intersect nothing and are left out.
    nonempty = F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from"))
    end_micros = F.coalesce(F.unix_micros("valid_to"), F.lit(2**63 - 1))
    start_micros = F.unix_micros("valid_from")
    v = history.select(
        KEY, "label", "row_cohort", "updated_at", "valid_from", "valid_to",
        F.max(F.when(nonempty, end_micros)).over(before).alias("__end_before"),
        F.min(F.when(nonempty, start_micros)).over(after).alias("__start_after"),
    )
    overlaps_earlier = F.col("__end_before").isNotNull() & (start_micros < F.col("__end_before"))
    overlaps_later = F.col("__start_after").isNotNull() & (F.col("__start_after") < end_micros)
    overlapping = nonempty & (overlaps_earlier | overlaps_later)
    per_key = v.groupBy(KEY).agg(
        F.count_if(F.col("valid_to").isNull()).alias("open"),
        F.count_if(overlapping).alias("overlap"),
        F.count_if(F.col("valid_to") <= F.col("valid_from")).alias("bad_interval"),
        F.count_if(~F.col("valid_from").eqNullSafe(F.col("updated_at"))).alias("stamp_mismatch"),
        F.count_distinct(F.struct("label", "row_cohort")).alias("cohorts"),
        F.count(F.lit(1)).alias("versions"),
    )
    def problem(name: str, condition: Column, n: Column) -> Column:
        return F.when(condition, F.struct(F.lit(name).alias("problem"), n.alias("n")))

    problems = F.array(
        problem("multiple_open", F.col("open") > 1, F.col("open")),
        problem("overlap", F.col("overlap") > 0, F.col("overlap")),
        problem("bad_interval", F.col("bad_interval") > 0, F.col("bad_interval")),
        problem("stamp_mismatch", F.col("stamp_mismatch") > 0, F.col("stamp_mismatch")),
        problem("cohort_changed", F.col("cohorts") > 1, F.col("versions")),
    )
    return per_key.select(KEY, F.inline(F.array_compact(problems))).select(
        KEY, "problem", F.col("n").cast("long").alias("n")
    )


def change_points(history: DataFrame, counters=COUNTERS) -> DataFrame:
    """Compact each key's versions into maximal spans of unchanged counters.

    Consecutive versions (by ``valid_from``) join a span when the later one
    starts where the earlier one ended and every counter is equal, null equal
    to null.  One row per span: first ``valid_from``, last ``valid_to``, the
    number of versions and the shared counters.
    """
    w = Window.partitionBy(KEY).orderBy("valid_from", F.col("valid_to").asc_nulls_last())
    same = F.lag("valid_to").over(w).eqNullSafe(F.col("valid_from")) & F.lag("valid_to").over(w).isNotNull()
    for c in counters:
        same = same & F.lag(c).over(w).eqNullSafe(F.col(c))
    starts = history.withColumn("__new", F.when(same, 0).otherwise(1))
    spans = starts.withColumn("__span", F.sum("__new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return spans.groupBy(KEY, "__span").agg(
        F.min("valid_from").alias("span_from"),
        F.max_by("valid_to", "valid_from").alias("span_to"),
        F.count(F.lit(1)).alias("versions"),
        *[F.first(c).alias(c) for c in counters],
    ).drop("__span")


def vanished_cohorts(history: DataFrame) -> DataFrame:
    """Keys with no open version: last close, last counts and number of versions."""
    last = F.max_by(
        F.struct("all_count", "label", "row_cohort"), F.struct("valid_to", "all_count")
    )
    return (
        history.groupBy(KEY)
        .agg(
            F.count_if(F.col("valid_to").isNull()).alias("__open"),
            F.max("valid_to").alias("last_valid_to"),
            last.alias("__last"),
            F.count(F.lit(1)).alias("versions"),
        )
        .where(F.col("__open") == 0)
        .select(
            KEY, F.col("__last.label").alias("label"), F.col("__last.row_cohort").alias("row_cohort"),
            "last_valid_to", F.col("__last.all_count").alias("last_all_count"), "versions",
        )
    )


def unchecked_cohorts(history: DataFrame) -> DataFrame:
    """Open versions of keys that have no closed version, which drift checks never see."""
    closed = F.count_if(F.col("valid_to").isNotNull()).over(Window.partitionBy(KEY))
    return (
        history.withColumn("__closed", closed)
        .where(F.col("valid_to").isNull() & (F.col("__closed") == 0))
        .select(KEY, "label", "row_cohort", "valid_from", "all_count")
    )


def trend_baseline(history: DataFrame, origin, min_versions: int = 3) -> DataFrame:
    """Least-squares line of ``all_count`` over run time per key, scored at the open version.

    ``x`` is fractional days from ``origin`` to ``valid_from``.  Keys with at
    least ``min_versions`` versions and more than one distinct ``x`` are fitted.
    """
    points = history.select(
        KEY, days_between(F.col("valid_from"), instant_lit(origin)).alias("x"),
        F.col("all_count").cast("double").alias("y"), F.col("valid_to").isNull().alias("is_open"),
    )
    fitted = points.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("x").alias("__xmin"), F.max("x").alias("__xmax"),
        F.regr_slope("y", "x").alias("slope_per_day"),
        F.regr_intercept("y", "x").alias("intercept"),
        F.max_by(F.struct("x", "y"), F.when(F.col("is_open"), F.col("x"))).alias("__open"),
    ).where((F.col("versions") >= min_versions) & (F.col("__xmin") < F.col("__xmax")))
    open_x = F.col("__open.x")
    expected = F.col("intercept") + F.col("slope_per_day") * open_x
    has_open = F.col("__open").isNotNull() & F.col("__open.x").isNotNull()
    return fitted.select(
        KEY, "versions", "slope_per_day", "intercept",
        F.when(has_open, expected).alias("expected_now"),
        F.when(has_open, F.col("__open.y") - expected).alias("residual"),
    )
