"""Replaying drift checks over the runs of a stored history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyguard.operators.checks import CounterCheck, compile_checks, rule_failures
from tallyguard.operators.history import KEY

#: Settled months of a run: from so many months before the run's month up to, not including, so many before it.
SETTLED_MONTHS = (36, 1)


def _states_by_run(history: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Every version once for each run after which it was the previous one, and once for each after which it was open.

    A version is open from its start until it is closed.  It is the previous
    one from then on, until a version that closes later has been closed too.
    """
    # A run a day inside the retention window, so this list stays short.
    runs = F.lit(sorted(r[0] for r in history.select(F.col("updated_at")).distinct().collect()))
    start, end = F.unix_micros("valid_from"), F.unix_micros("valid_to")
    closed = history.withColumn("closed_at", F.greatest(start, end)).withColumn("end", end).where(F.col("end").isNotNull())
    later = Window.partitionBy(KEY).orderBy("end").rangeBetween(1, Window.unboundedFollowing)
    stretches = closed.withColumn("replaced_at", F.min("closed_at").over(later))

    def at_runs(df: DataFrame, first: F.Column, until: F.Column, name: str) -> DataFrame:
        inside = F.filter(runs, lambda r: (F.unix_micros(r) >= first) & (until.isNull() | (F.unix_micros(r) < until)))
        return df.select(F.explode(inside).alias("run_time"), F.col(KEY), F.struct(*history.columns).alias(name))

    previous = at_runs(stretches, F.col("closed_at"), F.col("replaced_at"), "previous_state")
    return previous, at_runs(history, start, end, "current_state")


def backtest_checks(history: DataFrame, checks: Sequence[CounterCheck], default: CounterCheck | None = None) -> DataFrame:
    """How often the rules of each check fail after every run in a history.

    Each check covers its label; where the label has months, only those that
    were settled at the run count, and the checks' own filters on months are
    left out, as they hold for one run.  After a run, each key's latest closed
    version is judged against its open one, or against nulls without one.
    Returns a row per ``run_time``, check (``label``) and ``counter`` with any
    pair in scope: ``examined`` pairs, ``range_failures`` and ``diff_failures``.

    Versions are dealt to the runs after which they count, so the history is
    read once for all runs, and no pairs of versions are built but those that
    belong to a run.
    """
    compiled = compile_checks(default, checks, history.columns)
    previous, current = _states_by_run(history)
    pairs = previous.join(current, ["run_time", KEY], "left")
    month = F.trunc(F.to_date("run_time"), "month")
    first, last = (F.add_months(month, -months) for months in SETTLED_MONTHS)
    own = F.col("previous_state.event_month")
    judged = []
    for check in compiled:
        scope = F.col("previous_state.label") == F.lit(check.label)
        if check.filters:
            scope = scope & (own >= first) & (own < last)
        for counter in check.counters():
            ranged, changed = (F.coalesce(failed, F.lit(False)) for failed in rule_failures(check, counter))
            judged.append(F.when(scope, F.struct(F.lit(check.label).alias("label"), F.lit(counter).alias("counter"), ranged.alias("ranged"), changed.alias("changed"))))
    rows = pairs.select("run_time", F.inline(F.array_compact(F.array(*judged))))
    return rows.groupBy("run_time", "label", "counter").agg(
        F.count(F.lit(1)).alias("examined"),
        F.count_if("ranged").alias("range_failures"),
        F.count_if("changed").alias("diff_failures"),
    )
