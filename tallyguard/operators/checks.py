"""Drift checks: compare each cohort's previous version with its current one.

The previous state of a cohort is its latest closed version; the current
state is its open version.  Checks run on the left join previous -> current,
so the first run and new cohorts are never checked, and a cohort that
vanished keeps failing the relative-change and not-zero rules until
retention removes it.

Each rule describes a failure of counter value ``c`` against ``p``:

* range ``[lo, hi]``: ``c < lo`` or ``c > hi``; a null bound is open, a null ``c`` passes;
* relative change ``limit``: ``coalesce(abs(c / p - 1), 1) >= limit`` in
  doubles, with ``c / p`` null when ``p`` is zero;
* not decreased: ``p > c``;
* not zero: ``coalesce(c, 0) == 0``.

All checks are evaluated in one pass over the joined frame: each row carries
an array with one entry per check, which is exploded and filtered.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyguard.operators.history import KEY, current_state, previous_state


def _fmt(bound) -> str:
    return "None" if bound is None else str(bound)


@dataclass(frozen=True)
class CounterCheck:
    """One check.  Unset options take the default check's value when merged."""

    label: str | None = None
    limit_range: Mapping[str, tuple] = field(default_factory=dict)
    ctl_values_list: Sequence[str] = ()
    all_diff_limit: float | None = None
    all_not_decreased: bool | None = None
    all_not_zero: bool | None = None
    filters: Sequence[Column | str] = ()

    def merged_with(self, default: "CounterCheck") -> "CounterCheck":
        """Scalars override the default; counter lists are unioned, filters and ranges combined.

        Ranges are merged into a fresh mapping, so one check's ranges never
        leak into another.
        """
        counters = list(default.ctl_values_list) + [c for c in self.ctl_values_list if c not in default.ctl_values_list]
        ranges = dict(default.limit_range)
        ranges.update(self.limit_range)

        def pick(mine, theirs):
            return theirs if mine is None else mine

        return replace(
            self,
            label=pick(self.label, default.label),
            limit_range=ranges,
            ctl_values_list=tuple(counters),
            all_diff_limit=pick(self.all_diff_limit, default.all_diff_limit),
            all_not_decreased=pick(self.all_not_decreased, default.all_not_decreased),
            all_not_zero=pick(self.all_not_zero, default.all_not_zero),
            filters=tuple(default.filters) + tuple(self.filters),
        )

    def counters(self) -> list[str]:
        names = list(self.ctl_values_list)
        return names + [c for c in self.limit_range if c not in names]

    def has_rules(self) -> bool:
        return bool(self.limit_range) or (
            bool(self.ctl_values_list)
            and (self.all_diff_limit not in (None, 0) or bool(self.all_not_decreased) or bool(self.all_not_zero))
        )


def compile_checks(default: CounterCheck | None, checks: Sequence[CounterCheck], columns: Sequence[str]) -> list[CounterCheck]:
    """Merge every check with the default and validate it before anything runs."""
    default = default or CounterCheck()
    if not checks:
        raise ValueError("no checks given")
    compiled = [c.merged_with(default) for c in checks]
    for i, check in enumerate(compiled):
        unknown = [c for c in check.counters() if c not in columns]
        if unknown:
            raise ValueError(f"check {i} ({check.label}) names unknown counters {unknown}")
        if not check.has_rules():
            raise ValueError(f"check {i} ({check.label}) has no rules")
        for name, bounds in check.limit_range.items():
            lo, hi = bounds
            if lo is None and hi is None:
                raise ValueError(f"check {i} ({check.label}) has an open range for {name}")
    return compiled


def rule_failures(check: CounterCheck, counter: str) -> tuple[Column, Column]:
    """Whether a counter of a pair of states is out of its range, and whether it changed too much; null or false if not."""
    p = F.col(f"previous_state.{counter}")
    c = F.col(f"current_state.{counter}")
    lo, hi = check.limit_range.get(counter, (None, None))
    conds = ([c < F.lit(lo)] if lo is not None else []) + ([c > F.lit(hi)] if hi is not None else [])
    ranged = conds[0] | conds[1] if len(conds) == 2 else conds[0] if conds else F.lit(False)
    if counter not in check.ctl_values_list or check.all_diff_limit in (None, 0):
        return ranged, F.lit(False)
    ratio = F.try_divide(c.cast("double"), p.cast("double"))
    return ranged, F.coalesce(F.abs(ratio - F.lit(1.0)), F.lit(1.0)) >= F.lit(float(check.all_diff_limit))


def _failures(check: CounterCheck, counter: str) -> Column:
    p = F.col(f"previous_state.{counter}")
    c = F.col(f"current_state.{counter}")
    ranged, changed = rule_failures(check, counter)
    reasons: list[Column] = []
    if counter in check.limit_range:
        lo, hi = check.limit_range[counter]
        reasons.append(F.when(ranged, F.lit(f"limit_range: [{_fmt(lo)}, {_fmt(hi)}]")))
    if counter in check.ctl_values_list:
        if check.all_diff_limit not in (None, 0):
            reasons.append(F.when(changed, F.lit(f"diff_limit: {check.all_diff_limit}")))
        if check.all_not_decreased:
            reasons.append(F.when(p > c, F.lit("not decreased")))
        if check.all_not_zero:
            reasons.append(F.when(F.coalesce(c, F.lit(0)) == F.lit(0), F.lit("not zero")))
    if not reasons:
        return F.array().cast("array<string>")
    return F.array_compact(F.array(*reasons))


def _scope(check: CounterCheck) -> Column:
    cond = F.lit(True)
    if check.label is not None:
        cond = cond & (F.col("previous_state.label") == F.lit(check.label))
    for f in check.filters:
        cond = cond & (F.expr(f) if isinstance(f, str) else f)
    return F.coalesce(cond, F.lit(False))


def paired_states(history: DataFrame) -> DataFrame:
    """Previous versions left-joined to the open version of the same key, as two structs."""
    prev = previous_state(history)
    cur = current_state(history)
    return prev.alias("p").join(cur.alias("c"), F.col(f"p.{KEY}") == F.col(f"c.{KEY}"), "left").select(
        F.struct(*[F.col(f"p.{n}") for n in history.columns]).alias("previous_state"),
        F.when(F.col(f"c.{KEY}").isNotNull(), F.struct(*[F.col(f"c.{n}") for n in history.columns])).alias(
            "current_state"
        ),
    )


def check_counters(history: DataFrame, checks: Sequence[CounterCheck], default: CounterCheck | None = None) -> DataFrame:
    """Violations: one row per (check, previous version) that fails any rule.

    Columns: ``label``, ``row_cohort``, ``row_id`` of the previous version,
    then for each counter of any check, sorted by name, ``previous_<c>``,
    ``current_<c>`` and ``failed_checks_<c>`` (the failed rules in order,
    empty when it passed).
    """
    compiled = compile_checks(default, checks, history.columns)
    counters = sorted({c for check in compiled for c in check.counters()})
    pairs = paired_states(history)
    entries = []
    for check in compiled:
        fails = {c: (_failures(check, c) if c in check.counters() else F.array().cast("array<string>")) for c in counters}
        any_fail = F.lit(False)
        for c in counters:
            any_fail = any_fail | (F.size(fails[c]) > 0)
        entries.append(
            F.when(_scope(check) & any_fail, F.struct(*[fails[c].alias(c) for c in counters]))
        )
    exploded = pairs.select("previous_state", "current_state", F.explode(F.array_compact(F.array(*entries))).alias("f"))
    cols = [
        F.col("previous_state.label").alias("label"),
        F.col("previous_state.row_cohort").alias("row_cohort"),
        F.col(f"previous_state.{KEY}").alias(KEY),
    ]
    for c in counters:
        cols += [
            F.col(f"previous_state.{c}").alias(f"previous_{c}"),
            F.col(f"current_state.{c}").alias(f"current_{c}"),
            F.col(f"f.{c}").alias(f"failed_checks_{c}"),
        ]
    return exploded.select(*cols)


def drift_report(history: DataFrame, counters: Sequence[str]) -> DataFrame:
    """Every previous version and counter with its current value and relative change."""
    pairs = paired_states(history)
    items = F.array(*[
        F.struct(
            F.lit(c).alias("counter"),
            F.col(f"previous_state.{c}").cast("long").alias("previous"),
            F.col(f"current_state.{c}").cast("long").alias("current"),
        )
        for c in counters
    ])
    rows = pairs.select(
        F.col(f"previous_state.{KEY}").alias(KEY),
        F.col("previous_state.valid_to").alias("previous_valid_to"),
        F.col("previous_state.label").alias("label"),
        F.col("previous_state.row_cohort").alias("row_cohort"),
        F.inline(items),
    )
    ratio = F.try_divide(F.col("current").cast("double"), F.col("previous").cast("double"))
    return rows.withColumn("rel_change", ratio - F.lit(1.0))
