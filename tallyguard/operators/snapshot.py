"""Control snapshots: labelled cohort counters computed in one grouping-sets pass.

A snapshot summarizes a table at several grains at once.  Each grain has a
label and a list of dimensions (``[]`` is the grand total).  Every cohort row
carries the run stamp, its dimensions (null where rolled up), the label, the
row count ``all_count``, one counter per requested column (exact distinct
non-null count, or a user aggregate), a stable ``row_id`` and a readable
``row_cohort``.

Plan shape: one scan with the filters pushed to the reader, one projection of
the dimensions, then ``Expand`` over the grouping sets and Spark's distinct
aggregate rewrite, which deduplicates (cohort, value) pairs map-side before
each shuffle.  A hot cohort (the grand total always holds every row) is
therefore pre-aggregated per task and never gathered into one task.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyguard.functions.cohort import cohort_id, cohort_json, sort_names
from tallyguard.functions.timefn import instant_lit

COUNT_COLUMN = "all_count"


def _as_column(value: Column | str) -> Column:
    return F.expr(value) if isinstance(value, str) else value


@dataclass(frozen=True)
class SnapshotSpec:
    """What to count and at which grains.

    ``groupings`` maps each label to its dimensions; the first label wins
    when two labels share a grouping set, so repeated sets are rejected.
    ``counters`` lists counter names in output order: a name found in
    ``calc_columns`` is that aggregate expression, any other name is the
    exact distinct non-null count of that column.  ``calc_columns`` also
    derives dimensions (for example a month from a date) before grouping.
    ``filters`` are ANDed, each as its own predicate.  ``approx_rsd`` switches
    distinct counters to estimates with that relative standard deviation.
    When no counter is an aggregate of its own, rows are then read into
    sketches once, at the finest grain, and coarser grains merge the sketches.
    """

    groupings: Mapping[str, Sequence[str]]
    counters: Sequence[str] = ()
    calc_columns: Mapping[str, Column | str] = field(default_factory=dict)
    filters: Sequence[Column | str] = ()
    approx_rsd: float | None = None

    def dimensions(self) -> list[str]:
        return sort_names({d for dims in self.groupings.values() for d in dims})

    def validate(self) -> None:
        if not self.groupings:
            raise ValueError("a snapshot needs at least one label")
        seen: dict[frozenset, str] = {}
        for label, dims in self.groupings.items():
            if len(set(dims)) != len(list(dims)):
                raise ValueError(f"label {label!r} repeats a dimension")
            key = frozenset(dims)
            if key in seen:
                raise ValueError(f"labels {seen[key]!r} and {label!r} use the same grouping set")
            seen[key] = label
        names = [COUNT_COLUMN, *self.counters]
        if len(set(names)) != len(names):
            raise ValueError("counter names must be unique and differ from all_count")
        clash = set(self.counters) & set(self.dimensions())
        if clash:
            raise ValueError(f"counters {sorted(clash)} are also dimensions")


def _label_masks(spec: SnapshotSpec) -> dict[str, int]:
    dims = spec.dimensions()
    n = len(dims)
    masks = {}
    for label, own in spec.groupings.items():
        masks[label] = sum(1 << (n - 1 - i) for i, d in enumerate(dims) if d not in set(own))
    return masks


def _distinct_count(spec: SnapshotSpec) -> Callable[[str], Column]:
    if spec.approx_rsd is None:
        return lambda name: F.count_distinct(F.col(name))
    return lambda name: F.approx_count_distinct(F.col(name), spec.approx_rsd)


def _aggregates(spec: SnapshotSpec, distinct_count: Callable[[str], Column]) -> list[Column]:
    aggs = [F.count(F.lit(1)).alias(COUNT_COLUMN)]
    for name in spec.counters:
        if name in spec.calc_columns:
            aggs.append(_as_column(spec.calc_columns[name]).alias(name))
        else:
            aggs.append(distinct_count(name).alias(name))
    return aggs


def _merged_sketches(prepared: DataFrame, spec: SnapshotSpec, sets: list[list[str]], dims: list[str]) -> DataFrame:
    """Row counts and estimated distinct counts of every grouping set, from one sketch per value of all dimensions."""
    log_registers = min(21, max(4, math.ceil(2 * math.log2(1.04 / spec.approx_rsd))))
    hashed = {c: F.when(F.col(c).isNotNull(), F.xxhash64(c)) for c in spec.counters}
    finest = prepared.groupBy(*dims).agg(
        F.count(F.lit(1)).alias("__n"),
        *(F.hll_sketch_agg(value, log_registers).alias(f"__sketch{i}") for i, value in enumerate(hashed.values())),
    )
    return finest.groupingSets(sets, *dims).agg(
        F.sum("__n").alias(COUNT_COLUMN),
        *(F.hll_sketch_estimate(F.hll_union_agg(f"__sketch{i}")).alias(c) for i, c in enumerate(hashed)),
        F.grouping_id(*dims).cast("long").alias("__gid"),
    )


#: Rows that a task counts at once; some 200 to 300 MB of distinct values at three grains.
PART_ROWS = 250_000


def _in_even_parts(prepared: DataFrame, spec: SnapshotSpec) -> DataFrame:
    """The rows in parts of a bounded number of rows, for exact distinct counts.

    A task keeps every value of its rows once for each grain, many times what
    the rows take in a compressed file or shuffle, so their bytes say little
    about the memory.  Only rows that are equal in all counted columns must
    share a part, and they add nothing to a task's memory.
    """
    distinct = [c for c in spec.counters if c not in spec.calc_columns]
    if not distinct or spec.approx_rsd is not None:
        return prepared
    parts = math.ceil(prepared.count() / PART_ROWS)
    return prepared.repartition(parts, *distinct) if parts > 1 else prepared.hint("rebalance", F.col(distinct[0]))


def control_snapshot(df: DataFrame, spec: SnapshotSpec, as_of) -> DataFrame:
    """Cohort counters of ``df`` at every grain of ``spec``, stamped ``as_of``.

    Columns: ``updated_at``, the dimensions sorted by name, ``label``,
    ``all_count``, the counters in order, ``row_id``, ``row_cohort``.  The
    grand-total cohort is present even when no row passes the filters, with
    the counters' values over an empty input.
    """
    spec.validate()
    dims = spec.dimensions()
    tmp = {d: f"__dim{i}" for i, d in enumerate(dims)}

    filtered = df
    for predicate in spec.filters:
        filtered = filtered.where(_as_column(predicate))
    # Dimensions get temporary names so aggregate expressions still read the
    # raw columns even when a derived dimension reuses an input column name.
    prepared = filtered.withColumns(
        {tmp[d]: (_as_column(spec.calc_columns[d]) if d in spec.calc_columns else F.col(d)) for d in dims}
    )

    aggs = _aggregates(spec, _distinct_count(spec))
    counter_names = [COUNT_COLUMN, *spec.counters]
    tmp_cols = [tmp[d] for d in dims]
    masks = _label_masks(spec)
    sets = [[tmp[d] for d in own] for own in spec.groupings.values()]

    if tmp_cols and spec.approx_rsd is not None and not set(spec.counters) & set(spec.calc_columns):
        grouped = _merged_sketches(prepared, spec, sets, tmp_cols)
    elif tmp_cols:
        grouped = _in_even_parts(prepared, spec).groupingSets(sets, *tmp_cols).agg(
            *aggs, F.grouping_id(*tmp_cols).cast("long").alias("__gid")
        )
    else:
        grouped = prepared.agg(*aggs).withColumn("__gid", F.lit(0).cast("long"))

    total_labels = [label for label, own in spec.groupings.items() if not own]
    if total_labels and tmp_cols:
        # Grouping sets yield no grand-total row on empty input.  A global
        # aggregate over no rows supplies it; the real row wins when present.
        # Without rows a distinct count is a plain count, which is planned faster.
        fallback = (
            prepared.limit(0)
            .agg(*_aggregates(spec, lambda name: F.count(F.col(name))))
            .withColumns({c: F.lit(None).cast(prepared.schema[c].dataType) for c in tmp_cols})
            .withColumn("__gid", F.lit(masks[total_labels[0]]).cast("long"))
        )
        both = grouped.withColumn("__real", F.lit(1)).unionByName(fallback.withColumn("__real", F.lit(0)))
        grouped = both.groupBy(*tmp_cols, "__gid").agg(
            F.max_by(F.struct(*counter_names), F.col("__real")).alias("__c")
        ).select(*tmp_cols, "__gid", *[F.col("__c")[c].alias(c) for c in counter_names])

    label = F.lit("unknown_label")
    for name in reversed(list(spec.groupings)):
        label = F.when(F.col("__gid") == F.lit(masks[name]), F.lit(name)).otherwise(label)

    named = grouped.select(
        instant_lit(as_of).alias("updated_at"),
        *[F.col(tmp[d]).alias(d) for d in dims],
        label.alias("label"),
        *counter_names,
    )
    return named.withColumns(
        {"row_id": cohort_id(dims), "row_cohort": cohort_json(spec.groupings)}
    )
