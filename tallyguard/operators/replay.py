"""Snapshots of every daily run of a replay, from one scan of the table.

Replaying a history re-snapshots the table as it was loaded at each run:
run ``d`` (at ``t_d``, one day apart) counts the rows with ``loaded_at <=
t_d`` and an event day on or before ``t_d``'s date.  A row therefore first
counts at one run index and keeps counting afterwards, and a distinct value
of a cohort first counts at the smallest index among its rows.  So one scan
assigns every row its first run, every (cohort, counter, value) its first
run, and cumulative sums over the runs give each run's counters: the same
numbers as one grouping-sets snapshot per run, without rescanning the table
for every run.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyguard.functions.cohort import cohort_id, cohort_json, sort_names
from tallyguard.functions.timefn import MICROS_PER_DAY, as_instant
from tallyguard.operators.snapshot import COUNT_COLUMN
from tallyguard.session import cut_lineage

DAY = int(MICROS_PER_DAY)


def first_run(loaded: Column, day: Column, first: dt.datetime) -> Column:
    """Index of the first daily run (from ``first``) whose time and date cover a row; null if none."""
    since = F.unix_micros(loaded) - F.lit(int(first.timestamp() * 1_000_000))
    by_load = F.when(since <= 0, F.lit(0)).otherwise(F.floor((since - 1) / F.lit(DAY)) + 1)
    by_day = F.greatest(F.datediff(day, F.lit(first.date())), F.lit(0))
    # greatest() skips nulls, so rows without a load time or an event day are excluded explicitly.
    return F.when(loaded.isNotNull() & day.isNotNull(), F.greatest(by_load.cast("long"), by_day.cast("long")))


def _at_all_grains(prepared: DataFrame, groupings: Mapping[str, Sequence[str]], dims: Sequence[str]) -> DataFrame:
    """Repeat each row for every label, with the dimensions that the label rolls up as null."""
    grains = F.array(*[
        F.struct(F.lit(label).alias("label"), *[
            (F.col(d) if d in own else F.lit(None).cast(prepared.schema[d].dataType)).alias(d) for d in dims
        ])
        for label, own in groupings.items()
    ])
    others = [c for c in prepared.columns if c not in dims]
    return prepared.select(F.explode(grains).alias("__g"), *others).select("__g.*", *others)


def replay_snapshots(
    events: DataFrame,
    groupings: Mapping[str, Sequence[str]],
    counters: Sequence[str],
    calc_columns: Mapping[str, Column],
    runs: Sequence[dt.datetime],
    loaded: str = "loaded_at",
    day: str = "event_date",
    sums: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Snapshot rows of every run: the snapshot columns plus ``run_index``.

    ``runs`` are daily run times, one day apart.  Counters are the row count,
    exact distinct counts of ``counters`` (columns, or expressions of that name
    in ``calc_columns``) and the numbers of rows that meet the conditions in
    ``sums``; the grand total is present at every run, with zeros before any
    row counts.
    """
    sums = {COUNT_COLUMN: F.lit(True)} | dict(sums or {})
    runs = [as_instant(r) for r in runs]
    n = len(runs)
    dims = sort_names({d for own in groupings.values() for d in own})
    names = [COUNT_COLUMN, *counters, *list(sums)[1:]]
    prepared = events.select(
        first_run(F.col(loaded), F.col(day), runs[0]).alias("__idx"),
        *[(calc_columns[d] if d in calc_columns else F.col(d)).alias(d) for d in dims],
        *[calc_columns.get(c, F.col(c)).cast("string").alias(f"__v_{c}") for c in counters],
        *[F.coalesce(hit.cast("long"), F.lit(0)).alias(f"__s_{c}") for c, hit in sums.items()],
    ).where(F.col("__idx").isNotNull() & (F.col("__idx") < F.lit(n)))
    spread = _at_all_grains(prepared.drop(*(f"__s_{c}" for c in sums)), groupings, dims)
    keys = ["label", *dims]
    added = F.array(*[F.struct(F.lit(c).alias("counter"), F.col(f"__s_{c}").alias("__inc")) for c in sums])
    finest = prepared.groupBy(*dims, "__idx").agg(*(F.sum(f"__s_{c}").alias(f"__s_{c}") for c in sums))
    rows = _at_all_grains(finest, groupings, dims).groupBy(*keys, "__idx").agg(*(F.sum(f"__s_{c}").alias(f"__s_{c}") for c in sums)).select(*keys, "__idx", F.inline(added))
    values = F.array(*[F.struct(F.lit(c).alias("counter"), F.col(f"__v_{c}").alias("value")) for c in counters])
    firsts = (
        spread.select(*keys, "__idx", F.explode(values).alias("__v"))
        .select(*keys, "__idx", "__v.counter", "__v.value")
        .where(F.col("value").isNotNull())
        .groupBy(*keys, "counter", "value")
        .agg(F.min("__idx").alias("__idx"))
        .groupBy(*keys, "counter", "__idx")
        .agg(F.count(F.lit(1)).alias("__inc"))
    )
    increments = rows.unionByName(firsts)

    totals = [label for label, own in groupings.items() if not own]
    starts = rows.groupBy(*keys).agg(F.min("__idx").alias("__from"))
    if totals:
        total = events.sparkSession.range(1).select(
            F.lit(totals[0]).alias("label"),
            *[F.lit(None).cast(prepared.schema[d].dataType).alias(d) for d in dims],
            F.lit(0).cast("long").alias("__from"),
        )
        starts = starts.unionByName(total).groupBy(*keys).agg(F.min("__from").alias("__from"))
    grid = starts.select(
        *keys,
        F.explode(F.sequence(F.col("__from"), F.lit(n - 1).cast("long"))).alias("__idx"),
    ).select(*keys, "__idx", F.explode(F.array(*[F.lit(c) for c in names])).alias("counter"), F.lit(0).cast("long").alias("__inc"))

    per_run = increments.unionByName(grid).groupBy(*keys, "counter", "__idx").agg(F.sum("__inc").alias("__inc"))
    running = Window.partitionBy(*keys, "counter").orderBy("__idx").rowsBetween(Window.unboundedPreceding, 0)
    # The grid spans each cohort's runs from its first row on and no increment
    # precedes it, so every (cohort, run) row here is a run where the cohort exists.
    cumulative = per_run.withColumn("__value", F.sum("__inc").over(running))
    wide = cumulative.groupBy(*keys, "__idx").agg(
        *[F.max(F.when(F.col("counter") == F.lit(c), F.col("__value"))).cast("long").alias(c) for c in names]
    )
    start_micros = int(runs[0].timestamp() * 1_000_000)
    return wide.select(
        F.timestamp_micros(F.lit(start_micros) + F.col("__idx") * F.lit(DAY)).alias("updated_at"),
        *dims, "label", *names,
        cohort_id(dims).alias("row_id"), cohort_json(groupings).alias("row_cohort"),
        F.col("__idx").cast("int").alias("run_index"),
    )


#: Bits of a value that are still open after each pass over the rows, when medians are narrowed down.
MEDIAN_PASSES = (32, 16, 0)


def replay_medians(
    events: DataFrame,
    groupings: Mapping[str, Sequence[str]],
    calc_columns: Mapping[str, Column],
    runs: Sequence[dt.datetime],
    value: Column,
    counted: DataFrame,
    loaded: str = "loaded_at",
    day: str = "event_date",
) -> DataFrame:
    """The middle values of a whole-number ``value`` in every cohort and run.

    ``counted`` has the ``row_id``, ``run_index`` and ``all_count`` of the
    cohorts, and no counted row may have a null value.  Returns ``row_id``,
    ``run_index``, ``lower`` and ``upper``, which are the same value for an odd
    number of rows.  Each pass counts the rows by the next bits of their
    values, for all runs together, and picks the range that holds the wanted
    rank.  So tasks ship counts, and no task sorts the values of a cohort.
    """
    runs = [as_instant(r) for r in runs]
    dims = sort_names({d for own in groupings.values() for d in own})
    prepared = events.select(
        first_run(F.col(loaded), F.col(day), runs[0]).alias("__idx"),
        *[(calc_columns[d] if d in calc_columns else F.col(d)).alias(d) for d in dims],
        value.cast("long").alias("__value"),
    ).where(F.col("__idx") < F.lit(len(runs)))
    n = F.col("all_count")
    ranks = F.array(F.struct(F.lit("lower").alias("half"), F.expr("(all_count - 1) div 2").alias("rank")),
                    F.struct(F.lit("upper").alias("half"), F.expr("all_count div 2").alias("rank")))
    wanted = counted.where(n > 0).select("row_id", "run_index", F.inline(ranks), F.lit(0).cast("long").alias("range"))
    before = None
    for bits in MEDIAN_PASSES:
        ranged = prepared.withColumn("range", F.shiftright("__value", before) if before is not None else F.lit(0).cast("long"))
        if before is not None:  # at most two ranges for each cohort and run
            ranged = ranged.join(F.broadcast(wanted.select("range").distinct()), "range", "left_semi")
        # Rows are counted before they are repeated for the grains.
        finest = ranged.groupBy(*dims, "__idx", "range", F.shiftright("__value", bits).alias("next")).agg(F.count(F.lit(1)).alias("n"))
        rows = _at_all_grains(finest, groupings, dims).select(cohort_id(dims).alias("row_id"), "__idx", "range", "next", "n")
        rows = rows.join(wanted.select("row_id", "range").distinct(), ["row_id", "range"], "left_semi")
        so_far = F.array(*(F.sum(F.when(F.col("__idx") <= i, F.col("n")).otherwise(0)) for i in range(len(runs))))
        counts = rows.groupBy("row_id", "range", "next").agg(so_far.alias("n")).select("row_id", "range", "next", F.posexplode("n").alias("run_index", "n"))
        lower = Window.partitionBy("row_id", "range", "run_index").orderBy("next").rowsBetween(Window.unboundedPreceding, -1)
        placed = counts.withColumn("below", F.coalesce(F.sum("n").over(lower), F.lit(0)))
        rank = F.col("rank")
        wanted = cut_lineage(
            wanted.join(placed, ["row_id", "range", "run_index"])
            .where((F.col("below") <= rank) & (rank < F.col("below") + F.col("n")))
            .select("row_id", "run_index", "half", (rank - F.col("below")).alias("rank"), F.col("next").alias("range"))
        )
        before = bits
    return wanted.groupBy("row_id", "run_index").agg(
        *(F.max(F.when(F.col("half") == half, F.col("range"))).alias(half) for half in ("lower", "upper"))
    )
