"""A control snapshot kept up to date while rows arrive as a stream.

Exact distinct counts need to know which values a cohort has already had.
Each micro-batch sums its rows up to words of bits, one bit for a value, keeps
the bits that no earlier batch has stored, and adds them to the counters (see
``operators.incremental``).  Repeated rows count in ``all_count`` and once per
value in the distinct counters, exactly as the batch snapshot does, and late
rows still count.  A replayed batch overwrites its own words and compares only
with the batches before it, so nothing is lost or counted twice.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyguard.functions.cohort import cohort_id, cohort_json, sort_names
from tallyguard.functions.timefn import instant_lit
from tallyguard.operators.incremental import WHOLE_NUMBERS, changed_cohorts, cohort_words, unseen_bits
from tallyguard.operators.snapshot import COUNT_COLUMN
from tallyguard.streaming.batchlog import batch_folder, latest_per_key, read_log, run_available, write_batch


def stream_snapshot(
    spark: SparkSession,
    rows: DataFrame,
    groupings: Mapping[str, Sequence[str]],
    counters: Sequence[str],
    as_of,
    area: str,
) -> DataFrame:
    """Run the snapshot stream over everything available; return the snapshot as of now.

    ``rows`` is a streaming DataFrame already filtered and holding the
    derived dimension columns.
    """
    dims = sort_names({d for own in groupings.values() for d in own})
    words, updates = f"{area}/words", f"{area}/updates"
    kinds = dict(rows.dtypes)
    as_text = {c: F.col(c).cast("string") for c in counters if kinds[c] not in WHOLE_NUMBERS}

    def handle(batch: DataFrame, batch_id: int) -> None:
        found = cohort_words(batch.withColumns(as_text), groupings, counters)
        session, before = found.sparkSession, None
        if batch_id:
            earlier = session.read.schema(found.schema)
            found = unseen_bits(found, earlier.parquet(*[batch_folder(words, i) for i in range(batch_id)]))
            before = session.read.parquet(*[batch_folder(updates, i) for i in range(batch_id)])
        write_batch(found, words, batch_id)
        fresh = session.read.schema(found.schema).parquet(batch_folder(words, batch_id))
        write_batch(changed_cohorts(fresh, before, groupings, counters, as_of), updates, batch_id)

    run_available(rows, handle, f"{area}/checkpoint")
    dim_types = ", ".join(f"{d} {rows.schema[d].dataType.simpleString()}" for d in dims)
    counter_types = ", ".join(f"{c} bigint" for c in [COUNT_COLUMN, *counters])
    log = read_log(spark, updates, f"label string, {dim_types}, {counter_types}")
    current = latest_per_key(log.select("label", *dims, COUNT_COLUMN, *counters, "batch_id"), ["label", *dims])

    totals = [label for label, own in groupings.items() if not own]
    if totals:
        zero = spark.createDataFrame(
            [tuple([totals[0]] + [None] * len(dims) + [0] * (1 + len(counters)))],
            f"label string, {dim_types}, {counter_types}",
        )
        current = current.unionByName(zero.join(current.select("label"), "label", "left_anti"))
    return current.select(
        instant_lit(as_of).alias("updated_at"), *dims, "label", COUNT_COLUMN, *counters,
        cohort_id(dims).alias("row_id"), cohort_json(groupings).alias("row_cohort"),
    )
