"""Control snapshots kept current by runs that read only new rows.

Exact distinct counts need to know which values a cohort has already had.
Whole numbers are kept as bits, 64 neighbouring values in one word, so dense
ids take little more than a bit each; every text value has a word of its own.
Each run stores the bits that it was the first to see.  Counters then only
ever grow by the bits of the newest run, and no stored word is rewritten.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyguard.functions.cohort import cohort_id, cohort_json, sort_names
from tallyguard.functions.timefn import instant_lit

WHOLE_NUMBERS = ("tinyint", "smallint", "int", "bigint")

#: Size of the filter that picks stored words; some 2 in 100 others pass it when a run has a million and a half.
FILTER_BITS = 2**26


def _dimensions(groupings: Mapping[str, Sequence[str]]) -> list[str]:
    return sort_names({d for own in groupings.values() for d in own})


def _word_of(column: str, kind: str, counter: int) -> Column:
    """The place of a value among a counter's words: its word's number or text, and its bit."""
    value, absent = F.col(column), F.lit(None)
    if kind in WHOLE_NUMBERS:
        value = value.cast("long")
        prefix, text = F.shiftright(value, 6), absent.cast("string")
        bit = F.call_function("shiftleft", F.lit(1).cast("long"), value.bitwiseAND(F.lit(63).cast("long")).cast("int"))
    elif kind == "string":
        prefix, text, bit = absent.cast("long"), value, F.when(value.isNotNull(), F.lit(1).cast("long"))
    else:
        raise ValueError(f"counter {column!r} is neither a whole number nor text but {kind}")
    return _entry(counter, prefix, text, bit, 0)


def _entry(counter: int, prefix: Column, text: Column, word: Column, rows: int) -> Column:
    return F.struct(
        F.lit(counter).alias("counter"), prefix.alias("prefix"), text.alias("text"), word.alias("word"), F.lit(rows).cast("long").alias("n")
    )


def cohort_words(rows: DataFrame, groupings: Mapping[str, Sequence[str]], counters: Sequence[str]) -> DataFrame:
    """The row count and the words of distinct values of every cohort of some rows.

    Columns: ``label``, the dimensions, ``counter`` (0 counts rows, 1 and up
    are the counters), ``prefix``, ``text``, ``word`` and ``n``.  Rows meet the
    grains only after they are summed up at the finest one.
    """
    dims = _dimensions(groupings)
    kinds = dict(rows.dtypes)
    row = _entry(0, F.lit(None).cast("long"), F.lit(None).cast("string"), F.lit(0).cast("long"), 1)
    entries = F.array(row, *[_word_of(c, kinds[c], i) for i, c in enumerate(counters, 1)])
    place = ["counter", "prefix", "text"]
    totals = [F.bit_or("word").alias("word"), F.sum("n").alias("n")]
    finest = rows.select(*dims, F.inline(entries)).where("word is not null").groupBy(*dims, *place).agg(*totals)
    grains = F.array(*[
        F.struct(F.lit(label).alias("label"), *[(F.col(d) if d in own else F.lit(None).cast(kinds[d])).alias(d) for d in dims])
        for label, own in groupings.items()
    ])
    return finest.select(F.inline(grains), *place, "word", "n").groupBy("label", *dims, *place).agg(*totals)


def _worth_comparing(stored: DataFrame, words: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The stored rows whose keys may be among those of ``words``, and few others.

    A table of FILTER_BITS bits, one for each hash of a key, goes to all tasks; its size does not grow with the data.
    """
    spot = F.xxhash64(*keys).bitwiseAND(F.lit(FILTER_BITS - 1).cast("long"))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), spot.bitwiseAND(F.lit(63).cast("long")).cast("int"))
    taken = words.groupBy(F.shiftright(spot, 6).alias("spot")).agg(F.bit_or(bit).alias("taken"))
    near = stored.join(F.broadcast(taken), F.shiftright(spot, 6) == F.col("spot"))
    return near.where(F.col("taken").bitwiseAND(bit) != 0).select(*stored.columns)


def unseen_bits(words: DataFrame, earlier: DataFrame) -> DataFrame:
    """``words`` without the bits that earlier runs have stored; row counts stay.

    Only stored words that the new ones may meet are shuffled, so a run's
    shuffle follows its own rows and not all that was stored before.
    """
    keys = [c for c in words.columns if c not in ("word", "n")]

    def same(a: DataFrame, b: DataFrame) -> Column:
        return reduce(Column.__and__, [a[k].eqNullSafe(b[k]) for k in keys])

    stored = _worth_comparing(earlier.where("counter > 0"), words.where("counter > 0"), keys)
    known = stored.groupBy(*keys).agg(F.bit_or("word").alias("known"))
    fresh = words["word"].bitwiseAND(F.bitwise_not(F.coalesce(known["known"], F.lit(0).cast("long"))))
    joined = words.join(known, same(words, known), "left").select(*[words[k] for k in keys], fresh.alias("word"), words["n"])
    return joined.where("word != 0 or n > 0")


def changed_cohorts(
    fresh: DataFrame, before: DataFrame | None, groupings: Mapping[str, Sequence[str]], counters: Sequence[str], as_of
) -> DataFrame:
    """The snapshot rows of the cohorts that got rows in a run, with the increase in ``new_rows``.

    ``fresh`` holds the run's unseen words and ``before`` the results of all
    earlier runs, or None for the first run.
    """
    dims = _dimensions(groupings)
    grown = fresh.groupBy("label", *dims).agg(
        F.sum("n").alias("new_rows"),
        *[F.sum(F.when(F.col("counter") == i, F.bit_count("word")).otherwise(0)).alias(c) for i, c in enumerate(counters, 1)],
    ).where("new_rows > 0").withColumns({"row_id": cohort_id(dims), "row_cohort": cohort_json(groupings)})
    totals = {"all_count": F.col("new_rows"), **{c: F.col(c) for c in counters}}
    if before is not None:
        last = before.groupBy("row_id").agg(F.max(F.struct(*totals)).alias("last"))  # counters only grow
        grown = grown.join(last, "row_id", "left")
        totals = {c: added + F.coalesce(F.col(f"last.{c}"), F.lit(0)) for c, added in totals.items()}
    return grown.select(
        instant_lit(as_of).alias("updated_at"), *dims, "label", "new_rows", *[v.alias(c) for c, v in totals.items()], "row_id", "row_cohort"
    )
