"""How text filters interact: what each removes at every step of every order, and its Shapley value."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import permutations
from math import factorial

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyguard.llm.scratch import Scratch

#: The filters by letter, with what fails a text.
FILTERS = {
    "A": "fewer than 200 words",
    "B": "less than half of the words are distinct",
    "C": "more than 2 % of the characters are capitals A to Z",
    "D": "a character of # $ % & * |",
    "E": "the same text as a document with a smaller id",
}

#: Tasks among which the copies of one text are dealt.
SHARES = 32

_CAPITALS, _SYMBOLS = bytes(range(65, 91)), b"#$%&*|"


def _judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for text in batch.pop("text"):
            text = text or ""
            data = text.encode("utf-8", "surrogatepass")
            words = data.split()  # at ASCII white space only
            failed = (
                (len(words) < 200)
                + 2 * (100 * len(set(words)) < 50 * len(words))
                + 4 * (100 * (len(data) - len(data.translate(None, _CAPITALS))) > 2 * len(text))
                + 8 * (len(data.translate(None, _SYMBOLS)) < len(data))
            )
            rows.append((failed, hashlib.blake2b(data, digest_size=16).digest()))
        judged = pd.DataFrame(rows, columns=["failed", "digest"], index=batch.index).astype({"failed": "int32"})
        yield pd.concat([batch, judged], axis=1)


def failed_filters(docs: DataFrame, part_col: str = "source", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The filters that each document fails, judged on its whole text and apart from the other filters.

    Returns a row per document: ``id``, ``part`` (the part column as text, a
    null as the empty text) and ``failed``, a sum of 1, 2, 4, 8 and 16 for the
    filters A to E.  A null text counts as empty.  A document without an id is
    no copy, and none is a copy of it.
    """
    texts = docs.select(
        F.col(f"`{id_col}`").alias("id"),
        F.coalesce(F.col(f"`{part_col}`").cast("string"), F.lit("")).alias("part"),
        F.col(f"`{text_col}`").alias("text"),
    )
    schema = f"id {texts.schema['id'].dataType.simpleString()}, part string, failed int, digest binary"
    judged = Scratch(docs.sparkSession, "filters").keep(texts.mapInPandas(_judge, schema))
    copied = judged.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    dealt = copied.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))))
    own_share = judged.withColumn("share", F.pmod(F.xxhash64("id"), F.lit(SHARES)).cast("int"))
    later = F.coalesce(F.col("id") > F.col("first"), F.lit(False)).cast("int")
    return own_share.join(dealt, ["digest", "share"], "left").select("id", "part", (F.col("failed") + 16 * later).alias("failed"))


def filter_interactions(failures: DataFrame, outcomes: dict[str, str], letters: str = "ABCDE") -> DataFrame:
    """What every filter removes in every order of the filters, for each part of a corpus.

    ``failures`` has ``part`` and ``failed`` as ``failed_filters`` returns
    them, with a bit for each of ``letters``.  ``outcomes`` names further
    counts of removed documents and the boolean columns that mark them; null
    counts as false.  Returns a row per part, ``filter_order`` and ``step``:

    - ``kept``: documents left after the step; ``removed``: removed by it;
    - ``redundant``: documents that fail its filter but were removed before;
    - ``unique_fails``: documents that fail its filter only;
    - ``shapley``: what the filter removes, summed over all orders.

    The documents are counted once, by part and failed filters.  From these
    counts follows what each coalition of filters removes, and the difference
    of two coalitions is a step.  The potential of a coalition is what it
    removes plus the potentials of the coalitions with one filter less, over
    its size; a filter's Shapley value is the potential of all filters less
    that of all others.  Potentials are kept times the number of orders, which
    makes them whole numbers.  No failures give no rows.
    """
    bits = {letter: 1 << k for k, letter in enumerate(letters)}
    everyone, orders = 2 ** len(letters) - 1, factorial(len(letters))
    marks = {"removed": F.lit(True)} | {name: F.coalesce(F.col(c), F.lit(False)) for name, c in outcomes.items()}
    counted = failures.groupBy("part", "failed").agg(*(F.count_if(mark).alias(name) for name, mark in marks.items()))

    def by_coalition(name: str) -> F.Column:
        hit = (F.when(F.col("failed").bitwiseAND(c) != 0, F.col(name)).otherwise(0) for c in range(everyone + 1))
        return F.array(*map(F.sum, hit)).alias(name)

    games = counted.groupBy("part").agg(F.sum("removed").alias("documents"), *map(by_coalition, marks))
    smaller = " + ".join(f"if(c & {bit} != 0, p[c - {bit}], 0L)" for bit in bits.values())
    potentials = games.withColumn(
        "potential",
        F.expr(
            f"aggregate(sequence(1, {everyone}), array(0L), "
            f"(p, c) -> concat(p, array(({orders}L * removed[c] + {smaller}) div bit_count(c))))"
        ),
    )
    steps = (
        potentials.withColumn("filter_order", F.explode(F.lit(["".join(p) for p in permutations(letters)])))
        .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(letters)))))
        .withColumn("own", _bit_sum(bits, lambda place: place == F.col("step")))
        .withColumn("before", _bit_sum(bits, lambda place: place < F.col("step")))
        .withColumn("after", F.col("own") + F.col("before"))
    )

    def value(game: str, coalition: F.Column) -> F.Column:
        return F.get(game, coalition)

    own, others = F.col("own"), everyone - F.col("own")
    gained = {name: value(name, F.col("after")) - value(name, F.col("before")) for name in marks}
    return steps.select(
        "part",
        "filter_order",
        "step",
        (F.col("documents") - value("removed", F.col("after"))).alias("kept"),
        gained.pop("removed").alias("removed"),
        (value("removed", own) - value("removed", F.col("after")) + value("removed", F.col("before"))).alias("redundant"),
        (value("removed", F.lit(everyone)) - value("removed", others)).alias("unique_fails"),
        *(count.alias(name) for name, count in gained.items()),
        (value("potential", F.lit(everyone)) - value("potential", others)).alias("shapley"),
    )


def _bit_sum(bits: dict[str, int], chosen) -> F.Column:
    """The sum of the bits of the filters whose place in the order is chosen."""
    total = F.lit(0)
    for letter, bit in bits.items():
        total = total + F.when(chosen(F.instr("filter_order", letter)), bit).otherwise(0)
    return total
