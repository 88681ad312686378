"""Repeated passages: runs of consecutive words that an earlier document, or an earlier place, already has."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import accumulate
from zlib import crc32

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyguard.llm.bpe import in_blocks
from tallyguard.llm.memory import giving_back
from tallyguard.llm.scratch import Scratch

MIN_WORDS = 15

#: Sentences of more than MAX_WORDS words are cut into parts of at most CUT_WINDOW words.  Two places with the same
#: 50 words then have enough parts in common, wherever sentences begin and end around them.
MAX_WORDS, CUT_WINDOW = 11, 7

_SENTENCE = re.compile(r"[^.!?\n]*(?:[.!?](?!\s)[^.!?\n]*)*(?:[.!?]+|\n|$)")
_WORD = re.compile(r"\S+")


def sentences(text: str) -> list[tuple[int, int]]:
    """Starts and ends of the sentences of a text; they end at a line's end or at . ! ? before white space."""
    return [(m.start(), m.end()) for m in _SENTENCE.finditer(text) if not m[0].isspace() and m[0]]


def _cuts(words: list[str]) -> list[int]:
    """The first word with the smallest hash in each window: places that depend only on the words around them."""
    hashes = [crc32(w.encode("utf-8", "surrogatepass")) for w in words]
    cuts, at = [], -1
    for end in range(CUT_WINDOW, len(hashes) + 1):
        if at < end - CUT_WINDOW:
            window = hashes[end - CUT_WINDOW : end]
            at = end - CUT_WINDOW + window.index(min(window))
        elif hashes[end - 1] < hashes[at]:
            at = end - 1
        else:
            continue
        cuts.append(at)
    return cuts


def _parts(text: str) -> tuple[list[str], list[tuple[int, int, int]]]:
    """The words of a text, and for each part its sentence and the words and characters up to its end."""
    words: list[str] = []
    parts = []
    for sentence, (start, end) in enumerate(sentences(text)):
        own = text[start:end].split()
        if len(own) > MAX_WORDS:
            ends = [m.end() for m in _WORD.finditer(text, start, end)]
            parts += [(sentence, len(words) + k, ends[k - 1]) for k in _cuts(own) if k]
        words += own
        parts.append((sentence, len(words), end))
    return words, parts


def spans(text: str) -> list[tuple[int, int, int, int, int]]:
    """Digests of the shortest long enough runs from each part and up to each part, so that they reach both ends of a passage.

    With each digest come the run's characters and its first and last sentence.
    The white space before a part belongs to it, so the runs of neighbouring parts touch.
    """
    words, parts = _parts(text)
    begins = [(0, 0), *((word, char) for _, word, char in parts)]
    runs, first, before = [], 0, -1
    for last, (_, to_word, _) in enumerate(parts):
        if to_word < MIN_WORDS:
            continue
        while to_word - begins[first + 1][0] >= MIN_WORDS:
            first += 1
        # Runs from the parts after the last start are long enough for the first time here.
        runs += [(k, last) for k in range(min(before + 1, first), first + 1)]
        before = first
    out = []
    joined, starts = " ".join(words), [0, *accumulate(len(word) + 1 for word in words)]
    for first, last in runs:
        (from_word, from_char), (last_sentence, to_word, to_char) = begins[first], parts[last]
        run = joined[starts[from_word] : starts[to_word] - 1].encode("utf-8", "surrogatepass")
        digest = int.from_bytes(hashlib.blake2b(run, digest_size=8).digest(), "little", signed=True)
        out.append((digest, from_char, to_char, parts[first][0], last_sentence))
    return out


@giving_back
def _hash_spans(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The runs of each text: a digest, and two longs that hold the run's start and end, and its first and last sentence."""
    for batch in batches:
        ids = iter(batch["id"])
        for some in in_blocks([text or "" for text in batch["text"]], 500_000):
            rows = [(i, d, a << 32 | b, c << 32 | e) for text, i in zip(some, ids) for d, a, b, c, e in spans(text)]
            yield pd.DataFrame(rows, columns=["id", "digest", "run", "sentences"])


_UNPACKED = (
    "int(run >> 32) AS start",
    "int(run & 4294967295) AS end",
    "int(sentences >> 32) AS first",
    "int(sentences & 4294967295) AS last",
)


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The passages of each document that stand earlier in the corpus.

    A passage is a run of 15 or more words made of whole sentences or of parts
    of long ones.  Any 50 words that two places have in common, with the same
    line breaks, hold such a run; other white space does not matter.  The
    earliest place is the one with the smallest id, then the first in the text.
    Returns a row per run of repeated parts: the id column, ``first_sentence``
    and ``last_sentence`` that it touches (from 0), ``source_id`` (a document
    that has it earlier), and its ``start`` and ``end`` (code points, end
    exclusive).  Documents without such passages have no row; null and empty
    texts have none.  Rows without an id are left out.  Rows that repeat an id
    and text count once.
    """
    scratch = Scratch(docs.sparkSession, "passages")
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text")).where("id is not null")
    id_type = texts.schema["id"].dataType.simpleString()
    hashed = scratch.keep(texts.mapInPandas(_hash_spans, f"id {id_type}, digest long, run long, sentences long"))
    # Most runs are unique. Each step is written first, so that Spark can split a frequent passage in the joins.
    again = scratch.keep(hashed.groupBy("digest").agg(F.count("*").alias("n")).where("n > 1").select("digest"))
    repeated = scratch.keep(hashed.join(again, "digest", "left_semi"))
    scratch.drop(hashed)
    place = F.struct("id", "run")
    sources = scratch.keep(repeated.groupBy("digest").agg(F.min(place).alias("source")))
    covered = repeated.join(sources, "digest").where(place > F.col("source"))
    limits = [F.max("end").alias("end"), F.min("first").alias("first"), F.max("last").alias("last")]
    runs = (
        covered.select("id", "source", *(F.expr(e) for e in _UNPACKED))
        .groupBy("id", "start")
        .agg(*limits, F.min("source.id").alias("source_id"))
    )
    so_far = Window.partitionBy("id").orderBy("start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy("id").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    apart = runs.withColumn("apart", F.coalesce(F.col("start") > F.max("end").over(before), F.lit(True)).cast("int"))
    joined = apart.withColumn("run", F.sum("apart").over(so_far)).groupBy("id", "run")
    return joined.agg(F.min("start").alias("start"), *limits, F.min("source_id").alias("source_id")).select(
        F.col("id").alias(id_col),
        F.col("first").alias("first_sentence"),
        F.col("last").alias("last_sentence"),
        "source_id",
        "start",
        "end",
    )


def without_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", passages_col: str | None = None) -> DataFrame:
    """The documents without the passages that ``repeated_passages`` finds; all columns and rows stay.

    ``passages_col`` names a further column for what was removed: an array of
    the found passages in order, empty where a text stays whole.
    """
    passage = F.struct("start", "end", "first_sentence", "last_sentence", "source_id")
    found = repeated_passages(docs, id_col, text_col).groupBy(F.col(f"`{id_col}`").alias("id")).agg(
        F.array_sort(F.collect_list(passage)).alias("runs")
    )

    @F.pandas_udf("string")
    def strip(text: pd.Series, runs: pd.Series) -> pd.Series:
        out = []
        for whole, cut in zip(text, runs):
            if cut is None or whole is None:
                out.append(whole)
                continue
            kept, at = [], 0
            for run in cut:
                kept.append(whole[at : run["start"]])
                at = run["end"]
            out.append("".join([*kept, whole[at:]]))
        return pd.Series(out, dtype=object)

    # The row travels as one column, so that its names clash with none of these.
    joined = docs.select(F.struct("*").alias("row")).join(found, F.col(f"row.`{id_col}`") == F.col("id"), "left")
    own = {c: F.col(f"row.`{c}`") for c in docs.columns}
    cuts = F.transform("runs", lambda run: F.struct(run["start"].alias("start"), run["end"].alias("end")))
    out = own | {text_col: strip(own[text_col], cuts)}
    if passages_col:
        out[passages_col] = F.coalesce("runs", F.array().cast(found.schema["runs"].dataType))
    return joined.select(*(value.alias(c) for c, value in out.items()))
