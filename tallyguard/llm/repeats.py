"""Repeated bytes: every part of a text whose bytes also stand elsewhere, found by prefix doubling."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyguard.llm.scratch import Scratch
from tallyguard.llm.words import mix, part_sums

#: Bytes of texts that a task hashes at once. Longer texts are hashed in overlapping slices.
SLICE = 1 << 18

_HIGH, _LOW = np.uint64(0xFFFFFFFF00000000), np.uint64(0xFFFFFFFF)

#: A run is its first position and, in the low bits, how many positions follow it.
_RUN_BITS = 16


def _slices(batch: pd.DataFrame, length: int) -> Iterator[tuple[list[tuple[int, int]], list[bytes]]]:
    """The texts of a batch in blocks of about SLICE bytes: a key and start for each slice, and the slices."""
    owners, parts, size = [], [], 0
    for key, text in zip(batch["key"].tolist(), batch["text"]):
        data = (text or "").encode("utf-8", "surrogatepass")
        for start in range(0, len(data) - length + 1, SLICE):
            owners.append((key, start))
            parts.append(data[start : start + SLICE + length - 1])
            size += len(parts[-1])
            if size >= SLICE:
                yield owners, parts
                owners, parts, size = [], [], 0
    if parts:
        yield owners, parts


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least value of every window."""
    padded = np.concatenate((values, np.full(-len(values) % width, np.iinfo(np.uint64).max, np.uint64))).reshape(-1, width)
    ahead = np.minimum.accumulate(padded, axis=1).ravel()
    back = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[: len(values) - width + 1], ahead[width - 1 : len(values)])


def _runs(parts: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring positions that share a sample: part, first and last position in it, and two ranks.

    Each string of ``length`` bytes chooses the string of half its length
    with the smallest hash in it, so equal strings choose the same one.  The
    first rank stands for the chosen string, the second for all bytes that
    the strings of the run cover.
    """
    sizes = np.array([len(part) for part in parts])
    ends = np.cumsum(sizes)
    raw = np.frombuffer(b"".join(parts), np.uint8)
    half, n = length // 2, len(raw) - length + 1
    sums, factors = part_sums(raw)
    halves = (sums[half:] - sums[:-half]) * factors[: len(raw) - half + 1]
    chosen = (_least((halves & _HIGH) | np.arange(len(halves), dtype=np.uint64), length - half + 1) & _LOW).astype(np.int64)
    changes = np.ones(n + 1, bool)
    changes[1:n] = chosen[1:] != chosen[:-1]
    inside = np.arange(n) + length <= np.repeat(ends, sizes)[:n]
    edge = np.zeros(n + 2, bool)
    edge[1:-1] = inside
    first = np.flatnonzero(inside & (changes[:-1] | ~edge[:-2]))
    last = np.flatnonzero(inside & (changes[1:] | ~edge[2:]))
    part = np.searchsorted(ends, first, side="right")
    start = (ends - sizes)[part]
    return part, first - start, last - start, mix(halves[chosen[first]]), mix((sums[last + length] - sums[first]) * factors[first])


def _position_ranks(data: bytes, runs: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The positions of some runs, and their ranks past the threshold: from those of both halves of their strings."""
    first, more = runs >> _RUN_BITS, runs & ((1 << _RUN_BITS) - 1)
    positions = np.repeat(first - np.cumsum(more + 1) + more + 1, more + 1) + np.arange((more + 1).sum())
    half = length // 2
    sums, factors = part_sums(np.frombuffer(data, np.uint8))
    front, back = ((sums[positions + at + size] - sums[positions + at]) * factors[positions + at] for at, size in ((0, half), (half, length - half)))
    return positions, mix(mix(front) + np.uint64(3) * back)


def _merge(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join overlapping and touching spans."""
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], np.maximum.accumulate(ends[order])
    apart = np.flatnonzero(starts[1:] > ends[:-1])
    return starts[np.concatenate(([0], apart + 1))], ends[np.concatenate((apart, [len(ends) - 1]))]


def _repeated_spans(texts: DataFrame, length: int, scratch: Scratch) -> DataFrame:
    """The merged repeated spans of each text with any, by its key."""

    def sample(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for owners, parts in _slices(batch, length):
                part, first, last, seed, span = _runs(parts, length)
                keys, starts = np.array(owners, np.int64).T
                run = ((first + starts[part]) << _RUN_BITS) + last - first
                yield pd.DataFrame({"key": keys[part], "run": run, "seed": seed.view(np.int64), "span": span.view(np.int64)})

    def expand(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for key, text, runs in zip(batch["key"].tolist(), batch["text"], batch["runs"]):
                positions, ranks = _position_ranks(text.encode("utf-8", "surrogatepass"), np.sort(runs), length)
                yield pd.DataFrame({"key": key, "run": positions << _RUN_BITS, "rank": ranks.view(np.int64)})

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            merged = []
            for runs in batch["runs"]:
                first = runs >> _RUN_BITS
                merged.append(_merge(first, first + (runs & ((1 << _RUN_BITS) - 1)) + length))
            yield pd.DataFrame({"key": batch["key"], "starts": [m[0] for m in merged], "ends": [m[1] for m in merged]})

    runs = scratch.keep(texts.mapInPandas(sample, "key long, run long, seed long, span long"))
    classes = scratch.keep(runs.groupBy("seed", "span").agg(F.count("*").alias("runs")))
    seeds = classes.groupBy("seed").agg(F.count("*").alias("spans"), F.sum("runs").alias("all")).where("all > 1")
    going = scratch.keep(classes.join(seeds, "seed").select("seed", "span", "runs", "spans"))
    scratch.drop(classes)
    found = scratch.keep(runs.join(going, ["seed", "span"]))
    scratch.drop(runs)
    # One run of each kind goes on for those that share the sample but not the bytes around it.
    open_runs = found.where("spans > 1").groupBy("seed", "span").agg(F.min(F.struct("key", "run")).alias("one")).select("one.*")
    by_text = scratch.keep(open_runs.groupBy("key").agg(F.collect_list("run").alias("runs")))
    positions = scratch.keep(texts.join(by_text, "key").mapInPandas(expand, "key long, run long, rank long"))
    again = positions.groupBy("rank").agg(F.count("*").alias("n")).where("n > 1").select("rank")
    repeated = scratch.keep(positions.join(again, "rank", "left_semi").select("key", "run"))
    scratch.drop(positions)
    spans = found.where("runs > 1").select("key", "run").union(repeated).groupBy("key").agg(F.collect_list("run").alias("runs"))
    return scratch.keep(spans.mapInPandas(merge, "key long, starts array<long>, ends array<long>"))


def without_repeated_bytes(docs: DataFrame, length: int = 200, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Texts without the bytes that are covered by a string of ``length`` bytes which starts anywhere else too.

    Texts are taken as UTF-8, and a null one as empty.  The other place may be
    in the same text, and the two may overlap; all of them go, the first one
    too.  Returns a row per input row: the id column, ``n_bytes``, ``kept``
    (the remaining bytes, which may cut a character), and ``starts`` and
    ``ends`` of the removed runs (bytes, end exclusive).  Rows that repeat an
    id and text are texts of their own, so all of such a text goes if it is
    long enough.

    The strings are ranked by prefix doubling: from the ranks of strings of
    half the length, each position that still has company gets the rank of
    the pair at that offset.  To begin with, half strings are ranked at
    sampled positions only, and each stands for the run of positions whose
    strings choose it.  A run whose sample is unique is done, and so is one
    whose strings all stand elsewhere with the same bytes around them.  Only
    runs at the edges of repeated text are taken apart into positions.  Ranks
    and texts are told apart by 64-bit hashes.
    """
    scratch = Scratch(docs.sparkSession, "repeats")
    own_id, text = F.col(f"`{id_col}`"), F.col(f"`{text_col}`")
    rows = docs.select(own_id.alias("id"), text.alias("text"), F.xxhash64(own_id, text).alias("key"))
    spans = _repeated_spans(rows.select("key", "text").where(F.octet_length("text") >= length), length, scratch)

    def strip(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for text, starts, ends in zip(batch.pop("text"), batch["starts"], batch["ends"]):
                data = (text or "").encode("utf-8", "surrogatepass")
                kept = data if starts is None else b"".join([data[a:b] for a, b in zip([0, *ends.tolist()], [*starts.tolist(), len(data)])])
                out.append((len(data), kept))
            texts = pd.DataFrame(out, columns=["n_bytes", "kept"], index=batch.index)
            yield pd.concat([batch[["id"]], texts, batch[["starts", "ends"]]], axis=1)

    schema = f"id {rows.schema['id'].dataType.simpleString()}, n_bytes long, kept binary, starts array<long>, ends array<long>"
    found = rows.join(spans, "key", "left").select("id", "text", "starts", "ends").mapInPandas(strip, schema)
    none = F.array().cast("array<long>")
    return found.select(F.col("id").alias(id_col), "n_bytes", "kept", *(F.coalesce(c, none).alias(c) for c in ("starts", "ends")))
