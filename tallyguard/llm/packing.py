"""Packing of documents into token sequences of fixed capacity."""

from __future__ import annotations

import struct
import zlib
from bisect import bisect_left, insort
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyguard.llm.bpe import in_blocks
from tallyguard.llm.memory import giving_back, use_one_core
from tallyguard.llm.scratch import Scratch

#: Groups of equal cardinality into which the lengths of large pieces are rounded.
GROUPS = 100

#: Pieces longer than this share of a sequence are large.
LARGE_SHARE = 1 / 3

#: Bytes of distinct words, and of their ids, that a task remembers at once; and words that it encodes at once.
REMEMBERED_BYTES, WORDS_AT_ONCE = 14_000_000, 20_000

#: Marks that often end a word and that the tokenizer parts from it.
CLOSING = (b",", b".")

#: Parts in which the pieces of one length are numbered, so that a frequent length is no single task's work.
NUMBERING_PARTS = 1024

PIECE_SCHEMA = "piece int, start long, length long, ids_crc32 long"


def _cut(tokenizer_json: str, capacity: int, end_id: int) -> Callable:
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from tokenizers import Tokenizer

        use_one_core()
        tokenizer = Tokenizer.from_str(tokenizer_json)
        special = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
        end = struct.pack("<I", end_id)
        merges = tokenizer.model.tokenize
        known: dict[bytes, bytes] = {}
        remembered = 0

        def packed(ids: list[int]) -> bytes:
            return struct.pack(f"<{len(ids)}I", *ids)

        closing = {mark: packed([t.id for t in merges(mark.decode())]) for mark in CLOSING}

        for batch in batches:
            ids_of = iter(batch["id"])
            rows = []
            for some in in_blocks([text or "" for text in batch["text"]]):
                # The tokenizer lower-cases texts and never joins across white space, so each word is encoded once.
                # Only texts that spell a special token are encoded whole, as its case and place matter.
                whole = [any(token in text for token in special) for text in some]
                split = [[] if w else text.encode("utf-8", "replace").lower().split() for text, w in zip(some, whole)]
                if remembered > REMEMBERED_BYTES:
                    known.clear()
                    remembered = 0
                new = set().union(*split).difference(known)
                # Words of the letters a-z reach the merges as they are, and a comma or full stop is a word of its own.
                closed = [word for word in new if word.endswith(CLOSING) and word[:-1].isalpha()]
                plain = {word for word in new if word.isalpha()}.union(word[:-1] for word in closed).difference(known)
                known.update((word, packed([t.id for t in merges(word.decode())])) for word in plain)
                known.update([(word, known[word[:-1]] + closing[word[-1:]]) for word in closed])
                other = list(new.difference(plain, closed))
                tokenizer.encode_special_tokens = True  # lower-cased words spell none
                for first in range(0, len(other), WORDS_AT_ONCE):
                    words = other[first : first + WORDS_AT_ONCE]
                    encoded = tokenizer.encode_batch_fast([word.decode() for word in words], add_special_tokens=False)
                    known.update(zip(words, (packed(e.ids) for e in encoded)))
                remembered += sum(len(word) + len(known[word]) for word in new | plain)
                tokenizer.encode_special_tokens = False
                for text, words, w in zip(some, split, whole):
                    own = [packed(tokenizer.encode(text, add_special_tokens=False).ids)] if w else map(known.__getitem__, words)
                    ids, doc = b"".join([*own, end]), next(ids_of)
                    for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                        part = ids[at : at + 4 * capacity]
                        rows.append((doc, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            yield pd.DataFrame(rows, columns=["id", "piece", "start", "length", "ids_crc32"])

    return giving_back(cut)


class _Plan:
    """Kinds of sequences, each with its number of copies, free room and filled slots.

    Everything is counted by length, so the plan's size depends on the number
    of distinct lengths, never on the number of documents.
    """

    def __init__(self):
        self.kinds: list[tuple[int, list[int]]] = []  # copies, lengths
        self.room: dict[int, list[int]] = {}  # kinds by free room
        self.rooms: list[int] = []

    def add(self, copies: int, lengths: list[int], room: int) -> None:
        if room not in self.room:
            self.room[room] = []
            insort(self.rooms, room)
        self.room[room].append(len(self.kinds))
        self.kinds.append((copies, lengths))

    def fill(self, length: int, count: int, capacity: int) -> None:
        """Put pieces of one length into the sequences with the least room for them, or into new ones."""
        while count:
            at = bisect_left(self.rooms, length)
            if at == len(self.rooms):
                each = capacity // length
                if count >= each:
                    self.add(count // each, [length] * each, capacity - each * length)
                    count %= each
                else:
                    self.add(1, [length] * count, capacity - count * length)
                    count = 0
                continue
            room = self.rooms[at]
            kind = self.room[room].pop()
            if not self.room[room]:
                del self.room[room], self.rooms[at]
            copies, lengths = self.kinds[kind]
            each = min(room // length, count)
            filled = min(copies, count // each)
            self.kinds[kind] = (filled, lengths + [length] * each)
            new_room = room - each * length
            if new_room not in self.room:
                self.room[new_room] = []
                insort(self.rooms, new_room)
            self.room[new_room].append(kind)
            if copies > filled:
                self.add(copies - filled, lengths, room)
            count -= filled * each


def _best_configuration(sizes: list[int], counts: list[int], capacity: int) -> list[int]:
    """The multiset of rounded sizes, within the remaining counts, that fills a sequence best (largest sizes first on ties)."""
    best = np.zeros(capacity + 1, np.int64)  # best fill for each capacity
    taken = []
    for size, count in zip(sizes, counts):
        used = np.zeros(capacity + 1, np.int32)
        for _ in range(min(count, capacity // size)):
            shifted = np.full(capacity + 1, -1, np.int64)
            shifted[size:] = best[:-size] + size
            use = np.concatenate((np.zeros(size, np.int32), used[:-size])) + 1
            better = shifted > best
            if not better.any():
                break
            best, used = np.where(better, shifted, best), np.where(better, use, used)
        taken.append(used)
    out, left = [0] * len(sizes), int(capacity)
    for k in range(len(sizes) - 1, -1, -1):
        out[k] = int(taken[k][left])
        left -= out[k] * sizes[k]
    return out


def plan_sequences(lengths: dict[int, int], capacity: int) -> list[tuple[int, list[int]]]:
    """Kinds of sequences as (copies, lengths in order) that hold all pieces, given how many have each length.

    Lengths above a third of the capacity are sorted and dealt into groups of
    equal cardinality, and count as the largest of their group.  The fullest
    configuration of these few sizes is repeated while its pieces last, and so
    on.  Then the actual pieces take the slots, and the smaller pieces,
    largest first, fill the sequences with the least sufficient room.
    """
    plan = _Plan()
    if lengths.get(capacity):
        plan.add(lengths[capacity], [capacity], 0)
    large = sorted(((n, c) for n, c in lengths.items() if capacity * LARGE_SHARE < n < capacity), reverse=True)
    total = sum(c for _, c in large)
    groups: list[list[list[int]]] = []  # runs of (length, count), largest first
    seen = 0
    for n, c in large:
        while c:
            group = seen * GROUPS // total
            bound = -((-(group + 1) * total) // GROUPS)
            now = min(c, max(1, bound - seen))
            while len(groups) <= group:
                groups.append([])
            groups[group].append([n, now])
            seen, c = seen + now, c - now
    groups = [g for g in groups if g]
    sizes, counts = [g[0][0] for g in groups], [sum(c for _, c in g) for g in groups]
    while any(counts):
        uses = _best_configuration(sizes, counts, capacity)
        copies = min(count // use for count, use in zip(counts, uses) if use)
        counts = [count - copies * use for count, use in zip(counts, uses)]
        while copies:
            # The longest stretch of copies whose slots all take pieces of unchanged lengths.
            stretch, taken = copies, []
            for group, use in zip(groups, uses):
                if use:
                    stretch = min(stretch, max(1, group[0][1] // use))
            for group, use in zip(groups, uses):
                need = use * stretch
                while need:
                    now = min(need, group[0][1])
                    taken.append((group[0][0], now))
                    group[0][1] -= now
                    need -= now
                    if not group[0][1]:
                        group.pop(0)
            filled = [n for n, c in taken for _ in range(c // stretch)]
            plan.add(stretch, filled, capacity - sum(filled))
            copies -= stretch
    for n in sorted((n for n in lengths if n <= capacity * LARGE_SHARE), reverse=True):
        plan.fill(n, lengths[n], capacity)
    return plan.kinds


def pack_documents(
    docs: DataFrame,
    tokenizer_json: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = 2048,
    end_id: int = 0,
) -> DataFrame:
    """Cut documents into pieces of at most ``capacity`` tokens and place them in few sequences.

    ``tokenizer_json`` is the content of a tokenizers file.  A document is its
    ids and ``end_id``, so null and empty texts are one token; only longer ones
    are cut.  Returns a row per piece: the id column, ``piece`` (from 0),
    ``start`` (ids of the document before it), ``length``, ``ids_crc32`` (of its
    ids as little-endian 32-bit integers), ``sequence_id`` and ``offset`` in it.
    Rows that repeat an id are documents of their own.

    The placement is planned on the counts of the lengths alone.  The pieces
    of each length are numbered in parallel, and the numbers pick their slots.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "packing")
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    pieces = scratch.keep(
        texts.mapInPandas(_cut(tokenizer_json, capacity, end_id), f"id {id_type}, {PIECE_SCHEMA}").withColumn(
            "part", F.pmod(F.xxhash64("id", "piece"), F.lit(NUMBERING_PARTS)).cast("int")
        )
    )
    counted = pieces.groupBy("length").count().collect()  # a row per length at most
    slots, first_sequence = [], 0
    used: dict[int, int] = {}
    for copies, filled in plan_sequences({r["length"]: r["count"] for r in counted}, capacity):
        offset = 0
        for n in filled:
            slots.append((n, used.get(n, 0), copies, first_sequence, offset))
            used[n] = used.get(n, 0) + copies
            offset += n
        first_sequence += copies
    plan = pd.DataFrame(slots, columns=["length", "first", "copies", "sequence", "offset"]).astype("int64")
    plan = plan.sort_values(["length", "first"], ignore_index=True)

    by_part = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = by_part.select(
        "length", "part", F.expr("coalesce(sum(n) over (partition by length order by part rows between unbounded preceding and 1 preceding), 0)").alias("before")
    )
    numbered = (
        pieces.withColumn("within", F.expr("row_number() over (partition by length, part order by id, piece) - 1"))
        .join(before, ["length", "part"])
        .withColumn("number", F.col("before") + F.col("within"))
        .select("id", "piece", "start", "length", "ids_crc32", "number")
    )

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys = (plan["length"].to_numpy() << 48) + plan["first"].to_numpy()
        for batch in batches:
            number = batch.pop("number").to_numpy()
            at = np.searchsorted(keys, (batch["length"].to_numpy() << 48) + number, side="right") - 1
            slot = plan.iloc[at]
            sequence = slot["sequence"].to_numpy() + number - slot["first"].to_numpy()
            yield batch.assign(sequence_id=sequence, offset=slot["offset"].to_numpy())

    placed = numbered.mapInPandas(place, f"id {id_type}, {PIECE_SCHEMA}, sequence_id long, offset long")
    return placed.withColumnRenamed("id", id_col)
