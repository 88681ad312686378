"""Near-duplicate documents by b-bit minhash signatures and a multi-index Hamming join."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyguard.llm.blocks import pair_blocks
from tallyguard.llm.components import connected_components
from tallyguard.llm.memory import giving_back
from tallyguard.llm.scratch import Scratch
from tallyguard.llm.words import SPACE, mix, word_hashes

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75

#: A signature has CHUNKS chunks of CHUNK_SYMBOLS symbols of SYMBOL_BITS bits; each chunk is one long.
CHUNKS, CHUNK_SYMBOLS, SYMBOL_BITS = 11, 4, 14
_SYMBOL = (1 << SYMBOL_BITS) - 1

#: Sets under one key that are compared in one task at a time, and the shingles that they may hold together.
BLOCK_SETS, BLOCK_SHINGLES = 400, 400_000

_rng = np.random.default_rng(7)
_XORS = _rng.integers(0, 1 << 63, (CHUNKS * CHUNK_SYMBOLS, 1), dtype=np.uint64)
_FACTORS = _rng.integers(0, 1 << 63, (CHUNKS * CHUNK_SYMBOLS, 1), dtype=np.uint64) | np.uint64(1)
_PLACES = _rng.integers(0, 1 << 63, SHINGLE_WORDS, dtype=np.uint64) | np.uint64(1)


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the word shingles of a whole text.

    Words are runs of anything but ASCII white space, with A-Z lower-cased.  A
    text of fewer words than a shingle is one shingle; one without words has none.
    """
    words, _, _ = word_hashes((text or "").encode("utf-8", "surrogatepass").lower(), SPACE)
    n = len(words)
    if not n:
        return words
    if n < SHINGLE_WORDS:
        return mix((words * _PLACES[:n]).sum(keepdims=True, dtype=np.uint64) + np.uint64(n))
    last = n - SHINGLE_WORDS + 1
    return np.unique(mix(sum(words[k : last + k] * _PLACES[k] for k in range(SHINGLE_WORDS))))


def signature(hashes: np.ndarray) -> np.ndarray:
    """The low bits of the minimum under each permutation, packed into one value per chunk."""
    least = np.full(len(_XORS), np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(hashes), 4096):
        np.minimum(least, ((hashes[at : at + 4096] ^ _XORS) * _FACTORS).min(axis=1), out=least)
    symbols = (least & np.uint64(_SYMBOL)).reshape(CHUNKS, CHUNK_SYMBOLS)
    return (symbols << np.arange(0, SYMBOL_BITS * CHUNK_SYMBOLS, SYMBOL_BITS, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)


@giving_back
def _sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for text in batch["text"]:
            own = shingles(text)
            key = hashlib.blake2b(own.tobytes(), digest_size=16).digest()
            rows.append((len(own), key, *(signature(own).astype(np.int64) if len(own) else [0] * CHUNKS)))
        yield pd.concat([batch[["id"]], pd.DataFrame(rows, columns=["n_shingles", "set_key", *_CHUNK_NAMES])], axis=1)


_CHUNK_NAMES = [f"chunk{c}" for c in range(CHUNKS)]


@giving_back
def _list_shingles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"node": batch["id"], "shingles": [shingles(t).view(np.int64) for t in batch["text"]]})


def _join_keys() -> Column:
    """The keys of a signature: every chunk without each of its symbols in turn.

    Two signatures that differ in fewer than 2 * CHUNKS symbols have a chunk
    with one difference at most, so they share the key that leaves it out.
    """
    return F.array(
        *(
            F.xxhash64(F.lit(c * CHUNK_SYMBOLS + j), F.col(name).bitwiseAND(F.lit(~(_SYMBOL << (SYMBOL_BITS * j)))))
            for c, name in enumerate(_CHUNK_NAMES)
            for j in range(CHUNK_SYMBOLS)
        )
    )


def _join_components(members: pd.DataFrame) -> pd.DataFrame:
    """Links between the components of the sets under one key: enough to join all that have any.

    Each set is compared with all others at once, except those that one fixed
    set of the largest component already reaches: of any two similar sets,
    either one is compared or both end up in the component of that set.
    """
    nodes = members["node"].to_numpy()
    _, groups = np.unique(members["component"].to_numpy(), return_inverse=True)
    sizes = members["shingles"].map(len).to_numpy()
    _, codes = np.unique(np.concatenate(members["shingles"].to_list()), return_inverse=True)
    starts = np.cumsum(sizes) - sizes
    own = np.zeros(codes.max() + 1, np.int16)
    counts = np.bincount(groups)
    anchor = (groups == counts.argmax()).argmax()
    found = []
    for k in np.argsort(counts[groups], kind="stable"):
        if groups[k] == groups[anchor]:
            continue
        mine = codes[starts[k] : starts[k] + sizes[k]]
        own[mine] = 1
        common = np.add.reduceat(own[codes], starts, dtype=np.int32)
        own[mine] = 0
        linked = np.flatnonzero((100 * common >= SIMILARITY_PERCENT * (sizes + sizes[k] - common)) & (groups != groups[k]))
        for other in linked:
            if groups[other] != groups[k]:
                found.append((nodes[k], nodes[other]))
                groups[groups == groups[other]] = groups[k]
    return pd.DataFrame(found, columns=["a", "b"])


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    left, right = sets.toDF("a", "a_shingles"), sets.toDF("b", "b_shingles")
    both = F.size(F.array_intersect("a_shingles", "b_shingles"))
    union = F.size("a_shingles") + F.size("b_shingles") - both
    return pairs.join(left, "a").join(right, "b").where(100 * both >= SIMILARITY_PERCENT * union).select("a", "b")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents linked by a Jaccard similarity of 0.75 or more of their 5-word shingles.

    Returns a row per input row: the id column, ``n_shingles``, ``component_id``
    (the smallest id that links reach) and ``kept`` (true for that document).
    Null, empty and blank texts have no shingles and link with nothing.  Rows
    that repeat an id count as one document with all their texts.  A row
    without an id links with nothing, has a null component and is kept.

    Equal shingle sets are joined first, so only distinct sets are compared.
    Signatures that differ in few symbols share a key.  First each set is
    compared with the smallest id of each of its keys, which joins large
    groups of copies in as many comparisons as they have rows.  Then the sets
    under a common key are compared where they are still in different groups,
    in blocks, and only links that join groups are kept.  Keys with the same
    sets are compared once.  Every link is confirmed on the full sets.

    Two sets at the similarity of 0.75 have no key in common with a probability
    of 4e-7.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "minhash")
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    chunk_types = ", ".join(f"{name} long" for name in _CHUNK_NAMES)
    signed = scratch.keep(texts.mapInPandas(_sign, f"id {id_type}, n_shingles long, set_key binary, {chunk_types}"))

    sized = signed.where("n_shingles > 0 and id is not null")
    nodes = scratch.keep(
        sized.groupBy("set_key").agg(
            F.min("id").alias("node"),
            F.min("n_shingles").alias("n_shingles"),
            *(F.min(name).alias(name) for name in _CHUNK_NAMES),
        )
    )
    keys = nodes.select("node", F.explode(_join_keys()).alias("key"))
    met = keys.groupBy("key").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first < last")
    shared = scratch.keep(keys.join(met.select("key", "first"), "key"))
    sets = scratch.keep(
        texts.join(shared.select(F.col("node").alias("id")).distinct(), "id", "left_semi").mapInPandas(
            _list_shingles, f"node {id_type}, shingles array<long>"
        )
    )

    to_first = shared.where("first < node").select(F.col("first").alias("a"), F.col("node").alias("b")).distinct()
    links = scratch.keep(_verified(to_first, sets))
    grouped = connected_components(links, scratch)

    placed = shared.join(grouped, "node", "left").withColumn("component", F.coalesce("component", "node"))
    # Sets that share several keys are compared under one of them: equal checksums tell equal members.
    members_of = [F.count("*").alias("sets"), F.sum("n_shingles").alias("size"), *(F.bit_xor(F.xxhash64(F.lit(k), "node")).alias(f"check{k}") for k in (0, 1))]
    apart = (
        placed.join(nodes.select("node", "n_shingles"), "node")
        .groupBy("key")
        .agg(F.min("component").alias("low"), F.max("component").alias("high"), *members_of)
        .where("low < high")
        .groupBy("sets", "size", "check0", "check1")
        .agg(F.min("key").alias("key"))
        # Long sets count as several, so that a block of them is no larger than one of short ones.
        .withColumn("n", F.greatest("sets", F.ceil(F.col("size") * BLOCK_SETS / BLOCK_SHINGLES)))
    )
    # Half of each hash is enough to find the links, which the full sets then confirm.
    short = sets.select("node", F.transform("shingles", lambda h: h.bitwiseAND(F.lit(0x7FFFFFFF)).cast("int")).alias("shingles"))
    members = placed.join(apart.select("key", "n"), "key").select("key", "n", "node", "component").join(short, "node")
    more = (
        pair_blocks(members, "node", "n", BLOCK_SETS)
        .groupBy("key", "block_a", "block_b")
        .applyInPandas(_join_components, f"a {id_type}, b {id_type}")
    )
    same_sets = sized.join(nodes.select("set_key", "node"), "set_key").where("id > node").select("id", "node")
    found = connected_components(same_sets.union(grouped).union(_verified(more.distinct(), sets)), scratch)
    return (
        signed.join(found.toDF("id", "component_id"), "id", "left")
        .withColumn("component_id", F.coalesce("component_id", "id"))
        .select(
            F.col("id").alias(id_col),
            "n_shingles",
            "component_id",
            F.col("id").eqNullSafe(F.col("component_id")).alias("kept"),
        )
    )
