"""Byte-level BPE: encoding by ranked merges over the bytes of distinct words, and decoding."""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How texts are split into words before merging; merges never cross words.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Distinct words whose ids a task remembers at once.
REMEMBERED_WORDS = 400_000

#: Cells of the table in which words are merged together.
MERGED_CELLS = 400_000


_NO_RANK = np.int32(2**31 - 1)


class ByteBpe:
    """An encoder for the content of a tiktoken rank file."""

    def __init__(self, rank_file: bytes, pattern: str = SPLIT_PATTERN):
        lines = (line.split() for line in rank_file.splitlines() if line)
        self.ranks = {base64.b64decode(piece): int(rank) for piece, rank in lines}
        self.split = regex.compile(pattern).findall
        self._bytes = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        joins = [
            (self.ranks[piece[:k]] << 32 | self.ranks[piece[k:]], rank)
            for piece, rank in self.ranks.items()
            for k in range(1, len(piece))
            if piece[:k] in self.ranks and piece[k:] in self.ranks
        ]
        joins.sort()
        self._pairs = np.array([pair for pair, _ in joins] + [2**63 - 1], np.int64)
        self._joined = np.array([rank for _, rank in joins] + [_NO_RANK], np.int32)
        both = (bytes([a, b]) for a in range(256) for b in range(256))
        self._byte_pairs = np.array([self.ranks.get(pair, _NO_RANK) for pair in both], np.int32)

    def _ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The ranks of joined neighbours; a negative id marks the end of a word."""
        pairs = left.astype(np.int64) << 32 | right
        at = np.searchsorted(self._pairs, pairs)
        return np.where((right >= 0) & (self._pairs[at] == pairs), self._joined[at], _NO_RANK)

    def merge(self, words: list[bytes]) -> list[bytes]:
        """The ids of words, as 32-bit integers: join the adjacent pair of lowest rank, leftmost first, until none has a rank.

        Words of similar length are merged together, one pair of each at a time.
        """
        out = [b""] * len(words)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        order = np.argsort(lengths, kind="stable")
        start = 0
        while start < len(order):
            # As many words as keep the block at a bounded number of cells.
            width = int(lengths[order[start]])
            stop = start + int(np.searchsorted(lengths[order[start:]], width + max(2, width // 4), side="right"))
            width = int(lengths[order[stop - 1]])
            stop = min(stop, start + max(1, MERGED_CELLS // max(width, 1)))
            rows = order[start:stop]
            for row, ids in zip(rows.tolist(), self._merge_block([words[r] for r in rows], width)):
                out[row] = ids
            start = stop
        return out

    def _merge_block(self, words: list[bytes], width: int) -> list[bytes]:
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        filled = np.arange(width + 1) < sizes[:, None]
        raw = np.zeros(filled.shape, np.int32)
        raw[filled] = np.frombuffer(b"".join(words), np.uint8)
        ids = np.where(filled, self._bytes[raw], np.int32(-1))
        done = ids.copy()
        rows = np.arange(len(words))
        ranks = np.where(filled[:, 1:], self._byte_pairs[raw[:, :-1] << 8 | raw[:, 1:]], _NO_RANK)
        while len(rows) and ids.shape[1] > 1:
            at = ranks.argmin(axis=1)
            each = np.arange(len(rows))
            least = ranks[each, at]
            ended = least == _NO_RANK
            if ended.any():
                done[rows[ended], : ids.shape[1]] = ids[ended]
                done[rows[ended], ids.shape[1] :] = -1
                going = ~ended
                rows, ids, ranks, at, least = rows[going], ids[going], ranks[going], at[going], least[going]
                each = np.arange(len(rows))
            ids[each, at] = least
            # Close the gap that the right part of each pair leaves.
            columns = np.arange(ids.shape[1] - 1)
            ids = np.take_along_axis(ids, columns + (columns > at[:, None]), axis=1)
            columns = columns[:-1]
            ranks = np.take_along_axis(ranks, columns + (columns > at[:, None]), axis=1)
            if not len(columns):
                break
            after = np.minimum(at, len(columns) - 1)
            ranks[each, after] = self._ranks_of(ids[each, after], ids[each, after + 1])
            before = np.maximum(at - 1, 0)
            ranks[each, before] = self._ranks_of(ids[each, before], ids[each, before + 1])
        if len(rows):
            done[rows, : ids.shape[1]] = ids
            done[rows, ids.shape[1] :] = -1
        used = done >= 0
        flat = done[used].tobytes()
        ends = (4 * np.cumsum(used.sum(axis=1))).tolist()
        return [flat[a:b] for a, b in zip([0, *ends], ends)]

    def encode(self, text: str) -> list[int]:
        return np.frombuffer(b"".join(self.merge([w.encode("utf-8", "surrogatepass") for w in self.split(text)])), np.int32).tolist()


def in_blocks(texts: list[str], characters: int = 2_000_000) -> Iterator[list[str]]:
    """Consecutive texts of about so many characters in all, so that memory does not follow the batch size."""
    block, n = [], 0
    for text in texts:
        block.append(text)
        n += len(text)
        if n >= characters:
            yield block
            block, n = [], 0
    if block:
        yield block


def _encode(bpe: ByteBpe, finish: Callable) -> Callable:
    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = {rank: piece for piece, rank in bpe.ranks.items()}
        decimal = {rank: str(rank) for rank in pieces}
        known: dict[str, bytes] = {}
        for batch in batches:
            rows = []
            texts = [text or "" for text in batch["text"]]
            for some in in_blocks(texts):
                split = [bpe.split(text) for text in some]
                if len(known) > REMEMBERED_WORDS:
                    known.clear()
                new = list(set().union(*split).difference(known))
                known.update(zip(new, bpe.merge([word.encode("utf-8", "surrogatepass") for word in new])))
                for words in split:
                    ids = np.frombuffer(b"".join(map(known.__getitem__, words)), np.int32)
                    rows.append(finish(ids, pieces, decimal))
            yield pd.concat([batch[["id"]], pd.DataFrame(rows, columns=["a", "b", "c"][: len(rows[0])] if rows else None)], axis=1)

    return encode


def _ids(ids: np.ndarray, pieces: dict[int, bytes], decimal: dict[int, str]) -> tuple:
    return (ids,)


def _digests(ids: np.ndarray, pieces: dict[int, bytes], decimal: dict[int, str]) -> tuple:
    listed = ids.tolist()
    decoded = b"".join(map(pieces.__getitem__, listed))
    text = " ".join(map(decimal.__getitem__, listed))
    return len(listed), hashlib.sha256(text.encode()).hexdigest(), hashlib.sha256(decoded).hexdigest()


def _apply(docs: DataFrame, rank_file: bytes, pattern: str, id_col: str, text_col: str, finish: Callable, columns: dict) -> DataFrame:
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, " + ", ".join(f"{name} {kind}" for name, kind in zip("abc", columns.values()))
    return texts.mapInPandas(_encode(ByteBpe(rank_file, pattern), finish), schema).toDF(id_col, *columns)


def encode_texts(
    docs: DataFrame, rank_file: bytes, id_col: str = "doc_id", text_col: str = "text", pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """The token ids of every text, as ``ids``; null and empty texts have none.

    ``rank_file`` is the content of a tiktoken rank file.  Special tokens are
    ordinary text.  Returns a row per input row, with the id column.
    """
    return _apply(docs, rank_file, pattern, id_col, text_col, _ids, {"ids": "array<int>"})


def token_digests(
    docs: DataFrame, rank_file: bytes, id_col: str = "doc_id", text_col: str = "text", pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Encode and decode every text: ``n_tokens``, and digests of its ids and of the decoded bytes.

    ``ids_sha256`` hashes the decimal ids joined by single spaces.  Returns a
    row per input row, with the id column; null texts count as empty.
    """
    columns = {"n_tokens": "long", "ids_sha256": "string", "decoded_sha256": "string"}
    return _apply(docs, rank_file, pattern, id_col, text_col, _digests, columns)


def decode_ids(tokens: DataFrame, rank_file: bytes, ids_col: str = "ids") -> DataFrame:
    """Add ``text``: the pieces of the ids in a row, concatenated; bytes that are not UTF-8 become U+FFFD."""

    @F.pandas_udf("string")
    def decode(rows: pd.Series) -> pd.Series:
        pieces = {rank: piece for piece, rank in ByteBpe(rank_file).ranks.items()}
        return rows.map(lambda ids: None if ids is None else b"".join(pieces[i] for i in ids).decode("utf-8", "replace"))

    return tokens.withColumn("text", decode(F.col(f"`{ids_col}`")))
