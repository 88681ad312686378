"""Secrets in texts: credential patterns, and random strings that a tokenizer's vocabulary encodes badly."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Callable, Iterator
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyguard.llm.bpe import ByteBpe
from tallyguard.llm.memory import giving_back

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]+")
KINDS = ("assign", "access", "hex", "random")

#: Runs that may be a random string.
_RUN = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
_UUID = re.compile(r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}")
_DIGEST_BEFORE = re.compile(r"(sha-?(1|256|384|512)|md5|commit|checksum|digest|integrity)\W{0,3}$", re.I | re.A)

#: Characters per token: prose has about four, random letters and digits under two.
MAX_CHARS_PER_TOKEN = 2.0


#: Letters of one case that are too few to tell a word from a random string.
SHORT_WORD = 8


def _is_identifier(run: str, count_tokens: Callable[[str], int], max_ratio: float) -> bool:
    """A path, an identifier of words, a plain number or a UUID.  Longer words are those that take few tokens."""

    def is_word(part: str) -> bool:
        one_case = part.isalpha() and (part.islower() or part.isupper() or part.istitle())
        return one_case and (len(part) < SHORT_WORD or len(part) / count_tokens(part) > max_ratio)

    parts = [p for p in re.split(r"[-_/+=]+|(?<=[a-z])(?=[A-Z])", run) if p]
    return all(p.isdigit() or is_word(p) for p in parts) or bool(_UUID.fullmatch(run))


def find_secrets(text: str, count_tokens: Callable[[str], int], max_ratio: float = MAX_CHARS_PER_TOKEN) -> list[tuple[int, int, int]]:
    """Starts, kinds (places in KINDS) and ends of the secrets of a text, in this order of columns, sorted."""
    found = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 16]
    runs = list(_RUN.finditer(text))
    for m in runs:
        # Hexadecimal runs of 32 characters lie within a longer run of the wider alphabet.
        found += [(m.start() + h.start(), 2, m.start() + h.end()) for h in _HEX.finditer(m[0]) if h.end() - h.start() >= 32]
    found.sort()
    starts = [a for a, _, _ in found]
    reached = list(accumulate((b for _, _, b in found), max))
    for m in runs:
        before = bisect_left(starts, m.end())
        if before and reached[before - 1] > m.start():
            continue
        if _is_identifier(m[0], count_tokens, max_ratio) or _DIGEST_BEFORE.search(text[max(0, m.start() - 16) : m.start()]):
            continue
        if len(m[0]) / count_tokens(m[0]) <= max_ratio:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def _scan(bpe: ByteBpe, max_ratio: float) -> Callable:
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [find_secrets(t or "", lambda run: len(bpe.encode(run)), max_ratio) for t in batch["text"]]
            yield pd.DataFrame(
                {"id": batch["id"], "spans": [[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in f] for f in found]}
            )

    return scan


def secret_spans(
    docs: DataFrame, ranks: bytes, id_col: str = "doc_id", text_col: str = "text", max_ratio: float = MAX_CHARS_PER_TOKEN
) -> DataFrame:
    """The secrets of every text, as ``spans`` of kind, start and end (code points, end exclusive).

    ``ranks`` is the content of a tiktoken rank file.  Kinds are ``assign`` (a
    credential name with a value), ``access`` (an access key id), ``hex`` (32 or
    more hexadecimal digits) and ``random``: a run of 20 or more letters and
    digits with few characters per token that is no identifier, UUID, or digest
    named as one.  Returns a row per input row with the id column; null and
    empty texts have no spans.
    """
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    spans = "array<struct<kind: string, start: int, end: int>>"
    return texts.mapInPandas(_scan(ByteBpe(ranks), max_ratio), f"id {id_type}, spans {spans}").withColumnRenamed("id", id_col)


def without_secrets(docs: DataFrame, ranks: bytes, text_col: str = "text", mask: str = "[secret]") -> DataFrame:
    """The documents with every secret replaced by a mask; all rows and columns stay."""

    bpe = ByteBpe(ranks)

    def redacted(text: str | None) -> str | None:
        parts, at = [], 0
        for start, _, end in find_secrets(text or "", lambda run: len(bpe.encode(run))):
            if end > at:
                parts += [text[at:start], mask] if start >= at else []
                at = end
        return "".join([*parts, text[at:]]) if parts else text

    @F.pandas_udf("string")
    @giving_back
    def redact(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([redacted(text) for text in texts], dtype=object)

    return docs.withColumn(text_col, redact(F.col(f"`{text_col}`")))
