"""Repeated bytes against looking up every string. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest

from tallyguard.llm import jobs, repeats
from tallyguard.llm.repeats import without_repeated_bytes


def expected(texts: list[str | None], length: int) -> list[tuple[int, bytes, int]]:
    data = [(text or "").encode() for text in texts]
    places = Counter(d[k : k + length] for d in data for k in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for k in range(len(d) - length + 1):
            if places[d[k : k + length]] > 1:
                gone[k : k + length] = b"x" * length
        runs = sum(1 for k in range(len(d)) if gone[k] and (k == 0 or not gone[k - 1]))
        out.append((len(d), bytes(b for b, g in zip(d, gone) if not g), runs))
    return out


def made_up(length: int) -> list[str | None]:
    rng = random.Random(8)

    def prose(n):
        return "".join(rng.choice("abcdefgh é.") for _ in range(n))

    shared = [prose(length * 3) for _ in range(4)]
    texts = [None, "", "é", "x" * (length - 1), "x" * length, "y" * (length + 5), "ab" * length * 3]
    for _ in range(60):
        parts = [prose(rng.randrange(length))]
        for _ in range(rng.randrange(4)):
            own, at = rng.choice(shared), rng.randrange(length)
            parts += [own[at : at + rng.choice([length // 2, length - 1, length, length + 1, 2 * length])], prose(rng.randrange(length))]
        texts.append("".join(parts))
    return texts + texts[7:20] + [texts[9] + "z", shared[0] * 3]


@pytest.mark.parametrize(("length", "size"), [(20, 1 << 18), (21, 50), (200, 700)])
def test_removed_bytes_equal_brute_force(spark, monkeypatch, length, size):
    monkeypatch.setattr(repeats, "SLICE", size)
    texts = made_up(length)
    df = spark.createDataFrame([(k, t, "other", 5) for k, t in enumerate(texts)], "doc_id long, text string, key string, starts int")
    found = {r["doc_id"]: (r["n_bytes"], bytes(r["kept"]), len(r["starts"])) for r in without_repeated_bytes(df, length).collect()}
    assert [found[k] for k in range(len(texts))] == expected(texts, length)


def test_rows_that_repeat_an_id_are_texts_of_their_own(spark, monkeypatch):
    text = "".join(random.Random(1).choice("abcdefgh") for _ in range(300))
    rows = [(1, text), (1, text), (None, "short"), (None, None)]
    monkeypatch.setattr(jobs, "read_table", lambda *_: spark.createDataFrame(rows, "doc_id long, text string"))
    digests = [hashlib.sha256(left).hexdigest() for left in (b"", b"short")]
    found = sorted(map(tuple, jobs.document_repeated_bytes(spark, "").collect()), key=str)
    assert found == sorted([(1, 300, 300, 1, digests[0])] * 2 + [(None, 5, 0, 0, digests[1]), (None, 0, 0, 0, digests[0])], key=str)


def test_no_texts_give_no_rows(spark):
    assert without_repeated_bytes(spark.createDataFrame([], "doc_id long, text string")).count() == 0
