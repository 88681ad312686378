"""The filter audit against applying the filters one after the other. All texts are made up for the tests."""

from __future__ import annotations

import itertools
import random
import re

import pytest

from tallyguard.llm import jobs
from tallyguard.llm.filters import failed_filters

ODD = [None, "", " \n ", " x y", "AB é", "a #", "x" * 50_000, "same text", "same text", "same text "]


def fails(text: str) -> dict[str, bool]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
        "D": bool(re.search(r"[#$%&*|]", text)),
    }


def audit(rows: list[tuple], labels: dict[int, tuple]) -> dict[tuple, tuple]:
    """Apply all orders of the filters to every part, document by document."""
    docs = [(doc, text or "", source or "", fails(text or "")) for doc, text, source in rows]
    for doc, text, _, failed in docs:
        failed["E"] = any(text == other and o < doc for o, other, _, _ in docs)
    out, sums = {}, {}
    for part in {d[2] for d in docs}:
        own = [(labels.get(doc, (0, 0)), failed) for doc, _, source, failed in docs if source == part]
        for order in itertools.permutations("ABCDE"):
            left = own
            for step, letter in enumerate(order, 1):
                gone = [d for d in left if d[1][letter]]
                left = [d for d in left if not d[1][letter]]
                failing = sum(d[1][letter] for d in own)
                only = sum(d[1][letter] and sum(d[1].values()) == 1 for d in own)
                lost = [sum(label[k] == 1 for label, _ in gone) for k in (0, 1)]
                out[part, "".join(order), step] = (len(left), len(gone), failing - len(gone), only, *lost)
                sums[part, letter] = sums.get((part, letter), 0) + len(gone)
    return {key: (*value, sums[key[0], key[1][key[2] - 1]]) for key, value in out.items()}


@pytest.fixture
def tables(monkeypatch, spark):
    def use(rows, labels):
        found = {
            "documents": spark.createDataFrame([(*r, "other", 1) for r in rows], "doc_id long, text string, source string, part string, failed int"),
            "labels": spark.createDataFrame([(k, *v) for k, v in labels.items()], "doc_id long, quality int, toxic int"),
        }
        monkeypatch.setattr(jobs, "read_table", lambda _spark, _dir, name: found[name])

    return use


def test_audit_equals_applying_the_filters_in_order(spark, tables):
    rng = random.Random(1)
    texts = list(ODD)
    for _ in range(150):
        words = [rng.choice(["ab", "cd", "Ef"]) if rng.random() < 0.5 else f"w{rng.randrange(999)}" for _ in range(rng.choice([20, 250]))]
        texts.append(" ".join(words) + rng.choice(["", "", " 5 %"]))
    texts += texts[20:60]
    rows = [(k, text, rng.choice([None, "", "one", "two"])) for k, text in enumerate(texts)]
    rng.shuffle(rows)
    labels = {k: (rng.choice([0, 1, None]), rng.choice([0, 1])) for k in range(0, len(texts), 2)}
    tables(rows, labels)
    found = {tuple(r[:3]): tuple(r[3:]) for r in jobs.document_filter_audit(spark, "").collect()}
    assert found == audit(rows, labels)


def test_no_documents_give_no_rows(spark, tables):
    tables([], {})
    assert jobs.document_filter_audit(spark, "").count() == 0


def test_documents_without_ids_are_no_copies(spark):
    docs = spark.createDataFrame([(None, "a", None), (1, "a", None), (1, "a", None), (2, "a", None)], "doc_id long, text string, source string")
    assert sorted((r["id"] or 0, r["failed"] // 16) for r in failed_filters(docs).collect()) == [(0, 0), (1, 0), (1, 0), (2, 1)]
