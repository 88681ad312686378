"""Tokenizer alignment against comparing all token pairs. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
from functools import reduce

import pytest

from tallyguard.llm import alignment
from tallyguard.llm.alignment import Aligner, align_tokenizers

ODD = [None, "", " ", " \n\t ", "one", "a  b", " a", "a ", "x" * 3000, "İ ſ K 😀 é ½ ﬁ", "▁a b", "<s> a <|endoftext|>", "\x00a\r\n b 　 c\x1f d", "don't 's"]


def folder_file(name: str) -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


@pytest.fixture(scope="module")
def files():
    return folder_file("byte_bpe_50k.json").decode(), folder_file("piece_bpe_32k.model")


def texts(n: int) -> list[str | None]:
    rng = random.Random(3)
    parts = ["the", "ing", "Wörter", "12", "...", "\n", " ", "  ", "strange", "é", "x7f", "(a)", "don't", "\t"]
    return ODD + ["".join(rng.choice(parts) + rng.choice([" ", " ", ""]) for _ in range(rng.randrange(1, 60))) for _ in range(n)]


def spans(pieces: list[bytes]) -> list[tuple[int, int]]:
    ends = [0]
    for piece in pieces:
        ends.append(ends[-1] + len(piece))
    return list(zip(ends, ends[1:]))


def expected(docs: list[str | None], files) -> list[tuple]:
    """Encode whole texts and compare every token of one kind with every one of the other."""
    import sentencepiece
    import tokenizers

    a = tokenizers.Tokenizer.from_str(files[0])
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_proto=files[1])
    found = []
    for text in docs:
        ids_a = a.encode(" " + (text or ""), add_special_tokens=False).ids
        ids_b = b.encode(text or "")
        pieces_b = [bytes([int(p[3:5], 16)]) if b.is_byte(k) else p.replace("▁", " ").encode() for k, p in ((k, b.id_to_piece(k)) for k in ids_b)]
        if not text or b"".join(pieces_b) != b" " + text.encode():
            found.append(([], [], "", []))
            continue
        sizes_a = [len(a.id_to_token(k)) for k in ids_a]
        spans_a, spans_b = spans([b"." * n for n in sizes_a]), spans(pieces_b)
        links = [(x, y) for x, s in zip(ids_a, spans_a) for y, t in zip(ids_b, spans_b) if s[0] < t[1] and t[0] < s[1]]
        cuts = [0, *sorted({e for _, e in spans_a} & {e for _, e in spans_b})]
        groups = ";".join(
            "|".join(",".join(str(k) for k, s in zip(ids, own) if low <= s[0] < high) for ids, own in ((ids_a, spans_a), (ids_b, spans_b)))
            for low, high in zip(cuts, cuts[1:])
        )
        found.append((ids_a, ids_b, groups, links))
    holders: dict[tuple, int] = {}
    for *_, links in found:
        for link in set(links):
            holders[link] = holders.get(link, 0) + 1
    most: dict[int, int] = {}
    for (x, _), n in holders.items():
        most[x] = max(most.get(x, 0), n)
    return [
        (
            len(ids_a),
            len(ids_b),
            groups.count(";") + 1 if groups else 0,
            len(links),
            sum(holders[link] == most[link[0]] for link in links),
            sum(holders[link] for link in links),
            hashlib.sha256(groups.encode()).hexdigest() if groups else "",
        )
        for ids_a, ids_b, groups, links in found
    ]


@pytest.mark.parametrize(("text_range", "frequent"), [(50_000, 200_000), (40, 20)])
def test_alignment_equals_comparing_all_tokens(spark, files, monkeypatch, text_range, frequent):
    monkeypatch.setattr(alignment, "RANGE", text_range)
    monkeypatch.setattr(alignment, "FREQUENT_LINKS", frequent)
    monkeypatch.setattr(alignment, "FAN_IN", 3)
    docs = texts(80)
    rows = [(k // 2 or None, text, "other", 5) for k, text in enumerate(docs)]  # ids repeat, and the first are missing
    df = spark.createDataFrame(rows, "doc_id long, text string, row string, links int")
    found = sorted((r["doc_id"] or 0, tuple(r)[1:]) for r in align_tokenizers(df, *files).collect())
    assert found == sorted((k // 2, own) for k, own in enumerate(expected(docs, files)))


def test_ranges_join_in_any_order(files):
    aligner, rng = Aligner(*files), random.Random(4)
    for text in filter(None, texts(40)):
        parts, at = [], 0
        while at < len(text):
            size = rng.randrange(1, 30)
            parts.append(aligner.fragment(text[at : at + size]))
            at += size
        while len(parts) > 1:
            k = rng.randrange(len(parts) - 1)
            parts[k : k + 2] = [reduce(aligner.join, parts[k : k + 2])]
        closed, (whole,) = aligner.close(parts[0]), aligner.whole([text])
        assert closed.same == whole.same, text
        if whole.same:
            assert (closed.groups, closed.links.tolist(), closed.uses.tolist()) == (whole.groups, whole.links.tolist(), whole.uses.tolist()), text


def test_no_texts_give_no_rows(spark, files):
    assert align_tokenizers(spark.createDataFrame([], "doc_id long, text string"), *files).count() == 0
