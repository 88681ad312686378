"""Alignment of two tokenizers' tokens: groups that cover the same bytes, and how usual each link is in the corpus."""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field, replace
from functools import reduce
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyguard.llm.bpe import in_blocks
from tallyguard.llm.memory import giving_back, use_one_core
from tallyguard.llm.scratch import Scratch

#: Texts of more characters than this are aligned in ranges of so many, each in a task of its own.
RANGE = 50_000

#: Neighbouring fragments of a text that one task joins.
FAN_IN = 8

#: Distinct pieces of text whose alignment a task remembers at once.
REMEMBERED_PIECES = 300_000

#: Links looked up in a broadcast table: the most frequent ones. The rest are joined through a shuffle.
FREQUENT_LINKS = 200_000

#: Both tokenizers start a token at a single space between other characters.
_CUT = re.compile(r"(?<=\S) (?=\S)")

_NONE = np.zeros(0, np.int64)


@dataclass
class Fragment:
    """The alignment of a range of a text.

    ``prefix`` and ``suffix`` are the open ends, whose tokens depend on the
    neighbouring ranges.  Between them lie closed groups, each ended by a semicolon, with the links in
    them and how often each is used.  ``same`` tells whether the tokens of B
    give back the text.  A range without a
    place where both tokenizers surely cut is all prefix and has no suffix.
    Joining fragments is associative, so the ranges of a text can be joined
    in any order of neighbours.
    """

    prefix: str
    suffix: str | None = None
    same: bool = True
    n_a: int = 0
    n_b: int = 0
    groups: str = ""
    links: np.ndarray = field(default_factory=lambda: _NONE)
    uses: np.ndarray = field(default_factory=lambda: _NONE)


class Aligner:
    """Encodes texts with both tokenizers and aligns the tokens.

    A text is cut at single spaces, where both tokenizers start a new token,
    and each distinct piece is encoded once.
    """

    def __init__(self, tokenizer_json: str, piece_model: bytes):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        use_one_core()
        self._a = Tokenizer.from_str(tokenizer_json)
        self._a.encode_special_tokens = True
        self._b = SentencePieceProcessor(model_proto=piece_model)
        vocabulary = json.loads(tokenizer_json)["model"]["vocab"]
        self._sizes_a = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for entry, number in vocabulary.items():
            self._sizes_a[number] = len(entry)  # a character stands for a byte
        pieces = [self._b.id_to_piece(k) for k in range(self._b.get_piece_size())]
        if any("▁" in piece.lstrip("▁") for piece in pieces):
            raise ValueError("the pieces of the second tokenizer must hold spaces at their start only")
        self._bytes_b = [
            bytes([int(piece[3:5], 16)]) if self._b.is_byte(k) else piece.replace("▁", " ").encode() for k, piece in enumerate(pieces)
        ]
        self._sizes_b = np.array(list(map(len, self._bytes_b)))
        self.width = len(pieces)
        numbers = range(max(len(self._sizes_a), self.width))
        self._decimal = np.array([[f"{n}{after}" for n in numbers] for after in ",|;"], object)
        self._forget()

    def _forget(self) -> None:
        self._known: dict[str, int] = {}
        self._groups: list[str] = []
        self._counts = np.zeros((0, 3), np.int64)  # tokens of both kinds, and whether the bytes are the same
        self._ends = np.zeros(1, np.int64)
        self._links = np.zeros(0, np.int64)

    def _learn(self, pieces: list[str]) -> None:
        """Align new pieces of text, all at once: they are laid end to end, and both kinds of tokens cover them."""
        own_a = [e.ids for e in self._a.encode_batch_fast([" " + piece for piece in pieces], add_special_tokens=False)]
        own_b = self._b.encode(pieces, num_threads=1)
        same = [b"".join(map(self._bytes_b.__getitem__, ids)) == b" " + piece.encode() for ids, piece in zip(own_b, pieces)]
        n_a, n_b = (np.array([len(ids) if s else 0 for ids, s in zip(own, same)]) for own in (own_a, own_b))
        a, b = (np.array([i for ids, s in zip(own, same) if s for i in ids], np.int64) for own in (own_a, own_b))
        ends_a, ends_b = np.cumsum(self._sizes_a[a]), np.cumsum(self._sizes_b[b])
        starts_a, starts_b = ends_a - self._sizes_a[a], ends_b - self._sizes_b[b]

        # Where a token of either kind starts, a new pair begins to overlap.
        starts = np.sort(np.concatenate((starts_a, starts_b)), kind="stable")
        starts = starts[np.diff(starts, prepend=-1) > 0]
        links = a[np.searchsorted(starts_a, starts, "right") - 1] * self.width + b[np.searchsorted(starts_b, starts, "right") - 1]
        first_tokens = np.append(starts_a, ends_a[-1:])[np.cumsum(n_a)] if len(a) else np.zeros(len(pieces), np.int64)

        # The tokens in the order in which groups list them, each with what follows it there.
        cuts = np.intersect1d(ends_a, ends_b, assume_unique=True)
        group_a, group_b = np.searchsorted(cuts, ends_a), np.searchsorted(cuts, ends_b)
        listed = np.empty(len(a) + len(b), object)
        listed[np.arange(len(a)) + np.searchsorted(group_b, group_a)] = self._decimal[np.where(cuts[group_a] == ends_a, 1, 0), a]
        listed[np.arange(len(b)) + np.searchsorted(group_a, group_b, "right")] = self._decimal[np.where(cuts[group_b] == ends_b, 2, 0), b]
        listed, stops = listed.tolist(), np.cumsum(n_a + n_b).tolist()
        known = len(self._groups)
        self._groups += ["".join(listed[start:stop]) for start, stop in zip([0, *stops], stops)]
        self._known.update(zip(pieces, range(known, len(self._groups))))
        self._counts = np.concatenate((self._counts, np.stack((n_a, n_b, np.array(same, np.int64)), axis=1)))
        self._ends = np.concatenate((self._ends, len(self._links) + np.searchsorted(starts, first_tokens)))
        self._links = np.concatenate((self._links, links))

    def align(self, texts: list[list[str]]) -> list[Fragment]:
        """The closed groups of texts that are given as their pieces; they have no open ends."""
        if len(self._known) > REMEMBERED_PIECES:
            self._forget()
        new = list(set().union(*texts).difference(self._known))
        for k in range(0, len(new), 20_000):
            self._learn(new[k : k + 20_000])
        out = []
        for pieces in texts:
            at = np.fromiter(map(self._known.__getitem__, pieces), np.int64, len(pieces))
            n_a, n_b, same = self._counts[at].sum(axis=0).tolist()
            if same < len(pieces):
                out.append(Fragment("", "", False))
                continue
            sizes = self._ends[at + 1] - self._ends[at]
            before = np.cumsum(sizes) - sizes
            own = self._links[np.repeat(self._ends[at] - before, sizes) + np.arange(sizes.sum())]
            groups = "".join(map(self._groups.__getitem__, at.tolist()))
            out.append(Fragment("", "", True, n_a, n_b, groups, *np.unique(own, return_counts=True)))
        return out

    def whole(self, texts: list[str]) -> list[Fragment]:
        """The groups of whole texts; an empty one has none."""
        return self.align([_CUT.split(text) if text else [] for text in texts])

    def fragment(self, text: str) -> Fragment:
        """The fragment of a range of a text."""
        first, *rest = _CUT.split(text)
        if not rest:
            return Fragment(first)
        return replace(self.align([rest[:-1]])[0], prefix=first, suffix=" " + rest[-1])

    def join(self, left: Fragment, right: Fragment) -> Fragment:
        """The fragment of two neighbouring ranges."""
        if left.suffix is None:
            return replace(right, prefix=left.prefix + right.prefix)
        if right.suffix is None:
            return replace(left, suffix=left.suffix + right.prefix)
        # The suffix starts at a cut, and the prefix ends at one.
        (between,) = self.whole([left.suffix[1:] + right.prefix])
        return _chain([left, between, right], left.prefix, right.suffix)

    def close(self, fragment: Fragment) -> Fragment:
        """The groups of a text from the fragment of all its ranges."""
        if fragment.suffix is None:
            return self.whole([fragment.prefix])[0]
        first, last = self.whole([fragment.prefix, fragment.suffix[1:]])
        return _chain([first, fragment, last], "", "")


def _chain(parts: list[Fragment], prefix: str, suffix: str) -> Fragment:
    """Closed groups that follow each other, between two open ends."""
    links, place = np.unique(np.concatenate([part.links for part in parts]), return_inverse=True)
    uses = np.bincount(place, np.concatenate([part.uses for part in parts]), len(links)).astype(np.int64)
    groups = "".join(part.groups for part in parts)
    return Fragment(prefix, suffix, all(p.same for p in parts), sum(p.n_a for p in parts), sum(p.n_b for p in parts), groups, links, uses)


_ALIGNED = ["n_a", "n_b", "n_groups", "groups_sha256", "links", "uses"]
_ALIGNED_TYPES = "n_a long, n_b long, n_groups long, groups_sha256 string, links array<long>, uses array<long>"
_FRAGMENT = ["prefix", "suffix", "same", "n_a", "n_b", "groups", "links", "uses"]
_FRAGMENT_TYPES = "prefix string, suffix string, same boolean, n_a long, n_b long, groups string, links array<long>, uses array<long>"


def _aligned(own: Fragment) -> tuple:
    if not own.same or not own.groups:
        return 0, 0, 0, "", _NONE, _NONE
    return own.n_a, own.n_b, own.groups.count(";"), hashlib.sha256(own.groups[:-1].encode()).hexdigest(), own.links, own.uses


def _rows(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
    return (row for batch in batches for row in batch.itertuples(index=False))


def _align_long(texts: DataFrame, new_aligner: Callable[[], Aligner], scratch: Scratch) -> DataFrame | None:
    """Align texts by ranges: one task for each range, then a tree of tasks that join neighbours."""
    keys = f"row long, id {texts.schema['id'].dataType.simpleString()}, place long"

    def fragment_rows(found: Iterator[tuple]) -> Iterator[pd.DataFrame]:
        for row, own_id, place, own in found:
            columns = {"row": row, "id": own_id, "place": place} | {c: getattr(own, c) for c in _FRAGMENT}
            yield pd.DataFrame({c: pd.Series([v], dtype=object if c in ("id", "links", "uses", "suffix") else None) for c, v in columns.items()})

    def ranges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for r in _rows(batches):
            for place, start in enumerate(range(0, len(r.text), RANGE)):
                part = {"row": r.row, "place": place, "range": r.text[start : start + RANGE]}
                yield pd.DataFrame({"row": [r.row], "id": pd.Series([r.id], dtype=object), "place": place, "range": part["range"]})

    def fragments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner = new_aligner()
        return fragment_rows((r.row, r.id, r.place, aligner.fragment(r.range)) for r in _rows(batches))

    def neighbours(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner = new_aligner()

        def joined() -> Iterator[tuple]:
            for (row, place), own in groupby(_rows(batches), lambda r: (r.row, r.place // FAN_IN)):
                first, *rest = own
                yield row, first.id, place, reduce(aligner.join, (Fragment(*r[3:]) for r in rest), Fragment(*first[3:]))

        return fragment_rows(joined())

    def closed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner = new_aligner()
        for r in _rows(batches):
            found = pd.DataFrame([_aligned(aligner.close(Fragment(*r[3:])))], columns=_ALIGNED)
            found.insert(0, "id", pd.Series([r.id], dtype=object))
            yield found

    parts = scratch.keep(texts.withColumn("row", F.monotonically_increasing_id()).mapInPandas(ranges, f"{keys}, range string"))
    last = parts.agg(F.max("place")).first()[0]
    if last is None:
        return None
    # Dealt out by place, so that the ranges of one text go to many tasks.
    tree = scratch.keep(parts.repartition("row", "place").mapInPandas(fragments, f"{keys}, {_FRAGMENT_TYPES}"))
    while last:
        dealt = tree.repartition("row", F.expr(f"place div {FAN_IN}")).sortWithinPartitions("row", "place")
        tree = scratch.keep(dealt.mapInPandas(neighbours, f"{keys}, {_FRAGMENT_TYPES}"))
        last //= FAN_IN
    return tree.mapInPandas(closed, f"id {texts.schema['id'].dataType.simpleString()}, {_ALIGNED_TYPES}")


def align_tokenizers(docs: DataFrame, tokenizer_json: str, piece_model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How the tokens of two tokenizers fit together in every text.

    ``tokenizer_json`` is the content of a byte-level tokenizers file (A), which
    encodes the text after a space; ``piece_model`` that of a sentencepiece
    model (B), which adds the space itself.  Special tokens are plain text.
    Byte offsets where tokens of both end cut the tokens into groups, and a
    token of A and one of B that share a byte are linked.  Returns a row per
    input row: the id column, ``n_a`` and ``n_b`` (tokens), ``n_groups``,
    ``n_links``, ``n_best`` (links whose pair of ids no other pair with the same
    id of A beats in the number of documents that have it), ``count_sum`` (these
    numbers, over all links) and ``groups_sha256`` of the groups as
    ``a1,a2|b1;a3|b2,b3``.  Texts that are null, empty, or that B can't
    reproduce have zeros and an empty digest.

    Long texts are cut into ranges anywhere.  Each range gives a fragment
    with open ends, and neighbouring fragments are joined in a tree of tasks.
    """
    scratch = Scratch(docs.sparkSession, "alignment")
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))

    def new_aligner() -> Aligner:
        return Aligner(tokenizer_json, piece_model)

    @giving_back
    def short(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner = new_aligner()
        for batch in batches:
            at = 0
            for some in in_blocks([text or "" for text in batch["text"]], 1_000_000):
                found = pd.DataFrame([_aligned(own) for own in aligner.whole(some)], columns=_ALIGNED)
                found.insert(0, "id", batch["id"].iloc[at : at + len(some)].to_numpy())
                at += len(some)
                yield found

    is_long = F.coalesce(F.length("text") > RANGE, F.lit(False))
    aligned = texts.where(~is_long).mapInPandas(short, f"id {texts.schema['id'].dataType.simpleString()}, {_ALIGNED_TYPES}")
    long = _align_long(texts.where(is_long), new_aligner, scratch)
    aligned = scratch.keep((aligned.union(long) if long else aligned).withColumn("row", F.monotonically_increasing_id()))
    return _with_counts(aligned, new_aligner().width, scratch).withColumnRenamed("id", id_col)


def _with_counts(aligned: DataFrame, width: int, scratch: Scratch) -> DataFrame:
    """Add how many documents have the links of each text."""
    by_source = F.expr(f"link div {width}")
    counts = scratch.keep(aligned.select(F.explode("links").alias("link")).groupBy("link").agg(F.count("*").alias("docs")))
    best = counts.groupBy(by_source.alias("a")).agg(F.max("docs").alias("most"))  # at most a row per token of A
    judged = scratch.keep(
        counts.withColumn("a", by_source).join(best, "a").select("link", "docs", (F.col("docs") == F.col("most")).cast("int").alias("best"))
    )
    used = aligned.select("row", F.explode(F.arrays_zip("links", "uses")).alias("use")).select("row", F.col("use.links").alias("link"), "use.uses")
    frequent = scratch.keep(judged.orderBy(F.desc("docs"), "link").limit(FREQUENT_LINKS))
    rare = judged.join(F.broadcast(frequent.select("link")), "link", "left_anti")

    def summed(found: DataFrame) -> DataFrame:
        uses = F.col("uses")
        sums = {"n_links": uses, "n_best": uses * F.col("best"), "count_sum": uses * F.col("docs")}
        return found.groupBy("row").agg(*(F.sum(value).alias(name) for name, value in sums.items()))

    most = summed(used.join(F.broadcast(frequent), "link"))
    rest = summed(used.join(F.broadcast(frequent.select("link")), "link", "left_anti").join(rare, "link"))
    names = ["n_links", "n_best", "count_sum"]
    sums = most.union(rest).groupBy("row").agg(*(F.sum(name).alias(name) for name in names))
    return aligned.join(sums, "row", "left").select(
        "id", "n_a", "n_b", "n_groups", *(F.coalesce(name, F.lit(0)).alias(name) for name in names), "groups_sha256"
    )
