"""Toxicity scores from a bidirectional gated recurrent network with attention over words and characters."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyguard.llm.bpe import in_blocks
from tallyguard.llm.memory import giving_back
from tallyguard.llm.training import Adam, held_out, labelled_sample, sigmoid
from tallyguard.llm.words import NOT_ALPHANUMERIC, prefix_hashes

#: Words in a window, and from one window's start to the next.
WINDOW, STRIDE = 32, 16

#: Units in each direction, and inputs for a word and for each of its beginnings.
UNITS, INPUTS = 8, 5

#: Characters (bytes) of a word's beginnings, which catch inflected forms of a word.
BEGINNINGS = (5, 7)

#: Words and beginnings with inputs of their own: those whose use differs most between the classes.
VOCABULARY, MIN_DOCUMENTS = 8192, 4

#: Bits of the number of a group of three characters (bytes).  A word's groups give it two more inputs, whether or not the word is known.
LETTER_BITS, LETTER_INPUTS = 15, 2

#: Standard errors by which a group's use differs between the classes without any meaning.
CHANCE = 4


class Words(NamedTuple):
    """The words of a text: hashes of each word and of its beginnings, and its characters as overlapping groups of three."""

    hashes: np.ndarray
    groups: np.ndarray
    lengths: np.ndarray


def _read(text: str) -> Words:
    data = text.encode("utf-8", "surrogatepass").lower()
    starts, ends, hashes = prefix_hashes(data, NOT_ALPHANUMERIC, BEGINNINGS)
    raw = np.frombuffer(data, np.uint8)
    separate = NOT_ALPHANUMERIC[raw]
    around = np.zeros(len(raw) + 2, np.uint32)
    around[1:-1] = np.where(separate, 0, raw)  # a word's edges are part of its first and last group
    codes = (around[:-2] << np.uint32(16)) | (around[1:-1] << np.uint32(8)) | around[2:]
    groups = (codes[~separate] * np.uint32(2654435761)) >> np.uint32(32 - LETTER_BITS)
    return Words(np.stack([h + np.uint64(k) for k, h in enumerate(hashes)], axis=1), groups.astype(np.uint16), ends - starts)


def _telling(numbers: list[np.ndarray], y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The values that occur in texts, and how much more of the toxic texts than of the others hold each, in standard errors."""
    own = [np.unique(n) for n in numbers]
    found, codes = np.unique(np.concatenate(own), return_inverse=True)
    seen, toxic = np.bincount(codes), np.bincount(codes, weights=np.repeat(y, list(map(len, own))))
    share = seen / len(y)
    excess = toxic / y.sum() - (seen - toxic) / (len(y) - y.sum())
    telling = excess / np.sqrt(share * (1 - share) * (1 / y.sum() + 1 / (len(y) - y.sum())) + 1e-9)
    telling[seen < MIN_DOCUMENTS] = 0
    return found, telling


def _window_starts(n: int) -> np.ndarray:
    """Windows cover every word; the last one begins a stride or less before the rest ends."""
    return np.arange(0, max(n - WINDOW + STRIDE, 1), STRIDE)


class ToxicityModel:
    """Scores all overlapping windows of a text, and the text by its most toxic windows and their number."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.words = np.zeros(1, np.uint64)
        self.letters = np.zeros(1 << LETTER_BITS, np.float32)
        self.weights = {"word": np.zeros((2, INPUTS))}
        for way in ("ahead", "back"):
            self.weights[f"in_{way}"] = rng.standard_normal((INPUTS * (1 + len(BEGINNINGS)) + LETTER_INPUTS, 3 * UNITS)) * 0.3
            self.weights[f"own_{way}"] = rng.standard_normal((UNITS, 3 * UNITS)) * 0.3
            self.weights[f"bias_{way}"] = np.zeros(3 * UNITS)
        self.weights |= {"attend": np.zeros(2 * UNITS), "out": rng.standard_normal(2 * UNITS) * 0.3, "bias": np.zeros(1)}
        self.summary = {"weights": np.zeros(4), "bias": np.full(1, -4.0)}

    def _ids(self, hashes: np.ndarray) -> np.ndarray:
        """Places in the vocabulary from 1; 0 for other words."""
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return np.where(self.words[at] == hashes, at + 1, 0)

    def _letter_inputs(self, groups: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The mean and the highest value of the groups of characters of each word, a row for each word."""
        if not len(lengths):
            return np.zeros((0, LETTER_INPUTS), np.float32)
        values, first = self.letters[groups], np.concatenate(([0], np.cumsum(lengths)[:-1]))
        return np.stack((np.add.reduceat(values, first) / lengths, np.maximum.reduceat(values, first)), axis=1).astype(np.float32)

    def _inputs(self, ids: np.ndarray, letters: np.ndarray, kind: type = np.float32) -> np.ndarray:
        words = self.weights["word"].astype(kind)[ids].reshape(*ids.shape[:-1], -1)
        return np.concatenate((words, letters.astype(kind)), axis=-1)

    def _forward(self, x: np.ndarray, filled: np.ndarray) -> tuple[np.ndarray, dict]:
        """Logits of windows (windows, words, inputs), and what the gradients need."""
        w = self.weights
        trace, states = {}, []
        for way in ("ahead", "back"):
            given = x @ w[f"in_{way}"].astype(x.dtype) + w[f"bias_{way}"].astype(x.dtype)
            own = w[f"own_{way}"].astype(x.dtype)
            h = np.zeros((len(x), UNITS), x.dtype)
            out, steps = np.zeros((len(x), x.shape[1], UNITS), x.dtype), []
            for t in range(x.shape[1]) if way == "ahead" else reversed(range(x.shape[1])):
                from_own = h @ own
                gates = sigmoid(given[:, t, : 2 * UNITS] + from_own[:, : 2 * UNITS])
                keep, reset = gates[:, :UNITS], gates[:, UNITS:]
                new = np.tanh(given[:, t, 2 * UNITS :] + reset * from_own[:, 2 * UNITS :])
                following = np.where(filled[:, t, None], new + keep * (h - new), h)
                steps.append((t, h, keep, reset, new, from_own[:, 2 * UNITS :]))
                out[:, t] = h = following
            trace[way] = steps
            states.append(out)
        both = np.concatenate(states, axis=2)
        attention = np.where(filled, both @ w["attend"].astype(x.dtype), -1e9)
        attention = np.exp(attention - attention.max(axis=1, keepdims=True))
        attention /= attention.sum(axis=1, keepdims=True)
        pooled = (attention[:, None] @ both)[:, 0]
        return pooled @ w["out"].astype(x.dtype) + w["bias"].astype(x.dtype), trace | {"both": both, "attention": attention, "pooled": pooled}

    def _gradients(self, x: np.ndarray, filled: np.ndarray, ids: np.ndarray, trace: dict, wrong: np.ndarray) -> dict:
        """Gradients of the loss, given its derivative by each window's logit."""
        w = self.weights
        both, attention = trace["both"], trace["attention"]
        out = {"out": trace["pooled"].T @ wrong, "bias": wrong.sum(keepdims=True)}
        pooled = wrong[:, None] * w["out"]
        by_attention = (both @ pooled[:, :, None])[..., 0]
        by_score = attention * (by_attention - (attention * by_attention).sum(axis=1, keepdims=True))
        out["attend"] = np.einsum("nt,nth->h", by_score, both)
        by_state = attention[..., None] * pooled[:, None] + by_score[..., None] * w["attend"]
        by_input = np.zeros(x.shape)
        for k, way in enumerate(("ahead", "back")):
            own, later = w[f"own_{way}"], np.zeros((len(x), UNITS))
            given, from_own = np.zeros((*x.shape[:2], 3 * UNITS)), np.zeros_like(own)
            for t, before, keep, reset, new, candidate in reversed(trace[way]):
                total = by_state[:, t, k * UNITS : (k + 1) * UNITS] + later
                here = np.where(filled[:, t, None], total, 0)
                by_new = here * (1 - keep) * (1 - new * new)
                by_keep = here * (before - new) * keep * (1 - keep)
                by_reset = by_new * candidate * reset * (1 - reset)
                given[:, t] = np.concatenate((by_keep, by_reset, by_new), axis=1)
                by_own = np.concatenate((by_keep, by_reset, by_new * reset), axis=1)
                from_own += before.T @ by_own
                later = by_own @ own.T + here * keep + (total - here)
            out[f"own_{way}"] = from_own
            out[f"bias_{way}"] = given.sum(axis=(0, 1))
            out[f"in_{way}"] = np.einsum("nti,ntg->ig", x, given)
            by_input += given @ w[f"in_{way}"].T
        by_word = np.zeros_like(w["word"])
        np.add.at(by_word, ids[filled], by_input[..., :-LETTER_INPUTS].reshape(*ids.shape, INPUTS)[filled])
        by_word[0] = 0
        return out | {"word": by_word}

    def _choose_words(self, read: list[Words], y: np.ndarray, rng: np.random.Generator) -> None:
        """Give inputs to the most telling words and beginnings, starting from how telling they are, and values to groups of characters."""
        groups, telling = _telling([r.groups for r in read], y)
        # Among so many groups some are a few standard errors off by chance.
        self.letters[groups] = np.clip(np.sign(telling) * np.maximum(np.abs(telling) - CHANCE, 0) / 4, -2, 3)
        found, telling = _telling([r.hashes for r in read], y)
        chosen = np.sort(np.argsort(-np.abs(telling), kind="stable")[:VOCABULARY])
        self.words = found[chosen]
        self.weights["word"] = rng.standard_normal((len(chosen) + 1, INPUTS)) * 0.05
        self.weights["word"][1:, 0] = np.clip(telling[chosen] / 4, -2, 3)
        self.weights["word"][0] = 0

    def fit(self, texts: list[str], labels: np.ndarray, epochs: int = 12, seed: int = 0) -> ToxicityModel:
        """Learn from labelled texts.

        The network sees the window with the most telling words of each text,
        and a random one of each clean text.  Then the weights of the summary
        are learned from the window scores of all texts.
        """
        rng = np.random.default_rng(seed)
        read = [_read(t) for t in texts]
        kept = [k for k, r in enumerate(read) if len(r.hashes)]
        read, y = [read[k] for k in kept], np.asarray(labels, float)[kept]
        if not 0 < y.sum() < len(y):
            self.summary["bias"][:] = 4.0 if len(y) and y.all() else -4.0
            return self
        self._choose_words(read, y, rng)
        windows, spelled, owner_labels = [], [], []
        for r, label in zip(read, y):
            ids, of_letters = self._ids(r.hashes), self._letter_inputs(r.groups, r.lengths)
            starts = _window_starts(len(ids))
            telling = np.concatenate(([0], np.cumsum(np.maximum(self.weights["word"][ids, 0], 0).sum(axis=1))))
            top = int((telling[np.minimum(starts + WINDOW, len(ids))] - telling[starts]).argmax())
            for k in {top} | ({int(rng.integers(len(starts)))} if not label else set()):
                windows.append(ids[starts[k] : starts[k] + WINDOW])
                spelled.append(of_letters[starts[k] : starts[k] + WINDOW])
                owner_labels.append(label)
        ids = np.zeros((len(windows), WINDOW, 1 + len(BEGINNINGS)), int)
        filled = np.arange(WINDOW) < np.array(list(map(len, windows)))[:, None]
        ids[filled] = np.concatenate(windows)
        letters = np.zeros((len(windows), WINDOW, LETTER_INPUTS))
        letters[filled] = np.concatenate(spelled)
        wanted = np.array(owner_labels)
        adam = Adam(self.weights, 0.01)
        for _ in range(epochs):
            order = rng.permutation(len(wanted))
            for at in range(0, len(order), 128):
                rows = order[at : at + 128]
                x = self._inputs(ids[rows], letters[rows], np.float64)
                logits, trace = self._forward(x, filled[rows])
                wrong = (sigmoid(logits) - wanted[rows]) / len(rows)
                adam.step(self._gradients(x, filled[rows], ids[rows], trace, wrong))
        summaries = np.concatenate([self._summaries(read[at : at + 200]) for at in range(0, len(read), 200)])
        adam = Adam(self.summary, 0.02)
        for _ in range(1500):
            wrong = (sigmoid(summaries @ self.summary["weights"] + self.summary["bias"]) - y) / len(y)
            adam.step({"weights": summaries.T @ wrong + 1e-3 * self.summary["weights"], "bias": wrong.sum(keepdims=True)})
        return self

    def _summaries(self, read: list[Words]) -> np.ndarray:
        """For each text: its highest window logit, the expected toxic windows, their share, and its length."""
        lengths = np.array([len(r.hashes) for r in read])
        ids = self._ids(np.concatenate([*(r.hashes for r in read), np.zeros((WINDOW, 1 + len(BEGINNINGS)), np.uint64)]))
        letters = self._letter_inputs(np.concatenate([r.groups for r in read]), np.concatenate([r.lengths for r in read]))
        x = self._inputs(ids, np.concatenate((letters, np.zeros((WINDOW, LETTER_INPUTS), np.float32))))
        offsets = np.concatenate(([0], np.cumsum(lengths)))
        starts = [_window_starts(n) for n in lengths]
        counts = np.array(list(map(len, starts)))
        first = np.concatenate([s + at for s, at in zip(starts, offsets)])
        end = np.repeat(offsets[1:], counts)
        logits = []
        for at in range(0, len(first), 1024):
            places = first[at : at + 1024, None] + np.arange(WINDOW)
            logits.append(self._forward(x[places], places < end[at : at + 1024, None])[0])
        logits = np.clip(np.concatenate(logits).astype(float), -8, 8)
        firsts = np.concatenate(([0], np.cumsum(counts)[:-1]))
        toxic = np.add.reduceat(sigmoid(logits), firsts)
        return np.stack([np.maximum.reduceat(logits, firsts), np.log(toxic), np.log(toxic / counts), np.log(counts)], axis=1)

    def score(self, texts: list[str]) -> list[float]:
        """The probability that each text is toxic; a text without words scores 0."""
        out = []
        for some in in_blocks(texts, 400_000):
            read = [_read(t) for t in some]
            scores = sigmoid(self._summaries(read) @ self.summary["weights"] + self.summary["bias"])
            out += np.where([len(r.hashes) > 0 for r in read], scores, 0).tolist()
        return out


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    folds: int = 3,
    held_out_fold: int = 1,
    per_class: int = 2000,
    max_chars: int = 20_000,
) -> ToxicityModel:
    """Fit a model on at most ``per_class`` labelled documents of each class outside the held-out fold."""
    usable = ~held_out("id", folds, held_out_fold)
    sample = labelled_sample(docs, labels, label_col, usable, id_col, text_col, per_class, max_chars)
    return ToxicityModel().fit(sample["text"].tolist(), sample["label"].to_numpy())


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id column and ``score`` (0 to 1) of every row; null, empty and wordless texts score 0."""
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))

    @giving_back
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"], "score": model.score([t or "" for t in batch["text"]])})

    return texts.mapInPandas(score, f"id {texts.schema['id'].dataType.simpleString()}, score double").withColumnRenamed("id", id_col)


def without_toxic(docs: DataFrame, model: ToxicityModel, threshold: float, text_col: str = "text") -> DataFrame:
    """The rows whose own text scores below a threshold, with all columns."""

    @F.pandas_udf("double")
    @giving_back
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(model.score([t or "" for t in texts]), dtype=float)

    return docs.where(score(F.col(f"`{text_col}`")) < threshold)
