"""Quality scores from attention-based multiple-instance learning over the passages of a text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyguard.llm.training import Adam, held_out, labelled_sample, sigmoid
from tallyguard.llm.words import SPACE, word_hashes

PASSAGE_WORDS = 64
UNITS, ATTENTION_UNITS = 16, 8

#: Kinds of bytes that are counted: capitals, digits, sentence marks, other ASCII marks, bars, non-ASCII bytes.
_KINDS = np.stack(
    [
        np.array([chr(b).isupper() and b < 128 for b in range(256)]),
        np.array([48 <= b < 58 for b in range(256)]),
        np.isin(np.arange(256), list(b".,;:?'\"()-")),
        np.isin(np.arange(256), list(b"!#$%&*+/<=>@[\\]^_`{}~")),
        np.arange(256) == ord("|"),
        np.arange(256) >= 128,
    ]
)


def passages(text: str) -> np.ndarray:
    """A row of features for each run of 64 words of a text; one row of zeros for a text without words.

    Features are the word length and its spread, the share of each kind of
    bytes, of words that end in a mark, repeat the word before, are new in the
    text, or start a run of four words that the text has earlier, and the
    number of words.
    """
    data = text.encode("utf-8", "surrogatepass")
    raw = np.frombuffer(data, np.uint8)
    hashes, starts, ends = word_hashes(data.lower(), SPACE)
    n = len(hashes)
    if not n:
        return np.zeros((1, len(_KINDS) + 7), np.float32)
    first = np.arange(0, n, PASSAGE_WORDS)
    words = np.diff(np.append(first, n))
    size = (ends - starts).astype(np.float64)
    bytes_in = np.add.reduceat(size, first)
    columns = [bytes_in / words, np.sqrt(np.maximum(np.add.reduceat(size**2, first) / words - (bytes_in / words) ** 2, 0))]
    for kind in _KINDS:
        columns.append(np.add.reduceat(kind[raw], starts[first], dtype=np.int64) / bytes_in)
    new, again = np.zeros(n), np.ones(n)
    new[np.unique(hashes, return_index=True)[1]] = 1
    if n > 3:
        runs = hashes[:-3] * np.uint64(3) + hashes[1:-2] * np.uint64(5) + hashes[2:-1] * np.uint64(7) + hashes[3:] * np.uint64(11)
        again[np.unique(runs, return_index=True)[1]] = 0
    again[max(n - 3, 0) :] = 0
    same = np.append(False, hashes[1:] == hashes[:-1])
    columns += [np.add.reduceat(v.astype(float), first) / words for v in (_KINDS[3][raw[ends - 1]], same, new, again)]
    return np.stack([*columns, np.log1p(words)], axis=1).astype(np.float32)


class QualityModel:
    """Encodes passages, weighs them by gated attention and scores the weighted mean."""

    def __init__(self, seed: int = 0):
        rng, n = np.random.default_rng(seed), len(_KINDS) + 7
        self.mean, self.scale = np.zeros(n), np.ones(n)
        self.weights = {
            "encode": rng.standard_normal((n, UNITS)) * 0.3,
            "shift": np.zeros(UNITS),
            "attend": rng.standard_normal((UNITS, ATTENTION_UNITS)) * 0.3,
            "gate": rng.standard_normal((UNITS, ATTENTION_UNITS)) * 0.3,
            "weigh": rng.standard_normal(ATTENTION_UNITS) * 0.3,
            "out": rng.standard_normal(UNITS) * 0.3,
            "bias": np.zeros(1),
        }

    def _forward(self, rows: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, tuple]:
        """Logits of texts whose passages are consecutive rows, starting at ``first``."""
        w = self.weights
        x = np.clip((rows - self.mean) / self.scale, -8, 8)
        encoded = np.tanh(x @ w["encode"] + w["shift"])
        attend, gate = np.tanh(encoded @ w["attend"]), sigmoid(encoded @ w["gate"])
        counts = np.diff(np.append(first, len(rows)))
        weight = (attend * gate) @ w["weigh"]
        weight = np.exp(weight - np.repeat(np.maximum.reduceat(weight, first), counts))
        weight /= np.repeat(np.add.reduceat(weight, first), counts)
        pooled = np.add.reduceat(weight[:, None] * encoded, first, axis=0)
        return pooled @ w["out"] + w["bias"], (x, encoded, attend, gate, weight, pooled, counts)

    def _gradients(self, first: np.ndarray, trace: tuple, wrong: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        x, encoded, attend, gate, weight, pooled, counts = trace
        by_pooled = np.repeat(wrong, counts)[:, None] * w["out"]
        by_weight = (by_pooled * encoded).sum(axis=1)
        by_weight = weight * (by_weight - np.repeat(np.add.reduceat(weight * by_weight, first), counts))
        by_attend = by_weight[:, None] * w["weigh"] * gate * (1 - attend**2)
        by_gate = by_weight[:, None] * w["weigh"] * attend * gate * (1 - gate)
        by_encoded = weight[:, None] * by_pooled + by_attend @ w["attend"].T + by_gate @ w["gate"].T
        by_encoded *= 1 - encoded**2
        return {
            "encode": x.T @ by_encoded,
            "shift": by_encoded.sum(axis=0),
            "attend": encoded.T @ by_attend,
            "gate": encoded.T @ by_gate,
            "weigh": (attend * gate).T @ by_weight,
            "out": pooled.T @ wrong,
            "bias": wrong.sum(keepdims=True),
        }

    def fit(self, texts: list[str], labels: np.ndarray, epochs: int = 60, seed: int = 0) -> QualityModel:
        """Learn from the labels of whole texts."""
        y = np.asarray(labels, float)
        if not 0 < y.sum() < len(y):
            self.weights["out"][:] = 0
            self.weights["bias"][:] = -4.0 if len(y) and not y.any() else 4.0
            return self
        bags = [passages(t) for t in texts]
        every = np.concatenate(bags)
        self.mean, self.scale = every.mean(axis=0), every.std(axis=0) + 1e-3
        rng, adam = np.random.default_rng(seed), Adam(self.weights, 0.01)
        for _ in range(epochs):
            order = rng.permutation(len(y))
            for at in range(0, len(order), 64):
                some = order[at : at + 64]
                first = np.concatenate(([0], np.cumsum([len(bags[k]) for k in some])[:-1]))
                logits, trace = self._forward(np.concatenate([bags[k] for k in some]), first)
                adam.step(self._gradients(first, trace, (sigmoid(logits) - y[some]) / len(some)))
        return self

    def score(self, texts: list[str]) -> list[float]:
        out = []
        for at in range(0, len(texts), 256):
            bags = [passages(t) for t in texts[at : at + 256]]
            first = np.concatenate(([0], np.cumsum([len(b) for b in bags])[:-1]))
            out += sigmoid(self._forward(np.concatenate(bags), first)[0]).tolist()
        return out


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    folds: int = 5,
    held_out_fold: int = 0,
    per_class: int = 2000,
    max_chars: int = 60_000,
) -> QualityModel:
    """Fit a model on at most ``per_class`` labelled documents of each class outside the held-out fold."""
    usable = ~held_out("id", folds, held_out_fold)
    sample = labelled_sample(docs, labels, label_col, usable, id_col, text_col, per_class, max_chars)
    return QualityModel().fit(sample["text"].tolist(), sample["label"].to_numpy())


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id column and ``score`` (0 to 1, higher is better) of every row; null texts count as empty."""
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"], "score": model.score([t or "" for t in batch["text"]])})

    return texts.mapInPandas(score, f"id {texts.schema['id'].dataType.simpleString()}, score double").withColumnRenamed("id", id_col)
