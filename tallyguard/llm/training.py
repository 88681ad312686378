"""What the classifiers share: bounded labelled samples and an optimizer."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(id_col: str, folds: int, fold: int) -> Column:
    """Whether a row is kept from training: its id, as text, has this CRC-32 remainder. Rows without an id are not."""
    return F.coalesce(F.crc32(F.col(f"`{id_col}`").cast("string")) % folds == fold, F.lit(False))


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, usable: Column, id_col: str, text_col: str, per_class: int, max_chars: int
) -> pd.DataFrame:
    """Texts and labels of at most ``per_class`` documents of each class.

    Documents are picked by a hash of their id.  Null labels and texts of more
    than ``max_chars`` characters are left out, and a repeated text counts
    once, so the sample never exceeds 2 * per_class * max_chars characters.
    """
    own = labels.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{label_col}`").alias("label")).where(usable)
    order = F.xxhash64("id")
    parts = [own.where(F.col("label") == k).distinct().orderBy(order, "id").limit(per_class) for k in (0, 1)]
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    chosen = texts.where(F.length("text") <= max_chars).join(F.broadcast(parts[0].union(parts[1])), "id")
    found = chosen.select("id", "text", "label").toPandas().sort_values(["id", "text"])
    return found.drop_duplicates("text").drop(columns="id").reset_index(drop=True)


class Adam:
    """Adam steps on a dictionary of arrays."""

    def __init__(self, weights: dict[str, np.ndarray], rate: float):
        self._weights, self._rate, self._step = weights, rate, 0
        self._mean = {k: np.zeros_like(v) for k, v in weights.items()}
        self._square = {k: np.zeros_like(v) for k, v in weights.items()}

    def step(self, gradients: dict[str, np.ndarray]) -> None:
        self._step += 1
        for k, g in gradients.items():
            self._mean[k] += 0.1 * (g - self._mean[k])
            self._square[k] += 0.001 * (g * g - self._square[k])
            mean = self._mean[k] / (1 - 0.9**self._step)
            self._weights[k] -= self._rate * mean / (np.sqrt(self._square[k] / (1 - 0.999**self._step)) + 1e-8)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)
