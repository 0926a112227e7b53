"""Toxicity scores from averaged subword embeddings.

The character n-grams of a text have embeddings; their mean goes through a
linear softmax over two classes. Embeddings and softmax are trained together, so
a misspelt or inflected insult shares most of its n-gram vectors with the
spellings seen in training.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .ngrams import Features, WordSums, adam, select_features
from .texts import labelled_texts, map_texts

ORDERS = (3, 4, 5)
FEATURES = 8192
DIMENSIONS = 8
SCALE = 30  # n-gram shares are small; this brings them to the size of the weights
DECAY = 3e-6  # pulls embeddings that few texts support back to zero
TRAINING_TEXTS_PER_CLASS = 2500


@dataclass
class ToxicityModel:
    features: Features | None
    embeddings: np.ndarray
    softmax: np.ndarray
    bias: float

    def scorer(self):
        """A function from texts to the probability of the toxic class."""
        if self.features is None:
            return lambda texts: np.full(len(texts), 1 / (1 + np.exp(-self.bias)))
        # The softmax is linear, so each n-gram's embedding is projected before it is averaged.
        sums = WordSums(self.features, SCALE * (self.embeddings @ self.softmax)[:, None])
        return lambda texts: 1 / (1 + np.exp(-np.clip(sums.means(texts)[:, 0] + self.bias, -50, 50)))


def fit_toxicity(texts: Sequence[str | None], toxic: Sequence[int], counts: dict[int, int], steps: int = 200) -> ToxicityModel:
    """Trains on ``texts``; ``counts`` says how common each label is, to weight classes sampled unevenly.

    With fewer than two labels there is nothing to learn: every text then gets
    the smoothed share of toxic rows.
    """
    y = np.asarray(toxic, np.float32)
    if len(set(toxic)) < 2:
        share = (counts.get(1, 0) + 1) / (sum(counts.values()) + 2)
        return ToxicityModel(None, np.zeros((0, DIMENSIONS)), np.zeros(DIMENSIONS), float(np.log(share / (1 - share))))
    weights = np.where(y == 1, counts[1] / (y == 1).sum(), counts[0] / (y == 0).sum())
    weights /= weights.sum()
    features = select_features(texts, y, ORDERS, FEATURES)
    x = SCALE * features.matrix(texts)
    random = np.random.default_rng(0)
    embeddings = random.normal(0, 0.1, (features.size, DIMENSIONS)).astype(np.float32)
    softmax = random.normal(0, 0.5, DIMENSIONS).astype(np.float32)

    def gradients(e, w, b):
        mean = x @ e
        error = (weights * (1 / (1 + np.exp(-np.clip(mean @ w + b, -50, 50))) - y)).astype(np.float32)
        return x.T @ np.outer(error, w) + DECAY * e, mean.T @ error, error.sum(keepdims=True)

    embeddings, softmax, bias = adam([embeddings, softmax, np.zeros(1, np.float32)], gradients, steps, 0.05)
    return ToxicityModel(features, embeddings, softmax, float(bias[0]))


def learn_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = TRAINING_TEXTS_PER_CLASS) -> ToxicityModel:
    """Fits on about ``per_class`` texts of each value of ``labels.toxic`` (0 or 1; other values and null are left out)."""
    known = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").cast("int").alias("label"))
    return fit_toxicity(*labelled_texts(docs, known, per_class))


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7, **kept) -> DataFrame:
    """``doc_id``, any ``kept`` column expressions, ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on).

    One row per row of ``docs``. A null or blank text has no n-grams and gets
    the score of the model's bias.
    """

    def start():
        score = model.scorer()

        def scores(texts):
            p = score(texts)
            return {"score": p, "predicted": (p >= threshold).astype(np.int32)}

        return scores

    return map_texts(docs, {"doc_id": F.col("doc_id"), **kept}, "text", start, "score double, predicted int")
