"""Language identification with error-correcting output codes.

Each language has a codeword of +1 and -1. One binary n-gram classifier per bit
predicts on which side of the code a text lies; the language whose codeword
costs the least loss over all bits, weighted by how reliable each bit was in
training, is chosen. Two codewords at almost the same loss mark an ambiguous text.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .ngrams import Features, WordSums, adam, select_features
from .texts import keep_texts, labelled_texts, map_texts

ORDERS = (1, 2, 3)
FEATURES = 4096
SCALE = 30
UNDETERMINED = "und"
TRAINING_TEXTS_PER_LANGUAGE = 1000


def codewords(languages: int) -> np.ndarray:
    """A row of +1 and -1 per language: every split into two sides for up to five, else the best spread of random splits."""
    if languages <= 5:
        splits = [(1, *rest) for rest in product((1, -1), repeat=languages - 1)]
        return np.array(splits[1:] or [(1,) * languages]).T
    random, bits, best = np.random.default_rng(0), 10 + 4 * int(np.ceil(np.log2(languages))), None
    for _ in range(200):
        code = random.choice((-1, 1), (languages, bits))
        apart = (bits - code @ code.T)[~np.eye(languages, dtype=bool)].min() // 2
        if (np.abs(code.sum(axis=0)) < languages).all() and (best is None or apart > best[0]):
            best = (apart, code)
    return best[1]


@dataclass
class LanguageModel:
    languages: list[str]
    features: Features | None
    code: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    reliability: np.ndarray

    def scorer(self):
        """A function from texts to the chosen language, its score and the lead over the second."""
        sums = WordSums(self.features, SCALE * self.weights) if self.features else None

        def decode(texts):
            if not self.languages:
                return np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts)), np.zeros(len(texts))
            margins = (sums.means(texts) if sums else np.zeros((len(texts), self.code.shape[1]))) + self.bias
            loss = np.logaddexp(0, -margins[:, None, :] * self.code) @ self.reliability
            odds = np.exp(loss.min(axis=1, keepdims=True) - loss)
            odds /= odds.sum(axis=1, keepdims=True)
            ranked = np.sort(odds, axis=1)
            lead = ranked[:, -1] - ranked[:, -2] if odds.shape[1] > 1 else ranked[:, -1]
            return np.array(self.languages, object)[odds.argmax(axis=1)], ranked[:, -1], lead

        return decode


def fit_languages(texts: Sequence[str | None], langs: Sequence[str], steps: int = 150) -> LanguageModel:
    """Trains one classifier per code bit. With no language, or one, there is nothing to tell apart and the answer is fixed."""
    names = sorted(set(langs))
    if len(names) < 2:
        return LanguageModel(names, None, np.ones((len(names), 1)), np.zeros((0, 1)), np.ones(1), np.ones(1))
    kinds = np.searchsorted(names, langs)
    code = codewords(len(names))
    sides = code[kinds].astype(np.float32)
    shares = (1 / np.bincount(kinds) / len(names))[kinds].astype(np.float32)[:, None]
    features = select_features(texts, kinds, ORDERS, FEATURES)
    x = SCALE * features.matrix(texts)

    def gradients(w, b):
        error = -shares * sides / (1 + np.exp(np.clip(sides * (x @ w + b), -50, 50)))
        return x.T @ error + 1e-6 * w, error.sum(axis=0)

    w, b = adam([np.zeros((features.size, code.shape[1]), np.float32), np.zeros(code.shape[1], np.float32)], gradients, steps, 0.05)
    wrong = np.clip((((x @ w + b) * sides <= 0) * shares).sum(axis=0), 0.001, 0.499)
    reliability = np.log((1 - wrong) / wrong)
    return LanguageModel(names, features, code, w, b, reliability / reliability.mean())


def learn_languages(docs: DataFrame, per_language: int = TRAINING_TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Fits on about ``per_language`` texts of each non-null ``lang`` of ``docs``."""
    texts, langs, _ = labelled_texts(docs, docs.select("doc_id", F.col("lang").cast("string").alias("label")), per_language)
    return fit_languages(texts, langs)


def _predictor(model: LanguageModel, ambiguous_below: float):
    decode = model.scorer()

    def predict(texts):
        lang, score, lead = decode(texts)
        none = np.array([next(filter(str.isalpha, t or ""), None) is None for t in texts], bool)
        lang[none], score[none], lead[none] = UNDETERMINED, 0.0, 1.0
        return {"lang_pred": lang, "score": score, "ambiguous": lead < ambiguous_below}

    return predict


def predict_languages(docs: DataFrame, model: LanguageModel, ambiguous_below: float = 0.2, **kept) -> DataFrame:
    """``doc_id``, any ``kept`` column expressions, ``lang_pred``, ``score`` (0 to 1) and ``ambiguous``.

    One row per row of ``docs``. A text that is null or has no letter is ``und``
    with score 0 and not ambiguous.
    """
    columns = {"doc_id": F.col("doc_id"), **kept}
    return map_texts(docs, columns, "text", lambda: _predictor(model, ambiguous_below), "lang_pred string, score double, ambiguous boolean")


def keep_identified(docs: DataFrame, model: LanguageModel, ambiguous_below: float = 0.2) -> DataFrame:
    """The rows of ``docs`` whose text is in one of the model's languages, without those it cannot tell."""

    def start():
        predict = _predictor(model, ambiguous_below)

        def accept(texts):
            found = predict(texts)
            return (found["lang_pred"] != UNDETERMINED) & ~found["ambiguous"]

        return accept

    return keep_texts(docs, "text", start)
