"""Hashed character n-grams of words, and linear document scores built from them.

A document's features are the n-grams of its words (``<word>``, with boundary
marks, plus the word as a whole), hashed to ``2**BITS`` buckets. A linear model
keeps a vector for each selected bucket. Since its document value is the mean of
its n-gram vectors, the vectors of a word's n-grams can be summed once per word:
tasks keep these sums in a bounded cache and add them up per document.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import chain, count, islice

import numpy as np

BITS = 20
_PRIME = np.uint64(0x100000001B3)
_MIX = np.uint64(0x9E3779B97F4A7C15)
_WORDS_AT_ONCE = 20_000
_CACHED_WORDS = 150_000


def words_of(text: str | None) -> list[str]:
    """Lower-case words between white space; none for null."""
    return text.lower().split() if text else []


def word_buckets(words: Sequence[str], orders: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the n-grams of ``words``, word by word, and the number of n-grams per word."""
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 2
    codes = np.frombuffer(("<" + "><".join(words) + ">").encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    starts = np.cumsum(lengths) - lengths
    left = np.repeat(starts + lengths, lengths) - np.arange(len(codes))
    hashes = np.zeros((len(codes), len(orders) + 1), np.uint64)
    valid = np.zeros(hashes.shape, bool)
    rolling = np.zeros(len(codes), np.uint64)
    for n in range(1, max(orders) + 1):
        part = codes[n - 1 :] if n > 1 else codes
        rolling = rolling[: len(part)] * _PRIME + part + np.uint64(1)
        if n in orders:
            k = list(orders).index(n)
            hashes[: len(rolling), k] = rolling + np.uint64(n)
            valid[:, k] = left >= n
    powers = np.cumprod(np.full(int(lengths.max()), _MIX | np.uint64(1), np.uint64))
    whole = np.add.reduceat((codes + np.uint64(7)) * powers[np.arange(len(codes)) - np.repeat(starts, lengths)], starts)
    hashes[starts, -1] = whole
    valid[starts, -1] = True
    mixed = (hashes ^ (hashes >> np.uint64(31))) * _MIX >> np.uint64(64 - BITS)
    return mixed[valid].astype(np.int64), np.add.reduceat(valid.sum(axis=1), starts)


@dataclass
class Features:
    """The buckets a model uses: ``slot[bucket]`` is a feature number, or ``size`` for a bucket left out."""

    orders: tuple[int, ...]
    slot: np.ndarray
    size: int

    def matrix(self, texts: Iterable[str | None]) -> np.ndarray:
        """One row per text: the share of each feature among the text's n-grams."""
        rows = []
        for text in texts:
            row = np.zeros(self.size, np.float32)
            if words := words_of(text):
                found, _ = word_buckets(words, self.orders)
                row = (np.bincount(self.slot[found], minlength=self.size + 1)[:-1] / len(found)).astype(np.float32)
            rows.append(row)
        return np.stack(rows) if rows else np.zeros((0, self.size), np.float32)


def select_features(texts: Sequence[str | None], classes: np.ndarray, orders: Sequence[int], size: int) -> Features:
    """The ``size`` buckets whose presence in a text tells most about its class (mutual information)."""
    kinds = np.unique(classes)
    present = np.zeros((len(kinds), 1 << BITS), np.float32)
    for text, kind in zip(texts, np.searchsorted(kinds, classes)):
        if words := words_of(text):
            present[kind, np.unique(word_buckets(words, orders)[0])] += 1
    totals = np.array([(classes == k).sum() for k in kinds], np.float32)[:, None]
    n, seen = totals.sum(), present.sum(axis=0)
    gain = np.zeros(1 << BITS, np.float32)
    for cell, margin in ((present, seen), (totals - present, n - seen)):
        with np.errstate(divide="ignore", invalid="ignore"):
            gain += np.nan_to_num(cell * np.log(cell * n / (totals * margin)), nan=0.0, posinf=0.0, neginf=0.0).sum(axis=0)
    gain[seen < 2] = 0
    best = np.argsort(-gain, kind="stable")[:size]
    best = np.sort(best[gain[best] > 0])
    slot = np.full(1 << BITS, len(best), np.int32)
    slot[best] = np.arange(len(best))
    return Features(tuple(orders), slot, len(best))


def adam(params: list[np.ndarray], gradients, steps: int, rate: float) -> list[np.ndarray]:
    """Minimises by full-batch Adam; ``gradients(*params)`` returns one gradient per parameter."""
    first, second = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    for t in range(1, steps + 1):
        for p, g, m, v in zip(params, gradients(*params), first, second):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            p -= rate * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.999**t)) + 1e-8)
    return params


class WordSums:
    """Mean feature vector of whole texts, from per-word sums kept in a bounded cache."""

    def __init__(self, features: Features, vectors: np.ndarray):
        self.features = features
        self.vectors = np.vstack([vectors, np.zeros((1, vectors.shape[1]))]).astype(np.float32)
        self._forget()

    def _forget(self) -> None:
        self.index: dict[str, int] = defaultdict(count().__next__)
        self.sums = np.zeros((0, self.vectors.shape[1] + 1), np.float32)

    def _learn(self, known: int) -> None:
        new = list(islice(self.index, known, None))
        parts = []
        for at in range(0, len(new), _WORDS_AT_ONCE):
            found, sizes = word_buckets(new[at : at + _WORDS_AT_ONCE], self.features.orders)
            sums = np.add.reduceat(self.vectors[self.features.slot[found]], np.cumsum(sizes) - sizes, axis=0)
            parts.append(np.column_stack([sums, sizes]).astype(np.float32))
        needed = known + len(new)
        if needed > len(self.sums):
            grown = np.zeros((max(needed, 2 * len(self.sums)), self.sums.shape[1]), np.float32)
            grown[:known] = self.sums[:known]
            self.sums = grown
        self.sums[known:needed] = np.vstack(parts)

    def means(self, texts: Sequence[str | None]) -> np.ndarray:
        """One row per text; zeros where a text has no words."""
        out = np.zeros((len(texts), self.vectors.shape[1]))
        for at in range(0, len(texts), 200):
            words = [words_of(t) for t in texts[at : at + 200]]
            lengths = np.fromiter(map(len, words), np.int64, len(words))
            if not lengths.sum():
                continue
            if len(self.index) > _CACHED_WORDS:
                self._forget()
            known = len(self.index)
            ids = np.fromiter(map(self.index.__getitem__, chain.from_iterable(words)), np.int64, lengths.sum())
            if len(self.index) > known:
                self._learn(known)
            full = np.flatnonzero(lengths)
            starts = (np.cumsum(lengths) - lengths)[full]
            sums = np.add.reduceat(self.sums[ids], starts, axis=0, dtype=np.float64)
            out[at + full] = sums[:, :-1] / sums[:, -1:]
        return out
