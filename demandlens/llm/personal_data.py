"""Mail addresses, network addresses, card and phone numbers in texts.

Fixed patterns find the usual forms. A linear-chain conditional random field over
the shapes of tokens adds other ways to write them, such as a phone number without
its plus sign or ``name (at) example.com``. It learns from a small table of passages
that the patterns label, each also rewritten in such a way, so it needs no labels
made by hand. What it finds must still pass the checks of its kind.

Only passages around digits and at signs are decoded, as all four kinds have one.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .ngrams import adam
from .texts import map_texts

KINDS = ("email", "ip", "card", "phone")
PASSAGES = 400
_LONGEST_LEARNED = 40
_PASSAGES_AT_ONCE = 512

Span = tuple[int, int, int]  # start, number of the kind, end

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_SIGN = re.compile(r"[0-9@]")
_TRIGGER = re.compile(r"[0-9@]+|[(\[]at[)\]]")
_TOKEN = re.compile(r"[0-9]+|[^\W\d_]+|\S")


def _mails(text: str) -> Iterator[tuple[int, int]]:
    end = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def _digits(text: str) -> list[int]:
    return [int(c) for c in text if "0" <= c <= "9"]


def _is_ip(text: str) -> bool:
    parts = re.findall(r"[0-9]+", text)
    return len(parts) == 4 and all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in parts)


def _is_card(text: str) -> bool:
    digits = _digits(text) if len(text) < 40 else []
    doubled = [d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(reversed(digits))]
    return 12 <= len(digits) <= 19 and sum(doubled) % 10 == 0


def _is_phone(text: str) -> bool:
    return 9 <= len(_digits(text)) <= 15


def plain_spans(text: str | None) -> list[Span]:
    """What the fixed patterns find, in order: per kind the leftmost matches that do not overlap, without those that fail its check."""
    if not text or not _SIGN.search(text):
        return []
    found = [(a, 0, b) for a, b in _mails(text)]
    for kind, pattern, check in ((1, _IP, _is_ip), (2, _CARD, _is_card), (3, _PHONE, _is_phone)):
        found += [(m.start(), kind, m.end()) for m in pattern.finditer(text) if check(m.group())]
    return sorted(found)


def passages(text: str | None) -> Iterator[tuple[int, int]]:
    """Where digits or at signs stand, with some words on both sides."""
    at = None
    for m in _TRIGGER.finditer(text or ""):
        if at and m.start() - at[1] > 48:
            yield _widened(text, *at)
            at = None
        at = (at[0] if at else m.start(), m.end())
    if at:
        yield _widened(text, *at)


def _widened(text: str, start: int, end: int) -> tuple[int, int]:
    space = text.rfind(" ", max(start - 80, 0), max(start - 20, 0))
    stop = text.find(" ", end + 20, end + 80)
    return (space + 1 if space >= 0 else max(start - 20, 0)), (stop if stop >= 0 else min(end + 20, len(text)))


def _shape(token: str) -> str:
    if token[0] in "0123456789":
        n = len(token)
        return f"9:{n if n < 5 else 5 if n < 9 else 9 if n < 12 else 12 if n < 20 else 20}"
    if token[0].isalpha():
        return token if token in ("at", "dot") else f"{'A' if token.isupper() else 'a'}:{min(len(token), 4)}"
    return token


def _tokens(text: str, start: int = 0, end: int | None = None) -> tuple[list[str], list[tuple[int, int]]]:
    """Shapes, marked where white space comes before, and places of the tokens of a passage."""
    found = [(m.start(), m.end()) for m in _TOKEN.finditer(text, start, len(text) if end is None else end)]
    gaps = ["" if a and not text[a - 1].isspace() else " " for a, _ in found]
    return [g + _shape(text[a:b]) for g, (a, b) in zip(gaps, found)], found


def _features(shapes: Sequence[str]) -> list[tuple[str, ...]]:
    s = ["", "", *shapes, "", ""]
    return [
        (s[i], f"{s[i - 1]}|{s[i]}", f"{s[i]}|{s[i + 1]}", f"{s[i - 1]}<", f">{s[i + 1]}", f"{s[i - 2]}|{s[i - 1]}<", f">{s[i + 1]}|{s[i + 2]}", f"{s[i - 1]}|{s[i]}|{s[i + 1]}")
        for i in range(2, len(s) - 2)
    ]


@dataclass
class Chain:
    """A linear-chain random field. Labels: 0 is nothing, ``2 * kind + 1`` begins a span and the next number goes on with it."""

    features: dict[str, int]
    weights: np.ndarray
    steps: np.ndarray

    def numbers(self, shapes: Iterable[Sequence[str]]) -> np.ndarray:
        """Feature numbers by passage, token and template. Each passage ends with at least one token of nothing."""
        held = [[[self.features.get(f, 0) for f in token] for token in _features(s)] for s in shapes]
        out = np.zeros((len(held), max(map(len, held)) + 1, 8), np.int32)
        for row, tokens in zip(out, held):
            row[: len(tokens)] = np.array(tokens).reshape(-1, 8)
        return out

    def scores(self, numbers: np.ndarray) -> np.ndarray:
        scores = self.weights[numbers].sum(axis=2)
        scores[..., 1:][(numbers == 0).all(axis=2)] = -1e4
        return scores

    def decode(self, shapes: Sequence[Sequence[str]]) -> np.ndarray:
        """The likeliest labels of each passage (Viterbi)."""
        scores = self.scores(self.numbers(shapes))
        steps, back = self.steps + _FORBIDDEN, []
        best = scores[:, 0] + _FORBIDDEN[0]
        for t in range(1, scores.shape[1]):
            reached = best[:, :, None] + steps
            back.append(reached.argmax(axis=1))
            best = reached.max(axis=1) + scores[:, t]
        labels = [best.argmax(axis=1)]
        for came in reversed(back):
            labels.append(np.take_along_axis(came, labels[-1][:, None], 1)[:, 0])
        return np.stack(labels[::-1], axis=1)


_LABELS = 2 * len(KINDS) + 1
#: A span goes on only after its own kind.
_FORBIDDEN = np.zeros((_LABELS, _LABELS))
for _kind in range(len(KINDS)):
    _FORBIDDEN[:, 2 * _kind + 2] = -1e4
    _FORBIDDEN[[2 * _kind + 1, 2 * _kind + 2], 2 * _kind + 2] = 0


def fit_chain(examples: Sequence[tuple[Sequence[str], Sequence[int]]], rounds: int = 50) -> Chain:
    """Fits a chain to shapes and labels of passages by the likelihood of the labels."""
    features: dict[str, int] = {}
    for shapes, _ in examples:
        for token in _features(shapes):
            for f in token:
                features.setdefault(f, len(features) + 1)
    chain = Chain(features, np.zeros((len(features) + 1, _LABELS)), np.zeros((_LABELS, _LABELS)))
    if not examples:
        return chain
    numbers = chain.numbers([s for s, _ in examples])
    gold = np.zeros(numbers.shape[:2], int)
    for row, (_, labels) in zip(gold, examples):
        row[: len(labels)] = labels
    n, length = gold.shape
    pairs = np.bincount((gold[:, :-1] * _LABELS + gold[:, 1:]).ravel(), minlength=_LABELS**2).reshape(_LABELS, _LABELS)
    own = np.eye(_LABELS)[gold]

    def gradients(weights, steps):
        scores, allowed = Chain(features, weights, steps).scores(numbers), np.exp(steps + _FORBIDDEN)
        fit = np.exp(scores - scores.max(axis=2, keepdims=True))
        before, after, size = np.empty_like(fit), np.ones_like(fit), np.empty((n, length, 1))
        for t in range(length):  # each step is scaled to add up to one
            reached = before[:, t - 1] @ allowed if t else np.exp(_FORBIDDEN[0])
            before[:, t] = reached * fit[:, t]
            size[:, t] = before[:, t].sum(axis=1, keepdims=True)
            before[:, t] /= size[:, t]
        onward = np.empty_like(fit)
        for t in range(length - 1, -1, -1):
            onward[:, t] = fit[:, t] * after[:, t] / size[:, t]
            if t:
                after[:, t - 1] = onward[:, t] @ allowed.T
        off = (before * after - own) / n
        of_weights = np.stack([np.bincount(numbers.ravel(), np.repeat(off[..., k].ravel(), 8), len(weights)) for k in range(_LABELS)], axis=1)
        of_weights[0] = 0
        expected = allowed * np.einsum("nta,ntb->ab", before[:, :-1], onward[:, 1:], optimize=True)
        return of_weights + 1e-4 * weights, (expected - pairs) / n

    adam([chain.weights, chain.steps], gradients, rounds, 0.2)
    return chain


def labelled_passage(text: str) -> tuple[list[str], list[int]]:
    """Shapes of a passage's tokens with the labels that the fixed patterns give them."""
    shapes, places = _tokens(text)
    labels, free = [0] * len(shapes), 0
    for start, kind, end in plain_spans(text):
        inside = [i for i, (a, b) in enumerate(places) if start <= a and b <= end and i >= free]
        for i in inside:
            labels[i] = 2 * kind + 1 + (i != inside[0])
            free = i + 1
    return shapes, labels


def rewritten(shapes: Sequence[str], labels: Sequence[int]) -> tuple[list[str], list[int]]:
    """The same passage with phone numbers lacking their plus sign and ``(at)`` for the at sign of addresses."""
    out: list[tuple[str, int]] = []
    drop = False
    for shape, label in zip(shapes, labels):
        if label == 7 and shape.strip() == "+":
            drop = True
        elif label == 2 and shape == "@":
            out += [(" (", 2), ("at", 2), (")", 2)]
        else:
            out.append((" " + shape.strip(), 7) if drop else (shape, label))
            drop = False
    return [s for s, _ in out], [k for _, k in out]


def learn_personal_data(docs: DataFrame, size: int = PASSAGES) -> Chain:
    """A chain fitted to at most ``size`` different passages of ``docs``, chosen by their hash."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [t[a:b] for t in batch.column(0).to_pylist() for a, b in passages(t) if b - a < 8 * _LONGEST_LEARNED]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.string())], ["passage"])

    found = docs.select(F.col("text").cast("string")).mapInArrow(cut, "passage string").distinct()
    chosen = found.orderBy(F.xxhash64("passage"), "passage").limit(size).toArrow().column(0).to_pylist()
    examples = [e for e in map(labelled_passage, chosen) if len(e[0]) <= _LONGEST_LEARNED]
    return fit_chain(examples + [r for e in examples if (r := rewritten(*e))[0] != e[0]])


_CHECKS: tuple[Callable[[str], bool], ...] = (
    lambda text: re.fullmatch(r"[\w.%+-]+ ?[(\[]at[)\]] ?[\w-]+(\.[\w-]+)+", text) is not None,
    _is_ip,
    _is_card,
    _is_phone,
)


def added_spans(chain: Chain, texts: Sequence[str | None], plain: Sequence[list[Span]]) -> list[list[Span]]:
    """Spans that the chain finds besides the plain ones, none overlapping another."""
    found: list[list[Span]] = [[] for _ in texts]
    held = [(i, *_tokens(t, a, b)) for i, t in enumerate(texts) if t for a, b in passages(t)]
    held = sorted((h for h in held if h[1]), key=lambda h: len(h[1]))  # passages decoded together are alike in length
    for at in range(0, len(held), _PASSAGES_AT_ONCE):
        part = held[at : at + _PASSAGES_AT_ONCE]
        for (i, _, places), labels in zip(part, chain.decode([s for _, s, _ in part])):
            for k in np.flatnonzero(labels[: len(places)] % 2).tolist():
                end = k + 1
                while end < len(places) and labels[end] == labels[k] + 1:
                    end += 1
                start, stop, kind = places[k][0], places[end - 1][1], int(labels[k]) // 2
                clear = all(stop <= a or b <= start for a, _, b in (*plain[i], *found[i]))
                if clear and _CHECKS[kind](texts[i][start:stop]):
                    found[i].append((start, kind, stop))
    return found


def written(spans: Iterable[Span]) -> str:
    """``kind:start:end`` of each span in order, comma-joined; places count code points and ``end`` is exclusive."""
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in sorted(spans))


def find_personal_data(docs: DataFrame, chain: Chain) -> DataFrame:
    """``doc_id``, the number of plain finds of each kind, ``base_sha256`` and ``spans``.

    ``n_email``, ``n_ip``, ``n_card`` and ``n_phone`` count what the fixed patterns find, and
    ``base_sha256`` is a digest of it; ``spans`` lists this and what ``chain`` adds. One row per row
    of ``docs``. A null text counts as empty and has no spans.
    """
    def start():
        def find(texts):
            plain = list(map(plain_spans, texts))
            added = added_spans(chain, texts, plain)
            counts = {f"n_{name}": [sum(kind == k for _, kind, _ in p) for p in plain] for k, name in enumerate(KINDS)}
            digests = [sha256(written(p).encode()).hexdigest() for p in plain]
            return {**counts, "base_sha256": digests, "spans": [written(p + a) for p, a in zip(plain, added)]}

        return find

    counts = ", ".join(f"n_{name} long" for name in KINDS)
    return map_texts(docs, {"doc_id": F.col("doc_id")}, "text", start, f"{counts}, base_sha256 string, spans string")
