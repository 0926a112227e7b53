"""Word shingles of whole texts as 64-bit hashes, computed for a batch of texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_PRIME = np.uint64(0x100000001B3)
_MIX = np.uint64(0x9E3779B97F4A7C15)
_MIX_2 = np.uint64(0xC2B2AE3D27D4EB4F)
_BYTES_AT_ONCE = 1 << 20

#: Words end at these bytes: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: A number above 0 for each byte, the same for a letter from A to Z and its lower case.
LOWER = np.arange(1, 257, dtype=np.uint64)
LOWER[ord("A") : ord("Z") + 1] += np.uint64(32)


def mixed(x: np.ndarray, by: np.uint64 = _MIX) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * by
    x = (x ^ (x >> np.uint64(29))) * _MIX_2
    return x ^ (x >> np.uint64(32))


_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    """base**0 to base**(n - 1), modulo 2**64, from a table kept per Python worker."""
    if base not in _POWERS or len(_POWERS[base]) < n:
        out = np.full(max(n, _BYTES_AT_ONCE), base, np.uint64)
        out[0] = 1
        _POWERS[base] = np.cumprod(out)
    return _POWERS[base][:n]


def span_hashes(values: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Hash of each span of ``values``, the same wherever it stands."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * _powers(int(_PRIME), len(values)))])
    inverse = _powers(pow(int(_PRIME), -1, 1 << 64), len(values))
    return mixed((sums[stops] - sums[starts]) * inverse[starts]) if len(starts) else np.zeros(0, np.uint64)


def word_spans(data: np.ndarray, ends: np.ndarray, between: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each word of texts laid end to end starts and stops, and its text's number; ``between`` marks the bytes that end words."""
    space = between[data]
    first = ~space
    first[1:] &= space[:-1]
    cuts = ends[:-1][ends[:-1] < len(data)]
    first[cuts] = ~space[cuts]  # a text may start in the middle of what looks like a word
    last = ~space
    last[:-1] &= space[1:] | first[1:]
    starts, stops = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, stops, np.searchsorted(ends, starts, side="right")


def word_hashes(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, byte length and text number of each word of texts laid end to end; A to Z count as lower case."""
    starts, stops, text = word_spans(data, ends)
    return span_hashes(LOWER[data], starts, stops), stops - starts, text


def text_parts(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Texts laid end to end, about a megabyte at once: the number of the first, their bytes, and where each ends."""
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + _BYTES_AT_ONCE)) - 1)
        end = min(end, len(texts))
        yield at, data[offsets[at] : offsets[end]], offsets[at + 1 : end + 1] - offsets[at]
        at = end


def shingles(texts: pa.Array, words: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each text, the sorted hashes of its distinct shingles and the letters in each.

    A text with fewer than ``words`` words has one shingle, all of them; one
    without words, or null, has none.
    """
    for _, part, ends in text_parts(texts):
        hashes, lengths, text = word_hashes(part, ends)
        bounds = np.searchsorted(text, np.arange(len(ends) + 1))
        joint, letters = np.zeros(len(hashes), np.uint64), np.zeros(len(hashes), np.int64)
        for k in range(words):
            follow = max(len(hashes) - k, 0)  # words that have one k places on
            joint[:follow] = mixed(joint[:follow] + hashes[k:])
            letters[:follow] += lengths[k:]
        for a, b in zip(bounds[:-1], bounds[1:]):
            if b - a >= words:
                found, where = np.unique(joint[a : b - words + 1], return_index=True)
                yield found, letters[a : b - words + 1][where]
            elif b > a:
                whole = np.zeros(1, np.uint64)
                for h in hashes[a:b]:
                    whole = mixed(whole + h)
                yield whole, lengths[a:b].sum(keepdims=True)
            else:
                yield np.zeros(0, np.uint64), np.zeros(0, np.int64)
