"""Byte-level byte-pair encoding and decoding from a file of token ranks.

A pre-token that is itself a token is resolved by a minimal perfect hash of the
vocabulary. Any other is merged: its bytes form a linked list, and a heap gives
the pair of neighbours with the lowest rank, the leftmost first.
"""

from __future__ import annotations

import base64
from collections.abc import Sequence
from functools import lru_cache
from hashlib import blake2b
from heapq import heapify, heappop, heappush
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .texts import map_texts
from .tokens import BYTE_LEVEL_SPLIT, Memo

_MASK = (1 << 64) - 1
_NONE = -1
#: Merging a pre-token takes far longer than looking it up, so more are remembered than elsewhere.
_REMEMBERED = 400_000


class PerfectHash:
    """Maps n byte strings one to one onto 0 to n - 1.

    Keys fall into small buckets. Large buckets first, each bucket gets a seed
    that sends all its keys to free places; buckets of one key name their place.
    """

    def __init__(self, keys: Sequence[bytes]):
        self.size = len(keys)
        self.seeds = [0] * self.size
        self.keys: list[bytes | None] = [None] * self.size
        buckets: dict[int, list[tuple[bytes, int]]] = {}
        for key in keys:
            h = self._hash(key)
            buckets.setdefault(h % self.size, []).append((key, h))
        taken = bytearray(self.size)
        ordered = sorted(buckets.items(), key=lambda b: (-len(b[1]), b[0]))
        for bucket, members in ordered:
            if len(members) == 1:
                break
            seed = 1
            while True:
                places = {self._place(h, seed) for _, h in members}
                if len(places) == len(members) and not any(taken[p] for p in places):
                    break
                seed += 1
            self.seeds[bucket] = seed
            for key, h in members:
                self._take(self._place(h, seed), key, taken)
        free = (i for i in range(self.size) if not taken[i])
        for bucket, members in [b for b in ordered if len(b[1]) == 1]:
            place = next(free)
            self.seeds[bucket] = -place - 1
            self._take(place, members[0][0], taken)

    def _take(self, place: int, key: bytes, taken: bytearray) -> None:
        taken[place], self.keys[place] = 1, key

    @staticmethod
    def _hash(key: bytes) -> int:
        return int.from_bytes(blake2b(key, digest_size=8).digest(), "little")

    def _place(self, h: int, seed: int) -> int:
        x = (h ^ seed * 0x9E3779B97F4A7C15) & _MASK
        return (((x ^ x >> 32) * 0xD6E8FEB86659FD93 & _MASK) >> 20) % self.size

    def find(self, key: bytes) -> int:
        """The place of ``key``, or -1 if it is not one of the keys."""
        if not self.size:
            return -1
        h = self._hash(key)
        seed = self.seeds[h % self.size]
        place = -seed - 1 if seed < 0 else self._place(h, seed)
        return place if self.keys[place] == key else -1


class BytePairs:
    """Encodes and decodes with the ranks of a vocabulary; a token's rank is its id."""

    def __init__(self, ranks: dict[bytes, int]):
        self.whole = PerfectHash(list(ranks))
        self.ids = [ranks[key] for key in self.whole.keys]
        size = max(ranks.values(), default=-1) + 1
        self.tokens: list[bytes | None] = [None] * size
        for token, i in ranks.items():
            self.tokens[i] = token
        self.bytes = [ranks.get(bytes([b]), _NONE) for b in range(256)]
        followed: dict[int, dict[int, int]] = {}
        for token, i in ranks.items():
            for k in range(1, len(token)):
                if token[:k] in ranks and token[k:] in ranks:
                    followed.setdefault(ranks[token[:k]], {})[ranks[token[k:]]] = i
        #: For each token, a function from the token after it to what the two merge to.
        self.merged = [followed.get(i, {}).get for i in range(size)]
        self.memo = Memo(lambda piece: tuple(self.encode_piece(piece.encode("utf-8"))), _REMEMBERED)

    def encode_piece(self, piece: bytes) -> list[int]:
        """Ids of one pre-token."""
        place = self.whole.find(piece)
        return [self.ids[place]] if place >= 0 else self._merge([self.bytes[b] for b in piece])

    def _merge(self, ids: list[int]) -> list[int]:
        n, merged = len(ids), self.merged
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        rank = [merged[a](b) for a, b in zip(ids, ids[1:])]
        rank.append(None)
        shift = n.bit_length()  # a heap entry is a rank and a place in one small number
        places = (1 << shift) - 1
        heap = [r << shift | i for i, r in enumerate(rank) if r is not None]
        heapify(heap)
        while heap:
            lowest = heappop(heap)
            i, new = lowest & places, lowest >> shift
            if rank[i] != new:  # one of the two has been merged since
                continue
            gone = after[i]
            right = after[i] = after[gone]
            ids[i], ids[gone], rank[gone], rank[i] = new, _NONE, None, None
            if right < n:
                before[right] = i
                rank[i] = r = merged[new](ids[right])
                if r is not None:
                    heappush(heap, r << shift | i)
            left = before[i]
            if left >= 0:
                rank[left] = r = merged[ids[left]](new)
                if r is not None:
                    heappush(heap, r << shift | left)
        return [i for i in ids if i != _NONE]

    def encode(self, text: str | None) -> list[int]:
        return list(chain.from_iterable(map(self.memo.__getitem__, BYTE_LEVEL_SPLIT(text)))) if text else []

    def decode(self, ids: Sequence[int]) -> bytes:
        tokens = self.tokens
        return b"".join([tokens[i] for i in ids])


def read_ranks(content: bytes) -> dict[bytes, int]:
    """Tokens and ranks of a rank file: base64 and a number on each line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


@lru_cache(maxsize=2)
def _codec(content: bytes) -> BytePairs:
    """One codec per Python worker, so its memo outlives a task."""
    return BytePairs(read_ranks(content))


def encode_texts(docs: DataFrame, ranks_path: str, digest=None, fields: str = "ids array<long>, decoded binary") -> DataFrame:
    """``doc_id`` with the ids of the whole text and the bytes they decode to; a null text counts as empty.

    ``digest(ids, decoded)`` may reduce these inside the task to other values,
    declared in ``fields``, where the ids themselves are not wanted.
    """
    with open(ranks_path, "rb") as f:
        content = f.read()
    names = [part.split()[0] for part in fields.split(", ")]

    def start():
        codec = _codec(content)

        def encode(texts):
            rows = []
            for text in texts:
                ids = codec.encode(text)
                decoded = codec.decode(ids)
                rows.append(digest(ids, decoded) if digest else (ids, decoded))
            return dict(zip(names, zip(*rows)))

        return encode

    return map_texts(docs, {"doc_id": F.col("doc_id")}, "text", start, fields)
