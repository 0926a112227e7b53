"""64-bit digests inside tasks: sets and counts of them in bounded memory."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BITS = 26
_ROWS_HELD = 2_000_000


class DigestSet:
    """A set of digests that tasks can ask, as a table of bits of fixed size. It may hold a few others too.

    The more digests it holds, the more others seem to be among them. It is
    therefore only used to leave out work early, never to decide a result.
    """

    def __init__(self, table: np.ndarray | None = None):
        self.table = np.zeros(1 << _BITS - 6, np.uint64) if table is None else table

    def __len__(self) -> int:
        """About how many digests it holds: those that share a bit count once."""
        return int(np.bitwise_count(self.table).sum())

    def has(self, digests: np.ndarray) -> np.ndarray:
        place = digests >> np.uint64(64 - _BITS)
        return (self.table[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)

    def with_digests(self, found: DataFrame, column: str = "digest") -> DigestSet:
        """These and the values of a column of ``found``. At most ``2**_BITS / 64`` numbers reach the driver."""
        place = F.shiftrightunsigned(column, 64 - _BITS)
        bit = F.expr("bit_or(shiftleft(1L, cast(place & 63 AS INT)))")
        held = found.select(place.alias("place")).groupBy(F.shiftright("place", 6).alias("at")).agg(bit.alias("bits")).toArrow()
        table = self.table.copy()
        table[held.column("at").to_numpy()] |= held.column("bits").to_numpy().view(np.uint64)
        return DigestSet(table)


class Tally:
    """Sums of counts by key, where a key is a 64-bit digest and, with ``keys=2``, a small number within it.

    ``add`` returns nothing until the sums exceed a bound; it then returns them
    and starts anew, so a key can be reported more than once.
    """

    def __init__(self, rows_held: int = _ROWS_HELD, keys: int = 2):
        self.rows_held, self.keys = rows_held, keys
        self._forget()

    def _forget(self) -> None:
        self.parts: list[tuple[np.ndarray, ...]] = []
        self.rows = 0

    def _merged(self) -> tuple[np.ndarray, ...]:
        columns = [np.concatenate(c) for c in zip(*self.parts)]
        key = columns[: self.keys]
        order = np.argsort(key[0]) if self.keys == 1 else np.lexsort(key[::-1])
        columns = [c[order] for c in columns]
        new = np.ones(len(order), bool)
        new[1:] = np.logical_or.reduce([k[1:] != k[:-1] for k in columns[: self.keys]])
        first = np.flatnonzero(new)
        return *(k[first] for k in columns[: self.keys]), *(np.add.reduceat(c, first) for c in columns[self.keys :])

    def add(self, digest: np.ndarray, *others: np.ndarray) -> tuple[np.ndarray, ...] | None:
        """Adds counts, given after the rest of the key."""
        if len(digest):
            self.parts.append((digest, *others))
            self.rows += len(digest)
        if self.rows <= self.rows_held:
            return None
        merged = self._merged()
        self._forget()
        if len(merged[0]) > self.rows_held // 2:
            return merged
        self.parts, self.rows = [merged], len(merged[0])
        return None

    def rest(self) -> tuple[np.ndarray, ...] | None:
        """What is left at the end of a task."""
        merged = self._merged() if self.parts else None
        self._forget()
        return merged
