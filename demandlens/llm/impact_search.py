"""Exact top-k by integer inner product, from an index ordered by quantised impact.

Each dimension of a block of vectors is a posting list, divided into segments of
nearly equal value. A segment adds the same amount, its impact, to the scores of
all vectors it holds. Dimensions are processed from the highest impact down, for
a block of queries at once. What rounding to segments and the dimensions still
ahead could change is bounded by the lengths of these parts of the two vectors.
A vector is given up only when that bound proves it out of a query's top k, and
processing stops once this leaves few. Those are scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .vectors import blocks, matrix, rows_of, top, usable_vectors

ROWS_PER_BLOCK = 8_000
QUERIES_PER_BLOCK = 250
LEVELS = 64
_DIMENSIONS_AT_ONCE = 16
#: Processing stops early once at most this share of all pairs of query and vector is still possible.
_FEW = 0.002
_SCORED_AT_ONCE = 50_000
#: Queries are sent to each group of blocks once. Beyond so many blocks a task holds several, up to the second number.
_SINGLE_BLOCKS = 64
_BLOCKS_HELD = 8


def _lengths(parts: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->i", parts, parts))


class ImpactIndex:
    """Posting segments of a block: for each dimension, in which of ``LEVELS`` ranges of values each row lies."""

    def __init__(self, values: np.ndarray):
        self.values = values
        self.low = values.min(axis=0).astype(float)
        self.width = (values.max(axis=0) - self.low + 1) / LEVELS
        self.segment = ((values - self.low) / self.width).astype(np.uint8)

    def impacts(self, dimensions: np.ndarray) -> np.ndarray:
        """What each row's segments stand for: the middle of their ranges."""
        return self.low[dimensions] + (self.segment[:, dimensions] + 0.5) * self.width[dimensions]

    def possible(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of query and row, as two arrays, without those proved to be outside the query's ``k`` highest scores."""
        n, size = self.values.shape
        if n <= k:
            return np.repeat(np.arange(len(queries)), n), np.tile(np.arange(n), len(queries))
        weights = queries.astype(float)
        highest = np.abs(weights).max(axis=0) * np.maximum(np.abs(self.low), np.abs(self.low + LEVELS * self.width))
        order = np.argsort(-highest, kind="stable")
        scores, rounded = np.zeros((len(queries), n)), np.zeros(n)
        for at in range(0, size, _DIMENSIONS_AT_ONCE):
            now, done, ahead = order[at : at + _DIMENSIONS_AT_ONCE], order[: at + _DIMENSIONS_AT_ONCE], order[at + _DIMENSIONS_AT_ONCE :]
            impacts = self.impacts(now)
            scores += weights[:, now] @ impacts.T
            rounded += ((self.values[:, now] - impacts) ** 2).sum(axis=1)
            unsure = np.outer(_lengths(weights[:, done]), np.sqrt(rounded))
            if len(ahead):
                unsure += np.outer(_lengths(weights[:, ahead]), _lengths(self.values[:, ahead].astype(float)))
            unsure += 1e-9 * (np.abs(scores) + unsure) + 1e-6  # sums of doubles are rounded themselves
            kth = np.partition(scores - unsure, n - k, axis=1)[:, n - k]
            kept = scores + unsure >= kth[:, None]
            if kept.mean() <= _FEW:
                break
        return np.nonzero(kept)

    def highest(self, queries: np.ndarray, query_ids: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query id, id and exact score of each query's ``k`` best rows, its own left out."""
        query, row = self.possible(queries, k + 1)  # one more, as a query may find itself
        other = query_ids[query] != ids[row]
        query, row = query[other], row[other]
        parts = [slice(at, at + _SCORED_AT_ONCE) for at in range(0, len(query), _SCORED_AT_ONCE)]
        scores = [np.einsum("ij,ij->i", queries[query[p]], self.values[row[p]]) for p in parts]
        score = np.concatenate([np.zeros(0, np.int64), *scores])
        order = np.lexsort((ids[row], -score, query))
        query = query[order]
        best = order[np.arange(len(query)) - np.searchsorted(query, query) < k]
        query = query[np.arange(len(query)) - np.searchsorted(query, query) < k]
        return query_ids[query], ids[row[best]], score[best]


def _search(k: int):
    """For rows in order of their group, its blocks of vectors (``part`` -1) before those of queries: the best of each block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, held = None, []
        for row in rows_of(batches):
            if (group := (row["dimensions"].as_py(), row["group"].as_py())) != known:
                known, held = group, []
            ids, values = matrix(row, "ids", "values")
            if row["part"].as_py() < 0:
                held.append((ids, ImpactIndex(values.astype(np.int64))))
                continue
            for names, index in held:
                found = index.highest(values.astype(np.int64), ids, names, k)
                yield pa.RecordBatch.from_arrays(list(map(pa.array, found)), ["query_id", "vec_id", "score"])

    return run


def highest_products(table: DataFrame, is_query, k: int = 5, scale: int = 256) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of the ``k`` highest inner products of each query.

    Components count as ``floor(scale * x)``. ``is_query`` is a condition on
    ``vec_id``; all other rows of ``table`` are candidates. Null and non-finite
    vectors take no part, and only vectors of one length are compared. Scores
    must stay within 64-bit integers.
    """
    vectors = usable_vectors(table).withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale).cast("double")))
    total = vectors.count()
    count = max(1, round(total / ROWS_PER_BLOCK))
    groups = count if count <= _SINGLE_BLOCKS else max(_SINGLE_BLOCKS, -(-count // _BLOCKS_HELD))
    index = blocks(vectors, [], count).select("dimensions", (F.col("block") % groups).alias("group"), F.lit(-1).cast("long").alias("part"), "ids", "values")
    queries = blocks(vectors.where(is_query), [], max(1, round(total / 50 / QUERIES_PER_BLOCK)))
    everywhere = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long")))
    sent = queries.select("dimensions", everywhere.alias("group"), F.col("block").alias("part"), "ids", "values")
    # Blocks and queries meet by order and not by a join, which would repeat a block for each query or broadcast all queries sent.
    met = index.unionByName(sent).repartition("dimensions", "group").sortWithinPartitions("dimensions", "group", "part")
    return top(met.mapInArrow(_search(k), "query_id long, vec_id long, score long"), k)
