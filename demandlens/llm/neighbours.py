"""Approximate nearest neighbours by cosine, with learned partitions.

On a bounded sample the graph of nearest neighbours is cut into partitions of
nearly equal size with few edges between them. A small classifier then learns,
from a vector alone, in which partitions its neighbours lie. It files every row
under its most probable partition and sends a query to its most probable few,
whose rows are ranked by their exact cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .ngrams import adam
from .vectors import blocks, matrix, rows_of, top, usable_vectors

SAMPLE = 4_000
PARTITIONS = 16
ROWS_PER_BLOCK = 4_000
HIDDEN = 64


def neighbour_graph(unit: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` nearest other rows of each row of unit vectors."""
    near = np.empty((len(unit), k), int)
    for at in range(0, len(unit), 500):
        close = unit[at : at + 500] @ unit.T
        close[np.arange(len(close)), at + np.arange(len(close))] = -np.inf
        near[at : at + 500] = np.argpartition(-close, k - 1, axis=1)[:, :k]
    return near


def balanced_partitions(near: np.ndarray, parts: int, rounds: int = 30) -> np.ndarray:
    """Cuts a neighbour graph into parts that differ little in size.

    Parts grow from seeds along edges until they are full; then nodes move to the
    part that holds most of their neighbours as long as it has room.
    """
    n, room = len(near), int(np.ceil(1.1 * len(near) / parts))
    part, sizes, nodes = np.full(n, -1), np.zeros(parts, int), np.arange(n)
    random = np.random.default_rng(0)
    back = [[] for _ in range(n)]
    for a, row in enumerate(near):
        for b in row:
            back[b].append(a)
    for p in range(parts):
        votes = np.zeros(n)
        while sizes[p] < n // parts + (p < n % parts):
            free = part < 0
            best = np.where(free, votes, -1)
            node = int(best.argmax()) if best.max() > 0 else int(random.choice(nodes[free]))
            part[node] = p
            sizes[p] += 1
            votes[near[node]] += 1
            votes[back[node]] += 1
    for _ in range(rounds):
        votes = np.zeros((n, parts))
        np.add.at(votes, (np.repeat(nodes, near.shape[1]), part[near].ravel()), 1)
        np.add.at(votes, (near.ravel(), np.repeat(part, near.shape[1])), 1)
        gain = votes.max(axis=1) - votes[nodes, part]
        moved = 0
        for node in np.argsort(-gain, kind="stable")[: int((gain > 0).sum())]:
            to = int(votes[node].argmax())
            if sizes[to] < room:
                sizes[part[node]] -= 1
                sizes[to] += 1
                part[node] = to
                moved += 1
        if not moved:
            break
    return part


@dataclass
class Router:
    """Probabilities of partitions for vectors, by a network of one hidden layer, and how many partitions to search."""

    layers: list[np.ndarray]
    probes: int

    def probabilities(self, unit: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        z = np.maximum(unit @ w1 + b1, 0) @ w2 + b2
        e = np.exp(z - z.max(axis=1, keepdims=True))
        return e / e.sum(axis=1, keepdims=True)


def fit_router(vectors: np.ndarray, parts: int, recall: float = 0.97, k: int = 10) -> Router:
    """Fits partitions and classifier; ``probes`` is the least number that finds ``recall`` of the sample's own neighbours."""
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    dims = unit.shape[1]
    k = min(k, len(unit) - 1)
    if k < 1 or len(unit) < 20 * parts:  # too few rows to be worth dividing
        return Router([np.zeros((dims, 1)), np.zeros(1), np.zeros((1, 1)), np.zeros(1)], 1)
    near = neighbour_graph(unit, k)
    part = balanced_partitions(near, parts)
    target = np.zeros((len(unit), parts))
    np.add.at(target, (np.repeat(np.arange(len(unit)), k), part[near].ravel()), 0.5 / k)
    target[np.arange(len(unit)), part] += 0.5
    random = np.random.default_rng(1)
    layers = [random.normal(0, np.sqrt(2 / dims) * 3, (dims, HIDDEN)), np.zeros(HIDDEN), random.normal(0, np.sqrt(1 / HIDDEN), (HIDDEN, parts)), np.zeros(parts)]

    def gradients(w1, b1, w2, b2):
        hidden = np.maximum(unit @ w1 + b1, 0)
        error = (Router([w1, b1, w2, b2], 1).probabilities(unit) - target) / len(unit)
        down = (error @ w2.T) * (hidden > 0)
        return unit.T @ down + 1e-5 * w1, down.sum(axis=0), hidden.T @ error + 1e-5 * w2, error.sum(axis=0)

    router = Router(adam(layers, gradients, 200, 0.01), parts)
    p = router.probabilities(unit)
    place = np.argsort(np.argsort(-p, axis=1), axis=1)
    filed = p.argmax(axis=1)
    needed = np.take_along_axis(place, filed[near[:, :k]], axis=1)
    found = [(needed < m).mean() for m in range(1, parts + 1)]
    return Router(router.layers, 1 + int(np.searchsorted(found, recall)))


def _route(vectors: DataFrame, routers: dict[int, Router], probes: bool) -> DataFrame:
    """``vectors`` with the ``part`` each is filed under, or one row for each part it is sent to."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = batch.column("vector")
            sizes = np.diff(held.offsets.to_numpy())
            for dims in np.unique(sizes):
                rows = np.flatnonzero(sizes == dims)
                x = held.take(pa.array(rows)).flatten().to_numpy().reshape(len(rows), dims)
                part = np.zeros((len(rows), 1), int)
                if dims in routers:
                    p = routers[dims].probabilities(x / np.linalg.norm(x, axis=1, keepdims=True))
                    part = np.argsort(-p, axis=1, kind="stable")[:, : routers[dims].probes if probes else 1]
                chosen = batch.take(pa.array(np.repeat(rows, part.shape[1])))
                yield pa.RecordBatch.from_arrays([*chosen.columns, pa.array(part.ravel().astype(np.int32))], [*chosen.schema.names, "part"])

    return vectors.mapInArrow(run, "vec_id long, vector array<double>, part int")


def _closest(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            ids, x = matrix(row, "ids", "values")
            query_ids, q = matrix(row, "query_ids", "query_values")
            length, query_length = np.sqrt((x * x).sum(axis=1)), np.sqrt((q * q).sum(axis=1))
            rough = (q / query_length[:, None]) @ (x / length[:, None]).T
            rough[query_ids[:, None] == ids] = -np.inf
            out = []
            for i, near in enumerate(rough):
                kth = np.partition(near, -k)[-k] if len(near) > k else -np.inf
                close = np.flatnonzero((near >= kth - 1e-9) & (near > -np.inf))
                # Summed alike for every pair, so that equal vectors get equal scores.
                score = (x[close] * q[i]).sum(axis=1) / (length[close] * query_length[i])
                best = np.lexsort((ids[close], -score))[:k]
                out.append((np.full(len(best), query_ids[i]), ids[close][best], score[best]))
            columns = [np.concatenate(c) for c in zip(*out)]
            yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["query_id", "vec_id", "score"])

    return run


def nearest_neighbours(table: DataFrame, is_query, k: int = 5, parts: int = PARTITIONS, sample: int = SAMPLE) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` (cosine) of the ``k`` nearest found for each query.

    ``is_query`` is a condition on ``vec_id``. All rows of ``table`` are
    candidates but the query itself. Null, zero and non-finite vectors take no
    part, and only vectors of one length are compared. The router of each length
    is fitted on about ``sample`` vectors chosen by a hash of their id.
    """
    vectors = usable_vectors(table).where(F.exists("vector", lambda x: x != 0))
    sizes = {r.d: r.n for r in vectors.groupBy(F.size("vector").alias("d")).agg(F.count("*").alias("n")).collect()}
    routers = {}
    for dims, n in sizes.items():
        chosen = vectors.where((F.size("vector") == dims) & (F.pmod(F.xxhash64("vec_id", F.lit(7)), F.lit(n)) < sample))
        held = chosen.toArrow().sort_by("vec_id").column("vector").combine_chunks()
        if len(held):
            routers[dims] = fit_router(held.flatten().to_numpy().reshape(len(held), dims), parts)
    total = sum(sizes.values())
    filed = blocks(_route(vectors, routers, False), ["part"], max(1, round(total / parts / ROWS_PER_BLOCK)))
    sent = blocks(_route(vectors.where(is_query), routers, True), ["part"], max(1, round(total / 50 / ROWS_PER_BLOCK)))
    sent = sent.select("part", "dimensions", F.col("ids").alias("query_ids"), F.col("values").alias("query_values"))
    found = filed.join(sent, ["part", "dimensions"]).select("ids", "values", "query_ids", "query_values")
    return top(found.mapInArrow(_closest(k), "query_id long, vec_id long, score double"), k)
