"""Vector searches against brute force."""

from __future__ import annotations

import numpy as np

from demandlens.llm import impact_search
from demandlens.llm.impact_search import ImpactIndex, highest_products
from demandlens.llm.neighbours import balanced_partitions, nearest_neighbours, neighbour_graph

SCHEMA = "vec_id long, embedding array<float>, score string, part string"
QUERIES = "vec_id % 50 = 0"


def _table(spark, vectors, first=0):
    rows = [(first + i, [float(v) for v in x], "s", "p") for i, x in enumerate(vectors)]
    odd = [(9001, None, "", ""), (9002, [float("nan")] * 8, "", ""), (9003, [None] * 8, "", ""), (9050, [float("inf")] * 8, "", ""), (None, [1.0] * 8, "", "")]
    return spark.createDataFrame(rows + odd + rows[:3], SCHEMA)


def _vectors(n=700):
    random = np.random.default_rng(2)
    x = (random.normal(size=(10, 8))[random.integers(0, 10, n)] + 0.4 * random.normal(size=(n, 8))).astype(np.float32)
    x[100:130] = x[50]  # ties
    return x.astype(float)


def test_products_equal_brute_force(spark):
    x = _vectors()
    whole = np.floor(256 * x).astype(np.int64)
    want = set()
    for q in range(0, len(x), 50):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(len(x)), -scores)) if i != q][:5]
        want |= {(q, k, int(i), int(scores[i])) for k, i in enumerate(best, 1)}
    assert {tuple(r) for r in highest_products(_table(spark, x), QUERIES).collect()} == want
    assert highest_products(spark.createDataFrame([], SCHEMA), QUERIES).count() == 0


def test_many_blocks_meet_all_queries_without_a_join(spark, monkeypatch):
    """Tasks that hold several blocks find the same; a join could broadcast the queries once for every block."""
    table = _table(spark, _vectors())
    want = {tuple(r) for r in highest_products(table, QUERIES).collect()}
    for name, value in (("ROWS_PER_BLOCK", 40), ("QUERIES_PER_BLOCK", 3), ("_SINGLE_BLOCKS", 2), ("_BLOCKS_HELD", 3)):
        monkeypatch.setattr(impact_search, name, value)
    found = highest_products(table, QUERIES)
    assert {tuple(r) for r in found.collect()} == want
    assert "Join" not in found._jdf.queryExecution().executedPlan().toString()


def test_most_rows_are_given_up_before_exact_scoring():
    random = np.random.default_rng(3)
    x = np.floor(32 * random.normal(size=(4000, 64))).astype(np.int64)
    query, row = ImpactIndex(x).possible(x[:40], 6)
    assert len(row) < 0.02 * 40 * len(x)
    for q in range(40):
        scores = x @ x[q]
        assert set(np.flatnonzero(scores >= np.sort(scores)[-6])) <= set(row[query == q])


def test_neighbours_reach_recall_and_break_ties_by_id(spark):
    x = _vectors()
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    rows = nearest_neighbours(_table(spark, x), QUERIES).collect()
    found = {(r.query_id, r.rank): r.vec_id for r in rows}
    assert [found[50, k] for k in range(1, 6)] == [100, 101, 102, 103, 104]
    hits = 0
    for q in range(0, len(x), 50):
        near = np.argsort(-np.where(np.arange(len(x)) == q, -9, unit @ unit[q]))[:5]
        hits += sum(unit[found[q, k]] @ unit[q] >= unit[near[-1]] @ unit[q] - 1e-9 for k in range(1, 6))
    assert hits >= 0.9 * 5 * len(range(0, len(x), 50))
    few = _table(spark, x[:3])
    assert nearest_neighbours(few, QUERIES).count() == 2
    assert nearest_neighbours(spark.createDataFrame([], SCHEMA), QUERIES).count() == 0


def test_partitions_are_balanced():
    x = _vectors()
    part = balanced_partitions(neighbour_graph(x / np.linalg.norm(x, axis=1, keepdims=True), 10), 8)
    assert np.bincount(part, minlength=8).max() <= np.ceil(1.1 * len(x) / 8)
