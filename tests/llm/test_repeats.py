"""Near duplicates and repeated lines against brute force, on texts made up for these tests."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from demandlens.llm import line_dedup, shingle_join
from demandlens.llm.components import merge_components
from demandlens.llm.quality import row_key
from demandlens.llm.shingles import shingles

from .conftest import prose


def _sets(texts, k):
    words = [(t or "").lower().split() for t in texts]
    return [{tuple(w[i : i + k]) for i in range(len(w) - k + 1)} if len(w) >= k else ({tuple(w)} if w else set()) for w in words]


def _components(rows, k, percent):
    sets, group = _sets([t for _, t in rows], k), list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    ids = {g: min((rows[i][0] for i in range(len(rows)) if group[i] == g and rows[i][0] is not None), default=None) for g in set(group)}
    return sorted((str(rows[i][0]), len(sets[i]), str(ids[group[i]])) for i in range(len(rows)))


def _edited(text, changes, seed):
    pick, words = random.Random(seed), text.split(" ")
    for _ in range(changes):
        words[pick.randrange(len(words))] = f"edit{pick.randrange(10**6)}"
    return " ".join(words)


def test_groups_equal_brute_force(make_docs, odd_rows):
    rows = [(i, prose(i, 80)) for i in range(100, 140)]
    rows += [(200 + i, _edited(prose(100, 200), i % 9, i)) for i in range(90)]  # one family around the threshold
    rows += [(400 + i, prose(500 + i, 40) + prose(7, 60)) for i in range(40)]  # a passage that many share
    rows += [(500, "Few words"), (501, "few  WORDS"), *odd_rows]
    for words, percent in ((4, 85), (5, 80)):
        found = shingle_join.near_duplicate_groups(make_docs(rows), words, percent).collect()
        assert sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in found) == _components(rows, words, percent)


def test_members_outside_the_largest_component_are_joined_in_blocks(make_docs, monkeypatch):
    monkeypatch.setattr(shingle_join, "_FEW_OUTSIDE", 3)
    rows = [(200 + i, _edited(prose(100, 200), i % 9, i)) for i in range(90)]
    found = shingle_join.near_duplicate_groups(make_docs(rows), 4, 85).collect()
    assert sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in found) == _components(rows, 4, 85)


def test_texts_are_not_shuffled_for_their_shingles(spark, make_docs, monkeypatch):
    """Also where more documents take part than may be broadcast."""
    monkeypatch.setattr(shingle_join, "_BROADCAST_NODES", 0)
    docs = make_docs([(1, prose(1)), (2, prose(2)), (2, prose(2))])
    nodes = docs.select(F.lit(0).cast("long").alias("node"), F.lit(0).cast("long").alias("pivot"), row_key().alias("row_key"))
    sets = shingle_join._shingle_sets(docs, nodes, 5)
    assert "hashpartitioning(row_key" not in sets._jdf.queryExecution().executedPlan().toString()
    assert sorted(len(r.shingles) for r in sets.collect()) == sorted(len(s) for s in _sets([prose(1), prose(2)], 5))


def test_shingles_of_short_texts_alone():
    """A text shorter than a shingle, alone in its batch, has one shingle."""
    for words in (4, 5):
        for n in range(7):
            ((found, letters),) = shingles(pa.array(["ab " * n]), words)
            assert len(found) == min(n, 1) and letters.sum() == 2 * min(n, words)


def test_only_linked_sets_surely_share_a_region():
    """Sets linked as barely as possible share a region; sets of which one shingle in twenty is common to both do so in one case of ten at most."""
    pick, common = np.random.default_rng(1), np.zeros(0, np.uint64)

    def regions(held, percent):
        return set(shingle_join._regions(np.sort(held), np.full(len(held), 9), percent, common).tolist())

    unrelated = 0
    for size in [*range(1, 60), *range(60, 900, 7)]:
        for percent in (80, 85):
            held = pick.integers(0, 1 << 64, 3 * size, np.uint64)
            a, new = held[:size], (100 - percent) * size // (100 + percent)
            for b in (a[: -(-percent * size // 100)], np.append(a[new:], held[size : size + new])):
                assert len(b) == size and not new or regions(a, percent) & regions(b, percent)
            if size >= 60:
                unrelated += bool(regions(a, percent) & regions(held[size - size // 20 : 2 * size - size // 20], percent))
    assert unrelated < 25


def test_one_document_of_each_group_stays(make_docs, odd_rows):
    docs = make_docs([(10, prose(1)), (11, prose(1)), (12, prose(2)), *odd_rows])
    kept = shingle_join.one_of_each_group(docs, shingle_join.near_duplicate_groups(docs))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2, 3, 5, 6, 7, 10]
    nothing = make_docs([])
    assert shingle_join.one_of_each_group(nothing, shingle_join.near_duplicate_groups(nothing)).count() == 0


def test_different_texts_under_one_id_both_stay(make_docs):
    docs = make_docs([(1, prose(1)), (1, prose(2)), (2, prose(2))])
    kept = shingle_join.one_of_each_group(docs, shingle_join.near_duplicate_groups(docs)).collect()
    assert sorted((r.doc_id, r.text) for r in kept) == sorted([(1, prose(1)), (1, prose(2))])


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (100, 100)], "a long, b long")
    labels = {r.node: r.root for r in merge_components(None, links).collect()}
    assert labels == {**{i: 0 for i in range(1, 41)}, 101: 100}


def test_repeated_passages_stay_where_they_came_first(make_docs, odd_rows):
    passage = "The gate was open. Nobody had seen it. It rained until noon. "
    docs = make_docs([(20, "Two began so. " + passage + "Then it ended."), (10, "One began so. " + passage), (30, "No repeats here.\nNone at all.\n")])
    texts = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(docs).collect()}
    assert texts[10] == "One began so. " + passage and texts[20] == "Two began so. Then it ended."
    assert texts[30] == "No repeats here.\nNone at all.\n"
    odd = line_dedup.remove_repeated_lines(make_docs(odd_rows))
    assert odd.columns == [*docs.columns, "lines_removed"] and odd.count() == len(odd_rows)
    assert [r.text for r in odd.collect() if r.doc_id == 1] == [None]
    assert line_dedup.remove_repeated_lines(make_docs([])).count() == 0


def _distinct(seed, n):
    """Made-up words that hardly ever repeat."""
    pick = random.Random(seed)
    return ["".join(pick.choices("abcdefghij", k=7)) for _ in range(n)]


def test_long_repeated_passages_are_found_wherever_they_stand(make_docs):
    two = " ".join(_distinct(1, 28)) + ". " + " ".join(_distinct(2, 28)) + ". "
    bare, wide = _distinct(3, 51), "".join(chr(0x4E00 + random.Random(4).randrange(5000) + i) for i in range(60)) + "。"
    rows = [(1, "First. " + two), (2, "Second. " + two + "End.")]
    rows += [(10 + i, " ".join([*_distinct(10 + i, 20 + i), *bare, *_distinct(50 + i, 20)])) for i in range(20)]
    rows += [(40, "一二三。" + wide + "四五六"), (41, "七八九。" + wide + "十百千")]
    rows += [(50, "Top:\n  " + "\n  ".join(["one a", "two b", "three c"])), (51, "Other:\n  " + "\n  ".join(["one a", "two b", "three c"]))]
    texts = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(make_docs(rows)).collect()}
    assert texts[1] == rows[0][1] and texts[2] == "Second. End."
    assert texts[10] == rows[2][1] and texts[40] == rows[22][1] and texts[41] == "七八九。十百千"
    assert texts[51] == "Other:\n"
    for i in range(1, 20):  # what is left of the passage are parts of lines at its two ends
        left = texts[10 + i].split(" ")
        assert [w for w in left if w not in bare] == [*_distinct(10 + i, 20 + i), *_distinct(50 + i, 20)]
        assert len(left) - 40 - i < 2 * line_dedup.LINE_WORDS


def test_any_passage_of_over_fifty_words_holds_a_window():
    def windows(text):
        batch = pa.RecordBatch.from_pydict({"row_key": [0], "rank": [0], "text": [text]})
        return {w for b in line_dedup._windows([batch]) for w in b.column("window").to_pylist()}

    for seed in range(500):
        passage = [w + random.Random(seed).choice(["", "", "."]) for w in _distinct(seed, 51)] if seed % 2 else sorted(_distinct(seed, 51))
        a, b = (" ".join([*_distinct(f"{side}{seed}", 30), *passage, *_distinct(f"{seed}{side}", 30)]) for side in "ab")
        assert windows(a) & windows(b)
