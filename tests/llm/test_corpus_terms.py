"""Collocations and source vocabularies against SQL that states what they return, on texts made up for these tests."""

from __future__ import annotations

import os

import duckdb
import pyarrow as pa
import pytest

from demandlens.llm import divergence, phrases

from .conftest import SCHEMA, prose


def in_sql(statement, rows=None, path=None):
    con = duckdb.connect()
    if path:
        con.sql(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{path}')")
    else:
        con.sql("CREATE TABLE documents (doc_id BIGINT, text VARCHAR, lang VARCHAR, source VARCHAR)")
        con.executemany("INSERT INTO documents VALUES (?, ?, ?, ?)", [r[:4] for r in rows])
    return sorted(con.sql(statement).fetchall(), key=repr)


@pytest.fixture(scope="module")
def mixed_rows(odd_rows):
    rows = [(i, t, None if i == 7 else "en", None, 0, 0.5, "x") for i, t in odd_rows]
    rows += [(100 + i, prose(i, 200, lang) + " Ünïcode\tONCE-more,again;  the river" + " Over the  hill and dale again," * 3 + " hill and dale." * (i % 3), lang, f"site{i % 4}", 0, 0.5, "x") for i in range(40) for lang in ("en", "de")]
    return [*rows, (900, "alone", "fr", "site1", 0, 0.5, "x"), (901, None, "fr", "site2", 0, 0.5, "x")]


@pytest.mark.parametrize("bits", [64, 6])
def test_source_divergence(spark, mixed_rows, bits):
    """With digests of six bits nearly all terms share theirs and have to be split."""
    found = divergence.source_divergence(spark.createDataFrame(mixed_rows, SCHEMA), bits=bits).collect()
    assert sorted(map(tuple, found), key=repr) == in_sql(divergence.SOURCE_DIVERGENCE_SQL, mixed_rows)


@pytest.mark.parametrize("sample", [10_000, 3])
def test_collocations(spark, mixed_rows, sample):
    """Whatever a small sample fails to propose is found by further passes."""
    found = phrases.collocations(spark.createDataFrame(mixed_rows, SCHEMA), sample=sample).collect()
    want = in_sql(phrases.COLLOCATIONS_SQL, mixed_rows)
    assert sorted(map(tuple, found), key=repr) == want and len(want) > 5


def test_phrases_a_sample_missed_take_one_more_pass(spark, monkeypatch):
    """However long the phrases are that contain them."""
    passes, counts = [], phrases._counts
    monkeypatch.setattr(phrases, "_counts", lambda *given: passes.append(given) or counts(*given))
    monkeypatch.setattr(phrases, "_proposals", lambda *_: spark.range(1000).selectExpr("shiftleft(id, 40) AS digest"))
    docs = spark.createDataFrame([("en", "One two three four five six.")] * 5, "lang string, text string")
    found, totals = phrases.frequent_phrases(docs, least=5)
    words = "one two three four five six".split()
    assert sorted(r.phrase for r in found.collect()) == sorted(" ".join(words[i : i + k]) for k in range(1, 6) for i in range(7 - k))
    assert [tuple(r) for r in totals.collect()] == [("en", 30)]
    assert len(passes) == 2


def test_frequent_phrases_are_spelled_by_few_texts(spark, monkeypatch):
    """Their texts are sent from a part of the documents, and from all only where that part lacks one."""
    asked, texts = [], phrases._texts
    monkeypatch.setattr(phrases, "_texts", lambda docs, *others: asked.append(docs.count()) or texts(docs, *others))
    docs = spark.createDataFrame([("en", f"here we go {i}") for i in range(1000)] + [("en", "only here " * 100)], "lang string, text string")
    found, _ = phrases.frequent_phrases(docs)
    assert {(r.phrase, r.n) for r in found.where("words = 2").collect()} == {("here we", 1000), ("we go", 1000), ("only here", 100)}
    assert asked[0] < 100


def test_languages_with_like_names_are_counted_apart(spark):
    docs = spark.createDataFrame([(f"a language with a long name {i}", "so it is") for i in (1, 2) for _ in range(4 + i)], "lang string, text string")
    found, totals = phrases.frequent_phrases(docs, least=5)
    assert {(r.lang[-1], r.n) for r in found.collect()} == {("1", 5), ("2", 6)}
    assert {(r.lang[-1], r.n) for r in totals.collect()} == {("1", 15), ("2", 18)}


def test_few_texts_are_hashed_at_a_time():
    """What a task holds does not depend on how many texts it is sent at once."""
    batch = pa.RecordBatch.from_pydict({"lang": ["en"] * 5000, "text": ["one two three"] * 5000})
    sizes = [len(words) for _, words, _, _ in phrases._phrases(batch, 0)]
    assert sum(sizes) == 15_000 and max(sizes) <= 3 * phrases._TEXTS_AT_ONCE


def test_whole_tables(spark):
    for folder in ("sf0.01", "odd"):
        path = os.path.join(os.environ["TEST_DATA_DIR"], folder, "documents.parquet")
        docs = spark.read.parquet(path)
        assert sorted(map(tuple, divergence.source_divergence(docs).collect()), key=repr) == in_sql(divergence.SOURCE_DIVERGENCE_SQL, path=path)
        assert sorted(map(tuple, phrases.collocations(docs).collect()), key=repr) == in_sql(phrases.COLLOCATIONS_SQL, path=path)


def test_empty_tables(make_docs):
    assert divergence.source_divergence(make_docs([])).count() == 0
    assert phrases.collocations(make_docs([])).count() == 0
