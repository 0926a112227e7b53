"""Toxicity, language and quality on texts made up for these tests."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from demandlens.llm import language_id, quality, toxicity
from demandlens.llm.ngrams import WordSums, select_features

from .conftest import prose


def test_word_sums_equal_the_feature_matrix():
    texts = [prose(i) for i in range(30)] + [None, "", "  "]
    features = select_features(texts, np.arange(len(texts)) % 2, (2, 3), 200)
    weights = np.random.default_rng(0).normal(size=(features.size, 3)).astype(np.float32)
    assert np.allclose(WordSums(features, weights).means(texts), features.matrix(texts) @ weights, atol=1e-5)


def test_toxicity_finds_unseen_misspellings(make_docs, odd_rows):
    # "grobnik" is an invented insult; the misspelt forms are not in the training texts
    clean, rude = [prose(i) + " you are of a kind" for i in range(80)], [prose(i) + " you grobnik of a grobniks" for i in range(80, 160)]
    model = toxicity.fit_toxicity(clean + rude, [0] * 80 + [1] * 80, {0: 80, 1: 80})
    docs = make_docs([(100, prose(900)), (101, prose(901) + " grobnikk grobnicks xgrobnik"), *odd_rows])
    rows = toxicity.score_toxicity(docs, model).collect()
    assert len(rows) == 2 + len(odd_rows) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in rows)
    scores = {r.doc_id: r.score for r in rows}
    assert scores[101] > 0.7 > 0.3 > scores[100]


def test_languages_and_texts_without_letters(spark, make_docs, odd_rows):
    train = make_docs([(i, prose(i)) for i in range(40)]).union(make_docs([(i, prose(i, lang="de")) for i in range(40, 80)], "de"))
    model = language_id.learn_languages(train)
    docs = make_docs([(100, prose(900)), (101, prose(901, lang="de")), *odd_rows])
    rows = language_id.predict_languages(docs, model).collect()
    assert len(rows) == 2 + len(odd_rows)
    found = {r.doc_id: r.lang_pred for r in rows}
    assert (found[100], found[101]) == ("en", "de") and all(found[i] == "und" for i in (1, 2, 3, 6))
    kept = language_id.keep_identified(docs, model)
    assert kept.columns == docs.columns and {1, 2, 3, 6}.isdisjoint(r.doc_id for r in kept.collect())
    nothing = language_id.learn_languages(make_docs([]))
    assert {r.lang_pred for r in language_id.predict_languages(docs, nothing).collect()} == {"und"}


def test_codewords_stand_apart():
    for n in (2, 4, 5, 9, 30):
        code = language_id.codewords(n)
        assert len({tuple(row) for row in code}) == n and (np.abs(code.sum(axis=0)) < n).all()


def test_sparse_sites_follow_their_host(spark, make_docs, odd_rows):
    good, bad = [prose(i) for i in range(100)], [prose(i).replace(" ", " %%% ") for i in range(100, 200)]
    model = quality.fit_quality(good + bad, [1] * 100 + [0] * 100, {0: 100, 1: 100})
    site = lambda name, texts, at: make_docs([(at + i, t) for i, t in enumerate(texts)]).withColumn("source", F.lit(name))
    docs = site("good", good, 0).union(site("bad", bad, 1000)).union(site("good", [""], 2000)).union(site("bad", [""], 3000))
    rows = {r.doc_id: r for r in quality.score_quality(docs, model, F.col("source"), F.col("lang")).collect()}
    assert all(rows[i].keep for i in range(100)) and not any(rows[1000 + i].keep for i in range(100))
    assert rows[2000].keep and not rows[3000].keep  # no evidence of their own
    odd = make_docs(odd_rows).withColumn("source", F.lit(None))
    scored = quality.score_quality(odd, model, F.col("source"), F.col("lang"))
    assert scored.count() == len(odd_rows) and quality.keep_good(odd, scored).columns == odd.columns
    assert quality.score_quality(make_docs([]), model, F.col("source"), F.col("lang")).count() == 0
