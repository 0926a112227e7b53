"""Document quality from text evidence and the record of the site it came from.

A classifier turns each text into evidence for or against quality. Sites are
judged by grouped sums of that evidence on two levels, host and path. Each
level's share of good documents is shrunk toward the level above by an amount
estimated from how much sites really differ (empirical Bayes), so a path with
three documents follows its host and a new host follows all of them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandlens.sources.storage import cut_lineage

from .ngrams import Features, WordSums, adam, select_features
from .texts import labelled_texts, map_texts

ORDERS = (1, 2, 3)
FEATURES = 4096
SCALE = 30
TRAINING_TEXTS_PER_CLASS = 2500


@dataclass
class QualityModel:
    features: Features | None
    weights: np.ndarray
    bias: float
    prior: float

    def evidence(self):
        """A function from texts to log-likelihood ratios of good against bad; 0 where a text has no words."""
        if self.features is None:
            return lambda texts: np.zeros(len(texts))
        sums = WordSums(self.features, SCALE * self.weights[:, None])

        def ratios(texts):
            means = sums.means(texts)[:, 0]
            return np.where([bool(t and not t.isspace()) for t in texts], np.clip(means + self.bias, -30, 30), 0.0)

        return ratios


def fit_quality(texts: Sequence[str | None], good: Sequence[int], counts: dict[int, int], steps: int = 200) -> QualityModel:
    """Logistic regression with both classes weighted alike, so its log-odds are evidence free of the prior."""
    prior = (counts.get(1, 0) + 1) / (sum(counts.values()) + 2)
    y = np.asarray(good, np.float32)
    if len(set(good)) < 2:
        return QualityModel(None, np.zeros(0), 0.0, prior)
    shares = np.where(y == 1, 0.5 / (y == 1).sum(), 0.5 / (y == 0).sum())
    features = select_features(texts, y, ORDERS, FEATURES)
    x = SCALE * features.matrix(texts)

    def gradients(w, b):
        error = (shares * (1 / (1 + np.exp(-np.clip(x @ w + b, -50, 50))) - y)).astype(np.float32)
        return x.T @ error + 1e-6 * w, error.sum(keepdims=True)

    w, b = adam([np.zeros(features.size, np.float32), np.zeros(1, np.float32)], gradients, steps, 0.05)
    return QualityModel(features, w, float(b[0]), prior)


def learn_quality(docs: DataFrame, labels: DataFrame, per_class: int = TRAINING_TEXTS_PER_CLASS) -> QualityModel:
    """Fits on about ``per_class`` texts of each value of ``labels.quality`` (0 or 1; other values and null are left out)."""
    known = labels.where(F.col("quality").isin(0, 1)).select("doc_id", F.col("quality").cast("int").alias("label"))
    return fit_quality(*labelled_texts(docs, known, per_class))


def _spread(groups: DataFrame, mean: Column) -> DataFrame:
    """How many documents the level above counts for: mean (1 - mean) over the variance between groups, less one.

    The variance is what is left of the groups' scatter after the part that
    groups of their size show by chance.
    """
    noise = mean * (1 - mean)
    scatter = F.sum(F.col("n") * (F.col("good") / F.col("n") - mean) ** 2) - F.sum(noise) + F.avg(noise)
    between = scatter / F.greatest(F.sum("n") - F.sum(F.col("n") * F.col("n")) / F.sum("n"), F.lit(1.0))
    return groups.agg(F.least(F.greatest(F.avg(noise) / F.greatest(between, F.lit(1e-9)) - 1, F.lit(1.0)), F.lit(1e6)).alias("k"))


def _logit(p: Column) -> Column:
    return F.log(p / (1 - p))


def score_quality(docs: DataFrame, model: QualityModel, host: Column, path: Column, threshold: float = 0.5) -> DataFrame:
    """``doc_id``, ``row_key``, ``host``, ``path``, ``evidence``, ``site_rate``, ``quality`` (0 to 1) and ``keep``.

    One row per row of ``docs``. ``row_key`` is a hash of id and text, by which
    a row can be found again where ids are null or repeated. A null host or path
    counts as an empty one. A document is left out of the record of its own site.
    Null and blank texts carry no evidence and follow their site.
    """
    name = lambda c: F.coalesce(c.cast("string"), F.lit(""))
    kept = {"doc_id": F.col("doc_id"), "row_key": row_key(), "host": name(host), "path": name(path)}

    def start():
        evidence = model.evidence()
        return lambda texts: {"evidence": evidence(texts)}

    scored = map_texts(docs, kept, "text", start, "evidence double")
    base = float(np.log(model.prior / (1 - model.prior)))
    scored = cut_lineage(scored.withColumn("p", 1 / (1 + F.exp(-F.col("evidence") - base))))
    paths = cut_lineage(scored.groupBy("host", "path").agg(F.count("*").alias("n"), F.sum("p").alias("good")))
    hosts = paths.groupBy("host").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    total = hosts.agg(F.sum("n").alias("n"), F.sum("good").alias("good")).first()
    mean = (total.good + 1) / (total.n + 2) if total.n else 0.5
    host_weight = _spread(hosts, F.lit(mean)).first().k or 1.0
    sites = paths.join(hosts.select("host", F.col("n").alias("host_n"), F.col("good").alias("host_good")), "host")
    path_weight = _spread(sites, (F.col("host_good") + 0.5) / (F.col("host_n") + 1)).first().k or 1.0
    host_rate = (F.col("host_good") - F.col("p") + host_weight * mean) / (F.col("host_n") - 1 + host_weight)
    site_rate = (F.col("good") - F.col("p") + path_weight * host_rate) / (F.col("n") - 1 + path_weight)
    return (
        scored.join(sites, ["host", "path"])
        .withColumn("site_rate", F.least(F.greatest(site_rate, F.lit(1e-6)), F.lit(1 - 1e-6)))
        .withColumn("quality", 1 / (1 + F.exp(-F.col("evidence") - _logit(F.col("site_rate")))))
        .select("doc_id", "row_key", "host", "path", "evidence", "site_rate", "quality", (F.col("quality") >= threshold).alias("keep"))
    )


def row_key(id_col: str = "doc_id", text_col: str = "text") -> Column:
    """A hash naming a document by its id and text; equal rows share it."""
    return F.xxhash64(F.coalesce(F.col(id_col).cast("string"), F.lit("null")), F.coalesce(F.col(text_col), F.lit("")))


def keep_good(docs: DataFrame, scored: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, that ``scored`` does not reject."""
    rejected = scored.where(~F.col("keep")).select(F.col("row_key").alias("__rejected")).distinct()
    return docs.join(rejected, row_key() == F.col("__rejected"), "left_anti")
