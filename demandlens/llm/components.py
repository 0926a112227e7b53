"""Connected components of links held as a table, by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandlens.sources.storage import cut_lineage


def relabel(links: DataFrame, labels: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """``links`` with the values of ``columns`` replaced by their label where ``labels`` (``node``, ``root``) has one."""
    for c in columns:
        named = labels.select(F.col("node").alias(c), F.col("root").alias("__root"))
        links = links.join(named, c, "left").withColumn(c, F.coalesce("__root", c)).drop("__root")
    return links


def merge_components(labels: DataFrame | None, links: DataFrame) -> DataFrame:
    """``node`` and ``root`` of each node that is not its own root, once ``links`` (``a``, ``b``) are added.

    The root of a component is its smallest node. Each turn every component
    hooks onto its smallest neighbour, chains are shortened to their end, and the
    links are renamed to what is left, until none connects two components.
    """
    links = links.select("a", "b") if labels is None else relabel(links.select("a", "b"), labels, ("a", "b"))
    while True:
        links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
        links = cut_lineage(links)
        if links.isEmpty():
            return labels if labels is not None else links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        hooks = cut_lineage(links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root")))
        while True:
            further = hooks.select(F.col("node").alias("root"), F.col("root").alias("__next"))
            jumped = cut_lineage(hooks.join(further, "root", "left").select("node", F.coalesce("__next", "root").alias("root"), F.col("__next").isNotNull().alias("moved")))
            hooks = jumped.select("node", "root")
            if jumped.where("moved").isEmpty():
                break
        labels = hooks if labels is None else cut_lineage(relabel(labels, hooks, ("root",)).select("node", "root").unionByName(hooks))
        links = relabel(links, hooks, ("a", "b"))
