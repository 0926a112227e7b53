"""Vectors of a table, and blocks of them that a task searches with array operations."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def usable_vectors(table: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector`` (doubles) of rows with an id and a vector of finite numbers.

    Of rows that share an id the one with the smallest vector counts.
    """
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = table.select(F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector"))
    rows = rows.where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & (F.size("vector") > 0) & finite)
    return rows.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def blocks(vectors: DataFrame, keys: list[str], count: int) -> DataFrame:
    """``vectors`` gathered into ``count`` blocks per value of ``keys`` and vector length: ``ids`` and the joined ``values``.

    Rows are dealt by a hash of their id, so a common key is spread over its blocks.
    """
    dealt = vectors.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(count))).withColumn("dimensions", F.size("vector"))
    held = dealt.groupBy(*keys, "dimensions", "block").agg(F.collect_list(F.struct("vec_id", "vector")).alias("rows"))
    return held.select(*keys, "dimensions", "block", F.col("rows.vec_id").alias("ids"), F.flatten("rows.vector").alias("values"))


def matrix(row: pa.StructScalar | dict, ids: str, values: str) -> tuple[np.ndarray, np.ndarray]:
    """The ids and the matrix (a row per vector) of a block."""
    names, numbers = row[ids].values.to_numpy(), row[values].values.to_numpy()
    return names, numbers.reshape(len(names), -1)


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Each row as Arrow scalars by column name."""
    for batch in batches:
        for i in range(batch.num_rows):
            yield {name: batch.column(k)[i] for k, name in enumerate(batch.schema.names)}


def top(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best of ``found`` (``query_id``, ``vec_id``, ``score``) for each query, ties to the smaller ``vec_id``."""
    best: Column = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", best).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
