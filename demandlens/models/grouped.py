"""One wrapper for per-series model fits on the executors.

Series are built by Spark aggregates first, so a group holds one series of a
few hundred periods at most. The wrapper hash-partitions the series by key into
an explicit number of partitions (AQE coalesces shuffles by bytes, and these
rows are few but slow to fit), then runs a pandas function per group with
``applyInPandas``. Nothing is fitted on the Spark driver.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SERIES_KEY = "__series"


def stable_seed(seed: int, key_values: Sequence) -> int:
    """A 32-bit seed from ``seed`` and the series key, the same on every run and machine."""
    text = "\x1f".join([str(seed), *["\x00" if v is None else str(v) for v in key_values]])
    return zlib.crc32(text.encode("utf-8"))


def default_partitions(df: DataFrame) -> int:
    return max(1, 2 * df.sparkSession.sparkContext.defaultParallelism)


def fit_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pd.DataFrame], pd.DataFrame],
    schema: T.StructType,
    partitions: int | None = None,
) -> DataFrame:
    """Runs ``func`` once per series (``keys``) and returns rows of ``schema``.

    With ``keys=[]`` the whole frame is one series under a constant key.
    ``func`` must return exactly the columns of ``schema``.
    """
    keys = list(keys)
    names = [f.name for f in schema.fields]
    if not keys:
        df = df.withColumn(SERIES_KEY, F.lit(0))
        group_keys = [SERIES_KEY]
    else:
        group_keys = keys
    n = partitions or default_partitions(df)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        if SERIES_KEY in pdf.columns:
            pdf = pdf.drop(columns=[SERIES_KEY])
        out = func(pdf)
        return out[names]

    return df.repartition(n, *group_keys).groupBy(*group_keys).applyInPandas(run, schema)


def key_values(pdf: pd.DataFrame, keys: Sequence[str]) -> list:
    """The key values of a one-series pandas frame."""
    return [pdf[k].iloc[0] if len(pdf) else None for k in keys]
