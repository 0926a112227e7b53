"""Small frame-shaping steps: flag splits, projections, missing values, aligning measures."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def split_by_flag(df: DataFrame, flag: str) -> tuple[DataFrame, DataFrame]:
    """Rows whose boolean ``flag`` is true, and the rest (a null flag counts as false)."""
    on = F.coalesce(F.col(flag), F.lit(False))
    return df.where(on), df.where(~on)


def project_report(df: DataFrame, columns: Sequence[str] | Mapping[str, str]) -> DataFrame:
    """Selects columns, renaming them when given as ``{source: new name}``."""
    if isinstance(columns, Mapping):
        return df.select(*[F.col(src).alias(dst) for src, dst in columns.items()])
    return df.select(*columns)


def drop_incomplete(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Rows with no missing value (null, or NaN in floating columns) in ``subset`` or all columns."""
    return df.na.drop("any", subset=list(subset) if subset is not None else None)


def fill_missing(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Replaces nulls per column with a constant, e.g. ``{'roll_std': 1.0}``."""
    return df.na.fill(dict(values))


def align_measures(frames: Sequence[DataFrame], on: Sequence[str]) -> DataFrame:
    """Lines up per-entity measures from several frames by key (full outer join on ``on``)."""
    out = frames[0]
    for f in frames[1:]:
        out = out.join(f, on=list(on), how="full")
    return out
