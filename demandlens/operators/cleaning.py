"""Repairs of sales lines: one row per line, one spelling per place and category, gaps filled from like lines."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandlens.operators.joins import apart, bounded_broadcast
from demandlens.sources.storage import cut_lineage

REPAIRED = ("state", "region", "category", "sub_category")


def _trimmed(column: str) -> Column:
    text = F.trim(column)
    return F.when(text != "", text)


def most_common(counts: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Per ``keys`` the non-null ``value`` with the largest sum of ``n``, ties to the smallest."""
    sums = counts.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.sum("n").alias("n"))
    return sums.groupBy(*keys).agg(F.min_by(value, F.struct(-F.col("n"), value)).alias(value))


def _respelled(df: DataFrame, spellings: DataFrame) -> DataFrame:
    """``df`` with each repaired column in the spelling its values have in common."""
    for c in REPAIRED:
        named = spellings.where(F.col("column") == c).select(F.col("lower").alias("__lower"), F.col("text").alias("__text"))
        df = df.withColumn(c, _trimmed(c)).withColumn("__lower", F.lower(c)).join(bounded_broadcast(named), "__lower", "left")
        df = df.withColumn(c, F.coalesce("__text", c)).drop("__lower", "__text")
    return df


def _filled(df: DataFrame, by: str, columns: tuple[str, ...], usual: DataFrame) -> DataFrame:
    """``df`` with nulls of ``columns`` replaced by the ``usual`` values of the same ``by``.

    Only rows with a gap look for a match. The others get keys of their own, so
    that a join by shuffle would spread them evenly.
    """
    gap = F.col(by).isNotNull() & reduce(or_, (F.col(c).isNull() for c in columns))
    own = F.concat(F.lit("\0"), F.col("row_id").cast("string"))
    named = usual.select(F.col(by).alias("__by"), *(F.col(c).alias(f"__{c}") for c in columns))
    df = df.withColumn("__by", F.when(gap, F.col(by)).otherwise(own)).join(bounded_broadcast(named), "__by", "left")
    return df.withColumns({c: F.coalesce(c, f"__{c}") for c in columns}).drop("__by", *(f"__{c}" for c in columns))


def _one_per_line(lines: DataFrame) -> DataFrame:
    """One of the rows that share a ``row_id``. Whole rows are shuffled only where a ``row_id`` repeats."""
    repeated = cut_lineage(lines.groupBy("row_id").agg(F.count("*").alias("n")).where("n > 1").select("row_id"))
    copies, single = apart(lines, repeated, "row_id")
    return copies.dropDuplicates(["row_id"]).unionByName(single)


def clean_lines(lines: DataFrame, state_codes: DataFrame) -> DataFrame:
    """One row per ``row_id`` of typed ``lines`` with its places and categories repaired, and ``repaired``.

    Rows that share a ``row_id`` are copies. Surrounding spaces go and empty text
    becomes null. Values equal in lower case get one spelling: that of
    ``state_codes`` for a state it knows, else the one on most lines. A missing
    category is that of most lines of the product, a missing region that of most
    lines of the state. Ties go to the smallest text.

    Cleaning the result again repairs nothing. What is usual is counted from sums
    per combination of values, which are read several times in place of the lines.
    """
    once = _one_per_line(lines)
    sums = cut_lineage(once.groupBy("product_id", *(_trimmed(c).alias(c) for c in REPAIRED)).agg(F.count("*").alias("n")))
    spelled = sums.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("text")) for c in REPAIRED])), "n")
    spellings = most_common(spelled.withColumn("lower", F.lower("text")), ["column", "lower"], "text")
    official = state_codes.groupBy(F.lit("state").alias("column"), F.lower("state").alias("lower")).agg(F.min("state").alias("official"))
    spellings = spellings.join(official, ["column", "lower"], "left").select("column", "lower", F.coalesce("official", "text").alias("text"))
    spellings = cut_lineage(spellings.where("lower IS NOT NULL"))

    sums = cut_lineage(_respelled(sums, spellings))
    # Products whose lines all have their categories need no lookup.
    lacking = sums.where("category IS NULL OR sub_category IS NULL").select("product_id").distinct()
    of_product = sums.join(lacking, "product_id", "left_semi")
    categories = most_common(of_product, ["product_id"], "category").join(most_common(of_product, ["product_id"], "sub_category"), "product_id", "full")
    regions = most_common(sums.where("state IS NOT NULL"), ["state"], "region")

    before = {f"__was_{c}": F.col(c) for c in REPAIRED}
    cleaned = _respelled(once.withColumns(before), spellings)
    cleaned = _filled(cleaned, "product_id", ("category", "sub_category"), cut_lineage(categories))
    cleaned = _filled(cleaned, "state", ("region",), cut_lineage(regions))
    changed = reduce(or_, (~F.col(c).eqNullSafe(F.col(f"__was_{c}")) for c in REPAIRED))
    return cleaned.select(*lines.columns, changed.alias("repaired"))
