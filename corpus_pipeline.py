"""Training data from raw documents: filtered, freed of repeats and packed into sequences.

Each stage reads what the one before it wrote. All but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlens.llm import language_id, line_dedup, quality, queries, shingle_join
from demandlens.sources.storage import run_folder, write_and_reread


def good_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that text and site speak for."""
    model = quality.learn_quality(docs, spark.read.parquet(f"{tables}/labels.parquet"))
    return quality.keep_good(docs, quality.score_quality(docs, model, F.col("source"), F.col("lang")))


def identified_languages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents in a language that can be told."""
    return language_id.keep_identified(docs, language_id.learn_languages(docs))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without the lines of earlier ones; those of which nothing is left go."""
    cleaned = line_dedup.remove_repeated_lines(docs)
    cleaned = cleaned.where((F.col("lines_removed") == 0) | (F.length("text") > 0))
    n_chars = F.when(F.col("lines_removed") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return cleaned.withColumn("n_chars", n_chars.cast("long")).select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group that shares at least 80 % of its five-word shingles."""
    return shingle_join.one_of_each_group(docs, shingle_join.near_duplicate_groups(docs, words=5, percent=80))


def packed_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The place of each piece of each document in sequences of 1024 tokens."""
    return queries.packed(docs)


STAGES = [
    ("quality", good_documents),
    ("language", identified_languages),
    ("repeated lines", without_repeated_lines),
    ("near duplicates", without_near_duplicates),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the documents of a folder of tables, each written to the shared folder and read again."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    folder = run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        docs = write_and_reread(stage(spark, docs, tables), f"{folder}/{number}")
    return docs
