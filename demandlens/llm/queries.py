"""The corpus jobs over a folder of Parquet tables, each taking ``(spark, tables)``."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import (
    byte_pairs,
    divergence,
    impact_search,
    language_id,
    line_dedup,
    neighbours,
    packing,
    personal_data,
    phrases,
    quality,
    shingle_join,
    token_counts,
    toxicity,
)
from .texts import in_fold
from .tokens import tokenizer_file


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document; a third of the labels, marked ``held_out``, is never learned from."""
    docs, held_out = _table(spark, tables, "documents"), in_fold("doc_id", 3, 1)
    model = toxicity.learn_toxicity(docs, _table(spark, tables, "labels").where(~held_out))
    return toxicity.score_toxicity(docs, model, held_out=held_out)


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Language of every document; a quarter of the documents, marked ``held_out``, is never learned from."""
    docs, held_out = _table(spark, tables, "documents"), in_fold("doc_id", 4, 2)
    model = language_id.learn_languages(docs.where(~held_out))
    return language_id.predict_languages(docs, model, held_out=held_out)


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality of every document from its text and from its source and the source's language section."""
    docs = _table(spark, tables, "documents")
    model = quality.learn_quality(docs, _table(spark, tables, "labels"))
    return quality.score_quality(docs, model, F.col("source"), F.col("lang")).drop("row_key")


def document_token_counts(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and which exceed a context of 2048 tokens."""
    return token_counts.count_tokens(_table(spark, tables, "documents"), tokenizer_file("word_bpe_49k.json", tokenizers))


class _Decimals(dict):
    """Numbers written out, each once."""

    def __missing__(self, number: int) -> str:
        self[number] = text = str(number)
        return text


def byte_pair_round_trip(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """Every document encoded and decoded again, as digests: the decoded one equals that of the text."""
    decimals = _Decimals()

    def digest(ids, decoded):
        return len(ids), sha256(",".join(map(decimals.__getitem__, ids)).encode()).hexdigest(), sha256(decoded).hexdigest()

    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken", tokenizers)
    return byte_pairs.encode_texts(_table(spark, tables, "documents"), ranks, digest, "n_tokens long, ids_sha256 string, decoded_sha256 string")


def packed_sequences(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """Where each piece of each document goes in sequences of 1024 tokens, with a checksum of its ids."""
    return packed(_table(spark, tables, "documents"), tokenizers)


def packed(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    pieces = packing.tokenized_pieces(docs, tokenizer_file("byte_bpe_50k.json", tokenizers))
    pieces = pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")
    return packing.pack(pieces)


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word shingles."""
    return shingle_join.near_duplicate_groups(_table(spark, tables, "documents"), words=4, percent=85).drop("row_key", "root")


def documents_without_repeated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Every document without the lines that stood in an earlier one."""
    return line_dedup.remove_repeated_lines(_table(spark, tables, "documents"))


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The five nearest vectors by cosine of every fiftieth vector."""
    return neighbours.nearest_neighbours(_table(spark, tables, "embeddings"), F.col("vec_id") % 50 == 0)


def highest_inner_products(spark: SparkSession, tables: str) -> DataFrame:
    """The five highest integer inner products of every fiftieth vector."""
    return impact_search.highest_products(_table(spark, tables, "embeddings"), F.col("vec_id") % 50 == 0)


def personal_data_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Mail and network addresses, card and phone numbers in every document."""
    docs = _table(spark, tables, "documents")
    return personal_data.find_personal_data(docs, personal_data.learn_personal_data(docs))


def document_collocations(spark: SparkSession, tables: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return phrases.collocations(_table(spark, tables, "documents"))


def document_source_divergence(spark: SparkSession, tables: str) -> DataFrame:
    """How far the vocabulary of each source lies from that of every other and of its language."""
    return divergence.source_divergence(_table(spark, tables, "documents"))
