"""Token counts of whole texts, looked up by pre-token inside the tasks that read them.

Two tiers answer nearly every pre-token: a compact table of the frequent ones,
made once and sent to all tasks, and a memo of what a task's Python worker has
encoded before. Only the rest reaches the tokenizer. No pre-token is shuffled.

A tokenizer's vocabulary is itself a list of frequent words: those learned as
whole tokens. The table holds their lengths, so it is bounded by the vocabulary.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from .texts import map_texts
from .tokens import WORD_SPLIT, Memo, is_latin

WORD_END = "</w>"


def frequent_lengths(definition: str) -> dict[str, int]:
    """Token counts of the plain words that the vocabulary holds as whole tokens."""
    tokenizer = Tokenizer.from_str(definition)
    words = [t.removesuffix(WORD_END) for t in tokenizer.get_vocab(with_added_tokens=False) if t.endswith(WORD_END)]
    words = [w for w in words if w.isascii() and w.isalpha() and w == w.lower()]
    return {w: len(e.ids) for w, e in zip(words, tokenizer.encode_batch(words, add_special_tokens=False))}


class TokenCounter:
    """Counts tokens as the tokenizer would, for one that drops white space and splits texts into words."""

    def __init__(self, definition: str, frequent: dict[str, int]):
        self.tokenizer = Tokenizer.from_str(definition)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.lengths = Memo(self._encode)
        self.frequent = frequent

    def _encode(self, piece: str) -> int:
        found = self.frequent.get(piece)
        return found if found is not None else len(self.tokenizer.encode(piece, add_special_tokens=False).ids)

    def _normal(self, text: str) -> str:
        # Latin-1 is composed already, and its lower case maps one to one.
        return text.lower() if is_latin(text) else self.tokenizer.normalizer.normalize_str(text)

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        if any(s in text for s in self.special):  # special tokens split a text before anything else does
            return len(self.tokenizer.encode(text, add_special_tokens=False).ids)
        return sum(map(self.lengths.__getitem__, WORD_SPLIT(self._normal(text))))


@lru_cache(maxsize=2)
def _counter(definition: str, frequent: tuple[tuple[str, int], ...]) -> TokenCounter:
    """One counter per Python worker, so its memo outlives a task."""
    return TokenCounter(definition, dict(frequent))


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 2048) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    One row per row of ``docs``. A null text counts as empty: no bytes, no tokens.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        definition = f.read()
    frequent = tuple(frequent_lengths(definition).items())

    def start():
        counter = _counter(definition, frequent)
        return lambda texts: {"n_tokens": list(map(counter.count, texts))}

    n_bytes = F.coalesce(F.octet_length(F.col("text").cast("string")), F.lit(0)).cast("long")
    counted = map_texts(docs, {"doc_id": F.col("doc_id"), "n_bytes": n_bytes}, "text", start, "n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
