"""Token counts, byte pairs and packing against the tokenizer libraries."""

from __future__ import annotations

import os

import numpy as np
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from demandlens.llm import byte_pairs, packing, token_counts
from demandlens.llm.tokens import BYTE_LEVEL_SPLIT, Memo, tokenizer_file

WORDS, RANKS, BYTES = (tokenizer_file(n) for n in ("word_bpe_49k.json", "byte_bpe_multi_50k.tiktoken", "byte_bpe_50k.json"))
AWKWARD = ["", " ", "I'll  go\n\n\tnow ", "<|endoftext|> a <|startoftext|>", "Ünïcode naïve ΟΔΟΣ", "日本語 テスト 👩‍👩‍👧", "a" * 3000, "é İ ß", "1234½ ²"]


def test_token_counts_equal_the_library(make_docs, odd_rows):
    docs = make_docs([*odd_rows, *enumerate(AWKWARD, 100)])
    library = Tokenizer.from_file(WORDS)
    texts = [r.text or "" for r in docs.collect()]
    want = sorted((len(t.encode()), len(library.encode(t, add_special_tokens=False).ids)) for t in texts)
    assert sorted((r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(docs, WORDS).collect()) == want
    assert token_counts.count_tokens(make_docs([]), WORDS).count() == 0


def _codec():
    with open(RANKS, "rb") as f:
        ranks = byte_pairs.read_ranks(f.read())
    return byte_pairs.BytePairs(ranks), tiktoken.Encoding("own", pat_str=BYTE_LEVEL_SPLIT.pattern, mergeable_ranks=ranks, special_tokens={})


CODEC, LIBRARY = _codec()


@settings(max_examples=300, deadline=None)
@given(st.text(max_size=80))
def test_byte_pairs_equal_the_library_and_decode_back(text):
    ids = CODEC.encode(text)
    assert ids == LIBRARY.encode_ordinary(text) and CODEC.decode(ids) == text.encode()


def test_every_letter_is_split_as_the_libraries_split_it():
    """Each assigned or unassigned code point between two words, also those newer than this Python's tables."""
    counter = token_counts.TokenCounter(open(WORDS, encoding="utf-8").read(), {})
    random = np.random.default_rng(3)
    letters = [chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    random.shuffle(letters)
    for at in range(0, len(letters), 16_000):
        text = " a".join(letters[at : at + 16_000 : 8])
        assert CODEC.encode(text) == LIBRARY.encode_ordinary(text)
        assert counter.count(text) == len(counter.tokenizer.encode(text, add_special_tokens=False).ids)


def test_frequent_pre_tokens_are_computed_once():
    computed = []
    memo = Memo(lambda key: computed.append(key) or len(key), remembered=20)
    for i in range(500):
        assert memo["often"] == 5 and memo[f"rare {i}"] == len(f"rare {i}")
        assert len(memo) + len(memo.older) <= 20
    assert computed.count("often") == 1 and len(computed) == 501


def test_perfect_hash_is_minimal():
    keys = [str(i).encode() for i in range(5000)]
    table = byte_pairs.PerfectHash(keys)
    assert sorted(map(table.find, keys)) == list(range(5000)) and table.find(b"x") == -1
    assert byte_pairs.PerfectHash([]).find(b"x") == -1


def test_encoded_table_keeps_every_row(make_docs, odd_rows):
    rows = byte_pairs.encode_texts(make_docs(odd_rows), RANKS).collect()
    assert sorted(bytes(r.decoded) for r in rows) == sorted((t or "").encode() for _, t in odd_rows)


def test_packed_pieces_hold_every_id_once(make_docs, odd_rows):
    docs = make_docs([*odd_rows, *enumerate(AWKWARD, 100)])
    pieces = packing.tokenized_pieces(docs, BYTES)
    rows = packing.pack(pieces).collect()
    library = Tokenizer.from_file(BYTES)
    want = sorted([*library.encode(r.text or "", add_special_tokens=False).ids, 0] for r in docs.collect())
    whole = {}
    for r in sorted((r for r in rows if r.doc_id and r.doc_id >= 100), key=lambda r: r.start):
        whole.setdefault(r.doc_id, []).extend(np.frombuffer(r.ids, "<u4").tolist())
    assert all(ids in want for ids in whole.values()) and len(whole) == len(AWKWARD)
    assert sum(r.length for r in rows) == sum(map(len, want))
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 1024
    assert packing.pack(packing.tokenized_pieces(make_docs([]), BYTES)).count() == 0


def test_patterns_cover_demand_with_little_waste():
    random = np.random.default_rng(5)
    demand = {int(s): int(n) for s, n in zip(range(1, 129), random.integers(0, 40, 128))}
    plan = packing.cutting_patterns(demand, 128)
    made = {s: sum(p.get(s, 0) * n for p, n in plan) for s in demand}
    assert made == demand and all(sum(s * k for s, k in p.items()) <= 128 for p, _ in plan)
    free = []  # first fit, largest first
    for size in sorted((s for s, n in demand.items() for _ in range(n)), reverse=True):
        k = next((k for k, room in enumerate(free) if room >= size), None)
        if k is None:
            free.append(128 - size)
        else:
            free[k] -= size
    assert sum(n for _, n in plan) <= len(free)
    small = {s: 50 * n for s, n in demand.items() if s <= 64}
    assert sum(n for _, n in packing.cutting_patterns(small, 128)) <= 1.001 * sum(s * n for s, n in small.items()) / 128 + 5
