"""Packing tokenized documents into fixed-length sequences by cutting-stock column generation.

Documents are cut into pieces of at most one sequence. How pieces share
sequences depends only on how many there are of each length: a linear program
over patterns (which lengths fill one sequence) finds the fewest sequences, and a
knapsack prices the next pattern worth adding. The rounded patterns are then
handed out to the pieces by their rank within their length class, so only the
length histogram and the patterns ever leave the executors.
"""

from __future__ import annotations

import json
from collections import Counter
from functools import lru_cache

import numpy as np
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from demandlens.sources.storage import cut_lineage

from .texts import map_texts
from .tokens import BYTE_LEVEL_SPLIT, Memo, is_latin

STEP = 8  # lengths are told apart to this many tokens
ROWS_PER_RANKING = 200_000
END_OF_DOCUMENT = (0).to_bytes(4, "little")


class ByteLevelEncoder:
    """Ids of a byte-level tokenizer as little-endian 32-bit integers, put together from remembered pre-tokens."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        letters = {c: bytes([b]) for b, c in enumerate(_byte_letters())}
        ranks = {b"".join(letters[c] for c in token): i for token, i in json.loads(definition)["model"]["vocab"].items() if token not in self.special}
        merger = tiktoken.Encoding("pre-tokens", pat_str=BYTE_LEVEL_SPLIT.pattern, mergeable_ranks=ranks, special_tokens={})
        self.memo = Memo(lambda piece: np.array(merger.encode_ordinary(piece), "<u4").tobytes())

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        # Special tokens split a text first, and the tokenizer has its own table of letters beyond Latin-1.
        if not is_latin(text) or any(s in text for s in self.special):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        return b"".join(map(self.memo.__getitem__, BYTE_LEVEL_SPLIT(text)))


def _byte_letters() -> str:
    """The letter that stands for each byte in a byte-level vocabulary: itself if printable, else the next from 256 on."""
    printable = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    others = iter(range(256, 512))
    return "".join(chr(b) if b in printable else chr(next(others)) for b in range(256))


@lru_cache(maxsize=2)
def _encoder(definition: str) -> ByteLevelEncoder:
    """One encoder per Python worker, so its memo outlives a task."""
    return ByteLevelEncoder(definition)


def tokenized_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = 1024) -> DataFrame:
    """``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids`` of each piece of each document.

    A document's ids end with one id 0. Every full ``capacity`` of them is a
    piece and so is the rest. A null text counts as empty and has that one id.
    ``ids`` is binary, four bytes each, little-endian.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        definition = f.read()
    size = 4 * capacity

    def start():
        encoder = _encoder(definition)

        def cut(texts):
            whole = [encoder.encode(t) + END_OF_DOCUMENT for t in texts]
            return {"doc_tokens": [len(w) // 4 for w in whole], "pieces": [[w[i : i + size] for i in range(0, len(w), size)] for w in whole]}

        return cut

    cut = map_texts(docs, {"doc_id": F.col("doc_id")}, "text", start, "doc_tokens long, pieces array<binary>")
    pieces = cut.select("doc_id", "doc_tokens", F.posexplode("pieces").alias("piece", "ids"))
    return pieces.select(
        "doc_id",
        (F.col("piece") * F.lit(capacity)).cast("long").alias("start"),
        (F.octet_length("ids") / 4).cast("long").alias("length"),
        "doc_tokens",
        "ids",
    )


def _best_pattern(values: np.ndarray, sizes: np.ndarray, room: int) -> tuple[float, np.ndarray]:
    """The most valuable multiset of sizes that fits (unbounded knapsack)."""
    worth, choice = np.zeros(room + 1), np.full(room + 1, -1)
    for r in range(1, room + 1):
        fits = np.searchsorted(sizes, r, side="right")
        worth[r] = worth[r - 1]
        if fits:
            gains = values[:fits] + worth[r - sizes[:fits]]
            best = int(gains.argmax())
            if gains[best] > worth[r] + 1e-12:
                worth[r], choice[r] = gains[best], best
    pattern, r = np.zeros(len(sizes)), room
    while r > 0:
        if choice[r] < 0:
            r -= 1
        else:
            pattern[choice[r]] += 1
            r -= sizes[choice[r]]
    return worth[room], pattern


def cutting_patterns(demand: dict[int, int], room: int) -> list[tuple[dict[int, int], int]]:
    """Patterns (size to how many) with the number of times to use each, covering ``demand`` exactly.

    Solves the linear relaxation by column generation, rounds down and fills the
    few pieces left over first-fit, largest first.
    """
    sizes = np.array(sorted(s for s, n in demand.items() if n), int)
    if not len(sizes):
        return []
    need = np.array([demand[s] for s in sizes], float)
    basis = np.diag(room // sizes).astype(float)
    for _ in range(50 * len(sizes)):
        duals = np.linalg.solve(basis.T, np.ones(len(sizes)))
        value, pattern = _best_pattern(duals, sizes, room)
        if value <= 1 + 1e-7:
            break
        use, change = np.linalg.solve(basis, np.column_stack([need, pattern])).T
        ratios = np.where(change > 1e-9, np.maximum(use, 0) / np.where(change > 1e-9, change, 1), np.inf)
        basis[:, int(ratios.argmin())] = pattern
    times = np.floor(np.maximum(np.linalg.solve(basis, need), 0) + 1e-9).astype(int)
    while (over := basis @ times - need).max() > 0:  # rounding errors of the solver
        times[int(np.flatnonzero((basis[int(over.argmax())] > 0) & (times > 0))[0])] -= 1
    plan = [({int(s): int(k) for s, k in zip(sizes, column) if k}, int(n)) for column, n in zip(basis.T, times) if n]
    bins: list[tuple[int, Counter]] = []
    for size, left in reversed(list(zip(sizes.tolist(), (need - basis @ times).astype(int).tolist()))):
        for _ in range(left):
            k = next((k for k, (free, _) in enumerate(bins) if free >= size), None)
            if k is None:
                bins.append((room, Counter()))
                k = -1
            bins[k][1][size] += 1
            bins[k] = (bins[k][0] - size, bins[k][1])
    return plan + [(dict(held), 1) for _, held in bins]


def pack(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` at which each is placed.

    ``pieces`` needs ``doc_id``, ``start`` and ``length`` (1 to ``capacity``) and
    may carry more columns. Pieces lie in their sequence without gaps from offset
    0. Equal rows are separate pieces. No pieces give no sequences.
    """
    pieces = cut_lineage(pieces.withColumn("__size", F.ceil(F.col("length") / STEP).cast("int")))
    histogram = {r["__size"]: r.n for r in pieces.groupBy("__size").agg(F.count("*").alias("n")).collect()}
    slots, sequence, taken = [], 0, Counter()
    for pattern, times in cutting_patterns(histogram, capacity // STEP):
        for size, copies in pattern.items():
            slots.append((size, taken[size], taken[size] + copies * times, sequence, times))
            taken[size] += copies * times
        sequence += times
    slots = pieces.sparkSession.createDataFrame(slots, "`__size` int, `__from` long, `__to` long, `__first` long, `__times` long")

    # Ranks within a class are counted in many small groups, so that a common length is no single task's work.
    groups = max(64, sum(histogram.values()) // ROWS_PER_RANKING)
    salted = pieces.withColumn("__group", F.pmod(F.xxhash64("doc_id", "start"), F.lit(groups)))
    before = Window.partitionBy("__size").orderBy("__group").rowsBetween(Window.unboundedPreceding, -1)
    ahead = salted.groupBy("__size", "__group").agg(F.count("*").alias("n"))
    ahead = ahead.select("__size", "__group", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("__ahead"))
    within = Window.partitionBy("__size", "__group").orderBy("doc_id", "start", "length")
    ranked = salted.withColumn("__rank", F.row_number().over(within) - 1).join(ahead, ["__size", "__group"])
    ranked = ranked.withColumn("__rank", F.col("__rank") + F.col("__ahead"))
    placed = ranked.join(F.broadcast(slots), "__size").where((F.col("__rank") >= F.col("__from")) & (F.col("__rank") < F.col("__to")))
    placed = placed.withColumn("sequence_id", F.col("__first") + (F.col("__rank") - F.col("__from")) % F.col("__times"))
    inside = Window.partitionBy("sequence_id").orderBy(F.desc("__size"), "__rank").rowsBetween(Window.unboundedPreceding, -1)
    placed = placed.withColumn("offset", F.coalesce(F.sum("length").over(inside), F.lit(0)))
    return placed.select(*(c for c in pieces.columns if c != "__size"), "sequence_id", "offset")
