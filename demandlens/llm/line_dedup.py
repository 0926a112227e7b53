"""Removal of passages that stood in an earlier document, by windows of consecutive lines.

A line ends at a line break or at the end of a sentence. A longer sentence is cut
into lines of up to ``LINE_WORDS`` words, before words chosen by their hash: of
any ``LINE_WORDS`` words in a row, the one with the smallest hash starts a line.
So the same words are cut alike in every text, with or without punctuation.

A window is three whole lines, or more where they are parts of sentences and have
fewer than ``WINDOW_WORDS`` words, so that no mere phrase counts as a passage. Any
passage of over 50 words holds a window, wherever it starts and ends: a line starts
within its first ``LINE_WORDS`` words, and a window cut inside sentences has at most
three times as many. A window that occurs more than once stays where it came first,
in the document with the smallest id, and all lines that its later occurrences
cover are removed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandlens.sources.storage import cut_lineage

from .digests import DigestSet
from .quality import row_key
from .shingles import SPACE, span_hashes, text_parts

WINDOW = 3
LINE_WORDS = 12
WINDOW_WORDS = 15
_STOPS = np.isin(np.arange(256), list(b".!?"))
_WIDE_STOPS = [int.from_bytes(c.encode(), "big") for c in "。！？"]


def _words(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where words start and stop. Kana and ideographs, written without spaces, are words of their own.

    A text without words has an empty one at its start.
    """
    space, begins = SPACE[data], np.concatenate([[0], ends[:-1]])
    wide = np.flatnonzero((data >= 0xE3) & (data <= 0xE9))  # first of the three bytes of U+3000 to U+9FFF
    fresh = np.ones(len(data) + 1, bool)
    fresh[1:-1] = space[:-1]
    fresh[begins] = fresh[wide] = fresh[np.minimum(wide + 3, len(data))] = True
    starts = np.flatnonzero(fresh[:-1] & ~space)
    stops = np.flatnonzero(~space & (fresh[1:] | np.append(space[1:], True))) + 1
    blank = begins[np.searchsorted(starts, begins) == np.searchsorted(starts, ends)]
    return np.sort(np.concatenate([starts, blank])), np.sort(np.concatenate([stops, blank]))


def _lines(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words; for each line its first word, its first byte and whether it starts a sentence."""
    starts, stops = _words(data, ends)
    hashes = span_hashes(data + np.uint64(1), starts, stops)
    begins = np.concatenate([[0], ends[:-1]])
    breaks = np.concatenate([[-1], np.flatnonzero(data == ord("\n"))])
    after_break = breaks[np.searchsorted(breaks, starts) - 1] + 1  # an indented line starts with its spaces
    before = stops[:-1]
    last = data[np.maximum(before - 1, 0)]
    wide = data[np.maximum(before - 3, 0)].astype(np.int64) << 16 | data[np.maximum(before - 2, 0)].astype(np.int64) << 8 | last
    broken = np.append(True, after_break[1:] > before)
    sentence = broken | np.append(True, _STOPS[last] & (starts[1:] > before) | np.isin(wide, _WIDE_STOPS))
    opening = np.searchsorted(starts, begins)
    sentence[opening] = True

    order = np.concatenate([np.where(sentence, np.uint64(0), hashes | np.uint64(1)), np.zeros(LINE_WORDS, np.uint64)])
    cut = np.zeros(len(order) + 1, bool)
    near = np.lib.stride_tricks.sliding_window_view(order, LINE_WORDS)
    cut[near.argmin(axis=1) + np.arange(len(near))] = True
    cut = cut[: len(starts)] | sentence
    at = np.where(broken, after_break, starts)
    at[opening] = begins
    first = np.flatnonzero(cut)
    return hashes, first, at[first], sentence[first]


def _runs(first: np.ndarray, words: int, sentence: np.ndarray, opening: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The windows, as first line and line after the last: the shortest from each line on and up to each line.

    Three whole sentences are enough, however short. Together they cover every line of a repeated run that holds a window. A text
    too short for one (``opening`` has the first line of each) is a window itself.
    """
    n = len(first)
    lines, word = np.arange(n), np.append(first, words)
    bounds = np.append(opening, n)
    text = np.searchsorted(opening, lines, side="right") - 1
    sentences = np.concatenate([np.full(WINDOW, -1), np.flatnonzero(sentence), np.full(WINDOW + 1, n)])
    sentences[-WINDOW:] = n + 1
    long_enough = np.maximum(np.searchsorted(word, first + WINDOW_WORDS), lines + WINDOW)
    stop = np.minimum(long_enough, sentences[np.searchsorted(sentences, lines) + WINDOW])
    stop[opening] = np.minimum(stop[opening], bounds[1:])
    long_enough = np.minimum(np.searchsorted(word, word[1:] - WINDOW_WORDS, side="right") - 1, lines + 1 - WINDOW)
    start = np.maximum(long_enough, sentences[np.searchsorted(sentences, lines + 1, side="right") - 1 - WINDOW])
    on = stop <= bounds[text + 1]
    up = (start >= bounds[text]) & (stop[start] != lines + 1)
    return np.concatenate([lines[on], start[up]]), np.concatenate([stop[on], lines[up] + 1])


def _windows(batches: Iterator[pa.RecordBatch], repeated: DigestSet | None = None) -> Iterator[pa.RecordBatch]:
    """One row per window of each document: its hash, whether the document had it before, and its bytes and lines.

    Once it is known which are ``repeated``, most of the others are left out.
    """
    for batch in batches:
        for at, data, ends in text_parts(batch.column("text")):
            hashes, first, byte, sentence = _lines(data, ends)
            begins = np.concatenate([[0], ends[:-1]])
            opening = np.searchsorted(byte, begins)
            start, stop = _runs(first, len(hashes), sentence, opening)
            word = np.append(first, len(hashes))
            window = span_hashes(hashes, word[start], word[stop])
            if repeated is not None:
                kept = repeated.has(window)
                start, stop, window = start[kept], stop[kept], window[kept]
            doc = np.searchsorted(opening, start, side="right") - 1
            order = np.lexsort((start, window, doc))
            again = np.zeros(len(doc), bool)
            again[order[1:]] = (window[order[1:]] == window[order[:-1]]) & (doc[order[1:]] == doc[order[:-1]])
            byte = np.append(byte, len(data))
            # Two numbers share a column, since these rows are most of what is shuffled.
            places = ((byte[start] - begins[doc]) << 32 | byte[stop] - begins[doc], (start - opening[doc]) << 32 | stop - opening[doc])
            taken = pa.array(at + doc)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c).take(taken) for c in ("row_key", "rank")), pa.array(again), pa.array(window.view(np.int64)), *map(pa.array, places)],
                ["row_key", "rank", "again", "window", "bytes", "lines"],
            )


def _start(span: Column) -> Column:
    return F.shiftright(span, 32).cast("int")


def _stop(span: Column) -> Column:
    return span.bitwiseAND(F.lit(2**32 - 1)).cast("int")


def repeated_windows(docs: DataFrame) -> DataFrame:
    """``row_key`` and ``repeated``, the windows to remove in their order, for documents that have any.

    ``bytes`` of a window has its first byte (from 0) in the upper half and the one
    after its last in the lower; ``lines`` the same of its lines. Documents are
    ordered by ``doc_id``, a null id first. Equal rows share a ``row_key`` and are
    treated alike, so copies under one id all stay.
    """
    texts = docs.where(F.length("text") > 0).select(
        row_key().alias("row_key"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))).alias("rank"),
        F.col("text").cast("string").alias("text"),
    )
    fields = "row_key long, rank long, again boolean, window long, bytes long, lines long"
    windows = texts.mapInArrow(_windows, fields)
    first = windows.groupBy("window").agg(F.min("rank").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    first = cut_lineage(first)  # a table of its own, so that the join can split a window that very many documents hold
    windows = texts.mapInArrow(partial(_windows, repeated=DigestSet().with_digests(first, "window")), fields)
    later = windows.join(first, "window").where(F.col("again") | (F.col("rank") != F.col("first")))
    return later.groupBy("row_key").agg(F.array_sort(F.collect_set(F.struct("bytes", "lines"))).alias("repeated"))


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with all columns, ``text`` without its repeated lines, and ``lines_removed``.

    One row per row of ``docs``. A null text stays null and an empty one empty.
    A document whose lines all stood in earlier ones keeps an empty text.
    """
    found = repeated_windows(docs).withColumnsRenamed({"row_key": "__key", "repeated": "__repeated"})
    joined = docs.join(found, row_key() == F.col("__key"), "left")
    repeated, zero = F.col("__repeated"), F.array(F.lit(0))

    def kept(data: Column) -> Column:
        # Windows in order of their starts are in order of their stops too; what lies between two stays.
        starts = F.concat(F.transform(repeated["bytes"], _start), F.array(F.length(data)))
        stops = F.concat(zero, F.transform(repeated["bytes"], _stop))
        return F.array_join(F.zip_with(stops, starts, lambda a, b: F.substring(data, a + 1, F.greatest(b - a, F.lit(0))).cast("string")), "")

    def add_new(so_far: Column, lines: Column) -> Column:
        new = _stop(lines) - F.greatest(_start(lines), so_far["stop"])
        return F.struct((so_far["n"] + new).alias("n"), _stop(lines).alias("stop"))

    # As the variable of a lambda, the text is turned into bytes once and not once per piece.
    text = F.transform(F.array(F.col("text").cast("string").cast("binary")), kept)[0]
    removed = F.aggregate(repeated["lines"], F.struct(F.lit(0).alias("n"), F.lit(0).alias("stop")), add_new, lambda x: x["n"])
    text = F.when(repeated.isNull(), F.col("text")).otherwise(text)
    return joined.withColumns({"text": text, "lines_removed": F.coalesce(removed, F.lit(0))}).drop("__key", "__repeated")
