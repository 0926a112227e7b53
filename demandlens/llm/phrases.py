"""Phrases whose words belong together, mined per language from a sample and checked against every document.

Toivonen's method: a sample proposes phrases that may be frequent. A pass over all
documents then counts, exactly, every phrase whose beginning and end (all but its
last and all but its first word) are proposed: the proposals and their border. If
a phrase of the border turns out frequent, phrases that contain it were not
counted, so another pass counts these, until none is left out. What the sample
misses therefore costs a pass but never a phrase. If it missed few, that pass also
counts the longer phrases that may turn out frequent with them, and is the last.

Tasks know the proposed phrases by a table of bits of fixed size. Where two phrases
share a bit, a phrase too many is counted, which changes no result. Only digests and
counts are shuffled. The text of a frequent phrase is looked up afterwards in a few
documents, as most of them hold it, and in all documents only for what is then missing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandlens.sources.storage import cut_lineage

from .digests import DigestSet, Tally
from .shingles import LOWER, mixed, span_hashes, text_parts, word_spans

SAMPLE_TEXTS = 10_000
LONGEST = 5
_TEXTS_REMEMBERED = 1 << 20
_COUNTS_HELD = 600_000
_ROWS_AT_ONCE = 50_000
_TEXTS_AT_ONCE = 1_000
_FEW_MISSED = 1 / 8  # of the proposals
_MEETINGS = 3  # how often a phrase that is just frequent enough is met where texts are looked up

_BREAKS = np.zeros(256, bool)
_BREAKS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_BETWEEN = _BREAKS.copy()
_BETWEEN[[0x20, 0x09]] = True


def _digest_of(lang: str, seed: int) -> np.uint64:
    return np.uint64(int.from_bytes(blake2b(f"{seed} {lang}".encode(), digest_size=8).digest(), "little"))


def _with_length(digests: np.ndarray, k: int) -> np.ndarray:
    """Digests whose last three bits tell the number of words."""
    return digests & ~np.uint64(7) | np.uint64(k)


def _phrases(batch: pa.RecordBatch, seed: int) -> Iterator[tuple[str, np.ndarray, np.ndarray, np.ndarray, Callable]]:
    """For each part of the texts of one language: the digests of its words and, by place, where phrases may go on.

    Yields the language, word digests, each word's piece, and a function giving the text of the
    ``k`` words from a place on. Digests differ between languages.
    """
    if batch.num_rows > _TEXTS_AT_ONCE:  # so that only a few texts are copied and hashed at a time
        for at in range(0, batch.num_rows, _TEXTS_AT_ONCE):
            yield from _phrases(batch.slice(at, _TEXTS_AT_ONCE), seed)
        return
    for lang in batch.column("lang").unique().to_pylist():
        of_lang = _digest_of(lang, seed)
        texts = batch.filter(pa.compute.equal(batch.column("lang"), lang)).column("text")
        for _, data, ends in text_parts(texts):
            starts, stops, text = word_spans(data, ends, _BETWEEN)
            if not len(starts):
                continue
            words = mixed(span_hashes(LOWER[data], starts, stops) + of_lang)
            piece = np.cumsum(_BREAKS[data])[starts] + text  # grows with either

            def spell(at: int, k: int, data=data, starts=starts, stops=stops) -> bytes:
                return b" ".join(data[starts[i] : stops[i]].tobytes() for i in range(at, at + k)).lower()

            yield lang, words, piece, spell


def _longer(phrases: np.ndarray, words: np.ndarray, k: int) -> np.ndarray:
    """Digests of the phrases of ``k`` words from those of one word less, by place."""
    n = max(len(words) - k + 1, 0)
    return mixed(phrases[:n] * np.uint64(3) + words[k - 1 :])  # order counts


def _whole(piece: np.ndarray, k: int) -> np.ndarray:
    """Whether the ``k`` words from each place on lie in one piece."""
    return piece[k - 1 :] == piece[: max(len(piece) - k + 1, 0)]


def _proposals(docs: DataFrame, total: int, least: int, sample: int, seed: int) -> DataFrame:
    """Digests of phrases that a sample of about ``sample`` texts holds half as often as frequent ones should, in one task."""
    share = min(1.0, sample / max(total, 1))
    enough = max(2, int(least * share / 2))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list] = {}
        for batch in batches:
            for lang, words, piece, _ in _phrases(batch, seed):
                # A word's piece only has to differ from that of its neighbours, so a bit for each new one is kept.
                held.setdefault(lang, []).append((words, np.append(True, piece[1:] != piece[:-1])))
        while held:
            parts = held.popitem()[1]
            words, piece = np.concatenate([w for w, _ in parts]), np.cumsum(np.concatenate([new for _, new in parts]), dtype=np.int32)
            del parts
            phrases, alive = words, np.ones(len(words), bool)
            for k in range(1, LONGEST):
                if k > 1:
                    phrases = _longer(phrases, words, k)
                    alive = alive[: len(phrases)] & alive[1 : len(phrases) + 1] & _whole(piece, k)
                found = phrases[alive]
                found.sort()
                first = np.flatnonzero(np.append(True, found[1:] != found[:-1])) if len(found) else np.zeros(0, int)
                found = found[first[np.diff(np.append(first, len(found))) >= enough]]
                if not len(found):
                    break
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64))], ["digest"])
                for at in range(0, len(phrases), _ROWS_AT_ONCE):
                    part = phrases[at : at + _ROWS_AT_ONCE]
                    alive[at : at + _ROWS_AT_ONCE] &= found[np.minimum(np.searchsorted(found, part), len(found) - 1)] == part

    chosen = docs.where(F.pmod(F.xxhash64("text", F.lit(seed)), F.lit(1_000_000)) < int(share * 1_000_000))
    return chosen.repartition(1).mapInArrow(run, "digest long")


def _counts(docs: DataFrame, known: DigestSet, counted: DigestSet | None, seed: int, ahead: bool = False) -> DataFrame:
    """``digest`` and ``n`` of every phrase whose beginning and end are ``known``.

    Leaves out those an earlier pass has ``counted``. That first pass also counts every word, and all
    words of a language as a phrase of no words, whose digest is that of the language. To look ``ahead``
    is to take what this pass counts for known too, so that it leaves out no frequent phrase of any length.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tally = Tally(_COUNTS_HELD, keys=1)  # Spark sums what a task reports more than once before it is shuffled

        def reported(rows):
            for at in range(0, len(rows[0]), _ROWS_AT_ONCE):
                digest, n = (r[at : at + _ROWS_AT_ONCE] for r in rows)
                yield pa.RecordBatch.from_arrays([pa.array(digest.view(np.int64)), pa.array(n)], ["digest", "n"])

        for batch in batches:
            for lang, words, piece, _ in _phrases(batch, seed):
                if counted is None and (rows := tally.add(_with_length(np.array([_digest_of(lang, seed)]), 0), np.array([len(words)]))):
                    yield from reported(rows)
                phrases, counts = words, np.zeros(len(words), bool)
                for k in range(1, LONGEST + 1):
                    if k == 1:
                        taken = phrases if counted is None else phrases[:0]
                    else:
                        inside = known.has(phrases) | counts if ahead else known.has(phrases)
                        n = max(len(words) - k + 1, 0)
                        counts = inside[:n] & inside[1 : n + 1] & _whole(piece, k)
                        if counted is not None:
                            before = counted.has(phrases)
                            counts &= ~(before[:n] & before[1 : n + 1])
                        phrases = _longer(phrases, words, k)
                        taken = phrases[counts]
                    taken = np.sort(_with_length(taken, k))
                    first = np.flatnonzero(np.append(True, taken[1:] != taken[:-1])) if len(taken) else np.zeros(0, int)
                    if rows := tally.add(taken[first], np.diff(np.append(first, len(taken)))):
                        yield from reported(rows)
        if rows := tally.rest():
            yield from reported(rows)

    return docs.mapInArrow(run, "digest long, n long").groupBy("digest").agg(F.sum("n").alias("n"))


def _texts(docs: DataFrame, frequent: DigestSet, seed: int) -> DataFrame:
    """``digest`` and the smallest and largest ``lang, phrase`` of the phrases that ``frequent`` may hold. A task sends each about once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met = np.arange(1, _TEXTS_REMEMBERED + 1, dtype=np.uint64)  # the digest last met at each place; at first none that belongs there
        for batch in batches:
            for lang, words, piece, spell in _phrases(batch, seed):
                phrases, digests, texts = words, [], []
                for k in range(LONGEST + 1):
                    if k == 0:
                        found, first = _with_length(np.array([_digest_of(lang, seed)]), 0), np.zeros(1, int)
                    else:
                        if k > 1:
                            phrases = _longer(phrases, words, k)
                        places = np.flatnonzero(frequent.has(phrases) & _whole(piece, k))
                        found, first = np.unique(_with_length(phrases[places], k), return_index=True)
                        first = places[first]
                    slot = found % np.uint64(_TEXTS_REMEMBERED)
                    new = met[slot] != found
                    met[slot] = found
                    digests += found[new].view(np.int64).tolist()
                    texts += [spell(at, k) for at in first[new].tolist()]
                columns = [pa.array(digests, pa.int64()), pa.array([lang] * len(digests), pa.string()), pa.array(texts, pa.binary()).cast(pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["digest", "lang", "phrase"])

    named = F.struct("lang", "phrase")
    return docs.mapInArrow(run, "digest long, lang string, phrase string").groupBy("digest").agg(F.min(named).alias("named"), F.max(named).alias("other"))


def _spelled(found: DataFrame, docs: DataFrame, least: int, seed: int) -> DataFrame:
    """``found`` phrases, all of which occur ``least`` times, with their texts.

    A phrase is first looked for in a part of the documents that is the smaller the more often
    it has to occur, so most tasks need not send its text.
    """
    few = docs.where(F.pmod(F.xxhash64("text", F.lit(~seed)), F.lit(1_000_000)) < 1_000_000 * _MEETINGS // max(least, 1))
    spelled = cut_lineage(found.join(_texts(few, DigestSet().with_digests(found), seed), "digest"))
    missing = cut_lineage(found.join(spelled, "digest", "left_anti"))
    if missing.isEmpty():
        return spelled
    return spelled.unionByName(cut_lineage(missing.join(_texts(docs, DigestSet().with_digests(missing), seed), "digest")))


def frequent_phrases(docs: DataFrame, least: int = 100, sample: int = SAMPLE_TEXTS, seed: int = 0) -> tuple[DataFrame, DataFrame]:
    """Every phrase of up to five words that occurs ``least`` times in a language, and the number of words of each language that has as many.

    The first has ``lang``, ``words`` (how many), ``phrase`` and ``n``. ``docs`` has ``lang`` and
    ``text`` without nulls.
    """
    length = F.col("digest").bitwiseAND(7)
    known, counted, passes, ahead = DigestSet().with_digests(_proposals(docs, docs.count(), least, sample, seed)), None, [], False
    while True:
        passes.append(cut_lineage(_counts(docs, known, counted, seed, ahead).where(F.col("n") >= least)))
        grown = known.with_digests(passes[-1].where((length > 0) & (length < LONGEST)))
        missed = len(grown) - len(known)
        if ahead or not missed:
            break
        known, counted, ahead = grown, known, missed <= len(known) * _FEW_MISSED
    found = passes[0]
    for more in passes[1:]:
        found = found.unionByName(more)
    texts = _spelled(found, docs, least, seed)
    if not texts.where("named != other").isEmpty():  # two phrases share a digest: very rare, and gone with another seed
        return frequent_phrases(docs, least, sample, seed + 1)
    named = texts.select("named.lang", length.alias("words"), "named.phrase", "n")
    return named.where("words > 0"), named.where("words = 0").select("lang", "n")


def collocations(docs: DataFrame, least: int = 100, top: int = 2000, sample: int = SAMPLE_TEXTS) -> DataFrame:
    """The ``top`` phrases of two to five words of each language that occur together more than chance would have it.

    Texts are cut into pieces at ``. , ; : ! ?`` and line breaks, and phrases lie within pieces. A
    phrase that occurs ``a`` times is cut in two where ``1000 * a * n / (l * r)``, rounded down, is
    lowest; ``l`` and ``r`` are the counts of the two parts and ``n`` that of all words. That is its
    ``score``. A phrase that only ever occurs inside a longer one of up to five words is left out.

    Null texts are empty and a null language is ``und``. Equal rows count each time.
    """
    docs = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    phrases, totals = frequent_phrases(docs, least, sample)
    candidates = phrases.where("words > 1").select("lang", "phrase", F.split("phrase", " ").alias("words"), F.col("n").alias("a"))

    def joined(first: Column | int, length: Column) -> Column:
        return F.array_join(F.slice("words", first, length), " ")

    size, cut = F.size("words"), F.col("cut")
    cuts = candidates.withColumn("cut", F.explode(F.sequence(F.lit(1), size - 1)))
    cuts = cuts.select("lang", "phrase", "a", "cut", joined(1, cut).alias("left"), joined(cut + 1, size - cut).alias("right"))
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(phrases.select("lang", F.col("phrase").alias(side), F.col("n").alias(count)), ["lang", side])
    whole = {c: F.col(c).cast("decimal(38,0)") for c in ("a", "n", "l", "r")}
    cuts = cuts.join(totals, "lang").withColumns({"dividend": whole["a"] * whole["n"] * 1000, "divisor": whole["l"] * whole["r"]})
    cuts = cuts.withColumn("score", F.expr("dividend div divisor"))
    scored = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("lowest")).select("lang", "phrase", "a", "lowest.l", "lowest.r", "n", "lowest.score")

    # Between a phrase and any longer one as frequent lies one with one word more, as frequent too.
    ends = F.explode(F.array(joined(1, size - 1), joined(2, size - 1)))
    inside = candidates.where(size > 2).select("lang", ends.alias("phrase"), "a")
    scored = scored.join(inside, ["lang", "phrase", "a"], "left_anti")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    return scored.withColumn("rank", rank).where(F.col("rank") <= top).select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


COLLOCATIONS_SQL = r"""
WITH texts AS (
  SELECT coalesce(lang, 'und') AS lang,
         translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
  FROM documents
),
pieces AS (SELECT lang, unnest(string_split_regex(text, '[.,;:!?\n\x0B\f\r]')) AS piece FROM texts),
words AS (SELECT lang, regexp_extract_all(piece, '[^ \t]+') AS w FROM pieces),
phrases AS (
  SELECT lang, k AS words, array_to_string(w[i : i + k - 1], ' ') AS phrase, count(*) AS n
  FROM (SELECT lang, w, k, unnest(range(1, len(w) - k + 2)) AS i FROM words, range(1, 6) AS t(k))
  GROUP BY ALL HAVING k = 1 OR n >= 100
),
totals AS (SELECT lang, sum(n) AS n FROM phrases WHERE words = 1 GROUP BY lang),
candidates AS (SELECT lang, phrase, string_split(phrase, ' ') AS w, n AS a FROM phrases WHERE words > 1),
cuts AS (SELECT lang, phrase, w, a, unnest(range(1, len(w))) AS k FROM candidates),
scored AS (
  SELECT c.lang, c.phrase, c.a, l.n AS l, r.n AS r, t.n, k,
         (1000::HUGEINT * c.a * t.n::HUGEINT) // (l.n::HUGEINT * r.n) AS score
  FROM cuts c JOIN totals t ON c.lang = t.lang
  JOIN phrases l ON l.lang = c.lang AND l.phrase = array_to_string(c.w[1 : k], ' ')
  JOIN phrases r ON r.lang = c.lang AND r.phrase = array_to_string(c.w[k + 1 :], ' ')
  QUALIFY row_number() OVER (PARTITION BY c.lang, c.phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n::BIGINT AS n, score::BIGINT AS score
FROM scored s
WHERE NOT EXISTS (
  SELECT 1 FROM candidates c
  WHERE c.lang = s.lang AND c.a >= s.a AND len(c.phrase) > len(s.phrase) AND contains(' ' || c.phrase || ' ', ' ' || s.phrase || ' ')
)
QUALIFY rank <= 2000
"""
