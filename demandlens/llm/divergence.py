"""How the vocabulary of each source differs from that of other sources and of its whole language.

Counts travel as 64-bit digests of terms, never as text. A task sends the text of
a term only the first time it meets it; the smallest and the largest text of a
digest then show whether two terms share it. Such digests are split, by another
hash, and counted again. Text is joined back to the few terms that are reported.

Shares are whole numbers in billionths and every step is integer arithmetic, so
results do not depend on how the documents are spread.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandlens.operators.joins import bounded_broadcast
from demandlens.sources.storage import cut_lineage

from .digests import Tally
from .shingles import LOWER, mixed, span_hashes, text_parts, word_spans

BILLION = 1_000_000_000
_TEXTS_REMEMBERED = 300_000
_CELLS_AT_ONCE = 1 << 20
_SOURCES_PER_BLOCK = 256

#: Terms are letters from A to Z and everything beyond ASCII.
_BETWEEN = np.ones(256, bool)
_BETWEEN[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = False


def _count_terms(bits: int, split: frozenset[int]):
    """Per task: terms counted by language, source and digest, and beside them the text of each digest met."""
    mask, apart = np.uint64(2**bits - 1), np.array(sorted(split), np.int64).view(np.uint64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups: dict[tuple[str, str], int] = {}
        tally, known = Tally(), set()

        def counted(rows):
            digest, group, n, docs = rows
            names = list(groups)
            group = pa.array(group)
            lang, source = (pa.array([g[i] for g in names], pa.string()).take(group) for i in (0, 1))
            return _batch(lang, source, digest, n, docs, pa.nulls(len(digest), pa.string()))

        for batch in batches:
            pairs = zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist())
            of_doc = np.array([groups.setdefault(p, len(groups)) for p in pairs], np.int64)
            for at, data, ends in text_parts(batch.column("text")):
                starts, stops, doc = word_spans(data, ends, _BETWEEN)
                if not len(starts):
                    continue
                digest = span_hashes(LOWER[data], starts, stops)
                other = mixed(digest + np.uint64(1)) ^ span_hashes(mixed(LOWER[data]), starts, stops)
                digest &= mask
                if len(apart):
                    digest = np.where(np.isin(digest, apart), other, digest)
                group = of_doc[at : at + len(ends)]
                place = np.argsort(np.argsort(group, kind="stable"))  # documents of a group follow each other
                order = np.lexsort((place[doc], digest))
                d, o, doc, group = digest[order], other[order], doc[order], group[doc[order]]
                new = np.append(True, d[1:] != d[:-1])
                new_doc, new_group = new.copy(), new.copy()
                new_doc[1:] |= doc[1:] != doc[:-1]
                new_group[1:] |= group[1:] != group[:-1]
                first = np.flatnonzero(new_group)
                n, docs = np.diff(np.append(first, len(d))), np.add.reduceat(new_doc.astype(np.int64), first)
                if rows := tally.add(d[first], group[first], n, docs):
                    yield counted(rows)

                new[1:] |= o[1:] != o[:-1]
                first = np.flatnonzero(new)
                names = (d[first] * np.uint64(3) + o[first]).tolist()
                unmet = [i for i, name in zip(order[first].tolist(), names) if name not in known]
                known.update(names)
                if len(known) > _TEXTS_REMEMBERED:
                    known.clear()
                lower = (LOWER[data] - np.uint64(1)).astype(np.uint8).tobytes()
                texts = pa.array([lower[a:b] for a, b in zip(starts[unmet].tolist(), stops[unmet].tolist())], pa.binary())
                none, zeros = pa.nulls(len(unmet), pa.string()), np.zeros(len(unmet), np.int64)
                yield _batch(none, none, digest[unmet], zeros, zeros, texts.cast(pa.string()))
        if rows := tally.rest():
            yield counted(rows)

    return run


def _batch(lang, source, digest: np.ndarray, n, docs, text) -> pa.RecordBatch:
    columns = [lang, source, pa.array(digest.view(np.int64)), pa.array(n), pa.array(docs), text]
    return pa.RecordBatch.from_arrays(columns, ["lang", "source", "digest", "n", "docs", "text"])


def _kept_terms(docs: DataFrame, least_docs: int, bits: int, split: frozenset[int] = frozenset()) -> tuple[DataFrame, DataFrame]:
    """Counts of the terms that enough documents of a language hold, and the text of each of their digests.

    The first has ``lang``, ``source``, ``digest``, ``n``, ``of_lang`` (occurrences in the whole language)
    and ``leads``, true on one row per term and language. Everything a term needs lies in one partition
    after one shuffle.
    """
    fields = "lang string, source string, digest long, n long, docs long, text string"
    counted = docs.mapInArrow(_count_terms(bits, split), fields).repartition("digest")
    counted = counted.groupBy("digest", "lang", "source", "text").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    term, digest = Window.partitionBy("digest", "lang"), Window.partitionBy("digest")
    counted = counted.withColumns({"docs": F.sum("docs").over(term), "of_lang": F.sum("n").over(term), "leads": F.col("source") == F.min("source").over(term)})
    enough = F.max("docs").over(digest) >= least_docs
    kept = cut_lineage(counted.withColumn("enough", enough).where(F.col("enough") & (F.col("lang").isNull() | (F.col("docs") >= least_docs))))
    texts = kept.where("lang IS NULL").groupBy("digest").agg(F.min("text").alias("low"), F.max("text").alias("high"))
    if shared := texts.where("low != high").select("digest").collect():  # of n terms, about n * n / 2**65 digests
        return _kept_terms(docs, least_docs, bits, split | {r.digest for r in shared})
    return kept.where("lang IS NOT NULL").select("lang", "source", "digest", "n", "of_lang", "leads"), texts.select("digest", F.col("low").alias("item"))


def _share(n: Column | str, total: Column | str) -> Column:
    """One more than the smoothed share of ``n`` in billionths, rounded down. ``total`` counts one more for every term."""
    return F.expr(f"1 + {BILLION}L * ({n} + 1) div ({total})")


def _differences(totals: dict[str, np.ndarray]):
    """Sums over the terms of a task of how far each source's share lies from each other's.

    Rows come sorted by language and block of sources, so one table of sums is held at a time.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, sums = None, None

        def finished():
            (lang, block), (a, b) = current, np.nonzero(sums)
            columns = [pa.array([lang] * len(a), pa.string()), pa.array(a + block * _SOURCES_PER_BLOCK), pa.array(b), pa.array(sums[a, b])]
            return pa.RecordBatch.from_arrays(columns, ["lang", "a", "b", "value"])

        for batch in batches:
            keys = list(zip(batch.column("lang").to_pylist(), batch.column("block").to_pylist()))
            at = 0
            while at < len(keys):
                total = totals[keys[at][0]]
                low = keys[at][1] * _SOURCES_PER_BLOCK
                if keys[at] != current:
                    if current:
                        yield finished()
                    current, sums = keys[at], np.zeros((min(_SOURCES_PER_BLOCK, len(total) - low), len(total)), np.int64)
                end = at + 1
                while end < len(keys) and keys[end] == current and (end - at) * len(total) < _CELLS_AT_ONCE:
                    end += 1
                held = batch.column("held").slice(at, end - at)
                counts = np.zeros((end - at, len(total)), np.int64)
                place, n = (held.flatten().field(i).to_numpy() for i in (0, 1))
                counts[np.repeat(np.arange(end - at), held.value_lengths().to_numpy()), place] = n
                share = 1 + BILLION * (counts + 1) // total
                for a in range(len(sums)):  # within 64 bits, as shares of a source add up to about a billion
                    apart = share[:, low + a, None] - share
                    sums[a] += (apart * apart // share).sum(axis=0)
                at = end
        if current:
            yield finished()

    return run


def source_divergence(docs: DataFrame, least_docs: int = 3, top_terms: int = 200, bits: int = 64) -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` for every source of every language.

    With ``p`` and ``q`` the smoothed shares of a term in billionths, its
    difference is ``(p - q)**2 / q``, rounded down. Part ``pair`` has one row for
    each other source of the language, with the sum over all kept terms. Part
    ``term`` lists the ``top_terms`` terms that set the source apart from its
    whole language. A language keeps the terms that ``least_docs`` of its
    documents hold. Null text, language and source count as empty text, equal
    rows count each time, and a source without terms still has its pairs.

    ``bits`` is the length of digests; shorter ones only collide more often.
    One number per source of a language is held in memory, where the result has
    one row per pair of them.
    """
    docs = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    terms, texts = _kept_terms(docs, least_docs, bits)

    by_lang, place = Window.partitionBy("lang"), Window.partitionBy("lang").orderBy("source")
    counted = terms.groupBy("lang", "source").agg(F.sum("n").alias("n"), F.count_if("leads").alias("terms"))
    groups = docs.select("lang", "source").distinct().join(counted, ["lang", "source"], "left").na.fill(0, ["n", "terms"])
    groups = groups.withColumns({"terms": F.sum("terms").over(by_lang), "all": F.sum("n").over(by_lang), "place": F.row_number().over(place) - 1, "sources": F.count("*").over(by_lang)})
    groups = cut_lineage(groups.select("lang", "source", "place", "sources", (F.col("n") + F.col("terms")).alias("total"), (F.col("all") + F.col("terms")).alias("total_lang")))

    placed = terms.join(bounded_broadcast(groups), ["lang", "source"])
    totals: dict[str, list[int]] = {}
    for r in groups.select("lang", "total").orderBy("lang", "place").toLocalIterator():
        totals.setdefault(r.lang, []).append(r.total)
    held = placed.groupBy("lang", "digest").agg(F.collect_list(F.struct("place", "n")).alias("held"), F.first("sources").alias("sources"))
    blocks = F.sequence(F.lit(0), ((F.col("sources") - 1) / _SOURCES_PER_BLOCK).cast("int"))
    held = held.select("lang", F.explode(blocks).alias("block"), "held").sortWithinPartitions("lang", "block")
    sums = held.mapInArrow(_differences({k: np.array(v) for k, v in totals.items()}), "lang string, a long, b long, value long")
    sums = sums.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    others = groups.select("lang", F.col("source").alias("item"), F.col("place").alias("b"))
    pairs = groups.select("lang", "source", F.col("place").alias("a")).join(others, "lang").where("a != b")
    pairs = pairs.join(sums, ["lang", "a", "b"], "left").select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))

    shares = placed.withColumns({"p": _share("n", "total"), "q": _share("of_lang", "total_lang")}).where("p > q")
    own = Window.partitionBy("lang", "source")
    best = shares.select("lang", "source", "digest", F.expr("(p - q) * (p - q) div q").alias("value"))
    best = best.withColumn("place", F.rank().over(own.orderBy(F.desc("value")))).where(F.col("place") <= top_terms)
    best = best.join(texts, "digest").select("lang", "source", F.lit("term").alias("part"), "item", "value")

    ranked = pairs.unionByName(best).withColumn("rank", F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")))
    return ranked.where((F.col("part") == "pair") | (F.col("rank") <= top_terms))


SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS (
  SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
         translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
  FROM documents
),
words AS (SELECT doc, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs),
kept AS (SELECT lang, term, count(*) AS n FROM words GROUP BY ALL HAVING count(DISTINCT doc) >= 3),
sizes AS (SELECT lang, count(*) AS v, sum(n) AS n FROM kept GROUP BY lang),
groups AS (SELECT DISTINCT lang, source FROM docs),
counts AS (SELECT lang, source, term, count(*) AS n FROM words SEMI JOIN kept USING (lang, term) GROUP BY ALL),
own AS (SELECT lang, source, sum(n) AS n FROM counts GROUP BY ALL),
p AS (
  SELECT g.lang, g.source, k.term, coalesce(c.n, 0) AS n,
         1 + (1000000000::HUGEINT * (coalesce(c.n, 0) + 1)) // (coalesce(o.n, 0) + s.v)::HUGEINT AS p,
         1 + (1000000000::HUGEINT * (k.n + 1)) // (s.n + s.v)::HUGEINT AS q
  FROM groups g JOIN kept k USING (lang) JOIN sizes s USING (lang)
  LEFT JOIN own o USING (lang, source) LEFT JOIN counts c USING (lang, source, term)
),
pairs AS (
  SELECT a.lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // b.p) AS value
  FROM p a JOIN p b USING (lang, term) WHERE a.source != b.source GROUP BY ALL
),
rows AS (
  SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(p.value, 0) AS value
  FROM groups a JOIN groups b ON a.lang = b.lang AND a.source != b.source
  LEFT JOIN pairs p ON p.lang = a.lang AND p.source = a.source AND p.item = b.source
  UNION ALL
  SELECT lang, source, 'term', term, (p - q) * (p - q) // q FROM p WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
       row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INTEGER AS rank
FROM rows QUALIFY part = 'pair' OR rank <= 200
"""
