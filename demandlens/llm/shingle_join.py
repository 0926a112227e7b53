"""Exact Jaccard similarity join of documents on word shingles, as a join in a metric space.

Documents are dealt to regions and compared only there:

* The hashes of shingles are divided into equal ranges, somewhat more than two
  linked documents can differ in shingles. So these agree on all the shingles of
  some range. What a document holds in a range names a region; unrelated documents
  rarely share several shingles and nothing else in a range, however many there are.
* In each region the pivot is a document, the one that lies in most regions. Each
  document is compared with a few pivots, which settles most groups of copies.
* If few documents of a region are left outside its largest component, these are
  joined with the others pair by pair. Else the region is divided into blocks by
  size. The triangle inequality gives each block a window of blocks within reach;
  block meets block inside a task.

Only one document of each distinct shingle set takes part; copies follow it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandlens.operators.joins import apart, bounded_broadcast
from demandlens.sources.storage import cut_lineage

from .components import merge_components, relabel
from .digests import DigestSet
from .quality import row_key
from .shingles import mixed, shingles
from .vectors import rows_of

#: Shingles that do not name a region alone, because many documents hold them. Only speed depends on this number.
COMMON_SHINGLES = 200_000
_TEXTS_PER_COUNT = 2_000
#: Regions with up to this many documents outside their largest component are joined pair by pair, others in blocks.
_FEW_OUTSIDE = 128
_PIVOTS = 4
_BLOCK_MEMBERS = 512
_BLOCK_SHINGLES = 100_000
_COLUMNS_AT_ONCE = 4096
_BROADCAST_NODES = 200_000


def _common_shingles(docs: DataFrame, words: int) -> np.ndarray:
    """The shingles found most often, sorted. Tasks report those that occur three times among a few thousand texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _TEXTS_PER_COUNT):
                held = [s for s, _ in shingles(batch.column(0).slice(at, _TEXTS_PER_COUNT), words)]
                found, times = np.unique(np.concatenate(held), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found[times > 2].view(np.int64)), pa.array(times[times > 2])], ["shingle", "n"])

    counted = docs.select("text").mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    top = counted.orderBy(F.desc("n"), "shingle").limit(COMMON_SHINGLES).select("shingle").toArrow()
    return np.sort(top.column(0).to_numpy().view(np.uint64))


def _most_different(n: int, percent: int) -> int:
    """How many shingles at most are in only one of two linked sets, if one of them has ``n``."""
    return (100 - percent) * n // percent


@lru_cache(maxsize=8)
def _size_classes(percent: int) -> np.ndarray:
    """The smallest size of each class of sizes, so wide that a set is linked only within its class and those beside it."""
    starts = [1]
    while starts[-1] < 1 << 40:
        starts.append(max(starts[-1] + 1, -(-starts[-1] * 10_000 // min(percent, 95) ** 2)))
    return np.array(starts)


@lru_cache(maxsize=512)
def _ranges(size_class: int, percent: int) -> tuple[np.ndarray, int, int]:
    """Where the ranges of hashes for a class of sizes start, how many shingles linked sets differ in, and the ranges to spare."""
    different = _most_different(int(_size_classes(percent)[size_class + 1]) - 1, percent)
    spare = 1 + different // 8
    count = different + 1 + spare
    return np.array([-(-(i << 64) // count) for i in range(count)], np.uint64), different, spare


def _regions(held: np.ndarray, letters: np.ndarray, percent: int, common: np.ndarray) -> np.ndarray:
    """The regions of a set of shingles; any two linked sets that are not equal share one.

    Two linked sets agree on at least ``spare + 1`` of the ranges both take part
    in. A range without shingles, or with a common one alone, would bring
    together too many, so it counts only as spare. A set with more of these than
    there are to spare also goes by its first shingles, in an order that puts long
    and rare ones first: linked sets share one of those, too.
    """
    n = len(held)
    if not _most_different(n, percent):
        return held[:0]

    def is_common(shingles: np.ndarray) -> np.ndarray:
        return common[np.minimum(np.searchsorted(common, shingles), len(common) - 1)] == shingles if len(common) else np.zeros(len(shingles), bool)

    starts = _size_classes(percent)
    own = int(np.searchsorted(starts, n, side="right")) - 1
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(held))])
    regions, by_shingle = [], False
    for size_class in range(own - (-(-percent * n // 100) < starts[own]), own + 1):
        edges, different, spare = _ranges(size_class, percent)
        places = np.append(np.searchsorted(held, edges), n)[: min(_most_different(n, percent), different) + spare + 2]
        inside = np.diff(places)
        counts = inside > 0
        alone = np.flatnonzero(inside == 1)
        counts[alone] = ~is_common(held[places[alone]])
        regions.append(mixed((sums[places[1:]] - sums[places[:-1]])[counts]))
        by_shingle |= np.count_nonzero(~counts) > spare
    if by_shingle:
        order = is_common(held).astype(np.uint64) << np.uint64(63) | (127 - np.minimum(letters, 127)).astype(np.uint64) << np.uint64(56) | held >> np.uint64(8)
        regions.append(held[np.argsort(order, kind="stable")[: n + percent * -n // 100 + 1]])
    return np.concatenate(regions)


def _name(held: np.ndarray) -> int:
    """A hash naming a set of shingles."""
    return int((mixed(held).sum() ^ mixed(mixed(held) + np.uint64(len(held))).sum()).view(np.int64))


def _signatures(docs: DataFrame, words: int, percent: int, common: np.ndarray) -> DataFrame:
    """Per row: its size, a hash naming its shingle set, and the regions it belongs to."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, names, regions = [], [], []
            for held, letters in shingles(batch.column("text"), words):
                n = len(held)
                sizes.append(n)
                names.append(_name(held) if n else None)
                regions.append(_regions(held, letters, percent, common).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(sizes, pa.int64()), pa.array(names, pa.int64()), pa.array(regions, pa.list_(pa.int64()))],
                [*batch.schema.names[:-1], "n_shingles", "name", "regions"],
            )

    chosen = docs.select(F.col("doc_id").cast("long").alias("doc_id"), row_key().alias("row_key"), "text")
    signed = chosen.mapInArrow(sign, "doc_id long, row_key long, n_shingles long, name long, regions array<long>")
    return signed.withColumn("name", F.coalesce("name", "row_key"))  # a row without words is a set of its own


def _likely_shared(regions: DataFrame, shared: DigestSet) -> DataFrame:
    """``regions`` without most of those that only one document has, so that these are not shuffled again."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = batch.column("regions")
            values = held.flatten()
            kept = shared.has(values.to_numpy().view(np.uint64))
            ends = np.concatenate([[0], np.cumsum(kept)])
            offsets = np.concatenate([[0], np.cumsum(held.value_lengths().to_numpy())])
            lists = pa.ListArray.from_arrays(pa.array(ends[offsets].astype(np.int32)), values.filter(pa.array(kept)))
            yield pa.RecordBatch.from_arrays([batch.column("node"), batch.column("n"), lists], ["node", "n", "regions"])

    return regions.mapInArrow(run, "node long, n long, regions array<long>")


def _shingle_sets(docs: DataFrame, nodes: DataFrame, words: int) -> DataFrame:
    """``node`` and all shingles of each of ``nodes``, computed again from the text of one row (``row_key``).

    A few other sets may be among them. Texts stay where they are; only the sets are shuffled.
    """

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = [s for s, _ in shingles(batch.column("text"), words) if len(s)]
            yield pa.RecordBatch.from_arrays([pa.array([_name(s) for s in held], pa.int64()), pa.array([s.view(np.int64) for s in held], pa.list_(pa.int64()))], ["node", "shingles"])

    texts, _ = apart(docs.select(row_key().alias("row_key"), "text"), nodes, "row_key")
    return texts.select("text").mapInArrow(collect, "node long, shingles array<long>").dropDuplicates(["node"])


def _linked(pairs: DataFrame, sets: DataFrame, parities: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (``a``, ``b``) that are linked, exactly. Only sets that their parities do not tell apart are compared."""
    pairs = cut_lineage(_not_apart(pairs, parities, percent))
    a = sets.select(F.col("node").alias("a"), F.col("shingles").alias("sa")).join(bounded_broadcast(pairs, _BROADCAST_NODES), "a")
    b = sets.select(F.col("node").alias("b"), F.col("shingles").alias("sb")).join(bounded_broadcast(pairs.select("b").distinct(), _BROADCAST_NODES), "b")
    both = F.size(F.array_intersect("sa", "sb")).cast("long")
    return cut_lineage(a.join(b, "b").where(100 * both >= percent * (F.size("sa") + F.size("sb") - both)).select("a", "b"))


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``row_key``, ``n_shingles``, ``component_id`` and ``root`` of each row of ``docs``.

    Documents whose shingle sets have a Jaccard similarity of at least
    ``percent`` are linked; ``component_id`` is the smallest ``doc_id`` reachable
    by links. Rows with equal sets are linked, whatever their ids. A row without
    words has no shingles and is linked with nothing; a null ``doc_id`` is passed
    over as a smallest id unless its component has no other. Where ids repeat, two
    components can have the same smallest id; ``root`` tells them apart.
    """
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    signed = cut_lineage(_signatures(docs, words, percent, _common_shingles(docs, words)))
    classes = signed.groupBy(F.col("name").alias("node")).agg(F.min("doc_id").alias("first_id"), F.min("row_key").alias("row_key"))
    regions = signed.select(F.col("name").alias("node"), F.col("n_shingles").alias("n"), "regions")
    dealt = regions.select("node", F.explode("regions").alias("region"))
    shared = cut_lineage(dealt.groupBy("region").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low != high").select("region"))
    dealt = _likely_shared(regions, DigestSet().with_digests(shared, "region")).select("node", "n", F.explode("regions").alias("region"))
    members = cut_lineage(dealt.join(shared, "region").distinct())

    nodes = cut_lineage(_pivots(members).join(classes.select("node", "row_key"), "node"))
    sets = cut_lineage(_shingle_sets(docs, nodes, words))
    parities = cut_lineage(_parities(sets))
    around = nodes.where("node != pivot").select(F.col("node").alias("a"), F.col("pivot").alias("b"))
    labels = merge_components(None, _linked(around, sets, parities, percent))
    unsettled = _unsettled(members, labels)
    many = F.col("outside") > _FEW_OUTSIDE
    if not unsettled.isEmpty():
        links = _linked(_pairs_within(unsettled.where(~many), percent), sets, parities, percent)
        large = unsettled.where(many).select("region", "node", "root")
        if not large.isEmpty():
            links = links.union(_links_within(large, sets, percent))
        labels = merge_components(labels, links)

    roots = relabel(classes.select("node", "first_id").withColumn("root", F.col("node")), labels, ("root",))
    firsts = roots.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = roots.join(firsts, "root").select(F.col("node").alias("name"), "component_id", "root")
    return signed.join(named, "name").select("doc_id", "row_key", "n_shingles", "component_id", "root")


def one_of_each_group(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, that stand for their group: the one with the smallest id.

    Of rows equal in id and text one stays.
    """
    keys = groups.groupBy("root").agg(F.min_by("row_key", F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")).alias("__key")).select("__key")
    return docs.join(keys, row_key() == F.col("__key")).dropDuplicates(["__key"]).drop("__key")


def _pivots(members: DataFrame) -> DataFrame:
    """``node`` and each ``pivot`` of it: of the most central members of its regions, those found in most of them."""
    known = members.groupBy("node").agg(F.count("*").alias("regions"))
    central = members.join(known, "node").groupBy("region").agg(F.max(F.struct("regions", "node"))["node"].alias("pivot"))
    met = members.join(central, "region").groupBy("node", "pivot").agg(F.count("*").alias("met"))
    most = F.slice(F.sort_array(F.collect_list(F.struct("met", "pivot")), asc=False), 1, _PIVOTS)
    return met.groupBy("node").agg(most["pivot"].alias("pivots")).select("node", F.explode("pivots").alias("pivot"))


def _pairs_within(members: DataFrame, percent: int) -> DataFrame:
    """Pairs of different components that share a region and whose sizes allow the similarity."""
    a, b = (members.select("region", F.col("node").alias(c), F.col("n").alias(f"n{c}"), F.col("root").alias(f"r{c}"), (F.col("root") == F.col("main")).alias(f"m{c}")) for c in "ab")
    near = F.least("na", "nb") * 100 >= F.greatest("na", "nb") * percent
    met = a.where("NOT ma").join(b, "region").where((F.col("mb") | (F.col("a") > F.col("b"))) & (F.col("ra") != F.col("rb")) & near)
    return met.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _parities(sets: DataFrame) -> DataFrame:
    """``node``, its size ``n`` and ``parity``: a bit for each of some places, set if an odd number of its shingles fall there."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, parities = [], []
            for held in batch.column("shingles"):
                held = held.values.to_numpy().view(np.uint64)
                places = 1 << max(6, (4 * len(held)).bit_length())
                odd = np.bincount((held & np.uint64(places - 1)).astype(np.int64), minlength=places) & 1
                sizes.append(len(held))
                parities.append(np.packbits(odd.astype(bool)).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(sizes, pa.int64()), pa.array(parities, pa.binary())], ["node", "n", "parity"])

    return sets.select("node", "shingles").mapInArrow(run, "node long, n long, parity binary")


def _not_apart(pairs: DataFrame, parities: DataFrame, percent: int) -> DataFrame:
    """``pairs`` without most of those that are not linked.

    A shingle of only one of two sets changes one bit, so the sets differ in at
    least as many shingles as their parities in bits.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for a, b, size in zip(batch.column("pa"), batch.column("pb"), batch.column("size").to_pylist()):
                a, b = sorted((np.frombuffer(x.as_py(), np.uint8) for x in (a, b)), key=len)
                b = np.bitwise_xor.reduce(b.reshape(-1, len(a)), axis=0)  # more places, folded to as many
                kept.append((100 + percent) * (size - int(np.bitwise_count(a ^ b).sum())) >= 2 * percent * size)
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    a, b = (parities.select(F.col("node").alias(c), F.col("n").alias(f"n{c}"), F.col("parity").alias(f"p{c}")) for c in "ab")
    held = pairs.join(a, "a").join(b, "b").select("a", "b", (F.col("na") + F.col("nb")).alias("size"), "pa", "pb")
    return held.mapInArrow(run, "a long, b long")


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of one region that follow each other, as blocks of a bounded number of members and shingles."""
    for batch in batches:
        region, n = batch.column("region").to_numpy(), batch.column("n").to_numpy()
        total, starts = np.concatenate([[0], np.cumsum(n)]), [0]
        for i in range(1, len(n)):
            at = starts[-1]
            if region[i] != region[at] or i - at == _BLOCK_MEMBERS or total[i + 1] - total[at] > _BLOCK_SHINGLES:
                starts.append(i)
        if not len(n):
            continue
        first, ends = np.array(starts), np.array([*starts[1:], len(n)])
        bounds = np.append(first, len(n))
        lists = [pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), batch.column(c)) for c in ("node", "root", "n")]
        held = pa.ListArray.from_arrays(pa.array(total[bounds].astype(np.int32)), batch.column("shingles").flatten())
        yield pa.RecordBatch.from_arrays(
            [batch.column("region").take(pa.array(first)), batch.column("node").take(pa.array(first)), pa.array(n[first]), pa.array(n[ends - 1]), *lists, held],
            ["region", "block", "low", "high", "nodes", "roots", "sizes", "shingles"],
        )


def _shared_counts(a: np.ndarray, sizes_a: np.ndarray, b: np.ndarray, sizes_b: np.ndarray) -> np.ndarray:
    """How many shingles each set of one block has in common with each set of another; sets are laid end to end."""
    common = np.intersect1d(a, b)
    shared = np.zeros((len(sizes_a), len(sizes_b)), np.float32)
    found = []
    for held, sizes in ((a, sizes_a), (b, sizes_b)):
        place = np.searchsorted(common, held)
        hit = np.flatnonzero(common[np.minimum(place, len(common) - 1)] == held) if len(common) else np.zeros(0, int)
        found.append((np.repeat(np.arange(len(sizes)), sizes)[hit], place[hit], len(sizes)))
    for at in range(0, len(common), _COLUMNS_AT_ONCE):
        parts = []
        for member, place, count in found:
            here = (place >= at) & (place < at + _COLUMNS_AT_ONCE)
            part = np.zeros((count, min(_COLUMNS_AT_ONCE, len(common) - at)), np.float32)
            part[member[here], place[here] - at] = 1
            parts.append(part)
        shared += parts[0] @ parts[1].T
    return shared


def _join_blocks(percent: int):
    """For pairs of blocks, links that connect what their members' links connect: at most one per member."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            a, b = ([row[f"{c}_{side}"].values.to_numpy() for c in ("nodes", "roots", "sizes", "shingles")] for side in "ab")
            shared = _shared_counts(a[3], a[2], b[3], b[2]).astype(np.int64)
            linked = 100 * shared >= percent * (a[2][:, None] + b[2] - shared)
            nodes, roots = np.concatenate([a[0], b[0]]), np.concatenate([a[1], b[1]])
            of_a, of_b, none = np.arange(len(a[0])), len(a[0]) + np.arange(len(b[0])), len(nodes)
            while True:
                near_b = np.minimum(of_b, np.where(linked, of_a[:, None], none).min(axis=0))
                near_a = np.minimum(of_a, np.where(linked, near_b, none).min(axis=1))
                if (near_a == of_a).all() and (near_b == of_b).all():
                    break
                of_a, of_b = near_a, near_b
            to = np.concatenate([of_a, of_b])
            new = roots != roots[to]
            yield pa.RecordBatch.from_arrays([pa.array(nodes[new]), pa.array(nodes[to][new])], ["a", "b"])

    return run


def _links_within(regions: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (``a``, ``b``) between the components left in each region.

    A region is spread over tasks in order of size, so no task holds all of a
    large one, and blocks meet only where their sizes allow the similarity.
    """
    order = ["region", "n", "node"]
    sets = sets.join(bounded_broadcast(regions.select("node").distinct(), _BROADCAST_NODES), "node")
    held = regions.join(sets, "node").select("region", "node", "root", F.size("shingles").cast("long").alias("n"), "shingles")
    fields = "region long, block long, low long, high long, nodes array<long>, roots array<long>, sizes array<long>, shingles array<long>"
    blocks = cut_lineage(held.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_blocks, fields))
    # Blocks are paired by name first, so their contents are dealt out by block and not by region.
    named = lambda side, *columns: blocks.select("region", *(F.col(c).alias(f"{c}_{side}") for c in columns))
    once = F.struct("low_a", "block_a") <= F.struct("low_b", "block_b")
    within_reach = (F.col("high_a") * 100 >= F.col("low_b") * percent) & (F.col("high_b") * 100 >= F.col("low_a") * percent)
    pairs = named("a", "block", "low", "high").join(named("b", "block", "low", "high"), "region").where(once & within_reach).select("region", "block_a", "block_b")
    for side in "ab":
        pairs = pairs.join(named(side, "block", "nodes", "roots", "sizes", "shingles"), ["region", f"block_{side}"])
    return cut_lineage(pairs.mapInArrow(_join_blocks(percent), "a long, b long"))


def _unsettled(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Members of the regions in which more than one component is left, with their component's ``root``.

    ``main`` is the root of the region's largest component and ``outside`` the number of members not in it.
    """
    rooted = relabel(members.withColumn("root", F.col("node")), labels, ("root",))
    held = rooted.groupBy("region", "root").agg(F.count("*").alias("held"))
    largest = held.groupBy("region").agg(F.max(F.struct("held", "root")).alias("largest"), F.sum("held").alias("members"))
    left = largest.select("region", F.col("largest.root").alias("main"), (F.col("members") - F.col("largest.held")).alias("outside"))
    return cut_lineage(rooted.join(left.where("outside > 0"), "region"))
