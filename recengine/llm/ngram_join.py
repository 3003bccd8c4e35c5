"""Similarity join of documents on the Jaccard similarity of their word n-grams.

Candidates come from partition enumeration: the hash range of all n-grams is
divided into groups of three parts, and a document signs each pair of parts of
each group with a digest of the n-grams it has there. Two sets of one size band
that are similar enough differ in so few n-grams that some group holds at most
one difference, so two of its three parts, and hence a signature, are equal.
Documents that share signatures are then compared exactly. Common passages may join
many other documents into one group of candidates; large groups are signed again
with other parts, which similar documents survive and chance partners rarely do.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recengine.llm import text as T
from recengine.llm.common import as_bytes, connected_components, stored, table, with_key_in

BAND = 1.3  # sizes of one band lie within this ratio
BLOCK_SETS = 1024  # sets compared with each other in one task
BLOCK_NGRAMS = 2_000_000  # n-grams of such a block
COMMON = 500  # n-grams of more than one in so many documents do not tell a document apart
SLOTS = 1 << 20  # counters of documents by n-gram; n-grams share them, so the table has a fixed size
PARTS = 16  # of that table, each summed in a task of its own


@lru_cache(maxsize=None)
def _bands(percent: int, size: int) -> list[tuple[int, int]]:
    """(band, groups that differences can reach) for each band that a set of this
    size signs: its own and those of larger partners. Bands whose sets can only be equal need no signatures."""
    def band(n: int) -> int:
        b = 0
        while int(BAND ** b) < n:
            b += 1
        return b

    found = []
    for b in range(band(size), band(100 * size // percent) + 1):
        differences = 2 * int(BAND ** b) * (100 - percent) // (100 + percent)
        if differences:
            found.append((b, differences // 2 + 1))
    return found


def _spare(groups: int) -> int:
    """Groups beyond those that the differences can reach: enough that hardly any
    document has a pair of parts that tells nothing in more groups than that."""
    return 2 + groups // 10


def _slots(grams: np.ndarray) -> np.ndarray:
    return (grams & T.U64(SLOTS - 1)).astype(np.int64)


def signatures(grams: np.ndarray, percent: int, turn: int = 0, common: np.ndarray | None = None) -> np.ndarray:
    """Signatures of a sorted set of n-gram hashes. Each ``turn`` divides them differently.

    The first groups with a pair of parts that holds only ``common`` n-grams or none,
    as many as there are spare groups, do not sign it: either another group agrees as
    well, or a later one with such a pair does. Signing them all would join most of
    the corpus into one group of candidates.
    """
    telling = np.ones(len(grams), bool) if common is None else ~common[_slots(grams)]
    if turn:
        grams = T.mix(grams + T.U64(turn))
        order = np.argsort(grams)
        grams, telling = grams[order], telling[order]
    before = np.concatenate([[0], np.cumsum(telling)])
    out = []
    sums = np.zeros(len(grams) + 1, T.U64)
    np.cumsum(T.mix(grams ^ T.U64(0x5851F42D4C957F2D)), out=sums[1:])
    for band, groups in _bands(percent, len(grams)):
        spare = _spare(groups)
        groups += spare
        step = (1 << 64) // (3 * groups)
        cuts = np.searchsorted(grams, np.arange(1, 3 * groups, dtype=T.U64) * T.U64(step))
        cuts = np.concatenate([[0], cuts, [len(grams)]])
        parts = (sums[cuts[1:]] - sums[cuts[:-1]]).reshape(groups, 3)
        tells = (np.diff(before[cuts]) > 0).reshape(groups, 3)
        place = (np.arange(groups, dtype=T.U64) + T.U64(band << 40)) * T.U64(3)
        keep = tells | np.roll(tells, -1, axis=1)
        keep |= (np.cumsum((~keep).any(axis=1)) > spare)[:, None]
        for i in range(3):
            j = (i + 1) % 3
            sign = T.mix(parts[:, i] + T.mix(parts[:, j] + T.mix(place + T.U64(i))))
            out.append(sign[keep[:, i]])
    return np.concatenate(out) if out else np.empty(0, T.U64)


def _key(grams: np.ndarray) -> int:
    """Digest of a whole set."""
    return int(T.mix(np.add.reduce(T.mix(grams), keepdims=True) + T.U64(len(grams))).view(np.int64)[0])


def _measure(n: int):
    """Size and digest of each document's set; and in the last rows of each task, the
    number of its documents by n-gram, one row for each part of the counters."""
    names = ["id", "n", "key", "part", "counts"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(SLOTS, np.int32)
        for batch in batches:
            sizes, keys = [], []
            for at, text in zip(batch.column("id").to_pylist(), as_bytes(batch, "text")):
                grams = T.shingles(text or b"", n)
                sizes.append(len(grams))
                counts[_slots(grams)] += 1
                keys.append(None if at is None else _key(grams if len(grams) else np.array([at]).astype(T.U64)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()),
                 pa.nulls(len(keys), pa.int64()), pa.nulls(len(keys), pa.binary())], names)
        yield pa.RecordBatch.from_arrays(
            [*(pa.nulls(PARTS, pa.int64()),) * 3, pa.array(range(PARTS), pa.int64()),
             pa.array([part.tobytes() for part in counts.reshape(PARTS, -1)], pa.binary())], names)
    return run


def _common(counts: DataFrame, documents: int) -> np.ndarray:
    """Whether the n-grams of each counter are common, as packed bits, from the
    counts of all tasks. Only these bits, 128 KB, reach the driver."""
    limit = documents / COMMON + 10

    def add(kind, result):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            totals = {}
            for batch in batches:
                for part, data in zip(batch.column("part").to_pylist(), batch.column("counts")):
                    total = totals.setdefault(part, np.zeros(SLOTS // PARTS, np.int64))
                    total += np.frombuffer(data.as_buffer(), kind)
            for part, total in totals.items():
                yield pa.RecordBatch.from_pydict({"part": [part], "counts": [result(total).tobytes()]})
        return run

    schema = "part long, counts binary"
    rows = (counts.mapInArrow(add(np.int32, lambda total: total), schema).repartition("part")
            .mapInArrow(add(np.int64, lambda total: np.packbits(total > limit)), schema).collect())
    bits = np.zeros((PARTS, SLOTS // PARTS // 8), np.uint8)
    for row in rows:
        bits[row.part] = np.frombuffer(row.counts, np.uint8)
    return bits.ravel()


def _sign(n: int, percent: int, turn: int, common: np.ndarray):
    """Signatures of each different set; these rows are many and never stored.

    After the first turn, rows have the ``key`` of the wanted set and its ``group``,
    and only sets of one group can share a signature.
    """
    def rows(found: list) -> pa.RecordBatch:
        keys = np.repeat(np.array([key for key, _ in found], np.int64), [len(signs) for _, signs in found])
        return pa.RecordBatch.from_arrays([pa.array(keys), pa.array(np.concatenate([s for _, s in found]))], ["key", "sign"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        is_common = np.unpackbits(common).astype(bool)
        for batch in batches:
            seen, found, size = set(), [], 0
            wanted = batch.column("key").to_pylist() if turn else [None] * len(batch)
            groups = batch.column("group").to_numpy().view(T.U64) if turn else np.zeros(len(batch), T.U64)
            for text, want, group in zip(as_bytes(batch, "text"), wanted, groups):
                grams = T.shingles(text or b"", n)
                key = _key(grams)
                if len(grams) and key not in seen and want in (None, key):  # an id may stand for several texts
                    seen.add(key)
                    found.append((key, T.mix(signatures(grams, percent, turn, is_common) ^ group).view(np.int64)))
                    size += len(found[-1][1])
                if size > 200_000:
                    yield rows(found)
                    found, size = [], 0
            if found:
                yield rows(found)
    return run


def _links(first: list, second: list | None, percent: int) -> Iterator[tuple[int, int, np.ndarray]]:
    """Linked sets of a block, or of two blocks: (i, offset, which j from offset on)."""
    other = first if second is None else second
    lengths = np.array([len(x) for x in other])
    if not first or not other:
        return
    every, ids = np.unique(np.concatenate([*first, *(second or [])]), return_inverse=True)
    cuts = np.concatenate([[0], np.cumsum([len(x) for x in first])])
    mine, theirs = ids[:cuts[-1]], ids if second is None else ids[cuts[-1]:]
    starts = np.concatenate([[0], np.cumsum(lengths)])
    flags = np.zeros(len(every), np.int32)
    for i, grams in enumerate(first):
        size = len(grams)
        lo = i + 1 if second is None else np.searchsorted(lengths, -(-percent * size // 100))
        hi = np.searchsorted(lengths, 100 * size // percent, "right")
        if lo >= hi:
            continue
        own = mine[cuts[i]:cuts[i + 1]]
        flags[own] = 1
        common = np.add.reduceat(flags[theirs[starts[lo]:starts[hi]]], starts[lo:hi] - starts[lo])
        flags[own] = 0
        yield i, lo, 100 * common >= percent * (size + lengths[lo:hi] - common)


def _compare(n: int, percent: int):
    """Compare the sets of each block or pair of blocks; rows come sorted by cell."""
    def cell(rows: list) -> pa.RecordBatch:
        rows.sort(key=lambda r: len(r[3]))
        within = rows[0][0] == 0  # else the two sides are two blocks
        left, right = [r for r in rows if r[0] <= 1], [r for r in rows if r[0] == 2]
        root, links = {r[1]: r[1] for r in rows}, dict.fromkeys((r[1] for r in rows), 0)

        def find(x):
            while root[x] != x:
                root[x] = x = root[root[x]]
            return x

        other = left if within else right
        for i, lo, linked in _links([r[3] for r in left], None if within else [r[3] for r in right], percent):
            for j in np.flatnonzero(linked) + lo:
                a, b = left[i], other[j]
                links[a[1]] += b[2]
                links[b[1]] += a[2]
                x, y = find(a[1]), find(b[1])
                root[max(x, y)] = min(x, y)
        found = [k for k in links if links[k]]
        return pa.RecordBatch.from_arrays(
            [pa.array(found, pa.int64()), pa.array([find(k) for k in found], pa.int64()),
             pa.array([links[k] for k in found], pa.int64())], ["key", "root", "links"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, rows, seen = None, [], set()
        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in ("cell", "side", "key", "copies")]
            for at, side, key, copies, text in zip(*columns, as_bytes(batch, "text")):
                if at != now:
                    if rows:
                        yield cell(rows)
                    now, rows, seen = at, [], set()
                grams = T.shingles(text or b"", n)
                if key not in seen and key == _key(grams):  # an id may stand for several texts
                    seen.add(key)
                    rows.append((side, key, copies, grams))
        if rows:
            yield cell(rows)
    return run


def _grouped(texts: DataFrame, n: int, percent: int, turn: int, common: np.ndarray) -> DataFrame:
    """``key`` and ``group`` of the sets that share signatures, directly or through others."""
    shared = Window.partitionBy("sign")
    candidates = (texts.mapInArrow(_sign(n, percent, turn, common), "key long, sign long")
                  .select("key", F.min("key").over(shared).alias("least"))
                  .where("key > least").select(F.col("key").alias("a"), F.col("least").alias("b")))
    return connected_components(candidates, "ngram-candidates").withColumnsRenamed({"node": "key", "component": "group"})


def _candidates(docs: DataFrame, classes: DataFrame, n: int, percent: int, common: np.ndarray) -> DataFrame:
    """The sets of ``classes`` that may have a link, with the ``group`` they may have it in.

    Groups of more than one block are signed again as long as that at least halves them.
    """
    members = stored(classes.join(_grouped(docs.where("id is not null").select("text"), n, percent, 0, common), "key"), "ngram-members")
    turn, before = 1, None
    while True:
        large = members.groupBy("group").agg(F.count("*").alias("sets")).where(F.col("sets") > BLOCK_SETS)
        now = large.agg(F.sum("sets")).first()[0] or 0
        if not now or before and 2 * now > before:
            return members
        again = members.join(large.select("group"), "group")
        texts = with_key_in(docs, again, "id").join(again.select("id", "key", "group"), "id").select("key", "group", "text")
        smaller = again.drop("group").join(_grouped(texts, n, percent, turn, common), "key")
        members = stored(members.join(large, "group", "left_anti").unionByName(smaller.select(members.columns)), "ngram-members")
        turn, before = turn + 1, now


def jaccard_join(docs: DataFrame, n: int = 5, percent: int = 80,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Link documents whose sets of ``n``-word shingles have a Jaccard similarity
    of at least ``percent`` hundredths, and group them by these links.

    Returns one row per row of ``docs``: ``id``, ``n_shingles``, ``component``
    (the smallest id reachable by links, its own included) and ``n_links``, the
    number of other documents it links to. Documents with fewer than ``n`` words
    have one shingle. Those without words or text link to nothing. Rows without
    an id count no links and have no component. Rows that repeat an id and text
    count as copies. Copies are compared once; no pairs of documents are written.
    Groups of texts that share signatures are cut into blocks of similar size, and
    only blocks whose sizes allow a link are compared.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    measured = stored(docs.mapInArrow(_measure(n), "id long, n long, key long, part long, counts binary"), "ngram-sets")
    sets = measured.where("part is null").drop("part", "counts")
    common = _common(measured.where("part is not null").select("part", "counts"), sets.count())
    classes = stored(sets.where("key is not null").groupBy("key").agg(
        F.min("id").alias("id"), F.count("*").alias("copies"), F.first("n").alias("n")), "ngram-classes")

    members = _candidates(docs, classes, n, percent, common)
    # Blocks in the order of size, from the number of sets of each size; equal sizes are spread by hash.
    whole = Window.partitionBy("group")
    sizes = members.groupBy("group", "n").agg(F.count("*").alias("same")).select(
        "group", "n", "same", F.sum("same").over(whole).alias("sets"),
        (F.sum("same").over(whole.orderBy("n")) - F.col("same")).alias("smaller"),
        F.sum(F.col("same") * F.col("n")).over(whole).alias("grams"))
    blocks = F.greatest(F.ceil(F.col("sets") / BLOCK_SETS), F.ceil(F.col("grams") / BLOCK_NGRAMS))
    spread = F.pmod(F.xxhash64("key"), F.lit(1 << 20)) / (1 << 20)
    members = members.join(sizes, ["group", "n"]).select(
        *members.columns, F.floor((F.col("smaller") + F.col("same") * spread) * blocks / F.col("sets")).alias("mine"))
    ranges = members.groupBy("group", "mine").agg(F.min("n").alias("least"), F.max("n").alias("most"))
    larger = ranges.select("group", F.col("mine").alias("other"), F.col("least").alias("from"))
    pairs = ranges.join(larger, "group").where(
        (F.col("mine") <= F.col("other")) & (F.col("from") * percent <= F.col("most") * 100)).select("group", "mine", "other")
    pairs = pairs.unionByName(pairs.where("mine < other").select(
        "group", F.col("other").alias("mine"), F.col("mine").alias("other")))
    mine, other = F.col("mine"), F.col("other")
    cells = members.join(pairs, ["group", "mine"]).select(
        "id", "key", "copies", F.when(mine == other, 0).when(mine < other, 1).otherwise(2).alias("side"),
        F.struct("group", F.least(mine, other).alias("i"), F.greatest(mine, other).alias("j")).alias("cell"))
    linked = stored(
        with_key_in(docs, members, "id").join(cells, "id").select(F.xxhash64("cell").alias("cell"), "side", "key", "copies", "text")
        .repartition("cell").sortWithinPartitions("cell")
        .mapInArrow(_compare(n, percent), "key long, root long, links long"), "ngram-links")

    parts = connected_components(linked.select(F.col("key").alias("a"), F.col("root").alias("b")), "ngram-components")
    least = (parts.withColumnRenamed("node", "key").join(classes, "key")
             .groupBy("component").agg(F.min("id").alias("least")))
    parts = parts.join(least, "component").select(F.col("node").alias("key"), "least")
    links = linked.groupBy("key").agg(F.sum("links").alias("links"))
    classes = (classes.select("key", F.col("id").alias("own"), "copies")
               .join(parts, "key", "left").join(links, "key", "left"))
    return sets.select("id", "n", "key").join(classes, "key", "left").select(
        "id", F.col("n").alias("n_shingles"),
        F.coalesce("least", "own").alias("component"),
        (F.coalesce("links", F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))).alias("n_links"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word shingles."""
    found = jaccard_join(table(spark, data_dir, "documents"), n=4, percent=85)
    return found.withColumnsRenamed({"id": "doc_id", "component": "component_id"})
