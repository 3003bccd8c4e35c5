"""Passages that repeat across or within documents, found by suffix sorting.

Each window of ``LENGTH`` bytes is known by an anchor, the string of ``ANCHOR``
bytes of smallest hash in it. Equal windows have equal anchors, so only stretches
of text whose anchor occurs again are compared, anchor by anchor. Their suffixes
are sorted in two stages: those smaller than their successors directly, the rest
in one scan over the buckets of first bytes. Neighbours in that order whose common
prefix is long enough are repeats. Where very many stretches have one anchor, Spark
counts the digests of their windows instead, so that no task holds them all.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recengine.llm import text as T
from recengine.llm.common import as_bytes, stored, table, with_key_in

LENGTH = 400
ANCHOR = 100
BLOCK = 1 << 20  # bytes hashed at once
SORTED = 1 << 20  # bytes of text whose suffixes are sorted together, unless one anchor has more
MANY = 10_000  # stretches around one anchor from which on windows are counted by digest


def anchors(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring windows with one anchor: the anchor's hash, its place,
    and the first and last window of the run."""
    width, found = LENGTH - ANCHOR + 1, []
    for at in range(0, max(len(data) - LENGTH + 1, 0), BLOCK):
        a = np.frombuffer(data, np.uint8, count=min(BLOCK + LENGTH - 1, len(data) - at), offset=at)
        powers, inverses = T._power_tables(len(a) + 1)
        sums = np.zeros(len(a) + 1, T.U64)
        np.cumsum(T._VALUES[a] * powers[:len(a)], out=sums[1:])
        hashes = T.mix((sums[ANCHOR:] - sums[:-ANCHOR]) * inverses[:len(a) - ANCHOR + 1])
        # Least hash of each window, ties to the leftmost: its place fills the low bits.
        marked = (hashes & ~T.U64((1 << 21) - 1)) | np.arange(len(hashes), dtype=T.U64)
        rows = np.full(-(-len(marked) // width) * width, np.iinfo(T.U64).max, T.U64)
        rows[:len(marked)] = marked
        rows = rows.reshape(-1, width)
        ahead = np.minimum.accumulate(rows, axis=1).ravel()
        behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
        windows = len(a) - LENGTH + 1
        places = (np.minimum(behind[:windows], ahead[width - 1:width - 1 + windows]) & T.U64((1 << 21) - 1)).astype(np.int64)
        first = np.flatnonzero(np.append(True, places[1:] != places[:-1]))
        last = np.append(first[1:], windows) - 1
        found.append((hashes[places[first]], places[first] + at, first + at, last + at))
    if not found:
        return tuple(np.empty(0, k) for k in (T.U64, np.int64, np.int64, np.int64))
    return tuple(np.concatenate(x) for x in zip(*found))


def sort_suffixes(data: bytes, wanted: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Places marked in ``wanted``, and some after them, in the order of the first
    ``LENGTH`` bytes from there. ``ends`` marks the last byte of each text.

    Two-stage sorting: a suffix larger than its successor follows from the
    successor's place, by a scan over the buckets in the order of first bytes.
    """
    a = np.frombuffer(data, np.uint8)
    # A suffix is smaller than its successor if the next differing byte is larger.
    step = np.zeros(len(a), np.int8)
    step[:-1] = np.sign(a[1:].astype(np.int16) - a[:-1])
    step[ends] = 1
    change = np.flatnonzero(step)
    smaller = np.repeat(step[change] > 0, np.diff(change, prepend=-1))
    # The successor of a larger suffix must be sorted as well: on to the next smaller one.
    stops = np.flatnonzero(smaller)
    near = np.zeros(len(a) + 1, np.int64)
    marks = np.flatnonzero(wanted)
    np.add.at(near, marks, 1)
    np.add.at(near, stops[np.searchsorted(stops, marks)] + 1, -1)
    chosen = np.cumsum(near[:-1]) > 0

    direct = np.flatnonzero(chosen & smaller).tolist()
    direct.sort(key=lambda p: data[p:p + LENGTH])
    direct = np.array(direct, np.int64)
    firsts = a[direct]
    larger = chosen & ~smaller
    queues: list[list[np.ndarray]] = [[] for _ in range(256)]
    order = []
    for c in range(256):
        bucket = queues[c]
        group = bucket[-1] if bucket else None
        if len(bucket) > 1:
            group = np.concatenate(bucket)
            bucket[:] = [group]
        while group is not None and len(group):  # runs of one byte
            before = group[group > 0] - 1
            group = before[larger[before] & (a[before] == c)]
            bucket.append(group)
        bucket.append(direct[np.searchsorted(firsts, c):np.searchsorted(firsts, c, "right")])
        done = np.concatenate(bucket)
        order.append(done)
        before = done[done > 0] - 1
        before = before[larger[before] & (a[before] > c)]
        heads = a[before]
        placed = np.argsort(heads, kind="stable")
        before, heads = before[placed], heads[placed]
        cuts = np.flatnonzero(np.append(True, heads[1:] != heads[:-1])) if len(heads) else []
        for lo, hi in zip(cuts, [*cuts[1:], len(heads)]):
            queues[heads[lo]].append(before[lo:hi])
    return np.concatenate(order)


def common_prefixes(data: bytes, order: np.ndarray) -> np.ndarray:
    """Common bytes of each suffix with the next in ``order``, in steps of eight, at most ``LENGTH``."""
    padded = data + bytes(LENGTH + 8)
    eight = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    one, two = order[:-1], order[1:]
    shared, going = np.zeros(len(one), np.int64), np.arange(len(one))
    for at in range(0, LENGTH, 8):
        going = going[eight[one[going] + at] == eight[two[going] + at]]
        if not len(going):
            break
        shared[going] += 8
    return shared


def repeated_windows(pieces: dict[bytes, list]) -> Iterator[tuple[object, np.ndarray]]:
    """Windows that occur more than once in the pieces. ``pieces`` lists the places
    where each different piece occurs; yields each of them with its repeated windows."""
    texts = list(pieces)
    data = b"".join(texts)
    stops = np.cumsum([len(t) for t in texts])
    starts = stops - [len(t) for t in texts]
    near = np.zeros(len(data) + 1, np.int64)
    np.add.at(near, starts, 1)
    np.add.at(near, stops - LENGTH + 1, -1)
    wanted = np.cumsum(near[:-1]) > 0
    order = sort_suffixes(data, wanted, stops - 1)
    order = order[wanted[order]]
    same = common_prefixes(data, order) >= LENGTH
    again = np.zeros(len(data), bool)
    again[order[:-1][same]] = True
    again[order[1:][same]] = True
    for text, lo, hi in zip(texts, starts, stops):
        places = pieces[text]
        windows = np.arange(len(text) - LENGTH + 1) if len(places) > 1 else np.flatnonzero(again[lo:hi - LENGTH + 1])
        if len(windows):
            for place in places:
                yield place, windows


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [anchors(data or b"") for data in as_bytes(batch, "text")]
        offsets = np.concatenate([[0], np.cumsum([len(f[0]) for f in found])]).astype(np.int32)
        columns = [np.concatenate([f[i] for f in found]) if found else np.empty(0, np.int64) for i in range(4)]
        runs = pa.StructArray.from_arrays([pa.array(c.astype(np.int64)) for c in columns], ["anchor", "place", "first", "last"])
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in ("id", "key", "n_bytes", "sha256")), pa.ListArray.from_arrays(offsets, runs)],
            ["id", "key", "n_bytes", "sha256", "runs"])


def _stretches(windows: np.ndarray) -> Iterator[tuple[int, int]]:
    """Start and end of the bytes that some windows cover, in order."""
    for run in np.split(windows, np.flatnonzero(np.diff(windows) > LENGTH) + 1):
        yield int(run[0]), int(run[-1]) + LENGTH


RUN = "struct<anchor:long, place:long, first:long, last:long>"


def _cut_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [(r["anchor"], key, r["first"], data[r["first"]:r["last"] + LENGTH])
                for key, data, runs in zip(batch.column("key").to_pylist(), as_bytes(batch, "text"), batch.column("runs").to_pylist())
                for r in runs]
        yield pa.RecordBatch.from_arrays(
            [pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.int64(), pa.int64(), pa.int64(), pa.binary()))],
            ["anchor", "key", "first", "piece"])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated bytes of the pieces of each anchor; rows come sorted by anchor."""
    def flush(pieces):
        rows = []
        for (key, first), windows in repeated_windows(pieces):
            rows += [(key, first + start, first + end) for start, end in _stretches(windows)]
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.int64()) for i in range(3)], ["key", "start", "end"])

    now, pieces, size = None, {}, 0
    for batch in batches:
        for anchor, key, first, piece in zip(*(batch.column(c).to_pylist() for c in ("anchor", "key", "first", "piece"))):
            if anchor != now and size > SORTED:
                yield flush(pieces)
                pieces, size = {}, 0
            now = anchor
            if piece not in pieces:
                pieces[piece] = []
                size += len(piece)
            pieces[piece].append((key, first))
    if pieces:
        yield flush(pieces)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest of every window of different pieces."""
    for batch in batches:
        for whole, piece, n in zip(*(batch.column(c).to_pylist() for c in ("whole", "piece", "n"))):
            found = [blake2b(piece[i:i + LENGTH], digest_size=16).digest() for i in range(len(piece) - LENGTH + 1)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([whole] * len(found), pa.binary()), pa.array(range(len(found)), pa.int32()),
                 pa.array(found, pa.binary()), pa.array([n] * len(found), pa.int64())], ["whole", "at", "digest", "n"])


def _covered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [(whole, *x) for whole, at in zip(batch.column("whole").to_pylist(), batch.column("windows").to_pylist())
                for x in _stretches(np.array(at))]
        yield pa.RecordBatch.from_arrays(
            [pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.binary(), pa.int64(), pa.int64()))], ["whole", "from", "to"])


def count_windows(pieces: DataFrame) -> DataFrame:
    """Repeated bytes of pieces (``key``, ``first``, ``piece``), however many have one anchor.

    Equal pieces are taken once. Only aggregates with partial sums and joins that
    can be split meet the frequent windows.
    """
    pieces = stored(pieces.select("key", "first", F.unhex(F.sha2("piece", 256)).alias("whole"), "piece"), "passage-common-pieces")
    different = pieces.groupBy("whole").agg(F.first("piece").alias("piece"), F.count("*").alias("n"))
    windows = stored(different.mapInArrow(_digests, "whole binary, at int, digest binary, n long"), "passage-windows")
    again = windows.groupBy("digest").agg(F.sum("n").alias("n")).where("n > 1").select("digest")
    covered = (windows.join(again, "digest").groupBy("whole").agg(F.sort_array(F.collect_list("at")).alias("windows"))
               .mapInArrow(_covered, "whole binary, from long, to long"))
    return pieces.select("key", "first", "whole").join(covered, "whole").select(
        "key", (F.col("first") + F.col("from")).alias("start"), (F.col("first") + F.col("to")).alias("end"))


def _join_one(docs: DataFrame, chosen: DataFrame, id_col: str) -> DataFrame:
    """Join on ``key`` and the id, which may be null."""
    chosen = chosen.withColumnsRenamed({"key": "_key", id_col: "_id"})
    return docs.join(chosen, (F.col("key") == F.col("_key")) & F.col(id_col).eqNullSafe(F.col("_id"))).drop("_key", "_id")


def _key():
    return F.xxhash64("text", F.octet_length("text"))


def find_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """Bytes covered by a ``LENGTH``-byte string that starts anywhere else as well.

    Returns two tables. The first has a row for every row of ``docs``: ``id``,
    ``key`` (digest of the text), ``n_bytes`` and ``sha256`` of its UTF-8 bytes (a
    null text is empty). The second has ``key`` and ``spans``, the repeated stretches as
    an array of ``start`` and ``end`` in bytes, for each different text that has any.
    Equal texts are compared once; each counts as a repeat of the others. A task
    holds at most ``MANY`` stretches (some 550 bytes each) around one anchor.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    docs = docs.withColumn("key", _key())
    id_type = docs.schema["id"].dataType.simpleString()
    rows = stored(docs.withColumns({"n_bytes": F.octet_length("text").cast("long"), "sha256": F.sha2("text", 256)})
                  .mapInArrow(_runs, f"id {id_type}, key long, n_bytes long, sha256 string, runs array<{RUN}>"), "passage-anchors")

    texts = rows.where(F.col("n_bytes") >= LENGTH).groupBy("key").agg(
        F.count("*").alias("copies"), F.min("id").alias("id"), F.first("n_bytes").alias("n_bytes"))
    runs = rows.select("key", F.explode("runs").alias("run")).select("key", "run")
    again = (runs.groupBy(F.col("run.anchor").alias("anchor"))
             .agg(F.min("key").alias("a"), F.max("key").alias("b"), F.min("run.place").alias("c"), F.max("run.place").alias("d"),
                  (F.count("*") > MANY).alias("many"))
             .where("a <> b or c <> d").select("anchor", "many"))
    shared = (runs.withColumn("anchor", F.col("run.anchor")).join(again, "anchor")
              .groupBy("key").agg(F.collect_set(F.when(~F.col("many"), F.col("run"))).alias("runs"),
                                  F.collect_set(F.when(F.col("many"), F.col("run"))).alias("common")))
    shared = stored(shared.join(texts, "key"), "passage-candidates")

    def pieces(runs: str) -> DataFrame:
        some = shared.where(F.size(runs) > 0).select("key", "id", F.col(runs).alias("runs"))
        return (_join_one(with_key_in(docs, some, "key"), some, "id")
                .mapInArrow(_cut_pieces, "anchor long, key long, first long, piece binary"))

    found = (pieces("runs").repartition("anchor").sortWithinPartitions("anchor")
             .mapInArrow(_compare, "key long, start long, end long"))
    if not shared.where(F.size("common") > 0).isEmpty():
        found = found.unionByName(count_windows(pieces("common")))
    copied = texts.where("copies > 1").select("key", F.lit(0).cast("long").alias("start"), F.col("n_bytes").alias("end"))
    spans = found.unionByName(copied).groupBy("key").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"))
    merged = F.expr("""
        aggregate(spans, cast(array() as array<struct<start:bigint, end:bigint>>), (done, s) ->
            if(size(done) > 0 and element_at(done, -1).end >= s.start,
               concat(slice(done, 1, size(done) - 1), array(named_struct(
                   'start', element_at(done, -1).start, 'end', greatest(element_at(done, -1).end, s.end)))),
               concat(done, array(s))))""")
    return rows.drop("runs"), stored(spans.select("key", merged.alias("spans")), "passage-spans")


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept = []
        for data, spans in zip(as_bytes(batch, "text"), batch.column("spans").to_pylist()):
            ends = [0, *(s["end"] for s in spans)]
            kept.append(b"".join(data[a:b] for a, b in zip(ends, [*(s["start"] for s in spans), len(data)])))
        yield pa.RecordBatch.from_arrays(
            [batch.column("key"), pa.array([sha256(k).hexdigest() for k in kept])], ["key", "kept_sha256"])


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the passages that occur elsewhere too."""
    docs = table(spark, data_dir, "documents")
    rows, spans = find_repeats(docs)
    one = rows.join(spans, "key").groupBy("key").agg(F.min("id").alias("doc_id"))
    texts = with_key_in(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")), one, "doc_id")
    texts = texts.withColumn("key", _key())
    kept = _join_one(texts, one, "doc_id").dropDuplicates(["key"]).join(spans, "key").mapInArrow(_remove, "key long, kept_sha256 string")
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s.end - s.start)
    return (rows.join(spans.select("key", removed.alias("removed"), F.size("spans").alias("n")), "key", "left")
            .join(kept, "key", "left")
            .select(F.col("id").alias("doc_id"), "n_bytes", F.coalesce("removed", F.lit(0)).cast("long").alias("n_removed"),
                    F.coalesce("n", F.lit(0)).cast("long").alias("n_spans"), F.coalesce("kept_sha256", "sha256").alias("kept_sha256")))
