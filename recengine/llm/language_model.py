"""Interpolated modified Kneser-Ney language model over words.

Spark counts words, then runs of two words, of three and so on: each run is known
by the place of the shorter run it continues and its last word. The model is a set of
sorted arrays in the shared job folder, each file holding one range of keys by
their lower bits, with an index of the upper ones, and counts below 255 in one byte.
Workers map these files into memory, so all workers of a machine share one copy
and read only the pages they need. A file system that cannot be mapped is copied
to an unnamed temporary file first.
"""

from __future__ import annotations

import mmap
import tempfile
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recengine.llm import text as T
from recengine.llm.common import as_bytes, table
from recengine.session import job_folder

PART_TOKENS = 2_000_000  # tokens whose counts share a file, on average
BATCH_TOKENS = 1_000_000  # tokens handled at once
END = T.mix(np.array([1], T.U64))  # the token after the last word
UNKNOWN = -1
MAPPED_FILES = 8192  # files that a worker keeps mapped; Linux allows some 65,000 maps a process
ORDER = 3  # words in the longest runs that documents are scored with


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri) if "://" in uri or uri.startswith("file:") else (fs.LocalFileSystem(), uri)


def _save(folder: str, **arrays: np.ndarray) -> str:
    """Write arrays to a new file; a repeated task writes another one."""
    lists = [pa.LargeListArray.from_arrays(pa.array([0, len(a)], pa.int64()), pa.array(a)) for a in arrays.values()]
    batch = pa.RecordBatch.from_arrays(lists, list(arrays))
    system, path = _open(folder)
    system.create_dir(path)
    name = uuid.uuid4().hex
    with system.open_output_stream(f"{path}/{name}") as out, pa.ipc.new_file(out, batch.schema) as writer:
        writer.write_batch(batch)
    return f"{folder}/{name}"


@lru_cache(maxsize=MAPPED_FILES)
def _mapped(uri: str) -> dict[str, np.ndarray]:
    """The arrays of a file, mapped into memory."""
    system, path = _open(uri)
    if isinstance(system, fs.LocalFileSystem):
        file = open(path, "rb")
    else:
        file = tempfile.TemporaryFile()
        with system.open_input_stream(path) as source:
            while block := source.read(1 << 24):
                file.write(block)
        file.flush()
    with file:
        data = pa.py_buffer(mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ))
    batch = pa.ipc.open_file(pa.BufferReader(data)).get_batch(0)
    return {name: batch.column(name).values.to_numpy() for name in batch.schema.names}


def _key_arrays(keys: np.ndarray) -> dict[str, np.ndarray]:
    """Sorted keys, counted from the first one: their lower bits, and where the keys
    with each value of the upper bits begin (some 16 have the same)."""
    offsets = keys - keys[0]
    shift = max(0, int(offsets[-1]).bit_length() - (len(keys) // 16).bit_length())
    upper = offsets >> T.U64(shift)
    heads = np.searchsorted(upper, np.arange(int(upper[-1]) + 2, dtype=T.U64)).astype("u4")
    lower = offsets & T.U64((1 << shift) - 1)
    return {"first": np.array([keys[0], shift], T.U64), "heads": heads, "lower": lower.astype("u4") if shift <= 32 else lower}


def _all_keys(file: dict[str, np.ndarray]) -> np.ndarray:
    first, shift = file["first"]
    upper = np.repeat(np.arange(len(file["heads"]) - 1, dtype=T.U64), np.diff(file["heads"].astype(np.int64)))
    return first + (upper << shift) + file["lower"]


def _keys_at(file: dict[str, np.ndarray], at: np.ndarray) -> np.ndarray:
    first, shift = file["first"]
    upper = (np.searchsorted(file["heads"], at.astype("u4"), "right") - 1).astype(T.U64)
    return first + (upper << shift) + file["lower"][at]


def _search(file: dict[str, np.ndarray], sought: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many keys of a file are smaller than each of ``sought``, none of which is
    below the first, and whether it is among them."""
    first, shift = file["first"]
    heads, lower = file["heads"], file["lower"]
    offsets = sought - first
    upper = np.minimum(offsets >> shift, T.U64(len(heads) - 1)).astype(np.int64)
    low, end = heads[upper].astype(np.int64), heads[np.minimum(upper + 1, len(heads) - 1)].astype(np.int64)
    high = end.copy()
    wanted = offsets & ((T.U64(1) << shift) - T.U64(1))
    open_ = np.flatnonzero(low < high)
    while len(open_):  # halve all ranges at once
        middle = (low[open_] + high[open_]) >> 1
        less = lower[middle] < wanted[open_]
        low[open_[less]] = middle[less] + 1
        high[open_[~less]] = middle[~less]
        open_ = open_[low[open_] < high[open_]]
    return low, (low < end) & (lower[np.minimum(low, len(lower) - 1)] == wanted)


def _count_arrays(counts: np.ndarray) -> dict[str, np.ndarray]:
    """Counts in one byte each; those from 255 on are listed with their places."""
    many = np.flatnonzero(counts >= 255)
    return {"counts": np.minimum(counts, 255).astype("u1"), "many_at": many, "many": counts[many].astype(np.int64)}


def _counts_at(file: dict[str, np.ndarray], at: np.ndarray) -> np.ndarray:
    counts = file["counts"][at].astype(np.int64)
    many = np.flatnonzero(counts == 255)
    counts[many] = file["many"][np.searchsorted(file["many_at"], at[many])]
    return counts


@dataclass
class SortedArrays:
    """Counts by sorted 64-bit keys. File i has the keys from ``least[i]`` on."""

    least: np.ndarray
    keys: list[str]
    values: list[str]
    before: np.ndarray  # keys in the files before each one, and in all

    def _read(self, files: list[str], places: np.ndarray, read: Callable, kind: str) -> np.ndarray:
        """What ``read`` finds in the files at some places among all keys."""
        order = np.argsort(places, kind="stable")  # quick for sorted places
        cuts = np.searchsorted(places, self.before, sorter=order)
        out = np.empty(len(places), kind)
        for i in np.flatnonzero(np.diff(cuts)):
            mine = order[cuts[i]:cuts[i + 1]]
            out[mine] = read(_mapped(files[i]), places[mine] - self.before[i])
        return out

    def at(self, places: np.ndarray) -> np.ndarray:
        """The keys at some places."""
        return self._read(self.keys, places, _keys_at, "u8")

    def counts(self, places: np.ndarray) -> np.ndarray:
        return self._read(self.values, places, _counts_at, "i8")

    def column(self, name: str, places: np.ndarray) -> np.ndarray:
        """Other numbers stored with the counts."""
        return self._read(self.values, places, lambda file, at: file[name][at], "f8")

    def search(self, sought: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How many keys are smaller than each of ``sought``, which is sorted, and
        whether it is among them."""
        places, known = np.zeros(len(sought), np.int64), np.zeros(len(sought), bool)
        cuts = np.append(np.searchsorted(sought, self.least), len(sought))
        for i in np.flatnonzero(np.diff(cuts)):
            mine = slice(cuts[i], cuts[i + 1])
            places[mine], known[mine] = _search(_mapped(self.keys[i]), sought[mine])
            places[mine] += self.before[i]
        return places, known

    def places(self, wanted: np.ndarray) -> np.ndarray:
        """Place of each key among all keys."""
        sought, back = np.unique(wanted, return_inverse=True)
        places, known = self.search(sought)
        return np.where(known, places, UNKNOWN)[back]

    def find_sorted(self, sought: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count of each key (0 if it has none), and its place among all keys."""
        places, known = self.search(sought)
        counts = np.zeros(len(sought), np.int64)
        counts[known] = self.counts(places[known])
        return counts, np.where(known, places, UNKNOWN)

    def __len__(self) -> int:
        return int(self.before[-1])


FILES = "least binary, n long, keys string, counts string"  # least: the first key, its highest byte first


def _sorted_arrays(rows: list) -> SortedArrays:
    """Arrays from a row for each file: first key, number of keys, files of keys and of counts."""
    rows = sorted(rows, key=lambda r: r.least)
    return SortedArrays(np.array([int.from_bytes(r.least, "big") for r in rows], T.U64), [r["keys"] for r in rows], [r["counts"] for r in rows],
                        np.cumsum([0, *[r.n for r in rows]]))


PACKED = "part int, keys binary, counts binary"


def _to_bytes(numbers: np.ndarray) -> bytes:
    """The bytes that the largest number needs, as the first byte tells: all lowest
    bytes, then all second ones and so on, which compresses well where most numbers are small."""
    width = max(1, (int(numbers.max()).bit_length() + 7) // 8)
    return bytes([width]) + numbers.astype("<u8").view("u1").reshape(-1, 8).T[:width].tobytes()


def _from_bytes(data: bytes) -> np.ndarray:
    parts = np.frombuffer(data, "u1", offset=1).reshape(data[0], -1)
    numbers = np.zeros((parts.shape[1], 8), "u1")
    numbers[:, :data[0]] = parts.T
    return numbers.view("<u8").ravel()


def _packed(keys: np.ndarray, counts: np.ndarray, least: np.ndarray) -> pa.RecordBatch:
    """Counts of sorted keys, a row for each file they belong to. Keys are stored as
    differences to the one before, the first to the least key of its file."""
    cuts = np.append(np.searchsorted(keys, least), len(keys))
    some = np.flatnonzero(np.diff(cuts))
    return pa.RecordBatch.from_arrays([
        pa.array(some, pa.int32()),
        pa.array([_to_bytes(np.diff(keys[cuts[i]:cuts[i + 1]], prepend=least[i])) for i in some], pa.binary()),
        pa.array([_to_bytes(counts[cuts[i]:cuts[i + 1]]) for i in some], pa.binary())],
        ["part", "keys", "counts"])


def _merge(pieces: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = (np.concatenate(x) for x in zip(*pieces))
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[first], np.add.reduceat(counts.astype(np.int64), first)


def _sum_counts(packed: DataFrame, least: np.ndarray, folder: str,
                same: SortedArrays | None = None) -> tuple[SortedArrays, np.ndarray]:
    """Add up packed counts and store them. Also returns the sum of all counts and
    how many keys have a count of 1, 2, 3 and 4. If ``same`` has the same keys, its
    files of keys are used."""
    def store(part, pieces):
        keys, counts = _merge(pieces)
        sizes = np.bincount(np.minimum(counts, 5), minlength=6)[1:5].tolist()
        file = _save(folder, **({} if same else _key_arrays(keys)), **_count_arrays(counts))
        return {"part": part, "least": int(keys[0]).to_bytes(8, "big"), "n": len(keys), "keys": file,
                "counts": file, "stats": [int(counts.sum()), *sizes]}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, pieces, waiting, found = None, [], 0, []
        for batch in batches:
            for row in batch.to_pylist():
                if row["part"] != now:
                    found += [store(now, pieces)] if pieces else []
                    now, pieces, waiting = row["part"], [], 0
                pieces.append((least[row["part"]] + np.cumsum(_from_bytes(row["keys"])), _from_bytes(row["counts"])))
                waiting += len(pieces[-1][0])
                if waiting > 2 * PART_TOKENS and len(pieces) > 1:  # keeps memory near the number of different keys
                    pieces, waiting = [_merge(pieces)], 0
        found += [store(now, pieces)] if pieces else []
        if found:
            yield pa.RecordBatch.from_pylist(found)

    rows = (packed.repartition(len(least), "part").sortWithinPartitions("part")
            .mapInArrow(run, f"part long, {FILES}, stats array<long>").collect())  # a row a file
    arrays = _sorted_arrays(rows)
    if same:
        arrays.keys = same.keys
    return arrays, np.sum([r.stats for r in rows], axis=0) if rows else np.zeros(5, np.int64)


def _tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, np.ndarray, np.ndarray]]:
    """Ids, token hashes and text lengths in tokens of some documents at a time."""
    ids, found, size = [], [], 0
    for batch in batches:
        for i, data in zip(batch.column("id").to_pylist(), as_bytes(batch, "text")):
            ids.append(i)
            found.append(np.concatenate([T.words(data or b"")[0], END]))
            size += len(found[-1])
            if size >= BATCH_TOKENS:
                yield ids, np.concatenate(found), np.array([len(x) for x in found])
                ids, found, size = [], [], 0
    if ids:
        yield ids, np.concatenate(found), np.array([len(x) for x in found])


def _discounts(stats: np.ndarray) -> np.ndarray:
    """Discounts for counts of 0, 1, 2 and more, from how many keys have few counts."""
    n1, n2, n3, n4 = (float(x) for x in stats[1:5])
    if not (n1 and n2 and n3):
        return np.array([0, 0.5, 0.5, 0.5])
    y = n1 / (n1 + 2 * n2)
    return np.clip([0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], [0, .05, .05, .05], [0, .95, 1.9, 2.9])


@dataclass
class Runs:
    """Runs of one length. Each counts as often as it occurs if no longer ones are
    kept or a text begins with it, else by the different words before it. Contexts that
    several runs continue have the total of these counts and the share ``left`` to
    unseen runs; for the others both follow from their only run."""

    counts: SortedArrays
    contexts: SortedArrays
    discounts: np.ndarray

    def look_up(self, keys: np.ndarray, bits: np.uint64) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """For each run its count and place, the total count of the runs that continue
        its context (0 if unknown), and the share left to unseen ones."""
        sought, back = np.unique(keys, return_inverse=True)
        counts, found = self.counts.find_sorted(sought)
        contexts = sought >> bits
        first = np.append(True, contexts[1:] != contexts[:-1])[:len(contexts)]
        totals, left = self._after(contexts[first], bits)
        of = (np.cumsum(first) - 1)[back]
        return counts[back], found[back], totals[of], left[of]

    def _after(self, contexts: np.ndarray, bits: np.uint64) -> tuple[np.ndarray, np.ndarray]:
        totals, left = np.zeros(len(contexts), np.int64), np.ones(len(contexts))
        places, several = self.contexts.search(contexts)
        totals[several] = self.contexts.counts(places[several])
        left[several] = self.contexts.column("left", places[several])
        others = np.flatnonzero(~several)
        runs = self.counts.search(contexts[others] << bits)[0]  # the first run that may continue it
        others, runs = others[runs < len(self.counts)], runs[runs < len(self.counts)]
        same = self.counts.at(runs) >> bits == contexts[others]
        others, runs = others[same], runs[same]
        totals[others] = self.counts.counts(runs)
        left[others] = self.discounts[np.minimum(totals[others], 3)] / totals[others]
        return totals, left


@dataclass
class LanguageModel:
    """Counts of words, of the different words before each word, and of runs of two
    words and more."""

    words: SortedArrays
    runs: list[Runs]
    endings: SortedArrays
    tokens: int
    vocabulary: int
    ending_discounts: np.ndarray
    ending_total: int
    ending_left: float

    @property
    def pairs(self) -> SortedArrays:
        return self.runs[0].counts

    def score(self, hashes: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each token its count, its log10 probability after the words before it,
        and that of a smoothed model of single words."""
        words, back = np.unique(hashes, return_inverse=True)
        counts, places = self.words.find_sorted(words)
        base = np.log10((counts + 0.1) / (self.tokens + 0.1 * (self.vocabulary + 1)))
        known, ends = np.flatnonzero(places != UNKNOWN), np.zeros(len(words), np.int64)  # places are in order, as words are
        ends[known] = self.endings.find_sorted((places[known] + 1).astype(T.U64))[0]
        chance = (ends - self.ending_discounts[np.minimum(ends, 3)]) / max(self.ending_total, 1)
        chance += self.ending_left / (self.vocabulary + 1)
        counts, places, base, chance = counts[back], places[back], base[back], chance[back]
        shorter, bits = places, _word_bits(self.vocabulary)
        for n, runs in enumerate(self.runs):
            keys = _run_keys(shorter, places, lengths, bits, 0 if n else self.vocabulary + 1)
            found, shorter, totals, left = runs.look_up(keys, bits)
            longer = (found - runs.discounts[np.minimum(found, 3)]) / np.maximum(totals, 1)
            chance = np.where(totals > 0, longer + left * chance, chance)
        return counts, np.log10(chance), base


def _word_bits(vocabulary: int) -> np.uint64:
    """Bits of a key that hold its last word: none, one of the vocabulary, or the start of a text."""
    return T.U64((vocabulary + 1).bit_length())


def _run_keys(shorter: np.ndarray, places: np.ndarray, lengths: np.ndarray, bits: np.uint64, start: int) -> np.ndarray:
    """Key of the run that ends with each token: the place of the shorter run that
    ends before it, and its own, both plus 1. Unknown ones have 0, and a text begins
    after ``start``."""
    before = np.concatenate([[0], shorter[:-1] + 1]).astype(T.U64)
    before[np.cumsum(lengths) - lengths] = start
    return (before << bits) | (places + 1).astype(T.U64)


def _without_first(keys: np.ndarray, shorter: list[SortedArrays], bits: np.uint64) -> np.ndarray:
    """Keys of the runs without their first word. ``shorter`` has all shorter runs, from pairs on."""
    last = keys & ((T.U64(1) << bits) - T.U64(1))
    if not shorter:
        return last
    context = _without_first(shorter[-1].at((keys >> bits).astype(np.int64) - 1), shorter[:-1], bits)
    if len(shorter) > 1:
        context = (shorter[-2].places(context) + 1).astype(T.U64)
    return (context << bits) | last


def _begins_text(keys: np.ndarray, shorter: list[SortedArrays], bits: np.uint64, start: int) -> np.ndarray:
    """Whether each run begins where a text does."""
    context = keys >> bits
    return _begins_text(shorter[-1].at(context.astype(np.int64) - 1), shorter[:-1], bits, start) if shorter else context == start


def train(docs: DataFrame, order: int = 2) -> LanguageModel:
    """Count ``docs`` (``id``, ``text``) and store the model, with runs of up to ``order`` words.

    Words are cut at white space and A-Z are lower-cased; every text ends with one
    more token. Null and empty texts have that token only. ``order`` is at least 2. The
    number of different words times that of runs of ``order`` - 1 words must be below 2**62.
    """
    if order < 2:
        raise ValueError("order must be at least 2")
    spark = docs.sparkSession
    folder = job_folder(spark, "language-model")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + size // (6 * PART_TOKENS)

    def spread(limit: int) -> np.ndarray:
        return np.array([i * limit // parts for i in range(parts)], T.U64)

    def count(keys_of: Callable, least: np.ndarray):
        def run(batches):
            pieces = []
            for _, hashes, lengths in _tokens(batches):
                pieces.append(np.unique(keys_of(hashes, lengths), return_counts=True))
                if sum(len(keys) for keys, _ in pieces) > PART_TOKENS:
                    yield _packed(*_merge(pieces), least)
                    pieces = []
            if pieces:
                yield _packed(*_merge(pieces), least)
        return docs.mapInArrow(run, PACKED)

    least = spread(1 << 64)
    words, stats = _sum_counts(count(lambda hashes, _: hashes, least), least, folder)
    tokens, vocabulary = int(stats[0]), len(words)
    bits, start = _word_bits(vocabulary), vocabulary + 1

    def keys_after(shorter: list[SortedArrays]) -> Callable:
        def keys_of(hashes, lengths):
            places = words.places(hashes)
            keys = _run_keys(places, places, lengths, bits, start)
            for runs in shorter:
                keys = _run_keys(runs.places(keys), places, lengths, bits, 0)
            return keys[keys >> bits > 0]  # the first words of a text end no long runs
        return keys_of

    found, sums, leasts = [], [], []
    for n in range(2, order + 1):
        leasts.append(spread(len(found[-1]) + 1 if found else vocabulary + 2) << bits)  # so that no context is in two files
        runs, stats = _sum_counts(count(keys_after(list(found)), leasts[-1]), leasts[-1], folder)
        found.append(runs)
        sums.append(stats)

    def from_files(runs: SortedArrays, of_file: Callable, schema: str) -> DataFrame:
        def run(batches):
            for batch in batches:
                for row in batch.to_pylist():
                    keys, counts = (_mapped.__wrapped__(row["files"][name]) for name in ("keys", "counts"))
                    yield from of_file(_all_keys(keys), _counts_at(counts, np.arange(len(counts["counts"]))))
        files = spark.createDataFrame(list(enumerate(zip(runs.keys, runs.values))), "part int, files struct<keys:string, counts:string>")
        return files.repartition(max(1, len(runs.keys)), "part").mapInArrow(run, schema)

    def endings(shorter: list[SortedArrays], least: np.ndarray) -> Callable:
        return lambda keys, _: [_packed(*np.unique(_without_first(keys, shorter, bits), return_counts=True), least)]

    def beginnings(shorter: list[SortedArrays], least: np.ndarray) -> Callable:
        def of_file(keys, counts):
            first = _begins_text(keys, shorter, bits, start)
            return [_packed(keys[first], counts[first], least)]
        return of_file

    def contexts(discounts: np.ndarray) -> Callable:
        def of_file(keys, counts):
            keys = keys >> bits
            first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
            totals = np.add.reduceat(counts, first)
            left = np.add.reduceat(discounts[np.minimum(counts, 3)], first) / totals
            several = np.diff(first, append=len(keys)) > 1
            if several.any():
                keys = keys[first[several]]
                file = _save(folder, **_key_arrays(keys), **_count_arrays(totals[several]), left=left[several])
                yield pa.RecordBatch.from_pylist([{
                    "least": int(keys[0]).to_bytes(8, "big"), "n": len(keys), "keys": file, "counts": file}])
        return of_file

    levels = []
    for n, runs in enumerate(found):
        stats = sums[n]
        if n + 1 < len(found):
            packed = from_files(found[n + 1], endings(found[:n + 1], leasts[n]), PACKED).unionByName(
                from_files(runs, beginnings(found[:n], leasts[n]), PACKED))
            runs, stats = _sum_counts(packed, leasts[n], folder, same=runs)
        discounts = _discounts(stats)
        levels.append(Runs(runs, _sorted_arrays(from_files(runs, contexts(discounts), FILES).collect()), discounts))

    least = spread(vocabulary + 1)
    ends, stats = _sum_counts(from_files(found[0], endings([], least), PACKED), least, folder)
    ending_discounts = _discounts(stats)
    some = np.array([0, *stats[1:3], (vocabulary - stats[1] - stats[2])], float)
    return LanguageModel(
        words, levels, ends, tokens, vocabulary, ending_discounts, int(stats[0]),
        float(some @ ending_discounts / stats[0]) if stats[0] else 1.0)


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score every text of ``docs`` (``id``, ``text``).

    Returns ``id``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``base_score`` (log10 probability by smoothed single words) and ``score``
    (log10 probability by the model). The perplexity is 10 ** (-score / n_tokens).
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, hashes, lengths in _tokens(batches):
            counts, score, base = model.score(hashes, lengths)
            starts = np.cumsum(lengths) - lengths
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(lengths, pa.int64()),
                 pa.array(np.add.reduceat((counts > 0).astype(np.int64), starts), pa.int64()),
                 pa.array(np.add.reduceat(base, starts)), pa.array(np.add.reduceat(score, starts))],
                ["id", "n_tokens", "n_known", "base_score", "score"])

    return docs.mapInArrow(run, "id long, n_tokens long, n_known long, base_score double, score double")


def held_out():
    """A tenth of the documents, by their id, is kept from training."""
    return F.coalesce(F.crc32(F.col("id").cast("string").cast("binary")) % 10 == 0, F.lit(False))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document by a model of all documents not held out."""
    docs = table(spark, data_dir, "documents").select(F.col("doc_id").cast("long").alias("id"), "text")
    model = train(docs.where(~held_out()), ORDER)
    return score_texts(docs, model).select(
        F.col("id").alias("doc_id"), held_out().alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")
