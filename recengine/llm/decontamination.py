"""Benchmark items that leaked into documents, verbatim or paraphrased.

A document holds an item if a long part of the item's words occurs close together
in the same order, its answer included. As a leak lacks only some of the words, a
known number of the item's rarer ones must occur near each other, whichever were
replaced. The common subsequence is measured wherever they do.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recengine.llm import text as T
from recengine.llm.common import as_bytes, table

GROUP_WORDS = 400_000  # words handled at once
ROOM = 32  # words that a leak may have more than its item
SHARED = 0.6  # part of an item's words that a leak holds in order
RARE = 0.2  # part of an item's words that must be found as rare ones first; affects the speed only
ANSWER = 0.25  # closing part of an item that counts as its answer if none is given
ITEMS = 5000  # items searched for in one pass over the documents


@dataclass
class _Items:
    ids: np.ndarray
    words: list[np.ndarray]
    answers: list[np.ndarray]
    terms: np.ndarray  # sorted hashes of the rare words of all items
    holders: np.ndarray  # items with each term, term by term
    firsts: np.ndarray  # where those of each term begin, and the end
    needed: np.ndarray  # places of its rare words that a leak of each item has at least


def _places(terms: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where ``hashes`` holds one of the sorted ``terms``, and which one."""
    at = np.searchsorted(terms, hashes)
    at[at == len(terms)] = 0
    where = np.flatnonzero(terms[at] == hashes)
    return where, at[where]


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[np.ndarray]]]:
    """Ids and word hashes of some documents at a time."""
    ids, words, size = [], [], 0
    for batch in batches:
        for at, data in zip(batch.column("id").to_pylist(), as_bytes(batch, "text")):
            ids.append(at)
            words.append(T.words(data or b"", letters=True)[0])
            size += len(words[-1])
            if size >= GROUP_WORDS:
                yield ids, words
                ids, words, size = [], [], 0
    if ids:
        yield ids, words


def _sum_arrays(docs: DataFrame, of_texts, shape: tuple[int, ...]) -> np.ndarray:
    """Sum of an array of fixed shape over all texts, added up in two steps.
    ``of_texts`` adds the share of some texts to an array."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for _, words in _groups(batches):
            of_texts(words, total)
        yield pa.RecordBatch.from_pydict({"total": [total.tobytes()]})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            for data in batch.column("total").to_pylist():
                total += np.frombuffer(data).reshape(shape)
        yield pa.RecordBatch.from_pydict({"total": [total.tobytes()]})

    rows = docs.mapInArrow(partial, "total binary").repartition(4).mapInArrow(add, "total binary").collect()
    return np.sum([np.frombuffer(r.total).reshape(shape) for r in rows], axis=0)


def _load(rows: list, docs: DataFrame) -> _Items:
    """Items with their rare words, by document frequency in the corpus."""
    words = [T.words(T.utf8(r.text), letters=True)[0] for r in rows]
    answers = [T.words(T.utf8(r.answer), letters=True)[0] if r.answer else w[int(len(w) * (1 - ANSWER)):]
               for r, w in zip(rows, words)]
    every = np.unique(np.concatenate(words))

    def count(words, total):
        where, which = _places(every, np.concatenate(words))
        text = np.searchsorted(np.cumsum([len(w) for w in words]), where, "right")
        total += np.bincount(np.unique(text * len(every) + which) % len(every), minlength=len(every))

    return _with_rare_words(np.array([r.id for r in rows]), words, answers, every, _sum_arrays(docs, count, (len(every),)))


def _with_rare_words(ids: np.ndarray, words: list, answers: list, every: np.ndarray, frequency: np.ndarray) -> _Items:
    """Choose the rare words of each item: so many that a leak, which lacks some
    words at most, still has ``needed`` of them."""
    terms, holders, needed = [], [], []
    for i, w in enumerate(words):
        own, times = np.unique(np.searchsorted(every, w), return_counts=True)
        rarest = np.argsort(frequency[own], kind="stable")
        lacks = len(w) - least_shared(len(w))
        sizes = np.cumsum(times[rarest])
        last = int(np.searchsorted(sizes, min(len(w), lacks + max(1, round(RARE * len(w))))))
        terms.append(own[rarest[:last + 1]])
        holders.append(np.full(last + 1, i))
        needed.append(int(sizes[last]) - lacks)
    terms, holders = np.concatenate(terms), np.concatenate(holders)
    order = np.argsort(terms, kind="stable")
    chosen, firsts = np.unique(terms[order], return_index=True)
    return _Items(ids, words, answers, every[chosen], holders[order], np.append(firsts, len(order)), np.array(needed))


def least_shared(n: int) -> int:
    """Words in order that a leak of an item of ``n`` words has at least."""
    return next(k for k in range(int(SHARED * n), n + 1) if k / n >= SHARED)


def _bits(words: np.ndarray) -> dict[int, int]:
    """Places of each word, as the bits of a number."""
    bits: dict[int, int] = {}
    for i, word in enumerate(words.tolist()):
        bits[word] = bits.get(word, 0) | 1 << i
    return bits


def _common(bits: dict[int, int], n: int, two: list[int]) -> int:
    """Length of the longest common subsequence of ``n`` words, given by their
    places, and ``two``. Each step updates a whole row of the usual table, whose
    increases are the zeros of ``row``."""
    full = row = (1 << n) - 1
    for word in two:
        if word in bits:
            met = row & bits[word]
            row = (row + met | row - met) & full
    return n - row.bit_count()


def common_subsequence(one: np.ndarray, two: np.ndarray) -> int:
    """Length of the longest common subsequence."""
    return _common(_bits(one), len(one), two.tolist())


def _candidates(items: _Items, words: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, item and place of each rare word that enough others of its item follow closely."""
    lengths = np.array([len(w) for w in words])
    before = np.cumsum(lengths) - lengths
    where, which = _places(items.terms, np.concatenate(words))
    times = np.diff(items.firsts)[which]
    place = np.repeat(where, times)
    nth = np.arange(len(place)) - np.repeat(np.cumsum(times) - times, times)
    item = items.holders[np.repeat(items.firsts[which], times) + nth]
    order = np.argsort(item, kind="stable")
    place, item = place[order], item[order]
    text = np.searchsorted(before, place, "right") - 1
    last = np.arange(len(place)) + items.needed[item] - 1
    inside = np.flatnonzero(last < len(place))
    last = last[inside]
    reach = np.array([len(w) for w in items.words])[item[inside]] + ROOM
    near = inside[(item[last] == item[inside]) & (text[last] == text[inside]) & (place[last] - place[inside] < reach)]
    return text[near], item[near], place[near] - before[text[near]]


def _search(items: _Items):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole, answers = [_bits(w) for w in items.words], [_bits(w) for w in items.answers]
        for ids, words in _groups(batches):
            best: dict[tuple[int, int], tuple[int, int, float]] = {}
            for text, i, place in zip(*(x.tolist() for x in _candidates(items, words))):
                n, lo = len(items.words[i]), max(0, place - len(items.words[i]))
                near = words[text][lo:place + n + ROOM].tolist()
                share = _common(whole[i], n, near) / n
                if share < SHARED or share <= best.get((text, i), (0, 0, 0))[2]:
                    continue
                if 2 * _common(answers[i], len(items.answers[i]), near) >= len(items.answers[i]):
                    own = [at for at, word in enumerate(near) if word in whole[i]]
                    best[text, i] = lo + own[0], lo + own[-1] + 1, share
            rows = [(ids[text], int(items.ids[i]), *found) for (text, i), found in best.items()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.int64(),) * 4 + (pa.float64(),))],
                ["id", "item_id", "first_word", "end_word", "shared"])
    return run


LEAKS = "id long, item_id long, first_word long, end_word long, shared double"


def find_leaks(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Benchmark items that occur in documents.

    ``items`` has ``item_id``, ``text`` and, if answers are known, ``answer``; else
    the last quarter of an item is taken for its answer. Returns ``id``,
    ``item_id``, the words of the document between which the item lies
    (``first_word``, ``end_word``; words end at punctuation) and ``shared``, the part
    of the item's words found in order. Null ids and texts without words, of documents
    or items, take no part. Items are searched for ``ITEMS`` at a time.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    items = items.select(
        F.col("item_id").cast("long").alias("id"), "text",
        (F.col("answer") if "answer" in items.columns else F.lit(None).cast("string")).alias("answer"))
    items = items.where("id is not null and text is not null").dropDuplicates(["id", "text"])
    found, block = [], []
    for row in items.orderBy("id", "text").toLocalIterator():
        if len(T.words(T.utf8(row.text), letters=True)[0]):
            block.append(row)
        if len(block) == ITEMS:
            found.append(_find_block(docs, block))
            block = []
    if block:
        found.append(_find_block(docs, block))
    out = spark.createDataFrame([], LEAKS)
    for part in found:
        out = out.unionByName(part)
    return out


def _find_block(docs: DataFrame, rows: list) -> DataFrame:
    return docs.mapInArrow(_search(_load(rows, docs)), LEAKS)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the items."""
    return find_leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark")).withColumnRenamed("id", "doc_id")
