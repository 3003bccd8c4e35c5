"""Alignment of two tokenizers over the same texts, and how firmly their tokens belong together.

Both cut the UTF-8 bytes of a text into tokens. Offsets where a token of each ends
cut the text into groups; the two tokens that end there are linked. Most groups are
one token beside one token, so the end offsets of both run in parallel for a while,
at a constant shift of their indexes. Such stretches are jumped over in steps of
doubling length. Where they stop, the two lists advance one token at a time to the
next common end, which gives the new shift.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from recengine.llm.common import stored, table

SLICE = 4_000_000  # pairs of token ids whose counts are sent to the workers at once
OUT = 1 << 23  # characters of alignments handed on at once

# How byte-level vocabularies split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Encoder:
    """A tokenizer: ids of a text with a space before it, and the bytes of each id."""

    def __init__(self, ids: Callable[[str], list[int]], pieces: list[bytes]):
        self._ids, self.size = ids, len(pieces)
        self.lengths = np.array([len(p) for p in pieces], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(pieces), np.uint8)
        self.names = np.array([[f"{i}{mark}" for mark in ",|;"] for i in range(len(pieces))], "S")

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray] | None:
        """Ids and end offsets; nothing if the tokens do not give back the text."""
        ids = np.array(self._ids(text), np.int64)
        data = np.frombuffer(b" " + text.encode(), np.uint8)
        lengths = self.lengths[ids]
        ends = np.cumsum(lengths)
        if not len(ids) or ends[-1] != len(data):
            return None
        same = self.bytes[np.arange(len(data)) + np.repeat(self.starts[ids] - ends + lengths, lengths)] == data
        return (ids, ends) if same.all() else None


def _byte_level(data: bytes) -> Encoder:
    """Byte-level BPE. Each byte is written as a character; printable ones stand for themselves."""
    file = json.loads(data)
    model, special = file["model"], {token["content"] for token in file["added_tokens"]}  # in a text, ordinary strings
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*plain}))}
    vocabulary = {word: i for word, i in model["vocab"].items() if all(c in byte for c in word)}
    merged = [vocabulary.get("".join(m.split(" ") if isinstance(m, str) else m)) for m in model["merges"]]
    if None in merged or merged != sorted(merged):
        raise ValueError("merges are not in the order of their ids")
    ranks = {bytes(byte[c] for c in word): i for word, i in vocabulary.items() if word not in special}
    pieces = [b""] * (max(model["vocab"].values()) + 1)
    for piece, i in ranks.items():
        pieces[i] = piece
    encoding = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    return Encoder(lambda text: encoding.encode_ordinary(" " + text), pieces)


def _sentence_pieces(data: bytes) -> Encoder:
    """A model that writes spaces as U+2581 and puts one before the text."""
    model = sentencepiece.SentencePieceProcessor(model_proto=data)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    return Encoder(model.encode, [
        bytes([int(p[3:-1], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)])


@lru_cache(4)
def load_encoder(data: bytes) -> Encoder:
    """The tokenizer in the contents of a file: JSON (byte-level BPE), else a sentencepiece model."""
    return _byte_level(data) if data[:1] == b"{" else _sentence_pieces(data)


def common_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indexes in ``a`` and in ``b`` of the offsets that both hold.

    Both are strictly ascending and end with the same offset.
    """
    left, right, size = a.astype(np.int32).tobytes(), b.astype(np.int32).tobytes(), 4 * len(a)
    one, other = a.tolist(), b.tolist()
    i = j = 0
    found = []  # of each stretch: first index in a, index in a after it, shift
    while True:
        x, y = one[i], other[j]
        while x != y:  # on to the next common end
            if x < y:
                i += 1
                x = one[i]
            else:
                j += 1
                y = other[j]
        start, shift = i, j - i
        at, to, step = 4 * i + 4, 4 * j + 4, 16  # bytes, four for each offset
        while left[at:at + step] == right[to:to + step] and at < size:
            at, to, step = at + step, to + step, 2 * step
        while step > 4 and at < size:  # the stretch ends within the last step
            step //= 2
            if left[at:at + step] == right[to:to + step]:
                at, to = at + step, to + step
        i = min(at, size) // 4
        j = i + shift
        found += (start, i, shift)
        if i == size // 4:
            break
    starts, stops, shifts = np.array(found, np.int64).reshape(-1, 3).T
    lengths = stops - starts
    in_a = np.arange(lengths.sum()) + np.repeat(starts - np.cumsum(lengths) + lengths, lengths)
    return in_a, in_a + np.repeat(shifts, lengths)


def align(text: str, a: Encoder, b: Encoder) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray] | None:
    """Ids by both tokenizers, and the indexes of the linked ones; nothing for an empty
    text or if the tokens do not give back the text."""
    if not text:
        return None
    one, other = a.encode(text), b.encode(text)
    return one and other and (one[0], other[0], *common_ends(one[1], other[1]))


def written(a: Encoder, b: Encoder, ids_a: np.ndarray, ids_b: np.ndarray, in_a: np.ndarray, in_b: np.ndarray) -> str:
    """The groups as text, such as ``5,17|9;3|4,8``."""
    sizes_a, sizes_b = np.diff(in_a, prepend=-1), np.diff(in_b, prepend=-1)
    mark_a, mark_b = np.zeros(len(ids_a), np.int8), np.zeros(len(ids_b), np.int8)
    mark_a[in_a], mark_b[in_b] = 1, 2
    out = np.empty(len(ids_a) + len(ids_b), f"S{max(a.names.itemsize, b.names.itemsize)}")
    out[np.arange(len(ids_a)) + np.repeat(in_b + 1 - sizes_b, sizes_a)] = a.names[ids_a, mark_a]
    out[np.arange(len(ids_b)) + np.repeat(in_a + 1, sizes_b)] = b.names[ids_b, mark_b]
    return out.tobytes().translate(None, b"\0")[:-1].decode()


FIGURES = ["n_a", "n_b", "n_groups", "n_links"]


def align_tokens(docs: DataFrame, tokenizer_a: str, tokenizer_b: str, text_col: str = "text") -> DataFrame:
    """Align the tokens of every whole text by two tokenizers, given as files.

    The column ``text_col`` gives way to ``groups`` (ids of both in each group, such as
    ``5,17|9;3|4,8``), ``n_a``, ``n_b``, ``n_groups``, ``n_links``, and ``pairs`` and
    ``times``: which pairs of ids are linked how often, as 64-bit and 32-bit numbers.
    Columns of these names are replaced. Null and empty texts, and texts that one
    tokenizer does not give back byte for byte, have no tokens.
    """
    files = [open(path, "rb").read() for path in (tokenizer_a, tokenizer_b)]
    made = ["groups", *FIGURES, "pairs", "times"]
    docs = docs.drop(*[c for c in made if c != text_col])
    kept = [f for f in docs.schema.fields if f.name != text_col]
    sent = docs.sparkSession.sparkContext.broadcast(files)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = map(load_encoder, sent.value)

        def rows(batch: pa.RecordBatch, start: int, found: list[tuple]) -> pa.RecordBatch:
            kinds = [pa.string(), *[pa.int64()] * 4, pa.binary(), pa.binary()]
            part = batch.slice(start, len(found))
            return pa.RecordBatch.from_arrays(
                [*(part.column(f.name) for f in kept), *(pa.array(c, k) for c, k in zip(zip(*found), kinds))],
                [*(f.name for f in kept), *made])

        for batch in batches:
            start, found, size = 0, [], 0
            for text in batch.column(text_col):
                aligned = align(text.as_py() or "", a, b)
                if aligned is None:
                    found.append(("", 0, 0, 0, 0, b"", b""))
                else:
                    ids_a, ids_b, in_a, in_b = aligned
                    pairs, times = np.unique(ids_a[in_a] * b.size + ids_b[in_b], return_counts=True)
                    groups = written(a, b, *aligned)
                    size += len(groups)
                    found.append((groups, len(ids_a), len(ids_b), len(in_a), len(in_a), pairs.tobytes(), times.astype(np.int32).tobytes()))
                if size > OUT:
                    yield rows(batch, start, found)
                    start, found, size = start + len(found), [], 0
            if found:
                yield rows(batch, start, found)

    schema = StructType([*kept, StructField("groups", StringType()), *[StructField(c, LongType()) for c in FIGURES],
                         StructField("pairs", BinaryType()), StructField("times", BinaryType())])
    return docs.mapInArrow(run, schema)


def _numbers(column: pa.Array, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of a binary column, and how many each row has."""
    values = column.to_pylist()
    return np.frombuffer(b"".join(values), kind), np.array([len(v) for v in values], np.int64) // np.dtype(kind).itemsize


def link_counts(aligned: DataFrame) -> DataFrame:
    """How often each pair of ids is linked in all texts: ``pair`` and ``n``."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, times = np.empty(0, np.int64), np.empty(0, np.int64)

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(times)], ["pair", "n"])

        for batch in batches:
            more, n = _numbers(batch.column("pairs"), np.int64)[0], _numbers(batch.column("times"), np.int32)[0]
            pairs, place = np.unique(np.concatenate([pairs, more]), return_inverse=True)
            summed = np.zeros(len(pairs), np.int64)
            np.add.at(summed, place, np.concatenate([times, n]))
            times = summed
            if len(pairs) > SLICE:
                yield rows()
                pairs, times = pairs[:0], times[:0]
        yield rows()

    return aligned.select("pairs", "times").mapInArrow(add, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))


def with_link_counts(aligned: DataFrame, size_b: int) -> DataFrame:
    """Replace ``pairs`` and ``times`` by ``n_best`` and ``count_sum``.

    A link's count is how often all texts link its two ids. ``count_sum`` adds up the
    counts of a text's links; ``n_best`` is the number of links that have the highest
    count of all pairs with the same second id. ``size_b`` is the size of the second
    vocabulary. Counts reach the workers in slices of at most ``SLICE`` pairs; every
    further slice costs another pass over the stored pairs.
    """
    spark = aligned.sparkSession
    counts = stored(link_counts(aligned).withColumn("b", F.col("pair") % size_b), "link-counts")
    best = counts.groupBy("b").agg(F.max("n").alias("most"))
    counts = counts.join(best, "b").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))
    slices = max(1, -(-counts.count() // SLICE))
    aligned = aligned.withColumns({"n_best": F.lit(0).cast("long"), "count_sum": F.lit(0).cast("long")})
    for i in range(slices):
        part = counts.where(F.pmod(F.xxhash64("pair"), F.lit(slices)) == i).toArrow()
        order = np.argsort(part["pair"].to_numpy())
        sent = spark.sparkContext.broadcast([part[c].to_numpy()[order] for c in ("pair", "n", "best")])

        def add(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            known, n, best = sent.value
            for batch in batches:
                pairs, sizes = _numbers(batch.column("pairs"), np.int64)
                times = _numbers(batch.column("times"), np.int32)[0].astype(np.int64)
                ends = np.cumsum(sizes)
                place = np.minimum(np.searchsorted(known, pairs), max(len(known) - 1, 0))
                times = times * (known[place] == pairs) if len(known) else times * 0
                columns = dict(zip(batch.schema.names, batch.columns))
                for name, value in (("n_best", best), ("count_sum", n)):
                    sums = np.concatenate([[0], np.cumsum(times * value[place] if len(known) else times)])
                    columns[name] = pa.array(sums[ends] - sums[ends - sizes] + columns[name].to_numpy())
                yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

        aligned = aligned.mapInArrow(add, aligned.schema)
        if i < slices - 1:
            aligned = stored(aligned, "token-alignment")
    return aligned.drop("pairs", "times")


def aligned_documents(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """How a byte-level and a sentencepiece vocabulary cut every document."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    a, b = (os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    docs = align_tokens(table(spark, data_dir, "documents").select("doc_id", "text"), a, b)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    docs = stored(docs.withColumn("groups", digest).withColumnRenamed("groups", "groups_sha256"), "token-alignment")
    size_b = load_encoder(open(b, "rb").read()).size
    return with_link_counts(docs, size_b).select("doc_id", *FIGURES, "n_best", "count_sum", "groups_sha256")
