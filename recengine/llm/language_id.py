"""Language of a text, by a string kernel with ridge regression.

The kernel of two texts counts the byte n-grams of one to four bytes that occur in
both, over the geometric mean of their own numbers. Ridge regression gives each
language a weighted sum of a text's kernels with a set of landmark texts (Nyström's
approximation of the whole kernel matrix). As the kernel is a product of presence
vectors, the landmarks and their weights are multiplied once; scoring a batch of
texts is then one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from recengine.llm.common import as_bytes, table

SAMPLE = 4000  # labelled texts that a model is fitted to, at most; languages have equal shares
LANDMARKS = 400
RIDGE = 1e-4
COLUMNS = 1 << 16  # n-grams are known by a hash of so many values
BATCH = 64  # texts in one matrix product
BLOCK = 1 << 20  # bytes read at once
UNKNOWN = "und"


def ngram_presence(data: bytes) -> np.ndarray:
    """Which n-gram columns occur in a text; A-Z count as a-z."""
    found = np.zeros(COLUMNS, bool)
    for start in range(0, len(data), BLOCK):
        codes = np.frombuffer(data[start:start + BLOCK + 3].lower(), np.uint8).astype(np.uint32)
        gram = codes
        for n, factor in enumerate((0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F)):
            if n:
                gram = (gram[:-1] << np.uint32(8)) | codes[n:]
            found[(gram * np.uint32(factor)) >> np.uint32(16)] = True
    return found


def kernel(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Kernels of all pairs of two sets of presence vectors."""
    a, b = a.astype(np.float32), b.astype(np.float32)
    return (a @ b.T) / np.sqrt(np.outer(np.maximum(a.sum(axis=1), 1), np.maximum(b.sum(axis=1), 1)))


@dataclass
class LanguageModel:
    """Learned languages, and the weight of each n-gram column for each of them."""

    languages: list[str]
    weights: np.ndarray

    def predict(self, texts: list[bytes]) -> tuple[list[str], np.ndarray]:
        """Best language of each text and its score from 0 to 1."""
        seen = np.array([ngram_presence(t) for t in texts], np.float32)
        scores = (seen @ self.weights) / np.sqrt(np.maximum(seen.sum(axis=1), 1))[:, None]
        best = scores.argmax(axis=1)
        return [self.languages[i] for i in best], np.clip(scores[np.arange(len(texts)), best], 0, 1).astype(float)


def fit(packed: np.ndarray, languages: list[str], landmarks: int = LANDMARKS) -> LanguageModel:
    """Fit a model to presence vectors, eight columns a byte, and their languages.

    The first vectors are the landmarks.
    """
    names = sorted(set(languages))
    wanted = np.array([[language == name for name in names] for language in languages], float)
    marks = np.unpackbits(packed[:landmarks], axis=1).astype(np.float32)
    to_marks = np.vstack([kernel(np.unpackbits(packed[i:i + BATCH], axis=1), marks) for i in range(0, len(packed), BATCH)]).astype(float)
    curve = to_marks.T @ to_marks + len(packed) * (RIDGE * to_marks[:landmarks] + 1e-9 * np.eye(len(marks)))
    alpha = np.linalg.solve(curve, to_marks.T @ wanted) / np.sqrt(np.maximum(marks.sum(axis=1), 1))[:, None]
    return LanguageModel(names, marks.T @ alpha.astype(np.float32))


def fit_languages(docs: DataFrame, most: int = SAMPLE) -> LanguageModel | None:
    """Fit a model to at most ``most`` of the texts with a language, whole texts.

    ``docs`` has ``doc_id``, ``text`` and ``lang``. Languages have equal shares, and
    rarer ones are taken whole. The driver receives 8 KB a text. Nothing is returned
    if no text has a language.
    """
    order = F.xxhash64("doc_id", "lang").alias("order")
    known = docs.where("lang is not null and text is not null")
    counts = known.groupBy("lang").count()
    share = most / max(counts.count(), 1)
    place = F.pmod("order", F.lit(1 << 30)) / (1 << 30)
    chosen = (known.select("lang", order).join(counts, "lang").where(place * F.col("count") < share)
              .select("order").distinct().orderBy("order").limit(most))
    sample = known.select("text", "lang", order).join(F.broadcast(chosen), "order", "left_semi")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = [np.packbits(ngram_presence(t)).tobytes() for t in as_bytes(batch, "text")]
            yield pa.RecordBatch.from_arrays([pa.array(seen, pa.binary()), batch["lang"], batch["order"]], ["seen", "lang", "order"])

    rows = sample.mapInArrow(run, "seen binary, lang string, order long").orderBy("order", "lang", "seen").limit(most).toArrow()
    if not rows.num_rows:
        return None
    seen = np.frombuffer(b"".join(rows["seen"].to_pylist()), np.uint8).reshape(rows.num_rows, -1)
    return fit(seen, rows["lang"].to_pylist())


def identify_language(docs: DataFrame, model: LanguageModel | None, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``lang_score`` (0 to 1) to every document; columns of these
    names are replaced. The whole text counts. A null text, one without a letter, and
    every text if there is no model, is ``und`` with score 0.
    """
    docs = docs.drop("lang_pred", "lang_score").withColumn("_letters", F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, BATCH):
                batch = whole.slice(start, BATCH)
                letters = batch["_letters"].to_pylist()
                names, scores = [UNKNOWN] * len(letters), np.zeros(len(letters))
                if model and any(letters):
                    found, scores = model.predict([t if yes else b"" for t, yes in zip(as_bytes(batch, text_col), letters)])
                    names = [name if yes else UNKNOWN for name, yes in zip(found, letters)]
                    scores = np.where(letters, scores, 0)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                                 [*batch.schema.names, "lang_pred", "lang_score"])

    schema = StructType([*docs.schema.fields, StructField("lang_pred", StringType()), StructField("lang_score", DoubleType())])
    return docs.mapInArrow(run, schema).drop("_letters")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a third of them is held out from learning."""
    docs = table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    model = fit_languages(docs.where(~held_out).where("doc_id is not null").select("doc_id", "text", "lang"))
    return identify_language(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))
