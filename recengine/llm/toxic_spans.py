"""Toxic passages, tagged by a linear-chain conditional random field.

Labels say only whether a document is toxic. Words that occur in clearly more
toxic than other documents become tags on the tokens of the toxic ones. From
these tags the chain learns how much a word's evidence counts and how likely a
toxic word follows another. Forward-backward marginals then give each token's
probability, the offsets of toxic spans, and the document's score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from recengine.llm import text as T
from recengine.llm.common import as_bytes, table

TRAIN_DOCUMENTS = 6000  # labelled documents that the model is fitted on, at most
WINDOW = 64  # tokens of a training sequence
EVIDENCE = 5.0  # standard errors between toxic and other documents that make a word count
COPY = 0.8  # part of their words that near copies among labelled documents share


def marginals(evidence: np.ndarray, lengths: np.ndarray, stay: float) -> tuple[np.ndarray, np.ndarray]:
    """Probability of the toxic tag for each token, and of a toxic pair with the
    token before. Sequences lie one after another; all advance together.

    ``evidence`` holds the odds that each token alone gives the tag, ``stay`` the
    factor for following a toxic token.
    """
    order = np.argsort(-lengths, kind="stable")
    starts, sorted_lengths = (np.cumsum(lengths) - lengths)[order], lengths[order]
    forward, backward = np.empty(len(evidence)), np.ones(len(evidence))
    pairs = np.zeros(len(evidence))
    active = np.searchsorted(-sorted_lengths, -np.arange(lengths.max(initial=0)), "left")
    for t, n in enumerate(active):
        at = starts[:n] + t
        last = forward[at - 1] if t else 0.0
        forward[at] = evidence[at] * (1 + stay * last) / (1 + last)
    for t in range(len(active) - 1, 0, -1):
        at = starts[:active[t]] + t
        after = evidence[at] * backward[at]
        backward[at - 1] = (1 + stay * after) / (1 + after)
        last = forward[at - 1]
        pairs[at] = stay * last * after / (1 + after + last + stay * last * after)
    odds = forward * backward
    return odds / (1 + odds), pairs


def _forward(at: np.ndarray, odds: np.ndarray, n: int, neutral: float, stay: float) -> np.ndarray:
    """Odds of the toxic tag for each of ``n`` tokens, given the tokens up to it.

    Those at ``at`` have evidence ``odds``, all others ``neutral``. A step is the map
    x -> e (1 + stay x) / (1 + x); any number of equal steps has a closed form by its
    two fixed points, so only the tokens with evidence are taken one by one.
    """
    half = (neutral * stay - 1) / 2
    root = np.sqrt(half * half + neutral)
    high = half + root if half > 0 else neutral / (root - half)
    low = -neutral / high
    rate = (1 + low) / (1 + high)
    last, states = -1, [high / low]  # before the first token the odds are 0
    for place, own in zip(at.tolist(), odds.tolist()):
        far = states[-1] * rate ** (place - last - 1)
        before = (high - low * far) / (1 - far)
        now, last = own * (1 + stay * before) / (1 + before), place
        states.append((now - high) / (now - low))
    marks = np.concatenate([[-1], at, [n]])
    lengths = np.diff(marks)
    lengths[0] -= 1
    steps = np.arange(n) - np.repeat(marks[:-1], lengths)
    far = np.repeat(states, lengths) * rate ** steps
    return (high - low * far) / (1 - far)


def chain_marginals(at: np.ndarray, odds: np.ndarray, n: int, neutral: float, stay: float) -> np.ndarray:
    """Probability of the toxic tag for each of ``n`` tokens, of which those at ``at``
    have evidence ``odds`` and all others ``neutral``."""
    own = np.full(n, neutral)
    own[at] = odds
    both = _forward(at, odds, n, neutral, stay) * _forward(n - 1 - at[::-1], odds[::-1], n, neutral, stay)[::-1] / own
    return both / (1 + both)


@dataclass
class ToxicityModel:
    """Evidence of each known word, and weights of the chain and of the score."""

    words: np.ndarray
    evidence: np.ndarray
    base: float  # log odds of a token without evidence
    scale: float
    stay: float
    score: np.ndarray  # bias, and weights of the toxic words' log number and density

    def tag(self, hashes: np.ndarray) -> tuple[np.ndarray, float]:
        """Probability of the toxic tag for each token, and how many more toxic tokens
        that makes than in a text of this length without evidence."""
        place = np.searchsorted(self.words, hashes)
        place[place == len(self.words)] = 0
        at = np.flatnonzero(self.words[place] == hashes) if len(self.words) else np.empty(0, np.int64)
        neutral, none = float(np.exp(self.base)), np.empty(0, np.int64)
        usual = chain_marginals(none, np.empty(0), len(hashes), neutral, self.stay)
        if not len(at):
            return usual, 0.0
        chances = chain_marginals(at, np.exp(self.base + self.scale * self.evidence[place[at]]), len(hashes), neutral, self.stay)
        return chances, float((chances - usual).sum())

    def document(self, toxic: float, words: int) -> float:
        """Probability that a document is toxic, by its number of toxic tokens and of all."""
        return float(1 / (1 + np.exp(-self.score @ _features(toxic, words))))


def _features(toxic: float, words: int) -> np.ndarray:
    total = max(toxic, 0.0)
    return np.array([1.0, np.log1p(4 * total), np.sqrt(total / max(words, 1))])


def _similar(one: np.ndarray, two: np.ndarray) -> bool:
    shared = len(np.intersect1d(one, two, assume_unique=True))
    return shared >= COPY * (len(one) + len(two) - shared)


def fit(texts: list[bytes], labels: list[int]) -> ToxicityModel:
    """Fit the model to labelled documents. Near copies with the same label count once."""
    docs, toxic, kept = [], [], {}
    for text, label in zip(texts, labels):
        hashes = T.words(text, letters=True)[0]
        grams = T.ngrams(hashes, min(4, len(hashes))) if len(hashes) else hashes
        alike = kept.setdefault((int(grams.min()) if len(grams) else 0, int(label)), [])
        words = np.unique(hashes)
        if not any(_similar(words, other) for other in alike):
            alike.append(words)
            docs.append(hashes)
            toxic.append(int(label))
    toxic = np.array(toxic, bool)
    n_toxic, n_other = int(toxic.sum()), int((~toxic).sum())
    none = np.empty(0, T.U64)
    if not n_toxic or not n_other:
        rate = (n_toxic + 0.5) / (len(docs) + 1)
        return ToxicityModel(none, np.empty(0), -9.0, 1.0, 1.0, np.array([np.log(rate / (1 - rate)), 0, 0]))

    words, inverse = np.unique(np.concatenate([np.unique(d) for d in docs]), return_inverse=True)
    of_toxic = np.repeat(toxic, [len(np.unique(d)) for d in docs])
    in_toxic = np.bincount(inverse[of_toxic], minlength=len(words))
    in_other = np.bincount(inverse[~of_toxic], minlength=len(words))
    share = (in_toxic + in_other) / len(docs)
    error = np.sqrt(share * (1 - share) * (1 / n_toxic + 1 / n_other)) + 1e-12
    counts = ((in_toxic / n_toxic - in_other / n_other) / error >= EVIDENCE) & (in_toxic >= 5)
    evidence = np.log((in_toxic + 0.5) / (n_toxic + 1)) - np.log((in_other + 0.5) / (n_other + 1))
    counts &= evidence > np.log(4)  # common words differ a little by chance of topic
    model = ToxicityModel(words[counts], evidence[counts], -6.0, 1.0, 1.0, np.zeros(3))

    # The chain: gradient ascent on the likelihood of the tags, in windows of tokens.
    tokens = np.concatenate(docs)
    place = np.minimum(np.searchsorted(model.words, tokens), max(len(model.words) - 1, 0))
    strength = np.where(model.words[place] == tokens, model.evidence[place], 0) if len(model.words) else np.zeros(len(tokens))
    tags = (strength > 0) & np.repeat(toxic, [len(d) for d in docs])
    size = len(tokens) // WINDOW * WINDOW
    windows = (strength[:size].reshape(-1, WINDOW), tags[:size].reshape(-1, WINDOW))
    if size and tags.any():
        x, y = windows
        some = (x > 0).any(axis=1)
        number = np.append(np.ones(some.sum()), (~some).sum())  # windows without evidence are alike
        x, y = np.vstack([x[some], np.zeros(WINDOW)]), np.vstack([y[some], np.zeros(WINDOW, bool)])
        number = np.repeat(number, WINDOW)
        follows = np.zeros_like(y)
        follows[:, 1:] = y[:, 1:] & y[:, :-1]
        seen_now = np.array([y.sum(), (x * y).sum(), follows.sum()], float)
        weights, speed, memory = np.array([-6.0, 1.0, 0.0]), np.zeros(3), np.zeros(3)
        lengths = np.full(len(x), WINDOW)
        for step in range(1, 81):  # Adam
            chance, pairs = marginals(np.exp(weights[0] + weights[1] * x.ravel()), lengths, float(np.exp(weights[2])))
            expected = np.array([number @ chance, chance @ x.ravel(), number @ pairs])
            slope = (seen_now - expected) / seen_now[0] - 0.01 * weights
            speed, memory = 0.9 * speed + 0.1 * slope, 0.99 * memory + 0.01 * slope ** 2
            weights = weights + 0.15 * (speed / (1 - 0.9 ** step)) / (np.sqrt(memory / (1 - 0.99 ** step)) + 1e-8)
        model.base, model.scale, model.stay = weights[0], weights[1], float(np.exp(weights[2]))

    # The score: logistic regression by Newton's method.
    x = np.array([_features(model.tag(d)[1], len(d)) for d in docs])
    for _ in range(25):
        p = 1 / (1 + np.exp(-x @ model.score))
        slope = x.T @ (toxic - p) - 0.5 * model.score * [0, 1, 1]
        curve = (x.T * (p * (1 - p))) @ x + np.diag([1e-6, 0.5, 0.5])
        model.score = model.score + np.clip(np.linalg.solve(curve, slope), -3, 3)
    return model


SPANS = ArrayType(StructType([StructField("start", LongType()), StructField("end", LongType())]))


def tag_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """Add ``toxicity`` (0 to 1) and ``toxic_spans`` (offsets in code points, the
    end exclusive) to every document; columns of these names are replaced.

    Null and empty texts get the score of a text without evidence.
    """
    docs = docs.drop("toxicity", "toxic_spans")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, spans = [], []
            for data in as_bytes(batch, text_col):
                data = data or b""
                hashes, starts, ends = T.words(data, letters=True)
                chances, number = model.tag(hashes)
                scores.append(model.document(number, len(hashes)))
                toxic = np.flatnonzero(chances >= 0.5)
                if not len(toxic):
                    spans.append([])
                    continue
                runs = np.split(toxic, np.flatnonzero(np.diff(toxic) > 1) + 1)
                points = np.concatenate([[0], np.cumsum((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)])
                spans.append([{"start": int(points[starts[r[0]]]), "end": int(points[ends[r[-1]]])} for r in runs])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(scores, pa.float64()),
                 pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
                [*batch.schema.names, "toxicity", "toxic_spans"])

    schema = StructType([*docs.schema.fields, StructField("toxicity", DoubleType()), StructField("toxic_spans", SPANS)])
    return docs.mapInArrow(run, schema)


def held_out(id_col: str = "doc_id"):
    """Whether a document is kept from training: a quarter of them, by their id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def fit_toxicity(docs: DataFrame, labels: DataFrame, most: int = TRAIN_DOCUMENTS) -> ToxicityModel:
    """Fit the model to at most ``most`` labelled documents that are not held out.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``toxic``.
    """
    sample = (labels.where("doc_id is not null and toxic is not null").where(~held_out())
              .select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").orderBy("doc_id").select("text", "toxic").collect()
    return fit([T.utf8(r.text) for r in rows], [r.toxic for r in rows])


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, with its toxic spans."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_toxicity(docs, table(spark, data_dir, "labels"))
    return tag_toxicity(docs, model).select(
        "doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.3).cast("int").alias("predicted"), "toxic_spans")
