"""Personal data in texts: fixed formats, and identifiers learned from context.

E-mail addresses, IP addresses, payment cards and phone numbers are found by
their formats. They are the seeds from which contexts are learned: the words
around an identifier form patterns, patterns that hold mostly known identifiers
lend their confidence to other identifier-like words they hold, and these in turn
to further patterns. Identifiers of high confidence are reported like the seeds.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b
from itertools import islice, takewhile

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recengine.llm.common import stored, table

KINDS = ("email", "ip", "card", "phone")
FORMATS = {
    "ip": re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
# An e-mail address is searched for from its @, so that long words cost no more than others.
LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
IDENTIFIER = re.compile(r"(?<!\S)\S*[0-9@]\S*(?!\S)")  # what a context may reveal
NEAR = 60  # characters beside an identifier that form its context
LEAST_DIGITS = 5  # of an identifier without @

ROUNDS = 3  # at least; more as long as they reveal identifiers
LEAST_KNOWN = 5  # different known or trusted identifiers that a pattern must hold
CONFIDENCE = 0.8


def _digits(match: str) -> str:
    return re.sub("[^0-9]", "", match)


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def _holds(kind: str, match: str) -> bool:
    if kind == "ip":
        return all(len(p) <= 3 and int(p) <= 255 for p in (p.lstrip("0") or "0" for p in match.split(".")))
    if kind == "card":
        return 14 <= len(digits := _digits(match)) <= 19 and _luhn(digits)
    return kind != "phone" or 10 <= len(_digits(match)) <= 15


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free, at = 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        start = free + len(before.rstrip(LOCAL_PART))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def known_formats(text: str) -> list[tuple[int, int, int]]:
    """(start, place of the kind in ``KINDS``, end) of all matches, in order.

    Matches of one kind do not overlap; one that fails its check is passed over.
    """
    found = [(start, 0, end) for start, end in _emails(text)]
    for i, kind in enumerate(KINDS):
        if kind == "email" or kind == "phone" and "+" not in text:
            continue
        found += [(m.start(), i, m.end()) for m in FORMATS[kind].finditer(text) if _holds(kind, m[0])]
    return sorted(found)


def _context(text: str, start: int, end: int) -> list[tuple[str, ...]]:
    """Patterns: two words before; one before and one after; two after. Of a very long
    word, only the part within ``NEAR`` characters counts."""
    before = text[max(0, start - NEAR):start].lower().split()[-2:]
    after = text[end:end + NEAR].lower().split()[:2]
    return [x for x in (("<", *before), ("|", *before[-1:], *after[:1]), (">", *after)) if len(x) == 3]


def _number(*parts: str) -> int:
    """64-bit digest of a value or pattern."""
    return int.from_bytes(blake2b("\n".join(parts).encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


FOUND = "struct<start:long, kind:int, end:long>"
SEEN = "struct<start:long, end:long, kind:int, value:long, patterns:array<long>>"


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    place = pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64())])
    seen = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.int32()), ("value", pa.int64()),
                      ("patterns", pa.list_(pa.int64()))])
    for batch in batches:
        known, others = [], []
        for text in batch.column("text").to_pylist():
            text = text or ""
            spans = known_formats(text)
            known.append([{"start": s, "kind": k, "end": e} for s, k, e in spans])
            places = [(s, e, k) for s, k, e in spans]
            at = 0
            for m in IDENTIFIER.finditer(text):
                word = m[0].strip(".,;:!?\"'()[]{}<>*#$%&|")
                start = m.start() + m[0].find(word)
                while at < len(spans) and spans[at][2] <= start:
                    at += 1
                near = takewhile(lambda span: span[0] < start + len(word), islice(spans, at, None))
                taken = any(e > start for _, _, e in near)
                if word and not taken and ("@" in word or len(_digits(word)) >= LEAST_DIGITS):
                    places.append((start, start + len(word), None))
            others.append([{"start": s, "end": e, "kind": k, "value": _number(text[s:e].lower()),
                            "patterns": [_number(*c) for c in _context(text, s, e)]} for s, e, k in places])
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(known, pa.list_(place)), pa.array(others, pa.list_(seen))],
            ["id", "known", "seen"])


def learn_identifiers(seen: DataFrame) -> DataFrame:
    """Values that stand in the contexts of known identifiers.

    ``seen`` has ``value``, ``pattern`` and ``kind`` (null for a value of no known
    format), one row for each place and pattern. A pattern's confidence for a kind
    is the mean confidence of its different values, with one doubtful value added;
    a value's is the chance that not all of its patterns are wrong. Each round takes
    its patterns from the known identifiers and those trusted so far. Returns
    ``value`` and ``kind`` of values that reach ``CONFIDENCE``.
    """
    edges = stored(seen.groupBy("pattern", "value").agg(F.max("kind").alias("kind")), "identifier-contexts")
    sizes = stored(edges.groupBy("pattern").agg(F.count("*").alias("n")), "identifier-patterns")
    seeds = stored(edges.where("kind is not null").groupBy("pattern", "kind").agg(
        F.count("*").alias("sure"), F.count("*").cast("double").alias("confidence")), "identifier-seeds")
    unknown = edges.where("kind is null").select("pattern", "value")
    trusted, revealed, done = None, 0, 0
    while True:
        held = seeds
        if trusted is not None:
            held = seeds.unionByName(unknown.join(trusted, "value").select(
                "pattern", "kind", (F.col("confidence") >= CONFIDENCE).cast("long").alias("sure"), "confidence"))
        patterns = (held.groupBy("pattern", "kind").agg(F.sum("sure").alias("sure"), F.sum("confidence").alias("confidence"))
                    .where(F.col("sure") >= LEAST_KNOWN).join(sizes, "pattern"))
        score = F.col("confidence") / (F.col("n") + 1)
        trusted = stored(
            unknown.join(patterns.select("pattern", "kind", score.alias("score")), "pattern")
            .groupBy("value", "kind").agg((1 - F.exp(F.sum(F.log1p(-F.col("score"))))).alias("confidence")),
            "identifier-confidence")
        before, revealed, done = revealed, trusted.where(F.col("confidence") >= CONFIDENCE).count(), done + 1
        if done >= ROUNDS and revealed <= before:
            break
    best = trusted.where(F.col("confidence") >= CONFIDENCE).groupBy("value").agg(
        F.max_by("kind", F.struct("confidence", -F.col("kind"))).alias("kind"))
    return best


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Personal data in every document.

    Returns for each row ``id``, ``known`` (matches of fixed formats) and
    ``spans`` (these and the learned ones), both arrays of ``start``, ``kind`` (its
    place in ``KINDS``) and ``end``, in that order; offsets count code points. Null
    and empty texts have none. Rows that repeat an id are searched separately.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = docs.schema["id"].dataType.simpleString()
    found = stored(docs.mapInArrow(_find, f"id {id_type}, known array<{FOUND}>, seen array<{SEEN}>")
                   .withColumn("row", F.monotonically_increasing_id()), "personal-data")
    seen = found.select("row", F.explode("seen").alias("s")).select("row", "s.*")
    values = learn_identifiers(seen.select("value", "kind", F.explode("patterns").alias("pattern")))
    learned = (seen.where("kind is null").select("row", "start", "end", "value").join(values, "value")
               .groupBy("row").agg(F.collect_list(F.struct("start", "kind", "end")).alias("learned")))
    spans = F.sort_array(F.concat("known", F.coalesce("learned", F.array().cast(f"array<{FOUND}>"))))
    return found.select("row", "id", "known").join(learned, "row", "left").select("id", "known", spans.alias("spans"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = find_personal_data(table(spark, data_dir, "documents"))
    names = F.array(*map(F.lit, KINDS))
    listed = lambda c: F.array_join(F.transform(c, lambda s: F.concat_ws(
        ":", F.element_at(names, s.kind + 1), s.start, s.end)), ",")
    kinds = F.transform("known", lambda s: s.kind)
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, F.lit(i)))).cast("long").alias(f"n_{kind}")
              for i, kind in enumerate(KINDS)]
    return found.select(F.col("id").alias("doc_id"), *counts, F.sha2(listed("known"), 256).alias("base_sha256"),
                        listed("spans").alias("spans"))
