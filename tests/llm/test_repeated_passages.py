import random
from collections import Counter
from hashlib import sha256

import numpy as np

from recengine.llm import repeated_passages as rp


def brute(texts):
    data = [(t or "").encode() for t in texts]
    windows = Counter(d[i:i + rp.LENGTH] for d in data for i in range(len(d) - rp.LENGTH + 1))
    out = []
    for d in data:
        gone = np.zeros(len(d) + 1, bool)
        for i in range(len(d) - rp.LENGTH + 1):
            if windows[d[i:i + rp.LENGTH]] > 1:
                gone[i:i + rp.LENGTH] = True
        kept = bytes(b for b, g in zip(d, gone) if not g)
        out.append((len(d), int(gone.sum()), int((gone[1:] < gone[:-1]).sum()), sha256(kept).hexdigest()))
    return out


def test_removal_equals_brute_force(spark, tmp_path):
    rng = random.Random(6)
    word = lambda: "".join(rng.choice("abé ") for _ in range(6))
    text = lambda n: "".join(word() for _ in range(n // 6))
    common = [text(n) for n in (380, 401, 700, 1500)]
    texts = [None, "", "short", "x" * 399, "x" * 400, "y" * 900, "ab" * 700, common[3], common[3], "ab" * 300 + common[2]]
    for _ in range(40):
        parts = [text(rng.randrange(0, 900)) for _ in range(3)]
        for _ in range(rng.randrange(3)):
            part = rng.choice(common)
            at = rng.randrange(len(part) // 3)
            parts.insert(rng.randrange(4), part[at:len(part) - rng.randrange(5)])
        texts.append("".join(parts))
    rows = [(i, t, "k") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, key string").repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256)
           for r in rp.deduplicated_passages(spark, str(tmp_path)).collect()}
    assert [got[i] for i in range(len(texts))] == brute(texts)


def test_common_passages_are_not_compared_in_one_task(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(rp, "MANY", 10)
    counted, count = [], rp.count_windows

    def count_windows(pieces):
        counted.append(pieces.groupBy("anchor").count().agg({"count": "min"}).first()[0])
        return count(pieces)

    monkeypatch.setattr(rp, "count_windows", count_windows)
    rng = random.Random(9)
    text = lambda n: "".join(rng.choice("abcdefgh ") for _ in range(n))
    common = text(1200)
    texts = [text(rng.randrange(300, 700)) + common[rng.randrange(3) * 30:] + text(500) for _ in range(40)] + [text(900), common]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256)
           for r in rp.deduplicated_passages(spark, str(tmp_path)).collect()}
    assert [got[i] for i in range(len(texts))] == brute(texts)
    assert len(counted) == 1 and counted[0] > 10


def test_texts_without_ids_are_compared(spark, tmp_path):
    rng = random.Random(4)
    text = lambda n: "".join(rng.choice("abcdefgh ") for _ in range(n))
    common, copy = text(600), text(500)
    texts = [text(100) + common, common + text(200), copy, copy, text(450)]
    rows = list(zip([1, None, None, None, None], texts))
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = [(r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in rp.deduplicated_passages(spark, str(tmp_path)).collect()]
    assert sorted(got) == sorted(brute(texts))


def test_suffix_order_and_anchors(monkeypatch):
    rng = np.random.default_rng(1)
    for letters in (1, 2, 5):
        data = rng.integers(97, 97 + letters, 3000, dtype=np.uint8).tobytes()
        order = rp.sort_suffixes(data, np.arange(3000) < 2000, np.array([2999]))
        order = order[order < 2000]
        assert sorted(order) == list(range(2000))
        strings = [data[p:p + rp.LENGTH] for p in order]
        assert strings == sorted(strings)
        assert [x == y for x, y in zip(strings, strings[1:])] == (rp.common_prefixes(data, order) >= rp.LENGTH).tolist()
    data = rng.integers(97, 110, 9000, dtype=np.uint8).tobytes()
    whole = rp.anchors(data)
    assert whole[2][0] == 0 and whole[3][-1] == 9000 - rp.LENGTH and (whole[2][1:] == whole[3][:-1] + 1).all()
    monkeypatch.setattr(rp, "BLOCK", 1000)
    split = rp.anchors(data)
    assert set(zip(*whole[:2])) == set(zip(*split[:2]))


def test_empty_table(spark):
    rows, spans = rp.find_repeats(spark.createDataFrame([], "doc_id long, text string"))
    assert rows.count() == spans.count() == 0
