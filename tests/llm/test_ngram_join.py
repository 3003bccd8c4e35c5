import random

import numpy as np

from recengine.llm import text as T
from recengine.llm.ngram_join import jaccard_join, signatures


def brute(rows, n, percent):
    sets = {}
    for i, text in rows:
        words = (text or "").encode().lower().split()
        m = min(n, len(words))
        sets[i] = {tuple(words[j:j + m]) for j in range(len(words) - m + 1)} if words else set()
    component = {i: i for i in sets}
    links = dict.fromkeys(sets, 0)
    ids = sorted(sets)
    for x, i in enumerate(ids):
        for j in ids[x + 1:]:
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                links[i] += 1
                links[j] += 1
                a, b = sorted((component[i], component[j]))
                component = {k: a if c == b else c for k, c in component.items()}
    return {i: (len(sets[i]), component[i], links[i]) for i in sets}


def test_join_equals_brute_force(spark):
    rng = random.Random(7)
    words = [f"w{i}" for i in range(400)]
    rows = []
    for _ in range(12):  # groups of edited copies, from slight to heavy edits
        base = [rng.choice(words) for _ in range(rng.choice([3, 9, 40, 150, 600]))]
        for k in range(12):
            copy = list(base)
            for _ in range(rng.randrange(0, 1 + len(base) // 15)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            rows.append(" ".join(copy[:len(copy) - k % 3]))
    rows += ["", None, "  \n", "one", "ONE", "one two", rows[0].upper(), rows[0], "é É x y", "é é x y"]
    rows = [(3 * i + 1, t) for i, t in enumerate(rows)]
    rng.shuffle(rows)
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, key string")
    for n, percent in ((4, 85), (5, 80)):
        got = {r.id: (r.n_shingles, r.component, r.n_links) for r in jaccard_join(docs, n, percent).collect()}
        assert got == brute(rows, n, percent)


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    from recengine.llm import ngram_join
    monkeypatch.setattr(ngram_join, "BLOCK_SETS", 7)
    rng = random.Random(3)
    base = [f"w{rng.randrange(99)}" for _ in range(60)]
    rows = []
    for i in range(50):
        copy = list(base)
        for _ in range(i % 4):
            copy[rng.randrange(60)] = f"v{i}"
        rows.append((i, " ".join(copy)))
    got = jaccard_join(spark.createDataFrame(rows, "doc_id long, text string"), 4, 80).collect()
    assert {r.id: (r.n_shingles, r.component, r.n_links) for r in got} == brute(rows, 4, 80)


def test_empty_table_and_rows_without_id(spark):
    schema = "doc_id long, text string"
    assert jaccard_join(spark.createDataFrame([], schema)).count() == 0
    rows = jaccard_join(spark.createDataFrame([(None, "a b"), (1, "a b"), (1, "a b")], schema)).collect()
    assert sorted((r.id is None, r.component, r.n_links) for r in rows if r.id) == [(False, 1, 1)] * 2
    assert [r.component for r in rows if r.id is None] == [None]


def test_similar_sets_share_a_signature():
    rng = np.random.default_rng(5)
    common = rng.random(1 << 20) < 0.3
    for size in (7, 12, 30, 100, 900):
        for _ in range(40):
            one = np.unique(rng.integers(0, 2**63, size).astype(np.uint64))
            drop = int(rng.integers(0, size * 15 // 185 + 1))
            two = np.unique(np.concatenate([one[drop:], rng.integers(0, 2**63, drop).astype(np.uint64)]))
            if drop and 100 * (size - drop) >= 85 * (size + drop):
                for turn in (0, 1, 2):
                    for known in (None, common, common | True):
                        assert np.intersect1d(signatures(one, 85, turn, known), signatures(two, 85, turn, known)).size


def test_word_hashes():
    long = b"ab " * 900_000 + b"x" * 2_500_000 + b" ab"
    hashes, starts, ends = T.words(long)
    assert len(hashes) == 900_002 and hashes[0] == hashes[-1]
    assert (starts[-1], ends[-1]) == (len(long) - 2, len(long))
    assert len(np.unique(T.words(b"a b ab ba A\x00 a \xc3\xa9")[0])) == 6
