import math
import random
from collections import Counter

import numpy as np

from recengine.llm import language_model as lm


def corpus(n=300):
    rng = random.Random(8)
    words, texts = [f"w{i}" for i in range(60)], []
    for _ in range(n):
        at, text = rng.randrange(60), []
        for _ in range(rng.randrange(0, 40)):
            at = (at * 7 + rng.choice([1, 1, 1, 2, 3, rng.randrange(60)])) % 60
            text.append(words[at])
        texts.append(" ".join(text))
    return texts


def brute(train, test):
    """The same model with dictionaries."""
    pairs, words = Counter(), Counter()
    for t in train:
        tokens = [*t.lower().split(), "</s>"]
        words.update(tokens)
        pairs.update(zip(["<s>", *tokens], tokens))
    ends, totals, by_context = Counter(w for _, w in pairs), Counter(), {}
    for (h, _), c in pairs.items():
        totals[h] += c
        by_context.setdefault(h, []).append(c)
    def discounts(counts):
        return lm._discounts(np.array([0, *[sum(c == n for c in counts.values()) for n in (1, 2, 3, 4)]]))
    d, e = discounts(pairs), discounts(ends)
    left_e = sum(e[min(c, 3)] for c in ends.values()) / sum(ends.values())
    out = []
    for t in test:
        tokens, score = [*t.lower().split(), "</s>"], 0
        for h, w in zip(["<s>", *tokens], tokens):
            p = (ends[w] - e[min(ends[w], 3)]) / sum(ends.values()) + left_e / (len(words) + 1)
            if h in totals:
                left = sum(d[min(c, 3)] for c in by_context[h]) / totals[h]
                p = (pairs[h, w] - d[min(pairs[h, w], 3)]) / totals[h] + left * p
            score += math.log10(p)
        base = sum(math.log10((words[w] + .1) / (sum(words.values()) + .1 * (len(words) + 1))) for w in tokens)
        out.append((len(tokens), sum(words[w] > 0 for w in tokens), base, score))
    return out


def test_scores_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(lm, "PART_TOKENS", 300)
    texts = corpus()
    train, test = texts[:250], [*texts[250:], "", "unseen words w1 W2 w3"]
    frame = lambda rows: spark.createDataFrame(list(enumerate(rows)), "id long, text string")
    model = lm.train(frame(train))
    assert len(model.pairs.keys) > 3
    got = {r.id: r for r in lm.score_texts(frame(test), model).collect()}
    for i, (n, known, base, score) in enumerate(brute(train, test)):
        assert (got[i].n_tokens, got[i].n_known) == (n, known)
        assert math.isclose(got[i].base_score, base, abs_tol=1e-6) and math.isclose(got[i].score, score, abs_tol=1e-6)
    assert sum(r.score for r in got.values()) > sum(r.base_score for r in got.values())


def brute_runs(train, test, order):
    """Scores by runs of up to ``order`` words, with dictionaries."""
    runs = {n: Counter() for n in range(2, order + 1)}
    tokens_of = lambda t: ["<s>", *t.lower().split(), "</s>"]
    for tokens in map(tokens_of, train):
        for n in runs:
            runs[n].update(tuple(tokens[i:i + n]) for i in range(len(tokens) - n + 1))
    counts = {order: runs[order], 1: Counter(r[1:] for r in runs[2])}
    for n in range(2, order):
        counts[n] = Counter(r[1:] for r in runs[n + 1])
        counts[n].update({r: c for r, c in runs[n].items() if r[0] == "<s>"})
    discounts, totals, left = {}, Counter(), Counter()
    for n, of in counts.items():
        discounts[n] = lm._discounts(np.array([0, *[sum(c == k for c in of.values()) for k in (1, 2, 3, 4)]]))
        for r, c in of.items():
            totals[r[:-1]] += c
            left[r[:-1]] += discounts[n][min(c, 3)]

    def chance(run):
        if not run:
            return 1 / (len(counts[1]) + 1)
        less = chance(run[1:])
        if run[:-1] not in totals:
            return less
        c, total = counts[len(run)][run], totals[run[:-1]]
        return (c - discounts[len(run)][min(c, 3)]) / total + left[run[:-1]] / total * less

    return [sum(math.log10(chance(tuple(tokens[max(0, i - order + 1):i + 1]))) for i in range(1, len(tokens)))
            for tokens in map(tokens_of, test)]


def test_longer_runs_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(lm, "PART_TOKENS", 300)
    texts = corpus()
    train, test = texts[:250], [*texts[250:], "", "unseen words w1 W2 w3"]
    frame = lambda rows: spark.createDataFrame(list(enumerate(rows)), "id long, text string")
    for order in (3, 4):
        got = {r.id: r.score for r in lm.score_texts(frame(test), lm.train(frame(train), order)).collect()}
        assert np.allclose([got[i] for i in range(len(test))], brute_runs(train, test, order), rtol=0, atol=1e-6)


def test_documents_are_scored_by_more_than_pairs(spark, tmp_path):
    texts = ["a x b", "c x d"] * 40
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    scores = [r.score for r in lm.document_scores(spark, str(tmp_path)).collect()]
    assert min(scores) > -0.45  # after x alone, b and d are equally likely


def test_nothing_to_learn_from(spark):
    empty = spark.createDataFrame([], "id long, text string")
    model = lm.train(empty)
    row = lm.score_texts(spark.createDataFrame([(1, None)], "id long, text string"), model).first()
    assert row.n_tokens == 1 and row.n_known == 0 and math.isfinite(row.score)
    assert lm.score_texts(empty, model).count() == 0


def test_stored_arrays_give_back_keys_and_counts(tmp_path):
    rng = np.random.default_rng(3)
    for keys in ([7], [0, 2 ** 64 - 1], rng.integers(0, 2 ** 64, 5000, np.uint64), np.append(np.arange(3000), 2 ** 60 + np.arange(40))):
        keys = np.unique(np.array(keys, np.uint64))
        counts = rng.choice([1, 2, 254, 255, 256, 2 ** 40], len(keys))
        half = [x for x in np.array_split(np.arange(len(keys)), 2) if len(x)]
        files = [lm._save(str(tmp_path), **lm._key_arrays(keys[x]), **lm._count_arrays(counts[x])) for x in half]
        arrays = lm.SortedArrays(keys[[x[0] for x in half]], files, files, np.cumsum([0, *map(len, half)]))
        assert (np.concatenate([lm._all_keys(lm._mapped(f)) for f in files]) == keys).all()
        wanted = np.unique(np.concatenate([keys, keys + np.uint64(1), rng.integers(0, 2 ** 64, 100, np.uint64)]))
        known = dict(zip(keys.tolist(), zip(counts.tolist(), range(len(keys)))))
        assert list(zip(*(x.tolist() for x in arrays.find_sorted(wanted)))) == [known.get(k, (0, lm.UNKNOWN)) for k in wanted.tolist()]
        mixed = rng.permutation(keys)
        assert (arrays.at(arrays.places(mixed)) == mixed).all()
