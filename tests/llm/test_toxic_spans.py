import random
from itertools import product

import numpy as np

from recengine.llm.toxic_spans import chain_marginals, fit, fit_toxicity, marginals, tag_toxicity


def test_marginals_equal_enumeration():
    rng = np.random.default_rng(1)
    evidence, lengths, stay = rng.random(9) * 3, np.array([3, 1, 5]), 2.5
    got, pairs = marginals(evidence, lengths, stay)
    at = 0
    for n in lengths:
        e = evidence[at:at + n]
        weights = {y: np.prod([e[i] for i in range(n) if y[i]]) * stay ** sum(a and b for a, b in zip(y, y[1:]))
                   for y in product((0, 1), repeat=int(n))}
        total = sum(weights.values())
        for i in range(n):
            assert np.isclose(got[at + i], sum(w for y, w in weights.items() if y[i]) / total)
            both = sum(w for y, w in weights.items() if i and y[i] and y[i - 1]) / total
            assert np.isclose(pairs[at + i], both)
        at += n


def test_marginals_of_whole_texts_with_little_evidence():
    rng = np.random.default_rng(2)
    for n, neutral, stay in ((1, 0.1, 3.0), (40, 1e-4, 50.0), (300, 0.02, 1.0), (300, 0.3, 0.2), (5000, 1e-5, 2000.0), (50, 2.0, 4.0)):
        for hits in (0, 1, n // 10, n):
            at = np.sort(rng.choice(n, hits, replace=False))
            odds = np.exp(rng.normal(0, 3, hits))
            whole = np.full(n, neutral)
            whole[at] = odds
            assert np.allclose(chain_marginals(at, odds, n, neutral, stay), marginals(whole, np.array([n]), stay)[0], rtol=1e-6, atol=1e-12)


def test_labelled_documents_that_share_a_line_all_count():
    """Words such as `vile` are made up for the test."""
    line = b"this line stands in all of them "
    texts = [line + b" ".join(b"w%d" % (i * 7 + k) for k in range(40)) + (b" vile" if i % 2 else b"") for i in range(80)]
    model = fit(texts, [i % 2 for i in range(80)])
    assert len(model.words) == 1


def test_held_out_documents_and_offsets(spark):
    """Words such as `vile0` are made up for the test."""
    rng = random.Random(4)
    docs, labels = [], []
    for i in range(900):
        words = [f"w{rng.randrange(300)}" for _ in range(rng.randrange(20, 200))]
        toxic = i % 6 == 0
        if toxic:
            for _ in range(rng.randrange(1, 6)):
                words.insert(rng.randrange(len(words)), f"vile{rng.randrange(5)}")
        docs.append((i, " ".join(words), 0.5))
        labels.append((i, int(toxic)))
    odd = [(1000, None, 0.1), (1001, "", 0.1), (1002, "é ñ VILE1!! ok", 0.1), (1003, "w1 " * 300_000 + "vile2", 0.1)]
    frame = spark.createDataFrame(docs + odd, "doc_id long, text string, toxicity double")
    model = fit_toxicity(frame, spark.createDataFrame(labels, "doc_id long, toxic int"), 600)
    rows = {r.doc_id: r for r in tag_toxicity(frame, model).collect()}
    assert all((rows[i].toxicity >= 0.3) == bool(t) for i, t in labels)
    assert rows[1000].toxicity == rows[1001].toxicity < 0.3
    assert [tuple(s) for s in rows[1002].toxic_spans] == [(4, 9)]
    assert [tuple(s) for s in rows[1003].toxic_spans] == [(900_000, 900_005)]


def test_no_labels(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    model = fit_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert 0 <= tag_toxicity(docs, model).first().toxicity <= 1
    assert tag_toxicity(docs.limit(0), model).count() == 0
