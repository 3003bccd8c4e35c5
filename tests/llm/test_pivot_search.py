import numpy as np

from recengine.llm import pivot_search
from recengine.llm.pivot_search import top_inner_products


def test_search_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(pivot_search, "BLOCK", 50)
    monkeypatch.setattr(pivot_search, "QUERY_BLOCK", 7)
    rng = np.random.default_rng(2)
    for scale in (3, 40, 2**27):  # many ties; few; sums beyond the exact doubles
        x = rng.integers(-scale, scale, (300, 8))
        x[10:20] = x[0]
        rows = [(i, v.tolist()) for i, v in enumerate(x)]
        df = spark.createDataFrame([*rows, (None, [1] * 8), (999, None), (998, [1, None])], "id long, vector array<long>")
        got = {}
        for r in top_inner_products(df, df.where("id % 11 = 0"), 5).collect():
            got.setdefault(r.query_id, []).append((r.rank, r.id, r.score))
        for q in range(0, 300, 11):
            best = sorted((-int(x[q] @ x[i]), i) for i in range(300) if i != q)[:5]
            assert sorted(got[q]) == [(n + 1, i, -s) for n, (s, i) in enumerate(best)]
        assert len(got) == 28


def test_few_and_no_candidates(spark):
    schema = "id long, vector array<long>"
    df = spark.createDataFrame([(1, [1, 2]), (2, [3]), (2, [])], schema)
    assert sorted(tuple(r) for r in top_inner_products(df, df.where("id = 1"), 5).collect()) == [(1, 1, 2, 3), (1, 2, 2, 0)]
    assert top_inner_products(df.limit(0), df.limit(0), 5).count() == 0
