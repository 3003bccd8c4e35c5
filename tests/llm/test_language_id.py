import random

import numpy as np

from recengine.llm.language_id import COLUMNS, fit_languages, identify_language, kernel, ngram_presence

SCHEMA = "doc_id long, text string, lang string, lang_pred int"
SOUNDS = {"north": ["sk", "ja", "nø", "ik", "te"], "south": ["ra", "po", "que", "la", "ño"], "rare": ["zh", "ix", "uo", "mb", "wé"]}


def made_up(rng, language, words):
    """A text of invented words, built from the sounds of an invented language."""
    return " ".join("".join(rng.choice(SOUNDS[language]) for _ in range(rng.randrange(1, 4))) for _ in range(words))


def test_held_out_texts(spark):
    rng = random.Random(5)
    rows = [(i, made_up(rng, name, rng.randrange(3, 60)), name, 0)
            for i, name in enumerate(["north"] * 300 + ["south"] * 200 + ["rare"] * 12)]
    model = fit_languages(spark.createDataFrame(rows, SCHEMA), 200)
    assert model.languages == ["north", "rare", "south"]
    new = [(i, made_up(rng, name, 8), name, 0) for i, name in enumerate(list(SOUNDS) * 40)]
    got = identify_language(spark.createDataFrame(new, SCHEMA), model).collect()
    assert sum(r.lang == r.lang_pred for r in got) >= 118
    assert all(0 <= r.lang_score <= 1 for r in got)
    odd = [(1, None, None, 0), (2, "", None, 0), (3, "12 - 34!", None, 0), (4, "12 " * 400_000 + made_up(rng, "south", 9000), None, 0), (None, "sk", None, 0)]
    got = [r.lang_pred for r in identify_language(spark.createDataFrame(odd, SCHEMA), model).orderBy("doc_id").collect()]
    assert got[1:] == ["und", "und", "und", "south"] and got[0] != "und"


def test_without_languages(spark):
    docs = spark.createDataFrame([(1, "text", None, 0)], SCHEMA)
    assert fit_languages(docs) is None
    assert [(r.lang_pred, r.lang_score) for r in identify_language(docs, None).collect()] == [("und", 0.0)]
    assert identify_language(docs.limit(0), None).count() == 0


def test_kernel_counts_common_ngrams():
    texts = [b"abcab", b"xabcy", b"", "é".encode()]
    grams = [{t[i:i + n] for n in (1, 2, 3, 4) for i in range(len(t) - n + 1)} for t in texts]
    seen = np.array([ngram_presence(t) for t in texts])
    assert seen.shape[1] == COLUMNS and seen.sum(axis=1).tolist() == [len(g) for g in grams]
    want = [[len(a & b) / np.sqrt(max(len(a), 1) * max(len(b), 1)) for b in grams] for a in grams]
    assert np.allclose(kernel(seen, seen), want)


def test_blocks_leave_no_gap(monkeypatch):
    data = bytes(random.Random(1).randrange(32, 127) for _ in range(300))
    whole = ngram_presence(data)
    monkeypatch.setattr("recengine.llm.language_id.BLOCK", 37)
    assert (ngram_presence(data) == whole).all()
