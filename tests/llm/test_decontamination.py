import random

import numpy as np

from recengine.llm.decontamination import common_subsequence, find_leaks


def test_copies_and_paraphrases_are_found(spark):
    rng = random.Random(11)
    common = ["the", "of", "and", "to", "a"]
    text = lambda n: [rng.choice(common) if rng.random() < .4 else f"w{rng.randrange(3000)}" for _ in range(n)]
    items = [text(rng.randrange(15, 60)) for _ in range(30)]
    docs, truth = [], set()
    for i in range(400):
        words = text(rng.randrange(5, 400))
        if i % 8 == 0:
            n = rng.randrange(30)
            leak = list(items[n])
            if i % 16 == 0:  # a paraphrase: every sixth word replaced, another one put in
                leak[::6] = ["other"] * len(leak[::6])
                leak.insert(len(leak) // 2, "new")
            at = rng.randrange(len(words))
            words[at:at] = leak
            truth.add((i, n))
        docs.append((i, " ".join(words).capitalize() + ".", "k"))
    docs += [(1000, None, "k"), (1001, "", "k"), (None, " ".join(items[0]), "k")]
    benchmark = [(n, " ".join(w)) for n, w in enumerate(items)] + [(77, None), (78, ""), (None, "x")]
    frame = spark.createDataFrame(docs, "doc_id long, text string, item_id string")
    got = find_leaks(frame, spark.createDataFrame(benchmark, "item_id long, text string")).collect()
    assert {(r.id, r.item_id) for r in got} == truth
    assert all(r.end_word - r.first_word >= len(items[r.item_id]) * .6 for r in got)


def test_paraphrases_without_the_rarest_words_are_found(spark):
    rng = random.Random(5)
    text = lambda n: [f"w{rng.randrange(300)}" for _ in range(n)]
    docs, items = [text(200) for _ in range(100)], []
    for n in range(20):
        item = text(30)
        item[1:24:3] = [f"rare{n}x{k}" for k in range(8)]
        items.append((n, " ".join(item)))
        item[1:24:3] = [f"other{n}x{k}" for k in range(8)]
        docs[n][60:60] = item
    frame = spark.createDataFrame([(i, " ".join(d)) for i, d in enumerate(docs)], "doc_id long, text string")
    got = find_leaks(frame, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.id, r.item_id) for r in got} == {(n, n) for n in range(20)}


def test_copies_of_long_items_are_found(spark):
    rng = random.Random(7)
    text = lambda n: [f"w{rng.randrange(3000)}" for _ in range(n)]
    items = [text(190) for _ in range(40)]
    docs = [(n, " ".join(text(150) + item + text(150))) for n, item in enumerate(items)]
    benchmark = spark.createDataFrame([(n, " ".join(item)) for n, item in enumerate(items)], "item_id long, text string")
    got = find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), benchmark).collect()
    assert {(r.id, r.item_id) for r in got} == {(n, n) for n in range(40)}


def test_common_subsequence():
    a = lambda s: np.array([ord(c) for c in s])
    assert common_subsequence(a("abcbdab"), a("bdcaba")) == 4
    assert common_subsequence(a(""), a("x")) == 0


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([], "item_id long, text string")
    assert find_leaks(docs, items).count() == 0
    assert find_leaks(docs, spark.createDataFrame([(1, "a b")], "item_id long, text string")).count() == 0
