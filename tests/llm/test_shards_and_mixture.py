import zlib
from collections import defaultdict

from pyspark.sql import functions as F

from recengine.llm.mixture import leaf_budgets, mix_sources
from recengine.llm.shards import byte_shards


def test_shards_are_contiguous_and_even(spark):
    rows = [(i, None if i % 9 == 0 else "é" * (i * 37 % 101), "x") for i in range(500)]
    got = byte_shards(spark.createDataFrame(rows, "doc_id long, text string, size string"), 7, carry=("size",))
    assert got.columns == ["id", "size", "text_crc32", "shard", "slot", "size"]
    got = sorted(byte_shards(spark.createDataFrame(rows, "doc_id long, text string, size string"), 7).collect())
    assert [r.id for r in got] == list(range(500))
    assert [r.shard for r in got] == sorted(r.shard for r in got)
    sizes, slots = defaultdict(int), defaultdict(list)
    for r, (_, text, _) in zip(got, rows):
        data = (text or "").encode()
        assert (r.size, r.text_crc32) == (len(data) + 16, zlib.crc32(data))
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
    share = sum(sizes.values()) / 7
    assert all(abs(s - share) <= 218 for s in sizes.values())
    assert all(s == list(range(len(s))) for s in slots.values())


def test_shards_of_odd_tables(spark):
    schema = "doc_id long, text string"
    assert byte_shards(spark.createDataFrame([], schema), 3).count() == 0
    got = byte_shards(spark.createDataFrame([(None, "a"), (None, "a"), (1, None), (1, "b")], schema), 2).collect()
    assert sorted((r.shard, r.slot) for r in got) == [(0, 0), (0, 1), (1, 0), (1, 1)]


def test_shortages_go_to_siblings_first(spark):
    leaves = spark.createDataFrame(
        [("a", "x", 10), ("a", "y", 1000), ("b", "x", 1000), ("b", "z", 1000)], "d string, s string, tokens long")
    got = {(r.d, r.s): round(r.budget, 6) for r in leaf_budgets(
        leaves, ["d", "s"], {("a",): 1, ("b",): 1, ("b", "z"): 3}, 400, 1).collect()}
    assert got == {("a", "x"): 10, ("a", "y"): 190, ("b", "x"): 50, ("b", "z"): 150}
    got = {(r.d, r.s): round(r.budget, 6) for r in leaf_budgets(
        leaves.where("s <> 'y'"), ["d", "s"], {("b", "z"): 0}, 400, 2).collect()}
    assert got == {("a", "x"): 20, ("b", "x"): 380}


def test_documents_fill_their_budgets(spark):
    rows = [(i, " ".join(["w"] * (1 + i % 5)), ["en", "de", None][i % 3], "k", "k", "k", "k") for i in range(900)]
    rows += [(900, None, "en", "k", "k", "k", "k"), (901, " ", "de", "k", "k", "k", "k")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, tokens string, full string, rest string, cut string")
    got = mix_sources(docs, ["lang"], {("en",): 6, ("de",): 3, ("",): 1}, epochs=2)
    assert got.columns == [*docs.columns, "copies"]
    words = F.coalesce(F.size(F.split("text", " ")), F.lit(0)) * F.col("copies")
    used = {r.lang: r.n for r in got.where("doc_id < 900").groupBy("lang").agg(F.sum(words).alias("n")).collect()}
    total = sum(1 + i % 5 for i in range(900))
    for lang, share in (("en", .6), ("de", .3), (None, .1)):
        assert 0 <= used[lang] - total * share <= 5
    assert got.agg(F.max("copies")).first()[0] == 2
    assert {r.copies for r in got.where("doc_id >= 900").collect()} == {1}
    assert mix_sources(docs.limit(0), ["lang"], {}).count() == 0
