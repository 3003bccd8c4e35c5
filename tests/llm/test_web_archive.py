import random
from hashlib import sha256

from recengine.llm.web_archive import archived_pages, read_archives, write_archives


def test_round_trip(spark, tmp_path):
    rng = random.Random(9)
    texts = [None, "", "é" * 40, "é" * 60, "é" * 60, "x\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\nno record\r\n\r\n" * 900,
             "".join(rng.choice("aé\r\n€") for _ in range(70_000)), "short", "short", "\x00\r\n0\r\n\r\n" * 50]
    texts += [f"page {i} " * rng.randrange(1, 4000) for i in range(60)] + ["é" * 60, "ü" * 30_000, "ü" * 30_000]
    pages = [(i, None if i % 5 == 0 else f"http://a.example/{i} x", t) for i, t in enumerate(texts)]
    spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3).write.parquet(
        f"{tmp_path}/pages.parquet")
    got = {r.page_id: r for r in archived_pages(spark, str(tmp_path)).collect()}
    first = {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        refers_to = first.setdefault(data, i) if len(data) >= 100 else i
        r = got.pop(i)
        assert r.whole and (r.payload_bytes, r.payload_digest) == (len(data), sha256(data).hexdigest())
        assert (r.record_type, r.refers_to) == (("response", None) if refers_to == i else ("revisit", refers_to))
    assert not got


def test_repeated_rows_and_empty_tables(spark, tmp_path):
    schema = "page_id long, url string, html string"
    rows = [(1, "u", "z" * 40_000)] * 2 + [(None, None, "y" * 200)]
    write_archives(spark.createDataFrame(rows, schema), f"{tmp_path}/a")
    got = sorted((r.key or 0, r.type, len(r.payload), r.whole) for r in read_archives(spark, f"{tmp_path}/a").collect())
    assert got == [(0, "response", 200, True)] + [(1, "response", 40_000, True)] * 2
    write_archives(spark.createDataFrame([], schema), f"{tmp_path}/b")
    assert read_archives(spark, f"{tmp_path}/b").count() == 0


def test_lost_segment_is_reported(spark, tmp_path):
    from recengine.llm.web_archive import _records
    parts = list(_records(1, None, b"q" * 50_000, "d", None))
    del parts[1]
    spark.createDataFrame([(p.decode(),) for p in parts], "value string").coalesce(1).write.option(
        "lineSep", "\r\n\r\n").text(f"{tmp_path}/c")
    assert [r.whole for r in read_archives(spark, f"{tmp_path}/c").collect()] == [False]
