import random
import re
import time
from hashlib import sha256

from recengine.llm.personal_data import KINDS, find_personal_data, known_formats, personal_data


def test_known_formats():
    """All addresses and numbers are made up for the test."""
    text = ("é a.b@c.example.org, 1.2.3.4 or 256.1.1.1 by 4111 1111 1111 1111 or 4111111111111112 "
            "at +1 (555) 010-9999 or +12 3 x@y")
    assert [(KINDS[k], text[s:e]) for s, k, e in known_formats(text)] == [
        ("email", "a.b@c.example.org"), ("ip", "1.2.3.4"), ("card", "4111 1111 1111 1111"),
        ("phone", "+1 (555) 010-9999")]
    assert known_formats("") == [] and known_formats("9" * 100_000 + ".1.1.1") == []


def test_addresses_equal_the_plain_patterns():
    """Made-up strings of the characters that addresses are built from."""
    rng = random.Random(3)
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
    ip = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
    for _ in range(20_000):
        text = "".join(rng.choice("a1.-_@ 2é") for _ in range(rng.randrange(30)))
        got = [(k, s, e) for s, k, e in known_formats(text) if k < 2]
        want = [(0, *m.span()) for m in email.finditer(text)]
        want += [(1, *m.span()) for m in ip.finditer(text) if all(int(p) <= 255 for p in m[0].split("."))]
        assert sorted(got) == sorted(want), text


def test_very_long_words(spark):
    """Made-up words of a million characters take seconds."""
    texts = ["9" * 1_000_000, "a" * 1_000_000, "a@" * 500_000, "1." * 500_000, "+" + "(" * 1_000_000, "x1 " * 300_000, "a" * 1_000_000 + "@b.example"]
    start = time.time()
    got = find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert time.time() - start < 120
    assert {r.id: len(r.known) for r in got if r.id in (0, 1, 2, 6)} == {0: 0, 1: 0, 2: 0, 6: 1}


def test_counts_and_digests(spark, tmp_path):
    """All addresses are made up for the test."""
    rows = [(1, "me@a.example, 1.2.3.4 and you@b.example"), (2, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in personal_data(spark, str(tmp_path)).collect()}
    spans = "email:0:12,ip:14:21,email:26:39"
    assert (got[1].n_email, got[1].n_ip, got[1].n_card, got[1].n_phone, got[1].spans) == (2, 1, 0, 0, spans)
    assert got[1].base_sha256 == sha256(spans.encode()).hexdigest()
    assert (got[2].n_email, got[2].spans, got[2].base_sha256) == (0, "", sha256(b"").hexdigest())


def test_contexts_reveal_other_identifiers(spark):
    """The account numbers are made up for the test."""
    rows = [(i, f"w{i} please call me at +1 555 010 {1000 + i} or write, w{i * 7}", "k") for i in range(60)]
    rows += [(100, "so please call me at 555-010-77777 or write soon", "k"), (101, "the total of 555-010-88888 is due", "k"),
             (102, None, "k"), (103, "", "k"), (None, "a@b.example", "k"), (100, "x", "k")]
    got = find_personal_data(spark.createDataFrame(rows, "doc_id long, text string, kind string")).collect()
    assert len(got) == len(rows)
    spans = {r.id: [tuple(s) for s in r.spans] for r in got if r.spans}
    assert spans[100] == [(21, 3, 34)]
    assert 101 not in spans and 102 not in spans and 103 not in spans
    assert spans[None] == [(0, 0, 11)]
    assert all(len(spans[i]) == 1 for i in range(60))


def test_learned_identifiers_reveal_further_contexts(spark):
    """The phone and member numbers are made up for the test."""
    rows = [f"w{i} please call me at +1 555 010 {1000 + i} or write, w{i * 7}" for i in range(60)]
    rows += [f"so please call me at 555-010-7777{i} or write soon" for i in range(8)]
    rows += [f"your member number is 555-010-7777{i} on our list" for i in range(8)]
    rows += ["your member number is 555-010-99999 on our list", "the total of 555-010-88888 is due"]
    got = find_personal_data(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")).collect()
    spans = {r.id: [tuple(s) for s in r.spans] for r in got}
    assert spans[76] == [(22, 3, 35)] and spans[77] == []


def test_empty_table(spark):
    assert find_personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0
