import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from recengine.llm import token_alignment
from recengine.llm.token_alignment import align_tokens, common_ends, link_counts, load_encoder, with_link_counts

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
ODD = [None, "", " ", "  two  spaces ", "one\n\ntwo\t three", "naïve Größe 東京 🙂🙂", "x<|endoftext|>y <s>", "lower ▁ bar",
       "a" * 5000, "ab cd " * 20_000, "\u0000 nul", "same words", "same words"]


@pytest.fixture(scope="module")
def by_hand():
    """Ids and bytes by the tokenizers' own libraries."""
    one = Tokenizer.from_file(FILES[0])
    one.encode_special_tokens = True
    other = sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    pieces = [load_encoder(open(path, "rb").read()) for path in FILES]
    pieces = [[bytes(e.bytes[s:s + n]) for s, n in zip(e.starts, e.lengths)] for e in pieces]

    def encode(text):
        return [[(i, p[i]) for i in ids] for ids, p in zip(
            (one.encode(" " + text, add_special_tokens=False).ids, other.encode(text)), pieces)]
    return encode


def groups_of(text, encode):
    """Groups of a text by comparing sets of offsets."""
    tokens = encode(text or "")
    if not text or any(b"".join(p for _, p in side) != b" " + text.encode() for side in tokens):
        return [], (0, 0)
    ends = [np.cumsum([len(p) for _, p in side]).tolist() for side in tokens]
    common, groups, last = sorted(set(ends[0]) & set(ends[1])), [], 0
    for end in common:
        groups.append([[i for (i, _), e in zip(side, of) if last < e <= end] for side, of in zip(tokens, ends)])
        last = end
    return groups, tuple(map(len, tokens))


@pytest.mark.parametrize("most", [token_alignment.SLICE, 40])
def test_equals_own_libraries_and_sets(spark, by_hand, monkeypatch, most):
    monkeypatch.setattr(token_alignment, "SLICE", most)
    rng = random.Random(2)
    texts = ODD[:8] + ODD[10:] + [" ".join("".join(rng.choice("aeinrst.,1") for _ in range(rng.randrange(1, 9))) for _ in range(40)) for _ in range(30)]
    want = [groups_of(t, by_hand) for t in texts]
    counts = Counter((g[0][-1], g[1][-1]) for groups, _ in want for g in groups)
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, groups string")
    aligned = align_tokens(docs, *FILES)
    assert {(r.pair // 32000, r.pair % 32000): r.n for r in link_counts(aligned).collect()} == counts
    got = {r.doc_id: r for r in with_link_counts(aligned, 32000).collect()}
    for i, (groups, sizes) in enumerate(want):
        links = [(g[0][-1], g[1][-1]) for g in groups]
        assert got[i].groups == ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        assert (got[i].n_a, got[i].n_b, got[i].n_groups, got[i].n_links) == (*sizes, len(groups), len(links))
        assert got[i].count_sum == sum(counts[p] for p in links)
        assert got[i].n_best == sum(counts[p] == best[p[1]] for p in links)


def test_long_texts_and_no_rows(spark, by_hand):
    docs = spark.createDataFrame([(t,) for t in ODD[8:10]], "text string")
    for row, text in zip(align_tokens(docs, *FILES).collect(), ODD[8:10]):
        ids = by_hand(text)
        assert (row.n_a, row.n_b) == tuple(map(len, ids)) and row.n_groups == row.groups.count("|")
    assert with_link_counts(align_tokens(docs.limit(0), *FILES), 32000).count() == 0


def test_common_ends():
    rng = np.random.default_rng(3)
    for density in (0.02, 0.5, 0.95, 1.0):
        for size in (1, 2, 50, 700):
            a, b = (np.append(np.flatnonzero(rng.random(size) < density), size) for _ in range(2))
            in_a, in_b = common_ends(a, b)
            assert a[in_a].tolist() == b[in_b].tolist() == np.intersect1d(a, b).tolist()
