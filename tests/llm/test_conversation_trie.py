import hashlib
import random
import re
from collections import defaultdict

import pytest

from recengine.llm.conversation_trie import prefix_trie

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def brute_force(conversations):
    """Every prefix of every conversation, with its members listed in full."""
    members, children, leaves, saved = defaultdict(list), defaultdict(int), defaultdict(int), defaultdict(int)
    for conv in sorted(conversations):
        for depth in range(len(conversations[conv]) + 1):
            members[tuple(conversations[conv][:depth])].append(conv)
    for path in members:
        if path:
            children[path[:-1]] += 1
    for path, convs in members.items():
        words = len(WORD.findall(path[-1][1])) if path else 0
        for depth in range(len(path) + 1):
            leaves[path[:depth]] += path not in children
            saved[path[:depth]] += (len(convs) - 1) * words
    return {(convs[0], len(path), members[path[:-1]][0] if path else None, len(convs), children.get(path, 0),
             leaves[path], saved[path], hashlib.sha256(",".join(
                 str(c) for c in convs if len(conversations[c]) == len(path)).encode()).hexdigest())
            for path, convs in members.items()}


@pytest.mark.parametrize("block", [1, 3, 4])
def test_equals_brute_force(spark, block):
    """The turns are made up for the test: few different ones, so that openings repeat."""
    rng = random.Random(block)
    said = [("user", "a b"), ("user", "c"), ("assistant", ""), ("assistant", "d\te\nf")]
    conversations = {c * 7: [rng.choice(said[:rng.randrange(1, 5)]) for _ in range(rng.choice([0, 1, 2, 3, 5, 9, 14]))]
                     for c in range(-3, 120)}
    conversations |= {2_000_000 + c: conversations[7 * 100] for c in range(0, 200_000, 9_000)}  # copies with distant ids
    rows = [(c, t, role or None, text or None, "x") for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    got = prefix_trie(spark.createDataFrame(rows, SCHEMA), ids, block).collect()
    assert len(got) == len(set(got))
    assert {tuple(r) for r in got} == brute_force(conversations)


def test_odd_rows(spark):
    """Made-up turns: null ids are left out, a null turn comes first, repeated rows
    are turns of their own, equal turns are ordered by role, a long text counts whole."""
    rows = [(None, 0, "user", "lost", ""), (1, 0, "user", "b", ""), (1, None, "user", "a", ""), (1, 0, "user", "b", ""),
            (2, 5, "user", "x " * 300_000, ""), (2, 5, "assistant", None, "")]
    got = {tuple(r) for r in prefix_trie(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == brute_force({1: [("user", "a"), ("user", "b"), ("user", "b")], 2: [("assistant", ""), ("user", "x " * 300_000)]})
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
