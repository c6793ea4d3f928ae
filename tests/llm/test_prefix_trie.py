"""The conversation trie against one built in plain Python. All turns are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from epitrend.llm.prefix_trie import build_trie

TURNS = "conv_id long, turn long, role string, text string"


def plain_trie(conversations):
    """Rows of the trie of ``{id: [(role, text), ...]}``."""
    members = defaultdict(list)
    for key, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(key)
    rows = []
    for path, held in members.items():
        below = [p for p in members if p[: len(path)] == path]
        ends = ",".join(str(k) for k in sorted(held) if len(conversations[k]) == len(path))
        rows.append((
            min(held), len(path), min(members[path[:-1]]) if path else None, len(held),
            sum(len(p) == len(path) + 1 for p in below),
            sum(not any(q[:-1] == p and q for q in below) for p in below),
            sum((len(members[p]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", p[-1][1])) for p in below if p),
            hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return sorted(rows, key=str)


@pytest.mark.parametrize("shard_bytes", [200, 3000, 1 << 24])
def test_trie_equals_the_plain_one(spark, shard_bytes):
    random.seed(shard_bytes)
    conversations = {}
    for key in range(150):
        again = random.choice(list(conversations.values())) if key % 3 else []
        new = [(random.choice("ua"), random.choice(["a b", "c", "", "é  f g"])) for _ in range(random.randrange(5))]
        conversations[key * 7] = again[: random.randrange(9)] + new
    for key in range(2000, 2060):  # one conversation many times over
        conversations[key] = [("u", "same words"), ("a", "same answer here")]
    rows = [(k, n, *turn) for k, turns in conversations.items() for n, turn in enumerate(turns)]
    random.shuffle(rows)
    ids = spark.createDataFrame([(k,) for k in conversations], "conv_id long")
    trie = build_trie(spark, spark.createDataFrame(rows, TURNS), ids, shard_bytes=shard_bytes)
    assert sorted((tuple(r) for r in trie.collect()), key=str) == plain_trie(conversations)


def test_odd_turns(spark):
    rows = [(1, None, None, "x y"), (1, 1, "u", None), (2, 0, "", "x y"), (2, 0, "", "x y"), (None, 1, "u", "lost")]
    turns = spark.createDataFrame(rows, TURNS).selectExpr("*", "'other' AS path", "1 AS depth")
    want = plain_trie({1: [("", "x y"), ("u", "")], 2: [("", "x y"), ("", "x y")]})
    assert sorted((tuple(r) for r in build_trie(spark, turns).collect()), key=str) == want
    assert build_trie(spark, turns.limit(0)).count() == 0
