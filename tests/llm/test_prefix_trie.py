"""The conversation trie against a plain one built from tuples. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from gridspark.llm import prefix_trie

TURNS = "conv_id long, turn long, role string, text string"


def plain_trie(conversations):
    """{(smallest member, depth): the other columns} for {id: [(role, text), ...]}."""
    members = defaultdict(list)
    for conv, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    found = {}
    for path, convs in members.items():
        below = [p for p in members if p[: len(path)] == path]
        ends = [c for c in convs if len(conversations[c]) == len(path)]
        found[convs[0], len(path)] = (
            members[path[:-1]][0] if path else None, len(convs), sum(len(p) == len(path) + 1 for p in below),
            sum(not any(len(q) == len(p) + 1 and q[:-1] == p for q in below) for p in below),
            sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p),
            hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest() if ends else None,
        )
    return found


def nodes_of(trie):
    rows = trie.nodes.join(prefix_trie.end_digests(trie.ends), ["conv_id", "depth"], "left").collect()
    found = {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_bytes, r.ends_sha256) for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.fixture(params=[3, 4096])
def shard_ids(request, monkeypatch):
    monkeypatch.setattr(prefix_trie, "SHARD_IDS", request.param)


def test_random_conversations(spark, shard_ids):
    rng = random.Random(5)
    said = [("user", "hé"), ("user", ""), ("", "user"), ("assistant", "ok then")]
    conversations = {i * 2: [rng.choice(said) for _ in range(rng.randrange(6))] for i in range(60)}
    rows = [(c, t, *turn) for c, turns in conversations.items() for t, turn in enumerate(turns)]
    rng.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    assert nodes_of(prefix_trie.prefix_trie(spark.createDataFrame(rows, TURNS), ids)) == plain_trie(conversations)


def test_odd_rows(spark):
    rows = [(7, None, "user", "a"), (7, 0, None, None), (7, 1, "user", "b"), (7, 1, "user", "b"), (None, 0, "user", "a"),
            (9, 3, "user", "a"), (9, 4, "", ""), (-5, 1, "user", "a")]
    turns = spark.createDataFrame(rows, TURNS).selectExpr("*", "1 AS shard", "'x' AS digest", "2 AS depth")
    a, b, empty = ("user", "a"), ("user", "b"), ("", "")
    assert nodes_of(prefix_trie.prefix_trie(turns)) == plain_trie({7: [a, empty, b, b], 9: [a, empty], -5: [a]})


def test_long_conversations(spark):
    turns = spark.range(6000).selectExpr("id % 2 AS conv_id", "id AS turn", "'user' AS role", "string(id DIV 2) AS text")
    found = nodes_of(prefix_trie.prefix_trie(turns))
    assert len(found) == 3001 and found[0, 0][1:5] == (2, 1, 1, sum(len(str(i)) for i in range(3000)))


def test_empty_table(spark):
    assert nodes_of(prefix_trie.prefix_trie(spark.createDataFrame([], TURNS))) == {}
