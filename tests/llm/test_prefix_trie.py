"""The trie of conversations against a plain one; the chat turns are made up for the tests."""

import random
from collections import defaultdict
from hashlib import md5, sha256

import pytest
from support import folder
from tidewater.llm import prefix_trie as module
from tidewater.llm.prefix_trie import choose_splitters, prefix_trie
from tidewater.sources.tables import read_table

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes", "ends_sha256"]
SCHEMA = "conv_id long, turn int, role string, text string"


def plain_trie(conversations):
    """Rows of every beginning of ``{id: [(role, text), ...]}``."""
    members = defaultdict(list)
    for number, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(number)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    def below(node):
        leaves, saved = 0, (len(members[node]) - 1) * (len(node[-1][1].encode()) if node else 0)
        for child in children[node]:
            own = sums[child]
            leaves, saved = leaves + own[0], saved + own[1]
        return leaves or 1, saved

    sums = {}
    for node in sorted(members, key=len, reverse=True):
        sums[node] = below(node)
    return {(min(own), len(node), min(members[node[:-1]]) if node else None, len(own), len(children[node]), *sums[node],
             sha256(",".join(map(str, sorted(i for i in own if len(conversations[i]) == len(node)))).encode()).hexdigest())
            for node, own in members.items()}


def check(spark, conversations, shards):
    rows = [(i, at, *turn) for i, turns in conversations.items() for at, turn in enumerate(turns)]
    random.Random(1).shuffle(rows)
    ids = spark.createDataFrame([(i,) for i in conversations], "conv_id long")
    got = prefix_trie(spark.createDataFrame(rows, SCHEMA), ids, shards=shards).select(*COLUMNS).collect()
    assert len(got) == len(set(got))
    assert {tuple(r) for r in got} == plain_trie(conversations)


@pytest.mark.parametrize("shards", [1, 3, 40])
def test_shared_beginnings(spark, monkeypatch, shards):
    monkeypatch.setattr(module, "ENDS_AT_ONCE", 7)
    rng = random.Random(shards)
    conversations = {i: [(rng.choice(["user", "assistant"]), rng.choice(["a", "é", "long text", ""])) for _ in range(rng.randrange(5))]
                     for i in range(-20, 200)}
    conversations |= {i: [("user", "hot"), ("assistant", "reply"), ("user", "bye")] for i in range(300, 420)}
    conversations |= {i: [("user", "hot")] * 60 for i in range(500, 530)}
    check(spark, conversations, shards)


def test_small_tables(spark):
    check(spark, {}, 3)
    check(spark, {7: []}, 3)
    check(spark, {7: [("user", "a")]}, 3)


def test_given_conversations(spark):
    table = read_table(spark, folder("odd"), "conversations")
    conversations = defaultdict(list)
    for r in table.collect():
        role, text = r.role or "", r.text or ""
        digest = md5(f"{len(role)}:{role}{text}".encode()).hexdigest()
        conversations[r.conv_id].append((-1 if r.turn is None else r.turn, digest, role, text))
    plain = plain_trie({i: [turn[2:] for turn in sorted(turns)] for i, turns in conversations.items()})
    assert {tuple(r) for r in prefix_trie(table, shards=5).select(*COLUMNS).collect()} == plain


def test_odd_rows(spark):
    rows = [(1, None, None, "first"), (1, 2, "user", None), (1, 2, "user", None), (2, None, "", "first"), (2, 0, "user", ""), (None, 0, "user", "x")]
    odd = spark.createDataFrame([(*r, "z") for r in rows], SCHEMA + ", node string")
    got = {(r.conv_id, r.depth, r.n_convs) for r in prefix_trie(odd).collect()}
    assert got == {(1, 0, 2), (1, 1, 2), (1, 2, 2), (1, 3, 1)}


def test_splitters_are_short():
    turn = [f"{i:040d}" for i in range(10)]
    sample = [(turn[1] + turn[2] * 5, 4), (turn[1] + turn[3] * 5, 1), (turn[5] * 3, 2), (turn[5] * 3, 9)]
    assert choose_splitters(sample, 100) == [(turn[1] + turn[3], module.LEAST), (turn[5], module.LEAST), (turn[5] * 3, 9)]
    assert choose_splitters(sample, 1) == choose_splitters([], 5) == []
