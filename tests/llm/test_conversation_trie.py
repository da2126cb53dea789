"""The conversation trie against listing every prefix."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from tillroll.llm import conversation_trie

TURNS = "conv_id long, turn long, role string, text string, head string"


def brute_force(conversations):
    """All nodes as the report's rows, from each conversation's list of (role, text)."""
    members = defaultdict(set)
    for i, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].add(i)
    found = []
    for node, ids in members.items():
        below = [m for m in members if m[:len(node)] == node]
        children = [m for m in below if len(m) == len(node) + 1]
        leaves = [m for m in below if not any(o[:len(m)] == m and len(o) > len(m) for o in below)]
        saved = sum((len(members[m]) - 1) * len(m[-1][1].encode()) for m in below if m)
        ends = sorted(i for i in ids if len(conversations[i]) == len(node))
        found.append((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), len(children), len(leaves),
                      saved, sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return sorted(found, key=str)


@pytest.fixture(scope="module")
def made():
    """Invented chats from few phrases, so that many begin alike; some are equal, one is long, some have no turns."""
    pick = random.Random(4)
    chats = {i: [(pick.choice(["user", ""]), pick.choice(["hé", "ja", "", "no no"])) for _ in range(pick.choice([0, 1, 2, 4, 6]))]
             for i in range(150)}
    chats |= {i: chats[7] + [("user", "same")] * 3 for i in range(200, 230)}
    chats[300] = [("user", str(k)) for k in range(40)]
    return chats


@pytest.mark.parametrize("container", [20_000, 5])
def test_nodes_equal_brute_force(spark, made, monkeypatch, container):
    monkeypatch.setattr(conversation_trie, "CONTAINER", container)
    rows = [(i, k if k else None, role or None, text or None, "clash") for i, chat in made.items()
            for k, (role, text) in enumerate(chat)]
    rows.append((None, 1, "user", "without a conversation", ""))
    ids = spark.createDataFrame([(i,) for i in made], "conv_id long")
    found = conversation_trie.trie_report(spark.createDataFrame(rows, TURNS), ids).collect()
    assert sorted(map(tuple, found), key=str) == brute_force(made)


def test_repeated_rows_are_repeated_turns(spark):
    rows = [(1, 0, "user", "a", ""), (1, 0, "user", "a", ""), (2, 0, "user", "a", "")]
    found = conversation_trie.trie_report(spark.createDataFrame(rows, TURNS)).collect()
    assert sorted((r.depth, r.conv_id, r.n_convs) for r in found) == [(0, 1, 2), (1, 1, 2), (2, 1, 1)]
    assert conversation_trie.trie_report(spark.createDataFrame([], TURNS)).count() == 0
