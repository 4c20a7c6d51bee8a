"""The prefix trie against a dictionary of all prefixes, on made-up chat turns."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from phenoforge.llm import prefix_trie as trie

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def brute_force(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    out = []
    for prefix, ids in members.items():
        below = [p for p in members if p[: len(prefix)] == prefix]
        children = {p[:-1] for p in members if p}
        saved = sum((len(members[p]) - 1) * len(re.findall(trie.WORD, p[-1][1])) for p in below if p)
        parent = min(members[prefix[:-1]]) if prefix else None
        ended = sorted(c for c in ids if len(conversations[c]) == len(prefix))
        n_children = sum(len(p) == len(prefix) + 1 for p in below)
        digest = hashlib.sha256(",".join(map(str, ended)).encode()).hexdigest()
        out.append((min(ids), len(prefix), parent, len(ids), n_children, sum(p not in children for p in below), saved, digest))
    return sorted(out, key=lambda r: r[:2])


@pytest.mark.parametrize("busy, in_memory", [(1000, 200_000), (3, 2)])
def test_trie_equals_brute_force(spark, monkeypatch, busy, in_memory):
    monkeypatch.setattr(trie, "BUSY_CONVERSATIONS", busy)
    rng = random.Random(3)
    conversations = {
        7 * c: [(rng.choice(["user", "bot", ""]), rng.choice(["", "hi there", "hello", " a\tb  c "])) for _ in range(rng.randint(0, 4))] for c in range(60)
    }
    conversations |= {1000 + k: [("user", "same"), ("bot", "words here")] for k in range(40)}
    conversations[5] = [("user", str(k % 7)) for k in range(300)]  # spreads over several partitions
    conversations[6] = conversations[5][:250]
    rows = [(c, None if k == 0 else k, role or None, text or None, b"n") for c, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "lost", b"n")], "conv_id long, turn long, role string, text string, node binary")
    named = spark.createDataFrame([(c,) for c in [*conversations, 0, 7]], "conv_id long")
    found = trie.with_end_digests(*trie.prefix_trie(turns, named, in_memory)).select(COLUMNS).collect()
    assert sorted(map(tuple, found), key=lambda r: r[:2]) == brute_force(conversations)


def test_trie_of_nothing_and_of_repeated_rows(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert trie.with_end_digests(*trie.prefix_trie(empty)).count() == 0
    twice = spark.createDataFrame([(1, 1, "user", "a b")] * 2, empty.schema)
    found = trie.with_end_digests(*trie.prefix_trie(twice)).select(COLUMNS).collect()
    assert sorted(map(tuple, found), key=lambda r: r[:2]) == brute_force({1: [("user", "a b")] * 2})


def test_queue_returns_everything_in_order_from_memory_and_disk():
    queue = trie.SpillingQueue(in_memory=5)
    items = [(k % 10, k) for k in range(100)]
    random.Random(1).shuffle(items)
    for item in items:
        queue.push(item)
    assert [i for k in range(10) for i in queue.pop_all((k,))] == sorted(items)
