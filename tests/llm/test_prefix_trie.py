"""The conversation trie against a plain dictionary of beginnings; all chats are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np

from probe_analytics.llm import prefix_trie as trie
from probe_analytics.llm.prefix_trie import prefix_trie, slots_of

SCHEMA = "conv_id bigint, turn bigint, role string, text string, node string, depth int"


def by_hand(talks: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members: dict[tuple, list[int]] = {}
    for i, turns in talks.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(i)
    found = set()
    for top, ids in members.items():
        below = [k for k in members if k[: len(top)] == top]
        leaves = sum(not any(len(o) == len(k) + 1 and o[:-1] == k for o in below) for k in below)
        saved = sum((len(members[k]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", k[-1][1])) for k in below if k)
        ends = ",".join(str(i) for i in sorted(ids) if len(talks[i]) == len(top))
        children = sum(len(k) == len(top) + 1 for k in below)
        found.add((min(ids), len(top), min(members[top[:-1]]) if top else None, len(ids), children, leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return found


def test_all_beginnings(spark, monkeypatch):
    monkeypatch.setattr(trie, "SHARD_TURNS", 20)
    pick = random.Random(4)
    talks = {i: [(pick.choice(["user", "", "bot"]), pick.choice(["", "hello", "how are\tyou", "é "])) for _ in range(pick.choice([1, 2, 2, 3, 60]))] for i in range(5, 60)}
    talks |= {i: [("user", "hello"), ("bot", "hi there")] for i in range(100, 160)}  # one common conversation
    rows = [(i, 10 * n if n else None, role or None, text or None, "x", 0) for i, turns in talks.items() for n, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, 1, "user", "lost", "x", 0)], SCHEMA).repartition(5)
    silent = spark.createDataFrame([(7,), (3,), (None,)], "conv_id bigint")
    found = [tuple(r) for r in prefix_trie(turns, silent).collect()]
    assert len(found) == len(set(found)) and set(found) == by_hand(talks | {3: []})


def test_no_conversations(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).collect() == []


def test_slots_are_minimal_and_never_shared():
    keys = np.random.default_rng(1).integers(0, 40, (5000, 2), np.uint64)
    slots, n = slots_of(keys)
    pairs = {(*map(int, key), int(slot)) for key, slot in zip(keys, slots)}
    assert n == len(pairs) == len({p[:2] for p in pairs}) and {p[2] for p in pairs} == set(range(n))
