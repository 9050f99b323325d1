"""The prefix trie against one built turn by turn."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from jobsight.llm.conversation_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, node string, depth int"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def trie_by_hand(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members = defaultdict(list)
    for c, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(c)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, convs in members.items():
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += children[node] == 0
            saved[node[:depth]] += (len(convs) - 1) * words
    rows = []
    for node, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        rows.append((min(convs), len(node), parent, len(convs), children[node], leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=lambda r: r[:2])


@pytest.mark.parametrize("block_turns", [1, 4, 100])
def test_equals_trie_by_hand(spark, block_turns):
    """Made-up conversations that part at every place: within blocks, at their ends, and not at all."""
    draw = random.Random(8)
    said = [("user", "a b c"), ("assistant", "a b c"), ("", "x\ty\n"), ("a", "1:b"), ("a1", ":b")]
    conversations = {c: [draw.choice(said) for _ in range(draw.randrange(12))] for c in range(-3, 120)}
    base = [draw.choice(said) for _ in range(9)]
    conversations |= {c: base[: draw.choice([4, 8, 9])] for c in range(200, 260)}
    conversations |= {300: base * 40, 301: base * 40, 302: [], 303: [("", "")]}
    rows = [(c, i, role or None, text or None, "clash", 1) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    rows.append((None, 1, "user", "no id", None, None))
    draw.shuffle(rows)
    turns = spark.createDataFrame(rows, SCHEMA)
    ids = spark.createDataFrame([(c, "x") for c in conversations], "conv_id long, turn string")
    got = prefix_trie(turns, ids, block_turns)
    assert got.columns == COLUMNS
    assert sorted(map(tuple, got.collect()), key=lambda r: r[:2]) == trie_by_hand(conversations)


def test_null_turns_repeats_and_nothing(spark):
    rows = [(1, None, "user", "first"), (1, 0, "user", "then"), (1, 0, "user", "then"), (2, 5, "user", "first")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    want = trie_by_hand({1: [("user", "first"), ("user", "then"), ("user", "then")], 2: [("user", "first")]})
    assert sorted(map(tuple, prefix_trie(turns).collect()), key=lambda r: r[:2]) == want
    assert prefix_trie(turns.limit(0)).count() == 0
