"""The prefix trie against a plain tree, on conversations made up for the test."""

import hashlib
import random
from collections import defaultdict

import pytest

from jobtide.llm.prefix_trie import SpillingQueue, conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string, top int"


def _expected(conversations):
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv_id)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, rows = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        below = children[node]
        leaves[node] = sum(leaves[c] for c in below) or 1
        saved[node] = sum(saved[c] for c in below) + ((len(members[node]) - 1) * len(node[-1][1]) if node else 0)
        ends = ",".join(str(c) for c in sorted(members[node]) if len(conversations[c]) == len(node))
        rows.append(
            (
                min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]),
                len(below), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest(),
            )
        )
    return sorted(rows, key=str)


@pytest.fixture(scope="module")
def conversations():
    pick = random.Random(5)
    made = {i: [(pick.choice("ab"), pick.choice(["", "x", "yé🙂"])) for _ in range(pick.randint(1, 7))] for i in range(400)}
    made |= {1000 + i: [("a", "very common")] * 3 for i in range(300)} | {2000: [("a", str(i)) for i in range(500)]}
    return made | {3000: [], 3001: []}


@pytest.mark.parametrize("subtree_turns", [1, 300, 100_000])
def test_equals_a_plain_tree(spark, conversations, subtree_turns):
    rows = [(c, None if d == 0 else d, r, t or None, "clash", 1) for c, turns in conversations.items() for d, (r, t) in enumerate(turns)]
    turns = spark.createDataFrame(rows + [(None, 1, "a", "no id", None, None)], SCHEMA).repartition(5)
    ids = spark.createDataFrame([(c,) for c in (*conversations, None)], "conv_id long")
    found = conversation_trie(turns, ids, subtree_turns=subtree_turns)
    assert sorted((tuple(r) for r in found.collect()), key=str) == _expected(conversations)


def test_empty_table_has_no_nodes(spark):
    assert conversation_trie(spark.createDataFrame([], SCHEMA)).count() == 0


def test_queue_gives_back_what_it_spilled():
    pick, queue, expected = random.Random(1), SpillingQueue(most=5), defaultdict(list)
    for step in range(60):
        for _ in range(7):
            entry = (step + pick.randint(1, 4), pick.randint(0, 9))
            queue.push(entry)
            expected[entry[0]].append(entry)
        assert sorted(queue.pop_at((step,))) == sorted(expected[step])
