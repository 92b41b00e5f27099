"""The trie of shared beginnings against one built turn by turn."""

import hashlib
import random
from collections import defaultdict

import pytest

from sojourn.llm import prefix_trie
from sojourn.llm.prefix_trie import prefix_nodes

SCHEMA = "conv_id long, turn long, role string, text string, depth string, Node string"


def brute_nodes(conversations):
    """Rows of all nodes from {conv_id: [(role, text), ...]}."""
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    def subtree(node):
        below = [subtree(c) for c in children[node]]
        saved = (len(members[node]) - 1) * (len(node[-1][1].encode()) if node else 0)
        return sum(b[0] for b in below) or 1, saved + sum(b[1] for b in below)

    rows = []
    for node, convs in members.items():
        leaves, saved = subtree(node)
        ends = sorted(c for c in convs if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        digest = hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()
        rows.append((min(convs), len(node), parent, len(convs), len(children[node]), leaves, saved, len(ends), digest))
    return sorted(rows, key=str)


def found(nodes):
    return sorted((tuple(r) for r in nodes.collect()), key=str)


@pytest.fixture(scope="module")
def conversations():
    """Chat turns made up for this test, from few words so that many conversations begin alike."""
    pick = random.Random(5)
    made = {}
    for conv in range(400):
        length = pick.choice([0, 1, 2, 3, 8])
        made[conv * 7 - 900] = [(pick.choice(["user", ""]), pick.choice(["hi", "", "né", "so"])) for _ in range(length)]
    for conv in range(5000, 5300):
        made[conv] = [("user", "hi"), ("assistant", "hello"), ("user", "x" * 3000)]
    made[9999] = [("user", "hi")] * 700
    return made


@pytest.mark.parametrize("rows", [65_536, 7])
def test_nodes_equal_a_trie_built_turn_by_turn(spark, conversations, monkeypatch, rows):
    """Also with blocks of few conversations, so that most nodes reach over several."""
    monkeypatch.setattr(prefix_trie, "BLOCK_ROWS", rows)
    turns = [
        (conv, None if i == 0 else i, role or None, text or None, "old", "old")
        for conv, said in conversations.items()
        for i, (role, text) in enumerate(said)
    ]
    random.Random(1).shuffle(turns)
    ids = spark.createDataFrame([(c,) for c in [*conversations, None]], "conv_id long")
    frame = spark.createDataFrame([*turns, (None, 1, "user", "hi", "", "")], SCHEMA).repartition(5)
    assert found(prefix_nodes(frame, ids)) == brute_nodes(conversations)


def test_repeated_rows_are_further_turns_and_ties_have_an_order(spark):
    turns = [(1, 1, "b", "x"), (1, 1, "a", "y"), (1, 1, "a", "y"), (2, 5, "a", "y"), (2, 7, "a", "y"), (2, 9, "b", "x")]
    frame = spark.createDataFrame(turns, "conv_id int, turn long, role string, text string")
    same = [("a", "y"), ("a", "y"), ("b", "x")]
    assert found(prefix_nodes(frame)) == brute_nodes({1: same, 2: same})


def test_no_conversations_have_no_nodes(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert found(prefix_nodes(empty)) == []
    only = spark.createDataFrame([(3,), (3,)], "conv_id long")
    assert found(prefix_nodes(empty, only)) == brute_nodes({3: []})
