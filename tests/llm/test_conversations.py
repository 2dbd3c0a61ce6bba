"""The trie of conversations against one built turn by turn."""

import hashlib
import random

import pytest

from paddock.llm import conversations


def by_turns(talks):
    """Rows of the trie of {conv_id: [(role, text), ...]}."""
    nodes = {(): []}
    for i, turns in sorted(talks.items()):
        for depth in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:depth]), []).append(i)
    found = []
    for node, members in nodes.items():
        below = [other for other in nodes if other[: len(node)] == node]
        children = [other for other in below if len(other) == len(node) + 1]
        leaves = [other for other in below if not any(x[:-1] == other for x in nodes if x)]
        saved = sum((len(nodes[other]) - 1) * len(other[-1][1].split()) for other in below if other)
        ends = ",".join(str(i) for i in members if len(talks[i]) == len(node))
        parent = nodes[node[:-1]][0] if node else None
        found.append((members[0], len(node), parent, len(members), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return found


def sort_key(row):
    return row[1], row[0]


@pytest.mark.parametrize(("band", "turns", "ids"), [(16, 1000, 10_000), (5, 3, 4)])
def test_trie_of_made_up_talks(spark, monkeypatch, band, turns, ids):
    for name, value in (("BAND", band), ("TURNS", turns), ("IDS", ids)):
        monkeypatch.setattr(conversations, name, value)
    # These turns are made up for the test.
    rng = random.Random(1)
    talks = {i: [(rng.choice(["user", ""]), rng.choice(["hi", "hi there", ""])) for _ in range(rng.randint(1, 9))] for i in range(40)}
    talks |= {50: [("user", "hi")] * 20, 51: [("user", "hi")] * 19 + [("user", "bye now")], 52: []}
    rows = [(i, k or None, role or None, text or None, 7) for i, own in talks.items() for k, (role, text) in enumerate(own)]
    rng.shuffle(rows)
    table = spark.createDataFrame([*rows, (None, 0, "user", "nobody's", 7)], "conv_id long, turn long, role string, text string, node int")
    everyone = spark.createDataFrame([(i,) for i in talks], "conv_id long")
    found = [tuple(r) for r in conversations.prefix_trie(spark, table, everyone).collect()]
    assert sorted(found, key=sort_key) == sorted(by_turns(talks), key=sort_key)


def test_turns_in_one_place_are_ordered_by_role_and_text(spark):
    rows = [(1, 0, "b", "x"), (1, 0, "a", "z"), (1, 0, "a", "y"), (2, 1, "a", "y"), (2, 2, "a", "z")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    assert {(r.depth, r.n_convs) for r in conversations.prefix_trie(spark, table).collect()} == {(0, 2), (1, 2), (2, 2), (3, 1)}


def test_no_conversations(spark):
    table = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversations.prefix_trie(spark, table).collect() == []
