"""The trie of conversation prefixes against one that is built turn by turn, on chat turns made up for the tests."""

import hashlib
import random
from collections import defaultdict

import pytest

from piste.llm import prefixes

SCHEMA = "conv_id long, turn long, role string, text string, name string, length int"


def plain(turns, conversations):
    talks = {c: [] for c in conversations if c is not None}
    for conv_id, turn, role, text in sorted(turns, key=lambda x: (x[1] is not None, x[1] or 0)):
        if conv_id is not None:
            talks[conv_id].append((role or "", text or ""))
    members = defaultdict(set)
    for c, talk in talks.items():
        for depth in range(len(talk) + 1):
            members[tuple(talk[:depth])].add(c)
    children, found = defaultdict(list), {}
    for node in members:
        if node:
            children[node[:-1]].append(node)
    totals = {}
    for node in sorted(members, key=len, reverse=True):
        below = [totals[child] for child in children[node]]
        saved = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        totals[node] = sum(x[0] for x in below) or 1, saved + sum(x[1] for x in below)
    for node, own in members.items():
        ends = ",".join(str(c) for c in sorted(own) if len(talks[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        found[min(own), len(node)] = (parent, len(own), len(children[node]), *totals[node], hashlib.sha256(ends.encode()).hexdigest())
    return found


def built(spark, turns, conversations):
    turns = spark.createDataFrame([(*row, "x", None) for row in turns], SCHEMA)
    named = prefixes.sequences(turns, spark.createDataFrame([(c, "y") for c in conversations], "conv_id long, nodes string"))
    rows = prefixes.prefix_trie(named).join(prefixes.endings(named), "name", "left").collect()
    none = hashlib.sha256().hexdigest()
    found = {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved, r.ids_sha256 or none) for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("longest", [1, 2, 5, 40])
def test_trie_equals_one_built_turn_by_turn(spark, longest):
    rng, turns = random.Random(longest), []
    for c in range(120):
        for turn in range(rng.randint(0, longest)):
            turns.append((c, turn or None, rng.choice(["user", None]), "é" * 9 if rng.random() < 0.8 else rng.choice(["b", "", None])))
    turns.append((None, 1, "user", "without a conversation"))
    conversations = [*range(125), None, 3, 3]
    assert built(spark, turns, conversations) == plain(turns, conversations)


def test_no_conversations_and_no_turns(spark):
    assert built(spark, [], []) == {}
    assert built(spark, [], [7, 5]) == plain([], [7, 5])


def test_one_long_conversation_and_its_copies(spark):
    text = "long " * 100_000
    turns = [(c, turn, "user", text if turn == 2 else str(turn)) for c in range(12) for turn in range(300 if c < 9 else 5)]
    assert built(spark, turns, range(12)) == plain(turns, range(12))
