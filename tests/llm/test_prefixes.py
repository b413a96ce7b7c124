"""The tree of shared openings, against one built turn by turn."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from bankpulse.llm.prefixes import prefix_tree

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_tree(conversations):
    """Nodes as prefix_tree gives them, from {id: [(role, text), ...]}."""
    members = defaultdict(list)
    for own_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(own_id)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    sums = {}
    for node in sorted(members, key=len, reverse=True):
        saved = (len(members[node]) - 1) * len(WORD.findall(node[-1][1])) if node else 0
        leaves = sum(sums[child][0] for child in children[node]) or 1
        sums[node] = leaves, saved + sum(sums[child][1] for child in children[node])
    rows = []
    for node, own in members.items():
        ends = ",".join(str(own_id) for own_id in own if len(conversations[own_id]) == len(node))
        above = members[node[:-1]][0] if node else None
        rows.append((own[0], len(node), above, len(own), len(children[node]), *sums[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def made_up_conversations(seed):
    """Invented chats: random walks over few turns, one opening in a third of them, copies, long tails and nested beginnings."""
    rng = random.Random(seed)
    turn = lambda: (rng.choice(["user", "bot", ""]), rng.choice(["yes", "no \t thanks", "", "a b c", "see you"]))
    opening = [("system", "be kind and brief"), turn()]
    chats = {i: [turn() for _ in range(rng.randint(0, 5))] for i in range(60)}
    chats |= {i: opening + [turn() for _ in range(rng.randint(0, 4))] for i in range(60, 100)}
    chats |= dict.fromkeys(range(1000, 1040), [("user", "same"), ("bot", "again")])
    long = [("user", f"turn {i}") for i in range(120)]
    chats |= {-5: long, 300: long[:90] + [turn()], 301: long}
    chats |= {400 + i: long[:5] + [("bot", str(k)) for k in range(i)] for i in range(6)}
    return chats


@pytest.mark.parametrize("seed", [1, 2])
def test_nodes(spark, seed):
    chats = made_up_conversations(seed)
    rows = [(own_id, place or None, role or None, text or None, 1, "x") for own_id, turns in chats.items() for place, (role, text) in enumerate(turns)]
    rows += [(None, 1, "user", "lost", 1, "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, depth int, path string").repartition(5)
    known = spark.createDataFrame([(own_id,) for own_id in chats], "conv_id long")
    assert sorted(map(tuple, prefix_tree(turns, known).collect()), key=str) == plain_tree(chats)
    assert sorted(map(tuple, prefix_tree(turns).collect()), key=str) == plain_tree({own_id: x for own_id, x in chats.items() if x})
    assert prefix_tree(turns.where("false")).count() == 0


def test_digests_reach_over_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        chats = dict.fromkeys(range(100), [("user", "hi")])
        turns = spark.createDataFrame([(own_id, 0, "user", "hi") for own_id in chats], "conv_id long, turn int, role string, text string")
        assert sorted(map(tuple, prefix_tree(turns).collect()), key=str) == plain_tree(chats)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
