import hashlib
import random
from collections import defaultdict

from tessera.llm import look_up
from tessera.llm.prefix_tree import prefix_tree

SCHEMA = "conv_id long, turn int, role string, text string, a long, n int, conv string"


def _by_hand(convs):
    """Nodes of conversations {id: [(role, text)]}, walked from the longest prefixes up."""
    members = defaultdict(list)
    for conv, turns in convs.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
    key = lambda c: (c is None, c or 0)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, out = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + (len(members[node]) - 1) * (len(node[-1][1]) if node else 0)
        ends = ",".join("null" if c is None else str(c) for c in sorted(members[node], key=key) if len(convs[c]) == len(node))
        out.append((min(members[node], key=key), len(node), min(members[node[:-1]], key=key) if node else None, len(members[node]),
                    len(children[node]), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def _rows(convs):
    return [(c, t, *turn, 7, 8, "x") for c, turns in convs.items() for t, turn in enumerate(turns)]


def test_equals_a_walk_through_the_tree(spark, monkeypatch):
    monkeypatch.setattr(look_up, "COMMON_KEYS", 3)
    rng = random.Random(11)
    # Made-up turns: few different ones, so that prefixes of every length are shared.
    convs = {i: [(rng.choice(["user", "assistant"]), rng.choice(["hi", "héllo", ""])) for _ in range(rng.randint(1, 11))] for i in range(150)}
    convs |= {i: convs[3] for i in range(200, 230)} | {300: [("user", "hi")] * 60, None: convs[5], 301: [("user", "hi")] * 9}
    got = prefix_tree(spark.createDataFrame(_rows(convs), SCHEMA).repartition(4))
    assert sorted(map(tuple, got.collect()), key=str) == _by_hand(convs)


def test_conversations_without_turns_and_odd_rows(spark):
    rows = [(1, None, "user", None), (1, 2, None, "b"), (1, 2, "", "a"), (2, 0, "user", ""), (2, 0, "user", "")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    convs = {0: [], 1: [("user", ""), ("", "a"), ("", "b")], 2: [("user", ""), ("user", "")]}
    got = prefix_tree(turns, spark.createDataFrame([(0,), (1,), (0,)], "conv_id long"))
    assert sorted(map(tuple, got.collect()), key=str) == _by_hand(convs)
    assert prefix_tree(turns.limit(0)).count() == 0
    alone = prefix_tree(turns.limit(0), spark.createDataFrame([(4,)], "conv_id long")).collect()
    assert sorted(map(tuple, alone), key=str) == _by_hand({4: []})
