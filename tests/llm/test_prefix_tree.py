import random
import re
from hashlib import sha256

import pytest

from duesight.llm.prefix_tree import prefix_tree


def expected(conversations):
    """Rows by walking every conversation ({id: [(role, text)]}) in memory."""
    members, children = {}, {}
    for i, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(i)
            if d:
                children.setdefault(tuple(turns[:d - 1]), set()).add(tuple(turns[:d]))

    def own(node):
        return (len(members[node]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0

    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        below = children.get(node, ())
        leaves[node] = sum(leaves[c] for c in below) or 1
        saved[node] = own(node) + sum(saved[c] for c in below)
    return sorted((min(m), len(n), min(members[n[:-1]]) if n else None, len(m), len(children.get(n, ())), leaves[n], saved[n],
                   sha256(",".join(str(i) for i in sorted(m) if len(conversations[i]) == len(n)).encode()).hexdigest())
                  for n, m in members.items())


def rows(conversations):
    return [(i, t, role, text, "mine") for i, turns in conversations.items() for t, (role, text) in enumerate(turns)]


SCHEMA = "conv_id long, turn long, role string, text string, depth string"
RANDOM = random.Random(5)
# Made-up conversations: short random ones that share beginnings, snapshots that each add a turn, and a long one.
SHAPES = {
    "random": {i: [("user", RANDOM.choice(["a b", "b", ""])) for _ in range(RANDOM.randrange(7))] for i in range(300)},
    "snapshots": {i: [("user", f"turn {t}") for t in range(i)] for i in range(40)},
    "one long": {7: [("user", "x y")] * 5000, 9: [("user", "x y")] * 4500 + [("assistant", "x y")]},
    "copies": {i: [("user", "hi"), ("assistant", "hello there")] for i in range(-3, 9000)},
}


@pytest.mark.parametrize("shape", SHAPES)
def test_equals_a_walk_in_memory(spark, shape):
    conversations = SHAPES[shape]
    turns = spark.createDataFrame(rows(conversations), SCHEMA).repartition(5)
    members = spark.createDataFrame([(i,) for i in conversations], "conv_id long")
    assert sorted(map(tuple, prefix_tree(turns, members).collect())) == expected(conversations)


def test_nulls_and_repeated_turn_numbers(spark):
    odd = [(1, None, "user", None, ""), (1, 0, None, "b", ""), (2, 0, "", "b", ""), (2, None, "user", "", ""),
           (None, 0, "user", "lost", ""), (3, 4, "user", "s", ""), (3, 4, "user", "t", ""), (4, 4, "user", "t", ""), (4, 4, "user", "s", "")]
    got = {(r["conv_id"], r["depth"]): r["n_convs"] for r in prefix_tree(spark.createDataFrame(odd, SCHEMA)).collect()}
    assert got == {(1, 0): 4, (1, 1): 2, (1, 2): 2, (3, 1): 2, (3, 2): 2}


def test_no_conversations(spark):
    assert prefix_tree(spark.createDataFrame([], SCHEMA)).count() == 0
