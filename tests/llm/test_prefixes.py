"""The prefix tree against brute force.  All conversations are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import pytest

from skein.llm import prefixes


def brute_force_tree(turns: dict[int, list[tuple]]) -> list[tuple]:
    members: dict[tuple, set] = {}
    for c, said in turns.items():
        for depth in range(len(said) + 1):
            members.setdefault(tuple(said[:depth]), set()).add(c)
    out, leaves, saved = [], {}, {}
    for node in sorted(members, key=len, reverse=True):
        below = [n for n in members if n and n[:-1] == node]
        leaves[node] = sum(leaves[n] for n in below) or 1
        saved[node] = sum(saved[n] for n in below) + (len(members[node]) - 1) * (len(node[-1][1].split()) if node else 0)
        ends = ",".join(map(str, sorted(c for c in members[node] if len(turns[c]) == len(node))))
        out.append((len(node), min(members[node]), min(members[node[:-1]]) if node else None, len(members[node]),
                    len(below), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=repr)


@pytest.mark.parametrize("part_bytes", [1 << 20, 700])
def test_tree_matches_brute_force(spark, part_bytes):
    rng = random.Random(4)
    turns = {c: [("user" if d % 2 == 0 else "bot", " ".join(["yes"] * rng.randint(0, 2))) for d in range(rng.randint(1, 5))]
             for c in range(0, 900, 3)}
    turns |= {c: [("user", "the same"), ("bot", "in all of these")] for c in range(1, 900, 3)}  # spans several parts
    turns[1000] = [("user", f"turn {i}") for i in range(400)]
    turns |= {2000 + i: [("user", f"opening {i}")] for i in range(60)}  # more children than small nodes hold
    turns |= {3000 + i: [("user", f"opening {i}")] for i in range(300)}
    rows = [(c, i, *t, "x") for c, said in turns.items() for i, t in enumerate(said)]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, part string")
    out = prefixes.prefix_report(prefixes.conversation_paths(table), part_bytes)
    got = out.select("depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
    assert sorted((tuple(r) for r in got.collect()), key=repr) == brute_force_tree(turns)


def test_odd_conversations(spark):
    table = spark.createDataFrame(
        [(1, None, None, "a"), (1, 0, "user", None), (2, 5, "", "a"), (2, 6, "user", ""), (2, 6, "user", ""), (None, 0, "user", "x")],
        "conv_id long, turn long, role string, text string")
    paths = prefixes.conversation_paths(table)
    nodes = {r.depth: (r.conv_id, r.n_convs) for r in prefixes.prefix_tree(paths)[0].collect()}
    assert nodes == {0: (1, 2), 1: (1, 2), 2: (1, 2), 3: (2, 1)}
    without_turns = paths.where("conv_id = 1").selectExpr("conv_id", "slice(turns, 1, 0) AS turns")
    assert [(r.depth, r.n_convs, r.n_leaves) for r in prefixes.prefix_tree(without_turns)[0].collect()] == [(0, 1, 1)]
    assert prefixes.prefix_report(paths.limit(0)).count() == 0


def test_node_layouts_keep_every_child():
    for size in (4, 16, 17, 48, 49, 256):
        tree = prefixes.RadixNode(b"", [])
        keys = [bytes([b]) * 3 for b in random.Random(size).sample(range(256), size)]
        for row, key in enumerate(keys):
            tree.insert(key, row)
        assert [tree.child(k[0]).rows for k in keys] == [[i] for i in range(size)]
        assert size == 256 or tree.child(next(b for b in range(256) if bytes([b]) * 3 not in keys)) is None
