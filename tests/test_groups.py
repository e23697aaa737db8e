"""Groups of authors against a sequential search for the best grouping.  All names are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

from conftest import duck
from skein.operators import groups, threads

PAIRS_SQL = f"""
SELECT from_author, to_author, replies FROM ({threads.AUTHOR_REPLY_PAIRS_SQL})
WHERE from_author <> to_author AND from_author <> '[deleted]' AND to_author <> '[deleted]'
"""


def quality(edges: list[tuple], group: dict) -> float:
    """Share of weight inside groups, less the share expected by chance."""
    total = sum(w for *_, w in edges)
    inside, size = 0, Counter()
    for a, b, w in edges:
        inside += w * (group[a] == group[b])
        size[group[a]] += w
        size[group[b]] += w
    return inside / total - sum((s / (2 * total)) ** 2 for s in size.values())


def one_by_one(edges: list[tuple]) -> dict:
    """Move single vertices to the best neighbouring group while that helps, then merge groups and go on."""
    rng, total = random.Random(1), 2 * sum(w for *_, w in edges)
    group = {v: v for a, b, _ in edges for v in (a, b)}
    while True:
        near, strength = defaultdict(Counter), Counter()
        for a, b, w in edges:
            strength[a] += w
            strength[b] += w
            if a != b:
                near[a][b] += w
                near[b][a] += w
        at, size, order, improved = {v: v for v in strength}, Counter(strength), sorted(strength), False
        while True:
            moves = 0
            rng.shuffle(order)
            for v in order:
                ties = Counter({at[v]: 0})
                for u, w in near[v].items():
                    ties[at[u]] += w
                size[at[v]] -= strength[v]
                gain = {g: w - strength[v] * size[g] / total for g, w in ties.items()}
                best = max(gain, key=gain.get)
                if gain[best] > gain[at[v]] + 1e-9:
                    at[v], moves = best, moves + 1
                size[at[v]] += strength[v]
            if not moves:
                break
            improved = True
        if not improved:
            return group
        group = {v: at[g] for v, g in group.items()}
        edges = [(at[a], at[b], w) for a, b, w in edges]


def test_reply_groups_are_about_as_good_as_one_by_one(spark, data_dir):
    edges = [tuple(r) for r in duck(data_dir, PAIRS_SQL).itertuples(index=False)]
    rows = groups.run_author_groups(spark, data_dir).collect()
    found = {r.author: r.group_id for r in rows}
    assert len(found) == len(rows) and set(found) == {v for a, b, _ in edges for v in (a, b)}
    assert quality(edges, found) > quality(edges, one_by_one(edges)) - 0.03


def test_circles_of_friends_are_found(spark):
    rng = random.Random(3)
    edges = [(10 * c + i, 10 * c + j, 3) for c in range(30) for i in range(10) for j in range(i)]
    edges += [(10 * c, 10 * ((c + 1) % 30), 1) for c in range(30)] + [(5, 5, 2), (1000, 1001, 1)]
    rng.shuffle(edges)
    out = groups.modularity_groups(spark.createDataFrame(edges, "src long, dst long, weight long"))
    found = {r.node: r.group for r in out.collect()}
    assert quality(edges, found) > quality(edges, one_by_one(edges)) - 0.03
    assert found[1000] == found[1001]
    assert all(len({found[10 * c + i] for i in range(10)}) == 1 for c in range(30))
    again = groups.modularity_groups(spark.createDataFrame(edges[::-1], "src long, dst long, weight long").repartition(5))
    assert {r.node: r.group for r in again.collect()} == found


def test_nobody_replies(spark):
    assert groups.modularity_groups(spark.createDataFrame([], "src long, dst long, weight long")).count() == 0
