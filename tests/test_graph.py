"""Graph algorithms on small graphs built here, against brute-force answers."""

from __future__ import annotations

import math

import numpy as np
import pytest

from skein.operators import graph

COMMENT_COLS = "id string, parent_id string, link_id string"


def _comments(spark, rows):
    return spark.createDataFrame(rows, COMMENT_COLS)


def _chain(n, root="t3_r"):
    rows = [("t1_0", root, root)]
    rows += [(f"t1_{i}", f"t1_{i - 1}", root) for i in range(1, n)]
    return rows


def test_depth_of_a_long_chain(spark):
    rows = _chain(300)
    out = {r.id: r.depth for r in graph.comment_depth(_comments(spark, rows)).collect()}
    assert out["t1_0"] == 1 and out["t1_299"] == 300
    assert all(out[f"t1_{i}"] == i + 1 for i in range(300))


def test_depth_with_several_parents_cycles_and_breaks(spark):
    rows = [
        ("t1_a", "t3_s", "t3_s"),
        ("t1_b", "t1_a", "t3_s"),
        ("t1_c", "t1_b", "t3_s"),
        ("t1_c", "t3_x", "t3_x"),   # same id loaded with another parent
        ("t1_d", "t1_c", "t3_s"),
        ("t1_e", "t1_missing", "t3_s"),
        ("t1_f", "t1_g", "t3_s"),   # f and g only point at each other
        ("t1_g", "t1_f", "t3_s"),
        ("t1_h", None, "t3_s"),
    ]
    out = {(r.id, r.parent_id): r.depth for r in graph.comment_depth(_comments(spark, rows)).collect()}
    assert out[("t1_c", "t1_b")] == 3 and out[("t1_c", "t3_x")] == 1
    assert out[("t1_d", "t1_c")] == 2
    assert out[("t1_e", "t1_missing")] is None
    assert out[("t1_f", "t1_g")] is None and out[("t1_g", "t1_f")] is None
    assert ("t1_h", None) not in out
    roots = {(r.id, r.parent_id): (r.root_id, r.consistent)
             for r in graph.thread_root_resolution(_comments(spark, rows)).collect()}
    assert roots[("t1_d", "t1_c")] == ("t3_s", True)      # smallest of t3_s and t3_x
    assert roots[("t1_c", "t3_x")] == ("t3_x", True)
    assert roots[("t1_e", "t1_missing")] == (None, None)


def test_components_and_subtree_sizes_of_a_forest(spark):
    rows = _chain(40, "t3_r") + [("t1_x1", "t3_q", "t3_q"), ("t1_x2", "t3_q", "t3_q"),
                                 ("t1_x3", "t1_x2", "t3_q")]
    df = _comments(spark, rows)
    comp = {r.vertex: r.component for r in graph.reply_graph_components(df).collect()}
    assert comp["t1_39"] == "t1_0" and comp["t3_r"] == "t1_0"
    assert comp["t1_x3"] == "t1_x1" and comp["t3_q"] == "t1_x1"
    sizes = {r.vertex: r.descendants for r in graph.subtree_sizes(df).collect()}
    assert sizes["t3_r"] == 40 and sizes["t1_0"] == 39 and sizes["t1_39"] == 0
    assert sizes["t3_q"] == 3 and sizes["t1_x2"] == 1


def _brute_pagerank(edges, d=0.85):
    nodes = sorted({u for u, _, _ in edges} | {v for _, v, _ in edges})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    out_w = np.zeros(n)
    m = np.zeros((n, n))
    for u, v, w in edges:
        m[idx[v], idx[u]] += w
        out_w[idx[u]] += w
    for j in range(n):
        if out_w[j] > 0:
            m[:, j] /= out_w[j]
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        dangling = r[out_w == 0].sum()
        r = (1 - d) / n + d * (m @ r + dangling / n)
    return {nodes[i]: r[i] for i in range(n)}


def test_weighted_pagerank_matches_power_iteration(spark):
    edges = [("a", "b", 3.0), ("b", "c", 1.0), ("c", "a", 2.0), ("a", "c", 1.0), ("d", "c", 5.0),
             ("c", "e", 1.0)]
    df = spark.createDataFrame(edges, "src string, dst string, weight double")
    got = {r.node: r.rank for r in graph.weighted_pagerank(df).collect()}
    want = _brute_pagerank(edges)
    assert set(got) == set(want)
    assert math.isclose(sum(got.values()), 1.0, rel_tol=1e-9)
    for k in want:
        assert got[k] == pytest.approx(want[k], rel=1e-8, abs=1e-12)


def test_author_pagerank_drops_self_and_deleted(spark):
    c = spark.createDataFrame([
        ("t1_1", "ann", "t3_1"), ("t1_2", "bob", "t1_1"), ("t1_3", "ann", "t1_2"),
        ("t1_4", "ann", "t1_1"), ("t1_5", "[deleted]", "t1_1"), ("t1_6", "cy", "t1_5")],
        "id string, author string, parent_id string")
    s = spark.createDataFrame([("t3_1", "dee")], "id string, author string")
    got = {r.author: r.rank for r in graph.author_reply_pagerank(c, s).collect()}
    assert set(got) == {"ann", "bob", "dee"}
    assert sum(got.values()) == pytest.approx(1.0)
    assert got == pytest.approx(_brute_pagerank([("ann", "dee", 1.0), ("bob", "ann", 1.0),
                                                 ("ann", "bob", 1.0)]))


def test_components_with_extra_parents_and_cycles(spark):
    rows = [
        ("t1_a", "t3_s", "t3_s"), ("t1_b", "t1_a", "t3_s"),
        ("t1_b", "t3_x", "t3_x"),                       # a second parent joins two trees
        ("t1_y", "t3_x", "t3_x"),
        ("t1_f", "t1_g", "t3_s"), ("t1_g", "t1_h", "t3_s"), ("t1_h", "t1_f", "t3_s"),   # a cycle
        ("t1_k", "t1_h", "t3_s"),
        ("t1_m", "t1_missing", "t3_s"),
    ]
    comp = {r.vertex: r.component for r in graph.reply_graph_components(_comments(spark, rows)).collect()}
    assert {comp[v] for v in ["t1_a", "t1_b", "t3_s", "t3_x", "t1_y"]} == {"t1_a"}
    assert {comp[v] for v in ["t1_f", "t1_g", "t1_h", "t1_k"]} == {"t1_f"}
    assert comp["t1_m"] == "t1_m" and comp["t1_missing"] == "t1_m"
    assert len(comp) == 11


def test_subtree_sizes_with_extra_parents_and_cycles(spark):
    # A vertex with two parents and a cycle: counts are distinct reachable vertices.
    rows = [("t1_a", "t3_s", "t3_s"), ("t1_b", "t1_a", "t3_s"), ("t1_b", "t3_x", "t3_x"),
            ("t1_c", "t1_b", "t3_s"), ("t1_f", "t1_g", "t3_s"), ("t1_g", "t1_f", "t3_s"),
            ("t1_h", "t1_g", "t3_s")]
    sizes = {r.vertex: r.descendants for r in graph.subtree_sizes(_comments(spark, rows)).collect()}
    assert sizes == {"t3_s": 3, "t1_a": 2, "t1_b": 1, "t1_c": 0, "t3_x": 2,
                     "t1_f": 2, "t1_g": 2, "t1_h": 0}
    cyc = [("t1_f", "t1_g", "t3_s"), ("t1_g", "t1_f", "t3_s"), ("t1_h", "t1_g", "t3_s")]
    sizes = {r.vertex: r.descendants for r in graph.subtree_sizes(_comments(spark, cyc)).collect()}
    assert sizes == {"t1_f": 2, "t1_g": 2, "t1_h": 0}


def test_cycles_and_second_parents_stay_in_their_components(spark):
    """Made-up replies: cycles of several lengths, a tree, and a comment with two parents."""
    edges = [(f"c{k}_{i}", f"c{k}_{(i + 1) % k}") for k in (2, 3, 4, 8) for i in range(k)]
    edges += [("t", "u"), ("u", "v"), ("t", "w"), ("p", "x"), ("q", "x"), ("x", "y")]
    e = spark.createDataFrame(edges, "src string, dst string")
    v = e.selectExpr("src AS vertex").union(e.selectExpr("dst")).distinct()
    component = {r.vertex: r.component for r in graph.connected_components(v, e).collect()}
    assert component == {x: ("p" if x in "pqxy" else "t" if x in "tuvw" else x[:3] + "0") for x in component}
    below = dict(map(tuple, graph.descendant_counts(v, e).collect()))
    assert below == {x: {"t": 3, "u": 1, "p": 2, "q": 2, "x": 1}.get(x, int(x[1]) - 1 if "_" in x else 0) for x in component}
