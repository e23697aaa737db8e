"""Algorithms on the reply graph: depth, thread root, components, subtree sizes, PageRank.

Reply chains can be hundreds of levels deep, so nothing here walks one level
per Spark job.  Depth and root use pointer jumping: every open chain doubles
the distance it covers per round, so a chain of length ``L`` resolves in about
``log2(L)`` rounds.  Components use the alternating large-star / small-star
contraction (Kiveris et al., "Connected Components in MapReduce and Beyond",
SoCC 2014), which needs ``O(log n)`` rounds on paths.  Subtree sizes double
the ancestor relation per round.  Every round is an equi-join plus an
aggregation, so hot threads are pre-aggregated map-side and split by adaptive
skew-join handling.  Each round's state is checkpointed to the session's
checkpoint folder, which keeps the plan small and lets a lost executor be
recovered from the last round instead of from the start.

Nodes may have several parents (the same comment id loaded with different
``parent_id``) and the graph may contain cycles; both are handled exactly.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.functions.columns import SUBMISSION_PREFIX
from skein.session import checkpoint_root, in_buckets, write_and_read
from skein.sources.tables import Tables


# Every this many rounds, state is written as a table instead of checkpointed,
# which resets the planner's size estimates (see ``write_and_read``).
RESET_EVERY = 5


def saved_round(df: DataFrame, round_no: int = 1) -> DataFrame:
    if round_no % RESET_EVERY == 0:
        return write_and_read(df, "graph-round")
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _round_cap(n: int) -> int:
    """Rounds after which every simple path of at most ``n`` edges is covered."""
    return max(1, math.ceil(math.log2(max(n, 2)))) + 2



def reply_nodes(comments: DataFrame) -> DataFrame:
    """Distinct (id, parent_id) pairs with both set."""
    return (comments.where(F.col("id").isNotNull() & F.col("parent_id").isNotNull())
            .select("id", "parent_id").distinct())


def resolve_roots(nodes: DataFrame) -> DataFrame:
    """For every comment id that reaches a submission: ``depth`` and ``root_id``.

    ``depth`` is the smallest number of reply steps to a ``t3_`` id and
    ``root_id`` the smallest ``t3_`` id reachable, taken over all parents of
    the id.  Ids whose chains break (a parent comment never loaded) or only
    cycle get no row.

    One state table per round holds ``best`` rows (an id's best depth and
    root found so far, ``open`` false) and ``open`` rows (id, target,
    distance) for chains not yet at a submission, each distance exactly
    ``2**round``.  An open chain takes its target's best rows (finished paths)
    and its target's open rows (doubling its reach).
    """
    is_root = F.col("parent_id").startswith(SUBMISSION_PREFIX)
    best = (nodes.where(is_root).groupBy("id")
            .agg(F.lit(1).alias("d"), F.min("parent_id").alias("root_id"))
            .select(F.col("id").alias("u"), F.lit(None).cast("string").alias("t"), "d", "root_id",
                    F.lit(False).alias("open")))
    open_ = nodes.where(~is_root).select(F.col("id").alias("u"), F.col("parent_id").alias("t"),
                                         F.lit(1).alias("d"), F.lit(None).cast("string").alias("root_id"),
                                         F.lit(True).alias("open"))
    state = saved_round(best.unionByName(open_))
    cap = _round_cap(state.where("open").count())
    rounds = 0
    while rounds < cap and not state.where("open").isEmpty():
        rounds += 1
        a = state.where("open").select("u", "t", F.col("d").alias("da"))
        b = state.select(F.col("u").alias("t"), F.col("t").alias("tb"), F.col("d").alias("db"),
                         "root_id", "open")
        step = a.join(b, "t").select("u", F.col("tb").alias("t"), (F.col("da") + F.col("db")).alias("d"),
                                     "root_id", "open")
        done = (state.where(~F.col("open")).unionByName(step.where(~F.col("open")))
                .groupBy("u").agg(F.min("d").alias("d"), F.min("root_id").alias("root_id"))
                .select("u", F.lit(None).cast("string").alias("t"), "d", "root_id", F.lit(False).alias("open")))
        still = (step.where("open").groupBy("u", "t").agg(F.min("d").alias("d"))
                 .select("u", "t", "d", F.lit(None).cast("string").alias("root_id"), F.lit(True).alias("open")))
        state = saved_round(done.unionByName(still), rounds)
    return state.where(~F.col("open")).select(F.col("u").alias("id"), F.col("d").alias("depth"), "root_id")


def comment_depth(comments: DataFrame) -> DataFrame:
    """Depth of every (id, parent_id) node: 1 under a submission, else 1 + the parent's depth."""
    nodes = saved_round(reply_nodes(comments))
    best = resolve_roots(nodes)
    parent = best.select(F.col("id").alias("parent_id"), F.col("depth").alias("pdepth"))
    joined = nodes.join(parent, "parent_id", "left")
    depth = F.when(F.col("parent_id").startswith(SUBMISSION_PREFIX), F.lit(1)).otherwise(F.col("pdepth") + 1)
    return joined.select("id", "parent_id", depth.cast("int").alias("depth"))


def thread_root_resolution(comments: DataFrame) -> DataFrame:
    """Submission at the root of each comment's reply chain, checked against ``link_id``."""
    nodes = saved_round(reply_nodes(comments))
    best = resolve_roots(nodes)
    parent = best.select(F.col("id").alias("parent_id"), F.col("root_id").alias("proot"))
    triples = (comments.where(F.col("id").isNotNull() & F.col("parent_id").isNotNull())
               .select("id", "parent_id", "link_id").distinct())
    joined = triples.join(parent, "parent_id", "left")
    root = F.when(F.col("parent_id").startswith(SUBMISSION_PREFIX), F.col("parent_id")).otherwise(F.col("proot"))
    out = joined.select("id", "parent_id", "link_id", root.alias("root_id"))
    return out.withColumn("consistent", F.col("root_id") == F.col("link_id"))


# The two results above stated as recursive SQL (DuckDB dialect).
COMMENT_DEPTH_SQL = """
WITH RECURSIVE n AS (SELECT DISTINCT id, parent_id FROM forum_comments
                     WHERE id IS NOT NULL AND parent_id IS NOT NULL),
d(id, depth) AS (
  SELECT id, 1 FROM n WHERE starts_with(parent_id, 't3_')
  UNION
  SELECT n.id, d.depth + 1 FROM n JOIN d ON n.parent_id = d.id
  WHERE d.depth < (SELECT count(*) FROM n)),
best AS (SELECT id, min(depth) AS depth FROM d GROUP BY id)
SELECT n.id, n.parent_id,
       CAST(CASE WHEN starts_with(n.parent_id, 't3_') THEN 1 ELSE b.depth + 1 END AS INTEGER) AS depth
FROM n LEFT JOIN best b ON b.id = n.parent_id
"""

THREAD_ROOT_RESOLUTION_SQL = """
WITH RECURSIVE n AS (SELECT DISTINCT id, parent_id FROM forum_comments
                     WHERE id IS NOT NULL AND parent_id IS NOT NULL),
r(id, root_id, steps) AS (
  SELECT id, parent_id, 1 FROM n WHERE starts_with(parent_id, 't3_')
  UNION
  SELECT n.id, r.root_id, r.steps + 1 FROM n JOIN r ON n.parent_id = r.id
  WHERE r.steps < (SELECT count(*) FROM n)),
best AS (SELECT id, min(root_id) AS root_id FROM r GROUP BY id),
t AS (SELECT DISTINCT id, parent_id, link_id FROM forum_comments
      WHERE id IS NOT NULL AND parent_id IS NOT NULL)
SELECT t.id, t.parent_id, t.link_id,
       CASE WHEN starts_with(t.parent_id, 't3_') THEN t.parent_id ELSE b.root_id END AS root_id,
       (CASE WHEN starts_with(t.parent_id, 't3_') THEN t.parent_id ELSE b.root_id END) = t.link_id AS consistent
FROM t LEFT JOIN best b ON b.id = t.parent_id
"""


def run_comment_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    return comment_depth(Tables(spark, data_dir).comments)


def run_thread_root_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    return thread_root_resolution(Tables(spark, data_dir).comments)


# --- connected components ------------------------------------------------------------

def _fingerprint(edges: DataFrame) -> tuple[int, int]:
    row = edges.agg(F.count(F.lit(1)).alias("n"),
                    F.sum(F.xxhash64("u", "v") % F.lit(1 << 40)).alias("h")).first()
    return int(row["n"]), int(row["h"] or 0)


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select("u", "v").union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    m = both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
    return (both.where(F.col("v") > F.col("u")).join(m, "u")
            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    down = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    m = down.groupBy("u").agg(F.min("v").alias("m"))
    moved = down.join(m, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    centre = m.select("u", F.col("m").alias("v"))
    return moved.union(centre).where(F.col("u") != F.col("v")).distinct()


def star_components(e: DataFrame) -> DataFrame:
    """Smallest vertex of each component of the undirected edge set ``e(u, v)``, as ``(u, component)``.

    Alternates large-star and small-star rounds until the edge set stops
    changing; only vertices that have an edge get a row.
    """
    e = saved_round(e.where(F.col("u") != F.col("v"))
                    .select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")).distinct())
    last = _fingerprint(e)
    cap = 4 * _round_cap(last[0]) + 8
    for i in range(1, cap + 1):
        e = saved_round(_small_star(_large_star(e)), i)
        fp = _fingerprint(e)
        if fp == last:
            break
        last = fp
    else:
        raise RuntimeError(f"components did not settle within {cap} rounds")
    both = e.select("u", "v").union(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("component"))


def _forest_roots(parent: DataFrame) -> DataFrame:
    """Follow ``parent(v, t)`` pointers (one per vertex) to the end: ``(v, r)``.

    Pointer jumping: open rows double their reach each round and finish when
    they point at a vertex without a parent.  Rows caught in a cycle stop
    after the round cap and keep some vertex of the cycle as ``r``; callers
    merge those through the edges of the cycle.
    """
    has_parent = parent.select(F.col("v").alias("t"), F.lit(True).alias("_more"))
    state = saved_round(parent.join(has_parent, "t", "left")
                        .select("v", "t", F.coalesce("_more", F.lit(False)).alias("open")))
    cap = _round_cap(state.where("open").count())
    for i in range(1, cap + 1):
        if state.where("open").isEmpty():
            break
        nxt = state.where("open").alias("a").join(state.alias("b"), F.col("a.t") == F.col("b.v"), "left")
        moved = nxt.select(F.col("a.v").alias("v"), F.coalesce(F.col("b.t"), F.col("a.t")).alias("t"),
                           F.coalesce(F.col("b.open"), F.lit(False)).alias("open"))
        state = saved_round(state.where(~F.col("open")).unionByName(moved), i)
    return state.select("v", F.col("t").alias("r"))


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Weakly connected components; each vertex is labelled with its component's smallest vertex.

    ``vertices(vertex)`` and ``edges(src, dst)``; edge direction is ignored.
    Reply graphs are almost forests, so each vertex first follows its smallest
    parent to a representative root (pointer jumping, ``log2(depth)``
    rounds).  Only edges that join different representatives -- extra
    parents and cycles -- go through the general large-star/small-star
    contraction, which is then small.
    """
    e = saved_round(edges.where(F.col("src") != F.col("dst")).select("src", "dst").distinct())
    parent = e.groupBy(F.col("dst").alias("v")).agg(F.min("src").alias("t"))
    roots = _forest_roots(parent)
    rep = saved_round(vertices.join(roots, vertices["vertex"] == roots["v"], "left")
                      .select("vertex", F.coalesce("r", "vertex").alias("r")))
    low = rep.groupBy("r").agg(F.min("vertex").alias("low"))
    # Edges whose ends have different representatives: extra parents, and cycles.
    ra = rep.select(F.col("vertex").alias("src"), F.col("r").alias("u"))
    rb = rep.select(F.col("vertex").alias("dst"), F.col("r").alias("v"))
    cross = saved_round(e.join(ra, "src").join(rb, "dst").select("u", "v")
                        .where(F.col("u") != F.col("v")))
    if cross.isEmpty():
        comp = cross.select("u", F.col("v").alias("component"))
    else:
        comp = star_components(cross)
    merged = (low.join(comp, low["r"] == comp["u"], "left")
              .select("r", "low", F.coalesce("component", "r").alias("c")))
    label = merged.groupBy("c").agg(F.min("low").alias("label"))
    per_rep = merged.join(label, "c").select("r", "label")
    return rep.join(per_rep, "r").select("vertex", F.col("label").alias("component"))


def reply_graph_components(comments: DataFrame) -> DataFrame:
    from skein.operators.threads import reply_graph_edges, reply_graph_vertices

    return connected_components(reply_graph_vertices(comments), reply_graph_edges(comments))


REPLY_GRAPH_COMPONENTS_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT parent_id AS a, id AS b FROM forum_comments
                     WHERE parent_id IS NOT NULL AND id IS NOT NULL),
u AS (SELECT a, b FROM e UNION SELECT b, a FROM e),
v AS (SELECT a AS vertex FROM u UNION SELECT b FROM u),
reach(vertex, other) AS (
  SELECT vertex, vertex FROM v
  UNION
  SELECT reach.vertex, u.b FROM reach JOIN u ON u.a = reach.other)
SELECT vertex, min(other) AS component FROM reach GROUP BY vertex
"""


def run_reply_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return reply_graph_components(Tables(spark, data_dir).comments)


# --- subtree sizes ----------------------------------------------------------------------

def _forest_counts(vertices: DataFrame, parent: DataFrame) -> DataFrame | None:
    """Descendants per vertex when every vertex has at most one parent and no cycle.

    ``f_k(v)`` counts descendants within distance ``2**k`` and ``J_k(w)`` is the
    ancestor exactly ``2**k`` above ``w``.  In a forest every descendant of
    ``v`` between ``2**k + 1`` and ``2**(k+1)`` below it lies below exactly one
    ``w`` with ``J_k(w) = v``, so ``f_{k+1}(v) = f_k(v) + sum of f_k(w)`` over
    those ``w``: one aggregation and one pointer join per round, linear work,
    no ancestor pairs.  Returns None when pointers still remain after the
    round cap, which means a cycle.
    """
    state = (vertices.join(parent, vertices["vertex"] == parent["v"], "left")
             .select(F.col("vertex").alias("w"), F.col("t").alias("j")))
    children = parent.groupBy(F.col("t").alias("w")).agg(F.count(F.lit(1)).alias("f"))
    state = saved_round(state.join(children, "w", "left")
                        .select("w", "j", F.coalesce("f", F.lit(0)).cast("bigint").alias("f")))
    cap = _round_cap(state.count())
    for i in range(1, cap + 2):
        live = state.where(F.col("j").isNotNull())
        if live.isEmpty():
            return state.select(F.col("w").alias("vertex"), F.col("f").alias("descendants"))
        if i > cap:
            return None
        add = live.groupBy(F.col("j").alias("w")).agg(F.sum("f").alias("add"))
        up = state.select(F.col("w").alias("j"), F.col("j").alias("j2"))
        state = saved_round(state.join(add, "w", "left").join(up, "j", "left")
                            .select("w", F.col("j2").alias("j"),
                                    (F.col("f") + F.coalesce("add", F.lit(0))).alias("f")), i)
    return None


def descendant_counts(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Number of distinct vertices reachable forward from each vertex (itself excluded).

    Reply graphs are forests but for a few components, and in a forest the
    linear-work doubling of ``_forest_counts`` applies.  Only components that
    have a vertex with several parents, or a cycle (as many edges as
    vertices), go through ``_reachable_counts``.
    """
    e = edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull()).select("src", "dst").distinct()
    parent = e.groupBy(F.col("dst").alias("v")).agg(F.count(F.lit(1)).alias("n"), F.min("src").alias("t"))
    parent = saved_round(parent)
    if parent.where(F.col("n") > 1).isEmpty():
        counts = _forest_counts(vertices, parent.select("v", "t"))
        if counts is not None:
            return counts
    component = saved_round(connected_components(vertices, e))
    n_edges = (parent.join(component.withColumnRenamed("vertex", "v"), "v")
               .groupBy("component").agg(F.sum("n").alias("edges"), F.max("n").alias("most")))
    odd = saved_round(component.groupBy("component").agg(F.count(F.lit(1)).alias("vertices"))
                      .join(n_edges, "component").where("edges >= vertices OR most > 1").select("component"))
    inside = component.join(odd, "component", "left_semi").select("vertex")
    outside = component.join(odd, "component", "left_anti").select("vertex")
    part = lambda rows, of: rows.join(of.withColumnRenamed("vertex", "dst"), "dst", "left_semi")
    trees = part(e, outside).select(F.col("dst").alias("v"), F.col("src").alias("t"))
    return _forest_counts(outside, trees).unionByName(_reachable_counts(inside, part(e, inside)))


def _reachable_counts(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Distinct vertices reachable from each vertex, for any graph (several parents, cycles).

    One state table per round holds ``anc`` rows (node, ancestor within
    distance ``2**k``) and ``jump`` rows (node, ancestor at exactly ``2**k``);
    each round extends every jump by the ancestors of its end, doubling the
    covered distance.  Rounds stop when no jump is left or, in a cycle, when
    the ancestor relation stops growing.
    """
    step = edges.select(F.col("dst").alias("u"), F.col("src").alias("a")).distinct()
    state = saved_round(step.withColumn("jump", F.lit(False))
                        .unionByName(step.withColumn("jump", F.lit(True))))
    size = state.where(~F.col("jump")).count()
    cap = _round_cap(size + 1)
    for i in range(1, cap + 1):
        jump = state.where("jump").select("u", "a")
        if jump.isEmpty():
            break
        anc = state.where(~F.col("jump")).select("u", "a")
        ext = (jump.alias("j").join(anc.alias("x"), F.col("j.a") == F.col("x.u"))
               .select(F.col("j.u").alias("u"), F.col("x.a").alias("a")))
        far = (jump.alias("j").join(jump.alias("k"), F.col("j.a") == F.col("k.u"))
               .select(F.col("j.u").alias("u"), F.col("k.a").alias("a")))
        state = saved_round(anc.union(ext).distinct().withColumn("jump", F.lit(False))
                            .unionByName(far.distinct().withColumn("jump", F.lit(True))), i)
        new_size = state.where(~F.col("jump")).count()
        if new_size == size:
            break
        size = new_size
    counts = (state.where(~F.col("jump") & (F.col("u") != F.col("a"))).groupBy("a")
              .agg(F.count(F.lit(1)).alias("descendants")))
    out = vertices.join(counts, vertices["vertex"] == counts["a"], "left")
    return out.select("vertex", F.coalesce("descendants", F.lit(0)).cast("bigint").alias("descendants"))


def subtree_sizes(comments: DataFrame) -> DataFrame:
    from skein.operators.threads import reply_graph_edges, reply_graph_vertices

    return descendant_counts(reply_graph_vertices(comments), reply_graph_edges(comments))


SUBTREE_SIZES_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT parent_id AS src, id AS dst FROM forum_comments
                     WHERE parent_id IS NOT NULL AND id IS NOT NULL),
v AS (SELECT src AS vertex FROM e UNION SELECT dst FROM e),
reach(vertex, other) AS (
  SELECT src, dst FROM e
  UNION
  SELECT reach.vertex, e.dst FROM reach JOIN e ON e.src = reach.other)
SELECT v.vertex, count(DISTINCT r.other) FILTER (WHERE r.other <> v.vertex) AS descendants
FROM v LEFT JOIN reach r ON r.vertex = v.vertex GROUP BY v.vertex
"""


def run_subtree_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return subtree_sizes(Tables(spark, data_dir).comments)


# --- PageRank ------------------------------------------------------------------------------

def weighted_pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-12,
                      max_rounds: int = 300) -> DataFrame:
    """Weighted PageRank of ``edges(src, dst, weight)``; ranks sum to 1.

    Rank of dangling nodes (no out-edges) is spread evenly over all nodes.
    Edges are normalised by out-weight once and written in buckets by ``src``,
    so each round shuffles the ranks to them and never the edges.  Nodes with
    more edges than a bucket should hold have them in several, and their rank
    is sent to each.  Each round's ranks are checkpointed, which keeps the plan
    from growing with the rounds.  Rounds stop when the L1 change falls below
    ``tol``.
    """
    spark = edges.sparkSession
    nparts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    e = edges.where(F.col("weight") > 0)
    out = e.groupBy(F.col("src").alias("node")).agg(F.sum("weight").alias("w_out"), F.count(F.lit(1)).alias("links"))
    nodes = saved_round(e.select(F.explode(F.array("src", "dst")).alias("node")).distinct().join(out, "node", "left"))
    n, links = nodes.agg(F.count(F.lit(1)), F.sum("links")).first()
    if n == 0:
        return spark.createDataFrame([], "node string, rank double")
    nodes = nodes.withColumn("parts", F.ceil(F.col("links") * nparts / F.lit(links)).cast("int"))
    shares = (e.join(nodes.withColumnRenamed("node", "src"), "src")
              .select("src", F.pmod(F.xxhash64("dst"), "parts").cast("int").alias("part"), "dst",
                      (F.col("weight") / F.col("w_out")).alias("p")))
    ranks = saved_round(nodes.select("node", "parts", F.lit(1.0 / n).alias("rank")))
    dangling = float(ranks.where("parts IS NULL").agg(F.sum("rank")).first()[0] or 0.0)
    with in_buckets(shares, ["src", "part"], nparts) as table:
        for i in range(1, max_rounds + 1):
            sent = ranks.where("parts IS NOT NULL").select(
                F.col("node").alias("src"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "rank")
            contrib = (table.join(sent, ["src", "part"])
                       .groupBy(F.col("dst").alias("node")).agg(F.sum(F.col("p") * F.col("rank")).alias("c")))
            base = (1.0 - damping) / n + damping * dangling / n
            step = saved_round(ranks.join(contrib, "node", "left")
                               .select("node", "parts", F.col("rank").alias("old"),
                                       (F.lit(base) + F.lit(damping) * F.coalesce("c", F.lit(0.0))).alias("rank")),
                               i)
            stats = step.agg(F.sum(F.abs(F.col("rank") - F.col("old"))).alias("delta"),
                             F.sum(F.when(F.col("parts").isNull(), F.col("rank"))).alias("dangling")).first()
            ranks = step.drop("old")
            dangling = float(stats["dangling"] or 0.0)
            if float(stats["delta"] or 0.0) < tol:
                break
    return ranks.select("node", "rank")


def author_reply_pagerank(comments: DataFrame, submissions: DataFrame) -> DataFrame:
    """Weighted PageRank over who-replies-to-whom, without self-replies and '[deleted]'."""
    from skein.operators.activity import DELETED
    from skein.operators.threads import author_reply_pairs

    pairs = author_reply_pairs(comments, submissions)
    edges = (pairs.where((F.col("from_author") != F.col("to_author"))
                         & (F.col("from_author") != DELETED) & (F.col("to_author") != DELETED))
             .select(F.col("from_author").alias("src"), F.col("to_author").alias("dst"),
                     F.col("replies").cast("double").alias("weight")))
    ranks = weighted_pagerank(edges)
    return ranks.select(F.col("node").alias("author"), "rank")


def run_author_reply_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return author_reply_pagerank(t.comments, t.submissions)


# --- depth profile ----------------------------------------------------------------------------

def reply_depth_profile(comments: DataFrame) -> DataFrame:
    """Per community: how many of its reply nodes sit at each depth (NULL when unresolved)."""
    depth = comment_depth(comments)
    nodes = (comments.where(F.col("subreddit").isNotNull() & F.col("id").isNotNull()
                            & F.col("parent_id").isNotNull())
             .select("subreddit", "id", "parent_id").distinct())
    joined = nodes.join(depth, ["id", "parent_id"])
    return joined.groupBy("subreddit", "depth").agg(F.count(F.lit(1)).alias("comments"))


REPLY_DEPTH_PROFILE_SQL = """
WITH RECURSIVE n AS (SELECT DISTINCT id, parent_id FROM forum_comments
                     WHERE id IS NOT NULL AND parent_id IS NOT NULL),
d(id, depth) AS (
  SELECT id, 1 FROM n WHERE starts_with(parent_id, 't3_')
  UNION
  SELECT n.id, d.depth + 1 FROM n JOIN d ON n.parent_id = d.id
  WHERE d.depth < (SELECT count(*) FROM n)),
best AS (SELECT id, min(depth) AS depth FROM d GROUP BY id),
nd AS (SELECT n.id, n.parent_id,
              CAST(CASE WHEN starts_with(n.parent_id, 't3_') THEN 1 ELSE b.depth + 1 END AS INTEGER) AS depth
       FROM n LEFT JOIN best b ON b.id = n.parent_id),
s AS (SELECT DISTINCT subreddit, id, parent_id FROM forum_comments
      WHERE subreddit IS NOT NULL AND id IS NOT NULL AND parent_id IS NOT NULL)
SELECT s.subreddit, nd.depth, count(*) AS comments
FROM s JOIN nd ON s.id = nd.id AND s.parent_id = nd.parent_id GROUP BY 1, 2
"""


def run_reply_depth_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return reply_depth_profile(Tables(spark, data_dir).comments)
