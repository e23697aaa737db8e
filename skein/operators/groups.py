"""Groups of people who mostly talk among themselves.

Groups are found by modularity: a grouping is good if more replies stay inside
the groups than would if everybody replied at random, as often as they do.
The search is the one by Blondel et al. ("Fast unfolding of communities in
large networks", 2008), with all authors moving at once: in each round every
author looks up the group that would gain most from having them, and half of
them, drawn anew, move there.  If everybody moved, neighbours would swap
places for ever.  When a round gains little, each group becomes one
vertex of a smaller graph, and the search goes on there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.operators.activity import DELETED
from skein.operators.graph import saved_round
from skein.operators.threads import author_reply_pairs
from skein.session import write_and_read
from skein.sources.tables import Tables

#: A graph is left for a smaller one when a round gains less quality than this, or after so many rounds.
LEAST_GAIN, MOST_ROUNDS = 0.005, 12
#: The search ends when a smaller graph starts with less than this above the one before.
LEAST_LEVEL_GAIN = 0.002


def _moves(edges: DataFrame, state: DataFrame, total: float, round_no: int) -> DataFrame:
    """The next ``state(node, strength, loop, group)``, with each vertex's part in the quality before the move.

    ``strength`` is the weight of all edges of a vertex, ``loop`` of those to itself.
    """
    near = (edges.where("src <> dst").join(state.select(F.col("node").alias("dst"), "group"), "dst")
            .select("src", "group", "weight")
            .unionByName(state.select(F.col("node").alias("src"), "group", F.lit(0).cast("bigint").alias("weight")))
            .groupBy("src", "group").agg(F.sum("weight").alias("inside")))
    sizes = state.groupBy("group").agg(F.sum("strength").alias("size"))
    mine = state.select(F.col("node").alias("src"), "strength", "loop", F.col("group").alias("own"))
    stays = F.col("group") == F.col("own")
    others = F.col("size") - F.when(stays, F.col("strength")).otherwise(0)
    gain = F.col("inside") - F.col("strength") * (others / total)
    quality = (F.col("inside") + F.col("loop")) / total - (F.col("strength") / total) * (F.col("size") / total)
    drawn = F.xxhash64("node", F.lit(round_no)).bitwiseAND(1) == 0
    # Equal gains are settled by the group's number, so reruns agree.
    return (near.join(sizes, "group").join(mine, "src").groupBy(F.col("src").alias("node"))
            .agg(F.first("strength").alias("strength"), F.first("loop").alias("loop"), F.first("own").alias("own"),
                 F.max(F.struct(gain.alias("gain"), F.col("group"))).alias("best"),
                 F.max(F.when(stays, gain)).alias("stay"), F.max(F.when(stays, quality)).alias("quality"))
            .select("node", "strength", "loop", "quality",
                    F.when(drawn & (F.col("best.gain") > F.col("stay") + 1e-9), F.col("best.group"))
                    .otherwise(F.col("own")).alias("group")))


def _merged(edges: DataFrame, state: DataFrame) -> DataFrame:
    """The edges between groups, and as loops those inside them."""
    at = lambda end: state.select(F.col("node").alias(end), F.col("group").alias(f"{end}_group"))
    return (edges.join(at("src"), "src").join(at("dst"), "dst")
            .groupBy(F.col("src_group").alias("src"), F.col("dst_group").alias("dst")).agg(F.sum("weight").alias("weight")))


def modularity_groups(edges: DataFrame) -> DataFrame:
    """Each vertex of ``edges(src bigint, dst bigint, weight bigint)`` with its group: ``(node, group)``.

    Edges have no direction and may come more than once; weights are positive.
    A group has the number of one of the vertices that it began with.  The same
    edges give the same groups.  No edges have no groups.

    A round moves one row for each pair of vertex and neighbouring group.
    Graphs shrink quickly, so nearly all work lies in the first few rounds.
    """
    both = edges.select("src", "dst", "weight").unionByName(
        edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "weight"))
    edges = write_and_read(both.groupBy("src", "dst").agg(F.sum("weight").alias("weight")), "group-edges")
    total = float(edges.agg(F.sum("weight")).first()[0] or 0)
    groups, best, reached, round_no = None, None, -1.0, 0
    while True:
        state = edges.groupBy(F.col("src").alias("node")).agg(
            F.sum("weight").alias("strength"), F.sum(F.when(F.col("src") == F.col("dst"), F.col("weight")).otherwise(0)).alias("loop"))
        state = saved_round(state.withColumn("group", F.col("node")))
        if groups is None:
            groups = best = state.select("node", "group")
            if not total:
                return groups
        before = None
        for step in range(MOST_ROUNDS):
            round_no += 1
            state = saved_round(_moves(edges, state, total, round_no), round_no)
            quality = state.agg(F.sum("quality")).first()[0]
            if before is None:
                if quality < reached + LEAST_LEVEL_GAIN:
                    return groups if quality > reached else best
                best, reached = groups, quality
            elif step > 1 and quality < before + LEAST_GAIN:
                break
            before = quality
        moved = state.select(F.col("node").alias("group"), F.col("group").alias("next"))
        groups = write_and_read(groups.join(moved, "group").select("node", F.col("next").alias("group")), "groups")
        edges = write_and_read(_merged(edges, state), "group-edges")


def author_groups(comments: DataFrame, submissions: DataFrame) -> DataFrame:
    """Groups of authors by who replies to whom: ``(author, group_id)``.

    Replies count in both directions together.  Replies to oneself, and to or
    from deleted accounts, don't count; who has no others is in no group.
    """
    pairs = write_and_read(
        author_reply_pairs(comments, submissions)
        .where((F.col("from_author") != F.col("to_author")) & (F.col("from_author") != DELETED) & (F.col("to_author") != DELETED)),
        "author-pairs")
    groups = modularity_groups(pairs.select(F.xxhash64("from_author").alias("src"), F.xxhash64("to_author").alias("dst"),
                                            F.col("replies").alias("weight")))
    authors = pairs.select(F.col("from_author").alias("author")).union(pairs.select("to_author")).distinct()
    return (authors.withColumn("node", F.xxhash64("author")).join(groups, "node")
            .select("author", F.col("group").alias("group_id")))


def run_author_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return author_groups(t.comments, t.submissions)
