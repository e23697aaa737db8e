"""Conversations in reading order: every comment directly before all replies to it.

A comment's place is a sum along its chain of parents: one for each comment on
the way, and the sizes of the reply trees that stand before it under the same
parent.  Sizes and sums both come from pointer jumping, so a chain of ``L``
comments takes about ``log2(L)`` rounds, and no task ever holds a conversation.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.operators.ranking import sums_before
from skein.session import write_and_read
from skein.sources.tables import Tables


def newest_rows(comments: DataFrame) -> DataFrame:
    """One row for each id: the greatest one, comparing columns in table order with NULL lowest."""
    # The id comes from the grouping, so that a join on it needs no further shuffle.
    others = [F.col(f"`{c}`") for c in comments.columns if c != "id"]
    return (comments.where(F.col("id").isNotNull()).groupBy("id").agg(F.max(F.struct(*others)).alias("row"))
            .select(*[F.col("id") if c == "id" else F.col(f"row.`{c}`") for c in comments.columns]))


def climb(nodes: DataFrame) -> DataFrame:
    """Follow ``nodes(id, up, worth)`` to the end of each chain: ``(id, top, steps, total, below)``.

    ``top`` is the first ``up`` that is no node itself, ``total`` the sum of
    ``worth`` on the way, and ``below`` the size of the node's own tree.  Nodes
    whose chain never ends get no row.  Every round doubles the reach of open
    chains and the depth to which trees are counted.  It writes open chains
    only; what closed ones gain is added up at the end.
    """
    known = nodes.select(F.col("id").alias("up"), F.lit(True).alias("open"))
    # Counts are doubles, exact for real trees: those along a cycle grow without bound before they are dropped.
    state = write_and_read(
        nodes.join(known, "up", "left")
        .select("id", F.col("up").alias("top"), F.lit(1).cast("double").alias("steps"),
                F.col("worth").cast("double").alias("total"), F.lit(1.0).alias("below"),
                F.coalesce("open", F.lit(False)).alias("open")), "climb")
    rounds = math.ceil(math.log2(state.count() + 1)) + 1
    closed = state.where("NOT open")        # rows without a top hold what a closed node gained later
    while rounds and not state.where("open").isEmpty():
        moving = state.where("open")
        ahead = closed.where("top IS NOT NULL").unionByName(moving).select(
            F.col("id").alias("top"), F.col("top").alias("next"), F.col("steps").alias("more_steps"),
            F.col("total").alias("more"), F.col("open").alias("still"))
        moved = moving.join(ahead, "top").select(
            "id", F.col("next").alias("top"), (F.col("steps") + F.col("more_steps")).alias("steps"),
            (F.col("total") + F.col("more")).alias("total"), "below", F.col("still").alias("open"))
        gained = moving.groupBy(F.col("top").alias("id")).agg(F.sum("below").alias("gain"))
        state = write_and_read(
            moved.join(gained, "id", "full")
            .select("id", "top", "steps", "total",
                    (F.coalesce("below", F.lit(0.0)) + F.coalesce("gain", F.lit(0.0))).alias("below"),
                    F.coalesce("open", F.lit(False)).alias("open")), "climb")
        closed = closed.unionByName(state.where("NOT open"))
        rounds -= 1
    return (closed.groupBy("id").agg(F.max("top").alias("top"), F.max("steps").cast("int").alias("steps"),
                                     F.max("total").cast("bigint").alias("total"),
                                     F.sum("below").cast("bigint").alias("below")))


def conversation_transcripts(comments: DataFrame) -> DataFrame:
    """Every comment with its conversation, its position in reading order and its depth.

    A conversation is what a comment's chain of parents ends at: a submission,
    a comment that was never loaded, or a loaded comment without a parent,
    which then has position 0 and depth 0.  Replies to one parent are ordered by
    time, NULL last, then id.  Comments in or under a cycle belong to no
    conversation.

    Texts are left out of all rounds and joined at the end.
    """
    links = ["id", "parent_id", "created_utc"]
    # The greatest row also has the greatest beginning, so links need no column behind them.
    beginning = comments.columns[:max(map(comments.columns.index, links)) + 1]
    posts = write_and_read(newest_rows(comments.select(*beginning)).select(*links), "transcript-comments")
    replies = posts.where("parent_id IS NOT NULL")
    trees = climb(replies.select("id", F.col("parent_id").alias("up"), F.lit(1).alias("worth")))
    sized = replies.join(trees.select("id", "below"), "id")
    placed = (sums_before(sized, "parent_id", [F.asc_nulls_last("created_utc"), "id"], "below", "ahead")
              .select("id", F.col("parent_id").alias("up"), (F.col("ahead") + 1).alias("worth")))
    order = climb(write_and_read(placed, "transcript-places"))
    first = posts.where("parent_id IS NULL").select(
        "id", F.col("id").alias("conversation"), F.lit(0).cast("bigint").alias("position"), F.lit(0).alias("depth"))
    places = first.unionByName(order.select("id", F.col("top").alias("conversation"), F.col("total").alias("position"),
                                            F.col("steps").alias("depth")))
    return (places.join(newest_rows(comments).select("id", "author", "body"), "id")
            .select("conversation", "position", "depth", "id", "author", "body"))


CONVERSATION_TRANSCRIPTS_SQL = """
WITH RECURSIVE c AS (
  SELECT id, parent_id, author, body,
         CASE WHEN created_utc IS NULL THEN '1' ELSE '0' || lpad(created_utc::VARCHAR, 20, '0') END || id AS place
  FROM forum_comments WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY
    subreddit DESC NULLS LAST, author DESC NULLS LAST, link_id DESC NULLS LAST, created_utc DESC NULLS LAST,
    score DESC NULLS LAST, parent_id DESC NULLS LAST, controversiality DESC NULLS LAST,
    distinguished DESC NULLS LAST, gilded DESC NULLS LAST, body DESC NULLS LAST,
    author_flair_text DESC NULLS LAST) = 1),
t AS (
  SELECT id, coalesce(parent_id, id) AS conversation, (parent_id IS NOT NULL)::INTEGER AS depth,
         CASE WHEN parent_id IS NULL THEN []::VARCHAR[] ELSE [place] END AS path
  FROM c WHERE parent_id IS NULL OR parent_id NOT IN (SELECT id FROM c)
  UNION ALL
  SELECT c.id, t.conversation, t.depth + 1, list_append(t.path, c.place) FROM c JOIN t ON c.parent_id = t.id)
SELECT conversation,
       row_number() OVER (PARTITION BY conversation ORDER BY path)
         - (min(depth) OVER (PARTITION BY conversation) = 0)::INTEGER AS position,
       depth, id, author, body
FROM t JOIN c USING (id)
"""


def run_conversation_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    return conversation_transcripts(Tables(spark, data_dir).comments)
