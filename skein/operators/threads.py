"""Threads and the reply graph: comments joined to their submission or parent.

Comments point to their thread's submission through ``link_id`` and to the
replied-to submission or comment through ``parent_id``; both carry the kind
prefix (``t3_`` or ``t1_``), so one equi-join on the id resolves either kind.

Joins are left to Spark's planner: a side is broadcast only when its measured
size is under ``spark.sql.autoBroadcastJoinThreshold`` (checked again at run
time by adaptive execution); otherwise both sides shuffle on the key and a hot
thread is split by adaptive skew-join handling.  Where the result is per
thread, comments are aggregated by ``link_id`` before the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.operators.ranking import number_rows
from skein.sources.tables import Tables


def comments_with_submission(comments: DataFrame, submissions: DataFrame) -> DataFrame:
    """Each comment with its thread's submission (title, author, time), or NULLs."""
    subs = (submissions.select(F.col("id").alias("sid"), F.col("title").alias("submission_title"),
                               F.col("author").alias("submission_author"),
                               F.col("created_utc").alias("submission_created_utc"))
            .distinct())
    joined = comments.select("id", "link_id", "created_utc").join(
        subs, F.col("link_id") == F.col("sid"), "left")
    return joined.select("id", "link_id", "created_utc", "submission_title",
                         "submission_author", "submission_created_utc")


COMMENTS_WITH_SUBMISSION_SQL = """
WITH s AS (SELECT DISTINCT id, title, author, created_utc FROM forum_submissions)
SELECT c.id, c.link_id, c.created_utc, s.title AS submission_title, s.author AS submission_author,
       s.created_utc AS submission_created_utc
FROM forum_comments c LEFT JOIN s ON c.link_id = s.id
"""


def run_comments_with_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return comments_with_submission(t.comments, t.submissions)


def posts(submissions: DataFrame, comments: DataFrame, cols: list[str]) -> DataFrame:
    """Rows of both tables with a ``kind`` column ('submission' or 'comment')."""
    s = submissions.select(F.lit("submission").alias("kind"), *cols)
    c = comments.select(F.lit("comment").alias("kind"), *cols)
    return s.unionByName(c)


def comments_with_parent(comments: DataFrame, submissions: DataFrame) -> DataFrame:
    """Each comment with the submission or comment it replies to, or NULLs."""
    parents = (posts(submissions, comments, ["id", "author", "created_utc"])
               .select(F.col("kind").alias("parent_kind"), F.col("id").alias("pid"),
                       F.col("author").alias("parent_author"),
                       F.col("created_utc").alias("parent_created_utc"))
               .distinct())
    joined = comments.select("id", "parent_id").join(parents, F.col("parent_id") == F.col("pid"), "left")
    return joined.select("id", "parent_id", "parent_kind", "parent_author", "parent_created_utc")


COMMENTS_WITH_PARENT_SQL = """
WITH p AS (SELECT DISTINCT * FROM (
             SELECT 'submission' AS kind, id, author, created_utc FROM forum_submissions
             UNION ALL SELECT 'comment', id, author, created_utc FROM forum_comments))
SELECT c.id, c.parent_id, p.kind AS parent_kind, p.author AS parent_author,
       p.created_utc AS parent_created_utc
FROM forum_comments c LEFT JOIN p ON c.parent_id = p.id
"""


def run_comments_with_parent(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return comments_with_parent(t.comments, t.submissions)


def reply_graph_edges(comments: DataFrame) -> DataFrame:
    """Distinct directed edges parent -> reply; repeated rows collapse."""
    return (comments.where(F.col("parent_id").isNotNull() & F.col("id").isNotNull())
            .select(F.col("parent_id").alias("src"), F.col("id").alias("dst")).distinct())


REPLY_GRAPH_EDGES_SQL = """
SELECT DISTINCT parent_id AS src, id AS dst FROM forum_comments
WHERE parent_id IS NOT NULL AND id IS NOT NULL
"""


def reply_graph_vertices(comments: DataFrame) -> DataFrame:
    """Every endpoint of the reply graph, parents never loaded included."""
    edges = reply_graph_edges(comments)
    return (edges.select(F.col("src").alias("vertex"))
            .union(edges.select(F.col("dst").alias("vertex"))).distinct())


REPLY_GRAPH_VERTICES_SQL = """
SELECT parent_id AS vertex FROM forum_comments WHERE parent_id IS NOT NULL AND id IS NOT NULL
UNION
SELECT id FROM forum_comments WHERE parent_id IS NOT NULL AND id IS NOT NULL
"""


def run_reply_graph_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return reply_graph_edges(Tables(spark, data_dir).comments)


def run_reply_graph_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    return reply_graph_vertices(Tables(spark, data_dir).comments)


def thread_summary(submissions: DataFrame, comments: DataFrame) -> DataFrame:
    """Per submission: loaded comments, commenters, first and last comment, declared count."""
    per_thread = (comments.where(F.col("link_id").isNotNull())
                  .groupBy("link_id")
                  .agg(F.countDistinct("id").alias("comments"),
                       F.countDistinct("author").alias("commenters"),
                       F.min("created_utc").alias("first_comment_utc"),
                       F.max("created_utc").alias("last_comment_utc")))
    subs = (submissions.where(F.col("id").isNotNull()).groupBy("id")
            .agg(F.max("num_comments").alias("declared")))
    joined = subs.join(per_thread, subs["id"] == per_thread["link_id"], "left")
    return joined.select("id",
                         F.coalesce("comments", F.lit(0)).alias("comments"),
                         F.coalesce("commenters", F.lit(0)).alias("commenters"),
                         "first_comment_utc", "last_comment_utc", "declared")


THREAD_SUMMARY_SQL = """
WITH t AS (SELECT link_id, count(DISTINCT id) AS comments, count(DISTINCT author) AS commenters,
                  min(created_utc) AS first_comment_utc, max(created_utc) AS last_comment_utc
           FROM forum_comments WHERE link_id IS NOT NULL GROUP BY link_id),
     s AS (SELECT id, max(num_comments) AS declared FROM forum_submissions
           WHERE id IS NOT NULL GROUP BY id)
SELECT s.id, coalesce(t.comments, 0) AS comments, coalesce(t.commenters, 0) AS commenters,
       t.first_comment_utc, t.last_comment_utc, s.declared
FROM s LEFT JOIN t ON s.id = t.link_id
"""


def run_thread_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return thread_summary(t.submissions, t.comments)


def orphan_comments(comments: DataFrame, submissions: DataFrame) -> DataFrame:
    """Distinct (id, link_id) of comments whose thread submission is not loaded."""
    subs = submissions.select(F.col("id").alias("link_id")).where(F.col("link_id").isNotNull())
    return (comments.where(F.col("link_id").isNotNull()).select("id", "link_id").distinct()
            .join(subs, "link_id", "left_anti").select("id", "link_id"))


ORPHAN_COMMENTS_SQL = """
SELECT DISTINCT id, link_id FROM forum_comments c
WHERE link_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM forum_submissions s WHERE s.id = c.link_id)
"""


def run_orphan_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return orphan_comments(t.comments, t.submissions)


def author_reply_pairs(comments: DataFrame, submissions: DataFrame) -> DataFrame:
    """Replies from each author to each parent's author."""
    replies = (comments.where(F.col("author").isNotNull() & F.col("parent_id").isNotNull())
               .select("id", F.col("author").alias("from_author"), "parent_id").distinct())
    parents = (posts(submissions, comments, ["id", "author"])
               .where(F.col("author").isNotNull())
               .select(F.col("id").alias("pid"), F.col("author").alias("to_author")).distinct())
    joined = replies.join(parents, replies["parent_id"] == parents["pid"])
    return joined.groupBy("from_author", "to_author").agg(F.count(F.lit(1)).alias("replies"))


AUTHOR_REPLY_PAIRS_SQL = """
WITH r AS (SELECT DISTINCT id, author, parent_id FROM forum_comments
           WHERE author IS NOT NULL AND parent_id IS NOT NULL),
     p AS (SELECT DISTINCT id, author FROM (
             SELECT id, author FROM forum_submissions UNION ALL SELECT id, author FROM forum_comments)
           WHERE author IS NOT NULL)
SELECT r.author AS from_author, p.author AS to_author, count(*) AS replies
FROM r JOIN p ON r.parent_id = p.id GROUP BY 1, 2
"""


def run_author_reply_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return author_reply_pairs(t.comments, t.submissions)


def reply_delay(comments: DataFrame, submissions: DataFrame) -> DataFrame:
    """Seconds from the parent's time to the reply's time (negative if dated earlier)."""
    replies = (comments.where(F.col("id").isNotNull() & F.col("parent_id").isNotNull()
                              & F.col("created_utc").isNotNull())
               .select("id", "parent_id", "created_utc").distinct())
    parents = (posts(submissions, comments, ["id", "created_utc"])
               .where(F.col("created_utc").isNotNull())
               .select(F.col("id").alias("pid"), F.col("created_utc").alias("parent_utc")).distinct())
    joined = replies.join(parents, replies["parent_id"] == parents["pid"])
    return joined.select("id", "parent_id",
                         (F.col("created_utc") - F.col("parent_utc")).alias("delay_seconds"))


REPLY_DELAY_SQL = """
WITH r AS (SELECT DISTINCT id, parent_id, created_utc FROM forum_comments
           WHERE id IS NOT NULL AND parent_id IS NOT NULL AND created_utc IS NOT NULL),
     p AS (SELECT DISTINCT id, created_utc FROM (
             SELECT id, created_utc FROM forum_submissions UNION ALL SELECT id, created_utc FROM forum_comments)
           WHERE created_utc IS NOT NULL)
SELECT r.id, r.parent_id, r.created_utc - p.created_utc AS delay_seconds
FROM r JOIN p ON r.parent_id = p.id
"""


def run_reply_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return reply_delay(t.comments, t.submissions)


def thread_lifetime(submissions: DataFrame, comments: DataFrame) -> DataFrame:
    """Per submission with loaded comments: seconds from posting to its last comment.

    Comments are reduced to one row per thread before the join; the
    submission's time is its earliest ``created_utc`` over repeated rows, and
    its community the first by name if those differ.
    Comments dated before their submission give a negative lifetime.
    """
    last = (comments.where(F.col("link_id").isNotNull() & F.col("created_utc").isNotNull())
            .groupBy("link_id").agg(F.max("created_utc").alias("last_comment_utc"),
                                    F.count(F.lit(1)).alias("comments")))
    posted = (submissions.where(F.col("id").isNotNull() & F.col("created_utc").isNotNull())
              .groupBy("id").agg(F.min("subreddit").alias("subreddit"), F.min("created_utc").alias("posted_utc")))
    joined = posted.join(last, posted["id"] == last["link_id"])
    return joined.select("id", "subreddit", "posted_utc", "last_comment_utc", "comments",
                         (F.col("last_comment_utc") - F.col("posted_utc")).alias("lifetime_seconds"))


THREAD_LIFETIME_SQL = """
WITH l AS (SELECT link_id, max(created_utc) AS last_comment_utc, count(*) AS comments
           FROM forum_comments WHERE link_id IS NOT NULL AND created_utc IS NOT NULL GROUP BY link_id),
     p AS (SELECT id, min(subreddit) AS subreddit, min(created_utc) AS posted_utc FROM forum_submissions
           WHERE id IS NOT NULL AND created_utc IS NOT NULL GROUP BY id)
SELECT p.id, p.subreddit, p.posted_utc, l.last_comment_utc, l.comments,
       l.last_comment_utc - p.posted_utc AS lifetime_seconds
FROM p JOIN l ON p.id = l.link_id
"""


def run_thread_lifetime(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return thread_lifetime(t.submissions, t.comments)


# --- controversial_threads -------------------------------------------------------------------

def controversial_threads(comments: DataFrame, min_comments: int = 10) -> DataFrame:
    """Threads of at least ``min_comments`` comments, ranked by their share of controversial ones.

    Comments are told apart by id, so repeated rows change nothing.
    """
    by_id = (comments.where(F.col("link_id").isNotNull()).groupBy("link_id", "id")
             .agg(F.max(F.coalesce(F.col("controversiality") == 1, F.lit(False))).alias("_marked")))
    shares = (by_id.groupBy("link_id")
              .agg(F.count("id").alias("comments"), F.count_if(F.col("_marked") & F.col("id").isNotNull())
                   .alias("controversial"))
              .where(F.col("comments") >= min_comments)
              .withColumn("share", F.col("controversial") / F.col("comments")))
    return number_rows(shares, [F.desc("share"), F.desc("comments"), F.asc("link_id")])


CONTROVERSIAL_THREADS_SQL = """
WITH t AS (SELECT link_id, count(DISTINCT id) AS comments,
                  count(DISTINCT id) FILTER (WHERE controversiality = 1) AS controversial
           FROM forum_comments WHERE link_id IS NOT NULL GROUP BY link_id HAVING count(DISTINCT id) >= 10)
SELECT row_number() OVER (ORDER BY controversial::DOUBLE / comments DESC, comments DESC, link_id) AS rank,
       link_id, comments, controversial, controversial::DOUBLE / comments AS share
FROM t
"""


def run_controversial_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    return controversial_threads(Tables(spark, data_dir).comments)
