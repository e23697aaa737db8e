"""Selective reads: one community's month, an author's posts, ids, threads.

All of these are filters on plain columns compared with literals, so Spark
pushes them into the Parquet scan (``PushedFilters``), where row-group
statistics and, after ``skein.plans.layout.cluster_tables``, sort order and
bloom filters skip most of the data.  Parameters are bound as literals, never
pasted into SQL text, so a community named ``cook's_corner`` matches as a value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.functions.columns import month_bounds
from skein.sources.tables import Tables

# Id lists up to this length become an IN filter pushed to the scan; longer
# lists are joined as a table.
ID_LIST_FILTER_LIMIT = 1000

COMMENTS_IN_MONTH_COLUMNS = ["subreddit", "author", "created_utc", "score", "body", "id",
                             "parent_id", "link_id"]
SUBMISSIONS_IN_MONTH_COLUMNS = ["subreddit", "author", "created_utc", "score", "title",
                                "selftext", "id"]


def _in_month(df: DataFrame, subreddit: str, year: int, month: int, include_start: bool) -> DataFrame:
    lo, hi = month_bounds(year, month)
    t = F.col("created_utc")
    lower = t >= F.lit(lo) if include_start else t > F.lit(lo)
    return df.where((F.col("subreddit") == F.lit(subreddit)) & lower & (t < F.lit(hi)))


def comments_in_month(comments: DataFrame, subreddit: str, year: int, month: int,
                      include_start: bool = False) -> DataFrame:
    """One community's comments in one UTC month.

    Both bounds are exclusive by default, so a comment at the month's very
    first second is left out; ``include_start=True`` gives a half-open month.
    """
    return _in_month(comments, subreddit, year, month, include_start).select(*COMMENTS_IN_MONTH_COLUMNS)


def submissions_in_month(submissions: DataFrame, subreddit: str, year: int, month: int,
                         include_start: bool = False) -> DataFrame:
    """One community's submissions in one UTC month; bounds as in ``comments_in_month``."""
    return _in_month(submissions, subreddit, year, month, include_start).select(*SUBMISSIONS_IN_MONTH_COLUMNS)


COMMENTS_IN_MONTH_SQL = """
SELECT subreddit, author, created_utc, score, body, id, parent_id, link_id FROM forum_comments
WHERE subreddit = 'home_bakers' AND created_utc > 1701388800 AND created_utc < 1704067200
"""

SUBMISSIONS_IN_MONTH_SQL = """
SELECT subreddit, author, created_utc, score, title, selftext, id FROM forum_submissions
WHERE subreddit = 'home_bakers' AND created_utc > 1706745600 AND created_utc < 1709251200
"""


def run_comments_in_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments of ``home_bakers`` in December 2023."""
    return comments_in_month(Tables(spark, data_dir).comments, "home_bakers", 2023, 12)


def run_submissions_in_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submissions of ``home_bakers`` in February 2024."""
    return submissions_in_month(Tables(spark, data_dir).submissions, "home_bakers", 2024, 2)


def preview_submissions(submissions: DataFrame, n: int = 10) -> DataFrame:
    """Any ``n`` submissions, to see what a dataset holds."""
    return submissions.select("subreddit", "title", "author", "created_utc").limit(n)


def run_preview_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    return preview_submissions(Tables(spark, data_dir).submissions)


def _both(submissions: DataFrame, comments: DataFrame, cols: list[str], cond_s, cond_c) -> DataFrame:
    s = submissions.where(cond_s).select(F.lit("submission").alias("kind"), *cols)
    c = comments.where(cond_c).select(F.lit("comment").alias("kind"), *cols)
    return s.unionByName(c)


def _id_filter(df: DataFrame, ids: Sequence[str]) -> DataFrame:
    ids = list(dict.fromkeys(ids))
    if len(ids) <= ID_LIST_FILTER_LIMIT:
        return df.where(F.col("id").isin(ids))
    keys = df.sparkSession.createDataFrame([(i,) for i in ids], "id string")
    return df.join(keys, "id", "left_semi")


def lookup_by_id(submissions: DataFrame, comments: DataFrame, ids: Sequence[str]) -> DataFrame:
    """Rows of both tables whose id equals one of ``ids`` exactly."""
    cols = ["id", "subreddit", "author", "created_utc", "score"]
    s = _id_filter(submissions, ids).select(F.lit("submission").alias("kind"), *cols)
    c = _id_filter(comments, ids).select(F.lit("comment").alias("kind"), *cols)
    return s.unionByName(c)


LOOKUP_BY_ID_SQL = """
SELECT 'submission' AS kind, id, subreddit, author, created_utc, score FROM forum_submissions
WHERE id IN ('t3_100000', 't3_10063z', 't3_1z141z4', 't1_1z141z4', 't1_gone', 'T3_100000')
UNION ALL
SELECT 'comment', id, subreddit, author, created_utc, score FROM forum_comments
WHERE id IN ('t3_100000', 't3_10063z', 't3_1z141z4', 't1_1z141z4', 't1_gone', 'T3_100000')
"""


def run_lookup_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    ids = ["t3_100000", "t3_10063z", "t3_1z141z4", "t1_1z141z4", "t1_gone", "T3_100000"]
    return lookup_by_id(t.submissions, t.comments, ids)


def lookup_by_author(submissions: DataFrame, comments: DataFrame, author: str,
                     start: int | None = None, end: int | None = None) -> DataFrame:
    """An author's posts and comments in all communities, in ``[start, end)``."""
    cond = F.col("author") == F.lit(author)
    if start is not None:
        cond = cond & (F.col("created_utc") >= F.lit(start))
    if end is not None:
        cond = cond & (F.col("created_utc") < F.lit(end))
    return _both(submissions, comments, ["id", "subreddit", "created_utc", "score"], cond, cond)


LOOKUP_BY_AUTHOR_SQL = """
SELECT 'submission' AS kind, id, subreddit, created_utc, score FROM forum_submissions
WHERE author = 'quiet_otter' AND created_utc >= 1672531200 AND created_utc < 1704067200
UNION ALL
SELECT 'comment', id, subreddit, created_utc, score FROM forum_comments
WHERE author = 'quiet_otter' AND created_utc >= 1672531200 AND created_utc < 1704067200
"""


def run_lookup_by_author(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts and comments of ``quiet_otter`` during 2023."""
    t = Tables(spark, data_dir)
    return lookup_by_author(t.submissions, t.comments, "quiet_otter", 1672531200, 1704067200)


def lookup_by_community_author(comments: DataFrame, subreddit: str, author: str,
                               min_score: int | None = None, max_score: int | None = None) -> DataFrame:
    """An author's comments in one community, optionally within a closed score range."""
    cond = (F.col("subreddit") == F.lit(subreddit)) & (F.col("author") == F.lit(author))
    if min_score is not None:
        cond = cond & (F.col("score") >= F.lit(min_score))
    if max_score is not None:
        cond = cond & (F.col("score") <= F.lit(max_score))
    return comments.where(cond).select("id", "created_utc", "score", "body")


LOOKUP_BY_COMMUNITY_AUTHOR_SQL = """
SELECT id, created_utc, score, body FROM forum_comments
WHERE subreddit = 'home_bakers' AND author = 'quiet_otter' AND score BETWEEN 1 AND 10
"""


def run_lookup_by_community_author(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookup_by_community_author(Tables(spark, data_dir).comments, "home_bakers", "quiet_otter", 1, 10)


def lookup_by_time_range(submissions: DataFrame, comments: DataFrame, start: int, end: int) -> DataFrame:
    """Posts and comments of all communities with ``start <= created_utc < end``."""
    cond = (F.col("created_utc") >= F.lit(start)) & (F.col("created_utc") < F.lit(end))
    return _both(submissions, comments, ["id", "subreddit", "created_utc"], cond, cond)


LOOKUP_BY_TIME_RANGE_SQL = """
SELECT 'submission' AS kind, id, subreddit, created_utc FROM forum_submissions
WHERE created_utc >= 1708819200 AND created_utc < 1709510400
UNION ALL
SELECT 'comment', id, subreddit, created_utc FROM forum_comments
WHERE created_utc >= 1708819200 AND created_utc < 1709510400
"""


def run_lookup_by_time_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Everything from 2024-02-25 up to 2024-03-04 (UTC)."""
    t = Tables(spark, data_dir)
    return lookup_by_time_range(t.submissions, t.comments, 1708819200, 1709510400)


def lookup_thread_comments(comments: DataFrame, link_id: str) -> DataFrame:
    """All comments of one thread, whatever their depth."""
    return (comments.where(F.col("link_id") == F.lit(link_id))
            .select("id", "parent_id", "author", "created_utc", "score", "body"))


LOOKUP_THREAD_COMMENTS_SQL = """
SELECT id, parent_id, author, created_utc, score, body FROM forum_comments WHERE link_id = 't3_100000'
"""


def run_lookup_thread_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookup_thread_comments(Tables(spark, data_dir).comments, "t3_100000")


def lookup_direct_replies(comments: DataFrame, parents: Sequence[str]) -> DataFrame:
    """Direct replies to the given submissions or comments."""
    return (comments.where(F.col("parent_id").isin(list(parents)))
            .select("parent_id", "id", "author", "created_utc"))


LOOKUP_DIRECT_REPLIES_SQL = """
SELECT parent_id, id, author, created_utc FROM forum_comments
WHERE parent_id IN ('t3_100000', 't3_10063z')
"""


def run_lookup_direct_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookup_direct_replies(Tables(spark, data_dir).comments, ["t3_100000", "t3_10063z"])
