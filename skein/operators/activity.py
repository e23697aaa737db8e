"""Community and author activity: counts, distinct authors, spans and rankings.

Every operator is a plain aggregation plan.  Spark aggregates partially before
each shuffle, so a community or author holding a large share of the rows is
pre-counted on every map task instead of being sent whole to one reducer.
Distinct counts are planned as a two-step aggregation (first on
``group, value``, then on ``group``), which is skew-safe in the same way.
Per-community rankings filter ``row_number() <= k``; Spark turns that into a
partial per-partition top-k before the shuffle (``WindowGroupLimit``).

Each ``*_SQL`` constant states the same result in plain SQL (DuckDB dialect)
over the tables ``forum_submissions`` and ``forum_comments``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skein.functions.columns import utc_day, utc_month, utc_year
from skein.sources.tables import Tables

DELETED = "[deleted]"
REMOVED = "[removed]"

# DuckDB expression: UTC timestamp of an epoch column.
_TS = "make_timestamp(CAST({c} AS BIGINT) * 1000000)"


def _ts(c: str) -> str:
    return _TS.format(c=c)


# --- yearly_activity ----------------------------------------------------------

def yearly_activity(submissions: DataFrame) -> DataFrame:
    """Posts and exact distinct authors per UTC year (a string) and community."""
    return (submissions
            .groupBy(utc_year("created_utc").alias("year"), "subreddit")
            .agg(F.count(F.lit(1)).alias("posts"), F.countDistinct("author").alias("authors"))
            .orderBy(F.asc_nulls_first("year"), F.asc_nulls_first("subreddit")))


YEARLY_ACTIVITY_SQL = f"""
SELECT strftime({_ts('created_utc')}, '%Y') AS year, subreddit,
       count(*) AS posts, count(DISTINCT author) AS authors
FROM forum_submissions GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2 NULLS FIRST
"""


def run_yearly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return yearly_activity(Tables(spark, data_dir).submissions)


# --- comment_yearly_activity ----------------------------------------------------

def comment_yearly_activity(comments: DataFrame) -> DataFrame:
    """Comments and exact distinct commenters per UTC year and community."""
    return (comments
            .groupBy(utc_year("created_utc").alias("year"), "subreddit")
            .agg(F.count(F.lit(1)).alias("comments"), F.countDistinct("author").alias("authors")))


COMMENT_YEARLY_ACTIVITY_SQL = f"""
SELECT strftime({_ts('created_utc')}, '%Y') AS year, subreddit,
       count(*) AS comments, count(DISTINCT author) AS authors
FROM forum_comments GROUP BY 1, 2
"""


def run_comment_yearly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return comment_yearly_activity(Tables(spark, data_dir).comments)


# --- community_date_span --------------------------------------------------------

def community_date_span(submissions: DataFrame) -> DataFrame:
    """First and latest UTC post date ('YYYY-MM-DD') per community.

    The minimum and maximum are taken on the epoch and formatted once per
    group, not per row.
    """
    agg = submissions.groupBy("subreddit").agg(F.min("created_utc").alias("lo"),
                                               F.max("created_utc").alias("hi"))
    return (agg.select(utc_day("lo").alias("first_post"), utc_day("hi").alias("latest_post"), "subreddit")
               .orderBy(F.asc_nulls_first("subreddit")))


COMMUNITY_DATE_SPAN_SQL = f"""
SELECT strftime({_ts('min(created_utc)')}, '%Y-%m-%d') AS first_post,
       strftime({_ts('max(created_utc)')}, '%Y-%m-%d') AS latest_post, subreddit
FROM forum_submissions GROUP BY subreddit ORDER BY subreddit NULLS FIRST
"""


def run_community_date_span(spark: SparkSession, data_dir: str) -> DataFrame:
    return community_date_span(Tables(spark, data_dir).submissions)


# --- author_score_stats ---------------------------------------------------------

def author_score_stats(comments: DataFrame) -> DataFrame:
    """Comment count and mean score per community and author, best mean first."""
    return (comments.groupBy("subreddit", "author")
            .agg(F.count(F.lit(1)).alias("count"), F.avg("score").alias("avgscore"))
            .orderBy(F.asc_nulls_first("subreddit"), F.desc_nulls_last("avgscore"),
                     F.asc_nulls_last("author")))


AUTHOR_SCORE_STATS_SQL = """
SELECT subreddit, author, count(*) AS count, avg(score) AS avgscore
FROM forum_comments GROUP BY subreddit, author
ORDER BY subreddit NULLS FIRST, avgscore DESC NULLS LAST, author NULLS LAST
"""


def run_author_score_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return author_score_stats(Tables(spark, data_dir).comments)


# --- top_authors ------------------------------------------------------------------

def top_authors(comments: DataFrame, subreddit: str, k: int = 10) -> DataFrame:
    """The ``k`` authors with most comments in one community.

    Ties are broken by author in code-point order with NULL last, so the
    result is deterministic.  Plans as a partial aggregate and a top-k.
    """
    return (comments.where(F.col("subreddit") == F.lit(subreddit))
            .groupBy("author").agg(F.count(F.lit(1)).alias("cnt"))
            .orderBy(F.desc("cnt"), F.asc_nulls_last("author"))
            .limit(k))


TOP_AUTHORS_SQL = """
SELECT author, count(*) AS cnt FROM forum_comments WHERE subreddit = 'home_bakers'
GROUP BY author ORDER BY cnt DESC, author ASC NULLS LAST LIMIT 10
"""


def run_top_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top commenters of the example community ``home_bakers``."""
    return top_authors(Tables(spark, data_dir).comments, "home_bakers")


# --- top_authors_all_communities -----------------------------------------------------

def top_per_group(df: DataFrame, group: str, order: list, k: int, rank_name: str = "rank") -> DataFrame:
    """Keep the first ``k`` rows of every group by ``order``, numbered from 1."""
    w = Window.partitionBy(group).orderBy(*order)
    return (df.withColumn(rank_name, F.row_number().over(w))
              .where(F.col(rank_name) <= k)
              .withColumn(rank_name, F.col(rank_name).cast("bigint")))


def top_authors_all_communities(comments: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most active commenters of every community, ranked 1 to ``k``."""
    counts = (comments.where(F.col("subreddit").isNotNull())
              .groupBy("subreddit", "author").agg(F.count(F.lit(1)).alias("cnt")))
    ranked = top_per_group(counts, "subreddit", [F.desc("cnt"), F.asc_nulls_last("author")], k)
    return ranked.select("subreddit", "rank", "author", "cnt")


TOP_AUTHORS_ALL_COMMUNITIES_SQL = """
SELECT subreddit, rank, author, cnt FROM (
  SELECT subreddit, author, cnt,
         row_number() OVER (PARTITION BY subreddit ORDER BY cnt DESC, author ASC NULLS LAST) AS rank
  FROM (SELECT subreddit, author, count(*) AS cnt FROM forum_comments
        WHERE subreddit IS NOT NULL GROUP BY subreddit, author))
WHERE rank <= 10
"""


def run_top_authors_all_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_authors_all_communities(Tables(spark, data_dir).comments)


# --- community_monthly_activity ---------------------------------------------------------

def _tagged(submissions: DataFrame, comments: DataFrame, cols: list[str]) -> DataFrame:
    """Rows of both tables with an ``is_sub`` flag, projected to ``cols``."""
    s = submissions.select(*cols, F.lit(True).alias("is_sub"))
    c = comments.select(*cols, F.lit(False).alias("is_sub"))
    return s.unionByName(c)


def community_monthly_activity(submissions: DataFrame, comments: DataFrame) -> DataFrame:
    """Monthly submissions, comments and distinct active authors per community."""
    both = (_tagged(submissions, comments, ["subreddit", "created_utc", "author"])
            .where(F.col("subreddit").isNotNull() & F.col("created_utc").isNotNull()))
    return (both.groupBy("subreddit", utc_month("created_utc").alias("month"))
            .agg(F.count_if(F.col("is_sub")).alias("submissions"),
                 F.count_if(~F.col("is_sub")).alias("comments"),
                 F.countDistinct("author").alias("active_authors")))


COMMUNITY_MONTHLY_ACTIVITY_SQL = f"""
WITH both_tables AS (
  SELECT subreddit, created_utc, author, true AS is_sub FROM forum_submissions
  UNION ALL SELECT subreddit, created_utc, author, false FROM forum_comments)
SELECT subreddit, strftime({_ts('created_utc')}, '%Y-%m') AS month,
       count(*) FILTER (WHERE is_sub) AS submissions,
       count(*) FILTER (WHERE NOT is_sub) AS comments,
       count(DISTINCT author) AS active_authors
FROM both_tables WHERE subreddit IS NOT NULL AND created_utc IS NOT NULL GROUP BY 1, 2
"""


def run_community_monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return community_monthly_activity(t.submissions, t.comments)


# --- author_activity_summary ---------------------------------------------------------

def author_activity_summary(submissions: DataFrame, comments: DataFrame) -> DataFrame:
    """Per author and community: posts, comments, comment score, first and last activity."""
    s = submissions.select("author", "subreddit", "created_utc",
                           F.lit(True).alias("is_sub"), F.lit(None).cast("bigint").alias("score"))
    c = comments.select("author", "subreddit", "created_utc", F.lit(False).alias("is_sub"), "score")
    both = s.unionByName(c).where(F.col("author").isNotNull() & F.col("subreddit").isNotNull())
    return (both.groupBy("author", "subreddit")
            .agg(F.count_if(F.col("is_sub")).alias("submissions"),
                 F.count_if(~F.col("is_sub")).alias("comments"),
                 F.sum("score").alias("comment_score"),
                 F.min("created_utc").alias("first_utc"),
                 F.max("created_utc").alias("last_utc")))


AUTHOR_ACTIVITY_SUMMARY_SQL = """
WITH both_tables AS (
  SELECT author, subreddit, created_utc, true AS is_sub, CAST(NULL AS BIGINT) AS score FROM forum_submissions
  UNION ALL SELECT author, subreddit, created_utc, false, score FROM forum_comments)
SELECT author, subreddit,
       count(*) FILTER (WHERE is_sub) AS submissions,
       count(*) FILTER (WHERE NOT is_sub) AS comments,
       sum(score) AS comment_score, min(created_utc) AS first_utc, max(created_utc) AS last_utc
FROM both_tables WHERE author IS NOT NULL AND subreddit IS NOT NULL GROUP BY 1, 2
"""


def run_author_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return author_activity_summary(t.submissions, t.comments)


# --- new_authors_per_month ------------------------------------------------------------

def new_authors_per_month(comments: DataFrame) -> DataFrame:
    """Authors whose first comment in a community falls in each month."""
    first = (comments
             .where(F.col("subreddit").isNotNull() & F.col("created_utc").isNotNull()
                    & F.col("author").isNotNull() & (F.col("author") != DELETED))
             .groupBy("subreddit", "author").agg(F.min("created_utc").alias("first_utc")))
    return (first.groupBy("subreddit", utc_month("first_utc").alias("month"))
            .agg(F.count(F.lit(1)).alias("new_authors")))


NEW_AUTHORS_PER_MONTH_SQL = f"""
SELECT subreddit, strftime({_ts('first_utc')}, '%Y-%m') AS month, count(*) AS new_authors
FROM (SELECT subreddit, author, min(created_utc) AS first_utc FROM forum_comments
      WHERE subreddit IS NOT NULL AND created_utc IS NOT NULL AND author IS NOT NULL
        AND author <> '[deleted]' GROUP BY 1, 2)
GROUP BY 1, 2
"""


def run_new_authors_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return new_authors_per_month(Tables(spark, data_dir).comments)


# --- hourly_activity_profile ----------------------------------------------------------

def hourly_activity_profile(comments: DataFrame) -> DataFrame:
    """Comments per community by UTC ISO weekday (1 = Monday) and hour.

    Both come from integer arithmetic on the epoch: 1970-01-01 was a Thursday.
    """
    t = F.col("created_utc")
    days = F.floor(t / 86400)
    weekday = (F.pmod(days + 3, 7) + 1).cast("int")
    hour = F.floor(F.pmod(t, 86400) / 3600).cast("int")
    return (comments.where(F.col("subreddit").isNotNull() & t.isNotNull())
            .groupBy("subreddit", weekday.alias("weekday"), hour.alias("hour"))
            .agg(F.count(F.lit(1)).alias("comments")))


HOURLY_ACTIVITY_PROFILE_SQL = f"""
SELECT subreddit, CAST(isodow({_ts('created_utc')}) AS INTEGER) AS weekday,
       CAST(hour({_ts('created_utc')}) AS INTEGER) AS hour, count(*) AS comments
FROM forum_comments WHERE subreddit IS NOT NULL AND created_utc IS NOT NULL GROUP BY 1, 2, 3
"""


def run_hourly_activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly_activity_profile(Tables(spark, data_dir).comments)


# --- top_domains_per_community ---------------------------------------------------------

def url_host(url) -> "F.Column":
    """Lower-cased host: text after the first '://' up to '/', '?', '#' or the end."""
    return F.lower(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1))


def top_domains_per_community(submissions: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` hosts most linked by each community's link posts (distinct posts)."""
    links = (submissions
             .where((F.col("is_self") == F.lit(False)) & F.col("subreddit").isNotNull()
                    & F.col("url").contains("://"))
             .select("subreddit", url_host(F.col("url")).alias("host"), "id"))
    counts = links.groupBy("subreddit", "host").agg(F.countDistinct("id").alias("posts"))
    ranked = top_per_group(counts, "subreddit", [F.desc("posts"), F.asc("host")], k)
    return ranked.select("subreddit", "rank", "host", "posts")


TOP_DOMAINS_PER_COMMUNITY_SQL = """
SELECT subreddit, rank, host, posts FROM (
  SELECT subreddit, host, posts,
         row_number() OVER (PARTITION BY subreddit ORDER BY posts DESC, host ASC) AS rank
  FROM (SELECT subreddit, lower(regexp_extract(url, '(?s)^.*?://([^/?#]*)', 1)) AS host,
               count(DISTINCT id) AS posts
        FROM forum_submissions
        WHERE is_self = false AND subreddit IS NOT NULL AND contains(url, '://')
        GROUP BY 1, 2))
WHERE rank <= 3
"""


def run_top_domains_per_community(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_domains_per_community(Tables(spark, data_dir).submissions)


# --- community_profile -------------------------------------------------------------------

def community_profile(submissions: DataFrame, comments: DataFrame) -> DataFrame:
    """Distinct submissions, comments, authors and the activity span per community."""
    both = (_tagged(submissions, comments, ["subreddit", "id", "author", "created_utc"])
            .where(F.col("subreddit").isNotNull()))
    return (both.groupBy("subreddit")
            .agg(F.countDistinct(F.when(F.col("is_sub"), F.col("id"))).alias("submissions"),
                 F.countDistinct(F.when(~F.col("is_sub"), F.col("id"))).alias("comments"),
                 F.countDistinct("author").alias("authors"),
                 F.min("created_utc").alias("first_utc"),
                 F.max("created_utc").alias("last_utc")))


COMMUNITY_PROFILE_SQL = """
WITH both_tables AS (
  SELECT subreddit, id, author, created_utc, true AS is_sub FROM forum_submissions
  UNION ALL SELECT subreddit, id, author, created_utc, false FROM forum_comments)
SELECT subreddit,
       count(DISTINCT id) FILTER (WHERE is_sub) AS submissions,
       count(DISTINCT id) FILTER (WHERE NOT is_sub) AS comments,
       count(DISTINCT author) AS authors, min(created_utc) AS first_utc, max(created_utc) AS last_utc
FROM both_tables WHERE subreddit IS NOT NULL GROUP BY subreddit
"""


def run_community_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return community_profile(t.submissions, t.comments)


# --- keyword_mentions_monthly --------------------------------------------------------------

def nfc_lower(c) -> "F.Column":
    """NFC-normalised, lower-cased text, computed in the JVM with ICU."""
    composed = F.call_function("reflect", F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"),
                               c, F.lit(False))
    return F.when(c.isNotNull(), F.lower(composed))


def keyword_mentions_monthly(comments: DataFrame, keyword: str) -> DataFrame:
    """Distinct comments per community and month whose body mentions ``keyword``.

    Matching ignores case and Unicode composition: the body and the keyword
    are both NFC-normalised and lower-cased before a substring test.
    """
    import re
    import unicodedata

    needle = unicodedata.normalize("NFC", keyword).lower()
    rows = comments.where(F.col("subreddit").isNotNull() & F.col("created_utc").isNotNull()
                          & F.col("body").isNotNull())
    # Cheap prefilter before normalising: NFC and lower-casing never turn other
    # characters into the ASCII letters a-z except i and k (dotted capital I,
    # Kelvin sign), so a matching body already contains the keyword's longest
    # run of the other ASCII letters once lower-cased.
    runs = re.findall(r"[a-hjl-z]+", needle)
    if runs:
        rows = rows.where(F.lower(F.col("body")).contains(F.lit(max(runs, key=len))))
    hits = rows.where(nfc_lower(F.col("body")).contains(F.lit(needle)))
    return (hits.groupBy("subreddit", utc_month("created_utc").alias("month"))
            .agg(F.countDistinct("id").alias("mentions")))


KEYWORD_MENTIONS_MONTHLY_SQL = f"""
SELECT subreddit, strftime({_ts('created_utc')}, '%Y-%m') AS month, count(DISTINCT id) AS mentions
FROM forum_comments
WHERE subreddit IS NOT NULL AND created_utc IS NOT NULL AND body IS NOT NULL
  AND contains(lower(nfc_normalize(body)), lower(nfc_normalize('café')))
GROUP BY 1, 2
"""


def run_keyword_mentions_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly mentions of the example keyword ``café``."""
    return keyword_mentions_monthly(Tables(spark, data_dir).comments, "café")


# --- cross_community_authors ---------------------------------------------------------------

def cross_community_authors(comments: DataFrame) -> DataFrame:
    """Distinct shared commenters for every pair of communities that share any.

    The (author, community) pairs are de-duplicated first, then joined on the
    author.  The join is an equi-join, so adaptive execution splits an author
    who is active in very many communities over several tasks.
    """
    ac = (comments.where(F.col("subreddit").isNotNull() & F.col("author").isNotNull()
                         & (F.col("author") != DELETED))
          .select("author", "subreddit").distinct())
    a = ac.select("author", F.col("subreddit").alias("community_a"))
    b = ac.select("author", F.col("subreddit").alias("community_b"))
    pairs = a.join(b, "author").where(F.col("community_a") < F.col("community_b"))
    return pairs.groupBy("community_a", "community_b").agg(F.count(F.lit(1)).alias("shared_authors"))


CROSS_COMMUNITY_AUTHORS_SQL = """
WITH ac AS (SELECT DISTINCT author, subreddit FROM forum_comments
            WHERE subreddit IS NOT NULL AND author IS NOT NULL AND author <> '[deleted]')
SELECT a.subreddit AS community_a, b.subreddit AS community_b, count(*) AS shared_authors
FROM ac a JOIN ac b ON a.author = b.author AND a.subreddit < b.subreddit
GROUP BY 1, 2
"""


def run_cross_community_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    return cross_community_authors(Tables(spark, data_dir).comments)


# --- deleted_content_share ---------------------------------------------------------------------

def deleted_content_share(comments: DataFrame) -> DataFrame:
    """Share of comments per community whose author or body marks them deleted or removed."""
    deleted = ((F.col("author") == DELETED) | F.col("body").isin(DELETED, REMOVED))
    agg = (comments.where(F.col("subreddit").isNotNull()).groupBy("subreddit")
           .agg(F.count(F.lit(1)).alias("comments"),
                F.count_if(F.coalesce(deleted, F.lit(False))).alias("deleted")))
    return agg.withColumn("share", F.col("deleted") / F.col("comments"))


DELETED_CONTENT_SHARE_SQL = """
SELECT subreddit, count(*) AS comments,
       count(*) FILTER (WHERE coalesce(author = '[deleted]' OR body IN ('[deleted]', '[removed]'), false)) AS deleted,
       (count(*) FILTER (WHERE coalesce(author = '[deleted]' OR body IN ('[deleted]', '[removed]'), false)))::DOUBLE
         / count(*) AS share
FROM forum_comments WHERE subreddit IS NOT NULL GROUP BY subreddit
"""


def run_deleted_content_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return deleted_content_share(Tables(spark, data_dir).comments)


# --- monthly_counts (used by the monthly extract) -------------------------------------------------

def monthly_counts(submissions: DataFrame, comments: DataFrame) -> DataFrame:
    """Comments and submissions per community and half-open UTC month."""
    both = (_tagged(submissions, comments, ["subreddit", "created_utc"])
            .where(F.col("subreddit").isNotNull() & F.col("created_utc").isNotNull()))
    return (both.groupBy("subreddit", utc_month("created_utc").alias("month"))
            .agg(F.count_if(~F.col("is_sub")).alias("comments"),
                 F.count_if(F.col("is_sub")).alias("submissions")))


MONTHLY_COUNTS_SQL = f"""
WITH both_tables AS (
  SELECT subreddit, created_utc, true AS is_sub FROM forum_submissions
  UNION ALL SELECT subreddit, created_utc, false FROM forum_comments)
SELECT subreddit, strftime({_ts('created_utc')}, '%Y-%m') AS month,
       count(*) FILTER (WHERE NOT is_sub) AS comments, count(*) FILTER (WHERE is_sub) AS submissions
FROM both_tables WHERE subreddit IS NOT NULL AND created_utc IS NOT NULL GROUP BY 1, 2
"""


def comments_per_day(comments: DataFrame) -> DataFrame:
    """Comments per community and UTC day."""
    return (comments.where(F.col("subreddit").isNotNull() & F.col("created_utc").isNotNull())
            .groupBy("subreddit", utc_day("created_utc").alias("day"))
            .agg(F.count(F.lit(1)).alias("comments")))


COMMENTS_PER_DAY_SQL = f"""
SELECT subreddit, strftime({_ts('created_utc')}, '%Y-%m-%d') AS day, count(*) AS comments
FROM forum_comments WHERE subreddit IS NOT NULL AND created_utc IS NOT NULL GROUP BY 1, 2
"""


# --- author_retention_monthly ----------------------------------------------------------------

def _month_index(c) -> "F.Column":
    """Months since 1970-01 of an epoch column (UTC)."""
    ts = F.to_utc_timestamp(F.timestamp_seconds(c), F.current_timezone())
    return (F.year(ts) - 1970) * 12 + F.month(ts) - 1


def author_retention_monthly(comments: DataFrame) -> DataFrame:
    """Per community and month: active commenters, and how many also commented the month before.

    '[deleted]' and NULL authors are left out.  Both counts come from the
    distinct (community, author, month) triples, joined to themselves one
    month back on all three keys, so no group is ever gathered in one place.
    """
    active = (comments.where(F.col("subreddit").isNotNull() & F.col("created_utc").isNotNull()
                             & F.col("author").isNotNull() & (F.col("author") != DELETED))
              .select("subreddit", "author", _month_index(F.col("created_utc")).alias("m")).distinct())
    before = active.select("subreddit", "author", (F.col("m") + 1).alias("m"), F.lit(True).alias("seen"))
    joined = active.join(before, ["subreddit", "author", "m"], "left")
    agg = joined.groupBy("subreddit", "m").agg(F.count(F.lit(1)).alias("active_authors"),
                                               F.count("seen").alias("returning_authors"))
    month = F.format_string("%04d-%02d", (F.floor(F.col("m") / 12) + 1970).cast("int"),
                            (F.pmod(F.col("m"), 12) + 1).cast("int"))
    return agg.select("subreddit", month.alias("month"), "active_authors", "returning_authors")


AUTHOR_RETENTION_MONTHLY_SQL = f"""
WITH a AS (SELECT DISTINCT subreddit, author,
                  (year({_ts('created_utc')}) - 1970) * 12 + month({_ts('created_utc')}) - 1 AS m
           FROM forum_comments
           WHERE subreddit IS NOT NULL AND created_utc IS NOT NULL AND author IS NOT NULL
             AND author <> '[deleted]')
SELECT a.subreddit, printf('%04d-%02d', CAST(floor(a.m / 12) AS INTEGER) + 1970, a.m % 12 + 1) AS month,
       count(*) AS active_authors, count(b.author) AS returning_authors
FROM a LEFT JOIN a b ON a.subreddit = b.subreddit AND a.author = b.author AND a.m = b.m + 1
GROUP BY a.subreddit, a.m
"""


def run_author_retention_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return author_retention_monthly(Tables(spark, data_dir).comments)


# --- moderator_activity --------------------------------------------------------------------------

def moderator_activity(comments: DataFrame) -> DataFrame:
    """Comments marked as a moderator's or admin's per community and UTC month, and the accounts behind them."""
    mark = F.col("distinguished")
    official = comments.where(F.col("subreddit").isNotNull() & F.col("created_utc").isNotNull()
                              & mark.isin("moderator", "admin"))
    return (official.groupBy("subreddit", utc_month("created_utc").alias("month"))
            .agg(F.countDistinct("id").alias("comments"),
                 F.countDistinct(F.when(mark == "moderator", F.col("id"))).alias("moderator_comments"),
                 F.countDistinct(F.when(mark == "admin", F.col("id"))).alias("admin_comments"),
                 F.countDistinct(F.when(F.col("author") != DELETED, F.col("author"))).alias("accounts")))


MODERATOR_ACTIVITY_SQL = f"""
SELECT subreddit, strftime({_ts('created_utc')}, '%Y-%m') AS month, count(DISTINCT id) AS comments,
       count(DISTINCT id) FILTER (WHERE distinguished = 'moderator') AS moderator_comments,
       count(DISTINCT id) FILTER (WHERE distinguished = 'admin') AS admin_comments,
       count(DISTINCT author) FILTER (WHERE author <> '[deleted]') AS accounts
FROM forum_comments
WHERE subreddit IS NOT NULL AND created_utc IS NOT NULL AND distinguished IN ('moderator', 'admin')
GROUP BY 1, 2
"""


def run_moderator_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return moderator_activity(Tables(spark, data_dir).comments)


# --- community_migration -------------------------------------------------------------------------

def community_migration(comments: DataFrame) -> DataFrame:
    """How many people moved their main activity between communities from one UTC month to the next.

    A person's home in a month is the community with most of their comments
    (the first by name among equals).  Those who stayed are counted too.
    """
    rows = comments.where(F.col("subreddit").isNotNull() & F.col("created_utc").isNotNull()
                          & (F.col("author") != DELETED))
    counts = (rows.groupBy("author", utc_month("created_utc").alias("month"), "subreddit")
              .agg(F.countDistinct("id").alias("n")))
    homes = (counts.groupBy("author", "month")
             .agg(F.min(F.struct(-F.col("n"), "subreddit"))["subreddit"].alias("to_community")))
    # One row a month for each person.
    earlier = Window.partitionBy("author").orderBy("month")
    moves = homes.select("month", "to_community", F.lag("month").over(earlier).alias("_last"),
                         F.lag("to_community").over(earlier).alias("from_community"))
    follows = F.add_months(F.to_date(F.concat("_last", F.lit("-01"))), 1) == F.to_date(F.concat("month", F.lit("-01")))
    return (moves.where(follows).groupBy("month", "from_community", "to_community")
            .agg(F.count(F.lit(1)).alias("authors")))


COMMUNITY_MIGRATION_SQL = f"""
WITH c AS (SELECT author, date_trunc('month', {_ts('created_utc')}) AS m, subreddit, count(DISTINCT id) AS n
           FROM forum_comments WHERE subreddit IS NOT NULL AND created_utc IS NOT NULL AND author <> '[deleted]'
           GROUP BY 1, 2, 3),
     h AS (SELECT author, m, subreddit FROM c
           QUALIFY row_number() OVER (PARTITION BY author, m ORDER BY n DESC, subreddit) = 1)
SELECT strftime(b.m, '%Y-%m') AS month, a.subreddit AS from_community, b.subreddit AS to_community,
       count(*) AS authors
FROM h a JOIN h b ON a.author = b.author AND b.m = a.m + INTERVAL 1 MONTH
GROUP BY 1, 2, 3
"""


def run_community_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    return community_migration(Tables(spark, data_dir).comments)
