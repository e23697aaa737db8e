"""Approximate and sampled summaries for very large tables.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) and quantiles
Greenwald-Khanna summaries (``percentile_approx``); both are mergeable
aggregation buffers, so every map task summarises its share of a group
before the shuffle and no group is ever materialised.  Sampling is a
per-row Bernoulli draw inside the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.functions.columns import utc_year
from skein.sources.tables import Tables

# Relative standard deviation of the HyperLogLog++ estimates: 5% error bounds
# are then five standard deviations away.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile summaries: rank error about 1 / accuracy.
QUANTILE_ACCURACY = 10000


def approx_yearly_activity(submissions: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Posts and approximate distinct authors per UTC year and community."""
    return (submissions.groupBy(utc_year("created_utc").alias("year"), "subreddit")
            .agg(F.count(F.lit(1)).alias("posts"),
                 F.approx_count_distinct("author", rsd).alias("authors")))


def run_approx_yearly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_yearly_activity(Tables(spark, data_dir).submissions)


def approx_score_quantiles(comments: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quartiles of comment scores per community."""
    q = F.percentile_approx("score", [0.25, 0.5, 0.75], accuracy)
    agg = comments.where(F.col("subreddit").isNotNull()).groupBy("subreddit").agg(q.alias("q"))
    return agg.select("subreddit", *[F.get("q", i).cast("bigint").alias(n)
                                     for i, n in enumerate(["q25", "q50", "q75"])])


def run_approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_score_quantiles(Tables(spark, data_dir).comments)


def approx_distinct_commenters_per_thread(comments: DataFrame, rsd: float = DISTINCT_RSD,
                                          exact: bool = True) -> DataFrame:
    """Distinct commenters of every thread, within 5% (0 when all authors are NULL).

    Threads are many and mostly small.  A HyperLogLog sketch per thread would
    hold its full register array for each of possibly billions of threads,
    while an exact two-step count (distinct (thread, author) pairs, then a count
    per thread) keeps a few bytes of state per group and shuffles at most one
    row per pair.  So the count is exact by default; ``exact=False`` uses the
    sketch, for tables with few, very large threads.
    """
    rows = comments.where(F.col("link_id").isNotNull())
    if exact:
        return rows.groupBy("link_id").agg(F.countDistinct("author").alias("commenters"))
    return rows.groupBy("link_id").agg(F.approx_count_distinct("author", rsd).alias("commenters"))


DISTINCT_COMMENTERS_PER_THREAD_SQL = """
SELECT link_id, count(DISTINCT author) AS commenters FROM forum_comments
WHERE link_id IS NOT NULL GROUP BY link_id
"""


def run_approx_distinct_commenters_per_thread(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_commenters_per_thread(Tables(spark, data_dir).comments)


def stratified_sample(df: DataFrame, fraction: float, seed: int | None = None) -> DataFrame:
    """Keep every row independently with probability ``fraction``.

    Each stratum (community) keeps its share in expectation, and rows are
    copied unchanged.
    """
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)


def run_stratified_comment_sample(spark: SparkSession, data_dir: str, seed: int | None = None) -> DataFrame:
    return stratified_sample(Tables(spark, data_dir).comments, 0.01, seed)


def frequent_values(df: DataFrame, col: str, min_share: float, count_name: str = "count") -> DataFrame:
    """Values of ``col`` (NULL is one value) holding at least ``min_share`` of all rows.

    Counts per value are summed with map-side partial aggregation; the total
    is a single scalar.  The counts returned are exact, which is within any
    approximation bound.
    """
    total = df.select(F.count(F.lit(1))).first()[0]
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias(count_name))
    return counts.where(F.col(count_name) >= F.lit(min_share * total))


def frequent_commenters(comments: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Authors writing at least ``min_share`` of all comments."""
    return frequent_values(comments.select("author"), "author", min_share, "comments")


def run_frequent_commenters(spark: SparkSession, data_dir: str) -> DataFrame:
    return frequent_commenters(Tables(spark, data_dir).comments)
