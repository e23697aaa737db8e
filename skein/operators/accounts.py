"""Accounts that act together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.operators.activity import DELETED
from skein.sources.tables import Tables

WITHIN_SECONDS = 60
MIN_THREADS = 2


def coordinated_accounts(comments: DataFrame, within: int = WITHIN_SECONDS, min_threads: int = MIN_THREADS) -> DataFrame:
    """Pairs of accounts that comment within ``within`` seconds of each other in ``min_threads`` threads or more.

    Comments meet through slots of ``within`` seconds: those at most that far
    apart stand in the same slot of a thread or in neighbouring ones.  So the
    work follows the comments of a moment, not the length of a thread.
    Accounts seen in fewer threads than a pair needs are left out before that.
    """
    seen = (comments.where(F.col("author").isNotNull() & (F.col("author") != DELETED)
                           & F.col("link_id").isNotNull() & F.col("created_utc").isNotNull())
            .select("author", "link_id", "created_utc").distinct())
    busy = (seen.groupBy("author").agg(F.countDistinct("link_id").alias("n")).where(F.col("n") >= min_threads)
            .select("author"))
    seen = seen.join(busy, "author", "left_semi").withColumn("slot", F.floor(F.col("created_utc") / within))
    first = seen.select("link_id", F.col("author").alias("a"), F.col("created_utc").alias("at"), F.col("slot").alias("own"),
                        F.explode(F.array("slot", F.col("slot") + 1)).alias("slot"))
    # Within one slot each pair would be found from both sides.
    met = (first.join(seen, ["link_id", "slot"])
           .where((F.col("a") != F.col("author")) & (F.abs(F.col("created_utc") - F.col("at")) <= within)
                  & ((F.col("own") != F.col("slot")) | (F.col("a") < F.col("author")))))
    return (met.select(F.least("a", "author").alias("author_a"), F.greatest("a", "author").alias("author_b"), "link_id")
            .distinct().groupBy("author_a", "author_b").agg(F.count(F.lit(1)).alias("threads"))
            .where(F.col("threads") >= min_threads))


COORDINATED_ACCOUNTS_SQL = """
WITH c AS (SELECT DISTINCT author, link_id, created_utc FROM forum_comments
           WHERE author <> '[deleted]' AND link_id IS NOT NULL AND created_utc IS NOT NULL)
SELECT a.author AS author_a, b.author AS author_b, count(DISTINCT a.link_id) AS threads
FROM c a JOIN c b ON a.link_id = b.link_id AND a.author < b.author AND abs(a.created_utc - b.created_utc) <= 60
GROUP BY 1, 2 HAVING count(DISTINCT a.link_id) >= 2
"""


def run_coordinated_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return coordinated_accounts(Tables(spark, data_dir).comments)
