"""Releasing the tables without naming anyone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.operators.activity import DELETED
from skein.plans.dataset import Dataset, fresh_batch_id
from skein.session import work_dir
from skein.sources.tables import Tables

#: Only for trying the job out; a release needs a secret of its own.
EXAMPLE_SECRET = "an example, not a secret"
TEXTS = ("title", "selftext", "body")
MENTION = r"(?<![\w-])u/([A-Za-z0-9_-]+)"


def pseudonym(name: Column, secret: str) -> Column:
    """A code for ``name``: the first half of its HMAC-SHA-256 under ``secret``, in hexadecimal digits.

    Equal names have equal codes, in every table and run with the same secret.
    Without the secret a code can't be worked out from a name.
    """
    import hashlib

    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(64, b"\0")
    inner, outer = (F.lit(bytearray(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    digest = F.unhex(F.sha2(F.concat(inner, F.encode(name, "utf-8")), 256))
    return F.substring(F.sha2(F.concat(outer, digest), 256), 1, 32)


def without_mentions(text: Column, secret: str) -> Column:
    """``text`` with the name in each mention ``u/NAME`` replaced by its code.

    Names of people who wrote nothing in the tables are replaced as well:
    another release may hold them as authors.
    """
    names = F.array_distinct(F.regexp_extract_all(text, F.lit(MENTION), F.lit(1)))
    hidden = F.aggregate(names, text, lambda t, name: F.regexp_replace(
        t, F.concat(F.lit(r"(?<![\w-])u/"), name, F.lit("(?![A-Za-z0-9_-])")), F.concat(F.lit("u/"), pseudonym(name, secret))))
    return F.when(text.contains("u/"), hidden).otherwise(text)


def pseudonymous(posts: DataFrame, secret: str) -> DataFrame:
    """``posts`` with codes in place of authors and mentions; NULL and ``[deleted]`` authors stay."""
    author = F.when(F.col("author") == DELETED, F.col("author")).otherwise(pseudonym(F.col("author"), secret))
    texts = {c: without_mentions(F.col(c), secret) for c in TEXTS if c in posts.columns}
    return posts.withColumns({"author": author, **texts})


def release(spark: SparkSession, root: str, submissions: DataFrame, comments: DataFrame, secret: str) -> Dataset:
    """Write both tables with all rows and columns to a dataset at ``root``, authors as codes.

    Both become visible in one commit.  There is no shuffle: a code depends on
    nothing but the name and the secret.
    """
    ds, batch = Dataset(spark, root), fresh_batch_id()
    tables = {"submissions": pseudonymous(submissions, secret), "comments": pseudonymous(comments, secret)}
    for name, table in tables.items():
        ds.write_batch(name, table, batch)
    ds.commit(replaces=dict.fromkeys(tables, batch), schemas={name: t.schema for name, t in tables.items()})
    return ds


def run_pseudonymous_release(spark: SparkSession, data_dir: str, secret: str = EXAMPLE_SECRET) -> DataFrame:
    """Who wrote what and when in the released tables."""
    t = Tables(spark, data_dir)
    ds = release(spark, work_dir(spark, "release"), t.submissions, t.comments, secret)
    columns = ["id", "subreddit", "created_utc", "author"]
    return (ds.table("submissions").select(F.lit("submission").alias("kind"), *columns)
            .unionByName(ds.table("comments").select(F.lit("comment").alias("kind"), *columns)))
