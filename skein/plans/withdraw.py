"""Take the texts of posts out of loaded tables once their writers or moderators have withdrawn them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skein.functions.specs import profile
from skein.operators.activity import DELETED, REMOVED
from skein.plans.dataset import Dataset, fresh_batch_id
from skein.plans.loads import QUARANTINE, QUARANTINE_SCHEMA, bad_lines, parse_once
from skein.session import work_dir
from skein.sources.records import STATUS, lines_of_kind
from skein.sources.tables import Tables

TEXT = {"submissions": "selftext", "comments": "body"}
FOUND = "withdrawn"
FOUND_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in ("kind", "id", "state")])


def is_gone(text: str) -> Column:
    """Whether a post's author or text is only a mark that it was withdrawn."""
    return F.coalesce((F.col("author") == DELETED) | F.col(text).isin(DELETED, REMOVED), F.lit(False))


def withdrawn(loaded: DataFrame, updates: DataFrame, kind: str) -> DataFrame:
    """Posts ``(kind, id, state)`` still readable in ``loaded`` whose newest version in ``updates`` is gone.

    Of each version only its place and two marks are shuffled, never its text.
    """
    text = TEXT[kind]
    marks = updates.select("id", F.struct("file", "line_no").alias("place"), F.struct(
        is_gone(text).alias("gone"), F.coalesce(F.col(text) == REMOVED, F.lit(False)).alias("removed")).alias("marks"))
    newest = marks.groupBy("id").agg(F.max_by("marks", "place").alias("m")).where("m.gone")
    readable = loaded.where(~is_gone(text)).select("id")
    state = F.when(F.col("m.removed"), F.lit("removed")).otherwise(F.lit("deleted"))
    return newest.join(readable, "id", "left_semi").select(F.lit(kind[:-1]).alias("kind"), "id", state.alias("state"))


def withdraw_posts(spark: SparkSession, root: str, tables: dict[str, DataFrame], lines: DataFrame) -> DataFrame:
    """Write the loaded ``tables`` to ``root`` without the texts of withdrawn posts; returns those posts.

    All rows stay.  Tables, findings and bad lines become visible in one commit.
    """
    ds, bid = Dataset(spark, root), fresh_batch_id()
    parsed = {kind: parse_once(lines_of_kind(lines, kind), profile(kind, "full")) for kind in tables}
    try:
        found = [withdrawn(tables[kind], rows.where(F.col(STATUS).isNull()), kind) for kind, rows in parsed.items()]
        ds.write_batch(FOUND, reduce(DataFrame.unionByName, found), bid)
        ds.write_batch(QUARANTINE, reduce(DataFrame.unionByName, map(bad_lines, parsed.values())), bid)
    finally:
        for rows in parsed.values():
            rows.unpersist()
    gone = spark.read.schema(FOUND_SCHEMA).parquet(ds.batch_path(FOUND, bid))
    for kind, table in tables.items():
        ids = gone.where(F.col("kind") == kind[:-1]).select("id", F.lit(True).alias("_gone"))
        text = F.when(F.col("_gone").isNull(), F.col(TEXT[kind])).alias(TEXT[kind])
        ds.write_batch(kind, table.join(ids, "id", "left").select(
            *[text if c == TEXT[kind] else F.col(c) for c in table.columns]), bid)
    ds.commit(replaces=dict.fromkeys(tables, bid), appends={FOUND: bid, QUARANTINE: bid},
              schemas={FOUND: FOUND_SCHEMA, QUARANTINE: QUARANTINE_SCHEMA}
              | {kind: table.schema for kind, table in tables.items()})
    return gone


def run_withdrawn_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return withdraw_posts(spark, work_dir(spark, "withdrawn"),
                          {"submissions": t.submissions, "comments": t.comments}, t.lines)
