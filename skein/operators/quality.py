"""Repeated and re-sent rows: find them, remove exact copies, merge newer versions.

Loading an archive twice repeats its rows, and later dumps re-send posts with
a new score or deleted text.  These operators are aggregations keyed by the
row or by the id; Spark combines partial results on every map task, so an id
repeated very many times never has to be collected in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.functions.specs import COMMENTS_FULL, TableSpec
from skein.sources.records import STATUS, classify, lines_of_kind
from skein.sources.tables import FORUM_COMMENTS, FORUM_SUBMISSIONS, Tables


def row_fingerprint(df: DataFrame) -> list:
    """Two independent hashes (96 bits) of all columns, NULL-aware and position-aware.

    Each column enters as an (is-null, value) pair, so a NULL in one column
    cannot be confused with the same value in another.
    """
    parts = [F.struct(F.col(c).isNull(), F.col(c)) for c in df.columns]
    return [F.xxhash64(*parts).alias("_h1"), F.hash(*parts).alias("_h2")]


def duplicate_ids(df: DataFrame, table_name: str) -> DataFrame:
    """Ids occurring in more than one row: row count and number of distinct row versions.

    Rows are reduced to ``(id, row fingerprint)`` before any shuffle, so long
    texts never travel: the first aggregation counts rows per version map-side,
    the second counts versions per id.  Two versions of one id would have to
    collide in 96 hash bits to be counted as one.
    """
    keyed = df.where(F.col("id").isNotNull()).select("id", *row_fingerprint(df))
    versions = keyed.groupBy("id", "_h1", "_h2").agg(F.count(F.lit(1)).alias("n"))
    per_id = versions.groupBy("id").agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("versions"))
    return (per_id.where(F.col("rows") > 1)
            .select(F.lit(table_name).alias("table_name"), "id", "rows", "versions"))


def duplicate_id_report(submissions: DataFrame, comments: DataFrame) -> DataFrame:
    return duplicate_ids(submissions, FORUM_SUBMISSIONS).unionByName(duplicate_ids(comments, FORUM_COMMENTS))


DUPLICATE_ID_REPORT_SQL = """
SELECT 'forum_submissions' AS table_name, id, count(*) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM forum_submissions x WHERE x.id = s.id)) AS versions
FROM forum_submissions s WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'forum_comments', id, count(*),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM forum_comments x WHERE x.id = c.id))
FROM forum_comments c WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
"""


def run_duplicate_id_report(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return duplicate_id_report(t.submissions, t.comments)


def dedupe_rows(df: DataFrame) -> DataFrame:
    """Distinct rows over all columns, NULL equal to NULL, strings compared exactly."""
    return df.distinct()


DEDUPE_COMMENTS_SQL = "SELECT DISTINCT * FROM forum_comments"


def upsert_by_id(base: DataFrame, updates: DataFrame, spec: TableSpec) -> DataFrame:
    """One row per non-null id over ``base`` and ``updates(file, line_no, <spec columns>)``.

    An id with updates takes the update from the greatest ``(file, line_no)``;
    otherwise the greatest of its base rows, comparing columns in table order
    with NULL lowest.  Implemented as ``max`` of a struct per id, which Spark
    aggregates partially before the shuffle.
    """
    cols = spec.names
    upd = updates.select(F.lit(1).alias("_src"), "file", "line_no", *cols)
    old = base.select(F.lit(0).alias("_src"), F.lit(None).cast("string").alias("file"),
                      F.lit(None).cast("bigint").alias("line_no"), *cols)
    both = upd.unionByName(old).where(F.col("id").isNotNull())
    ranked = F.struct("_src", "file", "line_no", *cols)
    best = both.groupBy("id").agg(F.max(ranked).alias("_best"))
    return best.select(*[F.col("_best")[c].alias(c) for c in cols])


def parsed_updates(lines: DataFrame, kind: str, spec: TableSpec) -> DataFrame:
    """Good rows parsed from archive lines of one kind, with their file and line number."""
    rows = classify(lines_of_kind(lines, kind), spec, keep=("file", "line_no"))
    return rows.where(F.col(STATUS).isNull()).drop(STATUS)


def upsert_comments(comments: DataFrame, lines: DataFrame) -> DataFrame:
    return upsert_by_id(comments, parsed_updates(lines, "comments", COMMENTS_FULL), COMMENTS_FULL)
