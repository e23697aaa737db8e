"""Dropping lines that many documents share: menus, licence notes, cookie banners."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.llm.columns import SPACE, ascii_lower, document_key, packed
from skein.session import write_and_read
from skein.sources.tables import read_table

MIN_CHARS = 40
MIN_DOCUMENTS = 5


def drop_shared_lines(docs: DataFrame, min_chars: int = MIN_CHARS,
                      min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``docs(doc_id, text, ...)`` without the lines that ``min_documents`` or more documents hold.

    Lines are compared without outer white space and with A-Z in lower case.
    A shared line of ``min_chars`` characters or more stays only in the
    document with the largest id.  All columns are returned, with the lines
    that stay in ``text``, followed by ``n_lines`` (before) and ``n_dropped``;
    input columns of those two names are replaced.

    A null text is one empty line.  Rows with the same id count as one
    document, a null id as the smallest one.

    Each long line is written once as a 96-bit hash with its document and
    position.  Only hashes are counted and joined; texts are shuffled once, to
    meet the positions of their dropped lines.
    """
    docs = docs.withColumn("text", F.coalesce("text", F.lit("")))
    key = ascii_lower(F.trim("line", F.lit(SPACE)))
    lines = write_and_read(
        docs.select(document_key().alias("doc"), F.posexplode(F.split("text", "\n", -1)).alias("pos", "line"))
        .select("doc", "pos", key.alias("key")).where(F.char_length("key") >= min_chars)
        .select("doc", "pos", F.xxhash64("key").alias("h1"), F.hash("key").alias("h2")), "lines")

    holder = F.struct(F.col("doc.id").alias("id"))  # in a struct, a null id is a value like others
    shared = (lines.select("h1", "h2", holder.alias("holder")).distinct()
              .groupBy("h1", "h2").agg(F.count(F.lit(1)).alias("documents"), F.max("holder").alias("keeper"))
              .where(F.col("documents") >= min_documents).select("h1", "h2", "keeper"))
    dropped = (lines.join(shared, ["h1", "h2"]).where(holder != F.col("keeper"))
               .groupBy("doc").agg(F.collect_set("pos").alias("dropped")))

    every = F.sequence(F.lit(0), F.size("lines") - 1)
    kept = F.transform(F.array_except(every, "dropped"), lambda i: F.get("lines", i))
    text = F.when(F.col("dropped").isNull(), F.col("row.text")).otherwise(F.array_join(kept, "\n"))
    row, columns = packed(docs, ("n_lines", "n_dropped"))
    return (docs.select(row, document_key().alias("doc"), F.split("text", "\n", -1).alias("lines"))
            .join(dropped, "doc", "left")
            .withColumn("row", F.col("row").withField("text", text)).select(
                    *columns,
                    F.size("lines").cast("bigint").alias("n_lines"),
                    F.coalesce(F.size("dropped"), F.lit(0)).cast("bigint").alias("n_dropped")))


SHARED_LINES_SQL = r"""
WITH lines AS (
  SELECT doc_id, generate_subscripts(l, 1) AS pos, unnest(l) AS line
  FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS l FROM documents)),
keyed AS (
  SELECT *, translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key FROM lines),
shared AS (
  SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 40
  GROUP BY key HAVING count(DISTINCT doc_id) >= 5),
marked AS (
  SELECT k.*, s.key IS NOT NULL AND k.doc_id <> s.keeper AS dropped FROM keyed k LEFT JOIN shared s USING (key))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (WHERE dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY pos) FILTER (WHERE NOT dropped), '')) AS kept_sha256
FROM marked GROUP BY doc_id
"""


def shared_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its lines, how many were dropped as shared, and a digest of what stays."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return (drop_shared_lines(docs)
            .select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")))
