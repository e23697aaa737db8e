"""Audits of the loading process: ledger against listing, command log, archive checks."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skein.functions.columns import archive_kind
from skein.plans.loads import bad_lines, load_report
from skein.session import work_dir
from skein.sources.records import ID_REQUIRED, STATUS, classify_status, is_one_value
from skein.sources.tables import Tables


def ledger_reconciliation(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Every listed ``.zst`` path and every ledger path with its status.

    ``pending`` (listed, no ledger row), ``loaded`` (one row), ``reloaded``
    (two or more) or ``missing`` (in the ledger, no longer listed).  Paths are
    compared as exact strings.
    """
    listed = files.where(F.col("path").endswith(".zst")).select("path").distinct() \
        .withColumn("listed", F.lit(True))
    counts = ledger.groupBy(F.col("file").alias("path")).agg(F.count(F.lit(1)).alias("ledger_rows"))
    both = listed.join(counts, "path", "full")
    rows = F.coalesce("ledger_rows", F.lit(0))
    status = (F.when(F.col("listed").isNull(), F.lit("missing"))
               .when(rows == 0, F.lit("pending"))
               .when(rows == 1, F.lit("loaded"))
               .otherwise(F.lit("reloaded")))
    return both.select("path", status.alias("status"), rows.cast("bigint").alias("ledger_rows"))


LEDGER_RECONCILIATION_SQL = """
WITH l AS (SELECT DISTINCT path FROM archive_files WHERE ends_with(path, '.zst')),
     c AS (SELECT file AS path, count(*) AS n FROM load_ledger GROUP BY file)
SELECT coalesce(l.path, c.path) AS path,
       CASE WHEN l.path IS NULL THEN 'missing' WHEN coalesce(c.n, 0) = 0 THEN 'pending'
            WHEN c.n = 1 THEN 'loaded' ELSE 'reloaded' END AS status,
       coalesce(c.n, 0) AS ledger_rows
FROM l FULL OUTER JOIN c ON l.path = c.path
"""


def run_ledger_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ledger_reconciliation(t.files, t.ledger)


def load_command_audit(history: DataFrame) -> DataFrame:
    """The command log read back as fields: program, kind and profile flags, community list.

    ``command`` must be a JSON array of strings; otherwise all fields are NULL.
    """
    v = F.try_parse_json("command")
    arr = F.from_json("command", T.ArrayType(T.StringType()))
    shape = F.schema_of_variant(v)
    texts = (shape == "ARRAY<STRING>") & ~F.exists(arr, lambda x: x.isNull())
    ok = is_one_value(F.col("command")) & v.isNotNull() & (texts | (shape.startswith("ARRAY") & (F.size(arr) == 0)))
    pos = F.array_position(arr, "--sub-list")
    sub_list = F.when(pos > 0, F.get(arr, pos.cast("int")))

    def flag(name):
        return F.when(ok, F.array_contains(arr, name))

    return history.select("time",
                          F.when(ok, F.get(arr, 0)).alias("program"),
                          flag("--comments").alias("comments"),
                          flag("--thin").alias("thin"),
                          flag("--index").alias("index_only"),
                          F.when(ok, sub_list).alias("sub_list"))


def run_load_command_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_command_audit(Tables(spark, data_dir).history)


def validate_archives(lines: DataFrame, files: DataFrame, out: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Check every listed archive before loading; the results are tables in the new folder ``out``.

    Returns the report per archive (kind, lines, bad lines, bytes, byte share),
    the bad lines with ``file, line_no, line, reason``, and one row of totals
    over all archives.  A line is bad when it is not exactly one strict JSON
    object, or is an object without a text ``id``.  Each line is parsed once.
    """
    spark = lines.sparkSession
    archives = files.where(archive_kind("path").isNotNull()).select("path", "size_bytes")
    picked = lines.join(archives.select(F.col("path").alias("file")), "file", "left_semi")
    checked = (classify_status(picked, ID_REQUIRED)
               .select("file", "line_no", F.when(F.col(STATUS).isNotNull(), F.col("line")).alias("line"), STATUS)
               .persist(StorageLevel.DISK_ONLY))
    try:
        bad_lines(checked).write.parquet(f"{out}/quarantine")
        load_report(checked.select("file", STATUS), archives).write.parquet(f"{out}/report")
    finally:
        checked.unpersist()
    report = spark.read.parquet(f"{out}/report")
    totals = report.agg(F.count(F.lit(1)).alias("archives"), F.sum("lines").alias("lines"),
                        F.sum("bad_lines").alias("bad_lines"), F.sum("size_bytes").alias("size_bytes"))
    totals.write.parquet(f"{out}/totals")
    return report, spark.read.parquet(f"{out}/quarantine"), spark.read.parquet(f"{out}/totals")


def run_validate_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report per archive; bad lines and totals are written beside it."""
    t = Tables(spark, data_dir)
    return validate_archives(t.lines, t.files, work_dir(spark, "validate"))[0]
