"""Staged builds: make a complete dataset version, then switch readers to it.

A build writes everything under ``<root>/versions/<version>/``: the loaded
tables (a plain dataset, see ``skein.plans.dataset``), the clustered copies
and their statistics (``skein.plans.layout``), and a ledger of the archives
that the version holds, with the earlier loads that ``ledger`` knows of them.  Only when every step has succeeded does it
replace ``<root>/CURRENT`` (a one-line file naming the version), so readers
opening the dataset never see a half-built version.  A failed build leaves
its folder behind, unreferenced.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.functions.columns import archive_kind
from skein.plans.dataset import Dataset
from skein.plans.incremental import LEDGER, LEDGER_SCHEMA
from skein.plans.layout import STATS_SCHEMA, STATS, index_tables
from skein.plans.loads import load_archives
from skein.session import HadoopFS

CURRENT = "CURRENT"


def current_version(spark: SparkSession, root: str) -> str | None:
    text = HadoopFS(spark, root).read_text(f"{root.rstrip('/')}/{CURRENT}")
    return text.strip() if text else None


def _database(version: str) -> str:
    return version.lower().replace("-", "_")


def open_published(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The clustered tables and statistics of the published version.

    Where the session's catalog knows the version, the planner uses the column
    statistics gathered when it was built; other sessions read the same files.
    """
    version = current_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"nothing published under {root}")
    base = f"{root.rstrip('/')}/versions/{version}/clustered"

    def table(name: str) -> DataFrame:
        known = f"`{_database(version)}`.`{name}`"
        return spark.table(known) if spark.catalog.tableExists(known) else spark.read.parquet(f"{base}/{name}")

    return {
        "submissions": table("submissions"),
        "comments": table("comments"),
        "statistics": spark.read.schema(STATS_SCHEMA).parquet(f"{base}/{STATS}"),
    }


def build_and_publish(spark: SparkSession, root: str, lines: DataFrame, manifest: DataFrame,
                      ledger: DataFrame | None = None, profile_name: str = "full") -> str:
    """Load both kinds, cluster, gather statistics and publish; returns the new version."""
    root = root.rstrip("/")
    version = time.strftime("v%Y%m%dT%H%M%SZ", time.gmtime()) + "-" + uuid.uuid4().hex[:8]
    stage = f"{root}/versions/{version}"
    for kind in ("submissions", "comments"):
        load_archives(spark, f"{stage}/loaded", lines, manifest, kind, profile_name,
                      argv=["build_and_publish", stage, kind, f"--{profile_name}"])
    ds = Dataset(spark, f"{stage}/loaded")
    held = (manifest.where(archive_kind("path").isNotNull()).select(F.col("path").alias("file")).distinct()
            .select("file", F.unix_timestamp(F.current_timestamp()).alias("time"), F.lit(version).alias("batch_id")))
    if ledger is not None:
        earlier = ledger.select("file", F.col("time").cast("bigint").alias("time"),
                                F.lit(None).cast("string").alias("batch_id"))
        held = held.unionByName(earlier.join(held.select("file"), "file", "left_semi"))
    ds.write_batch(LEDGER, held, version)
    ds.commit(appends={LEDGER: version}, schemas={LEDGER: LEDGER_SCHEMA})
    index_tables(spark, {"submissions": ds.table("submissions"), "comments": ds.table("comments")},
                 f"{stage}/clustered", database=_database(version))
    HadoopFS(spark, root).replace_text(f"{root}/{CURRENT}", version + "\n")
    return version


def published_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rows per table of the published version, from its statistics."""
    version = current_version(spark, root)
    stats = open_published(spark, root)["statistics"]
    return (stats.groupBy("table_name").agg(F.max("row_count").alias("rows"),
                                            F.count(F.lit(1)).alias("columns"))
            .select(F.lit(version).alias("version"), "table_name", "rows", "columns"))
