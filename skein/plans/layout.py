"""Lay tables out for selective reads and gather column statistics.

A table has one sort order, so both tables are range-partitioned and sorted
by ``(subreddit, created_utc)``: the community-month extracts and time-range
lookups then read only the row groups whose min/max statistics overlap the
filter.  Lookups by ``id``, ``author``, ``link_id`` and ``parent_id`` are
served by Parquet bloom filters on those columns, which let the reader skip
row groups that cannot hold the value.  Columns missing from a table (a thin
table has no ``parent_id``) simply get no filter.

Statistics (count, nulls, exact distinct count, min and max of every column)
are stored next to the tables as a small Parquet table.  With a ``database``
the tables are also entered in the catalog and analysed, so that Spark's
planner knows their sizes.  A layout records a fingerprint of
its inputs; running it again on the same inputs does nothing.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skein.session import HadoopFS, partitions_for

CLUSTER_KEYS = ["subreddit", "created_utc"]
BLOOM_COLUMNS = ["id", "author", "link_id", "parent_id"]
# Target size of one clustered file, measured on the input's estimate. One task
# sorts the rows of a file, which take several times as much while they are shuffled.
BYTES_PER_FILE = 64 * 1024 * 1024
STATS = "_stats"

STATS_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()), T.StructField("column_name", T.StringType()),
    T.StructField("row_count", T.LongType()), T.StructField("null_count", T.LongType()),
    T.StructField("distinct_count", T.LongType()), T.StructField("min_value", T.StringType()),
    T.StructField("max_value", T.StringType()),
])


def column_statistics(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: rows, NULLs, exact distinct non-NULL values, min and max as text.

    One pass gathers counts and extremes, which shuffles one row a task.  A
    second one counts distinct values of all columns together; values are
    shuffled as 128-bit digests, each once a task, so long texts never travel.
    Minimum and maximum follow the column's type (numbers numerically,
    strings by code point, false before true).
    """
    names = df.columns
    row = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.struct(F.count(c).alias("n"), F.min(c).cast("string").alias("lo"),
                            F.max(c).cast("string").alias("hi")).alias(f"_c{i}") for i, c in enumerate(map(F.col, names))])
    columns = row.select("_rows", F.inline(F.array(*[
        F.struct(F.lit(i).alias("_i"), F.lit(c).alias("column_name"), F.col(f"_c{i}").alias("_c"))
        for i, c in enumerate(names)])))
    values = F.array(*[F.struct(F.lit(i).alias("_i"), F.unhex(F.md5(F.col(c).cast("string"))).alias("_v"))
                       for i, c in enumerate(names)])
    distinct = (df.select(F.inline(values)).where("_v IS NOT NULL").distinct()
                .groupBy("_i").agg(F.count(F.lit(1)).alias("_distinct")))
    return (columns.join(distinct, "_i", "left")
            .select(F.lit(table_name).alias("table_name"), "column_name", F.col("_rows").alias("row_count"),
                    (F.col("_rows") - F.col("_c.n")).alias("null_count"),
                    F.coalesce("_distinct", F.lit(0).cast("bigint")).alias("distinct_count"),
                    F.col("_c.lo").alias("min_value"), F.col("_c.hi").alias("max_value")))


def _fingerprint(spark: SparkSession, tables: dict[str, DataFrame]) -> str:
    items = []
    for name in sorted(tables):
        files = sorted(tables[name].inputFiles())
        sizes = []
        for f in files:
            fs = HadoopFS(spark, f)
            info = fs.list(f)
            sizes.append((f, info[0][1] if info else -1, info[0][3] if info else -1))
        items.append((name, sizes, tables[name].schema.json()))
    return hashlib.sha1(json.dumps(items).encode("utf-8")).hexdigest()


def cluster_table(df: DataFrame, path: str, bytes_per_file: int = BYTES_PER_FILE) -> None:
    """Rewrite ``df`` range-partitioned and sorted by community and time, with bloom filters.

    The number of output files follows the input size estimate, so no extra
    pass over the data is needed to choose it.
    """
    parts = partitions_for(df, bytes_per_file)
    keys = [c for c in CLUSTER_KEYS if c in df.columns]
    writer = (df.repartitionByRange(parts, *keys).sortWithinPartitions(*keys).write.mode("overwrite"))
    for c in BLOOM_COLUMNS:
        if c in df.columns:
            writer = writer.option(f"parquet.bloom.filter.enabled#{c}", "true")
    writer.parquet(path)


def index_tables(spark: SparkSession, tables: dict[str, DataFrame], out_root: str,
                 bytes_per_file: int = BYTES_PER_FILE, database: str | None = None) -> DataFrame:
    """Cluster every table into ``out_root/<name>`` and store statistics in ``out_root/_stats``.

    Returns the statistics table.  When ``out_root`` already holds a layout of
    the same inputs, nothing is rewritten.
    """
    out_root = out_root.rstrip("/")
    fs = HadoopFS(spark, out_root)
    marker = f"{out_root}/_layout.json"
    fp = _fingerprint(spark, tables)
    done = fs.read_text(marker)
    if done is None or json.loads(done).get("fingerprint") != fp:
        for name, df in tables.items():
            cluster_table(df, f"{out_root}/{name}", bytes_per_file)
        stats = None
        for name in tables:
            s = column_statistics(spark.read.parquet(f"{out_root}/{name}"), name)
            stats = s if stats is None else stats.unionByName(s)
        stats.coalesce(1).write.mode("overwrite").parquet(f"{out_root}/{STATS}")
        if database:
            register_tables(spark, out_root, tables, database)
        fs.replace_text(marker, json.dumps({"fingerprint": fp, "tables": sorted(tables)}))
    return spark.read.schema(STATS_SCHEMA).parquet(f"{out_root}/{STATS}")


def register_tables(spark: SparkSession, out_root: str, names: Iterable[str], database: str) -> None:
    """Enter the laid-out tables in the catalog with column statistics, which the planner then uses."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION :root", args={"root": out_root})
    for name in names:
        table = f"`{database}`.`{name}`"
        if not spark.catalog.tableExists(table):
            spark.catalog.createTable(table, path=f"{out_root}/{name}", source="parquet")
        spark.sql(f"ANALYZE TABLE {table} COMPUTE STATISTICS FOR ALL COLUMNS")
