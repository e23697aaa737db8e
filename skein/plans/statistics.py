"""Column statistics that are gathered while a batch is written, and merged when they are read.

Each batch keeps one row of statistics beside its data.  They are observed by
the job that writes the batch, just before the write, so they cost no pass of
their own and a retried task counts once.  The statistics of a table merge
those of its batches: a new batch never has older data read again.  Distinct
values are counted by HyperLogLog sketches, which merge; the counts are
usually within 3% of the exact ones.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Folder of a batch's statistics. Readers of the batch pass over names that begin with an underscore.
FOLDER = "_statistics"


def _measures(schema: T.StructType) -> list[Column]:
    """One struct for each column: rows, values that are not NULL, extremes, and a sketch of the values."""
    def measure(name: str) -> Column:
        c = F.col(f"`{name}`")
        return F.struct(F.count(F.lit(1)).alias("n"), F.count(c).alias("filled"), F.min(c).alias("lo"),
                        F.max(c).alias("hi"),
                        F.hll_sketch_agg(F.when(c.isNotNull(), F.xxhash64(c))).alias("sketch")).alias(name)
    return [measure(name) for name in schema.names]


def statistics_schema(schema: T.StructType) -> T.StructType:
    """The row of statistics that belongs to a table of ``schema``."""
    def fields(kind: T.DataType) -> T.StructType:
        return (T.StructType().add("n", T.LongType()).add("filled", T.LongType()).add("lo", kind).add("hi", kind)
                .add("sketch", T.BinaryType()))
    return T.StructType([T.StructField(f.name, fields(f.dataType)) for f in schema])


def gather(df: DataFrame) -> DataFrame:
    """The row of statistics of ``df``, by a pass over it."""
    return df.agg(*_measures(df.schema))


def write_observed(df: DataFrame, path: str) -> None:
    """Write ``df`` to ``path`` as Parquet, with the statistics that the write observed."""
    seen = Observation()
    df.observe(seen, *_measures(df.schema)).write.mode("overwrite").parquet(path)
    values = seen.get
    row = tuple(values[name] for name in df.columns)
    (df.sparkSession.createDataFrame([row], statistics_schema(df.schema)).coalesce(1)
     .write.parquet(f"{path}/{FOLDER}"))


def merge(parts: list[DataFrame], schema: T.StructType) -> DataFrame:
    """Statistics rows of several batches as one row for each column of the table.

    ``column_name, row_count, null_count, approx_distinct_count, min_value,
    max_value``; extremes follow the column's type and are returned as text.
    """
    def merged(name: str) -> Column:
        c = F.col(f"`{name}`")
        filled = F.sum(c["filled"])
        return F.struct(F.lit(name).alias("column_name"), F.sum(c["n"]).alias("row_count"),
                        (F.sum(c["n"]) - filled).alias("null_count"),
                        F.hll_sketch_estimate(F.hll_union_agg(c["sketch"])).alias("approx_distinct_count"),
                        F.min(c["lo"]).cast("string").alias("min_value"),
                        F.max(c["hi"]).cast("string").alias("max_value"))
    rows = reduce(DataFrame.unionByName, parts)
    return rows.agg(F.array(*map(merged, schema.names)).alias("columns")).select(F.inline("columns"))
