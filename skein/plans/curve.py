"""Laying a table out by several keys at once.

A sorted table serves lookups by its first key only.  Here rows follow a
Z-order curve through all keys: each key is cut into ranges of about equally
many rows, and the curve visits the cells so that neighbours in the file are
near each other in every key.  Of ``n`` row groups, a lookup by one of ``k``
keys then reads about ``n ** (1 - 1 / k)``, whichever key it is.
"""

from __future__ import annotations

import bisect

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.plans.layout import BLOOM_COLUMNS, BYTES_PER_FILE
from skein.session import partitions_for, work_dir
from skein.sources.tables import Tables

#: Rows, about, whose keys decide where the ranges begin; more rows don't change the ranges noticeably.
SAMPLE_ROWS = 100_000
#: Each key has two to this power ranges.
BITS = 10


def range_starts(df: DataFrame, keys: list[str], bits: int = BITS, sample_rows: int = SAMPLE_ROWS) -> list[list]:
    """For each key, the values at which its ranges begin, from a sample of about ``sample_rows`` rows.

    A value so common that it would fill several ranges has one of its own.
    """
    share = min(1.0, sample_rows / max(1, df.count()))
    sample = df.select(*keys).sample(share, seed=1).toPandas()
    starts = []
    for key in keys:
        values = sorted(v for v in sample[key].tolist() if v is not None and v == v)
        starts.append(sorted({values[i * len(values) >> bits] for i in range(1, 1 << bits)} if values else set()))
    return starts


def interleave(ranks: list[np.ndarray], bits: int = BITS) -> np.ndarray:
    """Places on the curve: the highest bit of every rank, then the next one of every rank, and so on."""
    place = np.zeros(len(ranks[0]), np.int64)
    for bit in range(bits - 1, -1, -1):
        for rank in ranks:
            place = place << 1 | rank >> bit & 1
    return place


def cluster_on_curve(df: DataFrame, path: str, keys: list[str], bytes_per_file: int = BYTES_PER_FILE) -> None:
    """Write ``df`` to ``path`` so that lookups by any of ``keys`` skip most of it.

    All rows and columns are kept.  Nulls come first in each key.  Up to six
    keys fit; two or three are useful.  Bloom filters help lookups by id as in
    ``skein.plans.layout``.
    """
    starts = range_starts(df, keys)

    @F.pandas_udf("bigint")
    def place(columns: pd.DataFrame) -> pd.Series:
        ranks = []
        for key, begins in zip(keys, starts):
            values, where = np.unique(columns[key].dropna().to_numpy(), return_inverse=True)
            known = np.array([bisect.bisect_right(begins, v) for v in values.tolist()], np.int64)
            rank = np.zeros(len(columns), np.int64)
            rank[columns[key].notna().to_numpy()] = known[where]
            ranks.append(rank)
        return pd.Series(interleave(ranks))

    at = "_place"
    writer = (df.withColumn(at, place(F.struct(*keys)))
              .repartitionByRange(partitions_for(df, bytes_per_file), at, *keys)
              .sortWithinPartitions(at, *keys).drop(at).write.mode("overwrite"))
    for column in set(BLOOM_COLUMNS) & set(df.columns):
        writer = writer.option(f"parquet.bloom.filter.enabled#{column}", "true")
    writer.parquet(path)


def layout_coverage(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """Per file of a table: its rows, and the smallest and largest value of each key, which readers skip it by."""
    part = F.regexp_extract(F.input_file_name(), r"/part-(\d+)", 1).cast("bigint")
    spans = [f(k).alias(f"{name}_{k}") for k in keys for f, name in ((F.min, "first"), (F.max, "last"))]
    return spark.read.parquet(path).groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("rows"), *spans)


def run_people_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lay comments out for lookups by person and by time, and list what each file covers."""
    out, keys = work_dir(spark, "people-layout"), ["author", "created_utc"]
    cluster_on_curve(Tables(spark, data_dir).comments, out, keys, 1 << 20)
    return layout_coverage(spark, out, keys)
