"""Approximate nearest neighbours by cross-polytope hashing."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skein.session import ship_package, write_and_read
from skein.sources.tables import read_table

TABLES = 4
#: Share of the signed axes that a query looks at in each table, nearest first.
PROBED = 0.3
#: The axes of a table fall into this many groups, each searched by tasks of its own.
GROUPS = 8
#: Vectors, and queries, that one task holds at a time, about.
BLOCK = 20_000
NEAREST = 20
NOTHING = pd.DataFrame({"query": pd.Series([], dtype=object), "vector": pd.Series([], dtype=object),
                        "score": pd.Series([], dtype=float)})


def rotate(vectors: np.ndarray, table: int) -> np.ndarray:
    """A pseudo-random rotation: three times random signs, then a fast Hadamard transform."""
    size = 1 << max(1, (vectors.shape[1] - 1).bit_length())
    x = np.zeros((len(vectors), size))
    x[:, :vectors.shape[1]] = vectors
    signs = np.random.default_rng(1000 + table).choice([-1.0, 1.0], (3, size))
    for flip in signs:
        x *= flip
        half = 1
        while half < size:
            pairs = x.reshape(len(x), -1, 2, half)
            x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(len(x), size)
            half *= 2
        x /= np.sqrt(size)
    return x


def signed_axes(vectors: np.ndarray, table: int) -> np.ndarray:
    """Products with the signed axes of a table: axis ``i``, then axis ``i`` reversed."""
    x = rotate(vectors, table)
    return np.concatenate([x, -x], 1)


def nearest_in_group(members: pd.DataFrame, queries: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` best distinct vectors for each query among those on axes that it looks at."""
    vectors = np.stack(members["embedding"]).astype(np.float64)
    wanted = np.stack(queries["embedding"]).astype(np.float64)
    axis = members["axis"].to_numpy()
    looks = np.zeros((len(queries), int(axis.max()) + 1), bool)
    for row, axes in zip(looks, queries["axes"]):
        row[axes[axes < len(row)]] = True
    out = []
    for a in np.unique(axis):
        at, asks = np.flatnonzero(axis == a), np.flatnonzero(looks[:, a])
        for part in np.array_split(asks, 1 + len(asks) * len(at) // 4_000_000):
            if not len(part):
                continue
            rough = wanted[part] @ vectors[at].T
            if len(at) > k:
                # All that may tie with the k-th are kept until the exact products are known.
                least = np.partition(rough, -k, axis=1)[:, -k, None]
                q, m = np.nonzero(rough >= least - 1e-9 * np.abs(least) - 1e-300)
            else:
                q, m = np.divmod(np.arange(rough.size), len(at))
            out.append((part[q], at[m]))
    if not out:
        return NOTHING
    q, m = (np.concatenate(x) for x in zip(*out))
    score = np.concatenate([(wanted[a] * vectors[b]).sum(1) for a, b in
                            zip(np.array_split(q, 1 + len(q) // 50_000), np.array_split(m, 1 + len(m) // 50_000))])
    best = (pd.DataFrame({"query": queries["query"].to_numpy()[q], "vector": members["vector"].to_numpy()[m],
                          "score": score}).sort_values(["query", "score"], ascending=[True, False]))
    kth = best.groupby("query")["score"].transform(lambda s: s.iloc[min(k, len(s)) - 1])
    return best[best["score"] >= kth]


def search(distinct: DataFrame, k: int, probed: float) -> DataFrame:
    """For each of ``distinct(vector, embedding, asks)`` that asks, its ``k`` best among those found: ``(query, vector, score)``.

    ``probed`` is the share of axes that it looks at; with all of them, every
    vector of the same length is found.  Ties with the last one are kept.
    """

    @F.pandas_udf("array<struct<place: int, axis: int, axes: array<int>>>")
    def hashed(embeddings: pd.Series) -> pd.Series:
        out = [[] for _ in embeddings]
        sizes = embeddings.map(len).to_numpy()
        for size in np.unique(sizes):
            at = np.flatnonzero(sizes == size)
            vectors = np.stack(embeddings.iloc[at]).astype(np.float64)
            vectors /= np.abs(vectors).max(1, keepdims=True)
            for table in range(TABLES if probed < 1 else 1):
                near = np.argsort(-signed_axes(vectors, table), axis=1, kind="stable")
                for i, axes in zip(at, near[:, :max(1, int(near.shape[1] * probed))]):
                    out[i].append({"place": table, "axis": int(axes[0]), "axes": axes.astype(np.int32)})
        return pd.Series(out)

    placed = write_and_read(distinct.withColumn("at", F.explode(hashed("embedding")))
                            .select("vector", "embedding", "asks", F.size("embedding").alias("size"), "at.*"), "axes")
    group = lambda axis: F.pmod(axis, F.lit(GROUPS))
    members = placed.select("vector", "embedding", "size", "place", "axis", group(F.col("axis")).alias("group"))
    queries = placed.toDF(*placed.columns).where("asks").select(
        F.col("vector").alias("query"), "embedding", "size", "place", "axes",
        F.explode(F.array_distinct(F.transform("axes", group))).alias("group"))
    # How many blocks the members and queries of each group of axes fall into: a few rows for each vector length.
    keys = ["size", "place", "group"]
    blocks = (members.groupBy(keys).agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("m"))
              .join(queries.groupBy(keys).agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("q")), keys))
    block = lambda key, n: F.pmod(F.xxhash64(key), F.col(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    members = (members.join(blocks, keys).withColumn("mb", block("vector", "m")).withColumn("qb", each("q")))
    queries = (queries.join(blocks, keys).withColumn("qb", block("query", "q")).withColumn("mb", each("m")))
    keys += ["mb", "qb"]

    def compare(members: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        return NOTHING if members.empty or queries.empty else nearest_in_group(members, queries, k)

    found = (members.select("vector", "embedding", "axis", *keys).groupBy(keys)
             .cogroup(queries.select("query", "embedding", "axes", *keys).groupBy(keys))
             .applyInPandas(compare, "query string, vector string, score double")
             .groupBy("query", "vector").agg(F.max("score").alias("score")))
    best = Window.partitionBy("query").orderBy(F.desc("score"))
    return found.withColumn("r", F.rank().over(best)).where(F.col("r") <= k).drop("r")


def nearest_vectors(rows: DataFrame, is_query: str, k: int = NEAREST, probed: float = PROBED) -> DataFrame:
    """For each row of ``rows(vec_id, embedding)`` with ``is_query``, its ``k`` nearest other rows.

    Nearest is the largest inner product, ties going to the smaller id:
    ``(query_id, rank, vec_id, score)``.  Scores are exact; neighbours are
    those found.  Vectors that are null, zero or hold a null or non-finite
    component take no part, and vectors of different lengths never meet.
    Repeated ids are separate rows, but no row finds its own id.

    Each of ``TABLES`` random rotations puts a vector on its nearest signed
    axis, and a query looks at the ``probed`` nearest axes.  Directions are
    hashed, so recall is best for vectors of similar norm.  A query that finds
    fewer than ``k`` looks at all axes, so it misses none if there are no more.

    Equal vectors are searched as one, with their ``k + 1`` smallest ids.
    Groups of axes with many vectors are cut into blocks, which every query
    visits: a task holds a bounded block, and returns the best few of it for
    each query.
    """
    ship_package(rows.sparkSession)
    usable = (F.size("embedding") > 0) & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(
        "embedding", lambda x: x != 0)
    rows = write_and_read(
        rows.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & usable)
        .select("vec_id", F.transform("embedding", lambda x: x + F.lit(0).cast("float")).alias("embedding"),  # -0 is 0
                F.expr(is_query).alias("asks"))
        .withColumn("vector", F.sha2(F.to_json("embedding"), 256)), "vectors")
    by_id = Window.partitionBy("vector").orderBy("vec_id")
    ids = write_and_read(rows.select("vector", "vec_id").withColumn("place", F.row_number().over(by_id))
                         .where(F.col("place") <= k + 1).select("vector", "vec_id"), "vector-ids")
    distinct = rows.groupBy("vector").agg(F.first("embedding").alias("embedding"), F.max("asks").alias("asks"))

    def answers(found: DataFrame) -> DataFrame:
        # Equal queries have equal answers but for themselves: one list of k + 1 ids serves them all.
        nearest = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
        return (found.join(ids, "vector").withColumn("r", F.row_number().over(nearest))
                .where(F.col("r") <= k + 1).select("query", "vec_id", "score"))

    found = write_and_read(answers(search(distinct, k + 1, probed)), "neighbours")  # one may be the query itself
    full = found.groupBy("query").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > k).select("query")
    few = write_and_read(distinct.where("asks").select(F.col("vector").alias("query")).join(full, "query", "left_anti"), "few")
    if not few.isEmpty():
        again = distinct.drop("asks").join(few.select(F.col("query").alias("vector"), F.lit(True).alias("asks")), "vector", "left")
        found = found.join(few, "query", "left_anti").unionByName(answers(search(again.fillna(False, ["asks"]), k + 1, 1.0)))

    asked = rows.where("asks").select(F.col("vector").alias("query"), F.col("vec_id").alias("query_id")).distinct()
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (asked.join(found, "query").where("vec_id <> query_id")
            .withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def neighbour_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return nearest_vectors(read_table(spark, data_dir, "embeddings"), "vec_id % 20 = 0")
