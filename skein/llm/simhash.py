"""Near-duplicate documents by SimHash fingerprints."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.operators.graph import star_components
from skein.session import ship_package, write_and_read
from skein.sources.tables import read_table

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
#: About so many fingerprints are compared in one group.
CELL = 8_000
#: Neighbours in Gray order under one node of the index.
FANOUT = 32


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """SimHash of the word shingles of ``text``: a bit is set if over half the shingle hashes have it."""
    # Bytes split and change case by ASCII rules only.
    tokens = (text or "").encode().lower().split()
    if not tokens:
        return 0
    line = b" ".join(tokens)
    starts = np.cumsum([0, *(len(t) + 1 for t in tokens)]).tolist()
    width = min(words, len(tokens))
    hashes = np.array([xxhash.xxh64_intdigest(line[a:b - 1], SEED) for a, b in zip(starts, starts[width:])],
                      dtype="<u8")
    total = np.zeros(64, np.int64)
    for part in np.array_split(hashes, 1 + len(hashes) // 100_000):
        total += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return sum(1 << i for i in np.flatnonzero(2 * total > len(hashes)).tolist())


def gray_rank(values: np.ndarray) -> np.ndarray:
    """Place of each 64-bit value in the Gray code's order, where neighbours differ in one bit."""
    rank = values.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """Fingerprints in Gray order under a tree of shared bit patterns.

    Each node covers ``FANOUT`` neighbours of the level below and holds the
    bits in which all of them agree (a mask and a pattern).  A query's
    distance to that pattern is a lower bound for everything below the node,
    so a search leaves out whole groups at once.  ``lead`` goes before the
    Gray rank in the order: equal leads are equal bits, which upper nodes share.
    """

    def __init__(self, values: np.ndarray, lead: np.ndarray):
        self.values = values[np.lexsort((gray_rank(values), lead))]
        mask, pattern = np.full(len(values), ~np.uint64(0)), self.values
        self.levels = [(mask, pattern)]
        while len(pattern) > FANOUT:
            starts = np.arange(0, len(pattern), FANOUT)
            ones = np.bitwise_and.reduceat(pattern & mask, starts)
            zeros = np.bitwise_and.reduceat(~pattern & mask, starts)
            mask, pattern = ones | zeros, ones
            self.levels.append((mask, pattern))

    def within(self, queries: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (number of the query, position in ``values``) that differ in at most ``bits`` bits."""
        top = len(self.levels[-1][0])
        query, node = np.repeat(np.arange(len(queries)), top), np.tile(np.arange(top), len(queries))
        for depth in range(len(self.levels) - 1, -1, -1):
            mask, pattern = self.levels[depth]
            near = np.bitwise_count((queries[query] ^ pattern[node]) & mask[node]) <= bits
            query, node = query[near], node[near]
            if depth:
                query = np.repeat(query, FANOUT)
                node = (node[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                inside = node < len(self.levels[depth - 1][0])
                query, node = query[inside], node[inside]
        return query, node


def _merge(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give the groups of ``a[i]`` and ``b[i]`` one root, the smaller position."""
    while (apart := root[a] != root[b]).any():
        a, b = a[apart], b[apart]
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root[:] = root[root]


def link_groups(values: np.ndarray, lead: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Each linked fingerprint with one that stands for all it is linked to, directly or in steps."""
    index = GrayIndex(values, lead)
    root = np.arange(len(values))
    step = max(1, 2_000_000 // len(values))
    for start in range(0, len(values), step):
        query, node = index.within(index.values[start:start + step], bits)
        later = node > query + start
        _merge(root, query[later] + start, node[later])
    linked = root != np.arange(len(values))
    return index.values[linked], index.values[root[linked]]


def _shared_patterns(value: str, bits: int) -> Column:
    """The places in which a fingerprint can meet its neighbours.

    Of ``bits + 2`` blocks of a fingerprint, ``bits`` changed bits leave two
    or more blocks as they are.  So any two linked fingerprints have the same
    pattern in some pair of blocks.
    """
    edges = np.linspace(0, 64, bits + 3).astype(int).tolist()
    block = lambda i: F.shiftrightunsigned(value, edges[i]).bitwiseAND((1 << edges[i + 1] - edges[i]) - 1)
    return F.array(*[
        F.struct(F.lit(n).alias("pair"),
                 (F.shiftleft(block(i), edges[j + 1] - edges[j]) + block(j)).alias("pattern"),
                 F.lit(edges[i + 1] - edges[i] + edges[j + 1] - edges[j]).alias("width"))
        for n, (i, j) in enumerate(combinations(range(bits + 2), 2))])


def linked_fingerprints(values: DataFrame, bits: int = MAX_BITS, cell: int = CELL) -> DataFrame:
    """Links ``(u, v)`` between the distinct fingerprints of ``values(fingerprint)``.

    Not every close pair is listed, but every close pair is joined by links.
    Fingerprints meet by shared patterns (see ``_shared_patterns``); patterns
    next to each other fill cells of about ``cell`` fingerprints, each
    searched with a ``GrayIndex``.  Where a pattern is so common that its cell
    grows larger, the cell is cut into parts and every two parts meet in a
    group of their own, so that no task holds more than two parts.
    """
    cells = values.count() // cell + 1
    rows = (values.select("fingerprint", F.inline(_shared_patterns("fingerprint", bits)))
            .select("fingerprint", "pair", "pattern",
                    F.floor(F.col("pattern") * cells / F.pow(F.lit(2), "width")).alias("cell")))
    parts = (rows.groupBy("pair", "cell").agg(F.ceil(F.count(F.lit(1)) / (2 * cell)).cast("int").alias("parts"),
                                              F.count(F.lit(1)).alias("_n")).where("_n > 1").drop("_n"))
    part = F.pmod(F.hash("fingerprint"), "parts")
    other = F.explode(F.when(F.col("parts") == 1, F.array(F.lit(0)))
                      .otherwise(F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda x: x != part)))
    met = (rows.join(parts, ["pair", "cell"]).select("*", part.alias("part"), other.alias("other"))
           .withColumn("low", F.least("part", "other")).withColumn("high", F.greatest("part", "other")))

    def links(group: pd.DataFrame) -> pd.DataFrame:
        found = link_groups(group["fingerprint"].to_numpy().astype(np.uint64), group["pattern"].to_numpy(), bits)
        return pd.DataFrame({"u": found[0].astype(np.int64), "v": found[1].astype(np.int64)})

    return met.groupBy("pair", "cell", "low", "high").applyInPandas(links, "u bigint, v bigint")


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, bits: int = MAX_BITS) -> DataFrame:
    """Groups of near-duplicates in ``docs(doc_id, text)``: ``(doc_id, fingerprint, component_id)``.

    Two texts are linked if their fingerprints differ in ``bits`` bits or
    fewer.  ``component_id`` is the smallest id that links lead to, the
    document's own included.  ``fingerprint`` is a bigint.

    A text without words has fingerprint 0 and is linked like others.  There is
    one row for each row of ``docs``, repeated ones included.  Null ids are
    never the smallest.

    Equal fingerprints are one row before any comparison, so exact copies cost
    nothing, and what follows moves 8 bytes a text.
    """
    ship_package(docs.sparkSession)

    @F.pandas_udf("bigint")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, words) for t in texts], dtype="uint64").astype("int64")

    prints = write_and_read(docs.select("doc_id", simhash("text").alias("fingerprint")), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    groups = star_components(linked_fingerprints(distinct.select("fingerprint"), bits))
    member = (distinct.join(groups.withColumnRenamed("u", "fingerprint"), "fingerprint", "left")
              .withColumn("component", F.coalesce("component", "fingerprint")))
    member = write_and_read(member, "fingerprint-groups")
    least = member.groupBy("component").agg(F.min("least").alias("component_id"))
    return (prints.join(member.join(least, "component").select("fingerprint", "component_id"), "fingerprint")
            .select("doc_id", "fingerprint", "component_id"))


def keep_one_of_each(docs: DataFrame, words: int = SHINGLE_WORDS, bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with only the smallest id of each group of near-duplicates; rows without an id stay."""
    groups = near_duplicates(docs.select("doc_id", "text"), words, bits)
    return docs.join(groups.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti")


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its fingerprint in hexadecimal digits and its group of near-duplicates."""
    groups = near_duplicates(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
