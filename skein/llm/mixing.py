"""Mixing the sources of a corpus to target weights by systematic sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skein.llm.columns import packed, word_count
from skein.session import write_and_read
from skein.sources.tables import read_table

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST_COPIES = 2
OFFSETS = 32


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
                   most: int = MOST_COPIES) -> DataFrame:
    """The size that each source of ``sizes(source, source_size)`` should have in the mix.

    In the order of their names (by code point, null last) the sources weigh
    ``weights``, repeating.  Together they get ``share`` times all sizes,
    split by weight, but none more than ``most`` times its own size; what a
    source can't take goes to the others by weight.  If ``full`` are the
    sources at their limit, the others get ``weight * (total - limits of
    full) / (weights outside full)``.  Sources reach their limits in the order
    of limit per weight, so one running sum finds which are full.

    There is one row for each source here, however many documents it has.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    ranked = sizes.withColumn("weight", F.element_at(
        F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights) + 1))
    limit = F.col("source_size") * most
    filling = Window.orderBy(limit / F.col("weight"), F.col("source").isNull(), "source")
    every = Window.partitionBy(F.lit(1))
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    level = ((F.sum("source_size").over(every) * share - F.coalesce(F.sum(limit).over(before), F.lit(0)))
             / (F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0))))
    # The level at which the first source that isn't full stands holds for all after it.
    levels = ranked.withColumn("_level", level).withColumn("_full", F.col("_level") * F.col("weight") >= limit)
    final = F.max(F.when(~F.col("_full"), F.col("_level"))).over(every)
    return levels.select("source", "source_size",
                         F.when(F.col("_full"), limit.cast("double"))
                         .otherwise(final * F.col("weight")).alias("target"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
                most: int = MOST_COPIES, seed: int = 42) -> DataFrame:
    """How many copies of each row of ``docs(doc_id, source, size, ...)`` the mix takes.

    Adds ``source_size``, ``target`` (see ``source_targets``) and ``copies``;
    input columns of these names are replaced.  Every document of a source
    expects ``target / source_size`` copies.  Along the documents in order of
    size the expected copies are summed, starting at a random offset, and a
    document is taken once for each whole number that the sum passes.
    Neighbours in that order are about equally long, so the sizes taken come
    as near to the target as the counts do.  In a source of few documents a
    single long one still matters, so of ``OFFSETS`` offsets, drawn together,
    the one that comes nearest to the target is used.  The same rows and seed
    give the same mix.

    A null source is a source.  Documents of size 0 never count for anything
    and follow the same rule; a source of size 0 takes no copies.  Repeated
    rows are separate documents.

    The sum needs each row's place within its source.  Rows are range
    partitioned by source and size and written once; places count within a
    partition, on top of what earlier partitions hold of the source, so no
    task ever sees a whole source.
    """
    row, columns = packed(docs, ("source_size", "target", "copies"))
    order = ["size", F.xxhash64("doc_id", F.lit(seed)), "doc_id"]
    placed = write_and_read(docs.select(row, F.struct("source").alias("of"), "size", "doc_id")
                            .repartitionByRange("of", *order).withColumn("part", F.spark_partition_id()), "mix")
    held = write_and_read(placed.groupBy("of", "part").agg(F.count(F.lit(1)).alias("rows"), F.sum("size").alias("size")),
                          "mix-parts")
    targets = source_targets(held.groupBy("of").agg(F.coalesce(F.sum("size"), F.lit(0)).alias("source_size"))
                             .select("of.source", "source_size"), weights, share, most)
    targets = targets.select(F.struct("source").alias("of"), "source_size", "target",
                             (F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)).alias("drawn"))
    earlier = Window.partitionBy("of").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (held.select("of", "part", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("before"))
              .join(targets, "of"))

    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    place = F.col("before") + F.row_number().over(Window.partitionBy("part", "of").orderBy(*order))

    def copies(offset: Column) -> Column:
        passed = F.floor(F.col("place") * rate + offset) - F.floor((F.col("place") - 1) * rate + offset)
        return F.least(passed, F.lit(most))

    offsets = [(F.col("drawn") + i / OFFSETS) % 1.0 for i in range(OFFSETS)]
    sizes = (placed.select("of", "part", "size", "doc_id").join(starts, ["of", "part"]).withColumn("place", place)
             .groupBy("of").agg(F.first("target").alias("target"), F.first("drawn").alias("drawn"),
                                *[F.sum(copies(o) * F.col("size")).alias(f"taken{i}") for i, o in enumerate(offsets)]))
    nearest = F.array_min(F.array(*[F.struct(F.abs(F.col(f"taken{i}") - F.col("target")).alias("gap"), o.alias("offset"))
                                    for i, o in enumerate(offsets)]))
    best = write_and_read(sizes.select("of", nearest["offset"].alias("offset")), "mix-offsets")
    return (placed.join(starts.join(best, "of"), ["of", "part"]).withColumn("place", place)
            .select(*columns, "source_size", "target", copies(F.col("offset")).cast("int").alias("copies")))


def mix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, its source's words and target, and the words that the mix takes."""
    docs = (read_table(spark, data_dir, "documents")
            .select("doc_id", "source", word_count(F.col("text")).alias("size")))
    return (mix_sources(docs)
            .select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")))
