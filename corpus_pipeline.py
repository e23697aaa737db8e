"""A training corpus from raw documents: identify, clean, de-duplicate, decontaminate, mix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.llm.columns import word_count
from skein.llm.contamination import benchmark_leaks
from skein.llm.language import keep_identified
from skein.llm.line_dedup import drop_shared_lines
from skein.llm.mixing import mix_sources
from skein.llm.simhash import keep_one_of_each
from skein.session import write_and_read
from skein.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents whose language can be told."""
    return keep_identified(docs)


def drop_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out the lines that many documents share; ``n_chars`` follows the text."""
    kept = drop_shared_lines(docs)
    return kept.withColumn("n_chars", F.char_length("text").cast("bigint")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return keep_one_of_each(docs).select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that hold no passage of the benchmark."""
    return docs.where(F.size(benchmark_leaks(read_table(spark, sf_dir, "benchmark"))) == 0)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their weights: one row for each copy taken."""
    sized = docs.withColumn("size", word_count(F.col("text")))
    return mix_sources(sized).withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("copies")))).where("copy > 0")


STAGES = [
    ("language identification", identify_language),
    ("line de-duplication", drop_lines),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each reads what the one before it wrote."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_and_read(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
