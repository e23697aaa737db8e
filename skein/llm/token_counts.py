"""Token counts of documents, with a cache of counts by content."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.session import HadoopFS, ship_package, work_dir
from skein.sources.tables import read_table

CONTEXT = 1024
CACHE_SCHEMA = "content binary, tokenizer string, n_tokens bigint"
#: Texts go to the tokenizer in groups of about this many characters, which bounds its memory.
GROUP_CHARS = 200_000

_loaded: dict[str, object] = {}


def _counter(path: str):
    """A function from texts to token counts, with the library that the file is made for."""
    if path not in _loaded:
        if path.endswith(".json"):
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            from tokenizers import Tokenizer

            tokenizer = Tokenizer.from_file(path)
            tokenizer.no_truncation()
            tokenizer.no_padding()
            _loaded[path] = lambda texts: [
                len(e.ids) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        else:
            from sentencepiece import SentencePieceProcessor

            pieces = SentencePieceProcessor(model_file=path)
            _loaded[path] = lambda texts: [len(x) for x in pieces.encode(texts, num_threads=1)]
    return _loaded[path]


def _count(texts: pd.Series, path: str) -> pd.Series:
    count, out, group, chars = _counter(path), [], [], 0
    for text in texts:
        group.append(text)
        chars += len(text)
        if chars > GROUP_CHARS:
            out += count(group)
            group, chars = [], 0
    return pd.Series(out + (count(group) if group else []), dtype="int64")


def count_tokens(docs: DataFrame, tokenizer: str, cache: str) -> DataFrame:
    """``docs(doc_id, text)`` with ``n_bytes`` and ``n_tokens``.

    ``tokenizer`` is a file for the tokenizers library (.json) or for
    sentencepiece (.model), at the same path on every machine.  ``cache`` is a
    folder of counts by content digest and tokenizer digest; it is made if
    missing.  A text whose count is there isn't encoded again.  Each other
    text is encoded once, however many documents have it, and its count is
    appended to the cache.

    A null text counts as an empty one.  Repeated rows are returned as often
    as they come.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer, "rb") as f:
        version = hashlib.sha256(f.read()).hexdigest()
    text = F.coalesce("text", F.lit(""))
    content = F.unhex(F.sha2(text, 256))
    if not HadoopFS(spark, cache).exists(cache):
        spark.createDataFrame([], CACHE_SCHEMA).write.mode("ignore").parquet(cache)

    @F.pandas_udf("bigint")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield _count(texts, tokenizer)

    known = spark.read.schema(CACHE_SCHEMA).parquet(cache).where(F.col("tokenizer") == version)
    texts = docs.select(content.alias("content"), text.alias("text"))
    missing = texts.join(known, "content", "left_anti").groupBy("content").agg(F.first("text").alias("text"))
    (missing.select("content", F.lit(version).alias("tokenizer"), tokens("text").alias("n_tokens"))
     .write.mode("append").parquet(cache))

    counts = (spark.read.schema(CACHE_SCHEMA).parquet(cache).where(F.col("tokenizer") == version)
              .groupBy("content").agg(F.first("n_tokens").alias("n_tokens")))  # two runs may append the same text
    return (docs.select("doc_id", F.octet_length(text).cast("bigint").alias("n_bytes"), content.alias("content"))
            .join(counts, "content").select("doc_id", "n_bytes", "n_tokens"))


def token_report(spark: SparkSession, data_dir: str, folder: str | None = None,
                 name: str = "byte_bpe_50k.json", cache: str | None = None) -> DataFrame:
    """Per document: bytes, tokens, and whether it is longer than a context of 1,024 tokens.

    The tokenizer file lies in ``folder`` (by default that of the environment
    variable TOKENIZER_DIR).  Without a ``cache`` folder the counts start anew.
    """
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return (count_tokens(docs, path, cache or work_dir(spark, "token-counts"))
            .withColumn("over_limit", F.col("n_tokens") > CONTEXT))
