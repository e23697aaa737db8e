"""Removing long strings that occur more than once in a corpus."""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.llm.columns import document_key
from skein.llm.names import lowest_in_window, substring_names
from skein.session import HadoopFS, ship_package, work_dir
from skein.sources.tables import read_table

LENGTH = 200
#: Lengths at which strings are ranked before the full one, as shares of it.
FIRST, SECOND = 0.25, 0.95
RANGES = "array<struct<core: bigint, whole: bigint, first: int, last: int>>"


def _rank(data: bytes, seed: int) -> int:
    return xxhash.xxh3_64_intdigest(data, seed) - (1 << 63)


def string_ranges(data: bytes, length: int, core: int) -> list[dict]:
    """Ranges of neighbouring starts of strings of ``length`` bytes that have one core in common.

    A string's core is the one with the smallest name of all strings of
    ``core`` bytes in it.  Equal strings have equal cores, so a core that
    occurs once settles its whole range.  Each range has a rank for its core
    and one for all its bytes; together they are a 128-bit hash of those.
    """
    at = lowest_in_window(substring_names(np.frombuffer(data, np.uint8), core), length - core + 1)
    if not len(at):
        return []
    first = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
    last = np.append(first[1:], len(at)) - 1
    return [{"core": _rank(data[a:a + core], 1), "whole": _rank(data[i:j + length], 2), "first": i, "last": j}
            for a, i, j in zip(at[first].tolist(), first.tolist(), last.tolist())]


def _table(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _sort(ranges: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """What the ranks of ``ranges(doc, base, first, last, core, whole)`` say: ``(repeated, open)``.

    Ranges whose core is unique hold no repeated string and go.  Where all
    bytes of a range occur again, all its strings do.  Ranges that share a
    core only with different ones stay open, and so does one of each set of
    equal ranges, to hold them against.
    """
    place = F.struct("doc", "base", "first", "last")
    same = ranges.groupBy("core", "whole").agg(F.count(F.lit(1)).alias("n"), F.min(place).alias("one"))
    in_core = same.groupBy("core").agg(F.sum("n").alias("in_core")).where("in_core > 1")
    same = _table(same.join(in_core, "core"), f"{folder}/ranks")
    repeated = ranges.join(same.where("n > 1").select("core", "whole"), ["core", "whole"], "left_semi")
    return (repeated.select("doc", (F.col("base") + F.col("first")).alias("first"),
                            (F.col("base") + F.col("last")).alias("last")),
            same.where("n < in_core").select("one.*"))


def repeated_starts(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Where strings of ``length`` bytes start that also start elsewhere: ``(doc, first, last)``.

    ``doc`` is the key of the row (see ``document_key``).  Works like the
    construction of a suffix array by prefix doubling: positions are ranked by
    strings of growing length, and leave as soon as their rank is unique.
    Names of strings, doubled within each text, take the place of ranks, so
    all that Spark has to sort together are equal ones.  Three lengths do: a
    quarter, then nearly all, then all of ``length``.  At the first two, one
    position stands for a range of neighbouring starts.
    """
    ship_package(docs.sparkSession)

    def ranges(core: int):
        @F.pandas_udf(RANGES)
        def split(texts: pd.Series) -> pd.Series:
            return pd.Series([string_ranges(bytes(t), length, core) for t in texts], dtype=object)
        return split("data")

    folder = work_dir(docs.sparkSession, "repeats")
    files = HadoopFS(docs.sparkSession, folder)
    rest = (docs.select(document_key().alias("doc"), F.lit(0).alias("base"), F.encode("text", "utf-8").alias("data"))
            .where(F.length("data") >= length))
    starts = []
    for core in (int(length * FIRST), int(length * SECOND), length):
        at = f"{folder}/{core}"
        found = _table(rest.select("doc", "base", F.inline(ranges(core))), f"{at}/ranges")
        repeated, still = _sort(found, at)
        starts.append(_table(repeated, f"{folder}/starts-{core}"))
        if core < length:
            # Only the bytes of open ranges go on.
            cut = lambda o: F.struct((F.col("base") + o["first"]).alias("base"),
                                     F.substring("data", o["first"] + 1, o["last"] - o["first"] + length).alias("data"))
            still = still.groupBy("doc", "base").agg(F.collect_list(F.struct("first", "last")).alias("open"))
            rest = _table(rest.join(still, ["doc", "base"]).select("doc", F.inline(F.transform("open", cut))),
                          f"{folder}/open-{core}")
        files.delete(at)  # about as large as the corpus, and all that is needed of it is written
    return starts[0].unionByName(starts[1]).unionByName(starts[2])


def cut_ranges(data: bytes, starts: list, length: int) -> tuple[bytes, int]:
    """``data`` without the strings that begin in ``starts``, and how many runs were cut."""
    kept, at, runs = [], 0, 0
    for first, last in sorted((s["first"], s["last"]) for s in starts):
        if first > at or not runs:
            kept.append(data[at:first])
            runs += 1
        at = max(at, last + length)
    return b"".join([*kept, data[at:]]), runs


def drop_repeated_strings(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Cut every byte that lies in a repeated string of ``length`` bytes out of ``docs(doc_id, text)``.

    Returns ``(doc_id, kept, n_bytes, n_spans)``: the remaining bytes, the
    number before, and the runs removed.  ``kept`` is binary, as a cut may
    fall within a character.  Strings never cross documents; all of their
    occurrences go, also overlapping ones and those in one document.

    A null text is empty.  Repeated rows repeat each other's strings.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    starts = (repeated_starts(docs, length).groupBy("doc")
              .agg(F.collect_list(F.struct("first", "last")).alias("starts")))

    @F.pandas_udf("struct<kept: binary, n_spans: bigint>")
    def cut(texts: pd.Series, starts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([cut_ranges(t.encode(), [] if s is None else s, length) for t, s in zip(texts, starts)],
                            columns=["kept", "n_spans"])

    return (docs.withColumn("doc", document_key()).join(starts, "doc", "left")
            .select("doc_id", F.octet_length("text").cast("bigint").alias("n_bytes"), cut("text", "starts").alias("cut"))
            .select("doc_id", "cut.kept", "n_bytes", "cut.n_spans"))


def repeated_string_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its bytes, those in repeated strings of 200 bytes, and a digest of what remains."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return (drop_repeated_strings(docs)
            .select("doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"), "n_spans",
                    F.sha2("kept", 256).alias("kept_sha256")))
