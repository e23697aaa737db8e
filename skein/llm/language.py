"""Language identification from averaged subword embeddings."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skein.llm.columns import held_out, packed
from skein.session import ship_package
from skein.sources.tables import read_table

UNDETERMINED = "und"
BUCKETS = 1 << 13
DIMENSIONS = 16
SUBWORDS = (1, 2, 3, 4)
#: Labelled documents of each language that the model learns from, at most.
TRAIN_PER_LANGUAGE = 400
TASK_GROUPS = 256
#: Share of rightly labelled documents that the rejection level may turn away.
REJECT_RIGHT = 0.001
#: Texts are rejected only if their score is below this many times that of a guess.
REJECT_GUESS = 1.4

_NOT_LETTERS = re.compile(r"[\W\d_]+")
_STEP = np.uint64(0x9E3779B97F4A7C15)


def subword_counts(text: str | None) -> np.ndarray | None:
    """How often each hashed subword occurs, as shares of all; None if the text has no letter.

    Subwords are the runs of 1 to 4 characters in a word with its two ends marked.
    """
    letters = _NOT_LETTERS.sub(" ", f" {text or ''} ".lower())
    if not any(map(str.isalpha, letters)):
        return None
    symbols = np.frombuffer(letters.encode("utf-32-le"), np.uint32).astype(np.uint64)
    name, total = np.zeros(len(symbols), np.uint64), np.zeros(BUCKETS)
    space = symbols == 32
    inner = np.concatenate([[0], np.cumsum(space)])
    for n in range(1, max(SUBWORDS) + 1):
        name = (name[:len(symbols) - n + 1] + symbols[n - 1:]) * _STEP
        # No spaces within; one may stand at either end.
        whole = inner[n - 1:-1] - inner[1:len(inner) - n + 1] <= 0 if n > 1 else ~space
        if n in SUBWORDS:
            total += np.bincount((name[whole] >> np.uint64(51)).astype(np.int64), minlength=BUCKETS)
    return total / total.sum()


@dataclass
class LanguageModel:
    languages: list[str]
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    reject_below: float = 0.0

    def logits(self, counts: np.ndarray) -> np.ndarray:
        return counts @ self.embeddings @ self.weights + self.bias

    def probabilities(self, counts: np.ndarray) -> np.ndarray:
        z = self.logits(counts) / self.temperature
        e = np.exp(z - z.max(-1, keepdims=True))
        return e / e.sum(-1, keepdims=True)


def train(counts: np.ndarray, labels: list[str], epochs: int = 40, batch: int = 32, rate: float = 0.5,
          seed: int = 1) -> LanguageModel:
    """Learn embeddings and a softmax by stochastic gradient descent; calibrate on every fifth document."""
    languages = sorted(set(labels))
    target = np.searchsorted(languages, labels)
    random = np.random.default_rng(seed)
    order = random.permutation(len(target))
    check, learn = (order[::5], order[np.arange(len(order)) % 5 > 0]) if len(order) >= 10 else (order, order)
    model = LanguageModel(languages, random.normal(0, 1, (BUCKETS, DIMENSIONS)).astype(np.float32),
                          np.zeros((DIMENSIONS, len(languages)), np.float32), np.zeros(len(languages), np.float32))
    counts = counts.astype(np.float32) * np.float32(30)  # shares are small; larger inputs learn faster
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for rows in np.array_split(random.permutation(learn), max(1, len(learn) // batch)):
            x = counts[rows]
            hidden = x @ model.embeddings
            z = hidden @ model.weights + model.bias
            p = np.exp(z - z.max(1, keepdims=True))
            p /= p.sum(1, keepdims=True)
            p[np.arange(len(rows)), target[rows]] -= 1
            p /= len(rows)
            back = p @ model.weights.T
            model.weights -= step * hidden.T @ p
            model.bias -= step * p.sum(0)
            model.embeddings -= step * x.T @ back
    model.embeddings *= np.float32(30)
    counts /= np.float32(30)

    def loss(temperature: float) -> float:
        model.temperature = temperature
        p = model.probabilities(counts[check])
        return -np.log(p[np.arange(len(check)), target[check]] + 1e-12).mean()

    model.temperature = min(np.geomspace(0.25, 16, 25).tolist(), key=loss)
    p = model.probabilities(counts[check])
    right = p.argmax(1) == target[check]
    if right.any():
        # A short clean text is less certain than most that were learnt from, hence the second bound.
        model.reject_below = min(REJECT_GUESS / len(languages), float(np.quantile(p.max(1)[right], REJECT_RIGHT)))
    return model


def fit_languages(docs: DataFrame, per_language: int = TRAIN_PER_LANGUAGE) -> LanguageModel | None:
    """A model of the labels in ``docs(doc_id, text, lang)``; None if there is none to learn from.

    Learns from ``per_language`` documents of each language, those with the
    smallest hashes of their ids, and never from the held-out fifth.
    """
    ship_package(docs.sparkSession)
    # Every task of the scan offers its first documents. They are chosen from by groups of tasks, then among those.
    chosen = (docs.where(F.col("lang").isNotNull() & ~held_out(F.col("doc_id")))
              .select("doc_id", "lang", F.xxhash64("doc_id").alias("hash"))
              .withColumn("tasks", F.spark_partition_id() % TASK_GROUPS))
    for groups in (["lang", "tasks"], ["lang"]):
        by_hash = Window.partitionBy(*groups).orderBy("hash", "doc_id")
        chosen = chosen.withColumn("place", F.row_number().over(by_hash)).where(F.col("place") <= per_language)

    @F.pandas_udf("struct<bucket: array<int>, share: array<float>>")
    def features(texts: pd.Series) -> pd.DataFrame:
        rows = [subword_counts(t) for t in texts]
        rows = [np.zeros(BUCKETS) if r is None else r for r in rows]
        return pd.DataFrame({"bucket": [np.flatnonzero(r).astype(np.int32) for r in rows],
                             "share": [r[r > 0].astype(np.float32) for r in rows]})

    sample = (docs.select("doc_id", "text").join(F.broadcast(chosen.select("doc_id", "lang")), "doc_id")
              .select("doc_id", "lang", features("text").alias("f")).select("doc_id", "lang", "f.*")
              .toPandas().sort_values("doc_id", kind="stable"))
    sample = sample[sample["bucket"].map(len) > 0]
    if sample.empty:
        return None
    counts = np.zeros((len(sample), BUCKETS), np.float32)
    for row, bucket, share in zip(counts, sample["bucket"], sample["share"]):
        row[bucket] = share
    return train(counts, sample["lang"].tolist())


def identify(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``rejected``; input columns of these names are replaced.

    ``score`` is the calibrated probability of the language.  A text that is
    null or has no letter is ``und`` with score 0, and so is every text if
    there was nothing to learn from.  ``rejected`` marks those and the texts
    whose score is lower than that of nearly all rightly labelled documents.
    """
    ship_package(docs.sparkSession)

    @F.pandas_udf("struct<lang_pred: string, score: double, rejected: boolean>")
    def predict(texts: pd.Series) -> pd.DataFrame:
        out = []
        for text in texts:
            counts = subword_counts(text) if model else None
            if counts is None:
                out.append((UNDETERMINED, 0.0, True))
            else:
                p = model.probabilities(counts)
                best = int(p.argmax())
                out.append((model.languages[best], float(p[best]), bool(p[best] < model.reject_below)))
        return pd.DataFrame(out, columns=["lang_pred", "score", "rejected"])

    row, columns = packed(docs, ("lang_pred", "score", "rejected"))
    return docs.select(row, predict("text").alias("found")).select(*columns, "found.*")


def keep_identified(docs: DataFrame) -> DataFrame:
    """``docs`` without the texts whose language can't be told, learning from its own ``lang`` labels."""
    return identify(docs, fit_languages(docs)).where(~F.col("rejected")).select(*docs.columns)


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the language predicted from its text and how sure that is."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    return (identify(docs.select("doc_id", "text"), fit_languages(docs))
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "rejected"))
