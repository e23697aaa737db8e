"""Quality of documents, from their text and from the site that they come from."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skein.llm.columns import held_out
from skein.session import ship_package, write_and_read
from skein.sources.tables import read_table

#: Labelled documents that the classifier learns from, at most.
TRAIN_DOCUMENTS = 6000
KEEP_FROM = 0.5
_SYMBOLS = re.compile(r"[^\w\s.,;:!?'\"()-]")


def text_features(text: str | None) -> list[float]:
    """Measures of how a text is written; all are shares or logarithms, so length alone says little."""
    text = text or ""
    words, lines = text.split(), text.split("\n")
    n = max(1, len(words))
    distinct = len({w.lower() for w in words})
    return [np.log1p(len(words)), np.log(distinct + 1) / np.log(n + 2),
            sum(a == b for a, b in zip(words, words[1:])) / n,
            min(20.0, sum(map(len, words)) / n), len(_SYMBOLS.findall(text)) / n,
            sum(map(str.isdigit, text)) / max(1, len(text)), sum(map(str.isupper, text)) / max(1, len(text)),
            len(set(lines)) / len(lines), min(50.0, n / len(lines)),
            text.count(".") / n]


@dataclass
class Classifier:
    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray

    def probability(self, features: np.ndarray) -> np.ndarray:
        x = np.clip((features - self.centre) / self.spread, -8, 8)
        z = np.column_stack([x, x ** 2, np.ones(len(x))]) @ self.weights
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def fit_classifier(features: np.ndarray, good: np.ndarray) -> Classifier:
    """Logistic regression on the measures and their squares, by Newton's method."""
    model = Classifier(features.mean(0), features.std(0) + 1e-6, np.zeros(2 * features.shape[1] + 1))
    x = np.clip((features - model.centre) / model.spread, -8, 8)
    x = np.column_stack([x, x ** 2, np.ones(len(x))])
    for _ in range(30):
        p = model.probability(features)
        hessian = (x * (p * (1 - p))[:, None]).T @ x + np.eye(x.shape[1])
        model.weights = model.weights + np.linalg.solve(hessian, x.T @ (good - p) - model.weights)
    return model


def _logit(p: Column) -> Column:
    p = F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), p))
    return F.log(p / (1 - p))


def _prior_strength(groups: DataFrame, centre: Column, overall: float) -> float:
    """How many documents the prior of a level counts for, by the method of moments.

    ``groups(n, total)`` are its groups.  If their means lie as far from
    ``centre`` as chance has them, the level says nothing and the prior is strong.
    """
    gap = F.sum(F.col("n") * F.pow(F.col("total") / F.col("n") - centre, 2)) / F.sum("n")
    row = groups.agg(gap.alias("gap"), (F.count(F.lit(1)) / F.sum("n")).alias("per_document")).first()
    chance = overall * (1 - overall)
    between = (row["gap"] or 0.0) - chance * (row["per_document"] or 0.0)
    return float(np.clip(chance / between - 1, 1, 1e6)) if between > 0 else 1e6


def site_quality(evidence: DataFrame) -> DataFrame:
    """Combine each document's evidence with what its site and section are like.

    ``evidence(doc_id, host, path, p)`` holds the classifier's probability.  A
    host's posterior is the mean of its documents, shrunk toward the mean of
    all; that of a path is shrunk toward its host's.  How much is estimated
    from the groups themselves, so a site with few documents says little.
    The result adds ``host_quality``, ``path_quality`` and ``score``.

    A null host or path is a group of its own.  Only sums for each host and
    path are shuffled before they meet the documents again.
    """
    paths = write_and_read(evidence.groupBy("host", "path").agg(F.count("p").alias("n"), F.sum("p").alias("total"))
                           .where("n > 0"), "paths")
    hosts = paths.groupBy("host").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    mean = hosts.agg(F.sum("total") / F.sum("n")).first()[0]
    mean = 0.5 if mean is None else float(mean)
    strength = _prior_strength(hosts, F.lit(mean), mean)
    hosts = hosts.select(F.struct("host").alias("site"),
                         ((F.col("total") + strength * mean) / (F.col("n") + strength)).alias("host_quality"))
    paths = paths.withColumn("site", F.struct("host")).join(hosts, "site")
    strength = _prior_strength(paths, F.col("host_quality"), mean)
    paths = paths.select(F.struct("host", "path").alias("section"), "host_quality",
                         ((F.col("total") + strength * F.col("host_quality")) / (F.col("n") + strength))
                         .alias("path_quality"))
    z = _logit(F.col("p")) + _logit(F.col("path_quality")) - _logit(F.lit(mean))
    return (evidence.withColumn("section", F.struct("host", "path")).join(paths, "section")
            .select("doc_id", "host", "path", "p", "host_quality", "path_quality", (1 / (1 + F.exp(-z))).alias("score")))


def score_quality(docs: DataFrame, labels: DataFrame, most: int = TRAIN_DOCUMENTS) -> DataFrame:
    """Quality of each row of ``docs(doc_id, text, host, path)``; see ``site_quality``.

    The classifier learns from ``most`` of ``labels(doc_id, quality)``, those
    with the smallest hashes of their ids, without the held-out fifth.  Null
    and empty texts are judged like other texts without words.  Without
    labels every text has probability one half.
    """
    ship_package(docs.sparkSession)

    @F.pandas_udf("array<double>")
    def measure(texts: pd.Series) -> pd.Series:
        return pd.Series([text_features(t) for t in texts])

    chosen = (labels.where(F.col("quality").isNotNull() & ~held_out(F.col("doc_id")))
              .select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select("doc_id", "quality", measure("text").alias("x")).toPandas().sort_values("doc_id", kind="stable"))
    model = fit_classifier(np.stack(rows["x"]), rows["quality"].to_numpy() > 0) if len(rows) else None

    @F.pandas_udf("double")
    def judge(texts: pd.Series) -> pd.Series:
        if model is None:
            return pd.Series(0.5, index=texts.index)
        return pd.Series(model.probability(np.array([text_features(t) for t in texts])))

    return site_quality(write_and_read(docs.select("doc_id", "host", "path", judge("text").alias("p")), "evidence"))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its quality and whether to keep it.

    The table names no web address; its source stands for the host, and the
    source's documents in one language for a path on it.
    """
    docs = (read_table(spark, data_dir, "documents")
            .select("doc_id", "text", F.col("source").alias("host"), F.col("lang").alias("path")))
    return (score_quality(docs, read_table(spark, data_dir, "labels"))
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("p").alias("text_quality"),
                    "host_quality", "path_quality", "score", (F.col("score") >= KEEP_FROM).alias("keep")))
