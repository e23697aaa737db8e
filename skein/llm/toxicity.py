"""Toxicity scores of texts whose words may be disguised."""

from __future__ import annotations

import re
import unicodedata
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from heapq import nlargest

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.llm.columns import held_out
from skein.session import ship_package
from skein.sources.tables import read_table

#: Letters that a symbol may stand for.
LOOKALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e"}
#: Log-probability that a writer puts a symbol for a letter, or repeats one.
DISGUISE = -1.0
#: Labelled documents of each class that the scores are learnt from, at most.
TRAIN_PER_CLASS = 3000
BUCKETS = 1 << 20
#: Bytes of a word's beginning that may carry its meaning, whatever ending follows.
PREFIXES = (4, 6, 8)
#: Buckets of a document whose evidence counts, the strongest ones, and the log-odds that count as evidence.
STRONGEST = 3
LEAST = 1.0
CACHED_WORDS = 500_000

_LETTERS = 27  # a to z and the space


def _fold() -> np.ndarray:
    """Letter number (1 to 26) of each Latin character without its accents; 0 for all others."""
    base = [unicodedata.normalize("NFD", chr(i))[0].lower() for i in range(0x250)]
    return np.array([ord(c) - 96 if "a" <= c <= "z" else 0 for c in base], np.int64)


FOLD = _fold()
_BEFORE = ".,;:?'\"()[]{}<>*#%&/\\-_=~^`«»“”„‘’…–—¿¡"
_AFTER = _BEFORE + "@$!|+€"
_GAP = rf"\s{re.escape(_BEFORE)}"
#: Three or more single letters, or symbols for them, with white space or punctuation of any width between them.
_APART = re.compile(rf"(?<![^\W_])[^{_GAP}](?:[{_GAP}]+[^{_GAP}]){{2,}}(?![^\W_])")
_RUN = re.compile(r"(.)\1*", re.DOTALL)
_BETWEEN = re.compile(rf"[{_GAP}]+")
#: What a disguised word has: a symbol or digit in it, or a letter twice in a row.
_ODD = re.compile(r"[\W\d_]|(.)\1")


def letters(text: str) -> np.ndarray:
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    return FOLD[np.where(codes < len(FOLD), codes, 0)]


def letter_model(docs: DataFrame) -> np.ndarray:
    """Log-probability of each letter after the two before it, counted over every text of ``docs``.

    Each task sends one row for each trigram that it saw, of which there are
    fewer than 20,000.
    """
    ship_package(docs.sparkSession)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(_LETTERS ** 3, np.int64)
        for batch in batches:
            for text in batch["text"]:
                x = letters(f"  {text} ")
                total += np.bincount(x[:-2] * _LETTERS ** 2 + x[1:-1] * _LETTERS + x[2:], minlength=len(total))
        seen = np.flatnonzero(total)
        yield pd.DataFrame({"gram": seen, "n": total[seen]})

    rows = (docs.where("text IS NOT NULL").select("text").mapInPandas(count, "gram bigint, n bigint")
            .groupBy("gram").agg(F.sum("n").alias("n")).toPandas())
    counts = np.full(_LETTERS ** 3, 0.1)
    counts[rows["gram"].to_numpy(np.int64)] += rows["n"].to_numpy(np.float64)
    counts = counts.reshape(_LETTERS, _LETTERS, _LETTERS)
    return np.log(counts / counts.sum(2, keepdims=True)).astype(np.float32)


class Decoder:
    """Finds the likeliest plain text behind disguised words.

    A noisy channel: a lattice holds what each character may stand for (a
    letter, letters it looks like, one or two of a repeated one, nothing, or a
    word's end where a symbol stands or letters are set apart), and Viterbi
    decoding finds the path that is likeliest under the letter model and the
    channel.
    """

    def __init__(self, model: np.ndarray):
        typical = -float(model.max(2).mean())  # makes up for the cost that every further letter has
        self.gain = (model.astype(np.float64) + typical).ravel().tolist()
        self.end = model[:, :, 0].ravel().tolist()
        self.options: dict[tuple[str, int, bool], list[tuple[str, list[int], float]]] = {}

    def _options(self, char: str, length: int, apart: bool) -> list[tuple[str, list[int], float]]:
        """What ``length`` times ``char`` may stand for: texts, their letter numbers and their cost."""
        if char.isalpha() or unicodedata.category(char)[0] == "M":
            options = [(char, 0.0)] if length == 1 else [(char, DISGUISE * (length == 2)), (char * 2, DISGUISE * (length > 2))]
        elif char in LOOKALIKES:
            options = [(c * n, DISGUISE) for c in LOOKALIKES[char] for n in range(1, min(length, 2) + 1)]
        else:
            options = [("", 0.0)] if apart else [("", 0.0), (" ", 0.0)]
        if apart:
            options += [(" " + c, cost + DISGUISE) for c, cost in options]
        return [(c, letters(c).tolist(), cost) for c, cost in options]

    def restore(self, written: str) -> str:
        """The plain text of one disguised word, or of letters set apart by one character each."""
        apart = len(written) > 4 and all(not c.isalnum() for c in written[1::2])
        best = {0: (0.0, "")}  # by the last two letters
        for run in _RUN.finditer(written[::2] if apart else written):
            key = run.group(1), min(len(run.group()), 3), apart
            if key not in self.options:
                self.options[key] = self._options(*key)
            following: dict[int, tuple[float, str]] = {}
            for before, (score, text) in best.items():
                for option, numbers, cost in self.options[key]:
                    last, total = before, score + cost
                    for z in numbers:
                        total += self.gain[last * _LETTERS + z]
                        last = last % _LETTERS * _LETTERS + z
                    if last not in following or following[last][0] < total:
                        following[last] = (total, text + option)
            best = following
        return max((score + self.end[last], text) for last, (score, text) in best.items())[1]


def restore(written: str, model: np.ndarray) -> str:
    """The likeliest plain text behind ``written``, one disguised word or letters set apart."""
    return Decoder(model).restore(written)


def _features(word: str) -> list[int]:
    """Buckets of a word and of its beginnings."""
    data = word.encode()
    return [zlib.crc32(data[:n]) % BUCKETS for n in PREFIXES if n < len(data)] + [zlib.crc32(data + b" ") % BUCKETS]


def _joined(text: str) -> Iterator[str]:
    """Words whose letters are set apart in ``text``, by white space or punctuation.

    A wider gap may end a word, and the first or last letter may be a word of
    its own ("a l o s e r"), so each way to read them is given.
    """
    for run in _APART.findall(text):
        chars, gaps = _BETWEEN.split(run), _BETWEEN.findall(run)
        yield " ".join(chars)
        least = min(map(len, gaps))
        parts = chars[0] + "".join(" " * (len(gap) > least) + char for gap, char in zip(gaps, chars[1:]))
        for word in {"".join(chars), *parts.split()}:
            yield from (word, word[1:], word[:-1], word[1:-1])


def plain_words(text: str, decoder: Decoder, known: dict[str, tuple[str, ...]]) -> set[str]:
    """The distinct words of ``text``, disguised ones restored."""
    text = text.lower()
    found: set[str] = set()
    for written in {*text.split(), *_joined(text)}:
        words = known.get(written)
        if words is None:
            if len(known) > CACHED_WORDS:
                known.clear()
            bare = written.lstrip(_BEFORE).rstrip(_AFTER)
            odd = _ODD.search(bare) and any(map(str.isalpha, bare))
            words = known[written] = tuple(decoder.restore(bare).split()) if odd else (bare,)
        found.update(words)
    return found


@dataclass
class ToxicityModel:
    letters: np.ndarray
    evidence: np.ndarray
    slope: float = 0.0
    offset: float = 0.0

    def score(self, strength: float) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * strength + self.offset, -30, 30))))


def _evidence(toxic: np.ndarray, clean: np.ndarray, n_toxic: int, n_clean: int) -> np.ndarray:
    """Log-odds of each bucket in toxic over clean documents; 0 if they are under ``LEAST`` or nothing is known."""
    odds = np.log((toxic + 0.5) / (n_toxic + 1)) - np.log((clean + 0.5) / (n_clean + 1))
    return np.where((toxic + clean > 0) & (odds >= LEAST), odds, 0).astype(np.float32)


def _strength(features: np.ndarray, evidence: np.ndarray) -> float:
    """Evidence of a document's strongest features."""
    found = evidence[features]
    return float(np.sort(found)[-STRONGEST:].sum())


def fit(features: list[np.ndarray], toxic: np.ndarray, model: np.ndarray) -> ToxicityModel:
    """Learn the evidence of word beginnings, and from halves that don't see each other, how to read it."""
    half = np.arange(len(toxic)) % 2 == 0

    def counted(rows: np.ndarray) -> np.ndarray:
        of = [np.bincount(np.concatenate([np.empty(0, np.int64), *(features[i] for i in np.flatnonzero(rows & k))]),
                          minlength=BUCKETS) for k in (toxic, ~toxic)]
        return _evidence(*of, int((rows & toxic).sum()), int((rows & ~toxic).sum()))

    fitted = ToxicityModel(model, counted(np.ones(len(toxic), bool)))
    strength = np.zeros(len(toxic))
    for side in (half, ~half):
        evidence = counted(~side)
        strength[side] = [_strength(features[i], evidence) for i in np.flatnonzero(side)]
    # One-dimensional logistic regression by Newton's method, with a little shrinkage.
    x, beta = np.stack([strength, np.ones(len(toxic))], 1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + np.eye(2) * 0.1
        beta += np.linalg.solve(hessian, x.T @ (toxic - p) - 0.1 * beta)
    fitted.slope, fitted.offset = max(0.0, float(beta[0])), float(beta[1])
    return fitted


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = TRAIN_PER_CLASS) -> ToxicityModel:
    """A model from ``docs(doc_id, text)`` and ``labels(doc_id, toxic)``.

    The letter model counts every text.  Labels are learnt from ``per_class``
    documents of each class, those with the smallest hashes of their ids, and
    never from the held-out fifth.
    """
    model = letter_model(docs)
    labelled = (labels.where(F.col("toxic").isNotNull() & ~held_out(F.col("doc_id")))
                .select("doc_id", (F.col("toxic") > 0).alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id"))
    chosen = labelled.where("toxic").limit(per_class).union(labelled.where("NOT toxic").limit(per_class))

    @F.pandas_udf("array<int>")
    def features(texts: pd.Series) -> pd.Series:
        known: dict[str, tuple[str, ...]] = {}
        decoder = Decoder(model)
        return pd.Series([np.unique([f for w in plain_words(t or "", decoder, known) for f in _features(w)])
                          .astype(np.int32) for t in texts])

    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select("doc_id", "toxic", features("text").alias("features"))
            .toPandas().sort_values("doc_id", kind="stable"))
    return fit([np.asarray(f, np.int64) for f in rows["features"]], rows["toxic"].to_numpy(bool), model)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs(doc_id, text)`` with ``score``, from 0 to 1.

    A document counts by the strongest of its words and their beginnings, so
    one abusive sentence in a long text is enough.  Null
    and empty texts get the score of a text without evidence.  There is a row
    for each row of ``docs``.
    """
    ship_package(docs.sparkSession)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known: dict[str, tuple[str, ...]] = {}
        strong: dict[str, list[int]] = {}
        decoder, evidence = Decoder(model.letters), model.evidence.tolist()
        for texts in batches:
            out = []
            for text in texts:
                words = plain_words(text or "", decoder, known)
                if len(strong) > CACHED_WORDS:
                    strong.clear()
                for word in words:
                    if word not in strong:
                        strong[word] = [f for f in _features(word) if evidence[f]]
                found = {f for word in words for f in strong[word]}
                out.append(model.score(sum(nlargest(STRONGEST, map(evidence.__getitem__, found)))))
            yield pd.Series(out, dtype="float64")

    return docs.select("doc_id", score("text").alias("score"))


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how likely it is toxic, and the label that follows."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels"))
    return (score_toxicity(docs, model)
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                    (F.col("score") >= 0.5).cast("int").alias("predicted")))
