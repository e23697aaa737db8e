"""Finding words that repeat in a cycle, as a stuck generator or a broken scraper writes them."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skein.llm.columns import packed
from skein.llm.names import substring_names
from skein.session import ship_package

MIN_WORDS = 24
MIN_REPEATS = 3
RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


def lyndon_lengths(word: np.ndarray) -> np.ndarray:
    """The length of the longest Lyndon word that starts at each position of ``word``.

    This is the first phase of Baier's suffix sorting.  Positions are grouped
    by a prefix of their suffix, at first one symbol long.  From the highest
    group down, each position ``i`` adds its prefix to that of the nearest
    position before it that is in a lower group, which moves up into a group
    of its own.  A group's prefix is final when its turn comes, and then it is
    the Lyndon word sought.
    """
    symbols, of = np.unique(word, return_inverse=True)
    members = [part.tolist() for part in
               np.split(np.argsort(of, kind="stable"), np.cumsum(np.bincount(of, minlength=len(symbols)))[:-1])]
    of = of.tolist()
    below, above = list(range(-1, len(members) - 1)), list(range(1, len(members) + 1))
    length, before, done = [1] * len(of), [-1] * len(of), bytearray(len(of))
    group = len(members) - 1
    while group >= 0:
        now = [i for i in members[group] if of[i] == group]
        for i in now:
            done[i] = 1
        grown: dict[int, int] = {}  # position: how often this group's prefix follows its own
        for i in now:
            j = i - 1
            while j >= 0 and done[j]:
                j = before[j]
            before[i] = j
            if j >= 0:
                grown[j] = grown.get(j, 0) + 1
        moved: dict[tuple[int, int], list[int]] = {}
        for j, times in grown.items():
            length[j] += times * length[now[0]]
            moved.setdefault((of[j], times), []).append(j)
        for old, times in sorted(moved, reverse=True):  # directly above the old group, more repeats higher up
            new, upper = len(members), above[old]
            members.append(moved[old, times])
            below.append(old)
            above.append(upper)
            above[old] = below[upper] = new
            for j in members[new]:
                of[j] = new
        group = below[group]
    return np.array(length)


class Extensions:
    """How far two positions of ``word`` agree, to the right and to the left, for many pairs at once."""

    def __init__(self, word: np.ndarray):
        self.size = len(word)
        self.names = [substring_names(word, 1 << k) for k in range(self.size.bit_length())]

    def right(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Equal symbols from ``a`` and ``b > a`` on."""
        found = np.zeros(len(a), np.int64)
        for k in range(len(self.names) - 1, -1, -1):
            names, last = self.names[k], len(self.names[k]) - 1
            x, y = a + found, b + found
            found += ((y <= last) & (names[np.minimum(x, last)] == names[np.minimum(y, last)])) << k
        return found

    def left(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Equal symbols before ``a`` and ``b > a``."""
        found = np.zeros(len(a), np.int64)
        for k in range(len(self.names) - 1, -1, -1):
            names, last = self.names[k], len(self.names[k]) - 1
            x, y = a - found - (1 << k), b - found - (1 << k)
            found += ((x >= 0) & (names[np.clip(x, 0, last)] == names[np.clip(y, 0, last)])) << k
        return found


def _all_runs(word: np.ndarray, min_length: int, min_repeats: int) -> np.ndarray:
    """Rows ``(start, length, period)`` of the runs in ``word``.

    Every run holds a Lyndon word as long as its period that is the longest
    one at its position, in the order of the symbols or in the reversed order.
    """
    extend, found = Extensions(word), []
    for order in (word, -word):
        period = lyndon_lengths(order)
        at = np.flatnonzero(period * min_repeats <= len(word))
        period = period[at]
        start = at - extend.left(at, at + period)
        length = at + period + extend.right(at, at + period) - start
        enough = length >= np.maximum(min_length, min_repeats * period)
        found.append(np.stack([start, length, period], 1)[enough])
    return np.unique(np.concatenate(found), axis=0)


def periodic_runs(word: np.ndarray, min_length: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> np.ndarray:
    """Rows ``(start, length, period)`` of the runs in ``word``, by start, then period.

    A run is a longest stretch in which symbols ``period`` apart are equal, at
    least ``min_length`` long and ``min_repeats`` (2 or more) periods.

    Each window of ``width`` symbols in such a run occurs in it twice, one
    period apart.  So runs lie within stretches of windows that occur more than
    once, and texts without any need no further look.
    """
    width = max(1, min_length * (min_repeats - 2) // min_repeats)
    names = substring_names(word, width)
    order = np.argsort(names)
    twin = names[order][1:] == names[order][:-1]
    edges = np.zeros(len(word) + 1, np.int64)
    for starts in (order[1:][twin], order[:-1][twin]):
        np.add.at(edges, starts, 1)
        np.add.at(edges, starts + width, -1)
    inside = np.concatenate([[False], np.cumsum(edges)[:-1] > 0, [False]])
    bounds = np.flatnonzero(inside[1:] != inside[:-1]).reshape(-1, 2)
    runs = [_all_runs(word[a:b], min_length, min_repeats) + [a, 0, 0] for a, b in bounds.tolist() if b - a >= min_length]
    found = np.concatenate([np.empty((0, 3), np.int64), *runs])
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def collapse(text: str | None, min_length: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> tuple[str, list[dict]]:
    """The words of ``text`` with each run cut to its first period, joined by one space, and the runs."""
    words = (text or "").encode().split()  # bytes split at ASCII white space only
    runs = np.empty((0, 3), np.int64)
    if len(words) >= min_length:
        runs = periodic_runs(pd.factorize(np.array(words, object))[0], min_length, min_repeats)
    if len(runs):
        edges = np.zeros(len(words) + 1, np.int64)
        np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
        np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(edges)[:-1] == 0).tolist()]
    return b" ".join(words).decode(), [{"start": s, "length": n, "period": p} for s, n, p in runs.tolist()]


def collapse_runs(docs: DataFrame, min_length: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> DataFrame:
    """``docs(text, ...)`` with cycles of words cut down to one turn.

    Words are what ASCII white space separates, numbered from 0.  All columns
    are returned, with the remaining words joined by one space in ``text``,
    followed by ``runs``: start, length and period, in words, of each cycle
    (see ``periodic_runs``), by start, then period.  An input column ``runs``
    is replaced.

    A null or empty text has no words and no runs, and becomes empty.  Runs may
    overlap; a word goes if any run holds it after that run's first period.
    Repeated rows are treated alike.  Texts never leave their task.
    """
    ship_package(docs.sparkSession)

    @F.pandas_udf(f"struct<text: string, runs: {RUNS}>")
    def cut(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([collapse(t, min_length, min_repeats) for t in texts], columns=["text", "runs"])

    row, columns = packed(docs, ("runs",))
    return (docs.select(row, cut("text").alias("cut"))
            .withColumn("row", F.col("row").withField("text", F.col("cut.text")))
            .select(*columns, F.col("cut.runs").alias("runs")))


def run_report(docs: DataFrame) -> DataFrame:
    """Per document: how many runs it holds, the one with most repeats, and digests of the runs and of what stays."""
    repeats = F.array_max(F.transform("runs", lambda r: F.struct(
        (r["length"] / r["period"]).alias("repeats"), (-r["start"]).alias("first"), (-r["period"]).alias("shortest"),
        r["length"].alias("length"))))
    listed = F.transform("runs", lambda r: F.concat(r["start"], F.lit(","), r["length"], F.lit(","), r["period"], F.lit("\n")))
    period = -F.col("most.shortest")
    return (collapse_runs(docs.select("doc_id", "text")).withColumn("most", repeats)
            .select("doc_id", F.size("runs").cast("bigint").alias("n_runs"), (-F.col("most.first")).alias("start"),
                    F.col("most.length").alias("length"), period.alias("period"),
                    F.floor(F.col("most.length") * 1000 / period).alias("exponent_milli"),
                    F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"),
                    F.sha2("text", 256).alias("collapsed_sha256")))
