"""Finding passages of benchmarks in documents, with small changes allowed."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.llm.names import substring_names
from skein.session import ship_package
from skein.sources.tables import read_table

GRAM = 12
EDITS_PER_CHAR = 0.05
#: Benchmark text that is searched for at a time.
BLOCK_CHARS = 1_000_000
#: More numbers of bands than any text has.
BANDS = 1 << 40
#: Neighbouring bands are checked as one region.  One of up to so many widths is aligned along its diagonals.
NARROW = 16
#: Equal q-grams for each character of a text, from which all of it is one region.
MOST_MEETINGS = 8
LEAKS = "array<struct<item_id: bigint, start: int, stop: int, edits: int>>"

_SPACES = re.compile(r"\s+")


def plain(text: str | None) -> str:
    """Lower case, with one space for each run of white space."""
    return _SPACES.sub(" ", (text or "").lower()).strip()


def _symbols(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def edit_budget(length: int, rate: float = EDITS_PER_CHAR, gram: int = GRAM) -> int:
    """Edits that a passage may have: at most ``rate`` a character, and few enough to leave a q-gram whole."""
    return max(0, min(int(rate * length), (length - gram) // gram))


def banded_distance(item: np.ndarray, text: np.ndarray, first: int, band: int, budget: int) -> tuple[int, int]:
    """Fewest edits from ``item`` to a part of ``text``, and where that part ends.

    Only alignments along the diagonals ``first`` to ``first + band - 1``
    count, which may begin before the text or end behind it.  The search ends
    as soon as every alignment needs more than ``budget`` edits.
    """
    steps = np.arange(band)
    region = np.full(len(item) + band, np.iinfo(np.uint32).max, np.uint32)
    part = text[max(0, first):max(0, first + len(region))]
    region[max(0, -first):max(0, -first) + len(part)] = part
    row = np.zeros(band, np.int64)
    for i, symbol in enumerate(item):
        below = row + (region[i:i + band] != symbol)
        below[:-1] = np.minimum(below[:-1], row[1:] + 1)
        row = np.minimum.accumulate(below - steps) + steps
        if row.min() > budget:
            return budget + 1, 0
    best = int(row.argmin())
    return int(row[best]), min(len(text), first + len(item) + best)


def fewest_edits(item: str, text: str) -> tuple[int, int]:
    """Fewest edits from ``item`` to any part of ``text``, and where the first such part ends.

    This is Myers' bit-parallel search: one bit for each character of ``item``
    says whether the number of edits rises or falls there, so a step takes a
    few operations on long integers, however alike the parts of the text are.
    """
    places: dict[str, int] = {}
    for i, symbol in enumerate(item):
        places[symbol] = places.get(symbol, 0) | 1 << i
    every, top = (1 << len(item)) - 1, 1 << len(item) - 1
    rises, falls, edits = every, 0, len(item)
    best, stop = edits, 0
    for at, symbol in enumerate(text, 1):
        same = places.get(symbol, 0)
        across = (((same & rises) + rises) ^ rises) | same
        up, down = falls | every & ~(across | rises), rises & across
        edits += bool(up & top) - bool(down & top)
        if edits < best:
            best, stop = edits, at
            if not best:
                break
        up, down, same = up << 1, down << 1, same | falls
        rises, falls = every & (down | ~(same | up)), every & up & same
    return best, stop


class PassageIndex:
    """The q-grams of one block of benchmark passages, with where they stand."""

    def __init__(self, items: list[tuple[int, str]], rate: float = EDITS_PER_CHAR, gram: int = GRAM):
        items = [(i, p) for i, t in items if (p := plain(t))]
        self.gram, self.ids = gram, [i for i, _ in items]
        self.short = [(n, t) for n, (_, t) in enumerate(items) if len(t) < gram]
        self.plain = [t for _, t in items]
        self.texts = [_symbols(t) for t in self.plain]
        lengths = np.array([len(t) for t in self.texts], np.int64)
        self.budget = np.array([edit_budget(n, rate, gram) for n in lengths], np.int64)
        # The q-gram lemma: each edit changes at most ``gram`` of a passage's q-grams.
        self.least = np.maximum(1, lengths - gram + 1 - gram * self.budget)
        names = [substring_names(t, gram) for t in self.texts]
        every = np.concatenate([np.empty(0, np.uint64), *names])
        owner = np.repeat(np.arange(len(items)), [len(n) for n in names])
        place = np.concatenate([np.empty(0, np.int64), *(np.arange(len(n)) for n in names)])
        order = np.lexsort((owner, every))
        self.place, every, owner = place[order], every[order], owner[order]
        # One entry for each q-gram and passage, with its run of places.
        self.first = np.flatnonzero(np.append(True, (every[1:] != every[:-1]) | (owner[1:] != owner[:-1]))[:len(every)])
        self.times = np.diff(np.append(self.first, len(every)))
        self.names, self.item = every[self.first], owner[self.first]
        self.seen = np.zeros(1 << 22, bool)
        self.seen[self.names >> np.uint64(42)] = True

    def find(self, text: str | None) -> list[dict]:
        """Passages in ``text``: item, place in the plain text, and edits."""
        text = plain(text)
        found = [{"item_id": self.ids[n], "start": at, "stop": at + len(t), "edits": 0}
                 for n, t in self.short if (at := text.find(t)) >= 0]
        symbols = _symbols(text)
        names = substring_names(symbols, self.gram)
        at = np.flatnonzero(self.seen[names >> np.uint64(42)])
        first = np.searchsorted(self.names, names[at])
        entry, of = _spread(first, np.searchsorted(self.names, names[at], "right") - first)
        at = at[of]
        # Where both repeat themselves, q-grams meet on nearly all diagonals: then the whole text is one region.
        meetings = np.bincount(self.item[entry], self.times[entry], len(self.texts))
        whole = meetings > MOST_MEETINGS * len(text)
        apart = ~whole[self.item[entry]]
        entry, at = entry[apart], at[apart]
        hit, of = _spread(self.first[entry], self.times[entry])
        item, shift = self.item[entry][of], at[of] - self.place[hit]
        # Each diagonal lies in two bands, of which one holds all diagonals within the budget of it.
        width = self.budget[item] + 1
        band = np.concatenate([shift // width, shift // width - 1]) + BANDS // 2
        pairs, shared = np.unique(np.tile(item, 2) * BANDS + band, return_counts=True)
        item, band = pairs // BANDS, pairs % BANDS - BANDS // 2
        enough = shared >= self.least[item]
        item, band = item[enough], band[enough]
        regions = [(n, 0, len(text)) for n in np.flatnonzero(whole).tolist()]
        for run in np.split(np.arange(len(item)), np.flatnonzero((np.diff(item) != 0) | (np.diff(band) != 1)) + 1):
            if len(run):
                width = int(self.budget[item[run[0]]]) + 1
                regions.append((int(item[run[0]]), int(band[run[0]]) * width - width + 1, (len(run) + 3) * width))
        for n, first, diagonals in regions:
            budget, passage = int(self.budget[n]), self.texts[n]
            begin, end = max(0, first), max(0, first + diagonals + len(passage))
            exact = text.find(self.plain[n], begin, end)
            if exact >= 0:
                edits, stop = 0, exact + len(passage)
            elif diagonals <= NARROW * (budget + 1) and not whole[n]:
                edits, stop = banded_distance(passage, symbols, first, diagonals, budget)
            else:
                edits, stop = fewest_edits(self.plain[n], text[begin:end])
                stop += begin
            if edits <= budget:
                found.append({"item_id": self.ids[n], "start": max(0, stop - len(passage)), "stop": stop,
                              "edits": edits})
        best = {}
        for leak in sorted(found, key=lambda x: (x["edits"], x["start"])):
            best.setdefault(leak["item_id"], leak)
        return list(best.values())


def _spread(first: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers from each ``first`` on, ``count`` of them, and whose they are."""
    of = np.repeat(np.arange(len(first)), count)
    return np.arange(len(of)) + np.repeat(first - np.cumsum(count) + count, count), of


def _blocks(benchmark: DataFrame, chars: int) -> Iterator[list[tuple[int, str]]]:
    block, held = [], 0
    for row in benchmark.select("item_id", "text").where("text IS NOT NULL").toLocalIterator():
        block.append((row["item_id"], row["text"]))
        held += len(row["text"])
        if held >= chars:
            yield block
            block, held = [], 0
    if block:
        yield block


def _finder(index: PassageIndex):
    @F.pandas_udf(LEAKS)
    def leaks(texts: pd.Series) -> pd.Series:
        return pd.Series([index.find(t) for t in texts], dtype=object)

    return leaks


def benchmark_leaks(benchmark: DataFrame, text: str = "text", rate: float = EDITS_PER_CHAR,
                    gram: int = GRAM, block_chars: int = BLOCK_CHARS) -> Column:
    """The passages of ``benchmark(item_id, text)`` that a text holds, as an array of structs.

    White space and case don't count.  A passage is found if some part of the
    text is at most ``edit_budget`` edits away; of several such parts the
    closest one is returned.  Regions of the text are tried only if they share
    as many q-grams along neighbouring diagonals as that budget must leave.
    Passages shorter than a q-gram must be there as they are.  Null and empty
    texts hold nothing, and null and empty passages are in no text.

    The benchmark is the query set: it is taken in blocks of ``block_chars``
    characters, each sent to the tasks as an index of bounded size.
    """
    ship_package(benchmark.sparkSession)
    found = [F.array().cast(LEAKS)]
    for block in _blocks(benchmark, block_chars):
        found.append(_finder(PassageIndex(block, rate, gram))(text))
    return F.concat(*found)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that hold benchmark passages, with the passages."""
    leaks = benchmark_leaks(read_table(spark, data_dir, "benchmark"))
    return (read_table(spark, data_dir, "documents").select("doc_id", leaks.alias("leaks"))
            .where(F.size("leaks") > 0).select("doc_id", F.size("leaks").alias("n_items"), "leaks"))
