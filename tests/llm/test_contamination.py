"""Benchmark passages in texts, against plain edit distances.  All texts are made up for the tests."""

from __future__ import annotations

import random
import time

from skein.llm import contamination


def edits_to_nearest_part(item: str, text: str) -> int:
    row = [0] * (len(text) + 1)
    for i, x in enumerate(item, 1):
        last, row = row, [i]
        for j, y in enumerate(text, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return min(row)


def changed(text: str, edits: int, rng: random.Random) -> str:
    letters = list(text)
    for _ in range(edits):
        at = rng.randrange(len(letters))
        letters[at] = rng.choice(["", "q", letters[at] + "z"])
    return "".join(letters)


def test_found_exactly_if_the_edits_fit_the_budget():
    rng = random.Random(5)
    passages = ["".join(rng.choices("abcdefg ", k=rng.randint(12, 300))) for _ in range(25)]
    passages += ["ab" * 60, "-" * 150, "| a | b " + "-" * 40 + " | 1 | 2 " * 9]
    passages = [contamination.plain(p) for p in passages]
    index, found = contamination.PassageIndex(list(enumerate(passages))), 0
    for _ in range(120):
        n = rng.randrange(len(passages))
        inner = changed(passages[n], rng.choice([0, 0, 1, 3, 8, 20, 40]), rng)
        around = ["".join(rng.choices(rng.choice(["abcdefg ", "-", "ab"]), k=rng.randint(0, 400))) for _ in range(2)]
        text = contamination.plain(around[0] + inner + around[1])
        leaks = {leak["item_id"]: leak["edits"] for leak in index.find(text)}
        for item, passage in enumerate(passages):
            edits = edits_to_nearest_part(passage, text) if item in (n, 25, 26, 27) else None
            if edits is not None:
                assert leaks.get(item) == (edits if edits <= contamination.edit_budget(len(passage)) else None)
        found += n in leaks
    assert 30 < found < 110


def test_repetitive_texts_take_seconds():
    table = "| a | b " + "-" * 15 + " | 12 | 13 " * 18
    index = contamination.PassageIndex([(1, table), (2, "-" * 3000 + "x"), (3, "=" * 200)])
    begin = time.time()
    assert [(leak["item_id"], leak["edits"]) for leak in index.find("-" * 1_000_000)] == [(2, 1)]
    assert time.time() - begin < 60
