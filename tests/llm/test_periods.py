"""Cycles of words against brute force.  All texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np

from skein.llm import periods


def brute_force_runs(word: list, min_length: int, min_repeats: int) -> list[tuple]:
    found: dict[tuple, int] = {}
    for period in range(1, len(word) // min_repeats + 1):
        at = 0
        while at + period < len(word):
            end = at
            while end + period < len(word) and word[end] == word[end + period]:
                end += 1
            if end - at + period >= max(min_length, min_repeats * period):
                found.setdefault((at, end - at + period), period)  # periods grow, so the smallest one stays
            at = end + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def test_lyndon_lengths_match_their_definition():
    rng = random.Random(1)
    for _ in range(300):
        word = [rng.randrange(rng.choice([1, 2, 3])) for _ in range(rng.randint(1, 14))]
        is_lyndon = lambda w: all(w < w[k:] for k in range(1, len(w)))
        longest = [max(j - i for j in range(i + 1, len(word) + 1) if is_lyndon(word[i:j])) for i in range(len(word))]
        assert periods.lyndon_lengths(np.array(word)).tolist() == longest


def test_runs_match_brute_force():
    rng = random.Random(2)
    for _ in range(800):
        word = []
        while len(word) < rng.randint(5, 90):
            cycle = [rng.randrange(rng.choice([2, 3, 9])) for _ in range(rng.randint(1, 9))]
            word += cycle * rng.choice([1, 1, 2, 4, 7]) + cycle[:rng.randint(0, len(cycle))]
        for limits in ((24, 3), (9, 3), (4, 2), (12, 4)):
            assert [tuple(r) for r in periods.periodic_runs(np.array(word), *limits).tolist()] == brute_force_runs(word, *limits)


def test_cycles_of_words_are_cut_to_one_turn(spark):
    cycle = " ".join(f"w{i}" for i in range(10))
    texts = {1: f"start {cycle} {cycle}\n{cycle}  {cycle} end", 2: f"{cycle} {cycle}", 3: None, 4: "", 5: "go " * 30_000,
             6: " no space  at all", 7: "é " * 23, 8: "é " * 24}
    docs = spark.createDataFrame([(i, t, [9], "x") for i, t in texts.items()] + [(1, texts[1], [9], "x")],
                                 "doc_id long, text string, runs array<int>, cut string")
    out = periods.collapse_runs(docs)
    assert out.columns == ["doc_id", "text", "cut", "runs"]
    rows = {r.doc_id: (r.text, [tuple(x) for x in r.runs]) for r in out.collect()}
    assert out.count() == 9
    assert rows == {1: (f"start {cycle} end", [(1, 40, 10)]), 2: (f"{cycle} {cycle}", []), 3: ("", []), 4: ("", []),
                    5: ("go", [(0, 30_000, 1)]), 6: (" no space  at all", []), 7: (" ".join("é" * 23), []),
                    8: ("é", [(0, 24, 1)])}
    report = {r.doc_id: r for r in periods.run_report(docs).collect()}
    assert tuple(report[1])[:6] == (1, 1, 1, 40, 10, 4000)
    assert tuple(report[3])[:6] == (3, 0, None, None, None, None)
    assert periods.collapse_runs(docs.limit(0)).count() == 0
