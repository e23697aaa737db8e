"""The corpus pipeline as a chain over a small corpus.  All texts are made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline


def prose(letters: str, words: int, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(words))


def test_each_stage_works_on_what_the_last_one_kept(spark, tmp_path):
    languages = {"aa": "abcdefgh", "bb": "mnopqrst"}
    notice = "this notice stands at the end of very many pages of all kinds"
    texts = {i: (prose(languages["aa" if i % 2 else "bb"], 150, i), "aa" if i % 2 else "bb") for i in range(80)}
    for i in range(20, 30):
        texts[i] = (f"{texts[i][0]}\n{notice}", texts[i][1])
    passage = prose("abcdefgh", 40, 999)
    texts[100] = (texts[3][0], "aa")                              # an exact copy
    texts[101] = (f"{texts[5][0]}\n{notice}", "aa")               # a copy once the notice is gone
    texts[102] = (f"{prose('abcdefgh', 60, 7000)} {passage}", "aa")
    texts[103] = ("12 34 -- 56", None)
    texts[104] = (None, None)
    texts[105] = (f"{prose('mnopqrst', 90, 7001)}\n{notice}", "bb")  # the largest id with the notice
    rows = [(i, t, lang, f"s{i % 2}", len(t or "")) for i, (t, lang) in texts.items()]
    folder = str(tmp_path)
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{folder}/documents.parquet")
    spark.createDataFrame([(7, passage)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")

    mix = corpus_pipeline.run(spark, folder).collect()
    kept = {r.doc_id: r.text for r in mix}
    assert not {100, 101, 102, 103, 104} & set(kept)
    assert {i for i, t in kept.items() if notice in t} <= {105}
    # Whole words of each source come near its target, and no document more than twice.
    for source in ("s0", "s1"):
        copies = [r for r in mix if r.source == source]
        assert abs(sum(r.size for r in copies) / copies[0].target - 1) < 0.1
        assert max(r.copy for r in copies) <= 2
    missing = {i for i in range(80)} - set(kept)
    targets = {r.source: r.target / r.source_size for r in mix}
    assert len(missing) <= sum(max(0.0, 1 - rate) for rate in targets.values()) * 45 + 2
