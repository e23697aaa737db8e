"""The text corpus jobs against brute force and held-out labels.  All texts here are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from skein.llm import (contamination, language, line_dedup, mixing, neighbours, quality, repeats, simhash,
                       token_counts, toxicity)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, copies string, _dropped int, size long"


def words(n: int, seed: int, letters: str = "abcdefghij") -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows among plain ones: nulls, empty and long texts, repeated rows, extra columns with clashing names."""
    notice = "  All Rights reserved by the owner of this page\t"
    rows = [(i, words(60, i) + "\n" + notice.upper() + f"\n{words(5, i + 500)}", "en" if i % 2 else "xx", f"s{i % 3}")
            for i in range(40)]
    rows += [(100, None, "en", "s1"), (101, "", None, None), (102, " \n\t\n", "en", "s0"), (103, rows[3][1], "en", "s0"),
             (104, rows[3][1] + " tail", "en", None), (105, words(20_000, 7), "en", "s2"), (None, rows[5][1], None, "s1"),
             (106, "é" * 300 + "\n" + "é" * 300, "xx", "s1"), (107, "12 34", "en", "s1"), rows[4], rows[4]]
    return spark.createDataFrame([(*r, None, "3", 1, None) for r in rows], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def collected(df):
    return [tuple(r) for r in df.collect()]


def test_shared_lines_stay_in_the_largest_id(docs, nothing):
    out = line_dedup.drop_shared_lines(docs)
    assert out.columns == docs.columns + ["n_lines", "n_dropped"]
    rows = out.collect()
    assert len(rows) == docs.count()
    key = "all rights reserved by the owner of this page"
    holders = {r.doc_id for r in docs.collect() if key in (r.text or "").lower()}
    assert {r.doc_id for r in rows if key in r.text.lower()} == {max(h for h in holders if h is not None)}
    plain = {r.doc_id: r for r in rows}
    assert (plain[0].n_lines, plain[0].n_dropped, plain[0].text.count("\n")) == (3, 1, 1)
    assert (plain[100].n_lines, plain[100].text) == (1, "")
    assert plain[102].text == " \n\t\n"
    assert {(r.n_lines, r.n_dropped) for r in rows if r.doc_id == 4} == {(3, 1)}  # there three times
    assert line_dedup.drop_shared_lines(nothing).count() == 0


def test_shared_lines_match_sql(spark):
    import duckdb

    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    folder = os.path.join(root, "sf0.01")
    duckdb.sql(f"CREATE OR REPLACE VIEW documents AS SELECT * FROM '{folder}/documents.parquet'")
    assert sorted(collected(line_dedup.shared_line_report(spark, folder))) == sorted(
        duckdb.sql(line_dedup.SHARED_LINES_SQL).fetchall())


def test_repeated_strings_match_brute_force(spark, docs, nothing):
    shared = words(40, 900)
    texts = [r.text for r in docs.where("doc_id IS NOT NULL AND doc_id < 105").collect()]
    texts += [words(9, 901) + shared + words(30, 902), shared[3:], shared[:120], "ab" * 300, "x" * 205, shared + "é" + shared]
    seen: dict[bytes, int] = {}
    for t in texts:
        b = (t or "").encode()
        for i in range(len(b) - 99):
            seen[b[i:i + 100]] = seen.get(b[i:i + 100], 0) + 1
    expected = []
    for n, t in enumerate(texts):
        b = (t or "").encode()
        gone = np.zeros(len(b), bool)
        for i in range(len(b) - 99):
            if seen[b[i:i + 100]] > 1:
                gone[i:i + 100] = True
        runs = int((np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum())
        expected.append((n, bytes(np.frombuffer(b, np.uint8)[~gone]), len(b), runs))
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert sorted((r[0], bytes(r[1]), *r[2:]) for r in repeats.drop_repeated_strings(table, 100).collect()) == expected
    assert repeats.drop_repeated_strings(nothing).count() == 0


def test_near_duplicates_match_brute_force(spark, docs, nothing):
    rows = docs.select("doc_id", "text").collect()
    prints = np.array([simhash.fingerprint(r.text) for r in rows], np.uint64)
    # Fingerprints that chains of small differences join, many more than one cell holds.
    rng = np.random.default_rng(3)
    chain = [np.uint64(rng.integers(1 << 63))]
    for _ in range(400):
        chain.append(chain[-1] ^ np.uint64(int(sum(1 << int(b) for b in rng.choice(64, 3, False)))))
    values = np.unique(np.concatenate([prints, chain, rng.integers(0, 1 << 63, 200).astype(np.uint64)]))
    label = np.arange(len(values))
    for _ in range(len(values)):
        near = np.bitwise_count(values[:, None] ^ values[None]) <= 4
        new = np.where(near, label[None], len(values)).min(1)
        if (new == label).all():
            break
        label = new
    table = spark.createDataFrame([(int(v),) for v in values.astype(np.int64)], "fingerprint long")
    root = {int(v): int(v) for v in values.astype(np.int64)}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for u, v in collected(simhash.linked_fingerprints(table, 4, cell=20)):
        root[find(u)] = find(v)
    groups = {(label[i], find(int(v))) for i, v in enumerate(values.astype(np.int64))}
    assert len(groups) == len(set(label)) == len({g for _, g in groups})

    found = simhash.near_duplicates(docs)
    assert found.count() == len(rows)
    component = {r.doc_id: r.component_id for r in found.collect()}
    assert component[103] == component[3] == 3 and component[101] == component[100] == 100
    assert simhash.near_duplicates(nothing).count() == 0


def test_language_is_told_on_held_out_documents(spark, docs, nothing):
    model = language.fit_languages(docs)
    assert language.fit_languages(nothing) is None
    root = os.environ.get("TEST_DATA_DIR")
    found = {r.doc_id: r for r in language.identify(docs, model).collect()}
    assert {found[i].lang_pred for i in (100, 101, 102, 107)} == {"und"} and found[100].score == 0
    assert {r.lang_pred for r in language.identify(docs, None).collect()} == {"und"}
    if root:
        folder = os.path.join(root, "sf0.01")
        labels = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
        rows = language.language_report(spark, folder).where("held_out").join(labels, "doc_id").collect()
        assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.97
        assert np.mean([r.rejected for r in rows]) < 0.01


def test_disguised_words_are_restored():
    text = f"  {' '.join(['you are an idiot and a loser', 'the stupid moron is here', words(50, 1)] * 20)} "
    x = toxicity.letters(text)
    counts = np.full(27 ** 3, 0.1) + np.bincount(x[:-2] * 729 + x[1:-1] * 27 + x[2:], minlength=27 ** 3)
    counts = counts.reshape(27, 27, 27)
    model = np.log(counts / counts.sum(2, keepdims=True))
    for written, plain in [("1d10t", "idiot"), ("l0s3r", "loser"), ("i d i o t", "idiot"), ("m.o.r.o.n", "moron"),
                           ("$tupiiiid", "stupid")]:
        assert toxicity.restore(written, model) == plain


def test_toxic_documents_score_higher(spark, docs, nothing):
    insult = ["mudbrain", "slimehead", "rotmouth"]
    rows = [(i, words(80, i) + (f" {insult[i % 3]}, {insult[(i + 1) % 3]}!" if i % 3 == 0 else "")) for i in range(200)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(200)] + [(900, None), (None, 1)],
                                   "doc_id long, toxic int")
    model = toxicity.fit_toxicity(table, labels)
    tests = table.where(language.held_out(F.col("doc_id"))).union(
        spark.createDataFrame([(3000, "a mudbr4in and a r0tm0uth"), (3001, ""), (3001, None)], table.schema))
    for doc_id, score in collected(toxicity.score_toxicity(tests, model)):
        assert (score >= 0.5) == (doc_id % 3 == 0)
    spellings = ["muudbrain slimeehead", "m_u_d_b_r_a_i_n s_l_i_m_e_h_e_a_d", "mud.brain slime*head",
                 "m u d b r a i n! and s l i m e h e a d!", "m  u  d  b  r  a  i  n and s  l  i  m  e  h  e  a  d"]
    disguised = spark.createDataFrame([(i, f"{words(9, i)} {s}") for i, s in enumerate(spellings)], table.schema)
    assert [spellings[i] for i, score in collected(toxicity.score_toxicity(disguised, model)) if score < 0.5] == []
    empty = toxicity.fit_toxicity(nothing, labels.limit(0))
    assert all(0 <= s <= 1 for _, s in collected(toxicity.score_toxicity(docs, empty)))


def test_sparse_sites_shrink_toward_their_prior(spark, docs, nothing):
    rows = [(i, "good", "a", 0.9) for i in range(300)] + [(1000 + i, "bad", "a", 0.1) for i in range(300)]
    rows += [(2000, "one", "a", 0.1), (2001, None, None, 0.5)]
    out = {r.doc_id: r for r in quality.site_quality(
        spark.createDataFrame(rows, "doc_id long, host string, path string, p double")).collect()}
    assert len(out) == len(rows)
    assert out[0].score > 0.95 and out[1000].score < 0.05
    assert out[1000].host_quality < out[2000].host_quality < 0.5
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality"))
    sited = docs.select("doc_id", "text", F.col("source").alias("host"), F.col("lang").alias("path"))
    assert quality.score_quality(sited, labels).count() == docs.count()
    assert quality.score_quality(sited, labels.limit(0)).count() == docs.count()
    assert quality.score_quality(sited.limit(0), labels).count() == 0


def test_passages_are_found_with_small_changes(spark, docs, nothing):
    passage = words(40, 77)
    changed = passage.upper().replace(" ", "\n", 3)
    changed = changed[:50] + "Q" + changed[51:90] + changed[92:]
    texts = {1: f"{words(30, 78)} {changed} {words(9, 79)}", 2: passage[:len(passage) // 2], 3: words(500, 80),
             4: passage, 5: passage[2:] + " end", 6: None, 7: ""}
    table = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    bench = spark.createDataFrame([(9, passage), (8, None), (7, ""), (6, "zz qq")], "item_id long, text string")
    for block in (10, 1_000_000):
        leaks = contamination.benchmark_leaks(bench, block_chars=block)
        found = {r.doc_id: r.l for r in table.select("doc_id", leaks.alias("l")).collect()}
        assert {d for d, l in found.items() if l} == {1, 4, 5}
        assert found[1][0].item_id == 9 and found[1][0].edits == 3 and found[4][0].edits == 0
    assert docs.select(contamination.benchmark_leaks(bench.limit(0)).alias("l")).where("size(l) > 0").count() == 0


@pytest.mark.parametrize("size", [0, 1, 5, 15, 25])
def test_small_tables_give_every_neighbour(spark, size):
    rng = np.random.default_rng(size)
    rows = [(i, rng.normal(size=64).round(3).tolist()) for i in range(size)]
    rows += [(100 + i, [float(i + 1), 0.5, 1.0]) for i in range(3)] if size else []  # of another length
    out = neighbours.nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), "vec_id % 2 = 0")
    vectors = {i: np.array(v, np.float32).astype(float) for i, v in rows}
    expected = []
    for q, v in vectors.items():
        near = sorted((-(v * w).sum(), i) for i, w in vectors.items() if i != q and len(w) == len(v))[:20]
        expected += [(q, rank, i) for rank, (_, i) in enumerate(near, 1)] if q % 2 == 0 else []
    found = sorted(tuple(r)[:3] for r in out.collect())
    if size <= 21:
        assert found == sorted(expected)
    else:  # more than are asked for: as many, and nearly all the right ones
        assert [r[:2] for r in found] == [r[:2] for r in sorted(expected)]
        assert len({(q, v) for q, _, v in found} & {(q, v) for q, _, v in expected}) > 0.9 * len(expected)


def test_neighbours_have_exact_scores_and_high_recall(spark):
    rng = np.random.default_rng(5)
    vectors = rng.standard_normal((1500, 32)).astype(np.float32)
    vectors[700:760] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5020, [0.0] * 32), (5040, [float("nan")] * 32), (5060, [None] + [1.0] * 31), (5080, []),
           (5100, [1.0, 2.0]), (None, [1.0] * 32)]
    out = neighbours.nearest_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>"),
                                     "vec_id % 20 = 0").collect()
    x, hits, n = vectors.astype(np.float64), 0, 0
    assert {r.query_id for r in out} == set(range(0, 1500, 20))
    for q in range(0, 1500, 20):
        score = x @ x[q]
        score[q] = -np.inf
        best = np.lexsort((np.arange(len(x)), -np.round(score, 9)))[:20].tolist()
        got = sorted((r for r in out if r.query_id == q), key=lambda r: r.rank)
        assert [r.rank for r in got] == list(range(1, 21))
        assert all(abs(r.score - score[r.vec_id]) < 1e-9 for r in got)
        hits, n = hits + len({r.vec_id for r in got} & set(best)), n + 20
        if q in (0, 700, 740):
            assert [r.vec_id for r in got] == best
    assert hits / n >= 0.9


def test_token_counts_come_from_the_cache(spark, docs, nothing, tmp_path):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    from tokenizers import Tokenizer

    path, cache = os.path.join(folder, "byte_bpe_50k.json"), str(tmp_path / "counts")
    tokenizer = Tokenizer.from_file(path)
    expected = sorted((len((r.text or "").encode()), len(tokenizer.encode(r.text or "", add_special_tokens=False).ids))
                      for r in docs.collect())
    for _ in range(2):
        assert sorted(collected(token_counts.count_tokens(docs, path, cache).select("n_bytes", "n_tokens"))) == expected
        assert spark.read.parquet(cache).count() == docs.select(F.coalesce("text", F.lit(""))).distinct().count()
    assert token_counts.count_tokens(docs, os.path.join(folder, "piece_bpe_32k.model"), cache).count() == docs.count()
    assert token_counts.count_tokens(nothing, path, cache).count() == 0


def test_sources_reach_their_targets(spark, docs, nothing):
    rows = [(i, "abc"[min(2, i % 10)] if i % 7 else None, 50 + i % 40) for i in range(6000)]
    table = spark.createDataFrame(rows, "doc_id long, source string, size long")
    out = mixing.mix_sources(table).toPandas()
    assert len(out) == len(rows) and out["copies"].between(0, 2).all()
    by = out.assign(taken=out["copies"] * out["size"]).groupby("source", dropna=False).agg(
        size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"))
    assert abs(by["target"].sum() / by["size"].sum() - 1.5) < 1e-9
    assert (by["target"] <= 2 * by["size"]).all() and ((by["taken"] / by["target"] - 1).abs() < 0.01).all()
    free = by[by["target"] < 2 * by["size"]]["target"].sort_values()
    assert len(free) < 2 or free.iloc[-1] / free.iloc[0] in (1, 2, 2.5, 5)
    again = mixing.mix_sources(table.repartition(7)).toPandas()
    assert dict(zip(out["doc_id"], out["copies"])) == dict(zip(again["doc_id"], again["copies"]))
    assert mixing.mix_sources(docs.withColumn("size", F.length("text"))).count() == docs.count()
    assert mixing.mix_sources(nothing).count() == 0


def test_pipeline_stages_take_odd_and_empty_tables(spark, docs, nothing, tmp_path):
    (spark.createDataFrame([(1, words(30, 12))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet"))
    plain = docs.select("doc_id", "text", "lang", "source", "n_chars")
    for table in (plain, nothing.select(plain.columns)):
        for _, stage in corpus_pipeline.STAGES:
            out = stage(spark, table, str(tmp_path))
            if stage is not corpus_pipeline.mix:
                assert out.columns == plain.columns
            out.write.mode("overwrite").parquet(f"{tmp_path}/{stage.__name__}")
    kept = spark.read.parquet(f"{tmp_path}/drop_near_duplicates")
    assert kept.count() == 0  # the empty table came last


def test_digest_of_kept_text_is_lower_case(spark):
    row = spark.range(1).select(F.sha2(F.lit("é"), 256)).first()
    assert row[0] == hashlib.sha256("é".encode()).hexdigest()
