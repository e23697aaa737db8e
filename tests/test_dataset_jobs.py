"""Dataset jobs: incremental loads and restarts, merges, layout, publishing, exports, streams."""

from __future__ import annotations

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

import brute_force_parse as ref
from conftest import assert_same_rows, data_root, spark_rows
from skein.functions.specs import COMMENTS_FULL
from skein.operators import approx, quality
from skein.plans.dataset import Dataset
from skein.plans.extract import export_monthly
from skein.plans.incremental import LEDGER, Batch, IncrementalLoad, cut_batches, lines_from_table, load_incremental
from skein.plans.layout import column_statistics, index_tables
from skein.plans.publish import build_and_publish, current_version, open_published
from skein.session import work_dir
from skein.sources.tables import Tables
from skein.streaming.ingest import ingest_comment_lines, ingested_comments


def _good_lines(pdf):
    return sum(1 for x in pdf["line"] if ref.parse_object(x) is not None)


def test_incremental_load_twice_equals_once(spark, data_dir):
    t = Tables(spark, data_dir)
    root = work_dir(spark, "test-incr")
    opened = []

    def read(archives):
        opened.extend(r.path for r in archives.collect())
        return lines_from_table(t.lines)(archives)

    loaded = load_incremental(spark, root, read, t.files, batch_size=4, external_ledger=t.ledger)
    report = loaded.report
    assert sorted(opened) == sorted(r.file for r in report.collect())
    assert loaded.skipped + len(opened) == t.files.where("path LIKE '%.zst'").select("path").distinct().count()
    ds = Dataset(spark, root)
    first = {k: ds.table(k).count() for k in ("comments", "submissions", LEDGER)}
    second = load_incremental(spark, root, read, t.files, batch_size=1, external_ledger=t.ledger)
    assert second.report.count() == 0 and second.skipped == loaded.skipped + len(opened)
    assert {k: ds.table(k).count() for k in ("comments", "submissions", LEDGER)} == first
    rep = report.toPandas()
    assert rep["rows_loaded"].sum() == first["comments"] + first["submissions"]
    assert first[LEDGER] == len(rep)


def test_restart_after_crash_loads_every_archive_once(spark, data_dir):
    t = Tables(spark, data_dir)
    root = work_dir(spark, "test-crash")

    def job():
        return IncrementalLoad(spark, root, lines_from_table(t.lines), t.files, batch_size=3, external_ledger=t.ledger)

    job().run(max_batches=1)
    remaining, _ = job().plan()
    job().write(remaining[0])          # the run stops here: data written, nothing committed
    ds = Dataset(spark, root)
    visible = ds.table("comments").count() + ds.table("submissions").count()
    job().run()
    files = pd.read_parquet(os.path.join(data_dir, "archive_files.parquet"))
    ledger = set(pd.read_parquet(os.path.join(data_dir, "load_ledger.parquet"))["file"])
    pending = [p for p in files["path"] if p.endswith(".zst") and p not in ledger]
    lines = pd.read_parquet(os.path.join(data_dir, "archive_lines.parquet"))
    want = _good_lines(lines[lines["file"].isin(pending)])
    assert ds.table("comments").count() + ds.table("submissions").count() == want
    assert visible < want
    led = ds.table(LEDGER).groupBy("file").count()
    assert led.count() == len(set(pending)) and led.where("count > 1").count() == 0


def test_many_archives_take_few_batches():
    archives = [(f"/d/{i:05d}_comments.zst", 1) for i in range(20_000)]
    batches = cut_batches(archives, 3)
    assert [len(b.archives) for b in batches][:4] == [3, 3, 6, 12] and len(batches) == 14
    assert [a for b in batches for a in b.archives] == archives
    assert cut_batches([], 3) == []


@pytest.mark.parametrize("other_batches", [30, 1000])
def test_runs_planned_together_load_each_archive_once(spark, other_batches):
    data_dir = os.path.join(data_root(), "sf0.001")
    t = Tables(spark, data_dir)
    root = work_dir(spark, "test-together")
    first, second = (IncrementalLoad(spark, root, lines_from_table(t.lines), t.files, batch_size=size, external_ledger=t.ledger)
                     for size in (1000, other_batches))
    plans = first.plan(), second.plan()
    only, skipped = plans[0]
    half = len(only[0].archives) // 2
    first.plan = lambda: ([Batch(only[0].archives[:half])], skipped)  # the first run gets through half of them
    second.plan = lambda: plans[1]
    results = first.run(), second.run()
    ds = Dataset(spark, root)
    ledger = [r.file for r in ds.table(LEDGER).collect()]
    assert sorted(ledger) == sorted(path for path, _ in only[0].archives)
    assert sum(r.report.count() for r in results) == len(ledger)
    assert results[1].skipped == skipped + half
    alone = work_dir(spark, "test-alone")
    load_incremental(spark, alone, lines_from_table(t.lines), t.files, external_ledger=t.ledger)
    for kind in ("comments", "submissions"):
        assert_same_rows(spark_rows(ds.table(kind)), spark_rows(Dataset(spark, alone).table(kind)))


def test_upsert_matches_brute_force(spark, data_dir):
    base = pd.read_parquet(os.path.join(data_dir, "forum_comments.parquet"))
    lines = pd.read_parquet(os.path.join(data_dir, "archive_lines.parquet"))
    lines = lines[lines["file"].str.endswith("_comments.zst")]
    cols = [(c.name, c.dtype) for c in COMMENTS_FULL.columns]
    best = {}
    for f, n, line in lines[["file", "line_no", "line"]].itertuples(index=False):
        rows = ref.project([line], cols, "t1_", True)
        if rows:
            key = rows[0][2]
            if key not in best or (f, n) > best[key][0]:
                best[key] = ((f, n), rows[0])
    want = {k: v[1] for k, v in best.items()}

    def order(row):
        return tuple((v is not None, v if v is not None else 0) for v in row)

    for row in base.itertuples(index=False):
        row = tuple(None if pd.isna(v) else (v.item() if hasattr(v, "item") else v) for v in row)
        if row[2] is None or row[2] in best:
            continue
        if row[2] not in want or order(row) > order(want[row[2]]):
            want[row[2]] = row
    t = Tables(spark, data_dir)
    got = quality.upsert_comments(t.comments, t.lines)
    assert got.columns == COMMENTS_FULL.names
    assert_same_rows(spark_rows(got), list(want.values()))


def test_approximations_hold_their_bounds(spark, data_dir):
    t = Tables(spark, data_dir)
    c = t.comments.toPandas()
    got = {r.link_id: r.commenters for r in approx.approx_distinct_commenters_per_thread(t.comments).collect()}
    exact = c[c["link_id"].notna()].groupby("link_id")["author"].nunique()
    for k, v in exact.items():
        assert abs(got[k] - v) <= (2 if v < 40 else 0.05 * v)
    q = {r.subreddit: r for r in approx.approx_score_quantiles(t.comments).collect()}
    for sub, grp in c[c["subreddit"].notna()].groupby("subreddit"):
        s = grp["score"].dropna().sort_values().tolist()
        for p, name in [(0.25, "q25"), (0.5, "q50"), (0.75, "q75")]:
            x = getattr(q[sub], name)
            if not s:
                assert x is None
                continue
            assert sum(v <= x for v in s) >= (p - 0.01) * len(s)
            assert sum(v < x for v in s) <= (p + 0.01) * len(s)
    n = len(c)
    freq = {r.author: r.comments for r in approx.frequent_commenters(t.comments).collect()}
    counts = c["author"].fillna("\0null").value_counts()
    for a, k in counts.items():
        key = None if a == "\0null" else a
        if k >= 0.01 * n:
            assert key in freq and abs(freq[key] - k) <= 0.005 * n
        if k < 0.005 * n:
            assert key not in freq


def _text(v):
    if isinstance(v, bool):
        return str(v).lower()
    if isinstance(v, float) and v.is_integer():
        return str(int(v))
    return str(v)


def test_layout_keeps_rows_and_statistics_match(spark, data_dir):
    t = Tables(spark, data_dir)
    out = work_dir(spark, "test-layout")
    database = out.rsplit("/", 1)[-1].replace("-", "_")
    stats = index_tables(spark, {"forum_comments": t.comments}, out, database=database)
    known = {r.info_name: r.info_value for r in
             spark.sql(f"DESCRIBE EXTENDED {database}.forum_comments author").collect()}
    assert int(known["num_nulls"]) == t.comments.where("author IS NULL").count()
    laid = spark.read.parquet(f"{out}/forum_comments")
    assert laid.exceptAll(t.comments).count() == 0 and t.comments.exceptAll(laid).count() == 0
    pdf = t.comments.toPandas()
    rows = {r.column_name: r for r in stats.collect()}
    for col in pdf.columns:
        s = pdf[col].dropna()
        r = rows[col]
        assert (r.row_count, r.null_count, r.distinct_count) == (len(pdf), len(pdf) - len(s), s.nunique())
        if len(s):
            lo, hi = (_text(min(s.tolist())), _text(max(s.tolist())))
            assert (r.min_value, r.max_value) == (lo, hi)
    written = {f: os.stat(f"{out}/forum_comments/{f}").st_mtime_ns for f in os.listdir(f"{out}/forum_comments")}
    again = index_tables(spark, {"forum_comments": t.comments}, out)
    assert again.count() == stats.count()
    assert written == {f: os.stat(f"{out}/forum_comments/{f}").st_mtime_ns for f in os.listdir(f"{out}/forum_comments")}


def test_statistics_of_booleans_and_empty_columns(spark):
    df = spark.createDataFrame([(True, None), (False, None)], "b boolean, s string")
    rows = {r.column_name: tuple(r)[2:] for r in column_statistics(df, "t").collect()}
    assert rows == {"b": (2, 0, 2, "false", "true"), "s": (2, 2, 0, None, None)}


def test_publish_switches_only_after_success(spark, data_dir):
    t = Tables(spark, data_dir)
    root = work_dir(spark, "test-publish")
    v1 = build_and_publish(spark, root, t.lines, t.files, ledger=t.ledger)
    assert current_version(spark, root) == v1
    pub = open_published(spark, root)
    assert pub["comments"].count() > 0
    with pytest.raises(Exception):
        build_and_publish(spark, root, t.lines, t.files.withColumn("size_bytes", F.col("nope")))
    assert current_version(spark, root) == v1


def test_monthly_folders_keep_names(spark):
    cols = "subreddit string, author string, created_utc bigint, score bigint, body string, id string, " \
           "parent_id string, link_id string"
    # Made-up community names that a path escaper would change.
    c = spark.createDataFrame([("cook's_corner", "a", 1701388800, 1, "x", "t1_1", "t3_1", "t3_1"),
                               ("_meta", "b", 1701388801, 2, "y", "t1_2", "t3_2", "t3_2"),
                               ("007", "c", 1704067200, 3, "z", "t1_3", "t3_3", "t3_3")], cols)
    s = spark.createDataFrame([("007", "d", 1704067199, 5, "t", "", "t3_9")],
                              "subreddit string, author string, created_utc bigint, score bigint, "
                              "title string, selftext string, id string")
    out = work_dir(spark, "test-monthly")
    counts = sorted(tuple(r) for r in export_monthly(s, c, out).collect())
    assert counts == [("007", "2023-12", 0, 1), ("007", "2024-01", 1, 0), ("_meta", "2023-12", 1, 0),
                      ("cook's_corner", "2023-12", 1, 0)]
    assert os.path.isdir(os.path.join(out, "cook's_corner", "2023-12", "comments"))
    back = pd.read_parquet(os.path.join(out, "_meta", "2023-12", "comments"))
    assert back["id"].tolist() == ["t1_2"]
    with pytest.raises(FileExistsError):
        export_monthly(s, c, out)


def test_stream_ingest_survives_restart(spark, data_dir):
    lines = Tables(spark, data_dir).lines.select("file", "line_no", "line")
    work = work_dir(spark, "test-stream")
    src, root, ckpt = f"{work}/in", f"{work}/ds", f"{work}/ckpt"
    half = F.pmod(F.xxhash64("file"), F.lit(2))
    lines.where(half == 0).repartition(3).write.parquet(src)
    ingest_comment_lines(spark, src, root, ckpt, files_per_trigger=1).awaitTermination()
    lines.where(half == 1).repartition(3).write.mode("append").parquet(src)
    ingest_comment_lines(spark, src, root, ckpt, files_per_trigger=1).awaitTermination()
    ingest_comment_lines(spark, src, root, ckpt, files_per_trigger=1).awaitTermination()
    pdf = pd.read_parquet(os.path.join(data_dir, "archive_lines.parquet"))
    pdf = pdf[pdf["file"].str.endswith("_comments.zst")]
    cols = [(c.name, c.dtype) for c in COMMENTS_FULL.columns]
    want = ref.project(pdf["line"].tolist(), cols, "t1_", True)
    assert_same_rows(spark_rows(ingested_comments(spark, root)), want)


def test_sample_rows_are_input_rows(spark, data_dir):
    t = Tables(spark, data_dir)
    sample = approx.run_stratified_comment_sample(spark, data_dir)
    assert sample.columns == t.comments.columns
    assert sample.exceptAll(t.comments).count() == 0
    assert sample.count() <= t.comments.count()


def test_sample_keeps_shares_whatever_the_seed(spark):
    rows = spark.range(60_000).select(F.pmod("id", F.lit(20)).alias("subreddit")).cache()
    misses, n, seeds = 0, 3_000, 30
    for seed in range(seeds):
        counts = {r.subreddit: r["count"] for r in
                  approx.stratified_sample(rows, 0.01, seed).groupBy("subreddit").count().collect()}
        misses += sum(abs(counts.get(s, 0) - 0.01 * n) > 3 * (0.01 * n) ** 0.5 + 1 for s in range(20))
    # Beyond three standard deviations lie about 3 in 1000 draws.
    assert misses <= 0.015 * seeds * 20


def test_commit_refuses_a_taken_version(spark):
    root = work_dir(spark, "test-commit")
    ds = Dataset(spark, root)
    ds.write_batch("t", spark.range(3), "b1")
    assert ds.commit(appends={"t": "b1"}) == 1
    other = Dataset(spark, root)
    real_state = other.state
    other.state = lambda: (0, {"tables": {}})   # a writer that never sees version 1
    with pytest.raises(RuntimeError):
        other.commit(appends={"t": "b2"})
    seen = iter([(0, {"tables": {}})])          # a writer that was overtaken once
    other.state = lambda: next(seen, None) or real_state()
    other.write_batch("t", spark.range(2), "b2")
    assert other.commit(appends={"t": "b2"}) == 2
    assert ds.table("t").count() == 5
    assert all(f.endswith(".json") for f in os.listdir(f"{root}/_manifest") if not f.startswith("."))


def test_day_counts_take_late_rows(spark):
    from skein.streaming.ingest import community_day_counts, latest_day_counts

    work = work_dir(spark, "test-late")
    src, out, ckpt = f"{work}/in", f"{work}/out", f"{work}/ckpt"
    schema = "subreddit string, created_utc bigint"
    spark.createDataFrame([("a", 1718000000), ("a", 1718000100), ("b", 1718000000)], schema) \
        .coalesce(1).write.parquet(src)

    def run():
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(src)
        community_day_counts(spark, stream, out, ckpt).awaitTermination()

    run()
    # A later file holding rows dated a year earlier, plus one for a known day.
    spark.createDataFrame([("a", 1686000000), ("a", 1718000200), (None, 1718000000)], schema) \
        .coalesce(1).write.mode("append").parquet(src)
    run()
    got = sorted(tuple(r) for r in latest_day_counts(spark, out).collect())
    assert got == [("a", "2023-06-05", 1), ("a", "2024-06-10", 3), ("b", "2024-06-10", 1)]


def test_small_files_share_a_round_of_counting(spark):
    from skein.session import HadoopFS
    from skein.streaming.ingest import comments_stream, community_day_counts, latest_day_counts

    work = work_dir(spark, "test-small-files")
    spark.range(40).selectExpr("'a' AS subreddit", "1718000000 + id AS created_utc").repartition(4) \
        .write.parquet(f"{work}/forum_comments.parquet")
    for size, rounds in ((1, 4), (2 ** 28, 1)):
        out = f"{work}/out-{size}"
        stream = comments_stream(spark, work, bytes_per_trigger=size)
        community_day_counts(spark, stream, out, f"{work}/checkpoint-{size}").awaitTermination()
        assert len(HadoopFS(spark, out).list(out)) == rounds
        assert [tuple(r) for r in latest_day_counts(spark, out).collect()] == [("a", "2024-06-10", 40)]
