"""Writers that meet, fail or come back: what was committed stays, and readers see whole versions."""

from __future__ import annotations

import json
import os

import pandas as pd
import pytest
from pyspark.errors import ParseException
from pyspark.sql import functions as F

import brute_force_parse as ref
from skein.plans import publish
from skein.plans.dataset import Dataset, LoadRefused
from skein.plans.incremental import LEDGER, lines_from_table, load_incremental
from skein.plans.jobs import sql_over_dataset
from skein.plans.loads import load_archives
from skein.plans.selection import choose_archives, load_chosen, run_load_selected_communities
from skein.plans.withdraw import withdraw_posts
from skein.session import HadoopFS, work_dir
from skein.sources.tables import Tables
from skein.streaming.ingest import ingest_comment_lines, ingested_comments, run_stream_community_day_counts

LINES = "file string, line_no bigint, line string"
LISTING = "path string, size_bytes bigint"


def _lines(spark, *texts, file="/d/a_comments.zst"):
    """Made-up archive lines."""
    return spark.createDataFrame([(file, i, t) for i, t in enumerate(texts)], LINES)


def test_streams_keep_each_others_rows(spark):
    work = work_dir(spark, "test-streams")
    for name in ("one", "two"):
        _lines(spark, json.dumps({"id": name})).coalesce(1).write.parquet(f"{work}/{name}")
    for source, checkpoint in [("one", "c1"), ("two", "c2"), ("one", "c1"), ("one", "c3")]:
        ingest_comment_lines(spark, f"{work}/{source}", f"{work}/ds", f"{work}/{checkpoint}").awaitTermination()
    # The third run had nothing new; the last one, without a checkpoint, appends its source again.
    assert sorted(r.id for r in ingested_comments(spark, f"{work}/ds").collect()) == ["t1_one", "t1_one", "t1_two"]


def test_day_counts_read_tables_of_several_files(spark):
    work = work_dir(spark, "test-folder")
    rows = [("a", 1718000000), ("a", 1718000001), ("b", 1718000000)]
    (spark.createDataFrame(rows, "subreddit string, created_utc bigint").repartition(3)
     .write.parquet(f"{work}/forum_comments.parquet"))
    got = sorted(tuple(r) for r in run_stream_community_day_counts(spark, work).collect())
    assert got == [("a", "2024-06-10", 2), ("b", "2024-06-10", 1)]


def test_loaded_dataset_answers_queries_only(spark):
    root = work_dir(spark, "test-sql")
    lines = _lines(spark, '{"id":"a","score":"true","gilded":true}', '{"id":5}', '{"id":"b"}] x', '{"id":"c"}],[{"id":"d"}')
    listing = spark.createDataFrame([("/d/a_comments.zst", 9)], LISTING)
    load_archives(spark, root, lines, listing, "comments")
    got = sql_over_dataset(spark, root, "SELECT id, score, gilded FROM comments WHERE id = :id", {"id": "t1_a"})
    assert [tuple(r) for r in got.collect()] == [("t1_a", None, 1)]
    assert sql_over_dataset(spark, root, "SELECT * FROM quarantine").count() == 3
    for statement in (f"INSERT OVERWRITE DIRECTORY '{root}/x' USING parquet SELECT 1", "DROP VIEW comments",
                      "CREATE TABLE t AS SELECT 1"):
        with pytest.raises(ParseException):
            sql_over_dataset(spark, root, statement)
    call = "reflect('java.lang.System', 'getProperty', 'user.home')"
    target = f"{root}/written-by-a-program"
    for query in (f"SELECT TRANSFORM(id) USING 'tee -a {target}' AS (id STRING) FROM comments", f"SELECT {call}",
                  f"WITH c AS (SELECT {call.replace('reflect', '`java_method`')} AS x FROM comments) SELECT 1 FROM c",
                  f"SELECT id FROM comments WHERE id IN (SELECT try_{call})",
                  f"SELECT 1 WHERE EXISTS (SELECT TRANSFORM(id) USING 'tee -a {target}' AS (x STRING) FROM comments)"):
        with pytest.raises(PermissionError):
            sql_over_dataset(spark, root, query)
    assert not HadoopFS(spark, root).exists(target)
    allowed = "SELECT transform(array(id), x -> upper(x))[0] AS id FROM comments WHERE id IN (SELECT max(id) FROM comments)"
    assert [r.id for r in sql_over_dataset(spark, root, allowed).collect()] == ["T1_A"]
    with pytest.raises(LoadRefused):
        load_incremental(spark, root, lines_from_table(lines), listing)
    assert Dataset(spark, root).table("comments").columns[-1] == "author_flair_text"


@pytest.mark.parametrize("step", ["load_archives", "index_tables"])
def test_failed_build_leaves_the_published_version(spark, monkeypatch, step):
    root = work_dir(spark, "test-publish-failure")
    lines = _lines(spark, '{"id":"a"}')
    listing = spark.createDataFrame([("/d/a_comments.zst", 9), ("/d/README.txt", 1)], LISTING)
    version = publish.build_and_publish(spark, root, lines, listing)
    ledger = Dataset(spark, f"{root}/versions/{version}/loaded").table(LEDGER)
    assert [r.file for r in ledger.collect()] == ["/d/a_comments.zst"]

    def fail(*args, **kwargs):
        raise OSError("made-up failure")

    monkeypatch.setattr(publish, step, fail)
    with pytest.raises(OSError, match="made-up"):
        publish.build_and_publish(spark, root, lines, listing)
    assert publish.current_version(spark, root) == version
    assert sql_over_dataset(spark, root, "SELECT id FROM comments").first().id == "t1_a"


def test_selection_to_table(spark):
    listing = spark.createDataFrame([("/d/a_comments.zst", 1), ("/d/b_comments.zst", 1), ("/d/b_submissions.zst", 1)], LISTING)
    lines = _lines(spark, '{"id":"a"}').union(_lines(spark, '{"id":"b"}', "bad", file="/d/b_comments.zst"))
    names = spark.createDataFrame([("l", "a b\nb b")], "list_name string, body string")

    def load(**choice):
        chosen = choose_archives(listing, "comments", **choice)
        return load_chosen(spark, work_dir(spark, "test-chosen"), lines_from_table(lines), chosen, "comments")

    assert load(names=names, base="/d", cut="[1::2]") == (2, 2, 2)
    assert load(patterns=["/d/*"]) == (2, 2, 1)
    unknown = spark.createDataFrame([("l", "zzz a")], "list_name string, body string")
    for choice in ({"names": unknown, "base": "/d", "cut": "[1:]"}, {"patterns": ["/d/z*"]}):
        with pytest.raises(LoadRefused):
            load(**choice)


def test_selected_communities_add_up(spark, data_dir):
    files = pd.read_parquet(os.path.join(data_dir, "archive_files.parquet"))["path"]
    lines = pd.read_parquet(os.path.join(data_dir, "archive_lines.parquet"))
    base = min(files).rsplit("/", 1)[0]
    paths = {p for p in files if p.rsplit("/", 1)[0] == base and p.endswith("_comments.zst")}
    got = {r.selection: r for r in run_load_selected_communities(spark, data_dir).collect()}
    assert got["*"].archives == len(paths)
    assert got["*"].rows_loaded + got["*"].lines_bad == lines["file"].isin(paths).sum()
    lists = pd.read_parquet(os.path.join(data_dir, "community_lists.parquet"))
    for name, body in lists[["list_name", "body"]].itertuples(index=False):
        want = [f"{base}/{n}_comments.zst" for n in body.split()]
        assert got[name].refused == (not set(want) <= set(files))
        if not got[name].refused:
            assert got[name].rows_loaded + got[name].lines_bad == sum((lines["file"] == p).sum() for p in want[1::2])


def test_withdrawn_posts_lose_their_texts(spark, data_dir):
    t = Tables(spark, data_dir)
    root = work_dir(spark, "test-withdrawn")
    got = {(r.kind, r.id): r.state for r in withdraw_posts(
        spark, root, {"submissions": t.submissions, "comments": t.comments}, t.lines).collect()}
    lines = pd.read_parquet(os.path.join(data_dir, "archive_lines.parquet"))
    marks = ("[deleted]", "[removed]")
    want = {}
    for kind, prefix, text in (("submission", "t3_", "selftext"), ("comment", "t1_", "body")):
        newest = {}
        part = lines[lines["file"].str.endswith(f"_{kind}s.zst")].sort_values(["file", "line_no"])
        for line in part["line"]:
            record = ref.parse_object(line) or {}
            if isinstance(record.get("id"), str):
                newest[prefix + record["id"]] = record
        loaded = pd.read_parquet(os.path.join(data_dir, f"forum_{kind}s.parquet"))
        readable = set(loaded["id"][(loaded["author"] != "[deleted]") & ~loaded[text].isin(marks)])
        for key, record in newest.items():
            if key in readable and (record.get("author") == "[deleted]" or record.get(text) in marks):
                want[kind, key] = "removed" if record.get(text) == "[removed]" else "deleted"
    assert got == want
    after = Dataset(spark, root).table("comments")
    gone = [key for kind, key in want if kind == "comment"]
    assert after.count() == t.comments.count()
    assert after.where(F.col("id").isin(gone) & F.col("body").isNotNull()).count() == 0
    assert after.where("body IS NULL").count() == t.comments.where(F.col("body").isNull() | F.col("id").isin(gone)).count()
