"""Jobs for researchers on rows with known answers: transcripts, releases, topics, yearly reports."""

from __future__ import annotations

import hashlib
import hmac
from skein.operators.transcripts import conversation_transcripts
from skein.plans.jobs import run_archives_to_yearly_report
from skein.plans.release import release
from skein.session import work_dir
from skein.sources.records import classify, lines_of_kind
from skein.sources.tables import Tables
from skein.functions.specs import COMMENTS_FULL, SUBMISSIONS_FULL

COMMENT = "author string, id string, created_utc bigint, parent_id string, body string"


def test_transcript_of_deep_chains_and_cycles(spark):
    chain = [("a", f"t1_{i}", 1000 - i, f"t1_{i - 1}" if i else "t3_x", f"b{i}") for i in range(300)]
    others = [("a", "t1_late", None, "t3_x", "last"), ("a", "t1_early", 5, "t3_x", "first"),
              ("a", "t1_top", 1, None, "alone"), ("a", "t1_under", 2, "t1_top", None),
              ("a", "t1_p", 1, "t1_q", "cycle"), ("a", "t1_q", 1, "t1_p", "cycle"), ("a", "t1_r", 1, "t1_q", "under it"),
              ("a", "t1_early", 5, "t3_x", "first")]
    rows = conversation_transcripts(spark.createDataFrame(chain + others, COMMENT)).collect()
    told = [(r.id, r.depth) for r in sorted(rows, key=lambda r: r.position) if r.conversation == "t3_x"]
    assert told == [("t1_early", 1), *((f"t1_{i}", i + 1) for i in range(300)), ("t1_late", 1)]
    assert [(r.id, r.position, r.depth) for r in sorted(rows, key=lambda r: r.position) if r.conversation == "t1_top"] == [
        ("t1_top", 0, 0), ("t1_under", 1, 1)]
    assert len(rows) == 304


def test_release_hides_authors_and_mentions(spark):
    # Names and texts are made up for the test.
    comments = spark.createDataFrame(
        [("ann", "t1_1", 1, "t3_1", "thanks u/bob, u/bob-2 and /u/Bob; menu/bob stays"), (None, "t1_2", 1, "t3_1", None),
         ("[deleted]", "t1_3", 1, "t3_1", "[deleted]"), ("bob", "t1_4", 1, "t3_1", "")], COMMENT)
    posts = spark.createDataFrame([("bob", "t3_1", "by u/ann", "u/ann")], "author string, id string, title string, selftext string")
    code = lambda name, secret="s" * 70: hmac.new(secret.encode(), name.encode(), hashlib.sha256).hexdigest()[:32]
    ds = release(spark, work_dir(spark, "release-test"), posts, comments, "s" * 70)
    told = {r.id: r for r in ds.table("comments").collect()}
    assert [told[f"t1_{i}"].author for i in (1, 2, 3, 4)] == [code("ann"), None, "[deleted]", code("bob")]
    assert told["t1_1"].body == (f"thanks u/{code('bob')}, u/{code('bob-2')} and /u/{code('Bob')}; menu/bob stays")
    assert ds.table("submissions").first() == (code("bob"), "t3_1", f"by u/{code('ann')}", f"u/{code('ann')}")


def test_yearly_report_counts_every_good_line(spark, data_dir):
    report = run_archives_to_yearly_report(spark, data_dir).groupBy("table_name").sum("posts").collect()
    lines = Tables(spark, data_dir).lines
    good = {kind: classify(lines_of_kind(lines, kind), spec).where("_status IS NULL").count()
            for kind, spec in (("submissions", SUBMISSIONS_FULL), ("comments", COMMENTS_FULL))}
    assert {r[0]: r[1] for r in report} == good


def test_transcripts_write_no_texts_between_steps(spark, monkeypatch):
    from skein.operators import transcripts

    written, write = [], transcripts.write_and_read
    monkeypatch.setattr(transcripts, "write_and_read", lambda df, name: written.extend(df.columns) or write(df, name))
    # Made-up comments: b comes twice, and its greater row replies to a.
    comments = spark.createDataFrame(
        [("a", "t", 1, "x", "one"), ("b", "a", 2, "y", "old"), ("b", "a", 2, "y", "two"), ("b", "A", 9, "z", "zzz"),
         ("c", "b", 3, "x", "three"), ("d", "t", 4, "y", "four")],
        "id string, parent_id string, created_utc bigint, author string, body string")
    got = sorted(tuple(r) for r in transcripts.conversation_transcripts(comments).collect())
    assert got == [("t", 1, 1, "a", "x", "one"), ("t", 2, 2, "b", "y", "two"), ("t", 3, 3, "c", "x", "three"),
                   ("t", 4, 1, "d", "y", "four")]
    assert "body" not in written
