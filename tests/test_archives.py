"""Reading zstd archives: windows, frames, truncation, encodings, hidden names."""

from __future__ import annotations

import os
import tempfile

import pytest
import zstandard

from skein.plans.loads import load_archives
from skein.plans.dataset import Dataset
from skein.session import work_dir
from skein.sources import archives


def _write(path, chunks, window_log=None):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        for data in chunks:
            params = zstandard.ZstdCompressionParameters.from_level(3, window_log=window_log or 20)
            c = zstandard.ZstdCompressor(compression_params=params).compressobj()
            fh.write(c.compress(data) + c.flush())


def _read(spark, paths):
    return sorted((r.file, r.line_no, r.line, r.bad_utf8) for r in
                  archives.scan_archive_lines(spark, paths).collect())


def test_long_window_two_frames_and_hidden_names(spark):
    d = tempfile.mkdtemp(prefix="skein-arch-")
    big = os.path.join(d, "_x_comments.zst")
    _write(big, ["a\nb\n".encode(), "c\n\ncafé".encode()], window_log=31)
    assert _read(spark, [big]) == [(big, 0, "a", False), (big, 1, "b", False), (big, 2, "c", False),
                                   (big, 3, "", False), (big, 4, "café", False)]
    listing = archives.list_archives(spark, d).collect()
    assert [os.path.basename(r.path) for r in listing] == ["_x_comments.zst"]


@pytest.mark.parametrize("last", [b"end", b"end\n"])
def test_frames_of_one_archive_are_read_by_several_tasks(spark, last):
    d = tempfile.mkdtemp(prefix="skein-arch-")
    path = os.path.join(d, "wide_comments.zst")
    # Made-up lines: frames that end at, before and after a line break, frames without one, and repeated bytes.
    frames = [b"a\nb", b"c\n", b"\nd", os.urandom(3000).hex().encode(), b"", b"x" * 300_000, b"e\n\n", b"f\n", last]
    _write(path, frames)
    with open(path, "rb") as fh:
        whole = fh.read()
    skipped = (0x184D2A53).to_bytes(4, "little") + (5).to_bytes(4, "little") + b"notes"
    with open(path, "wb") as fh:
        fh.write(whole + skipped + zstandard.ZstdCompressor(write_checksum=True).compress(b"\nlast"))
    text = b"".join(frames) + b"\nlast"
    archive = spark.createDataFrame([(path, None)], "path string, size_bytes bigint")
    for part_bytes in (1, 40, 3100, 1 << 20):
        parts = archives.archive_parts(archive, 1, part_bytes).orderBy("start").collect()
        assert len(parts) == {1: len(frames) + 2, 1 << 20: 1}.get(part_bytes, len(parts))
        assert [p.end for p in parts[:-1]] == [p.start for p in parts[1:]] and parts[-1].end == os.path.getsize(path)
        read = archives.read_archive_lines(archive, large=part_bytes).collect()
        assert sorted((r.line_no, r.line) for r in read) == list(enumerate(text.decode().split("\n")))


def test_character_split_across_reads_and_bad_utf8(spark, monkeypatch):
    d = tempfile.mkdtemp(prefix="skein-arch-")
    p = os.path.join(d, "k_comments.zst")
    text = ("é" * 3000 + "\n").encode() + b"ok\xff\xfe\n" + "末尾".encode()
    _write(p, [text])
    monkeypatch.setattr(archives, "READ_SIZE", 7)
    split = list(archives._split_lines(p))
    assert [n for n, _ in split] == [0, 1, 2]
    assert split[0][1].decode() == "é" * 3000 and split[2][1].decode() == "末尾"
    got = _read(spark, [p])
    assert got[0][2] == "é" * 3000 and not got[0][3]
    assert got[1][3] is True
    assert got[2][2] == "末尾"


def test_truncated_archive_fails(spark):
    d = tempfile.mkdtemp(prefix="skein-arch-")
    p = os.path.join(d, "t_comments.zst")
    _write(p, [("x" * 5000 + "\n").encode() * 20])
    data = open(p, "rb").read()
    with open(p, "wb") as fh:
        fh.write(data[:-8])
    with pytest.raises(Exception, match="truncated"):
        archives.scan_archive_lines(spark, [p]).collect()


def test_empty_archive_reads_no_lines_and_is_reported(spark):
    d = tempfile.mkdtemp(prefix="skein-arch-")
    empty = os.path.join(d, "quiet_comments.zst")
    full = os.path.join(d, "busy_comments.zst")
    _write(empty, [b""])
    _write(full, [b'{"id":"a1","subreddit":"busy","score":"12"}\n{"id":"a2"} trailing'])
    listing = archives.list_archives(spark, d)
    lines = archives.read_archive_lines(listing)
    assert lines.where(f"file = '{empty}'").count() == 0
    root = work_dir(spark, "test-empty")
    res = load_archives(spark, root, lines, listing, "comments", "full")
    rep = {r.file: (r.lines, r.bad_lines) for r in res.report.collect()}
    assert rep == {empty: (0, 0), full: (2, 1)}
    rows = Dataset(spark, root).table("comments").collect()
    assert [(r.id, r.score) for r in rows] == [("t1_a1", 12)]
    q = Dataset(spark, root).table("quarantine").collect()
    assert [(r.line_no, r.reason) for r in q] == [(1, "malformed JSON")]


def test_typed_scan_routing_and_type_filter(spark):
    d = tempfile.mkdtemp(prefix="skein-arch-")
    a = os.path.join(d, "one_comments.zst")
    b = os.path.join(d, "two_comments.zst")
    _write(a, [b'{"id":"x","score":1,"extra":{"k":[1]}}\n{"score":"n/a","id":"y"}'])
    _write(b, [b'{"author":"ann","id":"z"}\nnull'])
    from skein.functions.specs import COMMENTS_WIDE
    from skein.sources.records import filter_column_type

    rows = archives.scan_typed_ndjson(spark, [a, b], COMMENTS_WIDE)
    got = sorted((r.id, r.score, r.author) for r in rows.collect())
    assert got == [("x", 1, None), ("y", None, None), ("z", None, "ann")]
    assert filter_column_type(rows, "score", "bigint").count() == 3
    assert filter_column_type(rows, "score", "VARCHAR").count() == 0
    listing = archives.list_archives(spark, d)
    routed = archives.route_by_kind(listing)
    assert routed["comments"].count() == 2 and routed["submissions"].count() == 0
    with open(os.path.join(d, "README.txt"), "w") as fh:
        fh.write("made-up file that is not an archive\n")
    with pytest.raises(ValueError):
        archives.route_by_kind(archives.list_archives(spark, d))


def test_stream_of_arriving_archives(spark):
    import json

    from skein.session import work_dir
    from skein.streaming.ingest import ingest_comment_archives, ingested_comments

    d = tempfile.mkdtemp(prefix="skein-arrive-")
    arrivals = os.path.join(d, "arrivals")
    os.makedirs(arrivals)
    a = os.path.join(d, "dumps", "_meta_comments.zst")
    b = os.path.join(d, "dumps", "cooks_comments.zst")
    _write(a, [b'{"id":"a1","subreddit":"_meta"}\n{"id":"a2"}\nnot json'])
    _write(b, [b'{"id":"b1","score":"7"}'])
    work = work_dir(spark, "test-arrivals")
    root, ckpt = f"{work}/ds", f"{work}/ckpt"
    with open(os.path.join(arrivals, "001.json"), "w") as fh:
        fh.write(json.dumps({"path": a, "size_bytes": 1}) + "\n")
    ingest_comment_archives(spark, arrivals, root, ckpt).awaitTermination()
    with open(os.path.join(arrivals, "002.json"), "w") as fh:
        fh.write(json.dumps({"path": b, "size_bytes": 1}) + "\n")
    ingest_comment_archives(spark, arrivals, root, ckpt).awaitTermination()
    ingest_comment_archives(spark, arrivals, root, ckpt).awaitTermination()
    got = sorted((r.id, r.subreddit, r.score) for r in ingested_comments(spark, root).collect())
    assert got == [("t1_a1", "_meta", None), ("t1_a2", None, None), ("t1_b1", None, 7)]
