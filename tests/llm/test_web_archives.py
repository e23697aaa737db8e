"""ARC files converted to WARC and read back.  All pages are made up for the tests."""

from __future__ import annotations

import gzip

import pytest

from skein.llm import web_archives

FIELDS = {1: "URL IP-address Archive-date Content-type Archive-length",
          2: "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length"}


def arc_file(path, version: int, documents: list[tuple[str, str, bytes]], packed: bool) -> str:
    about = f"{version} 0 Tests\n{FIELDS[version]}\n\n".encode()
    parts = [b"filedesc://test.arc 0.0.0.0 20080430 text/plain %d\n" % len(about) + about]
    for url, date, block in documents:
        more = "200 - - 0 test.arc " if version == 2 else ""
        parts.append(f"\n{url} 10.0.0.1 {date} text/html {more}{len(block)}\n".encode() + block)
    path.write_bytes(b"".join(gzip.compress(p) for p in parts) if packed else b"".join(parts))
    return str(path)


def http(payload: bytes) -> bytes:
    return b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n" + payload


@pytest.fixture(scope="module")
def converted(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("web")
    (folder / "other").mkdir()
    arcs = [
        arc_file(folder / "a.arc.gz", 1, [("http://a.example/", "20080430204825", http(b"same\n\npage")),
                                          ("http://a.example/with space", "20080430204826", http("é\r\n\r\n".encode() * 999)),
                                          ("dns:a.example", "20080430204827", b"a.example 10.0.0.1")], True),
        arc_file(folder / "other" / "a.arc.gz", 2, [("http://b.example/", "20070101000000", http(b"same\n\npage")),
                                                    ("http://b.example/", "20070101000000", http(b"same\n\npage")),
                                                    ("http://b.example/none", "2009", http(b"")),
                                                    ("http://b.example/head", "2010", b"HTTP/1.1 204 No Content")], True),
        arc_file(folder / "plain.arc", 1, [], False)]
    rows = spark.createDataFrame([(p, 1) for p in [*arcs, arcs[0], None]], "path string, size int")
    return folder, arcs, rows


def test_payloads_come_back_once_each(spark, converted):
    folder, arcs, rows = converted
    written = web_archives.convert_archives(rows, str(folder / "warc"))
    assert sorted(r.source for r in written.collect()) == sorted(arcs)
    records = web_archives.read_records(written).collect()
    assert sum(r.record_type == "warcinfo" for r in records) == 3
    pages = {(r.uri, r.place): r for r in records if r.record_type != "warcinfo"}
    first = pages["http://b.example/", 1]
    assert (first.record_type, first.payload, first.date) == ("response", b"same\n\npage", "2007-01-01T00:00:00Z")
    for key in (("http://a.example/", 1), ("http://b.example/", 2)):
        again = pages[key]
        assert (again.record_type, again.refers_to, again.payload) == ("revisit", first.record_id, None)
        assert again.payload_digest == first.payload_digest == web_archives.sha1_base32(b"same\n\npage")
        assert again.head.startswith("HTTP/1.1 200 OK")
    assert pages["http://a.example/with space", 2].payload == "é\r\n\r\n".encode() * 999
    assert (pages["dns:a.example", 3].record_type, pages["dns:a.example", 3].payload) == ("resource", b"a.example 10.0.0.1")
    assert pages["http://b.example/none", 3].date == "2009-01-01T00:00:00Z"
    assert pages["http://b.example/head", 4].record_type == "revisit"  # an empty payload is a payload
    assert len({r.record_id for r in records}) == len(records)


def test_small_payloads_are_never_revisits_and_reruns_agree(spark, converted):
    folder, _, rows = converted
    files = []
    for name in ("once", "twice"):
        written = web_archives.convert_archives(rows, str(folder / name), least_bytes=11)
        assert web_archives.read_records(written).where("record_type = 'revisit'").count() == 0
        files.append({p.name: p.read_bytes() for p in (folder / name).iterdir() if p.suffix == ".gz"})
    assert files[0] == files[1] and len(files[0]) == 3


def test_cut_and_foreign_files_fail(spark, tmp_path):
    good = arc_file(tmp_path / "good.arc", 1, [("http://a.example/", "2008", http(b"page"))], False)
    data = open(good, "rb").read()
    for name, bad in (("cut", data[:-2]), ("version", data.replace(b"\n1 0 Tests", b"\n7 0 Tests")), ("text", b"hello\n")):
        (tmp_path / name).write_bytes(bad)
        with pytest.raises(ValueError):
            list(web_archives.arc_documents(web_archives.opened(str(tmp_path / name))))


def test_no_archives(spark, tmp_path):
    none = spark.createDataFrame([], "path string")
    assert web_archives.convert_archives(none, str(tmp_path / "none")).count() == 0
    assert web_archives.read_records(none).count() == 0
