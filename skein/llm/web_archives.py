"""Converting web captures from the old ARC format to WARC, and reading WARC files."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Callable, Iterable, Iterator
from typing import BinaryIO

import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skein.session import HadoopFS, ship_package, write_and_read

#: Fields of the line before each document, by the version that an ARC file declares.
ARC_FIELDS = {
    b"1": ("url", "ip", "date", "type", "length"),
    b"2": ("url", "ip", "date", "type", "status", "checksum", "location", "offset", "file", "length"),
}
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CAPTURES = "path string, place bigint, uri string, date string, digest string, size bigint"
RECORDS = ("path string, place bigint, record_type string, record_id string, uri string, date string, refers_to string, "
           "payload_digest string, head string, payload binary")
#: Payload bytes, about, that a task hands to Spark at a time.
BATCH_BYTES = 16 << 20


def opened(path: str) -> BinaryIO:
    """A local or remote file, unpacked if it is compressed."""
    filesystem, name = fs.FileSystem.from_uri(path)
    raw = io.BufferedReader(filesystem.open_input_file(name), 1 << 20)
    return gzip.open(raw) if raw.peek(2)[:2] == b"\x1f\x8b" else raw


def _block(stream: BinaryIO, length: int) -> bytes:
    block = stream.read(length)
    if len(block) < length:
        raise ValueError(f"record of {length} bytes ends after {len(block)}")
    return block


def arc_documents(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """The documents of an ARC file with the fields of their header lines.

    The first record says which version the file has, and so which fields.
    Only the declared length tells where a document ends.  A URL may hold spaces.
    """
    fields = ARC_FIELDS[b"1"]
    while line := stream.readline():
        if not (line := line.rstrip(b"\r\n")):
            continue
        if line.startswith(b"filedesc:"):
            # This line has five fields in either version.
            version = _block(stream, int(line.rsplit(b" ", 1)[1])).split(None, 1)[0]
            if version not in ARC_FIELDS:
                raise ValueError(f"ARC version {version.decode(errors='replace')}")
            fields = ARC_FIELDS[version]
            continue
        values = line.decode("utf-8", "replace").rsplit(" ", len(fields) - 1)
        if len(values) < len(fields) or not values[-1].isdigit():
            raise ValueError(f"not an ARC header line: {values}")
        header = dict(zip(fields, values))
        yield header, _block(stream, int(header["length"]))


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """The HTTP headers with the empty line after them, and the payload.  Other content is all payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    head, gap, payload = block.partition(b"\r\n\r\n")
    return head + gap, payload


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record_id(path: str, place: int) -> str:
    """The same id each time that a document of an archive is converted."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{path}#{place}')}>"


def iso_date(digits: str) -> str:
    """``20080430204825`` as ``2008-04-30T20:48:25Z``; what is missing at the end is the earliest possible."""
    d = digits + "00000101000000"[len(digits):]
    return f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z"


def warc_record(headers: dict[str, str | None], block: bytes) -> bytes:
    """A record in a gzip member of its own, so that readers can jump to it."""
    lines = [f"{k}: {v}" for k, v in headers.items() if v] + [f"Content-Length: {len(block)}"]
    return gzip.compress("\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + block + b"\r\n\r\n", 6, mtime=0)


def converted(path: str, place: int, header: dict[str, str], block: bytes, first: dict | None) -> bytes:
    """The WARC record of an ARC document; with ``first``, the capture that it repeats, one without payload."""
    head, payload = split_http(block)
    kind = "revisit" if first else "response" if head else "resource"
    if first:
        block = head
    return warc_record({
        "WARC-Type": kind, "WARC-Record-ID": record_id(path, place), "WARC-Date": iso_date(header["date"]),
        "WARC-Target-URI": header["url"], "WARC-IP-Address": header["ip"] if header["ip"] != "0.0.0.0" else None,
        "WARC-Profile": IDENTICAL if first else None,
        "WARC-Refers-To": first and record_id(first["path"], first["place"]),
        "WARC-Refers-To-Target-URI": first and first["uri"], "WARC-Refers-To-Date": first and iso_date(first["date"]),
        "WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}", "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Type": "application/http; msgtype=response" if head else header["type"]}, block)


def warc_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """The records of a WARC file: headers by lower-case name, and blocks."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:80]!r}")
        headers = {}
        while line := stream.readline().strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            headers[name.lower()] = value.strip()
        yield headers, _block(stream, int(headers["content-length"]))


def _each_file(archives: DataFrame, rows: Callable[[str], Iterable[tuple]], schema: str) -> DataFrame:
    """``rows(path)`` of all ``archives(path)``, one task for each."""
    ship_package(archives.sparkSession)
    columns = [c.split()[0] for c in schema.split(", ")]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for path in (p for batch in batches for p in batch["path"]):
            batch, size = [], 0
            for row in rows(path):
                batch.append(row)
                size += 1000 + len(row[-1] or b"") if schema is RECORDS else 1000
                if size > BATCH_BYTES:
                    yield pd.DataFrame(batch, columns=columns)
                    batch, size = [], 0
            yield pd.DataFrame(batch, columns=columns)

    paths = archives.select("path").where("path IS NOT NULL").distinct()
    return paths.repartitionByRange(max(1, paths.count()), "path").mapInPandas(read, schema)


def _captures(path: str) -> Iterator[tuple]:
    with opened(path) as stream:
        for place, (header, block) in enumerate(arc_documents(stream)):
            payload = split_http(block)[1]
            yield path, place, header["url"], header["date"], sha1_base32(payload), len(payload)


def convert_archives(archives: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Write each ARC file of ``archives(path)`` as a WARC file in ``folder``; returns ``(source, path)``.

    Of the captures with the same payload of at least ``least_bytes`` bytes,
    in all archives, the earliest keeps it (ties: the first by path and place).
    The others become revisit records, which name that one.  Everything that
    ARC lacks (ids, types, digests) follows from the input, so a repeated
    run writes the same files.

    Null paths are left out and repeated ones converted once.  A document that
    is cut off fails the job.  An archive without documents becomes a file with
    its description only.

    A first pass reads digests, and only these are compared between archives.
    Each file is then converted by one task, a document at a time, so payloads
    are never shuffled.  A file appears under its name when it is complete.
    """
    spark = archives.sparkSession
    captures = write_and_read(_each_file(archives, _captures, CAPTURES), "captures")
    capture = F.struct("date", "path", "place", "uri")
    firsts = (captures.where(F.col("size") >= least_bytes).groupBy("digest")
              .agg(F.min(capture).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").select("digest", "first"))
    again = (captures.where(F.col("size") >= least_bytes).join(firsts, "digest").where(capture != F.col("first"))
             .groupBy("path").agg(F.collect_list(F.struct("place", "first")).alias("again")))
    todo = write_and_read(archives.select("path").where("path IS NOT NULL").distinct().join(again, "path", "left"), "revisits")
    files = HadoopFS(spark, folder)
    files.mkdirs(folder)
    target = files.qualified(folder)

    def convert(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, base = fs.FileSystem.from_uri(target)
        for source, again in ((s, a) for b in batches for s, a in zip(b["path"], b["again"])):
            first = {} if again is None else {a["place"]: a["first"] for a in again}
            stem = source.rsplit("/", 1)[-1].removesuffix(".gz").removesuffix(".arc")
            name = f"{stem}-{hashlib.sha1(source.encode()).hexdigest()[:12]}.warc.gz"
            hidden = f"{base}/.{name}.{TaskContext.get().taskAttemptId()}"
            with opened(source) as stream, filesystem.open_output_stream(hidden) as out:
                out.write(warc_record({"WARC-Type": "warcinfo", "WARC-Record-ID": record_id(source, -1),
                                       "WARC-Date": "1970-01-01T00:00:00Z", "WARC-Filename": name,
                                       "Content-Type": "application/warc-fields"},
                                      f"format: WARC File Format 1.1\r\ndescription: converted from {stem}.arc\r\n".encode()))
                for place, (header, block) in enumerate(arc_documents(stream)):
                    out.write(converted(source, place, header, block, first.get(place)))
            filesystem.move(hidden, f"{base}/{name}")
            yield pd.DataFrame({"source": [source], "path": [f"{target}/{name}"]})

    return write_and_read(todo.repartitionByRange(max(1, todo.count()), "path")
                          .mapInPandas(convert, "source string, path string"), "converted")


def _records(path: str) -> Iterator[tuple]:
    digest = lambda value: value and value.removeprefix("sha1:")
    with opened(path) as stream:
        for place, (headers, block) in enumerate(warc_records(stream)):
            head, payload = split_http(block) if headers.get("content-type", "").startswith("application/http") else (b"", block)
            kind = headers["warc-type"]
            yield (path, place, kind, headers["warc-record-id"], headers.get("warc-target-uri"), headers["warc-date"],
                   headers.get("warc-refers-to"), digest(headers.get("warc-payload-digest")),
                   head.decode("utf-8", "replace"), None if kind == "revisit" else payload)


def read_records(archives: DataFrame) -> DataFrame:
    """The records of the WARC files ``archives(path)``, compressed or not, in the columns of ``RECORDS``.

    ``head`` holds the HTTP headers.  The payload of a revisit is null: it is that of the record in ``refers_to``.
    """
    return _each_file(archives, _records, RECORDS)


def with_first_capture(records: DataFrame, kept: str) -> DataFrame:
    """For each of ``records(record_id, refers_to, payload_bytes, ...)``, the column ``kept`` of the record that it revisits.

    Adds ``refers_to`` in these terms, null for records that hold their own payload, whose size is filled in for the others.
    """
    first = records.where("refers_to IS NULL").select(
        F.col("record_id").alias("refers_to"), F.col(kept).alias("first"), F.col("payload_bytes").alias("first_bytes"))
    return (records.join(first, "refers_to", "left")
            .withColumn("payload_bytes", F.coalesce("first_bytes", "payload_bytes"))
            .withColumn("refers_to", F.col("first")).drop("first", "first_bytes"))
