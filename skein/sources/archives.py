"""Archives on disk: listing, selection and reading them into lines.

Listing uses Hadoop's file system, not a Spark file source, because file
sources silently skip names starting with ``_`` and zero-byte files.

Reading: Spark's built-in zstd codec refuses frames whose window exceeds
128 MiB, and dumps use windows up to 2 GiB, so archives are read by
``mapInArrow`` tasks with the ``zstandard`` decoder allowed a
2 GiB window.  Decompression streams in bounded reads; the task only splits
bytes on ``\\n`` and decodes each line as UTF-8, yielding Arrow batches of
``file, line_no, line, bad_utf8`` -- JSON parsing then happens in the JVM.
A read that ends inside a frame fails the task, and with it the job, so a
truncated archive never yields partial lines.

Large archives are cut at their frames (see ``skein.sources.frames``) into
parts that separate tasks read.  A line belongs to the part in which the line
break before it lies.  One frame can only be unpacked by one task, so the lines
of large frames are redistributed before parsing.

``read_archive_lines_builtin`` is the faster path for archives whose windows
fit Spark's codec; it gives no line numbers.
"""

from __future__ import annotations

import io
import re
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skein.session import HadoopFS, ship_package, write_and_read
from skein.sources.frames import parts

MAX_WINDOW = 2 ** 31
# Compressed bytes per read: bounds the decompressed block held at once.
READ_SIZE = 64 * 1024
BATCH_LINES = 8192
#: Compressed bytes from which an archive's lines are spread over several tasks.
LARGE_ARCHIVE = 32 * 1024 * 1024
#: Tasks that parse the lines of one archive of that size.
SPREAD = 4

#: Parts of archives: from one frame to another (null: the file's end), with the number of the first line.
PARTS_SCHEMA = "path string, start bigint, end bigint, first_line bigint"
LINES_SCHEMA = "file string, line_no bigint, line string, bad_utf8 boolean"


def list_archives(spark: SparkSession, folder: str, recursive: bool = True) -> DataFrame:
    """Listing of a folder as ``path, size_bytes, modified_utc``, hidden names included.

    Paths keep the caller's spelling: a folder given without a scheme lists
    paths without one.
    """
    fs = HadoopFS(spark, folder)
    bare = "://" not in folder and not folder.startswith("file:")
    out, todo = [], [folder.rstrip("/")]
    while todo:
        cur = todo.pop()
        for path, size, is_dir, mtime in fs.list(cur):
            if bare and path.startswith("file:"):
                path = path[len("file:"):]
            if is_dir:
                if recursive:
                    todo.append(path)
            else:
                out.append((path, size, mtime // 1000))
    df = spark.createDataFrame(out, "path string, size_bytes bigint, mtime bigint")
    return df.select("path", "size_bytes", F.timestamp_seconds("mtime").alias("modified_utc"))


def _open(path: str):
    from pyarrow import fs as pafs

    if "://" in path and not path.startswith("file:"):
        filesystem, inner = pafs.FileSystem.from_uri(path)
        return io.BufferedReader(filesystem.open_input_file(inner), 1 << 20)
    local = path[len("file:"):] if path.startswith("file:") else path
    return open(local, "rb")


def _unpacked(fh, path: str, end: int | None = None):
    """Yield the content of the frames of ``fh`` from where it stands to ``end``; raise if the last one is cut off."""
    import zstandard

    dctx = zstandard.ZstdDecompressor(max_window_size=MAX_WINDOW)
    dobj, in_frame = dctx.decompressobj(), False
    while data := fh.read(READ_SIZE if end is None else min(READ_SIZE, end - fh.tell())):
        out = []
        while data:
            in_frame = True
            out.append(dobj.decompress(data))
            if dobj.eof:
                data = dobj.unused_data
                dobj = dctx.decompressobj()
                in_frame = False
            else:
                data = b""
        yield b"".join(out)
    if in_frame:
        raise IOError(f"truncated zstd archive: {path}")


def _split_blocks(path: str, start: int = 0, end: int | None = None):
    """Yield lists of complete lines (bytes, without ``\\n``) of one archive, in order.

    ``start`` and ``end`` are borders of frames.  Lines that begin after a line
    break between them are read, the last one to its end beyond ``end``.
    Lines are cut per decompressed block, so a character split across reads
    stays whole.
    """
    pending, begun = b"", start == 0
    with _open(path) as fh:
        fh.seek(start)
        for data in _unpacked(fh, path, end):
            if not begun:
                _, begun, data = data.partition(b"\n")
            if begun:
                lines = (pending + data).split(b"\n")
                pending = lines.pop()
                if lines:
                    yield lines
        if begun and end is not None:
            for data in _unpacked(fh, path):
                rest, found, _ = data.partition(b"\n")
                pending += rest
                if found:
                    yield [pending]
                    return
    if pending:
        yield [pending]


def _split_lines(path: str):
    """Yield (line_no, bytes) of one archive; raise if its last frame is cut off."""
    n = 0
    for block in _split_blocks(path):
        for line in block:
            yield n, line
            n += 1


def _decode(block: list) -> tuple:
    """Arrow arrays of the text and the invalid-UTF-8 flag of a block of lines.

    The whole block is validated at once by Arrow; only a block holding an
    invalid line falls back to decoding line by line.
    """
    import pyarrow as pa

    raw = pa.array(block, type=pa.large_binary())
    try:
        return raw.cast(pa.large_string()).cast(pa.string()), pa.nulls(len(block), pa.bool_()).fill_null(False)
    except (pa.ArrowInvalid, UnicodeDecodeError):
        texts, bad = [], []
        for line in block:
            try:
                texts.append(line.decode("utf-8"))
                bad.append(False)
            except UnicodeDecodeError:
                texts.append(line.decode("utf-8", errors="replace"))
                bad.append(True)
        return pa.array(texts, type=pa.string()), pa.array(bad, type=pa.bool_())


def _read_task(batches):
    import pyarrow as pa

    for batch in batches:
        for path, start, end, n in zip(*(column.to_pylist() for column in batch.columns)):
            for block in _split_blocks(path, start, end):
                for first in range(0, len(block), BATCH_LINES):
                    part = block[first:first + BATCH_LINES]
                    text, bad = _decode(part)
                    k = len(part)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([path] * k, type=pa.string()), pa.array(range(n, n + k), type=pa.int64()),
                         text, bad], names=["file", "line_no", "line", "bad_utf8"])
                    n += k


def _dealt(rows: DataFrame, tasks: int) -> DataFrame:
    """``rows`` dealt out evenly to ``tasks`` tasks; for paths and places, which may pass through one partition."""
    return rows.coalesce(1).repartition(tasks)


def archive_parts(archives: DataFrame, count: int, part_bytes: int = LARGE_ARCHIVE) -> DataFrame:
    """The ``count`` archives of ``archives(path)`` cut at frames, in the columns of ``PARTS_SCHEMA``.

    A part has at most ``part_bytes`` compressed bytes, unless a single frame
    has more.  One task an archive looks for frames.  Line numbers follow from
    the line breaks in the parts before, which are counted by one task a part,
    only where there are several.
    """
    def cut(batches):
        for path in (p for batch in batches for p in batch["path"]):
            with _open(path) as fh:
                yield pd.DataFrame([(path, a, b) for a, b in parts(fh, part_bytes)], columns=["path", "start", "end"])

    def count_breaks(batches):
        for path, start, end in (row for batch in batches for row in batch.itertuples(index=False)):
            with _open(path) as fh:
                fh.seek(start)
                breaks = sum(data.count(b"\n") for data in _unpacked(fh, path, end))
            yield pd.DataFrame({"path": [path], "start": [start], "end": [end], "breaks": [breaks]})

    found = write_and_read(_dealt(archives.select("path"), count).mapInPandas(cut, "path string, start bigint, end bigint"),
                           "archive-parts")
    several = found.join(found.where("start > 0").select("path").distinct(), "path", "left_semi")
    n = several.count()
    whole = found.join(several.select("path").distinct(), "path", "left_anti")
    whole = whole.withColumn("first_line", F.lit(0).cast("bigint"))
    if not n:
        return whole
    counted = write_and_read(_dealt(several, n).mapInPandas(
        count_breaks, "path string, start bigint, end bigint, breaks bigint"), "line-breaks")
    before = F.sum("breaks").over(Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1))
    return whole.unionByName(counted.select("path", "start", "end", F.coalesce(before + 1, F.lit(0)).alias("first_line")))


def read_archive_lines(archives: DataFrame, large: int = LARGE_ARCHIVE) -> DataFrame:
    """Lines of the archives in ``archives(path, size_bytes)``.

    Archives of ``large`` compressed bytes or more, or of unknown size, are cut
    at their frames into parts of about that size.  A frame that is larger has
    a task of its own, and its lines are spread evenly over as many tasks as its
    size needs.  Small archives and parts share tasks.
    """
    spark = archives.sparkSession
    ship_package(spark)
    is_large = F.coalesce(F.col("size_bytes") >= large, F.lit(True))
    n_large = archives.where(is_large).count()
    todo = archives.where(~is_large).select("path", F.lit(0).cast("bigint").alias("start"), F.lit(None).cast("bigint").alias("end"),
                                            F.lit(0).cast("bigint").alias("first_line"), "size_bytes")
    if n_large:
        todo = todo.unionByName(archive_parts(archives.where(is_large), n_large, large)
                                .withColumn("size_bytes", F.col("end") - F.col("start")))
    one_frame = F.col("size_bytes") > large
    sums = todo.groupBy(one_frame.alias("one_frame")).agg(F.count(F.lit(1)).alias("n"), F.sum("size_bytes").alias("bytes"))
    slots = spark.sparkContext.defaultParallelism
    lines = spark.createDataFrame([], LINES_SCHEMA)
    for found in sums.collect():
        rows = todo.where(one_frame == found.one_frame).drop("size_bytes")
        if found.one_frame:
            read = (_dealt(rows, found.n).mapInArrow(_read_task, LINES_SCHEMA)
                    .repartition(max(slots, -(-found.bytes * SPREAD // large))))
        else:
            read = _dealt(rows, min(found.n, max(slots, -(-found.bytes // large)))).mapInArrow(_read_task, LINES_SCHEMA)
        lines = lines.unionByName(read)
    return lines


def scan_archive_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """``file, line_no, line, bad_utf8`` for the given archive paths."""
    rows = []
    for p in dict.fromkeys(paths):
        info = HadoopFS(spark, p).list(p)
        if not info:
            raise FileNotFoundError(p)
        rows.append((p, info[0][1]))
    return read_archive_lines(spark.createDataFrame(rows, "path string, size_bytes bigint"))


def scan_typed_ndjson(spark: SparkSession, paths: Sequence[str], spec) -> DataFrame:
    """Many archives read as one table with a declared profile; bad lines are skipped.

    Fields are matched by name, unknown keys ignored and missing keys NULL,
    whatever order or subset each archive's records use.
    """
    from skein.sources.records import project

    return project(scan_archive_lines(spark, paths), spec)


def route_by_kind(listing: DataFrame) -> dict[str, DataFrame]:
    """Split archive paths into ``comments`` and ``submissions`` by suffix.

    Refuses (before anything is read) when any path has another suffix.
    """
    from skein.functions.columns import archive_kind

    tagged = listing.withColumn("kind", archive_kind("path"))
    unknown = tagged.where(F.col("kind").isNull()).select("path").limit(5).collect()
    if unknown:
        raise ValueError("not an archive of a known kind: " + ", ".join(r.path for r in unknown))
    return {k: tagged.where(F.col("kind") == k).drop("kind") for k in ("comments", "submissions")}


def read_archive_lines_builtin(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Lines through Spark's own zstd codec (windows up to 128 MiB; no line numbers)."""
    return (spark.read.option("lineSep", "\n").text(list(paths))
            .select(F.input_file_name().alias("file"), F.col("value").alias("line")))


# --- choosing archives -------------------------------------------------------------------

_WS = r"[ \t\r\n]+"


def _python_slice_bounds(n, start: int | None, stop: int | None, step: int):
    """Column expressions for ``slice(start, stop, step).indices(n)``."""
    def clamp(v, lo, hi):
        return F.least(F.greatest(v, lo), hi)

    if step > 0:
        lo, hi = F.lit(0), n
        s = F.lit(0) if start is None else (clamp(n + start, lo, hi) if start < 0 else clamp(F.lit(start), lo, hi))
        e = n if stop is None else (clamp(n + stop, lo, hi) if stop < 0 else clamp(F.lit(stop), lo, hi))
    else:
        lo, hi = F.lit(-1), n - 1
        s = n - 1 if start is None else (clamp(n + start, lo, hi) if start < 0 else clamp(F.lit(start), lo, hi))
        e = F.lit(-1) if stop is None else (clamp(n + stop, lo, hi) if stop < 0 else clamp(F.lit(stop), lo, hi))
    return s, e


def parse_slice(text: str) -> tuple[int | None, int | None, int]:
    """``'1::2'`` or ``'[1::2]'`` to (start, stop, step), as Python reads a slice."""
    body = text.strip().strip("[]")
    parts = body.split(":")
    if len(parts) > 3 or not body:
        raise ValueError(f"not a slice: {text!r}")
    vals = [int(p) if p.strip() else None for p in parts] + [None] * (3 - len(parts))
    step = 1 if vals[2] is None else vals[2]
    if step == 0:
        raise ValueError("slice step cannot be zero")
    return vals[0], vals[1], step


def select_from_lists(lists: DataFrame, base: str, kind: str,
                      slc: tuple[int | None, int | None, int] = (None, None, 1),
                      listing: DataFrame | None = None) -> DataFrame:
    """Archives named by community lists: one row per selected name.

    ``lists(list_name, body)``: names separated by runs of white space, order,
    repeats and case kept.  The slice applies per list with Python semantics
    and ``position`` counts from 0 after slicing.  ``path`` is
    ``base/<name>_<kind>.zst`` and ``listed`` tells whether the listing has
    exactly that path.
    """
    start, stop, step = slc
    names = F.filter(F.split(F.col("body"), _WS), lambda x: x != "")
    exploded = lists.select("list_name", names.alias("names")).select(
        "list_name", F.size("names").alias("n"), F.posexplode("names").alias("pos", "community"))
    s, e = _python_slice_bounds(F.col("n"), start, stop, step)
    pos = F.col("pos")
    if step > 0:
        keep = (pos >= s) & (pos < e) & (F.pmod(pos - s, F.lit(step)) == 0)
        new_pos = F.floor((pos - s) / F.lit(step))
    else:
        keep = (pos <= s) & (pos > e) & (F.pmod(s - pos, F.lit(-step)) == 0)
        new_pos = F.floor((s - pos) / F.lit(-step))
    picked = exploded.where(keep).select(
        "list_name", new_pos.cast("bigint").alias("position"), "community",
        F.concat(F.lit(base.rstrip("/") + "/"), F.col("community"), F.lit(f"_{kind}.zst")).alias("path"))
    if listing is None:
        return picked.withColumn("listed", F.lit(None).cast("boolean"))
    known = listing.select(F.col("path").alias("lpath")).distinct().withColumn("listed", F.lit(True))
    joined = picked.join(known, picked["path"] == known["lpath"], "left")
    return joined.select("list_name", "position", "community", "path",
                         F.coalesce("listed", F.lit(False)).alias("listed"))


def require_listed(selection: DataFrame) -> None:
    """Refuse a selection in which any path is not in the listing."""
    missing = selection.where(~F.col("listed")).select("path").limit(5).collect()
    if missing:
        raise FileNotFoundError("not listed: " + ", ".join(r.path for r in missing))


def expand_patterns(listing: DataFrame, patterns: Sequence[str]) -> DataFrame:
    """Listed paths matching shell-style patterns (``*``, ``?``), sorted; a pattern matching nothing raises."""
    out = None
    for pat in patterns:
        rx = "^" + re.escape(pat).replace(r"\*", "[^/]*").replace(r"\?", "[^/]") + "$"
        hit = listing.where(F.col("path").rlike(rx))
        if hit.isEmpty():
            raise FileNotFoundError(f"no archive matches {pat}")
        out = hit if out is None else out.unionByName(hit)
    return out.dropDuplicates(["path"]).orderBy("path")
