"""Load jobs: archive lines into typed, thin or raw tables, with quarantine and history.

A load is one scan of the archive lines: lines are parsed once (see
``skein.sources.records``), the typed rows are kept on executor disks for the
three outputs that read them (good rows, quarantined lines, the per-archive
report), and nothing is shuffled except the small report aggregation.  Only bad
lines keep their text; a lost executor's rows are parsed again.  Rows
and quarantine are written as one batch and committed together; the command
is recorded in the ``history`` table before any data is read, so failed
attempts are logged too.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skein.functions.columns import archive_kind, community_from_path
from skein.functions.specs import TableSpec, profile, raw_spec
from skein.plans.dataset import Dataset, LoadRefused, fresh_batch_id
from skein.sources.records import REC, STATUS, classify, parse_lines

HISTORY = "history"
QUARANTINE = "quarantine"

HISTORY_SCHEMA = T.StructType([T.StructField("time", T.TimestampType()),
                               T.StructField("command", T.StringType())])
QUARANTINE_SCHEMA = T.StructType([T.StructField("file", T.StringType()),
                                  T.StructField("line_no", T.LongType()),
                                  T.StructField("line", T.StringType()),
                                  T.StructField("reason", T.StringType())])


@dataclass
class LoadResult:
    batch_id: str
    table: str
    report: DataFrame          # per archive: file, kind, lines, bad_lines, size_bytes, byte_share
    totals: dict


def record_command(ds: Dataset, argv: Sequence[str]) -> None:
    """Append one ``history`` row: the time and the JSON array of the command's arguments."""
    spark = ds.spark
    row = spark.range(1).select(F.date_trunc("second", F.current_timestamp()).alias("time"),
                                F.lit(json.dumps(list(argv))).alias("command"))
    bid = fresh_batch_id()
    ds.write_batch(HISTORY, row, bid)
    ds.commit(appends={HISTORY: bid}, schemas={HISTORY: HISTORY_SCHEMA})


def check_paths(manifest: DataFrame, paths: Sequence[str], kind: str | None) -> None:
    """Refuse unknown suffixes, the wrong kind, or paths missing from the listing."""
    for p in paths:
        ok = p.endswith("_comments.zst") or p.endswith("_submissions.zst")
        if not ok:
            raise LoadRefused(f"not an archive name: {p}")
        if kind is not None and not p.endswith(f"_{kind}.zst"):
            raise LoadRefused(f"{p} is not a {kind} archive")
    if paths:
        wanted = manifest.sparkSession.createDataFrame([(p,) for p in dict.fromkeys(paths)], "path string")
        missing = wanted.join(manifest.select("path"), "path", "left_anti").limit(5).collect()
        if missing:
            raise LoadRefused("archives not found: " + ", ".join(r.path for r in missing))


def _select_lines(lines: DataFrame, manifest: DataFrame, paths: Sequence[str] | None,
                  kind: str) -> tuple[DataFrame, DataFrame]:
    """Lines and listing rows of the archives to load.

    Without ``paths`` every line of the kind is loaded; archives that have
    lines but are missing from the listing are reported with unknown size.
    """
    if paths is None:
        picked = lines.where(F.col("file").endswith(f"_{kind}.zst"))
        listed = manifest.where(F.col("path").endswith(f"_{kind}.zst")).select("path", "size_bytes")
        unlisted = (picked.select(F.col("file").alias("path")).distinct()
                    .join(listed, "path", "left_anti")
                    .withColumn("size_bytes", F.lit(None).cast("bigint")))
        return picked, listed.unionByName(unlisted)
    wanted = lines.sparkSession.createDataFrame([(p,) for p in dict.fromkeys(paths)], "path string")
    chosen = manifest.join(wanted, "path", "left_semi").select("path", "size_bytes")
    picked = lines.join(chosen.select(F.col("path").alias("file")), "file", "left_semi")
    return picked, chosen


def load_report(parsed: DataFrame, chosen: DataFrame) -> DataFrame:
    """Lines, bad lines and compressed bytes per archive, empty archives included."""
    per_file = (parsed.groupBy("file")
                .agg(F.count(F.lit(1)).alias("lines"),
                     F.count_if(F.col(STATUS).isNotNull()).alias("bad_lines")))
    rep = chosen.join(per_file, chosen["path"] == per_file["file"], "left")
    total = chosen.agg(F.sum("size_bytes")).first()[0] or 0
    share = F.col("size_bytes") / F.lit(float(total)) if total else F.lit(None).cast("double")
    return rep.select(F.col("path").alias("file"), archive_kind(F.col("path")).alias("kind"),
                      F.coalesce("lines", F.lit(0)).alias("lines"),
                      F.coalesce("bad_lines", F.lit(0)).alias("bad_lines"),
                      "size_bytes", share.alias("byte_share"))


def report_totals(report: DataFrame) -> dict:
    row = report.agg(F.count(F.lit(1)).alias("archives"), F.sum("lines").alias("lines"),
                     F.sum("bad_lines").alias("bad_lines"), F.sum("size_bytes").alias("bytes")).first()
    return {k: int(row[k] or 0) for k in ("archives", "lines", "bad_lines", "bytes")}


def parse_once(lines: DataFrame, spec: TableSpec) -> DataFrame:
    """Typed rows and status of every line, to be read by several outputs; only bad lines keep their text."""
    parsed = classify(lines, spec)
    return (parsed.withColumn("line", F.when(F.col(STATUS).isNotNull(), F.col("line")))
            .persist(StorageLevel.DISK_ONLY))


def bad_lines(parsed: DataFrame) -> DataFrame:
    """The quarantine rows of parsed lines."""
    return (parsed.where(F.col(STATUS).isNotNull())
            .select("file", "line_no", "line", F.col(STATUS).alias("reason")))


def append_parsed(ds: Dataset, kind: str, profile_name: str, parsed: DataFrame, batch_id: str) -> None:
    """Write the good rows and the bad lines of one parse and commit them together."""
    spec = profile(kind, profile_name)
    ds.write_batch(kind, parsed.where(F.col(STATUS).isNull()).select(*spec.names), batch_id, observed=True)
    ds.write_batch(QUARANTINE, bad_lines(parsed), batch_id)
    ds.commit(appends={kind: batch_id, QUARANTINE: batch_id},
              schemas={kind: spec.schema(), QUARANTINE: QUARANTINE_SCHEMA}, profiles={kind: profile_name})


def load_archives(spark: SparkSession, root: str, lines: DataFrame, manifest: DataFrame,
                  kind: str, profile_name: str = "full", paths: Sequence[str] | None = None,
                  argv: Sequence[str] | None = None) -> LoadResult:
    """Append the good rows of archives of one kind to the ``kind`` table of ``root``.

    ``lines(file, line_no, line)`` come from ``skein.sources.archives`` or any
    table of lines; ``manifest(path, size_bytes)`` is the archive listing.
    ``paths`` restricts the load to listed archives (all of ``kind`` when
    None).  Loading an archive twice appends its rows twice, as a plain
    append should.  A table created with another profile is refused.
    """
    ds = Dataset(spark, root)
    spec = profile(kind, profile_name)
    argv = list(argv) if argv is not None else ["load_archives", root, *(paths or []),
                                                *(["--comments"] if kind == "comments" else []),
                                                *(["--thin"] if profile_name == "thin" else [])]
    record_command(ds, argv)
    ds.check_profile(kind, profile_name)
    if paths is not None:
        check_paths(manifest, paths, kind)
    picked, chosen = _select_lines(lines, manifest, paths, kind)
    parsed = parse_once(picked, spec)
    try:
        bid = fresh_batch_id()
        append_parsed(ds, kind, profile_name, parsed, bid)
        report = load_report(parsed.select("file", STATUS), chosen)
        report = report.persist(StorageLevel.DISK_ONLY)
        totals = report_totals(report)
    finally:
        parsed.unpersist()
    return LoadResult(bid, kind, report, totals)


# --- raw tables ------------------------------------------------------------------------

def raw_rows(lines: DataFrame) -> DataFrame:
    """Lines of either kind as ``kind, sub, time, author, body`` (the untouched line), with place and status."""
    spec = raw_spec()
    parsed = parse_lines(lines.where(archive_kind("file").isNotNull()), spec.keys)
    rec = F.col(REC)
    return parsed.select("file", "line_no", STATUS, archive_kind("file").alias("kind"),
                         community_from_path("file").alias("sub"), *spec.select_exprs(rec),
                         F.col("line").alias("body"))


RAW_SCHEMA = T.StructType([T.StructField("sub", T.StringType()), T.StructField("time", T.LongType()),
                           T.StructField("author", T.StringType()), T.StructField("body", T.StringType())])


def load_raw(spark: SparkSession, root: str, lines: DataFrame,
             argv: Sequence[str] | None = None) -> dict[str, str]:
    """Append raw rows to ``raw_comments`` and ``raw_submissions``; bad lines to quarantine."""
    ds = Dataset(spark, root)
    record_command(ds, list(argv) if argv is not None else ["load_raw", root])
    rows = raw_rows(lines).persist(StorageLevel.DISK_ONLY)
    try:
        bid = fresh_batch_id()
        good = rows.where(F.col(STATUS).isNull())
        for kind in ("comments", "submissions"):
            ds.write_batch(f"raw_{kind}", good.where(F.col("kind") == kind).select(*RAW_SCHEMA.names), bid)
        ds.write_batch(QUARANTINE, bad_lines(rows.withColumnRenamed("body", "line")), bid)
        ds.commit(appends={"raw_comments": bid, "raw_submissions": bid, QUARANTINE: bid},
                  schemas={"raw_comments": RAW_SCHEMA, "raw_submissions": RAW_SCHEMA,
                           QUARANTINE: QUARANTINE_SCHEMA})
    finally:
        rows.unpersist()
    return {"raw_comments": bid, "raw_submissions": bid}


def read_raw(spark: SparkSession, root: str) -> DataFrame:
    ds = Dataset(spark, root)
    parts = [ds.table(f"raw_{k}", RAW_SCHEMA).select(F.lit(k).alias("kind"), "*")
             for k in ("comments", "submissions")]
    return parts[0].unionByName(parts[1])


__all__ = ["load_archives", "load_raw", "read_raw", "raw_rows", "record_command", "check_paths",
           "load_report", "report_totals", "parse_once", "append_parsed", "bad_lines", "LoadRefused", "LoadResult", "HISTORY", "QUARANTINE",
           "TableSpec"]
